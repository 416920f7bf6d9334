"""Corpus jobs against brute force, exact round trips and planted cases. All texts are made up."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from erario.llm import (
    benchmark_passages, curve_packing, fingerprints, id_coder, language_id, licence_lines, line_spread,
    near_duplicates, neighbour_quality, page_text, token_files, tokens,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row int"
WORDS = {"en": "the of and to in that was his with for house river light stone garden window winter letter".split(),
         "xx": "lu ka mi tuna sero valu kimo zaru pelo nira doko fami gesu hito juro lemi".split()}


def words(seed, n, lang="en"):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i, "en"), f"site{i % 20}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows, and column names the jobs use themselves."""
    texts = [None, "", "   ", "!!!", "one", "a\n\n\nb  c\t d", words(1, 400), words(1, 400), "x" * 100_000, words(2, 60_000)]
    docs = table(spark, texts)
    nulls = spark.createDataFrame([(None, "no id", None, None, None, None, None), (None,) * 7], SCHEMA)
    return docs.unionByName(nulls).unionByName(docs.where("doc_id = 6"))


def items(spark):
    return spark.createDataFrame([("q1", words(1, 30)), ("q2", "one"), ("q3", ""), (None, None)], "item_id string, text string")


def jobs(spark, docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    return {
        "prints": fingerprints.fingerprints_after_edit(docs),
        "packing": curve_packing.pack_documents(docs),
        "lines": line_spread.without_boilerplate(docs),
        "quality": neighbour_quality.score_quality(docs, neighbour_quality.fit_quality(docs, labels)),
        "near": near_duplicates.near_duplicate_components(docs),
        "licences": licence_lines.find_licences(docs, licence_lines.fit_licences(docs)),
        "passages": benchmark_passages.passage_report(docs, items(spark)),
        "languages": language_id.identify_languages(docs, language_id.fit_dictionaries(docs), ["doc_id"]),
    }


def test_odd_rows_each_get_their_result(spark, odd):
    found = {name: df.collect() for name, df in jobs(spark, odd).items()}
    count = odd.count()
    for name in ("prints", "lines", "quality", "near", "passages", "languages"):
        assert len(found[name]) == count, name
    assert sum(r.length for r in found["packing"] if r.doc_id == 0) == 1  # null text: only the closing id
    assert {r.near_documents for r in found["prints"] if r.doc_id == 0} == {4}  # the other texts without words
    near = {r.doc_id: r for r in found["near"]}
    assert near[7].component_id == 6 and near[1].n_shingles == 0 and near[8].n_shingles == 1
    assert {r.kept.doc_id: r.lang_pred for r in found["languages"]}[3] == "und"
    passages = {r.doc_id: r for r in found["passages"]}
    assert passages[4].n_hit == 1 and passages[6].contaminated and not passages[0].contaminated


def test_empty_tables_give_empty_results(spark):
    for name, df in jobs(spark, table(spark, ["x"]).limit(0)).items():
        assert df.isEmpty(), name


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(5), []
    for group in range(12):  # copies with more and more words changed
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for copy in range(14):
            changed = list(base)
            for _ in range(copy % 5):
                changed[rng.randrange(120)] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = near_duplicates.near_duplicate_components(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_passages_equal_brute_force_over_several_passes(spark):
    docs = [words(i, 300) for i in range(20)] + ["stone " + words(900, 25) + " river"]
    tests = [(str(i), words(900 + i, 25)) for i in range(5)]
    found = benchmark_passages.find_passages(
        table(spark, docs), spark.createDataFrame(tests, "item_id string, text string"), ["doc_id"], pass_bytes=100)
    windows = {tuple(t.split()[i:i + 10]) for _, t in tests for i in range(16)}
    for row in found.collect():
        text, hit = docs[row.kept.doc_id].split(), set()
        for i in range(len(text) - 9):
            hit.update(range(i, i + 10) if tuple(text[i:i + 10]) in windows else ())
        assert sum(s.stop - s.start for s in row.spans) == len(hit)
    assert found.where("kept.doc_id = 20").first().item_ids == ["0"]


def test_cached_encoder_equals_the_tokenizer():
    definition = tokens.tokenizer_json()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    texts = ["", " ", "a  b", "x \n y", "don't. stop!!", "é. “q”.", "\tq", "a\n\n\nb", "<|endoftext|>", "世界 ok", words(3, 50)]
    rng, letters = random.Random(3), [*"aBé世'.!19", *" " * 4, "\n", "\u00a0", "\t", "\u0301", "\u0120", " the", " ü"]
    texts += ["".join(rng.choices(letters[:14 if i % 2 else None], k=rng.randrange(30))) for i in range(3000)]
    ids, counts = tokens.TokenEncoder(definition).encode([t.encode() for t in texts], 2)
    for text, part in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert part.tolist() == plain.encode(text, add_special_tokens=False).ids + [2]


def test_new_pieces_go_to_the_tokenizer_together(monkeypatch):
    encoder, calls = tokens.TokenEncoder(tokens.tokenizer_json()), []
    find = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: calls.append(texts) or find(texts))
    encoder.encode([" ".join(f"x{i} word" for i in range(500)).encode()], 2)
    assert len(calls) <= 2


@pytest.mark.parametrize("ids", [[7], [0] * 3000, list(range(2500)), [1, 2, 3] * 1000 + [65535]])
def test_id_coder_round_trip_and_damage(ids):
    ids = np.array(ids, np.uint32)
    table = id_coder.frequencies(ids)
    blocks = id_coder.encode_blocks(ids, table)
    assert (id_coder.decode_blocks(blocks, len(ids), table) == ids).all()
    blocks[0] = bytes(4) + blocks[0][4:]
    with pytest.raises(ValueError):
        id_coder.decode_blocks(blocks, len(ids), table)


def test_token_files_round_trip(spark, odd, work_dir):
    token_files.write_token_files(odd, f"{work_dir}/ids")
    rows = sorted(token_files.read_token_files(spark, f"{work_dir}/ids").collect(), key=lambda r: r.start)
    assert len(rows) == odd.count()
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert next(r for r in rows if r.doc_id == 1).ids_crc32 == zlib.crc32((2).to_bytes(4, "little"))


def test_packing_places_every_id_once(spark):
    pieces = curve_packing.pack_documents(table(spark, [words(i, 50 * i) for i in range(80)])).collect()
    for key, size in (("doc_id", "doc_tokens"), ("sequence_id", None)):
        groups = {}
        for piece in pieces:
            groups.setdefault(piece[key], []).append(piece)
        for own in groups.values():
            own.sort(key=lambda p: p.start if size else p.offset)
            at = 0
            for piece in own:
                assert (piece.start if size else piece.offset) == at
                at += piece.length
            assert at == own[0][size] if size else at == 2048 or at & (at - 1) == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b) for a in range(16) for b in range(16)])
    path = grid[np.argsort(curve_packing.hilbert_keys(grid, 4))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_near_fingerprints_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    prints = [rng.getrandbits(64) - (1 << 63) for _ in range(60)]
    prints += [p ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for p in prints]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    found = {(r.query, r.fingerprint) for r in fingerprints.near_fingerprints(df, df).collect()}
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert found == {(a, b) for a in prints for b in prints if apart(a, b) <= 3}
    copies = df.unionByName(df.limit(7)).withColumn("copies", F.lit(2))
    rows = [r.fingerprint for r in copies.collect()]
    for packed in (1024, 1):  # whole keys, and keys spread over several arrays
        monkeypatch.setattr(fingerprints, "_PACKED", packed)
        counts = {r.query: r.near for r in fingerprints.count_near(df, copies).collect()}
        assert counts == {a: sum(2 for b in rows if apart(a, b) <= 3) for a in prints}


def test_bands_miss_no_more_pairs_at_lower_similarity():
    for similarity in (0.8, 0.85, 0.9):
        assert (1 - similarity**5) ** near_duplicates.band_count(similarity) <= 1e-5


def test_boilerplate_goes_and_copied_documents_stay(spark):
    texts = [f"{words(i, 30)}\nSubscribe to our letter\n{words(i + 500, 30)}" for i in range(40)]
    texts += [f"{words(9999, 40)}\n{words(9998, 40)}\n{words(9997, 40)}"] * 40
    found = {r.doc_id: r.text for r in line_spread.without_boilerplate(table(spark, texts)).collect()}
    assert all("Subscribe" not in found[i] and found[i].count("\n") == 1 for i in range(40))
    assert all(found[i] == texts[i] for i in range(40, 80))


def test_boilerplate_blocks_go_and_near_copies_stay(spark):
    footer = "\nAbout this site\n\nContact and imprint\n\nWrite to our office"
    texts = [words(i, 60) + footer for i in range(40)]
    copied = [words(i, 30) for i in range(9000, 9008)]
    texts += ["\n".join([*copied[:i % 8], copied[i % 8] + f" changed{i}", *copied[i % 8 + 1:]]) for i in range(40)]
    found = {r.doc_id: r.text for r in line_spread.without_boilerplate(table(spark, texts)).collect()}
    assert all(found[i].strip() == words(i, 60) for i in range(40))
    assert all(found[i] == texts[i] for i in range(40, 80))


def test_few_sites_make_boilerplate_but_not_of_short_lines(spark):
    texts = [f"{words(i, 60)}\nAnd.\nSubscribe to our weekly letter" for i in range(8)]
    found = line_spread.without_boilerplate(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in found} == {i: f"{words(i, 60)}\nAnd." for i in range(8)}
    rare = table(spark, texts[:4])
    assert {r.text for r in line_spread.without_boilerplate(rare).collect()} == set(texts[:4])


def test_licence_notices_are_told_apart(spark):
    texts = [words(i, 40) for i in range(60)] + ["text\nReleased under the MIT License.", "the licence of the house"]
    docs = table(spark, texts)
    found = licence_lines.find_licences(docs, licence_lines.fit_licences(docs)).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(60, "mit")]


def test_notices_in_other_words_than_the_templates(spark):
    notices = {"This project is distributed under the MIT license": "mit", "SPDX-License-Identifier: Apache-2.0 OR ISC": "apache",
               "The code is licensed under the Mozilla Public License": "mozilla", "GNU General Public License v2": "gpl",
               "Code released under the GPL, version 3 or later": "gpl", "the new BSD license": "bsd",
               "Photos are licensed under Creative Commons Attribution": "creative commons",
               "(c) 2020 Stone House. All rights reserved": "reserved", "The MIT License (MIT)": "mit"}
    others = ["He studied at MIT for a winter", "the apache of the river", "rights of the house", "a public letter"]
    docs = table(spark, [words(i, 40) for i in range(60)] + [*notices, *others])
    found = licence_lines.find_licences(docs, licence_lines.fit_licences(docs)).collect()
    assert {r.line: r.licence for r in found} == notices


def test_languages_and_quality_on_held_out_rows(spark):
    lang = {i: ("en", "xx")[i % 2] for i in range(200)}
    texts = [words(i, 60, lang[i]) for i in range(200)]
    docs = table(spark, texts, lang=lang)
    dictionaries = language_id.fit_dictionaries(docs.where("doc_id < 150"))
    found = language_id.identify_languages(docs.where("doc_id >= 150"), dictionaries, ["doc_id"]).collect()
    assert all(r.lang_pred == lang[r.kept.doc_id] for r in found)
    junk = table(spark, [t if i % 4 else t.upper().replace(" ", "!! ") for i, t in enumerate(texts)])
    labels = junk.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    model = neighbour_quality.fit_quality(junk, labels.where("doc_id < 150"))
    scores = neighbour_quality.score_quality(junk.where("doc_id >= 150"), model).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 > 0) for r in scores)


def test_page_text_is_the_article():
    weights = {"word": 0.5, "link word": 0.2, "p": -0.01, "h1": -0.01, "aside": -0.1, "li": -2.0, "": -0.5}
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
        <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><div>We use</div> cookies here</div>
        <article><h1>Big &amp; small</h1><p>One <b>bo</b>ld<br>line, 1 &lt; 2 here.<p>Second   block &copy; text.</p>
        <aside>See also</aside><p>End.</p></article><section id="comments"><p>Nice words from a reader</p></section>
        <form><p>Sign up</p></form><footer>All rights</footer>"""
    assert page_text.main_text(page, weights) == "Big & small\n\nOne bold line, 1 < 2 here.\n\nSecond block © text.\n\nEnd."
    assert page_text.main_text(None, weights) == page_text.main_text("", weights) == ""


def test_names_of_wrappers_and_headings_hide_no_article():
    weights = {"word": 0.5, "link word": 0.2, "": -0.1}
    story = "<p>A long story of many words about the river and the house beside it.</p>"
    text = page_text.main_text(story, weights)
    for names in ("layout has-sidebar", "no-sidebar", "sidebar"):
        assert page_text.main_text(f'<header>Site</header><div class="{names}">{story}</div>', weights) == text
    for start, end in (('<div class="menu">', "</div>"), ("<form>", "</form>")):
        assert page_text.main_text(f"{start}<article>{story}</article>{end}", weights) == text
    page = f"""<article>{story}<h2 id="social">Effects</h2><div class="ad-box">Buy now</div>
        <section id="related-work"><p>Others wrote too.</p></section></article>"""
    assert page_text.main_text(page, weights) == f"{text}\n\nEffects\n\nOthers wrote too."


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
    pieces = corpus_pipeline.run(spark, sf0001)
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
