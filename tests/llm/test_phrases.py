"""Collocations against a plain count of all phrases. All texts are made up."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from erario.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, times int, size string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        rows = []
        for phrase, a in frequent.items():
            if any(100 * f >= 80 * a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                   for longer, f in frequent.items() if len(longer) > len(phrase)):
                continue
            score, _, l, r = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                 for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_texts():
    rng, rows = random.Random(4), []
    words = "the The of river stone é ÉA  x don't - garden light by".split(" ")
    passage = " ".join(rng.choices(words, k=80))
    for i in range(400):
        text = "".join(rng.choices(words, [9, 2, 8, 4, 3, 2, 1, 1, 1, 1, 1, 1, 1])[0] + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " \v", " "])
                       for _ in range(rng.randint(0, 120)))
        rows.append((passage + " " + text if i % 3 == 0 else text, [None, "en", "de", "en"][i % 4]))
    return rows + [(None, "en"), ("", "en"), (" .,\n", "fr"), ("one", None), ("z" * 300_000, "en")] + [(passage, "en")] * 50


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i % 7 or None, text, lang, "x", 1, None) for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(5)
    for min_count, top in ((30, 2000), (5, 40)):
        found = phrases.find_collocations(docs, min_count, top).collect()
        assert sorted(map(tuple, found)) == expected(rows, min_count, top)
        assert found


def test_long_phrases_are_counted_by_words_only_if_they_may_be_frequent():
    chunk = pa.RecordBatch.from_pydict({"lang": ["en"], "last": [True], "chunk": [b"one two three four five"], "times": [40], "language": [7]})
    every, none = (SimpleNamespace(value=np.full(1 << 23, bits, np.uint8)) for bits in (255, 0))
    for long, sizes in ((every, {1, 2, 3, 4}), (none, {1, 2})):
        found = phrases._count_phrases(every, long)(iter([chunk]))
        assert {size for rows in found for size in rows.column("size").to_pylist()} == sizes


def test_no_documents_give_no_collocations(spark):
    assert phrases.find_collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
