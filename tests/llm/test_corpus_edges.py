"""Rare white space, broken pages and unlabelled documents. All texts are made up."""

import random
import time
import zlib

import numpy as np
from tokenizers import Tokenizer

from erario.llm import curve_packing, language_id, page_text, token_files, tokens

SPACES = [" ", " ", " ", "\n", "  ", "\n\n", "\t", " ", "  ", " ", "　", "\x0b", "\x1c", "\x85", "\r\n"]


def spaced_texts():
    rng, words = random.Random(1), ["10", "km,", "Next", "line.", "état", "a-b", "(x)", "it's", "7%"]
    texts = ["".join(rng.choice(words) + rng.choice(SPACES) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    return ["10 km, 5 kg\n\n Next line", None, "", " ", "\n", "a ", " a", *texts]


def test_ids_equal_the_tokenizer_for_any_white_space(spark):
    texts = spaced_texts()
    plain = Tokenizer.from_str(tokens.tokenizer_json())
    plain.encode_special_tokens = True
    ids = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = f"{spark.sparkContext.getCheckpointDir()}/token-edges"
    token_files.write_token_files(docs, path)
    read = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, path).collect()}
    assert read == {i: (len(own) + 1, zlib.crc32(np.array([*own, 2], "<u4"))) for i, own in enumerate(ids)}
    for piece in curve_packing.pack_documents(docs).collect():
        held = np.array([*ids[piece.doc_id], 1], "<u4")
        assert piece.doc_tokens == len(held)
        assert piece.ids_crc32 == zlib.crc32(held[piece.start:piece.start + piece.length])


def test_broken_pages_are_read_in_one_pass():
    began = time.process_time()
    for broken in ("<a ", "<a \"", "<a '\"", "<", "<!--", "<p class=\"ad\">", "<a 'x\">"):
        page_text.read_page(broken * (1_000_000 // len(broken)))
        page_text.read_page(broken * (1_000_000 // len(broken)) + ">")
    assert time.process_time() - began < 60


def test_comments_adverts_and_open_comments_are_left_out():
    story = "".join(f"<p>{'Some words of the story stand here. ' * 3}</p>" for _ in range(4))
    text = page_text.main_text(f"<article>{story}</article>", page_text._DEFAULTS)
    assert text.count("story") == 12
    for beside in ('<div class="reader-comments">Nice one</div>', '<div class="user-comments">Nice one</div>', '<p class="ad">Buy now<p>'):
        assert page_text.main_text(f"<article>{beside}{story}{beside}</article>", page_text._DEFAULTS) == text, beside
    assert page_text.main_text("<!-- hidden words " + story, page_text._DEFAULTS) == ""


def test_languages_without_letters_or_labels(spark):
    coders = language_id._coders({"en": b"the river and the stone", "xx": b"lu ka mi tuna"})
    assert [language_id._best(text, coders)[0] for text in ("²", "½ 12", "", None)] == ["und"] * 4
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language_id.with_known_language(docs).count() == 2
    short = spark.createDataFrame([(i, "short one", "en") for i in range(3)], "doc_id long, text string, lang string")
    assert language_id.fit_dictionaries(short) == {"en": b"short one"}
