"""Packing into the fewest sequences, against an exhaustive search and the plain tokenizer. All texts are made up."""

import functools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from erario.llm import bin_completion, full_sequences, tokens

SCHEMA = "doc_id bigint, text string, sequence_id string, length string, part int"
SPACES = [" ", "  ", "\n", "\n\n", "\t", " ", "  ", "  ", "　", "\x1c", "\u0085"]


def fewest_bins(lengths, size):
    @functools.cache
    def need(left):
        """Bins for the pieces left, filling the largest piece's bin in every possible way."""
        if not left:
            return 0
        best = len(left)
        for mask in range(1 << (len(left) - 1)):
            held = [left[0], *(n for i, n in enumerate(left[1:]) if mask >> i & 1)]
            if sum(held) <= size:
                best = min(best, 1 + need(tuple(n for i, n in enumerate(left[1:]) if not mask >> i & 1)))
        return best
    return need(tuple(sorted(lengths, reverse=True)))


def check_plan(plan, counts):
    size, held = len(counts) - 1, np.zeros(len(counts), dtype=np.int64)
    for filling, times in plan:
        assert times > 0 and sum(length * number for length, number in filling.items()) <= size
        for length, number in filling.items():
            held[length] += number * times
    assert (held == counts).all()


def test_plans_use_the_fewest_bins():
    rng = random.Random(3)
    for _ in range(120):
        size = rng.randint(8, 40)
        lengths = [rng.randint(1, size) for _ in range(rng.randint(1, 9))]
        counts = np.bincount(lengths, minlength=size + 1)
        plan = bin_completion.plan_bins(counts)
        check_plan(plan, counts)
        fewest = fewest_bins(lengths, size)
        assert bin_completion.least_bins(counts) <= fewest == sum(times for _, times in plan), lengths


def test_the_search_beats_best_fit():
    # Best fit takes 7+3, 6+4, 5+4, 4+3+2 and 2.
    counts = np.bincount([7, 6, 5, 4, 4, 4, 3, 3, 2, 2], minlength=11) * 1000
    plan = bin_completion.plan_bins(counts)
    check_plan(plan, counts)
    assert sum(times for _, times in plan) == 4000


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["stone", "Don't", "l'été", "ÉCOLE", "x2y", "1999", "...", "a.b,c", "ΟΔΟΣ", "éa", "́", "<|endoftext|>", "日本語", "we'll!", "😀"]
    mixed = ["".join(rng.choice(words) + rng.choice(SPACES) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    return [None, "", " ", " \n a", "word " * 5000, "stone " * 2047, "stone " * 2048, *mixed]


def test_pieces_hold_the_tokenizer_ids_of_whole_documents(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "x", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)] * 2, SCHEMA)
    pieces = full_sequences.fill_sequences(docs).collect()
    tokenizer = Tokenizer.from_str(tokens.tokenizer_json(name=full_sequences.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    found, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        found[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = range(0, len(ids), 2048)
        assert sorted((p.piece, p.start, p.length, p.ids_crc32) for p in found[doc_id]) == [
            (i, a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048])) for i, a in enumerate(cuts)], text
    assert len(found[None]) == 2
    for held in sequences.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 2048
    assert len(sequences) == -(-sum(p.length for p in pieces) // 2048)


def test_an_empty_table_gives_no_pieces(spark):
    assert full_sequences.fill_sequences(spark.createDataFrame([], SCHEMA)).isEmpty()
