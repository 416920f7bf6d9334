"""Packs documents into as few training sequences as it can, cutting only those longer than a sequence.

The plan depends on how many pieces of each length there are, and so does its
size. Pieces of one length are numbered across all tasks; a piece's number
says which of the plan's places it takes.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.bin_completion import Filling, plan_bins
from erario.llm.tables import written
from erario.llm.word_tokens import word_encoder
from erario.llm.tokens import tokenizer_json
from erario.sources.tables import Tables

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
_CUT = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                  ("ids_crc32", pa.int64()), ("part", pa.int32()), ("number", pa.int64())])
_PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def _cut(definition: str, size: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that cuts documents into pieces and numbers its pieces of each length from 0."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = word_encoder(definition), TaskContext.get().partitionId(), Counter()
        closing = end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encode(text.as_py() or "") + closing)
                for piece, start in enumerate(range(0, len(ids) // 4, size)):
                    held = ids[4 * start:4 * (start + size)]
                    length = len(held) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(held), part, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _CUT)], schema=_CUT)
    return cut


class _Places:
    """The places of a plan, looked up by a piece's length and its number among those of that length."""

    def __init__(self, plan: list[Filling]):
        rows, taken, first = [], Counter(), 0
        for filling, times in plan:
            offset = 0
            for length, number in filling.items():
                rows.append((length, taken[length], number, first, offset))
                taken[length] += number * times
                offset += length * number
            first += times
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self._lengths, self._from, self._each, self._sequence, self._offset = table.T.copy()

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each piece's sequence and its offset there."""
        sequences, offsets = np.empty_like(numbers), np.empty_like(numbers)
        for length in np.unique(lengths):
            which = np.flatnonzero(lengths == length)
            a, b = np.searchsorted(self._lengths, [length, length + 1])
            at = a + np.searchsorted(self._from[a:b], numbers[which], "right") - 1
            bins, beside = np.divmod(numbers[which] - self._from[at], self._each[at])
            sequences[which] = self._sequence[at] + bins
            offsets[which] = self._offset[at] + beside * length
        return sequences, offsets


def _placed(places: _Places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that puts its pieces where the plan wants them."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *map(pa.array, found)], [*batch.schema.names[:5], "sequence_id", "offset"])
    return place


def fill_sequences(docs: DataFrame, size: int = SEQUENCE_TOKENS, end: int = END_ID,
                   tokenizer_folder: str | None = None) -> DataFrame:
    """The pieces of all documents in as few sequences of ``size`` token ids as the plan needs.

    Each document is its text's ids and then ``end``; null text is empty. Only
    a document of more than ``size`` ids is cut, into pieces of ``size`` and a
    rest. A piece is ``length`` ids from ``start`` on, at ``offset`` in its
    sequence, with the CRC-32 of its ids (little-endian, 32 bits each). Only
    the ends of sequences are empty. Repeated rows and rows without ``doc_id``
    are packed once each; an empty table gives no pieces.
    """
    definition = tokenizer_json(tokenizer_folder, TOKENIZER_FILE)
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        _cut(definition, size, end),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, number bigint"), "cut-pieces")
    tallies = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, number in tallies.groupBy("length").agg(F.sum("pieces")).collect():  # one row per length up to size
        counts[length] = number
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    numbered = pieces.join(tallies.select("length", "part", before.alias("before")), ["length", "part"]).select(
        *_CUT.names[:5], (F.col("number") + F.col("before")).alias("number"))
    return numbered.mapInArrow(_placed(_Places(plan_bins(counts))), _PLACED)


def filled_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences as possible."""
    return fill_sequences(Tables(spark, tables_dir).read("documents"))
