"""Packs documents into training sequences along a space-filling curve.

A document's hashed token counts are projected to a few dimensions. Documents
are sorted by their place on a Hilbert curve through that space, so that the
neighbours in a sequence are alike, and laid end to end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from erario.llm.tables import text_bytes, text_slices, written
from erario.llm.tokens import token_encoder, tokenizer_json
from erario.sources.tables import Tables

SEQUENCE_TOKENS = 2048
END_ID = 1
_DIMENSIONS, _BITS = 4, 12
_SLICE = 4 << 20
_VOCABULARY = 1 << 16
_PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of non-negative integers below 2**bits."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        one = np.int64(1 << level)
        for i, axis in enumerate(axes):
            inside = (axis & one) != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & (one - 1))
            axes[0] = np.where(inside, axes[0] ^ (one - 1), axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flip) >> level & 1)
    return keys


def _curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Project each document's token counts at random, to a direction, and place it on the curve."""
    directions = np.random.default_rng(5).standard_normal((_VOCABULARY, _DIMENSIONS), dtype=np.float32)
    sums = np.add.reduceat(directions[ids % _VOCABULARY], np.cumsum(counts) - counts, axis=0)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(((sums + 1) / 2 * ((1 << _BITS) - 1)).astype(np.int64))


def _tokenized(definition: str, end: int):
    """A task that gives each document's curve key and ids (16 bits each where they fit)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(definition)
        for batch in batches:
            for rows in text_slices(batch, "text", _SLICE):
                ids, counts = encoder.encode(text_bytes(rows, "text"), end)
                stops = np.cumsum(counts)
                short = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(_curve_keys(ids, counts)), pa.array(counts.astype(np.int64)),
                     pa.array([short[a:b].tobytes() for a, b in zip(stops - counts, stops)], pa.binary())],
                    ["doc_id", "place", "tokens", "ids"])
    return encode


class _Sequences:
    """Lays documents end to end and cuts full sequences off."""

    def __init__(self, size: int, first_id: int):
        self._size, self._next = size, first_id
        self._held: list[tuple] = []
        self._tokens = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, start: int = 0) -> None:
        """Append a document's ids (4 bytes each)."""
        total = len(ids) // 4
        while start < total:
            length = min(total - start, self._size - self._tokens)
            self._held.append((doc_id, start, length, ids, total))
            self._tokens, start = self._tokens + length, start + length
            if self._tokens == self._size:
                self._emit(self._size)

    def _emit(self, size: int) -> None:
        offset = 0
        while offset < size:
            doc_id, start, length, ids, total = self._held.pop(0)
            taken = min(length, size - offset)
            self.pieces.append((doc_id, start, taken, zlib.crc32(memoryview(ids)[4 * start:4 * (start + taken)]),
                                total, self._next, offset))
            if taken < length:
                self._held.insert(0, (doc_id, start + taken, length - taken, ids, total))
            offset += taken
        self._tokens, self._next = self._tokens - size, self._next + 1

    def finish(self) -> None:
        """Cut the rest to powers of two, which need no padding."""
        while self._tokens:
            self._emit(1 << (self._tokens.bit_length() - 1))


def _packed(size: int):
    """A task that packs its stretch of the curve."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _PIECES.split(", ")]
        sequences = _Sequences(size, TaskContext.get().partitionId() << 40)

        def done() -> pa.RecordBatch:
            pieces, sequences.pieces = sequences.pieces, []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], names)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, tokens = batch.column("ids")[i].as_py(), batch.column("tokens")[i].as_py()
                if len(ids) < 4 * tokens:
                    ids = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                sequences.add(batch.column("doc_id")[i].as_py(), ids)
            if sequences.pieces:
                yield done()
        sequences.finish()
        if sequences.pieces:
            yield done()
    return pack


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, end: int = END_ID,
                   tokenizer_folder: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of ``size`` token ids.

    Each document is its text's ids and then ``end``; null text is empty. A
    piece is ``length`` ids from ``start`` on, at ``offset`` in its sequence,
    with the CRC-32 of its ids (little-endian, 32 bits each). Every id lies in
    exactly one piece. Each task fills its sequences to the brim; the rest of
    its ids, less than one sequence, is cut to powers of two, so that no
    sequence needs padding. Repeated rows are packed once each.
    """
    tokens = written(docs.select("doc_id", "text").mapInArrow(
        _tokenized(tokenizer_json(tokenizer_folder), end), "doc_id bigint, place bigint, tokens bigint, ids binary"),
        "token-ids")
    return (tokens.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids")
            .mapInArrow(_packed(size), _PIECES))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(Tables(spark, tables_dir).read("documents"))
