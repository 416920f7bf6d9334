"""Writes the token ids of a corpus to compressed binary files and reads them back.

The files are Parquet files of segments. A segment holds whole documents in
ascending doc_id order: their ids and lengths, the order-0 frequencies, and
independently readable blocks of coded ids (see ``id_coder``). Parquet gives
committed writes and splittable reads on any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.id_coder import decode_blocks, encode_blocks, frequencies
from erario.llm.tables import text_bytes, text_slices
from erario.llm.tokens import token_encoder, tokenizer_json
from erario.session import scratch_path
from erario.sources.tables import Tables

END_ID = 2
# Ids after which a segment is closed; a longer document gets a longer segment.
SEGMENT_IDS = 4 << 20
_SLICE = 4 << 20
_SEGMENT = pa.schema([("part", pa.int64()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), ("frequencies", pa.binary()),
                      ("blocks", pa.list_(pa.binary()))])


def _segments(definition: str, end: int):
    """A task that writes its range of documents as segments."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_encoder(definition), TaskContext.get().partitionId()
        first, doc_ids, lengths, held = 0, [], [], []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            table = frequencies(ids)
            row = [part, first, doc_ids, lengths, zlib.compress(table.astype("<u4").tobytes()),
                   encode_blocks(ids, table)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT)], schema=_SEGMENT)
        for batch in batches:
            for rows in text_slices(batch, "text", _SLICE):
                ids, counts = encoder.encode(text_bytes(rows, "text"), end)
                doc_ids, lengths = doc_ids + rows.column("doc_id").to_pylist(), lengths + counts.tolist()
                held.append(ids)
                if sum(map(len, held)) >= SEGMENT_IDS:
                    yield segment()
                    first, doc_ids, lengths, held = first + sum(lengths), [], [], []
        if held:
            yield segment()
    return encode


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read segments: each document's place, number of ids and checksum."""
    for batch in batches:
        for row in range(batch.num_rows):
            part, first, doc_ids, lengths, packed, blocks = (
                batch.column(f.name)[row].as_py() for f in _SEGMENT)
            lengths = np.array(lengths, np.int64)
            table = np.frombuffer(zlib.decompress(packed), "<u4")
            ids = memoryview(decode_blocks(blocks, int(lengths.sum()), table)).cast("B")
            stops = np.cumsum(lengths)
            starts = stops - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(doc_ids), pa.int64()), pa.array(doc_ids, pa.int64()),
                 pa.array(first + starts), pa.array(lengths),
                 pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist())], pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, path: str, end: int = END_ID, tokenizer_folder: str | None = None) -> None:
    """Write every document's ids and ``end`` to ``path``, in ascending doc_id order.

    Null text is empty. Repeated rows are written once each; rows without
    doc_id come first.
    """
    schema = ("part bigint, first_id bigint, doc_ids array<bigint>, lengths array<bigint>, "
              "frequencies binary, blocks array<binary>")
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_segments(tokenizer_json(tokenizer_folder), end), schema)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32`` from the files."""
    segments = spark.read.parquet(path)
    totals = segments.groupBy("part").agg(
        F.sum(F.expr("aggregate(lengths, 0L, (n, x) -> n + x)")).alias("ids"))  # one row per written range
    bases = totals.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("base"))
    return segments.mapInArrow(
        _documents, "part bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint").join(
        F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"),
                                           "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids and read the files back."""
    path = scratch_path(spark, "token-files")
    write_token_files(Tables(spark, tables_dir).read("documents"), path)
    return read_token_files(spark, path)
