"""Written intermediate tables and row slices shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from erario.session import scratch_path

# Text bytes that a Python task turns into arrays at once; a longer text is taken alone.
SLICE_BYTES = 1 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder.

    Cuts the lineage, so that neither a later read nor a lost executor repeats
    the work that made the rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` holding about ``max_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts in UTF-8; null reads as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]
