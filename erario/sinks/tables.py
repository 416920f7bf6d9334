"""Year-partitioned Parquet tables: checked appends and upserts by year.

Tables are partitioned by a copy of the year (``_ano``) so that data files
keep ``ano_eje`` in its published position. Writes use dynamic partition
overwrite: only the years present in the new rows are replaced, so a rerun
after a stop rewrites the same partitions instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "_ano"
# Files that a task writes side by side; only rows of further partitions are sorted first.
OPEN_FILES = 40
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class ColumnMismatch(ValueError):
    """The new rows' column names or order differ from the stored table's."""


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes within keep a file open for each partition.

    By default a task sorts its rows by partition first, which holds them all
    uncompressed in memory: for ledger rows many times the size of their file.
    """
    before = spark.conf.get(_OPEN_FILES_SETTING, None)
    spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES_SETTING)
        else:
            spark.conf.set(_OPEN_FILES_SETTING, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table in its published column order, or None when absent."""
    return spark.read.parquet(path).drop(PARTITION) if path_exists(spark, path) else None


def write_years(new_rows: DataFrame, path: str, year: str = "ano_eje") -> None:
    """Replace the stored partitions of the years present in ``new_rows``; keep the rest."""
    (new_rows.withColumn(PARTITION, F.col(year))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def check_columns(spark: SparkSession, new_rows: DataFrame, path: str) -> None:
    """Raise when a table stands at ``path`` with other column names or another order."""
    stored = read_table(spark, path)
    if stored is not None and stored.columns != new_rows.columns:
        raise ColumnMismatch(f"stored columns {stored.columns} differ from new {new_rows.columns}")


def append_checked(spark: SparkSession, new_rows: DataFrame, path: str, year: str = "ano_eje") -> None:
    """Append years to a history only when the column names and order match.

    A year already stored is replaced rather than duplicated; a mismatch
    raises before anything is written.
    """
    check_columns(spark, new_rows, path)
    write_years(new_rows, path, year)


def replace_years(spark: SparkSession, new_rows: DataFrame, path: str, year: str = "ano_eje") -> None:
    """Upsert by year: years present in ``new_rows`` are replaced, others kept.

    An empty batch leaves the stored table untouched.
    """
    write_years(new_rows, path, year)
