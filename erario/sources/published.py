"""Reading published CSV reports back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sinks.csv import BYTE_ORDER_MARK


def read_published(spark: SparkSession, path: str, columns: list[str] | None = None,
                   blanks_as_null: bool = True) -> DataFrame:
    """A published report as all-text columns.

    ``blanks_as_null`` reads empty fields as NULL; otherwise they stay ''.
    A leading byte-order mark is removed from the first column name.
    """
    df = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
          .option("multiLine", "true").option("inferSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    if df.columns and df.columns[0].startswith(BYTE_ORDER_MARK):
        df = df.withColumnRenamed(df.columns[0], df.columns[0][len(BYTE_ORDER_MARK):])
    if columns is not None:
        df = df.select(*columns)
    if not blanks_as_null:
        df = df.fillna("")
    return df.select(*[F.col(c).cast("string") for c in df.columns])
