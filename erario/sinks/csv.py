"""Published CSV reports.

Reports are written as a folder of CSV part files with a header line, NULL
as an empty field, text written as is (no trimming), and amounts in plain
decimal notation (Spark's default double text uses scientific notation for
large values, which report tools misread).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\ufeff"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def plain_number(column) -> F.Column:
    """A double as plain decimal text with all its digits ('12345678.9', never '1.23456789E7')."""
    text = F.col(column).cast("string").cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")
    return F.when(F.col(column).isNotNull(), trimmed)


def as_report_text(df: DataFrame) -> DataFrame:
    """Every column rendered as report text, in the same order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Overwrite ``path`` with the report as CSV.

    With ``byte_order_mark`` the first header name carries U+FEFF, so every
    part file starts with the UTF-8 byte-order mark that spreadsheet tools use
    to detect the encoding.
    """
    out = as_report_text(df)
    if byte_order_mark and out.columns:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    writer = out.write.mode("overwrite")
    for key, value in _CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
