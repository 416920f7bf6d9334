"""Project registers: catalogued register files and their rows.

Register rows are all text, as published. Each register dataset is read from
its latest landed file by the as-of instant; rows of older files never appear.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.schema import REGISTER_COLUMNS
from erario.sources.catalog import CatalogEntry, collect_entries, register_catalog

REQUIRED_REGISTER_COLUMN = "codigo_unico"
# Holds the line of a row whose fields don't fit the header.
CORRUPT = "_corrupt_record"


class Registers:
    """Register rows bound to the catalog of each register's latest file."""

    def __init__(self, inversiones: DataFrame, landed_files: DataFrame, as_of=None):
        self.rows = inversiones
        self.known = landed_files.where("dataset != 'gasto'").select("dataset").distinct()
        self.catalog = register_catalog(landed_files, as_of)
        self.entries: list[CatalogEntry] = collect_entries(self.catalog, "dataset", trim_names=True)

    def datasets(self) -> list[str]:
        return [e.key for e in self.entries]

    def entry(self, dataset: str) -> CatalogEntry | None:
        return next((e for e in self.entries if e.key == dataset), None)

    def latest_rows(self, datasets=None) -> DataFrame:
        """Rows of each register's latest file, tagged with dataset and version."""
        chosen = [e for e in self.entries if datasets is None or e.key in set(datasets)]
        ids = [e.file_id for e in chosen]
        rows = self.rows.where(F.col("file_id").isin(ids)) if ids else self.rows.where(F.lit(False))
        return rows.select(_by_file(chosen, "key").alias("dataset"), *REGISTER_COLUMNS,
                           "file_id", _by_file(chosen, "version").alias("version"))


def _by_file(entries: list[CatalogEntry], attr: str) -> Column:
    expr = None
    for e in entries:
        cond = F.col("file_id") == F.lit(e.file_id)
        value = F.lit(getattr(e, attr))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


@dataclass(frozen=True)
class TextFormat:
    """How a register file is written."""

    charset: str
    multi_line: bool


def text_format(spark: SparkSession, path: str) -> TextFormat:
    """UTF-8 when every line is valid UTF-8, else ISO-8859-1; multi-line when a line leaves a quote open.

    One row comes back from a check on the cluster. Reading Latin-1 text as
    UTF-8 wouldn't fail but silently put U+FFFD for each accented letter.
    """
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    found = spark.read.text(path).agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
                                      F.bool_or(quotes % 2 == 1).alias("open")).first()
    return TextFormat("ISO-8859-1" if found.utf8 is False else "UTF-8", bool(found.open))


def csv_reader(spark: SparkSession, form: TextFormat) -> DataFrameReader:
    """A reader that keeps every field's text as it stands in the file."""
    return (spark.read.option("encoding", form.charset).option("multiLine", form.multi_line)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").option("inferSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))


def read_register_csv(spark: SparkSession, path: str, form: TextFormat | None = None) -> DataFrame:
    """A register file or folder of files as text, with trimmed header names.

    Short rows are padded with NULLs. The whole line of every row with too few
    or too many fields also stands in ``_corrupt_record``, so nothing is lost.
    """
    reader = csv_reader(spark, form or text_format(spark, path)).option("header", "true")
    names = [name.strip() for name in reader.csv(path).columns]
    return reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in [*names, CORRUPT]])).csv(path)


def scan_text_tolerant(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read register files, each in its own charset, as all-text rows with their path."""
    out = None
    for path in paths:
        form = text_format(spark, path)
        frame = read_register_csv(spark, path, form).select(
            F.lit(path).alias("source_path"), F.lit(form.charset).alias("charset"), "*")
        out = frame if out is None else out.unionByName(frame, allowMissingColumns=True)
    return out
