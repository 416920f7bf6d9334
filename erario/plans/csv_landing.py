"""Landing the yearly ledger CSV files as the ministry publishes them.

Headers differ between files in case, order and gaps, so columns are matched
by name, ignoring case but not spaces. A file without ``finalidad`` is
rejected; a file with text where a number belongs, or with a record that does
not fit its header, fails. Neither keeps the other files from landing.

Every file is parsed once, into a Parquet table in the shared folder. The
checks and the landed rows are then read from that table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.codes import amount_lenient
from erario.schema import DECLARED_LEDGER_COLUMNS, INT_COLUMNS, LEDGER_COLUMNS, STAMP_COLUMN, ledger_type
from erario.session import scratch_path
from erario.sinks.tables import side_by_side
from erario.sources.catalog import CatalogEntry, collect_entries, ledger_catalog
from erario.sources.ledger import REQUIRED_LEDGER_COLUMN
from erario.sources.registers import CORRUPT, TextFormat, csv_reader, text_format

REPORT_SCHEMA = "ano_eje int, path string, status string, rows bigint, missing array<string>, error string"


@dataclass(frozen=True)
class CsvLanding:
    """The rows of all files that landed, with the ``file_year`` of their file, and one report row per file."""

    rows: DataFrame
    report: DataFrame


def csv_header(spark: SparkSession, path: str, form: TextFormat) -> list[str]:
    """The file's column names in lower case, in file order."""
    first = csv_reader(spark, form).option("header", "false").csv(path).first()
    names = [(name or "").removeprefix("\ufeff").lower() for name in first or []]
    repeated = sorted({name for name in names if name in LEDGER_COLUMNS and names.count(name) > 1})
    if repeated:
        raise ValueError(f"repeated columns: {', '.join(repeated)}")
    return names


def _typed(name: str, text: Column) -> Column:
    if ledger_type(name) == T.StringType():
        return text
    number = amount_lenient(text)
    return F.when(number == F.floor(number), number).try_cast("int") if name in INT_COLUMNS else number


def csv_rows(spark: SparkSession, path: str, form: TextFormat, header: list[str]) -> DataFrame:
    """The file's records with the 58 ledger columns, and in ``problem`` what is wrong with a record.

    Empty text is NULL, as are columns the file lacks; unknown columns are dropped.
    """
    fields = [f"field_{i}" for i in range(len(header))]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*fields, CORRUPT]])
    # Without pruning, the parser checks the number of fields whatever columns are used.
    records = csv_reader(spark, form).option("header", "true").option("columnPruning", "false").schema(schema).csv(path)
    texts = {name: F.nullif(F.col(field), F.lit("")) for name, field in zip(header, fields) if name in LEDGER_COLUMNS}
    columns = {name: _typed(name, text) for name, text in texts.items()}
    problems = [F.when(texts[name].isNotNull() & column.isNull(), F.concat(F.lit(f"{name} is not a number: "), texts[name]))
                for name, column in columns.items() if ledger_type(name) != T.StringType()]
    problems.append(F.concat(F.lit("a record doesn't fit the header: "), F.col(CORRUPT)))
    return records.select(*[columns.get(name, F.lit(None)).cast(ledger_type(name)).alias(name) for name in LEDGER_COLUMNS],
                          F.coalesce(*problems).alias("problem"))


def land_csv_files(spark: SparkSession, landed_files: DataFrame, as_of=None) -> CsvLanding:
    """Read each year's current ledger file from its ``path`` in the listing."""
    parsed, report = [], []
    entries: list[CatalogEntry] = collect_entries(ledger_catalog(landed_files, as_of), "ano_eje")
    missing: dict[int, list[str]] = {}
    for entry in entries:
        try:
            form = text_format(spark, entry.path)
            header = csv_header(spark, entry.path, form)
        except (PySparkException, ValueError) as error:
            report.append((entry.key, entry.path, "failed", None, None, str(error)))
            continue
        missing[entry.key] = [name for name in DECLARED_LEDGER_COLUMNS if name not in header]
        if REQUIRED_LEDGER_COLUMN not in header:
            report.append((entry.key, entry.path, "rejected", None, missing[entry.key],
                           f"the file lacks {REQUIRED_LEDGER_COLUMN}"))
            continue
        parsed.append(csv_rows(spark, entry.path, form, header).select(
            "*", F.lit(entry.version).cast("string").alias(STAMP_COLUMN), F.lit(entry.key).alias("file_year")))
    schema = T.StructType([*(T.StructField(name, ledger_type(name)) for name in LEDGER_COLUMNS),
                           *(T.StructField(name, T.StringType()) for name in ("problem", STAMP_COLUMN)),
                           T.StructField("file_year", T.IntegerType())])
    path = scratch_path(spark, "ledger-files")
    reduce(DataFrame.unionByName, parsed, spark.createDataFrame([], schema)).write.parquet(path)
    table = spark.read.schema(schema).parquet(path)
    found = {row.file_year: row for row in table.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("rows"), F.min("problem").alias("problem")).collect()}  # one row per fiscal year
    done = {row[0] for row in report}
    for entry in entries:
        if entry.key not in done:
            checked = found.get(entry.key)
            problem = checked and checked.problem
            report.append((entry.key, entry.path, "failed" if problem else "landed",
                           None if problem else checked.rows if checked else 0, missing[entry.key], problem))
    landed = [row[0] for row in report if row[2] == "landed"]
    return CsvLanding(table.where(F.col("file_year").isin(landed)).select(*LEDGER_COLUMNS, STAMP_COLUMN, "file_year"),
                      spark.createDataFrame(sorted(report, key=lambda row: row[0]), REPORT_SCHEMA))


def run_csv_landing(spark: SparkSession, landed_files: DataFrame, out_path: str, as_of=None) -> DataFrame:
    """Land the files into ``out_path``, replacing only the files of years that landed; returns the report.

    The table is partitioned by the file's year: a record with another year, or none, stays with its file.
    """
    landing = land_csv_files(spark, landed_files, as_of)
    with side_by_side(spark):
        (landing.rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_year").parquet(out_path))
    return landing.report
