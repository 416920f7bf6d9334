"""The source catalog: which landed file each fiscal year is read from.

Each fiscal year may have several landed ledger files: older versions of the
same variant and other variants. The catalog keeps, per year, the file of the
best variant (daily, then monthly, then the plain yearly file), among those the
latest version, then the highest file id, considering only files landed by the
as-of instant. Registers are catalogued the same way: the latest file of each
register dataset.

The catalog is tiny (one row per fiscal year or register), so jobs read it
once on the driver and turn it into literal filters on the ledger scan: the
``file_id IN (...)`` predicate reaches the Parquet reader and skips superseded
files' row groups, and no join on the heavily skewed file id is needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.calendar import as_of_literal, parse_as_of, version_text

# Ledger file variants in order of preference.
VARIANT_PREFERENCE = ["Gasto-Diario", "Gasto-Mensual", "Gasto"]
DAILY_ONLY = ["Gasto-Diario"]
LEDGER_DATASET = "gasto"


def _variant_rank(variants: list[str]):
    rank = None
    for position, name in enumerate(variants):
        rank = (F.when(F.col("variant") == name, F.lit(position)) if rank is None
                else rank.when(F.col("variant") == name, F.lit(position)))
    return rank


def ledger_catalog(landed_files: DataFrame, as_of: dt.datetime | None = None,
                   variants: list[str] | None = None) -> DataFrame:
    """One row per fiscal year: the chosen file, its variant, path, version and header."""
    variants = variants or VARIANT_PREFERENCE
    files = (landed_files
             .where((F.col("dataset") == LEDGER_DATASET)
                    & (F.col("modified_at") <= as_of_literal(parse_as_of(as_of)))
                    & F.col("ano_eje").isNotNull())
             .withColumn("_rank", _variant_rank(variants))
             .where(F.col("_rank").isNotNull()))
    # Best file per year: lowest variant rank, then newest version, then highest id.
    order = F.struct(-F.col("_rank"), F.col("modified_at"), F.col("file_id"))
    chosen = F.max_by(F.struct("file_id", "variant", "path", "modified_at", "header"), order)
    return (files.groupBy("ano_eje").agg(chosen.alias("f"))
            .select("ano_eje", "f.file_id", "f.variant", "f.path",
                    version_text(F.col("f.modified_at")).alias("version"),
                    F.col("f.modified_at").alias("modified_at"), "f.header"))


def chosen_over_time(landed_files: DataFrame) -> DataFrame:
    """Every file the catalog chose for a year at some time, with the file it replaced (NULL for the first)."""
    order = F.struct((-_variant_rank(VARIANT_PREFERENCE)).alias("preference"), "modified_at", "file_id")
    by_year = Window.partitionBy("ano_eje")
    chosen = (landed_files.where((F.col("dataset") == LEDGER_DATASET) & F.col("ano_eje").isNotNull()
                                 & F.col("variant").isin(VARIANT_PREFERENCE))
              .select("ano_eje", F.max(order).over(by_year.orderBy("modified_at")).alias("best")).distinct())
    return chosen.select("ano_eje", F.lag("best.file_id").over(by_year.orderBy("best")).alias("previous_file_id"),
                         F.col("best.file_id").alias("file_id"))


def preferred_periods(landed_files: DataFrame) -> DataFrame:
    """Every file the catalog chose for a year at some time: ``since`` when, and ``until`` another was (NULL for the last)."""
    order = F.struct((-_variant_rank(VARIANT_PREFERENCE)).alias("preference"), "modified_at", "file_id")
    by_year = Window.partitionBy("ano_eje")
    chosen = (landed_files.where((F.col("dataset") == LEDGER_DATASET) & F.col("ano_eje").isNotNull()
                                 & F.col("variant").isin(VARIANT_PREFERENCE))
              .select("ano_eje", "modified_at", F.max(order).over(by_year.orderBy("modified_at")).alias("best"))
              .groupBy("ano_eje", "best").agg(F.min("modified_at").alias("since")))
    return chosen.select("ano_eje", F.col("best.file_id").alias("file_id"), "since",
                         F.lead("since").over(by_year.orderBy("since")).alias("until"))


def source_catalog(landed_files: DataFrame, as_of: dt.datetime | None = None,
                   variants: list[str] | None = None) -> DataFrame:
    """The published catalog: ano_eje, file_id, variant, path, version."""
    return ledger_catalog(landed_files, as_of, variants).select(
        "ano_eje", "file_id", "variant", "path", "version")


def register_catalog(landed_files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per register dataset: its latest file landed by the as-of instant."""
    latest = F.max_by(F.struct("file_id", "path", "modified_at", "header"),
                      F.struct("modified_at", "file_id"))
    return (landed_files
            .where((F.col("dataset") != LEDGER_DATASET)
                   & (F.col("modified_at") <= as_of_literal(parse_as_of(as_of))))
            .groupBy("dataset").agg(latest.alias("f"))
            .select("dataset", "f.file_id", "f.path",
                    version_text(F.col("f.modified_at")).alias("version"),
                    F.col("f.modified_at").alias("modified_at"), "f.header"))


@dataclass(frozen=True)
class CatalogEntry:
    """One catalogued file, as seen by the driver when planning a scan."""

    key: object            # fiscal year (ledger) or dataset name (register)
    file_id: int
    path: str
    version: str
    columns: frozenset     # header names, lower-cased, spaces kept
    variant: str | None = None

    def has(self, column: str) -> bool:
        return column in self.columns


def collect_entries(catalog: DataFrame, key: str, trim_names: bool = False) -> list[CatalogEntry]:
    """Bring a catalog to the driver; it holds one row per year or register.

    Header names are compared ignoring case; ``trim_names`` also ignores
    surrounding spaces (register headers), ledger headers keep them.
    """
    rows = [r.asDict() for r in catalog.collect()]

    def names(header):
        cleaned = (h.strip() if trim_names else h for h in (header or []) if h is not None)
        return frozenset(h.lower() for h in cleaned)

    return [CatalogEntry(key=r[key], file_id=r["file_id"], path=r["path"], version=r["version"],
                         columns=names(r["header"]), variant=r.get("variant"))
            for r in sorted(rows, key=lambda r: r[key])]


# Reference SQL (DuckDB dialect) of the catalog at the default as-of instant,
# used by the tests as an independent statement of the selection rule.
SOURCE_CATALOG_SQL = """
SELECT ano_eje, file_id, variant, path, header,
       strftime(make_timestamp(epoch_us(modified_at) - 18000000000), '%Y-%m-%d %H:%M:%S') AS version
FROM landed_files
WHERE dataset = 'gasto' AND ano_eje IS NOT NULL
  AND variant IN ('Gasto-Diario', 'Gasto-Mensual', 'Gasto')
  AND modified_at <= TIMESTAMPTZ '2026-11-28 23:59:59-05:00'
QUALIFY row_number() OVER (
    PARTITION BY ano_eje
    ORDER BY CASE variant WHEN 'Gasto-Diario' THEN 0 WHEN 'Gasto-Mensual' THEN 1 ELSE 2 END,
             modified_at DESC, file_id DESC) = 1
"""

# The published catalog columns.
SOURCE_CATALOG_REPORT_SQL = f"SELECT ano_eje, file_id, variant, path, version FROM ({SOURCE_CATALOG_SQL})"

# The catalog restricted to daily files (the live summaries and the current watch-list).
DAILY_CATALOG_SQL = SOURCE_CATALOG_SQL.replace(
    "variant IN ('Gasto-Diario', 'Gasto-Mensual', 'Gasto')", "variant = 'Gasto-Diario'")

# Latest file of each register at the default as-of instant.
REGISTER_CATALOG_SQL = """
SELECT dataset, file_id, header,
       strftime(make_timestamp(epoch_us(modified_at) - 18000000000), '%Y-%m-%d %H:%M:%S') AS version
FROM landed_files
WHERE dataset <> 'gasto' AND modified_at <= TIMESTAMPTZ '2026-11-28 23:59:59-05:00'
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY modified_at DESC, file_id DESC) = 1
"""
