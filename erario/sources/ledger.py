"""Conformed reads of the spending ledger.

``Ledger`` binds the ledger rows to the source catalog. Its ``current`` scan
keeps, for each fiscal year, only the rows of that year's chosen file (both
the row's year and its file must match), and blanks every column the file's
header does not carry (header names compared ignoring case, spaces
significant), so the rows read the same whatever each file's header looked
like. Files lacking a required column can be rejected whole.

Everything is a narrow projection over one scan: the catalog becomes
literal predicates and CASE expressions, so the plan has no join and no
shuffle, and the ``file_id IN (...)`` filter is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.calendar import parse_as_of
from erario.schema import LEDGER_COLUMNS, STAMP_COLUMN, ledger_type
from erario.sources.catalog import (
    SOURCE_CATALOG_SQL, CatalogEntry, collect_entries, ledger_catalog,
)
from erario.sources.tables import Tables

REQUIRED_LEDGER_COLUMN = "finalidad"


class Ledger:
    """Ledger rows plus the catalog of each year's current file."""

    def __init__(self, gasto: DataFrame, landed_files: DataFrame,
                 as_of: dt.datetime | str | None = None, variants: list[str] | None = None):
        self.gasto = gasto
        self.landed_files = landed_files
        self.as_of = parse_as_of(as_of)
        self.catalog = ledger_catalog(landed_files, self.as_of, variants)
        self.entries: list[CatalogEntry] = collect_entries(self.catalog, "ano_eje")

    @classmethod
    def open(cls, spark: SparkSession, root: str, as_of=None, variants=None) -> "Ledger":
        tables = Tables(spark, root)
        return cls(tables.gasto(), tables.landed_files(), as_of, variants)

    # -- catalog views -------------------------------------------------------
    def years(self) -> list[int]:
        return [e.key for e in self.entries]

    def entry(self, year: int) -> CatalogEntry | None:
        return next((e for e in self.entries if e.key == year), None)

    def select_entries(self, years: Iterable[int] | None = None,
                       require: Iterable[str] = ()) -> tuple[list[CatalogEntry], list[CatalogEntry]]:
        """(accepted, rejected) entries for the given years; rejected lack a required column."""
        wanted = None if years is None else set(years)
        chosen = [e for e in self.entries if wanted is None or e.key in wanted]
        required = list(require)
        accepted = [e for e in chosen if all(e.has(c) for c in required)]
        rejected = [e for e in chosen if not all(e.has(c) for c in required)]
        return accepted, rejected

    # -- row scans -----------------------------------------------------------
    def current(self, years: Iterable[int] | None = None, require: Iterable[str] = (),
                keep_file_id: bool = False, stamp: bool = False) -> DataFrame:
        """Current rows of the chosen years, with the 58 ledger columns.

        ``require`` rejects files lacking any of those columns; ``stamp`` adds
        the file's version text as the last column; ``keep_file_id`` keeps the
        landed file id (needed for per-file header checks).
        """
        accepted, _ = self.select_entries(years, require)
        return conform(self.gasto, accepted, keep_file_id=keep_file_id, stamp=stamp)

    def has_column(self, column: str) -> Column:
        """Per-row test: does this row's file header carry ``column``? Needs file_id."""
        return header_test(self.entries)(column)


def header_test(entries: list[CatalogEntry]):
    """A per-row header test over the given files: column name -> boolean Column."""
    def has(column: str) -> Column:
        lacking = [e.file_id for e in entries if not e.has(column)]
        return ~F.col("file_id").isin(lacking) if lacking else F.lit(True)
    return has


def conform(gasto: DataFrame, entries: list[CatalogEntry], keep_file_id: bool = False,
            stamp: bool = False) -> DataFrame:
    """Rows of the catalogued files only, blanking columns each file's header lacks."""
    file_col, year_col = F.col("file_id"), F.col("ano_eje")
    if entries:
        ids = [e.file_id for e in entries]
        same_year = None
        for e in entries:
            cond = (file_col == F.lit(e.file_id)) & (year_col == F.lit(e.key))
            same_year = cond if same_year is None else same_year | cond
        rows = gasto.where(file_col.isin(ids) & same_year)
    else:
        rows = gasto.where(F.lit(False))

    projection = []
    for name in LEDGER_COLUMNS:
        lacking = [e.file_id for e in entries if not e.has(name)]
        column = F.col(name)
        if lacking:
            column = F.when(file_col.isin(lacking), F.lit(None).cast(ledger_type(name))).otherwise(column)
        projection.append(column.cast(ledger_type(name)).alias(name))
    if keep_file_id:
        projection.append(file_col)
    if stamp:
        projection.append(version_by_file(entries).alias(STAMP_COLUMN))
    return rows.select(*projection)


def version_by_file(entries: list[CatalogEntry]) -> Column:
    """The version text of each row's file, as a CASE over the catalogued files."""
    expr = None
    for e in entries:
        cond = F.col("file_id") == F.lit(e.file_id)
        expr = F.when(cond, F.lit(e.version)) if expr is None else expr.when(cond, F.lit(e.version))
    return expr if expr is not None else F.lit(None).cast("string")


# Reference SQL (DuckDB dialect): the current ledger rows at the default as-of
# instant, as a CTE prefix. ``current_rows`` keeps gasto rows whose year and
# file match the catalog, with the file's header (``_header``, lower-cased)
# and version (``_version``); ``catalog`` is the chosen file per year.
CURRENT_ROWS_CTE = f"""
WITH catalog AS ({SOURCE_CATALOG_SQL}),
current_rows AS (
    SELECT g.*, list_transform(c.header, lambda h: lower(h)) AS _header, c.version AS _version
    FROM gasto g JOIN catalog c ON g.file_id = c.file_id AND g.ano_eje = c.ano_eje
)
"""

# The ledger columns as a SQL select list.
LEDGER_COLUMNS_SQL = ", ".join(LEDGER_COLUMNS)

# The ledger columns with those absent from the row's file header blanked.
CONFORMED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN list_contains(_header, '{c}') THEN {c} END AS {c}" for c in LEDGER_COLUMNS)
