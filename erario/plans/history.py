"""Archiving closed years into the history tables.

A fiscal year closes on 1 February of the next year. Each closed year from
2020 on that the history does not hold yet gets both summaries computed over
its current file, stamped with that file's version, and appended to the two
history tables, but only when both summaries carry their required detail tier
('Detalle MINEM' and 'Detalle ONP'). The year is recorded in the state after
both writes. Archived years are never recomputed, even if their file is
republished later.

All pending years are computed in one pass (the summaries group by year). The
tier gate comes first, as one narrow aggregate with a row per year, so blocked
years are never summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.calendar import last_closed_year, parse_as_of
from erario.operators.filters import is_national
from erario.plans.refresh import ARCHIVE_STATE, FIRST_ARCHIVED_YEAR, rows_pending_archive
from erario.plans.state import current_state, record_state, state_rows, upsert
from erario.plans.summaries import entity_summary_rows, filled_tiers, sector_summary_rows, stamp
from erario.schema import STATUS_SCHEMA
from erario.sinks.tables import append_checked, check_columns
from erario.sources.ledger import Ledger
from erario.sources.tables import Tables

SECTOR_HISTORY = "historico_energia_minas"
ENTITY_HISTORY = "historico_economia_finanzas"


class OpenYear(ValueError):
    """A year that has not closed yet cannot be archived."""


def _stamp_by_year(ledger: Ledger, years: list[int]):
    expr = None
    for y in years:
        entry = ledger.entry(y)
        value = F.lit(entry.version if entry else "")
        cond = F.col("ano_eje") == F.lit(y)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def archivable_years(ledger: Ledger, years: list[int]) -> list[int]:
    """Those of ``years`` with rows for both tiers the archive requires."""
    tiers = filled_tiers(ledger.current(years=years).where(is_national()))
    return sorted(r.ano_eje for r in tiers.where(F.size("tiers") == 2).collect())


def archive_plan(ledger: Ledger, years: list[int]) -> tuple[DataFrame, DataFrame]:
    """The stamped (sector, entity) summary rows of the given years."""
    national = ledger.current(years=years).where(is_national())
    version = _stamp_by_year(ledger, years)
    return stamp(sector_summary_rows(national), version), stamp(entity_summary_rows(national), version)


def archived_versions(spark: SparkSession, ledger: Ledger, years: list[int]) -> DataFrame:
    """State rows recording that ``years`` are archived."""
    return state_rows(ARCHIVE_STATE, spark.createDataFrame(
        [(str(y), ledger.entry(y).version) for y in years], "item string, version string"))


def pending_years(spark: SparkSession, state: DataFrame, as_of=None, years=None) -> list[int]:
    """Closed, not yet archived years; explicit years must be closed."""
    as_of = parse_as_of(as_of)
    if years is not None:
        last = last_closed_year(as_of)
        open_years = [y for y in years if y > last]
        if open_years:
            raise OpenYear(f"years {open_years} are not closed (last closed: {last})")
        archived = {r.item for r in state.where(F.col("dataset") == F.lit(ARCHIVE_STATE)).collect()}
        return sorted(y for y in years if str(y) not in archived and y >= FIRST_ARCHIVED_YEAR)
    return sorted(r.ano_eje for r in rows_pending_archive(spark, state, as_of).collect())


def history_archive(spark: SparkSession, root: str, as_of=None, years=None) -> DataFrame:
    """Sector-history rows this run adds (stamped); empty when nothing is pending."""
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    pending = pending_years(spark, tables.control_versions(), as_of, years)
    return archive_plan(ledger, archivable_years(ledger, pending))[0]


def history_backfill(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """First load: every closed year from 2020 on, as if nothing were archived."""
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    last = last_closed_year(parse_as_of(as_of))
    return archive_plan(ledger, archivable_years(ledger, list(range(FIRST_ARCHIVED_YEAR, last + 1))))[0]


def run_history_archive(spark: SparkSession, root: str, out_dir: str, as_of=None, years=None,
                        initial: DataFrame | None = None) -> DataFrame:
    """Append pending years to both histories under ``out_dir``, then record them; status per pending year.

    ``initial`` stands for the state before any job recorded one there
    (default: the table folder's ``control_versions``).
    """
    tables = Tables(spark, root)
    state = current_state(spark, out_dir, tables.control_versions() if initial is None else initial)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    pending = pending_years(spark, state, as_of, years)
    done = archivable_years(ledger, pending) if pending else []
    counts = {}
    if done:
        histories = dict(zip((SECTOR_HISTORY, ENTITY_HISTORY), (r.checkpoint() for r in archive_plan(ledger, done))))
        for name, rows in histories.items():
            check_columns(spark, rows, f"{out_dir}/{name}")
        for name, rows in histories.items():
            append_checked(spark, rows, f"{out_dir}/{name}")
        record_state(spark, upsert(state, archived_versions(spark, ledger, done)), out_dir)
        counts = {r.ano_eje: r["count"] for r in histories[SECTOR_HISTORY].groupBy("ano_eje").count().collect()}
    status = [(ARCHIVE_STATE, str(y), "written", counts[y], None) if y in done else
              (ARCHIVE_STATE, str(y), "failed", None,
               "a required detail tier is empty" if ledger.entry(y) else "no landed file") for y in pending]
    return spark.createDataFrame(status, STATUS_SCHEMA)
