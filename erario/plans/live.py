"""The daily refresh of the live-year summaries.

When any live year's daily file is new (or the set of live years changed),
both summaries are rebuilt for all live years together, stamped with the
version of the highest live year's file, and published; the live entries of
the state are then replaced as a set. When nothing changed, or a live year
has no file yet, nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erario.operators.filters import is_national
from erario.plans.refresh import LIVE_STATE, rows_live, stale_monotonic
from erario.plans.state import current_state, record_state, replace_dataset, state_rows
from erario.plans.summaries import entity_summary_rows, sector_summary_rows, sort_sector_summary, stamp
from erario.schema import ENTITY_SUMMARY_COLUMNS, SECTOR_SUMMARY_COLUMNS, STAMP_COLUMN, STATUS_SCHEMA
from erario.sinks.csv import write_csv
from erario.sources.catalog import DAILY_ONLY
from erario.sources.ledger import Ledger
from erario.sources.tables import Tables

SECTOR_REPORT = "energia_minas_resumen"
ENTITY_REPORT = "economia_finanzas_resumen"


def live_plan(spark: SparkSession, gasto: DataFrame, landed_files: DataFrame, state: DataFrame,
              as_of=None) -> tuple[list[Row], DataFrame, DataFrame]:
    """(decision per kept live year, sector report, entity report); the reports are empty unless it is a rebuild."""
    ledger = Ledger(gasto, landed_files, as_of, DAILY_ONLY)
    decisions = stale_monotonic(spark, landed_files, state, as_of, ledger.catalog).collect()
    years = [r.ano_eje for r in decisions]
    national = ledger.current(years=years if is_rebuild(decisions) else []).where(is_national())
    # The stamp is the version of the highest live year that has a file (see stamp_newest_year).
    stamped = [e for e in ledger.entries if e.key in years]
    version = max(stamped, key=lambda e: e.key).version if stamped else None
    sector = sort_sector_summary(stamp(sector_summary_rows(national), F.lit(version)))
    entity = stamp(entity_summary_rows(national), F.lit(version))
    return decisions, sector, entity


def is_rebuild(decisions: list[Row]) -> bool:
    return any(r.refresh == "rebuild" for r in decisions)


def live_versions(spark: SparkSession, decisions: list[Row]) -> DataFrame:
    """State rows of the kept live years."""
    return state_rows(LIVE_STATE, spark.createDataFrame(
        [(str(r.ano_eje), r.kept_version) for r in decisions], "item string, version string"))


def live_refresh(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The rebuilt sector report rows (empty when fresh or cancelled)."""
    tables = Tables(spark, root)
    return live_plan(spark, tables.gasto(), tables.landed_files(), tables.control_versions(), as_of)[1]


def run_live_refresh(spark: SparkSession, root: str, out_dir: str, as_of=None,
                     initial: DataFrame | None = None) -> DataFrame:
    """Publish both reports under ``out_dir`` when stale, then record the live versions; status per live year.

    Live years are written together or not at all. ``initial`` stands for the
    state before any job recorded one there (default: the table folder's
    ``control_versions``). Rerunning after a stop rewrites the same reports.
    """
    tables = Tables(spark, root)
    state = current_state(spark, out_dir, tables.control_versions() if initial is None else initial)
    live = sorted(r.ano_eje for r in rows_live(spark, state, as_of).collect())
    decisions, sector, entity = live_plan(spark, tables.gasto(), tables.landed_files(), state, as_of)
    kept = {r.ano_eje for r in decisions}
    if is_rebuild(decisions):
        sector = sector.checkpoint()
        write_csv(sector.select(*SECTOR_SUMMARY_COLUMNS, STAMP_COLUMN), f"{out_dir}/{SECTOR_REPORT}")
        write_csv(entity.select(*ENTITY_SUMMARY_COLUMNS, STAMP_COLUMN), f"{out_dir}/{ENTITY_REPORT}")
        record_state(spark, replace_dataset(state, LIVE_STATE, live_versions(spark, decisions)), out_dir)
        counts = {r.ano_eje: r["count"] for r in sector.groupBy("ano_eje").count().collect()}
        status = [(LIVE_STATE, str(y), "written", counts.get(y, 0), None) if y in kept else
                  (LIVE_STATE, str(y), "skipped", None, None) for y in live]
    else:
        absent = {r.ano_eje for r in decisions if r.source_version is None}
        status = [(LIVE_STATE, str(y), "failed", None, "no daily file") if y in absent else
                  (LIVE_STATE, str(y), "skipped", None, None) for y in live]
    return spark.createDataFrame(status, STATUS_SCHEMA)
