"""The recurring jobs together: what they record, and what they did with each item."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from erario.functions.calendar import local_date, parse_as_of
from erario.plans import history, live, registers, transfers
from erario.plans.outcome import JobFailed
from erario.plans.registers import DEFAULT_ENTITIES, REGISTER_STATE
from erario.plans.refresh import ARCHIVE_STATE, LIVE_STATE
from erario.plans.state import STATE_COLUMNS, current_state, replace_dataset, upsert
from erario.schema import STATE_SCHEMA, STATUS_SCHEMA
from erario.session import scratch_path
from erario.sources.ledger import Ledger
from erario.sources.registers import Registers
from erario.sources.tables import Tables

STATUS_YEARS = (2024, 2025, 2026, 2027)
# Around the closing of a year: the first archive, daily runs, and the day the next year closes.
SCHEDULE = ("2026-02-10T23:59:59", "2026-11-28T23:59:59", "2026-11-29T23:59:59",
            "2027-01-31T23:59:59", "2027-02-01T23:59:59")


def version_table_merge(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The state after the live refresh, the archive and the register extracts at ``as_of``."""
    tables = Tables(spark, root)
    state = merged = tables.control_versions().select(*STATE_COLUMNS)
    decisions = live.live_plan(spark, tables.gasto(), tables.landed_files(), state, as_of)[0]
    if live.is_rebuild(decisions):
        merged = replace_dataset(merged, LIVE_STATE, live.live_versions(spark, decisions))
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    archived = history.archivable_years(ledger, history.pending_years(spark, state, as_of))
    if archived:
        merged = upsert(merged, history.archived_versions(spark, ledger, archived))
    current = registers.agg_key_fingerprint(spark, root, as_of).first()
    if current.n_cuis > 0:
        known = Registers(tables.inversiones(), tables.landed_files(), as_of)
        stored = [r.item for r in state.where(state.dataset == REGISTER_STATE).collect()]
        decisions = registers.stale_by_dependency(known, state, spark.createDataFrame([current]), stored)
        processed = [r.dataset for r in decisions.where("stale").collect()]
        if processed:
            merged = upsert(merged, registers.register_updates(known, processed, current))
    return merged


def run_status(spark: SparkSession, root: str, as_of=None, years=STATUS_YEARS) -> DataFrame:
    """What each job does with every year or register when it runs by itself on the stored state."""
    stored = Tables(spark, root).control_versions().where(f"dataset = '{REGISTER_STATE}'").select("item").collect()
    return reduce(DataFrame.unionByName, [
        history.run_history_archive(spark, root, scratch_path(spark, "archive"), as_of),
        live.run_live_refresh(spark, root, scratch_path(spark, "live"), as_of),
        _status(lambda: transfers.run_regional_transfers(
            spark, root, scratch_path(spark, "transfers"), years, as_of).status),
        _status(lambda: registers.run_register_extracts(
            spark, root, scratch_path(spark, "registers"), as_of, existing=[r.item for r in stored]))])


def _status(job: Callable[[], DataFrame]) -> DataFrame:
    """What the job did with each item, whether or not it failed at its end."""
    try:
        return job()
    except JobFailed as failed:
        return failed.status


def run_jobs(spark: SparkSession, root: str, out_dir: str, as_of=None, entities=DEFAULT_ENTITIES,
             initial: DataFrame | None = None) -> DataFrame:
    """One scheduled run of all jobs over ``out_dir``, for the year of ``as_of`` where a job takes one.

    Each job reads what the earlier ones stored there. One that breaks off is
    reported without an item and doesn't stop the next.
    """
    year = local_date(parse_as_of(as_of)).year
    jobs = {
        ARCHIVE_STATE: lambda: history.run_history_archive(spark, root, out_dir, as_of, initial=initial),
        LIVE_STATE: lambda: live.run_live_refresh(spark, root, out_dir, as_of, initial),
        transfers.TRANSFER_STATE: lambda: transfers.run_regional_transfers(
            spark, root, out_dir, [year], as_of, initial=initial).status,
        REGISTER_STATE: lambda: registers.run_register_extracts(
            spark, root, out_dir, as_of, year=year, entities=entities, initial=initial)}
    outcomes = []
    for dataset, job in jobs.items():
        try:
            outcomes.append(_status(job))
        except Exception as problem:
            outcomes.append(spark.createDataFrame([(dataset, None, "failed", None, str(problem))], STATUS_SCHEMA))
    return reduce(DataFrame.unionByName, outcomes)


def scheduled_runs(spark: SparkSession, root: str, dates=SCHEDULE, entities=DEFAULT_ENTITIES) -> DataFrame:
    """Runs all jobs on successive dates, from nothing stored, and shows the stored state after each run.

    ``rows`` are the item's stored rows and ``written_in`` is the run that last
    wrote them. The state has a row per year or register, so it is read here.
    """
    out_dir = scratch_path(spark, "scheduled-runs")
    nothing = spark.createDataFrame([], STATE_SCHEMA)
    written, rows = {}, []
    for run, as_of in enumerate(dates, start=1):
        for r in run_jobs(spark, root, out_dir, as_of, entities, nothing).where("status = 'written'").collect():
            written[r.dataset, r.item] = (r.rows, run)
        rows += [(run, r.dataset, r.item, r.version, *written[r.dataset, r.item])
                 for r in current_state(spark, out_dir, nothing).collect()]
    return spark.createDataFrame(
        rows, "run int, dataset string, item string, version string, rows bigint, written_in int")
