"""Regional spending of the earmarked transfer (purpose 44672).

Regional ledger rows of one purpose code are labelled, flagged for the full
programme chain (``cadena_completa``) and for funding item 13 (``es_dyt``),
and summed monthly. The stored table is upserted by year: a year is rebuilt
only when its stored rows were not built from the current source file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.calendar import UNKNOWN_VERSION
from erario.operators.aggregates import exact_sum, measure_sums
from erario.operators.filters import (
    DONATIONS_ITEM, TRANSFER_PURPOSE, chain_flag, funding_flag, is_purpose, is_regional,
)
from erario.operators.labelling import regional_layout
from erario.plans.outcome import JobFailed
from erario.plans.state import current_state, record_state, replace_dataset, state_rows
from erario.schema import AMOUNT_COLUMNS, MEASURES, REGIONAL_COLUMNS, REGIONAL_LABELS, STAMP_COLUMN, STATUS_SCHEMA
from erario.sinks.tables import read_table, replace_years
from erario.sources.ledger import (
    REQUIRED_LEDGER_COLUMN, Ledger, conform,
)
from erario.sources.tables import Tables

TRANSFER_STATE = "transferencias_gore"
DEFAULT_YEARS = (2026,)
BACKFILL_YEARS = tuple(range(2020, 2027))


def regional_purpose_rows(ledger: Ledger, years=None, purpose: str = TRANSFER_PURPOSE):
    """(rows, rejected): current regional rows of one purpose, with file_id and stamp.

    Files lacking ``finalidad`` are rejected whole and returned separately.
    """
    accepted, rejected = ledger.select_entries(years, require=[REQUIRED_LEDGER_COLUMN])
    rows = conform(ledger.gasto, accepted, keep_file_id=True, stamp=True)
    return rows.where(is_regional() & is_purpose(purpose)), rejected


def flag_code_chain(ledger: Ledger, rows: DataFrame) -> DataFrame:
    """Rows plus ``cadena_completa`` (checks only chain columns each file carries)."""
    return rows.withColumn("cadena_completa", chain_flag(ledger.has_column))


def flag_funding(rows: DataFrame, item: str = DONATIONS_ITEM) -> DataFrame:
    """Rows plus ``es_dyt``."""
    return rows.withColumn("es_dyt", funding_flag(item))


def flagged_detail(ledger, rows: DataFrame, with_stamp: bool = True) -> DataFrame:
    """Sum the flagged, labelled rows over their 24 dimensions (one shuffle).

    ``ledger`` is a Ledger, or a per-row header test (column name -> Column).
    """
    layout = regional_layout()
    has_column = ledger.has_column if isinstance(ledger, Ledger) else ledger
    layout["cadena_completa"] = chain_flag(has_column)
    layout["es_dyt"] = funding_flag()
    keep = [STAMP_COLUMN] if with_stamp else []
    labelled = rows.select(*[layout[n].alias(n) for n in REGIONAL_LABELS], *AMOUNT_COLUMNS, *keep)
    return (labelled.groupBy(*REGIONAL_LABELS, *keep)
            .agg(*measure_sums(MEASURES))
            .select(*REGIONAL_COLUMNS, *keep))


def sort_regional(report: DataFrame) -> DataFrame:
    """Government, unit, target (as text) and month, ascending with NULLs last."""
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in ("gore", "ejecutora", "meta", "mes_eje")])


def entity_totals(report: DataFrame) -> DataFrame:
    """PIM and accrued per year and government; NULL amounts count as 0, NULL gore is a group."""
    return report.groupBy("ano_eje", "gore").agg(
        F.coalesce(exact_sum("pim"), F.lit(0.0)).alias("pim"),
        F.coalesce(exact_sum("devengado"), F.lit(0.0)).alias("devengado"))


def sort_diagnostics(totals: DataFrame) -> DataFrame:
    """Per-government totals: year ascending, then PIM descending."""
    return totals.orderBy(F.col("ano_eje").asc_nulls_last(), F.col("pim").desc_nulls_last())


def control_totals(report: DataFrame) -> DataFrame:
    """Per-year reconciliation figures of the report."""
    pim = F.coalesce(F.col("pim"), F.lit(0.0))
    return report.groupBy("ano_eje").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("gore").alias("gores"),
        F.coalesce(exact_sum("pim"), F.lit(0.0)).alias("pim"),
        F.coalesce(exact_sum("devengado"), F.lit(0.0)).alias("devengado"),
        exact_sum(F.when(F.col("cadena_completa") == 1, pim).otherwise(F.lit(0.0))).alias("pim_cadena"),
        exact_sum(F.when(F.col("es_dyt") == 1, pim).otherwise(F.lit(0.0))).alias("pim_dyt"))


def stored_versions(stored: DataFrame) -> DataFrame:
    """Per stored year, the sorted distinct version stamps its rows were built from."""
    return stored.groupBy("ano_eje").agg(
        F.array_sort(F.collect_set(F.col(STAMP_COLUMN))).alias("versions"))


# -- jobs over a table folder -------------------------------------------------

def transfer_report(spark: SparkSession, root: str, years=None, as_of=None) -> DataFrame:
    """The stamped regional transfer rows of the given years (all years when None)."""
    ledger = Ledger.open(spark, root, as_of)
    rows, _ = regional_purpose_rows(ledger, years)
    return flagged_detail(ledger, rows)


def regional_transfers(spark: SparkSession, root: str, years=DEFAULT_YEARS, as_of=None,
                       forced: bool = False) -> DataFrame:
    """Rows of the requested years that are stale against the stored stamps."""
    from erario.plans.refresh import stale_by_stamp

    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    staleness = stale_by_stamp(spark, ledger, tables.control_versions(), years, forced)
    stale_years = [r.ano_eje for r in staleness.where("stale").select("ano_eje").collect()]
    rows, _ = regional_purpose_rows(ledger, stale_years)
    return flagged_detail(ledger, rows)


def regional_transfers_backfill(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every year 2020-2026 rebuilt from its current file, regardless of stored stamps."""
    return regional_transfers(spark, root, BACKFILL_YEARS, as_of, forced=True)


def agg_flagged_detail(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The summed regional purpose rows of every year, without the stamp."""
    ledger = Ledger.open(spark, root, as_of)
    rows, _ = regional_purpose_rows(ledger)
    return flagged_detail(ledger, rows, with_stamp=False)


def filter_code_at(spark: SparkSession, root: str, code: str = TRANSFER_PURPOSE, as_of=None) -> DataFrame:
    """Current rows of any level whose purpose code equals ``code`` ignoring zeros."""
    return Ledger.open(spark, root, as_of).current().where(is_purpose(code))


def flag_code_chain_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    ledger = Ledger.open(spark, root, as_of)
    rows = ledger.current(keep_file_id=True).where(is_regional() & is_purpose())
    return flag_code_chain(ledger, rows)


def flag_funding_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    ledger = Ledger.open(spark, root, as_of)
    return flag_funding(ledger.current().where(is_regional() & is_purpose()))


def project_labels_regional_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from erario.operators.labelling import project_labels_regional
    return project_labels_regional(Ledger.open(spark, root, as_of).current().where(is_regional()))


def agg_entity_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return entity_totals(agg_flagged_detail(spark, root, as_of))


def agg_control_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return control_totals(agg_flagged_detail(spark, root, as_of))


def sort_regional_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return sort_regional(agg_flagged_detail(spark, root, as_of))


def sort_diagnostics_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return sort_diagnostics(agg_entity_totals(spark, root, as_of))


TRANSFER_TABLE = "transferencias_gore"


class TransferRun(NamedTuple):
    """Status per requested year, and the totals of everything stored."""

    status: DataFrame
    year_totals: DataFrame
    government_totals: DataFrame


def _stored_stamps(stored: DataFrame) -> DataFrame:
    """State rows of the stored years; rows of several versions have none that is known."""
    versions = F.col("versions")
    return state_rows(TRANSFER_STATE, stored_versions(stored).select(
        F.col("ano_eje").alias("item"),
        F.when(F.size(versions) == 1, versions[0]).otherwise(F.lit(UNKNOWN_VERSION)).alias("version")))


def run_regional_transfers(spark: SparkSession, root: str, out_dir: str, years=DEFAULT_YEARS, as_of=None,
                           forced: bool = False, initial: DataFrame | None = None) -> TransferRun:
    """Rebuild stale years, upsert them into the table under ``out_dir`` and record what it holds.

    A year is fresh when its stored rows carry the current file's version.
    A year with no file, or whose file lacks ``finalidad``, doesn't stop the
    others, but fails the run at its end (``JobFailed``, with the run as its
    ``result``). A year without rows in its new file keeps its stored rows. ``initial`` stands for the state before any job
    recorded one there (default: the table folder's ``control_versions``).
    """
    from erario.plans.refresh import stale_by_stamp

    path = f"{out_dir}/{TRANSFER_TABLE}"
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    state = current_state(spark, out_dir, tables.control_versions() if initial is None else initial)
    stored = read_table(spark, path)
    known = state if stored is None else replace_dataset(state, TRANSFER_STATE, _stored_stamps(stored))
    stale = {r.ano_eje: r.stale for r in stale_by_stamp(spark, ledger, known, years, forced).collect()}
    accepted, rejected = ledger.select_entries([y for y in years if stale[y]], require=[REQUIRED_LEDGER_COLUMN])
    written = [e.key for e in accepted]
    report = flagged_detail(ledger, regional_purpose_rows(ledger, written)[0])
    counts = {}
    if written:
        report = report.checkpoint()  # counted and stored alike
        counts = {r.ano_eje: r["count"] for r in report.groupBy("ano_eje").count().collect()}
        replace_years(spark, report, path)
        report = read_table(spark, path)
        record_state(spark, replace_dataset(state, TRANSFER_STATE, _stored_stamps(report)), out_dir)
    elif stored is not None:
        report = stored
    lacking = {e.key: f"file {e.file_id} lacks {REQUIRED_LEDGER_COLUMN}" for e in rejected}
    problems = {str(y): lacking.get(y, "no landed file") for y in years if stale[y] and y not in written}
    status = spark.createDataFrame([
        (TRANSFER_STATE, str(y), "failed", None, problems[str(y)]) if str(y) in problems else
        (TRANSFER_STATE, str(y), "written", counts.get(y, 0), None) if stale[y] else
        (TRANSFER_STATE, str(y), "skipped", None, None) for y in years], STATUS_SCHEMA)
    run = TransferRun(status, control_totals(report), entity_totals(report))
    if problems:
        raise JobFailed(problems, status, run)
    return run


# The transfer the regional report tracks: the ministry pays each regional
# government a fixed amount a year, booked on its side under this spending
# classifier and activity; the governments book it under funding item 13.
TRANSFER_PER_GOVERNMENT = 200_000.0
TRANSFER_GOVERNMENTS = 25
MINISTRY_ACTIVITY = "5001254"
MINISTRY_CLASSIFIER = ("2", "4", "1", "3", "1", "2")


def transfer_reconciliation(ledger: Ledger, years=None, per_government: float = TRANSFER_PER_GOVERNMENT,
                            governments: int = TRANSFER_GOVERNMENTS) -> DataFrame:
    """Per year: what the regional governments booked as the transfer, against the
    expected total and against what the ministry accrued for it.

    One scan and one aggregation by year: regional rows of the purpose with a
    full programme chain under item 13 give the governments' side; national
    rows of the focus sector under the transfer classifier and activity give
    the ministry's side.
    """
    from erario.functions.labels import code_name_label
    from erario.operators.filters import FOCUS_SECTOR, is_national

    rows = ledger.current(years=years, keep_file_id=True)
    regional = (is_regional() & is_purpose() & (funding_flag() == 1)
                & (chain_flag(ledger.has_column) == 1))
    codes = ("tipo_transaccion", "generica", "subgenerica", "subgenerica_det", "especifica", "especifica_det")
    classifier = F.lit(True)
    for column, code in zip(codes, MINISTRY_CLASSIFIER):
        classifier = classifier & (F.trim(F.col(column)) == F.lit(code))
    ministry = (is_national() & (F.col("sector_nombre") == F.lit(FOCUS_SECTOR))
                & (F.trim(F.col("actividad_accion_obra")) == F.lit(MINISTRY_ACTIVITY)) & classifier)
    zero = F.lit(0.0)
    expected = float(per_government) * governments
    totals = rows.where(regional | ministry).groupBy("ano_eje").agg(
        F.count_distinct(F.when(regional, code_name_label("pliego", "pliego_nombre"))).alias("gores"),
        F.coalesce(exact_sum(F.when(regional, F.col("monto_pim"))), zero).alias("pim_gores"),
        F.coalesce(exact_sum(F.when(regional, F.col("monto_devengado"))), zero).alias("devengado_gores"),
        F.coalesce(exact_sum(F.when(ministry, F.col("monto_devengado"))), zero).alias("devengado_ministerio"))
    return totals.select(
        "ano_eje", "gores", "pim_gores", "devengado_gores", "devengado_ministerio",
        F.lit(expected).alias("esperado"),
        (F.col("pim_gores") - F.lit(expected)).alias("diferencia_pim"),
        (F.col("devengado_ministerio") - F.lit(expected)).alias("diferencia_ministerio"))


def transfer_reconciliation_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The transfer reconciliation over every year's current file."""
    return transfer_reconciliation(Ledger.open(spark, root, as_of))
