"""Register extracts: the project registers cut down to the active projects.

Active projects are the seven-digit keys of the focus sector's detail-tier
project rows of one year, for the listed entities, whose net modified budget
or net accrued spending is above zero. Each of the seven registers is then
filtered to rows whose normalised key is active, stamped with the register
file's version. A register is skipped when its source version and the active
key set are unchanged since its last extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erario.functions.codes import key_from_label, key_strip_decimal
from erario.operators.filters import filter_project_rows, is_national
from erario.operators.joins import checked_broadcast
from erario.operators.aggregates import exact_sum
from erario.plans.outcome import JobFailed
from erario.plans.state import current_state, record_state, upsert
from erario.plans.summaries import sector_summary_rows
from erario.schema import REGISTER_COLUMNS, STAMP_COLUMN, STATUS_SCHEMA
from erario.sinks.csv import write_csv
from erario.sinks.tables import path_exists
from erario.sources.ledger import Ledger
from erario.sources.registers import REQUIRED_REGISTER_COLUMN, Registers
from erario.sources.tables import Tables

REGISTER_STATE = "inversiones"
DEFAULT_YEAR = 2026
DEFAULT_ENTITIES = ("016",)


class NoActiveKeys(RuntimeError):
    """No project is active: the extracts would be empty, so the run fails."""


def active_keys(project_rows: DataFrame) -> DataFrame:
    """Keys whose summed PIM or summed accrued (NULL as 0) is above zero."""
    keyed = project_rows.select(key_from_label("producto_proyecto").alias("cui"),
                                F.coalesce(F.col("pim"), F.lit(0.0)).alias("pim"),
                                F.coalesce(F.col("devengado"), F.lit(0.0)).alias("devengado"))
    return (keyed.where(F.col("cui").isNotNull())
            .groupBy("cui").agg(exact_sum("pim").alias("pim"), exact_sum("devengado").alias("devengado"))
            .where((F.col("pim") > 0) | (F.col("devengado") > 0)))


def key_fingerprint(keys: DataFrame) -> DataFrame:
    """Count of distinct keys and the MD5 of them sorted and comma-joined.

    The key set is bounded by construction: keys are seven-digit codes, so at
    most ten million keys (80 MB of text) can meet in the single task that
    hashes them; in practice a few hundred do.
    """
    joined = F.array_join(F.array_sort(F.collect_set("cui")), ",")
    return keys.agg(F.count_distinct("cui").cast("long").alias("n_cuis"),
                    F.md5(F.encode(joined, "UTF-8")).alias("huella"))


def semi_register(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Register rows whose normalised key is active; the raw key text is kept."""
    small = checked_broadcast(keys.select(F.col("cui").alias("_cui")).distinct())
    return rows.join(small, key_strip_decimal("codigo_unico") == F.col("_cui"), "left_semi")


def stale_by_dependency(registers: Registers, state: DataFrame, fingerprint: DataFrame,
                        existing=None, forced: bool = False) -> DataFrame:
    """Per known register: stale unless version, key fingerprint and output are unchanged.

    A register without a file yet has no source version and is stale.

    ``existing`` lists the registers whose extract exists; by default every
    register with a stored state row.
    """
    stored = state.where(F.col("dataset") == F.lit(REGISTER_STATE)).select(
        F.col("item").alias("dataset"), F.col("version").alias("stored_version"),
        F.col("fingerprint").alias("stored_fingerprint"))
    present = F.lit(True) if existing is None else F.col("dataset").isin(list(existing))
    catalog = registers.known.join(
        registers.catalog.select("dataset", F.col("version").alias("source_version")), "dataset", "left")
    joined = catalog.join(F.broadcast(stored), "dataset", "left")
    # The fingerprint is a single row; compare against its value.
    current = fingerprint.select("huella").first()
    huella = F.lit(current.huella if current else None).cast("string")
    fresh = (F.lit(not forced) & F.col("source_version").isNotNull()
             & F.coalesce(F.col("source_version") == F.col("stored_version"), F.lit(False))
             & F.coalesce(F.col("stored_fingerprint") == huella, F.lit(False))
             & F.col("stored_version").isNotNull() & present)
    return joined.select("dataset", "stored_version", "source_version", (~fresh).alias("stale"))


def extract_rows(registers: Registers, keys: DataFrame, datasets=None) -> DataFrame:
    """Active rows of each register's latest file, stamped with its version."""
    rows = registers.latest_rows(datasets)
    return semi_register(rows, keys).select(
        "dataset", *REGISTER_COLUMNS, F.col("version").alias(STAMP_COLUMN))


def extract_profile(extracts: DataFrame) -> DataFrame:
    """Rows and distinct raw keys per register extract."""
    return extracts.groupBy("dataset").agg(F.count(F.lit(1)).alias("filas"),
                                           F.count_distinct("codigo_unico").alias("cuis"))


# -- jobs over a table folder -------------------------------------------------

def project_rows(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                 entities=DEFAULT_ENTITIES, as_of=None) -> DataFrame:
    """The focus sector's detail-tier project rows of one year for the listed entities."""
    ledger = Ledger.open(spark, root, as_of)
    summary = sector_summary_rows(ledger.current(years=[year]).where(is_national()))
    return filter_project_rows(summary, year, entities)


def filter_project_rows_at(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                           entities=DEFAULT_ENTITIES, as_of=None) -> DataFrame:
    """Project rows of the sector summary (all years computed) for one year and entities."""
    ledger = Ledger.open(spark, root, as_of)
    summary = sector_summary_rows(ledger.current().where(is_national()))
    return filter_project_rows(summary, year, entities)


def agg_active_keys(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                    entities=DEFAULT_ENTITIES, as_of=None) -> DataFrame:
    return active_keys(project_rows(spark, root, year, entities, as_of))


def agg_key_fingerprint(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return key_fingerprint(agg_active_keys(spark, root, as_of=as_of))


def semi_register_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rows of every register file whose normalised key is active."""
    tables = Tables(spark, root)
    keys = agg_active_keys(spark, root, as_of=as_of)
    return semi_register(tables.inversiones().select(*REGISTER_COLUMNS, "file_id"), keys)


def stale_by_dependency_at(spark: SparkSession, root: str, as_of=None, forced: bool = False,
                           existing=None) -> DataFrame:
    tables = Tables(spark, root)
    registers = Registers(tables.inversiones(), tables.landed_files(), as_of)
    state = tables.control_versions()
    if existing is None:
        existing = _stored_registers(state)
    fingerprint = agg_key_fingerprint(spark, root, as_of)
    return stale_by_dependency(registers, state, fingerprint, existing, forced)


def _stored_registers(state: DataFrame) -> list[str]:
    return [r.item for r in state.where(F.col("dataset") == F.lit(REGISTER_STATE)).select("item").collect()]


def register_extracts(spark: SparkSession, root: str, as_of=None, forced: bool = False,
                      year: int = DEFAULT_YEAR, entities=DEFAULT_ENTITIES) -> DataFrame:
    """Stale registers' active rows; fails when no project key is active."""
    tables = Tables(spark, root)
    keys = agg_active_keys(spark, root, year, entities, as_of).checkpoint()
    fingerprint = key_fingerprint(keys)
    if fingerprint.first().n_cuis == 0:
        raise NoActiveKeys("no active project key: nothing to extract")
    registers = Registers(tables.inversiones(), tables.landed_files(), as_of)
    state = tables.control_versions()
    decisions = stale_by_dependency(registers, state, fingerprint, _stored_registers(state), forced)
    stale = [r.dataset for r in decisions.where("stale").select("dataset").collect()]
    return extract_rows(registers, keys, stale)


def agg_extract_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return extract_profile(register_extracts(spark, root, as_of))


def extract_path(out_dir: str, dataset: str) -> str:
    return f"{out_dir}/inv_{dataset}"


def register_updates(registers: Registers, processed: list[str], fingerprint: Row) -> DataFrame:
    """State rows of the processed registers: source version, key fingerprint and count."""
    rows = registers.catalog.where(F.col("dataset").isin(processed))
    return rows.select(F.lit(REGISTER_STATE).alias("dataset"), F.col("dataset").alias("item"),
                       F.col("version"), F.lit(fingerprint.huella).alias("fingerprint"),
                       F.lit(fingerprint.n_cuis).cast("int").alias("n_keys"))


def run_register_extracts(spark: SparkSession, root: str, out_dir: str, as_of=None, forced: bool = False,
                          year: int = DEFAULT_YEAR, entities=DEFAULT_ENTITIES,
                          initial: DataFrame | None = None, existing: list[str] | None = None) -> DataFrame:
    """Write one CSV extract (with byte-order mark) per stale register under ``out_dir``, then record them.

    Returns the status of every register. One that fails, even while it is
    read, does not stop the others. The run fails at its end (``JobFailed``)
    when every register does, as when no project key is active. ``initial`` stands for the
    state before any job recorded one there (default: the table folder's
    ``control_versions``), ``existing`` for the registers whose extract
    exists (default: those found under ``out_dir``).
    """
    tables = Tables(spark, root)
    state = current_state(spark, out_dir, tables.control_versions() if initial is None else initial)
    registers = Registers(tables.inversiones(), tables.landed_files(), as_of)
    names = sorted(r.dataset for r in registers.known.collect())
    keys = agg_active_keys(spark, root, year, entities, as_of).checkpoint()
    fingerprint = key_fingerprint(keys)
    current = fingerprint.first()
    if current.n_cuis == 0:
        return _ended(spark, [(REGISTER_STATE, name, "failed", None, "no active project key") for name in names])
    if existing is None:
        existing = [name for name in names if path_exists(spark, extract_path(out_dir, name))]
    decisions = stale_by_dependency(registers, state, fingerprint, existing, forced)
    stale = {r.dataset for r in decisions.where("stale").collect()}
    usable = [name for name in names if name in stale and registers.entry(name) is not None
              and registers.entry(name).has(REQUIRED_REGISTER_COLUMN)]
    extracts, unreadable = _read_extracts(registers, keys, usable)
    status, processed = [], []
    for name in names:
        outcome, rows, error = "skipped", None, None
        if name in unreadable:
            outcome, error = "failed", unreadable[name]
        elif name in usable:
            try:
                extract = extracts[name].where(F.col("dataset") == name)
                rows = extract.count()
                write_csv(extract.drop("dataset"), extract_path(out_dir, name), byte_order_mark=True)
                outcome = "written"
                processed.append(name)
            except Exception as problem:
                outcome, rows, error = "failed", None, str(problem)
        elif name in stale:
            outcome = "failed"
            error = f"the file lacks {REQUIRED_REGISTER_COLUMN}" if registers.entry(name) else "no landed file"
        status.append((REGISTER_STATE, name, outcome, rows, error))
    if processed:
        record_state(spark, upsert(state, register_updates(registers, processed, current)), out_dir)
    return _ended(spark, status)


def _read_extracts(registers: Registers, keys: DataFrame, names: list[str]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Each register's extract, from one pass over all of them; or why it can't be read.

    If the common pass fails, each register is read by itself.
    """
    try:
        return dict.fromkeys(names, extract_rows(registers, keys, names).checkpoint()), {}
    except Exception:
        extracts, unreadable = {}, {}
        for name in names:
            try:
                extracts[name] = extract_rows(registers, keys, [name]).checkpoint()
            except Exception as problem:
                unreadable[name] = str(problem)
        return extracts, unreadable


def _ended(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The status table; an error that carries it if every register failed."""
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    problems = {item: error for _, item, outcome, _, error in rows if outcome == "failed"}
    if rows and len(problems) == len(rows):
        raise JobFailed(problems, status)
    return status
