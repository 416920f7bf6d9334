"""The stored run state: one row per (dataset, item) with the version processed.

Datasets: 'historico' (archived years), 'resumen_vivo' (live years),
'transferencias_gore' (stored regional transfer years) and 'inversiones'
(register extracts, with the active-key fingerprint and count). The jobs that
share an output folder share its state: each record adds a numbered version
under ``<output>/state`` and the newest one counts. A version is written only
after the data it describes, so a stop between the two leaves the old state
pointing at complete data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.schema import STATE_SCHEMA

STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]
STATE_FOLDER = "state"
# The number of a recorded state, and the folder level that holds it.
RUN = "run"


def state_rows(dataset: str, items: DataFrame, fingerprint: str | None = None,
               n_keys: int | None = None) -> DataFrame:
    """State rows of one dataset from (item, version) pairs."""
    return items.select(F.lit(dataset).alias("dataset"), F.col("item").cast("string").alias("item"),
                        F.col("version").cast("string").alias("version"),
                        F.lit(fingerprint).cast("string").alias("fingerprint"),
                        F.lit(n_keys).cast("int").alias("n_keys"))


def upsert(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or add the (dataset, item) rows of ``updates``; others stay."""
    kept = state.join(F.broadcast(updates.select("dataset", "item")), ["dataset", "item"], "left_anti")
    return kept.select(*STATE_COLUMNS).unionByName(updates.select(*STATE_COLUMNS))


def replace_dataset(state: DataFrame, dataset: str, rows: DataFrame) -> DataFrame:
    """Replace every row of one dataset as a set."""
    kept = state.where(F.col("dataset") != F.lit(dataset))
    return kept.select(*STATE_COLUMNS).unionByName(rows.select(*STATE_COLUMNS))


def _recorded(spark: SparkSession, out_dir: str) -> tuple[int, DataFrame | None]:
    """The newest state under ``out_dir`` and its number; 0 and None when nothing is recorded."""
    schema = T.StructType([*STATE_SCHEMA.fields, T.StructField(RUN, T.IntegerType())])
    try:
        states = spark.read.schema(schema).parquet(f"{out_dir}/{STATE_FOLDER}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    newest = states.agg(F.max(RUN)).first()[0]
    return (newest, states.where(F.col(RUN) == newest).select(*STATE_COLUMNS)) if newest else (0, None)


def current_state(spark: SparkSession, out_dir: str, initial: DataFrame) -> DataFrame:
    """The state the last job recorded under ``out_dir``, or ``initial`` before the first one."""
    recorded = _recorded(spark, out_dir)[1]
    return initial.select(*STATE_COLUMNS) if recorded is None else recorded


def record_state(spark: SparkSession, state: DataFrame, out_dir: str) -> None:
    """Make ``state`` the newest one under ``out_dir``; earlier ones stay."""
    number = _recorded(spark, out_dir)[0] + 1
    state.select(*STATE_COLUMNS).coalesce(1).write.mode("append").parquet(f"{out_dir}/{STATE_FOLDER}/{RUN}={number}")
