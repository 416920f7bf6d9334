"""Landing the ledger: each year's current file as typed, stamped rows.

The landed table holds, per fiscal year, exactly the rows of the file the
catalog chooses, with every ledger column (NULL where the file's header lacks
it) and the file's version text. Files whose header lacks ``finalidad`` are
rejected whole and reported. The table is written partitioned by year with
dynamic partition overwrite, so a run replaces only the years it landed and
a rerun after a stop rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.calendar import version_text
from erario.operators.filters import filter_scope
from erario.operators.joins import checked_broadcast
from erario.schema import CONFORMED_COLUMNS, DECLARED_LEDGER_COLUMNS, LEDGER_COLUMNS, STAMP_COLUMN
from erario.sinks.tables import side_by_side
from erario.sources.catalog import LEDGER_DATASET, source_catalog
from erario.sources.ledger import (
    CONFORMED_COLUMNS_SQL, CURRENT_ROWS_CTE, LEDGER_COLUMNS_SQL, REQUIRED_LEDGER_COLUMN, Ledger,
)
from erario.sources.registers import REQUIRED_REGISTER_COLUMN
from erario.sources.tables import Tables

# A landed file listing of this many rows or fewer is broadcast when stamping rows.
FILE_LISTING_LIMIT = 1_000_000


def landed_rows(ledger: Ledger, years=None) -> DataFrame:
    """Current rows with every ledger column and the version stamp; bad files rejected."""
    return ledger.current(years=years, require=[REQUIRED_LEDGER_COLUMN], stamp=True)


def conformed_rows(ledger: Ledger, years=None) -> DataFrame:
    """The fixed 44-column scan feeding the regional report."""
    return ledger.current(years=years, require=[REQUIRED_LEDGER_COLUMN]).select(*CONFORMED_COLUMNS)


def rejected_files(ledger: Ledger, years=None) -> list[dict]:
    """Catalogued files rejected for lacking a required column."""
    _, rejected = ledger.select_entries(years, require=[REQUIRED_LEDGER_COLUMN])
    return [{"ano_eje": e.key, "file_id": e.file_id, "path": e.path} for e in rejected]


def schema_drift(landed_files: DataFrame) -> DataFrame:
    """Per landed file, the declared columns its header lacks and whether that is fatal.

    Ledger headers are compared ignoring case (spaces count) against the 56
    declared columns; register headers are trimmed and compared with the key
    column. The expected columns are a literal array, so this is one narrow
    pass over the file listing.
    """
    is_ledger = F.col("dataset") == F.lit(LEDGER_DATASET)
    ledger_names = F.transform("header", lambda h: F.lower(h))
    register_names = F.transform("header", lambda h: F.lower(F.trim(h)))
    declared = F.when(is_ledger, F.array(*[F.lit(c) for c in DECLARED_LEDGER_COLUMNS])).otherwise(
        F.array(F.lit(REQUIRED_REGISTER_COLUMN)))
    names = F.when(is_ledger, ledger_names).otherwise(register_names)
    required = F.when(is_ledger, F.lit(REQUIRED_LEDGER_COLUMN)).otherwise(F.lit(REQUIRED_REGISTER_COLUMN))
    missing = F.array_except(declared, F.coalesce(names, F.array().cast("array<string>")))
    return (landed_files.select("file_id", "dataset", F.explode(missing).alias("column_name"), required.alias("_req"))
            .select("file_id", "dataset", "column_name", (F.col("column_name") == F.col("_req")).alias("required")))


def stamp_version(gasto: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every ledger row (every file) with its file's version text as the last column."""
    versions = landed_files.select("file_id", version_text("modified_at").alias(STAMP_COLUMN))
    return (gasto.join(checked_broadcast(versions, FILE_LISTING_LIMIT), "file_id", "left")
            .select(*LEDGER_COLUMNS, STAMP_COLUMN))


def version_text_rows(landed_files: DataFrame) -> DataFrame:
    return landed_files.select("file_id", version_text("modified_at").alias("version"))


def write_landed(rows: DataFrame, path: str) -> None:
    """Write landed rows partitioned by year, replacing only the years present."""
    with side_by_side(rows.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ano_eje").parquet(path))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed table back in the published column order."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS, STAMP_COLUMN)


def file_columns(landed_files: DataFrame) -> DataFrame:
    """The column list of each landed file, lower-cased, for the landing record."""
    return landed_files.select("file_id", "dataset", "ano_eje",
                               F.transform("header", lambda h: F.lower(h)).alias("columns"))


def run_ledger_landing(spark: SparkSession, root: str, out_path: str, as_of=None, years=None) -> DataFrame:
    """Land the current rows into ``out_path``; returns a status row per year."""
    ledger = Ledger.open(spark, root, as_of)
    accepted, rejected = ledger.select_entries(years, require=[REQUIRED_LEDGER_COLUMN])
    rows = landed_rows(ledger, [e.key for e in accepted])
    if accepted:
        write_landed(rows, out_path)
        file_columns(ledger.landed_files).write.mode("overwrite").parquet(f"{out_path}/_file_columns")
    status = [(LEDGER_DATASET, str(e.key), "landed", None, None) for e in accepted]
    status += [(LEDGER_DATASET, str(e.key), "rejected", None,
                f"file {e.file_id} lacks {REQUIRED_LEDGER_COLUMN}") for e in rejected]
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("item", T.StringType()),
                           T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("error", T.StringType())])
    return spark.createDataFrame(status, schema)


# -- jobs over a table folder -------------------------------------------------

def ledger_landing(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return landed_rows(Ledger.open(spark, root, as_of))


def scan_conformed(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return conformed_rows(Ledger.open(spark, root, as_of))


def schema_drift_at(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift(Tables(spark, root).landed_files())


def stamp_version_at(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return stamp_version(tables.gasto(), tables.landed_files())


def version_text_at(spark: SparkSession, root: str) -> DataFrame:
    return version_text_rows(Tables(spark, root).landed_files())


def source_catalog_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return source_catalog(Tables(spark, root).landed_files(), as_of)


def filter_scope_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return filter_scope(Ledger.open(spark, root, as_of).current())


# Reference SQL (DuckDB dialect) at the default as-of instant.
LEDGER_LANDING_SQL = CURRENT_ROWS_CTE + f"""
SELECT {CONFORMED_COLUMNS_SQL}, _version AS fecha_actualizacion_archivo
FROM current_rows WHERE list_contains(_header, 'finalidad')
"""

SCAN_CONFORMED_SQL = CURRENT_ROWS_CTE + f"""
SELECT {", ".join(CONFORMED_COLUMNS)} FROM ({LEDGER_LANDING_SQL.split(CURRENT_ROWS_CTE)[1]})
"""

FILTER_SCOPE_SQL = CURRENT_ROWS_CTE + f"""
SELECT 'national' AS scope, {LEDGER_COLUMNS_SQL} FROM current_rows WHERE nivel_gobierno = 'E'
UNION ALL
SELECT 'regional', {LEDGER_COLUMNS_SQL} FROM current_rows WHERE trim(nivel_gobierno) = 'R'
UNION ALL
SELECT 'item13', {LEDGER_COLUMNS_SQL} FROM current_rows WHERE trim(rubro) = '13'
"""

_DECLARED = ", ".join(f"'{c}'" for c in DECLARED_LEDGER_COLUMNS)
SCHEMA_DRIFT_SQL = f"""
SELECT file_id, dataset, column_name,
       column_name = CASE WHEN dataset = 'gasto' THEN 'finalidad' ELSE 'codigo_unico' END AS required
FROM (
    SELECT file_id, dataset, header,
           unnest(CASE WHEN dataset = 'gasto' THEN [{_DECLARED}] ELSE ['codigo_unico'] END) AS column_name
    FROM landed_files
)
WHERE NOT list_contains(
    CASE WHEN dataset = 'gasto' THEN list_transform(header, lambda h: lower(h))
         ELSE list_transform(header, lambda h: lower(trim(h))) END, column_name)
"""

STAMP_VERSION_SQL = f"""
SELECT {", ".join("g." + c for c in LEDGER_COLUMNS)},
       strftime(make_timestamp(epoch_us(f.modified_at) - 18000000000), '%Y-%m-%d %H:%M:%S')
           AS fecha_actualizacion_archivo
FROM gasto g LEFT JOIN landed_files f ON g.file_id = f.file_id
"""

VERSION_TEXT_SQL = """
SELECT file_id, strftime(make_timestamp(epoch_us(modified_at) - 18000000000), '%Y-%m-%d %H:%M:%S') AS version
FROM landed_files
"""
