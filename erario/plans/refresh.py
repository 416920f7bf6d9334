"""Calendar rules and freshness decisions of the recurring jobs.

A fiscal year stays live through January of the next year and closes on
1 February (at UTC-5). Live years are rebuilt daily when their source file
changes; closed years are archived once into the history tables and never
reread. Every decision here is a small table operation over the source
catalog and the stored run state (one row per dataset and item), joined by
year; the facts are then selected with those years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.calendar import UNKNOWN_VERSION, last_closed_year, local_date, parse_as_of
from erario.sources.catalog import DAILY_ONLY, SOURCE_CATALOG_SQL, ledger_catalog
from erario.sources.ledger import Ledger
from erario.sources.tables import Tables

FIRST_ARCHIVED_YEAR = 2020
FIRST_LIVE_ARCHIVE_YEAR = 2026
ARCHIVE_STATE = "historico"
LIVE_STATE = "resumen_vivo"


def _years(spark: SparkSession, years) -> DataFrame:
    schema = T.StructType([T.StructField("ano_eje", T.IntegerType())])
    return spark.createDataFrame([(int(y),) for y in years], schema)


def _year_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Years first..last as a table; empty when last < first (never counts down)."""
    return spark.range(first, max(first, last + 1)).select(F.col("id").cast("int").alias("ano_eje"))


def state_items(state: DataFrame, dataset: str) -> DataFrame:
    """Stored rows of one dataset: item and version."""
    return state.where(F.col("dataset") == F.lit(dataset)).select("item", "version")


def archived_years(state: DataFrame) -> DataFrame:
    return (state_items(state, ARCHIVE_STATE)
            .select(F.col("item").try_cast("int").alias("ano_eje"))
            .where(F.col("ano_eje").isNotNull()).distinct())


def year_closed(gasto: DataFrame, as_of=None) -> DataFrame:
    """Each ledger year marked closed or open at the as-of date."""
    last = last_closed_year(parse_as_of(as_of))
    return (gasto.select("ano_eje").distinct()
            .select("ano_eje", (F.col("ano_eje") <= F.lit(last)).alias("closed")))


def rows_live(spark: SparkSession, state: DataFrame, as_of=None) -> DataFrame:
    """Years the daily summary rebuilds: the current one, the previous one in
    January, and closed years from 2026 on that are not archived yet."""
    day = local_date(parse_as_of(as_of))
    last = last_closed_year(parse_as_of(as_of))
    always = [day.year] + ([day.year - 1] if day.month == 1 else [])
    lagging = _year_range(spark, FIRST_LIVE_ARCHIVE_YEAR, last).join(
        F.broadcast(archived_years(state)), "ano_eje", "left_anti")
    return _years(spark, always).unionByName(lagging).distinct()


def rows_pending_archive(spark: SparkSession, state: DataFrame, as_of=None) -> DataFrame:
    """Closed years from 2020 on that the history tables do not hold yet."""
    last = last_closed_year(parse_as_of(as_of))
    return _year_range(spark, FIRST_ARCHIVED_YEAR, last).join(
        F.broadcast(archived_years(state)), "ano_eje", "left_anti")


def _known(version):
    """NULL for unknown versions ('No disponible' or empty)."""
    return F.when(~version.isin(UNKNOWN_VERSION, ""), version)


def stale_monotonic(spark: SparkSession, landed_files: DataFrame, state: DataFrame,
                    as_of=None, catalog: DataFrame | None = None) -> DataFrame:
    """Whether the live summaries need a rebuild, one row per live year kept.

    A year is new when nothing is stored or the daily file's version is later;
    versions never go back. The refresh is 'rebuild' when any year is new or
    the set of kept years differs from the stored one, 'cancel' when a live
    year has no file (outside January's not-yet-published new year), else 'skip'.
    The table is bounded by the handful of live years. ``catalog`` may pass
    an already computed daily-file catalog.
    """
    as_of = parse_as_of(as_of)
    day = local_date(as_of)
    catalog = (catalog if catalog is not None else ledger_catalog(landed_files, as_of, DAILY_ONLY)).select(
        "ano_eje", F.col("version").alias("source_version"))
    stored = state_items(state, LIVE_STATE).select(
        F.col("item").try_cast("int").alias("ano_eje"), _known(F.col("version")).alias("stored_version"))
    live = rows_live(spark, state, as_of)
    joined = (live.join(F.broadcast(catalog), "ano_eje", "left")
              .join(F.broadcast(stored), "ano_eje", "left"))
    unpublished_new_year = (F.col("source_version").isNull() & F.lit(day.month == 1)
                            & (F.col("ano_eje") == F.lit(day.year)))
    kept = joined.where(~unpublished_new_year)
    is_new = (F.col("source_version").isNotNull()
              & (F.col("stored_version").isNull() | (F.col("source_version") > F.col("stored_version"))))
    kept = kept.select(
        "ano_eje", "stored_version", "source_version",
        F.when(is_new, F.col("source_version")).otherwise(F.col("stored_version")).alias("kept_version"),
        is_new.alias("is_new"))
    # Live and stored years are a handful of rows: one window partition holds them.
    everything = Window.partitionBy(F.lit(0))
    cancel = F.max(F.col("source_version").isNull().cast("int")).over(everything) == 1
    any_new = F.max(F.col("is_new").cast("int")).over(everything) == 1
    kept_set = F.array_sort(F.collect_set("ano_eje").over(everything))
    with_sets = kept.withColumn("_kept", kept_set).withColumn("_cancel", cancel).withColumn("_new", any_new)
    # The stored live set is as small as the live set; read it to compare sets.
    stored_list = sorted(r.ano_eje for r in stored.where("ano_eje IS NOT NULL").collect())
    same_set = F.col("_kept") == F.array(*[F.lit(y) for y in stored_list]).cast("array<int>")
    refresh = (F.when(F.col("_cancel"), F.lit("cancel"))
               .when(F.col("_new") | ~same_set, F.lit("rebuild"))
               .otherwise(F.lit("skip")))
    return with_sets.select("ano_eje", "stored_version", "source_version", "kept_version", "is_new",
                            refresh.alias("refresh"))


def stale_by_stamp(spark: SparkSession, ledger: Ledger, state: DataFrame, years=(2024, 2025, 2026),
                   forced: bool = False) -> DataFrame:
    """Per requested year: stale unless the stored stamps are exactly the current version."""
    from erario.plans.transfers import TRANSFER_STATE

    source = ledger.catalog.select("ano_eje", F.col("version").alias("source_version"))
    stored = state_items(state, TRANSFER_STATE).select(
        F.col("item").try_cast("int").alias("ano_eje"), F.col("version").alias("stored_version"))
    joined = (_years(spark, years).join(F.broadcast(source), "ano_eje", "left")
              .join(F.broadcast(stored), "ano_eje", "left"))
    fresh = (F.lit(not forced) & _known(F.col("source_version")).isNotNull()
             & F.coalesce(F.col("stored_version") == F.col("source_version"), F.lit(False)))
    return joined.select("ano_eje", "stored_version", "source_version", (~fresh).alias("stale"))


def stamp_newest_year(catalog: DataFrame, years=(2025, 2026)) -> DataFrame:
    """The version of the highest requested year that has one (one row, or none)."""
    newest = F.max_by(F.struct("ano_eje", "version"), F.col("ano_eje"))
    return (catalog.where(F.col("ano_eje").isin(list(years)) & F.col("version").isNotNull())
            .agg(newest.alias("n"))
            .select(F.col("n.ano_eje").alias("ano_eje"), F.col("n.version").alias("stamp"))
            .where(F.col("ano_eje").isNotNull()))


# -- jobs over a table folder -------------------------------------------------

def year_closed_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return year_closed(Tables(spark, root).gasto(), as_of)


def rows_live_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rows_live(spark, Tables(spark, root).control_versions(), as_of)


def rows_pending_archive_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rows_pending_archive(spark, Tables(spark, root).control_versions(), as_of)


def stale_monotonic_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    tables = Tables(spark, root)
    return stale_monotonic(spark, tables.landed_files(), tables.control_versions(), as_of)


def stale_by_stamp_at(spark: SparkSession, root: str, years=(2024, 2025, 2026), as_of=None,
                      forced: bool = False) -> DataFrame:
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    return stale_by_stamp(spark, ledger, tables.control_versions(), years, forced)


def stamp_newest_year_at(spark: SparkSession, root: str, years=(2025, 2026), as_of=None) -> DataFrame:
    catalog = ledger_catalog(Tables(spark, root).landed_files(), as_of)
    return stamp_newest_year(catalog, years)


# Reference SQL (DuckDB dialect) at the default as-of instant (last closed year 2025).
YEAR_CLOSED_SQL = "SELECT DISTINCT ano_eje, ano_eje <= 2025 AS closed FROM gasto"

ROWS_LIVE_SQL = """
SELECT 2026 AS ano_eje
UNION
SELECT y FROM range(2026, 2026) t(y)
WHERE y NOT IN (SELECT TRY_CAST(item AS INTEGER) FROM control_versions WHERE dataset = 'historico')
"""

ROWS_PENDING_ARCHIVE_SQL = """
SELECT CAST(y AS INTEGER) AS ano_eje FROM range(2020, 2026) t(y)
WHERE y NOT IN (SELECT TRY_CAST(item AS INTEGER) FROM control_versions
                WHERE dataset = 'historico' AND TRY_CAST(item AS INTEGER) IS NOT NULL)
"""

STALE_BY_STAMP_SQL = f"""
WITH catalog AS ({SOURCE_CATALOG_SQL}),
requested AS (SELECT unnest([2024, 2025, 2026]) AS ano_eje),
stored AS (SELECT TRY_CAST(item AS INTEGER) AS ano_eje, version FROM control_versions
           WHERE dataset = 'transferencias_gore')
SELECT r.ano_eje, s.version AS stored_version, c.version AS source_version,
       NOT (c.version IS NOT NULL AND c.version NOT IN ('No disponible', '')
            AND coalesce(s.version = c.version, false)) AS stale
FROM requested r LEFT JOIN catalog c ON r.ano_eje = c.ano_eje LEFT JOIN stored s ON r.ano_eje = s.ano_eje
"""

STAMP_NEWEST_YEAR_SQL = f"""
SELECT ano_eje, version AS stamp FROM ({SOURCE_CATALOG_SQL})
WHERE ano_eje IN (2025, 2026) AND version IS NOT NULL
ORDER BY ano_eje DESC LIMIT 1
"""
