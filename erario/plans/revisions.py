"""What republished ledger files change, and what the reports said before.

A year's ledger is published again and again, and late postings reach back into
months already reported. These jobs correct a stored summary by the rows that
changed, and find the totals that held on a past date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.calendar import as_of_literal, version_text
from erario.operators.aggregates import exact_sum
from erario.operators.filters import FOCUS_SECTOR, is_national
from erario.plans.summaries import sector_summary_rows
from erario.schema import SECTOR_MEASURES, SECTOR_SUMMARY_COLUMNS
from erario.sources.catalog import chosen_over_time, preferred_periods
from erario.sources.tables import Tables

_AMOUNTS = {name for name, _ in SECTOR_MEASURES}


def _month_ends(first: dt.date, last: dt.date) -> tuple[dt.date, ...]:
    """The last day of each month between two first days of months."""
    starts = [dt.date(y, m, 1) for y in range(first.year, last.year + 2) for m in range(1, 13)]
    return tuple(s - dt.timedelta(days=1) for s in starts if first < s <= last + dt.timedelta(days=31))


REPORT_DATES = _month_ends(dt.date(2021, 1, 1), dt.date(2027, 1, 1))


def summary_changes(gasto: DataFrame, landed_files: DataFrame, focus: str = FOCUS_SECTOR) -> DataFrame:
    """The sector summary rows that each republished file withdraws (``cambio`` -1) and adds (1).

    All files are summarised in one scan. A row is the same in two files when
    every column agrees, amounts to the cent; such rows cancel out.
    """
    passages = chosen_over_time(landed_files).where("previous_file_id IS NOT NULL")
    sides = passages.select("previous_file_id", "file_id", "ano_eje", F.explode(F.array(
        F.struct(F.col("previous_file_id").alias("used"), F.lit(-1).alias("cambio")),
        F.struct(F.col("file_id").alias("used"), F.lit(1).alias("cambio")))).alias("side")).select(
        "previous_file_id", "file_id", F.col("ano_eje").alias("_year"), "side.used", "side.cambio")
    used = [r.used for r in sides.select("used").distinct().collect()]  # at most every landed ledger file
    rows = gasto.where(F.col("file_id").isin(used) & is_national()).withColumnRenamed("file_id", "used")
    summaries = sector_summary_rows(rows, focus, by=("used",)).join(
        F.broadcast(sides), "used").where(F.col("ano_eje") == F.col("_year"))
    columns = [F.round(c, 2).alias(c) if c in _AMOUNTS else F.col(c) for c in SECTOR_SUMMARY_COLUMNS]
    return summaries.groupBy("previous_file_id", "file_id", *columns).agg(F.sum("cambio").cast("int").alias("cambio")).where(
        "cambio <> 0").select("previous_file_id", "file_id", "cambio", *SECTOR_SUMMARY_COLUMNS)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """A stored sector summary after one republication; applying it again changes nothing.

    Apply several republications of a year in the order in which they came.
    """
    columns = [F.round(c, 2).alias(c) if c in _AMOUNTS else F.col(c) for c in SECTOR_SUMMARY_COLUMNS]
    both = stored.select(*columns, F.lit(0).alias("cambio")).unionByName(changes.select(*columns, "cambio"))
    return both.groupBy(*SECTOR_SUMMARY_COLUMNS).agg(F.min("cambio").alias("cambio")).where("cambio >= 0").drop("cambio")


def totals_as_reported(gasto: DataFrame, landed_files: DataFrame, dates: Iterable[dt.date] = REPORT_DATES) -> DataFrame:
    """Each national sector's yearly budget and spending as they stood at the end of each date.

    Every file is summed once, however many dates it was valid on.
    """
    periods = preferred_periods(landed_files)
    days = F.array(*(F.struct(F.lit(day).alias("fecha"), as_of_literal(
        dt.datetime.combine(day, dt.time(23, 59, 59))).alias("at")) for day in dates))
    held = F.filter(days, lambda day: (F.col("since") <= day["at"]) & (F.col("until").isNull() | (F.col("until") > day["at"])))
    valid = periods.select("ano_eje", "file_id", version_text("since").alias("version"), held.fecha.alias("fechas")).where(
        F.size("fechas") > 0)
    used = [r.file_id for r in valid.select("file_id").collect()]  # at most every landed ledger file
    totals = gasto.where(F.col("file_id").isin(used) & is_national() & F.col("sector_nombre").isNotNull()).groupBy(
        "file_id", "ano_eje", "sector_nombre").agg(
        F.coalesce(exact_sum("monto_pim"), F.lit(0.0)).alias("pim"), F.coalesce(exact_sum("monto_devengado"), F.lit(0.0)).alias("devengado"))
    return totals.join(F.broadcast(valid), ["file_id", "ano_eje"]).select(
        F.explode("fechas").alias("fecha"), "ano_eje", "sector_nombre", "version", "pim", "devengado")


# -- jobs over a table folder -------------------------------------------------

def summary_changes_at(spark: SparkSession, root: str) -> DataFrame:
    """The changes of every republished ledger file."""
    tables = Tables(spark, root)
    return summary_changes(tables.gasto(), tables.landed_files())


def totals_as_reported_at(spark: SparkSession, root: str, dates: Iterable[dt.date] = REPORT_DATES) -> DataFrame:
    """Sector totals as they stood at the end of each month."""
    tables = Tables(spark, root)
    return totals_as_reported(tables.gasto(), tables.landed_files(), dates)


# Reference SQL (DuckDB dialect) at the default parameters.
TOTALS_AS_REPORTED_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS fecha, CAST(CAST(d AS DATE) || ' 23:59:59-05:00' AS TIMESTAMPTZ) AS day_end
              FROM unnest([{", ".join(f"'{day}'" for day in REPORT_DATES)}]) AS days(d)),
valid AS (
    SELECT fecha, ano_eje, file_id, strftime(make_timestamp(epoch_us(modified_at) - 18000000000), '%Y-%m-%d %H:%M:%S') AS version
    FROM days, landed_files
    WHERE dataset = 'gasto' AND ano_eje IS NOT NULL AND modified_at <= day_end AND variant IN ('Gasto-Diario', 'Gasto-Mensual', 'Gasto')
    QUALIFY row_number() OVER (PARTITION BY fecha, ano_eje ORDER BY list_position(['Gasto-Diario', 'Gasto-Mensual', 'Gasto'], variant),
                               modified_at DESC, file_id DESC) = 1
)
SELECT v.fecha, v.ano_eje, g.sector_nombre, v.version, CAST(coalesce(sum(CAST(monto_pim AS DECIMAL(27, 9))), 0) AS DOUBLE) AS pim,
       CAST(coalesce(sum(CAST(monto_devengado AS DECIMAL(27, 9))), 0) AS DOUBLE) AS devengado
FROM gasto g JOIN valid v ON g.file_id = v.file_id AND g.ano_eje = v.ano_eje
WHERE g.nivel_gobierno = 'E' AND g.sector_nombre IS NOT NULL
GROUP BY ALL
"""
