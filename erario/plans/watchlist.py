"""Budget and accrued spending of watch-listed projects.

The watch-list sheet names project keys; the report keeps ledger rows whose
untrimmed project code is on the list and whose funding item is exactly 13
after trimming. PIM repeats across the months of a budget line, so each line
(all ledger columns except the month and the amounts) is first collapsed to
its largest PIM and its summed accrued spending, and the lines are then
summed up to the 28 report dimensions. Both steps are plain aggregations, so
a hot project is combined map-side before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.calendar import local_date, parse_as_of
from erario.functions.codes import code_from_number
from erario.operators.aggregates import exact_sum
from erario.operators.filters import DONATIONS_ITEM, is_item
from erario.operators.joins import anti_join, semi_join
from erario.schema import LINE_KEY, STAMP_COLUMN, STATUS_SCHEMA, WATCHLIST_DIMENSIONS
from erario.sources.catalog import DAILY_CATALOG_SQL, DAILY_ONLY, SOURCE_CATALOG_SQL
from erario.sources.ledger import LEDGER_COLUMNS_SQL, Ledger, conform
from erario.sources.tables import Tables

HISTORY_YEARS = tuple(range(2021, 2026))
HISTORY_DATASET = "ejecucion_historica"


def watchlist_codes(matriz: DataFrame) -> DataFrame:
    """Distinct project codes named by the sheet, as integer text."""
    return (matriz.where(F.col("proyecto").isNotNull())
            .select(code_from_number("proyecto").alias("code")).distinct())


def code_from_number_rows(matriz: DataFrame) -> DataFrame:
    """Each sheet row with its project cell as code text."""
    return matriz.select("row_no", "proyecto", code_from_number("proyecto").alias("code"))


def watchlist_profile(matriz: DataFrame) -> DataFrame:
    """Rows, distinct codes and rows without a code, in one pass."""
    return matriz.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct(code_from_number("proyecto")).alias("codigos"),
        F.count_if(F.col("proyecto").isNull()).alias("sin_codigo"))


def semi_watchlist(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose untrimmed project code equals a watch-list code (each row once)."""
    matched = semi_join(rows, codes.withColumnRenamed("code", "producto_proyecto"), "producto_proyecto")
    return matched.select(*rows.columns)


def watchlist_rows(rows: DataFrame, codes: DataFrame, item: str = DONATIONS_ITEM) -> DataFrame:
    """The report's row filter: watch-listed project and funding item ``item``."""
    return semi_watchlist(rows.where(is_item(item)), codes)


def line_collapse(rows: DataFrame) -> DataFrame:
    """Per budget line: largest modified budget and summed accrued spending."""
    return rows.groupBy(*LINE_KEY).agg(F.max("monto_pim").alias("pim_linea"),
                                       exact_sum("monto_devengado").alias("devengado_linea"))


def line_rollup(lines: DataFrame) -> DataFrame:
    """Collapsed lines summed to the 28 report dimensions."""
    return lines.groupBy(*WATCHLIST_DIMENSIONS).agg(
        exact_sum("pim_linea").alias("monto_pim"), exact_sum("devengado_linea").alias("monto_devengado"))


def unmatched_codes(codes: DataFrame, matched_rows: DataFrame) -> DataFrame:
    """Watch-list codes that no report row matched."""
    found = matched_rows.select(F.col("producto_proyecto").alias("code")).distinct()
    return anti_join(codes, found, "code")


# -- jobs over a table folder -------------------------------------------------

def current_year(as_of=None) -> int:
    return local_date(parse_as_of(as_of)).year


def _current_ledger(tables: Tables, as_of) -> Ledger:
    """The current year's report reads only a daily file."""
    return Ledger(tables.gasto(), tables.landed_files(), as_of, DAILY_ONLY)


def watchlist_current(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """This year's watch-list report, stamped with the file version."""
    tables = Tables(spark, root)
    ledger = _current_ledger(tables, as_of)
    year = current_year(as_of)
    rows = watchlist_rows(ledger.current(years=[year]), watchlist_codes(tables.matriz()))
    version = ledger.entry(year).version if ledger.entry(year) else None
    return line_rollup(line_collapse(rows)).withColumn(STAMP_COLUMN, F.lit(version).cast("string"))


def watchlist_history(spark: SparkSession, root: str, years=HISTORY_YEARS, as_of=None) -> DataFrame:
    """The report for each closed year, stacked, unstamped; years with no file are skipped."""
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    rows = watchlist_rows(ledger.current(years=years), watchlist_codes(tables.matriz()))
    return line_rollup(line_collapse(rows))


def agg_line_collapse(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    tables = Tables(spark, root)
    ledger = _current_ledger(tables, as_of)
    rows = watchlist_rows(ledger.current(years=[current_year(as_of)]), watchlist_codes(tables.matriz()))
    return line_collapse(rows)


def agg_line_rollup(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return line_rollup(agg_line_collapse(spark, root, as_of))


def semi_watchlist_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Current rows of every year whose project code is on the watch-list."""
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    return semi_watchlist(ledger.current(), watchlist_codes(tables.matriz()))


def anti_unmatched(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Codes matched in neither the history years nor the current year."""
    tables = Tables(spark, root)
    codes = watchlist_codes(tables.matriz())
    history = Ledger(tables.gasto(), tables.landed_files(), as_of)
    current = _current_ledger(tables, as_of)
    year = current_year(as_of)
    entries = ([e for e in history.entries if e.key in HISTORY_YEARS]
               + [e for e in current.entries if e.key == year])
    rows = watchlist_rows(conform(tables.gasto(), entries), codes)
    return unmatched_codes(codes, rows)


class NoDailyFile(RuntimeError):
    """The current year has no daily file, so no code could match."""


def watchlist_unmatched_current(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Watch-list codes without a row in the current year's report; fails when the year has no file."""
    tables = Tables(spark, root)
    ledger, year = _current_ledger(tables, as_of), current_year(as_of)
    if ledger.entry(year) is None:
        raise NoDailyFile(f"no daily ledger file for {year}")
    codes = watchlist_codes(tables.matriz())
    return unmatched_codes(codes, watchlist_rows(ledger.current(years=[year]), codes))


def watchlist_codes_at(spark: SparkSession, root: str) -> DataFrame:
    return watchlist_codes(Tables(spark, root).matriz())


def watchlist_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return watchlist_profile(Tables(spark, root).matriz())


def code_from_number_at(spark: SparkSession, root: str) -> DataFrame:
    return code_from_number_rows(Tables(spark, root).matriz())


def scan_wide(spark: SparkSession, root: str, year: int = 2026, as_of=None) -> DataFrame:
    """All 58 ledger columns of one year's current rows, nothing pruned."""
    return Ledger.open(spark, root, as_of).current(years=[year])


# Reference SQL (DuckDB dialect) at the default parameters.
WATCHLIST_CODES_SQL = """
SELECT DISTINCT CAST(CAST(trunc(proyecto) AS BIGINT) AS VARCHAR) AS code FROM matriz
WHERE proyecto IS NOT NULL
"""

CODE_FROM_NUMBER_SQL = """
SELECT row_no, proyecto, CAST(CAST(trunc(proyecto) AS BIGINT) AS VARCHAR) AS code FROM matriz
"""

WATCHLIST_PROFILE_SQL = """
SELECT count(*) AS filas, count(DISTINCT CAST(CAST(trunc(proyecto) AS BIGINT) AS VARCHAR)) AS codigos,
       count(*) FILTER (WHERE proyecto IS NULL) AS sin_codigo
FROM matriz
"""

SEMI_WATCHLIST_SQL = f"""
WITH catalog AS ({SOURCE_CATALOG_SQL})
SELECT {", ".join("g." + c for c in LEDGER_COLUMNS_SQL.split(", "))}
FROM gasto g JOIN catalog c ON g.file_id = c.file_id AND g.ano_eje = c.ano_eje
WHERE g.producto_proyecto IN ({WATCHLIST_CODES_SQL})
"""

ANTI_UNMATCHED_SQL = f"""
WITH history AS ({SOURCE_CATALOG_SQL}),
daily AS ({DAILY_CATALOG_SQL}),
chosen AS (SELECT ano_eje, file_id FROM history WHERE ano_eje BETWEEN 2021 AND 2025
           UNION ALL SELECT ano_eje, file_id FROM daily WHERE ano_eje = 2026),
found AS (
    SELECT DISTINCT g.producto_proyecto AS code FROM gasto g
    JOIN chosen c ON g.file_id = c.file_id AND g.ano_eje = c.ano_eje
    WHERE trim(g.rubro) = '13'
)
SELECT code FROM ({WATCHLIST_CODES_SQL}) WHERE code NOT IN (SELECT code FROM found WHERE code IS NOT NULL)
"""

SCAN_WIDE_SQL = f"""
WITH catalog AS ({SOURCE_CATALOG_SQL})
SELECT {", ".join("g." + c for c in LEDGER_COLUMNS_SQL.split(", "))}
FROM gasto g JOIN catalog c ON g.file_id = c.file_id AND g.ano_eje = c.ano_eje
WHERE g.ano_eje = 2026
"""


def run_watchlist_current(spark: SparkSession, root: str, out_dir: str, as_of=None) -> DataFrame:
    """Publish this year's report (replacing it); returns the watch-list codes with no row."""
    from erario.sinks.csv import write_csv

    year = current_year(as_of)
    write_csv(watchlist_current(spark, root, as_of), f"{out_dir}/ejecucion_{year}")
    return watchlist_unmatched_current(spark, root, as_of)


def run_watchlist_history(spark: SparkSession, root: str, out_dir: str, years=HISTORY_YEARS,
                          as_of=None) -> tuple[DataFrame, DataFrame]:
    """Publish the stacked history; returns the status of every year and the unmatched codes.

    A year without a landed file is reported as failed and left out.
    """
    from erario.sinks.csv import write_csv

    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    report = watchlist_history(spark, root, years, as_of).checkpoint()  # published and counted
    write_csv(report, f"{out_dir}/ejecucion_historica_{min(years)}_{max(years)}")
    counts = {r.ano_eje: r["count"] for r in report.groupBy("ano_eje").count().collect()}
    status = [(HISTORY_DATASET, str(y), "written", counts.get(y, 0), None) if ledger.entry(y) else
              (HISTORY_DATASET, str(y), "failed", None, "no landed file") for y in years]
    return spark.createDataFrame(status, STATUS_SCHEMA), unmatched_codes(watchlist_codes(tables.matriz()), report)
