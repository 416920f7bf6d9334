"""Where the budget goes and how it is spent: classifier shares, projections, unusual postings and code names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.calendar import last_closed_year, parse_as_of
from erario.operators.aggregates import exact_sum
from erario.operators.filters import is_national
from erario.operators.joins import checked_broadcast
from erario.schema import LEDGER_COLUMNS
from erario.sources.ledger import CURRENT_ROWS_CTE, Ledger

# The spending classifier, from the widest level to the narrowest.
CLASSIFIER = ("tipo_transaccion", "generica", "subgenerica", "subgenerica_det", "especifica", "especifica_det")
# The last complete month at the default date.
PROJECTED_FROM = 10
# A posting is unusual when it lies this many times the quartiles' distance above the third, on a logarithmic scale.
UNUSUAL_DISTANCE = 1.5
# Columns whose twins name something else or that are named within another code only.
_UNNAMED = ("meta", "ejecutora", "especifica_det")
_NAMED = {"finalidad": "meta_nombre", "sec_ejec": "ejecutora_nombre"} | {
    c: f"{c}_nombre" for c in LEDGER_COLUMNS if f"{c}_nombre" in LEDGER_COLUMNS and c not in _UNNAMED}


def _total(amount: str | Column) -> Column:
    return F.coalesce(exact_sum(amount), F.lit(0.0))


def classifier_shares(national: DataFrame) -> DataFrame:
    """Each year's budget and spending by every level of the classifier, with each part's share of the level above.

    Rows are summed to the narrowest level first, so that only those totals are
    repeated for the wider ones.
    """
    narrow = national.groupBy("ano_eje", *CLASSIFIER).agg(_total("monto_pim").alias("pim"), _total("monto_devengado").alias("devengado"))
    levels = narrow.withColumn("nivel", F.explode(F.sequence(F.lit(1), F.lit(len(CLASSIFIER))))).select(
        "ano_eje", "nivel", *(F.when(F.col("nivel") > i, F.col(c)).alias(c) for i, c in enumerate(CLASSIFIER)), "pim", "devengado")
    totals = levels.groupBy("ano_eje", "nivel", *CLASSIFIER).agg(_total("pim").alias("pim"), _total("devengado").alias("devengado"))
    siblings = Window.partitionBy("ano_eje", "nivel", *(F.when(F.col("nivel") > i + 1, F.col(c)) for i, c in enumerate(CLASSIFIER)))

    def share(amount: str) -> Column:
        parent = F.sum(F.col(amount).cast("decimal(27,9)")).over(siblings).cast("double")
        return F.when(parent > 0, F.col(amount) / parent)
    return totals.withColumns({"parte_pim": share("pim"), "parte_devengado": share("devengado")})


def year_end_projection(national: DataFrame, as_of=None, month: int = PROJECTED_FROM) -> DataFrame:
    """Each sector's spending up to ``month``, projected to December as its earlier closed years went on.

    ``error`` is how far the projection was off, for years that are closed.
    """
    spent = F.col("monto_devengado")
    years = national.where(F.col("sector_nombre").isNotNull()).groupBy("sector_nombre", "ano_eje").agg(
        _total(F.when(F.col("mes_eje").between(1, month), spent)).alias("acumulado"),
        _total(F.when(F.col("mes_eje").between(1, 12), spent)).alias("total")).withColumn(
        "total", F.when(F.col("ano_eje") <= last_closed_year(parse_as_of(as_of)), F.col("total")))
    before = Window.partitionBy("sector_nombre").orderBy("ano_eje").rowsBetween(Window.unboundedPreceding, -1)
    squares = F.sum(F.when(F.col("total").isNotNull(), F.col("acumulado") * F.col("acumulado"))).over(before)
    slope = F.when(squares > 0, F.sum(F.col("acumulado") * F.col("total")).over(before) / squares)
    return years.withColumn("proyeccion", F.col("acumulado") * slope).withColumn(
        "error", F.when(F.col("total") != 0, F.col("proyeccion") / F.col("total") - 1))


def unusual_postings(rows: DataFrame) -> DataFrame:
    """Each entity's months with the number and sum of postings far above the entity's usual ones.

    The quartiles come from sketches, which merge before the shuffle, so an
    entity with a large share of all rows is no burden to one task.
    """
    postings = rows.where("monto_devengado > 0").select(
        F.trim("nivel_gobierno").alias("nivel_gobierno"), F.trim("pliego").alias("pliego"), "ano_eje",
        F.coalesce("mes_eje", F.lit(0)).alias("mes_eje"), "monto_devengado")
    quartiles = F.percentile_approx("monto_devengado", [0.25, 0.75], 1000)
    usual = postings.groupBy(F.col("nivel_gobierno").alias("_level"), F.col("pliego").alias("_entity")).agg(quartiles.alias("q")).select(
        "_level", "_entity", (F.col("q")[1] * F.pow(F.col("q")[1] / F.col("q")[0], F.lit(UNUSUAL_DISTANCE))).alias("limite"))
    limits = checked_broadcast(usual)
    unusual = F.when(F.col("monto_devengado") > F.col("limite"), F.col("monto_devengado"))
    return postings.join(limits, F.col("nivel_gobierno").eqNullSafe(F.col("_level")) & F.col("pliego").eqNullSafe(F.col("_entity"))).groupBy(
        "nivel_gobierno", "pliego", "ano_eje", "mes_eje", "limite").agg(
        F.count("*").alias("registros"), _total("monto_devengado").alias("devengado"),
        F.count(unusual).alias("inusuales"), _total(unusual).alias("monto_inusual")).select(
        "nivel_gobierno", "pliego", "ano_eje", "mes_eje", "registros", "devengado", "limite", "inusuales", "monto_inusual")


def code_names(rows: DataFrame) -> DataFrame:
    """Every code of the reports' dimensions with the names it has had, from when to when, and the one in force.

    Codes and names are trimmed; rows where either is missing don't count.
    """
    pairs = F.array(*(F.struct(F.lit(code).alias("dimension"), F.trim(code).alias("codigo"), F.trim(name).alias("nombre"))
                      for code, name in _NAMED.items()))
    named = rows.select("ano_eje", F.explode(pairs).alias("pair")).select("ano_eje", "pair.*").where("codigo <> '' and nombre <> ''").groupBy(
        "dimension", "codigo", "nombre").agg(F.min("ano_eje").alias("desde"), F.max("ano_eje").alias("hasta"), F.count("*").alias("filas"))
    latest = Window.partitionBy("dimension", "codigo").orderBy(F.desc("hasta"), F.desc("filas"), "nombre")
    return named.withColumn("vigente", F.row_number().over(latest) == 1)


# -- jobs over a table folder -------------------------------------------------

def classifier_shares_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return classifier_shares(Ledger.open(spark, root, as_of).current().where(is_national()))


def year_end_projection_at(spark: SparkSession, root: str, as_of=None, month: int = PROJECTED_FROM) -> DataFrame:
    return year_end_projection(Ledger.open(spark, root, as_of).current().where(is_national()), as_of, month)


def unusual_postings_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return unusual_postings(Ledger.open(spark, root, as_of).current())


def code_names_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return code_names(Ledger.open(spark, root, as_of).current())


# Reference SQL (DuckDB dialect) at the default parameters.
CLASSIFIER_SHARES_SQL = CURRENT_ROWS_CTE + f""", sums AS (
    SELECT ano_eje, {", ".join(CLASSIFIER)}, 6 - length(replace(bin(GROUPING({", ".join(CLASSIFIER)})), '0', '')) AS nivel,
           coalesce(sum(CAST(monto_pim AS DECIMAL(27, 9))), 0) AS pim, coalesce(sum(CAST(monto_devengado AS DECIMAL(27, 9))), 0) AS devengado
    FROM current_rows WHERE nivel_gobierno = 'E' GROUP BY ano_eje, ROLLUP ({", ".join(CLASSIFIER)})
)
SELECT c.ano_eje, c.nivel, {", ".join("c." + c for c in CLASSIFIER)}, CAST(c.pim AS DOUBLE) AS pim, CAST(c.devengado AS DOUBLE) AS devengado,
       CASE WHEN p.pim > 0 THEN CAST(c.pim AS DOUBLE) / CAST(p.pim AS DOUBLE) END AS parte_pim,
       CASE WHEN p.devengado > 0 THEN CAST(c.devengado AS DOUBLE) / CAST(p.devengado AS DOUBLE) END AS parte_devengado
FROM sums c JOIN sums p ON p.ano_eje = c.ano_eje AND p.nivel = c.nivel - 1
 AND {" AND ".join(f"(c.nivel - 1 < {i + 1} OR p.{c} IS NOT DISTINCT FROM c.{c})" for i, c in enumerate(CLASSIFIER))}
"""

YEAR_END_PROJECTION_SQL = CURRENT_ROWS_CTE + f""", years AS (
    SELECT sector_nombre, ano_eje,
           CAST(coalesce(sum(CAST(monto_devengado AS DECIMAL(27, 9))) FILTER (WHERE mes_eje BETWEEN 1 AND {PROJECTED_FROM}), 0) AS DOUBLE) AS acumulado,
           CASE WHEN ano_eje <= 2025 THEN CAST(coalesce(sum(CAST(monto_devengado AS DECIMAL(27, 9))) FILTER (
               WHERE mes_eje BETWEEN 1 AND 12), 0) AS DOUBLE) END AS total
    FROM current_rows WHERE nivel_gobierno = 'E' AND sector_nombre IS NOT NULL GROUP BY sector_nombre, ano_eje
), projected AS (
    SELECT y.*, y.acumulado * (SELECT sum(b.acumulado * b.total) / nullif(sum(b.acumulado * b.acumulado), 0) FROM years b
        WHERE b.sector_nombre = y.sector_nombre AND b.ano_eje < y.ano_eje AND b.total IS NOT NULL) AS proyeccion
    FROM years y
)
SELECT *, proyeccion / nullif(total, 0) - 1 AS error FROM projected
"""

CODE_NAMES_SQL = CURRENT_ROWS_CTE + ", named AS (" + " UNION ALL ".join(
    f"SELECT '{code}' AS dimension, trim({code}) AS codigo, trim({name}) AS nombre, ano_eje FROM current_rows" for code, name in _NAMED.items()) + """
), pairs AS (
    SELECT dimension, codigo, nombre, min(ano_eje) AS desde, max(ano_eje) AS hasta, count(*) AS filas
    FROM named WHERE codigo <> '' AND nombre <> '' GROUP BY ALL
)
SELECT *, NOT EXISTS (SELECT 1 FROM pairs o WHERE o.dimension = p.dimension AND o.codigo = p.codigo AND (
    o.hasta > p.hasta OR o.hasta = p.hasta AND (o.filas > p.filas OR o.filas = p.filas AND o.nombre < p.nombre))) AS vigente
FROM pairs p
"""
