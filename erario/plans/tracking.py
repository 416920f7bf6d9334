"""Reports that follow the budget over time: spending pace, republished files and active projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.codes import amount_lenient, key_strip_decimal
from erario.operators.aggregates import exact_sum
from erario.operators.filters import is_national
from erario.plans.registers import DEFAULT_ENTITIES, DEFAULT_YEAR, agg_active_keys
from erario.sources.catalog import chosen_over_time
from erario.sources.ledger import Ledger
from erario.sources.registers import Registers
from erario.sources.tables import Tables

_EXACT = "decimal(38,9)"


def spending_pace(national: DataFrame) -> DataFrame:
    """Per sector and month, the share of the yearly budget spent so far, next to a year earlier.

    One aggregation to months, one to a row per sector and year that holds its
    months (at most fourteen), and a look at the year before.
    """
    def amount(name):
        return F.coalesce(F.sum(F.col(name).cast("decimal(27,9)")), F.lit(0)).cast(_EXACT)

    monthly = national.where(F.col("sector_nombre").isNotNull()).groupBy("sector_nombre", "ano_eje", "mes_eje").agg(
        amount("monto_pim").alias("pim"), amount("monto_devengado").alias("devengado"))
    yearly = monthly.groupBy("sector_nombre", "ano_eje").agg(
        F.sum("pim").cast(_EXACT).alias("pim"), F.collect_list(F.struct("mes_eje", "devengado")).alias("months"))
    year_before = Window.partitionBy("sector_nombre").orderBy("ano_eje").rangeBetween(-1, -1)
    both = yearly.withColumn("before", F.first(F.struct("pim", "months")).over(year_before))

    def spent(months):
        upto = F.filter(months, lambda m: m.mes_eje.between(1, F.col("month.mes_eje")))
        return F.aggregate(upto, F.lit(0).cast(_EXACT), lambda total, m: (total + m.devengado).cast(_EXACT)).cast("double")

    def share(months, pim):
        return F.when(pim > 0, spent(months) / pim.cast("double"))

    return both.withColumn("month", F.explode("months")).where(F.col("month.mes_eje").between(1, 12)).select(
        "sector_nombre", "ano_eje", "month.mes_eje", F.col("month.devengado").cast("double").alias("devengado"),
        spent(F.col("months")).alias("devengado_acum"), F.col("pim").cast("double").alias("pim"),
        share(F.col("months"), F.col("pim")).alias("avance"),
        share(F.col("before.months"), F.col("before.pim")).alias("avance_anterior"))


def execution_pace(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The spending pace of every national sector over each year's current file."""
    return spending_pace(Ledger.open(spark, root, as_of).current().where(is_national()))


def file_changes(gasto: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Rows, budget and spending of each entity in a republished file and in the file it replaced.

    Both files of a replacement are read in the same scan, reduced to a row per
    file and entity, and then set side by side.
    """
    passages = chosen_over_time(landed_files).where("previous_file_id IS NOT NULL")
    sides = passages.select("*", F.explode(F.array("previous_file_id", "file_id")).alias("side"))
    used = [r.side for r in sides.select("side").distinct().collect()]  # at most every landed ledger file
    per_file = gasto.where(F.col("file_id").isin(used)).groupBy(
        F.col("file_id").alias("side"), F.trim("nivel_gobierno").alias("nivel_gobierno"),
        F.trim("pliego").alias("pliego")).agg(
        F.count(F.lit(1)).alias("filas"), F.coalesce(exact_sum("monto_pim"), F.lit(0.0)).alias("pim"),
        F.coalesce(exact_sum("monto_devengado"), F.lit(0.0)).alias("devengado"))
    new = F.col("side") == F.col("file_id")
    figures = [F.coalesce(F.max(F.when(side, F.col(name))), F.lit(0)).alias(f"{name}_{when}")
               for name in ("filas", "pim", "devengado") for when, side in (("antes", ~new), ("despues", new))]
    return per_file.join(F.broadcast(sides), "side").groupBy(
        "ano_eje", "previous_file_id", "file_id", "nivel_gobierno", "pliego").agg(*figures)


def republication_changes(spark: SparkSession, root: str) -> DataFrame:
    """What every republished ledger file changed, per budget entity."""
    tables = Tables(spark, root)
    return file_changes(tables.gasto(), tables.landed_files())


def project_tracking(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, entities=DEFAULT_ENTITIES,
                     as_of=None) -> DataFrame:
    """Each active project's budget and spending, next to the cost, progress and closure in the registers."""
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    keys = agg_active_keys(spark, root, year, entities, as_of)
    spent = ledger.current(years=[y for y in ledger.years() if y <= year]).groupBy(
        F.substring("producto_proyecto", 1, 7).alias("cui")).agg(
        F.coalesce(exact_sum("monto_devengado"), F.lit(0.0)).alias("devengado_total"))
    dataset, progress = F.col("dataset"), amount_lenient("avance_fisico")
    latest = F.struct(F.coalesce("mes_reporte", F.lit("")).alias("month"), progress.alias("progress"))
    known = Registers(tables.inversiones(), tables.landed_files(), as_of).latest_rows(
        ["detalle", "formato12b", "cierre"]).groupBy(key_strip_decimal("codigo_unico").alias("cui")).agg(
        F.max(F.when(dataset == "detalle", amount_lenient("costo_actualizado"))).alias("costo"),
        F.max(F.when((dataset == "formato12b") & progress.isNotNull(), latest)).alias("latest"),
        F.bool_or(dataset == "cierre").alias("cerrado"))
    return keys.join(spent, "cui", "left").join(known, "cui", "left").select(
        "cui", "pim", "devengado", "devengado_total", "costo", F.col("latest.progress").alias("avance_fisico"),
        F.coalesce("cerrado", F.lit(False)).alias("cerrado"),
        (F.col("devengado_total") > F.col("costo")).alias("excede_costo"))
