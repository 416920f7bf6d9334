"""Investment projects in the ledger: idle ones, those behind their spending, and those that a text names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.calendar import local_date, parse_as_of
from erario.functions.codes import amount_lenient, key_from_label, key_strip_decimal
from erario.operators.aggregates import exact_sum
from erario.operators.joins import checked_broadcast
from erario.sources.ledger import Ledger
from erario.sources.registers import Registers
from erario.sources.tables import Tables

PROGRESS_REGISTER, COST_REGISTER = "formato12b", "detalle"
FIRST_REPORTED_MONTH = 201901
# Latin letters with accents, and the letters they are without them.
_ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
             if unicodedata.normalize("NFD", chr(c)) != chr(c)}


def project_rows(rows: DataFrame) -> DataFrame:
    """Ledger rows of projects, with the project's seven-digit key ``cui``."""
    return rows.where(F.trim("tipo_act_proy_nombre") == "PROYECTO").withColumn(
        "cui", key_from_label(F.trim("producto_proyecto"))).where("cui IS NOT NULL")


def registered_costs(registers: Registers) -> DataFrame:
    """Each project's latest registered cost, the highest if its rows differ."""
    return registers.latest_rows([COST_REGISTER]).groupBy(key_strip_decimal("codigo_unico").alias("cui")).agg(
        F.max(amount_lenient("costo_actualizado")).alias("costo"))


def stalled_projects(rows: DataFrame, as_of=None) -> DataFrame:
    """Budgeted projects with their idle months in a row, up to the last complete month.

    Idle stretches are the gaps between a project's months with spending, so
    months without any row need not be made up.
    """
    today = local_date(parse_as_of(as_of))
    end = today.year * 12 + today.month - 1  # months are counted from year 0; this one isn't complete
    month = F.when(F.col("mes_eje").between(1, 12), F.col("ano_eje") * 12 + F.col("mes_eje") - 1)
    monthly = project_rows(rows).groupBy("cui", "ano_eje", month.alias("month")).agg(
        exact_sum("monto_devengado").alias("spent"),
        F.sum(F.when(F.col("ano_eje") == today.year, F.col("monto_pim")).cast("decimal(27,9)")).alias("pim"))
    active = F.when((F.col("spent") > 0) & (F.col("month") < end), F.col("month"))
    projects = monthly.groupBy("cui").agg(F.sum("pim").cast("double").alias("pim"), F.min("ano_eje").alias("first"),
                                          F.array_sort(F.collect_set(active)).alias("active")).where("pim > 0")
    edges = projects.select("cui", "pim", "active", F.concat(
        F.array(F.col("first") * 12 - 1), "active", F.array(F.greatest(F.lit(end), F.col("first") * 12))).alias("edges"))
    gaps = F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda i: F.struct(
        (F.get("edges", i) - F.get("edges", i - 1) - 1).alias("months"), (-F.get("edges", i - 1)).alias("before")))

    def first_day(month: Column) -> Column:
        return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    longest = F.array_max("gaps")
    return edges.withColumn("gaps", gaps).select(
        "cui", "pim", F.element_at("gaps", -1)["months"].cast("int").alias("meses_parado"), longest["months"].cast("int").alias("racha_maxima"),
        F.when(longest["months"] > 0, first_day(1 - longest["before"])).alias("racha_desde"),
        F.when(F.size("active") > 0, first_day(F.array_max("active"))).alias("ultimo_gasto"))


def progress_gap(rows: DataFrame, registers: Registers, as_of=None) -> DataFrame:
    """Each project's reported physical progress next to the share of its cost spent by that month.

    Reports and monthly spending are put in one order per project, and each
    report takes the running sum before it.
    """
    today = local_date(parse_as_of(as_of))
    month = F.when(F.col("mes_reporte").rlike("^[0-9]{4}(0[1-9]|1[0-2])$"), F.col("mes_reporte").try_cast("int"))
    reports = registers.latest_rows([PROGRESS_REGISTER]).select(
        key_strip_decimal("codigo_unico").alias("cui"), month.alias("month"), amount_lenient("avance_fisico").alias("progress")).where(
        F.col("cui").rlike("^[0-9]{7}$") & F.col("progress").isNotNull()
        & F.col("month").between(FIRST_REPORTED_MONTH, today.year * 100 + today.month)).groupBy("cui", "month").agg(
        F.max("progress").alias("progress"))
    spent = rows.groupBy(F.substring("producto_proyecto", 1, 7).alias("cui"), (
        F.col("ano_eje") * 100 + F.coalesce("mes_eje", F.lit(0))).alias("month")).agg(
        F.sum(F.col("monto_devengado").cast("decimal(27,9)")).alias("spent"))
    so_far = F.sum("spent").over(Window.partitionBy("cui").orderBy("month"))  # rows of the same month included
    both = spent.join(reports.select("cui").distinct(), "cui", "left_semi").unionByName(reports, allowMissingColumns=True)
    found = both.withColumn("devengado_acum", F.coalesce(so_far, F.lit(0)).cast("double")).where("progress IS NOT NULL")
    share = F.when(F.col("costo") > 0, 100 * F.col("devengado_acum") / F.col("costo"))
    return found.join(registered_costs(registers), "cui", "left").select(
        "cui", F.col("month").alias("mes_reporte"), F.col("progress").alias("avance_fisico"), "devengado_acum", "costo",
        share.alias("avance_financiero"), (F.col("progress") - share).alias("brecha"))


def distinct_words(text: str) -> Column:
    """The distinct runs of letters and digits, whatever their case and accents."""
    plain = F.translate(F.regexp_replace(text, r"\p{M}", ""), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.array_distinct(F.array_remove(F.split(F.lower(plain), r"[^\p{L}\p{N}]+"), ""))


def code_suggestions(matriz: DataFrame, rows: DataFrame) -> DataFrame:
    """For each watch-list row without a code, the projects whose name is most like its text.

    Names are found through the words that they share with the sheet, which is
    the smaller side; texts are compared by the share of their words in common.
    """
    asked = matriz.where("proyecto IS NULL").select("row_no", distinct_words("actividad").alias("words"))
    names = project_rows(rows).where("producto_proyecto_nombre IS NOT NULL").select(
        "cui", F.col("producto_proyecto_nombre").alias("nombre")).distinct().withColumn("words", distinct_words("nombre"))
    wanted = checked_broadcast(asked.select("row_no", F.size("words").alias("asked"), F.explode("words").alias("word")))
    shared = names.select("cui", "nombre", F.size("words").alias("named"), F.explode("words").alias("word")).join(wanted, "word").groupBy(
        "row_no", "cui", "nombre", "asked", "named").agg(F.count("*").alias("both"))
    likeness = F.col("both") / (F.col("asked") + F.col("named") - F.col("both"))
    projects = shared.groupBy("row_no", "cui").agg(F.max(F.struct(likeness.alias("similitud"), "nombre")).alias("best"))
    most = projects.groupBy("row_no").agg(F.max("best.similitud").alias("most"))
    found = projects.join(most, "row_no").where(F.col("best.similitud") == F.col("most")).select(
        "row_no", "cui", "best.nombre", "best.similitud")
    return asked.select("row_no").join(found, "row_no", "left")


# -- jobs over a table folder -------------------------------------------------

def stalled_projects_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return stalled_projects(Ledger.open(spark, root, as_of).current(), as_of)


def progress_gap_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    tables = Tables(spark, root)
    ledger = Ledger(tables.gasto(), tables.landed_files(), as_of)
    return progress_gap(ledger.current(), Registers(tables.inversiones(), tables.landed_files(), as_of), as_of)


def watchlist_code_suggestions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return code_suggestions(Tables(spark, root).matriz(), Ledger.open(spark, root, as_of).current())
