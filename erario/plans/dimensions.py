"""Lookup tables of report dimensions: each distinct raw value with its normalised form.

These list, over all ledger (or register, or sheet) rows, every distinct raw
value of a dimension next to the label or code the reports derive from it,
so data teams can review how codes and names collapse. Each is one scan and
one distinct-aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.calendar import month_default, month_label, month_start
from erario.functions.codes import amount_lenient, key_from_label, key_strip_decimal, strip_zeros
from erario.functions.labels import (
    CLASSIFIER_PARTS, classifier_label, code_name_label, generic_label, project_label,
)
from erario.sources.tables import Tables

LABEL_PAIRS = ("pliego", "ejecutora", "fuente_financiamiento", "programa_ppto")
STRIPPED_CODES = ("finalidad", "rubro", "programa_ppto", "producto_proyecto", "actividad_accion_obra",
                  "funcion", "division_funcional", "grupo_funcional")
LENIENT_AMOUNTS = ("monto_viable", "costo_actualizado", "deven_acumulado", "avance_fisico")


def _pairs(df: DataFrame, columns, value_fields: list[str]) -> DataFrame:
    """Unpivot the listed columns into (name, value...) rows, one pass."""
    entries = [F.struct(F.lit(c).alias("name"), *[F.col(f.format(c)).alias(f"v{i}")
                                                   for i, f in enumerate(value_fields)])
               for c in columns]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").distinct()


def code_name_labels(gasto: DataFrame) -> DataFrame:
    pairs = _pairs(gasto, LABEL_PAIRS, ["{}", "{}_nombre"])
    return pairs.select(F.col("name").alias("pair"), F.col("v0").alias("code"), F.col("v1").alias("name"),
                        code_name_label("v0", "v1").alias("label"))


def generic_labels(gasto: DataFrame) -> DataFrame:
    cols = ["tipo_transaccion", "generica", "generica_nombre"]
    return gasto.select(*cols).distinct().withColumn("label", generic_label(*cols))


def classifier_labels(gasto: DataFrame) -> DataFrame:
    return gasto.select(*CLASSIFIER_PARTS).distinct().withColumn("clasificador", classifier_label())


def project_labels_lookup(gasto: DataFrame) -> DataFrame:
    cols = ["tipo_act_proy_nombre", "producto_proyecto", "producto_proyecto_nombre"]
    return gasto.select(*cols).distinct().withColumn("label", project_label(*cols))


def month_labels(gasto: DataFrame) -> DataFrame:
    return gasto.select("mes_eje").distinct().withColumn("mes", month_label("mes_eje"))


def month_starts(gasto: DataFrame) -> DataFrame:
    return gasto.select("ano_eje", "mes_eje").distinct().withColumn("fecha", month_start("ano_eje", "mes_eje"))


def month_defaults(gasto: DataFrame) -> DataFrame:
    return gasto.select("mes_eje").distinct().withColumn("mes_eje_report", month_default("mes_eje"))


def stripped_codes(gasto: DataFrame) -> DataFrame:
    pairs = _pairs(gasto, STRIPPED_CODES, ["{}"])
    return pairs.select(F.col("name").alias("column_name"), F.col("v0").alias("value"),
                        strip_zeros("v0").alias("normalised"))


def register_keys(inversiones: DataFrame) -> DataFrame:
    return inversiones.select("codigo_unico").distinct().withColumn("cui", key_strip_decimal("codigo_unico"))


def label_keys(gasto: DataFrame) -> DataFrame:
    labels = gasto.select(project_label("tipo_act_proy_nombre", "producto_proyecto",
                                        "producto_proyecto_nombre").alias("label")).distinct()
    return labels.withColumn("cui", key_from_label("label"))


def lenient_amounts(inversiones: DataFrame) -> DataFrame:
    pairs = _pairs(inversiones, LENIENT_AMOUNTS, ["{}"])
    number = amount_lenient("v0")
    return pairs.select(F.col("name").alias("column_name"), F.col("v0").alias("value"),
                        number.alias("number"), F.coalesce(number, F.lit(0.0)).alias("number_or_zero"))


# -- jobs over a table folder -------------------------------------------------

def label_code_name(spark: SparkSession, root: str) -> DataFrame:
    return code_name_labels(Tables(spark, root).gasto())


def label_generic(spark: SparkSession, root: str) -> DataFrame:
    return generic_labels(Tables(spark, root).gasto())


def label_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classifier_labels(Tables(spark, root).gasto())


def label_project(spark: SparkSession, root: str) -> DataFrame:
    return project_labels_lookup(Tables(spark, root).gasto())


def month_label_at(spark: SparkSession, root: str) -> DataFrame:
    return month_labels(Tables(spark, root).gasto())


def month_start_at(spark: SparkSession, root: str) -> DataFrame:
    return month_starts(Tables(spark, root).gasto())


def month_default_at(spark: SparkSession, root: str) -> DataFrame:
    return month_defaults(Tables(spark, root).gasto())


def code_strip_zeros(spark: SparkSession, root: str) -> DataFrame:
    return stripped_codes(Tables(spark, root).gasto())


def key_strip_decimal_at(spark: SparkSession, root: str) -> DataFrame:
    return register_keys(Tables(spark, root).inversiones())


def key_from_label_at(spark: SparkSession, root: str) -> DataFrame:
    return label_keys(Tables(spark, root).gasto())


def amount_lenient_at(spark: SparkSession, root: str) -> DataFrame:
    return lenient_amounts(Tables(spark, root).inversiones())


# Reference SQL (DuckDB dialect).
_MONTHS_SQL = """CASE mes_eje WHEN 1 THEN 'Ene' WHEN 2 THEN 'Feb' WHEN 3 THEN 'Mar' WHEN 4 THEN 'Abr'
    WHEN 5 THEN 'May' WHEN 6 THEN 'Jun' WHEN 7 THEN 'Jul' WHEN 8 THEN 'Ago' WHEN 9 THEN 'Set'
    WHEN 10 THEN 'Oct' WHEN 11 THEN 'Nov' WHEN 12 THEN 'Dic' ELSE 'Sin mes' END"""

LABEL_CODE_NAME_SQL = " UNION ".join(
    f"SELECT DISTINCT '{p}' AS pair, {p} AS code, {p}_nombre AS name, trim({p}) || '. ' || {p}_nombre AS label "
    f"FROM gasto" for p in LABEL_PAIRS)

LABEL_GENERIC_SQL = """
SELECT DISTINCT tipo_transaccion, generica, generica_nombre,
       trim(tipo_transaccion) || '.' || trim(generica) || '.' || generica_nombre AS label
FROM gasto
"""

LABEL_CLASSIFIER_SQL = """
SELECT DISTINCT tipo_transaccion, generica, subgenerica, subgenerica_det, especifica, especifica_det,
       especifica_det_nombre,
       concat_ws('.', tipo_transaccion, generica, subgenerica, subgenerica_det, especifica,
                 especifica_det, especifica_det_nombre) AS clasificador
FROM gasto
"""

LABEL_PROJECT_SQL = """
SELECT DISTINCT tipo_act_proy_nombre, producto_proyecto, producto_proyecto_nombre,
       CASE WHEN trim(tipo_act_proy_nombre) = 'PROYECTO'
            THEN trim(producto_proyecto) || '. ' || producto_proyecto_nombre END AS label
FROM gasto
"""

MONTH_LABEL_SQL = f"SELECT DISTINCT mes_eje, {_MONTHS_SQL} AS mes FROM gasto"

MONTH_START_SQL = """
SELECT DISTINCT ano_eje, mes_eje,
       CASE WHEN mes_eje BETWEEN 1 AND 12 THEN make_date(ano_eje, mes_eje, 1) END AS fecha
FROM gasto
"""

MONTH_DEFAULT_SQL = "SELECT DISTINCT mes_eje, coalesce(mes_eje, 0) AS mes_eje_report FROM gasto"

CODE_STRIP_ZEROS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value, nullif(ltrim(trim({c}), '0'), '') AS normalised "
    f"FROM gasto" for c in STRIPPED_CODES)

KEY_STRIP_DECIMAL_SQL = """
SELECT DISTINCT codigo_unico, regexp_replace(trim(codigo_unico), '\\.0+$', '') AS cui FROM inversiones
"""

KEY_FROM_LABEL_SQL = """
SELECT label, nullif(regexp_extract(label, '^([0-9]{7})', 1), '') AS cui FROM (
    SELECT DISTINCT CASE WHEN trim(tipo_act_proy_nombre) = 'PROYECTO'
                         THEN trim(producto_proyecto) || '. ' || producto_proyecto_nombre END AS label
    FROM gasto)
"""

AMOUNT_LENIENT_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value, "
    f"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    f"THEN TRY_CAST(trim({c}) AS DOUBLE) END AS number, "
    f"coalesce(CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    f"THEN TRY_CAST(trim({c}) AS DOUBLE) END, 0) AS number_or_zero FROM inversiones"
    for c in LENIENT_AMOUNTS)
