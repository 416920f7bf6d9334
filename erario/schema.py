"""Column lists and report schemas.

Column names follow the source data (Spanish, lower case); they are the
column names of the published reports and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ledger columns in their stored order (the landed file id is not a ledger column).
LEDGER_COLUMNS: list[str] = [
    "ano_eje", "mes_eje",
    "nivel_gobierno", "nivel_gobierno_nombre", "sector", "sector_nombre",
    "pliego", "pliego_nombre", "sec_ejec", "ejecutora", "ejecutora_nombre",
    "departamento_ejecutora", "departamento_ejecutora_nombre",
    "provincia_ejecutora", "provincia_ejecutora_nombre",
    "distrito_ejecutora", "distrito_ejecutora_nombre",
    "sec_func", "programa_ppto", "programa_ppto_nombre",
    "tipo_act_proy", "tipo_act_proy_nombre",
    "producto_proyecto", "producto_proyecto_nombre",
    "actividad_accion_obra", "actividad_accion_obra_nombre",
    "funcion", "funcion_nombre", "division_funcional", "division_funcional_nombre",
    "grupo_funcional", "grupo_funcional_nombre",
    "meta", "finalidad", "meta_nombre", "departamento_meta", "departamento_meta_nombre",
    "fuente_financiamiento", "fuente_financiamiento_nombre", "rubro", "rubro_nombre",
    "categoria_gasto", "categoria_gasto_nombre",
    "tipo_transaccion", "generica", "generica_nombre", "subgenerica", "subgenerica_det",
    "especifica", "especifica_det", "especifica_det_nombre",
    "monto_pia", "monto_pim", "monto_certificado", "monto_comprometido_anual",
    "monto_comprometido", "monto_devengado", "monto_girado",
]

AMOUNT_COLUMNS: list[str] = [
    "monto_pia", "monto_pim", "monto_certificado", "monto_comprometido_anual",
    "monto_comprometido", "monto_devengado", "monto_girado",
]

INT_COLUMNS = ("ano_eje", "mes_eje")

# The 56 ledger columns the jobs name; files may lack the two spending-category columns freely.
DECLARED_LEDGER_COLUMNS: list[str] = [
    c for c in LEDGER_COLUMNS if c not in ("categoria_gasto", "categoria_gasto_nombre")
]

# Report measure names, in published order, and the ledger amount each one sums.
MEASURES: list[tuple[str, str]] = [
    ("pia", "monto_pia"),
    ("pim", "monto_pim"),
    ("certificado", "monto_certificado"),
    ("comp_anual", "monto_comprometido_anual"),
    ("comprometido", "monto_comprometido"),
    ("devengado", "monto_devengado"),
    ("girado", "monto_girado"),
]
SECTOR_MEASURES = MEASURES[:6]

# Columns of the conformed scan feeding the regional report (44 columns).
CONFORMED_COLUMNS: list[str] = [
    "ano_eje", "mes_eje", "nivel_gobierno", "pliego", "pliego_nombre", "sec_ejec",
    "ejecutora", "ejecutora_nombre", "departamento_ejecutora_nombre",
    "programa_ppto", "programa_ppto_nombre", "producto_proyecto", "producto_proyecto_nombre",
    "actividad_accion_obra", "actividad_accion_obra_nombre", "funcion", "funcion_nombre",
    "division_funcional", "division_funcional_nombre", "grupo_funcional", "grupo_funcional_nombre",
    "sec_func", "meta", "finalidad", "meta_nombre",
    "fuente_financiamiento", "fuente_financiamiento_nombre", "rubro", "rubro_nombre",
    "tipo_transaccion", "generica", "generica_nombre", "subgenerica", "subgenerica_det",
    "especifica", "especifica_det", "especifica_det_nombre",
] + AMOUNT_COLUMNS

# Dimension columns of the sector summary (the grouping labels of its detail tier).
SECTOR_LABELS: list[str] = [
    "sector_nombre", "pliego", "ejecutora", "tipo_act_proy_nombre", "generica",
    "fuente_financiamiento", "rubro", "rubro_nombre", "producto_proyecto",
    "actividad_accion_obra", "actividad_accion_obra_nombre", "programa_ppto",
    "sec_func", "clasificador", "ano_eje", "mes_eje", "mes",
]
SECTOR_SUMMARY_COLUMNS: list[str] = ["nivel_detalle"] + SECTOR_LABELS + [m for m, _ in SECTOR_MEASURES]

ENTITY_LABELS: list[str] = [
    "sector_nombre", "pliego", "ejecutora", "tipo_act_proy_nombre", "generica",
    "fuente_financiamiento", "rubro", "rubro_nombre", "finalidad", "producto_proyecto",
    "actividad_accion_obra", "actividad_accion_obra_nombre", "programa_ppto",
    "sec_func", "clasificador", "ano_eje", "mes_eje", "mes", "fecha",
]
ENTITY_SUMMARY_COLUMNS: list[str] = ["nivel_detalle"] + ENTITY_LABELS + [m for m, _ in MEASURES]

STAMP_COLUMN = "fecha_actualizacion_archivo"

# Regional transfer report: 24 dimension columns, then seven measures.
REGIONAL_LABELS: list[str] = [
    "ano_eje", "gore", "departamento", "sec_ejec", "ejecutora", "categoria_pptal",
    "producto", "actividad", "funcion", "division_funcional", "grupo_funcional",
    "sec_func", "meta", "finalidad", "meta_nombre", "fuente_financiamiento", "rubro",
    "rubro_nombre", "generica", "clasificador", "cadena_completa", "es_dyt", "mes_eje", "mes",
]
REGIONAL_COLUMNS: list[str] = REGIONAL_LABELS + [m for m, _ in MEASURES]

# Watch-list report dimensions (28 columns).
WATCHLIST_DIMENSIONS: list[str] = [
    "ano_eje", "nivel_gobierno", "nivel_gobierno_nombre", "sector", "sector_nombre",
    "pliego", "pliego_nombre", "sec_ejec", "ejecutora", "ejecutora_nombre",
    "departamento_ejecutora", "departamento_ejecutora_nombre",
    "provincia_ejecutora", "provincia_ejecutora_nombre",
    "distrito_ejecutora", "distrito_ejecutora_nombre",
    "programa_ppto", "programa_ppto_nombre", "tipo_act_proy", "tipo_act_proy_nombre",
    "producto_proyecto", "producto_proyecto_nombre",
    "actividad_accion_obra", "actividad_accion_obra_nombre",
    "departamento_meta", "departamento_meta_nombre", "rubro", "rubro_nombre",
]
# A budget line: every ledger column except the month and the amounts.
LINE_KEY: list[str] = [c for c in LEDGER_COLUMNS if c != "mes_eje" and c not in AMOUNT_COLUMNS]

# Project register columns, in published order.
REGISTER_COLUMNS: list[str] = [
    "codigo_unico", "nivel", "sector", "entidad", "codigo_snip", "nombre_inversion",
    "estado", "situacion", "monto_viable", "costo_actualizado", "fecha_registro",
    "fecha_viabilidad", "funcion", "programa", "tipo_inversion", "sec_ejec", "nom_uep",
    "culminada", "fec_cierre", "deven_acumulado", "mes_reporte", "avance_fisico",
    "componente", "brecha", "departamento", "provincia", "distrito", "ubigeo",
    "latitud", "longitud", "anio_proceso",
]

# The seven project registers the extracts cover.
REGISTER_DATASETS: list[str] = [
    "detalle", "formato12b", "estado_situacional", "expediente_tecnico",
    "componentes", "brechas", "cierre",
]

# What a job did with each year or register it considered: 'written' (with its
# rows), 'skipped' (nothing new) or 'failed' (with the reason).
STATUS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("n_keys", T.IntegerType()),
])


def ledger_type(column: str) -> T.DataType:
    """Spark type of a ledger column."""
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in AMOUNT_COLUMNS:
        return T.DoubleType()
    return T.StringType()
