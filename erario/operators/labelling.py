"""Ledger rows turned into the labelled dimensions of the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.calendar import month_default, month_label, month_start
from erario.functions.labels import (
    classifier_label, code_name_label, generic_label, project_label,
)
from erario.schema import AMOUNT_COLUMNS


def sector_layout() -> dict[str, Column]:
    """Label expressions of the sector and pension summaries, in published order."""
    return {
        "sector_nombre": F.col("sector_nombre"),
        "pliego": code_name_label("pliego", "pliego_nombre"),
        "ejecutora": code_name_label("ejecutora", "ejecutora_nombre"),
        "tipo_act_proy_nombre": F.col("tipo_act_proy_nombre"),
        "generica": generic_label("tipo_transaccion", "generica", "generica_nombre"),
        "fuente_financiamiento": code_name_label("fuente_financiamiento", "fuente_financiamiento_nombre"),
        "rubro": F.col("rubro"),
        "rubro_nombre": F.col("rubro_nombre"),
        "finalidad": F.col("finalidad"),
        "producto_proyecto": project_label("tipo_act_proy_nombre", "producto_proyecto",
                                           "producto_proyecto_nombre"),
        "actividad_accion_obra": F.col("actividad_accion_obra"),
        "actividad_accion_obra_nombre": F.col("actividad_accion_obra_nombre"),
        "programa_ppto": code_name_label("programa_ppto", "programa_ppto_nombre"),
        "sec_func": F.col("sec_func"),
        "clasificador": classifier_label(),
        "ano_eje": F.col("ano_eje"),
        "mes_eje": F.col("mes_eje"),
        "mes": month_label("mes_eje"),
        "fecha": month_start("ano_eje", "mes_eje"),
    }


def regional_layout() -> dict[str, Column]:
    """Label expressions of the regional transfer report, in published order."""
    month = month_default("mes_eje")
    return {
        "ano_eje": F.col("ano_eje"),
        "gore": code_name_label("pliego", "pliego_nombre"),
        "departamento": F.col("departamento_ejecutora_nombre"),
        "sec_ejec": F.trim(F.col("sec_ejec")),
        "ejecutora": code_name_label("ejecutora", "ejecutora_nombre"),
        "categoria_pptal": code_name_label("programa_ppto", "programa_ppto_nombre"),
        "producto": code_name_label("producto_proyecto", "producto_proyecto_nombre"),
        "actividad": code_name_label("actividad_accion_obra", "actividad_accion_obra_nombre"),
        "funcion": code_name_label("funcion", "funcion_nombre"),
        "division_funcional": code_name_label("division_funcional", "division_funcional_nombre"),
        "grupo_funcional": code_name_label("grupo_funcional", "grupo_funcional_nombre"),
        "sec_func": F.trim(F.col("sec_func")),
        "meta": F.trim(F.col("meta")),
        "finalidad": F.trim(F.col("finalidad")),
        "meta_nombre": F.col("meta_nombre"),
        "fuente_financiamiento": code_name_label("fuente_financiamiento", "fuente_financiamiento_nombre"),
        "rubro": F.trim(F.col("rubro")),
        "rubro_nombre": F.col("rubro_nombre"),
        "generica": generic_label("tipo_transaccion", "generica", "generica_nombre"),
        "clasificador": classifier_label(),
        "mes_eje": month,
        "mes": month_label(month),
    }


def project_labels(rows: DataFrame) -> DataFrame:
    """Sector-layout labels plus the seven amounts under their ledger names."""
    layout = sector_layout()
    return rows.select(*[e.alias(n) for n, e in layout.items()], *AMOUNT_COLUMNS)


def project_labels_regional(rows: DataFrame) -> DataFrame:
    """Regional-layout labels plus the seven amounts under their ledger names."""
    layout = regional_layout()
    return rows.select(*[e.alias(n) for n, e in layout.items()], *AMOUNT_COLUMNS)
