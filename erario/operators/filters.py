"""Row predicates and flags over ledger rows.

Trimming is deliberately uneven, as the published reports define it: the
national level must be exactly 'E' ('E ' is not national), while the regional
level and the watch-list funding item are compared after trimming spaces, and
the purpose code and the transfer flags ignore padding and leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.codes import strip_zeros

FOCUS_SECTOR = "ENERGIA Y MINAS"
FINANCE_SECTOR = "ECONOMIA Y FINANZAS"
PENSION_PATTERN = "%NORMALIZACION PREVISIONAL%"
TRANSFER_PURPOSE = "44672"
DONATIONS_ITEM = "13"

# The programme chain a regional transfer row must carry in full.
CODE_CHAIN: dict[str, str] = {
    "programa_ppto": "9001",
    "producto_proyecto": "3999999",
    "actividad_accion_obra": "5000001",
    "funcion": "3",
    "division_funcional": "4",
    "grupo_funcional": "5",
}


def is_national() -> Column:
    return F.col("nivel_gobierno") == F.lit("E")


def is_regional() -> Column:
    return F.trim(F.col("nivel_gobierno")) == F.lit("R")


def is_item(item: str = DONATIONS_ITEM) -> Column:
    """Funding item equal to ``item`` after trimming spaces ('013' fails)."""
    return F.trim(F.col("rubro")) == F.lit(item)


def is_purpose(code: str = TRANSFER_PURPOSE) -> Column:
    """Purpose code equal to ``code`` ignoring padding and leading zeros."""
    return strip_zeros("finalidad") == F.lit(code)


def matches_pattern(column: str, pattern: str) -> Column:
    """Case-insensitive LIKE; accents and spaces count."""
    return F.col(column).ilike(pattern)


def filter_scope(rows: DataFrame) -> DataFrame:
    """One row per (scope, row) that passes: 'national', 'regional', 'item13'.

    A single pass: the passing scopes become an array that is exploded, so
    the ledger is scanned once however many scopes a row passes.
    """
    scopes = F.array(F.when(is_national(), F.lit("national")),
                     F.when(is_regional(), F.lit("regional")),
                     F.when(is_item(), F.lit("item13")))
    passing = F.filter(scopes, lambda s: s.isNotNull())
    return (rows.select(F.explode(passing).alias("scope"), *rows.columns))


def split_focus(national_rows: DataFrame, focus: str = FOCUS_SECTOR) -> DataFrame:
    """Tag national rows 'focus' or 'peer'; rows with no sector are in neither."""
    side = (F.when(F.col("sector_nombre") == F.lit(focus), F.lit("focus"))
            .when(F.col("sector_nombre").isNotNull(), F.lit("peer")))
    return (national_rows.select(side.alias("side"), *national_rows.columns)
            .where(F.col("side").isNotNull()))


def split_pattern(national_rows: DataFrame, sector: str = FINANCE_SECTOR,
                  pattern: str = PENSION_PATTERN) -> DataFrame:
    """Tag a sector's rows 'match' or 'rest' by entity-name pattern; NULL names drop out."""
    side = (F.when(matches_pattern("pliego_nombre", pattern), F.lit("match"))
            .when(~matches_pattern("pliego_nombre", pattern), F.lit("rest")))
    return (national_rows.where(F.col("sector_nombre") == F.lit(sector))
            .select(side.alias("side"), *national_rows.columns)
            .where(F.col("side").isNotNull()))


def chain_flag(has_column) -> Column:
    """1 when every chain column the file carries equals its chain code, else 0.

    ``has_column(name)`` gives the per-row header test; a column the file
    lacks is skipped, a present but NULL value fails.
    """
    test = F.lit(True)
    for column, code in CODE_CHAIN.items():
        ok = F.coalesce(strip_zeros(column) == F.lit(code), F.lit(False))
        test = test & (~has_column(column) | ok)
    return F.when(test, F.lit(1)).otherwise(F.lit(0))


def funding_flag(item: str = DONATIONS_ITEM) -> Column:
    """1 when the funding item is ``item`` ignoring padding and zeros; NULL gives 0."""
    return F.when(strip_zeros("rubro") == F.lit(item), F.lit(1)).otherwise(F.lit(0))


def filter_project_rows(sector_summary: DataFrame, year: int = 2026,
                        entity_codes: list[str] | tuple[str, ...] = ("016",)) -> DataFrame:
    """Detail-tier project rows of one year whose entity label starts with a listed code.

    A code list of just 'TODOS' lifts the entity test.
    """
    rows = sector_summary.where((F.col("nivel_detalle") == F.lit("Detalle MINEM"))
                                & (F.col("tipo_act_proy_nombre") == F.lit("PROYECTO"))
                                & (F.col("ano_eje") == F.lit(year)))
    codes = list(entity_codes)
    if codes == ["TODOS"]:
        return rows
    return rows.where(F.substring(F.col("pliego"), 1, 3).isin(codes))
