"""What the published reports leave out, or count twice, because of how source rows are written.

The reports compare some codes and names exactly, so a stray space or a
missing name drops a row, and repeated rows are summed again. This report
shows the budget and spending at stake, per year and cause.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.codes import strip_zeros
from erario.operators.filters import DONATIONS_ITEM, FINANCE_SECTOR, FOCUS_SECTOR, is_item, is_national
from erario.operators.joins import checked_broadcast
from erario.plans.watchlist import HISTORY_YEARS, watchlist_codes
from erario.schema import LEDGER_COLUMNS
from erario.sources.ledger import Ledger
from erario.sources.tables import Tables

FOCUS_ENTITY = "016"


def _only_trimmed(column: str, value: str) -> Column:
    return (F.trim(column) == value) & (F.col(column) != value)


def row_causes() -> dict[str, Column]:
    """Why a report misses a row; needs ``listed``, true where the project is on the watch-list."""
    return {
        "level_spaces": _only_trimmed("nivel_gobierno", "E"),
        "no_sector": is_national() & F.col("sector_nombre").isNull(),
        "no_entity": is_national() & (F.col("sector_nombre") == FINANCE_SECTOR) & F.col("pliego_nombre").isNull(),
        "type_spaces": (is_national() & (F.col("sector_nombre") == FOCUS_SECTOR) & (F.trim("pliego") == FOCUS_ENTITY)
                        & _only_trimmed("tipo_act_proy_nombre", "PROYECTO")),
        "item_zeros": ((F.col("ano_eje") >= HISTORY_YEARS[0]) & F.col("listed")
                       & (strip_zeros("rubro") == DONATIONS_ITEM) & ~is_item()),
    }


def _row_identity() -> list[Column]:
    """128 bits that tell rows apart by all ledger columns, so that the shuffle needn't carry them.

    Hashes skip NULLs; the places of the NULLs are hashed too.
    """
    nulls = reduce(Column.bitwiseOR, [F.when(F.col(name).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
                                      for i, name in enumerate(LEDGER_COLUMNS)])
    return [F.xxhash64(F.lit(seed), nulls, *LEDGER_COLUMNS).alias(f"identity_{seed}") for seed in (1, 2)]


def omissions(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows, budget and spending per year and cause; a row counts under every cause it meets.

    Equal rows first become one row with their number and sums, which is
    combined before the shuffle; the causes are then added up from those.
    """
    listed = codes.select(F.col("code").alias("producto_proyecto"), F.lit(True).alias("listed"))
    causes = row_causes()
    distinct = rows.join(checked_broadcast(listed), "producto_proyecto", "left").select(
        "ano_eje", *_row_identity(), *[F.coalesce(met, F.lit(False)).alias(cause) for cause, met in causes.items()],
        *[F.coalesce(F.col(f"monto_{name}").cast("decimal(27,9)"), F.lit(0)).cast("decimal(27,9)").alias(name)
          for name in ("pim", "devengado")]
    ).groupBy("ano_eje", "identity_1", "identity_2", *causes, "pim", "devengado").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("pim").alias("pim_all"), F.sum("devengado").alias("devengado_all"))
    every = [F.col("copies"), F.col("pim_all"), F.col("devengado_all")]
    later = [F.col("copies") - 1, F.col("pim_all") - F.col("pim"), F.col("devengado_all") - F.col("devengado")]

    def entry(met: Column, cause: str, figures: list[Column]) -> Column:
        count, pim, devengado = figures
        return F.when(met, F.struct(F.lit(cause).alias("cause"), count.alias("filas"),
                                    pim.cast("decimal(38,9)").alias("pim"),
                                    devengado.cast("decimal(38,9)").alias("devengado")))

    entries = F.array_compact(F.array(*[entry(F.col(cause), cause, every) for cause in causes],
                                      entry(F.col("copies") > 1, "repeated", later)))
    return distinct.select("ano_eje", F.inline(entries)).groupBy("ano_eje", "cause").agg(
        F.sum("filas").alias("filas"), F.sum("pim").cast("double").alias("pim"),
        F.sum("devengado").cast("double").alias("devengado"))


def report_omissions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """What the reports miss or repeat in each year's current ledger file."""
    return omissions(Ledger.open(spark, root, as_of).current(), watchlist_codes(Tables(spark, root).matriz()))
