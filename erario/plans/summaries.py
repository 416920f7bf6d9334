"""Multi-tier spending summaries of national ledger rows.

Two reports share one shape: several grains stacked in one table, told apart
by ``nivel_detalle``, with the dimensions a tier does not use left as typed
NULLs. The tiers cover disjoint rows, so they are not subtotals of each other.

* Sector summary: monthly detail of the focus sector ('Detalle MINEM') next
  to annual totals of every other sector by activity type ('Ranking Sectores').
* Entity summary: other sectors' annual totals ('Ranking Sectores'), the
  finance sector's other units annually ('Detalle Pliegos ECOFIN'), and the
  pension entity's monthly detail ('Detalle ONP').

Each report is computed in one pass: every row is routed to its tier, the
dimensions it does not use are set to NULL, and a single aggregation over
(tier, dimensions) produces all tiers at once - one scan and one shuffle
instead of one per tier plus a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.labels import code_name_label
from erario.operators.aggregates import exact_sum, measure_sums
from erario.operators.filters import (
    FINANCE_SECTOR, FOCUS_SECTOR, PENSION_PATTERN, is_national, matches_pattern,
)
from erario.operators.labelling import sector_layout
from erario.schema import (
    ENTITY_SUMMARY_COLUMNS, MEASURES, SECTOR_LABELS, SECTOR_MEASURES,
    SECTOR_SUMMARY_COLUMNS, STAMP_COLUMN,
)
from erario.sources.ledger import Ledger

RANKING = "Ranking Sectores"
FOCUS_DETAIL = "Detalle MINEM"
UNITS = "Detalle Pliegos ECOFIN"
PENSION_DETAIL = "Detalle ONP"

_STRING_DIMS = {"ano_eje": "int", "mes_eje": "int", "fecha": "date"}


def _only(condition: Column, expr: Column, name: str) -> Column:
    """``expr`` on rows meeting ``condition``, else a NULL of the column's type."""
    return F.when(condition, expr).otherwise(F.lit(None).cast(_STRING_DIMS.get(name, "string")))


def sector_summary_rows(national: DataFrame, focus: str = FOCUS_SECTOR, by: tuple[str, ...] = ()) -> DataFrame:
    """The sector summary (24 columns) of national ledger rows; one for each value of the columns ``by``, which come first."""
    sector = F.col("sector_nombre")
    tier = F.when(sector == F.lit(focus), F.lit(FOCUS_DETAIL)).when(sector.isNotNull(), F.lit(RANKING))
    layout = sector_layout()
    detail = F.col("nivel_detalle") == F.lit(FOCUS_DETAIL)
    shared = {"sector_nombre", "tipo_act_proy_nombre", "ano_eje"}
    routed = national.select(tier.alias("nivel_detalle"), "*")
    dims = [(layout[n] if n in shared else _only(detail, layout[n], n)).alias(n) for n in SECTOR_LABELS]
    return (routed.where(F.col("nivel_detalle").isNotNull())
            .select(*by, "nivel_detalle", *dims, *[s for _, s in SECTOR_MEASURES])
            .groupBy(*by, "nivel_detalle", *SECTOR_LABELS)
            .agg(*measure_sums(SECTOR_MEASURES))
            .select(*by, *SECTOR_SUMMARY_COLUMNS))


def entity_summary_rows(national: DataFrame, sector_name: str = FINANCE_SECTOR,
                        pattern: str = PENSION_PATTERN) -> DataFrame:
    """The entity summary (27 columns) of national ledger rows."""
    sector = F.col("sector_nombre")
    in_sector = sector == F.lit(sector_name)
    tier = (F.when(sector.isNotNull() & ~in_sector, F.lit(RANKING))
            .when(in_sector & matches_pattern("pliego_nombre", pattern), F.lit(PENSION_DETAIL))
            .when(in_sector & ~matches_pattern("pliego_nombre", pattern), F.lit(UNITS)))
    layout = sector_layout()
    t = F.col("nivel_detalle")
    pension, units = t == F.lit(PENSION_DETAIL), t == F.lit(UNITS)
    labels = [n for n in ENTITY_SUMMARY_COLUMNS[1:] if n not in dict(MEASURES)]
    dims = []
    for n in labels:
        if n in ("sector_nombre", "ano_eje"):
            dims.append(layout[n].alias(n))
        else:
            dims.append(_only(pension, layout[n], n).alias(n))
    # The units tier groups on raw codes and names; its labels are built afterwards.
    raw = [_only(units, F.col(c), c).alias(f"_raw_{c}")
           for c in ("pliego", "pliego_nombre", "ejecutora", "ejecutora_nombre")]
    grouped = (national.select(tier.alias("nivel_detalle"), "*")
               .where(t.isNotNull())
               .select("nivel_detalle", *dims, *raw, *[s for _, s in MEASURES])
               .groupBy("nivel_detalle", *labels, *[f"_raw_{c}" for c in
                                                    ("pliego", "pliego_nombre", "ejecutora",
                                                     "ejecutora_nombre")])
               .agg(*measure_sums(MEASURES)))
    return grouped.select(
        *[(F.when(t == F.lit(UNITS), code_name_label(f"_raw_{n}", f"_raw_{n}_nombre"))
           .otherwise(F.col(n)).alias(n) if n in ("pliego", "ejecutora") else F.col(n))
          for n in ENTITY_SUMMARY_COLUMNS])


def sort_sector_summary(summary: DataFrame) -> DataFrame:
    """Reading order: year, tier, sector ascending, then PIM descending; NULLs last."""
    return summary.orderBy(F.col("ano_eje").asc_nulls_last(), F.col("nivel_detalle").asc_nulls_last(),
                           F.col("sector_nombre").asc_nulls_last(), F.col("pim").desc_nulls_last())


def stamp(summary: DataFrame, version: Column | str) -> DataFrame:
    """Add the source version text as the last column."""
    value = F.lit(version) if isinstance(version, str) else version
    return summary.withColumn(STAMP_COLUMN, value.cast("string"))


def peer_sectors(national: DataFrame, views=(("minem", FOCUS_SECTOR, True),
                                             ("ecofin", FINANCE_SECTOR, False))) -> DataFrame:
    """Annual totals of the peer sectors of each view, in one pass.

    A row is routed to every view whose focus it is not; views that keep the
    activity type group on it, the others leave it NULL.
    """
    sector = F.col("sector_nombre")
    entries = [F.when(sector.isNotNull() & (sector != F.lit(focus)),
                      F.struct(F.lit(view).alias("view"),
                               (F.col("tipo_act_proy_nombre") if by_type
                                else F.lit(None).cast("string")).alias("tipo")))
               for view, focus, by_type in views]
    routed = national.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("v"),
                             "sector_nombre", "ano_eje", *[s for _, s in MEASURES])
    return (routed.groupBy(F.col("v.view").alias("view"), "sector_nombre",
                           F.col("v.tipo").alias("tipo_act_proy_nombre"), "ano_eje")
            .agg(*measure_sums(MEASURES)))


def unit_totals(national: DataFrame, sector_name: str = FINANCE_SECTOR,
                pattern: str = PENSION_PATTERN) -> DataFrame:
    """Annual totals per raw entity and unit of a sector outside the pattern's entity."""
    rows = national.where((F.col("sector_nombre") == F.lit(sector_name))
                          & ~matches_pattern("pliego_nombre", pattern))
    keys = ["ano_eje", "pliego", "pliego_nombre", "ejecutora", "ejecutora_nombre"]
    return (rows.groupBy(*keys).agg(*measure_sums(MEASURES))
            .select("ano_eje", code_name_label("pliego", "pliego_nombre").alias("pliego"),
                    code_name_label("ejecutora", "ejecutora_nombre").alias("ejecutora"),
                    *[m for m, _ in MEASURES]))


def monthly_detail(national: DataFrame, focus: str = FOCUS_SECTOR, sector_name: str = FINANCE_SECTOR,
                   pattern: str = PENSION_PATTERN) -> DataFrame:
    """The two monthly detail tiers (focus sector, pension entity) in the 27-column layout."""
    sector = F.col("sector_nombre")
    tier = (F.when(sector == F.lit(focus), F.lit(FOCUS_DETAIL))
            .when((sector == F.lit(sector_name)) & matches_pattern("pliego_nombre", pattern),
                  F.lit(PENSION_DETAIL)))
    layout = sector_layout()
    pension = F.col("nivel_detalle") == F.lit(PENSION_DETAIL)
    labels = [n for n in ENTITY_SUMMARY_COLUMNS[1:] if n not in dict(MEASURES)]
    dims = [(_only(pension, layout[n], n) if n in ("finalidad", "fecha") else layout[n]).alias(n)
            for n in labels]
    girado = F.when(pension, F.col("monto_girado")).alias("monto_girado")
    routed = national.select(tier.alias("nivel_detalle"), "*").where(F.col("nivel_detalle").isNotNull())
    return (routed.select("nivel_detalle", *dims, *[s for _, s in MEASURES[:6]], girado)
            .groupBy("nivel_detalle", *labels).agg(*measure_sums(MEASURES))
            .select(*ENTITY_SUMMARY_COLUMNS))


def union_tiers(tiers: list[tuple[str, DataFrame]], columns=ENTITY_SUMMARY_COLUMNS) -> DataFrame:
    """Stack tiers under their names, padding missing columns with typed NULLs."""
    types = {"ano_eje": "int", "mes_eje": "int", "fecha": "date"}
    types.update({m: "double" for m, _ in MEASURES})
    out = None
    for name, frame in tiers:
        padded = frame.select(F.lit(name).alias("nivel_detalle"), *[
            (F.col(c) if c in frame.columns else F.lit(None)).cast(types.get(c, "string")).alias(c)
            for c in columns[1:]])
        out = padded if out is None else out.unionByName(padded)
    return out


def union_years(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    """Stack per-year results, keeping every row; no frames gives ``empty``."""
    out = None
    for frame in frames:
        out = frame if out is None else out.unionByName(frame)
    return out if out is not None else empty


def tier_counts(sector: DataFrame, entity: DataFrame) -> DataFrame:
    """Rows per (report, tier, year) of the two summaries."""
    both = (sector.select(F.lit("sector").alias("report"), "nivel_detalle", "ano_eje")
            .unionByName(entity.select(F.lit("entity").alias("report"), "nivel_detalle", "ano_eje")))
    return both.groupBy("report", "nivel_detalle", "ano_eje").agg(F.count(F.lit(1)).alias("filas"))


def filled_tiers(national: DataFrame) -> DataFrame:
    """Per year, which of the tiers the archive requires have rows; one narrow aggregate."""
    sector = F.col("sector_nombre")
    pension = (sector == F.lit(FINANCE_SECTOR)) & matches_pattern("pliego_nombre", PENSION_PATTERN)
    return national.groupBy("ano_eje").agg(F.array_compact(F.array(
        F.when(F.bool_or(sector == F.lit(FOCUS_SECTOR)), F.lit(FOCUS_DETAIL)),
        F.when(F.bool_or(pension), F.lit(PENSION_DETAIL)))).alias("tiers"))


def gate_required_tiers(spark: SparkSession, years: list[int], national: DataFrame) -> DataFrame:
    """(year, tier) pairs a year lacks among the tiers the archive requires."""
    from erario.plans.refresh import _years

    required = F.array(F.lit(FOCUS_DETAIL), F.lit(PENSION_DETAIL))
    filled = F.coalesce("tiers", F.array().cast("array<string>"))
    return (_years(spark, years).join(filled_tiers(national), "ano_eje", "left")
            .select("ano_eje", F.explode(F.array_except(required, filled)).alias("nivel_detalle")))


def tier_reconciliation(national: DataFrame, summary: DataFrame) -> DataFrame:
    """Per year: ledger totals against the summary's tiers plus the rows with no sector."""
    zero = F.lit(0.0)
    no_sector = F.col("sector_nombre").isNull()
    ledger = national.groupBy("ano_eje").agg(
        F.count(F.lit(1)).alias("filas"),
        F.coalesce(exact_sum("monto_pim"), zero).alias("pim_total"),
        F.coalesce(exact_sum(F.when(no_sector, F.col("monto_pim"))), zero).alias("pim_sin_sector"),
        F.coalesce(exact_sum("monto_devengado"), zero).alias("dev_total"),
        F.coalesce(exact_sum(F.when(no_sector, F.col("monto_devengado"))), zero).alias("dev_sin_sector"))
    tiers = summary.groupBy("ano_eje").agg(F.coalesce(exact_sum("pim"), zero).alias("pim_tiers"),
                                           F.coalesce(exact_sum("devengado"), zero).alias("dev_tiers"))
    return (ledger.join(tiers, "ano_eje", "left")
            .select("ano_eje", "filas", "pim_total", F.coalesce("pim_tiers", zero).alias("pim_tiers"),
                    "pim_sin_sector", "dev_total", F.coalesce("dev_tiers", zero).alias("dev_tiers"),
                    "dev_sin_sector"))


# -- jobs over a table folder -------------------------------------------------

def sector_summary(spark: SparkSession, root: str, as_of=None, focus: str = FOCUS_SECTOR) -> DataFrame:
    """Sector summary over every year's current ledger file."""
    ledger = Ledger.open(spark, root, as_of)
    return sector_summary_rows(ledger.current().where(is_national()), focus)


def entity_summary(spark: SparkSession, root: str, as_of=None, sector_name: str = FINANCE_SECTOR,
                   pattern: str = PENSION_PATTERN) -> DataFrame:
    """Entity summary over every year's current ledger file."""
    ledger = Ledger.open(spark, root, as_of)
    return entity_summary_rows(ledger.current().where(is_national()), sector_name, pattern)


def sorted_sector_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The sector summary in reading order."""
    return sort_sector_summary(sector_summary(spark, root, as_of))


def _national(spark: SparkSession, root: str, as_of=None, years=None) -> tuple[Ledger, DataFrame]:
    ledger = Ledger.open(spark, root, as_of)
    return ledger, ledger.current(years=years).where(is_national())


def split_focus_at(spark: SparkSession, root: str, as_of=None, focus: str = FOCUS_SECTOR) -> DataFrame:
    from erario.operators.filters import split_focus
    return split_focus(_national(spark, root, as_of)[1], focus)


def split_pattern_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from erario.operators.filters import split_pattern
    return split_pattern(_national(spark, root, as_of)[1])


def project_labels_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    from erario.operators.labelling import project_labels
    return project_labels(_national(spark, root, as_of)[1])


def agg_peer_sectors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return peer_sectors(_national(spark, root, as_of)[1])


def agg_units(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return unit_totals(_national(spark, root, as_of)[1])


def agg_monthly_detail(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly_detail(_national(spark, root, as_of)[1])


def union_tiers_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The finance view rebuilt by stacking its three separately computed tiers."""
    national = _national(spark, root, as_of)[1]
    ranking = peer_sectors(national).where(F.col("view") == F.lit("ecofin")).drop("view")
    units = unit_totals(national).withColumn("sector_nombre", F.lit(FINANCE_SECTOR))
    pension = (monthly_detail(national).where(F.col("nivel_detalle") == F.lit(PENSION_DETAIL))
               .drop("nivel_detalle"))
    return union_tiers([(RANKING, ranking), (UNITS, units), (PENSION_DETAIL, pension)])


def union_years_at(spark: SparkSession, root: str, years=(2024, 2025, 2026), as_of=None) -> DataFrame:
    """The sector summary computed year by year and stacked."""
    ledger = Ledger.open(spark, root, as_of)
    frames = [sector_summary_rows(ledger.current(years=[y]).where(is_national()))
              for y in years if ledger.entry(y) is not None]
    empty = sector_summary_rows(ledger.current(years=[]).where(is_national()))
    return union_years(frames, empty)


def agg_tier_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    national = _national(spark, root, as_of)[1]
    return tier_counts(sector_summary_rows(national), entity_summary_rows(national))


def gate_required_tiers_at(spark: SparkSession, root: str, as_of=None, first: int = 2020,
                           last: int = 2026) -> DataFrame:
    ledger, national = _national(spark, root, as_of)
    years = [y for y in ledger.years() if first <= y <= last]
    return gate_required_tiers(spark, years, national.where(F.col("ano_eje").isin(years)))


def tier_reconciliation_at(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    national = _national(spark, root, as_of)[1]
    return tier_reconciliation(national, sector_summary_rows(national))
