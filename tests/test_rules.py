"""Hand-worked cases of the reporting rules."""

import datetime as dt

import pytest
from ledger_rows import STATE_SCHEMA, landed, ledger
from pyspark.sql import functions as F

from erario.functions import calendar, codes, labels
from erario.operators.filters import chain_flag
from erario.plans import refresh, registers, summaries, watchlist
from erario.sources.ledger import Ledger

UTC5 = calendar.SOURCE_OFFSET


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_scalar_rules(spark):
    assert one(spark, codes.strip_zeros(F.lit(" 0044672"))) == "44672"
    assert one(spark, codes.strip_zeros(F.lit("100"))) == "100"
    assert one(spark, codes.strip_zeros(F.lit("000"))) is None
    assert one(spark, codes.key_strip_decimal(F.lit(" 2000002.00"))) == "2000002"
    assert one(spark, codes.key_strip_decimal(F.lit("2000002.5"))) == "2000002.5"
    assert one(spark, codes.key_strip_decimal(F.lit("02000002"))) == "02000002"
    assert one(spark, codes.key_from_label(F.lit("20000021. A"))) == "2000002"
    assert one(spark, codes.key_from_label(F.lit("123. A"))) is None
    assert one(spark, codes.amount_lenient(F.lit(" 3180.0 "))) == 3180.0
    assert one(spark, codes.amount_lenient(F.lit("1.0d"))) is None
    assert one(spark, codes.amount_lenient(F.lit(""))) is None
    assert one(spark, codes.code_from_number(F.lit(2950035.0))) == "2950035"
    assert one(spark, labels.code_name_label(F.lit(" 016"), F.lit("A"))) == "016. A"
    assert one(spark, labels.code_name_label(F.lit("016"), F.lit(None).cast("string"))) is None
    parts = [F.lit(v).cast("string") for v in ("2", "6", None, "1", None, None, "X")]
    assert one(spark, labels.classifier_label(*parts)) == "2.6.1.X"
    assert one(spark, labels.project_label(F.lit("PROYECTO "), F.lit("2000001"), F.lit("OBRA"))) == "2000001. OBRA"
    assert one(spark, labels.project_label(F.lit("Proyecto"), F.lit("2000001"), F.lit("OBRA"))) is None
    assert one(spark, calendar.month_label(F.lit(9))) == "Set"
    for month in (0, 13, None):
        m = F.lit(month).cast("int")
        assert one(spark, calendar.month_label(m)) == "Sin mes"
        assert one(spark, calendar.month_start(F.lit(2026), m)) is None
    assert one(spark, calendar.month_start(F.lit(2026), F.lit(9))) == dt.date(2026, 9, 1)
    instant = dt.datetime(2026, 11, 28, 13, 37, 8, tzinfo=dt.timezone.utc)
    assert one(spark, calendar.version_text(F.lit(instant))) == "2026-11-28 08:37:08"


def test_version_text_ignores_session_time_zone(spark):
    instant = F.lit(dt.datetime(2026, 11, 28, 13, 37, 8, tzinfo=dt.timezone.utc))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, calendar.version_text(instant)) == "2026-11-28 08:37:08"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_line_collapse_takes_line_maximum_then_sums(spark):
    rows = ledger(spark, [
        {"meta": "1", "mes_eje": 0, "monto_pim": 100.0, "monto_devengado": 0.0},
        {"meta": "1", "mes_eje": 1, "monto_pim": 120.0, "monto_devengado": 10.0},
        {"meta": "1", "mes_eje": 2, "monto_pim": 120.0, "monto_devengado": 20.0},
        {"meta": "2", "mes_eje": 0, "monto_pim": 130.0, "monto_devengado": 0.0},
        {"meta": "2", "mes_eje": 1, "monto_pim": 0.0, "monto_devengado": 30.0},
    ]).drop("file_id")
    lines = {r.meta: (r.pim_linea, r.devengado_linea) for r in watchlist.line_collapse(rows).collect()}
    assert lines == {"1": (120.0, 30.0), "2": (130.0, 30.0)}
    (total,) = watchlist.line_rollup(watchlist.line_collapse(rows)).collect()
    assert (total.monto_pim, total.monto_devengado) == (250.0, 60.0)


def test_repeated_row_adds_to_sum_not_to_maximum(spark):
    row = {"meta": "1", "mes_eje": 1, "monto_pim": 50.0, "monto_devengado": 5.0}
    rows = ledger(spark, [row, row]).drop("file_id")
    (line,) = watchlist.line_collapse(rows).collect()
    assert (line.pim_linea, line.devengado_linea) == (50.0, 10.0)


def test_tier_routing(spark):
    rows = ledger(spark, [
        {"sector_nombre": "ENERGIA Y MINAS", "monto_pim": 1.0},
        {"sector_nombre": "ECONOMIA Y FINANZAS", "pliego_nombre": "Oficina de Normalizacion Previsional",
         "monto_pim": 2.0},
        {"sector_nombre": "ECONOMIA Y FINANZAS", "pliego_nombre": "Oficina de Normalización Previsional",
         "monto_pim": 4.0},
        {"sector_nombre": "ECONOMIA Y FINANZAS", "pliego_nombre": None, "monto_pim": 8.0},
        {"sector_nombre": None, "monto_pim": 16.0},
    ]).drop("file_id")
    sector = {(r.nivel_detalle, r.sector_nombre): r.pim for r in summaries.sector_summary_rows(rows).collect()}
    assert sector == {("Detalle MINEM", "ENERGIA Y MINAS"): 1.0,
                      ("Ranking Sectores", "ECONOMIA Y FINANZAS"): 14.0}
    entity = {r.nivel_detalle: r.pim for r in summaries.entity_summary_rows(rows).collect()}
    assert entity == {"Ranking Sectores": 1.0, "Detalle ONP": 2.0, "Detalle Pliegos ECOFIN": 4.0}


def test_units_group_on_raw_codes(spark):
    rows = ledger(spark, [
        {"sector_nombre": "ECONOMIA Y FINANZAS", "pliego_nombre": "X", "ejecutora": "001", "monto_pim": 1.0},
        {"sector_nombre": "ECONOMIA Y FINANZAS", "pliego_nombre": "X", "ejecutora": " 001", "monto_pim": 2.0},
    ]).drop("file_id")
    units = [(r.ejecutora, r.pim) for r in summaries.unit_totals(rows).collect()]
    assert sorted(units) == [("001. UE", 1.0), ("001. UE", 2.0)]


def test_chain_flag_skips_columns_the_file_lacks(spark):
    rows = ledger(spark, [
        {"programa_ppto": "9001", "producto_proyecto": "3999999", "actividad_accion_obra": "5000001",
         "funcion": None, "division_funcional": "004", "grupo_funcional": "0005", "file_id": 1},
        {"programa_ppto": "9001", "producto_proyecto": "3999999", "actividad_accion_obra": "5000001",
         "funcion": None, "division_funcional": "004", "grupo_funcional": "0005", "file_id": 2},
    ])
    def has(column):  # file 1's header lacks funcion; file 2 carries it, NULL
        return F.col("file_id") != 1 if column == "funcion" else F.lit(True)
    flags = {r.file_id: r.flag for r in rows.select("file_id", chain_flag(has).alias("flag")).collect()}
    assert flags == {1: 1, 2: 0}


@pytest.mark.parametrize("as_of, archived, live, pending", [
    ("2026-11-28", range(2020, 2026), [2026], []),
    ("2026-11-28", [], [2026], list(range(2020, 2026))),
    ("2027-01-31", range(2020, 2026), [2026, 2027], []),
    ("2027-02-01", range(2020, 2026), [2026, 2027], [2026]),
    ("2027-02-01", range(2020, 2027), [2027], []),
    ("2029-01-15", range(2020, 2026), [2026, 2027, 2028, 2029], [2026, 2027]),
])
def test_calendar(spark, as_of, archived, live, pending):
    when = dt.datetime.fromisoformat(as_of).replace(hour=12, tzinfo=UTC5)
    state = spark.createDataFrame([("historico", str(y), "v", None, None) for y in archived], STATE_SCHEMA)
    assert sorted(r.ano_eje for r in refresh.rows_live(spark, state, when).collect()) == live
    assert sorted(r.ano_eje for r in refresh.rows_pending_archive(spark, state, when).collect()) == pending


def test_year_closes_on_first_of_february():
    assert calendar.last_closed_year(dt.datetime(2027, 1, 31, 23, 0, tzinfo=UTC5)) == 2025
    assert calendar.last_closed_year(dt.datetime(2027, 2, 1, 0, 30, tzinfo=UTC5)) == 2026
    # 04:00 UTC on 1 February is still 31 January at UTC-5.
    assert calendar.last_closed_year(dt.datetime(2027, 2, 1, 4, 0, tzinfo=dt.timezone.utc)) == 2025


def _files(spark):
    return landed(spark, [
        (10, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 11, 1, 12), None),
        (11, "gasto", 2026, "Gasto-Mensual", dt.datetime(2026, 11, 20, 12), None),
        (12, "gasto", 2025, "Gasto", dt.datetime(2026, 2, 1, 12), None),
    ])


def test_catalog_prefers_variant_then_newest(spark):
    led = Ledger(ledger(spark, [{}]), _files(spark))
    assert {e.key: e.file_id for e in led.entries} == {2025: 12, 2026: 10}


def test_stale_monotonic_cases(spark):
    files = _files(spark)
    as_of = dt.datetime(2026, 11, 28, 12, tzinfo=UTC5)

    def decide(stored):
        state = spark.createDataFrame([("resumen_vivo", "2026", stored, None, None)], STATE_SCHEMA)
        (row,) = refresh.stale_monotonic(spark, files, state, as_of).collect()
        return row.is_new, row.kept_version, row.refresh

    assert decide("2026-11-01 07:00:00") == (False, "2026-11-01 07:00:00", "skip")
    assert decide("2026-10-01 07:00:00") == (True, "2026-11-01 07:00:00", "rebuild")
    assert decide("2026-11-20 07:00:00") == (False, "2026-11-20 07:00:00", "skip")


def test_stale_monotonic_cancels_without_a_file(spark):
    files = landed(spark, [(12, "gasto", 2025, "Gasto-Diario", dt.datetime(2026, 1, 10, 12), None)])
    state = spark.createDataFrame([], STATE_SCHEMA)
    rows = refresh.stale_monotonic(spark, files, state, dt.datetime(2026, 11, 28, tzinfo=UTC5)).collect()
    assert {r.refresh for r in rows} == {"cancel"}
    rows = refresh.stale_monotonic(spark, files, state, dt.datetime(2026, 1, 15, tzinfo=UTC5)).collect()
    assert [(r.ano_eje, r.refresh) for r in rows] == [(2025, "rebuild")]


def test_stale_by_stamp(spark):
    led = Ledger(ledger(spark, [{}]), _files(spark))
    state = spark.createDataFrame([
        ("transferencias_gore", "2025", "2026-02-01 07:00:00", None, None),
        ("transferencias_gore", "2026", "No disponible", None, None),
    ], STATE_SCHEMA)
    out = {r.ano_eje: r.stale for r in refresh.stale_by_stamp(spark, led, state, [2024, 2025, 2026]).collect()}
    assert out == {2024: True, 2025: False, 2026: True}
    forced = refresh.stale_by_stamp(spark, led, state, [2025], forced=True).collect()
    assert forced[0].stale is True


def test_stamp_newest_year_uses_highest_year(spark):
    files = landed(spark, [
        (1, "gasto", 2025, "Gasto-Diario", dt.datetime(2026, 11, 27, 12), None),
        (2, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 11, 1, 12), None),
    ])
    led = Ledger(ledger(spark, [{}]), files)
    (row,) = refresh.stamp_newest_year(led.catalog, [2025, 2026]).collect()
    assert (row.ano_eje, row.stamp) == (2026, "2026-11-01 07:00:00")
    assert refresh.stamp_newest_year(led.catalog, [2030]).collect() == []


def test_columns_missing_from_header_read_as_null(spark):
    header = [c.upper() for c in ledger(spark, [{}]).columns if c not in ("sec_func", "file_id")]
    files = landed(spark, [(1, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 11, 1), header)])
    rows = ledger(spark, [{"sec_func": "0001", "file_id": 1}, {"sec_func": "0002", "ano_eje": 2025, "file_id": 1}])
    current = Ledger(rows, files).current().collect()
    assert len(current) == 1 and current[0].sec_func is None


def test_transfer_reconciliation_against_brute_force(spark):
    from erario.plans import transfers

    files = landed(spark, [(1, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 11, 1, 12), None)])
    chain = {"nivel_gobierno": " R", "finalidad": "0044672", "programa_ppto": "9001",
             "producto_proyecto": "3999999", "actividad_accion_obra": "5000001", "funcion": "03",
             "division_funcional": "004", "grupo_funcional": "0005", "rubro": "013"}
    ministry = {"nivel_gobierno": "E", "sector_nombre": "ENERGIA Y MINAS", "actividad_accion_obra": "5001254",
                "tipo_transaccion": "2", "generica": "4", "subgenerica": "1", "subgenerica_det": "3",
                "especifica": "1", "especifica_det": "2"}
    rows = [  # made-up governments and amounts
        {**chain, "pliego": "440", "pliego_nombre": "GORE A", "monto_pim": 200000.0, "monto_devengado": 150000.0},
        {**chain, "pliego": "441", "pliego_nombre": "GORE B", "monto_pim": 250000.0, "monto_devengado": 0.0},
        {**chain, "pliego": "442", "pliego_nombre": "GORE C", "rubro": "09", "monto_pim": 999.0},
        {**chain, "pliego": "443", "pliego_nombre": "GORE D", "funcion": "05", "monto_pim": 999.0},
        {**ministry, "monto_devengado": 400000.0},
        {**ministry, "especifica_det": "3", "monto_devengado": 999.0},
    ]
    led = Ledger(ledger(spark, rows), files)
    (row,) = transfers.transfer_reconciliation(led, per_government=200000.0, governments=2).collect()
    assert (row.gores, row.pim_gores, row.devengado_gores, row.devengado_ministerio) == (2, 450000.0, 150000.0, 400000.0)
    assert (row.esperado, row.diferencia_pim, row.diferencia_ministerio) == (400000.0, 50000.0, 0.0)


def test_version_text_has_no_daylight_saving(spark):
    instant = F.lit(dt.datetime(2026, 3, 8, 7, 30, tzinfo=dt.timezone.utc))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, calendar.version_text(instant)) == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lenient_amount_takes_spaces_only(spark):
    assert one(spark, codes.amount_lenient(F.lit("\t5"))) is None
    assert one(spark, codes.amount_lenient(F.lit(" 5 "))) == 5.0


def test_amounts_that_cancel_leave_a_key_inactive(spark):
    rows = spark.createDataFrame([("2000001. OBRA", x, 0.0) for x in (0.1, 0.2, -0.3)] + [("2000002. OBRA", 0.1, 0.0)],
                                 "producto_proyecto string, pim double, devengado double")
    for parts in (1, 3):
        assert [r.cui for r in registers.active_keys(rows.repartition(parts)).collect()] == ["2000002"]


def test_exact_sums_change_no_amount(spark, sf0001):
    ledger_rows = spark.read.parquet(f"{sf0001}/gasto.parquet")
    for name in ("monto_pia", "monto_pim", "monto_devengado", "monto_girado"):
        assert ledger_rows.where(F.col(name) != F.col(name).cast("decimal(27,9)").cast("double")).isEmpty()


def test_register_without_a_file_is_stale(spark, sf0001):
    rows = registers.stale_by_dependency_at(spark, sf0001, as_of="2015-01-01T00:00:00").collect()
    assert len(rows) == 7
    assert all(r.stale and r.source_version is None for r in rows)


def test_tiers_and_unassigned_rows_equal_the_ledger(spark, sf0001):
    for row in summaries.tier_reconciliation_at(spark, sf0001).collect():
        assert row.pim_tiers + row.pim_sin_sector == pytest.approx(row.pim_total)
