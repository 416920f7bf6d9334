"""The reports' building blocks on made-up rows, with the expected values written out."""

import datetime as dt
import hashlib

import pytest
from ledger_rows import ledger, table_folder

from erario.operators import filters, labelling
from erario.plans import bookkeeping, history, registers, summaries, tracking, transfers, watchlist

FINANCE, PENSION = "ECONOMIA Y FINANZAS", "OFICINA DE NORMALIZACION PREVISIONAL"
LABELLED = {"generica": "6", "subgenerica": "3", "especifica_det_nombre": "OBRAS", "sec_func": " 7 ", "meta": " 00012",
            "rubro": " 13", "rubro_nombre": "DONACIONES", "actividad_accion_obra": "5000001", "actividad_accion_obra_nombre": "ACCION"}


def rows_of(df, *columns):
    """The columns' values as tuples, NULLs first."""
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: [(v is not None, v) for v in r])


@pytest.fixture(scope="module")
def national(spark):
    return ledger(spark, [
        {"monto_pim": 1.0, "monto_girado": 9.0, "mes_eje": None},
        {"monto_pim": 2.0, "mes_eje": None, "tipo_act_proy_nombre": "ACTIVIDAD"},
        {"monto_pim": 4.0, "mes_eje": 0, "tipo_act_proy_nombre": "ACTIVIDAD"},
        {"monto_pim": 8.0, "sector_nombre": FINANCE, "pliego_nombre": PENSION, "monto_girado": 3.0, "mes_eje": 9},
        {"monto_pim": 16.0, "sector_nombre": FINANCE, "pliego_nombre": "TESORO"},
        {"monto_pim": 32.0, "sector_nombre": FINANCE, "pliego_nombre": None},
        {"monto_pim": 64.0, "sector_nombre": "SALUD", "ano_eje": 2025},
        {"monto_pim": None, "sector_nombre": "SALUD", "ano_eje": 2025, "tipo_act_proy_nombre": "ACTIVIDAD"},
        {"monto_pim": 128.0, "sector_nombre": None}]).drop("file_id")


def test_splits_leave_nulls_out(national):
    assert rows_of(filters.split_focus(national), "side", "monto_pim") == [
        ("focus", 1.0), ("focus", 2.0), ("focus", 4.0), ("peer", None), ("peer", 8.0), ("peer", 16.0), ("peer", 32.0), ("peer", 64.0)]
    assert rows_of(filters.split_pattern(national), "side", "monto_pim") == [("match", 8.0), ("rest", 16.0)]


def test_peer_sectors_are_grouped_by_type_in_one_view_only(national):
    assert rows_of(summaries.peer_sectors(national), "view", "sector_nombre", "tipo_act_proy_nombre", "ano_eje", "pim") == [
        ("ecofin", "ENERGIA Y MINAS", None, 2026, 7.0), ("ecofin", "SALUD", None, 2025, 64.0),
        ("minem", FINANCE, "PROYECTO", 2026, 56.0), ("minem", "SALUD", "ACTIVIDAD", 2025, None), ("minem", "SALUD", "PROYECTO", 2025, 64.0)]


def test_monthly_detail_keeps_null_and_zero_months_apart(national):
    detail = summaries.monthly_detail(national)
    assert rows_of(detail, "nivel_detalle", "tipo_act_proy_nombre", "mes_eje", "mes", "fecha", "pim", "girado") == [
        ("Detalle MINEM", "ACTIVIDAD", None, "Sin mes", None, 2.0, None), ("Detalle MINEM", "ACTIVIDAD", 0, "Sin mes", None, 4.0, None),
        ("Detalle MINEM", "PROYECTO", None, "Sin mes", None, 1.0, None),
        ("Detalle ONP", "PROYECTO", 9, "Set", dt.date(2026, 9, 1), 8.0, 3.0)]


def test_tier_counts(national):
    counts = summaries.tier_counts(summaries.sector_summary_rows(national), summaries.entity_summary_rows(national))
    assert rows_of(counts, "report", "nivel_detalle", "ano_eje", "filas") == [
        ("entity", "Detalle ONP", 2026, 1), ("entity", "Detalle Pliegos ECOFIN", 2026, 1), ("entity", "Ranking Sectores", 2025, 1),
        ("entity", "Ranking Sectores", 2026, 1), ("sector", "Detalle MINEM", 2026, 3), ("sector", "Ranking Sectores", 2025, 2),
        ("sector", "Ranking Sectores", 2026, 1)]


def test_unions_pad_tiers_and_keep_repeated_rows(spark, national):
    units = summaries.unit_totals(national)
    both = summaries.union_tiers([("A", units), ("B", units.select("ano_eje", "pim"))])
    assert both.columns == summaries.ENTITY_SUMMARY_COLUMNS
    assert rows_of(both, "nivel_detalle", "pliego", "ano_eje", "fecha", "pim") == [
        ("A", "016. TESORO", 2026, None, 16.0), ("B", None, 2026, None, 16.0)]
    assert dict(both.dtypes)["fecha"] == "date" and dict(both.dtypes)["girado"] == "double"
    assert rows_of(summaries.union_years([units, units], units.limit(0)), "pim") == [(16.0,), (16.0,)]
    empty = summaries.union_years([], units.limit(0))
    assert empty.columns == units.columns and empty.isEmpty()


def test_sorts_put_nulls_last(spark):
    def order(df):
        return [r.id for r in df.collect()]
    summary = spark.createDataFrame([
        (1, 2026, "B", "X", 5.0), (2, 2026, "B", "X", None), (3, 2026, "B", "X", 9.0), (4, 2026, "B", None, 99.0), (5, 2026, None, "A", 1.0),
        (6, 2025, "C", "Z", 0.0), (7, None, "A", "A", 1.0), (8, 2026, "A", "Y", 1.0)],
        "id int, ano_eje int, nivel_detalle string, sector_nombre string, pim double").repartition(4)
    assert order(summaries.sort_sector_summary(summary)) == [6, 8, 3, 1, 2, 4, 5, 7]
    regional = spark.createDataFrame([
        (1, None, "a", "1", 1), (2, "G", "b", "10", 0), (3, "G", "b", "9", 0), (4, "G", "b", "10", None), (5, "G", None, "1", 1), (6, "G", "b", None, 0)],
        "id int, gore string, ejecutora string, meta string, mes_eje int").repartition(4)
    assert order(transfers.sort_regional(regional)) == [2, 4, 3, 6, 5, 1]  # targets are text: "10" before "9"
    totals = spark.createDataFrame([(1, 2026, 1.0), (2, 2026, None), (3, 2026, 7.0), (4, 2025, 0.0), (5, None, 9.0)],
                                   "id int, ano_eje int, pim double").repartition(4)
    assert order(transfers.sort_diagnostics(totals)) == [4, 3, 1, 2, 5]


def test_labels_of_both_layouts(spark):
    rows = ledger(spark, [LABELLED | {"mes_eje": None, "funcion": " 03", "funcion_nombre": None}])
    (sector,) = labelling.project_labels(rows).collect()
    assert (sector.pliego, sector.generica, sector.producto_proyecto, sector.rubro, sector.sec_func, sector.mes_eje, sector.mes, sector.fecha) == (
        "016. MINISTERIO", "2.6.G", "2000001. OBRA", " 13", " 7 ", None, "Sin mes", None)
    assert sector.clasificador == "2.6.3.OBRAS"
    (regional,) = labelling.project_labels_regional(rows).collect()
    assert (regional.gore, regional.meta, regional.rubro, regional.sec_func, regional.funcion, regional.mes_eje, regional.mes) == (
        "016. MINISTERIO", "00012", "13", "7", None, 0, "Sin mes")
    assert regional.producto == "2000001. OBRA" and regional.actividad == "5000001. ACCION"


def test_regional_detail_and_its_totals(spark):
    chain = {"producto_proyecto": "3999999", "actividad_accion_obra": "5000001", "funcion": "03", "division_funcional": "004",
             "grupo_funcional": "0005", "nivel_gobierno": "R"}
    rows = ledger(spark, [
        chain | {"monto_pim": 1.0, "mes_eje": 0}, chain | {"monto_pim": 2.0, "mes_eje": None}, chain | {"monto_pim": None, "mes_eje": 3, "monto_devengado": 5.0},
        chain | {"monto_pim": 4.0, "funcion": None}, chain | {"monto_pim": 8.0, "rubro": "00"}, chain | {"monto_pim": 16.0, "pliego_nombre": None}])
    report = transfers.flagged_detail(lambda column: labelling.F.lit(True), rows, with_stamp=False)
    assert rows_of(report, "gore", "mes_eje", "cadena_completa", "es_dyt", "pim", "devengado") == [
        (None, 1, 1, 1, 16.0, 0.0), ("016. MINISTERIO", 0, 1, 1, 3.0, 0.0), ("016. MINISTERIO", 1, 0, 1, 4.0, 0.0),
        ("016. MINISTERIO", 1, 1, 0, 8.0, 0.0), ("016. MINISTERIO", 3, 1, 1, None, 5.0)]
    assert rows_of(transfers.entity_totals(report), "ano_eje", "gore", "pim", "devengado") == [
        (2026, None, 16.0, 0.0), (2026, "016. MINISTERIO", 15.0, 5.0)]
    assert [tuple(r) for r in transfers.control_totals(report).collect()] == [(2026, 5, 1, 31.0, 5.0, 27.0, 23.0)]


def test_register_rows_and_profiles(spark):
    summary = summaries.sector_summary_rows(ledger(spark, [
        {"monto_pim": 1.0}, {"pliego": "0161", "monto_pim": 2.0}, {"pliego": "017", "monto_pim": 4.0}, {"tipo_act_proy_nombre": "PROYECTO ", "monto_pim": 8.0},
        {"ano_eje": 2025, "monto_pim": 16.0}, {"sector_nombre": "SALUD", "monto_pim": 32.0}]))
    assert rows_of(filters.filter_project_rows(summary), "pim") == [(1.0,), (2.0,)]
    assert rows_of(filters.filter_project_rows(summary, entity_codes=["TODOS"]), "pim") == [(1.0,), (2.0,), (4.0,)]
    raw = [("2000001.0", "a"), (" 2000001 ", "a"), ("2000001.0", "b"), ("02000001", "a"), ("", "a"), (None, "a"), ("2000003", "b")]
    rows = spark.createDataFrame(raw, "codigo_unico string, dataset string")
    keys = spark.createDataFrame([("2000003",), ("2000001",), ("2000001",)], "cui string")
    kept = registers.semi_register(rows, keys)
    assert rows_of(kept, "codigo_unico", "dataset") == [
        (" 2000001 ", "a"), ("2000001.0", "a"), ("2000001.0", "b"), ("2000003", "b")]
    assert rows_of(registers.extract_profile(kept), "dataset", "filas", "cuis") == [("a", 2, 2), ("b", 2, 2)]
    assert [tuple(r) for r in registers.key_fingerprint(keys).collect()] == [(2, hashlib.md5(b"2000001,2000003").hexdigest())]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of made-up tables: an open and a closed year, two projects, two registers and a watch-list."""
    pension = {"sector_nombre": FINANCE, "pliego_nombre": PENSION, "producto_proyecto": "2000009"}
    regional = {"nivel_gobierno": "R", "producto_proyecto": "2000009"}
    rows = [{"monto_pim": 10.0, "monto_devengado": 4.0}, {"ano_eje": 2025, "file_id": 2, "monto_devengado": 3.0},
            {"ano_eje": 2025, "file_id": 2, **pension, "monto_pim": 7.0}, {**regional, "monto_pim": 6.0}, {**regional, "ano_eje": 2025, "file_id": 2, "monto_pim": 5.0}]
    files = [(1, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 3, 1), None), (2, "gasto", 2025, "Gasto-Diario", dt.datetime(2026, 1, 1), None),
             *((i, name, None, None, dt.datetime(2026, 3, i), ["CODIGO_UNICO"]) for i, name in ((3, "detalle"), (4, "formato12b"), (5, "cierre")))]
    projects = [{"file_id": 3, "codigo_unico": "2000001.0", "costo_actualizado": "6.5"}, {"file_id": 3, "codigo_unico": "2000001", "costo_actualizado": "x"},
                {"file_id": 4, "codigo_unico": "2000001", "mes_reporte": "202601", "avance_fisico": "30"},
                {"file_id": 4, "codigo_unico": "2000001", "mes_reporte": "202602", "avance_fisico": "45.5"},
                {"file_id": 5, "codigo_unico": "2000002"}]
    return table_folder(spark, str(tmp_path_factory.mktemp("made-up") / "tables"), rows, files,
                        matriz=[(1, "a", 2000001.0), (2, "b", 2000009.0), (3, "c", None)], inversiones=projects)


def test_jobs_over_a_folder_of_known_rows(spark, tables):
    assert rows_of(transfers.regional_transfers_backfill(spark, tables), "ano_eje", "pim", "fecha_actualizacion_archivo") == [
        (2025, 5.0, "2025-12-31 19:00:00"), (2026, 6.0, "2026-02-28 19:00:00")]
    assert [r.code for r in watchlist.watchlist_unmatched_current(spark, tables).collect()] == []
    assert rows_of(history.history_backfill(spark, tables), "ano_eje", "nivel_detalle", "sector_nombre", "pim") == [
        (2025, "Detalle MINEM", "ENERGIA Y MINAS", 0.0), (2025, "Ranking Sectores", FINANCE, 7.0)]
    (project,) = tracking.project_tracking(spark, tables).collect()
    assert project.asDict() == {"cui": "2000001", "pim": 10.0, "devengado": 4.0, "devengado_total": 7.0, "costo": 6.5,
                                "avance_fisico": 45.5, "cerrado": False, "excede_costo": True}


def test_status_and_state_of_all_jobs(spark, tables):
    status = {(r.dataset, r.item): (r.status, r.rows, r.error) for r in bookkeeping.run_status(spark, tables, years=[2024, 2025]).collect()}
    assert status["historico", "2025"][0] == status["resumen_vivo", "2026"][0] == "written"
    assert status["transferencias_gore", "2024"] == ("failed", None, "no landed file")
    assert status["transferencias_gore", "2025"] == ("written", 1, None)
    assert status["inversiones", "detalle"] == ("written", 2, None) and status["inversiones", "cierre"] == ("written", 0, None)
    state = {(r.dataset, r.item): (r.version, r.n_keys) for r in bookkeeping.version_table_merge(spark, tables).collect()}
    assert state == {("historico", "2025"): ("2025-12-31 19:00:00", None), ("resumen_vivo", "2026"): ("2026-02-28 19:00:00", None),
                     ("inversiones", "detalle"): ("2026-03-02 19:00:00", 1), ("inversiones", "formato12b"): ("2026-03-03 19:00:00", 1),
                     ("inversiones", "cierre"): ("2026-03-04 19:00:00", 1)}
