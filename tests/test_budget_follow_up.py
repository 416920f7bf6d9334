"""Revisions, projects and unusual postings on made-up rows, with the expected values written out."""

import datetime as dt

import pytest
from ledger_rows import landed, ledger, table_folder
from oracle import spark_rows

from erario.plans import outlook, projects, revisions, summaries
from erario.sources.catalog import chosen_over_time
from erario.sources.registers import Registers
from erario.sources.tables import Tables
from erario.streaming import overruns


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_changed_rows_bring_a_stored_summary_up_to_date(spark, sf0001):
    tables = Tables(spark, sf0001)
    changes = revisions.summary_changes_at(spark, sf0001).checkpoint()
    passages = chosen_over_time(tables.landed_files()).where("previous_file_id IS NOT NULL").collect()
    passages.sort(key=lambda p: p.ano_eje)
    assert passages and changes.count() > 0

    def summary(file_id, year):
        rows = tables.gasto().where(f"file_id = {file_id} AND ano_eje = {year} AND nivel_gobierno = 'E'")
        return summaries.sector_summary_rows(rows)
    for passage in passages[:4]:
        changed = changes.where(f"previous_file_id = {passage.previous_file_id} AND file_id = {passage.file_id}")
        new = revisions.apply_changes(summary(passage.previous_file_id, passage.ano_eje), changed)
        wanted = spark_rows(summary(passage.file_id, passage.ano_eje))
        assert spark_rows(new) == wanted
        assert spark_rows(revisions.apply_changes(new, changed)) == wanted


def test_only_changed_rows_appear(spark):
    rows = ledger(spark, [{"sec_func": "a", "monto_pim": 1.0}, {"sec_func": "b", "monto_pim": 2.0}, {"sec_func": "c"},
                          {"file_id": 2, "sec_func": "a", "monto_pim": 1.001}, {"file_id": 2, "sec_func": "b", "monto_pim": 5.0}])
    files = landed(spark, [(1, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 3, 1), None), (2, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 4, 1), None)])
    assert values(revisions.summary_changes(rows, files), "previous_file_id", "file_id", "cambio", "sec_func", "pim") == [
        (1, 2, -1, "b", 2.0), (1, 2, -1, "c", 0.0), (1, 2, 1, "b", 5.0)]


def test_idle_stretches(spark):
    def spent(cui, year, month, amount, pim=1.0):
        return {"producto_proyecto": cui, "ano_eje": year, "mes_eje": month, "monto_devengado": amount, "monto_pim": pim}
    rows = ledger(spark, [
        spent(" 2000001x", 2025, 3, 5.0), spent("2000001", 2025, 4, 5.0), spent("2000001", 2026, 2, 5.0), spent("2000001", 2026, 4, 5.0),
        spent("2000001", 2026, 4, -5.0), spent("2000001", 2026, 5, 9.0),
        spent("2000002", 2026, 0, 9.0), spent("2000002", 2026, None, 9.0),
        spent("2000003", 2025, 1, 9.0), spent("2000003", 2026, 1, 9.0, pim=0.0),
        *(spent("2000004", 2026, month, 1.0) for month in range(1, 5)),
        spent("200000", 2026, 1, 1.0), spent("2000005", 2026, 1, 1.0) | {"tipo_act_proy_nombre": "ACTIVIDAD"}])
    found = projects.stalled_projects(rows, "2026-05-20T00:00:00")
    assert values(found, "cui", "pim", "meses_parado", "racha_maxima", "racha_desde", "ultimo_gasto") == [
        ("2000001", 4.0, 2, 9, dt.date(2025, 5, 1), dt.date(2026, 2, 1)), ("2000002", 2.0, 4, 4, dt.date(2026, 1, 1), None),
        ("2000004", 4.0, 0, 0, None, dt.date(2026, 4, 1))]


def test_unusual_postings_are_judged_per_entity(spark):
    amounts = [100.0] * 40 + [200.0] * 39 + [565.0, 566.0, -900.0, None]  # the limit is 200 * 2 ** 1.5 = 565.7
    rows = ledger(spark, [{"monto_devengado": a, "mes_eje": None if i == 0 else 3} for i, a in enumerate(amounts)]
                  + [{"monto_devengado": 9999.0, "pliego": None}]).drop("file_id")
    assert values(outlook.unusual_postings(rows), "pliego", "mes_eje", "registros", "devengado", "inusuales", "monto_inusual") == [
        ("016", 0, 1, 100.0, 0, 0.0), ("016", 3, 80, 39 * 100.0 + 39 * 200.0 + 565 + 566, 1, 566.0), (None, 1, 1, 9999.0, 0, 0.0)]


def test_suggestions_ignore_case_accents_and_order(spark):
    rows = ledger(spark, [
        {"producto_proyecto": "2000001", "producto_proyecto_nombre": "MEJORAMIENTO DEL CAMINO DE NUNOA"},
        {"producto_proyecto": "2000001", "producto_proyecto_nombre": "OTRO NOMBRE"},
        {"producto_proyecto": "2000002", "producto_proyecto_nombre": "AGUA, AGUA"}, {"producto_proyecto": "2000003", "producto_proyecto_nombre": "Água"},
        {"producto_proyecto": "2000004", "producto_proyecto_nombre": None}]).drop("file_id")
    sheet = spark.createDataFrame([(1, "Ñuñoa: mejoramiento del camino", None), (2, "el agua", None), (3, "nada", None), (4, None, None), (5, "agua", 2000002.0)],
                                  "row_no long, actividad string, proyecto double")
    assert values(projects.code_suggestions(sheet, rows), "row_no", "cui", "nombre", "similitud") == [
        (1, "2000001", "MEJORAMIENTO DEL CAMINO DE NUNOA", 0.8), (2, "2000002", "AGUA, AGUA", 0.5), (2, "2000003", "Água", 0.5),
        (3, None, None, None), (4, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two years of one project, its cost of 10 and its reported progress; file 1 is replaced by file 3."""
    def row(file_id, year, month, amount, **other):
        return {"file_id": file_id, "ano_eje": year, "mes_eje": month, "monto_devengado": amount} | other
    rows = [row(1, 2025, 1, 99.0), row(3, 2025, None, 2.0), row(3, 2025, 3, 4.0), row(2, 2026, 2, 5.0), row(2, 2026, 4, -3.0),
            row(2, 2026, 1, None, producto_proyecto="2000002")]
    files = [(1, "gasto", 2025, "Gasto-Diario", dt.datetime(2025, 3, 1), None), (2, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 5, 1), None),
             (3, "gasto", 2025, "Gasto-Diario", dt.datetime(2026, 1, 9), None),
             *((i, name, None, None, dt.datetime(2026, 3, i), ["CODIGO_UNICO"]) for i, name in ((4, "detalle"), (5, "formato12b")))]
    reports = [("2000001", "202412", "5"), ("2000001", "202503", "20"), ("2000001.0", "202503", "30"), ("2000001", "202602", "x"), ("2000001", "202603", "90"),
               ("2000001", "202613", "1"), ("2000001", "202612", "1"), ("2000002", "202601", "7"), ("02000001", "202601", "7")]
    registers = [{"file_id": 4, "codigo_unico": "2000001", "costo_actualizado": "10"}, {"file_id": 4, "codigo_unico": "2000002", "costo_actualizado": "0"},
                 *({"file_id": 5, "codigo_unico": k, "mes_reporte": m, "avance_fisico": a} for k, m, a in reports)]
    return table_folder(spark, str(tmp_path_factory.mktemp("made-up") / "tables"), rows, files, inversiones=registers)


def test_progress_next_to_spending(spark, folder):
    assert values(projects.progress_gap_at(spark, folder), "cui", "mes_reporte", "avance_fisico", "devengado_acum", "costo", "avance_financiero", "brecha") == [
        ("2000001", 202412, 5.0, 0.0, 10.0, 0.0, 5.0), ("2000001", 202503, 30.0, 6.0, 10.0, 60.0, -30.0),
        ("2000001", 202603, 90.0, 11.0, 10.0, pytest.approx(110.0), pytest.approx(-20.0)), ("2000002", 202601, 7.0, 0.0, 0.0, None, None)]


def test_alerts_follow_late_rows_and_survive_a_restart(spark, folder, work_dir):
    tables = Tables(spark, folder)
    gasto, files = tables.gasto(), tables.landed_files()
    registers = Registers(tables.inversiones(), files)

    def alerts(arriving, known):
        gasto.where(arriving).write.mode("append").parquet(f"{work_dir}/arrivals")
        for _ in range(2):  # the second start finds nothing new
            overruns.start_overruns(spark, f"{work_dir}/arrivals", gasto.schema, f"{work_dir}/sums", f"{work_dir}/state", 1).awaitTermination()
        found = overruns.cost_overruns(spark.read.parquet(f"{work_dir}/sums"), files.where(known), registers)
        return values(found, "cui", "ano_eje", "mes_eje", "devengado_acum", "costo")
    assert alerts("file_id = 1", "file_id <> 3") == [("2000001", 2025, 1, 99.0, 10.0)]
    assert alerts("file_id = 2", "file_id <> 3") == [("2000001", 2025, 1, 99.0, 10.0)]
    assert alerts("file_id = 3", "true") == [("2000001", 2026, 2, 11.0, 10.0)]  # the newer file withdraws the first alert
