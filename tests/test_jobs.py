"""Writing jobs: sinks, reruns, state after data, and the shape of the plans."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from ledger_rows import ledger, table_folder

from erario.plans import bookkeeping, history, live, registers, summaries, transfers, watchlist
from erario.plans.outcome import JobFailed
from erario.plans.state import current_state
from erario.sinks.csv import write_csv
from erario.sinks.tables import ColumnMismatch, append_checked, read_table, replace_years, write_years
from erario.sources.published import read_published


def _state(spark, out_dir):
    """What the jobs recorded under ``out_dir``: version by dataset and item."""
    nothing = spark.createDataFrame([], "dataset string, item string, version string, fingerprint string, n_keys int")
    return {(r.dataset, r.item): r.version for r in current_state(spark, out_dir, nothing).collect()}


def test_append_checked_refuses_other_column_order(spark, sf0001, work_dir):
    summary = summaries.sector_summary(spark, sf0001)
    path = f"{work_dir}/history"
    write_years(summary.where("ano_eje = 2023"), path)
    before = read_table(spark, path).count()
    reordered = summary.where("ano_eje = 2024").select(*reversed(summary.columns))
    with pytest.raises(ColumnMismatch):
        append_checked(spark, reordered, path)
    assert read_table(spark, path).count() == before
    append_checked(spark, summary.where("ano_eje = 2024"), path)
    append_checked(spark, summary.where("ano_eje = 2024"), path)  # a retry replaces, never duplicates
    stored = read_table(spark, path)
    assert stored.columns == summary.columns
    assert stored.count() == summary.where("ano_eje IN (2023, 2024)").count()


def test_replace_years_keeps_other_years(spark, sf0001, work_dir):
    report = transfers.transfer_report(spark, sf0001)
    path = f"{work_dir}/transfers"
    write_years(report.where("ano_eje IN (2024, 2025)"), path)
    new = report.where("ano_eje = 2025").withColumn("pim", F.lit(1.0))
    replace_years(spark, new, path)
    stored = read_table(spark, path)
    assert stored.where("ano_eje = 2024").count() == report.where("ano_eje = 2024").count()
    assert {r.pim for r in stored.where("ano_eje = 2025").collect()} == {1.0}
    replace_years(spark, new.limit(0), path)  # an empty batch changes nothing
    assert read_table(spark, path).count() == stored.count()


def test_csv_round_trip_keeps_text_and_plain_numbers(spark, work_dir):
    # Made-up rows for the test.
    df = spark.createDataFrame([(" 016", "", None, 12345678.9)], "a string, b string, c string, d double")
    write_csv(df, f"{work_dir}/r", byte_order_mark=True)
    parts = [open(p, "rb").read() for p in glob.glob(f"{work_dir}/r/part-*.csv")]
    assert parts and all(part.startswith(b"\xef\xbb\xbf") for part in parts)
    raw = b"".join(parts)
    assert b"12345678.9" in raw and b"E7" not in raw
    back = read_published(spark, f"{work_dir}/r", blanks_as_null=False).collect()[0]
    assert back.asDict() == {"a": " 016", "b": "", "c": "", "d": "12345678.9"}


def test_jobs_share_a_state_and_write_once(spark, sf0001, work_dir):
    first = live.run_live_refresh(spark, sf0001, work_dir).collect()
    assert [(r.item, r.status) for r in first] == [("2026", "written")]
    report = read_published(spark, f"{work_dir}/{live.SECTOR_REPORT}")
    assert report.count() == first[0].rows > 0
    archived = history.run_history_archive(spark, sf0001, work_dir).collect()
    assert [(r.item, r.status) for r in archived] == [("2025", "written")]
    state = _state(spark, work_dir)
    assert state["resumen_vivo", "2026"] == "2026-11-28 07:41:19" and ("historico", "2025") in state
    assert [r.status for r in live.run_live_refresh(spark, sf0001, work_dir).collect()] == ["skipped"]
    assert history.run_history_archive(spark, sf0001, work_dir).collect() == []
    assert _state(spark, work_dir) == state
    with pytest.raises(history.OpenYear):
        history.history_archive(spark, sf0001, years=[2026])


def test_archive_writes_neither_history_when_one_has_other_columns(spark, sf0001, work_dir):
    write_years(spark.createDataFrame([(2020, "x")], "ano_eje int, other string"), f"{work_dir}/{history.ENTITY_HISTORY}")
    with pytest.raises(ColumnMismatch):
        history.run_history_archive(spark, sf0001, work_dir)
    assert read_table(spark, f"{work_dir}/{history.SECTOR_HISTORY}") is None
    assert _state(spark, work_dir) == {}


def test_regional_transfers_store_what_they_can_and_then_fail(spark, sf0001, work_dir):
    with pytest.raises(JobFailed, match="2018: no landed file") as failed:
        transfers.run_regional_transfers(spark, sf0001, work_dir, years=[2018, 2025, 2026])
    status = {r.item: r for r in failed.value.status.collect()}
    assert {y: r.status for y, r in status.items()} == {"2018": "failed", "2025": "written", "2026": "written"}
    assert {r.ano_eje: r.filas for r in failed.value.result.year_totals.collect()} == {
        int(y): r.rows for y, r in status.items() if r.rows}
    assert failed.value.result.government_totals.count() > 0
    again = transfers.run_regional_transfers(spark, sf0001, work_dir, years=[2026])
    assert [r.status for r in again.status.collect()] == ["skipped"]


def test_a_year_without_new_rows_keeps_the_old_ones_and_reports_none(spark, work_dir):
    # Made-up rows: file 2 replaces file 1 and has no row of the purpose.
    row = {"nivel_gobierno": "R", "monto_pim": 5.0}
    first = [(1, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 3, 1), None)]
    tables = table_folder(spark, f"{work_dir}/a", [row], first)
    assert [r.rows for r in transfers.run_regional_transfers(spark, tables, work_dir).status.collect()] == [1]
    tables = table_folder(spark, f"{work_dir}/b", [row, row | {"file_id": 2, "finalidad": "1"}],
                           [*first, (2, "gasto", 2026, "Gasto-Diario", dt.datetime(2026, 4, 1), None)])
    run = transfers.run_regional_transfers(spark, tables, work_dir)
    assert [(r.status, r.rows) for r in run.status.collect()] == [("written", 0)]
    assert [(r.filas, r.pim) for r in run.year_totals.collect()] == [(1, 5.0)]


def test_register_extracts_are_marked_and_follow_the_files(spark, sf0001, work_dir):
    status = registers.run_register_extracts(spark, sf0001, work_dir).collect()
    assert len(status) == 7 and {r.status for r in status} == {"written"}
    for r in status:
        path = registers.extract_path(work_dir, r.item)
        assert all(open(part, "rb").read(3) == b"\xef\xbb\xbf" for part in glob.glob(f"{path}/part-*.csv"))
        assert read_published(spark, path).count() == r.rows
    assert {r.status for r in registers.run_register_extracts(spark, sf0001, work_dir).collect()} == {"skipped"}
    with pytest.raises(JobFailed) as nobody:
        registers.run_register_extracts(spark, sf0001, work_dir, entities=["999"])
    assert {(r.status, r.error) for r in nobody.value.status.collect()} == {("failed", "no active project key")}


def test_an_unreadable_register_leaves_the_others_alone(spark, sf0001, work_dir, monkeypatch):
    read = registers.extract_rows

    def broken(known, keys, names):
        """Fails while it is read, as a damaged file does."""
        damaged = F.when(F.col("dataset") == "brechas", F.raise_error(F.lit("damaged file"))).otherwise(F.col("codigo_unico"))
        return read(known, keys, names).withColumn("codigo_unico", damaged)
    monkeypatch.setattr(registers, "extract_rows", broken)
    status = {r.item: r for r in registers.run_register_extracts(spark, sf0001, work_dir).collect()}
    assert {name for name, r in status.items() if r.status != "written"} == {"brechas"}
    assert "damaged file" in status["brechas"].error
    assert read_published(spark, registers.extract_path(work_dir, "detalle")).count() == status["detalle"].rows


def test_scheduled_runs_pass_on_what_they_stored(spark, sf0001):
    runs = {}
    for r in bookkeeping.scheduled_runs(spark, sf0001).collect():
        runs.setdefault(r.run, {})[r.dataset, r.item] = (r.version, r.rows, r.written_in)
    assert sorted(runs) == [1, 2, 3, 4, 5]
    assert runs[3] == runs[2]
    for stored in runs.values():
        assert not {i for d, i in stored if d == "historico"} & {i for d, i in stored if d == "resumen_vivo"}
    archived = {k: v for k, v in runs[1].items() if k[0] == "historico"}
    assert archived and archived.items() <= runs[5].items()
    assert runs[5]["historico", "2026"][2] == 5


def test_gate_needs_both_tiers_in_one_scan(spark):
    # Made-up rows: 2024 has both tiers, 2025 only the focus sector.
    pension = {"sector_nombre": "ECONOMIA Y FINANZAS", "pliego_nombre": "OFICINA DE NORMALIZACION PREVISIONAL"}
    rows = ledger(spark, [{"ano_eje": 2024}, {"ano_eje": 2024, **pension}, {"ano_eje": 2025}])
    gate = summaries.gate_required_tiers(spark, [2023, 2024, 2025], rows)
    assert sorted(map(tuple, gate.collect())) == [
        (2023, "Detalle MINEM"), (2023, "Detalle ONP"), (2025, "Detalle ONP")]


def test_gate_and_backfill_scan_the_ledger_once(spark, sf0001):
    for query in (summaries.gate_required_tiers_at, history.history_backfill):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1


def test_watchlist_reports_unmatched_codes(spark, sf0001, work_dir):
    unmatched = watchlist.run_watchlist_current(spark, sf0001, work_dir)
    codes = {r.code for r in watchlist.watchlist_codes_at(spark, sf0001).collect()}
    assert {r.code for r in unmatched.collect()} <= codes
    assert glob.glob(f"{work_dir}/ejecucion_2026/part-*.csv")


def test_watchlist_history_tells_what_became_of_each_year(spark, work_dir):
    # Made-up rows: only 2024 has a file, and only one of the two listed projects has rows.
    tables = table_folder(spark, f"{work_dir}/tables", [{"ano_eje": 2024, "monto_pim": 5.0}],
                          [(1, "gasto", 2024, "Gasto", dt.datetime(2025, 3, 1), None)], matriz=[(1, "a", 2000001.0), (2, "b", 2000002.0)])
    status, unmatched = watchlist.run_watchlist_history(spark, tables, work_dir, years=[2023, 2024])
    assert [tuple(r) for r in status.collect()] == [
        ("ejecucion_historica", "2023", "failed", None, "no landed file"), ("ejecucion_historica", "2024", "written", 1, None)]
    assert [r.code for r in unmatched.collect()] == ["2000002"]
    assert read_published(spark, f"{work_dir}/ejecucion_historica_2023_2024").count() == 1


def test_scan_is_pruned_and_filtered(spark, sf0001):
    plan = summaries.sector_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(nivel_gobierno), In(file_id" in plan
    assert "monto_girado" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_watchlist_join_is_broadcast(spark, sf0001):
    plan = watchlist.watchlist_current(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
