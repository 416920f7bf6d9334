"""Budget tracking reports on hand-worked rows; all values are made up for the tests."""

import datetime as dt

from ledger_rows import landed, ledger, rows_and_a_late_one

from erario.plans import tracking, watchlist
from erario.streaming.landing import _land_batch, read_landed, start_landing


def test_spending_pace_next_to_the_year_before(spark):
    rows = ledger(spark, [
        {"ano_eje": 2024, "mes_eje": 0, "monto_pim": 200.0},
        {"ano_eje": 2024, "mes_eje": 2, "monto_devengado": 50.0},
        {"ano_eje": 2025, "mes_eje": None, "monto_pim": 100.0},
        {"ano_eje": 2025, "mes_eje": 1, "monto_devengado": 10.0},
        {"ano_eje": 2025, "mes_eje": 3, "monto_devengado": -5.0},
        {"ano_eje": 2025, "mes_eje": 3, "monto_devengado": None},
        {"ano_eje": 2025, "mes_eje": 1, "sector_nombre": None, "monto_pim": 9.0}])
    found = sorted(tuple(r)[1:] for r in tracking.spending_pace(rows).collect())
    assert found == [(2024, 2, 50.0, 50.0, 200.0, 0.25, None),
                     (2025, 1, 10.0, 10.0, 100.0, 0.1, 0.0),
                     (2025, 3, -5.0, 5.0, 100.0, 0.05, 0.25)]


def _files(spark):
    """2024: a monthly file, then two daily ones, and a monthly one that is never chosen."""
    day = dt.datetime(2025, 1, 1)
    return landed(spark, [(n, "gasto", 2024, variant, day + dt.timedelta(days=n), None) for n, variant in
                          ((1, "Gasto-Mensual"), (2, "Gasto-Diario"), (3, "Gasto-Mensual"), (4, "Gasto-Diario"))])


def test_republished_files_are_compared_with_the_one_they_replaced(spark):
    rows = ledger(spark, [
        {"file_id": 1, "pliego": " 016", "monto_pim": 1.0}, {"file_id": 2, "pliego": "016", "monto_pim": 3.0},
        {"file_id": 3, "pliego": "099"}, {"file_id": 4, "pliego": None, "monto_devengado": 2.0}])
    found = {(r.previous_file_id, r.file_id, r.pliego): tuple(r)[5:] for r in
             tracking.file_changes(rows, _files(spark)).collect()}
    assert found == {(1, 2, "016"): (1, 1, 1.0, 3.0, 0.0, 0.0), (2, 4, "016"): (1, 0, 3.0, 0.0, 0.0, 0.0),
                     (2, 4, None): (0, 1, 0.0, 0.0, 0.0, 2.0)}


def test_stream_landing_resumes_and_follows_the_preferred_file(spark, work_dir):
    rows, files = ledger(spark, [{"file_id": n, "ano_eje": 2024, "meta": str(n)} for n in (1, 2, 2, 4)]), _files(spark)

    def land(file_id):
        rows.where(f"file_id = {file_id}").write.mode("append").parquet(f"{work_dir}/arrivals")
        start_landing(spark, f"{work_dir}/arrivals", rows.schema, f"{work_dir}/out", f"{work_dir}/checkpoint").awaitTermination()
        return [r.meta for r in read_landed(spark, f"{work_dir}/out", files).collect()]

    assert [land(2), land(1), land(4)] == [["2", "2"], ["2", "2"], ["4"]]


def test_stream_landing_writes_rows_while_others_still_come(spark, work_dir):
    """Sorting a task's rows before the first is written would hold them all in memory."""
    _land_batch(work_dir)(rows_and_a_late_one(spark, work_dir), 0)
    assert [r.meta for r in spark.read.parquet(f"{work_dir}/rows").where("length(meta) < 1000").collect()] == ["True"]


def test_every_active_project_is_tracked_once(spark, sf0001):
    from erario.plans.registers import agg_active_keys
    keys = sorted(r.cui for r in agg_active_keys(spark, sf0001).collect())
    assert sorted(r.cui for r in tracking.project_tracking(spark, sf0001).collect()) == keys


def test_codes_unmatched_in_all_years_are_unmatched_now(spark, sf0001):
    now = {r.code for r in watchlist.watchlist_unmatched_current(spark, sf0001).collect()}
    assert {r.code for r in watchlist.anti_unmatched(spark, sf0001).collect()} <= now
