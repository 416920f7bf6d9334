"""Ledger files as published, and what the reports leave out; all contents are made up for the tests."""

import datetime as dt

from ledger_rows import landed, ledger
from pyspark.sql import functions as F

from erario.plans import csv_landing, landing, omissions


def _listing(spark, work_dir, contents: dict[int, bytes]):
    """A daily file for each year, written as given; a year with None has no file."""
    for year, content in contents.items():
        if content is not None:
            with open(f"{work_dir}/{year}.csv", "wb") as out:
                out.write(content)
    files = landed(spark, [(y, "gasto", y, "Gasto-Diario", dt.datetime(2025, 1, 1, 5), None) for y in contents])
    return files.withColumn("path", F.concat(F.lit(f"{work_dir}/"), F.col("ano_eje"), F.lit(".csv")))


def test_columns_are_matched_by_name_and_text_is_kept(spark, work_dir):
    listing = _listing(spark, work_dir, {
        2020: b'ANO_EJE,Finalidad,MONTO_PIM,meta_nombre,extra\n2020, 0044672,0.30000000000000004,"a, ""b""\nc",x\n2020,,,"",y\n',
        2021: "meta_nombre,finalidad, sector,ano_eje\nAños,007,1,2021\n".encode("latin-1")})
    rows = csv_landing.land_csv_files(spark, listing).rows
    found = {tuple(r) for r in rows.select("ano_eje", "finalidad", "monto_pim", "meta_nombre", "sector",
                                           "fecha_actualizacion_archivo").collect()}
    day = "2025-01-01 00:00:00"
    assert found == {(2020, " 0044672", 0.30000000000000004, 'a, "b"\nc', None, day),
                     (2020, None, None, None, None, day), (2021, "007", None, "Años", None, day)}


def test_a_bad_file_is_reported_and_leaves_its_stored_year(spark, work_dir):
    good = {year: f"ano_eje,finalidad,monto_pim\n{year},1,5\n".encode() for year in range(2019, 2025)}
    out = f"{work_dir}/out"
    csv_landing.run_csv_landing(spark, _listing(spark, work_dir, good), out)
    report = csv_landing.run_csv_landing(spark, _listing(spark, work_dir, {
        2019: b"ano_eje,finalidad,monto_pim\n2019,1,6\n2020,1,7\n",
        2020: b"ano_eje,monto_pim\n2020,6\n",
        2021: b"ano_eje,finalidad,monto_pim\n2021,1,6\n2021,1,six\n",
        2022: b"ano_eje,finalidad,monto_pim\n2022,1,6,9\n",
        2023: b"ano_eje,finalidad,FINALIDAD\n2023,1,1\n",
        2024: b""}), out).collect()
    assert [(r.ano_eje, r.status, r.rows) for r in report] == [
        (2019, "landed", 2), (2020, "rejected", None), (2021, "failed", None), (2022, "failed", None),
        (2023, "failed", None), (2024, "rejected", None)]
    assert report[2].error == "monto_pim is not a number: six" and "mes_eje" in report[0].missing
    stored = sorted((r.ano_eje, r.monto_pim) for r in landing.read_landed(spark, out).collect())
    assert stored == [(2019, 6.0), (2020, 5.0), (2020, 7.0), *((year, 5.0) for year in range(2021, 2025))]


def test_omitted_rows_count_under_each_cause(spark):
    rows = ledger(spark, [
        {"monto_pim": 0.1, "monto_devengado": None}, {"monto_pim": 0.1, "monto_devengado": None},
        {"monto_pim": 0.1, "monto_devengado": None},
        {"nivel_gobierno": "E ", "monto_pim": 1.0}, {"nivel_gobierno": "R ", "monto_pim": 1.0},
        {"sector_nombre": None, "monto_pim": 2.0}, {"sector_nombre": None, "monto_pim": 2.0},
        {"sector_nombre": "ECONOMIA Y FINANZAS", "pliego_nombre": None, "monto_devengado": -3.0},
        {"pliego": " 016", "tipo_act_proy_nombre": "PROYECTO ", "monto_pim": 4.0},
        {"producto_proyecto": "2950035", "rubro": "013", "monto_pim": 5.0},
        {"producto_proyecto": "2950035", "rubro": " 13", "monto_pim": 5.0},
        {"producto_proyecto": "2950035", "rubro": "013", "ano_eje": 2020},
        # The same text in neighbouring columns is no repetition.
        {"meta": "x", "finalidad": None}, {"meta": None, "finalidad": "x"}])
    codes = spark.createDataFrame([("2950035",)], "code string")
    found = {tuple(r) for r in omissions.omissions(rows, codes).collect()}
    assert found == {(2026, "repeated", 3, 2.2, 0.0), (2026, "level_spaces", 1, 1.0, 0.0),
                     (2026, "no_sector", 2, 4.0, 0.0), (2026, "no_entity", 1, 0.0, -3.0),
                     (2026, "type_spaces", 1, 4.0, 0.0), (2026, "item_zeros", 1, 5.0, 0.0)}
