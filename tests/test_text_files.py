"""Register and report files: charsets, odd rows and quoted text. All contents are made up."""

import os

from erario.sinks.csv import write_csv
from erario.sources.published import read_published
from erario.sources.registers import scan_text_tolerant


def test_register_files_keep_their_text(spark, work_dir):
    contents = {"a": "codigo_unico,nombre\n1,Años\n".encode("latin-1"),
                "b": "codigo_unico,nombre\n2,Años\n3\n4,x,surplus\n".encode(),
                "c": b'codigo_unico,nombre\n5,"two\nlines and a ""quote"""\n'}
    paths = []
    for name, content in contents.items():
        os.makedirs(f"{work_dir}/{name}")
        paths.append(f"{work_dir}/{name}/detalle.csv")
        with open(paths[-1], "wb") as out:
            out.write(content)
    rows = {r.codigo_unico: r for r in scan_text_tolerant(spark, paths).collect()}
    assert (rows["1"].nombre, rows["1"].charset) == ("Años", "ISO-8859-1")
    assert (rows["2"].nombre, rows["2"].charset) == ("Años", "UTF-8")
    assert rows["3"].nombre is None
    assert rows["4"]._corrupt_record == "4,x,surplus"
    assert rows["5"].nombre == 'two\nlines and a "quote"'


def test_reports_keep_digits_quotes_and_line_ends(spark, work_dir):
    report = spark.createDataFrame([('a "b"\nc', 0.30000000000000004)], "t string, x double")
    write_csv(report, f"{work_dir}/report")
    (row,) = read_published(spark, f"{work_dir}/report").collect()
    assert (row.t, row.x) == ('a "b"\nc', "0.30000000000000004")
