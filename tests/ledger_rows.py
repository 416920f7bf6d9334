"""Small hand-made ledger tables for rule tests.

Every value below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import pathlib
import time

import pyarrow as pa
from pyspark.sql import types as T

from erario.schema import LEDGER_COLUMNS, REGISTER_COLUMNS, ledger_type

SCHEMA = T.StructType([T.StructField(c, ledger_type(c)) for c in LEDGER_COLUMNS]
                      + [T.StructField("file_id", T.LongType())])

DEFAULTS = {c: None for c in LEDGER_COLUMNS}
DEFAULTS.update({
    "ano_eje": 2026, "mes_eje": 1, "nivel_gobierno": "E", "sector_nombre": "ENERGIA Y MINAS",
    "pliego": "016", "pliego_nombre": "MINISTERIO", "ejecutora": "001", "ejecutora_nombre": "UE",
    "tipo_act_proy_nombre": "PROYECTO", "producto_proyecto": "2000001",
    "producto_proyecto_nombre": "OBRA", "rubro": "13", "finalidad": "0044672",
    "tipo_transaccion": "2", "generica": "6", "generica_nombre": "G",
    "fuente_financiamiento": "1", "fuente_financiamiento_nombre": "F",
    "programa_ppto": "9001", "programa_ppto_nombre": "P", "monto_pim": 0.0, "monto_devengado": 0.0,
})


def ledger(spark, rows: list[dict], file_id: int = 1):
    data = [tuple({**DEFAULTS, **r}.get(c) for c in LEDGER_COLUMNS) + (r.get("file_id", file_id),)
            for r in rows]
    return spark.createDataFrame(data, SCHEMA)


def rows_and_a_late_one(spark, folder: str):
    """One task's rows; the ``meta`` of the last tells whether files stood in ``folder`` before it came."""
    def rows(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"ano_eje": [2024, 2025] * 500, "file_id": [1, 2] * 500, "meta": ["x" * 1000] * 1000})
            until = time.monotonic() + 10
            while not (begun := any(pathlib.Path(folder).rglob("*.parquet"))) and time.monotonic() < until:
                time.sleep(0.1)
            yield pa.RecordBatch.from_pydict({"ano_eje": [2024], "file_id": [1], "meta": [str(begun)]})
    return spark.range(0, 1, 1, 1).mapInArrow(rows, "ano_eje bigint, file_id bigint, meta string")


LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("ano_eje", T.IntegerType()), T.StructField("variant", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("header", T.ArrayType(T.StringType())),
])


def landed(spark, files: list[tuple]):
    """files: (file_id, dataset, year, variant, modified_at UTC, header or None for all columns)."""
    utc = dt.timezone.utc
    rows = [(f, d, y, v, f"landing/{f}.csv", m.replace(tzinfo=utc), 1,
             h if h is not None else [c.upper() for c in LEDGER_COLUMNS]) for f, d, y, v, m, h in files]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


STATE_SCHEMA = "dataset string, item string, version string, fingerprint string, n_keys int"


def table_folder(spark, folder: str, rows: list[dict], files: list[tuple], matriz=(), inversiones=(), state=()) -> str:
    """A table folder with the given rows; ``inversiones`` are dicts with a ``file_id``."""
    registers = ", ".join(f"{c} string" for c in REGISTER_COLUMNS)
    tables = {
        "gasto": ledger(spark, rows), "landed_files": landed(spark, files),
        "matriz": spark.createDataFrame(list(matriz), "row_no long, actividad string, proyecto double"),
        "inversiones": spark.createDataFrame([tuple(r.get(c) for c in [*REGISTER_COLUMNS, "file_id"]) for r in inversiones],
                                             f"{registers}, file_id long"),
        "control_versions": spark.createDataFrame(list(state), STATE_SCHEMA)}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder
