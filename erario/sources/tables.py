"""Access to a folder of landed Parquet tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``gasto`` (ledger rows), ``landed_files`` (listing of landed source files),
``inversiones`` (project register rows), ``matriz`` (watch-list sheet) and
``control_versions`` (stored run state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Reads the tables of one folder; every read is lazy."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def gasto(self) -> DataFrame:
        return self.read("gasto")

    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    def inversiones(self) -> DataFrame:
        return self.read("inversiones")

    def matriz(self) -> DataFrame:
        return self.read("matriz")

    def control_versions(self) -> DataFrame:
        return self.read("control_versions")
