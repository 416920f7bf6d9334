"""Alerts on projects that have spent more than their registered cost, while ledger rows arrive.

Each micro-batch leaves the monthly spending of its projects, by source file,
under ``batch=<id>``. A replayed batch rewrites its own sums, so a stop neither
loses nor repeats spending. Alerts follow from all sums of the years' current
files: late rows of an earlier month, or a newer file, correct them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.plans.projects import project_rows, registered_costs
from erario.sources.catalog import ledger_catalog
from erario.sources.registers import Registers

_SUM = "decimal(38,9)"


def _add_batch(path: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        project_rows(batch).groupBy("file_id", "cui", "ano_eje", F.coalesce("mes_eje", F.lit(0)).alias("mes_eje")).agg(
            F.sum(F.col("monto_devengado").cast("decimal(27,9)")).cast(_SUM).alias("spent")).write.mode(
            "overwrite").parquet(f"{path}/batch={batch_id}")
    return add


def start_overruns(spark: SparkSession, arrivals: str, schema, path: str, checkpoint: str,
                   files_per_batch: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start summing arriving ledger rows under ``path``; ``available_now`` stops when all that arrived is in."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
    writer = stream.writeStream.foreachBatch(_add_batch(path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def cost_overruns(sums: DataFrame, landed_files: DataFrame, registers: Registers, as_of=None) -> DataFrame:
    """The first month in which each project's spending so far passed its cost, from the sums of all batches."""
    current = F.broadcast(ledger_catalog(landed_files, as_of).select("ano_eje", "file_id"))  # a row per year
    monthly = sums.join(current, ["ano_eje", "file_id"]).groupBy("cui", "ano_eje", "mes_eje").agg(F.sum("spent").alias("spent"))
    so_far = F.sum("spent").over(Window.partitionBy("cui").orderBy("ano_eje", "mes_eje"))
    over = monthly.withColumn("devengado_acum", F.coalesce(so_far, F.lit(0)).cast("double")).join(
        registered_costs(registers), "cui").where("devengado_acum > costo")
    return over.groupBy("cui").agg(F.min(F.struct("ano_eje", "mes_eje", "devengado_acum", "costo")).alias("first")).select("cui", "first.*")
