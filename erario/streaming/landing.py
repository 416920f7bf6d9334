"""Keep the landed ledger current as ledger files arrive.

Ledger rows arrive as Parquet files in an arrival folder, file by file and in
any order. Each micro-batch writes its rows once, under
``rows/batch=<id>/ano_eje=<year>/file_id=<file>``, and then the source files it
carried under ``files/batch=<id>``. A replayed batch rewrites its own folders,
so a stop neither loses nor repeats rows.

Reading picks each year's preferred file among those arrived (best variant,
then newest version, then highest id) and scans only that file's partitions.
A newer file thus replaces a year without a rewrite of the rows before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from erario.schema import LEDGER_COLUMNS, STAMP_COLUMN
from erario.sinks.tables import side_by_side
from erario.sources.ledger import REQUIRED_LEDGER_COLUMN, Ledger

# Files of every version count: the newest preferred file seen wins.
NO_CUTOFF = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def _land_batch(out_path: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        with side_by_side(batch.sparkSession):
            (batch.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("ano_eje", "file_id").parquet(f"{out_path}/rows/batch={batch_id}"))
        (batch.select(F.col("file_id").cast("bigint")).distinct().write.mode("overwrite")
         .parquet(f"{out_path}/files/batch={batch_id}"))

    return land


def start_landing(spark: SparkSession, arrivals: str, schema, out_path: str, checkpoint: str,
                  files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the landing stream; ``available_now`` processes what has arrived and stops."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(arrivals))
    writer = stream.writeStream.foreachBatch(_land_batch(out_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed(spark: SparkSession, out_path: str, landed_files: DataFrame) -> DataFrame:
    """Each year's rows of its preferred file, in the published column order.

    A year whose preferred file lacks ``finalidad`` has no rows.
    """
    arrived = spark.read.parquet(f"{out_path}/files").select("file_id").distinct()
    rows = spark.read.parquet(f"{out_path}/rows")
    ledger = Ledger(rows, landed_files.join(arrived, "file_id", "left_semi"), NO_CUTOFF)
    return ledger.current(require=[REQUIRED_LEDGER_COLUMN], stamp=True).select(*LEDGER_COLUMNS, STAMP_COLUMN)
