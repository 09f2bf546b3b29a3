"""Status log entries per hour and status, counted as the log streams in.

Rows repeated exactly count once and late rows are still counted: the
de-duplication state keeps one key per distinct (change set, status, time),
which is bounded by the size of the status log itself, and every trigger
rewrites the complete per-hour counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.session import scratch_dir
from studyload.streaming.sources import run_to_end, table_stream


def status_counts(log: DataFrame) -> DataFrame:
    distinct = log.dropDuplicates(["change_set_id", "status", "logged_at"])
    return (distinct.groupBy(F.date_trunc("hour", "logged_at").alias("hour"), "status")
            .agg(F.count("*").alias("entries")))


def start_status_counts(spark: SparkSession, root: str, out: str, checkpoint: str, trigger: dict | None = None):
    counts = status_counts(table_stream(spark, root, "change_set_log"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (counts.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def status_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "status-counts")
    run_to_end(start_status_counts(spark, root, f"{base}/counts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/counts")
