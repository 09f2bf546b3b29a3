"""Publish every change set when its FINISHED_STAGING row arrives on the status log.

The log is read as a stream; each micro-batch publishes the change sets whose
first FINISHED_STAGING row it carries, in (time, id) order, with the same
publishing job as batch publishing. The job records what it published in its
own log beside the production tables, so

* its own status rows never reach the input stream and cannot retrigger it;
* a replayed micro-batch (after a crash) finds its change sets published and
  adds nothing;
* a restart from the checkpoint resumes with the next unseen log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.plans.publishing import PublishJob, read_table, visible_runs
from studyload.session import scratch_dir
from studyload.sources.tables import StudyInputs
from studyload.streaming.sources import run_to_end, table_stream


def start_publish_stream(spark: SparkSession, root: str, warehouse: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None):
    log = table_stream(spark, root, "change_set_log", max_files_per_trigger)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        finished = batch.where(F.col("status") == "FINISHED_STAGING")
        # One id per change set finishing in this micro-batch.
        ids = [r[0] for r in finished.select("change_set_id").distinct().collect()]
        if ids:
            # Read anew each time: the uploads grow while the stream runs.
            PublishJob(StudyInputs(spark, root), warehouse, change_sets=ids, log=finished).run()

    return (log.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def published_sequence(spark: SparkSession, warehouse: str) -> DataFrame:
    seq = read_table(spark, f"{warehouse}/publish_sequence")
    if seq is None:
        return spark.createDataFrame([], "change_set_id string, seq int")
    return seq.join(visible_runs(spark, warehouse), ["change_set_id", "publish_run"], "left_semi").select(
        "change_set_id", F.col("seq").cast("int").alias("seq"))


def publish_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "publish-stream")
    run_to_end(start_publish_stream(spark, root, f"{base}/warehouse", f"{base}/checkpoint"))
    return published_sequence(spark, f"{base}/warehouse")
