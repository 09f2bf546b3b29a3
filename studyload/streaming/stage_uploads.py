"""Stage uploads that arrive piece by piece, in any order, each once it is complete.

Nothing in an upload says which of its lines is the last. So the three tables are read as
streams only to note when something of a change set last arrived; once it has been quiet for
a while, all of it is staged at once and its one FINISHED_STAGING row is logged. Metadata may
name files that never come: these count as missing and hold nothing up.

If more arrives later, the change set is staged again after the next quiet while, without a
second status row. Notes of arrivals are overwritten when a micro-batch is replayed, and a
change set counts as staged only when its tables are written, so a crash loses and repeats
nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from studyload.plans.loads import Staging
from studyload.plans.staging import LOG_SCHEMA, StageJob, staged_counts
from studyload.session import scratch_dir
from studyload.sources.tables import StudyInputs
from studyload.streaming.sources import run_to_end, table_stream

COUNT_SCHEMA = "change_set_id string, target string, rows bigint"
ARRIVALS = "change_set_id string, file_path string, arrived_at timestamp"
STAGED = "change_set_id string, staged_at timestamp"
QUIET = timedelta(minutes=10)


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of small notes, empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def complete_uploads(spark: SparkSession, inputs: StudyInputs, warehouse: str, quiet: timedelta) -> list[str]:
    """Change sets of which nothing has arrived for ``quiet``, and something since they were last staged."""
    arrivals = stored(spark, f"{warehouse}/upload_arrivals", ARRIVALS)
    files = Staging(inputs).manifest.select(F.col("change_set_id").alias("owner"), F.col("data_path").alias("file_path"))
    named = arrivals.where("change_set_id is not null").select("change_set_id", "arrived_at")
    through_files = arrivals.join(files, "file_path").select(F.col("owner").alias("change_set_id"), "arrived_at")
    last = named.union(through_files).groupBy("change_set_id").agg(F.max("arrived_at").alias("arrived_at"))
    staged = stored(spark, f"{warehouse}/upload_staged", STAGED).groupBy("change_set_id").agg(F.max("staged_at").alias("staged_at"))
    due = last.join(staged, "change_set_id", "left").where(
        (F.col("arrived_at") <= F.lit(now() - quiet)) & (F.col("staged_at").isNull() | (F.col("arrived_at") > F.col("staged_at"))))
    return sorted(r["change_set_id"] for r in due.collect())  # the work list


def stage_complete_uploads(spark: SparkSession, root: str, warehouse: str, quiet: timedelta = QUIET) -> list[str]:
    """Stage every upload that has become complete; returns their change sets.

    The stream calls this whenever something arrives. A scheduler may call it as well, so that
    the last uploads need not wait for the next arrival.
    """
    begun, inputs = now(), StudyInputs(spark, root)
    due = complete_uploads(spark, inputs, warehouse, quiet)
    if due:
        job = StageJob(inputs, warehouse, change_sets=due)
        log = stored(spark, job.path("stage_change_set"), LOG_SCHEMA).where(F.col("change_set_id").isin(due))
        logged = {(r["change_set_id"], r["status"]) for r in log.select("change_set_id", "status").distinct().collect()}
        unlogged = lambda status: [c for c in due if (c, status) not in logged]
        if unlogged("STARTED_STAGING"):
            job.log(unlogged("STARTED_STAGING"), "STARTED_STAGING")
        job.stage()
        if unlogged("FINISHED_STAGING"):
            job.log(unlogged("FINISHED_STAGING"), "FINISHED_STAGING")
        spark.createDataFrame([(c, begun) for c in due], STAGED).write.mode("append").parquet(f"{warehouse}/upload_staged")
    return due


def start_stage_uploads(spark: SparkSession, root: str, warehouse: str, checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, quiet: timedelta = QUIET):
    def arriving(table: str, column: str) -> DataFrame:
        return table_stream(spark, root, table, max_files_per_trigger).select(column)

    arrivals = (arriving("meta_files", "change_set_id")
                .unionByName(arriving("data_lines", "file_path"), allowMissingColumns=True)
                .unionByName(arriving("mutation_calls", "file_path"), allowMissingColumns=True))

    def note(batch: DataFrame, batch_id: int) -> None:
        (batch.distinct().withColumn("arrived_at", F.lit(now()))
         .write.mode("overwrite").parquet(f"{warehouse}/upload_arrivals/batch={batch_id}"))
        stage_complete_uploads(spark, root, warehouse, quiet)

    return (arrivals.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stage_uploads_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream everything that is there, then stage all of it, as nothing more will come."""
    base = scratch_dir(spark, "stage-uploads")
    run_to_end(start_stage_uploads(spark, root, f"{base}/warehouse", f"{base}/checkpoint"))
    if not stage_complete_uploads(spark, root, f"{base}/warehouse", quiet=timedelta(0)):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return staged_counts(spark, f"{base}/warehouse")
