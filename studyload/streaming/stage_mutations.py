"""Stage MAF records continuously as they arrive.

Records stream in from ``mutation_calls``; the routing manifest is rebuilt
from ``meta_files`` at every trigger, and new metadata triggers too. A record whose file is not routed yet
waits in a pending table until its metadata arrives. Every micro-batch
writes its output under its own batch id (overwriting on replay), and the
pending rows of batch N are derived only from those of batch N-1 and the new
records, so a restart neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from studyload.plans.loads import Staging
from studyload.plans.staged import STAGED_COLUMNS as STAGED_TABLES
from studyload.session import scratch_dir
from studyload.sources.lines import by_path
from studyload.sources.tables import StudyInputs
from studyload.streaming.sources import run_to_end, table_stream

MAF_SCHEMA = STAGED_TABLES["maf"]
STAGED_COLUMNS = ["meta_path", "line_no", "tumor_sample_barcode", "hugo_symbol", "start_position"]


class _BatchCalls(StudyInputs):
    """Study inputs whose mutation records are one micro-batch plus the pending records."""

    def __init__(self, base: StudyInputs, calls: DataFrame):
        super().__init__(base.spark, base.root)
        self._cache["mutation_calls"] = calls


def start_stage_mutations(spark: SparkSession, root: str, out: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    # Metadata arrives as rows without a file path, which only start a trigger for the records that wait for it.
    meta = table_stream(spark, root, "meta_files", max_files_per_trigger).select(
        F.lit(None).cast("string").alias("file_path"))
    arrivals = table_stream(spark, root, "mutation_calls", max_files_per_trigger).unionByName(
        meta, allowMissingColumns=True)

    def pending_of(batch_id: int) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{out}/pending/batch={batch_id}")
        except AnalysisException:
            return None

    def stage(batch: DataFrame, batch_id: int) -> None:
        previous = pending_of(batch_id - 1)
        batch = batch.where("file_path is not null")
        calls = batch if previous is None else batch.unionByName(previous)
        calls = calls.checkpoint(eager=True)
        st = Staging(_BatchCalls(StudyInputs(spark, root), calls))
        routed_paths = by_path(st.routed("maf")).select("file_path")
        (st.mutation_calls().withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").partitionBy("change_set_id").parquet(f"{out}/maf/batch={batch_id}"))
        (st._maf_rejects().write.mode("overwrite").parquet(f"{out}/rejected_cells/batch={batch_id}"))
        (calls.join(routed_paths, "file_path", "left_anti")
         .write.mode("overwrite").parquet(f"{out}/pending/batch={batch_id}"))

    return (arrivals.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def staged_calls(spark: SparkSession, out: str) -> DataFrame:
    """All staged records; none if only records without metadata have arrived."""
    columns = f"{MAF_SCHEMA}, other map<string, string>, change_set_id string, batch long"
    return spark.read.schema(columns).parquet(f"{out}/maf")


def stage_mutation_files_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "stage-mutations")
    run_to_end(start_stage_mutations(spark, root, f"{base}/out", f"{base}/checkpoint"))
    return staged_calls(spark, f"{base}/out").select(*STAGED_COLUMNS)
