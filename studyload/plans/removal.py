"""Removing published studies, with everything that depends on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.plans.publish import TABLES
from studyload.plans.publishing import (PublishJob, new_run, published_tables, read_table,
                                        visible_runs)
from studyload.session import scratch_dir
from studyload.sources.tables import StudyInputs


def with_owner(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each production table's rows with ``owner``, the id of the one study they depend on, or null.

    A mutation event belongs to a study if no other study's mutations use it. Cancer types
    belong to none.
    """
    owner = F.col("cancer_study_id").alias("owner")
    of = {"patient": tables["patient"].select("internal_id", owner)} if "patient" in tables else {}
    if "sample" in tables and of:
        of["sample"] = (tables["sample"].select("internal_id", "patient_id")
                        .join(of["patient"].withColumnRenamed("internal_id", "patient_id"), "patient_id").drop("patient_id"))
    if "mutation" in tables and "sample" in of:
        uses = (tables["mutation"].join(of["sample"].withColumnRenamed("internal_id", "sample_id"), "sample_id")
                .groupBy("mutation_event_id").agg(F.min("owner").alias("owner"), F.max("owner").alias("last")))
        of["event"] = uses.where("owner = last").select("mutation_event_id", "owner")
    keys = {"clinical_patient": ("patient", "internal_id"), "sample": ("patient", "patient_id"),
            "clinical_sample": ("sample", "internal_id"), "mutation": ("sample", "sample_id"),
            "structural_variant": ("sample", "sample_id"), "mutation_event": ("event", "mutation_event_id")}
    owned = {}
    for name, rows in tables.items():
        parent, key = keys.get(name, (None, None))
        if "cancer_study_id" in rows.columns:
            owned[name] = rows.withColumn("owner", F.col("cancer_study_id"))
        elif parent in of:
            owned[name] = rows.join(of[parent].toDF(*(key if c != "owner" else c for c in of[parent].columns)), key, "left")
        else:
            owned[name] = rows.withColumn("owner", F.lit(None).cast("long"))
    return owned


def removal_report(tables: dict[str, DataFrame]) -> DataFrame:
    """For every published study and table, the rows that go if that study is removed, and those that stay."""
    owned = with_owner({t: tables[t] for t in TABLES if t in tables})
    counts = reduce(DataFrame.unionByName, (
        rows.groupBy("owner").count().withColumn("table", F.lit(name)) for name, rows in owned.items()))
    totals = counts.groupBy("table").agg(F.sum("count").alias("total"))
    grid = tables["cancer_study"].select("cancer_study_identifier", F.col("cancer_study_id").alias("owner"),
                                         F.explode(F.array(*map(F.lit, TABLES))).alias("table"))
    removed = F.coalesce("count", F.lit(0))
    return (grid.join(counts, ["owner", "table"], "left").join(totals, "table", "left")
            .select("cancer_study_identifier", "table", removed.alias("removed"),
                    (F.coalesce("total", F.lit(0)) - removed).alias("kept")))


def remove_published_study(spark: SparkSession, warehouse: str, identifier: str) -> dict[str, int]:
    """Remove a study from the production tables; returns the rows removed from each table.

    Change sets that hold rows of the study are written again without them, as a new run that
    takes the place of the old one once it is logged as finished. All others are not touched,
    and an unknown study changes nothing. The study can be published again by another change set.
    """
    job = PublishJob(StudyInputs(spark, warehouse), warehouse)
    tables = published_tables(spark, warehouse)
    study = tables["cancer_study"].where(F.col("cancer_study_identifier") == identifier).first() if tables else None
    if study is None:
        return {}
    owned, gone = with_owner(tables), F.col("owner").eqNullSafe(F.lit(study["cancer_study_id"]))
    removed, touched = {}, set()
    for name, rows in owned.items():
        found = rows.where(gone).groupBy("change_set_id").count().collect()  # a row for each change set of the study
        removed[name] = sum(r["count"] for r in found)
        touched |= {r["change_set_id"] for r in found}
    run, change_sets = new_run(), sorted(touched)
    job.log(change_sets, "STARTED_PUBLISHING", run)
    for name, rows in owned.items():
        job.write(name, rows.where(F.col("change_set_id").isin(change_sets) & ~gone).select(tables[name].columns).drop("publish_run"), run)
    sequence = read_table(spark, job.path("publish_sequence")).join(
        visible_runs(spark, warehouse), ["change_set_id", "publish_run"], "left_semi")
    (sequence.where(F.col("change_set_id").isin(change_sets)).withColumn("publish_run", F.lit(run))
     .write.mode("append").parquet(job.path("publish_sequence")))
    job.log(change_sets, "FINISHED_PUBLISHING", run)
    return removed


def remove_study(spark: SparkSession, root: str) -> DataFrame:
    """Publish all change sets, then report what removing each published study would take away."""
    warehouse = scratch_dir(spark, "publish")
    PublishJob(StudyInputs(spark, root), warehouse).run()
    return removal_report(published_tables(spark, warehouse))
