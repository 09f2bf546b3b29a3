"""Change-set status log queries: current status, timings, stalls and latest uploads.

The log is append-only and may hold repeated rows and rows that arrive out
of time order; every query works on the set of rows, never on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyload.sources.meta import build_manifest
from studyload.sources.tables import StudyInputs

# Lifecycle order of the statuses, used to break ties at equal times.
STATUS_ORDER = ["STARTED_STAGING", "FINISHED_STAGING", "STARTED_PUBLISHING", "FINISHED_PUBLISHING"]


def status_rank():
    rank = F.lit(None).cast("int")
    expr = None
    for i, s in enumerate(STATUS_ORDER):
        expr = (F.when(F.col("status") == s, i) if expr is None else expr.when(F.col("status") == s, i))
    return expr.otherwise(rank)


def current_status(log: DataFrame) -> DataFrame:
    return (log.groupBy("change_set_id")
            .agg(F.max_by(F.struct("status", "logged_at"), F.struct("logged_at", status_rank())).alias("s"),
                 F.min("logged_at").alias("first_seen"))
            .select("change_set_id", F.col("s.status").alias("status"), F.col("s.logged_at").alias("since"),
                    "first_seen"))


def status_times(log: DataFrame) -> DataFrame:
    """Earliest time of each status per change set, one column per status."""
    return log.groupBy("change_set_id").agg(
        *[F.min(F.when(F.col("status") == s, F.col("logged_at"))).alias(s) for s in STATUS_ORDER],
        F.max("logged_at").alias("last_seen"))


def _seconds(end: str, start: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def change_set_status(spark, root):
    return current_status(StudyInputs(spark, root).change_set_log)


def change_set_timings(spark, root):
    t = status_times(StudyInputs(spark, root).change_set_log)
    return t.select("change_set_id",
                    _seconds("FINISHED_STAGING", "STARTED_STAGING").alias("staging_seconds"),
                    _seconds("STARTED_PUBLISHING", "FINISHED_STAGING").alias("wait_seconds"),
                    _seconds("FINISHED_PUBLISHING", "STARTED_PUBLISHING").alias("publishing_seconds"))


def stalled_change_sets(spark, root):
    t = status_times(StudyInputs(spark, root).change_set_log)
    has = {s: F.col(s).isNotNull() for s in STATUS_ORDER}
    problem = (F.when(has["STARTED_STAGING"] & ~has["FINISHED_STAGING"], "staging_unfinished")
               .when(has["FINISHED_STAGING"] & ~has["STARTED_PUBLISHING"], "not_published")
               .when(has["STARTED_PUBLISHING"] & ~has["FINISHED_PUBLISHING"], "publishing_unfinished"))
    return t.select("change_set_id", problem.alias("problem"), "last_seen").where(F.col("problem").isNotNull())


def latest_change_set_per_study(spark, root):
    inputs = StudyInputs(spark, root)
    studies = (build_manifest(inputs.meta_files).where(F.col("cancer_study_identifier") != "")
               .select("cancer_study_identifier", "change_set_id").distinct())
    finished = (inputs.change_set_log.where(F.col("status") == "FINISHED_STAGING").groupBy("change_set_id")
                .agg(F.min("logged_at").alias("finished_at")))
    return (studies.join(finished, "change_set_id").groupBy("cancer_study_identifier")
            .agg(F.max_by(F.struct("change_set_id", "finished_at"), F.struct("finished_at", "change_set_id"))
                 .alias("w"))
            .select("cancer_study_identifier", "w.change_set_id", "w.finished_at"))
