"""The current clinical values: a table that uploads are merged into in place.

Rows are dealt into parts by patient. A merge writes new versions of only those parts in
which a value changes; one entry in the table's commits then makes them current together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KEYS = ["cancer_study_identifier", "patient_id", "attribute"]
COLUMNS = ", ".join(f"{c} string" for c in [*KEYS, "value", "change_set_id"]) + ", finished_at timestamp"
PARTS = 256


def current_versions(spark: SparkSession, path: str) -> dict[int, int]:
    """The current version of each part."""
    try:
        commits = spark.read.schema("version int, part int").parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return dict(commits.groupBy("part").agg(F.max("version")).collect())  # a row for each part


def read_clinical_values(spark: SparkSession, path: str) -> DataFrame:
    """The current rows with their ``part``; versions that were replaced are not read."""
    versions = current_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], f"{COLUMNS}, part int")
    current = F.lit(False)
    for version in sorted(set(versions.values())):
        parts = [p for p, v in versions.items() if v == version]
        current = current | (F.col("version") == version) & F.col("part").isin(parts)
    return spark.read.schema(f"{COLUMNS}, version int, part int").parquet(f"{path}/rows").where(current).drop("version")


def merge_clinical(spark: SparkSession, path: str, updates: DataFrame, parts: int = PARTS) -> int:
    """Let the latest value of each patient and attribute win; returns the number of parts written.

    ``updates`` has one row per study, patient and attribute, with the time its change set was
    finished; ties go to the greater change set. Values that an update lacks stay. Merging the
    same again writes nothing. ``parts`` has to stay the same for the life of a table.
    """
    dealt = updates.select(*KEYS, "value", "change_set_id", "finished_at").withColumn(
        "part", F.pmod(F.xxhash64("cancer_study_identifier", "patient_id"), F.lit(parts)).cast("int"))
    current = read_clinical_values(spark, path)
    rank = F.struct("finished_at", "change_set_id")
    known = current.select(*(F.col(k).alias(f"_{k}") for k in KEYS), rank.alias("known"))
    same = F.lit(True)
    for key in KEYS:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    newer = dealt.join(known, same, "left").where(F.col("known").isNull() | (rank > F.col("known")))
    touched = sorted(r["part"] for r in newer.select("part").distinct().collect())  # at most ``parts``
    if touched:
        version = max(current_versions(spark, path).values(), default=0) + 1
        rows = current.unionByName(dealt).where(F.col("part").isin(touched))
        merged = rows.groupBy("part", *KEYS).agg(F.max_by(F.struct("value", "change_set_id", "finished_at"), rank).alias("last"))
        (merged.select(*KEYS, "last.*", F.lit(version).alias("version"), "part").repartition("part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")  # a failed merge may have left some
         .partitionBy("version", "part").parquet(f"{path}/rows"))
        spark.createDataFrame([(version, p) for p in touched], "version int, part int").coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return len(touched)
