"""Metadata files: discovery, `key: value` parsing and the manifest.

A study folder is the first ``study_depth`` path segments of a metadata path
(``drop/<batch>/<study>/`` by default). A staging run picks up the folder's
``meta_*`` files and everything under its ``case_lists/`` sub-folder.

Parsing happens inside each row with higher-order functions, so a metadata
table of any size is parsed without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyload.functions.columns import folder_of, normalise_path, strip_ws

PROMOTED_KEYS = ("cancer_study_identifier", "genetic_alteration_type", "datatype", "stable_id")
DATA_FILE_KEY = "data_filename"


def _discovery_pattern(study_depth: int) -> str:
    folder = "[^/]+/" * study_depth
    return rf"^({folder})(meta_[^/]*|case_lists/[^/]+)$"


def property_entries(body: Column) -> Column:
    """array<struct<key, value>> of a metadata body, the last repeated key winning.

    Lines are split on LF and stripped of spaces, tabs and CR. A line without
    ':' is skipped; the first ':' separates key and value, both stripped.
    """
    lines = F.transform(F.split(body, "\n", -1), lambda ln: strip_ws(ln))
    pairs = F.transform(
        F.filter(lines, lambda ln: F.instr(ln, ":") > 0),
        lambda ln: F.struct(
            strip_ws(F.substring_index(ln, ":", 1)).alias("key"),
            strip_ws(ln.substr(F.instr(ln, ":") + 1, F.length(ln))).alias("value"),
        ),
    )
    return F.filter(
        pairs,
        lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda o: o["key"] == e["key"]),
    )


def with_properties(meta_files: DataFrame) -> DataFrame:
    """meta_files plus ``props`` (the entries array), dropping bodies with no property."""
    return (meta_files
            .select("meta_path", "change_set_id", property_entries(F.col("body")).alias("props"))
            .where(F.size("props") > 0))


def parse_meta_properties(meta_files: DataFrame) -> DataFrame:
    """One row per (meta_path, key) with the winning value."""
    return (with_properties(meta_files)
            .select("meta_path", F.inline("props")))


def discover_meta_files(meta_files: DataFrame, study_depth: int = 3) -> DataFrame:
    """Metadata and case-list files a staging run picks up, with their study folder."""
    pattern = _discovery_pattern(study_depth)
    return (with_properties(meta_files.where(F.col("meta_path").rlike(pattern)))
            .select("meta_path", "change_set_id",
                    F.regexp_extract("meta_path", pattern, 1).alias("study_folder"),
                    F.regexp_extract("meta_path", pattern, 2).startswith("case_lists/").alias("is_case_list"),
                    "props"))


def build_manifest(meta_files: DataFrame, study_depth: int = 3) -> DataFrame:
    """One manifest row per discovered file.

    Promoted keys are '' when absent. ``data_path`` resolves ``data_filename``
    against the metadata file's folder and normalises it; ``other`` holds every
    remaining property except ``data_filename``. Internal columns
    ``is_case_list`` and ``props_map`` are kept for downstream jobs.
    """
    found = discover_meta_files(meta_files, study_depth)
    found = found.withColumn("props_map", F.map_from_entries("props"))
    pm = F.col("props_map")
    data_file = pm.getItem(DATA_FILE_KEY)
    joined = F.when(data_file.startswith("/"), data_file).otherwise(
        F.concat(folder_of("meta_path"), data_file))
    data_path = F.when(data_file.isNull() | (data_file == ""), F.lit("")).otherwise(normalise_path(joined))
    dropped = list(PROMOTED_KEYS) + [DATA_FILE_KEY]
    other = F.map_filter(pm, lambda k, v: ~k.isin(*dropped))
    return found.select(
        "meta_path", "change_set_id",
        *[F.coalesce(pm.getItem(k), F.lit("")).alias(k) for k in PROMOTED_KEYS],
        data_path.alias("data_path"),
        other.alias("other"),
        "is_case_list", "study_folder", "props_map",
    )


MANIFEST_COLUMNS = ["meta_path", "change_set_id", *PROMOTED_KEYS, "data_path", "other"]


def case_list_members(manifest: DataFrame) -> DataFrame:
    """One row per listed sample of every case list, with its 1-based position."""
    items = F.filter(
        F.transform(F.split(F.coalesce(F.col("props_map").getItem("case_list_ids"), F.lit("")), "\t", -1),
                    lambda s: strip_ws(s)),
        lambda s: s != "")
    return (manifest.where("is_case_list")
            .select("meta_path", "change_set_id", "cancer_study_identifier", "stable_id",
                    F.posexplode(items).alias("pos0", "sample_id"))
            .select("meta_path", "change_set_id", "cancer_study_identifier", "stable_id",
                    (F.col("pos0") + 1).cast("int").alias("position"), "sample_id"))


def manifest_ids(manifest: DataFrame) -> Column:
    """Deterministic id of a (change set, metadata path) pair."""
    return F.sha2(F.concat_ws("\u0000", F.col("change_set_id"), F.col("meta_path")), 256)


def stage_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows as staged: tagged with the change set, file paths dropped."""
    return manifest.select(
        manifest_ids(manifest).alias("id"),
        F.col("change_set_id").alias("stage_change_set_id"),
        *PROMOTED_KEYS, "other")
