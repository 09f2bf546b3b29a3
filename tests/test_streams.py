"""Streams against their batch counterparts, across a stop and restart."""

import os

from pyspark.sql import functions as F

from studyload.plans import changesets, publish_queries, stage_queries
from studyload.streaming.publish_stream import published_sequence, start_publish_stream
from studyload.streaming.sources import run_to_end
from studyload.streaming.stage_mutations import STAGED_COLUMNS, staged_calls, start_stage_mutations
from studyload.streaming.status_counts import start_status_counts, status_counts
from tests.conftest import data_root

TABLES = ("meta_files", "data_lines", "mutation_calls", "change_set_log", "gene_catalog", "reference_genomes")


def split_area(spark, src, dst, table, parts):
    """Copy an upload area, writing ``table`` as a folder of ``parts`` files that arrive one by one."""
    for t in TABLES:
        if t != table:
            spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")
    df = spark.read.parquet(f"{src}/{table}.parquet")
    chunks = df.randomSplit([1.0] * parts, seed=7)
    return [c for c in chunks], f"{dst}/{table}.parquet"


def test_status_counts_stream_with_late_rows(spark, tmp_path):
    src = data_root("odd")
    chunks, folder = split_area(spark, src, str(tmp_path / "in"), "change_set_log", 3)
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    for chunk in chunks:  # each chunk arrives after a restart
        chunk.write.mode("append").parquet(folder)
        run_to_end(start_status_counts(spark, str(tmp_path / "in"), out, ck))
    got = {(r.hour, r.status, r.entries) for r in spark.read.parquet(out).collect()}
    log = spark.read.parquet(f"{src}/change_set_log.parquet")
    want = {(r.hour, r.status, r.entries) for r in status_counts(log).collect()}
    assert got == want


def test_publish_stream_equals_batch(spark, tmp_path):
    src = data_root("sf0.01")
    root = str(tmp_path / "in")
    chunks, folder = split_area(spark, src, root, "change_set_log", 1)
    chunks[0].write.parquet(folder)
    wh, ck = str(tmp_path / "wh"), str(tmp_path / "ck")
    run_to_end(start_publish_stream(spark, root, wh, ck))
    run_to_end(start_publish_stream(spark, root, wh, ck))  # restart: nothing new, nothing repeated
    seq = {r.change_set_id: r.seq for r in published_sequence(spark, wh).collect()}
    batch = {r.change_set_id: r.seq for r in publish_queries.publish_change_set(spark, src).collect()}
    assert seq == batch
    for table in ("patient", "sample", "mutation_event"):
        got = spark.read.parquet(f"{wh}/{table}").drop("change_set_id", "publish_run")
        want = publish_queries._table(spark, src, table)
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_stage_mutation_stream_restart(spark, tmp_path):
    src = data_root("sf0.01")
    root = str(tmp_path / "in")
    chunks, folder = split_area(spark, src, root, "mutation_calls", 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for chunk in chunks:
        chunk.write.mode("append").parquet(folder)
        run_to_end(start_stage_mutations(spark, root, out, ck))
    got = sorted(map(tuple, staged_calls(spark, out).select(*STAGED_COLUMNS).collect()))
    want = sorted(map(tuple, stage_queries.load_mutation_calls(spark, src).select(*STAGED_COLUMNS).collect()))
    assert got == want
