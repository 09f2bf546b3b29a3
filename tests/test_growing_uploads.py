"""Uploads that lack tables, arrive late or carry unusual headers. All studies here are made up for the test."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from studyload.operators.records import header_collisions
from studyload.plans.analysis import approx_mutated_samples_per_gene
from studyload.plans.stage_queries import SV_OUTPUT, load_structural_variants
from studyload.streaming.sources import run_to_end, table_stream
from studyload.streaming.stage_mutations import staged_calls, start_stage_mutations
from tests.golden import demo_study, staged_log, write_area

CS = "11111111-1111-4111-8111-111111111111"
OTHER = "22222222-2222-4222-8222-222222222222"


def test_all_repeated_header_names_are_reported(spark):
    rows = spark.createDataFrame([(["N", "n", "a.b", "A_B", "x", "n"],), (["a"],), ([],)], "h array<string>")
    assert [r.c for r in rows.select(header_collisions(F.col("h")).alias("c")).collect()] == [["a_b", "n"], [], []]


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_a_folder_streams_all_rows_by_path_or_uri(spark, tmp_path, prefix):
    spark.range(5).write.parquet(str(tmp_path / "numbers.parquet"))
    seen = []
    stream = table_stream(spark, f"{prefix}{tmp_path}", "numbers")
    run_to_end(stream.writeStream.foreachBatch(lambda rows, _: seen.append(rows.count()))
               .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    assert sum(seen) == 5


def test_sketches_count_small_genes_exactly(spark, tmp_path):
    calls = [("a.maf", f"G{g}", f"S{s}") for g in range(1, 40) for s in range(g)] * 2 + [("a.maf", "G0", None)]
    spark.createDataFrame(calls, "file_path string, hugo_symbol string, tumor_sample_barcode string").write.parquet(
        str(tmp_path / "mutation_calls.parquet"))
    found = {r.hugo_symbol: r.samples for r in approx_mutated_samples_per_gene(spark, str(tmp_path)).collect()}
    assert found == {f"G{g}": g for g in range(40)}


def test_unknown_structural_variant_columns_stay_in_other(spark, data_folder):
    rows = load_structural_variants(spark, data_folder)
    names = {n for r in rows.select(F.map_keys("other").alias("n")).distinct().collect() for n in r.n or []}
    assert not {n.lower().replace(".", "_") for n in names} & set(SV_OUTPUT)


@pytest.fixture
def data_folder():
    from tests.conftest import data_root
    return data_root("sf0.001")


def arrive(spark, source, area, table, rows=None):
    """Rows of a table reach the area; all if no condition is given."""
    found = spark.read.parquet(f"{source}/{table}.parquet")
    (found if rows is None else found.where(rows)).write.mode("append").parquet(f"{area}/{table}.parquet")


def test_mutation_records_without_metadata_give_no_rows(spark, tmp_path):
    source, area, out, ck = (str(tmp_path / n) for n in ("source", "area", "out", "ck"))
    write_area(spark, source, [demo_study("drop/11111111", "demo", CS)], staged_log(CS))
    arrive(spark, source, area, "meta_files", "meta_path like '%meta_study.txt'")
    arrive(spark, source, area, "mutation_calls")
    run_to_end(start_stage_mutations(spark, area, out, ck))
    assert staged_calls(spark, out).collect() == []


def test_waiting_mutation_records_are_staged_when_their_metadata_arrives(spark, tmp_path):
    source, area, out, ck = (str(tmp_path / n) for n in ("source", "area", "out", "ck"))
    write_area(spark, source, [demo_study("drop/11111111", "demo", CS)], staged_log(CS))
    mutations = "meta_path like '%meta_mut.txt'"
    arrive(spark, source, area, "meta_files", f"not {mutations}")
    arrive(spark, source, area, "mutation_calls")
    run_to_end(start_stage_mutations(spark, area, out, ck))
    arrive(spark, source, area, "meta_files", mutations)
    for _ in range(2):
        run_to_end(start_stage_mutations(spark, area, out, ck))
        assert staged_calls(spark, out).count() == 5
