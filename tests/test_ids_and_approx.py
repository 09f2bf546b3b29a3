"""Dense ids against a global row_number, approximate queries against exact ones, and round trips."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from studyload.operators.ids import assign_ids
from studyload.plans import analysis, stage_queries
from studyload.sources.tables import StudyInputs
from tests.conftest import data_root


@settings(max_examples=5, deadline=None)
@given(keys=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.text(max_size=3)),
                     min_size=0, max_size=60, unique=True),
       partitions=st.integers(1, 7), offset=st.integers(0, 100))
def test_assign_ids_equals_row_number(spark, keys, partitions, offset):
    df = spark.createDataFrame(keys, "a int, b string")
    got = {(r.a, r.b): r.id for r in assign_ids(df, ["a", "b"], "id", offset, partitions).collect()}
    w = Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    want = {(r.a, r.b): r.id + offset for r in df.withColumn("id", F.row_number().over(w)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_mutated_samples_within_bounds(spark, folder):
    root = data_root(folder)
    approx = {r.hugo_symbol: r.samples for r in analysis.approx_mutated_samples_per_gene(spark, root).collect()}
    calls = StudyInputs(spark, root).mutation_calls.where(F.col("hugo_symbol").isNotNull())
    exact = {r.hugo_symbol: r.n for r in calls.groupBy("hugo_symbol").agg(
        F.countDistinct("file_path", "tumor_sample_barcode").alias("n")).collect()}
    assert set(approx) == set(exact)
    for sym, n in exact.items():
        tol = 0.05 if n <= 100 else 0.10
        assert abs(approx[sym] - n) <= tol * max(n, 1) + 1e-9, (sym, n, approx[sym])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bounds(spark, folder):
    root = data_root(folder)
    values = (stage_queries.staging(spark, root).mrna_expression().where(F.col("value").isNotNull())
              .groupBy("meta_path", "hugo_symbol").agg(F.collect_list(F.col("value").cast("double")).alias("v")))
    groups = {(r.meta_path, r.hugo_symbol): sorted(r.v) for r in values.collect()}
    for r in analysis.approx_expression_quantiles(spark, root).collect():
        vals = groups[(r.meta_path, r.hugo_symbol)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_matrix_round_trip(spark, folder):
    root = data_root(folder)
    exported = analysis.export_expression_matrix(spark, root)
    exploded = {(r.meta_path, r.hugo_symbol, r.key) for r in
                exported.select("meta_path", "hugo_symbol", F.explode("values")).collect()}
    staged = {(r.meta_path, r.hugo_symbol, r.sample_id) for r in
              stage_queries.load_mrna_expression(spark, root).collect()}
    assert exploded == staged


def test_cancer_type_roots_brute_force(spark):
    root = data_root("sf0.1")
    types = stage_queries.load_cancer_types(spark, root).collect()
    parents = {}
    for r in types:
        if r.parent_type_of_cancer != "":
            cur = parents.get(r.type_of_cancer)
            parents[r.type_of_cancer] = min(cur, r.parent_type_of_cancer) if cur else r.parent_type_of_cancer
        else:
            parents.setdefault(r.type_of_cancer, None)
    staged = {r.type_of_cancer for r in types}
    want = {}
    for t in staged:
        seen, cur, depth = {t}, t, 0
        while True:
            p = parents.get(cur)
            if p is None or p == cur or p not in staged:
                want[t] = (cur, depth)
                break
            if p in seen:
                want[t] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    got = {r.type_of_cancer: (r.root, r.depth) for r in analysis.cancer_type_roots(spark, root).collect()}
    assert got == want
