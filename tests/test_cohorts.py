"""Copy number, survival and co-expression against plain loops over small made-up cohorts."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from studyload.operators import correlation
from studyload.operators.correlation import correlated_pairs
from studyload.operators.intervals import with_interval
from studyload.plans.cohorts import call_segments, log_rank

BIG = 1 << 40


def test_intervals_of_any_length(spark):
    rng = random.Random(1)
    near = lambda: rng.choice([rng.randrange(-50, 50), (1 << 24) + rng.randrange(-9, 9), rng.randrange(1 << 26), rng.randrange(BIG)])
    intervals = [(rng.choice("ab"), *sorted((near(), near()))) for _ in range(120)]
    intervals = [i for i in intervals if i[1] < i[2]]
    points = [(n, rng.choice(["a", "b", "c", None]), rng.choice([near(), None, intervals[n % len(intervals)][2]])) for n in range(400)]
    found = with_interval(spark.createDataFrame(points, "n int, key string, at long"),
                          spark.createDataFrame(intervals + intervals[:9], "key string, low long, high long"),
                          ["key"], "at", "low", "high", ["high", "low"], ["low", "high"])
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    wanted = {}
    for n, key, at in points:
        held = [(high, low) for k, low, high in intervals if k == key and at is not None and low <= at < high]
        wanted[n] = min(held)[::-1] if held else (None, None)
    rows = found.collect()
    assert len(rows) == len(points) and {r.n: (r.low, r.high) for r in rows} == wanted


def test_call_segments(spark):
    calls = [("m", 1, "s", "T1", 99, "chr7"), ("m", 2, "s", "T1", 100, "7"), ("m", 3, "s", "T1", 200, "7"), ("m", 4, "s", "T1", None, "7"),
             ("m", 5, "other", "T1", 99, "7"), ("m", 6, "s", "T2", 5, "CHRX"), ("m", 7, "s", "T2", 5, None)]
    segments = [("s", "T1", "7", 0, 100, 0.5), ("s", "T1", "Chr7", 100, 200, -0.5), ("s", "T1", "7", 100, 200, -1.0), ("s", "T1", "7", 50, 900, 2.0),
                ("s", "T2", "X", 0, 3 << 31, 1.5), ("s", "T2", "X", 0, 10, None), ("s", "T2", "X", 9, 1, 0.0)]
    rows = call_segments(
        spark.createDataFrame(calls, "meta_path string, line_no long, cancer_study_identifier string, tumor_sample_barcode string, "
                                     "start_position long, chromosome string"),
        spark.createDataFrame(segments, "cancer_study_identifier string, id string, chrom string, loc_start long, loc_end long, seg_mean float"))
    assert {r.line_no: (r.loc_start, r.loc_end, r.seg_mean) for r in rows.collect()} == {
        1: (0, 100, 0.5), 2: (100, 200, -1.0), 3: (50, 900, 2.0), 4: (None,) * 3, 5: (None,) * 3, 6: (0, 3 << 31, 1.5), 7: (None,) * 3}


def test_log_rank_by_its_definition(spark):
    rng = random.Random(2)
    patients = [(c, i, float(rng.choice([0, 1, 2, 2.5, 7, 9])), rng.random() < 0.6) for c, size in (("x", 60), ("y", 7), ("z", 1)) for i in range(size)]
    mutated = {(c, i, g) for c, i, _, _ in patients for g, share in (("A", 0.3), ("B", 0.05), ("ALL", 1), ("C", 0.9)) if rng.random() < share}
    wanted = {}
    for cohort, gene in {(c, g) for c, _, g in mutated}:
        people = [(t, died, (cohort, i, gene) in mutated) for c, i, t, died in patients if c == cohort]
        expected = variance = 0.0
        for t in {t for t, died, _ in people if died}:
            d, n = sum(died and u == t for u, died, _ in people), sum(u >= t for u, _, _ in people)
            share = sum(u >= t and m for u, _, m in people) / n
            expected += d * share
            variance += d * share * (1 - share) * (n - d) / (n - 1) if n > 1 else 0
        observed = sum(died and m for _, died, m in people)
        chi = (observed - expected) ** 2 / variance if variance else None
        wanted[cohort, gene] = (sum(m for *_, m in people), observed, expected, chi, chi and math.erfc(math.sqrt(chi / 2)))
    rows = log_rank(spark.createDataFrame(patients, "meta_path string, patient_id int, months double, died boolean"),
                    spark.createDataFrame(sorted(mutated), "meta_path string, patient_id int, hugo_symbol string")).collect()
    assert len(rows) == len(wanted)
    for r in rows:
        count, observed, expected, chi, p = wanted[r.meta_path, r.hugo_symbol]
        assert (r.mutated, r.observed, r.expected) == (count, observed, pytest.approx(expected))
        assert r.mutated + r.others == sum(c == r.meta_path for c, *_ in patients)
        assert r.chi_square == (None if chi is None else pytest.approx(chi, abs=2e-9)) and r.p_value == (None if chi is None else pytest.approx(p))


@pytest.mark.parametrize("rows", [512, 4])
def test_correlations_by_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(correlation, "BLOCK_ROWS", rows)
    rng, cells = random.Random(3), defaultdict(list)
    for file in "fg":
        for g in range(12):
            for s in range(9):
                if rng.random() < 0.7:
                    value = {0: 5.0, 1: 1e9 + rng.random(), 2: float(s // 8), 3: 1e-200 * rng.random()}.get(g, rng.gauss(0, 1))
                    cells[file, f"G{g}", f"S{s}"] += [value] * rng.choice([1, 1, 2])
    data = [(*k, v) for k, some in cells.items() for v in some] + [("f", "G5", "S1", None), ("f", "G6", "S2", math.nan), ("g", "G7", "S3", math.inf)]
    means = {k: float(np.mean(v)) for k, v in cells.items()}
    wanted = {}
    for file, a, _ in means:
        for _, b, _ in means:
            both = [s for s in (f"S{i}" for i in range(9)) if (file, a, s) in means and (file, b, s) in means]
            if a < b and len(both) >= 3:
                x, y = (np.array([means[file, g, s] for s in both]) for g in (a, b))
                x, y = ((v - v.mean()) / (np.abs(v - v.mean()).max() or 1) for v in (x, y))
                wanted[file, a, b] = (len(both), (x @ y) / math.sqrt((x @ x) * (y @ y)) if x.any() and y.any() else None)
    found = correlated_pairs(spark.createDataFrame(data, "file string, item string, sample_id string, value double").repartition(4)).collect()
    assert {(r.file, r.item_a, r.item_b): r.samples for r in found} == {k: v[0] for k, v in wanted.items()} and len(found) == len(wanted)
    for r in found:
        value = wanted[r.file, r.item_a, r.item_b][1]
        assert r.correlation == (None if value is None else pytest.approx(value, abs=2e-8)), r
