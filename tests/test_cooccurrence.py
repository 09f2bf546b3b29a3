"""Block-partitioned pair counts against a brute-force count of pairs per sample."""

import itertools
import random
from collections import Counter

import pytest

from studyload.operators.cooccurrence import co_occurrence_pairs


def brute_force(rows, min_both):
    sets = {(g, s, x) for g, s, x in rows if g is not None and s is not None and x is not None}
    genes_of = {}
    for g, s, x in sets:
        genes_of.setdefault((g, s), set()).add(x)
    per_gene = Counter((g, x) for g, _, x in sets)
    both = Counter()
    for (g, _), genes in genes_of.items():
        for a, b in itertools.combinations(sorted(genes), 2):
            both[(g, a, b)] += 1
    return {(g, a, b, n, per_gene[(g, a)], per_gene[(g, b)]) for (g, a, b), n in both.items() if n >= min_both}


def made_up_calls(seed):
    # Made-up study, sample and gene names for the test.
    rnd = random.Random(seed)
    genes = [f"G{i}" for i in range(40)] + ["g1", "G1 ", "Ä", "é", ""]
    rows = []
    for study in ("s1", "s2", "hot"):
        n_samples = 60 if study == "hot" else 12
        for s in range(n_samples):
            k = 30 if s == 0 else rnd.randint(0, 8)
            for x in rnd.sample(genes, min(k, len(genes))):
                rows.append((study, f"S{s}", x))
            # A few common genes so that pairs reach the thresholds.
            for x in genes[:6] + ["Ä", "é"]:
                if rnd.random() < 0.6:
                    rows.append((study, f"S{s}", x))
    rows += rows[:25]
    rows += [(None, "S1", "G1"), ("s1", None, "G1"), ("s1", "S1", None), ("lonely", "S0", "G0")]
    return rows


@pytest.mark.parametrize("genes_per_block,samples_per_block,min_both",
                         [(2048, 4096, 5), (3, 4, 2), (8, 16, 1)])
def test_pairs_equal_brute_force(spark, genes_per_block, samples_per_block, min_both):
    rows = made_up_calls(genes_per_block * 31 + samples_per_block)
    df = spark.createDataFrame(rows, "study string, sample string, gene string").repartition(3)
    got = {tuple(r) for r in co_occurrence_pairs(df, "study", "sample", "gene", min_both,
                                                 genes_per_block, samples_per_block).collect()}
    assert got == brute_force(rows, min_both)
    assert got


def test_no_pairs_when_threshold_unreached(spark):
    df = spark.createDataFrame([("s", "a", "x"), ("s", "a", "y"), ("s", "b", "x")],
                               "study string, sample string, gene string")
    assert co_occurrence_pairs(df, "study", "sample", "gene", 2).count() == 0
    assert {tuple(r) for r in co_occurrence_pairs(df, "study", "sample", "gene", 1).collect()} == {
        ("s", "x", "y", 1, 2, 1)}
