"""Pair co-occurrence counts as a block-partitioned matrix product.

For one study, let X be the 0/1 matrix of samples by genes (a sample carries a
gene). The number of samples carrying both genes a and b is the entry
(a, b) of X^T X. Counting it by listing every gene pair inside every sample
costs the square of a sample's gene count in emitted rows, which a single
hypermutated sample turns into tens of millions of records. Instead the
product is taken block by block:

* genes are hashed into ``B`` blocks and samples into ``S`` blocks per study,
  with ``B`` and ``S`` sized from the study's own gene and sample counts, so a
  study holding a third of all calls is split into as many tasks as it needs;
* every (study, sample, gene) entry is sent to the ``B`` block pairs that its
  gene block takes part in, so each task owns one (gene block i <= gene block j,
  sample block) cell and multiplies two dense 0/1 matrices with numpy;
* tasks return only the non-zero partial counts, which are summed over sample
  blocks by an ordinary aggregation that combines map-side.

Genes carried by fewer samples than the threshold cannot reach it in any pair
and are dropped before the product; this is exact.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default block shape: a task holds at most about this many genes per side
# and samples, i.e. two float32 matrices of 4096 x 2048 (32 MiB each) and a
# 2048 x 2048 result.
GENES_PER_BLOCK = 2048
SAMPLES_PER_BLOCK = 4096

# The block product runs in Python workers. Its functions are shipped by value,
# so the job also runs where this package is on the driver's path only (a
# notebook or a submitted source folder); numpy and pandas are still imported
# on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL = T.StructType([
    T.StructField("group_key", T.StringType()),
    T.StructField("gene_a", T.StringType()),
    T.StructField("gene_b", T.StringType()),
    T.StructField("both", T.LongType()),
])


def _indicator(samples: pd.Series, genes: pd.Series, sample_index: pd.Index):
    names, cols = pd.factorize(genes, sort=False)
    m = np.zeros((len(sample_index), len(cols)), dtype=np.float32)
    m[sample_index.get_indexer(samples), names] = 1.0
    return m, np.asarray(cols, dtype=object)


def _block_product(pdf: pd.DataFrame) -> pd.DataFrame:
    """Non-zero pair counts of one (group, gene block pair, sample block) cell."""
    if pdf.empty:
        return pd.DataFrame({f.name: pd.Series(dtype=object) for f in _PARTIAL})
    key = pdf["group_key"].iat[0]
    bi, bj = int(pdf["bi"].iat[0]), int(pdf["bj"].iat[0])
    sample_index = pd.Index(pd.unique(pdf["sample"]))
    left = pdf[pdf["block"] == bi]
    lm, lg = _indicator(left["sample"], left["gene"], sample_index)
    if bi == bj:
        counts = np.triu(lm.T @ lm, k=1)
        ia, ib = np.nonzero(counts)
        a, b = lg[ia], lg[ib]
    else:
        right = pdf[pdf["block"] == bj]
        rm, rg = _indicator(right["sample"], right["gene"], sample_index)
        counts = lm.T @ rm
        ia, ib = np.nonzero(counts)
        a, b = lg[ia], rg[ib]
    both = counts[ia, ib].astype(np.int64)
    first = a.astype(str) < b.astype(str)
    return pd.DataFrame({
        "group_key": key,
        "gene_a": np.where(first, a, b),
        "gene_b": np.where(first, b, a),
        "both": both,
    })


def co_occurrence_pairs(entries: DataFrame, group: str, sample: str, gene: str, min_both: int = 1,
                        genes_per_block: int = GENES_PER_BLOCK,
                        samples_per_block: int = SAMPLES_PER_BLOCK) -> DataFrame:
    """Per group, every gene pair (gene_a < gene_b) carried together by at least
    ``min_both`` samples, with ``both``, ``a_samples`` and ``b_samples``.

    ``entries`` holds one row per (group, sample, gene) carried; repeats are
    removed here. Null groups, samples or genes are not counted.
    """
    triples = (entries.select(F.col(group).alias("group_key"), F.col(sample).alias("sample"),
                              F.col(gene).alias("gene"))
               .where(F.col("group_key").isNotNull() & F.col("sample").isNotNull() & F.col("gene").isNotNull())
               .distinct())
    gene_counts = triples.groupBy("group_key", "gene").agg(F.count("*").alias("n"))
    kept_genes = gene_counts.where(F.col("n") >= F.lit(max(min_both, 1)))
    kept = triples.join(kept_genes.select("group_key", "gene"), ["group_key", "gene"], "left_semi")

    # Block counts per group from its own size; approximate sample counts are
    # enough to size blocks.
    shape = (kept_genes.groupBy("group_key").agg(F.count("*").alias("genes"))
             .join(kept.groupBy("group_key").agg(F.approx_count_distinct("sample", 0.05).alias("samples")),
                   "group_key")
             .select("group_key",
                     F.greatest(F.lit(1), F.ceil(F.col("genes") / F.lit(genes_per_block))).cast("int").alias("nb"),
                     F.greatest(F.lit(1), F.ceil(F.col("samples") / F.lit(samples_per_block))).cast("int")
                     .alias("ns")))

    placed = (kept.join(shape, "group_key")
              .withColumn("block", F.pmod(F.xxhash64("gene"), F.col("nb")).cast("int"))
              .withColumn("sblock", F.pmod(F.xxhash64("sample"), F.col("ns")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
              .select("group_key", "sample", "gene", "block", "sblock",
                      F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj")))

    partial = (placed.groupBy("group_key", "bi", "bj", "sblock")
               .applyInPandas(_block_product, _PARTIAL))
    pairs = (partial.groupBy("group_key", "gene_a", "gene_b").agg(F.sum("both").alias("both"))
             .where(F.col("both") >= F.lit(min_both)))
    a = gene_counts.select("group_key", F.col("gene").alias("gene_a"), F.col("n").alias("a_samples"))
    b = gene_counts.select("group_key", F.col("gene").alias("gene_b"), F.col("n").alias("b_samples"))
    return (pairs.join(a, ["group_key", "gene_a"]).join(b, ["group_key", "gene_b"])
            .select(F.col("group_key").alias(group), "gene_a", "gene_b", F.col("both").cast("long").alias("both"),
                    F.col("a_samples").cast("long").alias("a_samples"),
                    F.col("b_samples").cast("long").alias("b_samples")))
