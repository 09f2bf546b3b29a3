"""Resolve calls to catalogue genes by Entrez id OR symbol.

A call matches every catalogue gene whose id equals its Entrez id or whose
symbol equals its symbol (exact case); no match leaves the gene NULL. The
literal ``ON id = id OR symbol = symbol`` join plans a nested loop over all
calls. Here the catalogue is turned into two lookups, id -> gene and
symbol -> array of genes (one row per key, so neither join fans out), both
joined to the calls; the matches are the distinct union of the two results,
exploded. A gene catalogue is a bounded reference table, so the lookups are
broadcast after a size check; beyond the limit the same joins run as
ordinary (adaptive) joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalogue broadcast to every task (rows); human catalogues hold ~60k genes.
BROADCAST_GENE_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def resolve_genes(calls: DataFrame, genes: DataFrame, entrez_col: str = "entrez_gene_id",
                  symbol_col: str = "hugo_symbol", out_col: str = "gene_id",
                  limit: int = BROADCAST_GENE_LIMIT) -> DataFrame:
    """One row per (call, matching gene), or one row with NULL gene when nothing matches."""
    by_id = genes.select(F.col("entrez_gene_id").cast("long").alias("_gid_key"),
                         F.col("entrez_gene_id").cast("long").alias("_gid"))
    by_symbol = (genes.groupBy(F.col("hugo_gene_symbol").alias("_gsym_key"))
                 .agg(F.collect_set(F.col("entrez_gene_id").cast("long")).alias("_gsym_ids")))
    if genes.limit(limit + 1).count() <= limit:
        # Both lookups have at most one row per catalogue gene.
        by_id, by_symbol = F.broadcast(by_id), F.broadcast(by_symbol)
    out = (calls
           .join(by_id, F.col(entrez_col).cast("long") == F.col("_gid_key"), "left")
           .join(by_symbol, F.col(symbol_col) == F.col("_gsym_key"), "left"))
    matches = F.array_distinct(F.concat(
        F.when(F.col("_gid").isNotNull(), F.array(F.col("_gid"))).otherwise(F.array().cast("array<long>")),
        F.coalesce(F.col("_gsym_ids"), F.array().cast("array<long>"))))
    return (out.withColumn(out_col, F.explode_outer(matches))
            .drop("_gid_key", "_gid", "_gsym_key", "_gsym_ids"))
