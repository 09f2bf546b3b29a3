"""Near-duplicate vectors by small-world graphs, one per shard of a label.

Every vector is looked up in the graph of every shard of its label. A search
whose whole beam lies above the threshold is repeated with a wider one, and all
are if an audit against an exact scan shows missing links. Found pairs are
verified in double precision and joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.llm.components import components, written_again
from studyload.llm.small_world import SmallWorldGraph

SIMILARITY = 0.98
SHARD_ROWS = 20_000
QUERY_ROWS = 100_000
WIDTH = 32
AUDITED = 64
RECALL = 0.99
CELLS = 1 << 22


class Shard:
    """The graph of some vectors, and its links to any others."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray):
        self.ids, self.copies = ids, copies
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.graph = SmallWorldGraph(self.exact.astype(np.float32))
        self.width = WIDTH
        audit = self.exact[np.random.default_rng(1).permutation(len(ids))[:AUDITED]]
        wanted = (audit @ self.exact.T >= SIMILARITY).sum()
        while self.width < len(ids) and len(self.pairs(audit)[0]) < RECALL * wanted:
            self.width *= 2

    def pairs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query numbers and places in the shard of all verified links."""
        found, waiting, width = [], np.arange(len(queries)), self.width
        while len(waiting):
            full = []
            step = max(1, min(512, CELLS // max(width, len(self.ids))))
            for at in range(0, len(waiting), step):
                some = waiting[at:at + step]
                if width >= len(self.ids) or width > 4096:  # wider than a beam pays: the whole shard
                    rows, places = np.nonzero(queries[some] @ self.exact.T >= SIMILARITY)
                else:
                    ids, sims = self.graph.search(queries[some].astype(np.float32), width)
                    more = sims[:, -1] >= SIMILARITY - 1e-4
                    full.append(some[more])
                    rows, nth = np.nonzero((sims >= SIMILARITY - 1e-4) & ~more[:, None])
                    places = ids[rows, nth]
                    right = np.einsum("nd,nd->n", queries[some[rows]], self.exact[places]) >= SIMILARITY
                    rows, places = rows[right], places[right]
                found.append((some[rows], places))
            waiting, width = np.concatenate(full) if full else np.zeros(0, dtype=np.int64), 4 * width
        return tuple(np.concatenate([f[side] for f in found] or [np.zeros(0, dtype=np.int64)]) for side in (0, 1))

    def links(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (a, b, links): each query's number of links, and enough links to connect what is linked."""
        queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        rows, places = self.pairs(queries)
        other = ids[rows] != self.ids[places]
        rows, places = rows[other], places[other]
        counts = np.bincount(rows, self.copies[places], minlength=len(ids)).astype(np.int64)
        nodes, at = np.unique(np.concatenate([ids[rows], self.ids[places]]), return_inverse=True)
        one, two = at[:len(rows)], at[len(rows):]
        least = np.arange(len(nodes))
        while True:  # pass the smallest id along the links
            before = least.copy()
            np.minimum.at(least, one, least[two])
            np.minimum.at(least, two, least[one])
            least = least[least]
            if (before == least).all():
                break
        return (np.concatenate([ids, nodes]), np.concatenate([ids, nodes[least]]),
                np.concatenate([counts, np.zeros(len(nodes), dtype=np.int64)]))


def link_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, its own vectors first and then all that are looked up in it."""
    key, own, shard = None, [], None
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy() for c in range(5)])
        ids, copies = batch.column(5).to_numpy(), batch.column(6).to_numpy()
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(edges[:-1], edges[1:]):
            if start == end:
                continue
            lists = batch.column(7).slice(start, end - start)
            vectors = lists.flatten().to_numpy().reshape(end - start, -1).astype(np.float64)
            if key != tuple(keys[start, :4]):
                key, own, shard = tuple(keys[start, :4]), [], None
            if keys[start, 4] == 0:
                own.append((ids[start:end], copies[start:end], vectors))
                continue
            shard = shard or Shard(*map(np.concatenate, zip(*own)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, shard.links(ids[start:end], vectors))], names=["a", "b", "links"])


def vector_links(spark: SparkSession, vectors: DataFrame, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Rows (id, n_links, component), one per vector.

    Vectors are linked if their labels are equal and their cosine is at least
    0.98. Equal vectors are searched once and count with their number. A vector
    that is null, zero, or holds null or non-finite parts, or whose label is
    null, has no links.
    """
    vector = F.col("vector")
    sound = (F.size("vector") > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.where(sound & F.col("label").isNotNull() & F.col("id").isNotNull())
    same = written_again(spark, usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    length = F.size("vector").alias("length")
    counts = same.groupBy("label", length).agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"), F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
    sized = same.withColumn("length", length).join(counts, ["label", "length"])
    spread = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    indexed = sized.withColumn("shard", F.pmod(F.xxhash64("first"), F.col("shards"))).withColumn("block", spread(F.col("blocks")))
    asked = sized.withColumn("shard", spread(F.col("shards"))).withColumn("block", F.pmod(F.xxhash64("first", F.lit(1)), F.col("blocks")))
    columns = ["label", F.col("length").cast("long"), "shard", "block"]
    work = (indexed.select(*columns, F.lit(0).cast("long").alias("role"), "first", "copies", "vector")
            .union(asked.select(*columns, F.lit(1).cast("long"), "first", "copies", "vector")))
    found = written_again(spark, work.repartition("label", "length", "shard", "block")
                          .sortWithinPartitions("label", "length", "shard", "block", "role")
                          .mapInArrow(link_shards, "a long, b long, links long"), "vector-links")
    linked = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(spark, found.select("a", "b")).withColumnRenamed("id", "first")
    of_first = same.join(linked, "first").join(groups, "first", "left").select(
        "label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return (rows.join(of_first, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")))
