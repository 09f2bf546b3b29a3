"""Connected components of links between rows, in few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.session import scratch_dir

# Rounds in which ids are ordered by size.
ORDERED_ROUNDS = 2


def written_again(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that nothing is computed twice."""
    path = scratch_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id with a link; the component is its smallest id.

    ``links`` has two long columns a and b. In each round every id joins its
    first neighbour, and links are rewritten between those first ones, until no
    link is left; stars around their smallest id are done after one round.
    Later rounds order the ids at random, which shortens chains of any shape.
    First neighbours are aggregated before they are joined back, so an id with
    very many links costs no task more than others.
    """
    edges = written_again(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps)
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)) if turn >= ORDERED_ROUNDS else F.lit(0), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        first = F.least(rank("a"), F.min(rank("b")))["id"]
        steps.append(written_again(spark, both.groupBy("a").agg(first.alias("to")), "first-neighbours"))
        to_a, to_b = steps[-1], steps[-1].toDF("b", "to_b")
        edges = written_again(spark, edges.join(to_a, "a").join(to_b, "b").where("to <> to_b").select(
            F.greatest("to", "to_b").alias("a"), F.least("to", "to_b").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[-1].toDF("id", "component")
    for step in reversed(steps[:-1]):
        found = (step.toDF("first", "id").join(found, "id", "left")
                 .select(F.col("first").alias("id"), F.coalesce("component", "id").alias("component")))
    if len(steps) > ORDERED_ROUNDS:  # the last one left need not be the smallest
        smallest = found.groupBy("component").agg(F.min("id").alias("least"))
        found = found.join(smallest, "component").select("id", F.col("least").alias("component"))
    return found
