"""Finding the interval that a position lies in, as an equi-join.

Intervals are cut into bins of positions, and those of one key and bin are kept together as
an array, so a position meets one array in one hash join. Very long intervals go to coarser
bins, which keeps the number of bins an interval is cut into below 260 whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINEST_BITS, STEP_BITS = 24, 8


def with_interval(points: DataFrame, intervals: DataFrame, keys: list[str], position: str, start: str, end: str,
                  order: list[str | Column], picked: list[str]) -> DataFrame:
    """Add the ``picked`` columns of the interval [start, end) of the same keys that holds ``position``.

    If several do, the first in ``order`` is taken; points in none, or without a position or
    key, get nulls. Every point gives one row. Keys and bounds of intervals may not be null.
    """
    bits = F.lit(FINEST_BITS)
    for step in range(1, 5):
        coarse = FINEST_BITS + STEP_BITS * step
        bits = F.when(F.col(end) - F.col(start) >= 1 << coarse, coarse).otherwise(bits)
    ranked = F.struct(*[c if isinstance(c, Column) else F.col(c) for c in order], *(F.col(c).alias(f"_{c}") for c in {start, end, *picked}))
    cut = intervals.select(*keys, ranked.alias("_held"), F.col(start).alias("_from"), F.col(end).alias("_to"), bits.alias("_bits")).distinct()
    bin_of = lambda c, width: F.expr(f"shiftright({c}, {width})")
    found = []
    for width in sorted(r["_bits"] for r in cut.select("_bits").distinct().collect()):  # five at most
        binned = (cut.where(F.col("_bits") == width)
                  .withColumn("_bin", F.explode(F.sequence(bin_of("_from", width), bin_of("_to - 1", width))))
                  .groupBy(*keys, "_bin").agg(F.collect_list("_held").alias(f"_held_{width}")))
        points = (points.withColumn("_bin", bin_of(f"`{position}`", width)).join(binned, [*keys, "_bin"], "left").drop("_bin"))
        found.append(f"_held_{width}")
    holds = lambda i: (i[f"_{start}"] <= F.col(position)) & (F.col(position) < i[f"_{end}"])
    first = [F.array_min(F.filter(f, holds)) for f in found]
    best = F.array_min(F.array(*first)) if first else None
    return points.withColumn("_best", best if first else F.lit(None)).select(
        *(c for c in points.columns if c not in found),
        *((F.col("_best").getField(f"_{c}") if first else F.lit(None).cast(intervals.schema[c].dataType)).alias(c) for c in picked))
