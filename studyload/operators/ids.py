"""Dense integer ids in a global key order, without a single-partition window.

``row_number() OVER (ORDER BY k)`` moves every row into one task. Instead the
rows are range-partitioned on the key and sorted within partitions, then written to
the shared scratch folder together with their partition and position, as
``monotonically_increasing_id`` gives them. One small job counts the rows of
each partition (a list of at most ``spark.sql.shuffle.partitions`` numbers);
each row's id is its partition's running offset plus its position inside the
partition. Nothing but the per-partition counts
reaches the driver, and no partition holds more than its range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyload.session import stored


def assign_ids(df: DataFrame, order_by: list, id_col: str, offset: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = offset + 1, offset + 2, ... in ``order_by`` order (NULLs first).

    The order must be total (the keys unique) for the ids to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = stored(df.repartitionByRange(n, *[c.asc_nulls_first() for c in cols])
                    .sortWithinPartitions(*[c.asc_nulls_first() for c in cols])
                    .withColumn("_place", F.monotonically_increasing_id()), "ids")
    pid = F.shiftright("_place", 33).cast("int")
    sizes = dict(ranged.groupBy(pid.alias("pid")).count().collect())
    starts = [0, *accumulate(sizes.get(p, 0) for p in range(max(sizes, default=0)))]
    start_of: Column = F.array(*[F.lit(s).cast("long") for s in starts])
    local = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn(id_col, F.get(start_of, pid) + local + F.lit(offset + 1).cast("long")).drop("_place")


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest id of a table, 0 when the table is empty or absent."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)
