"""Choosing texts of a table, and running a Python function over them in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows turned into Python objects and back at a time.
ROWS_AT_ONCE = 256
# Rows of the filter that keeps texts which nobody asks for out of an exchange.
SIEVE_ROWS = 1 << 19


def map_rows(rows: DataFrame, schema: str,
             start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Apply a function to each row; it gets the cells and yields any number of result rows.

    ``start`` runs once in each task and returns the function, so a task can
    load a model or keep counters. Only small slices of a batch are held as
    Python objects.
    """
    kind = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                cells = [c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns]
                found = [row for values in zip(*cells) for row in function(*values)]
                if found:
                    columns = [pa.array(c, type=f.type) for c, f in zip(zip(*found), kind)]
                    yield pa.RecordBatch.from_arrays(columns, schema=kind)

    return rows.mapInArrow(run, schema)


def with_likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with a column ``likely``: true if their id is one of ``ids``, seldom true otherwise.

    A Bloom filter of one hash, as a table of 64 bits a row. It never has more
    than SIEVE_ROWS rows and so can be sent to every task, however many ids there are.
    """
    place = F.pmod(F.shiftright(F.xxhash64("id"), 6), F.lit(SIEVE_ROWS)).alias("place")
    bit = F.expr("shiftleft(1L, cast(xxhash64(id) & 63 as int))")
    sieve = ids.select(place, bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits"))
    likely = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return (rows.withColumn("place", place).join(F.broadcast(sieve), "place", "left")
            .withColumn("likely", likely).drop("place", "bits"))


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id may be one of ``ids``: all that are, and few others."""
    return with_likely(rows, ids).where("likely").drop("likely")
