"""Correlation of all pairs of a matrix's rows, with missing cells left out pair by pair.

Rows are dealt into blocks, and each pair of blocks is one task's work: six matrix products
of values, squares and presence masks give all sums that Pearson's coefficient needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows in a block, and of cells.
BLOCK_ROWS, BLOCK_CELLS = 512, 1 << 22
# Below this share of its sum of squares, a variance is computed again from the values themselves.
CANCELLED = 1e-5
PAIRS = "file string, item_a string, item_b string, samples long, correlation double"


def direct(x: np.ndarray, y: np.ndarray) -> float | None:
    """The coefficient of two rows of values, or None if one is constant."""
    if (x == x[0]).all() or (y == y[0]).all():
        return None
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float((x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum()))


def correlate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common cells and coefficients of all pairs of rows of two matrices, whose missing cells are NaN."""
    def parts(rows):
        here = ~np.isnan(rows)
        centred = rows - np.nanmean(rows, axis=1, keepdims=True)
        centred = centred / np.maximum(np.nanmax(np.abs(centred), axis=1, keepdims=True), np.finfo(float).tiny)
        return here.astype(float), np.where(here, centred, 0.0)

    (x_here, x_cells), (y_here, y_cells) = parts(x), parts(y)
    n = x_here @ y_here.T
    x_sum, y_sum = x_cells @ y_here.T, x_here @ y_cells.T
    x_square, y_square = (x_cells ** 2) @ y_here.T, x_here @ (y_cells ** 2).T
    with np.errstate(invalid="ignore", divide="ignore"):
        x_spread, y_spread = x_square - x_sum ** 2 / n, y_square - y_sum ** 2 / n
        found = (x_cells @ y_cells.T - x_sum * y_sum / n) / np.sqrt(x_spread * y_spread)
        doubtful = (n >= 3) & ~((x_spread > CANCELLED * np.maximum(x_square, CANCELLED)) & (y_spread > CANCELLED * np.maximum(y_square, CANCELLED)))
    for i, k in np.argwhere(doubtful):
        both = (x_here[i] > 0) & (y_here[k] > 0)
        value = direct(x[i, both], y[k, both])
        found[i, k] = np.nan if value is None else value
    return n.astype(np.int64), np.clip(found, -1, 1)


def correlated_pairs(values: DataFrame, least: int = 3) -> DataFrame:
    """(file, item_a, item_b, samples, correlation) for pairs with values in ``least`` common samples or more.

    ``values`` has (file, item, sample_id, value). Repeated values of an item and sample are
    averaged; null and non-finite ones do not count. ``item_a`` comes before ``item_b`` in
    code-point order. The coefficient, rounded to 9 decimals, is null where either item has
    one value only. A row of the matrix has to fit a task's memory.
    """
    number = F.col("value").cast("double")
    cells = (values.where(number.isNotNull() & ~F.isnan(number) & (F.abs(number) < float("inf")))
             .groupBy("file", "item", "sample_id").agg(F.avg(number).alias("value")))
    places = cells.select("file", "sample_id").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("file").orderBy("sample_id")) - 1)
    widths = places.groupBy("file").agg(F.count("*").alias("width"))
    rows = cells.join(places, ["file", "sample_id"]).groupBy("file", "item").agg(
        F.collect_list("place").alias("places"), F.collect_list("value").alias("cells"))
    in_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.floor(F.lit(BLOCK_CELLS) / F.col("width"))))
    blocks = rows.groupBy("file").agg(F.count("*").alias("rows")).join(widths, "file").select(
        "file", "width", F.ceil(F.col("rows") / in_block).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "file").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = dealt.withColumn("other", other).select(
        "file", "item", "places", "cells", "width", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def pairs(table: pa.Table) -> pa.Table:
        file, low, high = (table[c][0].as_py() for c in ("file", "low", "high"))
        matrix = np.full((table.num_rows, table["width"][0].as_py()), np.nan)
        items = np.array(table["item"].to_pylist(), dtype=object)
        for row, (places, cells) in enumerate(zip(table["places"].to_pylist(), table["cells"].to_pylist())):
            matrix[row, places] = cells
        first = table["block"].to_numpy() == low
        second = first if low == high else ~first
        n, found = correlate(matrix[first], matrix[second])
        kept = n >= least
        if low == high:
            kept &= np.triu(np.ones_like(kept), 1)
        i, k = np.nonzero(kept)
        a, b = items[first][i], items[second][k]
        swap = a > b
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        return pa.table({"file": pa.array([file] * len(a), pa.string()), "item_a": pa.array(a, pa.string()),
                         "item_b": pa.array(b, pa.string()), "samples": n[i, k],
                         "correlation": pa.array(found[i, k], pa.float64(), from_pandas=True)})

    found = tasks.groupBy("file", "low", "high").applyInArrow(pairs, PAIRS)
    return found.withColumn("correlation", F.round("correlation", 9) + F.lit(0.0))
