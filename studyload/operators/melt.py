"""Unpivot wide matrix lines into long (position, name, cell) rows.

Each line keeps its cells in one array and the file's header in another, so
the plan does not grow with the width of the matrix. The unpivot is a
``posexplode`` inside the line's own task: no shuffle, no Python.

Two bounds exist:

* ``header``: one entry per header position; a short line yields '' cells and
  cells past the header are ignored.
* ``row``: one entry per cell of the line; positions past the header get the
  name ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, *, bound: str = "header", skip_names=(), skip_first: bool = False,
         drop_cells=(), header: str = "header", cells: str = "cells",
         keep=None) -> DataFrame:
    """Add (position, name, cell) by exploding every line into its cells.

    ``skip_names`` removes positions whose header name is one of them (id
    columns found by name); ``skip_first`` removes position 1 (id in the first
    column); ``drop_cells`` removes cells equal to one of the markers.
    ``keep`` lists the input columns to carry (default: all but header and cells).

    ``posexplode`` and the per-cell expressions stay inside whole-stage code
    generation; the arrays are only indexed, never copied per cell.
    """
    carried = keep if keep is not None else [x for x in df.columns if x not in (header, cells)]
    if bound == "header":
        exploded = df.select(*carried, F.col(cells).alias("_cells"),
                             F.posexplode(header).alias("_pos0", "name"))
        exploded = exploded.withColumn("cell", F.coalesce(F.get(F.col("_cells"), F.col("_pos0")), F.lit("")))
    elif bound == "row":
        exploded = df.select(*carried, F.col(header).alias("_header"),
                             F.posexplode(cells).alias("_pos0", "cell"))
        exploded = exploded.withColumn("name", F.coalesce(F.get(F.col("_header"), F.col("_pos0")), F.lit("")))
    else:
        raise ValueError(f"unknown bound {bound!r}")
    cond = F.lit(True)
    if skip_first:
        cond = cond & (F.col("_pos0") > 0)
    if skip_names:
        cond = cond & ~F.col("name").isin(*skip_names)
    if drop_cells:
        cond = cond & ~F.col("cell").isin(*drop_cells)
    return exploded.where(cond).select(*carried, (F.col("_pos0") + 1).cast("int").alias("position"),
                                       "name", "cell")


def cell_of(name: str, header: str = "header", cells: str = "cells"):
    """Cell under the first header column called ``name`` ('' for a short line, NULL without the column)."""
    pos = F.array_position(F.col(header), name)
    return F.when(pos > 0, F.coalesce(F.get(F.col(cells), (pos - 1).cast("int")), F.lit("")))
