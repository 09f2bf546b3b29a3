"""Bind record-file cells to a staging table's columns by header name.

Header names are lower-cased with '.' turned into '_' and looked up once per
line with ``array_position``; a cell that is exactly 'NA' becomes ''. Header
names the table does not know go into an ``other`` map under their names as
written (first occurrence wins). A line whose cell count differs from its
header is ragged and is kept out of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyload.functions.columns import na_to_empty, normalise_header_name, to_decimal, to_int

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
DECIMAL_TYPES = ("float", "double")


def typed(raw: Column, type_name: str) -> Column:
    if type_name in INTEGER_TYPES:
        return to_int(raw, type_name)
    if type_name in DECIMAL_TYPES:
        return to_decimal(raw, type_name)
    return raw


def _renamer(source: str, target: str):
    return lambda h: F.when(h == source, F.lit(target)).otherwise(h)


def bind_records(df: DataFrame, columns: dict[str, str], *, header: str = "header",
                 cells: str = "cells", other: bool = True, renames: dict[str, str] | None = None) -> DataFrame:
    """Add ``raw_<name>`` (text cell or NULL) for every table column, plus
    ``norm_header``, ``ragged``, ``n_cells`` and optionally ``other``.

    ``renames`` maps header names as written to table column names before
    lower-casing, e.g. ``{"N": "n_total"}`` when a file's header has both N and n.
    """
    names = F.col(header)
    for source, target in (renames or {}).items():
        names = F.transform(names, _renamer(source, target))
    norm = F.transform(names, normalise_header_name)
    clean = F.transform(F.col(cells), na_to_empty)
    out = df.withColumn("norm_header", norm).withColumn("clean_cells", clean)
    raws = {}
    for name in columns:
        pos = F.array_position(F.col("norm_header"), name)
        raws[f"raw_{name}"] = F.when(pos > 0, F.get(F.col("clean_cells"), (pos - 1).cast("int")))
    out = out.withColumns(raws)
    out = out.withColumn("n_cells", F.size(F.col(cells)).cast("long"))
    out = out.withColumn("ragged", F.size(F.col(cells)) != F.size(F.col(header)))
    if other:
        known = list(columns)
        entries = F.arrays_zip(F.col(header).alias("k"), F.col("norm_header").alias("n"),
                               F.col("clean_cells").alias("v"))
        kept = F.filter(entries, lambda e, i: (~e["n"].isin(*known)) & e["k"].isNotNull() & e["v"].isNotNull()
                        & (F.array_position(F.col(header), e["k"]) == i + 1))
        out = out.withColumn("other", F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"]))))
    return out


def typed_columns(columns: dict[str, str]) -> list[Column]:
    return [typed(F.col(f"raw_{name}"), t).alias(name) for name, t in columns.items()]


def header_collisions(header: Column) -> Column:
    """All normalised header names that occur more than once, each once."""
    names = F.array_sort(F.transform(header, normalise_header_name))
    start = F.struct(F.lit(None).cast("string").alias("prev"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(names, start, lambda acc, name: F.struct(
        name.alias("prev"),
        F.when(name == acc["prev"], F.array_append(acc["found"], name)).otherwise(acc["found"]).alias("found"),
    ), lambda acc: F.array_distinct(acc["found"]))


def header_collision(header: Column) -> Column:
    """First normalised header name that occurs twice, NULL when none does.

    "First" is the name whose second occurrence comes earliest. The names are
    sorted once with their positions; a name equal to its sorted predecessor
    is a repeat, and one fold keeps the repeat with the smallest position, so
    a header of n names costs n log n, not n squared.
    """
    entries = F.array_sort(F.transform(header, lambda h, i: F.struct(
        normalise_header_name(h).alias("name"), (i + 1).alias("pos"))))
    start = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(None).cast("int").alias("pos"),
                     F.lit(None).cast("string").alias("name"))

    def step(acc, e):
        repeat = (e["name"] == acc["prev"]) & (acc["pos"].isNull() | (e["pos"] < acc["pos"]))
        return F.struct(e["name"].alias("prev"),
                        F.when(repeat, e["pos"]).otherwise(acc["pos"]).alias("pos"),
                        F.when(repeat, e["name"]).otherwise(acc["name"]).alias("name"))

    return F.aggregate(entries, start, step, lambda acc: acc["name"])
