"""Removal of long passages that occur more than once in a corpus, exact to the byte.

Every window of a given length, 400 bytes by default, is filed under its anchor, the place in it whose next
128 bytes (a third of short windows) hash lowest, so equal windows meet whatever surrounds them. Stretches
of windows that are equal as a whole are settled by counting. What remains are
the edges of repeated passages: there, windows of one anchor are cut into cells
of 16 whose common core is replaced by one symbol, and a suffix array over the
short strings of all cells shows which windows occur twice. Cells with very
many different strings are halved until they are small or settled by counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from studyload.llm.components import written_again
from studyload.llm.hashing import MIX, PartHasher, mixed
from studyload.llm.suffix_groups import suffix_array
from studyload.llm.texts import likely_among, map_rows, with_likely

WINDOW = 400
GRAM = 128  # long enough that two places rarely share it by chance
CELL = 16
GROUP_STRINGS = 2000
SYMBOLS_AT_ONCE = 1 << 16
OUTSIDE = "Ā"  # a place before or after the text; bytes are the characters below it
NO_ID = -(1 << 63)


def anchor_runs(parts: PartHasher, size: int, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, anchor) for each run of window starts with the same anchor."""
    grams = np.arange(size - gram + 1)
    value = (parts.parts(grams, grams + gram) >> np.uint64(32)).astype(np.uint32)
    place, span, width = grams.astype(np.int32), 1, window - gram + 1
    while True:  # the least of 1, 2, 4, ... grams from each on; the first of equals
        step = span if 2 * span <= width else width - span
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        if step < span or 2 * span == width:
            break
        value = np.where(later, value[step:], value[:-step])
        span *= 2
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return first, np.append(first[1:], len(place)) - 1, place[first].astype(np.int64)


def file_windows(window: int):
    """A function from texts to each run of their windows with the hashes of its anchor and of all its text."""
    gram = min(GRAM, window // 3)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = PartHasher()
        for batch in batches:
            for number, digest, text in zip(*(batch.column(c) for c in range(3))):
                letters = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                if len(letters) < window:
                    continue
                parts.load(letters)
                first, last, anchor = anchor_runs(parts, len(letters), window, gram)
                whole = parts.parts(first, last + window) + MIX * (anchor - first).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first), number.as_py())), pa.array(np.full(len(first), digest.as_py())),
                    pa.array(parts.parts(anchor, anchor + gram).view(np.int64)), pa.array(mixed(whole).view(np.int64)),
                    *(pa.array(c.astype(np.int32)) for c in (first, last, anchor))], names=RUN)
    return file


RUN = ["id", "print", "gram", "whole", "first", "last", "anchor"]
RUN_SCHEMA = "id long, print long, gram long, whole long, first int, last int, anchor int"
CELL_SCHEMA = "id long, print long, core long, left string, right string, base long"


def cut_cells(window: int):
    """A function from a text and runs of its windows to their cells."""
    parts = PartHasher()

    def cut(number, digest, text, runs):
        letters = np.frombuffer(text, dtype=np.uint8)
        parts.load(letters)
        padded = OUTSIDE * (CELL - 1) + text.decode("latin-1") + OUTSIDE * (CELL - 1)
        for run in runs:
            anchor = run["anchor"]
            cells = np.arange((anchor - run["last"]) // CELL, (anchor - run["first"]) // CELL + 1)
            starts = anchor - cells * CELL  # where the core of each cell begins
            cores = parts.parts(starts, starts + window - CELL + 1) + MIX * cells.astype(np.uint64)
            for core, start in zip(mixed(cores).view(np.int64).tolist(), starts.tolist()):
                end = start + window
                yield number, digest, core, padded[start:start + CELL - 1], padded[end:end + CELL - 1], start - CELL + 1
    return cut


def repeated_starts(cores: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """For each string and place in its left side or core: whether the window from there occurs twice.

    ``sides`` has the characters left and right of each core. Every window
    holds the core, so with the core as one symbol all are equally long.
    """
    rows, width = len(sides), sides.shape[1] // 2 + 1
    symbols = np.empty((rows, 2 * width), dtype=np.int64)
    symbols[:, :width - 1], symbols[:, width:-1] = sides[:, :width - 1], sides[:, width - 1:]
    symbols[:, width - 1] = 257 + np.unique(cores, return_inverse=True)[1]
    symbols[:, -1] = ord(OUTSIDE)
    alone = symbols == ord(OUTSIDE)  # places outside a text equal nothing
    symbols[alone] = 257 + rows + np.arange(alone.sum())
    text = symbols.ravel()
    order = suffix_array(text)
    order = order[order % (2 * width) < width]
    windows = text[order[:, None] + np.arange(width)]
    same = (windows[1:] == windows[:-1]).all(axis=1)
    found = np.zeros(text.shape, dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found.reshape(rows, -1)[:, :width]


def settle_edges(width: int):
    """A function over cells sorted by core that returns the repeated windows as (id, print, first, last)."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def result(rows: pa.Table) -> pa.RecordBatch:
            text = "".join(s for pair in zip(rows["left"].to_pylist(), rows["right"].to_pylist()) for s in pair)
            sides = np.frombuffer(text.encode("utf-16-le"), dtype="<u2").reshape(len(rows), 2 * width - 2)
            found = np.pad(repeated_starts(rows["core"].to_numpy(), sides), ((0, 0), (1, 1))).astype(np.int8)
            row, first = np.nonzero(np.diff(found, axis=1) == 1)
            last = np.nonzero(np.diff(found, axis=1) == -1)[1] - 1
            base = rows["base"].to_numpy()[row]
            return pa.RecordBatch.from_arrays([
                pa.array(rows["id"].to_numpy()[row]), pa.array(rows["print"].to_numpy()[row]),
                pa.array(base + first), pa.array(base + last)], names=["id", "print", "first", "last"])

        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            cores = rows["core"].to_numpy()
            edges = np.append(0, np.flatnonzero(np.diff(cores)) + 1)
            start = 0
            for edge in edges:  # whole groups only; the last one may go on in the next batch
                if (edge - start) * 2 * width >= SYMBOLS_AT_ONCE:
                    yield result(rows.slice(start, edge - start))
                    start = int(edge)
            held = rows.slice(start).combine_chunks().to_batches()
        if held:
            yield result(pa.Table.from_batches(held))
    return settle


def repeated_windows(spark: SparkSession, texts: DataFrame, window: int) -> DataFrame:
    """Rows (id, print, first, last): starts of windows that also begin elsewhere."""
    doc, span = ["id", "print"], ["id", "print", "first", "last"]
    runs = written_again(spark, texts.mapInArrow(file_windows(window), RUN_SCHEMA), "windows")
    wholes = written_again(spark, runs.groupBy("gram", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("id", "print", "first", "last", "anchor")).alias("one")), "wholes")
    found = [runs.join(wholes.where("times > 1").select("gram", "whole"), ["gram", "whole"]).select(span)]

    # Anchors with different surroundings, of which some are not settled yet.
    open_ = wholes.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    asked = written_again(spark, wholes.join(open_.select("gram"), "gram").select("one.*")
                          .groupBy(doc).agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs")), "open-runs")
    cells = map_rows(likely_among(texts, asked.select("id")).join(asked, doc).select("id", "print", "text", "runs"), CELL_SCHEMA, lambda: cut_cells(window))
    width = CELL
    while True:
        cells = written_again(spark, cells, "cells")
        kinds = cells.groupBy("core", "left", "right").agg(F.count("*").alias("times"), F.min(F.struct("id", "print", "base")).alias("one"))
        kinds = written_again(spark, kinds, "kinds")
        found.append(cells.join(kinds.where("times > 1").select("core", "left", "right"), ["core", "left", "right"])
                     .select(*doc, F.col("base").alias("first"), (F.col("base") + width - 1).alias("last")))
        if width == 1:
            break
        sizes = kinds.groupBy("core").agg(F.count("*").alias("strings")).where("strings > 1")
        strings = kinds.join(sizes, "core").select("core", "left", "right", "one.*", "strings")
        small = strings.where(F.col("strings") <= GROUP_STRINGS).drop("strings")
        found.append(small.repartition("core").sortWithinPartitions("core")
                     .mapInArrow(settle_edges(width), "id long, print long, first long, last long"))
        large = strings.where(F.col("strings") > GROUP_STRINGS)
        if large.isEmpty():
            break
        half = width // 2
        halves = F.explode(F.array(*(  # windows that begin in the first and in the second half of a cell
            F.struct(F.xxhash64("core", F.lit(second), more).alias("core"),
                     F.substring("left", 1 + second * half, half - 1).alias("left"),
                     F.substring("right", 1 + second * half, half - 1).alias("right"),
                     (F.col("base") + second * half).cast("long").alias("base"))
            for second, more in ((0, F.substring("left", half, half)), (1, F.substring("right", 1, half))))))
        cells = large.select(*doc, halves.alias("cell")).select(*doc, "cell.*")
        width = half
    windows = found[0]
    for more in found[1:]:
        windows = windows.union(more)
    return windows


REMOVED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType()),
                        T.StructField("kept_text", T.StringType()), T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))])


def without_windows(letters: bytes, windows: list | None, window: int) -> dict:
    """A text without the bytes that windows, given as runs of their starts, cover."""
    covered = np.zeros(len(letters) + 1, dtype=np.int64)
    if windows:
        first, last = np.array(windows).T
        first, last = np.maximum(first, 0), np.minimum(last, len(letters) - window)
        real = first <= last
        np.add.at(covered, first[real], 1)
        np.add.at(covered, last[real] + window, -1)
    gone = np.cumsum(covered)[:-1] > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    kept = np.frombuffer(letters, dtype=np.uint8)[~gone].tobytes()
    return {"n_bytes": len(letters), "kept": kept, "kept_text": kept.decode("utf-8", "ignore") if len(edges) else None,
            "spans": edges.reshape(-1, 2).tolist()}


def remove_windows(window: int):
    """A column function that takes windows out of texts."""
    def remove(texts: pa.Array, windows: pa.Array) -> pa.Array:
        rows = [without_windows(t.as_py(), w.as_py(), window) for t, w in zip(texts, windows)]
        return pa.array(rows, to_arrow_type(REMOVED))
    return F.arrow_udf(remove, REMOVED).asNondeterministic()


def remove_repeated_text(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """Rows (document, n_bytes, kept, kept_text, spans), one per document; ``document`` holds all columns of the input.

    ``spans`` are the removed runs of bytes, end exclusive: all bytes covered
    by a string of ``window`` bytes that also begins at any other place of any document.
    ``kept`` holds the other bytes, and ``kept_text`` those that are whole characters, if
    any were removed. Null texts count as empty; repeated rows are
    copies of each other, whatever their ids.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("print")]
    found = repeated_windows(spark, documents.select(*keys, text.cast("binary").alias("text")), window)
    windows = written_again(spark, found.groupBy("id", "print").agg(
        F.collect_list(F.array(F.col("first").cast("long"), F.col("last").cast("long"))).alias("windows")), "repeated")
    text = F.coalesce(F.col("document")[text_column], F.lit("")).cast("binary")
    rows = with_likely(documents.select(*keys, F.struct("*").alias("document")), windows.select("id"))
    # Documents that surely have nothing repeated stay where they are.
    untouched = rows.where("not likely").select("document", F.lit(None).cast(windows.schema["windows"].dataType).alias("windows"))
    return (rows.where("likely").join(windows, ["id", "print"], "left").select("document", "windows").union(untouched)
            .select("document", remove_windows(window)(text, "windows").alias("removed"))
            .select("document", "removed.*"))
