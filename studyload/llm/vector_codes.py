"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found without looking at all of them (equal-average search): two
vectors cannot be closer than the squared difference of their component sums, divided by
their dimension. Entries are sorted by that sum and tried outwards from the sum of the
part at hand, until the next one's bound is above the best distance so far.

Vectors are turned into integers first, so sums are exact and a codebook does not depend
on how Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.llm.components import written_again

# Squares of larger components do not fit 64 bits.
LARGEST = 100_000.0


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest entry, the lowest number among equals."""
    size, dimension = entries.shape
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = np.concatenate([[-np.inf], entries.sum(axis=1)[order], [np.inf]])
    own = vectors.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    found = np.full(len(vectors), size)
    distance = np.full(len(vectors), np.iinfo(np.int64).max // dimension)
    rows = np.arange(len(vectors))
    while len(rows):
        up, down = sums[above[rows]] - own[rows], own[rows] - sums[below[rows]]
        gap = np.minimum(up, down)
        going = gap * gap <= distance[rows] * float(dimension)
        rows, upwards = rows[going], (up < down)[going]
        tried = order[np.where(upwards, above[rows], below[rows]) - 1]
        far = ((vectors[rows] - entries[tried]) ** 2).sum(axis=1)
        better = (far < distance[rows]) | (far == distance[rows]) & (tried < found[rows])
        found[rows[better]], distance[rows[better]] = tried[better], far[better]
        above[rows] += upwards
        below[rows] -= ~upwards
    return found, distance


@dataclass
class Codebooks:
    """Entries by part, number and component, for vectors multiplied by ``scale`` and rounded down."""

    entries: np.ndarray
    scale: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers (vector, part) and the squared distances summed over parts."""
        parts = np.split(vectors, len(self.entries), axis=1)
        found = [nearest(v, e) for v, e in zip(parts, self.entries)]
        return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for, at the scale of the input."""
        return np.concatenate([e[codes[:, p]] for p, e in enumerate(self.entries)], axis=1) / self.scale


def whole_numbers(embeddings: DataFrame, vector_column: str, parts: int, scale: int) -> DataFrame:
    """Rows whose vector can be coded, with it as ``components`` array<long>."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    fits = (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x))
    return embeddings.where(fits).withColumn("components", F.transform(vector, lambda x: F.floor(x * scale)))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Move every entry to the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, many, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books.entries), np.zeros((parts, many), np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), parts * width)
            codes, _ = books.encode(rows)
            for part, some in enumerate(np.split(rows, parts, axis=1)):
                np.add.at(totals[part], codes[:, part], some)
                counts[part] += np.bincount(codes[:, part], minlength=many)
        used = np.flatnonzero(counts.ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(totals.reshape(-1, width)[used]), pa.list_(pa.int64()))],
            ["entry", "used", "totals"])

    partial = vectors.select("components").mapInArrow(add, "entry long, used long, totals array<long>")
    sums = partial.groupBy("entry").agg(F.sum("used").alias("used"),
                                        F.array(*(F.sum(F.col("totals")[i]) for i in range(width))).alias("totals"))
    entries = books.entries.reshape(-1, width).copy()
    for row in sums.collect():  # a row for each entry
        entries[row["entry"]] = np.array(row["totals"]) // row["used"]
    return Codebooks(entries.reshape(books.entries.shape), books.scale)


def code_vectors(spark: SparkSession, embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and code each of them.

    Returns rows (all columns but the vector, code binary, error long) and the codebooks; a
    code holds one byte a part, so there may be 256 ``entries`` at most. The vectors with the
    smallest ids are the first entries, fewer if there are fewer vectors. Left out are rows
    whose vector is null, is not made up of finite numbers below 100,000 in size, cannot be
    cut into equal parts, or has another length than that of the smallest id. Rows without
    an id are coded, but start no entry; repeated rows are coded like others.
    """
    kept = written_again(spark, embeddings.select(
        F.struct(*(F.col(f"`{c}`") for c in embeddings.columns if c != vector_column)).alias("row"),
        F.col(f"`{vector_column}`").alias("vector")).transform(
            whole_numbers, "vector", parts, scale).drop("vector"), "vectors")
    number = F.col("row").getField(id_column)
    in_order = lambda rows, many: [r["components"] for r in rows.orderBy(number.isNull(), number, "components").limit(many).collect()]
    first = in_order(kept, 1)
    size = len(first[0]) if first else parts
    kept = kept.where(F.size("components") == size)
    start = np.array(in_order(kept.where(number.isNotNull()), entries) or first, dtype=np.int64)
    books = Codebooks(start.reshape(-1, parts, size // parts).transpose(1, 0, 2), scale)
    for _ in range(rounds if first else 0):
        books = improved(kept, books)
    return coded(kept, books), books


def coded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    size = books.entries.shape[0] * books.entries.shape[2]

    @F.arrow_udf("struct<code: binary, error: long>")
    def code(components: pa.Array) -> pa.Array:
        codes, errors = books.encode(matrix(components, size))
        letters = [row.tobytes() for row in codes.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(letters, pa.binary()), pa.array(errors)], ["code", "error"])

    return vectors.select("row", code("components").alias("found")).select("row.*", "found.*")
