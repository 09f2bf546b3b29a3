"""Token-id files in ORC, ordered by document id.

ORC keeps integer lists run-length encoded in independent stripes. The files
are written in ascending order of document id with row indexes and Bloom
filters on it, so a reader can take stripes in parallel and skip, from
metadata alone, the stripes and row groups that cannot hold the ids it wants.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyload.llm.word_ranks import word_ranks

STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000
ROWS_AT_ONCE = 256


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write one row per document: its ids, closed by ``end_id``, in ascending order of document id.

    A null text counts as empty and holds the end id alone. Null document ids
    come first; repeated ones get a row each, ordered by text. ``part`` and
    ``place`` say where in the sequence of files the row's ids begin.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches):
        words, part, place = word_ranks(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                ids = [i for t in some.column(1).to_pylist() for i in (words.encode(t), end)]
                counts = np.array([len(i) + 1 for i in ids[::2]], dtype=np.int64)
                starts = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(np.full(len(counts), part, dtype=np.int32)),
                    pa.array(place + starts[:-1]), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(np.concatenate(ids).view(np.int32))),
                ], schema=schema)
                place += int(starts[-1])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, part int, place long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", INDEX_ROWS).option("orc.bloom.filter.columns", "doc_id")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); ``start`` counts the ids of all documents before.

    A filter on doc_id reaches the files' indexes and Bloom filters.
    """
    rows = spark.read.schema(
        "doc_id long, part int, place long, n_tokens long, ids array<int>").orc(path)
    # One row for each file: few enough to order in one task and to send to all.
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return (rows.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids"))


def with_checksum(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ids_crc32, the checksum of the ids as little-endian 32-bit integers."""
    names = [c for c in rows.columns if c != "ids"]
    kinds = dict(rows.dtypes)

    def check(batches):
        for batch in batches:
            lists = batch.column(len(names))
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                             names=[*names, "ids_crc32"])

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names) + ", ids_crc32 long"
    return rows.select(*names, "ids").mapInArrow(check, schema)
