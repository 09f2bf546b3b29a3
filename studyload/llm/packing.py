"""Best-fit packing of documents into sequences of a fixed length.

Packing looks at how many pieces there are of each length, never at single
pieces: lengths are placed from long to short, each into the sequences whose
free room fits it most tightly. The plan is a list of runs ("the pieces of
length 700 with ranks 10 to 19 go to sequences 40 to 49, at offset 3000"), as
long as the lengths and not the corpus allow, and every piece finds its place
by its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyload.llm.texts import map_rows
from studyload.llm.word_ranks import word_ranks
from studyload.session import scratch_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
RUNS = "length long, first long, after long, sequence long, each long, at long"


def plan_runs(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts of lengths: runs (length, first, after, sequence, each, at).

    Pieces of this length with ranks from ``first`` up to ``after`` go to the
    sequences from ``sequence`` on, ``each`` to a sequence, from offset ``at``.
    """
    runs = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    sizes: list[int] = []  # the keys of free, ascending
    used = 0

    def keep(left: int, first: int, many: int) -> None:
        if left and many:
            if not free[left]:
                bisect.insort(sizes, left)
            free[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                left = sizes[at]
                first, many = free[left].pop()
                if not free[left]:
                    sizes.pop(at)
            else:
                left, first, many = room, used, -(-(end - rank) // (room // length))
                used += many
            each = left // length
            full = min(many, (end - rank) // each)
            if full:
                runs.append((length, rank, rank + full * each, first, each, room - left))
                rank += full * each
                keep(left - each * length, first, full)
            if full < many and rank < end:  # fewer than a sequence takes
                runs.append((length, rank, end, first + full, end - rank, room - left))
                keep(left - (end - rank) * length, first + full, 1)
                rank, full = end, full + 1
            keep(left, first + full, many - full)
    return runs


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int,
                   room: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's ids, closed by ``end_id``, in sequences of at most ``room`` ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Only documents longer than a sequence are cut. A null
    text counts as empty and takes one place for its end id; repeated rows and
    null document ids are packed like others; no documents give no rows.
    """
    def start():
        words, part = word_ranks(tokenizer), TaskContext.get().partitionId()
        met: Counter[int] = Counter()

        def cut(number, text):
            ids = np.append(words.encode(text), end_id).astype("<u4")
            for piece, begin in enumerate(range(0, len(ids), room)):
                some = ids[begin:begin + room]
                yield number, piece, begin, len(some), zlib.crc32(some), part, met[len(some)]
                met[len(some)] += 1
        return cut

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    # Written once, so that a piece's rank stays the same whatever is computed again.
    folder = scratch_dir(spark, "pieces")
    map_rows(rows, PIECES, start).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)

    of_part = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = of_part.select("length", "part", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("base"))
    # At most one row for each length up to the room of a sequence.
    counts = {r["length"]: r["many"] for r in of_part.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    runs = spark.createDataFrame(plan_runs(counts, room), RUNS)

    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("place"))
    nth = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(runs), "length")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after")))
            .select(F.col("doc_id").alias(id_column), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset")))
