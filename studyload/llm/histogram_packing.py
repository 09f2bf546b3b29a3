"""Packing into sequences of a fixed length by shortest pack first, without padding.

The plan is made from the number of pieces of each length alone. Lengths are placed from
long to short, each time into the packs with the most room left, and packs filled alike are
kept as one pattern with a count. Pieces then find their place by their rank among the
pieces of their length.

What room is left is filled as well: as many packs as the tokens can fill are kept, the
fullest ones, and the pieces of all others are cut to top them up. Less than one sequence
remains; it is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import json
import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyload.llm.bpe import byte_alphabet
from studyload.llm.components import written_again
from studyload.llm.texts import map_rows

# How byte-level vocabularies cut a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids_crc32 long, part int, row long, "
          "place long, ids binary")
PLACES = "array<struct<skip: long, size: long, sequence_id: long, offset: long>>"


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary of the tokenizers library, to be encoded with by its ranks."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    letters = {c: b for b, c in byte_alphabet().items()}
    ranks = {bytes(letters[c] for c in token): number
             for token, number in data["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(letters[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part)]
              for m in data["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"ids of {path} do not follow its merges")
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def shortest_pack_first(counts: dict[int, int], room: int) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Patterns (room left, packs, [(length, pieces of it in each pack)]) that hold all pieces.

    Half of a pack's room is filled with equal pieces at once, so that many short pieces
    take few steps.
    """
    open_packs: list[tuple[int, int, int, tuple | None]] = []
    made = 0

    def keep(free: int, packs: int, pattern: tuple | None) -> None:
        nonlocal made
        if packs:
            heapq.heappush(open_packs, (-free, made := made + 1, packs, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_packs and -open_packs[0][0] >= length:
                free, _, packs, pattern = heapq.heappop(open_packs)
                free = -free
            else:
                free, packs, pattern = room, -(-left // (room // length)), None
            each = min(left, max(1, free // (2 * length)) if pattern else room // length)
            used = min(packs, left // each)
            keep(free - each * length, used, (length, each, pattern))
            if pattern or left > used * each:
                keep(free, packs - used, pattern)
            left -= used * each

    patterns = []
    for free, _, packs, pattern in sorted(open_packs, key=lambda p: (-p[0], p[1])):
        held = []
        while pattern:
            held.append(pattern[:2])
            pattern = pattern[2]
        if held:
            patterns.append((-free, packs, held[::-1]))
    return patterns


@dataclass
class Plan:
    """Where pieces go, by length and rank.

    ``slots`` (length, first, each, sequence, at): pieces from rank ``first`` on lie ``each``
    to a sequence, from ``sequence`` on, the first at offset ``at``. ``loose`` (length, first,
    begin): pieces from that rank on are laid end to end from token ``begin``. ``gaps`` (begin,
    width, sequence, at): these tokens fill ``width`` places in each sequence. Each list is
    in ascending order, and an entry holds up to the next one.
    """

    slots: list[tuple[int, int, int, int, int]]
    loose: dict[int, tuple[int, int]]
    gaps: list[tuple[int, int, int, int]]

    def places(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """The cuts of one piece: (tokens skipped, size, sequence, offset)."""
        first, begin = self.loose[length]
        if rank < first:
            _, start, each, sequence, at = self.slots[bisect.bisect(self.slots, (length, rank, math.inf)) - 1]
            row, nth = divmod(rank - start, each)
            return [(0, length, sequence + row, at + nth * length)]
        token, skip, found = begin + (rank - first) * length, 0, []
        while skip < length:
            start, width, sequence, at = self.gaps[bisect.bisect(self.gaps, (token, math.inf)) - 1]
            row, inside = divmod(token - start, width)
            size = min(length - skip, width - inside)
            found.append((skip, size, sequence + row, at + inside))
            token, skip = token + size, skip + size
        return found


def plan_packs(counts: dict[int, int], room: int) -> Plan:
    """Plan full sequences only, and what is left in powers of two."""
    full, rest = divmod(sum(length * many for length, many in counts.items()), room)
    slots, gaps, ranks = [], [], Counter()
    sequence = token = 0
    for free, packs, held in shortest_pack_first(counts, room):
        packs = min(packs, full - sequence)
        if not packs:
            break
        at = 0
        for length, each in held:
            slots.append((length, ranks[length], each, sequence, at))
            ranks[length] += each * packs
            at += each * length
        if free:
            gaps.append((token, free, sequence, at))
            token += free * packs
        sequence += packs
    for power in reversed(range(rest.bit_length())):
        if rest >> power & 1:
            gaps.append((token, 1 << power, sequence, 0))
            token, sequence = token + (1 << power), sequence + 1
    loose, begin = {}, 0
    for length, many in counts.items():
        loose[length] = ranks[length], begin
        begin += (many - ranks[length]) * length
    return Plan(sorted(slots), loose, gaps)


def pack_tokens(spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int, room: int = 2048,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's ids, closed by ``end_id``, in sequences of ``room`` ids.

    Returns one row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    All sequences are full, but for less than ``room`` ids in all, which lie in sequences
    whose lengths are powers of two. A null text counts as empty and takes one place for its
    end id; repeated rows and null ids are packed like others; no documents give no rows.
    """
    def start():
        encoding, part = byte_level_encoding(tokenizer), TaskContext.get().partitionId()
        met: Counter[int] = Counter()
        row = itertools.count()

        def cut(number, text):
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
            for begin in range(0, len(ids), room):
                some = ids[begin:begin + room].tobytes()
                size = len(some) // 4
                yield number, begin, size, len(ids), zlib.crc32(some), part, next(row), met[size], some
                met[size] += 1
        return cut

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    # Written once, so that a piece's rank stays the same whatever is computed again.
    pieces = written_again(spark, map_rows(rows, PIECES, start), "pieces")

    of_part = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = of_part.select("length", "part", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("base"))
    # At most one row for each length up to that of a sequence.
    counts = {r["length"]: r["many"] for r in of_part.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = spark.sparkContext.broadcast(plan_packs(counts, room))

    @F.arrow_udf(PLACES)
    def places(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        found = [plan.value.places(*piece) for piece in zip(lengths.to_pylist(), ranks.to_pylist())]
        columns = [pa.array(c, pa.int64()) for c in zip(*(p for some in found for p in some))] or [pa.array([], pa.int64())] * 4
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                        pa.StructArray.from_arrays(columns, ["skip", "size", "sequence_id", "offset"]))

    placed = written_again(spark, pieces.drop("ids").join(bases, ["length", "part"])
                           .withColumn("places", places("length", F.col("base") + F.col("place")))
                           .select(*(c for c in pieces.columns if c not in ("ids", "place")), F.inline("places")), "placed")
    # Ranks follow the parts, so the pieces that are cut lie in the last ones: only those are read again.
    cut = placed.where("size < length").drop("ids_crc32")
    first = cut.agg(F.min("part")).first()[0]
    letters = F.substring("ids", F.lit(1) + 4 * F.col("skip").cast("int"), 4 * F.col("size").cast("int"))
    again = (cut.join(pieces.where(F.col("part") >= F.lit(first)).select("part", "row", "ids"), ["part", "row"])
             .withColumn("ids_crc32", F.crc32(letters)))
    return placed.where("size = length").unionByName(again.drop("ids")).select(
        F.col("doc_id").alias(id_column), (F.col("start") + F.col("skip")).alias("start"), F.col("size").alias("length"),
        "ids_crc32", "doc_tokens", "sequence_id", "offset")
