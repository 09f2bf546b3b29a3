"""Alignment of two tokenizers over the same texts.

Where a token of each tokenizer ends at the same byte, both sequences can be cut; the
tokens between two cuts are linked. A token id's best partner is the one it is linked
with in the most documents, which shows how one vocabulary maps to the other.

Token ends come from the libraries' own spans. A span cannot tell apart tokens that
hold parts of one character, so there the decoded bytes of the tokens decide.

No token of either vocabulary crosses the border between a visible character and a space
or line break after it, so texts are aligned word by word, each different word once.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from studyload.llm.bpe import byte_alphabet
from studyload.llm.components import written_again
from studyload.llm.texts import ROWS_AT_ONCE, map_rows

SPACE_MARK = "▁"
# No token goes over the border between a visible character and a space or line break.
WORD = re.compile(r"\s+\S+(?:[^\S \n]\s*\S*)*|\s+")
# Half the words whose alignment a Python process keeps.
KNOWN_WORDS = 400_000
WORDS_AT_ONCE = 2000
# Counts of pairs that every task is given; rarer pairs are looked up by a join.
COMMON_PAIRS = 1 << 20
# Pairs that a task holds while it counts them.
PAIRS_AT_ONCE = 1 << 22

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
SCORED = "struct<n_best: long, count_sum: long, rare: array<struct<pair: long, times: long>>>"


def token_ends(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from the end of its span in bytes and its own size.

    Tokens that hold parts of one character all have the end of that character, or its
    start; where neighbours have the same end their sizes decide.
    """
    same, ends = np.diff(ends) == 0, ends.copy()
    for at in np.flatnonzero(np.append(same, False) | np.append(False, same)).tolist():
        ends[at] = (ends[at - 1] if at else 0) + sizes[at]
    return ends


class TokenAligner:
    """Aligns a byte-level vocabulary (A) with a piece vocabulary that knows spaces and bytes (B)."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        letters = {c: bytes([b]) for b, c in byte_alphabet().items()}
        self.a_names = [b"".join(letters.get(c, c.encode()) for c in self.a.id_to_token(i) or "")
                        for i in range(self.a.get_vocab_size())]
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_names = [bytes([int(n[3:-1], 16)]) if self.b.is_byte(i) else n.replace(SPACE_MARK, " ").encode()
                        for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(n) for n in x]) for x in (self.a_names, self.b_names))
        if any(re.search(r"[^▁][▁\n]|\n.", n) for n in names):
            raise ValueError(f"{pieces} has pieces that go over the border of a word")
        self.written = [f"{i}{mark}" for n, marks in ((len(self.a_names), ",|"), (len(names), ",;"))
                        for i in range(n) for mark in marks]
        self.words: dict[str, tuple[int, str, bytes] | None] = {}
        self.earlier: dict[str, tuple[int, str, bytes] | None] = {}

    def ends(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and end bytes of both sides for a text that begins with a space."""
        first = self.a.encode(text, add_special_tokens=False)
        second = self.b.encode(text[1:], return_type="proto").pieces  # it puts the space before
        a_ids, b_ids = np.array(first.ids), np.array([p.id for p in second])
        a_ends = np.array([end for _, end in first.offsets])
        if not text.isascii():
            a_ends = np.cumsum([0] + [len(c.encode()) for c in text])[a_ends]
        b_ends = np.array([p.end for p in second]) + 1
        return a_ids, token_ends(a_ends, self.a_sizes[a_ids]), b_ids, token_ends(b_ends, self.b_sizes[b_ids])

    def align(self, words: list[str]) -> Iterator[tuple[int, str, bytes] | None]:
        """n_a + (n_b << 32), the groups as text and the linked pairs of each word; None if bytes are lost."""
        text = "".join([" a", *words])
        a_ids, a_ends, b_ids, b_ends = self.ends(text)
        if b"".join(map(self.b_names.__getitem__, b_ids.tolist())) != text.encode():
            yield from [None] if len(words) == 1 else (found for w in words for found in self.align([w]))
            return
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_stops, b_stops = np.searchsorted(a_ends, cuts, "right"), np.searchsorted(b_ends, cuts, "right")
        a_sizes, b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        a_starts, b_starts = a_stops - a_sizes, b_stops - b_sizes

        many = a_sizes * b_sizes  # pairs of each group
        stops = np.cumsum(many)
        nth, width = np.arange(stops[-1]) - np.repeat(stops - many, many), np.repeat(b_sizes, many)
        links = (a_ids[np.repeat(a_starts, many) + nth // width].astype("<u4") * np.uint32(len(self.b_names))
                 + b_ids[np.repeat(b_starts, many) + nth % width].astype("<u4"))

        # Each group is written as its A ids and then its B ids, each id with the mark after it.
        shown = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        shown[np.arange(len(a_ids)) + np.repeat(b_starts, a_sizes)] = 2 * a_ids
        shown[np.arange(len(b_ids)) + np.repeat(a_stops, b_sizes)] = 2 * (b_ids + len(self.a_names))
        shown[a_stops + b_starts - 1] += 1
        shown[a_stops + b_stops - 1] += 1
        marks = list(map(self.written.__getitem__, shown.tolist()))

        borders = np.searchsorted(cuts, np.cumsum([2] + [len(w.encode()) for w in words]), "right") - 1
        a_at, b_at, at = a_stops[borders], b_stops[borders], (4 * stops[borders]).tolist()
        sizes = (np.diff(a_at) | np.diff(b_at) << 32).tolist()
        places, links = (a_at + b_at).tolist(), links.tobytes()
        for k, size in enumerate(sizes):
            yield size, "".join(marks[places[k]:places[k + 1]]), links[at[k]:at[k + 1]]

    def learn(self, words: set[str]) -> None:
        """Align words not met lately; the oldest half of those known makes room for them."""
        if len(self.words) > KNOWN_WORDS:
            self.earlier, self.words = self.words, {}
        again = words & self.earlier.keys()
        self.words.update((w, self.earlier[w]) for w in again)
        new = [w for w in words if w not in again]
        # White space at the end of a text would run into the next word.
        inner = [w for w in new if not w[-1].isspace()]
        for some in [inner[at:at + WORDS_AT_ONCE] for at in range(0, len(inner), WORDS_AT_ONCE)] + [
                [w] for w in new if w[-1].isspace()]:
            self.words.update(zip(some, self.align(some)))

    def __call__(self, text: str | None) -> tuple[int, int, int, int, str, bytes]:
        """n_a, n_b, n_groups, n_links, groups and links of one text with a space before it."""
        found: list = []
        # The mark reads back as a space, which loses it.
        words = WORD.findall(" " + text) if text and SPACE_MARK not in text else []
        for at in range(0, len(words), KNOWN_WORDS):
            some = words[at:at + KNOWN_WORDS]
            if new := set(some).difference(self.words):
                self.learn(new if len(self.words) <= KNOWN_WORDS else set(some))
            found += map(self.words.__getitem__, some)
        if not found or None in found:
            return 0, 0, 0, 0, "", b""
        sizes, groups, links = zip(*found)
        groups, links = "".join(groups)[:-1], np.sort(np.frombuffer(b"".join(links), "<u4"))
        total = sum(sizes)
        return total & 0xFFFFFFFF, total >> 32, groups.count(";") + 1, len(links), groups, links.tobytes()


@functools.lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> TokenAligner:
    """The aligner of two vocabulary files, built once in each Python process."""
    return TokenAligner(byte_level, pieces)


def align_documents(documents: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row (id, n_a, n_b, n_groups, n_links, groups, links) per document, whole texts.

    ``groups`` lists the ids between two cuts, as in ``a1,a2|b1;a3|b2,b3``; ``links`` holds
    the linked pairs in ascending order, each as a * (size of B) + b in 32 bits. A null or
    empty text, and one that either vocabulary cannot give back byte by byte, has no tokens.
    Repeated rows and null ids give a row each; other columns are left out.
    """
    def start():
        align = aligner(byte_level, pieces)
        return lambda number, text: [(number, *align(text))]

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return map_rows(rows, f"`{id_column}` long, {ALIGNED}", start)


def pairs_of(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair and number of times of each different pair in each row's links."""
    cells = links.to_pylist()
    row = np.repeat(np.arange(len(cells)), [len(c) // 4 for c in cells])
    flat = np.frombuffer(b"".join(cells), "<u4").astype(np.int64)
    first = np.append(True, (np.diff(flat) != 0) | (np.diff(row) != 0))[:len(flat)]
    at = np.flatnonzero(first)
    return row[at], flat[at], np.diff(at, append=len(flat))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents): how many documents hold each pair linked, counted within tasks first."""
    def summed(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate(pairs), return_inverse=True)
        return found, np.bincount(place, np.concatenate(times), len(found)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                pairs.append(pairs_of(batch.column(0).slice(at, ROWS_AT_ONCE))[1])
                times.append(np.ones(len(pairs[-1]), np.int64))
                if sum(map(len, pairs)) > PAIRS_AT_ONCE:
                    found = summed(pairs, times)
                    pairs, times = [found[0]], [found[1]]
                    if len(found[0]) > PAIRS_AT_ONCE // 2:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["pair", "documents"])
                        pairs, times = [found[0][:0]], [found[1][:0]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, summed(pairs, times))], ["pair", "documents"])

    counted = aligned.select("links").mapInArrow(count, "pair long, documents long")
    return counted.groupBy("pair").agg(F.sum("documents").alias("documents"))


def with_best(pairs: DataFrame, b_size: int) -> DataFrame:
    """Mark the pairs that are linked in as many documents as any of their A id."""
    pairs = pairs.withColumn("a", F.expr(f"pair div {b_size}"))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))  # a row for each id of A at most
    return pairs.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score_links(spark: SparkSession, aligned: DataFrame, b_size: int) -> DataFrame:
    """Replace ``links`` by what the whole corpus says about them: n_best and count_sum.

    ``n_best`` counts links whose pair is the best of its A id, ``count_sum`` adds up in how
    many documents each link's pair occurs. ``b_size`` is the size of vocabulary B. Counts
    of the commonest pairs, a million at most, go to every task; links of all others are
    joined with theirs. Documents without links get zeros; all other columns stay.
    """
    rows = written_again(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = written_again(spark, with_best(pair_counts(rows), b_size), "pairs")

    level = F.floor(F.log2("documents") * 8)
    room, least = COMMON_PAIRS, 1 << 20
    for found in pairs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # some hundreds at most
        room -= found["count"]
        if room < 0:
            break
        least = found["level"]
    table = pairs.where(level >= least).toArrow()
    order = np.argsort(table["pair"].to_numpy())
    common = spark.sparkContext.broadcast(tuple(
        np.append(table[c].to_numpy()[order], end) for c, end in (("pair", 1 << 62), ("documents", 0), ("best", False))))

    @F.arrow_udf(SCORED)
    def score(links: pa.Array) -> pa.Array:
        known, documents, best = common.value
        parts = []
        for start in range(0, max(1, len(links)), ROWS_AT_ONCE):
            some = links.slice(start, ROWS_AT_ONCE)
            row, pair, times = pairs_of(some)
            at = np.searchsorted(known, pair)
            rare = known[at] != pair
            at[rare] = len(known) - 1
            sums = np.zeros((2, len(some)), np.int64)
            np.add.at(sums[0], row, times * best[at])
            np.add.at(sums[1], row, times * documents[at])
            stops = np.searchsorted(row[rare], np.arange(len(some) + 1))
            left = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(pair[rare]), pa.array(times[rare])], ["pair", "times"]))
            parts.append(pa.StructArray.from_arrays([*map(pa.array, sums), left], ["n_best", "count_sum", "rare"]))
        return pa.concat_arrays(parts)

    scored = written_again(spark, rows.withColumn("found", score("links")).drop("links"), "scored")
    rare = (scored.select("row", F.inline("found.rare")).join(pairs.where(level < least), "pair")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
                                F.sum(F.col("times") * F.col("documents")).alias("more_sum")))
    total = lambda name, more: (F.col(f"found.{name}") + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rare, "row", "left").select(
        *(c for c in aligned.columns if c != "links"), total("n_best", "more_best"), total("count_sum", "more_sum"))
