"""Near-duplicate documents by improved consistent weighted sampling.

A document is a bag of five-word shingles weighted by TF-IDF. Consistent
weighted sampling draws a shingle from each bag so that two bags draw the same
one with a chance equal to their weighted Jaccard similarity; draws are banded
into bucket keys, and documents that share a bucket are compared exactly.

Copies of one text are taken as one. Within a bucket, documents that have
already been linked are not compared with each other, so a group of thousands
of copies costs one comparison for each, not one for each pair. Buckets too
large for one task are dealt into chunks that share their first document. Most
of such a bucket is then linked; each document that is not is compared with all
others of the bucket, pair by pair of blocks, so that no link is missed and no
task grows with the bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.llm.components import components, written_again
from studyload.llm.hashing import BASE, MIX, PartHasher, mixed
from studyload.llm.texts import likely_among, map_rows

WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS = 10, 3
# Document frequencies are counted by the first bits of a shingle's hash, in blocks of counters.
COUNTER_BITS, BLOCK = 22, 1 << 16
# Shingles compared in one go, some 40 bytes each.
CHUNK = 1_000_000
# Shingles of a text that are drawn from at a time, so that a long text takes no more memory.
DRAWN_AT_ONCE = 1 << 12

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

# Random values of the sampling, by 16 random bits. Two shingles may tie on them;
# the smaller hash then wins, in every document alike.
LOW = np.uint64(0xFFFF)
SHIFT = ((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)
# A copy, as the table would otherwise hold on to all the values it is picked from.
GAMMA = np.sort(np.random.default_rng(11).gamma(2.0, size=(1 << 16, 64)).ravel())[32::64].copy()
RATE, LOG_RANK = GAMMA.astype(np.float32), np.log(GAMMA).astype(np.float32)
DRAW_FACTORS = mixed(np.arange(1, BANDS * DRAWS + 1, dtype=np.uint64)) | np.uint64(1)


class Shingler(PartHasher):
    """Hashes of the shingles of texts, all words at once."""

    def hashes(self, text: str | None) -> np.ndarray:
        """One hash per run of five words; of all words if there are fewer; none without words."""
        letters = np.frombuffer((text or "").encode("utf-8") + b" ", dtype=np.uint8)
        space = IS_SPACE[letters]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        self.load(letters)
        words = self.parts(starts, ends)
        width = min(WORDS, len(words))
        total = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for at in range(width):
            total = total * BASE + words[at:len(words) - width + 1 + at]
        return mixed(total)


def counters(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle's document frequency."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


class Weigher:
    """Weighted bags of shingles: term frequency times damped inverse document frequency."""

    def __init__(self, weights: np.ndarray):
        self.shingler = Shingler()
        self.weights = weights

    def bag(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles, ascending, and their weights."""
        shingles, times = np.unique(self.shingler.hashes(text), return_counts=True)
        return shingles, times * self.rarity(shingles)

    def elements(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The same bag with a shingle's every occurrence as an element of its own.

        What two bags share is then the weight of their common elements.
        """
        shingles, times = np.unique(self.shingler.hashes(text), return_counts=True)
        occurrence = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return (np.repeat(shingles, times) + occurrence.astype(np.uint64) * MIX,
                np.repeat(self.rarity(shingles), times))

    def rarity(self, shingles: np.ndarray) -> np.ndarray:
        return self.weights[counters(shingles)].astype(np.float64)


def bucket_keys(shingles: np.ndarray, weights: np.ndarray) -> list[int]:
    """A key per band, made of the draws of improved consistent weighted sampling."""
    least, drawn = np.full(BANDS * DRAWS, np.inf, dtype=np.float32), np.zeros(BANDS * DRAWS, dtype=np.uint64)
    for at in range(0, len(shingles), DRAWN_AT_ONCE):
        some = shingles[at:at + DRAWN_AT_ONCE]
        random = some * DRAW_FACTORS[:, None]
        random = (random ^ (random >> np.uint64(29))) * MIX
        rate, rank = RATE[random >> np.uint64(48)], LOG_RANK[(random >> np.uint64(32)) & LOW]
        shift = SHIFT[(random >> np.uint64(16)) & LOW]
        step = np.floor(np.log(weights[at:at + DRAWN_AT_ONCE]).astype(np.float32) / rate + shift)
        value = rank - rate * (step - shift + 1)
        best = np.argmin(value, axis=1)
        value, step = (np.take_along_axis(v, best[:, None], axis=1)[:, 0] for v in (value, step))
        less = value < least
        least[less], drawn[less] = value[less], (some[best] + step.astype(np.int64).view(np.uint64) * MIX)[less]
    bands = mixed(drawn).reshape(BANDS, DRAWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys * BASE + column)
    return keys.view(np.int64).tolist()


def alike_groups(bags: list[tuple[np.ndarray, np.ndarray]], known: np.ndarray | None = None,
                 sides: np.ndarray | None = None) -> np.ndarray:
    """For each bag, the first bag of its component of links of at least the wanted similarity.

    Bags hold distinct elements and their weights. An index from elements to
    bags gives the similarities of one bag to all others at once. Bags that
    already have a group need no comparison with each other, so a group of
    copies costs one look at each, and the index covers only bags without one.

    Bags of the same number in ``known`` are linked from the start. If
    ``sides`` has both 0 and 1, only bags of different sides are compared.
    """
    sizes = np.array([len(elements) for elements, _ in bags])
    totals = np.array([weights.sum() for _, weights in bags])
    _, elements = np.unique(np.concatenate([e for e, _ in bags]), return_inverse=True)
    weights = np.concatenate([w for _, w in bags])
    owners, ends = np.repeat(np.arange(len(bags)), sizes), np.cumsum(sizes)
    group = np.full(len(bags), -1)
    held = sought = elements
    if sides is not None and sides.min() != sides.max():
        held, sought = 2 * elements + sides[owners], 2 * elements + 1 - sides[owners]
    places_end = max(held.max(initial=-1), sought.max(initial=-1)) + 2

    def index():
        """Bags without a group by element, and where each element's begin."""
        free = np.flatnonzero(group[owners] < 0)
        free = free[np.argsort(held[free], kind="stable")]
        return owners[free], np.searchsorted(held[free], np.arange(places_end))

    def with_known(found):
        """The bags found and those linked to them from the start."""
        return found if known is None or not len(found) else np.flatnonzero((group < 0) & np.isin(known, known[found]))

    (holders, begins), indexed = index(), len(bags)
    for root in range(len(bags)):
        if group[root] >= 0:
            continue
        waiting = with_known(np.array([root])).tolist()
        group[waiting] = root
        while waiting:
            free = np.count_nonzero(group < 0)
            if not free:
                break
            if free < indexed / 2:
                (holders, begins), indexed = index(), free
            one = waiting.pop()
            own = slice(ends[one] - sizes[one], ends[one])
            starts = begins[sought[own]]
            times = begins[sought[own] + 1] - starts
            places = np.arange(times.sum()) + np.repeat(starts - np.cumsum(times) + times, times)
            shared = np.bincount(holders[places], np.repeat(weights[own], times), len(bags))
            alike = with_known(np.flatnonzero(
                (group < 0) & (shared > 0) & (shared >= SIMILARITY * (totals + totals[one] - shared) - 1e-9)))
            group[alike] = root
            waiting.extend(alike.tolist())
    return group


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The weight of each counter's shingles, from the number of different texts that hold them.

    A shingle that all texts hold weighs 1, one that a single text holds almost 2. The
    logarithm is damped in this way so that the text of a large group of copies keeps
    enough weight against the edits in them. Shingles share counters by chance, as in
    any hashed TF-IDF; the counters take the same room however large the corpus is.
    """
    first = texts.groupBy(F.md5("text")).agg(F.min("id").alias("id")).select("id")

    def count(batches):
        shingler, held, seen = Shingler(), np.zeros(1 << COUNTER_BITS, dtype=np.uint32), 0
        for batch in batches:
            for text in batch.column(0):
                held[counters(shingler.hashes(text.as_py()))] += 1  # once, however often the text has it
                seen += 1
        if not seen:
            return
        yield block_row(-1, np.zeros(1, dtype=np.int64), np.array([seen]))
        for block, part in enumerate(held.reshape(-1, BLOCK)):
            places = np.flatnonzero(part)
            if len(places):
                yield block_row(block, places, part[places])

    def add(batches):
        block, total = None, np.zeros(BLOCK, dtype=np.int64)
        for batch in batches:
            for number, places, times in zip(*(column.to_pylist() for column in batch.columns)):
                if number != block:
                    if block is not None:
                        yield block_row(block, np.flatnonzero(total), total[total > 0])
                    block, total = number, np.zeros(BLOCK, dtype=np.int64)
                total[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(times, dtype=np.uint32)
        if block is not None:
            yield block_row(block, np.flatnonzero(total), total[total > 0])

    schema = "block int, places binary, times binary"
    parts = likely_among(texts, first).select("text").mapInArrow(count, schema)
    sums = parts.repartition("block").sortWithinPartitions("block").mapInArrow(add, schema)
    held, total = np.ones(1 << COUNTER_BITS, dtype=np.float32), 1
    for row in sums.toLocalIterator():  # one row for each block of counters
        times = np.frombuffer(row.times, dtype=np.uint32)
        if row.block < 0:
            total = int(times[0])
        else:
            held[row.block * BLOCK + np.frombuffer(row.places, dtype=np.uint16).astype(np.int64)] = times
    return (1 + np.log((1 + total) / (1 + held)) / np.log(1 + total)).astype(np.float16)


def block_row(block: int, places: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([block], pa.int32()), pa.array([places.astype(np.uint16).tobytes()], pa.binary()),
        pa.array([times.astype(np.uint32).tobytes()], pa.binary())], names=["block", "places", "times"])


def first_chunks(groups: DataFrame) -> DataFrame:
    """Tasks that compare each group's documents with its lead, and with those of the same chunk.

    ``groups`` has lead, id, shingles, their number, and chunks, that of the whole group.
    """
    members = groups.withColumn("chunk", F.pmod(F.xxhash64("id", "lead"), "chunks")).select("lead", "id", "chunk")
    leads = groups.select("lead", "chunks").distinct().select(
        "lead", F.col("lead").alias("id"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    return members.union(leads).select("lead", F.col("chunk").alias("low"), F.col("chunk").alias("high"), "id",
                                       F.lit(0).alias("side"), F.col("id").alias("known"))


def remaining_blocks(spark: SparkSession, groups: DataFrame, found: DataFrame) -> DataFrame:
    """Tasks for the pairs of documents of large groups that are not linked yet.

    ``found`` has the components so far. The largest one in a group needs no
    comparison within itself: its blocks meet only those of the other documents,
    which also meet each other. Two blocks hold about as much as a chunk.
    """
    members = written_again(spark, groups.where("chunks > 1").join(found, "id", "left").select(
        "lead", "id", "shingles", F.coalesce("component", "id").alias("known")), "members")
    largest = (members.groupBy("lead", "known").agg(F.sum("shingles").alias("size"))
               .groupBy("lead").agg(F.max_by("known", F.struct("size", "known")).alias("largest")))
    members = members.join(F.broadcast(largest), "lead").withColumn("apart", F.col("known") != F.col("largest"))
    blocks = lambda those: F.ceil(2 * F.sum(F.when(those, F.col("shingles"))) / CHUNK)
    counts = members.groupBy("lead").agg(blocks(F.col("apart")).alias("others"), blocks(~F.col("apart")).alias("linked"))
    members = members.join(F.broadcast(counts.where("others > 0")), "lead")
    place = F.xxhash64("id", "lead")
    own = F.when(F.col("apart"), F.pmod(place, "others")).otherwise(F.col("others") + F.pmod(place, "linked"))
    met = F.col("others") + F.when(F.col("apart"), F.col("linked")).otherwise(0)
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
            .select("lead", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id",
                    (F.col("own") > F.col("other")).cast("int").alias("side"), "known"))


def compare(texts: DataFrame, tasks: DataFrame, weights: Broadcast) -> DataFrame:
    """Links (a, b) that join the components of each task's documents.

    ``tasks`` has lead, low and high, which name a task, and its documents'
    id, side and known component.
    """
    rows = (tasks.join(texts, "id").select("lead", "low", "high", "id", "side", "known", "text")
            .repartition("lead", "low", "high").sortWithinPartitions("lead", "low", "high", "id"))

    def links(batches):
        weigher, key, members, bags = Weigher(weights.value), None, [], []

        def found():
            ids, sides, known = np.array(members).T
            group = alike_groups(bags, known, sides)
            _, each = np.unique(known, return_index=True)
            each = each[known[each] != known[group[each]]]
            return pa.RecordBatch.from_arrays([pa.array(ids[each]), pa.array(ids[group[each]])], names=["a", "b"])

        for batch in batches:
            for *row, text in zip(*batch.columns):
                *task, number, side, known = (value.as_py() for value in row)
                if task != key:
                    if bags:
                        yield found()
                    key, members, bags = task, [], []
                members.append((number, side, known))
                bags.append(weigher.elements(text.as_py()))
        if bags:
            yield found()

    return rows.mapInArrow(links, "a long, b long")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Rows (id, component), one per document: its group's smallest id.

    Documents of a group are linked by weighted Jaccard similarity of at least
    0.8. A text of fewer than five words is one shingle; texts without words
    are alone. Null ids are left out; repeated ids give one row.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    weights = spark.sparkContext.broadcast(shingle_weights(texts))

    def start():
        weigher = Weigher(weights.value)

        def keys(number, digest, text):
            bag = weigher.bag(text)
            yield number, digest, len(bag[0]), bucket_keys(*bag) if len(bag[0]) else []
        return keys

    signed = written_again(spark, map_rows(texts.select("id", F.md5("text"), "text"),
                                           "id long, digest string, shingles long, keys array<long>", start), "signatures")
    same = signed.where(F.size("keys") > 0).groupBy("digest").agg(
        F.min("id").alias("first"), F.first("shingles").alias("shingles"), F.first("keys").alias("keys"))
    copies = signed.where(F.size("keys") > 0).join(same, "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    buckets = same.select(F.col("first").alias("id"), "shingles", F.posexplode("keys").alias("band", "key"))
    leads = buckets.groupBy("band", "key").agg(F.min("id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    groups = buckets.join(leads, ["band", "key"]).where("id <> lead").select("lead", "id", "shingles").distinct()
    sizes = groups.groupBy("lead").agg(F.ceil(F.sum("shingles") / CHUNK).alias("chunks"))
    groups = written_again(spark, groups.join(sizes, "lead"), "groups")
    texts = likely_among(texts, groups.select("id").union(groups.select("lead").distinct()))
    found = components(spark, copies.union(compare(texts, first_chunks(groups), weights)))
    if not groups.where("chunks > 1").isEmpty():
        more = written_again(spark, compare(texts, remaining_blocks(spark, groups, found), weights), "links-between-chunks")
        if not more.isEmpty():
            found = components(spark, found.select("id", "component").union(more).toDF("a", "b"))
    return (signed.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
