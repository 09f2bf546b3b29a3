"""Quality rules with an isolation forest over the rules' own statistics.

Fixed limits catch plain junk. What remains is judged by how odd its
statistics are together: a forest of random splits, grown on a bounded sample
of labelled documents, isolates odd documents after few splits, and the score
above which a document goes is chosen on the same labelled rows so that good
documents stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct", "n_upper", "n_stops", "n_chars"]
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LABELLED_ROWS = 20_000
TREES = 100
SUBSAMPLE = 256
DEPTH = 10
# What rejecting all good documents weighs against keeping all bad ones.
GOOD_WEIGHT = 20


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of five that the text holds more than once, the first included."""
    size = len(words)
    if size <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=size)
    if len(numbers) == size:
        return 0
    runs, kinds = ids, len(numbers)
    for later in range(1, WINDOW):  # runs of two words, of three, ...; equal runs have equal numbers
        if kinds * len(numbers) >= 1 << 62:
            known, runs = np.unique(runs, return_inverse=True)
            kinds = len(known)
        runs = runs[:size - later] * len(numbers) + ids[later:]
        kinds *= len(numbers)
    ordered = np.sort(runs)
    common = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(common):
        return 0
    starts = np.flatnonzero(np.isin(runs, common))
    inside = np.zeros(size, dtype=bool)
    for later in range(WINDOW):
        inside[starts + later] = True
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of COUNTS for one text; words end at ASCII white space only."""
    text = text or ""
    raw = text.encode("utf-8")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = sum(map(raw.count, (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")))
    return (len(words), len(text) - spaces, sum(map(raw.count, map(str.encode, SYMBOLS))),
            len(lines) - len(set(lines)), repeated_words(words), len(set(words)),
            len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            sum(map(raw.count, (b".", b"!", b"?"))), len(text))


def fails_limits(counts: np.ndarray) -> np.ndarray:
    """Too short, or too much of the text repeats."""
    words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def ratios(counts: np.ndarray) -> np.ndarray:
    """Counts as shares, damped so that short texts do not look odd by chance."""
    c = dict(zip(COUNTS, counts.astype(np.float64).T))
    words, chars = c["n_words"] + 20, c["n_chars"] + 100
    return np.column_stack([
        (c["word_chars"] + 120) / words, np.sqrt(c["n_symbols"] / words), np.sqrt(c["n_upper"] / chars),
        np.sqrt(c["n_stops"] / words), c["n_repeat_words"] / words, (c["n_words"] - c["n_distinct"]) / words / np.log(words)])


class IsolationForest:
    """Random splits over the range of all given rows, grown on subsamples of the usual ones.

    An odd row soon comes to a side without usual rows, where its path ends.
    """

    def __init__(self, rows: np.ndarray, usual: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        low, high = rows.min(axis=0), rows.max(axis=0)
        nodes = 2 ** (DEPTH + 1) - 1
        self.feature = np.full((TREES, nodes), -1, dtype=np.int8)
        self.split = np.zeros((TREES, nodes), dtype=np.float32)
        self.length = np.zeros((TREES, nodes), dtype=np.float32)
        for tree in range(TREES):
            sample = usual[rng.permutation(len(usual))[:SUBSAMPLE]]
            self.grow(tree, 0, 0, sample, low.copy(), high.copy(), rng)

    def grow(self, tree, node, depth, sample, low, high, rng) -> None:
        wide = np.flatnonzero(high > low)
        if len(sample) <= 1 or depth == DEPTH or not len(wide):
            rest = len(sample)
            self.length[tree, node] = depth + (2 * (np.log(rest - 1) + 0.5772) - 2 * (rest - 1) / rest if rest > 1 else 0)
            return
        feature = rng.choice(wide)
        split = rng.uniform(low[feature], high[feature])
        self.feature[tree, node], self.split[tree, node] = feature, split
        left = sample[:, feature] < split
        below, above = high.copy(), low.copy()
        below[feature] = above[feature] = split
        self.grow(tree, 2 * node + 1, depth + 1, sample[left], low, below, rng)
        self.grow(tree, 2 * node + 2, depth + 1, sample[~left], above, high, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, higher for odder rows."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                at = feature[node]
                node = np.where(at < 0, node, 2 * node + 2 - (rows[each, at] < split[node]))
            total += length[node]
        return np.exp2(-total / TREES / DEPTH)


class QualityModel:
    """A forest and the score above which a document is rejected."""

    def __init__(self, counts: np.ndarray, good: np.ndarray):
        passed = ~fails_limits(counts)
        rows, good = ratios(counts[passed]), good[passed]
        self.forest, self.limit = None, 1.0
        if good.all() or not good.any():  # nothing to tell apart
            return
        self.forest = IsolationForest(rows, rows[good])
        scores = self.forest.score(rows)
        order = np.argsort(-scores, kind="stable")
        lost = GOOD_WEIGHT * np.cumsum(good[order]) / good.sum() + 1 - np.cumsum(~good[order]) / (~good).sum()
        best = int(np.argmin(lost))
        if lost[best] < 1:
            after = scores[order[min(best + 1, len(order) - 1)]]
            self.limit = float((scores[order[best]] + after) / 2)

    def score(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.score(ratios(counts)) if self.forest else np.zeros(len(counts))


COUNTED = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])


def counts_of(texts: pa.Array) -> pa.StructArray:
    rows = [text_counts(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=COUNTS)


@F.arrow_udf(COUNTED)
def count_text(texts: pa.Array) -> pa.Array:
    return counts_of(texts)


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text", rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents (quality 1 good, 0 bad), picked by a hash of their ids.

    Only their counts reach the driver. Without labels of both kinds the model rejects nothing.
    """
    picked = (labels.where("quality is not null").groupBy(F.col(id_column).alias("id"))
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(rows))
    found = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(picked), "id")
             .select("quality", count_text("text").alias("counts")).select("quality", "counts.*").limit(2 * rows)
             .toArrow())
    table = np.column_stack([c.to_numpy() for c in found.columns]).reshape(-1, 1 + len(COUNTS))
    return QualityModel(table[:, 1:], table[:, 0] > 0)


def judge_quality(documents: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Rows (document, counts, base_failed, oddness, kept), one per document, whole texts.

    ``document`` holds all columns of the input, so none can clash. A null or
    empty text has no words and fails the limits; repeated rows are judged alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    # One function for both, since each further one would need a Python process of its own beside it.
    @F.arrow_udf(T.StructType([T.StructField("counts", COUNTED), T.StructField("oddness", T.DoubleType())]))
    def judge(texts: pa.Array) -> pa.Array:
        counts = counts_of(texts)
        oddness = shared.value.score(np.column_stack([c.to_numpy() for c in counts.flatten()]))
        return pa.StructArray.from_arrays([counts, pa.array(oddness)], names=["counts", "oddness"])

    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
    return (documents.select(F.struct("*").alias("document"),
                             judge.asNondeterministic()(F.col(text_column)).alias("judged"))
            .select("document", "judged.*")
            .select("document", "counts", failed.alias("base_failed"), "oddness")
            .withColumn("kept", ~F.col("base_failed") & (F.col("oddness") <= model.limit)))
