"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up words. A factorization machine also weighs every pair
of terms, by the product of short vectors learnt for each, so an insult beside
a group name can count for more than both do alone. Terms are the words of a
text and the letters they begin with, hashed; the machine is fitted to the
terms that tell the labels apart best in a bounded sample of labelled rows.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELLED_ROWS = 20_000
TERMS = 512
FACTORS = 8
STEPS = 400
CACHE_ENTRIES = 500_000
PREFIX = 4
# Log-likelihood that a term must add over chance.
LEAST_TOLD = 6.0
EDGES = ".,;:!?\"'()[]{}|*&%$#<>-_"


class WordTerms(dict):
    """Maps a word as written to the hashes of the word and of the letters it begins with.

    With ``places`` it maps to the places of those of its terms that a model
    knows instead, mostly none. The cache is bounded.
    """

    def __init__(self, places: dict[int, int] | None = None):
        super().__init__()
        self.places = places

    def __missing__(self, written: str) -> tuple[int, ...]:
        word = written.lower().strip(EDGES).encode("utf-8")
        start = written.lower().strip(EDGES)[:PREFIX].encode("utf-8")
        terms = (zlib.crc32(word), zlib.crc32(b"^" + start)) if word else ()
        if self.places is not None:
            terms = tuple(self.places[t] for t in terms if t in self.places)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[written] = terms
        return terms

    def of(self, text: str | None) -> set[int]:
        """The terms of a text, each once."""
        return set().union(*filter(None, map(self.__getitem__, set((text or "").split()))))


class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of the product of their vectors)."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, seed: int = 5):
        """Fit to rows of 0 and 1 by full-batch Adam."""
        rng = np.random.default_rng(seed)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.bias = np.array([math.log(share / (1 - share))], dtype=np.float32)
        self.weights = np.zeros(rows.shape[1], dtype=np.float32)
        self.vectors = rng.normal(0, 0.01, (rows.shape[1], FACTORS)).astype(np.float32)
        if not rows.any():
            return
        parts = [self.bias, self.weights, self.vectors]
        means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        labels = labels.astype(np.float32)
        for step in range(1, STEPS + 1):
            error = (self.score(rows) - labels) / len(labels)
            inner = rows @ self.vectors
            pull = rows.T @ error
            slopes = [np.array([error.sum()]), pull + 1e-5 * self.weights,
                      rows.T @ (error[:, None] * inner) - self.vectors * pull[:, None] + 1e-4 * self.vectors]
            for part, slope, mean, square in zip(parts, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                part -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        inner = rows @ self.vectors
        pairs = (inner ** 2 - rows @ self.vectors ** 2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + rows @ self.weights + pairs, -30, 30)))


class ToxicityModel:
    """A machine and the places of the hashed terms it knows."""

    def __init__(self, terms: list[int], samples: list[list[int]], labels: np.ndarray):
        places = {t: i for i, t in enumerate(terms)}
        self.words = WordTerms(places)
        self.machine = FactorizationMachine(self.rows([[places[t] for t in s] for s in samples], len(terms)), labels)

    @staticmethod
    def rows(samples, width: int) -> np.ndarray:
        found = np.zeros((len(samples), width), dtype=np.float32)
        for row, places in zip(found, samples):
            row[list(places)] = 1
        return found

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.machine.score(self.rows([self.words.of(t) for t in texts], len(self.words.places)))


@F.arrow_udf(T.ArrayType(T.LongType()))
def terms_of(texts: pa.Array) -> pa.Array:
    words = WordTerms()
    return pa.array([list(words.of(t.as_py())) for t in texts], pa.list_(pa.int64()))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents (toxic 0 or 1), picked by a hash of their ids.

    Terms are counted in Spark and ranked by how far their counts in toxic and
    other documents are from chance. Without labels every score is the same.
    """
    picked = (labels.where("toxic is not null").groupBy(F.col(id_column).alias("id"))
              .agg(F.max("toxic").cast("long").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(rows))
    known = [(r.id, r.toxic) for r in picked.collect()]
    if not known:
        return ToxicityModel([], [], np.zeros(0))
    spark = documents.sparkSession
    sample = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(F.broadcast(spark.createDataFrame(known, "id long, toxic long")), "id")
              .select("toxic", terms_of("text").alias("terms")))
    toxic = sum(t for _, t in known) / len(known)
    seen, bad = F.col("seen"), F.col("bad")
    # How much likelier a term's labels are by its own share of toxic documents than by the sample's.
    told = sum(F.when(n > 0, n * F.log(n / (seen * (share or 1.0)))).otherwise(0.0)
               for n, share in ((bad, toxic), (seen - bad, 1 - toxic)))
    terms = [r.term for r in sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.count("*").alias("seen"), F.sum("toxic").alias("bad")).where((F.col("seen") > 2) & (told >= LEAST_TOLD))
             .orderBy(told.desc(), "term").limit(TERMS).collect()]
    kept = F.array_intersect("terms", F.array(*map(F.lit, terms)).cast("array<bigint>"))
    found = sample.select("toxic", kept.alias("terms")).limit(2 * rows).collect()
    return ToxicityModel(terms, [r.terms for r in found], np.array([r.toxic for r in found], dtype=np.float64))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Rows (document, score), one per document; ``document`` holds all columns of the input.

    A null or empty text has no terms and gets the score of the bias alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        slices = [shared.value.score(texts.slice(at, 512).to_pylist()) for at in range(0, len(texts), 512)]
        return pa.array(np.concatenate([np.zeros(0), *slices]))

    return documents.select(F.struct("*").alias("document"), score(F.col(text_column)).alias("score"))
