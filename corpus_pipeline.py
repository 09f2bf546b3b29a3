"""From raw documents to packed training sequences.

Each stage works on all that the one before kept and returns the columns of
``documents``; the last returns the place of every piece in its sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.llm.bpe import default_tokenizer
from studyload.llm.components import written_again
from studyload.llm.near_duplicates import near_duplicate_groups
from studyload.llm.packing import pack_documents
from studyload.llm.quality import fit_quality, judge_quality
from studyload.llm.repeated_text import remove_repeated_text
from studyload.llm.secret_scan import remove_secrets

# Bytes of a passage that is cut wherever it repeats. Fifty words of ordinary prose are
# longer, though often shorter than 400 bytes.
PASSAGE = 240


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model).where("kept").select("document.*")


def keep_first_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(spark, docs)
    later = groups.where("id <> component").select(F.col("id").alias("doc_id"))
    named = docs.where("doc_id is not null").join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of fifty words or so that occur more than once; documents of which nothing is left go.

    A character that a cut goes through is left out as a whole.
    """
    cleaned = remove_repeated_text(spark, docs, window=PASSAGE).where("n_bytes = 0 or length(kept) > 0")
    text = F.when(F.size("spans") == 0, F.col("document.text")).otherwise(F.col("kept_text"))
    columns = (text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns)
    return with_text(cleaned.select(*columns), F.col("text"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Documents with another text and its length."""
    length = F.length(text).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns({"text": text, "n_chars": length})


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind in brackets."""
    return with_text(remove_secrets(docs), F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return pack_documents(spark, docs, default_tokenizer(), end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_of_group),
    ("repeated passages", cut_repeated_text),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written_again(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
