"""The corpus operators applied to the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyload.llm import personal_data, secret_scan
from studyload.llm.bpe import default_tokenizer
from studyload.llm.components import written_again
from studyload.llm.encoding import encode_documents
from studyload.llm.histogram_packing import pack_tokens
from studyload.llm.near_duplicates import near_duplicate_groups
from studyload.llm.packing import pack_documents
from studyload.llm.personal_data import fit_personal_data, scan_personal_data
from studyload.llm.quality import fit_quality, judge_quality
from studyload.llm.repeated_text import remove_repeated_text
from studyload.llm.secret_scan import scan_secrets
from studyload.llm.spans import count_of, written
from studyload.llm.token_alignment import align_documents, aligner, score_links
from studyload.llm.token_files import read_token_files, with_checksum, write_token_files
from studyload.llm.toxicity import fit_toxicity, score_toxicity
from studyload.llm.vector_codes import code_vectors
from studyload.llm.vector_duplicates import vector_links
from studyload.session import scratch_dir

# Labels whose sums are sent to every task; more are joined by shuffling.
BROADCAST_LABELS = 100_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    rows = encode_documents(read(spark, folder, "documents"), default_tokenizer())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold of each."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, default_tokenizer(), end_id=2)
    return with_checksum(read_token_files(spark, path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return pack_documents(spark, read(spark, folder, "documents"), default_tokenizer(), end_id=1)


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in full sequences of 2048 byte-level tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_tokens(spark, read(spark, folder, "documents"), tokenizer, end_id=1)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and in the whole corpus."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_documents(read(spark, folder, "documents"), *files)
    scored = score_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"), len(aligner(*files).b_names))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    documents = read(spark, folder, "documents")
    judged = judge_quality(documents, fit_quality(documents, read(spark, folder, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("document.doc_id", *(f"counts.{c}" for c in counts), "base_failed", "kept", "oddness")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out of learning."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents, model).select("document.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    spans = F.col("spans")
    return scan_secrets(read(spark, folder, "documents")).select(
        "document.doc_id", *(count_of(spans, k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS),
        F.sha2(written(spans, secret_scan.BASE_KINDS), 256).alias("base_sha256"), written(spans).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by strict pattern, a digest of their spans, and all spans."""
    documents, spans = read(spark, folder, "documents"), F.col("spans")
    return scan_personal_data(documents, fit_personal_data(documents)).select(
        "document.doc_id", *(count_of(spans, k).alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        F.sha2(written(spans, personal_data.BASE_KINDS), 256).alias("base_sha256"), written(spans).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; the first of each group is kept."""
    groups = near_duplicate_groups(spark, read(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all vectors; the first of each component is kept."""
    links = vector_links(spark, read(spark, folder, "embeddings"))
    return links.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all vectors, what they lose of each vector and of each label's vectors."""
    rows, books = code_vectors(spark, read(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    rows = written_again(spark, rows, "codes")
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, rows["label"].eqNullSafe(labels["label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    cleaned = remove_repeated_text(spark, read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return cleaned.select("document.doc_id", "n_bytes", removed.alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
