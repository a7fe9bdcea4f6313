"""The corpus operators with production parameters over the tables of one folder.

Each query takes (spark, folder) with one `<table>.parquet` per input, applies one operator to the
whole table, and turns its output into compact columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (
    byte_bpe, byte_cnn, exact_copies, fertility, filter_audit, jaccard_join, language_id, packing, periodic_runs, repeats,
    secrets, topk_search,
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bucket(modulus: int) -> Column:
    """The fold of a document: a checksum of its id's decimal text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors by integer inner product for every 50th vector, against all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    value = F.col("embedding")
    whole = value.isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    vectors = vectors.filter(whole).select("vec_id", F.transform(value, lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk_search.top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = _bucket(4) == 2
    model = language_id.learn_languages(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.predict_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document: counts and checksum of the fixed patterns, and all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    spans = secrets.secret_spans("text", secrets.learn_formats(documents))
    found = documents.select("doc_id", spans.alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] != "format")

    def joined(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, one row per piece."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality probability of every document, learned from two thirds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(_bucket(3) != 1)
    network = byte_cnn.learn_quality(documents, labels)
    scored = documents.select("doc_id", (_bucket(3) == 1).alias("held_out"), byte_cnn.quality_score("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    documents, ranks = spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = documents.select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode("ids", ranks).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts, tokeniser fertility and the verdict for every document."""
    return fertility.judge(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one holds."""
    cut = repeats.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 80 % common 5-word shingles."""
    return jaccard_join.similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Per document: number of periodic runs, the longest of them, and checksums of all runs and of the collapsed text."""
    found = documents.select("doc_id", periodic_runs.collapse_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Removals of five document filters in every order, per language, with each filter's Shapley value."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return filter_audit.audit_orders(filter_audit.failure_counts(documents, labels))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents and the one of each group that stays."""
    return exact_copies.mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
