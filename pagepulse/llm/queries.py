"""Each operator applied to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    line_dedup,
    minhash,
    packing,
    passages,
    quality,
    resampling,
    sharding,
    token_counts,
    vector_dedup,
    warc,
)
from pagepulse.llm.storage import scratch_folder, share_package


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, which every worker can read."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether they are more than 512."""
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.json"), limit=512)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashes of each document's token ids and of the text they decode to."""
    coded = bpe.encode_and_decode(_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.json"), capacity=2048)


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of identical texts, of which the largest id stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and read the archives back."""
    path = scratch_folder(spark, "archives")
    warc.write_archives(_table(spark, sf_dir, "pages"), path)
    return warc.read_archives(spark, path)


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and after dropping those that recur across documents, with the kept text's hash."""
    kept = line_dedup.drop_recurring_lines(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents dealt to forty shards of near equal bytes, with their places in the shards."""
    return sharding.shard_documents(_table(spark, sf_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents by a model of the labelled ones outside a held-out fifth."""
    docs = _table(spark, sf_dir, "documents")
    scored = docs.select(
        "doc_id",
        quality.is_held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_scorer(docs, _table(spark, sf_dir, "labels")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies, of which the smallest id stays."""
    return minhash.near_duplicates(_table(spark, sf_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's links to similar ones and its group, of which the smallest id stays."""
    return vector_dedup.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source's documents in every order, alone and after each other."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    return filter_audit.audit_filters(docs, labels, filter_audit.document_filters(F.col("text")))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents with 20 words or more, drawn for their likeness to the benchmark texts."""
    return resampling.importance_sample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words before and after removing passages of 35 words or more that occur twice, with the kept text's hash."""
    cut = passages.drop_repeated_passages(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
