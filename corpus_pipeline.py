"""From raw documents to packed training sequences: each stage works on what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.line_dedup import drop_recurring_lines
from pagepulse.llm.minhash import near_duplicates
from pagepulse.llm.packing import pack_documents
from pagepulse.llm.quality import KEEP_SCORE, quality_scorer
from pagepulse.llm.storage import share_package, small_side, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are scored like others."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(quality_scorer(docs, labels) >= KEEP_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; every row stays, with its other columns as they are but n_chars."""
    cut = drop_recurring_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    columns = {name: F.col("row")[name] for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(columns["n_chars"])
    return cut.select(*[column.alias(name) for name, column in columns.items()])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of each group of near duplicates.

    Rows that repeat the id of the one that stays are rows of one document, and stay too.
    """
    dropped = stored(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-copies")
    return docs.join(small_side(dropped, 40), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored before the next reads it."""
    share_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
