"""Prepare a text corpus for training: clean, deduplicate, mix and tokenize its documents.

Each stage takes the documents that the one before it has written and decides
by itself which rows and texts go on. Run all of them with ``run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kmerflow.config import job_dir, table
from kmerflow.llm import bpe, mixing, near_dedup, passages, queries, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic by a model of the folder's labels."""
    return toxicity.without_toxic(docs, queries.toxicity_model(docs, table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that stand in several places."""
    return passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    ids = {"ids": ("array<int>", lambda e: e.ids)}
    return bpe.encode_texts(docs, queries.tokenizer_path(), derive=queries.TOKEN_COLUMNS | ids)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates),
          ("repeated_passages", cut_repeated_passages), ("source_mix", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the folder's documents through all stages; each result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    out = job_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
