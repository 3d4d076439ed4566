"""Prepares ``documents`` for training: filters, replaces private data and packs into sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept. Its
result is written before the next one starts, so each can be looked at, and a lost executor never
costs more than the stage that runs. Further tables, such as labels, are read from ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.decontamination import remove_leaks
from tidewatch.llm.jaccard import drop_near_duplicates
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.private_data import replace_private_data, surrogate_key
from tidewatch.llm.toxicity import learn_toxicity, score_toxicity
from tidewatch.session import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of ``labels`` doesn't find toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without an item of ``benchmark`` in them."""
    return remove_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return replace_private_data(docs, surrogate_key(spark))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_copies), ("decontamination", drop_benchmark_leaks),
          ("private_data", hide_private_data), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one makes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), f"pipeline/{name}")
    return docs
