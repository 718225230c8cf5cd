"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps. Between
stages the documents are written to the shared folder and read again, so a stage never recomputes
the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm import decontamination, mixing, ngram_join, sharding, toxicity
from kennel.llm.storage import stored
from kennel.sources.tables import read_table

SHARDS = 40
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labels table scores as toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose word n-grams are nearly the same."""
    return ngram_join.one_of_each_group(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which an item of the benchmark table recurs."""
    return decontamination.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of all words."""
    return mixing.mix_documents(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and slot in a reproducible shuffle."""
    return sharding.shard_rows(docs, [F.col("doc_id"), F.xxhash64("text")], SHARDS)


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("mix sources", mix_sources),
    ("shard", shard_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
