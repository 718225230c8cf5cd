"""The corpus jobs over stored tables: each takes (spark, folder of tables) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm import (
    cotraining, decontamination, infilling, mixing, ngram_join, sharding, source_audit, suffix_dedup, token_blocks,
    toxicity, unit_dedup, vector_dedup, web_archives,
)
from kennel.llm.storage import stored
from kennel.session import work_dir
from kennel.sources.tables import read_table

SHARDS = 40


def _held_out() -> Column:
    """Whether a document's label is kept for judging models: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle; shard counts differ by one at most.

    size is the text's UTF-8 bytes plus 16 (a null text: 16). law names what the shards keep equal.
    """
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = stored(docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                                F.crc32(text).alias("text_crc32")), "shard-sizes")
    placed = sharding.shard_rows(narrow, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    narrow = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                F.xxhash64("text").alias("tie")), "mix-sizes")
    plan = mixing.plan_mix(narrow, F.col("source"), F.col("size"), [F.col("doc_id"), F.col("tie")])
    return plan.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in which a benchmark item recurs, with the item, the place and the similarity."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark")).drop("text_key")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document: 4-word shingles, Jaccard similarity of 85 % or more."""
    return ngram_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"), 4, 85)


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in the token files written of all texts, and a checksum of its ids as read back.

    The tokenizer file defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(spark, "token-files")
    token_blocks.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer, folder)
    return token_blocks.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and the offending spans of every document.

    A fifth of the documents, by a checksum of their id, is held out: their labels are not learnt from.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.filter(~_held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "spans")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with equal labels and a cosine of 0.98 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), 0.98)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line or sentence that belongs to a passage of 100 characters or more made of earlier ones, with its first occurrence."""
    return unit_dedup.repeated_units(read_table(spark, tables_dir, "documents"), sentences=True, min_run=100)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document. A fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = cotraining.train(docs, labels.filter(~_held_out()))
    return cotraining.score(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left when passages of 100 bytes or more that occur earlier are removed."""
    cut = suffix_dedup.without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and kind of every page's record, as read back from WARC archives written of all pages."""
    pages = read_table(spark, tables_dir, "pages")
    folder = work_dir(spark, "web-archives")
    web_archives.write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                                             F.col("html").alias("payload")), folder)
    return web_archives.read_archives(spark, folder, keep_data=False).select(
        F.col("record_id").cast("bigint").alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"), "record_type", F.col("refers_to").cast("bigint"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the word frequencies of each source differ from those of its language's other sources, and in which terms."""
    return source_audit.source_divergence(read_table(spark, tables_dir, "documents"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with checksums of the new and the restored text."""
    made = infilling.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
