"""Removing lines or sentences that occur before, anywhere in the corpus.

Units are normalised (lower case, single blanks) and hashed to 128 bits. The earliest occurrence of
each digest, by doc_id and then by place, stays; all later ones are repeats. Digests are grouped by
partial aggregation, so a unit found in most documents is no heavier than any other.

Short units such as "Yes." recur by nature. With min_run, repeats count only where they stand in a row
of at least so many characters without anything new between them, as copied passages do.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.llm import words
from kennel.llm.storage import broadcast_if_small, stored
from kennel.llm.workers import map_batches

# A sentence ends at a blank behind a full stop, exclamation or question mark, or right behind an ideographic one.
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"


def repeated_units(docs: DataFrame, separator: str = "\n", min_words: int = 1, sentences: bool = False,
                   min_run: int = 0) -> DataFrame:
    """One row per repeated unit: doc_id, start and end (characters, end excluded), first_doc_id, first_start.

    Units are lines; with another separator, such as a blank line, paragraphs; with `sentences` they are
    also cut at sentence ends. With min_words, units of fewer words are passed over; text without blanks
    between words, as in Chinese, counts as one word. With min_run, only repeats in an unbroken run of
    repeats of that many characters are given. Null and empty texts have no units, and neither has a
    blank line. A null doc_id ranks first; of two texts under one doc_id, the one that hashes lower. Rows
    that repeat a doc_id and text count as one occurrence. Columns other than doc_id and text are ignored.
    """
    return _repeats(docs, separator, min_words, sentences, min_run).drop("text_key")


def _repeats(docs: DataFrame, separator: str, min_words: int, sentences: bool, min_run: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    cuts = re.compile(re.escape(separator) + ("|" + SENTENCE_END if sentences else ""))

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                owner, starts, ends, places, high, low = [], [], [], [], [], []
                for k, text in enumerate(part.column("text").fill_null("").to_pylist()):
                    at = place = 0
                    bounds = [m.span() for m in cuts.finditer(text)] + [(len(text), len(text))]
                    for end, after in bounds:
                        own = text[at:end].lower().split()
                        if len(own) >= max(1, min_words):
                            digest = hashlib.blake2b(" ".join(own).encode("utf-8", "surrogatepass"), digest_size=16).digest()
                            owner.append(k)
                            starts.append(at)
                            ends.append(end)
                            places.append(place)
                            high.append(int.from_bytes(digest[:8], "little", signed=True))
                            low.append(int.from_bytes(digest[8:], "little", signed=True))
                            place += 1
                        at = after
                rows = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("text_key").take(rows),
                     *(pa.array(column, pa.int64()) for column in (starts, ends, places, high, low))],
                    ["doc_id", "text_key", "start", "end", "place", "high", "low"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = stored(map_batches(texts, units, f"doc_id {kind}, text_key bigint, start bigint, end bigint, place bigint, high bigint, low bigint"),
                   "unit-digests")
    rank = F.struct("doc_id", "text_key", "start")
    first = found.groupBy("high", "low").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).filter("first < last").drop("last")
    repeats = (found.join(broadcast_if_small(stored(first, "unit-firsts")), ["high", "low"]).filter(rank > F.col("first"))
               .select("doc_id", "text_key", "start", "end", F.col("first.doc_id").alias("first_doc_id"),
                       F.col("first.start").alias("first_start"), "place").distinct())
    if min_run:
        of_text = Window.partitionBy("doc_id", "text_key")
        repeats = repeats.withColumn("run", F.col("place") - F.row_number().over(of_text.orderBy("place")))
        of_run = Window.partitionBy("doc_id", "text_key", "run")
        repeats = repeats.withColumn("size", F.max("end").over(of_run) - F.min("start").over(of_run)).filter(
            F.col("size") >= min_run).drop("run", "size")
    return repeats.drop("place")


def without_repeated_units(docs: DataFrame, separator: str = "\n", min_words: int = 1, sentences: bool = False,
                           min_run: int = 0) -> DataFrame:
    """docs with repeated units cut from `text`, and `removed`: the original start and end of each cut.

    All other columns stay, under any names; one named removed is replaced. See repeated_units for the rest.
    """
    cuts = _repeats(docs, separator, min_words, sentences, min_run).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))
    cuts = cuts.select(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), "removed")
    columns = [c for c in docs.columns if c.lower() != "removed"]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"))
    joined = rows.join(cuts, F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("row.text") == F.col("cut_key")), "left")
    kept = F.expr("""array_join(transform(sequence(0, size(removed)), i -> substring(row.text,
        cast(if(i = 0, 0, removed[greatest(i - 1, 0)].end) + 1 as int),
        cast(if(i = size(removed), length(row.text), removed[least(i, size(removed) - 1)].start)
             - if(i = 0, 0, removed[greatest(i - 1, 0)].end) as int))), '')""")
    text = F.when(F.col("removed").isNotNull(), kept).otherwise(F.col("row.text"))
    return joined.select(*[(text if c.lower() == "text" else F.col(f"row.`{c}`")).alias(c) for c in columns], "removed")
