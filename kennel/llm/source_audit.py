"""How far the sources of a language differ in their words.

Only terms found in enough documents of a language are compared. Terms are counted in groups of some
thousand documents first, so that a term takes one row per group and source instead of one per document.

Frequencies are smoothed and scaled to integers, and all arithmetic is on integers, so results do
not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennel.llm import words
from kennel.llm.storage import broadcast_if_small, stored
from kennel.llm.workers import map_batches, map_groups
from kennel.operators.keys import assign_sequence

SCALE = 1_000_000_000
# Frequencies compared in one task: terms of a block times sources of the language.
BLOCK_CELLS = 1 << 17
# Bytes of text whose terms are counted together.
GROUP_BYTES = 1 << 24
# The bytes of terms, with A-Z lower-cased, and 0 for all others. Those from 128 belong to characters beyond ASCII.
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def term_counts(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Terms of groups of documents: lang, source, term, n (occurrences), n_docs (documents that have it).

    A term is a longest run of ASCII letters and characters beyond ASCII, with A-Z lower-cased. Nulls are
    empty texts. A term has one row for each source of a language in each group.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", group_bytes):
                data, ends = words.text_bytes(part.column("text"))
                letters = _LETTER[data]
                found, upto = words.runs(letters, letters > 0, ends, pa.binary())
                found = found.dictionary_encode()
                size = max(len(found.dictionary), 1)
                pairs = np.repeat(np.arange(part.num_rows) * size, np.diff(upto))
                pairs += found.indices.to_numpy()
                pairs, n = np.unique(pairs, return_counts=True)
                doc, term = np.divmod(pairs, size)
                # Documents of one language and source share the number of the first of them.
                places = pa.table({"lang": part.column("lang"), "source": part.column("source"), "row": np.arange(part.num_rows)})
                first = places.group_by(["lang", "source"], use_threads=False).aggregate([("row", "min")])
                own = places.join(first, ["lang", "source"], use_threads=False).sort_by("row").column("row_min").to_numpy()
                total = pa.table({"row": own[doc], "term": term, "n": n}).group_by(["row", "term"], use_threads=False).aggregate(
                    [("n", "sum"), ("n", "count")]).combine_chunks()
                for rows in total.to_batches():
                    yield pa.RecordBatch.from_arrays(
                        [part.column("lang").take(rows.column("row")), part.column("source").take(rows.column("row")),
                         found.dictionary.take(rows.column("term")), rows.column("n_sum"), rows.column("n_count")],
                        ["lang", "source", "term", "n", "n_docs"])

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return map_batches(texts, counted, "lang string, source string, term binary, n bigint, n_docs bigint")


def frequent_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """lang and term of all terms in at least min_docs documents of the language."""
    return counts.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= min_docs).drop("n_docs")


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * n_terms)), exact for counts of any size."""
    wide = lambda c: c.cast("decimal(28,0)")
    part = F.call_function("div", wide(count + 2) * F.lit(SCALE).cast("decimal(10,0)"), wide(total + 2 * n_terms))
    return (F.lit(1) + part).cast("bigint")


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How each source of a language differs from the others, and in which terms: lang, source, part, item, value, rank.

    docs has text, lang and source; nulls count as empty texts, and every row as a document. A
    term's frequency p in a source is smoothed by 2 occurrences and scaled by SCALE; two frequencies
    p and q differ by (p - q)^2 / (p + q), rounded down. Part `pair` gives for every other source of the
    language (item) the sum over all frequent terms. Part `term` gives the top_terms terms that the source
    uses more than its language does. Ranks start at 1 for the largest value; ties go by item. A source
    without frequent terms has pairs, and a language without any has pairs of value 0. An empty table gives an
    empty result; other columns are ignored.
    """
    found = stored(term_counts(docs), "term-counts")
    # Terms are numbered in their order, so that counts and ranks work on numbers instead of texts.
    kept = stored(assign_sequence(frequent_terms(found, min_docs), [F.col("lang"), F.col("term")], "term_id", name="term-ids"),
                  "frequent-terms")
    counts = stored(found.join(broadcast_if_small(kept), ["lang", "term"])
                    .groupBy("lang", "source", "term_id").agg(F.sum("n").alias("n")), "source-terms")
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    of_lang = groups.groupBy("lang").agg(F.count("*").alias("n_sources")).join(
        kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").fillna(0, ["n_terms"])
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(groups.join(of_lang, "lang").join(totals, ["lang", "source"], "left").fillna(0, ["total"]), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("n_terms")))

    overall = counts.groupBy("lang", "term_id").agg(F.sum("n").alias("lang_n"))
    lang_total = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    above = (shares.join(overall, ["lang", "term_id"]).join(lang_total, "lang")
             .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))).filter("p > q")
             .select("lang", "source", "term_id", _gap(F.col("p"), F.col("q")).alias("value")))
    by_value = lambda item: Window.partitionBy("lang", "source").orderBy(F.desc("value"), item)
    above = above.withColumn("rank", F.row_number().over(by_value("term_id"))).filter(F.col("rank") <= top_terms)
    terms = above.join(kept.select("term_id", "term"), "term_id").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source <> item")
    pairs = pairs.join(_pair_gaps(shares, groups), ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(by_value("item"))).unionByName(terms)


def _pair_gaps(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item, value: the gap of two sources of a language, summed over its frequent terms.

    Terms are dealt into blocks. For each block, every source also sends a row without a term,
    with the frequency that it has where it lacks a term.
    """
    blocks = F.ceil(F.col("n_terms") * F.col("n_sources") / F.lit(BLOCK_CELLS)).cast("int")
    absent = groups.filter("n_terms > 0").select(
        "lang", "source", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(None).cast("bigint").alias("term_id"),
        _share(F.lit(0), F.col("total"), F.col("n_terms")).alias("p"))
    present = shares.select("lang", "source", F.pmod(F.xxhash64("term_id"), blocks).cast("int").alias("block"), "term_id", "p")

    def compared(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0].as_py()
        sources = table.column("source").combine_chunks().dictionary_encode()
        terms = table.column("term_id").combine_chunks().dictionary_encode()
        row, column = sources.indices.to_numpy(), terms.indices.to_numpy(zero_copy_only=False)
        p, lacks = table.column("p").to_numpy(), table.column("term_id").is_null().to_numpy()
        names, n_terms = sources.dictionary, len(terms.dictionary)
        share = np.zeros((len(names), n_terms), np.int64)
        share[row[lacks]] = p[lacks][:, None]
        share[row[~lacks], column[~lacks].astype(np.int64)] = p[~lacks]
        value = np.array([((share - own) ** 2 // (share + own)).sum(axis=1) for own in share])
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)),
                         "item": names.take(pa.array(b)), "value": pa.array(value[a, b], pa.int64())})

    gaps = map_groups(present.unionByName(absent), ["lang", "block"], compared, "lang string, source string, item string, value bigint")
    return gaps.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
