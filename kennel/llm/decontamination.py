"""Finding benchmark items inside documents, with DataFrame functions only.

An item leaks into a document when some stretch of the document as long as the item is nearly
equal to it: the weighted Jaccard similarity of their word shingles reaches the threshold. Weights
are counts, so a shingle that occurs twice counts twice.

1. A stretch that similar shares a shingle with the item, so each shared shingle proposes one
   item-sized window: the one that lines the two occurrences up. All other windows are ruled out.
2. Each window gets a 64-bit SimHash. Fingerprints within RADIUS bits agree up to RADIUS div BLOCKS
   bits in at least one of BLOCKS blocks, so items are listed under every block value that close,
   and a window meets every item of its length within the radius by plain equality.
3. The weighted similarity of each remaining pair is computed exactly.

At similarity 0.8 two fingerprints differ in about 10 of 64 bits, with a standard deviation of 3;
the radius of 23 lies more than four deviations above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.llm.storage import broadcast_if_small, free_name, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8
BLOCK_BITS = 8

_WORD = r"[\p{L}\p{M}\p{N}]+"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-cased words of a text, in order; empty for null."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles_of(words: str, length: int) -> Column:
    """Hashes of every run of `length` words, in order; empty when there are fewer words."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(length))
    return F.expr(f"if(size({words}) < {length}, array(), "
                  f"transform(sequence(0, size({words}) - {length}), i -> xxhash64({run})))").cast("array<bigint>")


def simhash(shingles: str) -> Column:
    """Each bit is the majority of that bit over the shingles."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(2 * aggregate({shingles}, 0, "
        f"(n, h) -> n + cast(shiftright(h, b) & 1L as int)) > size({shingles}), shiftleft(1L, b), 0L))")


def weighted_similarity(a: str, b: str) -> Column:
    """Sum of the smaller counts over the sum of the larger counts, over all shingles."""
    common = (f"aggregate(array_distinct({a}), 0, (n, x) -> n + "
              f"least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))")
    return F.expr(f"{common} / (size({a}) + size({b}) - {common})")


def _block(fingerprint: str, k: int) -> str:
    return f"cast(shiftrightunsigned({fingerprint}, {k * BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}L as int)"


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of document and benchmark item, where the item recurs in the document.

    docs needs doc_id and text, benchmark item_id and text; other columns are ignored. Returns
    doc_id, text_key (a hash of the document's text), item_id, first_word and n_words of the most
    similar window, and its similarity. Null or wordless texts on either side match nothing. An item
    of fewer than SHINGLE_WORDS words counts as a single shingle. A document shorter than an item
    is compared as a whole. Repeated rows are reported once.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).filter("size(words) > 0").distinct()
    items = stored(items.withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS))), "benchmark-items")
    found = None
    for length in sorted(r[0] for r in items.select("length").distinct().collect()):  # at most SHINGLE_WORDS values
        pairs = _leaks_by_shingles(docs, items.filter(F.col("length") == length), length, similarity)
        found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        found = docs.select("doc_id", F.xxhash64("text").alias("text_key")).limit(0).crossJoin(
            benchmark.select("item_id").limit(0)).selectExpr(
            "doc_id", "text_key", "item_id", "struct(0D as similarity, 0 as first_word, 0 as n_words) as best")
    best = found.groupBy("doc_id", "text_key", "item_id").agg(F.max("best").alias("best"))
    return best.select("doc_id", "text_key", "item_id", "best.first_word", "best.n_words", "best.similarity")


def _leaks_by_shingles(docs: DataFrame, items: DataFrame, length: int, similarity: float) -> DataFrame:
    items = items.select("item_id", F.size("words").alias("n_words"), shingles_of("words", length).alias("item_shingles"))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_hashes(F.col("text")).alias("words"))

    places = stored(items.select("n_words", F.posexplode("item_shingles").alias("item_place", "shingle")).distinct(),
                    "benchmark-shingles")
    shared = (hashed.select("doc_id", "text_key", F.size("words").alias("doc_words"),
                            F.posexplode(shingles_of("words", length)).alias("place", "shingle"))
              .join(broadcast_if_small(places), "shingle"))
    # Windows reach over neither end of the document.
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("item_place"), F.col("doc_words") - F.col("n_words")))
    windows = stored(shared.select("doc_id", "text_key", start.alias("first_word"), "n_words").distinct(), "leak-windows")

    wanted = stored(windows.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("windows")), "leak-documents")
    mine = wanted.withColumnsRenamed({"doc_id": "wanted_id", "text_key": "wanted_key"})
    texts = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
             .join(broadcast_if_small(mine, F.size("windows")), F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_key") == F.col("wanted_key")))
             .select("doc_id", "text_key", "windows", word_hashes(F.col("text")).alias("words")))
    cut = texts.withColumn("shingles", shingles_of("words", length)).select(
        "doc_id", "text_key", "shingles", F.explode("windows").alias("w")).select(
        "doc_id", "text_key", "w.first_word", "w.n_words",
        F.expr(f"slice(shingles, w.first_word + 1, w.n_words - {length - 1})").alias("window_shingles"))
    # Text that repeats itself has many equal windows in a document; the last one stands for all.
    cut = cut.groupBy("doc_id", "text_key", "n_words", "window_shingles").agg(F.max("first_word").alias("first_word"))
    cut = stored(cut.withColumn("print", simhash("window_shingles")), "leak-prints")

    near = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= RADIUS // BLOCKS]
    item_blocks = items.withColumn("item_print", simhash("item_shingles")).select(
        "*", F.explode(F.expr("array(" + ", ".join(
            f"named_struct('block', {k}, 'value', {_block('item_print', k)})" for k in range(BLOCKS)) + ")")).alias("b"))
    listed = stored(item_blocks.select("item_id", "n_words", "item_shingles", "item_print", "b.block",
                                       F.explode(F.array(*[F.lit(m) for m in near])).alias("mask"), "b.value")
                    .withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask"), "benchmark-blocks")
    window_blocks = cut.select("*", F.explode(F.expr("array(" + ", ".join(
        f"named_struct('block', {k}, 'value', {_block('print', k)})" for k in range(BLOCKS)) + ")")).alias("b")).select(
        "doc_id", "text_key", "first_word", "n_words", "window_shingles", "print", "b.block", "b.value")
    # A pair that meets in several blocks is kept in the first of them only.
    first_block = " ".join(f"when bit_count({_block('apart', k)}) <= {RADIUS // BLOCKS} then {k}" for k in range(BLOCKS))
    pairs = (window_blocks.join(listed, ["n_words", "block", "value"])
             .withColumn("apart", F.col("print").bitwiseXOR(F.col("item_print")))
             .filter(F.bit_count("apart") <= RADIUS).filter(f"block = case {first_block} end")
             .withColumn("similarity", weighted_similarity("window_shingles", "item_shingles")))
    return pairs.filter(F.col("similarity") >= similarity).select(
        "doc_id", "text_key", "item_id", F.struct("similarity", "first_word", "n_words").alias("best"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, min_words: int = SHINGLE_WORDS) -> DataFrame:
    """docs without the rows in which a benchmark item recurs; all columns and other rows are kept.

    Items of fewer than min_words words, such as "yes", recur everywhere by chance and remove nothing.
    """
    leak_id, leak_key = free_name(docs, "leak_id"), free_name(docs, "leak_key")
    telling = benchmark.filter(F.size(word_hashes(F.col("text"))) >= min_words)
    leaks = stored(find_leaks(docs, telling, similarity).select(
        F.col("doc_id").alias(leak_id), F.col("text_key").alias(leak_key)).distinct(), "leaking-documents")
    return docs.join(broadcast_if_small(leaks), docs["doc_id"].eqNullSafe(F.col(leak_id))
                     & (F.xxhash64(docs["text"]) == F.col(leak_key)), "left_anti")
