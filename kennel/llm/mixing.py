"""Mixing document sources to target weights by systematic sampling.

Every source has a target number of words. All its documents then have the same expected number
of copies, target / source words. The documents of a source are lined up by size, their expected
copies are summed along the line from one random offset, and a document is emitted once for each
integer boundary that its step crosses. Long documents are sampled first, and the expected copies
of shorter ones make up for what these took too much or too little, so that the words taken
differ from the target by about one short document.

Sources are lined up by one distributed sort, never gathered, so a source may hold most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.llm.storage import stored
from kennel.operators.keys import assign_sequence

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Documents above 1/16, 1/64 and 1/256 of their source's words form size classes of their own.
SIZE_CLASSES = (16, 64, 256)


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but blanks, tabs and line breaks. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to a table with one row per source and its `source_size`.

    Sources take the weights in turn, in code-point order with the null source last, and share the
    total size by them. No target exceeds max_repeats times its source's size; what a capped
    source leaves is shared again among the others by weight, until none is above its cap.
    """
    ranked = assign_sequence(sources, [F.col("source").asc_nulls_last()], "source_rank", 0, name="source-ranks")
    turn = (F.col("source_rank") % len(weights) + 1).cast("int")
    ranked = ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total, weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    share, capped = (total or 0) / (weight or 1.0), -1
    while True:
        # One small aggregate per pass; each pass caps at least one more source or is the last.
        above = cap < F.col("weight") * F.lit(share)
        held, free, now = ranked.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight"))),
                                     F.count(F.when(above, 1))).first()
        if now == capped or not free:
            break
        share, capped = ((total or 0) - (held or 0.0)) / free, now
    return ranked.withColumn("target", F.least(cap, F.col("weight") * F.lit(share))).drop("source_rank", "weight")


def plan_mix(docs: DataFrame, source: Column, size: Column, tie: list[Column], weights: tuple[float, ...] = WEIGHTS,
             max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each row: columns row (all of docs), size, source_size, target, copies.

    `tie` orders rows of one source and size, so that reruns agree. Rows of size 0 take part but add
    no words. An empty table gives an empty plan; columns of docs may have any names.
    """
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), source.alias("source"),
                         size.alias("size"), *[t.alias(f"tie{i}") for i, t in enumerate(tie)])
    order = [F.col("source").asc_nulls_last(), F.col("size"), *[F.col(f"tie{i}") for i in range(len(tie))]]
    lined = assign_sequence(packed, order, "place", 0, name="mix-line")
    sources = stored(lined.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first_place")),
                     "mix-sources")
    targets = source_targets(sources, weights, max_repeats)
    # An offset in [0, 1) with 16 binary digits, so that whole rates add up without rounding.
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(65536)) / F.lit(65536.0)
    state = targets.withColumn("offset", offset).withColumnsRenamed({"source": "source_name"}).withColumns(
        {"left_target": F.col("target"), "left_size": F.col("source_size").cast("double")})

    # Whole documents are taken, so a few long ones can miss the target by much. The line is
    # therefore sampled from its long end in classes; each class makes up for the one before.
    by_class = F.lit(len(SIZE_CLASSES))
    for k in reversed(range(len(SIZE_CLASSES))):
        by_class = F.when(F.col("size") * SIZE_CLASSES[k] > F.col("source_size"), F.lit(k)).otherwise(by_class)
    step = F.col("place") - F.col("first_place")
    passed = lambda steps, rate: F.floor(F.col("offset") + steps * rate)
    plan = None
    for k in range(len(SIZE_CLASSES) + 1):
        rate = F.when(F.col("left_size") > 0, F.least(F.greatest(F.col("left_target") / F.col("left_size"), F.lit(0.0)),
                                                      F.lit(float(max_repeats)))).otherwise(F.lit(0.0))
        state = stored(state.withColumn(f"rate{k}", rate), "mix-rates")
        rates = F.array(*[F.col(f"rate{i}") for i in range(k + 1)])
        joined = lined.join(state, F.col("source").eqNullSafe(F.col("source_name"))).withColumn("class", by_class)
        joined = joined.filter(F.col("class") <= k).withColumn("rate", F.element_at(rates, F.col("class") + 1))
        plan = joined.withColumn("copies", passed(step + 1, F.col("rate")) - passed(step, F.col("rate")))
        if k < len(SIZE_CLASSES):
            done = plan.groupBy(F.col("source_name").alias("done_name")).agg(
                F.sum(F.col("size") * F.col("copies")).alias("took"), F.sum("size").alias("passed_size"))
            state = state.join(done, F.col("source_name").eqNullSafe(F.col("done_name")), "left").withColumns({
                "left_target": F.col("target") - F.coalesce("took", F.lit(0)),
                "left_size": (F.col("source_size") - F.coalesce("passed_size", F.lit(0))).cast("double"),
            }).drop("done_name", "took", "passed_size")
    return plan.select("row", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of docs (columns doc_id, text, source and any others), repeated or left out."""
    plan = plan_mix(docs, F.col("source"), word_count(F.col("text")), [F.col("doc_id"), F.xxhash64("text")],
                    weights, max_repeats, seed)
    taken = plan.filter(F.col("copies") > 0).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
