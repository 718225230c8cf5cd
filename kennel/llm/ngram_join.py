"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Every document becomes its set of n-gram hashes. Documents with equal sets form one class, so
   copies cost nothing further, however many there are.
2. Classes that agree in a band of min-hashes are drawn into one candidate group. The bands are
   chosen so that a pair at the threshold is missed with a chance below MISS, which is less than the
   chance of a clash among the 64-bit hashes of a large corpus; more similar pairs are safer still.
3. Inside a group, documents are found by T-occurrence search: a document linked to x shares at
   least T = threshold * |x| of its n-grams, so it occurs T times in their inverted lists. DivideSkip
   sets the longest lists aside, merges the short ones, and probes the long ones by binary search
   only for documents that can still reach T. The exact similarity decides.
4. Linked classes are joined to components.

Only connections matter, so the search of a group passes over documents that are already connected,
and ends when all are. Large groups are cut into blocks, and every pair of blocks is a task.
The merge counts the concatenated short lists in one vectorised pass instead of keeping a heap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm import words
from kennel.llm.components import connected_components
from kennel.llm.storage import broadcast_if_small, free_name, stored
from kennel.llm.workers import map_batches, map_groups

MISS = 1e-9
BAND_ROWS = 5
# n-grams in one block of a candidate group; a search task holds two blocks.
BLOCK_SHINGLES = 1_000_000
# Weight of the longest list when DivideSkip chooses how many lists to set aside.
SKIP_WEIGHT = 0.01


def bands_for(percent: int) -> int:
    """Bands needed to find a pair of the given similarity but for a chance of MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def band_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Min-hashes of a set under each 32-bit multiplier, folded to one 64-bit hash per band."""
    low = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 4096):
        low = np.minimum(low, (multipliers[:, None] * keys[at:at + 4096]).min(axis=1))
    rows = low.astype(np.uint64).reshape(-1, BAND_ROWS)
    folded = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in rows.T:
        folded = words.mixed(folded * np.uint64(0x9E3779B97F4A7C15) + column)
    return folded.view(np.int64)


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set, 0 if it is empty."""
    if not len(shingles):
        return 0
    both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles)])
    return int(words.mixed(both[:1] ^ words.mixed(both[1:])).view(np.int64)[0])


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    data, ends = words.text_bytes(batch.column("text"))
    hashes, ends = words.word_hashes(data, ends)
    for a, b in zip(ends[:-1], ends[1:]):
        yield words.shingle_hashes(hashes[a:b], length)


def linked_pairs(sets: list[np.ndarray], first: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the sets: pairs with 100 * common >= percent * united.

    With first > 0 only pairs of one set before position `first` and one from there on are sought.
    Enough pairs are returned to connect all that are linked, not all pairs.
    """
    sizes = np.array([len(s) for s in sets])
    index = range(len(sets)) if not first else range(first)
    tokens = np.concatenate([sets[i] for i in index])
    owners = np.repeat(np.fromiter(index, np.int64), sizes[list(index)])
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    heads = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    lists, lengths = tokens[heads], np.diff(np.append(heads, len(tokens)))
    # Lists as one sorted array of (list, document), so that many probes are one binary search.
    postings = np.repeat(np.arange(len(lists)), lengths) * len(sets) + owners
    group = np.arange(len(sets))  # connected so far
    members = {i: [i] for i in range(len(sets))}
    for x in range(first, len(sets)):
        if len(members) == 1:
            return
        mine = np.searchsorted(lists, sets[x])
        mine = mine[mine < len(lists)]
        mine = mine[np.isin(lists[mine], sets[x], assume_unique=True)]
        needed = -(-percent * sizes[x] // 100)
        if len(mine) < needed:
            continue
        mine = mine[np.argsort(lengths[mine], kind="stable")]
        longest = int(lengths[mine[-1]])
        skipped = min(needed - 1, int(needed / (SKIP_WEIGHT * math.log2(longest + 1) + 1)))
        short, long = mine[:len(mine) - skipped], mine[len(mine) - skipped:]
        runs = lengths[short]
        at = np.repeat(heads[short] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        count = np.bincount(owners[at], minlength=len(sets))
        found = np.flatnonzero((count >= max(1, needed - skipped)) & (group != group[x]))
        if not len(found):
            continue
        count = count[found]
        for part in np.array_split(long, max(1, len(long) // 64)):
            probes = part[:, None] * len(sets) + found
            hit = np.searchsorted(postings, probes)
            count = count + (postings[np.minimum(hit, len(postings) - 1)] == probes).sum(axis=0)
        for y in found[100 * count >= percent * (sizes[x] + sizes[found] - count)]:
            if group[x] != group[y]:
                yield int(x), int(y)
                keep, gone = sorted((int(group[x]), int(group[y])), key=lambda g: -len(members[g]))
                group[members[gone]] = keep
                members[keep] += members.pop(gone)


def near_duplicate_groups(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set) and component_id.

    Two documents are linked when 100 * common >= percent * united n-grams of `length` words, A-Z in
    lower case. component_id is the smallest doc_id reachable over links, the document's own
    included. Null, empty and wordless texts have no n-grams and no links. Rows with a null doc_id
    take part, but never name a component; only null ids in reach leave it null. Repeated rows stay.
    Columns other than doc_id and text are ignored; an empty table gives an empty result.
    """
    rng = np.random.default_rng(11)
    multipliers = (rng.integers(0, 2**31, bands_for(percent) * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", words.SMALL_SLICE_BYTES):
                sizes, keys, bands = [], [], []
                for s in _sets(part, length):
                    sizes.append(len(s))
                    keys.append(set_key(s))
                    bands.append(band_hashes(s, multipliers) if len(s) else np.zeros(0, np.int64))
                ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                     pa.ListArray.from_arrays(ends, np.concatenate(bands))], ["doc_id", "n_shingles", "set_key", "bands"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(map_batches(docs, signatures, f"doc_id {kind}, n_shingles bigint, set_key bigint, bands array<bigint>"),
                    "ngram-signatures")
    filled = signed.filter("n_shingles > 0")

    banded = filled.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_key").alias("b"), F.max("set_key").alias("most")).filter("b < most")
    shared = broadcast_if_small(stored(shared.drop("most"), "ngram-bands"))
    candidates = connected_components(banded.join(shared, "band").select(F.col("set_key").alias("a"), "b"))
    links = _search(docs, filled, stored(candidates, "ngram-candidates"), length, percent)

    joined = stored(connected_components(links), "ngram-components")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("least")).join(
        joined, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    classes = stored(classes.select("set_key", "least", "component"), "ngram-classes")
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(named, "component").select(F.col("set_key").alias("class_key"), "component_id")
    return signed.join(classes, (F.col("set_key") == F.col("class_key")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """docs with one row of each near-duplicate group: the one with the smallest doc_id (null first).

    Among rows of that id the one whose text hashes lowest stays, and one only of equal rows. Rows
    without words belong to no group and stay. All columns are kept.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("h"))
    groups = stored(near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), length, percent), "ngram-groups")
    other_id, other_hash = free_name(docs, "other_id"), free_name(docs, "other_hash")
    is_of = docs["doc_id"].eqNullSafe(F.col(other_id)) & (F.xxhash64(docs["text"]) == F.col(other_hash))
    named = lambda df: df.select(F.col("doc_id.doc_id").alias(other_id), F.col("doc_id.h").alias(other_hash))
    gone = stored(named(groups.filter("doc_id <> component_id").select("doc_id").distinct()), "ngram-removed")
    kept = docs.join(broadcast_if_small(gone), is_of, "left_anti")
    repeated = groups.filter("doc_id = component_id and n_shingles > 0").groupBy("doc_id").count().filter("count > 1")
    repeated = stored(named(repeated), "ngram-repeated")
    if repeated.isEmpty():
        return kept
    once = broadcast_if_small(repeated)
    return kept.join(once, is_of, "left_anti").unionByName(
        kept.join(once, is_of, "left_semi").dropDuplicates(["doc_id", "text"]))


def _search(docs: DataFrame, signed: DataFrame, candidates: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) between set keys, found by T-occurrence search inside each candidate group."""
    chosen = signed.groupBy("set_key").agg(F.min("doc_id").alias("chosen_id"), F.max("n_shingles").alias("n")).join(
        candidates, F.col("set_key") == F.col("node")).select("set_key", "chosen_id", "n", "component")
    chosen = stored(chosen, "ngram-chosen")
    parts = chosen.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    chosen = chosen.join(parts, "component").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    chosen = broadcast_if_small(stored(chosen, "ngram-blocks"))
    texts = docs.join(chosen, docs["doc_id"].eqNullSafe(F.col("chosen_id"))).select(
        "set_key", "component", "block", "text",
        F.explode(F.expr("transform(sequence(0, blocks - 1), o -> struct(least(o, block) as low, greatest(o, block) as high))")
                  ).alias("task"))

    def search(group: pa.Table) -> pa.Table:
        task = group.column("task").combine_chunks()
        apart = task.field("low")[0].as_py() != task.field("high")[0].as_py()
        group = group.drop(["task"]).sort_by("block").combine_chunks()
        keys, sets, blocks = [], [], []
        for batch in group.to_batches():
            for part in words.slices(batch, "text", words.SMALL_SLICE_BYTES):
                wanted, block = part.column("set_key").to_pylist(), part.column("block").to_pylist()
                for key, b, s in zip(wanted, block, _sets(part, length)):
                    if set_key(s) == key:  # else another text under the same id
                        keys.append(key)
                        sets.append(s)
                        blocks.append(b)
        first = blocks.index(blocks[-1]) if apart and blocks else 0
        pairs = [] if len(sets) < 2 or apart and not first else list(linked_pairs(sets, first, percent))
        return pa.table({"a": pa.array([keys[x] for x, _ in pairs], pa.int64()),
                         "b": pa.array([keys[y] for _, y in pairs], pa.int64())})

    return map_groups(texts, ["component", "task"], search, "a bigint, b bigint")
