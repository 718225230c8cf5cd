"""Removing passages that occur before, byte by byte, with a growing family of sparse suffix arrays.

A byte goes if it lies in a string of LENGTH bytes that also starts earlier: in a document of smaller
doc_id, or earlier in its own. Only the first LENGTH bytes of a suffix matter, so suffix arrays are
kept in the order of a 64-bit fingerprint of these; equal strings are neighbours in any such order.

Documents are lined up by doc_id and cut into batches. Strings that recur within a batch are found
there. Across batches, two passes keep the arrays small:

1. Every string has an anchor, the least fingerprint among the shorter strings inside it, so equal
   strings have equal anchors. Neighbouring strings mostly share theirs and form a stretch. A batch
   sends one entry per anchor: the anchor and the fingerprint of its stretch. If an earlier batch has
   the same stretch, all its strings recur; if no other batch has the anchor, none does.
2. Where an anchor has different stretches, as at the ends of a copied passage, the strings themselves
   are compared.

In each pass arrays are split by fingerprint range, so that every range is a task of its own. A task
takes the batches in turn: the new array is scanned against the arrays of earlier batches, matches are
noted, and the new array joins the family. Two arrays of about equal size merge into one, so the
family has logarithmically many. A passage found in most documents weighs as much as there are
batches, not documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm import words
from kennel.llm.storage import stored
from kennel.llm.workers import map_batches, map_groups
from kennel.operators.keys import range_partitions

LENGTH = 100
# Bytes of text whose anchors, and whose strings, one task holds.
ANCHOR_RANGE_BYTES = 1 << 25
STRING_RANGE_BYTES = 1 << 23
# Findings of up to so many bytes are broadcast to the batches; more are joined by a shuffle.
BROADCAST_BYTES = 1 << 26
# What is known of the strings at an anchor.
NEW, EARLIER, MIXED = 0, 1, 2


class BatchStrings:
    """All strings of `length` bytes within the texts of one batch: their starts, fingerprints and anchors.

    anchors are the distinct ones, sorted; anchor_of gives each string's place among them; stretches has
    the fingerprint of each anchor's stretch, or 0 if the batch has different stretches for it; recurs
    says whether equal strings can have it: in several stretches, or in one where its least value comes
    again, as in text that repeats with a short period.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        self._parts = words.Substrings(data)
        self.length = length
        long = np.maximum(np.diff(ends) - length + 1, 0)  # strings in each text
        self.starts = np.arange(long.sum()) + np.repeat(ends[:-1] - np.cumsum(long) + long, long)

    def prints(self, which: np.ndarray) -> np.ndarray:
        return self._parts.hashes(self.starts[which], self.starts[which] + self.length)

    def first_of_equals(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the given strings, the distinct fingerprints, sorted, and the first string of each."""
        prints, first = np.unique(self.prints(which), return_index=True)
        return prints, which[first]

    def find_anchors(self) -> None:
        if not len(self.starts):
            self.anchors = self.stretches = np.zeros(0, np.uint64)
            self.anchor_of, self.recurs = np.zeros(0, np.int64), np.zeros(0, bool)
            return
        short = -(-self.length // 2)
        sums = self._parts.sums
        least = values = (sums[short:] - sums[:-short]) * self._parts.back[:-short]
        span, window = 1, self.length - short + 1
        while span < window:
            step = min(span, window - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        least, values = least[self.starts], values[self.starts]
        first = np.ones(len(least), bool)
        first[1:] = (least[1:] != least[:-1]) | (np.diff(self.starts) != 1)
        begins = np.flatnonzero(first)
        lasts = np.append(begins[1:], len(least)) - 1
        stretch = self._parts.hashes(self.starts[begins], self.starts[lasts] + self.length) | np.uint64(1)
        # Least values are small; scrambled again, they spread evenly over the ranges.
        self.anchors, anchor = np.unique(words.mixed(least[begins]), return_inverse=True)
        self.anchor_of = np.repeat(anchor, lasts - begins + 1)
        self.recurs = np.bincount(anchor) > 1
        # A string that begins with the least value leaves it behind; if the next one has it still, it came again.
        self.recurs[self.anchor_of[:-1][(values[:-1] == least[:-1]) & ~first[1:]]] = True
        low, high = np.full(len(self.anchors), 2**64 - 1, np.uint64), np.zeros(len(self.anchors), np.uint64)
        np.minimum.at(low, anchor, stretch)
        np.maximum.at(high, anchor, stretch)
        self.stretches = np.where(low == high, low, np.uint64(0))


class SuffixFamily:
    """Sorted arrays of fingerprints whose sizes fall geometrically."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def scan(self, new: np.ndarray) -> np.ndarray:
        """Which of the fingerprints occur in the family."""
        seen = np.zeros(len(new), bool)
        for level in self.levels:
            seen |= level[np.minimum(np.searchsorted(level, new), len(level) - 1)] == new
        return seen

    def add(self, new: np.ndarray) -> None:
        """Take in a sorted array of fingerprints."""
        if len(new):
            self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()]), kind="stable"))


def _covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    begun = np.zeros(size + length, np.int32)
    begun[starts + length] = 1
    begun = np.cumsum(begun)  # strings begun up to each byte, after `length` zeros
    return begun[length:] > begun[:size]


def _by_range(prints: np.ndarray, ranges: int) -> list[tuple[int, slice]]:
    """The non-empty ranges of sorted fingerprints, each with its slice."""
    part = (prints >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
    return [(k, slice(cuts[k], cuts[k + 1])) for k in np.flatnonzero(np.diff(cuts)).tolist()]


def anchor_states(anchors: list[np.ndarray], stretches: list[np.ndarray]) -> list[np.ndarray]:
    """For the anchors of successive batches, whether their strings are NEW, all EARLIER, or MIXED."""
    family, seen = SuffixFamily(), []
    for anchor, stretch in zip(anchors, stretches):
        both = words.mixed(anchor ^ words.mixed(stretch))
        seen.append(family.scan(both) & (stretch != 0))
        family.add(np.sort(both[~seen[-1] & (stretch != 0)]))
    anchor, stretch = np.concatenate(anchors), np.concatenate(stretches)
    order = np.lexsort((stretch, anchor))
    begins = np.flatnonzero(np.concatenate([[True], np.diff(anchor[order]) != 0]))
    lasts = np.append(begins[1:], len(order)) - 1
    low, high = stretch[order[begins]], stretch[order[lasts]]
    mixed = np.zeros(len(order), bool)
    mixed[order] = np.repeat((begins != lasts) & ((low != high) | (low == 0)), lasts - begins + 1)
    states = np.where(np.concatenate(seen), EARLIER, np.where(mixed, MIXED, NEW)).astype(np.uint8)
    return np.split(states, np.cumsum([len(a) for a in anchors])[:-1])


def _join_findings(batches: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """batches with a column of their findings, a list of (part, found)."""
    findings = stored(findings, name)
    size = findings.agg(F.sum(F.octet_length("found"))).first()[0] or 0
    per_batch = findings.groupBy("batch").agg(F.collect_list(F.struct("part", "found")).alias(name))
    return batches.join(F.broadcast(per_batch) if size <= BROADCAST_BYTES else per_batch, "batch", "left")


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (start and end byte of each run) and kept (remaining bytes).

    Strings are compared as the texts stand, and never across documents. Null texts are empty. A null
    doc_id comes first; rows that share a doc_id are taken in the order of their texts' hashes. Columns
    other than doc_id and text are ignored. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = [F.col("doc_id"), F.xxhash64("text")]

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in words.slices(batch, "text"):
                one = np.array([0, part.num_rows], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(one, part.column("doc_id")),
                     pa.ListArray.from_arrays(one, part.column("text"))], ["batch", "doc_ids", "texts"])
                number += 1

    lined = docs.repartitionByRange(range_partitions(docs), *order).sortWithinPartitions(*order)
    lined = stored(map_batches(lined, batched, f"batch bigint, doc_ids array<{kind}>, texts array<string>"), "passage-batches")
    size = lined.agg(F.sum(F.expr("aggregate(texts, 0L, (n, t) -> n + octet_length(t))"))).first()[0] or 0
    anchor_ranges, string_ranges = (-(-size // n) or 1 for n in (ANCHOR_RANGE_BYTES, STRING_RANGE_BYTES))
    found_schema = "part bigint, batch bigint, found binary"

    def found_table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
        part, batch, found = zip(*rows) if rows else ((), (), ())
        return pa.table({"part": pa.array(part, pa.int64()), "batch": pa.array(batch, pa.int64()), "found": pa.array(found, pa.binary())})

    def array_batch(number: int, ranges: list[tuple[int, slice]], prints: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in ranges], pa.int64()), pa.array([number] * len(ranges), pa.int64()),
             pa.array([prints[s].tobytes() for _, s in ranges], pa.binary()),
             pa.array([values[s].tobytes() for _, s in ranges], pa.binary())], ["part", "batch", "prints", "values"])

    def anchor_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, texts in zip(batch.column("batch"), batch.column("texts")):
                strings = BatchStrings(*words.text_bytes(texts.values), length)
                strings.find_anchors()
                yield array_batch(number.as_py(), _by_range(strings.anchors, anchor_ranges), strings.anchors, strings.stretches)

    def compared(group: pa.Table) -> pa.Table:
        group = group.sort_by("batch")
        arrays = [[np.frombuffer(x.as_py(), np.uint64) for x in group.column(c)] for c in ("prints", "values")]
        return found_table([(part, number, states.tobytes()) for part, number, states in
                            zip(group.column("part").to_pylist(), group.column("batch").to_pylist(), anchor_states(*arrays))
                            if states.any()])

    def string_states(strings: BatchStrings, found: list[dict] | None) -> np.ndarray:
        strings.find_anchors()
        states, ranges = np.zeros(len(strings.anchors), np.uint8), dict(_by_range(strings.anchors, anchor_ranges))
        for one in found or []:
            states[ranges[one["part"]]] = np.frombuffer(one["found"], np.uint8)
        return states[strings.anchor_of]

    def string_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, texts, found in zip(*(batch.column(c) for c in ("batch", "texts", "anchors"))):
                strings = BatchStrings(*words.text_bytes(texts.values), length)
                mixed = np.flatnonzero(string_states(strings, found.as_py()) == MIXED)
                prints, first = strings.first_of_equals(mixed)
                starts = strings.starts[first].astype(np.uint32)
                yield array_batch(number.as_py(), _by_range(prints, string_ranges), prints, starts)

    def matched(group: pa.Table) -> pa.Table:
        family, rows = SuffixFamily(), []
        group = group.sort_by("batch")
        for part, number, prints, starts in zip(*(group.column(c) for c in ("part", "batch", "prints", "values"))):
            new = np.frombuffer(prints.as_py(), np.uint64)
            seen = family.scan(new)
            if seen.any():
                rows.append((part.as_py(), number.as_py(), np.frombuffer(starts.as_py(), np.uint32)[seen].tobytes()))
            family.add(new[~seen])
        return found_table(rows)

    array_schema = "part bigint, batch bigint, prints binary, values binary"
    arrays = map_batches(lined.select("batch", "texts"), anchor_arrays, array_schema)
    lined = _join_findings(lined, map_groups(arrays, ["part"], compared, found_schema), "anchors")
    arrays = map_batches(lined.select("batch", "texts", "anchors"), string_arrays, array_schema)
    lined = _join_findings(lined, map_groups(arrays, ["part"], matched, found_schema), "strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for doc_ids, texts, anchors, found in zip(*(batch.column(c) for c in ("doc_ids", "texts", "anchors", "strings"))):
                data, ends = words.text_bytes(texts.values)
                strings = BatchStrings(data, ends, length)
                again = string_states(strings, anchors.as_py()) == EARLIER
                within = strings.recurs[strings.anchor_of]
                within[strings.first_of_equals(np.flatnonzero(within))[1]] = False
                others = [np.frombuffer(one["found"], np.uint32).astype(np.int64) for one in found.as_py() or []]
                gone = _covered(np.concatenate([strings.starts[again | within], *others]), len(data), length)
                removed, kept = [], []
                for a, b in zip(ends, ends[1:]):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                    removed.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
                    kept.append(data[a:b][~gone[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(np.diff(ends)), pa.array(removed, runs),
                                                  pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return map_batches(lined.select("doc_ids", "texts", "anchors", "strings"), cut,
                       f"doc_id {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
