"""Documents rearranged for fill-in-the-middle training.

A text is cut at two of its unit boundaries into prefix, middle and suffix, and written with markers
so that the middle comes last: `psm` gives prefix, suffix, middle, `spm` suffix, prefix, middle.
Which texts are rearranged, how, and where they are cut follows from a hash of the seed and doc_id,
so reruns agree and no row depends on another.

Units are many and their ends lie anywhere, so the ends are kept as a set of byte positions in
containers, from which the end of the n-th unit is selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kennel.llm import words
from kennel.llm.workers import map_batches

MARKERS = ("<P>", "<S>", "<M>")
_CONTAINER_BITS = 16
_BITMAP_BYTES = 1 << _CONTAINER_BITS - 3
_NEW = StructType([StructField("text", StringType()), StructField("n", LongType()), StructField("form", StringType()),
                   StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())])


class BoundarySet:
    """A set of positions from which the one of any rank can be selected.

    Positions that agree in all but their low 16 bits share a container, held in the smallest of
    three ways: an array of low parts, a bitmap, or runs of neighbours. Cumulative cardinalities
    lead to the container of a rank, and in it to the position.
    """

    def __init__(self, positions: np.ndarray):
        """positions: distinct and ascending."""
        keys = positions >> _CONTAINER_BITS
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys, self.upto = keys[first], np.append(first[1:], len(positions))
        low = (positions & (1 << _CONTAINER_BITS) - 1).astype(np.uint16)
        self.containers = [self._packed(low[a:b]) for a, b in zip(first, self.upto)]

    @staticmethod
    def _packed(low: np.ndarray) -> tuple:
        opens = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
        kind = min((4 * len(opens), "runs"), (2 * len(low), "array"), (_BITMAP_BYTES, "bitmap"))[1]
        if kind == "array":
            return kind, low
        if kind == "runs":
            return kind, low[opens], opens
        bits = np.zeros(1 << _CONTAINER_BITS, bool)
        bits[low] = True
        bitmap = np.packbits(bits, bitorder="little")
        return kind, bitmap, np.cumsum(np.bitwise_count(bitmap.view(np.uint64)), dtype=np.int64)

    def select(self, rank: int) -> int:
        """The position that has `rank` smaller ones in the set."""
        place = int(np.searchsorted(self.upto, rank, "right"))
        rank -= int(self.upto[place - 1]) if place else 0
        kind, values, *counts = self.containers[place]
        if kind == "array":
            low = int(values[rank])
        elif kind == "runs":
            run = int(np.searchsorted(counts[0], rank, "right")) - 1
            low = int(values[run]) + rank - int(counts[0][run])
        else:
            word = int(np.searchsorted(counts[0], rank, "right"))
            rank -= int(counts[0][word - 1]) if word else 0
            low = 64 * word + int(np.flatnonzero(np.unpackbits(values[8 * word:8 * word + 8], bitorder="little"))[rank])
        return (int(self.keys[place]) << _CONTAINER_BITS) + low


def _unit_ends(data: np.ndarray, ends: np.ndarray, unit: str) -> Iterator[np.ndarray]:
    """For each text, the bytes before the end of each of its units."""
    if unit == "word":
        _, stops, of_text = words.word_bounds(data, ends)
    else:
        stops = np.flatnonzero(np.append((data[1:] & 0xC0) != 0x80, True)[:len(data)]) + 1
        of_text = np.searchsorted(stops, ends, "right")
    for a, b, start, end in zip(of_text, of_text[1:], ends, ends[1:]):
        own = stops[a:b] - start
        # White space behind the last word is a unit of its own.
        yield own if end == start or len(own) and own[-1] == end - start else np.append(own, end - start)


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
                   unit: str = "word", markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """docs with `text` rearranged, and n, form, prefix_chars, middle_chars.

    n counts the text's units: words with the white space before them ("word"), or characters
    ("character"). Of the texts, `percent` in a hundred are rearranged, and of these
    `suffix_first_percent` in a hundred as spm. The form is plain, and the text unchanged, for all
    others, for empty texts and for texts that hold a marker; the two lengths, in characters, are then
    null. Null texts become empty ones. A null doc_id is hashed as an empty one. All other columns stay;
    those named like the new ones are replaced. Rows are independent, so repeated rows stay and give
    equal results.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit: {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)])
    kept = [c for c in docs.columns if c.lower() not in _NEW.names]
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), F.col("text").cast("string").alias("text"),
                         draws.alias("draws"))
    p, s, m = (mark.encode() for mark in markers)

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                data, ends = words.text_bytes(part.column("text"))
                texts, rows = [], []
                for own, start, end, (h1, h2, h3, h4) in zip(
                        _unit_ends(data, ends, unit), ends, ends[1:], part.column("draws").to_pylist()):
                    text, n = data[start:end].tobytes(), len(own)
                    if not text or h3 % 100 >= percent or p in text or s in text or m in text:
                        texts.append(text)
                        rows.append((n, "plain", None, None))
                        continue
                    bounds = BoundarySet(own)
                    a, b = (bounds.select(k - 1) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    form = "spm" if h4 % 100 < suffix_first_percent else "psm"
                    texts.append(b"".join((s, suffix, p, prefix, m, middle) if form == "spm" else (p, prefix, s, suffix, m, middle)))
                    rows.append((n, form, len(prefix.decode()), len(middle.decode())))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(texts, pa.binary()).cast(pa.string()),
                     *(pa.array(list(c), kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64())))],
                    ["row", *_NEW.names])

    out = map_batches(packed, arranged, StructType([packed.schema["row"], *_NEW.fields]))
    order = [F.col(f"row.`{c}`").alias(c) if c in kept else F.col("text").alias(c) for c in docs.columns if c in kept or c.lower() == "text"]
    return out.select(*order, *_NEW.names[1:])


def restored(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text as it was before fill_in_middle, from what that made of it and its form."""
    p, s, m = (rf"\Q{mark}\E" for mark in markers)
    return (F.when(form == "psm", F.regexp_replace(text, rf"(?s)\A{p}(.*){s}(.*){m}(.*)\z", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(text, rf"(?s)\A{s}(.*){p}(.*){m}(.*)\z", "$2$3$1")).otherwise(text))
