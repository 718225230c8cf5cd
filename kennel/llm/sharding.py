"""A reproducible shuffle into shards, computed row by row from a global row number.

Rows are numbered 0..n-1 in a total order. A keyed Feistel network permutes the numbers, and a
row's permuted number p gives its place directly: shard p mod s, slot p div s. Nothing but the
numbering looks at other rows, so any row's place can be recomputed from its number, n and the
seed, and shard sizes differ by at most one row.

A Feistel network permutes a square domain of side ceil(sqrt(n)), which can exceed n. A number
sent beyond n is permuted again until it falls inside (cycle walking). It must: the walk never
repeats a value, and at most side^2 - n values lie outside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.operators.keys import assign_sequence

ROUNDS = 6
# Most numbers that leave the range return within a few steps; only the rest take the full walk.
SHORT_WALK = 8


def _feistel(number: str, side: int, seed: int) -> str:
    """SQL for one pass of the network over `number` in [0, side^2)."""
    keys = ", ".join(f"{seed * 1000 + k}L" for k in range(ROUNDS))
    return (
        f"aggregate(array({keys}), named_struct('l', ({number}) div {side}L, 'r', ({number}) % {side}L), "
        f"(s, k) -> named_struct('l', s.r, 'r', pmod(s.l + pmod(xxhash64(s.r, k), {side}L), {side}L)), "
        f"s -> s.l * {side}L + s.r)"
    )


def permuted(df: DataFrame, number: str, out: str, n: int, seed: int) -> DataFrame:
    """Add `out`: the image of column `number` under the seed's permutation of 0..n-1."""
    side = math.isqrt(max(n, 1) - 1) + 1
    outside = side * side - n
    df = df.withColumn(out, F.expr(_feistel(number, side, seed)))
    for steps in sorted({min(SHORT_WALK, outside), outside} - {0}):
        walk = (f"aggregate(sequence(1, {steps}), {out}, "
                f"(p, i) -> if(p < {n}L, p, {_feistel('p', side, seed)}))")
        df = df.withColumn(out, F.expr(f"if({out} < {n}L, {out}, {walk})"))
    return df


def shard_rows(df: DataFrame, order: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """df with `shard` (0..shards-1) and `slot` (0, 1, ... without gaps in each shard).

    `order` should be total up to rows that are equal in every column; then reruns agree. Nulls
    sort first. Columns of df already named shard or slot are replaced; all others are kept, under
    whatever names they have. An empty table gives an empty table.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    packed = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                       *[o.alias(f"key{i}") for i, o in enumerate(order)])
    numbered = assign_sequence(packed, [F.col(f"key{i}") for i in range(len(order))], "number", 0, name="shard-rows")
    placed = permuted(numbered, "number", "place", numbered.count(), seed)
    kept = [F.col(f"row.`{c}`").alias(c) for c in df.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, (F.col("place") % shards).cast("int").alias("shard"),
                         F.expr(f"place div {shards}").alias("slot"))
