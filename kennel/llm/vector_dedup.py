"""Near-duplicate vectors under one label, by exact cosine similarity in tiles.

Unit vectors are turned to their principal axes, which gather most of a product in the leading
dimensions. Two vectors of cosine t lie within sqrt(2 - 2t) of each other, so on the first axis only
equal or adjacent cells of that width can hold a pair. Cells are cut into blocks, and each pair of
blocks is a task, so a large label or cell is spread over many. Blocks are as large as memory allows, as
every vector is sent once for each block that its own meets.

A task compares its blocks tile by tile. In a tile the products grow over the leading dimensions. The rest of a product is at most the product
of the two remaining norms; a pair is dropped once even that cannot reach the threshold. What is left
is compared exactly in the original coordinates. Equal vectors are compared once, as one class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kennel.llm.components import connected_components
from kennel.llm.storage import stored
from kennel.llm.workers import map_batches, map_groups

# Numbers in the vectors of a block: 16,384 vectors of 64 dimensions, for instance.
BLOCK_VALUES = 1 << 20
TILE = 1024
STEPS = (8, 16, 32, 64, 128, 256, 512, 1024)
SLACK = 1e-9
PAIRS_AT_ONCE = 100_000
_NO_LINKS = pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "links")})


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes of all unit vectors of column embedding, widest spread first."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for d in np.unique(sizes).tolist():
                x = _unit(_matrix(batch.column("embedding").filter(pa.array(sizes == d))))
                sums[d] = sums.get(d, 0) + x.T @ x
        for d, m in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(d * d, d)), pa.array(np.arange(d * d)), pa.array(m.ravel())],
                                             ["size", "at", "value"])

    total = map_batches(vectors.select("size", "embedding"), moments, "size bigint, at bigint, value double").groupBy(
        "size", "at").agg(F.sum("value").alias("value")).toArrow().to_pandas()
    return {int(d): np.linalg.eigh(part.sort_values("at")["value"].to_numpy().reshape(d, d))[1][:, ::-1].copy()
            for d, part in total.groupby("size")}


class Tile:
    """Some unit vectors, turned to their principal axes, and the norms of what is left from each dimension on."""

    def __init__(self, rows: np.ndarray, x: np.ndarray, axes: np.ndarray):
        self.rows, self.x, self.turned = rows, x[rows], x[rows] @ axes
        left = np.sqrt(np.maximum(0, np.cumsum((self.turned ** 2)[:, ::-1], axis=1)[:, ::-1]))
        self.left = np.column_stack([left, np.zeros(len(rows))])


def similar_pairs(one: Tile, two: Tile, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) in the two tiles of all pairs with a product of `least` or more."""
    a, b, turned, left = one.x, two.x, (one.turned, two.turned), (one.left, two.left)
    steps = [s for s in STEPS if s < a.shape[1]] + [a.shape[1]]
    sums = turned[0][:, :steps[0]] @ turned[1][:, :steps[0]].T
    i, j = np.nonzero(sums + np.outer(left[0][:, steps[0]], left[1][:, steps[0]]) >= least - SLACK)
    sums, found = sums[i, j], []
    for at in range(0, len(i), PAIRS_AT_ONCE):
        x, y, s = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE], sums[at:at + PAIRS_AT_ONCE]
        for low, high in zip(steps, steps[1:]):
            s = s + np.einsum("nd,nd->n", turned[0][x, low:high], turned[1][y, low:high])
            alive = s + left[0][x, high] * left[1][y, high] >= least - SLACK
            x, y, s = x[alive], y[alive], s[alive]
        exact = np.einsum("nd,nd->n", a[x], b[y]) >= least
        found.append((x[exact], y[exact]))
    return (np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])) if found else (i, j)


def _links(one: Tile, two: Tile, same: bool, copies: np.ndarray, keys: np.ndarray, least: float) -> pa.Table:
    """For each vector with a link between the tiles: its key a, that of a vector it reaches, b, and its number of links."""
    i, j = similar_pairs(one, two, least)
    if same:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return _NO_LINKS
    rows = one.rows if same else np.concatenate([one.rows, two.rows])
    j = j if same else j + len(one.rows)
    links = np.bincount(i, copies[rows[j]], len(rows)) + np.bincount(j, copies[rows[i]], len(rows))
    root, before = np.arange(len(rows)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        root = root[root]
    some = links > 0
    return pa.table({"a": keys[rows[some]], "b": keys[rows[root[some]]], "links": links[some].astype(np.int64)})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, block_values: int = BLOCK_VALUES, tile: int = TILE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept, from columns vec_id, embedding and label.

    Vectors with equal labels and a cosine of `least` or more are linked. n_links counts a vector's
    direct links, component_id is the smallest vec_id it reaches, and kept marks that vector. Vectors
    without a label, or that are null, empty, zero or hold null or non-finite values, have no links;
    nor have vectors of different lengths. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = F.col("label").isNotNull() & F.coalesce(F.expr(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) "
        "and exists(embedding, x -> x <> 0)"), F.lit(False))
    keyed = vectors.withColumn("key", F.when(usable, F.xxhash64("label", "embedding")))
    classes = keyed.filter("key is not null").groupBy("key", "label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    classes = stored(classes.withColumn("size", F.size("embedding").cast("bigint")), "vector-classes")
    axes = principal_axes(classes)
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, cell = batch.column("size").to_numpy(), np.zeros(batch.num_rows, np.int64)
            for d in np.unique(sizes).tolist():
                x = _unit(_matrix(batch.column("embedding").filter(pa.array(sizes == d))))
                cell[sizes == d] = np.floor(x @ axes[d][:, 0] / reach)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    placed = stored(map_batches(classes, celled, StructType([*classes.schema, StructField("cell", LongType())])), "vector-cells")
    # A unit vector's coordinate lies in [-1, 1], so a label has at most 2 / reach + 2 cells.
    line = Window.partitionBy("label", "size").orderBy("cell")
    cells = placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") * F.col("size") / block_values).cast("int").alias("blocks"))
    beside = lambda step: F.when(step("cell").over(line) == F.col("cell") + (1 if step is F.lead else -1), step("blocks").over(line))
    cells = cells.select("*", F.coalesce(beside(F.lead), F.lit(0)).alias("above"), F.coalesce(beside(F.lag), F.lit(0)).alias("below"))
    tasks = F.expr("""concat(
        transform(sequence(0, blocks - 1), o -> struct(cell as c, least(o, block) as a, cell as d, greatest(o, block) as b)),
        if(above = 0, array(), transform(sequence(0, above - 1), o -> struct(cell as c, block as a, cell + 1 as d, o as b))),
        if(below = 0, array(), transform(sequence(0, below - 1), o -> struct(cell - 1 as c, o as a, cell as d, block as b))))""")
    dealt = placed.join(cells, ["label", "size", "cell"]).withColumn("block", F.pmod("key", "blocks").cast("int"))
    dealt = dealt.select("label", "size", "key", "embedding", "copies", "cell", "block", F.explode(tasks).alias("task"))

    def compare(group: pa.Table) -> pa.Table:
        task = group.column("task")[0].as_py()
        x, keys = _unit(_matrix(group.column("embedding"))), group.column("key").to_numpy()
        copies = group.column("copies").to_numpy()
        cell, block = group.column("cell").to_numpy(), group.column("block").to_numpy()

        def tiles(c: int, b: int) -> list[Tile]:
            rows = np.flatnonzero((cell == c) & (block == b))
            return [Tile(rows[k:k + tile], x, axes[x.shape[1]]) for k in range(0, len(rows), tile)]

        one, alone = tiles(task["c"], task["a"]), (task["c"], task["a"]) == (task["d"], task["b"])
        two = one if alone else tiles(task["d"], task["b"])
        found = [_links(a, b, a is b, copies, keys, least) for k, a in enumerate(one) for b in (two[k:] if alone else two)]
        return pa.concat_tables(found) if found else _NO_LINKS

    found = stored(map_groups(dealt, ["label", "size", "task"], compare, "a bigint, b bigint, links bigint"), "vector-links")
    joined = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    of_class = classes.select("key", "copies", "least_id").join(links, F.col("key") == F.col("a"), "left").join(
        joined, F.col("key") == F.col("node"), "left").select(
        "key", "least_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component"))
    of_class = stored(of_class, "vector-components")
    named = of_class.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_class = of_class.join(named, "component").select(F.col("key").alias("class_key"), "n_links", "component_id")
    return keyed.join(of_class, F.col("key") == F.col("class_key"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
