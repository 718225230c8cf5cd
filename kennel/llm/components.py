"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm.storage import stored
from kennel.session import scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of edges (a, b): columns node and component, the smallest node it reaches.

    Each round hooks the larger neighbours of a node, then its smaller ones, to the smallest
    neighbour it knows, until every node points at its component's smallest node. The number of
    rounds grows with the logarithm of the longest path. Edges are never gathered per node: a node's
    smallest neighbour is a partial aggregate that is joined back to its edges. The tables of all rounds but
    the last are removed.
    """
    with scratch_scope(edges.sparkSession) as rounds:
        now = stored(edges.filter("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
        state = None
        while state != (state := _fingerprint(now)):
            both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
            large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            large = large.filter("a <> b").distinct()
            least = large.groupBy("a").agg(F.min("b").alias("least"))
            small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            small = small.unionByName(least.withColumnRenamed("least", "b")).filter("a <> b").distinct()
            now = stored(small, "component-edges")
        rounds.pop()  # the last round is the result
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
