"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyfacts.llm.storage import stored

#: Links that one task may hold; a larger graph is first drawn together by all tasks.
TOGETHER = 1_000_000


def components(links: DataFrame, together: int = TOGETHER) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self-links
    don't matter, and links of null are left out. Returns one row (node,
    component) per node with a link to another one. As long as there are more
    than ``together`` links, each node's neighbours are tied to the smallest of
    them instead, which keeps components as they are and leaves ever fewer and
    shorter paths; every step is a minimum per node, summed up before the
    shuffle, and a join that gives each link one row.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"), "links")
    seen = None
    while True:
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now.n <= together:
            return edges.coalesce(1).mapInArrow(_trees, "node long, component long")
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        seen = now
        edges = stored(_smaller_side(_larger_side(edges)).where("a <> b").distinct(), "links")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = node = above[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    for at in range(0, len(nodes), 100_000):
        part = nodes[at : at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(map(top, part), pa.int64())], ["node", "component"])


def _larger_side(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it, itself included."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("centre"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "centre").alias("b"))


def _smaller_side(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("centre"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("centre").alias("b")).union(least)
