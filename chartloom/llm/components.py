"""Connected components of a graph that is never gathered in one place.

Edges are contracted to stars inside each partition, then pulled towards the
smallest neighbour by alternating large-star and small-star steps, until every
node hangs directly on the smallest of its component."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.frames import stored


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars (node, smallest) with the same components as the partition's edges."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (above := parent.get(top, top)) != top:
            top = above
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch.column("node").to_pylist(), batch.column("root").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["node", "root"])


def _pull(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: neighbours of a node (the larger or the smaller ones) move to its smallest neighbour."""
    around = edges.union(edges.select("root", "node")) if larger else edges
    around = around.toDF("x", "y")
    least = around.groupBy("x").agg(F.least(F.col("x"), F.min("y")).alias("root"))
    moved = around.join(least, "x").where("y > x" if larger else "y <> root").select(F.col("y").alias("node"), "root")
    if not larger:
        moved = moved.union(least.select(F.col("x"), "root"))
    return moved.where("node <> root").distinct()


def components(links: DataFrame, work: str) -> DataFrame:
    """Nodes that aren't the smallest of their component, with the smallest
    (node, root), from links of two longs."""
    node, root = links.columns
    edges = links.select(F.greatest(node, root).alias("node"), F.least(node, root).alias("root")).where("node <> root")
    step = 0
    while True:
        edges = stored(edges.mapInArrow(_contract, "node long, root long").distinct(), f"{work}/{step}")
        held = edges.agg(F.count("*"), F.count_distinct("node")).first()
        if held[0] == held[1] and edges.join(edges.select(F.col("root").alias("node")), "node", "left_semi").isEmpty():
            return edges
        edges = _pull(_pull(edges, True), False)
        step += 1
