"""Connected components of a graph given by its edges, by alternating stars."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrflow.llm.memory import lean
from ctrflow.llm.storage import stored

#: Nodes that a task holds in memory before it passes their stars on, about.
LOCAL_NODES = 1_000_000


def _joined_locally(edges: DataFrame) -> DataFrame:
    """The edges that each task reads, as stars around the smallest node that they connect."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while x in above:
                up = above[x]
                above[x] = x = above.get(up, up)
            return x

        def stars() -> pa.RecordBatch:
            nodes = list(above)
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], ["a", "b"])

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                a, b = top(a), top(b)
                if a != b:
                    above[max(a, b)] = min(a, b)
            if len(above) >= LOCAL_NODES:
                yield stars()
                above.clear()
        yield stars()
    return edges.mapInArrow(lean(join), "a bigint, b bigint")


def _towards_smallest(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if all_neighbours else both.filter("b < a")
    smallest = near.groupBy("a").agg(F.min("b").alias("m"))
    moved = near.join(smallest.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
    if all_neighbours:
        links = moved.filter("b > a").select(F.col("b").alias("a"), F.least("m", "node").alias("b"))
    else:
        links = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))
    return links.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component is named by its smallest node.

    Tasks first join what their own edges connect.  Each step then relinks neighbours to
    the smallest one, by grouped minima and joins, so no group is gathered in one place;
    the number of steps grows with the logarithm of the longest path.  The edges of each
    step are written to shared storage.
    """
    def state(graph: DataFrame) -> tuple:
        return tuple(graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = stored(_joined_locally(edges.select("a", "b").filter("a <> b")), "links")
    before = None
    while (now := state(current)) != before:
        before = now
        current = stored(_joined_locally(_towards_smallest(_towards_smallest(current, True), False)), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
