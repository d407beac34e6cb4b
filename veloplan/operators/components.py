"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.session import stored

#: Links that meet in one task, on average, before the steps begin.
LINKS_PER_TASK = 200_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of every node that one task sees to the least node that it reaches there."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            one, other = root(a), root(b)
            if one != other:
                parent[max(one, other)] = min(one, other)
    joined = [node for node in parent if parent[node] != node]
    yield pa.RecordBatch.from_arrays([pa.array(joined, pa.int64()), pa.array([root(n) for n in joined], pa.int64())], ["a", "b"])


def spanning_links(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) with the same components: at most one for each node and task."""
    return links.where("a <> b").select("a", "b").mapInArrow(_forest, "a long, b long")


def _mark(links: DataFrame) -> tuple:
    """Number and sum of hashes of the links, to tell whether a step has changed them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node to the least node around it.

    The large step moves greater neighbours, the small step lesser ones and the
    node itself.  Minima are aggregated before they meet the links again, so a
    node with very many neighbours costs one row for each task.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    if large:
        around = links.select(F.explode(ends).alias("e")).select("e.*")
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected link table (a, b) of whole numbers by the least node they reach.

    Returns (node, root) for every node that has a link to another; nodes of
    links to themselves alone are left out.  Links with a null end are ignored.
    """
    links = stored(spanning_links(links), "links")
    # links left by many tasks meet in as few as their number needs, so that small tables need one step
    links = stored(spanning_links(links.repartition(1 + links.count() // LINKS_PER_TASK)), "links")
    mark = _mark(links)
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        now = _mark(links)
        if now == mark:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        mark = now
