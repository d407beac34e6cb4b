"""Street-graph edge operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_edges(streets: DataFrame) -> DataFrame:
    """Collapse reciprocal edges of two-way streets into one undirected edge.

    Key ``(least(u, v), greatest(u, v), key)``; ``n_edges`` counts what was
    collapsed, ``length`` is the least length, ``oneway`` is true only if all
    collapsed edges are one-way.
    """
    return streets.groupBy(
        F.least("u", "v").alias("node_a"), F.greatest("u", "v").alias("node_b"), F.col("key")
    ).agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.min("length").alias("length"),
        F.bool_and("oneway").alias("oneway"),
    )


# Reference SQL (DuckDB) of undirected_edges over the table ``streets``.
UNDIRECTED_EDGES_SQL = """
SELECT least(u, v) AS node_a, greatest(u, v) AS node_b, key,
       count(*) AS n_edges, min(length) AS length, bool_and(oneway) AS oneway
FROM streets
GROUP BY 1, 2, 3
"""
