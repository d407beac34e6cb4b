"""Segments of lines and rings as table rows, for joins between layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloplan.functions.geometry import _segments


def ring_edges(ring: Column) -> Column:
    """Array of ``struct(ax, ay, bx, by)`` of a ring, the edge from its last to its first vertex included."""
    return _segments(F.concat(ring, F.slice(ring, 1, 1)))


def line_segments(paths: DataFrame, *keys: str) -> DataFrame:
    """One row ``(*keys, line, segment, ax, ay, bx, by)`` for each segment of each line."""
    lines = paths.select(*keys, F.posexplode(F.flatten("geom.polys")).alias("line", "vertices"))
    return lines.select(*keys, "line", F.posexplode(_segments(F.col("vertices"))).alias("segment", "s")).select(*keys, "line", "segment", "s.*")
