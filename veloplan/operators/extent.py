"""Study-area extent: the convex hull of all vertices of the core layers.

Vertices that lie well inside the area go first, by column expressions alone.  Then
every partition reduces those left to their own hull in ``mapInPandas`` (Andrew's monotone chain), and only those
partial hulls (a few dozen points each) reach the driver, where the hull of
hulls is exact because the hull of a union equals the hull of the partial
hulls.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.functions.geometry import all_vertices
from veloplan.functions.projection import NUMPY_MATH, PLANE_2180, forward, inverse, vertex_to_lonlat
from veloplan.sources.layers import CORE_LAYERS, POLYGON_LAYERS

#: Directions in which the farthest vertices are sought before the hull.
DIRECTIONS = 24

POINT_SCHEMA = T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])


def _cross(o, a, b) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def convex_hull(points: Iterable[tuple[float, float]]) -> list[tuple[float, float]]:
    """Hull corners counter-clockwise from the least (x, y); collinear points dropped."""
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts
    lower: list = []
    for p in pts:
        while len(lower) >= 2 and _cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in reversed(pts):
        while len(upper) >= 2 and _cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    return hull


def _partition_hull(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pts: list[tuple[float, float]] = []
    for b in batches:
        arr = b[["lng", "lat"]].to_numpy(dtype=float)
        arr = arr[np.isfinite(arr).all(axis=1)]
        pts.extend(convex_hull(map(tuple, arr)))
        pts = convex_hull(pts)
    yield pd.DataFrame(pts, columns=["lng", "lat"])


def _inner_margin(corners: np.ndarray) -> float:
    """Metres by which lines straight in lon/lat, between the corners of a plane polygon, stray from lines straight in the plane."""
    lng, lat = inverse(corners[:, 0], corners[:, 1], PLANE_2180, NUMPY_MATH)
    t = np.linspace(0.0, 1.0, 65)[:, None]
    x, y = forward(lng + t * (np.roll(lng, -1) - lng), lat + t * (np.roll(lat, -1) - lat), PLANE_2180, NUMPY_MATH)
    step = np.roll(corners, -1, axis=0) - corners
    off = np.abs((x - corners[:, 0]) * step[:, 1] - (y - corners[:, 1]) * step[:, 0]) / np.hypot(*step.T)
    return 1.0 + 1.1 * float(off.max())


def outer_vertices(vertices: DataFrame) -> DataFrame:
    """Plane vertices ``(x, y)`` without most of those that lie inside the hull of the others.

    The farthest vertices in fixed directions span a polygon.  What lies well inside it, also when its
    edges are straight in lon/lat, is no corner of the hull.
    """
    x, y = F.col("x"), F.col("y")
    angles = [2 * math.pi * k / DIRECTIONS for k in range(DIRECTIONS)]
    finite = vertices.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))
    farthest = finite.agg(*(F.max_by(F.struct("x", "y"), x * math.cos(a) + y * math.sin(a)) for a in angles)).first()
    corners = convex_hull(tuple(p) for p in farthest if p is not None)
    if len(corners) < 3:
        return finite
    margin = _inner_margin(np.array(corners))
    inside = F.lit(True)
    for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]):
        inside &= (y - ay) * (bx - ax) - (x - ax) * (by - ay) > margin * math.hypot(bx - ax, by - ay)
    return finite.where(~inside)


def lonlat_vertices(normalised: dict[str, DataFrame], names: list[str]) -> DataFrame | None:
    """The outer vertices of the named normalised layers, back in lon/lat: their hull is that of all vertices."""
    if not names:
        return None
    parts = [normalised[n].select(F.explode(all_vertices(F.col("geom"))).alias("v")) for n in names]
    outer = outer_vertices(reduce(DataFrame.unionByName, parts).select("v.x", "v.y"))
    ll = vertex_to_lonlat(F.struct("x", "y"))
    return outer.select(ll["lng"].alias("lng"), ll["lat"].alias("lat"))


def hull_of(points: DataFrame | None) -> list[tuple[float, float]]:
    """Exact convex hull of a distributed point set (partial hulls, then the driver)."""
    if points is None:
        return []
    partial = points.mapInPandas(_partition_hull, POINT_SCHEMA).collect()
    return convex_hull((r["lng"], r["lat"]) for r in partial)


def bounding_box(points: DataFrame | None) -> tuple[float, float, float, float] | None:
    if points is None:
        return None
    r = points.agg(F.min("lng"), F.min("lat"), F.max("lng"), F.max("lat")).first()
    if r[0] is None:
        return None
    return float(r[0]), float(r[1]), float(r[2]), float(r[3])


def hull_frame(spark: SparkSession, hull: list[tuple[float, float]]) -> DataFrame:
    schema = T.StructType([T.StructField("idx", T.IntegerType()), *POINT_SCHEMA.fields])
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(hull)], schema)


def layer_extent(spark: SparkSession, normalised: dict[str, DataFrame]) -> DataFrame:
    """Hull corners ``idx, lng, lat`` of the vertices of the chosen source layers."""
    hull = hull_of(lonlat_vertices(normalised, [n for n in CORE_LAYERS if n in normalised]))
    if not hull:
        hull = hull_of(lonlat_vertices(normalised, [n for n in POLYGON_LAYERS if n in normalised]))
    return hull_frame(spark, hull)
