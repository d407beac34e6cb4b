"""Geometry column expressions over the nested geometry struct.

Every layer carries one geometry column::

    geom STRUCT<type STRING,
                polys ARRAY<ARRAY<ARRAY<STRUCT<x DOUBLE, y DOUBLE>>>>>

nested parts -> rings (or lines) -> vertices.  A Point is ``[[[v]]]``, a
LineString ``[[line]]``, a MultiLineString ``[[l1], [l2]]``, a Polygon
``[[shell, hole, ...]]`` and a MultiPolygon one such entry per part.

All measures are built from Spark higher-order functions (``transform``,
``zip_with``, ``aggregate``) so they evaluate per row inside the JVM, with no
Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.functions.columns import let
from veloplan.functions.projection import vertex_to_2180, vertex_to_lonlat

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("polys", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
    ]
)

LINE_TYPES = ("LineString", "MultiLineString")
POLYGON_TYPES = ("Polygon", "MultiPolygon")


def map_vertices(geom: Column, fn) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, keeping type and nesting."""
    polys = F.transform(
        geom["polys"],
        lambda part: F.transform(part, lambda ring: F.transform(ring, fn)),
    )
    return F.when(geom.isNull(), F.lit(None)).otherwise(
        F.struct(geom["type"].alias("type"), polys.alias("polys"))
    )


def to_2180(geom: Column, epsg: Column, codes=(2180, 4326, 2178)) -> Column:
    """Transform a geometry whose CRS is the integer column ``epsg`` (one of ``codes``) to EPSG:2180."""
    return map_vertices(geom, lambda v: vertex_to_2180(v, epsg, codes))


def to_lonlat(geom: Column) -> Column:
    """Transform an EPSG:2180 geometry back to lon/lat (x = longitude, y = latitude)."""
    def back(v):
        ll = vertex_to_lonlat(v)
        return F.struct(ll["lng"].alias("x"), ll["lat"].alias("y"))

    return map_vertices(geom, back)


def all_vertices(geom: Column) -> Column:
    """Flat array of every vertex of the geometry."""
    return F.flatten(F.flatten(geom["polys"]))


def first_vertex(geom: Column) -> Column:
    """First vertex, or null for an empty nesting (never an index error)."""
    return F.get(F.get(F.get(geom["polys"], 0), 0), 0)


def n_vertices(geom: Column) -> Column:
    return F.size(all_vertices(geom)).cast("int")


def _segments(ring: Column) -> Column:
    """Array of ``struct(ax, ay, bx, by)`` for consecutive vertex pairs."""
    m = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, m),
        F.slice(ring, 2, m),
        lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
        ),
    )


def _line_stats(ring: Column) -> Column:
    """Length and length-weighted midpoint sums of one line."""
    seg = F.transform(
        _segments(ring),
        lambda s: let(
            F.hypot(s["bx"] - s["ax"], s["by"] - s["ay"]),
            lambda d: F.struct(
                d.alias("len"),
                (d * (s["ax"] + s["bx"]) / 2.0).alias("sx"),
                (d * (s["ay"] + s["by"]) / 2.0).alias("sy"),
            ),
        ),
    )
    return F.aggregate(
        seg,
        F.struct(F.lit(0.0).alias("len"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")),
        lambda acc, s: F.struct(
            (acc["len"] + s["len"]).alias("len"), (acc["sx"] + s["sx"]).alias("sx"), (acc["sy"] + s["sy"]).alias("sy")
        ),
    )


def _ring_stats(ring: Column, is_hole: Column) -> Column:
    """Orientation-free area and area-weighted centroid sums of one ring.

    Shoelace on coordinates shifted to the ring's first vertex (keeps precision
    with plane coordinates in the hundreds of kilometres).  Shells count
    positive and holes negative whatever the vertex order.
    """
    def with_origin(o):
        terms = F.transform(
            _segments(ring),
            lambda s: let(
                (s["ax"] - o["x"]) * (s["by"] - o["y"]) - (s["bx"] - o["x"]) * (s["ay"] - o["y"]),
                lambda c: F.struct(
                    c.alias("c"),
                    ((s["ax"] + s["bx"] - o["x"] * 2.0) * c).alias("u"),
                    ((s["ay"] + s["by"] - o["y"] * 2.0) * c).alias("v"),
                ),
            ),
        )
        sums = F.aggregate(
            terms,
            F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("u"), F.lit(0.0).alias("v")),
            lambda acc, t: F.struct(
                (acc["c"] + t["c"]).alias("c"), (acc["u"] + t["u"]).alias("u"), (acc["v"] + t["v"]).alias("v")
            ),
        )

        def finish(t):
            a2 = t["c"]
            area = F.abs(a2) / 2.0 * F.when(is_hole, F.lit(-1.0)).otherwise(F.lit(1.0))
            zero = a2 == 0.0
            return F.struct(
                area.alias("area"),
                F.when(zero, F.lit(0.0)).otherwise(area * (o["x"] + F.try_divide(t["u"], a2 * 3.0))).alias("ax"),
                F.when(zero, F.lit(0.0)).otherwise(area * (o["y"] + F.try_divide(t["v"], a2 * 3.0))).alias("ay"),
            )

        return let(sums, finish)

    return let(F.get(ring, 0), with_origin)


def _flat_rings(geom: Column, fn) -> Column:
    """``fn(ring, is_hole)`` over every ring of every part, flattened."""
    return F.flatten(
        F.transform(geom["polys"], lambda part: F.transform(part, lambda ring, i: fn(ring, i > 0)))
    )


def _total(arr: Column, fields) -> Column:
    zero = F.struct(*[F.lit(0.0).alias(f) for f in fields])
    return F.aggregate(arr, zero, lambda acc, s: F.struct(*[(acc[f] + s[f]).alias(f) for f in fields]))


def measures(geom: Column) -> Column:
    """``struct(length_m, area_m2, cx, cy)`` of a planar geometry.

    Lines: total length and length-weighted mean of segment midpoints.
    Polygons: |shells| - |holes| over all parts and the area-weighted centroid.
    Points: the point itself, zero length and area.
    """
    gtype = geom["type"]
    is_line = gtype.isin(*LINE_TYPES)
    is_poly = gtype.isin(*POLYGON_TYPES)
    first = first_vertex(geom)

    def from_line_totals(t):
        return F.struct(
            t["len"].alias("length_m"), F.lit(0.0).alias("area_m2"),
            F.try_divide(t["sx"], t["len"]).alias("cx"), F.try_divide(t["sy"], t["len"]).alias("cy"),
        )

    def from_ring_totals(t):
        return F.struct(
            F.lit(0.0).alias("length_m"), t["area"].alias("area_m2"),
            F.try_divide(t["ax"], t["area"]).alias("cx"), F.try_divide(t["ay"], t["area"]).alias("cy"),
        )

    line = let(_total(_flat_rings(geom, lambda ring, hole: _line_stats(ring)), ("len", "sx", "sy")), from_line_totals)
    poly = let(_total(_flat_rings(geom, _ring_stats), ("area", "ax", "ay")), from_ring_totals)
    point = F.struct(F.lit(0.0).alias("length_m"), F.lit(0.0).alias("area_m2"),
                     first["x"].alias("cx"), first["y"].alias("cy"))
    return F.when(is_line, line).when(is_poly, poly).otherwise(point)


def bounds(geom: Column) -> Column:
    """``struct(xmin, ymin, xmax, ymax)`` over all vertices."""
    vs = all_vertices(geom)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def flat_coordinates(geom: Column) -> dict[str, Column]:
    """Flat x / y arrays plus ring sizes and rings-per-part counts.

    This is the Arrow-friendly layout handed to the vectorised validity check.
    """
    polys = geom["polys"]
    return {
        "xs": F.transform(all_vertices(geom), lambda v: v["x"]),
        "ys": F.transform(all_vertices(geom), lambda v: v["y"]),
        "ring_sizes": F.flatten(F.transform(polys, lambda part: F.transform(part, lambda r: F.size(r)))),
        "part_rings": F.transform(polys, lambda part: F.size(part)),
    }
