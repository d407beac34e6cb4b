"""Length of lines inside polygons, overlapping polygons counted once.

The plane is cut into square tiles, and segments at the borders of the tiles.  A
polygon is dealt to the horizontal bands that its edges touch, each with only those
edges: they decide for every point of the band whether it lies inside.  A tile that
lies wholly inside one polygon needs no other; one where the borders of many polygons
meet is cut into smaller tiles.  So a segment meets few polygons, however many overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veloplan.functions.columns import let
from veloplan.functions.lines import line_segments, ring_edges
from veloplan.session import stored

#: Height in metres of a band, and side of the largest tiles.
BAND = 256.0
#: Tiles are cut into 4 x 4 smaller ones, down to this side.
LEAST_SIDE = 4.0
#: Number of borders in a tile that segments meet without smaller tiles.
FEW = 8


def _steps(low: Column, high: Column, side: float) -> Column:
    return F.explode(F.sequence(F.floor(low / side), F.floor(high / side)))


def polygon_bands(polygons: DataFrame) -> DataFrame:
    """``(part, band, edges)`` of every part of every polygon; equal parts fall together."""
    parts = polygons.select(F.explode("geom.polys").alias("rings")).select(F.xxhash64("rings").alias("part"), "rings")
    edges = parts.select("part", F.explode(F.flatten(F.transform("rings", ring_edges))).alias("e"))
    edges = edges.select("part", "e", _steps(F.least("e.ay", "e.by"), F.greatest("e.ay", "e.by"), BAND).alias("band"))
    return edges.groupBy("part", "band").agg(F.collect_set("e").alias("edges"))


def _cut(segments: DataFrame, axis: str, side: float) -> DataFrame:
    """Segments cut at the multiples of ``side`` on an axis; ``t<axis>`` numbers the strip of each piece."""
    a, b, strip = F.col("a" + axis), F.col("b" + axis), F.col("t" + axis)
    rows = segments.drop("t" + axis).withColumn("t" + axis, _steps(F.least(a, b), F.greatest(a, b), side))
    ends = [F.try_divide((strip + k) * side - a, b - a) for k in (0, 1)]
    start = F.coalesce(F.greatest(F.least(*ends), F.lit(0.0)), F.lit(0.0))
    end = F.coalesce(F.least(F.greatest(*ends), F.lit(1.0)), F.lit(1.0))
    rows = rows.withColumns({"from": start, "to": end})
    at = {f"{e}{c}": F.col("a" + c) + F.col(t) * (F.col("b" + c) - F.col("a" + c)) for e, t in (("a", "from"), ("b", "to")) for c in "xy"}
    return rows.withColumns(at).drop("from", "to")


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Whether an odd number of edges lies to the left of a point."""
    left = F.filter(edges, lambda e: ((e["ay"] > y) != (e["by"] > y))
                    & (e["ax"] + F.try_divide((y - e["ay"]) * (e["bx"] - e["ax"]), e["by"] - e["ay"]) < x))
    return F.size(left) % 2 == 1


def _covered(edges: Column) -> Column:
    """Stretches ``struct(from, to)`` of the segment ``ax .. by``, as shares of it, inside the polygon of ``edges``.

    Every crossing with an edge is a cut, and the middle of each stretch decides for it,
    so that a line through a vertex or along an edge does no harm.
    """
    ax, ay, dx, dy = F.col("ax"), F.col("ay"), F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")

    def crossing(e):
        one = dx * (e["ay"] - ay) - dy * (e["ax"] - ax)
        other = dx * (e["by"] - ay) - dy * (e["bx"] - ax)
        share = F.try_divide(one, one - other)
        x, y = e["ax"] + share * (e["bx"] - e["ax"]), e["ay"] + share * (e["by"] - e["ay"])
        return F.when(one * other <= 0, F.try_divide((x - ax) * dx + (y - ay) * dy, dx * dx + dy * dy))

    def inside(stretch):
        middle = (stretch["from"] + stretch["to"]) / 2
        return _inside(edges, ax + middle * dx, ay + middle * dy)

    cuts = F.filter(F.transform(edges, crossing), lambda t: (t > 0) & (t < 1))
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0)), cuts, F.array(F.lit(1.0)))))
    return let(cuts, lambda c: F.filter(
        F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1),
                   lambda u, v: F.struct(u.alias("from"), v.alias("to"))), inside))


def _touches(e: Column, x: Column, y: Column, side: float) -> Column:
    """Whether an edge runs through the tile whose least corner is ``x, y``."""
    rise = e["by"] - e["ay"]

    def at(height):
        share = F.coalesce(F.try_divide(height - e["ay"], rise), F.lit(0.0))
        return e["ax"] + F.greatest(F.least(share, F.lit(1.0)), F.lit(0.0)) * (e["bx"] - e["ax"])

    level = rise == 0
    low, high = F.when(level, e["ax"]).otherwise(at(y)), F.when(level, e["bx"]).otherwise(at(y + side))
    return ((F.least(e["ay"], e["by"]) <= y + side) & (F.greatest(e["ay"], e["by"]) >= y)
            & (F.least(low, high) <= x + side) & (F.greatest(low, high) >= x))


def _met(near: DataFrame, side: float) -> DataFrame:
    """``(tx, ty, edges, whole)``: polygons whose border runs through a tile, or that hold the ``whole`` tile."""
    x, y = F.col("tx") * side, F.col("ty") * side
    place = F.when(F.exists("edges", lambda e: _touches(e, x, y, side)), F.lit(False)).when(
        _inside(F.col("edges"), x + side / 2, y + side / 2), F.lit(True))
    # explode works the place out once, a filter would do so again
    found = near.select("tx", "ty", "edges", F.explode(F.array(place)).alias("whole")).where(F.col("whole").isNotNull())
    return found.withColumn("edges", F.when(~F.col("whole"), F.col("edges")))


def _inside_by_piece(pieces: DataFrame, borders: DataFrame) -> DataFrame:
    """``(path, m)``: lengths of the pieces inside the polygons whose borders run through their tiles."""
    inside = pieces.join(borders, ["tx", "ty"]).withColumn("s", F.explode(_covered(F.col("edges")))).drop("edges")
    # the ends tell a piece from one of the same segment that only touches the tile
    piece = ["tx", "ty", "path", "line", "segment", "ax", "ay", "bx", "by"]
    before = Window.partitionBy(*piece).orderBy("s.from", "s.to").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("s.to").over(before), F.lit(0.0))
    new = F.greatest(F.col("s.to") - F.greatest("s.from", reached), F.lit(0.0))
    return inside.select("path", (new * _length()).alias("m"))


def _length() -> Column:
    return F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))


def length_inside(paths: DataFrame, id_column: str, polygons: DataFrame) -> DataFrame:
    """``(id_column, inside_m)`` of the paths that run through a polygon.

    Both geometries are in the plane.  A stretch inside several polygons counts once; the lines
    of a path are measured one by one.  Stretches exactly along an edge may count or not.
    """
    side = BAND
    segments = line_segments(paths.withColumnRenamed(id_column, "path"), "path")
    pieces = stored(_cut(_cut(segments, "y", side), "x", side), "pieces")
    xs = [F.transform("edges", lambda e: e["ax"]), F.transform("edges", lambda e: e["bx"])]
    low, high = F.least(*map(F.array_min, xs)), F.greatest(*map(F.array_max, xs))
    near = polygon_bands(polygons).select(F.col("band").alias("ty"), "edges", _steps(low, high, side).alias("tx"))
    near = near.join(pieces.select("tx", "ty").distinct(), ["tx", "ty"])
    lengths = []
    while True:
        met = stored(_met(near, side), "borders")
        tiles = met.groupBy("tx", "ty").agg(F.max("whole").alias("whole"), F.count("*").alias("n"))
        crowded = ~F.col("whole") & (F.col("n") > FEW) & F.lit(side > LEAST_SIDE)
        tiles = stored(tiles.select("tx", "ty", "whole", crowded.alias("crowded")), "tiles")
        here = tiles.where("not whole and not crowded").select("tx", "ty")
        lengths += [pieces.join(tiles.where("whole").select("tx", "ty"), ["tx", "ty"]).select("path", _length().alias("m")),
                    _inside_by_piece(pieces.join(here, ["tx", "ty"]), met.join(here, ["tx", "ty"]).select("tx", "ty", "edges"))]
        rest = tiles.where("crowded").select("tx", "ty")
        if rest.isEmpty():
            break
        side /= 4
        inner = _cut(_cut(pieces.join(rest, ["tx", "ty"]), "y", side), "x", side)
        pieces = stored(inner, "pieces")
        children = pieces.select("tx", "ty", *(F.floor(F.col(c) / 4).alias("o" + c) for c in ("tx", "ty"))).distinct()
        outer = met.join(rest, ["tx", "ty"]).select(F.col("tx").alias("otx"), F.col("ty").alias("oty"), "edges")
        bottom = F.col("ty") * side
        in_band = F.filter("edges", lambda e: (F.least(e["ay"], e["by"]) <= bottom + side) & (F.greatest(e["ay"], e["by"]) >= bottom))
        near = outer.join(children, ["otx", "oty"]).select("tx", "ty", in_band.alias("edges"))
    total = reduce(DataFrame.unionByName, lengths)
    return total.groupBy(F.col("path").alias(id_column)).agg(F.sum("m").alias("inside_m"))
