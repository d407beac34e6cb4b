"""Exact distance from points to the nearest path, however far away.

Points and paths are dealt to square tiles.  Starting from tiles that hold the
whole region, each step halves their sides twice and keeps, for every tile with
points, only the path tiles that can still hold the nearest path: those no farther
than the farthest corner of the best one.  A point then meets the segments of the
few tiles left, near or far.  The denser the paths, the smaller the last tiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veloplan.functions.lines import line_segments
from veloplan.session import stored

#: Greatest and least side in metres of the last tiles.
TILE, LEAST_TILE = 128.0, 16.0
#: Mean number of segments through a tile that calls for smaller ones.
CROWD = 4
#: Each step splits a tile into 4 x 4.
BITS = 2


def _tile(x: Column, y: Column, prefix: str, side: float) -> list[Column]:
    return [F.floor(x / side).alias(f"{prefix}x"), F.floor(y / side).alias(f"{prefix}y")]


def tile_side(segments: DataFrame) -> float:
    """Side of the last tiles, by the length of path in the tiles that hold any."""
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    tiles = segments.groupBy(*_tile(F.col("ax"), F.col("ay"), "s", TILE)).agg(F.sum(length).alias("m"))
    metres = tiles.agg(F.avg("m")).first()[0] or 0.0
    side = TILE
    while side > LEAST_TILE and metres * side / TILE**2 > CROWD:
        side /= 2
    return side


def _segment_tiles(segments: DataFrame, id_column: str, side: float) -> DataFrame:
    """Segments by tile; one longer than a tile has a row for each of its equal parts, in the tile of their middle."""
    parts = F.greatest(F.ceil(F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")) / side), F.lit(1))
    cut = segments.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(1), F.col("parts"))))
    middle = (F.col("part") - 0.5) / F.col("parts")
    x, y = (F.col("a" + c) + middle * (F.col("b" + c) - F.col("a" + c)) for c in "xy")
    return cut.select(id_column, "ax", "ay", "bx", "by", *_tile(x, y, "s", side))


def _coarse(tiles: DataFrame, prefix: str, steps: int, *keep: Column) -> DataFrame:
    return tiles.select(*(F.shiftright(prefix + c, BITS * steps).alias(prefix + c) for c in "xy"), *keep).distinct()


def _bounds(tiles: DataFrame, prefix: str):
    return tiles.agg(*(f(prefix + c) for c in "xy" for f in (F.min, F.max))).first()


def _candidate_tiles(points: DataFrame, segments: DataFrame, least: float) -> DataFrame:
    """``(px, py, sx, sy)``: for every tile with points, the path tiles that can hold their nearest path."""
    p, s = _bounds(points, "p"), _bounds(segments, "s")
    width = max(max(p[1], s[1]) - min(p[0], s[0]), max(p[3], s[3]) - min(p[2], s[2])) + 1
    top = -(-int(width).bit_length() // BITS)
    scale = BITS * top
    region = [F.struct(F.lit(x).alias("sx"), F.lit(y).alias("sy"))  # at most 2 x 2 tiles
              for x in range(s[0] >> scale, (s[1] >> scale) + 1) for y in range(s[2] >> scale, (s[3] >> scale) + 1)]
    found = _coarse(points, "p", top).select("px", "py", F.explode(F.array(*region)).alias("s")).select("px", "py", "s.*")
    for level in range(top - 1, -1, -1):
        side = least * (1 << BITS * level)
        for tiles, prefix in ((points, "p"), (segments, "s")):
            inner = [F.shiftright(prefix + c, BITS).alias("o" + c) for c in "xy"]
            children = _coarse(tiles, prefix, level).select("*", *inner)
            outer = found.withColumnsRenamed({prefix + "x": "ox", prefix + "y": "oy"})
            found = outer.join(children, ["ox", "oy"]).drop("ox", "oy")
        apart = [F.abs(F.col("p" + c) - F.col("s" + c)) for c in "xy"]
        # a part reaches up to half a tile beyond the tile that holds its middle
        nearest = F.hypot(*(F.greatest(d - 1, F.lit(0)) * side for d in apart)) - least / 2
        farthest = F.min(F.hypot(*((d + 1) * side for d in apart))).over(Window.partitionBy("px", "py"))
        found = stored(found.withColumn("most", farthest).where(nearest <= F.col("most")).drop("most"), "tiles")
    return found


def _distances(near: DataFrame, segments: DataFrame) -> DataFrame:
    """Distance ``d`` from every point to every segment of its tiles, in plain columns, which are quick to work out."""
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    x, y, t = F.col("cx") - F.col("ax"), F.col("cy") - F.col("ay"), F.col("along")
    along = F.coalesce(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0))
    distance = F.when(t <= 0, F.hypot(x, y)).when(t >= 1, F.hypot(F.col("cx") - F.col("bx"), F.col("cy") - F.col("by")))
    return near.join(segments, ["sx", "sy"]).withColumn("along", along).withColumn("d", distance.otherwise(F.hypot(x - t * dx, y - t * dy)))


def nearest_path(points: DataFrame, keys: list[str], paths: DataFrame, id_column: str) -> DataFrame:
    """Distance from every point to the nearest path, and the id of that path.

    ``points`` has ``keys``, ``cx`` and ``cy`` in the plane; ``paths`` a geometry of lines.
    Of paths equally near, the least id counts.  Returns ``(*keys, distance_m, nearest_id)``;
    without any path both are null.
    """
    lines = line_segments(paths, id_column)
    side = tile_side(lines)
    points = stored(points.select(*keys, "cx", "cy", *_tile(F.col("cx"), F.col("cy"), "p", side)), "points")
    segments = stored(_segment_tiles(lines, id_column, side), "segments")
    if points.isEmpty() or segments.isEmpty():
        return points.select(*keys, F.lit(None).cast("double").alias("distance_m"), F.lit(None).cast(paths.schema[id_column].dataType).alias("nearest_id"))
    near = points.join(_candidate_tiles(points, segments, side), ["px", "py"])
    corner = [F.greatest(F.col("s" + c) * side - F.col("c" + c), F.col("c" + c) - (F.col("s" + c) + 1) * side) for c in "xy"]
    least = F.hypot(*(F.greatest(d, F.lit(0.0)) for d in corner)) - side / 2
    most = F.hypot(*(F.greatest(d, F.lit(0.0)) + side for d in corner))
    best = F.min(most).over(Window.partitionBy("px", "py", *keys))
    near = near.withColumn("best", best).where(least <= F.col("best")).select(*keys, "cx", "cy", "sx", "sy", least.alias("least"))
    near = stored(near, "near")
    # the least distance alone is found without sorting; then only the segments at that distance are ranked by id
    found = _distances(near, segments).groupBy(*keys).agg(F.min("d").alias("most"))
    found = found.withColumnsRenamed({k: "_" + k for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col("_" + k)) for k in keys])
    close = near.join(found, same).where(F.col("least") <= F.col("most") + 1e-6)
    met = _distances(close, segments).where(F.col("d") <= F.col("most") + 1e-6)
    met = met.select(*keys, F.struct(F.round("d", 6).alias("d"), F.col(id_column).alias("id")).alias("hit"))
    return met.groupBy(*keys).agg(F.min("hit").alias("hit")).select(*keys, F.col("hit.d").alias("distance_m"), F.col("hit.id").alias("nearest_id"))
