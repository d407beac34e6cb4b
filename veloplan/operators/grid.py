"""Hexagon grid cover of the study area, cell boundaries and the map centre.

The cover is generated, not joined: candidate cells of the extent's bounding
box are produced with ``range`` + ``explode(sequence(...))`` (one row per
candidate, spread over partitions), their centres are taken to lon/lat with
the inverse projection, and a containment predicate keeps those inside the
extent.  For a convex hull the predicate is an unrolled conjunction of
half-plane tests on literals, so it stays in whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.functions.columns import let
from veloplan.functions.geometry import bounds, to_lonlat, _segments
from veloplan.functions.hexgrid import SQRT3, HexGrid
from veloplan.functions.projection import NUMPY_MATH, PLANE_2180, forward, inverse, vertex_to_2180
from veloplan.operators.extent import bounding_box, hull_of, lonlat_vertices
from veloplan.sources.layers import CORE_LAYERS, POLYGON_LAYERS

GRID_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.StringType()),
        T.StructField("q", T.LongType()),
        T.StructField("r", T.LongType()),
        T.StructField("cx", T.DoubleType()),
        T.StructField("cy", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)


def _with_centres(df: DataFrame, grid: HexGrid) -> DataFrame:
    cx = grid.centre_x(F.col("q"), F.col("r"))
    cy = grid.centre_y(F.col("q"), F.col("r"))
    df = df.withColumn("cx", cx).withColumn("cy", cy)
    ll = inverse(F.col("cx"), F.col("cy"), PLANE_2180)
    return df.withColumn("_ll", ll).withColumn("lng", F.col("_ll._1")).withColumn("lat", F.col("_ll._2")).drop("_ll")


def _plane_box_of_lonlat_polygon(corners: list[tuple[float, float]], steps: int = 64):
    """Plane bounding box of a lon/lat polygon, edges densified (parallels bend in the plane)."""
    pts = []
    ring = list(corners) + [corners[0]]
    for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
        t = np.linspace(0.0, 1.0, steps + 1)
        pts.append(np.column_stack([x0 + (x1 - x0) * t, y0 + (y1 - y0) * t]))
    arr = np.vstack(pts)
    x, y = forward(arr[:, 0], arr[:, 1], PLANE_2180, NUMPY_MATH)
    return float(x.min()), float(y.min()), float(x.max()), float(y.max())


def candidate_cells(spark: SparkSession, grid: HexGrid, box) -> DataFrame:
    """All cells whose centre can fall in the plane box ``(xmin, ymin, xmax, ymax)``."""
    xmin, ymin, xmax, ymax = box
    _, _, rmin, rmax = grid.axial_range(xmin, ymin, xmax, ymax)
    pad = 4.0 * grid.edge
    w = grid.edge * SQRT3
    rows = spark.range(rmin, rmax + 1).withColumnRenamed("id", "r")
    qlo = F.floor(F.lit((xmin - pad) / w) - F.col("r") / 2.0)
    qhi = F.ceil(F.lit((xmax + pad) / w) - F.col("r") / 2.0)
    return rows.select(F.explode(F.sequence(qlo, qhi)).alias("q"), "r")


def _finish(df: DataFrame, grid: HexGrid) -> DataFrame:
    return df.select(grid.cell_id(F.col("q"), F.col("r")).alias("cell_id"), "q", "r", "cx", "cy", "lng", "lat")


def cells_in_convex(spark: SparkSession, grid: HexGrid, corners: list[tuple[float, float]]) -> DataFrame:
    """Cells whose lon/lat centre lies inside or on a counter-clockwise convex polygon."""
    box = _plane_box_of_lonlat_polygon(corners)
    cand = _with_centres(candidate_cells(spark, grid, box), grid)
    inside: Column = F.lit(True)
    ring = list(corners) + [corners[0]]
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        inside = inside & (
            (F.col("lat") - ay) * (bx - ax) - (F.col("lng") - ax) * (by - ay) >= 0.0
        )
    return _finish(cand.where(inside), grid)


def cells_in_box(spark: SparkSession, grid: HexGrid, bbox) -> DataFrame:
    lo_x, lo_y, hi_x, hi_y = bbox
    corners = [(lo_x, lo_y), (hi_x, lo_y), (hi_x, hi_y), (lo_x, hi_y)]
    box = _plane_box_of_lonlat_polygon(corners)
    cand = _with_centres(candidate_cells(spark, grid, box), grid)
    keep = F.col("lng").between(lo_x, hi_x) & F.col("lat").between(lo_y, hi_y)
    return _finish(cand.where(keep), grid)


def _inside_ring(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray cast of (px, py) against one ring."""
    return F.aggregate(
        _segments(ring),
        F.lit(False),
        lambda acc, s: acc
        != (
            ((s["ay"] > py) != (s["by"] > py))
            & (px < s["ax"] + F.try_divide((py - s["ay"]) * (s["bx"] - s["ax"]), s["by"] - s["ay"]))
        ),
    )


def inside_polygon(polys: Column, px: Column, py: Column) -> Column:
    """Point inside any part: inside the shell and outside every hole."""
    return F.exists(
        polys,
        lambda part: _inside_ring(F.get(part, 0), px, py)
        & ~F.exists(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), lambda h: _inside_ring(h, px, py)),
    )


#: Longitudes and latitudes where the plane of EPSG:2180 is one-to-one (80 degrees around its meridian).
PLANE_DOMAIN = (-61.0, -90.0, 99.0, 90.0)
#: Greatest number of degrees between the points that follow the bent image of a lon/lat box edge in the plane.
BOX_STEP_DEG = 0.25
#: Rows of cells that one task takes from a polygon at a time.
BAND_ROWS = 64


def _box_margin(box: Column, most: float) -> Column:
    """Metres by which a box edge, followed in steps, may bend beyond its points: ``most`` at the greatest step.

    The bend falls with the square of the step, so a small polygon meets hardly any cell beside its own.
    """
    step = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"]) / BOX_STEP_DEG
    return F.least(step * step, F.lit(1.0)) * most + 0.01


def _plane_box(box: Column) -> Column:
    """Plane bounding box of a lon/lat box ``struct(xmin, ymin, xmax, ymax)``, its edges followed in steps."""
    def edges(b):
        width, height = b["xmax"] - b["xmin"], b["ymax"] - b["ymin"]
        steps = F.ceil(F.greatest(width, height) / BOX_STEP_DEG).cast("int") + 1

        def around(i):
            x, y = b["xmin"] + width * i / steps, b["ymin"] + height * i / steps
            return F.array(*[F.struct(px.alias("x"), py.alias("y"))
                             for px, py in ((x, b["ymin"]), (x, b["ymax"]), (b["xmin"], y), (b["xmax"], y))])

        return F.transform(F.flatten(F.transform(F.sequence(F.lit(0), steps), around)),
                           lambda v: vertex_to_2180(v, F.lit(4326), (4326,)))

    return let(let(box, edges), lambda ring: bounds(F.struct(F.array(F.array(ring)).alias("polys"))))


def polygonal_cover(normalised: dict[str, DataFrame], names, grid: HexGrid) -> DataFrame:
    """Cells whose lon/lat centre lies inside at least one polygon of the named layers.

    Polygons are taken in lon/lat, as their source gave them where it did.  Each one
    explodes to the candidate cells of its bounding box, in bands of rows that spread over
    the tasks, so the work is proportional to the area and a large polygon is shared out.
    Cells exist only in ``PLANE_DOMAIN``; what lies outside, such as plane metres tagged as
    lon/lat, covers none.
    """
    polys = reduce(DataFrame.unionByName, [
        normalised[n].select(F.coalesce("lonlat", to_lonlat(F.col("geom"))["polys"]).alias("ll")) for n in names
    ])
    cand = _with_centres(cells_near(polys, grid), grid)
    # bound once, else the projection of the centre is worked out again for every edge
    centre = F.struct("lng", "lat")
    hit = cand.where(let(centre, lambda c: inside_polygon(F.col("ll"), c["lng"], c["lat"])))
    return _finish(hit.select("q", "r", "cx", "cy", "lng", "lat").dropDuplicates(["q", "r"]), grid)


def cells_near(polys: DataFrame, grid: HexGrid) -> DataFrame:
    """``(ll, r, q)``: every polygon ``ll`` with the cells whose centre can lie in its bounding box."""
    s = grid.edge
    w = s * SQRT3
    lo_x, lo_y, hi_x, hi_y = PLANE_DOMAIN
    clipped = let(bounds(F.struct(F.col("ll").alias("polys"))), lambda b: F.struct(
        F.greatest(b["xmin"], F.lit(lo_x)).alias("xmin"), F.greatest(b["ymin"], F.lit(lo_y)).alias("ymin"),
        F.least(b["xmax"], F.lit(hi_x)).alias("xmax"), F.least(b["ymax"], F.lit(hi_y)).alias("ymax")))
    # ranges are tested inside explode: a filter would be pushed below the columns and work them out again
    inner = F.filter(F.array(clipped), lambda b: (b["xmin"] <= b["xmax"]) & (b["ymin"] <= b["ymax"]))
    boxed = polys.select("ll", F.explode(inner).alias("box"))
    boxed = boxed.select("ll", _plane_box(F.col("box")).alias("b"), _box_margin(F.col("box"), 4.0 * s).alias("pad"))
    first = F.ceil((F.col("b.ymin") - F.col("pad")) / (1.5 * s)).cast("bigint")
    last = F.floor((F.col("b.ymax") + F.col("pad")) / (1.5 * s)).cast("bigint")
    boxed = boxed.select("ll", "b", "pad", first.alias("first"), last.alias("last"))
    starts = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.lit(BAND_ROWS).cast("bigint")))
    bands = boxed.select("ll", "b", "pad", "last", F.explode(starts).alias("band"))
    bands = bands.repartition("band", "b")
    rows = bands.select("ll", "b", "pad", F.explode(F.sequence("band", F.least(F.col("band") + BAND_ROWS - 1, "last"))).alias("r"))
    west = F.ceil((F.col("b.xmin") - F.col("pad")) / w - F.col("r") / 2.0).cast("bigint")
    east = F.floor((F.col("b.xmax") + F.col("pad")) / w - F.col("r") / 2.0).cast("bigint")
    columns = rows.select("ll", "r", west.alias("west"), east.alias("east"))
    return columns.select("ll", "r", F.explode(F.when(F.col("west") <= F.col("east"), F.sequence("west", "east"))).alias("q"))


def empty_grid(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GRID_SCHEMA)


def grid_cover(spark: SparkSession, normalised: dict[str, DataFrame], grid: HexGrid = HexGrid(9)) -> DataFrame:
    """Cells covering the study area.

    Extent: the lon/lat convex hull of the vertices of the non-empty core
    layers; if it has no area, their lon/lat bounding box; if that has no area
    either, no cells.  With no core layer, the union of the polygon layers.
    """
    core = [n for n in CORE_LAYERS if n in normalised]
    pts = lonlat_vertices(normalised, core)
    hull = hull_of(pts)
    if len(hull) >= 3:
        return cells_in_convex(spark, grid, hull)
    if hull:
        bbox = bounding_box(pts)
        if bbox and bbox[2] > bbox[0] and bbox[3] > bbox[1]:
            return cells_in_box(spark, grid, bbox)
        return empty_grid(spark)
    # no vertex in any core layer: the polygon layers define the area
    polys = [n for n in POLYGON_LAYERS if n in normalised]
    if polys:
        return polygonal_cover(normalised, polys, grid)
    return empty_grid(spark)


def cell_boundaries(cells: DataFrame, grid: HexGrid = HexGrid(9)) -> DataFrame:
    return cells.select("cell_id", grid.boundary(F.col("q"), F.col("r")).alias("boundary"))


def map_center(cells: DataFrame) -> DataFrame:
    """Mean of the cell centres in the plane, taken to lon/lat (cells are equal-area and disjoint)."""
    agg = cells.agg(F.count(F.lit(1)).alias("n_cells"), F.avg("cx").alias("mx"), F.avg("cy").alias("my"))
    ll = inverse(F.col("mx"), F.col("my"), PLANE_2180)
    return agg.select("n_cells", ll["_1"].alias("lng"), ll["_2"].alias("lat"))


def disk_cells(grid: HexGrid, spark: SparkSession, q0: int, r0: int, k: int) -> DataFrame:
    """The 3k(k+1)+1 cells within k steps of a centre cell, as a generated frame."""
    span = spark.range(-k, k + 1).withColumnRenamed("id", "dq")
    cells = span.select("dq", F.explode(F.sequence(F.lit(-k).cast("bigint"), F.lit(k).cast("bigint"))).alias("dr"))
    cells = cells.where(F.abs(F.col("dq") + F.col("dr")) <= k)
    cells = cells.select((F.col("dq") + q0).alias("q"), (F.col("dr") + r0).alias("r"))
    return _finish(_with_centres(cells, grid), grid)

