import math
import random

import pytest
from helpers import layer, line, pt

from veloplan.functions.hexgrid import HexGrid
from veloplan.functions.projection import NUMPY_MATH, PLANE_2180, inverse
from veloplan.operators.extent import convex_hull, layer_extent, outer_vertices
from veloplan.operators.grid import grid_cover, map_center


def _racks(spark, points):
    rows = [{"feature_id": str(i), "geom": pt(x, y), "crs_epsg": 2180} for i, (x, y) in enumerate(points)]
    return {"bike_racks": layer(spark, "bike_racks", rows)}


def test_extent_equals_the_hull_of_all_vertices(spark):
    rng = random.Random(12)
    points = [(500_000 + rng.gauss(0, 60_000), 400_000 + rng.gauss(0, 60_000)) for _ in range(3000)]
    # a long straight side, whose vertices lie on either side of the line that is straight in lon/lat
    points += [(300_000.0 + 4000 * k, 150_000.0 + (k % 3) * 100) for k in range(100)]
    want = convex_hull((float(a), float(b)) for a, b in (inverse(x, y, PLANE_2180, NUMPY_MATH) for x, y in points))
    got = [(r.lng, r.lat) for r in layer_extent(spark, _racks(spark, points)).orderBy("idx").collect()]
    assert len(got) == len(want)
    assert all(math.dist(a, b) < 1e-9 for a, b in zip(got, want))
    left = outer_vertices(spark.createDataFrame(points, "x double, y double")).count()
    assert len(want) <= left < len(points) / 4


@pytest.mark.parametrize("points, cells", [([], False), ([(0, 0)], False), ([(0, 0), (0, 0)], False), ([(0, 0), (3000, 4000)], True), ([(0, 0), (3000, 4000), (3000, 4000)], True)])
def test_cover_of_few_points(spark, points, cells):
    racks = _racks(spark, [(600_000 + x, 300_000 + y) for x, y in points])
    assert (grid_cover(spark, racks, HexGrid(9)).count() > 0) == cells


def test_map_center_is_the_mean_of_cells_in_the_plane(spark):
    cells = spark.createDataFrame([("a", 500_000.0, 300_000.0), ("b", 501_000.0, 300_000.0), ("c", 501_000.0, 303_000.0)], "cell_id string, cx double, cy double")
    row = map_center(cells).first()
    lng, lat = inverse(500_000 + 2000 / 3, 301_000.0, PLANE_2180, NUMPY_MATH)
    assert row.n_cells == 3 and abs(row.lng - lng) < 1e-10 and abs(row.lat - lat) < 1e-10
