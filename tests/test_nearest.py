import math
import random

from helpers import line

from veloplan.functions.geometry import GEOMETRY
from veloplan.functions.lines import line_segments
from veloplan.operators.nearest import TILE, nearest_path, tile_side


def _distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy) if dx or dy else 0.0
    t = min(1.0, max(0.0, t))
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def _paths(spark, paths):
    rows = []
    for key, lines in paths.items():
        parts = [line(*l)["polys"][0] for l in lines]
        rows.append((key, {"type": "MultiLineString", "polys": parts}))
    return spark.createDataFrame(rows, f"objectid long, geom {GEOMETRY.simpleString()}")


def _check(spark, points, paths):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "k long, cx double, cy double")
    got = {r.k: r for r in nearest_path(df, ["k"], _paths(spark, paths), "objectid").collect()}
    assert len(got) == len(points)
    for i, p in enumerate(points):
        each = {key: min(_distance(p, a, b) for l in lines for a, b in zip(l, l[1:])) for key, lines in paths.items()}
        best = min(each.values())
        assert abs(got[i].distance_m - best) < 1e-3
        assert got[i].nearest_id == min(k for k, d in each.items() if d < best + 1e-6)


def test_equals_brute_force_near_and_far(spark):
    rng = random.Random(5)
    paths = {}
    for key in range(120):
        x, y = rng.uniform(0, 9000), rng.uniform(0, 9000)
        walk = [(x, y)]
        for _ in range(rng.randint(1, 5)):
            walk.append((walk[-1][0] + rng.uniform(-300, 300), walk[-1][1] + rng.uniform(-300, 300)))
        paths[key] = [walk, [(x + 900, y), (x + 950, y + 20)]] if key % 7 == 0 else [walk]
    paths[500] = [[(-40000, -3000), (60000, -9000)]]  # one segment much longer than a tile
    points = [(rng.uniform(-500, 9500), rng.uniform(-500, 9500)) for _ in range(150)]
    points += [(400000.0, 250000.0), (-300000.0, 10.0), (4000.0, 90000.0), (-90000.0, -90000.0)]
    _check(spark, points, paths)


def test_equally_near_paths_give_the_least_id(spark):
    paths = {9: [[(0, 0), (100, 0)]], 4: [[(100, 0), (200, 50)]], 6: [[(100, 0), (100, -80)]]}
    _check(spark, [(130.0, -10.0), (100.0, 300.0), (110.0, 0.0)], paths)


def test_without_paths_or_points(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "k long, cx double, cy double")
    row = nearest_path(df, ["k"], _paths(spark, {1: [[(0, 0), (1, 1)]]}).limit(0), "objectid").first()
    assert row.k == 1 and row.distance_m is None and row.nearest_id is None
    assert nearest_path(df.limit(0), ["k"], _paths(spark, {1: [[(0, 0), (1, 1)]]}), "objectid").count() == 0


def test_dense_paths_get_smaller_tiles(spark):
    rng = random.Random(3)
    spots = [(rng.uniform(0, 250), rng.uniform(0, 250)) for _ in range(200)]
    paths = {k: [[(x, y), (x + rng.uniform(-60, 60), y + rng.uniform(-60, 60))]] for k, (x, y) in enumerate(spots)}
    assert tile_side(line_segments(_paths(spark, paths), "objectid")) < TILE
    _check(spark, [(rng.uniform(-50, 300), rng.uniform(-50, 300)) for _ in range(60)] + [(5000.0, 100.0)], paths)
