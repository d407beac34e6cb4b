import math
import random

import numpy as np
from helpers import line, poly, ring, square

from veloplan.functions.geometry import GEOMETRY
from veloplan.operators.overlay import _met, length_inside, polygon_bands


def _geometries(spark, name, rows):
    return spark.createDataFrame(list(rows.items()), f"{name} long, geom {GEOMETRY.simpleString()}")


def _inside(rings, x, y):
    odd = np.zeros(len(x), dtype=bool)
    for r in rings:
        xs, ys = np.array([v["x"] for v in r]), np.array([v["y"] for v in r])
        for ax, ay, bx, by in zip(xs, ys, np.roll(xs, -1), np.roll(ys, -1)):
            if ay != by:
                odd ^= ((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / (by - ay))
    return odd


def _sampled(geom, polygons, n=4000):
    """Length inside any polygon, from the middles of many short stretches."""
    total = 0.0
    for part in geom["polys"]:
        vertices = [(v["x"], v["y"]) for v in part[0]]
        for (ax, ay), (bx, by) in zip(vertices, vertices[1:]):
            t = (np.arange(n) + 0.5) / n
            x, y = ax + t * (bx - ax), ay + t * (by - ay)
            hit = np.zeros(n, dtype=bool)
            for p in polygons:
                for rings in p["polys"]:
                    hit |= _inside(rings, x, y)
            total += hit.mean() * math.hypot(bx - ax, by - ay)
    return total


def test_equals_sampling_along_the_lines(spark):
    rng = random.Random(11)
    polygons = {}
    for k in range(25):
        cx, cy, size = rng.uniform(0, 3000), rng.uniform(0, 3000), rng.choice([60, 200, 900])
        corners = [(cx + size * rng.uniform(0.5, 1) * math.cos(a), cy + size * rng.uniform(0.5, 1) * math.sin(a)) for a in np.linspace(0, 2 * math.pi, 14)[:-1]]
        hole = ring(*[(cx + size / 4 * math.cos(a), cy + size / 4 * math.sin(a)) for a in np.linspace(0, 2 * math.pi, 7)[:-1]])
        polygons[k] = poly(ring(*corners, corners[0]), hole) if k % 3 == 0 else poly(ring(*corners))
    polygons[100] = polygons[4]
    paths = {k: line(*[(rng.uniform(-200, 3200), rng.uniform(-200, 3200)) for _ in range(rng.randint(2, 5))]) for k in range(30)}
    got = dict(length_inside(_geometries(spark, "id", paths), "id", _geometries(spark, "p", polygons)).collect())
    for k, geom in paths.items():
        lengths = sum(math.hypot(b["x"] - a["x"], b["y"] - a["y"]) for a, b in zip(geom["polys"][0][0], geom["polys"][0][0][1:]))
        assert abs(got.get(k, 0.0) - _sampled(geom, polygons.values())) < lengths * 0.003 + 0.5


def test_lines_that_start_on_edges_or_cross_corners(spark):
    polygons = {1: poly(square(0, 0, 512)), 2: poly(square(256, 0, 512))}
    paths = {
        1: line((0, 100), (300, 100)),  # starts on an edge
        2: line((-100, -100), (612, 612)),  # through two corners of the first square
        3: line((0, 256), (768, 256)),  # along the border of two bands
        4: line((100, 600), (200, 600)),  # outside
        5: line((900, 10), (700, 10), (700, 20), (900, 20)),
        6: line((50, 50), (50, 50), (60, 50)),
    }
    got = dict(length_inside(_geometries(spark, "id", paths), "id", _geometries(spark, "p", polygons)).collect())
    want = {1: 300, 2: 512 * math.sqrt(2), 3: 768, 5: 68 * 2 + 10, 6: 10}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_no_polygons(spark):
    paths = _geometries(spark, "id", {1: line((0, 0), (5, 5))})
    assert length_inside(paths, "id", _geometries(spark, "p", {1: poly(square(0, 0, 1))}).limit(0)).count() == 0


def test_crowd_of_overlapping_polygons(spark):
    rng = random.Random(5)
    polygons = {k: poly(square(rng.uniform(0, 400), rng.uniform(0, 400), rng.choice([20, 90]))) for k in range(60)}
    paths = {k: line(*[(rng.uniform(0, 500), rng.uniform(0, 500)) for _ in range(3)]) for k in range(8)}
    got = dict(length_inside(_geometries(spark, "id", paths), "id", _geometries(spark, "p", polygons)).collect())
    assert all(abs(got.get(k, 0.0) - _sampled(geom, polygons.values())) < 1 for k, geom in paths.items())


def test_tile_inside_a_polygon_needs_no_edges(spark):
    near = polygon_bands(_geometries(spark, "p", {1: poly(square(-10, -10, 700))})).where("band = 0").selectExpr("0L ty", "edges", "explode(array(-1L, 0L, 5L)) tx")
    assert {(r["tx"], r["whole"], r["edges"] is None) for r in _met(near, 256.0).collect()} == {(-1, False, False), (0, True, True)}
