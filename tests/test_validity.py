import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reference_validity import check_geometry
from veloplan.functions.geometry import GEOMETRY
from veloplan.functions.rings import plain_area
from veloplan.functions.validity import validity


def flat(polys):
    xs = [v[0] for part in polys for r in part for v in r]
    ys = [v[1] for part in polys for r in part for v in r]
    rs = [len(r) for part in polys for r in part]
    pr = [len(part) for part in polys]
    return xs, ys, rs, pr


def ok(gtype, polys):
    return check_geometry(gtype, *flat(polys))[0]


SQ = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]


def test_simple_shapes():
    assert ok("Polygon", [[SQ]])
    assert ok("Polygon", [[list(reversed(SQ))]])  # orientation does not matter
    assert ok("Point", [[[(1, 2)]]])
    assert ok("LineString", [[[(0, 0), (1, 1)]]])


def test_dirty_shapes():
    assert not ok("Polygon", [[[(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]]])  # bow-tie
    assert not ok("Polygon", [[SQ[:-1]]])  # unclosed
    assert not ok("Polygon", [[[(0, 0), (1, 1), (2, 2), (0, 0)]]])  # zero area
    assert not ok("LineString", [[[(1, 1)]]])  # one vertex
    assert not ok("LineString", [[[(1, 1), (1, 1)]]])  # one distinct vertex
    assert not ok("Point", [[[(math.nan, 1.0)]]])
    assert not ok("Polygon", [])


def test_holes_and_parts():
    hole = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
    outside = [(5, 5), (6, 5), (6, 6), (5, 6), (5, 5)]
    assert ok("Polygon", [[SQ, hole]])
    assert not ok("Polygon", [[SQ, outside]])
    far = [(10, 10), (12, 10), (12, 12), (10, 12), (10, 10)]
    overlapping = [(2, 2), (6, 2), (6, 6), (2, 6), (2, 2)]
    assert ok("MultiPolygon", [[SQ], [far]])
    assert not ok("MultiPolygon", [[SQ], [overlapping]])
    assert not ok("MultiPolygon", [[SQ], [SQ]])


def _hole(*coords):
    return [*coords, coords[0]]


NOTCHED = [(0, 0), (10, 0), (10, 10), (6, 10), (5, 5), (4, 10), (0, 10), (0, 0)]
SLANTED = [(0.1, 0.1), (1.3, 0.7), (0.2, 1.9), (0.1, 0.1)]
CASES = {
    "square": ("Polygon", [[SQ]], True),
    "clockwise": ("Polygon", [[SQ[::-1]]], True),
    "point": ("Point", [[[(1, 2)]]], True),
    "line": ("LineString", [[[(0, 0), (1, 1)]]], True),
    "bow-tie": ("Polygon", [[[(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]]], False),
    "unclosed": ("Polygon", [[SQ[:-1]]], False),
    "zero area": ("Polygon", [[[(0, 0), (1, 1), (2, 2), (0, 0)]]], False),
    "one vertex": ("LineString", [[[(1, 1)]]], False),
    "one distinct vertex": ("LineString", [[[(1, 1), (1, 1)]]], False),
    "not a number": ("Point", [[[(math.nan, 1.0)]]], False),
    "no parts": ("Polygon", [], False),
    "hole": ("Polygon", [[SQ, _hole((1, 1), (2, 1), (2, 2), (1, 2))]], True),
    "hole touching the shell at a vertex": ("Polygon", [[SQ, _hole((0, 2), (2, 1), (2, 3))]], True),
    "hole outside": ("Polygon", [[SQ, _hole((5, 5), (6, 5), (6, 6), (5, 6))]], False),
    "hole over a notch, vertices on the shell": ("Polygon", [[NOTCHED, _hole((4, 10), (5, 5), (6, 10))]], False),
    "hole around a notch": ("Polygon", [[NOTCHED, _hole((4, 10), (5, 2), (6, 10))]], False),
    "nested holes": ("Polygon", [[SQ, _hole((1, 1), (3, 1), (3, 3), (1, 3)), _hole((1.5, 1.5), (2, 1.5), (2, 2))]], False),
    "parts apart": ("MultiPolygon", [[SQ], [[(10, 10), (12, 10), (12, 12), (10, 10)]]], True),
    "parts sharing an edge": ("MultiPolygon", [[SQ], [[(4, 0), (8, 0), (8, 4), (4, 4), (4, 0)]]], True),
    "parts sharing half an edge": ("MultiPolygon", [[SQ], [[(4, 2), (8, 2), (8, 8), (4, 8), (4, 2)]]], True),
    "parts sharing a slanted edge": ("MultiPolygon", [[SLANTED], [[(1.3, 0.7), (0.2, 1.9), (3.3, 2.7), (1.3, 0.7)]]], True),
    "part filling a hole": ("MultiPolygon", [[SQ, _hole((1, 1), (2, 1), (2, 2), (1, 2))], [_hole((1, 1), (2, 1), (2, 2), (1, 2))]], True),
    "parts overlapping": ("MultiPolygon", [[SQ], [[(2, 2), (6, 2), (6, 6), (2, 6), (2, 2)]]], False),
    "parts crossing at vertices only": ("MultiPolygon", [[SQ], [[(0, 0), (4, 4), (8, 0), (0, 0)]]], False),
    "part inside, sharing an edge": ("MultiPolygon", [[SQ], [[(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]]], False),
    "equal parts": ("MultiPolygon", [[SQ], [SQ]], False),
    "equal parts, other start": ("MultiPolygon", [[SQ], [[(4, 4), (0, 4), (0, 0), (4, 0), (4, 4)]]], False),
}


@pytest.fixture(scope="module")
def flags(spark):
    def struct(gtype, polys):
        return gtype, [[[(float(x), float(y)) for x, y in r] for r in part] for part in polys]

    rows = [(name, struct(gtype, polys)) for name, (gtype, polys, _) in CASES.items()]
    frame = spark.createDataFrame(rows, f"name string, geom {GEOMETRY.simpleString()}").withColumn("v", validity(F.col("geom")))
    return {r["name"]: r["v"] for r in frame.select("name", "v").collect()}


@pytest.mark.parametrize("name", CASES)
def test_column_expression(flags, name):
    assert flags[name]["is_valid"] == CASES[name][2], flags[name]["reason"]


def test_long_rings_equal_the_reference(spark):
    import random

    rings = []
    for seed in range(24):
        rng, n = random.Random(seed), 60 + 10 * seed
        ring = []
        for k in range(n):
            far = 900 * (1 + 0.3 * rng.random()) if k % 40 else 3000
            ring.append((600_000 + far * math.cos(2 * math.pi * k / n), 300_000 + far * math.sin(2 * math.pi * k / n)))
        if seed % 3 == 0:
            ring[n // 2], ring[n // 2 + 2] = ring[n // 2 + 2], ring[n // 2]
        if seed % 5 == 0:
            ring[n // 4] = ring[3 * n // 4]  # touches a far vertex
        rings.append([*ring, ring[0]])
    circle = [(600_000 + 900 * math.cos(2 * math.pi * k / 5000), 300_000 + 900 * math.sin(2 * math.pi * k / 5000)) for k in range(5000)]
    rings.append([*circle, circle[0]])
    rows = [(i, {"type": "Polygon", "polys": [[[{"x": x, "y": y} for x, y in r]]]}) for i, r in enumerate(rings)]
    df = spark.createDataFrame(rows, f"i int, geom {GEOMETRY.simpleString()}")
    got = dict(df.select("i", validity(F.col("geom"), ("polygon",))["is_valid"]).collect())
    assert got == {i: ok("Polygon", [[r]]) for i, r in enumerate(rings[:-1])} | {len(rings) - 1: True}
    assert len(set(got.values())) == 2


def test_fast_test_of_short_rings_agrees_with_the_full_one(spark):
    made_up = np.random.default_rng(3)
    rings = []
    for n in (3, 4, 5, 8):
        for _ in range(40):  # corners on a coarse grid often touch, fold back or repeat
            corners = made_up.integers(0, 5, (n, 2)).astype(float).tolist()
            rings.append([*corners, corners[0]])
    rings += [[[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [0.0, 1.0], [0.0, 0.0]], [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]]
    geoms = [({"type": "Polygon", "polys": [[[{"x": x, "y": y} for x, y in ring]]]},) for ring in rings]
    df = spark.createDataFrame([*geoms, (None,)], T.StructType([T.StructField("geom", GEOMETRY)])).coalesce(1)
    got = df.select(plain_area("geom").alias("plain"), F.when(F.col("geom").isNotNull(), validity(F.col("geom"))["is_valid"]).alias("valid")).collect()
    assert all(r.valid for r in got if r.plain)
    assert sum(r.plain for r in got) > 30 and [r.plain for r in got[-3:]] == [True, False, False]
