import math

import numpy as np
from pyspark.sql import functions as F

from veloplan.functions.hexgrid import HexGrid, disk


def test_cell_is_nearest_centre(spark):
    g = HexGrid(9)
    rng = np.random.default_rng(3)
    pts = rng.uniform([600000, 250000], [603000, 253000], size=(400, 2))
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x DOUBLE, y DOUBLE")
    got = [r["c"] for r in df.select(g.cell_of(F.col("x"), F.col("y")).alias("c")).collect()]
    s = g.edge
    for (x, y), cid in zip(pts, got):
        _, q, r = cid.split(":")
        q, r = int(q), int(r)
        best = min(
            ((q + dq, r + dr) for dq in range(-2, 3) for dr in range(-2, 3)),
            key=lambda c: math.hypot(x - s * math.sqrt(3) * (c[0] + c[1] / 2), y - 1.5 * s * c[1]),
        )
        assert best == (q, r)


def test_null_and_nan_points_have_no_cell(spark):
    g = HexGrid(9)
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "x DOUBLE, y DOUBLE")
    assert [r["c"] for r in df.select(g.cell_of(F.col("x"), F.col("y")).alias("c")).collect()] == [None, None]


def test_disk_sizes():
    assert len(disk(0, 0, 3)) == 37
    assert len(disk(0, 0, 5)) == 91


def test_boundary_ccw_and_shared(spark):
    g = HexGrid(9)
    df = spark.createDataFrame([(1300, 930), (1301, 930)], "q BIGINT, r BIGINT")
    rows = df.select(g.boundary(F.col("q"), F.col("r")).alias("b")).collect()
    a = [(v["lng"], v["lat"]) for v in rows[0]["b"]]
    b = [(v["lng"], v["lat"]) for v in rows[1]["b"]]
    area = sum(a[i][0] * a[(i + 1) % 6][1] - a[(i + 1) % 6][0] * a[i][1] for i in range(6))
    assert area > 0
    shared = sum(1 for p in a for q in b if abs(p[0] - q[0]) < 1e-9 and abs(p[1] - q[1]) < 1e-9)
    assert shared == 2
