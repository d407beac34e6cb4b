import numpy as np

from veloplan.functions.projection import NUMPY_MATH, PLANE_2178, PLANE_2180, forward, inverse, vertex_to_2180


def test_round_trip_numpy():
    rng = np.random.default_rng(1)
    lon, lat = rng.uniform(14, 24.5, 5000), rng.uniform(49, 55, 5000)
    for plane in (PLANE_2180, PLANE_2178):
        x, y = forward(lon, lat, plane, NUMPY_MATH)
        lo, la = inverse(x, y, plane, NUMPY_MATH)
        assert np.abs(lo - lon).max() < 1e-9 and np.abs(la - lat).max() < 1e-9


def test_central_meridian_matches_meridian_arc():
    a, f = 6378137.0, 1 / 298.257222101
    e2 = f * (2 - f)
    t = np.linspace(0, np.radians(50.0), 200001)
    arc = np.trapezoid(a * (1 - e2) / (1 - e2 * np.sin(t) ** 2) ** 1.5, t)
    x, y = forward(np.array([19.0]), np.array([50.0]), PLANE_2180, NUMPY_MATH)
    assert abs(x[0] - 500000.0) < 1e-6
    assert abs(y[0] - (0.9993 * arc - 5300000.0)) < 1e-3


def test_spark_expression_equals_numpy(spark):
    from pyspark.sql import functions as F

    pts = [(20.5, 50.4), (19.0, 52.0), (float("nan"), 50.0)]
    df = spark.createDataFrame(pts, "x DOUBLE, y DOUBLE")
    out = df.select(vertex_to_2180(F.struct("x", "y"), F.lit(4326)).alias("v")).collect()
    for (lon, lat), row in zip(pts, out):
        ex, ey = forward(np.array([lon]), np.array([lat]), PLANE_2180, NUMPY_MATH)
        if np.isnan(lon):
            assert np.isnan(row["v"]["x"])
        else:
            assert abs(row["v"]["x"] - ex[0]) < 1e-6 and abs(row["v"]["y"] - ey[0]) < 1e-6
