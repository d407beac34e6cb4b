import numpy as np
from pyspark.sql import functions as F

from veloplan.models.scale import standardize
from veloplan.operators.features import FEATURE_COLUMNS
from veloplan.operators.scoring import ScoreWeights, demand_score, priority_class


def test_priority_edges(spark):
    vals = [(-1.0,), (0.33,), (0.66,), (1.0,), (1.0000000000000002,), (None,)]
    df = spark.createDataFrame(vals, "s DOUBLE")
    got = [r["p"] for r in df.select(priority_class(F.col("s")).alias("p")).collect()]
    assert got == [None, "low", "medium", "high", None, None]


def test_constant_columns_scale_to_zero(spark):
    rows = [("a", 1, 0.5, 0.2, 0.0, 3), ("b", 3, 0.5, 0.4, 0.0, 3)]
    df = spark.createDataFrame(rows, "cell_id STRING, buildings_count BIGINT, noise_area_share DOUBLE, "
                                     "greenery_area_share DOUBLE, bike_path_coverage_ratio DOUBLE, "
                                     "bike_infra_points_count BIGINT")
    out = {r["cell_id"]: r for r in demand_score(df).collect()}
    assert out["a"]["component_noise_exposure"] == 0.0
    assert out["b"]["component_buildings_density"] == 1.0
    assert out["b"]["demand_score"] == 0.3 * 1.0 + 0.3 * 1.0 + 0.2 * 0.0 + 0.1 * 0.0 + 0.1 * 1.0


def test_custom_weights_not_rescaled(spark):
    rows = [("a", 0, 0.0, 0.0, 0.0, 0), ("b", 5, 1.0, 0.0, 0.0, 0)]
    df = spark.createDataFrame(rows, "cell_id STRING, buildings_count BIGINT, noise_area_share DOUBLE, "
                                     "greenery_area_share DOUBLE, bike_path_coverage_ratio DOUBLE, "
                                     "bike_infra_points_count BIGINT")
    out = {r["cell_id"]: r for r in demand_score(df, ScoreWeights(0.5, 0.3, 0.2, 0.1, 0.1)).collect()}
    assert abs(out["b"]["demand_score"] - 1.2) < 1e-12
    assert out["b"]["demand_priority"] is None


def test_standardised_features_have_population_deviation_one(spark):
    values = [1.0, 2.0, 4.0, None]
    cells = spark.createDataFrame([(str(i), v, 7) for i, v in enumerate(values)], "cell_id string, street_length_m double, buildings_count long")
    got = {r.cell_id: r.features for r in standardize(cells).collect()}
    x = np.array([1.0, 2.0, 4.0, 0.0])
    want = (x - x.mean()) / x.std()
    street, buildings = (FEATURE_COLUMNS.index(c) for c in ("street_length_m", "buildings_count"))
    assert np.allclose([got[str(i)][street] for i in range(4)], want)
    assert all(got[str(i)][buildings] == 0 for i in range(4))
