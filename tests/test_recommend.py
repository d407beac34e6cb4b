import os
import tempfile

from veloplan.operators.recommend import cluster_demand_means, tiers, top_clusters
from veloplan.plans.recommendations import build_recommendations, refit_best


def _cells(spark):
    rows = [("a", 0.70, 0), ("b", 0.66, 0), ("c", 0.50, 1), ("d", 0.40, 1), ("e", 0.90, -1), ("f", None, 2)]
    return spark.createDataFrame(rows, "cell_id STRING, demand_score DOUBLE, label INT")


def test_tiers_by_model_type(spark):
    cells = _cells(spark)
    got = {r["cell_id"]: r["recommendation_tier"] for r in tiers(cells, "HDBSCAN_mcs15").collect()}
    # cluster means: 0 -> 0.68, 1 -> 0.45; q75 of the means is 0.6225, so cluster 0 is the hotspot
    assert got == {"a": "high-priority", "b": "high-priority", "c": "watch", "d": "low-priority",
                   "e": "high-priority", "f": "low-priority"}
    iso = {r["cell_id"]: r["recommendation_tier"] for r in tiers(cells, "IsolationForest_c0.1").collect()}
    assert iso["e"] == "high-priority" and iso["a"] == "watch"
    plain = {r["cell_id"]: r["recommendation_tier"] for r in tiers(cells, "rule_based").collect()}
    assert plain["b"] == "high-priority" and plain["d"] == "low-priority"
    assert top_clusters(cluster_demand_means(cells)).count() == 1


def test_no_report_and_missing_features(spark):
    points = spark.createDataFrame([("a", [0.0] * 8), ("b", [1.0] * 8)], "cell_id STRING, features ARRAY<DOUBLE>")
    labels = refit_best(points, False, None).collect()
    assert {r["model_label"] for r in labels} == {-999} and {r["model_name"] for r in labels} == {"rule_based"}
    unknown = refit_best(points, True, "Spectral_k3").collect()
    assert {r["model_label"] for r in unknown} == {-999}
    scored = spark.createDataFrame([("a", 0.7), ("b", 0.3)], "cell_id STRING, demand_score DOUBLE")
    out = {r["cell_id"]: r for r in build_recommendations(scored, refit_best(points, False, None),
                                                          os.path.join(tempfile.mkdtemp(), "rec")).collect()}
    assert out["a"]["recommendation_tier"] == "high-priority" and out["b"]["recommendation_tier"] == "watch"
    assert out["a"]["model_name"] == "rule_based" and out["a"]["model_label"] is None
