import json

from veloplan.operators.views import cell_geojson, demand_map_view, feature_histogram, metrics_long


def test_histogram_counts_and_edges(spark):
    vals = [(f"c{i}", v) for i, v in enumerate([0.0, 0.1, 0.5, 0.5, 1.0, None])]
    df = spark.createDataFrame(vals, "cell_id STRING, demand_score DOUBLE")
    h = feature_histogram(df, "demand_score").orderBy("bin").collect()
    assert len(h) == 30 and sum(r["n"] for r in h) == 5
    assert h[-1]["n"] == 1 and h[0]["n"] == 1
    assert feature_histogram(df, "nope").count() == 0
    const = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "cell_id STRING, demand_score DOUBLE")
    hc = feature_histogram(const, "demand_score").orderBy("bin").collect()
    assert hc[0]["n"] == 2 and all(r["n"] == 0 and r["bin_lo"] == 2.0 for r in hc[1:])


def test_geojson_round_trip(spark):
    df = spark.createDataFrame([("r9:1300:930", 0.25, None)], "cell_id STRING, demand_score DOUBLE, demand_priority STRING")
    f = json.loads(cell_geojson(df).first()["feature_json"])
    ring = f["geometry"]["coordinates"][0]
    assert f["id"] == "r9:1300:930" and len(ring) == 7 and ring[0] == ring[-1]
    assert f["properties"] == {"cell_id": "r9:1300:930", "demand_score": 0.25, "demand_priority": None}


def test_metric_display(spark):
    df = spark.createDataFrame([("m", 3, None, 0.0625, None, None, None, None)],
                               "model STRING, n_clusters INT, n_noise_points INT, silhouette DOUBLE, "
                               "davies_bouldin DOUBLE, calinski_harabasz DOUBLE, n_anomalies INT, "
                               "anomaly_fraction DOUBLE")
    got = {r["metric"]: r["display"] for r in metrics_long(df).collect()}
    assert got["n_clusters"] == "3.000" and got["silhouette"] == "0.062" and got["davies_bouldin"] == "N/A"


def test_map_view_filters_by_exact_class(spark):
    rows = [("r9:1:2", 0.7, "high", "watch"), ("r9:1:3", 0.7, "High", "high-priority"), ("r9:1:4", 0.1, None, "watch")]
    table = spark.createDataFrame(rows, "cell_id string, demand_score double, demand_priority string, recommendation_tier string")
    ids = lambda df: sorted(r.cell_id for r in df.collect())
    assert ids(demand_map_view(table, "demand", "high")) == ["r9:1:2"]
    assert ids(demand_map_view(table, "recommendation", "watch")) == ["r9:1:2", "r9:1:4"]
    assert len(ids(demand_map_view(table))) == len(ids(demand_map_view(table.drop("demand_priority"), "demand", "high"))) == 3
    assert len(demand_map_view(table).first().boundary) == 6
