import numpy as np
from pyspark.sql import functions as F

from veloplan.models import hdbscan, iforest, kmeans
from veloplan.models.surrogate import decision_rules, fit_summary, importance_ranking, train_surrogate
from veloplan.operators import metrics


def blobs(spark, n_per=40, centres=((0, 0), (8, 8), (0, 9)), outliers=0, seed=1):
    rng = np.random.default_rng(seed)
    rows, truth = [], []
    for lab, c in enumerate(centres):
        for _ in range(n_per):
            rows.append(list(np.r_[rng.normal(c, 0.5), rng.normal(0, 0.1, 6)]))
            truth.append(lab)
    for i in range(outliers):
        rows.append([30.0 + 5 * i] * 8)
        truth.append(-1)
    data = [(f"c{i:04d}", list(map(float, r))) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "cell_id STRING, features ARRAY<DOUBLE>"), truth


def test_kmeans_laws(spark):
    pts, truth = blobs(spark)
    fit, other = kmeans.fit_all(pts, [(3, 42), (5, 7)], n_starts=3)
    assert fit.cost <= kmeans.fit_all(pts, [(3, 42)], n_starts=1)[0].cost + 1e-9
    assert len(other.centres) == 5 and other.cost < fit.cost
    assert np.allclose(kmeans.fit_all(pts.repartition(7), [(3, 42)], n_starts=3)[0].centres, fit.centres)
    lab = kmeans.label_cells(pts, fit)
    rows = lab.join(pts, "cell_id").collect()
    assert sorted({r["label"] for r in rows}) == [0, 1, 2]
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    centres = np.array([x[y == k].mean(0) for k in range(3)])
    d = np.sqrt(((x[:, None] - centres[None]) ** 2).sum(-1))
    assert np.all(d[np.arange(len(y)), y] <= d.min(1) + 1e-9)
    assert abs((d.min(1) ** 2).sum() - fit.cost) < 1e-6
    assert np.allclose([r["score"] for r in rows], 1 / (1 + d.min(1)))
    la = spark.createDataFrame([(r["cell_id"], r["label"]) for r in rows], "cell_id STRING, label INT")
    lt = spark.createDataFrame([(f"c{i:04d}", t) for i, t in enumerate(truth)], "cell_id STRING, label INT")
    assert metrics.adjusted_rand(la, lt).first()["ari"] > 0.95


def test_isolation_forest_flags_planted_outliers(spark):
    pts, truth = blobs(spark, outliers=4)
    out = {r["cell_id"]: r for r in iforest.isolation_forest_cells(pts, 0.05, seed=42).collect()}
    planted = [f"c{i:04d}" for i, t in enumerate(truth) if t == -1]
    assert all(out[c]["label"] == -1 for c in planted)
    scores = sorted(r["score"] for r in out.values())
    assert max(out[c]["score"] for c in planted) <= scores[len(planted) - 1] + 1e-12
    assert sum(r["label"] == -1 for r in out.values()) == int(0.05 * (len(out) - 1)) + 1


def test_hdbscan_recovers_blobs_and_is_order_free(spark):
    pts, truth = blobs(spark, n_per=30, outliers=2)
    a = hdbscan.hdbscan_cells(pts, 10)
    rows = {r["cell_id"]: r for r in a.collect()}
    lt = spark.createDataFrame([(f"c{i:04d}", t) for i, t in enumerate(truth)], "cell_id STRING, label INT")
    assert metrics.adjusted_rand(a.select("cell_id", "label"), lt).first()["ari"] > 0.95
    sizes = {}
    for r in rows.values():
        sizes[r["label"]] = sizes.get(r["label"], 0) + 1
        assert 0.0 <= r["probability"] <= 1.0
    assert all(v >= 10 for k, v in sizes.items() if k >= 0)
    scaled = pts.select("cell_id", F.transform("features", lambda v: v * 3.0).alias("features"))
    b = hdbscan.hdbscan_cells(scaled.orderBy(F.desc("cell_id")), 10).select("cell_id", "label")
    assert metrics.adjusted_rand(a.select("cell_id", "label"), b).first()["ari"] == 1.0


def test_surrogate_tree(spark):
    pts, truth = blobs(spark)
    labels = spark.createDataFrame([(f"c{i:04d}", t) for i, t in enumerate(truth)], "cell_id STRING, label INT")
    fit = train_surrogate(pts, labels)
    s = fit_summary(spark, fit).first()
    assert 0 <= s["accuracy"] <= 1 and s["depth"] <= 5 and s["n_nodes"] % 2 == 1 and s["n_nodes"] <= 63
    imp = importance_ranking(spark, fit).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert [r["rank"] for r in imp] == list(range(1, 9))
    assert decision_rules(spark, fit).count() > 0
