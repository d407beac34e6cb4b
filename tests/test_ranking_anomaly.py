import numpy as np
import pytest

from veloplan.operators.anomaly import counts_by_contamination, threshold_labels
from veloplan.operators.ranking import composite_rank

# The nine ranked candidates of a published sweep: model, silhouette, Davies-Bouldin,
# Calinski-Harabasz, seed stability (ARI).
PUBLISHED_SWEEP = [
    ("HDBSCAN_mcs10", 0.6913067838485879, 0.5375622068005225, 462.2255818418291, None),
    ("HDBSCAN_mcs15", 0.7824228652056495, 0.4671279064746857, 587.9314690853373, None),
    ("HDBSCAN_mcs25", 0.7989387043260063, 0.45852242385825, 1031.4644495493374, None),
    ("HDBSCAN_mcs40", 0.6710429732372406, 0.4625836135082905, 3374.520730865041, None),
    ("KMeans_k4", 0.5103092091589572, 1.1968082439248728, 1005.7296123170272, 0.9993136675511277),
    ("KMeans_k5", 0.5353892918048869, 0.8216545195241315, 1237.5414057095147, 1.0),
    ("KMeans_k6", 0.560496093058991, 0.8309702509896857, 1374.1398291325283, 0.9987046140808743),
    ("KMeans_k8", 0.5714802507640214, 0.8011144384004482, 1357.0387040391302, 0.9350635125315385),
    ("KMeans_k10", 0.5599702759816105, 0.8067533235224927, 1380.9869068865828, 0.818795010717409),
]


def test_composite_rank_golden(spark):
    df = spark.createDataFrame(PUBLISHED_SWEEP, "model STRING, silhouette DOUBLE, davies_bouldin DOUBLE, "
                                                "calinski_harabasz DOUBLE, stability_ari DOUBLE")
    out = {r["model"]: r for r in composite_rank(df).collect()}
    best = [m for m, r in out.items() if r["is_best"]]
    assert best == ["HDBSCAN_mcs25"]
    assert abs(out["HDBSCAN_mcs25"]["composite_rank"] - 2.65) < 1e-9
    assert abs(out["HDBSCAN_mcs40"]["composite_rank"] - 3.25) < 1e-9
    assert abs(out["KMeans_k4"]["composite_rank"] - 7.90) < 1e-9


def test_anomaly_counts_golden(spark):
    scores = np.random.default_rng(0).permutation(np.arange(3038)) / 3038.0
    df = spark.createDataFrame([(float(s),) for s in scores], "s DOUBLE")
    got = {r["contamination"]: r["n_anomalies"] for r in counts_by_contamination(df, "s").collect()}
    assert got == {0.05: 152, 0.1: 304, 0.15: 456}


def test_rescaled_scores_and_labels(spark):
    scores = spark.createDataFrame([(float(v),) for v in (2, 4, 6, 8, 10)], "s double")
    rows = {r.s: r for r in threshold_labels(scores, "s", 0.3).collect()}
    assert rows[2.0].threshold == pytest.approx(4.4)
    assert [rows[v].label for v in (2.0, 4.0, 6.0)] == [-1, -1, 1]
    assert rows[6.0].rescaled == pytest.approx(4 / (8 + 1e-8)) and rows[2.0].rescaled == 0
