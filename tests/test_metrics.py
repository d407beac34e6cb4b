

import numpy as np

from veloplan.operators import metrics


def _data(spark, seed=0):
    rng = np.random.default_rng(seed)
    pts = []
    for lab, centre in enumerate([(0, 0), (5, 5), (0, 6)]):
        for _ in range(30):
            pts.append((lab, list(np.r_[rng.normal(centre, 1.0), np.zeros(6)])))
    pts += [(-1, [9.0] * 8)] * 3           # noise
    pts += [(0, [0.0] * 8)] * 4            # duplicate vectors
    rows = [(f"c{i}", list(map(float, v)), int(lab)) for i, (lab, v) in enumerate(pts)]
    df = spark.createDataFrame(rows, "cell_id STRING, features ARRAY<DOUBLE>, label INT")
    x = np.array([r[1] for r in rows])
    y = np.array([r[2] for r in rows])
    return df, x[y >= 0], y[y >= 0]


def brute_silhouette(x, y):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = y == y[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, y == c].mean() for c in set(y) if c != y[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_exact_and_estimate(spark):
    df, x, y = _data(spark)
    exact = metrics.silhouette_exact(df).first()
    assert abs(exact["silhouette"] - brute_silhouette(x, y)) < 1e-12
    est = metrics.silhouette_estimate(df).first()
    assert est["n_sampled"] == len(x) and abs(est["silhouette"] - exact["silhouette"]) < 1e-12


def test_dbi_chi(spark):
    df, x, y = _data(spark)
    labs = sorted(set(y))
    c = np.array([x[y == k].mean(0) for k in labs])
    s = np.array([np.sqrt(((x[y == k] - c[i]) ** 2).sum(1)).mean() for i, k in enumerate(labs)])
    r = [max((s[i] + s[j]) / np.linalg.norm(c[i] - c[j]) for j in range(3) if j != i) for i in range(3)]
    assert abs(metrics.davies_bouldin(df).first()["davies_bouldin"] - np.mean(r)) < 1e-9
    m = x.mean(0)
    b = sum((y == k).sum() * ((c[i] - m) ** 2).sum() for i, k in enumerate(labs))
    w = sum(((x[y == k] - c[i]) ** 2).sum() for i, k in enumerate(labs))
    expect = (b / 2) / (w / (len(x) - 3))
    assert abs(metrics.calinski_harabasz(df).first()["calinski_harabasz"] - expect) < 1e-6 * expect


def brute_ari(a, b):
    n = len(a)
    c2 = lambda v: v * (v - 1) / 2
    cont = {}
    for p in zip(a, b):
        cont[p] = cont.get(p, 0) + 1
    sij = sum(c2(v) for v in cont.values())
    sa = sum(c2(sum(v for (i, _), v in cont.items() if i == k)) for k in set(a))
    sb = sum(c2(sum(v for (_, j), v in cont.items() if j == k)) for k in set(b))
    e = sa * sb / c2(n)
    return (sij - e) / ((sa + sb) / 2 - e)


def test_ari(spark):
    a = [0, 0, 1, 1, 2, 2, -1, -5]
    b = [1, 1, 0, 0, 0, 2, -1, -1]
    da = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(a)], "cell_id STRING, label INT")
    db = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(b)], "cell_id STRING, label INT")
    an = [max(v, -1) for v in a]
    assert abs(metrics.adjusted_rand(da, db).first()["ari"] - brute_ari(an, b)) < 1e-12
    assert metrics.adjusted_rand(da, da).first()["ari"] == 1.0
    assert metrics.adjusted_rand(da, db.limit(3)).first()["ari"] == 0.0


def test_bundle_guard(spark):
    rows = [(f"c{i}", [float(i)] * 8, 0 if i < 5 else -1) for i in range(10)]
    df = spark.createDataFrame(rows, "cell_id STRING, features ARRAY<DOUBLE>, label INT")
    b = metrics.metric_bundle(df).first()
    assert b["note"] == "insufficient_clusters" and b["silhouette"] is None

