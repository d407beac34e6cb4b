"""Isolation forest (Liu, Ting & Zhou 2008) on standardised cell features.

* Sampling: tree t uses the ``psi = min(256, n)`` cells with the smallest
  seeded hash ``xxhash64(cell_id, seed, t)`` - a uniform sample without
  replacement.  A hash threshold keeps only a few times ``psi`` candidates per
  tree before the shuffle; the threshold doubles in the rare case a tree gets
  fewer than ``psi`` candidates, so the sample is always exact.
* Growing: one ``applyInPandas`` group per tree (at most a few thousand
  rows), random feature and split value, height limit ``ceil(log2 psi)``.
* Scoring: the trees have a fixed size bound (100 x 511 nodes), so they are
  broadcast and every partition scores its cells with vectorised NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.operators.anomaly import threshold_labels

N_TREES = 100
MAX_SAMPLES = 256
EULER = 0.5772156649015329
_U53 = float(2**53)


def avg_path(n: float) -> float:
    """Average unsuccessful-search path length c(n) of a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def _grow(seed: int, psi: int):
    limit = int(math.ceil(math.log2(max(psi, 2))))

    def fn(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(key[0])
        pdf = pdf.sort_values(["u", "cell_id"]).head(psi)
        x = np.stack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, 8))
        rng = np.random.default_rng([seed, t])
        feat, thr, left, right, size = [], [], [], [], []

        def build(idx: np.ndarray, depth: int) -> int:
            node = len(feat)
            feat.append(-1)
            thr.append(0.0)
            left.append(-1)
            right.append(-1)
            size.append(len(idx))
            if depth >= limit or len(idx) <= 1:
                return node
            sub = x[idx]
            spread = sub.max(axis=0) - sub.min(axis=0)
            candidates = np.flatnonzero(spread > 0)
            if len(candidates) == 0:
                return node
            f = int(rng.choice(candidates))
            lo, hi = sub[:, f].min(), sub[:, f].max()
            v = float(rng.uniform(lo, hi))
            go_left = sub[:, f] < v
            feat[node] = f
            thr[node] = v
            left[node] = build(idx[go_left], depth + 1)
            right[node] = build(idx[~go_left], depth + 1)
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame({
            "tree": [t], "n_sample": [len(x)], "feat": [feat], "thr": [thr],
            "left": [left], "right": [right], "size": [size],
        })

    return fn


TREE_SCHEMA = ("tree INT, n_sample INT, feat ARRAY<INT>, thr ARRAY<DOUBLE>, left ARRAY<INT>, "
               "right ARRAY<INT>, size ARRAY<INT>")


def grow_forest(points: DataFrame, seed: int = 42, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES):
    """Grow the trees; returns ``(trees as pandas rows, psi)``."""
    n = points.count()
    psi = min(max_samples, n)
    if n == 0:
        return [], psi
    frac = min(1.0, 4.0 * psi / n + 64.0 / n)
    while True:
        trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
        exploded = points.select("cell_id", "features", trees)
        u = (F.xxhash64(F.col("cell_id"), F.lit(seed), F.col("tree")).bitwiseAND(F.lit((1 << 53) - 1))
             .cast("double") / _U53)
        cand = exploded.withColumn("u", u).where(F.col("u") < frac)
        rows = cand.groupBy("tree").applyInPandas(_grow(seed, psi), TREE_SCHEMA).collect()
        if len(rows) == n_trees and all(r["n_sample"] == psi for r in rows) or frac >= 1.0:
            return sorted(rows, key=lambda r: r["tree"]), psi
        frac = min(1.0, frac * 2.0)


def _path_lengths(x: np.ndarray, trees) -> np.ndarray:
    total = np.zeros(len(x))
    for tr in trees:
        feat, thr = np.asarray(tr[0]), np.asarray(tr[1])
        left, right, size = np.asarray(tr[2]), np.asarray(tr[3]), np.asarray(tr[4])
        node = np.zeros(len(x), dtype=int)
        depth = np.zeros(len(x))
        active = feat[node] >= 0
        while active.any():
            idx = np.flatnonzero(active)
            f = feat[node[idx]]
            go_left = x[idx, f] < thr[node[idx]]
            node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
            depth[idx] += 1
            active = feat[node] >= 0
        total += depth + np.array([avg_path(s) for s in size])[node]
    return total / max(len(trees), 1)


def raw_scores(points: DataFrame, seed: int = 42, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES) -> DataFrame:
    """``cell_id, s`` with ``s = -2^(-E[h] / c(psi))``: higher is more normal."""
    spark = points.sparkSession
    rows, psi = grow_forest(points, seed, n_trees, max_samples)
    trees = [(r["feat"], r["thr"], r["left"], r["right"], r["size"]) for r in rows]
    bc = spark.sparkContext.broadcast(trees)
    c_psi = avg_path(psi) or 1.0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = bc.value
        for b in batches:
            if b.empty:
                continue
            x = np.stack(b["features"].to_numpy())
            eh = _path_lengths(x, forest)
            yield pd.DataFrame({"cell_id": b["cell_id"], "s": -np.power(2.0, -eh / c_psi)})

    return points.select("cell_id", "features").mapInPandas(score, "cell_id STRING, s DOUBLE")


def isolation_forest_cells(points: DataFrame, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """``cell_id, label (-1 outlier / 1), score`` (rescaled raw score)."""
    scored = raw_scores(points, seed)
    out = threshold_labels(scored, "s", contamination)
    return out.select("cell_id", "label", F.col("rescaled").alias("score"))
