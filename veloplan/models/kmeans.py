"""K-means segmentation of cells and a nearness score.

All starts of all requested fits advance together: one pass over the points per
iteration assigns them to the centres of every run that still moves, and returns only
sums per centre.  The start with the lowest within-cluster sum of squares is kept.
Starts are drawn by k-means++ from a sample of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_STARTS = 10
MAX_ITER = 200
#: Points that starts are drawn from, at most: those of least hash.
START_SAMPLE = 4096
#: Distances that a task holds at a time.
_BLOCK = 1 << 20


@dataclass
class KMeansFit:
    k: int
    seed: int
    cost: float
    centres: np.ndarray


def _starts(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++: each next centre is drawn with a chance in proportion to its squared distance from those before."""
    centres = [sample[rng.integers(len(sample))]]
    apart = np.full(len(sample), np.inf)
    for _ in range(k - 1):
        apart = np.minimum(apart, ((sample - centres[-1]) ** 2).sum(axis=1))
        total = apart.sum()
        centres.append(sample[rng.choice(len(sample), p=apart / total) if total > 0 else rng.integers(len(sample))])
    return np.array(centres)


def _centre_sums(runs: list[np.ndarray]):
    """``(centre, n, cost, sums)`` of the points nearest to each centre, centres of all runs numbered through."""
    centres, edges = np.concatenate(runs), np.concatenate([[0], np.cumsum([len(r) for r in runs])])
    squares = (centres**2).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, cost, sums = np.zeros(len(centres), np.int64), np.zeros(len(centres)), np.zeros(centres.shape)
        for batch in batches:
            every = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            for at in range(0, len(every), max(1, _BLOCK // len(centres))):
                x = every[at : at + max(1, _BLOCK // len(centres))]
                apart = squares - 2 * x @ centres.T
                for a, b in zip(edges[:-1], edges[1:]):
                    own = a + apart[:, a:b].argmin(axis=1)
                    n += np.bincount(own, minlength=len(n))
                    cost += np.bincount(own, ((x - centres[own]) ** 2).sum(axis=1), minlength=len(n))
                    for d in range(x.shape[1]):
                        sums[:, d] += np.bincount(own, x[:, d], minlength=len(n))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * sums.shape[1]), pa.array(sums.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n), pa.array(cost), lists], ["centre", "n", "cost", "sums"])

    return run


def _step(points: DataFrame, runs: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """Cost of every run and its centres after one more iteration; a centre without points stays."""
    dims = runs[0].shape[1]
    totals = [F.sum(F.get("sums", F.lit(d))) for d in range(dims)]
    rows = points.mapInArrow(_centre_sums(runs), "centre long, n long, cost double, sums array<double>").groupBy("centre").agg(F.sum("n"), F.sum("cost"), *totals)
    found = np.array(sorted(map(tuple, rows.collect())))
    moved, at = [], 0
    for centres in runs:
        part = found[at : at + len(centres)]
        at += len(centres)
        moved.append((part[:, 2].sum(), np.where(part[:, 1:2] > 0, part[:, 3:] / np.maximum(part[:, 1:2], 1), centres)))
    return moved


def fit_all(points: DataFrame, fits: Sequence[tuple[int, int]], n_starts: int = N_STARTS) -> list[KMeansFit]:
    """The best of ``n_starts`` starts for each ``(k, seed)``, by within-cluster sum of squares.

    The same seed gives the same starts in whatever order the points come.
    """
    vectors = points.select("features").cache()
    try:
        rows = points.orderBy(F.xxhash64("cell_id"), "cell_id").limit(START_SAMPLE).select("features").collect()
        sample = np.array([r[0] for r in rows], dtype=float)
        centres = [_starts(sample, k, np.random.default_rng([seed, i])) for k, seed in fits for i in range(n_starts)]
        costs = [np.inf] * len(centres)
        moving = list(range(len(centres)))
        for _ in range(MAX_ITER):
            still = []
            for run, (cost, moved) in zip(moving, _step(vectors, [centres[r] for r in moving]), strict=True):
                costs[run] = cost
                if not np.allclose(moved, centres[run], rtol=0, atol=1e-9):
                    centres[run] = moved
                    still.append(run)
            moving = still
            if not moving:
                break
    finally:
        vectors.unpersist()
    best = [min(range(f * n_starts, (f + 1) * n_starts), key=costs.__getitem__) for f in range(len(fits))]
    return [KMeansFit(k, seed, float(costs[run]), centres[run]) for (k, seed), run in zip(fits, best)]


def label_cells(points: DataFrame, fit: KMeansFit) -> DataFrame:
    """``cell_id, label, score``: the nearest centre, and ``1 / (1 + distance)`` to it."""
    squares = [sum(((F.col("features")[i] - float(c)) ** 2 for i, c in enumerate(centre)), F.lit(0.0)) for centre in fit.centres]
    near = points.select("cell_id", F.array(*squares).alias("d"))
    least = F.array_min("d")
    return near.select("cell_id", (F.array_position("d", least) - 1).cast("int").alias("label"), (1.0 / (1.0 + F.sqrt(least))).alias("score"))


def kmeans_cells(points: DataFrame, k: int = 5, seed: int = 42, n_starts: int = N_STARTS) -> DataFrame:
    """Labels of ``k`` clusters; fewer distinct cells than ``k`` leave clusters empty, no cells give no rows."""
    if points.isEmpty():
        return points.select("cell_id", F.lit(0).alias("label"), F.lit(0.0).alias("score"))
    return label_cells(points, fit_all(points, [(k, seed)], n_starts)[0])
