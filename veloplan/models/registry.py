"""Model interface: anything with a name and ``fit_predict(points) -> labels``.

``points`` is ``(cell_id, features ARRAY<DOUBLE>)``; ``labels`` is ``(cell_id, label)``, with a
``score`` where the model has one.  The three built-in models implement it, and callers may
pass their own (for example a wrapper around another ``pyspark.ml`` estimator).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from veloplan.models import hdbscan, iforest, kmeans


class DemandModel(Protocol):
    name: str

    def fit_predict(self, points: DataFrame) -> DataFrame:
        ...


@dataclass
class KMeansSegments:
    k: int
    seed: int = 42

    @property
    def name(self) -> str:
        return f"KMeans_k{self.k}"

    def fit_predict(self, points: DataFrame) -> DataFrame:
        return kmeans.kmeans_cells(points, self.k, self.seed)


@dataclass
class DensityClusters:
    min_cluster_size: int

    @property
    def name(self) -> str:
        return f"HDBSCAN_mcs{self.min_cluster_size}"

    def fit_predict(self, points: DataFrame) -> DataFrame:
        return hdbscan.hdbscan_cells(points, self.min_cluster_size).withColumnRenamed("probability", "score")


@dataclass
class OutlierForest:
    """Labels are 1 and -1, so it is judged by its outliers, not as a clustering."""

    contamination: float
    seed: int = 42

    @property
    def name(self) -> str:
        return f"IsolationForest_c{self.contamination:g}"

    def fit_predict(self, points: DataFrame) -> DataFrame:
        return iforest.isolation_forest_cells(points, self.contamination, self.seed)


def model_for(name: str | None, seed: int = 42) -> DemandModel | None:
    """The model named ``HDBSCAN_mcs<m>``, ``KMeans_k<k>`` or ``IsolationForest_c<c>``; None for any other name."""
    known = re.match(r"^(HDBSCAN_mcs|KMeans_k|IsolationForest_c)([0-9.]+)$", name or "")
    if known is None:
        return None
    kind, setting = known.groups()
    if kind == "HDBSCAN_mcs":
        return DensityClusters(int(setting))
    return KMeansSegments(int(setting), seed) if kind == "KMeans_k" else OutlierForest(float(setting), seed)
