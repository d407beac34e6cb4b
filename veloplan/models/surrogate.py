"""Surrogate decision tree explaining a clustering of the cells.

A shallow ``pyspark.ml`` decision tree is trained to predict the cluster
label from the standardised features (noise rows dropped).  Its fit
(accuracy on the training rows, node count, depth), feature importances and
human-readable rules describe what separates the clusters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloplan.models.scale import with_vector

# Short display names of the eight standardised features, in model order.
FEATURE_NAMES = (
    "bike_racks",
    "bike_infra_points",
    "buildings",
    "noise",
    "greenery",
    "cycling_paths",
    "streets",
    "bike_coverage",
)


@dataclass
class SurrogateFit:
    model: DecisionTreeClassificationModel
    accuracy: float


def train_surrogate(points: DataFrame, labels: DataFrame, max_depth: int = 5, min_leaf: int = 5,
                    seed: int = 42) -> SurrogateFit:
    """Fit on ``points (cell_id, features)`` joined with ``labels (cell_id, label)``, noise dropped."""
    data = with_vector(points.join(labels.where(F.col("label") >= 0), "cell_id")).withColumn(
        "y", F.col("label").cast("double")
    )
    tree = DecisionTreeClassifier(featuresCol="vec", labelCol="y", maxDepth=max_depth,
                                  minInstancesPerNode=min_leaf, seed=seed, maxBins=256)
    model = tree.fit(data)
    acc = model.transform(data).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    return SurrogateFit(model, float(acc) if acc is not None else 0.0)


def fit_summary(spark: SparkSession, fit: SurrogateFit) -> DataFrame:
    return spark.createDataFrame([(fit.accuracy, fit.model.numNodes, fit.model.depth)],
                                 "accuracy DOUBLE, n_nodes INT, depth INT")


def importance_ranking(spark: SparkSession, fit: SurrogateFit) -> DataFrame:
    """``feature, importance, rank`` sorted by importance (ties by name)."""
    imp = fit.model.featureImportances.toArray()
    rows = sorted(((FEATURE_NAMES[i], float(imp[i]) if i < len(imp) else 0.0) for i in range(len(FEATURE_NAMES))),
                  key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature STRING, importance DOUBLE, rank INT")


def decision_rules(spark: SparkSession, fit: SurrogateFit) -> DataFrame:
    """If-then rules of the tree, one line per row, feature and cluster names substituted."""
    text = fit.model.toDebugString
    text = re.sub(r"feature (\d+)", lambda m: FEATURE_NAMES[int(m.group(1))], text)
    text = re.sub(r"Predict: (\d+)\.0", lambda m: f"cluster {m.group(1)}", text)
    lines = [ln.rstrip() for ln in text.splitlines()[1:] if ln.strip()]
    return spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "line INT, rule STRING")
