"""Recommendation tiers from demand score, model labels and model type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH = 0.66
WATCH = 0.45


def cluster_demand_means(cells: DataFrame, include_noise: bool = False) -> DataFrame:
    """``label, n_cells, mean_demand`` per cluster (noise excluded unless asked)."""
    df = cells if include_noise else cells.where(F.col("label") >= 0)
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("n_cells"), F.avg("demand_score").alias("mean_demand"))


def top_clusters(means: DataFrame) -> DataFrame:
    """Clusters whose mean demand reaches the 0.75 quantile (linear) of the cluster means."""
    t = means.agg(F.percentile("mean_demand", 0.75).alias("t")).first()["t"]
    if t is None:
        return means.select("label", "mean_demand", F.lit(None).cast("double").alias("threshold")).limit(0)
    return means.where(F.col("mean_demand") >= float(t)).select("label", "mean_demand",
                                                                F.lit(float(t)).alias("threshold"))


def tiers(cells: DataFrame, model_name: str | None) -> DataFrame:
    """``cell_id, model_name, model_label, recommendation_tier`` for ``cell_id, demand_score, label``.

    HDBSCAN: high-priority when noise with high demand, or in a top cluster
    (means without noise).  KMeans: in a top cluster (means over all labels)
    and high demand.  IsolationForest: anomaly with high demand.  Otherwise
    high demand alone.  Then watch from 0.45, else low-priority.
    """
    name = model_name or ""
    score = F.col("demand_score")
    high = F.coalesce(score >= HIGH, F.lit(False))
    label = F.col("label")
    if name.startswith("HDBSCAN") or name.startswith("KMeans"):
        means = cluster_demand_means(cells, include_noise=name.startswith("KMeans"))
        cells = cells.join(top_clusters(means).select("label", F.lit(True).alias("_top")), "label", "left")
        in_top = F.coalesce("_top", F.lit(False))
        if name.startswith("HDBSCAN"):
            hot = ((label == -1) & high) | in_top
        else:
            hot = in_top & high
    elif name.startswith("IsolationForest"):
        hot = (label == -1) & high
    else:
        hot = high
    hot = F.coalesce(hot, F.lit(False))
    tier = (F.when(hot, F.lit("high-priority"))
            .when(F.coalesce(score >= WATCH, F.lit(False)), F.lit("watch"))
            .otherwise(F.lit("low-priority")))
    return cells.select("cell_id", F.lit(model_name).cast("string").alias("model_name"),
                        label.cast("int").alias("model_label"), tier.alias("recommendation_tier"))
