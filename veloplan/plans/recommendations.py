"""Recommendation job: scored cells + the sweep's best model -> tiers per cell.

The best model is refitted once on the current cells and its labels are
stored; the tiers are then a join and a projection, not a refit per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.models.registry import model_for
from veloplan.operators.features import FEATURE_COLUMNS
from veloplan.operators.recommend import HIGH, tiers

NO_LABEL = -999


def refit_best(points: DataFrame, have_report: bool, best_model: str | None) -> DataFrame:
    """``cell_id, model_name, model_label`` of the named model; -999 for no/unknown model."""
    name = best_model if have_report else "rule_based"
    model = model_for(best_model) if have_report else None
    if model is None:
        return points.select("cell_id", F.lit(name).cast("string").alias("model_name"),
                             F.lit(NO_LABEL).alias("model_label"))
    return model.fit_predict(points).select("cell_id", F.lit(name).alias("model_name"), F.col("label").cast("int").alias("model_label"))


def build_recommendations(scored: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """``cell_id, demand_score, model_label, recommendation_tier, model_name``, written as Parquet.

    ``labels`` are the stored labels of ``refit_best``.
    """
    if not set(FEATURE_COLUMNS) <= set(scored.columns):
        high = F.coalesce(F.col("demand_score") >= HIGH, F.lit(False))
        out = scored.select(
            "cell_id", "demand_score", F.lit(None).cast("int").alias("model_label"),
            F.when(high, "high-priority").otherwise("watch").alias("recommendation_tier"),
            F.lit("rule_based").alias("model_name"),
        )
    else:
        name = labels.select("model_name").first()
        model_name = name["model_name"] if name else None
        cells = scored.select("cell_id", "demand_score").join(
            labels.select("cell_id", F.col("model_label").alias("label")), "cell_id", "left"
        )
        t = tiers(cells, model_name)
        out = t.join(scored.select("cell_id", "demand_score"), "cell_id").select(
            "cell_id", "demand_score", "model_label", "recommendation_tier", "model_name"
        )
    out.write.mode("overwrite").parquet(f"{out_dir}/recommended")
    return scored.sparkSession.read.parquet(f"{out_dir}/recommended")
