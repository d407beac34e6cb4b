"""Outlier thresholds by the interpolated-percentile rule.

Given per-cell scores (higher = more normal), the cells below the linear
interpolation c-quantile of all scores are anomalies.  The quantile is exact, and no
task orders more than one range of the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.operators.order import OrderedValues

SWEEP_CONTAMINATIONS = (0.05, 0.1, 0.15)


def threshold_labels(scores: DataFrame, score_col: str, contamination: float) -> DataFrame:
    """Adds ``threshold``, ``label`` (-1 below it, else 1) and ``rescaled`` scores."""
    s = F.col(score_col)
    t, lo, hi = OrderedValues(scores, s).percentiles([contamination, 0.0, 1.0])
    if t is None:
        return scores.withColumns({"threshold": F.lit(None).cast("double"), "label": F.lit(None).cast("int"),
                                   "rescaled": F.lit(None).cast("double")})
    return scores.withColumns({
        "threshold": F.lit(float(t)),
        "label": F.when(s < float(t), F.lit(-1)).otherwise(F.lit(1)),
        "rescaled": (s - float(lo)) / (float(hi) - float(lo) + 1e-8),
    })


def counts_by_contamination(scores: DataFrame, score_col: str, levels=SWEEP_CONTAMINATIONS) -> DataFrame:
    """``contamination, threshold, n_anomalies, anomaly_fraction`` for several levels in one pass."""
    s = F.col(score_col)
    values = OrderedValues(scores, s)
    spark = scores.sparkSession
    schema = "contamination DOUBLE, threshold DOUBLE, n_anomalies BIGINT, anomaly_fraction DOUBLE"
    if not values.rows:
        return spark.createDataFrame([], schema)
    thresholds = values.percentiles(list(levels))
    counts = scores.agg(*[F.count_if(s < t).alias(f"c{i}") for i, t in enumerate(thresholds)]).first()
    n = values.rows
    return spark.createDataFrame(
        [(float(c), thresholds[i], int(counts[f"c{i}"]), counts[f"c{i}"] / n) for i, c in enumerate(levels)], schema
    )
