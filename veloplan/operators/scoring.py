"""Transparent weighted demand score and priority class per cell.

Five components are min-max scaled over all cells and combined with fixed
weights.  The global minima and maxima are one aggregation whose ten numbers
come back to the driver and enter the scoring expression as literals, so the
scoring itself is a narrow projection (no join, no unpartitioned window).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloplan.operators.features import FEATURE_COLUMNS


@dataclass(frozen=True)
class ScoreWeights:
    """Component weights; they are used as given, neither checked nor rescaled."""

    buildings_density: float = 0.30
    bike_gap: float = 0.30
    noise_exposure: float = 0.20
    greenery_gap: float = 0.10
    bike_infra_gap: float = 0.10


DEFAULT_WEIGHTS = ScoreWeights()
COMPONENT_COLUMNS = (
    "component_buildings_density",
    "component_bike_gap",
    "component_noise_exposure",
    "component_greenery_gap",
    "component_bike_infra_gap",
)
SCALED_INPUTS = (
    "buildings_count",
    "noise_area_share",
    "greenery_area_share",
    "bike_path_coverage_ratio",
    "bike_infra_points_count",
)
# Priority classes: right-closed score intervals (-1, 0.33], (0.33, 0.66], (0.66, 1].
PRIORITY_BINS = ((-1.0, 0.33, "low"), (0.33, 0.66, "medium"), (0.66, 1.0, "high"))


def backfill_features(df: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Add any absent feature column as 0.0."""
    missing = {c: F.lit(0.0) for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def priority_class(score: Column) -> Column:
    out = None
    for lo, hi, name in PRIORITY_BINS:
        cond = (score > lo) & (score <= hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def min_max_scaler(df: DataFrame, columns) -> dict[str, Column]:
    """Column expressions ``(x - min) / (max - min)``, or 0 when ``max <= min``."""
    row = df.agg(*[F.min(c).alias(f"mn_{c}") for c in columns], *[F.max(c).alias(f"mx_{c}") for c in columns]).first()
    out = {}
    for c in columns:
        lo, hi = row[f"mn_{c}"], row[f"mx_{c}"]
        if lo is None or hi is None or hi <= lo:
            out[c] = F.lit(0.0)
        else:
            out[c] = (F.col(c).cast("double") - float(lo)) / (float(hi) - float(lo))
    return out


def demand_score(features: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS, keep_features: bool = False) -> DataFrame:
    """Components, ``demand_score`` and ``demand_priority`` per cell."""
    df = backfill_features(features, SCALED_INPUTS)
    n = min_max_scaler(df, SCALED_INPUTS)
    comps = {
        "component_buildings_density": n["buildings_count"],
        "component_bike_gap": 1.0 - n["bike_path_coverage_ratio"],
        "component_noise_exposure": n["noise_area_share"],
        "component_greenery_gap": 1.0 - n["greenery_area_share"],
        "component_bike_infra_gap": 1.0 - n["bike_infra_points_count"],
    }
    scored = df.withColumns(comps)
    score = (
        F.col("component_buildings_density") * weights.buildings_density
        + F.col("component_bike_gap") * weights.bike_gap
        + F.col("component_noise_exposure") * weights.noise_exposure
        + F.col("component_greenery_gap") * weights.greenery_gap
        + F.col("component_bike_infra_gap") * weights.bike_infra_gap
    )
    scored = scored.withColumn("demand_score", score).withColumn("demand_priority", priority_class(F.col("demand_score")))
    head = ["cell_id"] + ([c for c in FEATURE_COLUMNS if c in features.columns] if keep_features else [])
    return scored.select(*head, *COMPONENT_COLUMNS, "demand_score", "demand_priority")


def priority_counts(scored: DataFrame) -> DataFrame:
    """Cells and mean score per priority class, the unclassified cells as a null class."""
    return scored.groupBy("demand_priority").agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg("demand_score").alias("mean_score")
    )
