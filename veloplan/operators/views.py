"""Read-side queries over the scored table: map view, histogram, GeoJSON, metric table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.functions.hexgrid import HexGrid

N_BINS = 30
METRIC_NAMES = (
    "n_clusters",
    "n_noise_points",
    "silhouette",
    "davies_bouldin",
    "calinski_harabasz",
    "n_anomalies",
    "anomaly_fraction",
)


def _axial(df: DataFrame) -> tuple[Column, Column]:
    parts = F.split(F.col("cell_id"), ":")
    return parts.getItem(1).cast("bigint"), parts.getItem(2).cast("bigint")


def demand_map_view(table: DataFrame, layer: str = "demand", priority: str = "all",
                    grid: HexGrid = HexGrid(9)) -> DataFrame:
    """Cells whose class equals ``priority`` exactly ('all' keeps every cell).

    ``layer`` 'demand' filters ``demand_priority``, 'recommendation' filters
    ``recommendation_tier``; an absent filter column means no filter.
    """
    column = "recommendation_tier" if layer == "recommendation" else "demand_priority"
    df = table
    if priority != "all" and column in df.columns:
        df = df.where(F.col(column) == F.lit(priority))
    tier = F.col("recommendation_tier") if layer == "recommendation" and "recommendation_tier" in df.columns else F.lit(None).cast("string")
    prio = F.col("demand_priority") if "demand_priority" in df.columns else F.lit(None).cast("string")
    if "boundary" in df.columns:
        boundary = F.col("boundary")
    else:
        q, r = _axial(df)
        boundary = grid.boundary(q, r)
    return df.select(
        "cell_id", F.col("demand_score"), prio.alias("demand_priority"), tier.alias("recommendation_tier"),
        boundary.alias("boundary"),
    )


def feature_histogram(table: DataFrame, feature: str, n_bins: int = N_BINS) -> DataFrame:
    """Equal-width histogram of one column; every bin present, zero counts included."""
    spark = table.sparkSession
    schema = "bin INT, bin_lo DOUBLE, bin_hi DOUBLE, n BIGINT"
    if feature not in table.columns:
        return spark.createDataFrame([], schema)
    x = F.col(feature).cast("double")
    row = table.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / n_bins

    def edge(b: Column) -> Column:
        return F.lit(lo) + (b - 1) * F.lit(width)

    if hi == lo:
        b = F.lit(1)
    else:
        guess = F.least(F.greatest(F.floor((x - lo) / width) + 1, F.lit(1)), F.lit(n_bins))
        # correct the floating guess against the exact edge formula
        b = (
            F.when((guess > 1) & (x < edge(guess)), guess - 1)
            .when((guess < n_bins) & (x >= edge(guess + 1)), guess + 1)
            .otherwise(guess)
        )
    counts = table.where(x.isNotNull()).select(b.cast("int").alias("bin"), F.lit(1).cast("bigint").alias("n"))
    zeros = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("bigint").alias("n"))
    agg = counts.unionByName(zeros).groupBy("bin").agg(F.sum("n").alias("n"))
    b = F.col("bin")
    if hi == lo:
        return agg.select("bin", F.lit(lo).alias("bin_lo"), F.lit(lo).alias("bin_hi"), "n")
    return agg.select("bin", edge(b).alias("bin_lo"), (F.lit(lo) + b * F.lit(width)).alias("bin_hi"), "n")


def cell_geojson(table: DataFrame, grid: HexGrid = HexGrid(9)) -> DataFrame:
    """One GeoJSON Feature text per cell: closed lon/lat hexagon and all scored values."""
    props = [c for c in table.columns if c != "boundary"]
    if "boundary" in table.columns:
        boundary = F.col("boundary")
    else:
        q, r = _axial(table)
        boundary = grid.boundary(q, r)
    ring = F.transform(F.concat(boundary, F.slice(boundary, 1, 1)), lambda v: F.array(v["lng"], v["lat"]))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("cell_id").alias("id"),
        F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(c) for c in props]).alias("properties"),
    )
    return table.select("cell_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature_json"))


def metrics_long(metrics: DataFrame) -> DataFrame:
    """Model metrics in long form with a three-decimal display text or 'N/A'."""
    cols = [F.struct(F.lit(m).alias("metric"),
                     (F.col(m).cast("double") if m in metrics.columns else F.lit(None).cast("double")).alias("value"))
            for m in METRIC_NAMES]
    long = metrics.select("model", F.explode(F.array(*cols)).alias("m")).select(
        "model", F.col("m.metric").alias("metric"), F.col("m.value").alias("value")
    )
    return long.withColumn("display", three_decimals(F.col("value")))


@F.pandas_udf(T.StringType())
def three_decimals(values: pd.Series) -> pd.Series:
    """Exactly three decimals, half to even on the stored binary value; 'N/A' for null."""
    return values.map(lambda v: "N/A" if v is None or pd.isna(v) else f"{v:.3f}")
