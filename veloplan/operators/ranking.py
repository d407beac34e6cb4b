"""Composite ranking of model candidates and best-model choice.

Ranks are average ranks for ties (``rank()`` plus half the tie group size
minus one).  All windows are partitioned by ``run_id`` so many sweeps (cities,
dates) can be ranked in one job; a single sweep is one small partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the composite: silhouette, Davies-Bouldin, Calinski-Harabasz, stability.
RANK_WEIGHTS = (0.45, 0.25, 0.20, 0.10)


def average_rank(col: Column, part: list[str], ascending: bool) -> Column:
    order = col.asc() if ascending else col.desc()
    w = Window.partitionBy(*part).orderBy(order)
    ties = Window.partitionBy(*part, col)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def composite_rank(candidates: DataFrame, run_col: str | None = None) -> DataFrame:
    """Candidates (non-null silhouette) with their ranks, composite and ``is_best``."""
    df = candidates.where(F.col("silhouette").isNotNull())
    if run_col is None:
        df = df.withColumn("_run", F.lit(0))
        run_col = "_run"
    part = [run_col]
    stab = F.coalesce(F.col("stability_ari"), F.lit(0.0))
    df = df.withColumn("_stab", stab)
    df = df.select(
        "*",
        average_rank(F.col("silhouette"), part, ascending=False).alias("rank_silhouette"),
        average_rank(F.col("davies_bouldin"), part, ascending=True).alias("rank_dbi"),
        average_rank(F.col("calinski_harabasz"), part, ascending=False).alias("rank_chi"),
        average_rank(F.col("_stab"), part, ascending=False).alias("rank_stability"),
    )
    w1, w2, w3, w4 = RANK_WEIGHTS
    comp = (F.col("rank_silhouette") * w1 + F.col("rank_dbi") * w2 + F.col("rank_chi") * w3
            + F.col("rank_stability") * w4)
    df = df.withColumn("composite_rank", comp)
    best = Window.partitionBy(run_col).orderBy(F.col("composite_rank").asc(), F.col("model").asc())
    df = df.withColumn("is_best", F.row_number().over(best) == 1)
    return df.drop("_stab", "_run")
