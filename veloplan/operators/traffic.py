"""Measured bicycle traffic in the cells where counters stand, against their demand score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.functions.geometry import first_vertex, to_2180
from veloplan.functions.hexgrid import HexGrid
from veloplan.operators.order import OrderedValues


def counter_sites(positions: DataFrame, grid: HexGrid) -> DataFrame:
    """``counter_id, cell_id``: the cell of each counter's latest usable position."""
    at = first_vertex(F.col("geom"))
    usable = positions.where((F.abs(at["x"]) <= 180) & (F.abs(at["y"]) <= 90))
    latest = usable.groupBy("counter_id").agg(F.max_by("geom", F.struct("recorded_at", "position_id")).alias("geom"))
    plane = first_vertex(to_2180(F.col("geom"), F.lit(4326), (4326,)))
    return latest.select("counter_id", grid.cell_of(plane["x"], plane["y"]).alias("cell_id"))


def counted_bicycles(readings: DataFrame) -> DataFrame:
    """``counter_id, bicycles``: of readings for the same moment only the last fetched counts, faults add nothing."""
    last = readings.groupBy("counter_id", "ts").agg(F.max_by("value", F.struct("fetched_at", "reading_id")).alias("value"))
    return last.groupBy("counter_id").agg(F.sum(F.when(F.col("value") > 0, F.col("value"))).alias("bicycles"))


def rank_correlation(df: DataFrame, one: str, other: str) -> float | None:
    """Correlation of the ranks of two columns over rows that have both; ties share their mean rank.

    None with fewer than two rows or when a column is constant.
    """
    both = df.where(F.col(one).isNotNull() & F.col(other).isNotNull()).select(one, other)
    for name in (one, other):
        ranks = OrderedValues(both, F.col(name)).mean_ranks().toDF(name, name + "_rank")
        both = both.join(ranks, name)
    x, y = F.col(one + "_rank"), F.col(other + "_rank")
    return both.agg(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).first()[0]


def demand_vs_traffic(scored: DataFrame, positions: DataFrame, readings: DataFrame, grid: HexGrid = HexGrid(9)) -> DataFrame:
    """Counters, bicycles and demand of every cell with a counter, and the rank correlation of the two over all cells.

    Counters that never sent a usable position are left out.  Cells outside the scored grid have
    no demand and take no part in the correlation.
    """
    sites = counter_sites(positions, grid).join(counted_bicycles(readings), "counter_id", "left")
    cells = sites.groupBy("cell_id").agg(F.count("*").alias("n_counters"), F.coalesce(F.sum("bicycles"), F.lit(0)).alias("bicycles"))
    judged = cells.join(scored.select("cell_id", "demand_score", "demand_priority"), "cell_id", "left").withColumn("score", F.round("demand_score", 9))
    return judged.drop("score").withColumn("rank_correlation", F.lit(rank_correlation(judged, "bicycles", "score")).cast("double"))
