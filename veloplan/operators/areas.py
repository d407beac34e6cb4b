"""Contiguous areas of cells: connected components over cells that share an edge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloplan.functions.hexgrid import HexGrid
from veloplan.functions.projection import PLANE_2180, inverse
from veloplan.operators.components import connected_components

_HALF = 1 << 31


def _node(q: Column, r: Column) -> Column:
    """One number for a cell, in the order of q, then r."""
    return q * (2 * _HALF) + r + _HALF


def priority_areas(scored: DataFrame, priority: str, grid: HexGrid = HexGrid(9)) -> DataFrame:
    """Areas of adjoining cells of one priority class.

    ``scored`` has ``cell_id``, ``demand_priority``, ``demand_score`` and ``buildings_count``.
    Each area carries the id of its cell with the least q, then r; its number of cells and
    buildings; its mean score; and the mean of its cell centres in lon/lat.  No match gives no rows.
    """
    q, r = (F.split("cell_id", ":").getItem(i).cast("bigint") for i in (1, 2))
    cells = scored.where(F.col("demand_priority") == priority).select(q.alias("q"), r.alias("r"), "buildings_count", "demand_score")
    cells = cells.withColumn("node", _node(F.col("q"), F.col("r")))
    # three of the six neighbours: the other three see this cell
    around = F.array(*(_node(F.col("q") + dq, F.col("r") + dr) for dq, dr in ((1, 0), (0, 1), (1, -1))))
    links = cells.select(F.col("node").alias("a"), F.explode(around).alias("b")).join(cells.select(F.col("node").alias("b")), "b", "left_semi")
    joined = cells.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    areas = joined.groupBy("root").agg(
        F.count("*").alias("n_cells"),
        F.sum("buildings_count").alias("buildings_count"),
        F.avg("demand_score").alias("mean_score"),
        F.avg(grid.centre_x(F.col("q"), F.col("r"))).alias("x"),
        F.avg(grid.centre_y(F.col("q"), F.col("r"))).alias("y"),
    )
    lonlat = inverse(F.col("x"), F.col("y"), PLANE_2180)
    return areas.withColumn("q", F.shiftright("root", 32)).select(
        grid.cell_id(F.col("q"), F.col("root") - F.col("q") * (2 * _HALF) - _HALF).alias("area_id"),
        "n_cells", "buildings_count", "mean_score", lonlat["_1"].alias("lng"), lonlat["_2"].alias("lat"),
    )
