from datetime import datetime, timedelta

from helpers import pt
from pyspark.sql import functions as F

from veloplan.functions.geometry import GEOMETRY, first_vertex, to_2180
from veloplan.functions.hexgrid import HexGrid
from veloplan.operators.traffic import demand_vs_traffic, rank_correlation

NOON = datetime(2026, 4, 1, 12)


def _positions(spark, rows):
    return spark.createDataFrame(rows, f"position_id long, counter_id long, recorded_at timestamp, geom {GEOMETRY.simpleString()}, crs_epsg int")


def _readings(spark, rows):
    return spark.createDataFrame(rows, "reading_id long, counter_id long, ts timestamp, value long, fetched_at timestamp")


def test_sites_corrections_and_faults(spark):
    later = NOON + timedelta(hours=1)
    positions = _positions(spark, [
        (1, 1, NOON, pt(19.0, 50.0), 4326), (2, 1, later, pt(20.0, 50.0), None), (3, 1, later + timedelta(1), None, None),
        (4, 2, NOON, pt(20.0, 50.0), 4326), (5, 3, NOON, pt(20.5, 50.5), 4326), (6, 4, NOON, pt(float("nan"), 50.0), 4326),
        (7, 2, NOON, pt(20.0, 50.0), 4326),
    ])
    readings = _readings(spark, [
        (1, 1, NOON, 5, NOON), (1, 1, NOON, 5, NOON), (2, 1, NOON, 3, later), (3, 1, later, -1, later), (4, 1, later + timedelta(1), None, later),
        (5, 2, NOON, 2, NOON), (6, 4, NOON, 50, NOON),
    ])
    grid = HexGrid(9)
    plane = first_vertex(to_2180(F.col("geom"), F.lit(4326), (4326,)))
    cell = positions.where("position_id = 2").select(grid.cell_of(plane["x"], plane["y"])).first()[0]
    scored = spark.createDataFrame([(cell, 0.7, "high")], "cell_id string, demand_score double, demand_priority string")
    rows = {r.cell_id: r for r in demand_vs_traffic(scored, positions, readings, grid).collect()}
    assert len(rows) == 2
    assert (rows[cell].n_counters, rows[cell].bicycles, rows[cell].demand_priority) == (2, 5, "high")
    (other,) = (r for k, r in rows.items() if k != cell)
    assert (other.n_counters, other.bicycles, other.demand_score, other.rank_correlation) == (1, 0, None, None)


def test_rank_correlation_with_ties(spark):
    df = lambda rows: spark.createDataFrame(rows, "x long, y double")
    # ranks of x: 1, 2.5, 2.5, 4; of y: 1, 2, 3, 4
    got = rank_correlation(df([(1, 0.1), (5, 0.2), (5, 0.3), (9, 0.4), (None, 0.9), (3, None)]), "x", "y")
    assert abs(got - 4.5 / (4.5 * 5) ** 0.5) < 1e-12
    assert rank_correlation(df([(1, 0.1), (2, 0.1)]), "x", "y") is None
    assert rank_correlation(df([(1, 0.1)]), "x", "y") is None
