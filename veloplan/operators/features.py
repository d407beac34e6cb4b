"""Per-cell aggregation of every layer onto the hexagon grid.

Each layer becomes a narrow stream of ``(cell_id, value)`` rows: points go to
the cell of their coordinates, lines and polygons to the cell of their
centroid (whole length / area, no clipping), buildings to the one cell that
holds all their vertices.  All seven streams and the grid itself (as rows of
zeros flagged ``in_grid``) are unioned and aggregated by ``cell_id`` once:
one shuffle for the whole feature table, with map-side partial aggregation
absorbing hot cells, instead of seven joins.  Cells outside the grid drop out
by the ``in_grid`` flag; grid cells without features keep their zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloplan.functions.columns import let
from veloplan.functions.geometry import all_vertices, first_vertex, measures
from veloplan.functions.hexgrid import HexGrid

# The eight per-cell features, in model order.
FEATURE_COLUMNS = (
    "bike_racks_count",
    "bike_infra_points_count",
    "buildings_count",
    "noise_area_share",
    "greenery_area_share",
    "cycling_path_length_m",
    "street_length_m",
    "bike_path_coverage_ratio",
)
COUNT_COLUMNS = ("bike_racks_count", "bike_infra_points_count", "buildings_count")
_RAW = (
    "bike_racks_count",
    "bike_infra_points_count",
    "buildings_count",
    "noise_area_m2",
    "greenery_area_m2",
    "cycling_path_length_m",
    "street_length_m",
)


def point_cell(df: DataFrame, grid: HexGrid) -> DataFrame:
    """``feature_key, cell_id`` of each point feature (its single vertex)."""
    v = first_vertex(F.col("geom"))
    return df.select("feature_key", grid.cell_of(v["x"], v["y"]).alias("cell_id"))


def building_cell(df: DataFrame, grid: HexGrid) -> DataFrame:
    """``cell_id`` of buildings whose vertices all lie in one cell; others get null."""
    cells = F.array_distinct(F.transform(all_vertices(F.col("geom")), lambda v: grid.axial(v["x"], v["y"])))
    cid = let(cells, lambda cs: F.when(F.size(cs) == 1, grid.cell_id(cs[0]["q"], cs[0]["r"])))
    return df.select("feature_key", cid.alias("cell_id"))


def with_measures(df: DataFrame) -> DataFrame:
    m = measures(F.col("geom"))
    return df.withColumn("_m", m).select(
        "*",
        F.col("_m.length_m").alias("length_m"),
        F.col("_m.area_m2").alias("area_m2"),
        F.col("_m.cx").alias("cx"),
        F.col("_m.cy").alias("cy"),
    ).drop("_m")


def centroid_cell(df: DataFrame, grid: HexGrid) -> DataFrame:
    """Measures plus the cell of the centroid."""
    m = with_measures(df)
    return m.withColumn("cell_id", grid.cell_of(F.col("cx"), F.col("cy")))


def dedupe_undirected(streets: DataFrame) -> DataFrame:
    """Street edges collapsed per (least(u, v), greatest(u, v), key), keeping the shortest.

    Needs the ``u, v, key, length`` attributes next to the normalised geometry.
    At most a handful of rows share a key, so the aggregation is skew-free.
    """
    a = F.least("u", "v")
    b = F.greatest("u", "v")
    return (
        streets.groupBy(a.alias("node_a"), b.alias("node_b"), F.col("key"))
        .agg(F.min_by(F.struct("feature_key", "geom"), F.col("length")).alias("e"))
        .select(F.col("e.feature_key").alias("feature_key"), F.col("e.geom").alias("geom"))
    )


def _zeros(**values: Column) -> list[Column]:
    cols = []
    for name in _RAW:
        if name in values:
            cols.append(values[name].alias(name))
        elif name in COUNT_COLUMNS:
            cols.append(F.lit(0).cast("bigint").alias(name))
        else:
            cols.append(F.lit(0.0).alias(name))
    return cols


def layer_parts(normalised: dict[str, DataFrame], grid: HexGrid, undirected_streets: bool = False) -> list[DataFrame]:
    """The seven per-layer ``(cell_id, raw feature columns)`` streams."""
    one = F.lit(1).cast("bigint")
    parts = []
    if "bike_racks" in normalised:
        parts.append(point_cell(normalised["bike_racks"], grid).select("cell_id", *_zeros(bike_racks_count=one)))
    if "bike_infrastructure" in normalised:
        parts.append(
            point_cell(normalised["bike_infrastructure"], grid).select("cell_id", *_zeros(bike_infra_points_count=one))
        )
    if "buildings" in normalised:
        parts.append(building_cell(normalised["buildings"], grid).select("cell_id", *_zeros(buildings_count=one)))
    if "noise_zones" in normalised:
        parts.append(
            centroid_cell(normalised["noise_zones"], grid).select("cell_id", *_zeros(noise_area_m2=F.col("area_m2")))
        )
    if "greenery" in normalised:
        parts.append(
            centroid_cell(normalised["greenery"], grid).select("cell_id", *_zeros(greenery_area_m2=F.col("area_m2")))
        )
    if "cycling_paths" in normalised:
        parts.append(
            centroid_cell(normalised["cycling_paths"], grid).select(
                "cell_id", *_zeros(cycling_path_length_m=F.col("length_m"))
            )
        )
    if "streets" in normalised:
        streets = normalised["streets"]
        if undirected_streets:
            streets = dedupe_undirected(streets)
        parts.append(
            centroid_cell(streets, grid).select("cell_id", *_zeros(street_length_m=F.col("length_m")))
        )
    return [p.where(F.col("cell_id").isNotNull()) for p in parts]


def aggregate_to_grid(cells: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Sum the streams per grid cell in one aggregation; grid cells without rows get zeros."""
    grid_rows = cells.select("cell_id", *_zeros(), F.lit(1).alias("in_grid"))
    streams = [p.withColumn("in_grid", F.lit(0)) for p in parts]
    union = reduce(DataFrame.unionByName, streams, grid_rows) if streams else grid_rows
    aggs = [F.sum(c).alias(c) for c in _RAW]
    return union.groupBy("cell_id").agg(*aggs, F.max("in_grid").alias("in_grid")).where("in_grid = 1").drop("in_grid")


def finish_features(raw: DataFrame, grid: HexGrid) -> DataFrame:
    area = grid.cell_area

    def clip01(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))

    street = F.col("street_length_m")
    ratio = F.when(street > 0, F.col("cycling_path_length_m") / street).otherwise(F.lit(0.0))
    return raw.select(
        "cell_id",
        "bike_racks_count",
        "bike_infra_points_count",
        "buildings_count",
        clip01(F.col("noise_area_m2") / area).alias("noise_area_share"),
        clip01(F.col("greenery_area_m2") / area).alias("greenery_area_share"),
        "cycling_path_length_m",
        "street_length_m",
        clip01(ratio).alias("bike_path_coverage_ratio"),
    )


def feature_table(cells: DataFrame, normalised: dict[str, DataFrame], grid: HexGrid = HexGrid(9),
                  undirected_streets: bool = False) -> DataFrame:
    """One row per grid cell with the eight model features, never null."""
    raw = aggregate_to_grid(cells, layer_parts(normalised, grid, undirected_streets))
    return finish_features(raw, grid)
