"""The scoring job: layers in, scored hexagon table out.

Steps: read each layer with its schema (missing -> empty), normalise, write
one normalised table per layer (so the validity test and reprojection run
once), cover the study area with cells, aggregate every layer per cell, score,
attach each cell's lon/lat boundary and write the scored table as Parquet,
replacing the previous one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloplan.functions.hexgrid import HexGrid
from veloplan.operators import features as feature_ops
from veloplan.operators import grid as grid_ops
from veloplan.operators import normalize as norm_ops
from veloplan.operators import scoring as score_ops
from veloplan.sources.layers import LAYER_NAMES, load_layers

SCORED_COLUMNS = (
    "cell_id", *feature_ops.FEATURE_COLUMNS, *score_ops.COMPONENT_COLUMNS, "demand_score", "demand_priority"
)


@dataclass(frozen=True)
class DemandSettings:
    """Settings of one scoring run."""

    resolution: int = 9
    weights: score_ops.ScoreWeights = field(default_factory=score_ops.ScoreWeights)
    undirected_streets: bool = False


def write_normalised_layers(spark: SparkSession, layer_paths: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Check and reproject every layer once, write it (attributes kept), return the valid rows.

    ``<out_dir>/checked/<layer>`` keeps every row with a geometry and its
    validity flag and reason; the normalised layer is its valid part.
    """
    raw = load_layers(spark, layer_paths)

    def write(name: str) -> DataFrame:
        path = f"{out_dir}/checked/{name}"
        norm_ops.checked_layer(raw[name], name).write.mode("overwrite").parquet(path)
        return read_normalised(spark, path)

    # the seven layer jobs are independent; submitted together they share the cluster
    with ThreadPoolExecutor(max_workers=len(LAYER_NAMES)) as pool:
        return dict(zip(LAYER_NAMES, pool.map(write, LAYER_NAMES)))


def read_normalised(spark: SparkSession, checked_path: str) -> DataFrame:
    return spark.read.parquet(checked_path).where(F.col("is_valid")).drop("is_valid", "reason")


def axial_of(cell_id_col: str = "cell_id") -> tuple:
    """(q, r) parsed back from a cell id ``r{res}:{q}:{r}`` - no join with the grid needed."""
    parts = F.split(F.col(cell_id_col), ":")
    return parts.getItem(1).cast("bigint"), parts.getItem(2).cast("bigint")


def score_layers(spark: SparkSession, layers: dict[str, DataFrame], settings: DemandSettings, out_dir: str,
                 cells: DataFrame | None = None) -> DataFrame:
    """Score the cells from their features, which are written first: scaling and scoring both read them."""
    grid = HexGrid(settings.resolution)
    cells = cells if cells is not None else grid_ops.grid_cover(spark, layers, grid)
    path = f"{out_dir}/features"
    feature_ops.feature_table(cells, layers, grid, settings.undirected_streets).write.mode("overwrite").parquet(path)
    return score_ops.demand_score(spark.read.parquet(path), settings.weights, keep_features=True)


def build_demand_table(spark: SparkSession, layer_paths: dict[str, str], out_dir: str,
                       settings: DemandSettings = DemandSettings(),
                       normalised: dict[str, DataFrame] | None = None,
                       cells: DataFrame | None = None) -> DataFrame:
    """Run the whole scoring job and return the written scored table.

    ``normalised`` and ``cells`` may pass layers and a grid already written
    by an earlier run over the same sources.
    """
    layers = normalised if normalised is not None else write_normalised_layers(spark, layer_paths, out_dir)
    scored = score_layers(spark, layers, settings, out_dir, cells)
    q, r = axial_of()
    grid = HexGrid(settings.resolution)
    with_boundary = scored.select(*SCORED_COLUMNS, grid.boundary(q, r).alias("boundary"))
    path = f"{out_dir}/scored"
    with_boundary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
