"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per source (``bike_racks.parquet``,
``streets.parquet``, ...).  Every job reads the whole tables it needs and
derives everything else with Spark, so its work grows with the data.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloplan.functions.hexgrid import HexGrid
from veloplan.functions.projection import vertex_to_2180
from veloplan.functions.geometry import measures
from veloplan.operators import extent as extent_ops
from veloplan.operators import features as feature_ops
from veloplan.operators import grid as grid_ops
from veloplan.operators import normalize as norm_ops
from veloplan.operators import scoring as score_ops
from veloplan.sources.layers import LAYERS, LAYER_NAMES, POLYGON_LAYERS, layer_paths, load_layers

RES9 = HexGrid(9)
RES8 = HexGrid(8)
RES7 = HexGrid(7)

#: Layers that have a later edition, in a table of their name and this suffix.
REISSUED_LAYERS = ("bike_infrastructure", "cycling_paths")
LATER = "_later"


def raw_layers(spark: SparkSession, data_dir: str, names=LAYER_NAMES) -> dict[str, DataFrame]:
    return load_layers(spark, layer_paths(data_dir, names))


def normalised_layers(spark: SparkSession, data_dir: str, names=LAYER_NAMES, keep_attributes: bool = False):
    raw = raw_layers(spark, data_dir, names)
    return {n: norm_ops.normalize_layer(raw[n], n, keep_attributes) for n in names}


def prepared_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Normalised layers written once to a run folder and read back.

    Validity and reprojection then run once per job, however many passes
    (extent, grid, per-layer aggregation) read the layers afterwards.
    """
    from veloplan.plans.demand import read_normalised

    folder = _layers_folder(spark, data_dir)
    return {n: read_normalised(spark, f"{folder}/checked/{n}") for n in LAYER_NAMES}


def _layers_folder(spark: SparkSession, data_dir: str) -> str:
    from veloplan.plans.demand import write_normalised_layers
    from veloplan.session import reuse_output, source_fingerprint

    paths = layer_paths(data_dir)
    return reuse_output(spark, "layers", source_fingerprint(spark, paths.values()),
                        lambda out: write_normalised_layers(spark, paths, out))


def grid_cells(spark: SparkSession, data_dir: str, grid: HexGrid = RES9) -> DataFrame:
    """Grid cover of the study area, written once per source snapshot and resolution."""
    from veloplan.session import reuse_output, source_fingerprint

    layers = prepared_layers(spark, data_dir)
    fingerprint = source_fingerprint(spark, layer_paths(data_dir).values())
    folder = reuse_output(
        spark, f"grid-r{grid.resolution}", fingerprint,
        lambda out: grid_ops.grid_cover(spark, layers, grid).write.mode("overwrite").parquet(f"{out}/cells"),
    )
    return spark.read.parquet(f"{folder}/cells")


def _grid_and_layers(spark: SparkSession, data_dir: str, grid: HexGrid = RES9):
    return grid_cells(spark, data_dir, grid), prepared_layers(spark, data_dir)


# ---------------------------------------------------------------- ingest


def layer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All normalised rows of the seven layers in one table (each layer written once)."""
    return norm_ops.union_normalised(prepared_layers(spark, data_dir))


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity flag and reason of every row with a geometry (from the checked layer tables)."""
    folder = _layers_folder(spark, data_dir)
    parts = [spark.read.parquet(f"{folder}/checked/{n}").select("layer", "feature_key", "is_valid", "reason")
             for n in LAYER_NAMES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def layer_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm_ops.drop_summary(raw_layers(spark, data_dir), prepared_layers(spark, data_dir))


def reproject_to_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the racks and cycling paths in EPSG:2180, with its position."""
    raw = raw_layers(spark, data_dir, ("bike_racks", "cycling_paths"))
    parts = []
    for name in ("bike_racks", "cycling_paths"):
        spec = LAYERS[name]
        df = raw[name].where(F.col("geom").isNotNull()).select(
            F.lit(name).alias("layer"), spec.feature_key().alias("feature_key"), spec.epsg().alias("epsg"),
            F.posexplode(F.col("geom.polys")).alias("part", "p"),
        )
        df = df.select("layer", "feature_key", "epsg", "part", F.explode(F.col("p")).alias("ring"))
        df = df.select("layer", "feature_key", "epsg", "part", F.posexplode(F.col("ring")).alias("vertex", "v"))
        t = vertex_to_2180(F.col("v"), F.col("epsg"))
        parts.append(
            df.select("layer", "feature_key", F.col("part").cast("int"), F.col("vertex").cast("int"),
                      t["x"].alias("x"), t["y"].alias("y"))
        )
    return parts[0].unionByName(parts[1])


def feature_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("cycling_paths", "streets", "noise_zones", "greenery", "buildings")
    layers = prepared_layers(spark, data_dir)
    parts = []
    for n in names:
        m = measures(F.col("geom"))
        parts.append(layers[n].select("layer", "feature_key", m["length_m"].alias("length_m"),
                                      m["area_m2"].alias("area_m2"), m["cx"].alias("cx"), m["cy"].alias("cy")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def building_path_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every building to the nearest cycling path, to find homes that the network doesn't reach."""
    from veloplan.operators.nearest import nearest_path

    layers = prepared_layers(spark, data_dir)
    keys = ["osm_id", "element_type"]
    buildings = feature_ops.with_measures(layers["buildings"])
    return nearest_path(buildings, keys, layers["cycling_paths"], "objectid").withColumnRenamed("nearest_id", "nearest_objectid")


def path_noise_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every cycling path inside noise zones, to find routes that may need alternatives."""
    from veloplan.operators.overlay import length_inside

    layers = prepared_layers(spark, data_dir)
    # metres tagged as degrees lie nowhere
    real = ~F.coalesce(F.exists(F.flatten(F.flatten("lonlat")), lambda v: (F.abs(v["x"]) > 180) | (F.abs(v["y"]) > 90)), F.lit(False))
    noisy = length_inside(layers["cycling_paths"], "objectid", layers["noise_zones"].where(real))
    paths = feature_ops.with_measures(layers["cycling_paths"]).select("objectid", "length_m").join(noisy, "objectid", "left")
    length = F.coalesce("inside_m", F.lit(0.0))
    return paths.select("objectid", "length_m", length.alias("noisy_length_m"),
                        F.coalesce(F.try_divide(length, F.col("length_m")), F.lit(0.0)).alias("noisy_share"))


def building_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of each building in its source lon/lat, null geometries dropped."""
    raw = raw_layers(spark, data_dir, ("buildings",))["buildings"]
    m = measures(F.col("geom"))
    return raw.where(F.col("geom").isNotNull()).select(
        "osm_id", "element_type", m["cx"].alias("lng"), m["cy"].alias("lat")
    )


def street_edges_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.streets import undirected_edges

    return undirected_edges(raw_layers(spark, data_dir, ("streets",))["streets"])


# ---------------------------------------------------------------- grid


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return extent_ops.layer_extent(spark, prepared_layers(spark, data_dir))


def grid_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_cells(spark, data_dir, RES9)


def grid_cover_polygonal(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = prepared_layers(spark, data_dir)
    return grid_ops.polygonal_cover(layers, POLYGON_LAYERS, RES9).select("cell_id", "q", "r")


def cell_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_ops.cell_boundaries(grid_cover(spark, data_dir), RES9)


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_ops.map_center(grid_cover(spark, data_dir))


def cell_of_point(spark: SparkSession, data_dir: str) -> DataFrame:
    racks = prepared_layers(spark, data_dir)["bike_racks"]
    return feature_ops.point_cell(racks, RES9).withColumnRenamed("feature_key", "feature_id")


# ---------------------------------------------------------------- per-cell features


def _single_feature(spark: SparkSession, data_dir: str, layer: str, column: str, undirected: bool = False) -> DataFrame:
    """One feature per cell, aggregated from the one layer that it counts."""
    cells, layers = _grid_and_layers(spark, data_dir)
    table = feature_ops.feature_table(cells, {layer: layers[layer]}, RES9, undirected_streets=undirected)
    return table.select("cell_id", column)


def cell_rack_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "bike_racks", "bike_racks_count")


def cell_infra_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "bike_infrastructure", "bike_infra_points_count")


def cell_building_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "buildings", "buildings_count")


def cell_cycling_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "cycling_paths", "cycling_path_length_m")


def cell_street_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "streets", "street_length_m")


def cell_street_length_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "streets", "street_length_m", undirected=True)


def cell_noise_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "noise_zones", "noise_area_share")


def cell_greenery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_feature(spark, data_dir, "greenery", "greenery_area_share")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, layers = _grid_and_layers(spark, data_dir)
    return feature_ops.feature_table(cells, layers, RES9)


def feature_table_res8(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, layers = _grid_and_layers(spark, data_dir, RES8)
    return feature_ops.feature_table(cells, layers, RES8)


def cell_features_res7(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table on the coarse grid, for region-wide overviews."""
    cells, layers = _grid_and_layers(spark, data_dir, RES7)
    return feature_ops.feature_table(cells, layers, RES7)


# ---------------------------------------------------------------- scoring


def demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.demand_score(feature_table(spark, data_dir))


def demand_score_custom_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = score_ops.ScoreWeights(0.50, 0.30, 0.20, 0.10, 0.10)
    return score_ops.demand_score(feature_table(spark, data_dir), weights)


def priority_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_ops.priority_counts(demand_score(spark, data_dir))





# ---------------------------------------------------------------- scored table and views


def scored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored cell table (features, components, score, class, boundary) of one run."""
    from veloplan.plans.demand import build_demand_table
    from veloplan.session import reuse_output, source_fingerprint

    paths = layer_paths(data_dir)
    layers = prepared_layers(spark, data_dir)
    cells = grid_cells(spark, data_dir, RES9)
    folder = reuse_output(spark, "demand", source_fingerprint(spark, paths.values()),
                          lambda out: build_demand_table(spark, paths, out, normalised=layers, cells=cells))
    return spark.read.parquet(f"{folder}/scored")


def demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each cell between the scoring runs over the earlier and the later edition of the layers."""
    from veloplan.operators.change import demand_change as change
    from veloplan.plans.demand import build_demand_table, write_normalised_layers
    from veloplan.session import reuse_output, source_fingerprint

    reissued = dict(zip(REISSUED_LAYERS, layer_paths(data_dir, [n + LATER for n in REISSUED_LAYERS]).values()))
    paths = layer_paths(data_dir) | reissued

    def build(out: str) -> None:
        later = write_normalised_layers(spark, reissued, out)  # the other layers are those of the earlier run
        layers = prepared_layers(spark, data_dir) | {n: later[n] for n in REISSUED_LAYERS}
        build_demand_table(spark, paths, out, normalised=layers)

    folder = reuse_output(spark, "demand-later", source_fingerprint(spark, paths.values()), build)
    return change(scored_cells(spark, data_dir), spark.read.parquet(f"{folder}/scored"))


def priority_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous areas of high-demand cells, as districts to invest in."""
    from veloplan.operators.areas import priority_areas as areas

    return areas(scored_cells(spark, data_dir), "high", RES9)


def demand_vs_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand score against measured traffic in the cells where counters stand."""
    from veloplan.operators.traffic import demand_vs_traffic as compare
    from veloplan.sources.counters import read_readings

    positions = spark.read.parquet(f"{data_dir}/counter_positions.parquet")
    return compare(scored_cells(spark, data_dir), positions, read_readings(spark, f"{data_dir}/counter_readings.parquet"), RES9)


def demand_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.plans.demand import SCORED_COLUMNS

    return scored_cells(spark, data_dir).select(*SCORED_COLUMNS)


def demand_map_view(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.views import demand_map_view as view

    return view(scored_cells(spark, data_dir), layer="demand", priority="high")


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.views import feature_histogram as hist

    return hist(scored_cells(spark, data_dir), "demand_score")


def cell_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.views import cell_geojson
    from veloplan.plans.demand import SCORED_COLUMNS

    return cell_geojson(scored_cells(spark, data_dir).select(*SCORED_COLUMNS))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.models.scale import standardize

    return standardize(scored_cells(spark, data_dir))


def kmeans_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.models.kmeans import kmeans_cells as fit

    return fit(standardize_features(spark, data_dir), k=5, seed=42)


# ---------------------------------------------------------------- models


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_features(spark, data_dir)


def isolation_forest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.models.iforest import isolation_forest_cells as fit

    return fit(_points(spark, data_dir), contamination=0.1, seed=42)


def hdbscan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.models.hdbscan import hdbscan_cells as fit

    return fit(_points(spark, data_dir), min_cluster_size=15)


def _surrogate(spark: SparkSession, data_dir: str):
    from veloplan.models.kmeans import kmeans_cells as km_fit
    from veloplan.models.surrogate import train_surrogate

    points = _points(spark, data_dir)
    labels = km_fit(points, k=5, seed=42).select("cell_id", "label")
    return train_surrogate(points, labels)


def surrogate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.models.surrogate import fit_summary

    return fit_summary(spark, _surrogate(spark, data_dir))


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.models.surrogate import importance_ranking

    return importance_ranking(spark, _surrogate(spark, data_dir))


def decision_rules_text(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.models.surrogate import decision_rules

    return decision_rules(spark, _surrogate(spark, data_dir))


def _training(spark: SparkSession, data_dir: str) -> str:
    """Folder with the training run's metrics, JSON report and labels (once per source snapshot)."""
    from veloplan.plans.training import train_and_compare, write_training
    from veloplan.session import reuse_output, source_fingerprint

    def build(out: str) -> None:
        metrics_df, labels = train_and_compare(_points(spark, data_dir))
        write_training(metrics_df, labels, out)
        metrics_df.write.mode("overwrite").parquet(f"{out}/metrics")

    return reuse_output(spark, "training", source_fingerprint(spark, layer_paths(data_dir).values()), build)


def model_train_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_training(spark, data_dir)}/metrics")


def model_labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_training(spark, data_dir)}/labels").select("model", "cell_id", "label", "score")


def model_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.views import metrics_long

    return metrics_long(model_train_compare(spark, data_dir))


def kmeans_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per k, seed-averaged metrics and stability: the k-means rows of the sweep."""
    sweep_table = model_sweep(spark, data_dir).where(F.col("model").startswith("KMeans_k"))
    return sweep_table.select(
        F.regexp_extract("model", r"^KMeans_k(\d+)$", 1).cast("int").alias("k"),
        "silhouette", "davies_bouldin", "calinski_harabasz", "stability_ari",
    )


def _sweep_folder(spark: SparkSession, data_dir: str) -> str:
    """Sweep table and JSON report, computed once per session and source snapshot."""
    from veloplan.plans.training import sweep, write_sweep_report
    from veloplan.session import reuse_output, source_fingerprint

    def build(out: str) -> None:
        points = _points(spark, data_dir)
        sweep(points).write.mode("overwrite").parquet(f"{out}/table")
        write_sweep_report(spark.read.parquet(f"{out}/table"), points.count(), out)

    return reuse_output(spark, "sweep", source_fingerprint(spark, layer_paths(data_dir).values()), build)


def model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_sweep_folder(spark, data_dir)}/table")


def composite_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.ranking import composite_rank as rank

    cols = ["model", "silhouette", "davies_bouldin", "calinski_harabasz", "stability_ari"]
    return rank(model_sweep(spark, data_dir).select(*cols)).select(
        *cols, "rank_silhouette", "rank_dbi", "rank_chi", "rank_stability", "composite_rank", "is_best"
    )


def _best_model(spark: SparkSession, data_dir: str, points: DataFrame) -> str | None:
    from veloplan.plans.training import read_best_model

    return read_best_model(spark, _sweep_folder(spark, data_dir))[1]


def best_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the sweep's best model, fitted once per source snapshot and stored."""
    from veloplan.plans.recommendations import refit_best
    from veloplan.session import reuse_output, source_fingerprint

    points = _points(spark, data_dir)
    best = _best_model(spark, data_dir, points)
    folder = reuse_output(spark, f"labels-{best}", source_fingerprint(spark, layer_paths(data_dir).values()),
                          lambda out: refit_best(points, True, best).write.parquet(f"{out}/labels"))
    return spark.read.parquet(f"{folder}/labels")


def recommendation_build(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.plans.recommendations import build_recommendations
    from veloplan.session import run_dir

    return build_recommendations(scored_cells(spark, data_dir), best_model_refit(spark, data_dir), run_dir(spark, "recommended"))


# ---------------------------------------------------------------- counters


def counter_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.counters import latest_per_counter
    from veloplan.sources.counters import read_readings

    return latest_per_counter(read_readings(spark, f"{data_dir}/counter_readings.parquet"))


def counter_columns_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.plans.counters import prune_counter_columns
    from veloplan.session import run_dir

    return prune_counter_columns(spark, f"{data_dir}/counter_readings.parquet", run_dir(spark, "counters"))


def counter_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    from veloplan.operators.counters import daily_volume
    from veloplan.sources.counters import read_readings

    return daily_volume(read_readings(spark, f"{data_dir}/counter_readings.parquet"))
