"""Geo layer catalog: fixed schemas, identity keys and loaders.

Each of the seven layers is read with an explicit schema (no inference, so a
malformed file cannot silently change column types).  A missing path gives
an empty layer with a warning, never an error, so a city without one of the
sources still gets a demand table with zeros for that layer.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.functions.geometry import GEOMETRY

log = logging.getLogger(__name__)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


@dataclass(frozen=True)
class LayerSpec:
    """How one layer is read and identified."""

    name: str
    schema: T.StructType
    key_sql: str
    default_epsg: int = 4326
    has_crs_column: bool = True
    kind: str = "point"  # point | line | polygon | building

    def feature_key(self) -> Column:
        return F.expr(self.key_sql)

    def epsg(self) -> Column:
        if self.has_crs_column:
            return F.coalesce(F.col("crs_epsg"), F.lit(4326)).cast("int")
        return F.lit(self.default_epsg).cast("int")


LAYERS: dict[str, LayerSpec] = {
    "bike_racks": LayerSpec(
        "bike_racks",
        T.StructType([_f("feature_id", S), _f("geom", GEOMETRY), _f("crs_epsg", I), _f("stands", I)]),
        "feature_id",
        kind="point",
    ),
    "bike_infrastructure": LayerSpec(
        "bike_infrastructure",
        T.StructType([_f("feature_id", S), _f("geom", GEOMETRY), _f("crs_epsg", I), _f("asset_kind", S)]),
        "feature_id",
        kind="point",
    ),
    "cycling_paths": LayerSpec(
        "cycling_paths",
        T.StructType(
            [_f("objectid", L), _f("rodzaj", S), _f("nawierzchnia", S), _f("shape_length", D),
             _f("geom", GEOMETRY), _f("crs_epsg", I)]
        ),
        "cast(objectid as string)",
        default_epsg=2178,
        kind="line",
    ),
    "noise_zones": LayerSpec(
        "noise_zones",
        T.StructType(
            [_f("feature_id", S), _f("source_file", S), _f("noise_source", S), _f("lden_db", D),
             _f("db_range", S), _f("geom", GEOMETRY), _f("crs_epsg", I)]
        ),
        "concat(source_file, '#', feature_id)",
        kind="polygon",
    ),
    "greenery": LayerSpec(
        "greenery",
        T.StructType(
            [_f("lokalny_id", S), _f("greenery_category", S), _f("geom", GEOMETRY), _f("crs_epsg", I),
             _f("source_file", S)]
        ),
        "lokalny_id",
        default_epsg=2180,
        kind="polygon",
    ),
    "buildings": LayerSpec(
        "buildings",
        T.StructType(
            [_f("osm_id", L), _f("element_type", S), _f("building", S), _f("name", S),
             _f("geom", GEOMETRY), _f("crs_epsg", I)]
        ),
        "concat(element_type, '/', cast(osm_id as string))",
        kind="building",
    ),
    "streets": LayerSpec(
        "streets",
        T.StructType(
            [_f("u", L), _f("v", L), _f("key", I), _f("osmid", L), _f("name", S), _f("highway", S),
             _f("oneway", B), _f("length", D), _f("geom", GEOMETRY)]
        ),
        "concat(cast(u as string), '>', cast(v as string), '#', cast(key as string))",
        has_crs_column=False,
        kind="line",
    ),
}

LAYER_NAMES = tuple(LAYERS)
# Layers whose vertices define the study area when any of them has rows.
CORE_LAYERS = ("cycling_paths", "bike_racks", "bike_infrastructure", "streets", "buildings")
POLYGON_LAYERS = ("noise_zones", "greenery")
# Categories of the green-area classes (forest, grassland, managed green).
GREENERY_CATEGORIES = ("PTLZ", "PTTR", "PTUT")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with an explicit schema; a missing path gives an empty table."""
    try:
        reader = spark.read.schema(schema).format(fmt)
        if fmt == "json":
            reader = reader.option("recursiveFileLookup", "true")
        return reader.load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            log.warning("layer source %s is missing; using an empty layer", path)
            return spark.createDataFrame([], schema)
        raise


def read_layer(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, LAYERS[name].schema, fmt)


def layer_paths(data_dir: str, names=LAYER_NAMES) -> dict[str, str]:
    """Conventional ``<dir>/<layer>.parquet`` locations."""
    return {n: os.path.join(data_dir, f"{n}.parquet") for n in names}


def load_layers(spark: SparkSession, sources: dict[str, str | DataFrame], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Layer catalog: name -> raw DataFrame; absent names become empty layers.

    A source is a path, or a table with the layer's columns, such as one read from folders of GeoJSON files.
    """
    out = {}
    for name, spec in LAYERS.items():
        source = sources.get(name)
        if isinstance(source, str):
            out[name] = read_layer(spark, name, source, fmt)
        else:
            out[name] = spark.createDataFrame([], spec.schema) if source is None else source.select(spec.schema.names)
    return out
