"""GeoJSON sources: FeatureCollection files under a folder, or line-delimited features.

Files are found recursively (``recursiveFileLookup`` + ``*.geojson`` filter)
and unioned, whatever sub-folder they sit in.  Feature properties differ
between files, so they are read as a ``MAP<STRING, STRING>``; coordinates are
kept as raw JSON text and parsed per geometry type into the common nested
geometry struct.  A FeatureCollection file with each feature on a line of its own, as most
tools write it, splits across tasks like any text, and so do line-delimited features.  A
file laid out otherwise is one JSON document for one task.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from veloplan.functions.geometry import GEOMETRY
from veloplan.sources.layers import GREENERY_CATEGORIES, LAYERS

log = logging.getLogger(__name__)

_GEOM = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("geometry", _GEOM),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]
)
_CRS = T.StructType([T.StructField("properties", T.MapType(T.StringType(), T.StringType()))])
_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("crs", _CRS),
        T.StructField("features", T.ArrayType(_FEATURE)),
    ]
)
_PAIR = T.ArrayType(T.DoubleType())
#: Characters of the longest file frame: all that a collection holds besides its features.
FRAME = 100_000


def _vertex(p: Column) -> Column:
    return F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))


def _line(points: Column) -> Column:
    return F.transform(points, _vertex)


def coordinates_to_geom(gtype: Column, coords: Column) -> Column:
    """GeoJSON ``(type, coordinates text)`` -> nested geometry struct (null when absent)."""
    point = F.array(F.array(F.array(_vertex(F.from_json(coords, _PAIR)))))
    lines = F.from_json(coords, T.ArrayType(_PAIR))
    multi_lines = F.from_json(coords, T.ArrayType(T.ArrayType(_PAIR)))
    multi_polys = F.from_json(coords, T.ArrayType(T.ArrayType(T.ArrayType(_PAIR))))
    polys = (
        F.when(gtype == "Point", point)
        .when(gtype == "LineString", F.array(F.array(_line(lines))))
        .when(gtype == "MultiLineString", F.transform(multi_lines, lambda ln: F.array(_line(ln))))
        .when(gtype == "Polygon", F.array(F.transform(multi_lines, _line)))
        .when(gtype == "MultiPolygon", F.transform(multi_polys, lambda part: F.transform(part, _line)))
    )
    return F.when(coords.isNull() | gtype.isNull(), F.lit(None).cast(GEOMETRY)).otherwise(
        F.struct(gtype.alias("type"), polys.alias("polys"))
    )


def _epsg_of(crs_name: Column) -> Column:
    """EPSG code from a CRS name such as 'urn:ogc:def:crs:EPSG::2180'; OGC CRS84 is 4326."""
    code = F.regexp_extract(crs_name, r"EPSG:+(\d+)", 1)
    return F.when(crs_name.isNull(), F.lit(None).cast("int")).when(
        crs_name.contains("CRS84"), F.lit(4326)
    ).otherwise(F.when(code != "", code.cast("int")))


def _collections(spark: SparkSession, path: str) -> DataFrame:
    """``crs_name`` and feature ``f`` of all FeatureCollection files below a folder.

    What is left of a file without its feature lines shows its layout: a small collection of no features.
    """
    def files(reader) -> DataFrameReader:
        return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.geojson")

    line = F.trim("value", F.lit(" \t\r,"))
    alone = line.startswith("{") & line.endswith("}") & (F.from_json(line, "type string")["type"] == "Feature")
    lines = files(spark.read).text(path).select("value", line.alias("line"), F.coalesce(alone, F.lit(False)).alias("alone"),
                                                F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    rest = lines.groupBy("file").agg(F.sum(F.when(~F.col("alone"), F.length("value") + 1).otherwise(0)).alias("rest")).collect()
    small = [r["file"] for r in rest if r["rest"] <= FRAME]
    frames = lines.where(~F.col("alone") & F.col("file").isin(small)).select("file", F.struct("block", F.monotonically_increasing_id().alias("i"), "value").alias("at"))
    frames = frames.groupBy("file").agg(F.array_join(F.sort_array(F.collect_list("at"))["value"], "\n").alias("frame"))
    frames = frames.select("file", F.from_json("frame", _COLLECTION).alias("c")).where(F.size("c.features") == 0)
    split = frames.select("file", F.col("c.crs.properties")["name"].alias("crs_name")).collect()

    whole = sorted({r["file"] for r in rest} - {r["file"] for r in split})
    docs = files(spark.read.schema(_COLLECTION).option("multiLine", "true")).json(path).where(F.col("_metadata.file_path").isin(whole))
    found = docs.select(F.col("crs.properties")["name"].alias("crs_name"), F.explode("features").alias("f"))
    if not split:
        return found
    named = F.broadcast(spark.createDataFrame(split, "file string, crs_name string"))
    return lines.where("alone").join(named, "file").select("crs_name", F.from_json("line", _FEATURE).alias("f")).union(found if whole else found.limit(0))


def read_geojson(spark: SparkSession, path: str, line_delimited: bool = False) -> DataFrame:
    """``feature_id, geom, crs_epsg, properties`` of every feature below ``path``.

    A missing folder gives a warning and, like a folder without files, an empty table.
    """
    out_schema = "feature_id STRING, geom " + GEOMETRY.simpleString() + ", crs_epsg INT, properties MAP<STRING,STRING>"
    try:
        if line_delimited:
            feats = spark.read.schema(_FEATURE).option("recursiveFileLookup", "true").json(path)
            rows = feats.select(F.col("id"), F.col("geometry"), F.col("properties"),
                                F.lit(None).cast("string").alias("crs_name"))
        else:
            rows = _collections(spark, path).select(
                F.col("f.id").alias("id"), F.col("f.geometry").alias("geometry"),
                F.col("f.properties").alias("properties"), "crs_name")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            log.warning("folder %s is missing; using an empty layer", path)
            return spark.createDataFrame([], out_schema)
        raise
    return rows.select(
        F.coalesce(F.col("id"), F.col("properties")["id"]).alias("feature_id"),
        coordinates_to_geom(F.col("geometry.type"), F.col("geometry.coordinates")).alias("geom"),
        _epsg_of(F.col("crs_name")).alias("crs_epsg"),
        F.col("properties"),
    )


def read_layer_folder(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A layer, with its own columns and types, from all GeoJSON files below a folder.

    Properties become the columns of the same name, absent ones null; text is kept as it is.  The CRS is
    that of the property ``crs_epsg``, else that of the file.
    """
    features = read_geojson(spark, path)
    own = {f.name: F.col("properties")[f.name].cast(f.dataType) for f in LAYERS[name].schema if f.name != "geom"}
    if "feature_id" in own:
        own["feature_id"] = F.coalesce(own["feature_id"], F.col("feature_id"))
    if "crs_epsg" in own:
        own["crs_epsg"] = F.coalesce(own["crs_epsg"], F.col("crs_epsg"))
    return features.select(*(own.get(c, F.col(c)).alias(c) for c in LAYERS[name].schema.names))


def read_greenery_folders(spark: SparkSession, path: str) -> DataFrame:
    """The greenery layer from one folder per category; the folder's name is the category."""
    parts = [read_layer_folder(spark, "greenery", f"{path}/{c}").withColumn("greenery_category", F.lit(c)) for c in GREENERY_CATEGORIES]
    return reduce(DataFrame.unionByName, parts)


def read_area_folders(spark: SparkSession, noise_path: str, greenery_path: str) -> DataFrame:
    """Noise maps and green areas from their folders in one table, merged by column name.

    ``feature_id`` is the id that a feature has in its own layer; columns that a layer lacks are null.
    """
    noise = read_layer_folder(spark, "noise_zones", noise_path).select(F.lit("noise_zones").alias("layer"), "*")
    greenery = read_greenery_folders(spark, greenery_path).withColumnRenamed("lokalny_id", "feature_id")
    merged = noise.unionByName(greenery.select(F.lit("greenery").alias("layer"), "*"), allowMissingColumns=True)
    return merged.select("layer", "source_file", "feature_id", "noise_source", "lden_db", "db_range", "greenery_category", "crs_epsg", "geom")
