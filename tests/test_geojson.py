import json
import os
import tempfile

from helpers import poly, square
from pyspark.sql import functions as F

from veloplan.plans.demand import write_normalised_layers
from veloplan.sources.geojson import read_area_folders, read_geojson, read_greenery_folders, read_layer_folder


def test_recursive_feature_collections(spark):
    base = tempfile.mkdtemp(prefix="veloplan-geojson-")
    os.makedirs(os.path.join(base, "road", "a"))
    fc1 = {"type": "FeatureCollection",
           "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::2180"}},
           "features": [
               {"type": "Feature", "id": "1", "properties": {"db_range": "60-65"},
                "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 0]]]}},
               {"type": "Feature", "id": "2", "properties": {"db_range": "65-70"}, "geometry": None},
           ]}
    fc2 = {"type": "FeatureCollection",
           "features": [
               {"type": "Feature", "id": "1", "properties": {"lden": 61.5},
                "geometry": {"type": "MultiPolygon",
                             "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
               {"type": "Feature", "id": "3", "properties": {},
                "geometry": {"type": "Point", "coordinates": [20.5, 50.4]}},
           ]}
    with open(os.path.join(base, "road", "a", "x.geojson"), "w") as f:
        json.dump(fc1, f)
    with open(os.path.join(base, "y.geojson"), "w") as f:
        json.dump(fc2, f)
    rows = read_geojson(spark, base).collect()
    assert len(rows) == 4
    by = {(r["feature_id"], r["geom"]["type"] if r["geom"] else None): r for r in rows}
    poly = by[("1", "Polygon")]
    assert poly["crs_epsg"] == 2180 and len(poly["geom"]["polys"][0][0]) == 4
    multi = by[("1", "MultiPolygon")]
    assert multi["crs_epsg"] is None and len(multi["geom"]["polys"]) == 2
    assert multi["properties"]["lden"] == "61.5"
    assert by[("2", None)]["geom"] is None
    assert by[("3", "Point")]["geom"]["polys"][0][0][0]["x"] == 20.5
    assert read_geojson(spark, os.path.join(base, "missing")).count() == 0


def test_large_file_of_feature_lines_is_split(spark):
    base = tempfile.mkdtemp(prefix="veloplan-geojson-")
    lines = [json.dumps({"type": "Feature", "id": str(i), "properties": {"note": 'made up, {"type": "Feature"},'},
                         "geometry": {"type": "Point", "coordinates": [20.5, i]}}) for i in range(3000)]
    crs = '"crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::2180"}}'
    with open(os.path.join(base, "a.geojson"), "w") as f:
        f.write('{\n"type": "FeatureCollection",\n' + crs + ',\n"features": [\n' + ",\n".join(lines) + "\n]\n}\n")
    with open(os.path.join(base, "b.geojson"), "w") as f:  # a feature over many lines
        json.dump({"type": "FeatureCollection", "features": [json.loads(lines[0])]}, f, indent=1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_geojson(spark, base).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.crs_epsg or 0, int(r.feature_id), r.geom.polys[0][0][0].y) for r in rows) == [(0, 0, 0.0), *((2180, i, float(i)) for i in range(3000))]
    assert len({r.task for r in rows if r.crs_epsg}) > 5


def _write(folder, name, features):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f)


def _feature(properties, corner=(20.123456789012345, 50.1), side=0.001):
    ring = [[v["x"], v["y"]] for v in square(*corner, side)]
    return {"type": "Feature", "properties": properties, "geometry": {"type": "Polygon", "coordinates": [ring]}}


def test_layers_from_folders_keep_types_text_and_coordinates(spark, caplog):
    base = tempfile.mkdtemp(prefix="veloplan-geojson-")
    noise, green = os.path.join(base, "noise"), os.path.join(base, "green")
    _write(os.path.join(noise, "road", "2026", "night"), "a.geojson", [
        _feature({"feature_id": "007", "noise_source": " Droga Łódzka ", "lden_db": 61.3, "source_file": "a"}),
        {"type": "Feature", "properties": {"feature_id": "8", "db_range": "60-65"}, "geometry": None},
    ])
    _write(noise, "b.geojson", [_feature({"feature_id": "007", "crs_epsg": 4326, "other": [1, 2]})])
    _write(os.path.join(green, "PTLZ"), "c.geojson", [_feature({"lokalny_id": "x-1"})])
    with caplog.at_level("WARNING"):
        rows = read_area_folders(spark, noise, green).collect()
    assert "PTTR" in caplog.text and "PTUT" in caplog.text
    assert len(rows) == 4
    first = next(r for r in rows if r.source_file == "a")
    assert (first.feature_id, first.noise_source, first.lden_db, first.db_range) == ("007", " Droga Łódzka ", 61.3, None)
    assert first.geom.asDict(recursive=True) == poly(square(20.123456789012345, 50.1, 0.001))
    assert [r.geom for r in rows if r.feature_id == "8"] == [None]
    (forest,) = (r for r in rows if r.layer == "greenery")
    assert (forest.feature_id, forest.greenery_category, forest.noise_source) == ("x-1", "PTLZ", None)

    layers = {"noise_zones": read_layer_folder(spark, "noise_zones", noise), "greenery": read_greenery_folders(spark, green)}
    normalised = write_normalised_layers(spark, layers, os.path.join(base, "layers"))
    assert normalised["noise_zones"].count() == 2 and normalised["greenery"].count() == 1 and normalised["streets"].count() == 0
