import math

from pyspark.sql import functions as F

from helpers import layer, line, poly, pt, ring, square
from veloplan.functions.geometry import measures
from veloplan.functions.hexgrid import HexGrid
from veloplan.operators import features as fo
from veloplan.operators import grid as go
from veloplan.operators.normalize import normalize_layer

G = HexGrid(9)
S = G.edge
# a cell centre well inside the 2180 plane: q=1300, r=930
CX = S * math.sqrt(3) * (1300 + 930 / 2)
CY = 1.5 * S * 930


def test_measures_square_with_hole(spark):
    g = poly(square(0, 0, 10), ring((2, 2), (4, 2), (4, 4), (2, 4), (2, 2)))
    df = spark.createDataFrame([(g,)], "geom struct<type:string,polys:array<array<array<struct<x:double,y:double>>>>>")
    m = df.select(measures(F.col("geom")).alias("m")).first()["m"]
    assert m["area_m2"] == 96.0
    # centroid: (100*5 - 4*3) / 96
    assert abs(m["cx"] - (500 - 12) / 96) < 1e-12 and abs(m["cy"] - (500 - 12) / 96) < 1e-12


def test_measures_line(spark):
    df = spark.createDataFrame([(line((0, 0), (3, 4), (3, 10)),)],
                               "geom struct<type:string,polys:array<array<array<struct<x:double,y:double>>>>>")
    m = df.select(measures(F.col("geom")).alias("m")).first()["m"]
    assert m["length_m"] == 11.0
    assert abs(m["cx"] - (5 * 1.5 + 6 * 3) / 11) < 1e-12


def _plane(rows):
    return [dict(r, crs_epsg=2180) for r in rows]


def test_feature_table_counts_and_zero_fill(spark):
    cells = go.disk_cells(G, spark, 1300, 930, 1)
    racks = layer(spark, "bike_racks", _plane([
        {"feature_id": "a", "geom": pt(CX, CY)},
        {"feature_id": "a", "geom": pt(CX, CY)},            # exact copy counts twice
        {"feature_id": "b", "geom": pt(CX + 3 * S, CY)},     # outside the grid
        {"feature_id": "c", "geom": None},                   # missing geometry
    ]))
    buildings = layer(spark, "buildings", _plane([
        {"osm_id": 1, "element_type": "way", "building": "yes", "geom": poly(square(CX - 5, CY - 5, 10))},
        # straddles the edge between two cells: counts nowhere
        {"osm_id": 2, "element_type": "way", "building": "yes",
         "geom": poly(square(CX + S * math.sqrt(3) / 2 - 5, CY - 5, 10))},
    ]))
    layers = {"bike_racks": racks, "buildings": buildings}
    norm = {n: normalize_layer(df, n, keep_attributes=True) for n, df in layers.items()}
    table = {r["cell_id"]: r for r in fo.feature_table(cells, norm, G).collect()}
    assert len(table) == 7
    centre = table["r9:1300:930"]
    assert centre["bike_racks_count"] == 2 and centre["buildings_count"] == 1
    assert sum(r["buildings_count"] for r in table.values()) == 1
    assert all(r["street_length_m"] == 0.0 and r["bike_path_coverage_ratio"] == 0.0 for r in table.values())


def test_area_share_clipped(spark):
    cells = go.disk_cells(G, spark, 1300, 930, 0)
    big = poly(square(CX - 300, CY - 300, 600))
    noise = layer(spark, "noise_zones", _plane([
        {"feature_id": "1", "source_file": "a", "noise_source": "road", "geom": big},
        {"feature_id": "1", "source_file": "b", "noise_source": "road", "geom": poly(square(CX - 5, CY - 5, 10))},
    ]))
    norm = {"noise_zones": normalize_layer(noise, "noise_zones")}
    row = fo.feature_table(cells, norm, G).first()
    assert row["noise_area_share"] == 1.0
