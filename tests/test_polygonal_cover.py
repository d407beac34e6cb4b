import math

import numpy as np

from helpers import layer, poly, ring
from veloplan.functions.hexgrid import HexGrid, disk
from veloplan.functions.projection import NUMPY_MATH, PLANE_2180, inverse
from veloplan.operators import grid as go
from veloplan.operators.normalize import normalize_layer

G = HexGrid(9)
S = G.edge


def _inside(px, py, pts):
    inside = False
    for (ax, ay), (bx, by) in zip(pts[:-1], pts[1:]):
        if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def test_polygonal_cover_matches_brute_force(spark):
    cx, cy = S * math.sqrt(3) * (1300 + 930 / 2), 1.5 * S * 930
    coords = [(cx - 700, cy - 500), (cx + 900, cy - 450), (cx + 300, cy + 800), (cx - 700, cy - 500)]
    # a made-up polygon whose plane coordinates are tagged as lon/lat: it wraps around the globe
    garbage = [(618000.0, 288000.0), (618500.0, 288000.0), (618500.0, 288600.0), (618000.0, 288000.0)]
    rows = [
        {"feature_id": "1", "source_file": "a", "noise_source": "road", "geom": poly(ring(*coords)), "crs_epsg": 2180},
        {"feature_id": "2", "source_file": "a", "noise_source": "road", "geom": poly(ring(*garbage)), "crs_epsg": None},
    ]
    norm = {"noise_zones": normalize_layer(layer(spark, "noise_zones", rows), "noise_zones")}
    got = {r["cell_id"] for r in go.polygonal_cover(norm, ["noise_zones"], G).collect()}
    vx, vy = inverse(np.array([c[0] for c in coords]), np.array([c[1] for c in coords]), PLANE_2180, NUMPY_MATH)
    expected = set()
    for q, r in disk(1300, 930, 8):
        lng, lat = inverse(np.array([S * math.sqrt(3) * (q + r / 2)]), np.array([1.5 * S * r]), PLANE_2180, NUMPY_MATH)
        if _inside(lng[0], lat[0], list(zip(vx, vy))):
            expected.add(f"r9:{q}:{r}")
    assert expected and got == expected


def _cover(spark, *lonlat_rings):
    rows = [{"feature_id": str(k), "source_file": "a", "noise_source": "road", "geom": poly(ring(*r)), "crs_epsg": 4326}
            for k, r in enumerate(lonlat_rings)]
    norm = {"noise_zones": normalize_layer(layer(spark, "noise_zones", rows), "noise_zones")}
    return {r["cell_id"] for r in go.polygonal_cover(norm, ["noise_zones"], G).collect()}


def test_long_strip_keeps_all_cells(spark):
    corners = [(15.0, 52.0), (23.0, 52.0), (23.0, 52.01), (15.0, 52.01)]
    expected = {r["cell_id"] for r in go.cells_in_convex(spark, G, corners).collect()}
    assert len(expected) > 5000 and _cover(spark, [*corners, corners[0]]) == expected


def test_polygon_wider_than_a_thousand_kilometres(spark):
    corners = [(5.0, 50.0), (25.0, 50.0), (25.0, 50.004), (5.0, 50.004)]
    expected = {r["cell_id"] for r in go.cells_in_convex(spark, G, corners).collect()}
    assert len(expected) > 3000 and _cover(spark, [*corners, corners[0]]) == expected


def test_coordinates_off_the_globe_cover_nothing(spark):
    # made-up plane metres tagged as lon/lat
    assert _cover(spark, [(618000, 288000), (618500, 288000), (618500, 288600), (618000, 288000)]) == set()


def test_small_polygon_meets_only_the_cells_at_its_place(spark):
    box = [(20.6, 50.4), (20.6005, 50.4), (20.6005, 50.4005), (20.6, 50.4)]
    geom = poly(ring(*box))
    polys = layer(spark, "greenery", [{"lokalny_id": "1", "geom": geom, "crs_epsg": 4326}]).select("geom.polys").toDF("ll")
    assert go.cells_near(polys, G).count() <= 1
