"""Builders of small geometry rows for tests."""

from veloplan.sources.layers import LAYERS


def pt(x, y):
    return {"type": "Point", "polys": [[[{"x": float(x), "y": float(y)}]]]}


def line(*coords):
    return {"type": "LineString", "polys": [[[{"x": float(x), "y": float(y)} for x, y in coords]]]}


def ring(*coords):
    return [{"x": float(x), "y": float(y)} for x, y in coords]


def poly(*rings):
    return {"type": "Polygon", "polys": [list(rings)]}


def square(x0, y0, side):
    return ring((x0, y0), (x0 + side, y0), (x0 + side, y0 + side), (x0, y0 + side), (x0, y0))


def layer(spark, name, rows):
    """DataFrame of a layer from dicts; absent columns become null."""
    schema = LAYERS[name].schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)
