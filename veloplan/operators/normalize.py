"""Layer normalisation: default CRS, reproject to EPSG:2180, drop bad geometry.

Normalisation is a narrow per-row transformation (no shuffle): the CRS
default is a ``coalesce``, the reprojection a nested ``transform`` over the
vertices, and the validity test a column expression.  Polygon layers keep the
source vertices of lon/lat rows in ``lonlat``, which the polygonal grid cover reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloplan.functions.geometry import n_vertices, to_2180
from veloplan.functions.rings import plain_area
from veloplan.functions.validity import validity
from veloplan.sources.layers import LAYERS, POLYGON_LAYERS

NORMALISED_COLUMNS = ("layer", "feature_key", "geom_type", "n_vertices", "geom")


_KIND_OF_TYPE = {"Point": "point", "LineString": "line", "MultiLineString": "line",
                 "Polygon": "polygon", "MultiPolygon": "polygon"}


def layer_profile(df: DataFrame, name: str) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Distinct CRS codes (null counts as 4326) and geometry kinds of a layer.

    One small aggregation; the reprojection and validity expressions then
    carry only the branches the layer needs.
    """
    spec = LAYERS[name]
    rows = df.select(spec.epsg().alias("e"), F.col("geom.type").alias("t")).distinct().collect()
    codes = tuple(sorted({int(r["e"]) for r in rows if r["e"] is not None})) or (spec.default_epsg,)
    kinds = tuple(sorted({_KIND_OF_TYPE[r["t"]] for r in rows if r["t"] in _KIND_OF_TYPE})) or ("point",)
    return codes, kinds


def _validity(kinds: tuple[str, ...]) -> Column:
    """Validity of ``geom``; plain areas, mostly all buildings, pass by a fast test and skip the full one."""
    full = validity(F.col("geom"), kinds)
    if "polygon" not in kinds:
        return full
    return F.when(plain_area("geom"), F.struct(F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason"))).otherwise(full)


def validity_flags(df: DataFrame, name: str) -> DataFrame:
    """``layer, feature_key, is_valid, reason`` for every row with a geometry."""
    spec = LAYERS[name]
    _, kinds = layer_profile(df, name)
    return (
        df.where(F.col("geom").isNotNull())
        .select(F.lit(name).alias("layer"), spec.feature_key().alias("feature_key"),
                _validity(kinds).alias("v"))
        .select("layer", "feature_key", F.col("v.is_valid").alias("is_valid"), F.col("v.reason").alias("reason"))
    )


def _source_lonlat(name: str) -> list[Column]:
    """For polygon layers, the nested vertices of rows given in lon/lat; null for plane rows."""
    return [F.when(F.col("_epsg") == 4326, F.col("geom.polys")).alias("lonlat")] if name in POLYGON_LAYERS else []


def checked_layer(df: DataFrame, name: str) -> DataFrame:
    """Every row with a geometry: identity, validity flag and reason, geometry in EPSG:2180.

    Written once per layer, it serves both the normalised layer (valid rows)
    and the validity report, so the validity test runs once per row.
    """
    spec = LAYERS[name]
    attrs = [c for c in df.columns if c not in ("geom", "crs_epsg")]
    codes, kinds = layer_profile(df, name)
    base = df.where(F.col("geom").isNotNull()).select(
        F.lit(name).alias("layer"),
        spec.feature_key().alias("feature_key"),
        F.col("geom"),
        spec.epsg().alias("_epsg"),
        _validity(kinds).alias("_v"),
        *attrs,
    )
    return base.select(
        "layer",
        "feature_key",
        F.col("_v.is_valid").alias("is_valid"),
        F.col("_v.reason").alias("reason"),
        F.col("geom.type").alias("geom_type"),
        n_vertices(F.col("geom")).alias("n_vertices"),
        to_2180(F.col("geom"), F.col("_epsg"), codes).alias("geom"),
        *_source_lonlat(name),
        *attrs,
    )


def normalize_layer(df: DataFrame, name: str, keep_attributes: bool = False) -> DataFrame:
    """Rows with a valid geometry, transformed to EPSG:2180.

    Output: ``layer, feature_key, geom_type, n_vertices, geom`` (plus ``lonlat`` for
    polygon layers and the layer's own attribute columns when ``keep_attributes``).  Repeated input
    rows stay repeated.
    """
    spec = LAYERS[name]
    attrs = [c for c in df.columns if c not in ("geom", "crs_epsg")] if keep_attributes else []
    codes, kinds = layer_profile(df, name)
    checked = (
        df.where(F.col("geom").isNotNull())
        .select(
            F.lit(name).alias("layer"),
            spec.feature_key().alias("feature_key"),
            F.col("geom"),
            spec.epsg().alias("_epsg"),
            _validity(kinds)["is_valid"].alias("_ok"),
            *attrs,
        )
        .where(F.col("_ok"))
    )
    geom = to_2180(F.col("geom"), F.col("_epsg"), codes)
    return checked.select(
        "layer",
        "feature_key",
        F.col("geom.type").alias("geom_type"),
        n_vertices(F.col("geom")).alias("n_vertices"),
        geom.alias("geom"),
        *_source_lonlat(name),
        *attrs,
    )


def normalize_layers(layers: dict[str, DataFrame], keep_attributes: bool = False) -> dict[str, DataFrame]:
    return {name: normalize_layer(df, name, keep_attributes) for name, df in layers.items()}


def union_normalised(normalised: dict[str, DataFrame]) -> DataFrame:
    """All layers in one table of the common normalised columns."""
    parts = [df.select(*NORMALISED_COLUMNS) for df in normalised.values()]
    return reduce(DataFrame.unionByName, parts)


def drop_summary(layers: dict[str, DataFrame], normalised: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per layer: rows read, dropped for missing / invalid geometry, kept, CRS defaulted.

    With the layers' normalised tables at hand (``normalised``), the kept rows
    are their counts and the validity test does not run again; otherwise one
    aggregation per layer evaluates it.  The seven one-row results form the
    summary.
    """
    rows = []
    spark = None
    for name, df in layers.items():
        spark = df.sparkSession
        spec = LAYERS[name]
        crs_null = F.col("crs_epsg").isNull() if spec.has_crs_column else F.lit(False)
        if normalised is not None:
            r = df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("geom").isNull()).alias("null_geom"),
                       F.count_if(crs_null).alias("default_crs")).first()
            kept = normalised[name].count()
            invalid = r["rows_in"] - r["null_geom"] - kept
        else:
            _, kinds = layer_profile(df, name)
            ok = F.when(F.col("geom").isNotNull(), _validity(kinds)["is_valid"])
            r = (
                df.select(F.col("geom").isNull().alias("null_geom"), ok.alias("ok"), crs_null.alias("crs_null"))
                .agg(
                    F.count(F.lit(1)).alias("rows_in"),
                    F.count_if(F.col("null_geom")).alias("null_geom"),
                    F.count_if(~F.col("null_geom") & ~F.col("ok")).alias("invalid_geom"),
                    F.count_if(F.col("crs_null")).alias("default_crs"),
                )
                .first()
            )
            invalid = r["invalid_geom"]
        rows.append((name, r["rows_in"], r["null_geom"], invalid, r["default_crs"],
                     r["rows_in"] - r["null_geom"] - invalid))
    return spark.createDataFrame(
        rows, "layer STRING, rows_in BIGINT, null_geom BIGINT, invalid_geom BIGINT, default_crs BIGINT, rows_kept BIGINT"
    )
