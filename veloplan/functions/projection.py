"""Transverse Mercator on the GRS80 ellipsoid (Krüger series, Karney 2011).

The three coordinate systems the layers arrive in are fixed:

* EPSG:4326 - longitude / latitude in degrees,
* EPSG:2180 - national plane (CS92), metres,
* EPSG:2178 - zone 7 plane (CS2000), metres.

The formulas are written once against a tiny math "backend" so that the same
text runs as Spark column expressions (``SPARK_MATH``), which keeps every
vertex transform inside the JVM, and as NumPy (``NUMPY_MATH``), which tests use
as an independent check.  The datum shift between GRS80 and WGS84 is taken as
zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from veloplan.functions.columns import let

# GRS80 ellipsoid: semi-major axis in metres and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101


@dataclass(frozen=True)
class TransverseMercator:
    """Parameters of one transverse Mercator plane."""

    epsg: int
    scale: float
    central_meridian_deg: float
    false_easting: float
    false_northing: float


# Plane definitions: EPSG code, scale on the central meridian, central meridian
# (degrees), false easting and false northing (metres).
PLANE_2180 = TransverseMercator(2180, 0.9993, 19.0, 500000.0, -5300000.0)
PLANE_2178 = TransverseMercator(2178, 0.999923, 21.0, 7500000.0, 0.0)
PLANES = {2180: PLANE_2180, 2178: PLANE_2178}
LONLAT = 4326
TARGET_EPSG = 2180

_f = 1.0 / GRS80_INV_F
_n = _f / (2.0 - _f)
_e = math.sqrt(_f * (2.0 - _f))
# Rectifying radius.
_A = GRS80_A / (1.0 + _n) * (1.0 + _n**2 / 4.0 + _n**4 / 64.0 + _n**6 / 256.0)
# Forward series coefficients alpha_1..alpha_6.
_ALPHA = (
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180 - 127 * _n**5 / 288 + 7891 * _n**6 / 37800,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440 + 281 * _n**5 / 630 - 1983433 * _n**6 / 1935360,
    61 * _n**3 / 240 - 103 * _n**4 / 140 + 15061 * _n**5 / 26880 + 167603 * _n**6 / 181440,
    49561 * _n**4 / 161280 - 179 * _n**5 / 168 + 6601661 * _n**6 / 7257600,
    34729 * _n**5 / 80640 - 3418889 * _n**6 / 1995840,
    212378941 * _n**6 / 319334400,
)
# Inverse series coefficients beta_1..beta_6.
_BETA = (
    _n / 2 - 2 * _n**2 / 3 + 37 * _n**3 / 96 - _n**4 / 360 - 81 * _n**5 / 512 + 96199 * _n**6 / 604800,
    _n**2 / 48 + _n**3 / 15 - 437 * _n**4 / 1440 + 46 * _n**5 / 105 - 1118711 * _n**6 / 3870720,
    17 * _n**3 / 480 - 37 * _n**4 / 840 - 209 * _n**5 / 4480 + 5569 * _n**6 / 90720,
    4397 * _n**4 / 161280 - 11 * _n**5 / 504 - 830251 * _n**6 / 7257600,
    4583 * _n**5 / 161280 - 108847 * _n**6 / 3991680,
    20648693 * _n**6 / 638668800,
)
# Conformal latitude -> geodetic latitude series coefficients delta_1..delta_4.
_DELTA = (
    2 * _n - 2 * _n**2 / 3 - 2 * _n**3 + 116 * _n**4 / 45,
    7 * _n**2 / 3 - 8 * _n**3 / 5 - 227 * _n**4 / 45,
    56 * _n**3 / 15 - 136 * _n**4 / 35,
    4279 * _n**4 / 630,
)


SPARK_MATH = SimpleNamespace(
    sin=F.sin, cos=F.cos, sinh=F.sinh, cosh=F.cosh, atanh=F.atanh,
    asin=F.asin, atan2=F.atan2, sqrt=F.sqrt, radians=F.radians, degrees=F.degrees,
    let=let,
    pack=lambda a, b: F.struct(a.alias("_1"), b.alias("_2")),
    fst=lambda p: p["_1"],
    snd=lambda p: p["_2"],
)
NUMPY_MATH = SimpleNamespace(
    sin=np.sin, cos=np.cos, sinh=np.sinh, cosh=np.cosh, atanh=np.arctanh,
    asin=np.arcsin, atan2=np.arctan2, sqrt=np.sqrt, radians=np.radians, degrees=np.degrees,
    let=lambda value, fn: fn(value),
    pack=lambda a, b: (a, b),
    fst=lambda p: p[0],
    snd=lambda p: p[1],
)


def _series(base_xi, base_eta, arg_xi, arg_eta, coeffs, sign, m):
    xi, eta = base_xi, base_eta
    for j, c in enumerate(coeffs, start=1):
        xi = xi + m.sin(arg_xi * (2 * j)) * m.cosh(arg_eta * (2 * j)) * (sign * c)
        eta = eta + m.cos(arg_xi * (2 * j)) * m.sinh(arg_eta * (2 * j)) * (sign * c)
    return xi, eta


def forward(lon, lat, plane: TransverseMercator, m=SPARK_MATH):
    """Longitude / latitude in degrees -> packed (easting, northing) in metres.

    Shared sub-terms are bound once with ``m.let`` so the expression tree
    stays linear in size.
    """
    k = plane.scale * _A

    def from_conformal(p):
        xi_p, eta_p = m.fst(p), m.snd(p)
        xi, eta = _series(xi_p, eta_p, xi_p, eta_p, _ALPHA, 1.0, m)
        return m.pack(eta * k + plane.false_easting, xi * k + plane.false_northing)

    def from_t(lam, t):
        return m.let(m.pack(m.atan2(t, m.cos(lam)), m.atanh(m.sin(lam) / m.sqrt(t * t + 1.0))), from_conformal)

    def from_lam(lam):
        return m.let(
            m.sin(m.radians(lat)),
            lambda sp: m.let(m.sinh(m.atanh(sp) - m.atanh(sp * _e) * _e), lambda t: from_t(lam, t)),
        )

    return m.let(m.radians(lon) - math.radians(plane.central_meridian_deg), from_lam)


def inverse(x, y, plane: TransverseMercator, m=SPARK_MATH):
    """(easting, northing) in metres -> packed (longitude, latitude) in degrees."""
    k = plane.scale * _A

    def from_chi(p, chi):
        phi = chi
        for j, d in enumerate(_DELTA, start=1):
            phi = phi + m.sin(chi * (2 * j)) * d
        lam = m.atan2(m.sinh(m.snd(p)), m.cos(m.fst(p)))
        return m.pack(m.degrees(lam) + plane.central_meridian_deg, m.degrees(phi))

    def from_prime(p):
        return m.let(m.asin(m.sin(m.fst(p)) / m.cosh(m.snd(p))), lambda chi: from_chi(p, chi))

    def from_plain(p):
        xi, eta = m.fst(p), m.snd(p)
        xi_p, eta_p = _series(xi, eta, xi, eta, _BETA, -1.0, m)
        return m.let(m.pack(xi_p, eta_p), from_prime)

    return m.let(m.pack((y - plane.false_northing) / k, (x - plane.false_easting) / k), from_plain)


def to_plane_2180(x, y, epsg: int, m=SPARK_MATH):
    """Coordinates tagged with ``epsg`` (a constant) -> packed EPSG:2180 (x, y)."""
    if epsg == TARGET_EPSG:
        return m.pack(x, y)
    if epsg == LONLAT:
        return forward(x, y, PLANE_2180, m)
    return m.let(inverse(x, y, PLANES[epsg], m), lambda ll: forward(m.fst(ll), m.snd(ll), PLANE_2180, m))


KNOWN_EPSG = (TARGET_EPSG, LONLAT, 2178)


def vertex_to_2180(v: Column, epsg: Column, codes=KNOWN_EPSG) -> Column:
    """Transform one ``struct<x, y>`` vertex column whose CRS is the column ``epsg``.

    The CRS varies per row in merged layers (noise maps), so each code in
    ``codes`` is a branch of one CASE expression; other codes give a null
    vertex.  Passing only the codes a layer holds keeps the expression small.
    """
    x, y = v["x"], v["y"]
    branches = None
    for code in [c for c in KNOWN_EPSG if c in codes]:
        p = to_plane_2180(x, y, code)
        cand = F.struct(p["_1"].alias("x"), p["_2"].alias("y"))
        branches = F.when(epsg == code, cand) if branches is None else branches.when(epsg == code, cand)
    return branches if branches is not None else F.lit(None).cast("struct<x:double,y:double>")


def vertex_to_lonlat(v: Column) -> Column:
    """EPSG:2180 ``struct<x, y>`` -> ``struct<lng, lat>``."""
    p = inverse(v["x"], v["y"], PLANE_2180)
    return F.struct(p["_1"].alias("lng"), p["_2"].alias("lat"))
