"""Planar hexagon grid in EPSG:2180 as pure column arithmetic.

Cells are pointy-top hexagons with edge ``s``; the centre of cell (q, r) in
axial coordinates is ``x = s*sqrt(3)*(q + r/2)``, ``y = 1.5*s*r``.  A point
belongs to the cell with the nearest centre, found by cube rounding of the
fractional axial coordinates.  Because the cell of a point is an expression,
"point in cell" becomes an equi-join / group-by key instead of a spatial
join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from veloplan.functions.columns import let
from veloplan.functions.projection import PLANE_2180, inverse

SQRT3 = math.sqrt(3.0)

# Edge length in metres per resolution (cell areas about 5.16, 0.73, 0.105 km^2).
EDGE_BY_RESOLUTION = {7: 1409.0, 8: 530.0, 9: 201.3}


@dataclass(frozen=True)
class HexGrid:
    resolution: int = 9

    @property
    def edge(self) -> float:
        return EDGE_BY_RESOLUTION[self.resolution]

    @property
    def cell_area(self) -> float:
        return 3.0 * SQRT3 / 2.0 * self.edge**2

    @property
    def prefix(self) -> str:
        return f"r{self.resolution}:"

    def axial(self, x: Column, y: Column) -> Column:
        """``struct(q, r)`` of the cell containing plane point (x, y) (cube rounding)."""
        s = self.edge

        def pick(f, rd):
            qf, rf = f["qf"], f["rf"]
            sf = -qf - rf
            rq, rr, rs = rd["rq"], rd["rr"], rd["rs"]
            dq, dr, ds = F.abs(rq - qf), F.abs(rr - rf), F.abs(rs - sf)
            q_wins = (dq > dr) & (dq > ds)
            q = F.when(q_wins, -rr - rs).otherwise(rq)
            r = F.when(q_wins, rr).when(dr > ds, -rq - rs).otherwise(rr)
            return F.struct(q.try_cast("bigint").alias("q"), r.try_cast("bigint").alias("r"))

        def rounded(f):
            qf, rf = f["qf"], f["rf"]
            rd = F.struct(F.rint(qf).alias("rq"), F.rint(rf).alias("rr"), F.rint(-qf - rf).alias("rs"))
            return let(rd, lambda r: pick(f, r))

        frac = F.struct(((x * (SQRT3 / 3.0) - y / 3.0) / s).alias("qf"), ((y * (2.0 / 3.0)) / s).alias("rf"))
        return let(frac, rounded)

    def cell_id(self, q: Column, r: Column) -> Column:
        return F.concat(F.lit(self.prefix), q.cast("string"), F.lit(":"), r.cast("string"))

    def cell_of(self, x: Column, y: Column) -> Column:
        """Cell id of plane point (x, y); null when a coordinate is null or NaN."""
        def build(p):
            a = self.axial(p["x"], p["y"])
            ok = p["x"].isNotNull() & p["y"].isNotNull() & ~F.isnan(p["x"]) & ~F.isnan(p["y"])
            return F.when(ok, let(a, lambda c: self.cell_id(c["q"], c["r"])))

        return let(F.struct(x.alias("x"), y.alias("y")), build)

    def centre_x(self, q: Column, r: Column) -> Column:
        return (q + r / 2.0) * (self.edge * SQRT3)

    def centre_y(self, q: Column, r: Column) -> Column:
        return r * (1.5 * self.edge)

    def boundary(self, q: Column, r: Column) -> Column:
        """Six lon/lat vertices, counter-clockwise, vertex i at angle 30 + 60 i degrees."""
        cx, cy = self.centre_x(q, r), self.centre_y(q, r)
        verts = []
        for i in range(6):
            a = math.radians(30.0 + 60.0 * i)
            p = inverse(cx + self.edge * math.cos(a), cy + self.edge * math.sin(a), PLANE_2180)
            verts.append(F.struct(p["_1"].alias("lng"), p["_2"].alias("lat")))
        return F.array(*verts)

    def axial_range(self, xmin: float, ymin: float, xmax: float, ymax: float, margin_cells: int = 2):
        """Inclusive (qmin, qmax, rmin, rmax) of all cells whose centre can lie in the box."""
        s = self.edge
        pad = margin_cells * s * 2.0
        rmin = math.floor((ymin - pad) / (1.5 * s))
        rmax = math.ceil((ymax + pad) / (1.5 * s))
        qmin = math.floor((xmin - pad) / (s * SQRT3) - rmax / 2.0)
        qmax = math.ceil((xmax + pad) / (s * SQRT3) - rmin / 2.0)
        return qmin, qmax, rmin, rmax


def disk(q0: int, r0: int, k: int) -> list[tuple[int, int]]:
    """Axial coordinates of the 3k(k+1)+1 cells within k steps of (q0, r0)."""
    out = []
    for dq in range(-k, k + 1):
        for dr in range(max(-k, -dq - k), min(k, -dq + k) + 1):
            out.append((q0 + dq, r0 + dr))
    return out
