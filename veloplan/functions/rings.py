"""A fast test for the commonest areas: polygons of one short ring, compared many at a time.

It decides for such a polygon what the expressions of ``validity`` would; areas of any
other kind are left to them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vertices of the longest ring that is compared edge by edge with itself.
LONGEST = 64
#: Pairs of edges compared at once.
PAIRS = 500_000


def simple_rings(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which closed rings, one in each row, are valid for certain: finite, of clear area, and not meeting themselves."""
    m = x.shape[1] - 1
    closed = np.isfinite(x).all(axis=1) & np.isfinite(y).all(axis=1) & (x[:, 0] == x[:, m]) & (y[:, 0] == y[:, m])
    x, y = np.where(closed[:, None], x, 0.0)[:, :m], np.where(closed[:, None], y, 0.0)[:, :m]
    bx, by = np.roll(x, -1, axis=1), np.roll(y, -1, axis=1)
    distinct = ((x != bx) | (y != by)).all(axis=1)
    ox, oy = x - x[:, :1], y - y[:, :1]
    area = np.abs((ox * np.roll(oy, -1, axis=1) - np.roll(ox, -1, axis=1) * oy).sum(axis=1))
    wide = area > 1e-9 * np.ptp(x, axis=1) * np.ptp(y, axis=1)

    a, b, c = (x[:, :, None], y[:, :, None]), (bx[:, :, None], by[:, :, None]), (x[:, None, :], y[:, None, :])
    side = np.sign((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]))  # of vertex k, seen along edge i
    on = side == 0
    for p, q, r in zip(a, b, c):
        on &= (np.minimum(p, q) <= r) & (r <= np.maximum(p, q))
    parted = side * np.roll(side, -1, axis=2) < 0
    meets = on | np.roll(on, -1, axis=2)
    touch = (parted & parted.transpose(0, 2, 1)) | meets | meets.transpose(0, 2, 1)
    apart = np.abs(np.subtract.outer(np.arange(m), np.arange(m)))
    crossing = (touch & ((apart > 1) & (apart < m - 1))).any(axis=(1, 2))
    # neighbours share a vertex; they must not run back over each other, which a bend rules out
    edge = np.arange(m)
    bent = (side[:, edge, (edge + 2) % m] != 0).all(axis=1) & (side[:, 0, m - 1] != 0)
    return closed & distinct & wide & bent & ~crossing


@F.arrow_udf(T.BooleanType())
def plain_area(geom: pa.Array) -> pa.Array:
    """True for polygons of one short ring that are valid for certain."""
    def sizes(lists: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)

    found = np.zeros(len(geom), dtype=bool)
    kind, held = geom.flatten()
    at = np.flatnonzero(pc.fill_null(pc.equal(kind, "Polygon"), False).to_numpy(zero_copy_only=False))
    held = held.take(pa.array(at))
    for _ in range(2):  # the only part, then its only ring
        one = sizes(held) == 1
        at, held = at[one], held.filter(pa.array(one)).flatten()
    lengths = sizes(held)
    for n in np.unique(lengths[(lengths >= 4) & (lengths <= LONGEST)]).tolist():
        rows = np.flatnonzero(lengths == n)
        for part in np.array_split(rows, 1 + len(rows) * n * n // PAIRS):
            x, y = (v.to_numpy(zero_copy_only=False).reshape(-1, n) for v in held.take(pa.array(part)).flatten().flatten())
            found[at[part]] = simple_rings(x, y)
    return pa.array(found)
