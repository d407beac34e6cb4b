"""Brute-force NumPy reference of the geometry validity rules (test oracle).

A geometry is valid when

* the nesting is non-empty and every coordinate is finite;
* a Point has exactly one vertex;
* every line has at least two distinct vertices;
* every polygon ring is closed, has at least four vertices (three distinct
  corners), non-zero area and is simple: two edges meet only when they are
  neighbours, and then only at their shared vertex;
* holes lie inside their shell, rings of one polygon do not cross and holes
  do not nest;
* the parts of a MultiPolygon have disjoint interiors.

Ring orientation does not matter.  Written independently of the Spark
expressions in ``veloplan.functions.validity`` so tests can compare both.
"""

from __future__ import annotations

import numpy as np


def _orient(ax, ay, bx, by, cx, cy):
    """Sign of the turn a -> b -> c, element-wise (-1, 0, 1)."""
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _within_box(ax, ay, bx, by, px, py):
    return (
        (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx))
        & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))
    )


def _pair_tests(s1: np.ndarray, s2: np.ndarray):
    """Pairwise ``(touch, cross)`` matrices for segment arrays of shape (m, 4).

    ``touch``: the closed segments share a point.  ``cross``: they cross at a
    point interior to both or overlap collinearly along a stretch.
    """
    a = s1[:, None, :]
    b = s2[None, :, :]
    ax, ay, bx, by = a[..., 0], a[..., 1], a[..., 2], a[..., 3]
    cx, cy, dx, dy = b[..., 0], b[..., 1], b[..., 2], b[..., 3]
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    touch = (
        proper
        | ((o1 == 0) & _within_box(ax, ay, bx, by, cx, cy))
        | ((o2 == 0) & _within_box(ax, ay, bx, by, dx, dy))
        | ((o3 == 0) & _within_box(cx, cy, dx, dy, ax, ay))
        | ((o4 == 0) & _within_box(cx, cy, dx, dy, bx, by))
    )
    collinear = (o1 == 0) & (o2 == 0)
    use_x = ax != bx
    lo1 = np.where(use_x, np.minimum(ax, bx), np.minimum(ay, by))
    hi1 = np.where(use_x, np.maximum(ax, bx), np.maximum(ay, by))
    lo2 = np.where(use_x, np.minimum(cx, dx), np.minimum(cy, dy))
    hi2 = np.where(use_x, np.maximum(cx, dx), np.maximum(cy, dy))
    overlap = collinear & (np.minimum(hi1, hi2) - np.maximum(lo1, lo2) > 0)
    return touch, proper | overlap


def _segments(ring: np.ndarray) -> np.ndarray:
    return np.hstack([ring[:-1], ring[1:]])


def _dedupe(ring: np.ndarray) -> np.ndarray:
    keep = np.ones(len(ring), dtype=bool)
    keep[1:] = np.any(ring[1:] != ring[:-1], axis=1)
    return ring[keep]


def _points_in_ring(pts: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Per point: 1 strictly inside, 0 on the boundary, -1 outside (even-odd rule)."""
    px, py = pts[:, 0][:, None], pts[:, 1][:, None]
    ax, ay = ring[:-1, 0][None, :], ring[:-1, 1][None, :]
    bx, by = ring[1:, 0][None, :], ring[1:, 1][None, :]
    on = ((_orient(ax, ay, bx, by, px, py) == 0) & _within_box(ax, ay, bx, by, px, py)).any(axis=1)
    straddle = (ay > py) != (by > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = ax + (py - ay) * (bx - ax) / (by - ay)
    crossings = (straddle & (px < xi)).sum(axis=1)
    return np.where(on, 0, np.where(crossings % 2 == 1, 1, -1))


def _ring_problem(ring: np.ndarray) -> str | None:
    if len(ring) == 0 or np.any(ring[0] != ring[-1]):
        return "ring not closed"
    r = _dedupe(ring)
    if len(r) < 4:
        return "ring has fewer than four vertices"
    x, y = r[:, 0] - r[0, 0], r[:, 1] - r[0, 1]
    if float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1])) == 0.0:
        return "ring has zero area"
    seg = _segments(r)
    m = len(seg)
    touch, _ = _pair_tests(seg, seg)
    i, j = np.triu_indices(m, k=1)
    adjacent = (j == i + 1) | ((i == 0) & (j == m - 1))
    if np.any(touch[i, j] & ~adjacent):
        return "ring self-intersects"
    # neighbours share one vertex and must not fold back onto each other
    prev = r[:-1][np.r_[m - 1, 0:m - 1]]
    cur = r[:-1]
    nxt = r[1:]
    turn = _orient(prev[:, 0], prev[:, 1], cur[:, 0], cur[:, 1], nxt[:, 0], nxt[:, 1])
    back = ((prev - cur) * (nxt - cur)).sum(axis=1) > 0
    if np.any((turn == 0) & back):
        return "ring folds back on itself"
    return None


def _rings_cross(r1: np.ndarray, r2: np.ndarray) -> bool:
    _, cross = _pair_tests(_segments(r1), _segments(r2))
    return bool(cross.any())


def _inside_polygon(pts: np.ndarray, rings: list[np.ndarray]) -> np.ndarray:
    """Per point: strictly inside the shell and outside every hole."""
    ok = _points_in_ring(pts, rings[0]) == 1
    for h in rings[1:]:
        ok &= _points_in_ring(pts, h) == -1
    return ok


def _probe_points(ring: np.ndarray) -> np.ndarray:
    return np.vstack([ring[:-1], (ring[:-1] + ring[1:]) / 2.0])


def check_geometry(gtype, xs, ys, ring_sizes, part_rings) -> tuple[bool, str | None]:
    """Validity of one geometry in flat layout; returns ``(is_valid, reason)``."""
    if gtype is None:
        return False, "missing type"
    xs = np.asarray(xs, dtype=float)
    ys = np.asarray(ys, dtype=float)
    ring_sizes = [int(s) for s in ring_sizes]
    part_rings = [int(s) for s in part_rings]
    if len(part_rings) == 0 or any(n == 0 for n in part_rings) or any(s == 0 for s in ring_sizes):
        return False, "empty geometry"
    if not (np.all(np.isfinite(xs)) and np.all(np.isfinite(ys))):
        return False, "non-finite coordinate"
    coords = np.column_stack([xs, ys])
    rings, pos = [], 0
    for s in ring_sizes:
        rings.append(coords[pos:pos + s])
        pos += s
    parts, k = [], 0
    for n in part_rings:
        parts.append(rings[k:k + n])
        k += n

    if gtype == "Point":
        if len(coords) != 1:
            return False, "point must have one vertex"
        return True, None
    if gtype in ("LineString", "MultiLineString"):
        if gtype == "LineString" and len(rings) != 1:
            return False, "LineString with several lines"
        for line in rings:
            if len(_dedupe(line)) < 2:
                return False, "line has fewer than two distinct vertices"
        return True, None
    if gtype not in ("Polygon", "MultiPolygon"):
        return False, f"unknown geometry type {gtype}"
    if gtype == "Polygon" and len(parts) != 1:
        return False, "Polygon with several parts"
    for part in parts:
        for ring in part:
            problem = _ring_problem(ring)
            if problem:
                return False, problem
        shell = part[0]
        for h, hole in enumerate(part[1:], start=1):
            if _rings_cross(shell, hole):
                return False, "hole crosses shell"
            if np.any(_points_in_ring(hole[:-1], shell) == -1):
                return False, "hole outside shell"
            for other in part[h + 1:]:
                if _rings_cross(hole, other):
                    return False, "holes cross"
                if np.any(_points_in_ring(_probe_points(hole), other) == 1) or np.any(
                    _points_in_ring(_probe_points(other), hole) == 1
                ):
                    return False, "nested or overlapping holes"
    for i in range(len(parts)):
        for j in range(i + 1, len(parts)):
            a, b = parts[i], parts[j]
            if _rings_cross(a[0], b[0]):
                return False, "parts overlap"
            if np.any(_inside_polygon(_probe_points(a[0]), b)) or np.any(_inside_polygon(_probe_points(b[0]), a)):
                return False, "parts overlap"
            if np.array_equal(np.unique(a[0], axis=0), np.unique(b[0], axis=0)):
                return False, "parts overlap"
    return True, None
