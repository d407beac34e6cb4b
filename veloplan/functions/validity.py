"""Geometry validity as Spark column expressions (no Python in the hot path).

A geometry is valid when

* the nesting is non-empty and every coordinate is finite;
* a Point has exactly one vertex;
* every line has at least two distinct vertices;
* every polygon ring is closed, has at least four vertices after dropping
  repeated consecutive ones, non-zero area and is simple: two edges meet only
  when they are neighbours, and then only at their shared vertex;
* holes lie inside their shell, rings of one polygon do not cross and holes
  do not nest or overlap;
* the parts of a MultiPolygon have disjoint interiors; they may share edges.

Ring orientation does not matter.  The pairwise edge tests are nested
``exists`` over index sequences, in the JVM.  The edges of a ring are compared only
with those near them, so that long rings cost in proportion to their edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veloplan.functions.columns import let
from veloplan.functions.geometry import all_vertices


#: Rounding error of a computed point, as a share of its coordinates.
ROUNDING = 1e-14


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _within(ax, ay, bx, by, px, py) -> Column:
    return (
        (F.least(ax, bx) <= px) & (px <= F.greatest(ax, bx))
        & (F.least(ay, by) <= py) & (py <= F.greatest(ay, by))
    )


def _segs(ring: Column) -> Column:
    m = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, m), F.slice(ring, 2, m),
        lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")),
    )


def _orients(s: Column, t: Column) -> Column:
    return F.struct(
        _orient(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"]).alias("o1"),
        _orient(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"]).alias("o2"),
        _orient(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"]).alias("o3"),
        _orient(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"]).alias("o4"),
    )


def _touch(s: Column, t: Column) -> Column:
    """Closed segments share at least one point."""
    def body(o):
        return (
            ((o["o1"] * o["o2"] < 0) & (o["o3"] * o["o4"] < 0))
            | ((o["o1"] == 0) & _within(s["ax"], s["ay"], s["bx"], s["by"], t["ax"], t["ay"]))
            | ((o["o2"] == 0) & _within(s["ax"], s["ay"], s["bx"], s["by"], t["bx"], t["by"]))
            | ((o["o3"] == 0) & _within(t["ax"], t["ay"], t["bx"], t["by"], s["ax"], s["ay"]))
            | ((o["o4"] == 0) & _within(t["ax"], t["ay"], t["bx"], t["by"], s["bx"], s["by"]))
        )

    return let(_orients(s, t), body)


def _pass(s: Column, t: Column) -> Column:
    """Segments cross at a point interior to both."""
    return let(_orients(s, t), lambda o: (o["o1"] * o["o2"] < 0) & (o["o3"] * o["o4"] < 0))


def _cross(s: Column, t: Column) -> Column:
    """Segments cross at a point interior to both, or overlap collinearly along a stretch."""
    def body(o):
        use_x = s["ax"] != s["bx"]
        lo1 = F.when(use_x, F.least(s["ax"], s["bx"])).otherwise(F.least(s["ay"], s["by"]))
        hi1 = F.when(use_x, F.greatest(s["ax"], s["bx"])).otherwise(F.greatest(s["ay"], s["by"]))
        lo2 = F.when(use_x, F.least(t["ax"], t["bx"])).otherwise(F.least(t["ay"], t["by"]))
        hi2 = F.when(use_x, F.greatest(t["ax"], t["bx"])).otherwise(F.greatest(t["ay"], t["by"]))
        overlap = (o["o1"] == 0) & (o["o2"] == 0) & (F.least(hi1, hi2) - F.greatest(lo1, lo2) > 0)
        return ((o["o1"] * o["o2"] < 0) & (o["o3"] * o["o4"] < 0)) | overlap

    return let(_orients(s, t), body)


def _pairs_exist(n: Column, pred) -> Column:
    """exists i < j < n with pred(i, j)."""
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return (n > 1) & F.exists(idx, lambda i: F.exists(F.filter(idx, lambda j: j > i), lambda j: pred(i, j)))


def _near_pairs_exist(segs: Column, pred) -> Column:
    """exists i < j with pred(i, j) among edges that share a square of about two mean edge lengths.

    Edges that meet share one.  Their number grows with the edges, so a long ring needs no test of all pairs.
    """
    def squares(side):
        slack = side * 1e-6

        def strips(s, i):
            low, high = F.least(s["ay"], s["by"]) - slack, F.greatest(s["ay"], s["by"]) + slack

            def strip(k):
                def at(y):
                    share = F.coalesce(F.try_divide(y - s["ay"], s["by"] - s["ay"]), F.lit(0.0))
                    return s["ax"] + F.greatest(F.least(share, F.lit(1.0)), F.lit(0.0)) * (s["bx"] - s["ax"])

                ends = [F.when(s["ay"] == s["by"], s[x]).otherwise(at((k + d) * side + e * slack)) for x, d, e in (("ax", 0, -1), ("bx", 1, 1))]
                across = F.sequence(F.floor((F.least(*ends) - slack) / side), F.floor((F.greatest(*ends) + slack) / side))
                return F.transform(across, lambda c: F.struct(k.alias("k"), c.alias("c"), i.alias("i")))

            return F.flatten(F.transform(F.sequence(F.floor(low / side), F.floor(high / side)), strip))

        return F.sort_array(F.flatten(F.transform(segs, strips)))

    def pairs(held):
        same = lambda p, step: (F.get(held, p)["k"] == F.get(held, p + step)["k"]) & (F.get(held, p)["c"] == F.get(held, p + step)["c"])
        places = F.sequence(F.lit(0), F.size(held) - 1)
        ends = F.filter(places, lambda p: ~F.coalesce(same(p, 1), F.lit(False)))
        crowd = let(ends, lambda found: F.array_max(F.transform(found, lambda e, i: e - F.coalesce(F.get(found, i - 1), F.lit(-1)))))
        return let(crowd, lambda most: F.exists(F.sequence(F.lit(1), most), lambda step: F.exists(
            places, lambda p: F.coalesce(same(p, step), F.lit(False)) & pred(F.get(held, p)["i"], F.get(held, p + step)["i"]))))

    length = F.aggregate(segs, F.lit(0.0), lambda total, s: total + F.hypot(s["bx"] - s["ax"], s["by"] - s["ay"]))
    return let(let(2.0 * length / F.size(segs), squares), pairs)


def _dedupe(ring: Column) -> Column:
    return F.filter(ring, lambda v, i: (i == 0) | (v != F.get(ring, i - 1)))


def _area2(ring: Column) -> Column:
    def body(o):
        return F.aggregate(
            _segs(ring), F.lit(0.0),
            lambda acc, s: acc + (s["ax"] - o["x"]) * (s["by"] - o["y"]) - (s["bx"] - o["x"]) * (s["ay"] - o["y"]),
        )

    return let(F.get(ring, 0), body)


def _simple(ring: Column) -> Column:
    """No two edges meet except neighbours, which meet only at their shared vertex."""
    def body(segs):
        m = F.size(segs)

        def bad(i, j):
            si, sj = F.get(segs, i), F.get(segs, j)
            fold_next = (
                (_orient(si["ax"], si["ay"], si["bx"], si["by"], sj["bx"], sj["by"]) == 0)
                & ((si["ax"] - si["bx"]) * (sj["bx"] - si["bx"]) + (si["ay"] - si["by"]) * (sj["by"] - si["by"]) > 0)
            )
            fold_wrap = (
                (_orient(si["bx"], si["by"], si["ax"], si["ay"], sj["ax"], sj["ay"]) == 0)
                & ((si["bx"] - si["ax"]) * (sj["ax"] - si["ax"]) + (si["by"] - si["ay"]) * (sj["ay"] - si["ay"]) > 0)
            )
            return (
                F.when(j == i + 1, fold_next)
                .when((i == 0) & (j == m - 1), fold_wrap)
                .otherwise(_touch(si, sj))
            )

        return ~_near_pairs_exist(segs, bad)

    return let(_segs(ring), body)


def ring_problem(ring: Column) -> Column:
    """Null when the ring is a valid polygon ring, else the reason."""
    closed = F.get(ring, 0) == F.get(ring, F.size(ring) - 1)

    def body(d):
        return (
            F.when(F.size(d) < 4, F.lit("ring has fewer than four vertices"))
            .when(_area2(d) == 0.0, F.lit("ring has zero area"))
            .when(~_simple(d), F.lit("ring self-intersects"))
        )

    return F.when(~F.coalesce(closed, F.lit(False)), F.lit("ring not closed")).otherwise(let(_dedupe(ring), body))


def _near_line(s: Column, px: Column, py: Column) -> Column:
    """The point is on the segment's line, up to the rounding of a computed point."""
    dx, dy = s["bx"] - s["ax"], s["by"] - s["ay"]
    off = F.abs(dx * (py - s["ay"]) - dy * (px - s["ax"]))
    return off <= ROUNDING * (F.abs(px) + F.abs(py)) * (F.abs(dx) + F.abs(dy))


def point_in_ring(px: Column, py: Column, ring: Column) -> Column:
    """1 strictly inside, 0 on the boundary, -1 outside (even-odd rule)."""
    def body(segs):
        on = F.exists(segs, lambda s: _near_line(s, px, py) & _within(s["ax"], s["ay"], s["bx"], s["by"], px, py))
        odd = F.aggregate(
            segs, F.lit(False),
            lambda acc, s: acc != (((s["ay"] > py) != (s["by"] > py))
                                   & (px < s["ax"] + F.try_divide((py - s["ay"]) * (s["bx"] - s["ax"]),
                                                                  s["by"] - s["ay"]))),
        )
        return F.when(on, F.lit(0)).when(odd, F.lit(1)).otherwise(F.lit(-1))

    return let(_segs(ring), body)


def _rings_cross(r1: Column, r2: Column, meet=_cross) -> Column:
    return let(_segs(r2), lambda s2: F.exists(_segs(r1), lambda s: F.exists(s2, lambda t: meet(s, t))))


def _boxes_meet(r1: Column, r2: Column) -> Column:
    """The bounding boxes of two rings share a point."""
    def along(axis):
        a, b = (F.transform(r, lambda v: v[axis]) for r in (r1, r2))
        return (F.array_min(a) <= F.array_max(b)) & (F.array_min(b) <= F.array_max(a))

    return along("x") & along("y")


def _probes(ring: Column, other: Column) -> Column:
    """A point of every piece of the ring's edges, cut where vertices of ``other`` lie on them.

    When no edges cross, a piece lies wholly inside, outside or on a ring with the vertices ``other``.
    """
    def of_edge(s):
        dx, dy = s["bx"] - s["ax"], s["by"] - s["ay"]
        on = F.filter(other, lambda v: _near_line(s, v["x"], v["y"]) & _within(s["ax"], s["ay"], s["bx"], s["by"], v["x"], v["y"]))
        at = F.transform(on, lambda v: F.when(F.abs(dx) >= F.abs(dy), F.try_divide(v["x"] - s["ax"], dx))
                         .otherwise(F.try_divide(v["y"] - s["ay"], dy)))
        cuts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), at)))

        def middles(c):
            n = F.size(c) - 1
            return F.zip_with(F.slice(c, 1, n), F.slice(c, 2, n), lambda t, u: F.struct(
                (s["ax"] + dx * (t + u) / 2.0).alias("x"), (s["ay"] + dy * (t + u) / 2.0).alias("y")))

        return let(cuts, middles)

    return F.flatten(F.transform(_segs(ring), of_edge))


def _inside_polygon(p: Column, part: Column) -> Column:
    holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
    return (point_in_ring(p["x"], p["y"], F.get(part, 0)) == 1) & F.forall(
        holes, lambda h: point_in_ring(p["x"], p["y"], h) == -1
    )


def _part_problem(part: Column) -> Column:
    shell = F.get(part, 0)
    holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
    n_holes = F.size(holes)
    hole_cross = F.exists(holes, lambda h: _rings_cross(shell, h))
    hole_out = F.exists(holes, lambda h: F.exists(_probes(h, shell), lambda p: point_in_ring(p["x"], p["y"], shell) == -1)
                        | F.exists(_probes(shell, h), lambda p: point_in_ring(p["x"], p["y"], h) == 1))

    def holes_bad(i, j):
        hi, hj = F.get(holes, i), F.get(holes, j)
        return (
            _rings_cross(hi, hj)
            | F.exists(_probes(hi, hj), lambda p: point_in_ring(p["x"], p["y"], hj) == 1)
            | F.exists(_probes(hj, hi), lambda p: point_in_ring(p["x"], p["y"], hi) == 1)
        )

    return (
        F.when(hole_cross, F.lit("hole crosses shell"))
        .when(hole_out, F.lit("hole outside shell"))
        .when(_pairs_exist(n_holes, holes_bad), F.lit("nested or overlapping holes"))
    )


def _parts_overlap(polys: Column) -> Column:
    """Two parts overlap if their edges cross, a piece of one shell is inside the other part, or the shells are equal."""
    def bad(i, j):
        a, b = F.get(polys, i), F.get(polys, j)
        shell_a, shell_b = F.get(a, 0), F.get(b, 0)

        def enters(shell, part):
            return F.exists(part, lambda r: _rings_cross(shell, r, _pass)) | F.exists(
                _probes(shell, F.flatten(part)), lambda p: _inside_polygon(p, part))

        same = F.forall(_probes(shell_a, shell_b), lambda p: point_in_ring(p["x"], p["y"], shell_b) == 0)
        return _boxes_meet(shell_a, shell_b) & (enters(shell_a, b) | enters(shell_b, a) | same)

    return _pairs_exist(F.size(polys), bad)


def validity(geom: Column, kinds: tuple[str, ...] = ("point", "line", "polygon")) -> Column:
    """``struct(is_valid, reason)`` of a non-null geometry; reason is null when valid.

    ``kinds`` lists the geometry kinds present in the layer (see
    ``layer_profile``); the tests of absent kinds are left out of the
    expression, which keeps per-layer plans small.
    """
    gtype = geom["type"]
    polys = geom["polys"]
    verts = all_vertices(geom)
    lines = F.flatten(polys)
    empty = (
        F.coalesce(F.size(polys), F.lit(0)) == 0
    ) | F.exists(polys, lambda p: F.size(p) == 0) | F.exists(lines, lambda r: F.size(r) == 0)
    finite = F.forall(verts, lambda v: ((v["x"] - v["x"]) == 0.0) & ((v["y"] - v["y"]) == 0.0))
    reason = (
        F.when(gtype.isNull(), F.lit("missing type"))
        .when(empty, F.lit("empty geometry"))
        .when(~finite, F.lit("non-finite coordinate"))
    )
    if "point" in kinds:
        reason = reason.when(gtype == "Point", F.when(F.size(verts) != 1, F.lit("point must have one vertex")))
    if "line" in kinds:
        reason = reason.when((gtype == "LineString") & (F.size(lines) != 1), F.lit("LineString with several lines"))
        reason = reason.when(
            gtype.isin("LineString", "MultiLineString"),
            F.when(F.exists(lines, lambda r: F.size(F.array_distinct(r)) < 2),
                   F.lit("line has fewer than two distinct vertices")),
        )
    if "polygon" in kinds:
        ring_reason = F.try_element_at(F.filter(F.transform(lines, ring_problem), lambda r: r.isNotNull()), F.lit(1))
        part_reason = F.try_element_at(F.filter(F.transform(polys, _part_problem), lambda r: r.isNotNull()),
                                       F.lit(1))
        reason = reason.when((gtype == "Polygon") & (F.size(polys) != 1), F.lit("Polygon with several parts"))
        reason = reason.when(
            gtype.isin("Polygon", "MultiPolygon"),
            F.coalesce(ring_reason, part_reason, F.when(_parts_overlap(polys), F.lit("parts overlap"))),
        )
    reason = reason.otherwise(F.concat(F.lit("unexpected geometry type "), gtype))
    return let(reason, lambda r: F.struct(r.isNull().alias("is_valid"), r.alias("reason")))
