"""HDBSCAN* (Campello, Moulavi & Sander 2013) over standardised cell features.

1. Equal vectors collapse to weighted points (many cells share a vector).
2. Core distance (distance to the m-th nearest point, the point itself
   included, copies counted) comes from blocked pairwise distances: every
   block pair is one task that keeps only each row's m nearest candidates.
3. Every pair of blocks gives the minimum spanning tree of its own points under
   mutual reachability.  Together these trees join the same points at every
   distance as all pairs do, so one pass over the pairs is enough.
4. The edges are merged from short to long, a bounded range at a time.  A group
   of points is carried as one row: its size and, from m points on, the cluster
   it forms and that cluster's excess of mass so far.  Points that join a
   cluster, and clusters that end in a larger one, are written as they occur.
5. A cluster is chosen if its excess of mass is at least that of the best
   choice below it and no cluster above it is chosen; the root never is.

Label -1 is noise; ``probability`` is the membership strength in [0, 1].
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloplan.session import stored

BLOCK_ROWS = 1024
#: Edges that are merged in one task.
RANGE_EDGES = 1_000_000
_TINY = 1e-12

_GROUP = ["root", "size", "cluster", "level", "excess", "below"]
_STEP = "kind string, node long, joined long, strength double, chosen boolean, root long, size long, cluster long, level double, excess double, below double"
_STEP_ARROW = pa.schema([
    ("kind", pa.string()), ("node", pa.int64()), ("joined", pa.int64()), ("strength", pa.float64()), ("chosen", pa.bool_()),
    ("root", pa.int64()), ("size", pa.int64()), ("cluster", pa.int64()), ("level", pa.float64()), ("excess", pa.float64()), ("below", pa.float64()),
])


def _weighted(points: DataFrame) -> DataFrame:
    """Distinct vectors with their multiplicity (a count, never a list of the equal cells)."""
    return points.groupBy("features").agg(F.count(F.lit(1)).alias("w")).withColumn("pid", F.xxhash64("features"))


def _pairs(df: DataFrame, n_blocks: int, cols: list[str]) -> DataFrame:
    others = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    a = df.select(F.col("blk").alias("a"), F.explode(others).alias("b"), F.lit(0).alias("side"), *cols)
    b = df.select(F.explode(others).alias("a"), F.col("blk").alias("b"), F.lit(1).alias("side"), *cols)
    return a.unionByName(b)


def _knn_task(m: int):
    def fn(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"pid": pd.Series(dtype="int64"), "d": pd.Series(dtype="float64"),
                                 "w": pd.Series(dtype="int64")})
        xa = np.stack(left["features"].to_numpy())
        xb = np.stack(right["features"].to_numpy())
        d = np.sqrt(((xa[:, None, :] - xb[None, :, :]) ** 2).sum(axis=2))
        wb = right["w"].to_numpy()
        order = np.argsort(d, axis=1, kind="stable")
        out_p, out_d, out_w = [], [], []
        for i, pid in enumerate(left["pid"].to_numpy()):
            cum = 0
            for j in order[i]:
                out_p.append(pid)
                out_d.append(d[i, j])
                out_w.append(wb[j])
                cum += wb[j]
                if cum >= m:
                    break
        return pd.DataFrame({"pid": out_p, "d": out_d, "w": out_w})

    return fn


def core_distances(wp: DataFrame, m: int, n_blocks: int) -> DataFrame:
    """``pid, core`` - distance to the m-th nearest point, copies counted, itself included."""
    cand = _pairs(wp, n_blocks, ["pid", "features", "w"]).groupBy("a", "b").applyInPandas(
        _knn_task(m), "pid BIGINT, d DOUBLE, w BIGINT"
    )
    # at most m candidates per point and block: a bounded list per point
    per = cand.groupBy("pid").agg(F.array_sort(F.collect_list(F.struct("d", "w"))).alias("c"))
    core = F.aggregate(
        "c",
        F.struct(F.lit(0).cast("bigint").alias("cum"), F.lit(None).cast("double").alias("core")),
        lambda acc, x: F.struct(
            (acc["cum"] + x["w"]).alias("cum"),
            F.when(acc["core"].isNull() & (acc["cum"] + x["w"] >= m), x["d"]).otherwise(acc["core"]).alias("core"),
        ),
    )["core"]
    return per.select("pid", core.alias("core"))


def _spanning_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Minimum spanning tree of the points of two blocks, grown from one point (Prim)."""
    pdf = pdf.sort_values("pid")
    x, core, pid = np.stack(pdf["features"].to_numpy()), pdf["core"].to_numpy(), pdf["pid"].to_numpy()
    n = len(pid)
    dist, near, outside = np.full(n, np.inf), np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    at, edges = 0, []
    for _ in range(n - 1):
        outside[at] = False
        reach = np.maximum(np.maximum(np.sqrt(((x - x[at]) ** 2).sum(axis=1)), core), core[at])
        closer = reach < dist
        dist[closer], near[closer] = reach[closer], at
        at = int(np.argmin(np.where(outside, dist, np.inf)))
        edges.append((dist[at], pid[near[at]], pid[at]))
    return pd.DataFrame(edges, columns=["wgt", "u", "v"]).astype({"wgt": "float64", "u": "int64", "v": "int64"})


def reachability_edges(wp: DataFrame, n_blocks: int) -> DataFrame:
    """Edges ``wgt, u, v`` that join the same points as all pairs do, at every mutual-reachability distance."""
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    dealt = wp.select("pid", "features", "core", "blk", other)
    if n_blocks > 1:
        dealt = dealt.where("blk <> other")
    return dealt.groupBy(F.least("blk", "other"), F.greatest("blk", "other")).applyInPandas(
        _spanning_tree, "wgt DOUBLE, u BIGINT, v BIGINT"
    )


class _Merger:
    """Groups of points that grow together over edges of rising length.

    ``live`` has for each group its size, cluster, the density down to which the cluster's excess
    of mass is counted, that excess, and the best excess of the clusters below it (None: no such clusters).
    """

    def __init__(self, groups: list[dict], m: int, next_cluster: int):
        self.m, self.next_cluster = m, next_cluster
        self.live = {g["root"]: [g[name] for name in _GROUP[1:]] for g in groups}
        self.above = {root: root for root in self.live}
        self.loose = {root: [root] for root, group in self.live.items() if group[1] is None}
        self.joined: dict[int, tuple[int, float]] = {}
        self.ended: list[dict] = []

    def root(self, node: int) -> int:
        while (up := self.above[node]) != node:
            self.above[node] = node = self.above[up]
        return node

    def _end(self, root: int, strength: float) -> float:
        """End a cluster in the one formed next; returns the best excess of mass in it."""
        _, cluster, _, excess, below = self._settled(root, strength)
        chosen = below is None or excess >= below
        self.ended.append({"kind": "cluster", "node": cluster, "joined": self.next_cluster, "chosen": chosen})
        return excess if chosen else below

    def _settled(self, root: int, strength: float) -> list:
        """The group with its excess of mass counted down to the given density."""
        size, cluster, level, excess, below = self.live[root]
        return [size, cluster, strength, excess + size * (level - strength), below]

    def _combine(self, root: int, members: list[int], strength: float) -> None:
        """Make one group of several that meet at the same density."""
        clusters = [k for k in members if self.live[k][1] is not None]
        loose = [node for k in members for node in self.loose.pop(k, ())]
        size = sum(self.live[k][0] for k in members)
        if len(clusters) == 1:
            group = self._settled(clusters[0], strength)
        elif clusters or size >= self.m:
            below = sum(self._end(k, strength) for k in clusters) if clusters else None
            group = [size, self.next_cluster, strength, 0.0, below]
            self.next_cluster += 1
        else:
            group = [size, None, None, 0.0, None]
            self.loose[root] = loose
        if group[1] is not None:
            self.joined |= dict.fromkeys(loose, (group[1], strength))
        for k in members:
            del self.live[k]
        self.live[root] = [size, *group[1:]]

    def merge(self, wgt: float, links: Iterable[tuple[int, int]]) -> None:
        """Join groups over all edges of one length at once, so that their order doesn't matter."""
        met: dict[int, list[int]] = {}
        for u, v in links:
            a, b = self.root(u), self.root(v)
            if a != b:
                one, other = met.pop(a, [a]), met.pop(b, [b])
                if len(one) < len(other):
                    a, b, one, other = b, a, other, one
                one += other
                met[a], self.above[b] = one, a
        for root, members in met.items():
            for k in members:
                if self.live[k][1] is None and self.live[k][0] >= self.m:  # copies of one vector suffice for a cluster
                    self._combine(k, [k], 1.0 / _TINY)
            self._combine(root, members, 1.0 / max(wgt, _TINY))

    def rows(self) -> list[dict]:
        """``node`` rows say where each group went, ``group`` rows what is there now, ``cluster`` rows which ones ended."""
        nodes = []
        for node in self.above:
            cluster, strength = self.joined.get(node, (None, None))
            nodes.append({"kind": "node", "node": node, "joined": cluster, "strength": strength, "root": self.root(node)})
        groups = [{"kind": "group", "root": root} | dict(zip(_GROUP[1:], group, strict=True)) for root, group in self.live.items()]
        return nodes + groups + self.ended


def _merge_task(m: int, next_cluster: int):
    def fn(edges: pa.Table, groups: pa.Table) -> pa.Table:
        merger = _Merger(groups.select(_GROUP).to_pylist(), m, next_cluster)
        edges = edges.sort_by("wgt")
        rows = zip(*(edges.column(name).to_pylist() for name in ("wgt", "u", "v")), strict=True)
        for wgt, links in groupby(rows, key=itemgetter(0)):
            merger.merge(wgt, (link[1:] for link in links))
        return pa.Table.from_pylist(merger.rows(), schema=_STEP_ARROW)

    return fn


def _top_choices(ended: DataFrame) -> DataFrame:
    """``cluster, label``: the highest chosen cluster at or above each one, found in steps that double in length."""
    state = ended.select(F.col("node").alias("cluster"), F.col("joined").alias("up"), F.when(F.col("chosen"), F.col("node")).alias("label"))
    while True:
        state = stored(state, "cluster-tree")
        if state.where("up is not null").isEmpty():
            return state.select("cluster", "label")
        above = state.select(F.col("cluster").alias("up"), F.col("up").alias("next"), F.col("label").alias("higher"))
        state = state.join(above, "up", "left").select("cluster", F.col("next").alias("up"), F.coalesce("higher", "label").alias("label"))


def density_clusters(wp: DataFrame, edges: DataFrame, m: int, range_edges: int) -> DataFrame:
    """``pid, label, probability`` of weighted points ``pid, w`` from edges ``wgt, u, v`` that span them.

    Edges go to ranges of rising length with about ``range_edges`` in each, those of equal length
    together; one task merges a range, and sees only the groups that its edges still join.
    """
    edges = stored(edges, "edges")
    ranges = math.ceil(edges.count() / range_edges)
    if ranges > 1:
        ordered = edges.repartitionByRange(ranges, "wgt")
        edges = stored(ordered.withColumn("part", F.spark_partition_id()), "edge-ranges")
        ranges = edges.agg(F.max("part")).first()[0] + 1
    else:
        edges = edges.withColumn("part", F.lit(0))
    none, unknown = F.lit(None).cast("long"), F.lit(None).cast("double")
    places = wp.select("pid", F.col("pid").alias("root"), none.alias("joined"), unknown.alias("strength"))
    groups = wp.select(F.col("pid").alias("root"), F.col("w").alias("size"), none.alias("cluster"), unknown.alias("level"), F.lit(0.0).alias("excess"), unknown.alias("below"))
    next_cluster, ended = 0, None
    for part in range(ranges):
        ends = places.select("pid", "root")
        apart = edges.where(F.col("part") == part).join(ends.toDF("u", "root_u"), "u").join(ends.toDF("v", "root_v"), "v").where("root_u <> root_v")
        apart = stored(apart.select("part", "wgt", F.col("root_u").alias("u"), F.col("root_v").alias("v")), "edges-apart")
        met = apart.select(F.explode(F.array("u", "v")).alias("root")).distinct()
        here = groups.join(met, "root", "left_semi").withColumn("part", F.lit(part))
        step = stored(apart.groupBy("part").cogroup(here.groupBy("part")).applyInArrow(_merge_task(m, next_cluster), _STEP), "merged")
        moved = step.where("kind = 'node'").select(F.col("node").alias("root"), F.col("root").alias("to"), F.col("joined").alias("now"), F.col("strength").alias("at"))
        places = stored(places.join(moved, "root", "left").select("pid", F.coalesce("to", "root").alias("root"), F.coalesce("joined", "now").alias("joined"), F.coalesce("strength", "at").alias("strength")), "places")
        groups = stored(groups.join(moved, "root", "left_anti").select(_GROUP).union(step.where("kind = 'group'").select(_GROUP)), "groups")
        next_cluster = max(next_cluster, (groups.agg(F.max("cluster")).first()[0] or 0) + 1)
        over = step.where("kind = 'cluster'").select("node", "joined", "chosen")
        ended = over if ended is None else ended.union(over)
    if ended is None:
        return places.select("pid", F.lit(-1).alias("label"), F.lit(0.0).alias("probability"))
    labelled = places.join(_top_choices(ended).withColumnRenamed("cluster", "joined"), "joined", "left").select("pid", "label", "strength")
    most = labelled.where("label is not null").groupBy("label").agg(F.max("strength").alias("most"))
    return labelled.join(most, "label", "left").select(
        "pid", F.coalesce(F.col("label").cast("int"), F.lit(-1)).alias("label"), F.coalesce(F.col("strength") / F.col("most"), F.lit(0.0)).alias("probability")
    )


def hdbscan_cells(points: DataFrame, min_cluster_size: int = 15) -> DataFrame:
    """``cell_id, label, probability`` for standardised ``(cell_id, features)``.

    Fewer cells than ``min_cluster_size`` are all noise.  Labels are whole numbers, not always without gaps.
    """
    m = min_cluster_size
    if points.count() < m:
        return points.select("cell_id", F.lit(-1).alias("label"), F.lit(0.0).alias("probability"))
    weighted = stored(_weighted(points), "vectors")
    n_blocks = math.ceil(weighted.count() / BLOCK_ROWS)
    weighted = weighted.withColumn("blk", F.pmod(F.col("pid"), F.lit(n_blocks)))
    wp = stored(weighted.join(core_distances(weighted, m, n_blocks), "pid"), "core-distances")
    labels = stored(density_clusters(wp, reachability_edges(wp, n_blocks), m, RANGE_EDGES), "labels")
    return points.withColumn("pid", F.xxhash64("features")).join(labels, "pid").select("cell_id", "label", "probability")
