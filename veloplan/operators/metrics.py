"""Clustering quality metrics on ``(cell_id, features ARRAY<DOUBLE>, label INT)``.

Distances are Euclidean on the feature vector; label -1 (any negative label)
is noise and is left out of every metric.

* Calinski-Harabasz and Davies-Bouldin need only per-cluster aggregates:
  centroids and sizes from one aggregation, then each point's distance to its
  own centroid through a join on the label, broadcast while the centroids are few.
* The exact silhouette needs every pairwise distance.  Points with equal
  vectors and labels are first collapsed to weighted points; the rest are
  hashed into blocks and every block pair is one task that computes its
  distance matrix with NumPy and emits only per-(point, cluster) sums, so no
  pair is ever materialised as a row.  The anchor estimate replaces "all
  points" by a uniform sample of anchors, broadcast (it has a fixed size
  bound) against all points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.session import stored

N_DIMS = 8
BLOCK_ROWS = 1024
ANCHORS = 2000
#: Points that meet all anchors at a time.
ANCHOR_ROWS = 256
#: Cluster centres that are broadcast, at most.
FEW_CLUSTERS = 10_000

_SUMS_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("dsum", T.DoubleType()),
        T.StructField("wsum", T.DoubleType()),
    ]
)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label") >= 0)


def _dims(n: int = N_DIMS):
    return [F.col("features")[i] for i in range(n)]


def cluster_stats(points: DataFrame, n: int = N_DIMS) -> DataFrame:
    """``label, n_i, c0..c{n-1}`` per cluster (noise excluded)."""
    return labelled(points).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_i"), *[F.avg(d).alias(f"c{i}") for i, d in enumerate(_dims(n))]
    )


def _distance_to_centroid(points: DataFrame, stats: DataFrame, n: int = N_DIMS) -> DataFrame:
    # few centres go to every task, so that no task gets all cells of a large cluster
    few = stats.limit(FEW_CLUSTERS + 1).count() <= FEW_CLUSTERS
    joined = labelled(points).join(F.broadcast(stats) if few else stats, "label")
    sq = sum(((F.col("features")[i] - F.col(f"c{i}")) ** 2 for i in range(n)), F.lit(0.0))
    return joined.select("label", F.sqrt(sq).alias("d"), sq.alias("d2"))


def calinski_harabasz(points: DataFrame, n: int = N_DIMS) -> DataFrame:
    """``n_clusters, calinski_harabasz`` (1.0 when within-dispersion is 0; null when k < 2)."""
    stats = stored(cluster_stats(points, n), "cluster-centres")
    within = _distance_to_centroid(points, stats, n).agg(F.sum("d2").alias("w"))
    overall = labelled(points).agg(F.count(F.lit(1)).alias("n_pts"),
                                   *[F.avg(d).alias(f"m{i}") for i, d in enumerate(_dims(n))])
    o = overall.first()
    k_rows = stats.collect()
    k = len(k_rows)
    n_pts = o["n_pts"]
    w = within.first()["w"] or 0.0
    spark = points.sparkSession
    if k < 2:
        return spark.createDataFrame([(k, None)], "n_clusters INT, calinski_harabasz DOUBLE")
    b = sum(r["n_i"] * sum((r[f"c{i}"] - o[f"m{i}"]) ** 2 for i in range(n)) for r in k_rows)
    chi = 1.0 if w == 0 else (b / (k - 1)) / (w / (n_pts - k))
    return spark.createDataFrame([(k, float(chi))], "n_clusters INT, calinski_harabasz DOUBLE")


def davies_bouldin(points: DataFrame, n: int = N_DIMS) -> DataFrame:
    """``n_clusters, davies_bouldin``; coinciding centroids contribute 0; null when k < 2."""
    stats = stored(cluster_stats(points, n), "cluster-centres")
    scatter = _distance_to_centroid(points, stats, n).groupBy("label").agg(F.avg("d").alias("s_i"))
    rows = stats.join(scatter, "label").collect()
    k = len(rows)
    spark = points.sparkSession
    if k < 2:
        return spark.createDataFrame([(k, None)], "n_clusters INT, davies_bouldin DOUBLE")
    c = np.array([[r[f"c{i}"] for i in range(n)] for r in rows])
    s = np.array([r["s_i"] for r in rows])
    dist = np.sqrt(((c[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(dist > 0, (s[:, None] + s[None, :]) / dist, 0.0)
    np.fill_diagonal(ratio, -np.inf)
    dbi = float(np.mean(ratio.max(axis=1)))
    return spark.createDataFrame([(k, dbi)], "n_clusters INT, davies_bouldin DOUBLE")


def _weighted_points(points: DataFrame) -> DataFrame:
    """Distinct (vector, label) with their multiplicity and a stable id."""
    grouped = labelled(points).groupBy("features", "label").agg(F.count(F.lit(1)).alias("w"))
    return grouped.withColumn("pid", F.xxhash64("features", "label"))


def _block_sums(n_blocks: int):
    def fn(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["pid", "label", "dsum", "wsum"])
        xa = np.stack(left["features"].to_numpy())
        xb = np.stack(right["features"].to_numpy())
        d = np.sqrt(np.maximum(((xa[:, None, :] - xb[None, :, :]) ** 2).sum(axis=2), 0.0))
        wb = right["w"].to_numpy(dtype=float)
        lb = right["label"].to_numpy()
        out = []
        for lab in np.unique(lb):
            m = lb == lab
            out.append(pd.DataFrame({
                "pid": left["pid"].to_numpy(),
                "label": int(lab),
                "dsum": (d[:, m] * wb[m]).sum(axis=1),
                "wsum": float(wb[m].sum()),
            }))
        return pd.concat(out, ignore_index=True)

    return fn


def _silhouette_from_sums(points: DataFrame, sums: DataFrame) -> DataFrame:
    """Per weighted point: a, b and s from per-(point, cluster) distance sums."""
    per = sums.groupBy("pid", "label").agg(F.sum("dsum").alias("dsum"), F.sum("wsum").alias("wsum"))
    own = points.select("pid", F.col("label").alias("own"), "w")
    j = per.join(own, "pid")
    # own cluster: the point's own copies are at distance 0 and do not count
    a_part = F.when(F.col("label") == F.col("own"),
                    F.struct(F.col("dsum").alias("d"), (F.col("wsum") - 1).alias("c")))
    b_part = F.when(F.col("label") != F.col("own"), F.col("dsum") / F.col("wsum"))
    agg = j.groupBy("pid", "w").agg(F.max(a_part).alias("a"), F.min(b_part).alias("b"))
    a = F.when(F.col("a.c") > 0, F.col("a.d") / F.col("a.c"))
    s = (
        F.when(a.isNull() | F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest(a, F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    return agg.select("pid", "w", s.alias("s"))


def silhouette_exact(points: DataFrame) -> DataFrame:
    """``n_points, n_clusters, silhouette`` over all pairs of labelled points."""
    spark = points.sparkSession
    wp = _weighted_points(points)
    summary = labelled(points).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).first()
    n_pts, k = summary["n"], summary["k"]
    if k < 2 or k > n_pts - 1:
        return spark.createDataFrame([(n_pts, k, None)], "n_points BIGINT, n_clusters INT, silhouette DOUBLE")
    n_distinct = wp.count()
    n_blocks = max(1, math.ceil(n_distinct / BLOCK_ROWS))
    blocked = wp.withColumn("blk", F.pmod(F.col("pid"), F.lit(n_blocks)))
    others = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    # each point appears once as the row side of its block's pairs and once as the column side
    rows_side = blocked.select(F.col("blk").alias("a"), F.explode(others).alias("b"),
                               F.lit(0).alias("side"), "pid", "features", "label", "w")
    cols_side = blocked.select(F.explode(others).alias("a"), F.col("blk").alias("b"),
                               F.lit(1).alias("side"), "pid", "features", "label", "w")
    sums = rows_side.unionByName(cols_side).groupBy("a", "b").applyInPandas(_block_sums(n_blocks), _SUMS_SCHEMA)
    per_point = _silhouette_from_sums(wp, sums)
    res = per_point.agg((F.sum(F.col("s") * F.col("w")) / F.sum("w")).alias("silhouette"))
    return res.select(F.lit(n_pts).cast("bigint").alias("n_points"), F.lit(k).cast("int").alias("n_clusters"),
                      "silhouette")


def silhouette_estimate(points: DataFrame, n_anchors: int = ANCHORS, seed: int = 42) -> DataFrame:
    """Silhouette averaged over a uniform sample of anchor points; a and b exact per anchor.

    Anchors are the ``n_anchors`` labelled points with the smallest seeded
    hash (a uniform sample without replacement); with fewer labelled points
    all of them are anchors and the result is exact.  The anchor table has a
    fixed size bound, so it is broadcast against all points.
    """
    spark = points.sparkSession
    lab = labelled(points).withColumn("pid", F.monotonically_increasing_id())
    summary = lab.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).first()
    k = summary["k"]
    if k < 2:
        return spark.createDataFrame([(0, k, None)], "n_sampled BIGINT, n_clusters INT, silhouette DOUBLE")
    anchors = lab.orderBy(F.xxhash64("cell_id", F.lit(seed))).limit(n_anchors).select(
        F.col("pid").alias("apid"), F.col("features").alias("af"), F.col("label").alias("alabel")
    )
    anchor_rows = anchors.collect()
    af = np.array([r["af"] for r in anchor_rows], dtype=float)
    aid = np.array([r["apid"] for r in anchor_rows], dtype=np.int64)
    alabel = np.array([r["alabel"] for r in anchor_rows], dtype=np.int64)
    bc = spark.sparkContext.broadcast((af, aid, alabel))
    schema = "apid BIGINT, alabel INT, label INT, dsum DOUBLE, wsum DOUBLE"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a_f, a_id, a_lab = bc.value
        acc: dict = {}
        for b in (batch.iloc[at : at + ANCHOR_ROWS] for batch in batches for at in range(0, len(batch), ANCHOR_ROWS)):
            x = np.stack(b["features"].to_numpy())
            lb = b["label"].to_numpy()
            d = np.sqrt(((a_f[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
            for lab_v in np.unique(lb):
                m = lb == lab_v
                ds = d[:, m].sum(axis=1)
                prev = acc.get(int(lab_v))
                acc[int(lab_v)] = (ds if prev is None else prev[0] + ds, (0 if prev is None else prev[1]) + m.sum())
        for lab_v, (ds, cnt) in acc.items():
            yield pd.DataFrame({"apid": a_id, "alabel": a_lab, "label": lab_v, "dsum": ds,
                                "wsum": float(cnt)})

    sums = lab.select("features", "label").mapInPandas(partial, schema)
    per = sums.groupBy("apid", "alabel", "label").agg(F.sum("dsum").alias("dsum"), F.sum("wsum").alias("wsum"))
    a_part = F.when(F.col("label") == F.col("alabel"),
                    F.struct(F.col("dsum").alias("d"), (F.col("wsum") - 1).alias("c")))
    b_part = F.when(F.col("label") != F.col("alabel"), F.col("dsum") / F.col("wsum"))
    agg = per.groupBy("apid").agg(F.max(a_part).alias("a"), F.min(b_part).alias("b"))
    a = F.when(F.col("a.c") > 0, F.col("a.d") / F.col("a.c"))
    s = (
        F.when(a.isNull() | F.col("b").isNull(), F.lit(0.0))
        .when(F.greatest(a, F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    res = agg.agg(F.count(F.lit(1)).alias("n_sampled"), F.avg(s).alias("silhouette"))
    return res.select("n_sampled", F.lit(k).cast("int").alias("n_clusters"), "silhouette")


def metric_bundle(points: DataFrame, with_note: bool = True) -> DataFrame:
    """All metrics of one clustering in one row, with the guard notes.

    ``n_clusters < 2`` or ``>= n_all - 1``: note 'insufficient_clusters'; fewer
    than two labelled points: 'insufficient_labeled_samples'.  With
    ``with_note=False`` the guards give null metrics instead.
    """
    spark = points.sparkSession
    s = points.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_distinct(F.when(F.col("label") != -1, F.col("label"))).alias("k"),
        F.count_if(F.col("label") == -1).alias("noise"),
        F.count_if(F.col("label") >= 0).alias("n_lab"),
    ).first()
    schema = ("n_clusters INT, n_noise_points INT, silhouette DOUBLE, davies_bouldin DOUBLE, "
              "calinski_harabasz DOUBLE, note STRING")
    k, n_all, noise, n_lab = s["k"], s["n_all"], s["noise"], s["n_lab"]
    if k < 2 or k >= n_all - 1:
        return spark.createDataFrame([(k, None, None, None, None, "insufficient_clusters" if with_note else None)],
                                     schema)
    if n_lab < 2:
        return spark.createDataFrame([(k, None, None, None, None,
                                       "insufficient_labeled_samples" if with_note else None)], schema)
    sil = silhouette_exact(points).first()["silhouette"]
    dbi = davies_bouldin(points).first()["davies_bouldin"]
    chi = calinski_harabasz(points).first()["calinski_harabasz"]
    return spark.createDataFrame([(k, noise, sil, dbi, chi, None)], schema)


def _c2(c):
    return c * (c - 1) / 2.0


def adjusted_rand(a: DataFrame, b: DataFrame) -> DataFrame:
    """``n_cells, ari`` of two labellings ``(cell_id, label)`` matched by cell id.

    Negative labels are one label (-1).  Different cell counts give 0.0; a
    zero denominator gives 1.0.
    """
    spark = a.sparkSession
    norm = lambda df, name: df.select("cell_id", F.when(F.col("label") < 0, F.lit(-1)).otherwise(F.col("label")).alias(name))
    na, nb = a.count(), b.count()
    if na != nb:
        return spark.createDataFrame([(na, 0.0)], "n_cells BIGINT, ari DOUBLE")
    pairs = norm(a, "la").join(norm(b, "lb"), "cell_id")
    cont = pairs.groupBy("la", "lb").agg(F.count(F.lit(1)).cast("double").alias("nij"))
    c2 = lambda c: c * (c - 1) / 2.0
    sums = cont.agg(F.sum(c2(F.col("nij"))).alias("sij"), F.sum("nij").alias("n")).first()
    sa = cont.groupBy("la").agg(F.sum("nij").alias("ai")).agg(F.sum(c2(F.col("ai"))).alias("s")).first()["s"]
    sb = cont.groupBy("lb").agg(F.sum("nij").alias("bj")).agg(F.sum(c2(F.col("bj"))).alias("s")).first()["s"]
    n = sums["n"] or 0.0
    sij = sums["sij"] or 0.0
    sa = sa or 0.0
    sb = sb or 0.0
    cn = _c2(n)
    expected = sa * sb / cn if cn else 0.0
    denom = (sa + sb) / 2.0 - expected
    ari = 1.0 if denom == 0 else (sij - expected) / denom
    return spark.createDataFrame([(int(na), float(ari))], "n_cells BIGINT, ari DOUBLE")
