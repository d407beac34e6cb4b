"""HDBSCAN against a version that follows the definition from the top, on whole distance matrices."""

import numpy as np
import pytest

from veloplan.models import hdbscan


def widest_step(reach, members):
    """Least distance at which the members hang together."""
    dist, left, widest = reach[members[0], members], np.ones(len(members), bool), 0.0
    left[0] = False
    while left.any():
        k = np.argmin(np.where(left, dist, np.inf))
        widest, left[k] = max(widest, dist[k]), False
        dist = np.minimum(dist, reach[members[k], members])
    return widest


def parts_below(reach, members, limit):
    todo, parts = set(members), []
    while todo:
        part = reach_out = {todo.pop()}
        while reach_out:
            reach_out = {j for j in todo if any(reach[i, j] < limit for i in reach_out)}
            todo -= reach_out
            part = part | reach_out
        parts.append(sorted(part))
    return parts


def by_definition(x, m):
    """Set of clusters, each a frozenset of row numbers, and the strength of every row."""
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    core = np.sort(apart, axis=1)[:, m - 1]
    reach = np.maximum(apart, np.maximum(core[:, None], core[None]))
    exits = np.zeros(len(x))

    def best(members, born):
        """Excess of mass of the best choice in a cluster, and that choice."""
        whole, excess = frozenset(members), 0.0
        while True:
            step = widest_step(reach, members)
            density = 1 / max(step, 1e-12)
            parts = parts_below(reach, members, step) if step > 0 else [[i] for i in members]
            large = [part for part in parts if len(part) >= m]
            gone = set(members) - {i for part in large for i in part}
            exits[list(gone)] = density
            excess += len(gone) * (density - born)
            if len(large) == 1:
                members = large[0]
                continue
            excess += sum(len(part) for part in large) * (density - born)
            below = [best(part, density) for part in large]
            if born and (not below or excess >= sum(value for value, _ in below)):
                return excess, [whole]
            return sum(value for value, _ in below), [cluster for _, chosen in below for cluster in chosen]

    clusters = best(list(range(len(x))), 0.0)[1]
    strength = np.zeros(len(x))
    for cluster in clusters:
        rows = list(cluster)
        strength[rows] = exits[rows] / exits[rows].max()
    return set(clusters), strength


@pytest.mark.parametrize(("seed", "m", "block", "edges"), [(1, 5, 1024, 1_000_000), (2, 8, 40, 60)])
def test_clusters_equal_those_of_the_definition(spark, monkeypatch, seed, m, block, edges):
    monkeypatch.setattr(hdbscan, "BLOCK_ROWS", block)
    monkeypatch.setattr(hdbscan, "RANGE_EDGES", edges)
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(centre, width, (25, 2)) for centre, width in [((0, 0), 0.3), ((2, 0), 0.4), ((9, 9), 1.0), ((5, 0), 0.2)]] + [rng.uniform(-3, 12, (20, 2))])
    x = np.vstack([x, np.repeat(x[:1], 3, axis=0), np.repeat([[20.0, 20.0]], m + 2, axis=0), np.repeat(x[30:31], 2, axis=0)])
    rows = [(str(k), row.tolist()) for k, row in enumerate(x)]
    found = hdbscan.hdbscan_cells(spark.createDataFrame(rows, "cell_id string, features array<double>"), m).toPandas()
    clusters, strength = by_definition(x, m)
    assert {frozenset(part.cell_id.astype(int)) for label, part in found.groupby("label") if label >= 0} == clusters and len(clusters) > 2
    assert np.allclose(found.set_index(found.cell_id.astype(int)).probability.sort_index(), strength)


def test_equal_cells_alone_are_noise(spark):
    cells = spark.createDataFrame([(str(k), [1.0, 2.0]) for k in range(9)], "cell_id string, features array<double>")
    assert {(r.label, r.probability) for r in hdbscan.hdbscan_cells(cells, 4).collect()} == {(-1, 0.0)}
