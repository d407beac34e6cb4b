import random

from veloplan.operators.areas import priority_areas


def _areas(cells):
    """Flood fill over a set of (q, r)."""
    left, found = set(cells), []
    while left:
        todo = [left.pop()]
        area = list(todo)
        while todo:
            q, r = todo.pop()
            for step in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)):
                near = (q + step[0], r + step[1])
                if near in left:
                    left.remove(near)
                    todo.append(near)
                    area.append(near)
        found.append(area)
    return found


def _check(spark, high, other=()):
    rows = [(f"r9:{q}:{r}", "high", 0.7 + (q % 5) / 20, q % 3) for q, r in high]
    rows += [(f"r9:{q}:{r}", kind, 0.5, 1) for q, r, kind in other]
    scored = spark.createDataFrame(rows, "cell_id string, demand_priority string, demand_score double, buildings_count long")
    got = {r.area_id: r for r in priority_areas(scored, "high").collect()}
    want = _areas(high)
    assert len(got) == len(want)
    for area in want:
        q, r = min(area)
        row = got[f"r9:{q}:{r}"]
        assert row.n_cells == len(area)
        assert row.buildings_count == sum(c[0] % 3 for c in area)
        assert abs(row.mean_score - sum(0.7 + (c[0] % 5) / 20 for c in area) / len(area)) < 1e-9


def test_scattered_cells_with_negative_coordinates(spark):
    rng = random.Random(3)
    high = {(rng.randint(-12, 12), rng.randint(-12, 12)) for _ in range(250)}
    other = [(q, 40, kind) for q, kind in enumerate(("medium", "low", None, "High"))]
    _check(spark, high, other)


def test_winding_area_is_one(spark):
    lines = {(q, r) for r in range(0, 60, 2) for q in range(60)}
    turns = {(59 if r % 4 == 1 else 0, r) for r in range(1, 59, 2)}
    assert len(_areas(lines | turns)) == 1
    _check(spark, lines | turns)


def test_no_match(spark):
    _check(spark, set(), [(0, 0, "low")])
