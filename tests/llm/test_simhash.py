import random

import numpy as np
from pyspark.sql import functions as F

from veloplan.llm.simhash import allocate, simhash_duplicates


def _fingerprint(hashes):
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute(spark, rows):
    """Fingerprints from Spark's own XXH64, and components over all pairs."""
    shingles = []
    for i, (_, text) in enumerate(rows):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        shingles += [(i, " ".join(words[k : k + 4])) for k in range(max(len(words) - 3, 1))] if words else []
    hashed = spark.createDataFrame(shingles, "i long, s string").select("i", F.xxhash64("s")).collect()
    hashes = {}
    for i, h in hashed:
        hashes.setdefault(i, []).append(h % (1 << 64))
    prints = [_fingerprint(hashes.get(i, [])) for i in range(len(rows))]
    group = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(g for g, b in zip(group, prints) if (a ^ b).bit_count() <= 4)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    return {(r[0], f"{p:016x}", g) for r, p, g in zip(rows, prints, group)}


def _rows():
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(500)]
    rows = []
    for i in range(12):
        text = rng.choices(vocabulary, k=rng.choice([40, 300, 900]))
        for _ in range(14):
            near = list(text)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            rows.append(" ".join(near).replace("w1", "W1"))
    rows += ["", None, " \n\t ", "one two", "ONE  two", "é x", "a " * 70_000]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows))


def test_equals_brute_force_also_through_centres(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, component_id long").repartition(4)
    want = _brute(spark, rows)
    assert len({w[2] for w in want}) < len(rows)
    assert {tuple(r) for r in simhash_duplicates(docs).collect()} == want
    assert {tuple(r) for r in simhash_duplicates(docs, crowd=10).collect()} == want


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (3, "a b"), (None, "lonely text here now")], "doc_id long, text string")
    rows = simhash_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 3)]
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_limits_add_up_and_are_the_cheapest():
    rng = np.random.default_rng(1)
    for parts in (2, 3, 5):
        costs = rng.random((parts, 4)).cumsum(axis=1).tolist()
        cost, limits = allocate(costs, 5)
        every = [(sum(c[s] for c, s in zip(costs, pick)), pick) for pick in np.ndindex(*[4] * parts) if sum(pick) == 5]
        assert abs(cost - min(every)[0]) < 1e-12 and sum(e + 1 for e in limits) == 5
