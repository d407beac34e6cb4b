import hashlib
import random

import numpy as np
import pytest

from veloplan.llm.prefixes import conversation_trie, find_close

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth long"


def _brute(chats):
    members = {}
    for c, turns in chats:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((c, len(path) == d))
    rows = []
    for node, held in members.items():
        tree = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in tree)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in tree if n)
        ends = ",".join(str(c) for c in sorted(c for c, last in held if last))
        children = sum(len(n) == len(node) + 1 for n in tree)
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        rows.append((min(held)[0], len(node), parent, len(held), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _chats(rng, number):
    # made-up turns, few enough to be shared
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), (None, "é東"), ("user", None), ("assistant", "hello" * 9)]
    chats = [(c, [turns[int(rng.random() ** 3 * 6)] for _ in range(rng.randint(0, 5))]) for c in rng.sample(range(-9, 1000), number)]
    return chats + [(5000 + k, [("user", "same"), ("assistant", "again")]) for k in range(number // 3)] + [(9000, None), (9001, [("user", "x")] * 300)]


@pytest.mark.parametrize("number, shard_turns", [(150, 10), (150, 500_000), (1, 5), (0, 1)])
def test_equals_brute_force_for_any_cut(spark, number, shard_turns):
    chats = _chats(random.Random(number), number)
    df = spark.createDataFrame([(*c, 3) for c in chats] + [(None, [("user", "hi")], 3)], SCHEMA).repartition(3)
    got = sorted(map(tuple, conversation_trie(df, shard_turns).collect()), key=str)
    assert got == _brute(chats)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_find_close():
    rng = random.Random(6)
    for size in (1, 2, 7, 300):
        step, depth, opened, close = [], 0, 0, {}
        stack = []
        while opened < size or depth:
            if opened < size and (depth == 0 or rng.random() < 0.55):
                stack.append(len(step))
                step.append(1)
                depth, opened = depth + 1, opened + 1
            else:
                close[stack.pop()] = len(step)
                step.append(-1)
                depth -= 1
        opens = np.array(sorted(close))
        assert find_close(np.cumsum(step), opens).tolist() == [close[o] for o in opens]
