"""Conversations, token files and vectors against plain Python on small made-up rows."""

import numpy as np

from veloplan.llm.chat import conversation_turns, preference_samples
from veloplan.llm.neighbours import nearest
from veloplan.llm.separators import document_lengths, token_files

PAIRS = "pair long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"


def test_preferences_share_their_longest_prefix(spark):
    # Made-up chat turns.
    a, b, c, d = ("user", "hi"), ("assistant", "yes"), ("assistant", "no"), ("user", None)
    rows = [(0, [a, b], [a, c]), (1, [a, b], [a, b]), (2, [a, b, d], [a]), (3, None, [a]), (4, [d, b], [d, c]), (5, [], None)]
    found = {r.pair: r for r in preference_samples(spark.createDataFrame(rows, PAIRS)).collect()}
    assert {k: r.prompt_turns for k, r in found.items()} == {0: 1, 1: 2, 2: 1, 3: 0, 4: 1, 5: 0}
    assert found[0].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(s) for s in found[0].rejected_completion] == [("<|im_start|>assistant\n", False), ("no<|im_end|>\n", True)]
    assert found[1].chosen_completion == [] and found[3].chosen_completion == [] and found[5].prompt == ""
    assert [s.learn for s in found[2].chosen_completion] == [False, True, False, False]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "b", "y"), (1, 0, "a", "x"), (1, 0, "a", "x"), (1, None, None, None), (None, 0, "a", "x")]
    found = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [(1, [(None, None), ("a", "x"), ("b", "y")])]


def test_documents_across_blocks_of_token_files(spark, tmp_path):
    rng = np.random.default_rng(3)
    expected = set()
    for name, ids in (("a", rng.integers(0, 9, 5000)), ("b", np.full(700, 5)), ("c", np.zeros(3)), ("d", np.zeros(0))):
        ids.astype("<u2").tofile(tmp_path / name)
        start = 0
        for k, end in enumerate([*np.flatnonzero(ids == 0), len(ids)]):
            if end < len(ids) or end > start:
                expected.add((name, k, start, int(end) - start, end < len(ids)))
            start = int(end) + 1
    files = token_files(spark, str(tmp_path))
    found = {(r.path.rsplit("/", 1)[1], *r[1:]) for r in document_lengths(files.union(files), 0, block_bytes=256).collect()}
    assert found == expected


def test_nearest_vectors_recall_and_order(spark):
    rng = np.random.default_rng(5)
    held = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    held[100:160] = held[100]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(held)]
    odd = [(5000, None, "x"), (5001, [0.0] * 16, "x"), (5002, [float("nan")] * 16, "x"), (5003, [None] + [1.0] * 15, "x"), (5004, [1.0], "x"), (None, [1.0] * 16, "x"), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, vector string")
    found = nearest(table, table.where("vec_id % 20 = 0"), top=10).toPandas().sort_values(["query_id", "rank"])
    assert found.groupby("query_id").size().eq(10).all() and found.query_id.nunique() == 150
    hits = 0
    for query, got in found.groupby("query_id"):
        score = held @ held[query]
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:10]) & set(got.vec_id))
        assert np.allclose(score[got.vec_id], got.score) and got.score.is_monotonic_decreasing
    assert hits >= 0.9 * len(found)
    assert found[found.query_id == 100].vec_id.tolist() == list(range(101, 111)) or held[100] @ held[100] < found[found.query_id == 100].score.max()
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0
