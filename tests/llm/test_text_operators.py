"""Operators on texts against brute force, on small made-up rows with nulls, copies and empty texts."""

import itertools
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from veloplan.llm import jaccard
from veloplan.llm.decontaminate import benchmark_leaks
from veloplan.llm.jaccard import near_duplicates
from veloplan.llm.language import fit_languages, predict_languages
from veloplan.llm.licenses import NOTICES, license_notices, notices
from veloplan.llm.lines import drop_boilerplate
from veloplan.llm.packing import default_ranks, encoder, load_ranks, pack_documents, plan_sequences
from veloplan.llm.toxicity import fit_toxicity, toxicity_scores
from veloplan.operators import components
from veloplan.operators.components import connected_components

SCHEMA = "doc_id long, text string, id string, n int"  # the last two clash with names used inside


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicates_match_brute_force(spark):
    base, texts = words(1, 120), [None, "", " \n\t", "one two", "One  TWO", "one two three"]
    for k in range(60):  # near copies of one text, with more and more edits
        copy = list(base)
        for j in range(k % 6):
            copy[(7 * k + 31 * j) % 120] = f"edit{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(s, 40)) for s in range(2, 12)] + [" ".join(words(2, 40)), "x " * 3000]
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in root:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in range(len(texts))}


def test_crowd_of_copies_without_a_common_hub(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP", 4)  # so that few copies are a crowd
    monkeypatch.setattr(jaccard, "PAIRS_PER_CLASS", 1)
    rng, base, texts = random.Random(8), words(3, 100), []
    for _ in range(120):
        copy = list(base)
        for _ in range(3):
            copy[rng.randrange(100)] = f"w{rng.randrange(5000)}"
        texts.append(copy)
    sets = [{tuple(w[i : i + 5]) for i in range(96)} for w in texts]
    links = [(a, b) for a, b in itertools.combinations(range(120), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = list(range(120))
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = dict(near_duplicates(frame(spark, [" ".join(w) for w in texts])).select("doc_id", "component_id").collect())
    assert 1 < len(set(root)) < 120 and found == dict(enumerate(root))


def test_near_copies_meet_once(spark, monkeypatch):
    met, meetings = [], jaccard._meetings
    monkeypatch.setattr(jaccard, "_meetings", lambda postings, percent: met.append(meetings(postings, percent)) or met[-1])
    rng, base, texts = random.Random(5), words(4, 150), []
    for _ in range(60):  # all of them have most rare n-grams in common
        copy = list(base)
        for _ in range(3):
            copy[rng.randrange(150)] = f"w{rng.randrange(5000)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(jaccard, "PAIRS_PER_CLASS", 10**6)  # so that all pairs are compared at once
    near_duplicates(frame(spark, texts)).count()
    rows, pairs = met[0].count(), met[0].distinct().count()
    assert 1000 < pairs <= 60 * 59 / 2 and rows < 1.1 * pairs


def test_each_turn_deals_other_groups(spark):
    grams = list(range(20))
    classes = spark.createDataFrame([(k, 20, 6, [3, 3, 3, 3, 2, 2, 2, 2], grams) for k in range(64)], "class long, n int, prefix int, spread array<int>, gram array<long>")
    postings = jaccard._postings(classes, 75).withColumn("root", F.col("class"))
    tokens = postings.groupBy("token").agg(F.count("*").alias("held"))
    one, other = ({(r.a, r.b) for r in jaccard._chance_links(postings, tokens, classes, 8, turn, 75).collect()} for turn in (1, 2))
    assert one and other and len(one & other) < len(one) / 2


def test_hashing_a_batch_takes_little_memory():
    texts = [" ".join(f"w{k * j % 5000}" for j in range(350)) for k in range(4000)]
    batch = pa.record_batch({"id": range(4000), "text": texts})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in jaccard._profile("id", "text", 5)([batch])) == 4000
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_near_duplicates_of_nothing_and_null_ids(spark):
    assert near_duplicates(frame(spark, ["a b"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(rows).collect()) == [(0, 0), (3, 3), (3, 3)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 10 for k in range(10, 31)} | {k: 100 for k in range(100, 150)}


def test_links_of_many_tasks_need_one_step(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "_star", lambda links, large, star=components._star: steps.append(large) or star(links, large))
    chain = spark.range(0, 300, numPartitions=30).selectExpr("id a", "id + 1 b").repartition(30)
    assert {r.root for r in connected_components(chain).collect()} == {0}
    assert steps == [True, False]


def test_leaks_are_found_and_clean_texts_left(spark):
    items = [" ".join(words(900 + k, 40)) for k in range(30)]
    texts = [" ".join(words(k, 300)) for k in range(20)] + [None, "", items[3], " ".join(words(50, 100)) + " " + items[7] + " " + " ".join(words(51, 500))]
    texts.append(" ".join(items[5].split()[:20]))  # half an item without its answer
    bench = spark.createDataFrame([*enumerate(items), (77, None), (None, "a b c"), (78, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(frame(spark, texts), bench).collect()}
    assert found == {(22, 3), (23, 7)}
    assert benchmark_leaks(frame(spark, texts), bench.limit(0)).count() == 0
    assert benchmark_leaks(frame(spark, texts).limit(0), bench).count() == 0


def test_long_items_are_found_at_any_place(spark):
    items = {n: " ".join(words(90000 + n, n)) for n in (30, 64, 65, 160, 300, 1000)}
    places = [(n, at) for n in items for at in (0, 33, 64, 100, 127, 290, 700)]
    texts = [" ".join([*words(n + at, at), items[n], *words(n + at + 1, 400)]) for n, at in places]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = benchmark_leaks(frame(spark, [*texts, " ".join(words(3, 3000))]), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, n) for k, (n, _) in enumerate(places)}
    assert all(r.question_share == r.answer_share == 1 for r in found)


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(k, f"menu\nline {k}\n\nend {k}", "a") for k in range(20)] + [(k, "copied\ntext", "a") for k in range(20, 40)]
    rows += [(50, "menu\nother", "b"), (51, None, "a"), (52, "menu", None), (53, "menu", "a")]
    cleaned = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(cleaned) == len(rows)
    assert cleaned[3] == "line 3\n\nend 3" and cleaned[25] == "copied\ntext"
    assert cleaned[50] == "menu\nother" and cleaned[51] is None and cleaned[52] == "menu" and cleaned[53] == "menu"


def test_near_copies_of_a_page_count_as_one(spark):
    page = [" ".join(words(k, 12)) for k in range(10)]
    rows = [(k, "\n".join(["menu of the site", *(" ".join(words(100 * k + j, 12)) for j in range(8))]), "a") for k in range(160)]
    for k in range(160, 200):  # one line of each copy is edited
        copy = list(page)
        copy[k % 10] = copy[k % 10].replace(" ", f" edit{k} ", 1)
        rows.append((k, "\n".join(copy), "a"))
    cleaned = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(cleaned[k] == text for k, text, _ in rows[160:])
    assert all(cleaned[k] == text.split("\n", 1)[1] for k, text, _ in rows[:160])


def test_lines_of_a_part_of_a_site_are_boilerplate(spark):
    rows = [(k, "\n".join([*(["footer of the shop"] if k % 33 == 0 else []), *(" ".join(words(100 * k + j, 12)) for j in range(4))]), "a") for k in range(300)]
    cleaned = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in cleaned.where("lines_dropped = 1").collect()} == set(range(0, 300, 33)) and cleaned.where("lines_dropped > 1").count() == 0


def test_packing_places_every_token_once(spark):
    ranks = load_ranks(default_ranks())
    texts = [" ".join(words(k, 1 + 17 * k % 90)) for k in range(60)] + [None, "", " ".join(words(5, 700)), "same", "same", "end<|endoftext|>"]
    rows = pack_documents(frame(spark, texts), ranks, capacity=128).toPandas()
    encode = encoder(ranks, special=True)
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*encode(texts[doc_id] or ""), 0], "<u4")
        assert pieces.start.tolist() == np.cumsum([0, *pieces.length[:-1]]).tolist() and pieces.length.sum() == len(ids)
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length, strict=True)]
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == np.cumsum([0, *held.length[:-1]]).tolist() and held.length.sum() <= 128
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 128) + 1
    assert pack_documents(frame(spark, texts).limit(0), ranks).count() == 0


def test_two_pieces_replace_the_shortest_for_a_tighter_fit():
    assert plan_sequences({60: 1, 30: 1, 25: 1, 15: 1}, 100) == [(1, [60, 25, 15]), (1, [30])]
    plan = plan_sequences({7: 1000, 5: 400, 3: 10}, 12)
    assert sum(n * len(lengths) for n, lengths in plan) == 1410 and len(plan) < 10


def test_ids_equal_those_of_the_tokenizer_file(spark):
    import os

    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = encoder(load_ranks(default_ranks()), special=True)
    texts = ["It's  a test,\n\n naïve çédille 123.45!!", "ß" * 50, " \t x", "日本語 text 🙂", "one <|endoftext|>  two<|endoftext|>", "a" + " " * 2_000_000 + "b <|endoftext|>"]
    for text in texts:
        assert list(encode(text)) == known.encode(text, add_special_tokens=False).ids
    plain = encoder(load_ranks(default_ranks()))
    assert all(50256 not in plain(text) for text in texts)


def test_notices_are_found_in_any_case_and_place(spark):
    texts = [" ".join(words(k, 50 + k)) + " " + text.upper().replace(" ", "\n") + ". " + " ".join(words(k + 1, 70)) for k, (_, text) in enumerate(NOTICES)]
    found = {(r.doc_id, r.template) for r in license_notices(frame(spark, [*texts, None, "", "MIT License", " ".join(words(8, 900))]), notices(spark)).collect()}
    assert found >= {(k, text) for k, (_, text) in enumerate(NOTICES)} and {d for d, _ in found} == set(range(len(NOTICES)))


def test_similar_notices_are_told_apart(spark):
    gnu = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU {1} for more details."
    two = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    three = "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    known = [
        ({"GPL-2.0-or-later"}, gnu.format("program", "General Public License", 2)),
        ({"GPL-3.0-or-later"}, gnu.format("program", "General Public License", 3)),
        ({"LGPL-2.1-or-later"}, gnu.format("library", "Lesser General Public License", 2.1)),
        ({"LGPL-3.0-or-later"}, gnu.format("program", "Lesser General Public License", 3)),
        ({"AGPL-3.0-or-later"}, gnu.format("program", "Affero General Public License", 3)),
        ({"GPL-2.0"}, "This work is licensed under the GNU General Public License, version 2."),
        ({"BSD-2-Clause"}, two + end),
        ({"BSD-3-Clause"}, two + three + end),
        ({"CC-BY-4.0"}, "Licensed under CC BY 4.0."),
        ({"CC0-1.0"}, "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        ({"GPL-2.0-or-later", "LGPL-3.0-or-later"}, gnu.format("program", "General Public License", 2) + " " + gnu.format("library", "Lesser General Public License", 3)),
    ]
    texts = [" ".join([*words(k, 40 + 9 * k), text, *words(k + 1, 90)]) for k, (_, text) in enumerate(known)]
    found = [set() for _ in known]
    for r in license_notices(frame(spark, texts), notices(spark)).collect():
        found[r.doc_id].add(r.license)
    assert found == [names for names, _ in known]


def test_languages_of_unseen_texts(spark):
    # Invented vocabularies stand for languages.
    stems = {"aa": ["kalo", "mirat", "sonda"], "bb": ["thwun", "greff", "yoltz"]}
    rng = random.Random(4)
    make = lambda lang: " ".join(rng.choice(stems[lang]) + rng.choice(["", "s", "en"]) for _ in range(30))
    labelled = spark.createDataFrame([(make(lang), lang) for lang in ("aa", "bb") for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    found = [(r.lang_pred, r.score) for r in predict_languages(frame(spark, [make("aa"), make("bb"), "miratissimo", None, "", "12 !?"]), model).orderBy("doc_id").collect()]
    assert [p for p, _ in found] == ["aa", "bb", "aa", "und", "und", "und"] and all(0 <= s <= 1 for _, s in found)
    assert predict_languages(frame(spark, ["abc"]), fit_languages(labelled.limit(0))).first().lang_pred == "und"


def test_toxic_marks_are_learned(spark):
    # "zorgh" is a made-up insult.
    def text(k, toxic):
        held = words(k, 80)
        if toxic:
            held[k % 80] = held[(k * 7) % 80] = "zorgh"
        return " ".join(held)

    labelled = spark.createDataFrame([(text(k, k % 3 == 0), int(k % 3 == 0)) for k in range(900)] + [(None, 1), ("a", None)], "text string, toxic int")
    scores = toxicity_scores(frame(spark, [text(k, k % 2) for k in range(1000, 1100)] + [None, ""]), fit_toxicity(labelled)).orderBy("doc_id").collect()
    assert np.mean([r.predicted == k % 2 for k, r in enumerate(scores[:100])]) > 0.95
    assert [r.predicted for r in scores[100:]] == [0, 0] and all(0 <= r.score <= 1 for r in scores)
    assert toxicity_scores(frame(spark, ["a"]), fit_toxicity(labelled.limit(0))).first().predicted == 0


@pytest.mark.parametrize("count", [0, 5])
def test_repeated_rows_do_not_break_boilerplate(spark, count):
    rows = frame(spark, ["a\nb"] * count).withColumn("source", F.lit("s"))
    assert drop_boilerplate(rows).count() == count
