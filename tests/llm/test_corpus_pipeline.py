"""Stages of the corpus pipeline on documents whose ids are null or repeat."""

import random

import corpus_pipeline


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    a, b, c, d, e = (" ".join(words(k, 60)) for k in range(5))
    rows = [(1, a), (1, a), (2, a + " more"), (1, b), (None, b), (None, c), (None, c + " more"), (None, d), (7, e), (8, e), (8, e), (9, None)]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), ""))
    rest = [r for r in found if r[1] not in (c, c + " more")]
    assert len(found) == len(rest) + 1  # one of the two without an id
    assert rest == sorted([(1, a), (1, b), (None, d), (7, e), (9, None)], key=str)


def test_leaks_and_toxic_texts_without_an_id_go(spark, tmp_path):
    # "zorgh" is a made-up insult.
    def text(k, toxic):
        held = words(k, 80)
        if toxic:
            held[k % 80] = held[(k * 7) % 80] = "zorgh"
        return " ".join(held)

    item = " ".join(words(5000, 40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(900)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    clean, leak, toxic = text(2001, False), text(2002, False) + " " + item, text(2003, True)
    docs = spark.createDataFrame([(k, text(k, k % 3 == 0)) for k in range(900)] + [(None, clean), (None, leak), (None, toxic)], "doc_id long, text string")
    assert kept(corpus_pipeline.drop_leaked(spark, docs.where("doc_id is null"), str(tmp_path))) == sorted([(None, clean), (None, toxic)], key=str)
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).where("doc_id is null")
    assert (None, toxic) not in kept(left) and (None, clean) in kept(left)
