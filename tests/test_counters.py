import datetime as dt
import os
import tempfile

import pytest

from veloplan.operators.counters import latest_per_counter
from veloplan.sources.counters import READINGS_SCHEMA, drop_empty_columns
from veloplan.streaming import counters as counter_stream
from veloplan.streaming.counters import ingest_stream, read_latest, read_readings_table

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def rows():
    out = []
    for i in range(40):
        out.append((i, 1 + i % 3, f"counter {1 + i % 3}", T0 + dt.timedelta(minutes=i), i % 5,
                    T0 + dt.timedelta(minutes=i + 5), f"snap_{i // 10}.json", None))
    # a correction: same counter and ts, new reading id, later fetch
    out.append((100, 1, "counter 1", T0 + dt.timedelta(minutes=39), 9, T0 + dt.timedelta(hours=5), "snap_9.json", None))
    # a late row and a sensor fault
    out.append((101, 2, "counter 2", T0 - dt.timedelta(days=1), -1, T0 + dt.timedelta(days=1), "snap_9.json", None))
    return out


def brute_latest(data):
    best = {}
    ids = {}
    for r in data:
        c = r[1]
        ids.setdefault(c, set()).add(r[0])
        if c not in best or (r[3], r[0]) > (best[c][3], best[c][0]):
            best[c] = r
    return {c: (b[2], b[3], b[4], b[0], len(ids[c])) for c, b in best.items()}


def test_latest_batch_with_copies(spark):
    data = rows() + rows()[:10]  # a snapshot delivered twice
    df = spark.createDataFrame(data, READINGS_SCHEMA)
    got = {r["counter_id"]: (r["counter_name"], r["latest_ts"], r["latest_value"], r["latest_reading_id"],
                             r["n_readings"]) for r in latest_per_counter(df).collect()}
    assert got == brute_latest(rows())


def test_drop_empty_columns(spark):
    df = spark.createDataFrame(rows(), READINGS_SCHEMA)
    assert "remarks" not in drop_empty_columns(df).columns
    assert drop_empty_columns(df).count() == len(rows())


def test_stream_dedupes_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="veloplan-stream-")
    source, table, ckpt, latest = (os.path.join(base, p) for p in ("src", "tbl", "ckpt", "latest"))
    data = rows()
    deliveries = [data[:10], data[10:20], data[:10], data[20:30], data[30:]]  # one delivered twice
    for part in deliveries[:3]:
        spark.createDataFrame(part, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    ingest_stream(spark, source, table, ckpt, latest, files_per_batch=1)
    for part in deliveries[3:]:
        spark.createDataFrame(part, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    ingest_stream(spark, source, table, ckpt, latest, files_per_batch=2)
    got = read_readings_table(spark, table)
    assert got.count() == len(data)
    assert sorted(r["reading_id"] for r in got.collect()) == sorted(r[0] for r in data)
    stream_latest = {r["counter_id"]: (r["counter_name"], r["latest_ts"], r["latest_value"], r["latest_reading_id"],
                                       r["n_readings"]) for r in read_latest(spark, latest).collect()}
    assert stream_latest == brute_latest(data)


def test_batch_adds_few_files_to_a_date(spark):
    base = tempfile.mkdtemp(prefix="veloplan-stream-")
    source, table = os.path.join(base, "src"), os.path.join(base, "tbl")
    first = rows()[0]
    data = [(i, *first[1:]) for i in range(4000)]
    spark.createDataFrame(data, READINGS_SCHEMA).write.parquet(source)
    parts = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each task held much
    try:
        ingest_stream(spark, source, table, os.path.join(base, "ckpt"), files_per_batch=1000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", parts)
    assert read_readings_table(spark, table).count() == len(data)
    assert len([f for f in os.listdir(next(e.path for e in os.scandir(table) if e.is_dir())) if f.endswith(".parquet")]) == 1


def test_batch_is_sorted_once(spark):
    found = counter_stream._first_delivered(spark, spark.createDataFrame(rows() + rows()[:10], READINGS_SCHEMA), os.path.join(tempfile.mkdtemp(prefix="veloplan-stream-"), "tbl"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert sorted(r["reading_id"] for r in found.collect()) == sorted(r[0] for r in rows())


@pytest.mark.parametrize("step", ["store", "append", "latest", "end"])
def test_batch_cut_off_at_any_step(spark, monkeypatch, step):
    """A first batch that stops after a step and runs again, without the file system's success markers."""
    base = tempfile.mkdtemp(prefix="veloplan-stream-")
    table, latest = os.path.join(base, "tbl"), os.path.join(base, "latest")
    data = rows()
    batches = [spark.createDataFrame(part, READINGS_SCHEMA) for part in (data[:25] + data[:5], data[20:])]
    process = counter_stream._process_batch(table, latest)
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(setting, "false")
    try:
        with monkeypatch.context() as patched:
            commit, calls = counter_stream._commit, []

            def stop(*_):
                raise RuntimeError("stopped")

            def cut(session, folder):
                calls.append(folder)
                if step == "store" or (step == "latest" and len(calls) == 2):
                    stop()
                commit(session, folder)

            patched.setattr(counter_stream, "_commit", cut)
            if step == "append":
                patched.setattr(counter_stream, "latest_per_counter", stop)
            if step == "end":
                process(batches[0], 0)
            else:
                with pytest.raises(RuntimeError, match="stopped"):
                    process(batches[0], 0)
        process(batches[0], 0)
        process(batches[1], 1)
    finally:
        conf.unset(setting)
    assert sorted(r["reading_id"] for r in read_readings_table(spark, table).collect()) == sorted(r[0] for r in data)
    got = {r["counter_id"]: (r["counter_name"], r["latest_ts"], r["latest_value"], r["latest_reading_id"],
                             r["n_readings"]) for r in read_latest(spark, latest).collect()}
    assert got == brute_latest(data)
