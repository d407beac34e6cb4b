"""Streaming ingest of counter snapshot files.

Snapshot files are read as they arrive with an explicit schema.  Each
micro-batch (``foreachBatch``):

1. drops rows already in the readings table.  Repeated deliveries are exact
   copies, so they share ``fetched_at``; the table is partitioned by fetch
   date and the anti-join reads only the partitions the batch touches;
2. drops repeated deliveries inside the batch (``dropDuplicates`` on
   ``reading_id``);
3. stores those new rows under the batch id (``<table>_batches/<id>``), then
   appends them and folds them into the
   per-counter latest table, written as a new version per batch id.

A replay of a batch after a failure reuses its stored rows: the append adds
only what is still missing and the latest version of that batch id is
rebuilt from the same rows and the previous version, so it comes out the
same.  Stored batches and latest versions count once a commit record stands in their
folder, whether or not the file system's own success markers are on.  The checkpoint records which files were consumed, so a restart
continues where the last run stopped, without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.operators.counters import LATEST_SCHEMA, latest_per_counter, merge_latest
from veloplan.sources.counters import READING_COLUMNS, READINGS_SCHEMA

PARTITION = "fetch_date"
#: Name of the commit record in a folder.
COMMITTED = "_COMMITTED"


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _commit(spark: SparkSession, folder: str) -> None:
    """Record that everything in the folder is written."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMMITTED}")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def _has_rows(spark: SparkSession, table_dir: str) -> bool:
    """The readings table holds a partition, be it of a batch that was cut off."""
    if not _table_exists(spark, table_dir):
        return False
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return any(status.getPath().getName().startswith(f"{PARTITION}=") for status in found)


def _table(spark: SparkSession, table_dir: str) -> DataFrame:
    columns = [f for f in READINGS_SCHEMA.fields if f.name in READING_COLUMNS]
    return spark.read.schema(T.StructType([*columns, T.StructField(PARTITION, T.DateType())])).parquet(table_dir)


def _latest_versions(spark: SparkSession, latest_dir: str) -> list[int]:
    if not _table_exists(spark, latest_dir):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(latest_dir)
    out = []
    for st in p.getFileSystem(conf).listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and _table_exists(spark, f"{latest_dir}/{name}/{COMMITTED}"):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, latest_dir: str) -> DataFrame:
    """The newest complete version of the per-counter latest table."""
    versions = _latest_versions(spark, latest_dir)
    if not versions:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return spark.read.schema(T._parse_datatype_string(LATEST_SCHEMA)).parquet(f"{latest_dir}/v={versions[-1]}")


def _new_rows(spark: SparkSession, rows: DataFrame, table_dir: str) -> DataFrame:
    """Rows whose reading id is not yet in the readings table (only touched partitions are read)."""
    if not _has_rows(spark, table_dir):
        return rows
    dates = [r[0] for r in rows.select(PARTITION).distinct().collect()]
    existing = _table(spark, table_dir).where(F.col(PARTITION).isin(dates)).select("reading_id")
    return rows.join(existing, "reading_id", "left_anti")


def _first_delivered(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """One row of each reading of a batch that is not yet in the readings table.

    Rows are dealt out by id first, so that they are sorted once, in many tasks, however few files they came in.
    """
    rows = batch.select(*READING_COLUMNS, F.to_date("fetched_at").alias(PARTITION)).repartition("reading_id")
    return _new_rows(spark, rows, table_dir).dropDuplicates(["reading_id"])


def _process_batch(table_dir: str, latest_dir: str | None):
    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage = f"{table_dir}_batches/{batch_id}"
        if not _table_exists(spark, f"{stage}/{COMMITTED}"):
            _first_delivered(spark, batch, table_dir).write.mode("overwrite").parquet(stage)
            _commit(spark, stage)
            new = missing = spark.read.parquet(stage)
        else:  # a replay after a partial run appends only what is still missing
            new = spark.read.parquet(stage)
            missing = _new_rows(spark, new, table_dir)
        # the rows of a date meet in few tasks, so that a batch adds few files to each partition
        missing.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(table_dir)
        if latest_dir is not None:
            versions = [v for v in _latest_versions(spark, latest_dir) if v < batch_id]
            update = latest_per_counter(new.drop(PARTITION))
            if versions:
                update = merge_latest(spark.read.parquet(f"{latest_dir}/v={versions[-1]}"), update)
            update.write.mode("overwrite").parquet(f"{latest_dir}/v={batch_id}")
            _commit(spark, f"{latest_dir}/v={batch_id}")

    return fn


def ingest_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  latest_dir: str | None = None, files_per_batch: int = 5, fmt: str = "parquet") -> None:
    """Consume every snapshot file now in ``source_dir`` and stop (``availableNow``).

    Run it again later (or on a schedule) to pick up new files; the
    checkpoint makes each run continue where the previous one stopped.
    """
    stream = (
        spark.readStream.schema(READINGS_SCHEMA).format(fmt)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_process_batch(table_dir, latest_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_readings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    if not _has_rows(spark, table_dir):
        return spark.createDataFrame([], T.StructType([f for f in READINGS_SCHEMA.fields if f.name != "remarks"]))
    return _table(spark, table_dir).select(*READING_COLUMNS)
