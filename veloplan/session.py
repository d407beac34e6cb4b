"""Session-level helpers: where jobs may write intermediate tables.

Intermediate tables (normalised layers, stored labels, lineage cuts) go to
the shared folder the cluster names in ``spark.checkpoint.dir``; without it,
to the session's warehouse folder.  Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Shared writable folder of this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/veloplan/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the session's shared folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/veloplan/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (survives executor loss) to keep iterative plans short."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Steps that follow survive the loss of any executor and never repeat the work before them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_REUSE: dict[tuple, str] = {}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def source_fingerprint(spark: SparkSession, paths) -> tuple:
    """(path, total size, latest modification time) of each source; missing ones as None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in sorted(paths):
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((path, None, None))
            continue
        summary = fs.getContentSummary(p)
        latest = max((s.getModificationTime() for s in fs.listStatus(p)), default=0)
        out.append((path, summary.getLength(), latest))
    return tuple(out)


def reuse_output(spark: SparkSession, name: str, fingerprint: tuple, build) -> str:
    """Folder of a job output built once per session and source fingerprint.

    ``build(folder)`` writes the output; a later call with the same sources
    (same paths, sizes and modification times) reuses the folder as long as
    it still exists.
    """
    key = (spark.sparkContext.applicationId, name, fingerprint)
    folder = _REUSE.get(key)
    if folder is not None and path_exists(spark, f"{folder}/_DONE"):
        return folder
    folder = run_dir(spark, name)
    build(folder)
    spark.createDataFrame([("done",)], "status STRING").coalesce(1).write.mode("overwrite").text(f"{folder}/_DONE")
    _REUSE[key] = folder
    return folder


def forget_outputs() -> None:
    """Drop the session's record of reusable outputs (the next job recomputes)."""
    _REUSE.clear()
