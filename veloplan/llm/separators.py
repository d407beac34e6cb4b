"""Document boundaries of flat token files that have no index.

A flat token file is nothing but little-endian token ids, each document ended by
a separator id.  Files are read in blocks, so one large file spreads over many
tasks; each block reports where its separators stand, and a prefix scan over
these reports joins documents that cross blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloplan.session import stored

#: Bytes of a token file that are searched at a time.
BLOCK_BYTES = 8 << 20
#: Blocks of one file whose reports are scanned together before groups of them are.
SCAN_BLOCKS = 1024


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and size of the files in a folder; their contents are not read."""
    return spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("bytes"))


def _scan(separator: int, width: int, block_bytes: int) -> Callable:
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, size in zip(*(batch.column(c).to_pylist() for c in ("path", "block", "bytes")), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                start = block * block_bytes
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, size - start) // width * width, start), kind)
                ends = np.flatnonzero(ids == separator) + start // width
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block], pa.int64()), pa.array([size // width], pa.int64()), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["path", "block", "tokens", "ends"])

    return run


def document_lengths(files: DataFrame, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Token count of every document in flat token files.

    ``files`` has ``path``, a URI or absolute path that all executors can open, and
    ``bytes``; further columns are ignored.  Ids take ``width`` bytes (2, 4 or 8).  Returns path,
    ``document`` (from 0 in each file), ``start`` (tokens before it in the file), ``tokens``
    (without the separator) and ``closed``: false for tokens after the last separator.

    Two separators in a row enclose a document of no tokens.  Empty files and rows
    without a path or size give nothing; a path listed twice is read once.  Bytes after
    the last whole id are ignored.
    """
    if block_bytes % width:
        raise ValueError("a block must hold whole token ids")
    blocks = (
        files.where("path is not null and bytes > 0").groupBy("path").agg(F.max("bytes").alias("bytes"))
        .select("path", "bytes", F.explode(F.sequence(F.lit(0), ((F.col("bytes") - 1) / block_bytes).cast("long"))).alias("block"))
        .repartition(F.col("path"), F.col("block"))
    )
    found = stored(blocks.mapInArrow(_scan(separator, width, block_bytes), "path string, block long, tokens long, ends array<long>"), "separators")
    found = found.withColumns({"part": F.floor(F.col("block") / SCAN_BLOCKS), "last": F.try_element_at("ends", F.lit(-1))})
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = found.groupBy("path", "part").agg(F.sum(F.size("ends")).alias("n"), F.max("last").alias("part_last"))
    parts = parts.select("path", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.max("part_last").over(before).alias("last_before"))
    inside = Window.partitionBy("path", "part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.withColumns({"n_inside": F.coalesce(F.sum(F.size("ends")).over(inside), F.lit(0)), "last_inside": F.max("last").over(inside)}).join(parts, ["path", "part"])
    scanned = scanned.select("path", "ends", (F.col("n_before") + F.col("n_inside")).alias("first"), (F.coalesce("last_inside", "last_before", F.lit(-1)) + 1).alias("open"))
    closed = scanned.select("path", "first", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    closed = closed.select("path", (F.col("first") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("tokens"), F.lit(True).alias("closed"))
    tails = found.groupBy("path").agg(F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.max("tokens").alias("all"))
    return closed.union(tails.where("all > start").select("path", "document", "start", F.col("all") - F.col("start"), F.lit(False)))
