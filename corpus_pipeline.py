"""From raw documents to training sequences: filter, clean, deduplicate, decontaminate, pack.

Each stage is ``f(spark, docs, data_dir) -> DataFrame`` and works on all documents that
the stage before it kept.  ``data_dir`` has the labels and benchmark items that stages need.

Stages decide about a document by a hash of its id and text, so that ids can be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloplan.llm import jobs
from veloplan.llm.decontaminate import benchmark_leaks
from veloplan.llm.jaccard import near_duplicates
from veloplan.llm.lines import drop_boilerplate
from veloplan.llm.packing import default_ranks, load_ranks, pack_documents
from veloplan.session import stored
from veloplan.llm.toxicity import toxicity_scores


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, never null and equal only for rows of the same id and text."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    keyed = _keyed(docs)
    rejected = toxicity_scores(keyed, jobs.learned_toxicity(spark, docs, data_dir), id_column="row_key").where("predicted = 1").select("row_key")
    return keyed.join(rejected, "row_key", "left_anti").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their site repeats."""
    return drop_boilerplate(docs).drop("lines_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id, and one row of those that repeat id and text."""
    keyed = _keyed(docs)
    groups = stored(near_duplicates(keyed, id_column="row_key"), "groups")
    members = groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("least"), F.min("row_key").alias("a"), F.max("row_key").alias("b")).where("a < b")
    copies = members.join(first, "component_id").where("row_key <> least.row_key").select("row_key").distinct()
    repeated = groups.groupBy("row_key").count().where("count > 1").select("row_key")
    kept = keyed.join(copies.union(repeated), "row_key", "left_anti")
    once = keyed.join(repeated.join(copies, "row_key", "left_anti"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.union(once).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    leaked = benchmark_leaks(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_column="row_key").select("row_key").distinct()
    return keyed.join(leaked, "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document left in training sequences."""
    return pack_documents(docs, load_ranks(default_ranks()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading the result of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
