"""Ready-made corpus jobs over a folder of Parquet tables: ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veloplan.llm.collocations import collocations
from veloplan.llm.decontaminate import benchmark_leaks
from veloplan.llm.jaccard import near_duplicates
from veloplan.llm.language import fit_languages, predict_languages
from veloplan.llm.licenses import license_notices, notices
from veloplan.llm.lines import drop_boilerplate
from veloplan.llm.neighbours import nearest
from veloplan.llm.packing import default_ranks, load_ranks, pack_documents
from veloplan.llm.simhash import simhash_duplicates
from veloplan.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores

#: Labelled texts, about, that a classifier is fitted on.
FIT_ROWS = 8000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_column: str, folds: int) -> Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def _some(rows: DataFrame, id_column: str, about: int) -> DataFrame:
    """About so many rows, chosen by a hash of their id; all if there are fewer."""
    every = rows.count()
    return rows if every <= about else rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(about / every * (1 << 30)))


def learned_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit on labelled documents outside the held-out fifth."""
    known = _table(spark, data_dir, "labels").where(F.col("toxic").isin(0, 1) & (_fold("doc_id", 5) != 0)).select("doc_id", "toxic")
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(_some(known, "doc_id", FIT_ROWS)), "doc_id"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out of the fit."""
    docs = _table(spark, data_dir, "documents")
    scores = toxicity_scores(docs, learned_toxicity(spark, docs, data_dir))
    return scores.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    known = docs.where(F.col("lang").isNotNull() & (_fold("doc_id", 4) != 2))
    chosen = _some(known.select("doc_id", "lang"), "doc_id", FIT_ROWS)
    fitted = fit_languages(known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return predict_languages(docs, fitted).select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its site repeats."""
    return drop_boilerplate(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), load_ranks(default_ranks()))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return license_notices(_table(spark, data_dir, "documents"), notices(spark))


def close_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near copies."""
    return simhash_duplicates(_table(spark, data_dir, "documents"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations(_table(spark, data_dir, "documents"))
