"""Bicycle-counter readings: schema and loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloplan.sources.layers import read_table

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("counter_id", T.LongType()),
        T.StructField("counter_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("snapshot_file", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)
READING_COLUMNS = ("reading_id", "counter_id", "counter_name", "ts", "value", "fetched_at", "snapshot_file")


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, READINGS_SCHEMA, fmt)


def column_fill(df: DataFrame) -> DataFrame:
    """``column_name, non_null, kept`` for every column, from one aggregation pass."""
    spark = df.sparkSession
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return spark.createDataFrame(
        [(c, int(row[c]), int(row[c]) > 0) for c in df.columns], "column_name STRING, non_null BIGINT, kept BOOLEAN"
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """The table without the columns that are null in every row (input order kept)."""
    fill = column_fill(df).collect()
    keep = [r["column_name"] for r in fill if r["kept"]]
    return df.select(*keep)


# Reference SQL (DuckDB) of column_fill over the table ``counter_readings``.
COLUMN_FILL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count({c}) > 0 AS kept FROM counter_readings"
    for c in [f.name for f in READINGS_SCHEMA.fields]
)
