"""Latest reading per counter.

The latest row is the one with the greatest ``ts``, ties broken by the
greatest ``reading_id``; ``max_by`` over that ordering key is a partial
aggregate, so the busiest counter is pre-aggregated map-side and never
funnels its rows into one task.  The distinct reading count is planned by
Spark as a two-level aggregation keyed by (counter, reading).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_SCHEMA = ("counter_id BIGINT, counter_name STRING, latest_ts TIMESTAMP, latest_value BIGINT, "
                 "latest_reading_id BIGINT, n_readings BIGINT")


def latest_per_counter(readings: DataFrame) -> DataFrame:
    key = F.struct("ts", "reading_id")
    row = F.struct("counter_name", "ts", "value", "reading_id")
    return readings.groupBy("counter_id").agg(
        F.max_by(row, key).alias("r"), F.count_distinct("reading_id").alias("n_readings")
    ).select(
        "counter_id",
        F.col("r.counter_name").alias("counter_name"),
        F.col("r.ts").alias("latest_ts"),
        F.col("r.value").alias("latest_value"),
        F.col("r.reading_id").alias("latest_reading_id"),
        "n_readings",
    )


def merge_latest(state: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two latest tables whose readings are disjoint (counts add, latest wins)."""
    both = state.unionByName(update)
    key = F.struct("latest_ts", "latest_reading_id")
    row = F.struct("counter_name", "latest_ts", "latest_value", "latest_reading_id")
    return both.groupBy("counter_id").agg(
        F.max_by(row, key).alias("r"), F.sum("n_readings").alias("n_readings")
    ).select("counter_id", "r.*", F.col("n_readings").cast("bigint"))


# Reference SQL (DuckDB) of latest_per_counter over the table ``counter_readings``.
LATEST_PER_COUNTER_SQL = """
WITH d AS (
    SELECT DISTINCT reading_id, counter_id, counter_name, ts, value FROM counter_readings
), r AS (
    SELECT *,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts DESC, reading_id DESC) AS rn,
           count(*) OVER (PARTITION BY counter_id) AS n
    FROM d
)
SELECT counter_id, counter_name, ts AS latest_ts, value AS latest_value,
       reading_id AS latest_reading_id, n AS n_readings
FROM r WHERE rn = 1
"""


def daily_volume(readings: DataFrame) -> DataFrame:
    """Bicycles per counter and UTC day from de-duplicated, corrected readings.

    Repeated deliveries collapse by key; a later correction (new reading id,
    same counter and ts, later fetch) replaces the earlier value.  Null values
    and sensor faults (-1) are left out.  The per-(counter, ts) step is fine
    grained and the per-(counter, day) sum aggregates map-side, so the busiest
    counter does not land in one task.
    """
    key = F.struct("fetched_at", "reading_id")
    latest = readings.groupBy("counter_id", "ts").agg(F.max_by(F.col("value"), key).alias("value"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86400 * 1000000)).cast("int"))
    return (
        latest.where(F.col("value") >= 0)
        .groupBy("counter_id", day.alias("day"))
        .agg(F.sum("value").alias("bicycles"), F.count(F.lit(1)).alias("n_detections"))
    )


# Reference SQL (DuckDB) of daily_volume over the table ``counter_readings``.
DAILY_VOLUME_SQL = """
WITH d AS (
    SELECT DISTINCT reading_id, counter_id, ts, value, fetched_at FROM counter_readings
), r AS (
    SELECT *, row_number() OVER (PARTITION BY counter_id, ts ORDER BY fetched_at DESC, reading_id DESC) AS rn
    FROM d
)
SELECT counter_id, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(sum(value) AS BIGINT) AS bicycles,
       count(*) AS n_detections
FROM r
WHERE rn = 1 AND value >= 0
GROUP BY 1, 2
"""
