"""Counter-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veloplan.sources.counters import column_fill, read_readings


def prune_counter_columns(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write the readings without all-null columns; return the per-column fill report.

    If no column has a value there is nothing to write, and only the report is made.
    """
    readings = read_readings(spark, source)
    fill = column_fill(readings)
    keep = [r["column_name"] for r in fill.collect() if r["kept"]]
    if keep:
        readings.select(*keep).write.mode("overwrite").parquet(f"{out_dir}/readings")
    return fill
