"""Ranks and percentiles of whole columns without a task that sees all rows.

Distinct values are counted first, then dealt to ranges in ascending order.  The
number of rows in the ranges before one gives the position of its first value, so
each range is ordered on its own.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veloplan.session import stored


class OrderedValues:
    """Distinct values of a column, counted and dealt to ascending ranges; nulls are left out."""

    def __init__(self, df: DataFrame, value: Column):
        counts = df.select(value.alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
        self._ranges = stored(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "ranges")
        sizes = sorted(self._ranges.groupBy("range").agg(F.sum("n")).collect())
        self._starts = dict(zip((r[0] for r in sizes), accumulate((r[1] for r in sizes), initial=0)))
        self.rows = sum(r[1] for r in sizes)

    def positions(self, ranges: list[int] | None = None) -> DataFrame:
        """``value, n, before``: each value, its rows and the rows of lesser values."""
        rows = self._ranges if ranges is None else self._ranges.where(F.col("range").isin(ranges))
        starts = self._ranges.sparkSession.createDataFrame(list(self._starts.items()), "range int, start bigint")
        within = F.sum("n").over(Window.partitionBy("range").orderBy("value")) - F.col("n")
        return rows.withColumn("within", within).join(F.broadcast(starts), "range").select(
            "value", "n", (F.col("start") + F.col("within")).alias("before"))

    def mean_ranks(self) -> DataFrame:
        """``value, mean_rank``: ranks from 1, equal rows sharing their mean."""
        return self.positions().select("value", (F.col("before") + (F.col("n") + 1) / 2).alias("mean_rank"))

    def percentiles(self, fractions: list[float]) -> list[float | None]:
        """Exact percentiles, interpolated linearly between neighbours; None without rows."""
        if not self.rows:
            return [None] * len(fractions)
        at = [f * (self.rows - 1) for f in fractions]
        wanted = sorted({k for p in at for k in (int(p), min(int(p) + 1, self.rows - 1))})
        holding = [max(r for r, start in self._starts.items() if start <= k) for k in wanted]
        near = self.positions(sorted(set(holding)))
        hit = F.exists(F.array(*map(F.lit, wanted)), lambda k: (k >= F.col("before")) & (k < F.col("before") + F.col("n")))
        found = near.where(hit).collect()
        value = {k: next(v for v, n, before in found if before <= k < before + n) for k in wanted}
        low = [value[int(p)] for p in at]
        high = [value[min(int(p) + 1, self.rows - 1)] for p in at]
        return [a if a == b else (int(p) + 1 - p) * a + (p - int(p)) * b for p, a, b in zip(at, low, high)]
