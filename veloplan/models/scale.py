"""Feature standardisation: the common input of every clustering and outlier model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector

from veloplan.operators.features import FEATURE_COLUMNS


def standardize(cells: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """``cell_id, features`` with z-scores (population deviation, divide by n).

    Nulls count as 0; a constant column gives ``x - mean`` (that is, 0).  The
    means and deviations are one aggregation whose 2 x 8 numbers enter the
    projection as literals.
    """
    cols = {c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in cells.columns else F.lit(0.0))
            for c in columns}
    base = cells.select("cell_id", *[v.alias(c) for c, v in cols.items()])
    row = base.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    z = []
    for c in columns:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        sd = row[f"s_{c}"]
        expr = F.col(c) - float(mean)
        if sd is not None and sd > 0:
            expr = expr / float(sd)
        z.append(expr)
    return base.select("cell_id", F.array(*z).alias("features"))


def with_vector(df: DataFrame, array_col: str = "features", vector_col: str = "vec") -> DataFrame:
    """Add an ML vector column next to the array of standardised features."""
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))
