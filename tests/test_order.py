import random

import numpy as np
from pyspark.sql import functions as F

from veloplan.operators.order import OrderedValues


def test_percentiles_and_mean_ranks_equal_brute_force(spark):
    rng = random.Random(2)
    values = [rng.choice([1.5, 2.5, rng.gauss(0, 3)]) for _ in range(1200)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 5, "v double").repartition(6)
    ordered = OrderedValues(df, F.col("v"))
    fractions = [0.0, 0.05, 0.1, 0.5, 0.333, 1.0]
    assert np.allclose(ordered.percentiles(fractions), np.quantile(values, fractions), atol=1e-12)
    ranks = dict(ordered.mean_ranks().collect())
    ascending = sorted(values)
    assert len(ranks) == len(set(values))
    for v in set(values):
        first = ascending.index(v)
        assert ranks[v] == first + (ascending.count(v) + 1) / 2


def test_one_value_and_no_rows(spark):
    assert OrderedValues(spark.createDataFrame([(7,), (7,)], "v long"), F.col("v")).percentiles([0.1]) == [7]
    none = OrderedValues(spark.createDataFrame([], "v long"), F.col("v"))
    assert none.percentiles([0.1, 0.2]) == [None, None] and none.mean_ranks().count() == 0
