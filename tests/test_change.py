from veloplan.operators.change import demand_change

SCHEMA = "cell_id STRING, demand_score DOUBLE, demand_priority STRING"


def test_demand_change(spark):
    old = spark.createDataFrame([("a", 0.2, "low"), ("b", 0.5, "medium"), ("c", 0.3, "low")], SCHEMA)
    new = spark.createDataFrame([("a", 0.7, "high"), ("b", 0.5 + 1e-12, "medium"), ("d", 0.1, None)], SCHEMA)
    got = {r["cell_id"]: tuple(r)[1:] for r in demand_change(old, new).collect()}
    assert got == {
        "a": (0.2, 0.7, 0.7 - 0.2, "low", "high"),
        "b": (0.5, 0.5 + 1e-12, 0.0, "medium", "medium"),
        "c": (0.3, None, None, "low", None),
        "d": (None, 0.1, None, None, None),
    }
    back = {r["cell_id"]: r["score_change"] for r in demand_change(new, old).collect()}
    assert back == {k: None if v[2] is None else -v[2] for k, v in got.items()}
