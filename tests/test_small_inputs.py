"""Jobs on inputs that are empty, tiny or in another order."""

from pyspark.sql import functions as F

from veloplan.models.hdbscan import hdbscan_cells
from veloplan.models.kmeans import kmeans_cells
from veloplan.plans.counters import prune_counter_columns
from veloplan.session import source_fingerprint


def points(spark, n):
    value = F.rand(7) * 3 + F.col("id") % 4
    return spark.range(n).select(F.concat(F.lit("c"), "id").alias("cell_id"), F.array(*[value + k * F.rand(k) for k in range(8)]).alias("features"))


def test_few_cells_with_repeats_are_noise(spark):
    cells = spark.createDataFrame([("a", [0.0] * 8), ("b", [0.0] * 8), ("c", [1.0] * 8)], "cell_id string, features array<double>")
    assert [(r.label, r.probability) for r in hdbscan_cells(cells, 5).collect()] == [(-1, 0.0)] * 3


def test_kmeans_does_not_depend_on_row_order(spark, tmp_path):
    points(spark, 400).write.parquet(str(tmp_path / "cells"))
    cells = spark.read.parquet(str(tmp_path / "cells"))
    shuffled = cells.repartition(5).orderBy(F.xxhash64("cell_id"))
    first, second = ({r.cell_id: r.label for r in kmeans_cells(c, 4, n_starts=2).collect()} for c in (cells, shuffled))
    pairs = {(label, second[cell]) for cell, label in first.items()}
    assert len(pairs) == 4


def test_empty_counter_table_keeps_no_column(spark, tmp_path, tiny_dir):
    spark.read.parquet(f"{tiny_dir}/counter_readings.parquet").limit(0).write.parquet(str(tmp_path / "none"))
    fill = prune_counter_columns(spark, str(tmp_path / "none"), str(tmp_path / "out"))
    assert not any(r["kept"] for r in fill.collect())


def test_fingerprint_of_an_empty_folder(spark, tmp_path):
    (tmp_path / "layer").mkdir()
    assert source_fingerprint(spark, [str(tmp_path / "layer")]) == ((str(tmp_path / "layer"), 0, 0),)
