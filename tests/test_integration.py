from veloplan import jobs


def test_drop_summary_law(spark, tiny_dir):
    summary = {r["layer"]: r for r in jobs.layer_drop_summary(spark, tiny_dir).collect()}
    ingest = jobs.layer_ingest(spark, tiny_dir).groupBy("layer").count().collect()
    for r in ingest:
        assert summary[r["layer"]]["rows_kept"] == r["count"]
    assert len(summary) == 7


def test_feature_table_one_row_per_cell(spark, tiny_dir):
    grid = jobs.grid_cover(spark, tiny_dir)
    table = jobs.feature_table(spark, tiny_dir)
    assert table.count() == grid.count() == table.select("cell_id").distinct().count()
    for r in table.collect():
        assert all(v is not None for v in r)
    racks = jobs.normalised_layers(spark, tiny_dir, ("bike_racks",))["bike_racks"].count()
    assert table.groupBy().sum("bike_racks_count").first()[0] <= racks


def test_drop_summary_both_ways_agree(spark, tiny_dir):
    from veloplan.operators.normalize import drop_summary

    raw = jobs.raw_layers(spark, tiny_dir)
    direct = {tuple(r) for r in drop_summary(raw).collect()}
    from_tables = {tuple(r) for r in drop_summary(raw, jobs.normalised_layers(spark, tiny_dir)).collect()}
    assert direct == from_tables
