"""Physical plan properties that matter at scale: shared scans, pushdown, pruning, no Python."""

import re

from barlake import queries as q
from barlake.operators.clean import enforce_types
from barlake.operators.dedup import keep_best_bar
from barlake.operators.quality import quality_report
from barlake.sources.tables import BarTables
from tests.bars import plan_nodes, plan_text
from tests.reference import data_folder


def test_quality_report_is_one_scan(spark):
    raw = BarTables(spark, data_folder("sf0.01")).raw
    assert plan_nodes(quality_report(enforce_types(raw)), "Scan parquet") == 1


def test_dedup_combines_before_the_shuffle(spark):
    raw = BarTables(spark, data_folder("sf0.01")).raw
    best = keep_best_bar(enforce_types(raw))
    assert "partial_max" in plan_text(best)
    assert plan_nodes(best, "Exchange") == 1


def test_latest_bars_filter_reaches_the_scan(spark):
    plan = plan_text(q.latest_bars(spark, data_folder("sf0.01")))
    assert re.search(r"PartitionFilters: \[isnotnull\(ticker#\d+\), \(ticker#\d+ = QZX\)\]", plan)


def test_check_reads_only_needed_columns(spark):
    plan = plan_text(q.dq_null_close(spark, data_folder("sf0.01")))
    assert "ReadSchema: struct<Close:double>" in plan


def test_feed_range_is_pushed_down(spark):
    plan = plan_text(q.feed_select(spark, data_folder("sf0.01")))
    assert "GreaterThanOrEqual(Date,2022-01-01T00:00)" in plan and "LessThan(Date,2027-01-01T00:00)" in plan


def test_silver_takes_one_scan_and_one_shuffle(spark):
    plan = plan_text(q.staging_projection(spark, data_folder("sf0.01")), "simple")
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning(ticker") == 1
    assert "PythonUDF" not in plan


def test_latest_deliveries_scan_the_feed_once(spark):
    from barlake.operators.ingest import latest_deliveries

    plan = plan_text(latest_deliveries(BarTables(spark, data_folder("sf0.01")).feed), "simple")
    assert plan.count("FileScan parquet") == 1


def test_merges_read_only_touched_ticker_folders(spark, scratch):
    from barlake.plans.merge import merge_raw_rows
    from barlake.sources.layers import read_raw, write_layer

    raw = BarTables(spark, data_folder("sf0.01")).raw
    write_layer(raw, f"{scratch}/raw")
    batch = raw.where("Close > 60")
    plan = plan_text(merge_raw_rows(read_raw(spark, f"{scratch}/raw"), batch), "simple")
    assert "dynamicpruningexpression(ticker" in plan


def test_top_k_limits_groups_before_the_shuffle(spark):
    plan = plan_text(q.volatility_leaders(spark, data_folder("sf0.01")), "simple")
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_latest_bars_per_ticker_reuse_the_indicators_shuffle(spark):
    plan = plan_text(q.latest_bars_per_ticker(spark, data_folder("sf0.01")), "simple")
    assert plan.count("Exchange hashpartitioning(ticker") == 1
