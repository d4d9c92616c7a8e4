"""Layer round trips, overwrite modes, merges, incremental silver and the ingest operators."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from barlake.operators.indicators import add_indicators
from barlake.operators.ingest import feed_sectors, feed_to_raw, flatten_provider_frame, ingest_coverage, latest_deliveries
from barlake.plans.incremental import extend_silver, restate_silver
from barlake.plans.merge import land_raw_batch, upsert_raw_bars
from barlake.plans.silver import silver_rows
from barlake.schema import BRONZE_SCHEMA, FEED_SCHEMA, SECTOR_SCHEMA, SILVER_SCHEMA, UNIVERSE_SCHEMA
from barlake.sources import layers
from barlake.sources.layers import layer_files, read_layer, read_raw, write_layer
from barlake.sources.tables import BarTables
from tests.bars import bronze_frame, plan_text, raw_frame
from tests.reference import data_folder

UTC = timezone.utc


def test_numeric_ticker_stays_a_string(spark, scratch):
    write_layer(bronze_frame(spark, [1.0, 2.0], ticker="007").unionByName(bronze_frame(spark, [3.0], ticker="000075")),
                f"{scratch}/bronze")
    back = read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA)
    assert back.columns == BRONZE_SCHEMA.fieldNames()
    assert sorted({r.ticker for r in back.collect()}) == ["000075", "007"]


def test_one_file_per_ticker(spark, scratch):
    bars = bronze_frame(spark, [1.0] * 30, ticker="A").unionByName(bronze_frame(spark, [2.0] * 30, ticker="B"))
    write_layer(bars.repartition(6), f"{scratch}/layer")
    files = {r.ticker: (r.rows, r.files) for r in layer_files(spark, f"{scratch}/layer", BRONZE_SCHEMA).collect()}
    assert files == {"A": (30, 1), "B": (30, 1)}


def test_overwrite_modes(spark, scratch):
    a = raw_frame(spark, [{"ticker": "A", "Close": 1.0}])
    b = raw_frame(spark, [{"ticker": "B", "Close": 2.0}])
    a2 = raw_frame(spark, [{"ticker": "A", "Close": 3.0}])
    write_layer(a.unionByName(b), f"{scratch}/raw", replace="all")
    land_raw_batch(spark, a2, f"{scratch}/raw")
    assert sorted((r.ticker, r.Close) for r in read_raw(spark, f"{scratch}/raw").collect()) == [("A", 3.0), ("B", 2.0)]
    write_layer(a2, f"{scratch}/raw", replace="all")
    assert [(r.ticker, r.Close) for r in read_raw(spark, f"{scratch}/raw").collect()] == [("A", 3.0)]


def test_partition_filter_reads_selected_folders(spark, scratch):
    write_layer(bronze_frame(spark, [1.0], ticker="A").unionByName(bronze_frame(spark, [2.0], ticker="B")),
                f"{scratch}/bronze")
    one = read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA, tickers=["B"])
    plan = plan_text(one)
    assert "PartitionFilters: [isnotnull(ticker" in plan and "= B)]" in plan
    assert [r.ticker for r in one.collect()] == ["B"]


def test_physical_type_mismatch_fails(spark, scratch):
    spark.createDataFrame([("x", "AAA")], "Close string, ticker string").write.parquet(f"{scratch}/bad")
    try:
        read_raw(spark, f"{scratch}/bad").collect()
        raise AssertionError("expected the read to fail")
    except Exception as err:
        assert "AssertionError" not in type(err).__name__


def test_upsert_replaces_pairs_and_is_idempotent(spark, scratch):
    target = raw_frame(spark, [
        {"ticker": "A", "Date": date(2024, 1, 2), "Close": 1.0},
        {"ticker": "A", "Date": date(2024, 1, 2), "Close": 1.0},
        {"ticker": "A", "Date": date(2024, 1, 3), "Close": 2.0},
        {"ticker": "A ", "Date": date(2024, 1, 3), "Close": 9.0},
    ])
    batch = raw_frame(spark, [{"ticker": "A", "Date": date(2024, 1, 3), "Close": 5.0},
                              {"ticker": "A", "Date": date(2024, 1, 4), "Close": 6.0}])
    write_layer(target, f"{scratch}/raw")
    once = sorted((r.ticker, r.Date.day, r.Close) for r in upsert_raw_bars(spark, batch, f"{scratch}/raw").collect())
    twice = sorted((r.ticker, r.Date.day, r.Close) for r in upsert_raw_bars(spark, batch, f"{scratch}/raw").collect())
    assert once == twice == [("A", 2, 1.0), ("A", 2, 1.0), ("A", 3, 5.0), ("A", 4, 6.0), ("A ", 3, 9.0)]


def _closes(n, seed=1.0):
    return [seed + (i * 7 % 11) * 0.5 for i in range(n)]


def test_extend_silver_equals_full_and_restarts_cleanly(spark, scratch):
    bars = bronze_frame(spark, _closes(120), ticker="A").unionByName(bronze_frame(spark, _closes(80, 3.0), ticker="B"))
    since = date(2024, 3, 15)
    path = f"{scratch}/silver"
    write_layer(silver_rows(bars.where(F.col("Date") < F.lit(since))), path)
    extend_silver(spark, bars, path, since)
    extend_silver(spark, bars, path, since)
    got = sorted(tuple(r) for r in read_layer(spark, path, SILVER_SCHEMA).collect())
    full = sorted(tuple(r) for r in silver_rows(bars).collect())
    assert got == full


def test_restatement_equals_full_recomputation(spark, scratch):
    bars = bronze_frame(spark, _closes(120), ticker="A")
    path = f"{scratch}/silver"
    write_layer(silver_rows(bars), path)
    since = date(2024, 3, 1)
    corrected = bars.withColumn("Close", F.when(F.col("Date") >= F.lit(since), F.col("Close") * 0.98).otherwise(F.col("Close")))
    restate_silver(spark, corrected, path, since)
    got = sorted(tuple(r) for r in read_layer(spark, path, SILVER_SCHEMA).collect())
    assert got == sorted(tuple(r) for r in silver_rows(corrected).collect())


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_latest_delivery_keeps_ties_and_repeats(spark):
    t1, t2 = datetime(2024, 1, 5, tzinfo=UTC), datetime(2024, 1, 12, tzinfo=UTC)
    d = datetime(2024, 1, 3)
    feed = _feed(spark, [
        ("A.AX", d, 1.0, 1.0, 1.0, 1.0, 10, 1, t1),
        ("A.AX", d, 2.0, 2.0, 2.0, 2.0, 10, 2, t2),
        ("A.AX", d, 2.0, 2.0, 2.0, 2.0, 10, 2, t2),
        ("A.AX", d, 2.5, 2.5, 2.5, 2.5, 11, 2, t2),
    ])
    kept = latest_deliveries(feed).collect()
    assert len(kept) == 3 and all(r.run_id == 2 for r in kept)


def test_feed_to_raw_sectors_and_coverage(spark):
    t = datetime(2024, 1, 5, tzinfo=UTC)
    feed = _feed(spark, [
        ("AAA.AX", datetime(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, 10, 1, t),
        ("BBB.AX", datetime(2024, 1, 3), 1.0, 1.0, 1.0, None, 10, 1, t),
        ("OLD.AX", datetime(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, 10, 1, t),
        ("AAA.AX", datetime(2019, 1, 3), 1.0, 1.0, 1.0, 1.0, 10, 1, t),
    ])
    universe = spark.createDataFrame([("AAA.AX", None, None, date(2020, 1, 1)), ("BBB.AX", None, None, date(2020, 1, 1)),
                                      ("ZZZZ.AX", None, None, date(2020, 1, 1))], UNIVERSE_SCHEMA)
    sectors = spark.createDataFrame([("AAA", "Energy"), ("BBB", None)], SECTOR_SCHEMA)
    raw = {r.ticker: r for r in feed_to_raw(feed, universe, sectors, date(2022, 1, 1), date(2027, 1, 1)).collect()}
    assert set(raw) == {"AAA", "BBB"}
    assert raw["AAA"].sector == "Energy" and raw["BBB"].sector == "Unknown" and raw["BBB"].Close is None
    cov = {r.symbol: (r.rows, r.succeeded) for r in ingest_coverage(feed, universe, date(2022, 1, 1), date(2027, 1, 1)).collect()}
    assert cov == {"AAA.AX": (1, True), "BBB.AX": (1, True), "ZZZZ.AX": (0, False)}
    tagged = {r.ticker: r.sector for r in feed_sectors(feed, sectors).collect()}
    assert tagged == {"AAA": "Energy", "BBB": "Unknown", "OLD": "Unknown"}


def test_flatten_two_level_frame(spark):
    # A provider frame whose value columns carry the symbol as a struct field (dots included).
    frame = spark.createDataFrame(
        [(datetime(2024, 1, 3), (1.0,), (2.0,), (0.5,), (1.5,), (100,))],
        "Date timestamp_ntz, Open struct<`A.AX`: double>, High struct<`A.AX`: double>, Low struct<`A.AX`: double>, "
        "Close struct<`A.AX`: double>, Volume struct<`A.AX`: bigint>",
    )
    row = flatten_provider_frame(frame).collect()[0]
    assert (row.symbol, row.Open, row.High, row.Low, row.Close, row.Volume) == ("A.AX", 1.0, 2.0, 0.5, 1.5, 100)
    flat = spark.createDataFrame([("A.AX", datetime(2024, 1, 3), 1.0, 2.0, 0.5, 1.5, 100)],
                                 "symbol string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume bigint")
    assert flatten_provider_frame(flat).collect() == flat.collect()


def test_no_python_udfs_in_silver_plan(spark):
    plan = plan_text(add_indicators(bronze_frame(spark, [1.0, 2.0, 3.0])))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan



def test_silver_job_preview_and_staging_modes(spark, scratch):
    from barlake.plans.silver import silver_job
    from barlake.plans.staging import publish_staging

    bars = bronze_frame(spark, _closes(30), ticker="007").unionByName(bronze_frame(spark, _closes(12), ticker="B"))
    write_layer(bars, f"{scratch}/bronze")
    run = silver_job(spark, f"{scratch}/bronze", f"{scratch}/silver", preview_ticker="007", report_path=f"{scratch}/rep")
    preview = run.preview.orderBy("position").collect()
    assert [r.position for r in preview] == [1, 2, 3, 4, 5]
    assert preview[0].Date == max(r.Date for r in bars.where("ticker = '007'").collect())
    view = publish_staging(spark, f"{scratch}/silver", "stg_test_view")
    table = publish_staging(spark, f"{scratch}/silver", "stg_test_table", as_table=True)
    assert view.columns[:3] == ["ticker", "sector", "trade_date"]
    assert sorted(tuple(r) for r in view.collect()) == sorted(tuple(r) for r in table.collect())
    assert {r.ticker for r in spark.sql("SELECT DISTINCT ticker FROM stg_test_view").collect()} == {"007", "B"}


def test_command_line_chain(spark, scratch):
    from barlake.cli import main
    from tests.reference import data_folder

    folder = data_folder("sf0.001")
    tables = {n: f"{folder}/{n}.parquet" for n in ("bar_feed", "symbol_universe", "sector_map")}
    common = ["--feed", tables["bar_feed"], "--universe", tables["symbol_universe"], "--sectors", tables["sector_map"],
              "--start", "2022-01-01", "--end", "2027-01-01"]
    main(["ingest", *common, "--raw", f"{scratch}/raw", "--reports", f"{scratch}/rep"], spark)
    main(["bronze", "--raw", f"{scratch}/raw", "--bronze", f"{scratch}/bronze", "--as-of", "2027-01-01"], spark)
    main(["silver", "--bronze", f"{scratch}/bronze", "--silver", f"{scratch}/silver", "--preview-ticker", "QZX"], spark)
    main(["staging", "--silver", f"{scratch}/silver", "--name", "stg_cli"], spark)
    assert spark.table("stg_cli").count() == read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA).count()


def test_split_large_tickers_keeps_rows(spark, scratch):
    bars = bronze_frame(spark, [1.0] * 50, ticker="A").unionByName(bronze_frame(spark, [2.0] * 5, ticker="B"))
    write_layer(bars, f"{scratch}/layer", split_large_tickers=True)
    back = read_layer(spark, f"{scratch}/layer", BRONZE_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in bars.collect())


def test_job_reports_equal_standalone_operators(spark, scratch):
    from barlake.operators.clean import enforce_types
    from barlake.operators.dedup import dedup_stats
    from barlake.operators.quality import quality_report
    from barlake.operators.reports import load_profile, sector_summary
    from barlake.plans.bronze import bronze_job, bronze_rows
    from barlake.plans.ingest import ingest_job
    from barlake.sources.tables import BarTables
    from tests.reference import data_folder

    t = BarTables(spark, data_folder("odd"))
    as_of, run_time = date(2027, 1, 1), datetime(2027, 1, 1, tzinfo=UTC)
    ingest = ingest_job(spark, t.feed, t.universe, t.sectors, f"{scratch}/raw", date(2022, 1, 1), as_of,
                        report_path=f"{scratch}/rep")
    expected_cov = ingest_coverage(t.feed, t.universe, date(2022, 1, 1), as_of)
    assert sorted(ingest.coverage.collect()) == sorted(expected_cov.collect())

    run = bronze_job(spark, t.path("raw_bars"), f"{scratch}/bronze", as_of=as_of, ingested_at=run_time,
                     report_path=f"{scratch}/rep2")
    clean = enforce_types(t.raw)

    def same(a, b):
        return sorted(repr(tuple(r)) for r in a.collect()) == sorted(repr(tuple(r)) for r in b.collect())

    assert same(run.quality, quality_report(clean, as_of=as_of))
    assert same(run.load, load_profile(t.raw))
    assert same(run.dedup, dedup_stats(clean))
    assert same(run.sectors, sector_summary(bronze_rows(t.raw, run_time)))


def test_interrupted_upsert_is_completed_by_the_next(spark, scratch):
    from barlake.plans.merge import merge_raw_rows, upsert_raw_bars
    from barlake.schema import RAW_SCHEMA
    from barlake.sources import layers

    raw = BarTables(spark, data_folder("sf0.001")).raw
    path = f"{scratch}/raw"
    write_layer(raw, path)
    batch = raw.limit(3)
    expected = sorted(map(str, merge_raw_rows(raw, batch).collect()))
    touched = [r.ticker for r in batch.select("ticker").distinct().collect()]
    # The state after a stop in the middle of the swap: rows staged and marked, the old folders gone.
    write_layer(merge_raw_rows(layers.read_raw(spark, path), batch), f"{path}.pending/rows")
    layers._mark(spark, path, True)
    write_layer(layers.read_raw(spark, path).where(~F.col("ticker").isin(touched)), f"{scratch}/rest")
    write_layer(layers.read_layer(spark, f"{scratch}/rest", RAW_SCHEMA), path)
    upserted = upsert_raw_bars(spark, batch, path)
    assert sorted(map(str, upserted.where(F.col("ticker").isin(touched)).collect())) == expected


def test_bronze_job_keeps_every_report(spark, scratch):
    from barlake.plans.bronze import bronze_job

    raw = BarTables(spark, data_folder("sf0.001")).raw
    write_layer(raw, f"{scratch}/raw")
    bronze_job(spark, f"{scratch}/raw", f"{scratch}/bronze", report_path=f"{scratch}/reports")
    saved = {name: spark.read.parquet(f"{scratch}/reports/{name}") for name in ("quality", "load", "dedup", "sectors", "files")}
    assert saved["quality"].count() >= 10
    assert saved["load"].first()["rows"] == raw.count()
    assert saved["dedup"].first()["rows_removed"] > 0
    assert saved["files"].where("files != 1").count() == 0


def test_many_ticker_folders_are_listed_by_few_tasks(spark, scratch):
    context, setting = spark.sparkContext, spark.conf.get(layers.LISTING_TASKS)
    few = 4 * context.defaultParallelism
    tickers = spark.range(few + 40).select(F.col("id").cast("string").alias("ticker"))
    write_layer(bronze_frame(spark, [1.0]).drop("ticker").crossJoin(tickers), f"{scratch}/bronze")
    context.setJobGroup("listing", "list the layer")
    bronze = read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA)
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = context.statusTracker().getJobIdsForGroup("listing")
    stages = [s for j in jobs for s in context.statusTracker().getJobInfo(j).stageIds]
    assert stages and max(context.statusTracker().getStageInfo(s).numTasks for s in stages) <= few
    assert bronze.count() == few + 40 and spark.conf.get(layers.LISTING_TASKS) == setting


def test_a_refresh_checks_the_stored_types_of_the_raw_layer_once(spark, monkeypatch):
    from barlake.queries import full_refresh

    checked, check = [], layers._require_stored_types
    monkeypatch.setattr(layers, "_require_stored_types", lambda spark, path, schema: (checked.append(path), check(spark, path, schema)))
    assert full_refresh(spark, data_folder("sf0.001")).count() > 0
    assert len(checked) == 1
