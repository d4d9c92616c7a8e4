"""Streams over small out-of-order files equal the batch jobs, also after a replay or a restart."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from barlake.operators.clean import enforce_types
from barlake.operators.ingest import feed_to_raw
from barlake.operators.quality import REPORT_COLUMNS, quality_report
from barlake.plans.bronze import bronze_rows
from barlake.plans.silver import silver_rows
from barlake.schema import BRONZE_SCHEMA, FEED_SCHEMA, SECTOR_SCHEMA, SILVER_SCHEMA, UNIVERSE_SCHEMA
from barlake.sources.layers import read_layer, read_raw
from barlake.streaming.bronze_upsert import merge_bars, start_bronze_upsert
from barlake.streaming.common import BUCKETS
from barlake.streaming.feed_ingest import start_feed_ingest
from barlake.streaming.quality_monitor import start_quality_monitor
from barlake.streaming.silver_update import start_silver_update
from tests.bars import bronze_frame, raw_frame

UTC = timezone.utc
RUN = datetime(2027, 1, 1, tzinfo=UTC)


def _as_files(df, path, parts):
    """Newest rows first: later files hold older rows, so the stream sees late arrivals."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)


def _run(query):
    query.awaitTermination(600)
    assert query.exception() is None


def _canon(rows):
    return sorted(tuple(r) for r in rows)


def test_feed_stream_keeps_latest_delivery(spark, scratch):
    days = [datetime(2024, 1, d) for d in range(2, 12)]
    rows = []
    for run, fetched in enumerate([datetime(2024, 1, 13, tzinfo=UTC), datetime(2024, 1, 20, tzinfo=UTC)]):
        for d in days:
            rows.append(("AAA.AX", d, 1.0, 2.0, 0.5, 1.0 + run + d.day / 100, 100 + run, run, fetched))
    rows.append(("AAA.AX", days[0], 9.0, 9.0, 9.0, 9.0, 1, 1, datetime(2024, 1, 20, tzinfo=UTC)))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    universe = spark.createDataFrame([("AAA.AX", None, None, date(2020, 1, 1))], UNIVERSE_SCHEMA)
    sectors = spark.createDataFrame([("AAA", "Energy")], SECTOR_SCHEMA)
    _as_files(feed, f"{scratch}/src", 3)
    for _ in range(2):
        _run(start_feed_ingest(spark, f"{scratch}/src", universe, sectors, f"{scratch}/raw", f"{scratch}/ck",
                               date(2022, 1, 1), date(2027, 1, 1), files_per_batch=1))
    expected = feed_to_raw(feed, universe, sectors, date(2022, 1, 1), date(2027, 1, 1))
    assert _canon(read_raw(spark, f"{scratch}/raw").collect()) == _canon(expected.collect())


def test_bronze_stream_and_replay(spark, scratch):
    raw = raw_frame(spark, [
        {"ticker": t, "Date": date(2024, 1, d), "Close": c, "Volume": v, "High": c + 1, "Low": c - 1}
        for t in ("A", "B") for d in range(1, 8) for c, v in ((10.0 + d, 5), (11.0 + d, 5), (9.0, 7 if d % 2 else None))
    ])
    _as_files(raw, f"{scratch}/src", 4)
    _run(start_bronze_upsert(spark, f"{scratch}/src", f"{scratch}/bronze", f"{scratch}/ck", RUN, files_per_batch=1))
    expected = _canon(bronze_rows(raw, RUN).collect())
    assert _canon(read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA).collect()) == expected
    merge_bars(spark, raw, 99, f"{scratch}/bronze", f"{scratch}/ck/staged", RUN)
    merge_bars(spark, raw, 99, f"{scratch}/bronze", f"{scratch}/ck/staged", RUN)
    assert _canon(read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA).collect()) == expected


def test_quality_stream_equals_batch_report(spark, scratch):
    raw = raw_frame(spark, [
        {"ticker": "A", "Date": date(2024, 1, d % 28 + 1), "Close": None if d % 9 == 0 else 10.0, "Volume": d}
        for d in range(40)
    ])
    _as_files(raw, f"{scratch}/src", 3)
    _run(start_quality_monitor(spark, f"{scratch}/src", f"{scratch}/report", f"{scratch}/ck", date(2027, 1, 1),
                               files_per_batch=1))
    got = _canon(spark.read.parquet(f"{scratch}/report").select(*REPORT_COLUMNS).collect())
    want = _canon(quality_report(enforce_types(raw), as_of=date(2027, 1, 1)).select(*REPORT_COLUMNS).collect())
    assert got == want


def test_silver_stream_with_late_bars(spark, scratch):
    bars = bronze_frame(spark, [10.0 + (i * 5 % 7) for i in range(90)], ticker="A").unionByName(
        bronze_frame(spark, [20.0 + (i * 3 % 5) for i in range(60)], ticker="B"))
    _as_files(bars, f"{scratch}/src", 4)
    _run(start_silver_update(spark, f"{scratch}/src", f"{scratch}/silver", f"{scratch}/ck", files_per_batch=1))
    got = _canon(read_layer(spark, f"{scratch}/silver", SILVER_SCHEMA).collect())
    assert got == _canon(silver_rows(bars).collect())


def test_replays_after_publish_change_nothing(spark, scratch):
    from barlake.streaming.common import stage_and_publish

    raw = raw_frame(spark, [{"ticker": t, "Date": date(2024, 1, d), "Close": 1.0 + d, "Volume": d}
                            for t in ("A", "B") for d in range(1, 6)])
    rows = bronze_rows(raw, RUN)
    for batch_id in (0, 1, 1, 2, 2):
        stage_and_publish(spark, lambda: rows, f"{scratch}/stage", batch_id, f"{scratch}/bronze", BRONZE_SCHEMA)
    assert _canon(read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA).collect()) == _canon(rows.collect())
    assert read_layer(spark, f"{scratch}/stage/slot=0", BRONZE_SCHEMA).count() == 0


def test_several_tasks_publish_a_large_bucket(spark, scratch):
    from barlake.streaming.common import stage_and_publish

    bars = bronze_frame(spark, [1.0 + i for i in range(400)], ticker="A").repartition(8)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        stage_and_publish(spark, lambda: bars, f"{scratch}/stage", 0, f"{scratch}/bronze", BRONZE_SCHEMA)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    layer = read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA)
    assert len(layer.inputFiles()) > 1
    assert _canon(layer.collect()) == _canon(bars.collect())


def test_silver_stream_in_order_then_late_then_replay(spark, scratch):
    from barlake.streaming.silver_update import merge_indicator_rows

    bars = bronze_frame(spark, [10.0 + (i * 5 % 7) for i in range(80)], ticker="A").unionByName(
        bronze_frame(spark, [20.0 + (i * 3 % 5) for i in range(80)], ticker="B"))
    days = sorted({r.Date for r in bars.select("Date").collect()})
    late_day = days[10]
    chunks = [days[20:50], days[50:], [late_day] + days[:10] + days[11:20]]
    stage = f"{scratch}/stage"
    for batch_id, chunk in enumerate([days[:10] + days[11:20]] + chunks[:2]):
        merge_indicator_rows(spark, bars.where(F.col("Date").isin(chunk)), batch_id, f"{scratch}/silver", stage)
    files_in_order = read_layer(spark, f"{scratch}/silver", SILVER_SCHEMA).select(F.input_file_name()).distinct().count()
    assert files_in_order > 2
    merge_indicator_rows(spark, bars.where(F.col("Date") == F.lit(late_day)), 3, f"{scratch}/silver", stage)
    merge_indicator_rows(spark, bars.where(F.col("Date") == F.lit(late_day)), 3, f"{scratch}/silver", stage)
    got = _canon(read_layer(spark, f"{scratch}/silver", SILVER_SCHEMA).collect())
    assert got == _canon(silver_rows(bars).collect())


def test_bronze_stream_appends_new_days_and_rewrites_repeats(spark, scratch):
    raw = raw_frame(spark, [
        {"ticker": t, "Date": date(2024, 1, d), "Close": 1.0 + d + k, "Volume": 10 - k}
        for t in ("A", "B") for d in range(1, 11) for k in (0, 1)
    ])
    first = raw.where(F.col("Date") <= F.lit(date(2024, 1, 5)))
    later = raw.where(F.col("Date") > F.lit(date(2024, 1, 5)))
    stage = f"{scratch}/stage"
    merge_bars(spark, first, 0, f"{scratch}/bronze", stage, RUN)
    merge_bars(spark, later.where(F.col("ticker") == "A"), 1, f"{scratch}/bronze", stage, RUN)
    merge_bars(spark, later.where(F.col("ticker") == "A"), 1, f"{scratch}/bronze", stage, RUN)
    merge_bars(spark, raw.where(F.col("ticker") == "B"), 2, f"{scratch}/bronze", stage, RUN)
    got = _canon(read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA).collect())
    assert got == _canon(bronze_rows(raw, RUN).collect())


def test_feed_merge_replay_keeps_repeats_once(spark, scratch):
    from barlake.streaming.feed_ingest import merge_deliveries

    t1, t2 = datetime(2024, 1, 13, tzinfo=UTC), datetime(2024, 1, 20, tzinfo=UTC)
    d = datetime(2024, 1, 3)
    feed = spark.createDataFrame([
        ("AAA.AX", d, 1.0, 1.0, 1.0, 1.0, 10, 1, t1),
        ("AAA.AX", d, 2.0, 2.0, 2.0, 2.0, 10, 2, t2),
        ("AAA.AX", d, 2.0, 2.0, 2.0, 2.0, 10, 2, t2),
    ], FEED_SCHEMA)
    universe = spark.createDataFrame([("AAA.AX", None, None, date(2020, 1, 1))], UNIVERSE_SCHEMA)
    sectors = spark.createDataFrame([("AAA", "Energy")], SECTOR_SCHEMA)
    args = (universe, sectors, f"{scratch}/raw", f"{scratch}/stage", date(2022, 1, 1), date(2027, 1, 1))
    merge_deliveries(spark, feed.where(F.col("run_id") == 2), 0, *args)
    merge_deliveries(spark, feed.where(F.col("run_id") == 2), 0, *args)
    merge_deliveries(spark, feed.where(F.col("run_id") == 1), 1, *args)
    rows = read_raw(spark, f"{scratch}/raw").collect()
    assert [(r.Close, r.sector) for r in rows] == [(2.0, "Energy"), (2.0, "Energy")]


def test_streamed_bronze_layer_has_few_files_for_many_tickers(spark, scratch):
    raw = raw_frame(spark, [{"ticker": f"T{i}", "Date": date(2024, 1, 2), "Close": 1.0 + i, "Volume": i} for i in range(300)])
    for batch_id in (0, 1):
        merge_bars(spark, raw, batch_id, f"{scratch}/bronze", f"{scratch}/stage", RUN)
    layer = read_layer(spark, f"{scratch}/bronze", BRONZE_SCHEMA)
    assert layer.select(F.input_file_name()).distinct().count() <= BUCKETS
    assert _canon(layer.collect()) == _canon(bronze_rows(raw, RUN).collect())
