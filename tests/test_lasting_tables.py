"""Daily bars and alert history kept from run to run, and compacted stream outputs.

Small rows with results written by hand. All trades and alerts are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from test_streaming import drop_files, record, stream
from tickwatch.operators import daily_store, history_store, lookups, store
from tickwatch.operators.bars import archive_view
from tickwatch.plans import stores
from tickwatch.schemas import HISTORY_COLUMNS
from tickwatch.sources.runs import finished_runs
from tickwatch.streaming import queries as Q

BARS = "symbol string, trade_date date, open_price decimal(10,2), close_price decimal(10,2), high_price decimal(10,2), " \
       "low_price decimal(10,2), total_volume bigint, trade_count bigint, price_change_pct decimal(6,2), volatility decimal(6,4)"


def bar(symbol, prices, volume, day=1):
    first, last, high, low = map(Decimal, prices)
    return symbol, dt.date(2025, 9, day), first, last, high, low, volume, 1, Decimal(last), Decimal(0)


def table(spark, folder):
    return {(r.symbol, r.trade_date.day): (*(int(p) for p in (r.open_price, r.close_price, r.high_price, r.low_price)),
                                           r.total_volume, r.trade_count, int(r.price_change_pct))
            for r in daily_store.read_daily_bars(spark, folder).collect()}


def test_each_source_counts_once(spark, tmp_path):
    def frame(*rows):
        return spark.createDataFrame(list(rows), BARS)

    folder = str(tmp_path / "bars")
    start = frame(bar("A", (5, 6, 7, 4), 100), bar("B", (1, 1, 1, 1), 10))
    day, night = frame(bar("A", (6, 8, 9, 5), 20)), frame(bar("A", (8, 3, 8, 2), 7), bar("C", (2, 2, 2, 2), 1))
    for _ in range(2):
        daily_store.merge_source(day, folder, "day", start)
        assert table(spark, folder) == {("A", 1): (5, 8, 9, 4, 120, 2, 8), ("B", 1): (1, 1, 1, 1, 10, 1, 1)}
    for increment in (night, day, night):  # repeating an earlier source keeps the order of the sources
        name = "day" if increment is day else "night"
        daily_store.merge_source(increment, folder, name, daily_store.read_daily_bars(spark, folder))
        assert table(spark, folder) == {("A", 1): (5, 3, 9, 2, 127, 3, 3), ("B", 1): (1, 1, 1, 1, 10, 1, 1), ("C", 1): (2, 2, 2, 2, 1, 1, 2)}
    corrected = frame(bar("A", (6, 6, 6, 6), None))  # a volume that isn't known
    daily_store.merge_source(corrected, folder, "day", start)
    assert table(spark, folder)[("A", 1)] == (5, 3, 8, 2, None, 3, 3)


def test_combined_increments_merge_like_single_ones(spark):
    start = spark.createDataFrame([bar("A", (5, 6, 7, 4), 100)], BARS)
    parts = [spark.createDataFrame([bar("A", (i, i + 1, i + 2, i), 10 * i), bar("B", (i, i, i, i), i, day=i)], BARS) for i in (3, 9, 6)]
    one_by_one = start
    for part in parts:
        one_by_one = store.merge_daily_bars(one_by_one, part)
    at_once = store.merge_daily_bars(start, daily_store.combine_increments(parts))
    assert sorted(at_once.collect()) == sorted(one_by_one.collect())


def test_history_takes_each_alert_once(spark, tmp_path):
    at = dt.datetime(2025, 9, 1, 10)
    fields = "alert_id string, symbol string, alert_type string, severity string, price double, volume bigint, threshold_value double, " \
             "detected_at timestamp, description string, metadata string, n int"

    def alerts(*rows):
        return spark.createDataFrame([(i, symbol, kind, "high", 1.005, 5, None, at, None, "{}", n) for i, symbol, kind, n in rows], fields)

    kept = store.history_rows(alerts(("old", "A", "x", 0)), at).select(*HISTORY_COLUMNS)
    folder = str(tmp_path / "history")

    def append(rows):
        return [(r.alert_id, r.symbol) for r in history_store.append_alerts(rows, folder, kept, at, F.col("n")).orderBy("alert_id").collect()]

    first = alerts(("old", "B", "x", 1), ("new", "late", "x", 3), ("new", "first", "x", 2), ("bad", "A", None, 4))
    assert append(first) == [("new", "first")]
    assert append(first) == []
    assert append(alerts(("new", "A", "x", 1), ("next", "A", "x", 5))) == [("next", "A")]
    history = history_store.read_history(spark, folder, kept)
    assert sorted((r.alert_id, r.symbol, r.description) for r in history.collect()) == [("new", "first", ""), ("next", "A", ""), ("old", "A", "")]
    assert len(finished_runs(spark, folder)) == 3


@pytest.mark.parametrize("number", [0, 7, 9, 10, 99, 128, 1909])
def test_pattern_of_later_batches(spark, tmp_path, number):
    ids = [*range(0, 25), 98, 99, 100, 127, 128, 129, 130, 200, 999, 1000, 1908, 1909, 1910, 2000, 12345]
    for i in ids:
        (tmp_path / f"batch_id={i}").mkdir()
        (tmp_path / f"batch_id={i}" / "part.json").write_text(json.dumps({"id": i}))
    later = Q.read_batches(spark, str(tmp_path), schema="id int", fmt="json", after=number)
    assert sorted((r.id, r.batch_id) for r in later.collect()) == [(i, i) for i in ids if i > number]


def test_compacted_archive_reads_alike(spark, tmp_path):
    src, archive, checkpoint = tmp_path / "src", str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    src.mkdir()

    def run():
        Q.run_available(Q.start_archive(stream(spark, str(src)), archive, str(tmp_path / "rejected"), checkpoint))

    def read():
        return sorted((r.trade_id, r.price) for r in Q.read_archive(spark, archive).collect())

    def old_files():
        return [f for f in Q.read_archive(spark, archive).inputFiles() if "batch_id=0/" in f or "batch_id=1/" in f]

    again = record("S", "10:00:30", 0)[:5]  # the first trade, delivered again with another price
    value = json.loads(again[1]) | {"price": 12.0}
    correction = (again[0], json.dumps(value).encode(), "trades", 0, 9, dt.datetime(2025, 1, 2, 13), 0)
    drop_files(spark, str(src), [[record("S", "10:00:10", 0), record("S", "10:00:20", 1)], [correction], [record("T", "10:01:00", 2)]])
    run()
    expected = [("S_0", 12.0), ("S_1", 10.0), ("T_2", 10.0)]
    assert read() == expected and old_files()
    assert Q.compact_archive(spark, archive) == 1
    assert read() == expected and not old_files()
    assert Q.compact_archive(spark, archive) is None  # nothing new but the newest batch
    (src / "later").mkdir()
    drop_files(spark, str(src / "later"), [[record("T", "10:02:00", 3)], [record("S", "10:03:00", 1, price=5.0)[:5] + (dt.datetime(2025, 1, 3), 0)]])
    run()  # the stream goes on beside the snapshot
    expected = [("S_0", 12.0), ("S_1", 5.0), ("T_2", 10.0), ("T_3", 10.0)]
    assert read() == expected
    assert Q.compact_archive(spark, archive) == 3
    assert read() == expected


def test_compacted_live_bars_read_alike(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "bars")
    src.mkdir()
    drop_files(spark, str(src), [[record("S", "10:00:10", 0)], [record("S", "10:00:20", 1)], [record("S", "10:00:30", 2)]])
    Q.run_available(Q.start_live_bars(stream(spark, str(src)), out, str(tmp_path / "checkpoint")))
    before = Q.latest_bars(spark, out).collect()
    assert [r.trade_count for r in before] == [3]
    assert Q.compact_live_bars(spark, out) is not None
    assert Q.latest_bars(spark, out).collect() == before


def test_search_reads_whole_rows_only_for_what_it_found(spark):
    at = dt.datetime(2025, 9, 1)
    rows = [(f"t{i % 40:02d}", "A" if i % 3 else "B", float(i), i, at + dt.timedelta(minutes=i % 7), at + dt.timedelta(days=i // 50), f"name {i}")
            for i in range(120)] + [(None, "A", 1.0, 1, at, at, "none")]
    trades = spark.createDataFrame(rows, "trade_id string, symbol string, price double, volume bigint, timestamp timestamp, ingested_at timestamp, name string")
    for search in ({}, {"symbol": "A", "size": 5}, {"start_time": "2025-09-01 00:03:00", "size": 9}, {"symbol": "none"}):
        found = lookups.search_deliveries(trades, **search)
        assert found.collect() == lookups.search_trades(archive_view(trades), **search).collect()


def test_heavy_dates_are_spread_over_files(spark, tmp_path):
    at = dt.datetime(2025, 9, 1)
    trades = spark.range(60_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("trade_id"), F.lit("A").alias("symbol"), F.lit("A.X").alias("symbol_full"), F.lit("a").alias("name"),
        F.rand(1).alias("price"), F.col("id").alias("volume"), F.lit(0.0).alias("price_change_pct"),
        F.when(F.col("id") < 50, F.lit(at + dt.timedelta(days=1))).otherwise(F.lit(at)).alias("timestamp"),
        F.lit(None).cast("string").alias("anomaly_type"), F.lit(at).alias("ingested_at"))
    trades.write.parquet(str(tmp_path / "trade_ticks.parquet"))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1m")
    try:
        archive = stores.upsert_trades(spark, str(tmp_path))
    finally:
        spark.conf.set(setting, before)
    files = [f.split("event_date=")[1][:10] for f in archive.inputFiles()]
    assert files.count("2025-09-01") > 1 and files.count("2025-09-02") == 1
    assert archive.count() == 60_000
