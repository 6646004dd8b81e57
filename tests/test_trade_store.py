"""The lasting trade store, the case list and the rule figures on small rows with results written by hand.

All trades and alerts here are made up for the tests.
"""

from datetime import date, datetime

from pyspark.sql import functions as F

from tickwatch.operators import lookups, rules, trade_store
from tickwatch.plans import models

TICKS = "trade_id string, symbol string, price double, volume bigint, timestamp timestamp, ingested_at timestamp, " \
        "symbol_full string, name string, price_change_pct double, anomaly_type string"


def tick(trade_id, symbol, price, day, arrived):
    return trade_id, symbol, price, 10, datetime(2025, 9, day, 10), datetime(2025, 9, arrived), None, None, None, None


FEED = [tick("a", "AA", 1.0, 1, 1), tick("b", "BB", 5.0, 1, 1), tick(None, "AA", 9.0, 1, 1),
        tick("c", "AA", 3.0, 1, 3),      # late
        tick("b", "BB", 6.0, 2, 3)]      # corrected: its old day is left without trades


def bars(spark, store):
    return {(r.symbol, r.trade_date.day): (r.low_price, r.high_price, r.total_volume, r.last_arrival.day)
            for r in trade_store.read_daily_bars(spark, store).collect()}


def test_runs_correct_earlier_bars_and_repeat_safely(spark, tmp_path):
    feed, store = spark.createDataFrame(FEED, TICKS), str(tmp_path / "store")
    first, second = feed.where("ingested_at < '2025-09-02'"), feed.where("ingested_at >= '2025-09-02'")
    trade_store.add_trades(first, store, "one")
    assert bars(spark, store) == {("AA", 1): (1.0, 1.0, 10, 1), ("BB", 1): (5.0, 5.0, 10, 1)}
    assert [(r.price, r.reason) for r in trade_store.read_rejected(spark, store, "one").collect()] == [(9.0, "trade_id_null")]
    for _ in range(2):
        trade_store.add_trades(second, store, "two")
        assert bars(spark, store) == {("AA", 1): (1.0, 3.0, 20, 3), ("BB", 2): (6.0, 6.0, 10, 3)}
        assert len(trade_store.finished_runs(spark, store)) == 2
    assert sorted((r.trade_id, r.price) for r in trade_store.read_archive(spark, store).collect()) == [("a", 1.0), ("b", 6.0), ("c", 3.0)]
    whole = str(tmp_path / "whole")
    trade_store.add_trades(feed, whole, "all")
    assert bars(spark, whole) == bars(spark, store)


def test_cases_keep_alerts_without_instrument_or_bar(spark):
    at = datetime(2025, 9, 1, 23, 59)
    alerts = spark.createDataFrame([("AA", "x", at, None), ("AA", "b", at, True), ("AA", "x", at, False), (None, "x", at, True)],
                                   "symbol string, alert_type string, detected_at timestamp, investigated boolean")
    daily = spark.createDataFrame([("AA", date(2025, 8, 25 + i) if i < 7 else date(2025, 9, 1), 100 * (i + 1)) for i in range(8)],
                                  "symbol string, trade_date date, total_volume bigint")
    for c in ("open_price", "close_price", "high_price", "low_price", "trade_count", "price_change_pct", "volatility"):
        daily = daily.withColumn(c, F.lit(2))
    instruments = spark.createDataFrame([("AA", "Alpha", "Tech")], "symbol string, name string, sector string")
    got = {r.symbol: r for r in lookups.alert_case_report(alerts, daily, instruments).collect()}
    a, none = got["AA"], got[None]
    assert (a.name, a.total_volume, a.alerts, a.open_alerts, a.alert_types) == ("Alpha", 800, 3, 2, ["b", "x"])
    assert abs(a.volume_ratio - 800 / 600) < 1e-12
    assert (none.name, none.total_volume, none.volume_ratio, none.alerts, none.open_alerts) == (None, None, None, 1, 0)


def test_rule_figures(spark):
    bars = spark.createDataFrame([(1, True), (1, False), (0, True), (0, False), (None, False)], "x int, anomalous boolean")
    rule = rules.Rule("one", "high", F.col("x") == 1, F.lit(""))
    for r in rules.evaluate_rules(bars, [rule]).collect():
        assert tuple(r)[1:] == (1, 1, 1, 2, 0.6, 0.5, 0.5, 0.5)
    empty = rules.evaluate_rules(bars.limit(0), [rule]).collect()
    assert [tuple(r) for r in empty] == [(n, 0, 0, 0, 0, None, None, None, None) for n in ("one", "any")]


def test_saved_models_are_required(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        models.score_with_saved(spark.createDataFrame([], "symbol string"), "2025-09-01", str(tmp_path / "none"))
