"""Physical plans of the hot paths, and results that must not depend on layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import _match_close, normalised, spark_rows
from conftest import data_dir
from tickwatch.operators import bars as B
from tickwatch.operators import features as FT
from tickwatch.operators import rules as R
from tickwatch.operators import store as ST
from tickwatch.plans import models
from tickwatch.sources.tables import read_table
from tickwatch.streaming import queries as Q
from tickwatch.sources import messages as M

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def same_rows(a, b):
    """Equal as multisets, doubles within summation-order rounding."""
    cols, rows_a = spark_rows(a)
    _, rows_b = spark_rows(b)
    na, nb = normalised(cols, rows_a), normalised(cols, rows_b)
    assert not _match_close(list((na - nb).elements()), list((nb - na).elements()))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def trades(spark):
    return read_table(spark, data_dir("sf0.001"), "trade_ticks")


def test_alert_path_is_jvm_only_with_one_shuffle(trades):
    payload = R.alert_payload(R.apply_rules(B.window_bars(trades)))
    text = plan_text(payload)
    assert not any(node in text for node in PYTHON_NODES)
    assert text.count("Exchange hashpartitioning") == 1


def test_bar_scan_reads_only_needed_columns(trades):
    text = plan_text(B.window_bars(trades))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("symbol_full", "name", "price_change_pct", "anomaly_type"):
        assert unused not in read
    assert "IsNotNull(timestamp)" in text


def test_feature_path_is_jvm_only(spark):
    daily = read_table(spark, data_dir("sf0.001"), "daily_bars")
    seqs = FT.sliding_sequences(FT.feature_table(daily))
    text = plan_text(seqs)
    assert not any(node in text for node in PYTHON_NODES)
    assert text.count("Exchange hashpartitioning") == 1


def test_flagged_errors_are_not_computed_again(spark):
    plan = plan_text(models.score_autoencoder(spark, data_dir("sf0.001")))
    assert "Window" not in plan and "FileScan" not in plan


def test_lookback_filter_reaches_the_scan(spark):
    daily = read_table(spark, data_dir("sf0.001"), "daily_bars")
    text = plan_text(FT.history_lookback(daily, dt.date(2025, 9, 12), 30))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThan(trade_date," in text


def test_alert_stream_keeps_one_state_store(spark, tmp_path):
    records = M.read_topic_stream(spark, "files", path=data_dir("sf0.001"),
                                  file_pattern="trade_messages.parquet")
    query = Q.start_trade_alerts(records, str(tmp_path / "topic"), str(tmp_path / "ckpt"))
    Q.run_available(query)
    progress = [p for p in query.recentProgress if p.get("stateOperators")]
    assert progress and all(len(p["stateOperators"]) == 1 for p in progress)


@pytest.mark.parametrize("build", [
    lambda t: B.window_bars(t),
    lambda t: B.daily_bars_from_trades(t),
    lambda t: ST.upsert_trades(t)[0],
])
def test_results_do_not_depend_on_partitioning(trades, build):
    a = build(trades)
    b = build(trades.repartition(13, "price").orderBy(F.rand(3)))
    same_rows(a, b)


def test_upserts_are_idempotent(trades):
    once, _ = ST.upsert_trades(trades)
    twice, _ = ST.upsert_trades(trades, existing=once)
    halves = trades.randomSplit([0.5, 0.5], seed=1)
    first, _ = ST.upsert_trades(halves[0])
    split, _ = ST.upsert_trades(halves[1], existing=first)
    same_rows(once, twice)
    same_rows(once, split)


def test_history_append_twice_appends_nothing(spark):
    root = data_dir("sf0.001")
    decoded = M.parse_alerts(read_table(spark, root, "alert_messages"),
                             keep=["timestamp", "partition", "offset"])
    history = read_table(spark, root, "alert_history")
    new, _ = ST.append_alert_history(decoded, history, created_at=dt.datetime(2025, 1, 1))
    grown = history.unionByName(new)
    again, _ = ST.append_alert_history(decoded, grown, created_at=dt.datetime(2025, 1, 1))
    assert new.count() > 0 and again.count() == 0


def test_sizing_for_input(spark):
    from tickwatch.session import size_for_input

    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.enabled"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        assert size_for_input(spark, 100 * 1024 ** 4, total_cores=8000) == 200_000
        assert size_for_input(spark, 10 * 1024 ** 3, total_cores=64) == 128
        assert spark.conf.get("spark.sql.shuffle.partitions") == "128"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(256 * 1024 ** 2)
        assert size_for_input(spark, 1024, total_cores=4) == 8
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
