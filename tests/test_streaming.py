"""Streams replayed from files: watermark lateness, restarts and batch parity."""

import datetime as dt
import json
import os

from tickwatch.plans import streams
from tickwatch.sources import messages as M
from tickwatch.streaming import queries as Q


def record(symbol: str, clock: str, offset: int, price: float = 10.0, volume: int = 100) -> tuple:
    # Made-up trade message for the test.
    value = json.dumps({"symbol": symbol, "price": price, "volume": volume,
                        "timestamp": f"2025-01-02T{clock}", "trade_id": f"{symbol}_{offset}"})
    return (symbol.encode(), value.encode(), "trades", 0, offset, dt.datetime(2025, 1, 2, 12), 0)


def drop_files(spark, folder, batches):
    """One Parquet file per micro-batch, with increasing modification times."""
    base = 1_700_000_000
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(rows, M.TOPIC_RECORD).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (base + i, base + i))


def stream(spark, folder):
    return M.read_topic_stream(spark, "files", path=folder, max_per_trigger=1,
                               options={"recursiveFileLookup": "true"})


def test_late_trades_and_closed_windows(spark, tmp_path):
    clocks = ["10:00:10", "10:01:20", "10:00:50", "10:01:40", "10:01:45", "10:00:55", "10:05:00"]
    src = tmp_path / "src"
    src.mkdir()
    drop_files(spark, str(src), [[record("S", c, i)] for i, c in enumerate(clocks)])
    out, ckpt = str(tmp_path / "bars"), str(tmp_path / "ckpt")
    Q.run_available(Q.start_final_bars(stream(spark, str(src)), out, ckpt))
    bars = {r.window_start.strftime("%H:%M"): r.trade_count for r in spark.read.parquet(out).collect()}
    assert bars == {"10:00": 2, "10:01": 3}


def test_topic_stored_as_a_folder_of_files(spark, tmp_path):
    rows = [record("S", clock, i) for i, clock in enumerate(["10:00:10", "10:00:20", "10:01:20", "10:05:00"])]
    spark.createDataFrame(rows, M.TOPIC_RECORD).repartition(2).write.parquet(f"{tmp_path}/whole/trade_messages.parquet")
    bars = streams.stream_final_bars(spark, f"{tmp_path}/whole").collect()
    assert {r.window_start.strftime("%H:%M"): r.trade_count for r in bars} == {"10:00": 2, "10:01": 1}
    assert streams.read_trade_stream(spark, f"{tmp_path}/whole").count() == 4
    spark.createDataFrame([], M.TOPIC_RECORD).write.parquet(f"{tmp_path}/empty/trade_messages.parquet")
    assert streams.stream_final_bars(spark, f"{tmp_path}/empty").count() == 0


def test_restart_does_not_repeat(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    first = [[record("S", "10:00:10", 0)], [record("S", "10:02:00", 1)]]
    drop_files(spark, str(src), first)
    out, ckpt = str(tmp_path / "bars"), str(tmp_path / "ckpt")
    Q.run_available(Q.start_final_bars(stream(spark, str(src)), out, ckpt))
    assert spark.read.parquet(out).count() == 1
    later = src / "later"
    later.mkdir()
    drop_files(spark, str(later), [[record("S", "10:05:00", 2)]])
    Q.run_available(Q.start_final_bars(stream(spark, str(src)), out, ckpt))
    got = sorted(r.window_start.strftime("%H:%M") for r in spark.read.parquet(out).collect())
    assert got == ["10:00", "10:02"]


def test_running_stats_continue_across_batches(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    drop_files(spark, str(src), [[record("S", "10:00:00", 0, 10.0, 5)],
                                 [record("S", "10:00:01", 1, 20.0, 7), record("T", "10:00:02", 2, 1.0, 1)],
                                 [record("S", "10:00:03", 3, 30.0, 9)]])
    out = str(tmp_path / "out")
    Q.run_available(Q.start_running_stats(stream(spark, str(src)), out, str(tmp_path / "state"),
                                          str(tmp_path / "ckpt")))
    rows = sorted((r.symbol, r.trade_sequence, r.cumulative_volume, r.running_avg_price)
                  for r in Q.read_batches(spark, out).collect())
    assert rows == [("S", 1, 5, 10.0), ("S", 2, 12, 15.0), ("S", 3, 21, 20.0), ("T", 1, 1, 1.0)]


def test_archive_last_arrival_wins(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    a = record("S", "10:00:00", 0, 10.0)
    b = list(record("S", "10:00:00", 1, 11.0))
    b[1] = json.dumps({**json.loads(b[1]), "trade_id": "S_0"}).encode()
    drop_files(spark, str(src), [[a], [tuple(b)], [(None, b"{broken", "trades", 0, 2,
                                                      dt.datetime(2025, 1, 2, 12), 0)]])
    arch = str(tmp_path / "archive")
    Q.run_available(Q.start_archive(stream(spark, str(src)), arch, str(tmp_path / "rej"),
                                    str(tmp_path / "ckpt")))
    rows = Q.read_archive(spark, arch).collect()
    assert [(r.trade_id, r.price) for r in rows] == [("S_0", 11.0)]
    assert Q.read_batches(spark, str(tmp_path / "rej")).count() == 1


def test_alert_stream_hands_batches_to_a_writer(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    # Made-up feed: a 30 % jump on heavy volume, then a later trade that closes the window.
    drop_files(spark, str(src), [[record("S", "10:00:01", 0, 10.0, 200000),
                                  record("S", "10:00:30", 1, 13.0, 200000),
                                  record("S", "10:03:00", 2, 13.0, 1)]])
    seen = []

    def writer(records, batch_id):
        seen.extend((batch_id, r.key, json.loads(r.value)["alert_type"]) for r in records.collect())

    Q.run_available(Q.start_trade_alerts(stream(spark, str(src)), None, str(tmp_path / "ckpt"),
                                         topic_writer=writer))
    assert [(k, t) for _, k, t in seen] == [("ALERT_S_20250102_100000", "pump_and_dump")]


def test_live_bars_monitor_and_console_preview(spark, tmp_path, capsys):
    src = tmp_path / "src"
    src.mkdir()
    # Made-up feed for the test.
    drop_files(spark, str(src), [[record("S", "10:00:01", 0, 10.0, 100), record("S", "10:00:02", 1, 11.0, 50)]])
    out = str(tmp_path / "live")
    Q.run_available(Q.start_live_bars(stream(spark, str(src)), out, str(tmp_path / "ckpt"), monitor=True))
    printed = capsys.readouterr().out
    assert "change_%" in printed and "10.00" in printed
    bars = Q.latest_bars(spark, out).collect()
    assert [(b.trade_count, b.total_volume) for b in bars] == [(2, 150)]
    preview = Q.start_console(M.parse_trades(stream(spark, str(src))), trigger={"availableNow": True})
    Q.run_available(preview)
    assert preview.exception() is None


def test_alert_store_tables(spark, tmp_path):
    from tickwatch.operators import store as ST
    from tickwatch.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    topic = M.read_topic_stream(spark, "files", path=root, file_pattern="alert_messages.parquet")
    history = read_table(spark, root, "alert_history")
    latest, appended = str(tmp_path / "latest"), str(tmp_path / "appended")
    Q.run_available(Q.start_alert_store(topic, history, latest, appended, str(tmp_path / "rej"),
                                        str(tmp_path / "ckpt"), created_at=dt.datetime(2025, 1, 1)))
    records = read_table(spark, root, "alert_messages")
    batch_latest, _ = ST.upsert_alerts(M.parse_alerts(records, keep=["timestamp", "partition", "offset"]))
    assert sorted(map(repr, Q.read_latest_alerts(spark, latest).collect())) == \
        sorted(map(repr, batch_latest.collect()))
    added = Q.read_batches(spark, appended)
    assert added.count() == added.select("alert_id").distinct().count()
    assert added.join(history, "alert_id", "left_semi").count() == 0


def test_ingest_counts_are_observed_per_batch(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    labelled = list(record("S", "10:00:01", 0))
    labelled[1] = json.dumps({**json.loads(labelled[1]), "anomaly_type": "pump"}).encode()
    drop_files(spark, str(src), [[record("S", "10:00:00", 1), tuple(labelled)],
                                 [record("T", "10:00:02", 2)]])
    out = str(tmp_path / "counts")
    query = Q.start_ingest_counts(stream(spark, str(src)), out, str(tmp_path / "ckpt"))
    Q.run_available(query)
    observed = [p["observedMetrics"]["ingest"] for p in query.recentProgress
                if p.get("observedMetrics", {}).get("ingest")]
    assert sum(m["rows"] for m in observed) == 3 and sum(m["labelled"] for m in observed) == 1
    per_batch = Q.read_batches(spark, out).collect()
    assert sorted((r.rows, r.labelled) for r in per_batch) == [(1, 0), (2, 1)]


def test_bars_stream_with_rocksdb_state(spark, tmp_path):
    from tickwatch.session import use_rocksdb_state

    src = tmp_path / "src"
    src.mkdir()
    drop_files(spark, str(src), [[record("S", "10:00:10", 0), record("S", "10:02:00", 1)]])
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    use_rocksdb_state(spark)
    try:
        out = str(tmp_path / "bars")
        Q.run_available(Q.start_final_bars(stream(spark, str(src)), out, str(tmp_path / "ckpt")))
        assert [r.trade_count for r in spark.read.parquet(out).collect()] == [1]
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
