"""Operator behaviour on small inputs built here, including the edge cases."""

import datetime as dt
import json
import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwatch.functions.columns import upper_alpha_symbol
from tickwatch.models import isolation_forest as IF
from tickwatch.models import reconstruction as RC
from tickwatch.models import scaling
from tickwatch.operators import bars as B
from tickwatch.operators import features as FT
from tickwatch.operators import lookups as L
from tickwatch.operators import rules as R
from tickwatch.operators import store as ST
from tickwatch.operators import trades as TR
from tickwatch.sources import messages as M

TRADE_SCHEMA = ("symbol string, price double, volume bigint, timestamp timestamp, "
                "trade_id string, ingested_at timestamp")

GOLDEN = [
    ("AAA", "10:00:05", 100.0, 60000), ("AAA", "10:00:50", 120.0, 60000),
    ("BBB", "10:00:10", 50.0, 300000), ("BBB", "10:00:40", 50.0, 300000),
    ("CCC", "10:00:20", 80.0, 1200000),
    ("DDD", "10:00:00", 200.0, 600000), ("DDD", "10:00:59.999999", 160.0, 600000),
    ("DDD", "10:01:00", 160.0, 1000),
    ("EEE", "10:00:15", 100.0, 500000), ("EEE", "10:00:45", 115.0, 500000),
    ("FFF", "10:00:01", 0.0, 10), ("FFF", "10:00:02", 0.0, 10),
]


def ts(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-01-02T{clock}")


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(s, p, v, ts(t), f"{s}_{i}", ts(t)) for i, (s, t, p, v) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_golden_bars(golden):
    bars = by_key(B.window_bars(golden), "symbol", "window_start")
    aaa = bars[("AAA", ts("10:00:00"))]
    assert aaa.total_volume == 120000 and aaa.price_change_pct == pytest.approx(20.0)
    assert aaa.volatility == pytest.approx(0.128565, abs=1e-6)
    assert bars[("BBB", ts("10:00:00"))].volatility == 0.0
    assert bars[("CCC", ts("10:00:00"))].volatility is None
    ddd = bars[("DDD", ts("10:00:00"))]
    assert ddd.trade_count == 2 and ddd.price_change_pct == pytest.approx(-20.0)
    assert bars[("DDD", ts("10:01:00"))].trade_count == 1
    assert bars[("FFF", ts("10:00:00"))].price_change_pct is None
    assert bars[("FFF", ts("10:00:00"))].volatility == 0.0


def test_golden_alerts(golden):
    alerts = R.apply_rules(B.window_bars(golden), as_of=dt.datetime(2025, 1, 3))
    got = sorted((r.symbol, r.alert_type) for r in alerts.collect())
    assert got == [("AAA", "pump_and_dump"), ("BBB", "wash_trading"), ("CCC", "volume_spike"),
                   ("DDD", "price_manipulation"), ("DDD", "volume_spike")]
    rows = by_key(alerts, "symbol", "alert_type")
    assert rows[("AAA", "pump_and_dump")].description == \
        "Rapid price increase: 20.00% with volume: 120,000"
    assert rows[("DDD", "volume_spike")].alert_id == "ALERT_DDD_20250102_100000"
    assert rows[("DDD", "price_manipulation")].alert_id == "ALERT_DDD_20250102_100000"
    assert rows[("DDD", "volume_spike")].severity == "medium"


@pytest.mark.parametrize("rule,miss,hit", [
    (R.pump_and_dump, dict(price_change_pct=10.0, total_volume=50000),
     dict(price_change_pct=20.0, total_volume=200000)),
    (R.wash_trading, dict(total_volume=100000, price_change_pct=2.0, volatility=0.02),
     dict(total_volume=1000000, price_change_pct=0.5, volatility=0.0005)),
    (R.volume_spike, dict(total_volume=500000), dict(total_volume=2000000)),
    (R.price_manipulation, dict(price_change_pct=-10.0), dict(price_change_pct=-20.0)),
])
def test_rule_fixtures(spark, rule, miss, hit):
    base = dict(symbol="X", window_start=dt.datetime(2025, 1, 1), total_volume=0,
                price_change_pct=0.0, volatility=0.5)
    schema = "symbol string, window_start timestamp, total_volume bigint, price_change_pct double, volatility double"
    rows = [{**base, **miss}, {**base, **hit, "symbol": "Y"}]
    out = rule(spark.createDataFrame([tuple(r[c] for c in base) for r in rows], schema)).collect()
    assert [r.symbol for r in out] == ["Y"]


def test_null_never_matches(spark):
    df = spark.createDataFrame([("X", None, None, None)],
                               "symbol string, total_volume bigint, price_change_pct double, volatility double")
    assert R.apply_rules(df.withColumn("window_start", F.current_timestamp())).count() == 0


def test_registry_add_replace_remove():
    reg = R.RuleRegistry.default()
    reg.add(R.volume_spike_rule(2_000_000)).remove(R.PUMP_AND_DUMP)
    assert reg.names() == ["wash_trading", "volume_spike", "price_manipulation"]
    reg.add(R.pump_and_dump_rule())
    assert reg.names()[-1] == "pump_and_dump"


def test_payload_metadata(golden):
    payload = R.alert_payload(R.apply_rules(B.window_bars(golden)))
    row = payload.where(F.col("symbol") == "CCC").first()
    meta = json.loads(row.metadata)
    assert meta == {"window_start": "2025-01-02T10:00:00", "window_end": "2025-01-02T10:01:00",
                    "trade_count": 1}
    assert row.threshold_value == 0.0 and row.volume == 1200000


def test_malformed_messages(spark):
    # Made-up topic records for the test: broken, partial and mistyped JSON.
    values = [
        '{"symbol": "A", "price": 1.0',
        '{"symbol": "A", "price": 1.0, "volume": 5, "timestamp": "2025-01-01T10:00:00"}',
        '{"symbol": "A", "volume": 1.5, "timestamp": "2025-01-01T10:00:00"}',
        '{"symbol": "A", "volume": 3000000000}',
        '{"symbol": "A", "timestamp": "x"}',
        '[1, 2]',
    ]
    records = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    rows = M.parse_trades(records).collect()
    assert len(rows) == 6
    assert all(v is None for v in rows[0]) and all(v is None for v in rows[5])
    assert rows[1].anomaly_type is None and rows[1].timestamp == dt.datetime(2025, 1, 1, 10)
    assert rows[2].volume is None and rows[2].symbol == "A" and rows[2].timestamp is not None
    assert rows[3].volume == 3000000000
    assert rows[4].timestamp is None and rows[4].symbol == "A"


def test_publish_round_trip(golden):
    published = M.publish_trades(golden)
    back = M.parse_trades(published.select("value"))
    original = golden.select("symbol", "price", "volume", "timestamp", "trade_id")
    assert sorted(back.select(*original.columns).collect()) == sorted(original.collect())
    assert all("ingested_at" in json.loads(r.value) for r in published.collect())


def test_daily_merge(spark):
    schema = ("symbol string, trade_date date, open_price double, close_price double, high_price double, "
              "low_price double, total_volume bigint, trade_count bigint, price_change_pct double, "
              "volatility double")
    day = dt.date(2025, 1, 2)
    existing = ST.to_stored_daily(spark.createDataFrame(
        [("AAA", day, 100.0, 102.0, 103.0, 99.0, 1000, 10, 2.0, 0.01)], schema))
    incoming = spark.createDataFrame([("AAA", day, 102.0, 105.0, 106.0, 101.0, 500, 5, 2.94, 0.02),
                                      ("BBB", day, 1.0, 1.0, 1.0, 1.0, 1, 1, 0.0, 0.0)], schema)
    merged = by_key(ST.merge_daily_bars(existing, incoming), "symbol")
    a = merged[("AAA",)]
    assert (float(a.open_price), float(a.close_price), float(a.high_price), float(a.low_price)) == \
        (100, 105, 106, 99)
    assert (a.total_volume, a.trade_count, float(a.price_change_pct), float(a.volatility)) == \
        (1500, 15, 2.94, 0.02)
    assert ("BBB",) in merged
    assert ST.merge_daily_bars(existing, incoming, overlap_only=True).count() == 1


def test_alert_keys(golden):
    payload = R.alert_payload(R.apply_rules(B.window_bars(golden)))
    arrival = F.monotonically_increasing_id()
    both, _ = ST.upsert_alerts(payload, arrival=F.struct(arrival))
    assert both.count() == 5
    one, _ = ST.upsert_alerts(payload, key=("alert_id",), arrival=F.struct(arrival))
    assert one.count() == 4


def _daily(spark, closes, volume=1000.0, vol=0.02):
    schema = ("symbol string, trade_date date, open_price double, close_price double, high_price double, "
              "low_price double, total_volume double, trade_count double, price_change_pct double, "
              "volatility double")
    rows = [("S", dt.date(2025, 10, 1) + dt.timedelta(days=i), c, c, 105.0, 95.0, volume, 100.0, 0.0, vol)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, schema)


def test_constant_features(spark):
    ft = FT.feature_table(_daily(spark, [100.0] * 10)).orderBy("trade_date").collect()
    assert len(ft) == 6
    last = ft[-1]
    assert last.ma5_price == pytest.approx(100) and last.ma5_volume == pytest.approx(1000)
    assert (last.price_momentum, last.volume_ratio, last.volatility_change) == (0.0, 1.0, 0.0)
    assert last.price_range == pytest.approx(0.1)


def test_momentum_features(spark):
    ft = FT.feature_table(_daily(spark, [100.0, 102.0, 104.0, 103.0, 105.0, 107.0])) \
        .orderBy("trade_date").collect()
    assert len(ft) == 2
    assert [r.ma5_price for r in ft] == [pytest.approx(102.8), pytest.approx(104.2)]
    assert [r.price_momentum for r in ft] == [pytest.approx(0.019417, abs=1e-6),
                                              pytest.approx(0.019048, abs=1e-6)]


def test_sequences_and_scaling(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(50, 100, size=(10, 5, 3))
    seqs = spark.createDataFrame([(f"S{i}", x[i].tolist()) for i in range(10)],
                                 "symbol string, sequence array<array<double>>")
    scaled, scaler = scaling.normalize_sequences(seqs)
    z = np.array([r.sequence for r in scaled.orderBy("symbol").collect()])
    assert z.shape == (10, 5, 3)
    flat = z.reshape(-1, 3)
    assert np.allclose(flat.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(flat.std(axis=0), 1, atol=1e-9)
    assert scaler.means == pytest.approx(tuple(x.reshape(-1, 3).mean(axis=0)))


def test_sliding_sequence_count(spark):
    closes = [100.0 + i for i in range(30)]
    seqs = FT.sliding_sequences(FT.feature_table(_daily(spark, closes)), length=5)
    assert seqs.count() == 26 - 5 + 1
    first = seqs.orderBy("end_date").first()
    assert len(first.sequence) == 5 and len(first.sequence[0]) == 10


def test_constant_sequence_has_zero_error(spark):
    seqs = spark.createDataFrame([("S", dt.date(2025, 1, 1), [[1.0, 2.0]] * 4),
                                  ("T", dt.date(2025, 1, 1), [[0.0, 0.0], [2.0, 4.0]])],
                                 "symbol string, end_date date, sequence array<array<double>>")
    errs = by_key(RC.reconstruction_error(seqs), "symbol")
    assert errs[("S",)].error == 0.0
    assert errs[("T",)].error == pytest.approx(1.5)


def test_step_means_are_taken_once_per_sequence(spark):
    cases = [(None, None), ([], []), ([None, [1.0]], [None, None]), ([[], []], [[], []]),
             ([[1.0, None], [2.0, 3.0]], [[1.5, None]] * 2), ([[1.0], [2.0, 3.0]], [[1.5]] * 2)]
    seqs = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, sequence array<array<double>>")
    means = seqs.select("i", RC.step_mean_reconstruction().alias("means"))
    assert [r.means for r in means.orderBy("i").collect()] == [m for _, m in cases]
    # one transform over the features; a second one around it would take the means anew at every step
    assert means._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1


def test_forest_finds_planted_outlier(spark):
    rng = np.random.default_rng(3)
    rows = [(f"k{i}", rng.normal(0, 1, 6).tolist()) for i in range(400)]
    rows.append(("outlier", [12.0] * 6))
    flat = spark.createDataFrame(rows, "key string, features array<double>")
    model = IF.fit_isolation_forest(flat, ["key"], n_trees=50, seed=5)
    scores = IF.score_isolation_forest(flat, model, ["key"])
    ranked = scores.orderBy("score").collect()
    assert ranked[0].key == "outlier"
    flagged = scores.where("is_anomaly").count()
    assert 30 <= flagged <= 50
    again = IF.fit_isolation_forest(flat.repartition(7), ["key"], n_trees=50, seed=5)
    pd.testing.assert_frame_equal(model.nodes, again.nodes)


@pytest.mark.parametrize("bucket, range_rows", [("1 minute", 200_000), ("1 day", 7)])
def test_running_stats_matches_brute_force(spark, bucket, range_rows):
    rng = np.random.default_rng(11)
    base = dt.datetime(2025, 1, 2, 9, 0)
    rows = []
    for i in range(300):
        sym = ["A", "B", None][i % 3]
        t = base + dt.timedelta(seconds=int(rng.integers(0, 4 * 3600)))
        price = None if i % 17 == 0 else float(rng.integers(1, 100))
        vol = None if i % 13 == 0 else int(rng.integers(1, 1000))
        rows.append((sym, price, vol, t, f"t{i:04d}", base))
    rows.append(rows[5])  # an exact repeat
    df = spark.createDataFrame(rows, TRADE_SCHEMA)
    got = TR.running_stats(df, bucket=bucket, range_rows=range_rows).toPandas()
    pdf = pd.DataFrame(rows, columns=["symbol", "price", "volume", "timestamp", "trade_id", "ingested_at"])
    pdf = pdf.sort_values(["timestamp", "trade_id"]).copy()
    key = pdf["symbol"].fillna("<null>")
    pdf["seq"] = pdf.groupby(key).cumcount() + 1
    pdf["vol"] = pdf.groupby(key)["volume"].transform(lambda s: s.cumsum().where(s.notna().cumsum() > 0))
    pdf["vol"] = pdf.groupby(key)["vol"].ffill()
    pdf["avg"] = pdf.groupby(key)["price"].transform(lambda s: s.fillna(0).cumsum() / s.notna().cumsum())
    want = {(r.trade_id, r.seq): (r.vol, r.avg) for r in pdf.itertuples()}
    have = {(r.trade_id, r.trade_sequence): (r.cumulative_volume, r.running_avg_price) for r in got.itertuples()}
    assert set(want) == set(have)
    for k, (v, a) in want.items():
        hv, ha = have[k]
        assert (pd.isna(v) and pd.isna(hv)) or v == hv
        assert (pd.isna(a) and pd.isna(ha)) or math.isclose(a, ha)


def test_injection_is_repeatable(spark, golden):
    big = golden.select("*", F.explode(F.sequence(F.lit(0), F.lit(199))).alias("n")) \
        .withColumn("trade_id", F.concat("trade_id", F.lit("_"), F.col("n").cast("string"))).drop("n") \
        .withColumn("anomaly_type", F.lit(None).cast("string"))
    a = TR.inject_scenarios(big, seed=1, rate=0.5)
    b = TR.inject_scenarios(big.repartition(5), seed=1, rate=0.5)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("anomaly_type").isNotNull()).count() / big.count()
    assert 0.45 < share < 0.55


def test_load_instruments_settles_chains(spark):
    instruments = spark.createDataFrame(
        [("AAA", "AAA.XQ", "Listed", None, None, None, None, None)],
        "symbol string, symbol_full string, name string, sector string, base_price decimal(10,2), "
        "volatility decimal(5,4), created_at timestamp, updated_at timestamp")
    feed = spark.createDataFrame([
        (1, "BBB", "F1", "b"), (2, "CCC", "F1", "c"), (3, "CCC", "F2", "c2"),
        (4, "DDD", "F2", "d"), (5, "AAA", "F9", "dup"), (6, "EEE", "AAA.XQ", "taken"),
        (7, None, "F7", "x"), (8, "EEE", "F8", "e"),
    ], "line_no long, symbol string, symbol_full string, name string") \
        .withColumns({"sector": F.lit(None).cast("string"), "base_price": F.lit(None).cast("decimal(10,2)"),
                      "volatility": F.lit(None).cast("decimal(5,4)"), "received_at": F.current_timestamp()})
    result, rejected = ST.load_instruments(instruments, feed, loaded_at=dt.datetime(2025, 1, 1))
    added = {r.symbol: r.symbol_full for r in result.collect()}
    assert added == {"AAA": "AAA.XQ", "BBB": "F1", "CCC": "F2", "EEE": "F8"}
    assert sorted(r.line_no for r in rejected.collect()) == [2, 4, 6, 7]


def test_autoencoder_trains_while_sequences_stream_in(monkeypatch):
    """Training starts with the first rows, and covers every row of each shard."""
    from tickwatch.models import autoencoder as AE

    taken, steps = [], []

    def frames():
        for i in range(6):
            taken.append(i)
            yield pd.DataFrame({"__shard": [i // 3] * 5, "sequence": [[[0.1 * i, 0.2]] * 4] * 5})

    def counted(w, x, **_):
        steps.append((len(taken), len(x)))
        return 0.0, {k: np.zeros_like(v) for k, v in w.items()}

    monkeypatch.setattr(AE, "loss_and_grads", counted)
    weights = SimpleNamespace(value=AE.init_weights(2))
    parts = pd.concat(AE._local_pass(weights, 1, 42, 4, "sequence", 0.0)(frames()))
    assert steps[0] == (1, 4) and [n for _, n in steps] == [4, 4, 4, 3] * 2
    assert parts.drop_duplicates("shard")[["shard", "n"]].values.tolist() == [[0, 15], [1, 15]]


def test_autoencoder_loss_falls_across_shards(spark, tmp_path):
    from tickwatch.models import autoencoder as AE
    from tickwatch.models.store import load_autoencoder, save_autoencoder

    rng = np.random.default_rng(5)
    base = np.sin(np.linspace(0, 3, 6))[:, None] * np.ones((6, 3))
    rows = [(f"S{i}", dt.date(2025, 1, 1) + dt.timedelta(days=i),
             (base + rng.normal(0, 0.1, (6, 3))).tolist()) for i in range(60)]
    seqs = spark.createDataFrame(rows, "symbol string, end_date date, sequence array<array<double>>")
    model, history = AE.fit_autoencoder(seqs, epochs=6, batch_size=8, shards=3, patience=10)
    losses = [r.train_loss for r in history.orderBy("epoch").collect()]
    assert len(losses) == 6 and losses[-1] < losses[0]
    AE.calibrate(seqs, model)
    scores = AE.score_autoencoder(seqs, model)
    assert scores.count() == 60 and scores.where("is_anomaly").count() <= 2
    scaler = scaling.fit_scaler(seqs)
    loaded, _ = load_autoencoder(spark, save_autoencoder(spark, model, scaler, str(tmp_path / "ae")))
    again = AE.score_autoencoder(seqs, loaded).select("symbol", F.col("error").alias("e2"))
    joined = scores.join(again, "symbol").collect()
    assert all(r.error == r.e2 for r in joined)


def test_unfitted_autoencoder_refuses_to_score(spark):
    from tickwatch.models import autoencoder as AE

    seqs = spark.createDataFrame([("S", dt.date(2025, 1, 1), [[1.0]])],
                                 "symbol string, end_date date, sequence array<array<double>>")
    with pytest.raises(ValueError):
        AE.score_autoencoder(seqs, AE.AutoencoderModel(AE.init_weights(1)))


def test_search_prunes_archive_dates(spark, golden, tmp_path):
    from tickwatch.operators import lookups as L

    archive, _ = ST.upsert_trades(golden.withColumn("ingested_at", F.col("timestamp")))
    path = str(tmp_path / "archive")
    archive.withColumn("event_date", F.to_date("timestamp")).write.partitionBy("event_date").parquet(path)
    stored = spark.read.parquet(path)
    found = L.search_trades(stored, start_time="2025-01-02 10:00:40", end_time="2025-01-02 10:00:50")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert [r.trade_id for r in found.collect()] == ["AAA_1", "EEE_9", "BBB_3"]
    assert [r.rank for r in found.collect()] == [1, 2, 3]


def test_autoencoder_gradients_match_finite_differences():
    from tickwatch.models import autoencoder as AE

    w = AE.init_weights(3, seed=1)
    x = np.random.default_rng(0).normal(size=(4, 5, 3))
    _, grads = AE.loss_and_grads(w, x)
    rng = np.random.default_rng(2)
    for name in w:
        for _ in range(3):
            idx = tuple(int(rng.integers(0, n)) for n in w[name].shape)
            old = w[name][idx]
            w[name][idx] = old + 1e-5
            up, _ = AE.loss_and_grads(w, x)
            w[name][idx] = old - 1e-5
            down, _ = AE.loss_and_grads(w, x)
            w[name][idx] = old
            assert (up - down) / 2e-5 == pytest.approx(grads[name][idx], rel=1e-4, abs=1e-9)


def test_forest_survives_save_and_load(spark, tmp_path):
    from tickwatch.models.store import load_isolation_forest, save_isolation_forest

    rng = np.random.default_rng(9)
    flat = spark.createDataFrame([(f"k{i}", rng.normal(0, 1, 4).tolist()) for i in range(120)],
                                 "key string, features array<double>")
    model = IF.fit_isolation_forest(flat, ["key"], n_trees=20, seed=3)
    scaler = scaling.SequenceScaler((0.0,), (1.0,))
    loaded, loaded_scaler = load_isolation_forest(spark, save_isolation_forest(spark, model, scaler,
                                                                               str(tmp_path / "forest")))
    assert loaded.threshold == model.threshold and loaded_scaler == scaler
    a = {r.key: r.score for r in IF.score_isolation_forest(flat, model, ["key"]).collect()}
    b = {r.key: r.score for r in IF.score_isolation_forest(flat, loaded, ["key"]).collect()}
    assert a == b


def test_two_rules_on_one_bar_under_a_single_key(golden):
    payload = R.alert_payload(R.apply_rules(B.window_bars(golden))).coalesce(1)
    arrival = F.struct(F.monotonically_increasing_id())
    latest, _ = ST.upsert_alerts(payload, key=("alert_id",), arrival=arrival)
    first = ST.pick_per_key(payload.withColumn("__a", arrival), ["alert_id"], "__a", last=False)
    ddd = "ALERT_DDD_20250102_100000"
    assert latest.where(F.col("alert_id") == ddd).first().alert_type == "price_manipulation"
    assert first.where(F.col("alert_id") == ddd).first().alert_type == "volume_spike"


def test_hash_pool_equals_global_top_k(spark):
    rows = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                    F.array(F.col("id").cast("double")).alias("features"))
    pool = IF._hash_pool(rows, ["key"], "features", 7, 300, 5000)
    brute = rows.select("key", F.xxhash64(F.lit(7), "key").alias("kh")).orderBy("kh", "key").limit(300)
    assert sorted(r.key for r in pool.collect()) == sorted(r.key for r in brute.collect())


def test_random_month_counts(spark):
    rng = np.random.default_rng(21)
    schema = ("symbol string, trade_date date, open_price double, close_price double, high_price double, "
              "low_price double, total_volume double, trade_count double, price_change_pct double, "
              "volatility double")
    rows = []
    for sym in ("AAA", "BBB"):
        for i in range(30):
            rows.append((sym, dt.date(2025, 10, 1) + dt.timedelta(days=i), float(rng.normal(100, 1)),
                         float(rng.normal(100, 1)), float(rng.normal(105, 1)), float(rng.normal(95, 1)),
                         float(rng.normal(1e6, 1e5)), 100.0, float(rng.normal(0, 1)),
                         float(rng.normal(0.02, 0.005))))
    ft = FT.feature_table(spark.createDataFrame(rows, schema))
    assert ft.count() == 52
    seqs = FT.sliding_sequences(ft, length=5)
    assert seqs.count() == 44
    assert {len(r.sequence) for r in seqs.collect()} == {5}


def test_autoencoder_gradients_with_dropout():
    from tickwatch.models import autoencoder as AE

    w = AE.init_weights(2, seed=4)
    x = np.random.default_rng(1).normal(size=(3, 4, 2))

    def loss(weights):
        return AE.loss_and_grads(weights, x, dropout=0.2, rng=np.random.default_rng(7))

    _, grads = loss(w)
    rng = np.random.default_rng(5)
    for name in ("enc1.W", "enc2.U", "dec1.b", "dec2.W", "out.W"):
        idx = tuple(int(rng.integers(0, n)) for n in w[name].shape)
        old = w[name][idx]
        w[name][idx] = old + 1e-5
        up, _ = loss(w)
        w[name][idx] = old - 1e-5
        down, _ = loss(w)
        w[name][idx] = old
        assert (up - down) / 2e-5 == pytest.approx(grads[name][idx], rel=1e-4, abs=1e-9)


def test_partitioned_write_bounds_files(spark, tmp_path):
    import glob
    import os

    from tickwatch.sources.tables import write_table

    rows = spark.range(4000).select(
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("trade_id"),
        (F.col("id") % 3).alias("day"), (F.col("id") % 7).cast("string").alias("symbol")
    ).repartition(16)
    path = str(tmp_path / "t")
    write_table(rows, path, ["day"], files_per_partition=2, bucket_by=["trade_id"], sort_by=["symbol"])
    counts = [len(glob.glob(os.path.join(d, "*.parquet"))) for d in glob.glob(path + "/day=*")]
    assert len(counts) == 3 and max(counts) <= 2
    assert spark.read.parquet(path).count() == 4000


def test_split_write_and_known_symbols(spark, tmp_path):
    from tickwatch.operators import quality as Q
    from tickwatch.sources.tables import write_split

    instruments = spark.createDataFrame([("AAA",)], "symbol string")
    rows = spark.createDataFrame([("AAA", 1), ("BBB", 2), (None, 3)], "symbol string, n int")
    known, orphans = Q.split_known(rows, instruments)
    assert sorted(r.n for r in known.collect()) == [1, 3] and [r.n for r in orphans.collect()] == [2]
    yes, no = write_split(Q.tag_known(rows, instruments), str(tmp_path / "split"), flag="known")
    assert sorted(r.n for r in spark.read.parquet(yes).collect()) == [1, 3]
    assert [r.n for r in spark.read.parquet(no).collect()] == [2]


def test_messages_are_decoded_strictly(spark):
    # Made-up records: only the first is a sound trade.
    sound = '{"symbol": "ABC", "price": 1.5, "timestamp": "2025-09-01T12:30:00", "trade_id": "t1"}'
    values = [sound, sound + " junk", sound + ", " + sound, sound[:40], '["ABC"]', None,
              sound.replace('"', "'"), sound + "] [{}", "[" + sound + "]",
              '{"symbol": 123, "trade_id": {"a": 1}, "timestamp": "12:30", "price": 2}',
              '{"symbol": "X", "timestamp": "2025"}']
    records = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    got = [(r.symbol, r.price, str(r.timestamp or ""), r.trade_id) for r in M.parse_trades(records, ["offset"]).orderBy("offset").collect()]
    nothing = (None, None, "", None)
    assert got == [("ABC", 1.5, "2025-09-01 12:30:00", "t1"), *[nothing] * 8, (None, 2.0, "", None), ("X", None, "", None)]


def test_symbols_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("ABC",), ("ABC\n",), ("abc",), ("",), ("ABCDEFG",)], "symbol string")
    assert [r[0] for r in rows.select(upper_alpha_symbol("symbol")).collect()] == [True, False, False, False, False]


def test_alert_rate_timeline(spark):
    at = [dt.datetime(2025, 9, 1, 12, 59, 59), dt.datetime(2025, 9, 1, 12), dt.datetime(2025, 9, 1, 14)]
    rows = L.alert_rate_timeline(spark.createDataFrame([(t,) for t in at], "detected_at timestamp")).collect()
    assert [(r.period_start.hour, r.alerts) for r in rows] == [(12, 2), (14, 1)]


def test_a_model_version_needs_all_its_keys(spark):
    registry = spark.createDataFrame([], MODEL_VERSIONS)
    new = [("forest", "1", "isolation_forest", dt.datetime(2025, 9, 1))]
    schema = "model_name string, version string, model_type string, training_date timestamp"
    assert ST.register_model(registry, spark.createDataFrame(new, schema)).count() == 1
    for bad in ([new[0][:2] + (None, new[0][3])], new * 2):
        with pytest.raises(ValueError):
            ST.register_model(registry, spark.createDataFrame(bad, schema))


MODEL_VERSIONS = ("model_name string, version string, model_type string, accuracy decimal(5,4), precision_score decimal(5,4), "
                  "recall decimal(5,4), f1_score decimal(5,4), training_date timestamp, active boolean, model_path string, "
                  "hyperparameters string, created_at timestamp")


def test_bars_by_label_equal_plain_bars(spark):
    rng = np.random.default_rng(3)
    at = dt.datetime(2025, 9, 1, 10)
    rows = [(["A", "B", None][i % 3], None if i % 11 == 0 else float(rng.integers(1, 50)) + 0.1, None if i % 7 == 0 else i,
             None if i % 29 == 0 else at + dt.timedelta(seconds=int(rng.integers(-90, 300))), f"t{i}", at) for i in range(400)]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA).withColumn("kind", F.element_at(F.array(F.lit("x"), F.lit("y"), F.lit(None)), F.col("volume").cast("int") % 3 + 1))
    key = lambda r: (str(r.symbol), r.window_start)
    plain = sorted(B.window_bars(trades, "2 minutes").collect(), key=key)
    labelled = B.window_bars_by_label(trades, "kind", "2 minutes")
    bars = sorted(labelled.where("window_start is not null").collect(), key=key)
    assert len(plain) == len(bars) > 6
    for one, other in zip(plain, bars):
        for name, value in one.asDict().items():
            assert value == other[name] or math.isclose(value, other[name], rel_tol=1e-9, abs_tol=1e-12), name
        assert sum(part.trades for part in other.labels) == one.trade_count
    outside = labelled.where("window_start is null").select(F.inline("labels")).agg(F.sum("trades")).first()[0]
    assert outside == sum(r[3] is None for r in rows)


def test_backtest_reads_the_trades_once(spark, tmp_path):
    folder = str(tmp_path / "trades")
    spark.createDataFrame([("A", 1.0, 1, dt.datetime(2025, 9, 1), "t", dt.datetime(2025, 9, 1))], TRADE_SCHEMA) \
        .withColumn("anomaly_type", F.lit("pump")).write.parquet(folder)
    counts = TR.backtest_scenarios(spark.read.parquet(folder))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert [tuple(r) for r in counts.collect()] == [("pump", None, 1, 1)]
