"""Bars against a brute-force pandas computation on random small feeds.

The feeds are generated here: few symbols (one NULL), few distinct seconds so
that timestamps tie, repeated trade ids, NULL and NaN prices, NULL volumes.
"""

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwatch.operators import bars as B

BASE = dt.datetime(2025, 1, 2, 10, 0)
SCHEMA = ("symbol string, price double, volume bigint, timestamp timestamp, trade_id string, "
          "ingested_at timestamp")

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 10.0, 10.25, 99.0])),
        st.one_of(st.none(), st.integers(0, 10_000)),
        st.integers(0, 150),
        st.one_of(st.none(), st.sampled_from(["t1", "t2", "t3"])),
        st.integers(0, 3),
    ),
    min_size=1, max_size=40)


def brute_force(rows):
    out = {}
    groups = {}
    for r in rows:
        sym, price, vol, sec, tid, arr = r
        start = BASE + dt.timedelta(minutes=sec // 60)
        groups.setdefault((sym, start), []).append(r)
    for key, grp in groups.items():
        def order(r):
            # Event time, trade id and arrival, then price: NULL first, NaN above numbers.
            p = r[1]
            price_key = (False, 0, 0.0) if p is None else (True, 1, 0.0) if math.isnan(p) else (True, 0, p)
            return (r[3], r[4] is not None, r[4] or "", r[5], price_key)
        ordered = sorted(grp, key=order)
        prices = [r[1] for r in grp if r[1] is not None]
        vols = [r[2] for r in grp if r[2] is not None]
        open_, close = ordered[0][1], ordered[-1][1]
        mean = float(np.mean(prices)) if prices else None
        std = float(np.std(np.array(prices, dtype=float), ddof=1)) if len(prices) > 1 else None
        pct = None if open_ is None or open_ == 0 or close is None else (close - open_) / open_ * 100
        out[key] = dict(trade_count=len(grp), total_volume=sum(vols) if vols else None,
                        open_price=open_, close_price=close, price_change_pct=pct, avg_price=mean,
                        price_stddev=std)
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_window_bars_match_brute_force(spark, rows):
    data = [(s, p, v, BASE + dt.timedelta(seconds=sec), t, BASE + dt.timedelta(seconds=a))
            for s, p, v, sec, t, a in rows]
    got = {(r.symbol, r.window_start): r for r in
           B.window_bars(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for field, value in w.items():
            assert same(value, getattr(g, field)), (key, field, value, getattr(g, field))


bar_values = st.one_of(st.none(), st.just(float("nan")),
                       st.sampled_from([-20.0, -15.0, -14.99, 0.0, 0.5, 1.0, 15.0, 15.01, 30.0]))
volumes = st.one_of(st.none(), st.sampled_from([0, 100_000, 100_001, 500_000, 500_001, 1_000_000, 1_000_001]))
volatilities = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.0009, 0.001, 0.5]))


def expected_rules(change, volume, volatility):
    """The four rules written out directly: strict comparisons, NULL never
    matches, NaN compares above every number (Spark's ordering)."""
    def gt(a, b):
        return a is not None and (math.isnan(a) or a > b)

    def lt(a, b):
        return a is not None and not math.isnan(a) and a < b

    out = []
    if gt(change, 15) and volume is not None and volume > 100_000:
        out.append("pump_and_dump")
    if volume is not None and volume > 500_000 and change is not None and lt(abs(change), 1) \
            and lt(volatility, 0.001):
        out.append("wash_trading")
    if volume is not None and volume > 1_000_000:
        out.append("volume_spike")
    if lt(change, -15):
        out.append("price_manipulation")
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bars=st.lists(st.tuples(bar_values, volumes, volatilities), min_size=1, max_size=30))
def test_rules_match_direct_predicates(spark, bars):
    from tickwatch.operators import rules as R

    rows = [(f"S{i}", BASE, c, v, vol) for i, (c, v, vol) in enumerate(bars)]
    df = spark.createDataFrame(rows, "symbol string, window_start timestamp, price_change_pct double, "
                                     "total_volume bigint, volatility double")
    got = {}
    for r in R.apply_rules(df, as_of=BASE).collect():
        got.setdefault(r.symbol, []).append(r.alert_type)
    for i, (c, v, vol) in enumerate(bars):
        assert got.get(f"S{i}", []) == expected_rules(c, v, vol), (c, v, vol)


day_rows = st.lists(st.tuples(
    st.sampled_from(["A", "B"]),
    st.integers(0, 40),
    st.one_of(st.none(), st.sampled_from([0.0, 10.0, 10.5, 11.0, 12.0])),
    st.one_of(st.none(), st.sampled_from([0.0, 1000.0, 1500.0])),
    st.one_of(st.none(), st.sampled_from([0.0, 0.01, 0.02])),
), min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


def feature_brute_force(rows):
    out = {}
    for sym in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == sym), key=lambda r: r[1])
        closes = [r[2] for r in series]
        vols = [r[3] for r in series]
        volat = [r[4] for r in series]
        for i, r in enumerate(series):
            window_c = closes[max(0, i - 4):i + 1]
            window_v = vols[max(0, i - 4):i + 1]
            ma5p = sum(window_c) / 5 if len(window_c) == 5 and None not in window_c else None
            ma5v = sum(window_v) / 5 if len(window_v) == 5 and None not in window_v else None
            prev_c = next((c for c in reversed(closes[:i]) if c is not None), None)
            prev_v = next((v for v in reversed(volat[:i]) if v is not None), None)
            mom = None if r[2] is None or not prev_c else r[2] / prev_c - 1
            vchg = None if r[4] is None or not prev_v else r[4] / prev_v - 1
            ratio = None if r[3] is None or not ma5v else r[3] / ma5v
            out[(sym, r[1])] = dict(ma5_price=ma5p, ma5_volume=ma5v, price_momentum=mom,
                                    volatility_change=vchg, volume_ratio=ratio)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=day_rows)
def test_daily_features_match_brute_force(spark, rows):
    from tickwatch.operators import features as FT

    day0 = dt.date(2025, 1, 1)
    data = [(s, day0 + dt.timedelta(days=d), c, c, c, c, v, 1, 0.0, vol) for s, d, c, v, vol in rows]
    schema = ("symbol string, trade_date date, open_price double, close_price double, high_price double, "
              "low_price double, total_volume double, trade_count long, price_change_pct double, "
              "volatility double")
    got = {(r.symbol, (r.trade_date - day0).days): r
           for r in FT.add_features(FT.as_measures(spark.createDataFrame(data, schema))).collect()}
    want = feature_brute_force(rows)
    assert set(got) == set(want)
    for key, w in want.items():
        for field, value in w.items():
            assert same(value, getattr(got[key], field)), (key, field, value, getattr(got[key], field))
