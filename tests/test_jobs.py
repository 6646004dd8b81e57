"""Jobs without reference SQL, checked by bounds, round trips and batch parity."""

import datetime as dt

from pyspark.sql import functions as F

from compare import _match_close, normalised, spark_rows
from conftest import data_dir
from tickwatch.models import reconstruction as RC
from tickwatch.operators import bars as B
from tickwatch.operators import rules as R
from tickwatch.plans import models, streams, surveillance
from tickwatch.schemas import ALERT_FIELDS
from tickwatch.sources import messages as M
from tickwatch.sources.tables import read_table


def same_rows(a, b):
    cols, rows_a = spark_rows(a)
    _, rows_b = spark_rows(b)
    na, nb = normalised(cols, rows_a, ("metadata",)), normalised(cols, rows_b, ("metadata",))
    assert not _match_close(list((na - nb).elements()), list((nb - na).elements()))


def test_approximate_threshold_rank_bound(spark):
    errors = models.reconstruction_error(spark, data_dir("sf0.01"))
    values = sorted(r.error for r in errors.collect())
    n = len(values)
    approx = RC.calibrate_threshold_approx(errors).first().threshold
    exact = RC.calibrate_threshold(errors).first().threshold
    assert approx in values
    rank = values.index(approx)
    assert abs(rank - 0.99 * n) <= 0.01 * n
    assert sum(v <= approx for v in values) >= 0.98 * n
    assert values[int(0.99 * (n - 1))] <= exact <= values[min(n - 1, int(0.99 * (n - 1)) + 1)]


def test_published_alerts_decode_back(spark):
    root = data_dir("sf0.001")
    payload = surveillance.alert_payload(spark, root)
    records = M.publish_alerts(payload)
    decoded = M.parse_alerts(records)
    same_rows(decoded.select(*ALERT_FIELDS), payload.select(*ALERT_FIELDS))
    keyed = M.parse_alerts(records, keep=["key"])
    assert keyed.where(~F.col("key").eqNullSafe(F.col("alert_id"))).count() == 0


def test_published_trades_decode_back(spark):
    trades = read_table(spark, data_dir("sf0.001"), "trade_ticks")
    decoded = M.parse_trades(M.publish_trades(trades))
    same_rows(decoded, trades.select(*decoded.columns))


def test_alert_stream_equals_batch_on_closed_windows(spark):
    root = data_dir("sf0.001")
    streamed = streams.stream_trade_alerts(spark, root).drop("detected_at")
    decoded = M.parse_trades(read_table(spark, root, "trade_messages")
                             .withColumnRenamed("timestamp", "record_ts"),
                             keep=["record_ts", "partition", "offset"]).where(F.col("timestamp").isNotNull())
    arrival = F.struct(F.col("record_ts").alias("ts"), F.col("partition").alias("p"), F.col("offset").alias("o"))
    bars = B.window_bars(decoded.withColumn("__arrival", arrival), arrival="__arrival")
    horizon = decoded.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=30)
    closed = bars.where(F.col("window_end") <= F.lit(horizon))
    batch = R.alert_payload(R.apply_rules(closed)).drop("detected_at")
    assert streamed.count() > 0
    same_rows(streamed, batch)
