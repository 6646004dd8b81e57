"""Streaming jobs replayed over the stored topic records.

Each job subscribes to the stored records as a file stream (the offline form
of the topic), runs its query until everything available is processed, and
returns what the query's sink holds, read back as a batch table. Outputs and
checkpoints go to fresh folders under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import HISTORY_COLUMNS, TRADE_FIELDS
from ..session import scratch_path
from ..sources import messages as M
from ..sources.tables import read_table
from ..streaming import queries as Q
from .clock import PROCESSING_TIME


def _topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored topic as a stream, be it one file or a folder of files.

    A stream takes a single file only from a pattern, hence the braces.
    """
    return M.read_topic_stream(spark, "files", path=f"{root.rstrip('/')}/{{{name}.parquet}}")


def _run(query) -> None:
    Q.run_available(query)


def read_trade_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw trade records, copied unchanged through the exactly-once file sink."""
    out = scratch_path(spark, "streams/raw_trades")
    _run(Q.start_raw_copy(_topic(spark, root, "trade_messages"), out,
                          scratch_path(spark, "checkpoints/raw_trades")))
    return spark.read.schema(_topic(spark, root, "trade_messages").schema).parquet(out)


def stream_final_bars(spark: SparkSession, root: str) -> DataFrame:
    """Closed one-minute bars under a 30-second watermark, each emitted once."""
    out = scratch_path(spark, "streams/final_bars")
    records = _topic(spark, root, "trade_messages")
    _run(Q.start_final_bars(records, out, scratch_path(spark, "checkpoints/final_bars")))
    return spark.read.schema(Q.watermarked_bars(records).schema).parquet(out)


def stream_live_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars re-emitted as they change; returns each bar's latest version."""
    out = scratch_path(spark, "streams/live_bars")
    _run(Q.start_live_bars(_topic(spark, root, "trade_messages"), out,
                           scratch_path(spark, "checkpoints/live_bars")))
    bars = Q.latest_bars(spark, out)
    return bars if bars is not None else spark.createDataFrame([], Q.watermarked_bars(
        _topic(spark, root, "trade_messages")).schema)


def stream_trade_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The surveillance stream end to end; returns the published payloads, decoded."""
    topic = scratch_path(spark, "topics/alerts")
    _run(Q.start_trade_alerts(_topic(spark, root, "trade_messages"), topic,
                              scratch_path(spark, "checkpoints/trade_alerts")))
    records = Q.read_batches(spark, topic, schema="key string, value string", fmt="json")
    if records is None:
        return spark.createDataFrame([], M.parse_alerts(
            spark.createDataFrame([], "value string")).schema)
    return M.parse_alerts(records)


def archive_trade_stream(spark: SparkSession, root: str) -> DataFrame:
    """The trade archive built from the topic: one row per trade_id, last arrival wins."""
    archive = scratch_path(spark, "streams/archive")
    _run(Q.start_archive(_topic(spark, root, "trade_messages"), archive,
                         scratch_path(spark, "streams/archive_rejected"),
                         scratch_path(spark, "checkpoints/archive")))
    table = Q.read_archive(spark, archive)
    return table if table is not None else M.parse_trades(
        spark.createDataFrame([], "value string")).select(*TRADE_FIELDS)


def store_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Alert topic into the latest-alerts table and the history; returns the history after the run."""
    history = read_table(spark, root, "alert_history")
    appended = scratch_path(spark, "streams/history_appended")
    _run(Q.start_alert_store(_topic(spark, root, "alert_messages"), history,
                             scratch_path(spark, "streams/latest_alerts"), appended,
                             scratch_path(spark, "streams/alerts_rejected"),
                             scratch_path(spark, "checkpoints/alert_store"),
                             created_at=PROCESSING_TIME))
    added = Q.read_batches(spark, appended)
    base = history.select(*HISTORY_COLUMNS)
    return base if added is None else base.unionByName(added.select(*HISTORY_COLUMNS))


def stream_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running per-symbol statistics kept across micro-batches of the trade stream."""
    out = scratch_path(spark, "streams/running_stats")
    _run(Q.start_running_stats(_topic(spark, root, "trade_messages"), out,
                               scratch_path(spark, "streams/running_state"),
                               scratch_path(spark, "checkpoints/running_stats")))
    rows = Q.read_batches(spark, out)
    cols = TRADE_FIELDS + ["cumulative_volume", "running_avg_price", "trade_sequence"]
    if rows is None:
        return spark.createDataFrame([], "symbol string").select(*[F.lit(None).alias(c) for c in cols])
    return rows.select(*cols)


def stream_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and labelled records over the whole trade stream (sum of per-batch counts)."""
    out = scratch_path(spark, "streams/ingest_counts")
    _run(Q.start_ingest_counts(_topic(spark, root, "trade_messages"), out,
                               scratch_path(spark, "checkpoints/ingest_counts")))
    counts = Q.read_batches(spark, out)
    if counts is None:
        return spark.createDataFrame([(0, 0)], "rows long, labelled long")
    return counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.sum("labelled"), F.lit(0)).cast("bigint").alias("labelled"))



def preview_stream(spark: SparkSession, root: str) -> DataFrame:
    """The trade stream as printed on the console, all rows of all micro-batches."""
    out = scratch_path(spark, "streams/preview")
    records = _topic(spark, root, "trade_messages")
    _run(Q.start_preview(records, out, scratch_path(spark, "checkpoints/preview")))
    fields = "symbol string, price double, volume bigint, price_change_pct double, timestamp timestamp"
    rows = Q.read_batches(spark, out)
    return spark.createDataFrame([], fields) if rows is None else rows.drop("batch_id")


def enrich_trade_stream(spark: SparkSession, root: str) -> DataFrame:
    """The trade topic published again with time columns; returns the new records, decoded."""
    topic = scratch_path(spark, "topics/enriched_trades")
    _run(Q.start_enriched_topic(_topic(spark, root, "trade_messages"), topic,
                                scratch_path(spark, "checkpoints/enriched_trades"), PROCESSING_TIME))
    records = spark.read.schema("key string, value string").json(topic)
    added = F.from_json("value", "processing_time timestamp, hour int, minute int")
    return M.parse_trades(records.withColumn("added", added), keep=["key", "added"]) \
        .select("key", *TRADE_FIELDS, "added.*")
