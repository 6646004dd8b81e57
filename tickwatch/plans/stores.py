"""Jobs that decode topic records and maintain the keyed stores.

Jobs that write a table write it under a fresh folder in the shared
checkpoint root (``spark.checkpoint.dir``) and return what they wrote, read
back, so the result is what a reader of the table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import quality as Q
from ..operators import store as ST
from ..operators import daily_store, history_store, trade_store
from ..operators import trades as TR
from ..session import scratch_path
from ..sources import messages as M
from ..sources.tables import read_table, write_split, write_table
from . import surveillance
from .clock import PROCESSING_TIME

SCENARIO_SEED = 42
RUN_CUTS = ("2025-09-01", "2025-09-08")  # the stored feed arrived in three weekly runs


def _written(df: DataFrame, purpose: str, partition_by: list[str] | None = None, **layout) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    write_table(df, path, partition_by, **layout)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def _records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("key string, value string").json(path)


def parse_trades(spark: SparkSession, root: str) -> DataFrame:
    return M.parse_trades(read_table(spark, root, "trade_messages"))


def parse_alerts(spark: SparkSession, root: str) -> DataFrame:
    return M.parse_alerts(read_table(spark, root, "alert_messages"))


def publish_trades(spark: SparkSession, root: str) -> DataFrame:
    """Writes every trade delivery to a topic folder as keyed JSON; returns the records."""
    path = scratch_path(spark, "topics/trades")
    M.write_records(M.publish_trades(read_table(spark, root, "trade_ticks")), path)
    return _records(spark, path)


def publish_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streams the trade feed's alert payloads to a topic folder with a checkpoint.

    The payloads are staged as files and replayed as a stream, so the sink is
    the same checkpointed, exactly-once path a live feed uses.
    """
    staging = scratch_path(spark, "staging/alert_payloads")
    surveillance.alert_payload(spark, root).write.parquet(staging)
    payloads = spark.readStream.schema(spark.read.parquet(staging).schema).parquet(staging)
    path = scratch_path(spark, "topics/alerts")
    query = M.write_records(M.publish_alerts(payloads), path, scratch_path(spark, "checkpoints/alerts"))
    query.processAllAvailable()
    query.stop()
    return _records(spark, path)


def upsert_trades(spark: SparkSession, root: str) -> DataFrame:
    """Builds the trade archive, writes it partitioned by event date, returns it.

    Adaptive execution spreads a heavy date over several tasks and files, and
    gives light dates to one task each, by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    archive, rejected = ST.upsert_trades(read_table(spark, root, "trade_ticks"))
    write_table(rejected, scratch_path(spark, "rejected/trades"))
    dated = archive.withColumn("event_date", F.to_date("timestamp")).hint("rebalance", "event_date")
    return _written(dated, "archive/trades", ["event_date"], sort_by=["symbol", "timestamp"]).drop("event_date")


def _decoded_alerts(spark: SparkSession, root: str) -> DataFrame:
    return M.parse_alerts(read_table(spark, root, "alert_messages"),
                          keep=["timestamp", "partition", "offset"]) \
        .withColumnRenamed("timestamp", "record_ts")


def _latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    latest, _ = ST.upsert_alerts(_decoded_alerts(spark, root), arrival=_arrival())
    return latest


def _arrival():
    return F.struct(F.col("record_ts").alias("ts"), F.col("partition").alias("p"),
                    F.col("offset").alias("o"))


def upsert_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Builds and writes the latest-alerts table keyed by (alert_id, alert_type)."""
    return _written(_latest_alerts(spark, root), "tables/latest_alerts")


def append_alert_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Appends unseen alert ids from the alert topic to the lasting history; returns the appended rows.

    ``store`` is the lasting folder, by default a fresh one.
    """
    return history_store.append_alerts(
        _decoded_alerts(spark, root), store or scratch_path(spark, "stores/alert_history"),
        read_table(spark, root, "alert_history"), created_at=PROCESSING_TIME, arrival=_arrival())


def merge_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Merges the trade feed's daily bars into the stored ones; returns the keys on both sides."""
    daily = read_table(spark, root, "daily_bars")
    increments = _written(B.daily_bars_from_trades(read_table(spark, root, "trade_ticks")), "tables/daily_increments")
    write_table(ST.merge_daily_bars(daily, increments), scratch_path(spark, "tables/daily_bars"))
    return ST.merge_daily_bars(daily, increments, overlap_only=True)


def populate_daily_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rolls the whole trade archive into the stored daily bars; returns the merged table.

    ``store`` is the lasting folder, by default a fresh one. Running again on
    one store counts the archive once, as it then is.
    """
    store = store or scratch_path(spark, "stores/daily_bars")
    increment = B.daily_bars_from_trades(read_table(spark, root, "trade_ticks"))
    daily_store.merge_source(increment, store, "trade archive", read_table(spark, root, "daily_bars"))
    return daily_store.read_daily_bars(spark, store)


def load_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Loads the listing feed into the instrument table; returns the table after the load."""
    result, rejected = ST.load_instruments(read_table(spark, root, "instruments"),
                                           read_table(spark, root, "instrument_feed"),
                                           loaded_at=PROCESSING_TIME)
    write_table(rejected, scratch_path(spark, "rejected/instrument_feed"))
    return _written(result, "tables/instruments")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return TR.ingest_counts(read_table(spark, root, "trade_ticks"))


def add_time_columns(spark: SparkSession, root: str) -> DataFrame:
    return TR.add_time_columns(read_table(spark, root, "trade_ticks"), as_of=PROCESSING_TIME)


def enrich_trades(spark: SparkSession, root: str) -> DataFrame:
    return TR.enrich_trades(read_table(spark, root, "trade_ticks"),
                            read_table(spark, root, "instruments"))


def inject_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return TR.inject_scenarios(read_table(spark, root, "trade_ticks"), seed=SCENARIO_SEED)


def backtest_scenarios(spark: SparkSession, root: str) -> DataFrame:
    labelled = TR.inject_scenarios(read_table(spark, root, "trade_ticks"), seed=SCENARIO_SEED)
    return TR.backtest_scenarios(labelled)


def running_stats(spark: SparkSession, root: str) -> DataFrame:
    return TR.running_stats(read_table(spark, root, "trade_ticks"))


def validate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Checks every delivery; writes accepted and rejected rows apart; returns all rows."""
    checked = Q.validate_trades(read_table(spark, root, "trade_ticks"))
    folder = scratch_path(spark, "checked/trades")
    write_split(checked, folder)
    written = spark.read.parquet(folder)
    return written.withColumn("accepted", F.col("accepted").cast("boolean")).select(checked.columns)


def validate_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_daily_bars(read_table(spark, root, "daily_bars"))


def validate_alert_history(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_alert_history(read_table(spark, root, "alert_history"))


def validate_instruments(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_instruments(read_table(spark, root, "instruments"))


def validate_model_versions(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_model_versions(read_table(spark, root, "model_versions"))


def check_known_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Known and orphan symbols of the daily bars and the alert history.

    The rows of each table are also written apart, those naming a listed (or
    no) instrument and the orphans.
    """
    instruments = read_table(spark, root, "instruments")
    sources = {
        "daily_bars": read_table(spark, root, "daily_bars"),
        "alert_history": read_table(spark, root, "alert_history"),
    }
    for name, rows in sources.items():
        write_split(Q.tag_known(rows, instruments), scratch_path(spark, f"checked/{name}"), flag="known")
    return Q.check_known_symbols(sources, instruments)


def refresh_trade_store(spark: SparkSession, root: str, store: str | None = None,
                        cuts: tuple[str, ...] = RUN_CUTS) -> DataFrame:
    """Feeds the deliveries to the trade store in runs cut at arrival times; returns its daily bars.

    ``store`` is the lasting folder, by default a fresh one.
    """
    store = store or scratch_path(spark, "stores/trades")
    feed = read_table(spark, root, "trade_ticks")
    for since, until in zip([None, *cuts], [*cuts, None], strict=True):
        arrived = feed
        if since:
            arrived = arrived.where(F.col("ingested_at") >= F.lit(since).cast("timestamp"))
        if until:
            arrived = arrived.where(F.col("ingested_at") < F.lit(until).cast("timestamp"))
        trade_store.add_trades(arrived, store, f"{since or 'start'} to {until or 'end'}")
    return trade_store.read_daily_bars(spark, store)
