"""Structured Streaming queries over the trade and alert topics.

Every query reads topic records (Kafka, or Parquet files with the same
columns), decodes them with the batch decoders and reuses the batch operators,
so a stream and a batch job over the same records agree.

Exactly-once output: sinks that Spark's file sink cannot express are written
in ``foreachBatch`` to one folder per micro-batch id, overwritten when a batch
is replayed after a failure, and resolved on read. The stream's checkpoint
records offsets and window state, so a restart resumes after the last
committed batch without losing or repeating output.

The first start of a query fixes its shuffle partition count in the
checkpoint, so size ``spark.sql.shuffle.partitions`` for the stream's peak
rate before that (see ``tickwatch.session``), and switch large window state to
RocksDB with ``tickwatch.session.use_rocksdb_state``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import rules as R
from ..operators import store as ST
from ..operators.trades import add_time_columns, finish_running_stats, plus_nullable, running_totals
from ..sources import messages as M
from ..sources.runs import finished_runs, list_run
from ..schemas import ALERT_FIELDS, BAR_COLUMNS, TRADE_FIELDS

RECORD_KEEP = ["record_ts", "partition", "offset"]
SNAPSHOTS = "_snapshots"  # beside the micro-batch folders; Spark's listings skip names with an underscore


def decoded_trades(records: DataFrame) -> DataFrame:
    """Trade records decoded, keeping the record's arrival columns."""
    return M.parse_trades(records.withColumnRenamed("timestamp", "record_ts"), keep=RECORD_KEEP)


def decoded_alerts(records: DataFrame) -> DataFrame:
    return M.parse_alerts(records.withColumnRenamed("timestamp", "record_ts"), keep=RECORD_KEEP)


def record_order() -> Column:
    return F.struct(F.col("record_ts").alias("ts"), F.col("partition").alias("p"),
                    F.col("offset").alias("o"))


def watermarked_bars(records: DataFrame, duration: str = "1 minute",
                     watermark: str = "30 seconds") -> DataFrame:
    """Bars of decoded trades under an event-time watermark (one state store)."""
    trades = (decoded_trades(records).where(F.col("timestamp").isNotNull())
              .withColumn("__arrival", record_order())
              .withWatermark("timestamp", watermark))
    return B.window_bars(trades, duration, arrival="__arrival")


def per_batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Idempotent write of one micro-batch's rows: a replay overwrites its own folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(per_batch_folder(root, batch_id))


def ids_above(number: int) -> str:
    """A file name pattern for the whole numbers above ``number``."""
    digits = str(number)
    same_length = [f"{digits[:i]}[{int(d) + 1}-9]{'?' * (len(digits) - i - 1)}" for i, d in enumerate(digits) if d != "9"]
    return "{" + ",".join([*same_length, "?" * (len(digits) + 1) + "*"]) + "}"


def read_batches(spark: SparkSession, root: str, schema: str | None = None,
                 fmt: str = "parquet", before: int | None = None, after: int | None = None) -> DataFrame | None:
    """All micro-batch folders under ``root`` (with a ``batch_id`` column), or None.

    None means no batch has been written yet (the folder is missing or empty).
    With ``after``, the folders up to that batch are not even listed.
    """
    from pyspark.errors import AnalysisException

    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.option("basePath", root).load(root if after is None else f"{root.rstrip('/')}/batch_id={ids_above(after)}")
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df


def preceding_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What the micro-batch before ``batch_id`` wrote, read from its folder alone; None before the first.

    Micro-batches of a query are numbered without gaps.
    """
    return spark.read.parquet(per_batch_folder(root, batch_id - 1)) if batch_id else None


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], order: str,
                before: int | None = None) -> DataFrame | None:
    """The last row per key, by ``order``, over all micro-batches under ``root``; None if there are none.

    Reads the newest snapshot that :func:`compact_batches` wrote and the
    batches after it.
    """
    snapshots = finished_runs(spark, f"{root}/{SNAPSHOTS}")
    rows = read_batches(spark, root, before=before, after=int(snapshots[-1].run) if snapshots else None)
    if snapshots:
        snapshot = spark.read.parquet(f"{root}/{SNAPSHOTS}/parts/{snapshots[-1].part}")
        rows = snapshot if rows is None else snapshot.unionByName(rows)
    return None if rows is None else ST.pick_per_key(rows, keys, order)


def compact_batches(spark: SparkSession, root: str, keys: Sequence[str], order: str,
                    partition_by: Sequence[str] = ()) -> int | None:
    """Write the last row per key as a snapshot, so that readers skip the batches it covers.

    Covers all batches but the newest, which its stream may still be writing,
    and may run beside the stream. Returns the last batch covered, or None if
    there was nothing to do. Files that it replaces stay until someone removes them.
    """
    snapshots = finished_runs(spark, f"{root}/{SNAPSHOTS}")
    covered = int(snapshots[-1].run) if snapshots else None
    batches = read_batches(spark, root, after=covered)
    newest = None if batches is None else batches.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    rows = read_latest(spark, root, keys, order, before=newest)
    upto, part = newest - 1, uuid.uuid4().hex
    if upto < 0 or upto == covered:
        return None
    if partition_by:  # few files per date; adaptive execution splits heavy dates
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(f"{root}/{SNAPSHOTS}/parts/{part}")
    list_run(spark, f"{root}/{SNAPSHOTS}", len(snapshots) + 1, str(upto), part)
    return upto


def run_available(query) -> None:
    """Drive a started query over everything available, then stop it."""
    query.processAllAvailable()
    query.stop()


def start_final_bars(records: DataFrame, path: str, checkpoint: str, duration: str = "1 minute",
                     watermark: str = "30 seconds", trigger: dict | None = None):
    """Closed bars in append mode to a Parquet folder: each bar once, when its window closes."""
    bars = watermarked_bars(records, duration, watermark)
    writer = (bars.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_live_bars(records: DataFrame, path: str, checkpoint: str, duration: str = "1 minute",
                    watermark: str = "30 seconds", monitor: bool = False,
                    trigger: dict | None = None):
    """Bars in update mode: every micro-batch writes the bars it changed."""
    bars = watermarked_bars(records, duration, watermark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if monitor:
            B.bar_report(batch).show(truncate=False)

    return (bars.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .outputMode("update").trigger(**(trigger or {"availableNow": True})).start())


def latest_bars(spark: SparkSession, path: str) -> DataFrame | None:
    """Final state of an update-mode bar sink: each bar's latest emitted version."""
    bars = read_latest(spark, path, ["symbol", "window_start"], "batch_id")
    return None if bars is None else bars.select(*BAR_COLUMNS)


def compact_live_bars(spark: SparkSession, path: str) -> int | None:
    """Keep each live bar's latest version in a snapshot, see :func:`compact_batches`."""
    return compact_batches(spark, path, ["symbol", "window_start"], "batch_id")


def start_trade_alerts(records: DataFrame, topic_path: str | None, checkpoint: str,
                       rules=None, duration: str = "1 minute", watermark: str = "30 seconds",
                       monitor: bool = False, trigger: dict | None = None, topic_writer=None):
    """The surveillance path as one query: decode, closed bars, rules, payloads, publish.

    Alert records (key alert_id, value the payload JSON) are written per
    micro-batch to the folder ``topic_path`` (idempotent per batch id), or
    handed to ``topic_writer(records, batch_id)`` instead, for example
    :func:`kafka_topic_writer`; with ``monitor`` the batch's alerts are also
    printed in the monitor table's shape. All sinks read one persisted batch.
    """
    bars = watermarked_bars(records, duration, watermark)
    alerts = R.apply_rules(bars, rules)
    payloads = R.alert_payload(alerts.withColumn("detected_at", F.current_timestamp()))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            encoded = M.publish_alerts(batch)
            if topic_writer is not None:
                topic_writer(encoded, batch_id)
            else:
                write_batch(encoded, topic_path, batch_id, fmt="json")
            if monitor:
                batch.select("symbol", "alert_type", "severity",
                             F.format_number("price", 2).alias("price"),
                             F.format_number("volume", 0).alias("volume"),
                             "description").show(truncate=False)
        finally:
            batch.unpersist()

    return (payloads.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def start_archive(records: DataFrame, archive_path: str, rejected_path: str, checkpoint: str,
                  trigger: dict | None = None):
    """Copy the trade topic into the archive, partitioned by event date.

    Each micro-batch keeps the last-arriving record per trade_id and sets aside
    records without one (undecodable ones included) with a count. Read the
    archive with :func:`read_archive`, which resolves ids across batches.
    """
    decoded = decoded_trades(records)

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("__arrival", record_order()).persist()
        try:
            kept = staged.where(F.col("trade_id").isNotNull()).drop(*RECORD_KEEP)
            latest = ST.pick_per_key(kept, ["trade_id"], "__arrival")
            dated = latest.withColumn("event_date", F.to_date("timestamp")) \
                .sortWithinPartitions("event_date", "symbol", "timestamp")
            write_batch(dated, archive_path, batch_id, partition_by=["event_date"])
            rejected = staged.where(F.col("trade_id").isNull()).drop("__arrival")
            write_batch(rejected.withColumn("reason", F.lit("trade_id_null")), rejected_path, batch_id)
        finally:
            staged.unpersist()

    return (decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame | None:
    """The archive: one row per trade_id, the last-arriving record across all batches."""
    trades = read_latest(spark, archive_path, ["trade_id"], "__arrival")
    return None if trades is None else trades.select(*TRADE_FIELDS)


def compact_archive(spark: SparkSession, archive_path: str) -> int | None:
    """Keep one row per archived trade in a snapshot by event date, see :func:`compact_batches`."""
    return compact_batches(spark, archive_path, ["trade_id"], "__arrival", ["event_date"])


def start_alert_store(records: DataFrame, history: DataFrame, latest_path: str, appended_path: str,
                      rejected_path: str, checkpoint: str, key=("alert_id", "alert_type"),
                      created_at=None, trigger: dict | None = None):
    """Consume the alert topic into the latest-alerts table and the alert history.

    Per micro-batch: the last-arriving record per key goes to the latest-alerts
    table; alert ids absent from the history (the stored table plus earlier
    batches' appends) are appended, first arrival winning; records missing a
    required field are set aside with reasons. Offsets are committed only after
    all writes of the batch succeed, and a replayed batch rewrites only its own
    folders, reading the history as it stood before that batch.
    """
    decoded = decoded_alerts(records)
    spark = records.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = batch.select(*ALERT_FIELDS, record_order().alias("__arrival"))
            write_batch(ST.pick_per_key(arrived.where(ST.non_null_keys(key)), list(key), "__arrival"),
                        latest_path, batch_id)
            earlier = read_batches(spark, appended_path, before=batch_id)
            known = history.select("alert_id")
            if earlier is not None:
                known = known.unionByName(earlier.select("alert_id"))
            appended, rejected = ST.append_alert_history(batch, known, created_at=created_at,
                                                         arrival=record_order())
            write_batch(appended, appended_path, batch_id)
            write_batch(rejected, rejected_path, batch_id)
        finally:
            batch.unpersist()

    return (decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_latest_alerts(spark: SparkSession, latest_path: str, key=("alert_id", "alert_type")):
    alerts = read_latest(spark, latest_path, list(key), "__arrival")
    return None if alerts is None else alerts.select(*ALERT_FIELDS)


def compact_latest_alerts(spark: SparkSession, latest_path: str, key=("alert_id", "alert_type")) -> int | None:
    """Keep each alert's latest version in a snapshot, see :func:`compact_batches`."""
    return compact_batches(spark, latest_path, list(key), "__arrival")


def start_running_stats(records: DataFrame, output_path: str, state_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Running per-symbol volume, average price and sequence across micro-batches.

    Each micro-batch is ranked with the batch algorithm (split by symbol and
    hour, so a hot symbol is not sorted in one task) and offset by the totals
    the symbol reached in earlier batches. Those totals are the query's state:
    each batch writes a snapshot of every symbol's totals (one small row per
    symbol) and the next batch reads only the newest snapshot before it, so a
    replayed batch sees the state as it stood and a restart continues the
    sequence exactly.
    """
    decoded = decoded_trades(records)
    spark = records.sparkSession
    sums = ["run_volume", "run_price_sum", "run_price_count", "run_rows"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("timestamp").isNotNull()) \
            .withColumn("__arrival", record_order()).persist()
        cached = [rows]
        try:
            local = running_totals(rows.drop(*RECORD_KEEP), arrival="__arrival")
            prior = preceding_batch(spark, state_path, batch_id)
            if prior is not None:
                prior = prior.select("symbol", *sums)
                p = prior.select(F.col("symbol").alias("__s"), *[F.col(c).alias("p_" + c) for c in sums])
                local = local.join(p, local["symbol"].eqNullSafe(p["__s"]), "left").select(
                    *[c for c in local.columns if c not in sums],
                    plus_nullable("p_run_volume", "run_volume").alias("run_volume"),
                    plus_nullable("p_run_price_sum", "run_price_sum").alias("run_price_sum"),
                    (F.coalesce(F.col("p_run_price_count"), F.lit(0)) + F.col("run_price_count"))
                    .alias("run_price_count"),
                    (F.coalesce(F.col("p_run_rows"), F.lit(0)) + F.col("run_rows")).alias("run_rows"))
            local = local.persist()
            cached.append(local)
            write_batch(finish_running_stats(local, TRADE_FIELDS), output_path, batch_id)
            # New state: every symbol's totals, those seen in this batch at their
            # last row, the others carried over, so a reader needs one snapshot.
            last = ST.pick_per_key(local.select("symbol", "run_rows", *[c for c in sums if c != "run_rows"]),
                                   ["symbol"], "run_rows").select("symbol", *sums)
            if prior is not None:
                carried = prior.join(last, prior["symbol"].eqNullSafe(last["symbol"]), "left_anti")
                last = last.unionByName(carried)
            write_batch(last, state_path, batch_id)
        finally:
            for frame in cached:
                frame.unpersist()

    return (decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_ingest_counts(records: DataFrame, counts_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Per micro-batch: records handled and records with an anomaly label.

    The counts are written per batch id and also observed as the named metric
    ``ingest`` (fields ``rows`` and ``labelled``) in every progress report of
    the query, where monitoring picks them up without reading the table.
    """
    decoded = decoded_trades(records).observe(
        "ingest", F.count(F.lit(1)).alias("rows"), F.count("anomaly_type").alias("labelled"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(F.count(F.lit(1)).alias("rows"), F.count("anomaly_type").alias("labelled"))
        write_batch(counts, counts_path, batch_id)

    return (decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_raw_copy(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Raw records, unchanged, to a Parquet folder through the exactly-once file sink."""
    return (records.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())


def start_console(df: DataFrame, mode: str = "append", trigger: dict | None = None):
    """Print untruncated micro-batches (a preview for operators at a terminal)."""
    writer = df.writeStream.format("console").option("truncate", False).outputMode(mode)
    return writer.trigger(**trigger).start() if trigger else writer.start()


def start_preview(records: DataFrame, path: str, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    """Print each micro-batch of decoded trades, values in full, and keep all of its rows under ``path``."""
    shown = M.parse_trades(records).select("symbol", "price", "volume", "price_change_pct", "timestamp")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        batch.sparkSession.read.parquet(per_batch_folder(path, batch_id)).show(truncate=False)

    return (shown.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .outputMode(mode).trigger(**(trigger or {"availableNow": True})).start())


def start_enriched_topic(records: DataFrame, topic_path: str, checkpoint: str, as_of=None):
    """Publish every trade record again with its time columns, keyed by symbol."""
    return M.write_records(M.encode_records(add_time_columns(M.parse_trades(records), as_of), "symbol"), topic_path, checkpoint)


def start_live_surveillance(spark: SparkSession, bootstrap_servers: str, trades_topic: str,
                            alerts_topic: str, checkpoint: str, every: str = "10 seconds",
                            max_offsets_per_trigger: int | None = None, monitor: bool = False):
    """The live deployment: the Kafka trade topic in, alert payloads to the Kafka alert topic.

    Runs on a processing-time trigger; ``max_offsets_per_trigger`` bounds each
    micro-batch so a backlog is worked off in steps. Needs the Kafka connector
    on the classpath and a checkpoint folder on shared storage.
    """
    records = M.read_topic_stream(spark, "kafka", bootstrap_servers=bootstrap_servers,
                                  topic=trades_topic, max_per_trigger=max_offsets_per_trigger)
    return start_trade_alerts(records, None, checkpoint, monitor=monitor,
                              trigger={"processingTime": every},
                              topic_writer=M.kafka_topic_writer(bootstrap_servers, alerts_topic))
