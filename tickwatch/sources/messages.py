"""Topic records: reading, decoding and encoding trade and alert messages.

A topic record has the Kafka source's seven columns. Offline, the same
columns come from Parquet files, so every function here works on a Kafka
stream, a file stream or a batch table alike. Decoding is tolerant: an absent,
NULL or mistyped field becomes NULL, a value that is not a JSON object gives
an all-NULL row, and no record raises an error or is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, VariantType

from ..schemas import ALERT_FIELDS, ALERT_JSON, TOPIC_RECORD, TRADE_FIELDS, TRADE_JSON
from ..session import ensure_utc

# ISO-8601 text in UTC keeping microseconds, used for timestamps written to topics.
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_topic_stream(spark: SparkSession, source: str, *, path: str | None = None,
                      bootstrap_servers: str | None = None, topic: str | None = None,
                      max_per_trigger: int | None = None, options: dict | None = None,
                      file_pattern: str | None = None) -> DataFrame:
    """Subscribe to a topic from the earliest offset; raw records, nothing decoded.

    ``source="kafka"`` needs the Kafka connector on the classpath and reads
    ``topic`` from ``bootstrap_servers``. ``source="files"`` reads Parquet
    files with the same seven columns from the folder ``path`` (only names
    matching ``file_pattern``, when given), which is how records are replayed
    offline and in tests.
    """
    ensure_utc(spark)
    if source == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if source == "files":
        reader = spark.readStream.schema(TOPIC_RECORD)
        if file_pattern:
            reader = reader.option("pathGlobFilter", file_pattern)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.parquet(path)
    raise ValueError(f"unknown topic source: {source}")


def record_arrival() -> Column:
    """Arrival order of topic records: append time, then partition, then offset."""
    return F.struct(F.col("timestamp").alias("ts"), F.col("partition").alias("p"),
                    F.col("offset").alias("o"))


#: A full ISO date and time. Spark would also read "12:30" as today and "2025" as New Year.
ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def _is_text(field: StructField) -> bool:
    """Whether only JSON texts are taken; times are checked by their form, and metadata keeps any value as JSON text."""
    return isinstance(field.dataType, StringType) and field.name not in ("timestamp", "detected_at", "metadata")


def _decoded(records: DataFrame, schema: StructType, keep: list[str]) -> DataFrame:
    """The message as ``msg``, with text fields as variants, which know their JSON type.

    The value is read as the first of two elements of an array. The second
    holds the value's hash: text after the object, which would otherwise go
    unnoticed, breaks the array or its length. Anything but one object gives NULL.
    """
    value = F.col("value").cast("string")
    typed = StructType([StructField(f.name, VariantType() if _is_text(f) else f.dataType) for f in schema])
    both = F.concat(F.lit("["), value, F.lit(',{"__end":'), F.xxhash64(value).cast("string"), F.lit("}]"))
    listed = F.from_json(both, ArrayType(typed.add("__end", LongType())), {"allowSingleQuotes": "false"})
    pair = records.select(*keep, listed.alias("pair"), F.xxhash64(value).alias("end"))
    whole = (F.size("pair") == 2) & (F.get("pair", F.lit(1))["__end"] == F.col("end"))
    return pair.select(*keep, F.when(whole, F.get("pair", F.lit(0))).alias("msg"))


def _field(name: str, schema: StructType) -> Column:
    """A field of the message; texts must be JSON texts, times full ISO times."""
    value = F.col(f"msg.{name}")
    if name in ("timestamp", "detected_at"):
        return F.when(value.rlike(ISO_TIME), F.try_to_timestamp(value)).alias(name)
    if _is_text(schema[name]):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).alias(name)
    return value.alias(name)


def parse_trades(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nine typed trade columns per record; the event time text is read as UTC."""
    keep = keep or []
    d = _decoded(records, TRADE_JSON, keep)
    return d.select(
        *keep,
        *[_field(f, TRADE_JSON) for f in TRADE_FIELDS],
    )


def parse_alerts(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ten payload columns per record; ``detected_at`` honours a zone suffix, else UTC."""
    keep = keep or []
    d = _decoded(records, ALERT_JSON, keep)
    return d.select(
        *keep,
        *[_field(f, ALERT_JSON) for f in ALERT_FIELDS],
    )


def encode_records(rows: DataFrame, key: str) -> DataFrame:
    """Key text and the whole row as a JSON object (NULL fields left out)."""
    return rows.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*rows.columns), {"timestampFormat": ISO_MICROS_UTC}).alias("value"),
    )


def publish_trades(trades: DataFrame) -> DataFrame:
    """Trade-topic records: key ``symbol``, value the whole row as JSON."""
    return encode_records(trades, "symbol")


def publish_alerts(payloads: DataFrame) -> DataFrame:
    """Alert-topic records: key ``alert_id``, value the ten payload fields as JSON."""
    return encode_records(payloads.select(*ALERT_FIELDS), "alert_id")


def write_records(records: DataFrame, path: str, checkpoint: str | None = None):
    """Append key/value records to a folder of JSON lines (a topic stand-in).

    A streaming frame needs ``checkpoint``; the file sink then writes each
    micro-batch exactly once, so a restart neither loses nor repeats records.
    Returns the started query for a stream, None for a batch.
    """
    if records.isStreaming:
        return (records.writeStream.format("json").option("path", path)
                .option("checkpointLocation", checkpoint).outputMode("append").start())
    records.write.mode("append").json(path)
    return None


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Write key/value records to a Kafka topic (needs the Kafka connector)."""
    if records.isStreaming:
        return (records.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).outputMode("append").start())
    (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
    return None


def kafka_topic_writer(bootstrap_servers: str, topic: str):
    """A per-micro-batch writer of key/value records to Kafka, for ``foreachBatch`` sinks.

    Kafka appends, so a micro-batch replayed after a failure is published
    again; consumers de-duplicate by key, as the latest-alerts table does.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        write_kafka(records, bootstrap_servers, topic)
    return write
