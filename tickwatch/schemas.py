"""Declared schemas. Every schema is written once here and never inferred."""

from pyspark.sql import types as T

# Decoded trade message: the nine fields of one trade.
TRADE_FIELDS = [
    "symbol", "symbol_full", "name", "price", "volume", "price_change_pct",
    "timestamp", "trade_id", "anomaly_type",
]

# Wire form of a trade message; the event time stays text until it is parsed
# with a tolerant parser, so a bad value nulls only that field.
TRADE_JSON = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("symbol_full", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("price_change_pct", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
])

# Wire form of an alert message.
ALERT_JSON = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("threshold_value", T.DoubleType()),
    T.StructField("detected_at", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

ALERT_FIELDS = [f.name for f in ALERT_JSON.fields]

# Raw records of a message topic (the Kafka source's columns).
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

BAR_COLUMNS = [
    "symbol", "window_start", "window_end", "trade_count", "total_volume",
    "avg_price", "min_price", "max_price", "price_stddev", "open_price",
    "close_price", "price_change_pct", "volatility",
]

HISTORY_COLUMNS = [
    "alert_id", "symbol", "alert_type", "severity", "description", "price",
    "volume", "threshold_value", "detected_at", "investigated",
    "investigation_notes", "created_at",
]

DAILY_BAR_COLUMNS = [
    "symbol", "trade_date", "open_price", "close_price", "high_price",
    "low_price", "total_volume", "trade_count", "price_change_pct", "volatility",
]

# Stored decimal scales of the daily-bar table.
DAILY_BAR_DECIMALS = {
    "open_price": "decimal(10,2)",
    "close_price": "decimal(10,2)",
    "high_price": "decimal(10,2)",
    "low_price": "decimal(10,2)",
    "price_change_pct": "decimal(6,2)",
    "volatility": "decimal(6,4)",
}

INSTRUMENT_COLUMNS = [
    "symbol", "symbol_full", "name", "sector", "base_price", "volatility",
    "created_at", "updated_at",
]

# Model feature order for sequences; saved models depend on it.
SEQUENCE_FEATURES = [
    "close_price", "total_volume", "price_change_pct", "volatility",
    "ma5_price", "ma5_volume", "price_momentum", "volume_ratio",
    "volatility_change", "price_range",
]
