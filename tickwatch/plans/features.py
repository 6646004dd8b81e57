"""Feature and model-input jobs over the stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import scaling
from ..operators import features as FT
from ..session import scratch_path
from ..sources.tables import read_table
from .clock import AS_OF_DATE

SEQUENCE_LENGTH = 10
LOOKBACK_DAYS = 30


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return FT.moving_averages(_daily(spark, root))


def price_momentum(spark: SparkSession, root: str) -> DataFrame:
    return FT.price_momentum(_daily(spark, root))


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    return FT.volume_ratio(_daily(spark, root))


def volatility_change(spark: SparkSession, root: str) -> DataFrame:
    return FT.volatility_change(_daily(spark, root))


def price_range(spark: SparkSession, root: str) -> DataFrame:
    return FT.price_range(_daily(spark, root))


def history_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars of the 30 days up to the last stored trading day, in order."""
    return FT.history_lookback(_daily(spark, root), AS_OF_DATE, LOOKBACK_DAYS)


def history_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and distinct symbols of the training input."""
    recent = FT.history_lookback(_daily(spark, root), AS_OF_DATE, LOOKBACK_DAYS, ordered=False)
    return recent.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols"))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows over the whole stored daily history."""
    return FT.feature_table(_daily(spark, root))


def sliding_sequences(spark: SparkSession, root: str) -> DataFrame:
    return FT.sliding_sequences(FT.feature_table(_daily(spark, root)), SEQUENCE_LENGTH)


def normalize_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Scaled sequences; the means and deviations are written for scoring later ones alike."""
    scaled, scaler = scaling.normalize_sequences(sliding_sequences(spark, root))
    scaler.to_frame(spark).write.parquet(scratch_path(spark, "models/scaler"))
    return scaled


def flatten_sequences(spark: SparkSession, root: str) -> DataFrame:
    return scaling.flatten_sequences(normalize_sequences(spark, root))


def training_sequences(daily: DataFrame, as_of=AS_OF_DATE, days: int = LOOKBACK_DAYS,
                       length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Unscaled model sequences from the last ``days`` days of daily bars."""
    recent = FT.history_lookback(daily, as_of, days, ordered=False)
    return FT.sliding_sequences(FT.feature_table(recent), length)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Scaled ten-day sequences from the last 30 days, the models' training input."""
    scaled, _ = scaling.normalize_sequences(training_sequences(_daily(spark, root)))
    return scaled
