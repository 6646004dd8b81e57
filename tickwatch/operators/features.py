"""Daily model features and the sequences both anomaly models read.

All features come from one window specification, ``w`` = per symbol ordered
by trade date, whose frames count rows, not calendar days, so missing dates
are bridged. Daily bars hold one row per symbol and day, so a window partition
is bounded by the length of the history, never by trade volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import relative_change
from ..schemas import SEQUENCE_FEATURES

MEASURES = [
    "open_price", "close_price", "high_price", "low_price", "total_volume",
    "trade_count", "price_change_pct", "volatility",
]
DERIVED = ["ma5_price", "ma5_volume", "price_momentum", "volume_ratio",
           "volatility_change", "price_range"]
FEATURE_COLUMNS = MEASURES + DERIVED

LOOKBACK_COLUMNS = [
    "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
    "total_volume", "trade_count", "price_change_pct", "volatility",
]


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("trade_date")


def history_lookback(daily: DataFrame, as_of: date | str | Column | None = None,
                     days: int = 30, ordered: bool = True) -> DataFrame:
    """Daily bars dated strictly after ``as_of - days`` (no upper bound).

    ``as_of`` defaults to today. The date filter reaches the Parquet scan.
    ``ordered`` sorts by symbol and date for display; pipelines that window by
    symbol anyway pass ``False`` and save the global sort.
    """
    as_of_col = F.current_date() if as_of is None else (
        as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date"))
    recent = daily.where(F.col("trade_date") > F.date_sub(as_of_col, days)).select(*LOOKBACK_COLUMNS)
    return recent.orderBy("symbol", "trade_date") if ordered else recent


def as_measures(daily: DataFrame) -> DataFrame:
    """Rows with a symbol, the eight measures as double."""
    return daily.where(F.col("symbol").isNotNull()).select(
        "symbol", "trade_date", *[F.col(c).cast("double").alias(c) for c in MEASURES])


def _full_mean(c: str, n: int = 5) -> Column:
    frame = _by_symbol().rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def _previous_known(c: str) -> Column:
    return F.last(c, ignorenulls=True).over(_by_symbol().rowsBetween(Window.unboundedPreceding, -1))


def add_features(measures: DataFrame) -> DataFrame:
    """Add the six derived features over every row (before any is dropped).

    ``ma5_*`` are NULL unless all five values exist; momentum and volatility
    change compare with the last known earlier value (gaps filled forward);
    a zero divisor gives NULL.
    """
    return measures.select(
        "*",
        _full_mean("close_price").alias("ma5_price"),
        _full_mean("total_volume").alias("ma5_volume"),
    ).select(
        "*",
        relative_change("close_price", _previous_known("close_price")).alias("price_momentum"),
        F.try_divide(F.col("total_volume"), F.col("ma5_volume")).alias("volume_ratio"),
        relative_change("volatility", _previous_known("volatility")).alias("volatility_change"),
        F.try_divide(F.col("high_price") - F.col("low_price"), F.col("close_price")).alias("price_range"),
    )


def moving_averages(daily: DataFrame) -> DataFrame:
    return add_features(as_measures(daily)).select("symbol", "trade_date", "ma5_price", "ma5_volume")


def price_momentum(daily: DataFrame) -> DataFrame:
    return add_features(as_measures(daily)).select("symbol", "trade_date", "price_momentum")


def volume_ratio(daily: DataFrame) -> DataFrame:
    return add_features(as_measures(daily)).select("symbol", "trade_date", "volume_ratio")


def volatility_change(daily: DataFrame) -> DataFrame:
    return add_features(as_measures(daily)).select("symbol", "trade_date", "volatility_change")


def price_range(daily: DataFrame) -> DataFrame:
    return add_features(as_measures(daily)).select("symbol", "trade_date", "price_range")


def feature_table(daily: DataFrame) -> DataFrame:
    """Eight measures plus six features; rows with any NULL or NaN dropped."""
    feats = add_features(as_measures(daily))
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return feats.where(complete).select("symbol", "trade_date", *FEATURE_COLUMNS)


def sliding_sequences(features: DataFrame, length: int = 10,
                      columns: list[str] = SEQUENCE_FEATURES) -> DataFrame:
    """Stride-1 runs of ``length`` feature rows per symbol, oldest first.

    The sequence window reuses the symbol partitioning of the feature window,
    so it adds no shuffle. A symbol with n rows gives ``max(0, n - length + 1)``.
    """
    frame = _by_symbol().rowsBetween(-(length - 1), 0)
    step = F.array(*[F.col(c).cast("double") for c in columns])
    return (
        features.select("symbol", F.col("trade_date").alias("end_date"),
                        F.collect_list(step).over(frame).alias("sequence"))
        .where(F.size("sequence") == length)
    )
