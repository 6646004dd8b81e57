"""Lookups and summaries over the stored tables.

Each takes optional filters, where an omitted or empty filter means no
filter and text compares exactly. Newest-first lists are top-k queries:
``orderBy(...).limit(k)`` plans as a bounded per-partition top-k
(``TakeOrderedAndProject``), never a full sort, and the row's key closes
every order so that limits repeat. Ranks are numbered after the limit, over
at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bars import ARCHIVE_TIE_ORDER, archive_view
from .features import volume_ratio
from .store import pick_per_key


def _given(v) -> bool:
    return v is not None and not (isinstance(v, str) and v == "")


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _filtered(df: DataFrame, **equals) -> DataFrame:
    for c, v in equals.items():
        if _given(v):
            df = df.where(F.col(c) == _value(v))
    return df


def _ranked(top: DataFrame, order) -> DataFrame:
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def search_trades(archive: DataFrame, symbol: str | None = None, start_time=None, end_time=None,
                  size: int = 100, max_size: int = 500) -> DataFrame:
    """Archived trades by optional symbol and inclusive time range, newest first."""
    if size > max_size:
        raise ValueError(f"size {size} is over the limit of {max_size}")
    df = _filtered(archive, symbol=symbol)
    # A stored archive partitioned by event date is pruned to the dates in range.
    dated = "event_date" in archive.columns
    if _given(start_time):
        df = df.where(F.col("timestamp") >= F.lit(start_time).cast("timestamp"))
        if dated:
            df = df.where(F.col("event_date") >= F.to_date(F.lit(start_time).cast("timestamp")))
    if _given(end_time):
        df = df.where(F.col("timestamp") <= F.lit(end_time).cast("timestamp"))
        if dated:
            df = df.where(F.col("event_date") <= F.to_date(F.lit(end_time).cast("timestamp")))
    order = [F.col("timestamp").desc_nulls_last(), F.col("trade_id").asc_nulls_first()]
    return _ranked(df.orderBy(*order).limit(size), order)


def search_deliveries(trades: DataFrame, **search) -> DataFrame:
    """:func:`search_trades` over the archive view of a raw feed, in two steps.

    The trades found are chosen from the few columns that decide it; only their
    own deliveries (at most ``max_size`` ids) are then read whole.
    """
    chosen = search_trades(archive_view(trades.select("trade_id", "ingested_at", *ARCHIVE_TIE_ORDER)), **search)
    found = trades.join(F.broadcast(chosen.select("trade_id")), "trade_id", "left_semi")
    return search_trades(archive_view(found.select(*trades.columns)), **search)


def _alert_order():
    return [F.col("detected_at").desc_nulls_last(), F.col("alert_id").asc_nulls_first(),
            F.col("alert_type").asc_nulls_first()]


def recent_alerts(latest: DataFrame, symbol=None, alert_type=None, severity=None,
                  size: int = 50) -> DataFrame:
    """Newest alerts, filters applied before the limit."""
    df = _filtered(latest, symbol=symbol, alert_type=alert_type, severity=severity)
    order = _alert_order()
    return _ranked(df.orderBy(*order).limit(size), order)


def alerts_by_severity(latest: DataFrame, symbol=None, alert_type=None, severity=None,
                       limit: int = 50, max_limit: int = 100) -> DataFrame:
    """Newest alerts by symbol and type, then the severity filter after the limit.

    So fewer rows than match may return; ``rank`` is the position before the
    severity filter.
    """
    if limit > max_limit:
        raise ValueError(f"limit {limit} is over the limit of {max_limit}")
    df = _filtered(latest, symbol=symbol, alert_type=alert_type)
    order = _alert_order()
    top = _ranked(df.orderBy(*order).limit(limit), order)
    return _filtered(top, severity=severity)


def recent_alert_history(history: DataFrame, symbol=None, limit: int = 50) -> DataFrame:
    df = _filtered(history, symbol=symbol)
    return df.orderBy(F.col("detected_at").desc_nulls_last(), F.col("alert_id").asc()).limit(limit)


def alert_by_id(latest: DataFrame, alert_id: str | Column) -> DataFrame:
    """Every stored alert with this id (one per alert type); none for an unknown id."""
    return latest.where(F.col("alert_id") == _value(alert_id))


def instrument_view(instruments: DataFrame) -> DataFrame:
    return instruments.select(
        "symbol", "symbol_full", "name", "sector",
        F.coalesce(F.col("volatility").cast("double"), F.lit(0.0)).alias("volatility"))


def list_instruments(instruments: DataFrame) -> DataFrame:
    return instrument_view(instruments).orderBy("symbol")


def instrument_by_symbol(instruments: DataFrame, symbol: str) -> DataFrame:
    """The instrument whose symbol equals the upper-cased argument (no trimming)."""
    return instrument_view(instruments.where(F.col("symbol") == F.upper(_value(symbol))))


def recent_daily_bars(daily: DataFrame, symbol: str, days: int = 30) -> DataFrame:
    """The latest ``days`` stored rows of one symbol, newest first."""
    return daily.where(F.col("symbol") == _value(symbol)).orderBy(F.col("trade_date").desc()).limit(days)


def active_model(registry: DataFrame, model_name: str) -> DataFrame:
    """The active version with the latest training date; ties to the greater version."""
    return (registry.where((F.col("model_name") == F.lit(model_name)) & (F.col("active") == F.lit(True)))
            .orderBy(F.col("training_date").desc(), F.col("version").desc()).limit(1))


def symbol_summary(archive: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` symbols with most archived trades: counts, mean price, total volume."""
    per_symbol = archive.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.count("trade_id").alias("trade_ids"),
        F.avg("price").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
    )
    return per_symbol.orderBy(F.col("trade_count").desc(), F.col("symbol").asc()).limit(top)


def alert_stats(history: DataFrame, with_times: bool = True) -> DataFrame:
    """Per alert type and severity: count, mean threshold (0 when NULL), first and last detection.

    ``with_times=False`` gives the stream consumer's shorter form without the two times.
    """
    times = [F.min("detected_at").alias("first_detected"),
             F.max("detected_at").alias("last_detected")] if with_times else []
    stats = history.groupBy("alert_type", "severity").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.avg(F.col("threshold_value").cast("double")), F.lit(0.0)).alias("avg_threshold"),
        *times,
    )
    return stats.orderBy(F.col("count").desc(), F.col("alert_type").asc_nulls_first(),
                         F.col("severity").asc_nulls_first())


def alert_totals(history: DataFrame) -> DataFrame:
    """Total stored alerts: the sum of the per-group counts, 0 for none."""
    return alert_stats(history, with_times=False).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_alerts"))


def alert_rate_timeline(history: DataFrame, period: str = "1 hour") -> DataFrame:
    """Number of alerts in each period that has any, by detection time; periods count from 1970 in UTC."""
    return (history.groupBy(F.window("detected_at", period).start.alias("period_start"))
            .agg(F.count("*").alias("alerts")).orderBy("period_start"))


def alert_case_report(history: DataFrame, daily: DataFrame, instruments: DataFrame) -> DataFrame:
    """One case per symbol and UTC day with alerts, beside the instrument and that day's figures.

    Cases without an instrument or a daily bar keep NULLs there. Should a
    symbol or a day be stored twice, the least row stands for it.
    """
    def one(rows: DataFrame, keys: list[str], *fields: str) -> DataFrame:
        return pick_per_key(rows.select(*keys, *fields), keys, F.struct(*fields), last=False)

    day = ["symbol", "trade_date"]
    cases = history.groupBy("symbol", F.to_date("detected_at").alias("trade_date")).agg(
        F.count("*").alias("alerts"),
        F.count_if(~F.coalesce("investigated", F.lit(False))).alias("open_alerts"),
        F.array_sort(F.collect_set("alert_type")).alias("alert_types"))
    return (cases.join(one(instruments, ["symbol"], "name", "sector"), "symbol", "left")
            .join(one(daily, day, "close_price", "price_change_pct", "total_volume"), day, "left")
            .join(volume_ratio(daily).groupBy(*day).agg(F.min("volume_ratio").alias("volume_ratio")), day, "left")
            .select(*day, "name", "sector", "close_price", "price_change_pct", "total_volume", "volume_ratio",
                    "alerts", "open_alerts", "alert_types"))
