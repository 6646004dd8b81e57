"""Price and volume bars: tumbling intraday windows and calendar days.

Bars group by ``(symbol, window)``, so even an instrument that carries a large
share of all trades spreads over many groups, and every aggregate here is
algebraic (count, sum, moments, and the minimum and maximum of an order struct
for open and close), so Spark combines map-side before the shuffle. The same
functions run on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bar_volatility, pct_change, thousands


def _bar_aggregates(order: list, high_name="max_price", low_name="min_price"):
    """Count, volume, price moments and extremes, and the first and last rows.

    The first and last rows are the least and greatest of one struct per row
    holding the order columns with the price last; open and close are its price
    field. This picks the same rows as ``min_by``/``max_by`` over the order but
    builds the struct once per row.
    """
    ordered = F.struct(*order, F.col("price").alias("__price"))
    return [
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("volume").alias("total_volume"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias(low_name),
        F.max("price").alias(high_name),
        F.stddev_samp("price").alias("price_stddev"),
        F.min(ordered).alias("__first"),
        F.max(ordered).alias("__last"),
    ]


def window_bars(trades: DataFrame, duration: str = "1 minute",
                arrival: str = "ingested_at", extra: dict[str, Column] | None = None) -> DataFrame:
    """Tumbling bars per symbol: ``[window_start, window_end)``.

    Open and close are the prices of the first and last trade by
    ``(timestamp, trade_id, arrival)``; rows tied on all three are ordered by
    price (NULL first), so the result never depends on partitioning. Rows without an event time are left
    out; NULL symbols form their own group. Empty windows give no row.
    ``price_change_pct`` is open-to-close in percent (NULL for a zero or NULL
    open) and ``volatility`` is deviation over mean (0 when the mean is not
    positive; NULL deviation for fewer than two prices stays NULL). ``extra``
    names further aggregates of a bar's trades, added as last columns.
    """
    extra = extra or {}
    bars = (
        trades.where(F.col("timestamp").isNotNull())
        .groupBy("symbol", F.window("timestamp", duration).alias("window"))
        .agg(*_bar_aggregates(["timestamp", "trade_id", arrival]), *(c.alias(n) for n, c in extra.items()))
    )
    return _finished_bars(bars, extra)


def _finished_bars(bars: DataFrame, extra) -> DataFrame:
    """The columns of a bar from its aggregates."""
    bars = bars.withColumns({"open_price": F.col("__first.__price"), "close_price": F.col("__last.__price")})
    return bars.select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "trade_count", "total_volume", "avg_price", "min_price", "max_price",
        "price_stddev", "open_price", "close_price",
        pct_change("close_price", "open_price").alias("price_change_pct"),
        bar_volatility("price_stddev", "avg_price").alias("volatility"), *extra,
    )


def window_bars_by_label(trades: DataFrame, label: str, duration: str = "1 minute",
                         arrival: str = "ingested_at") -> DataFrame:
    """:func:`window_bars` with ``labels``, an array of (label, trades) per bar, in one pass over the trades.

    Trades are aggregated by bar and label first; the labels' parts of a bar
    then merge into the bar. Trades without an event time, which belong to no
    bar, form a row per symbol with a NULL ``window_start``.
    """
    micros = F.expr(f"unix_micros(timestamp_seconds(0) + interval {duration}) - unix_micros(timestamp_seconds(0))")
    at = F.unix_micros("timestamp")
    start = at - F.pmod(at, micros)
    parts = trades.groupBy("symbol", start.alias("start"), F.col(label).alias("label")) \
        .agg(*_bar_aggregates(["timestamp", "trade_id", arrival]), F.count("price").alias("prices"))
    part = F.struct("label", "trade_count", "prices", "avg_price", "price_stddev")
    merged = parts.groupBy("symbol", "start").agg(
        F.sum("trade_count").alias("trade_count"), F.sum("total_volume").alias("total_volume"),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.min("__first").alias("__first"), F.max("__last").alias("__last"),
        F.sum("prices").alias("prices"), F.sum(F.col("avg_price") * F.col("prices")).alias("price_sum"),
        F.collect_list(part).alias("parts"))
    mean = F.try_divide("price_sum", "prices")
    # squared deviations from the bar's mean: those within each part and those of the parts' means
    squares = F.aggregate("parts", F.lit(0.0), lambda total, p: total + F.coalesce(p["price_stddev"] ** 2 * (p["prices"] - 1), F.lit(0.0))
                          + F.coalesce((p["avg_price"] - F.col("avg_price")) ** 2 * p["prices"], F.lit(0.0)))
    window = F.struct(F.timestamp_micros("start").alias("start"), F.timestamp_micros(F.col("start") + micros).alias("end"))
    bars = merged.withColumns({"avg_price": mean, "window": window}).withColumns({
        "price_stddev": F.when(F.col("prices") > 1, F.sqrt(squares / (F.col("prices") - 1))),
        "labels": F.transform("parts", lambda p: F.struct(p["label"].alias("label"), p["trade_count"].alias("trades")))})
    return _finished_bars(bars, ["labels"])


# Tie order among deliveries of one trade with the same arrival (they should be
# the same delivery): the greatest row wins, compared on these columns first,
# then on the remaining ones in table order. Daily bars need only these, so a
# narrowed feed resolves to the same values.
ARCHIVE_TIE_ORDER = ("symbol", "price", "volume", "timestamp")


def archive_view(trades: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """The trade archive: per non-NULL trade_id, the latest delivery.

    Deliveries resolve with ``max(struct(arrival, row))`` in a grouped
    aggregate, which Spark pre-aggregates per partition, so a trade_id that is
    redelivered many times never lands whole in one task. Callers that need
    only some columns pass a narrowed frame, which shrinks the shuffle.
    """
    lead = [c for c in ARCHIVE_TIE_ORDER if c in trades.columns]
    rest = [c for c in trades.columns if c not in ("trade_id", arrival, *lead)]
    latest = F.max(F.struct(arrival, *lead, *rest)).alias("d")
    return (
        trades.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(latest)
        .select(*[F.col(f"d.{c}").alias(c) if c != "trade_id" else F.col("trade_id")
                  for c in trades.columns])
    )


def daily_bars(trades: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One bar per symbol and UTC calendar date of the event time.

    Expects archived trades (one row per trade_id); rows without symbol or
    event time are left out. Open and close follow ``(timestamp, trade_id)``.
    Volatility is NULL when the deviation is NULL (fewer than two prices).
    ``extra`` is as in :func:`window_bars`.
    """
    extra = extra or {}
    bars = (
        trades.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("symbol", F.to_date("timestamp").alias("trade_date"))
        .agg(*_bar_aggregates(["timestamp", "trade_id"], "high_price", "low_price"), *(c.alias(n) for n, c in extra.items()))
        .withColumns({"open_price": F.col("__first.__price"), "close_price": F.col("__last.__price")})
    )
    vol = F.when(F.col("price_stddev").isNull(), F.lit(None).cast("double")) \
        .otherwise(bar_volatility("price_stddev", "avg_price"))
    return bars.select(
        "symbol", "trade_date", "open_price", "close_price", "high_price",
        "low_price", "total_volume", "trade_count",
        pct_change("close_price", "open_price").alias("price_change_pct"),
        vol.alias("volatility"), *extra,
    )


def daily_bars_from_trades(trades: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Daily bars over the archive view of a raw trade feed.

    Only the columns the bars use travel through the de-duplication shuffle.
    """
    needed = trades.select("trade_id", "ingested_at", *ARCHIVE_TIE_ORDER)
    return daily_bars(archive_view(needed), extra)


def flag_volume_spikes(bars: DataFrame, threshold: float = 50_000) -> DataFrame:
    """Keep every bar; add ``volume_spike`` (strict) and ``volume_spike_ratio``."""
    vol = F.col("total_volume")
    return bars.withColumns({
        "volume_spike": F.coalesce(vol > F.lit(threshold), F.lit(False)),
        "volume_spike_ratio": vol.cast("double") / F.lit(float(threshold)),
    })


def bar_report(bars: DataFrame) -> DataFrame:
    """Monitor view of bars: figures as text with fixed places."""
    return bars.select(
        "symbol", "window_start", "trade_count",
        thousands("total_volume", 0).alias("volume"),
        thousands("avg_price", 2).alias("avg_price"),
        thousands("price_change_pct", 2).alias("change_%"),
        thousands("volatility", 4).alias("volatility"),
    )
