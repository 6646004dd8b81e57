"""Trade-level operators: enrichment, time columns, running statistics,
scenario injection for back-testing and ingest counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_timestamp
from ..session import checkpoint_root
from .bars import window_bars_by_label
from .joins import join_small
from .rules import RuleRegistry, match_labels


def add_time_columns(trades: DataFrame, as_of=None) -> DataFrame:
    """Add ``processing_time`` (one value per run) and the event's UTC hour and minute."""
    return trades.withColumns({
        "processing_time": as_timestamp(as_of),
        "hour": F.hour("timestamp"),
        "minute": F.minute("timestamp"),
    })


def enrich_trades(trades: DataFrame, instruments: DataFrame, suffix: str = ".XQ") -> DataFrame:
    """Complete trades from the instrument table, matched on ``symbol_full``.

    ``symbol`` becomes ``symbol_full`` without the exchange suffix, ``name``
    the instrument's name, ``price_change_pct`` the change from the base price
    in percent (2 places, half up) when the base price is positive, and a
    missing ``trade_id`` becomes ``<symbol>_<epoch microseconds>``.
    """
    ref = instruments.select(
        F.col("symbol_full").alias("__full"), F.col("name").alias("__name"),
        F.col("base_price").cast("double").alias("__base"), F.lit(True).alias("__matched"))
    joined = join_small(trades, ref, trades["symbol_full"] == ref["__full"], "left")
    full = F.col("symbol_full")
    bare = F.when(full.endswith(F.lit(suffix)),
                  F.expr(f"substring(symbol_full, 1, char_length(symbol_full) - {len(suffix)})")
                  ).otherwise(full)
    symbol = F.when(full.isNotNull(), bare).otherwise(F.col("symbol"))
    matched = F.col("__matched").isNotNull()
    change = F.when(matched & (F.col("__base") > 0),
                    F.round((F.col("price") - F.col("__base")) / F.col("__base") * 100, 2))
    out = joined.withColumns({
        "symbol": symbol,
        "name": F.when(matched, F.col("__name")).otherwise(F.col("name")),
        "price_change_pct": change,
    })
    out = out.withColumn("trade_id", F.coalesce(
        F.col("trade_id"),
        F.concat(F.col("symbol"), F.lit("_"), F.unix_micros("timestamp").cast("string"))))
    return out.select(*trades.columns)


def scenario_draw(seed: int, trade_id: str | Column = "trade_id") -> tuple[Column, Column]:
    """Repeatable uniform draw ``u`` in [0, 1) and kind ``k`` in {0, 1, 2} per trade.

    ``h`` is the lower-case hex MD5 of ``'<seed>:<trade_id>'``; ``u`` is its
    first 8 hex digits over 2^32 and ``k`` the next 8 modulo 3. Any engine with
    MD5 can repeat the draw.
    """
    tid = F.col(trade_id) if isinstance(trade_id, str) else trade_id
    h = F.md5(F.concat(F.lit(f"{seed}:"), tid))
    u = F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(float(2 ** 32))
    k = F.conv(F.substring(h, 9, 8), 16, 10).cast("bigint") % F.lit(3)
    return u, k


# Injected patterns: label, price factor and volume factor, by kind k.
SCENARIOS = (("pump", 1.2, 15), ("dump", 0.8, 15), ("wash", 1.0, 30))


def inject_scenarios(trades: DataFrame, seed: int = 42, rate: float = 0.05) -> DataFrame:
    """Label a repeatable sample of trades as pump, dump or wash and distort them.

    A row with a trade_id is chosen when its draw ``u < rate``; kind 0 is a
    pump (price x1.2, volume x15), 1 a dump (price x0.8, volume x15) and 2 a
    wash (volume x30). Redeliveries of a trade are treated alike; other rows
    are unchanged. Nulls stay NULL and nothing is rounded.
    """
    u, k = scenario_draw(seed)
    chosen = F.col("trade_id").isNotNull() & (u < F.lit(rate))

    def by_kind(values, otherwise):
        expr = None
        for kind, v in enumerate(values):
            expr = (F.when(k == kind, v) if expr is None else expr.when(k == kind, v))
        return F.when(chosen, expr.otherwise(otherwise)).otherwise(otherwise)

    price = F.col("price")
    volume = F.col("volume")
    return trades.withColumns({
        "anomaly_type": by_kind([F.lit(s[0]) for s in SCENARIOS], F.col("anomaly_type")),
        "price": by_kind([price * F.lit(s[1]) if s[1] != 1.0 else price for s in SCENARIOS], price),
        "volume": by_kind([volume * F.lit(s[2]) for s in SCENARIOS], volume),
    })


def backtest_scenarios(labelled: DataFrame, rules=None, duration: str = "1 minute",
                       arrival: str = "ingested_at") -> DataFrame:
    """How many labelled trades land in bars raising each alert type.

    For each ``(anomaly_type, alert_type)``: ``trades`` counts rows of that
    label inside bars raising that type and ``bars`` the distinct such bars.
    ``alert_type`` is NULL for bars raising nothing; rows without an event
    time count there with 0 bars. The trades are read once.
    """
    rules = list(RuleRegistry.default() if rules is None else rules)
    in_bar = F.col("window_start").isNotNull()
    types = F.when(in_bar, F.transform(match_labels(rules), lambda m: m["alert_type"]))
    raised = window_bars_by_label(labelled, "anomaly_type", duration, arrival) \
        .select("labels", in_bar.cast("bigint").alias("bar"), F.explode_outer(types).alias("alert_type"))
    return (raised.select("bar", "alert_type", F.inline("labels"))
            .groupBy(F.col("label").alias("anomaly_type"), "alert_type")
            .agg(F.sum("trades").alias("trades"), F.sum("bar").alias("bars")))


def ingest_counts(trades: DataFrame) -> DataFrame:
    """Rows handled and rows carrying an anomaly label."""
    return trades.agg(F.count(F.lit(1)).alias("rows"), F.count("anomaly_type").alias("labelled"))


RANGE_ROWS = 200_000  # rows of one symbol and time bucket sorted together, on average


def _range_cuts(rows: DataFrame, keys: list[str], place: Column, range_rows: int) -> DataFrame:
    """Where to cut each key's rows, ordered by ``place``, into ranges of about ``range_rows``.

    One row in ``range_rows``, drawn by hash, is a cut, so keys with more rows
    have more cuts and most keys none. The draw is the same whenever it is repeated.
    """
    drawn = F.pmod(F.xxhash64(*keys, place), F.lit(range_rows)) == 0
    return rows.where(drawn).groupBy(*keys).agg(F.sort_array(F.collect_set(place)).alias("__cuts"))


def running_totals(trades: DataFrame, arrival: str | Column = "ingested_at",
                   bucket: str = "1 hour", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per row, the symbol's totals so far in ``(timestamp, trade_id, arrival)`` order.

    Adds ``run_volume`` (sum of non-NULL volumes, NULL while none),
    ``run_price_sum``, ``run_price_count`` and ``run_rows``. Rows without an
    event time are left out and a NULL symbol is its own group.

    A single window over a whole symbol would sort a heavily traded instrument
    in one task, so the scan runs in two levels: running sums within ranges of
    the symbol's rows, plus the totals of its earlier ranges from a small table
    with one row per range. A range is a time bucket, or a piece of one that
    has more than about ``range_rows`` rows. The result equals the one-window result.
    """
    arr = F.col(arrival) if isinstance(arrival, str) else arrival
    cols = trades.columns
    # NULL-free key columns stand for the (nullable) symbol, so partitioning,
    # aggregation and the offset join all use plain equality on the same keys
    # and the raw rows are shuffled only once.
    bucket_keys = ["__sn", "__sv", "__bucket"]
    keys = [*bucket_keys, "__range"]
    rows = (trades.where(F.col("timestamp").isNotNull())
            .withColumns({"__arr": arr,
                          "__sn": F.col("symbol").isNull(),
                          "__sv": F.coalesce(F.col("symbol"), F.lit("")),
                          "__bucket": F.window("timestamp", bucket).start}))
    place = F.struct("timestamp", "trade_id", "__arr")
    checkpoint_root(trades.sparkSession)
    cuts = _range_cuts(rows, bucket_keys, place, range_rows).checkpoint()
    rows = join_small(rows, cuts, bucket_keys, "left").withColumn(
        "__range", F.coalesce(F.size(F.filter("__cuts", lambda cut: cut <= place)), F.lit(0))).drop("__cuts")
    # Rows tied on the order key are ranked by their remaining fields (NULL first).
    ties = [c for c in cols if c not in ("symbol", "timestamp", "trade_id") and c != arrival]
    within = Window.partitionBy(*keys).orderBy("timestamp", "trade_id", "__arr", *ties)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*",
        F.sum("volume").over(upto).alias("__vs"),
        F.sum("price").over(upto).alias("__ps"),
        F.count("price").over(upto).alias("__pc"),
        F.row_number().over(within).alias("__n"),
    )
    # One row per range; the raw rows are read a second time for them.
    totals = local.groupBy(*keys).agg(
        F.sum("volume").alias("vs"), F.sum("price").alias("ps"),
        F.count("price").alias("pc"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("__sn", "__sv").orderBy("__bucket", "__range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        F.sum("vs").over(before).alias("__vs0"), F.sum("ps").over(before).alias("__ps0"),
        F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("__pc0"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__n0"))
    joined = local.join(offsets, keys, "inner")
    return joined.select(
        *cols,
        plus_nullable("__vs0", "__vs").alias("run_volume"),
        plus_nullable("__ps0", "__ps").alias("run_price_sum"),
        (F.col("__pc0") + F.col("__pc")).alias("run_price_count"),
        (F.col("__n0") + F.col("__n")).cast("bigint").alias("run_rows"),
    )


def plus_nullable(a: str, b: str) -> Column:
    """``a + b`` where a NULL side counts as absent (NULL only when both are)."""
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)) \
        .otherwise(F.col(a) + F.col(b))


def running_stats(trades: DataFrame, arrival: str | Column = "ingested_at",
                  bucket: str = "1 hour", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per symbol in time order: cumulative volume, running average price, position.

    Order is ``(timestamp, trade_id, arrival)``; see :func:`running_totals`.
    """
    return finish_running_stats(running_totals(trades, arrival, bucket, range_rows), trades.columns)


def finish_running_stats(totals: DataFrame, columns: list[str]) -> DataFrame:
    return totals.select(
        *columns,
        F.col("run_volume").alias("cumulative_volume"),
        F.try_divide(F.col("run_price_sum"), F.col("run_price_count")).alias("running_avg_price"),
        F.col("run_rows").alias("trade_sequence"),
    )
