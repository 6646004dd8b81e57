"""Lasting daily bars that remember which increments they hold.

Merging an increment adds its volumes and counts to a bar, so merging the same
trades twice would count them twice. The store therefore keeps one increment
per source, apart from the bars that it started from. A source that runs again
replaces its own increment, and the table is merged anew from what is kept:
repeating a run changes nothing, and a source that has grown or was corrected
counts once, as it now is. Sources must not share trades.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DAILY_BAR_COLUMNS
from ..sources.runs import finished_runs, list_run
from .store import merge_daily_bars, to_stored_daily


def _whole_sum(column: str):
    """The sum, NULL if any value is."""
    return F.when(F.count(column) == F.count(F.lit(1)), F.sum(column)).alias(column)


def combine_increments(increments: list[DataFrame]) -> DataFrame:
    """One increment that merges like the given ones in their order.

    The grouping takes one shuffle, whatever their number.
    """
    if len(increments) == 1:
        return increments[0]
    rows = None
    for place, increment in enumerate(increments):
        placed = increment.select(F.lit(place).alias("place"), *DAILY_BAR_COLUMNS)
        rows = placed if rows is None else rows.unionByName(placed)
    last = F.max(F.struct("place", "close_price", "price_change_pct", "volatility"))
    return rows.groupBy("symbol", "trade_date").agg(
        F.min(F.struct("place", "open_price"))["open_price"].alias("open_price"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        _whole_sum("total_volume"), _whole_sum("trade_count"),
        *[last[c].alias(c) for c in ("close_price", "price_change_pct", "volatility")],
    ).select(*DAILY_BAR_COLUMNS)


def merge_source(increment: DataFrame, store: str, source: str, start: DataFrame) -> None:
    """Make ``increment`` what ``source`` contributes to the bars of ``store``.

    ``start`` holds the bars from before any increment; only the store's first run reads it.
    """
    spark = increment.sparkSession
    done, part = finished_runs(spark, store), uuid.uuid4().hex

    def stored(of: str, table: str) -> DataFrame:
        return spark.read.parquet(f"{store}/parts/{of}/{table}")

    to_stored_daily(increment).write.parquet(f"{store}/parts/{part}/increment")
    if not done:
        start.select(*DAILY_BAR_COLUMNS).write.parquet(f"{store}/parts/{part}/start")
    latest = {r.run: r.part for r in done} | {source: part}  # in the order of each source's first run
    increments = combine_increments([stored(of, "increment") for of in latest.values()])
    first = done[0].part if done else part
    merge_daily_bars(stored(first, "start"), increments).write.parquet(f"{store}/parts/{part}/daily_bars")
    list_run(spark, store, len(done) + 1, source, part)


def read_daily_bars(spark: SparkSession, store: str) -> DataFrame:
    """The daily bars after the last finished run."""
    return spark.read.parquet(f"{store}/parts/{finished_runs(spark, store)[-1].part}/daily_bars")
