"""A lasting trade archive and its daily bars, brought up to date run by run.

A store is a folder of parts and a list of finished runs. Each run writes its
trades, the rows it rejects and the daily bars as they then are into a part of
its own, and is listed last. Readers follow the list, so files never change
once written, a run that fails half-way counts for nothing, and repeating a
finished run does nothing. Runs of one store must not overlap in time.

Bars are taken afresh from all archived trades, because a correction can move
a trade out of any earlier bar; only the six columns that they need are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.runs import finished_runs, list_run
from .bars import archive_view, daily_bars_from_trades
from .store import upsert_trades


def _trades(spark: SparkSession, store: str, parts: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{store}/parts/{p}/trades" for p in parts))


def add_trades(trades: DataFrame, store: str, run: str) -> None:
    """Add a run's deliveries to the archive and bring the daily bars in line with it.

    Rows without a trade_id are kept apart, see :func:`read_rejected`.
    """
    spark, done = trades.sparkSession, finished_runs(trades.sparkSession, store)
    if run in (r.run for r in done):
        return
    part = uuid.uuid4().hex
    archive, rejected = upsert_trades(trades)
    archive.write.parquet(f"{store}/parts/{part}/trades")
    rejected.write.parquet(f"{store}/parts/{part}/rejected")
    everything = _trades(spark, store, [*(r.part for r in done), part])
    daily_bars_from_trades(everything, {"last_arrival": F.max("ingested_at")}).write.parquet(f"{store}/parts/{part}/daily_bars")
    list_run(spark, store, len(done) + 1, run, part)


def read_archive(spark: SparkSession, store: str) -> DataFrame:
    """One row per trade_id over all finished runs, the latest delivery."""
    return archive_view(_trades(spark, store, [r.part for r in finished_runs(spark, store)]))


def read_daily_bars(spark: SparkSession, store: str) -> DataFrame:
    """The daily bars after the last finished run."""
    return spark.read.parquet(f"{store}/parts/{finished_runs(spark, store)[-1].part}/daily_bars")


def read_rejected(spark: SparkSession, store: str, run: str) -> DataFrame:
    """The rows that a run left out, with the reason."""
    [part] = [r.part for r in finished_runs(spark, store) if r.run == run]
    return spark.read.parquet(f"{store}/parts/{part}/rejected")
