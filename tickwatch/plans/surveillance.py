"""Bar and alert jobs over the stored trade feed.

Each job takes the folder holding the stored tables and returns a DataFrame;
nothing is collected. Bars are one-minute bars over every delivery in
``trade_ticks``, arrival order being ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import rules as R
from ..sources.tables import read_table
from .clock import PROCESSING_TIME


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return B.window_bars(read_table(spark, root, "trade_ticks"))


def window_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars per symbol over the whole trade feed."""
    return _bars(spark, root)


def bar_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-minute bars as the monitor shows them: figures as text."""
    return B.bar_report(_bars(spark, root))


def daily_bars_from_trades(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per symbol and UTC date over the trade archive view."""
    return B.daily_bars_from_trades(read_table(spark, root, "trade_ticks"))


def flag_volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Every one-minute bar with its volume-spike flag and ratio (threshold 50,000)."""
    return B.flag_volume_spikes(_bars(spark, root))


def pump_and_dump(spark: SparkSession, root: str) -> DataFrame:
    return R.pump_and_dump(_bars(spark, root))


def wash_trading(spark: SparkSession, root: str) -> DataFrame:
    return R.wash_trading(_bars(spark, root))


def volume_spike(spark: SparkSession, root: str) -> DataFrame:
    return R.volume_spike(_bars(spark, root))


def price_manipulation(spark: SparkSession, root: str) -> DataFrame:
    return R.price_manipulation(_bars(spark, root))


def apply_rules(spark: SparkSession, root: str) -> DataFrame:
    """All four rules over the one-minute bars, stamped at the run's processing time."""
    return R.apply_rules(_bars(spark, root), as_of=PROCESSING_TIME)


def alert_payload(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the trade feed shaped as alert-topic payloads."""
    return R.alert_payload(apply_rules(spark, root))


def alert_report(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the trade feed as the monitor table."""
    return R.alert_report(apply_rules(spark, root))


def custom_rules(spark: SparkSession, root: str) -> DataFrame:
    """The standard registry as retuned by a desk, run over the one-minute bars.

    The volume spike is raised to 2,000,000, and the price-manipulation rule
    is removed and added back with a -10 % drop, which moves it to the end.
    """
    registry = R.RuleRegistry.default()
    registry.add(R.volume_spike_rule(2_000_000))
    registry.remove(R.PRICE_MANIPULATION)
    registry.add(R.price_manipulation_rule(-10.0))
    return R.apply_rules(_bars(spark, root), registry, as_of=PROCESSING_TIME)


def evaluate_rules(spark: SparkSession, root: str) -> DataFrame:
    """How well the rules find the bars that hold a trade labelled as a test pattern."""
    labelled = {"anomalous": F.max(F.col("anomaly_type").isNotNull())}
    return R.evaluate_rules(B.window_bars(read_table(spark, root, "trade_ticks"), extra=labelled))
