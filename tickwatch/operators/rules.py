"""Threshold rules over bars, the rule registry and the alert shapes.

A rule is a name (also the ``alert_type``), a severity, a predicate and a
description, all Spark Columns over bar columns. ``apply_rules`` evaluates the
whole registry in one pass: each bar yields an array of the matching rules'
labels, which ``inline`` turns into one row per match. Unlike a union of one
filtered copy per rule, this reads the bars once and, on a stream, keeps a
single state store.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import alert_id, as_timestamp, thousands


def _pct() -> Column:
    return thousands("price_change_pct", 2)


def _vol() -> Column:
    return thousands("total_volume", 0)


def _change() -> Column:
    return F.col("price_change_pct")


def _volume() -> Column:
    return F.col("total_volume")


# The four rules' labels: alert_type, severity and description texts.
PUMP_AND_DUMP = "pump_and_dump"
WASH_TRADING = "wash_trading"
VOLUME_SPIKE = "volume_spike"
PRICE_MANIPULATION = "price_manipulation"
ALERT_TYPES = (PUMP_AND_DUMP, WASH_TRADING, VOLUME_SPIKE, PRICE_MANIPULATION)
SEVERITIES = ("low", "medium", "high")


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    predicate: Column
    description: Column


def pump_and_dump_rule(price_threshold: float = 15.0, volume_threshold: float = 100_000) -> Rule:
    """Sharp rise on heavy volume."""
    return Rule(
        PUMP_AND_DUMP, "high",
        (_change() > F.lit(price_threshold)) & (_volume() > F.lit(volume_threshold)),
        F.concat(F.lit("Rapid price increase: "), _pct(), F.lit("% with volume: "), _vol()),
    )


def wash_trading_rule(volume_threshold: float = 500_000, volatility_threshold: float = 0.001,
                      change_threshold: float = 1.0) -> Rule:
    """Heavy volume with almost no price movement."""
    return Rule(
        WASH_TRADING, "high",
        (_volume() > F.lit(volume_threshold)) & (F.abs(_change()) < F.lit(change_threshold))
        & (F.col("volatility") < F.lit(volatility_threshold)),
        F.concat(F.lit("High volume ("), _vol(), F.lit(") with minimal price change")),
    )


def volume_spike_rule(spike_threshold: float = 1_000_000) -> Rule:
    """Very heavy volume at any price."""
    return Rule(
        VOLUME_SPIKE, "medium",
        _volume() > F.lit(spike_threshold),
        F.concat(F.lit("Volume spike detected: "), _vol(), F.lit(" trades")),
    )


def price_manipulation_rule(price_drop_threshold: float = -15.0) -> Rule:
    """Sharp fall at any volume."""
    return Rule(
        PRICE_MANIPULATION, "high",
        _change() < F.lit(price_drop_threshold),
        F.concat(F.lit("Sharp price decline: "), _pct(), F.lit("%")),
    )


@dataclass
class RuleRegistry:
    """Ordered, named rules that ``apply_rules`` runs.

    Callers add, replace or remove entries; order is kept and is the order of
    alert rows for one bar.
    """

    rules: list[Rule] = field(default_factory=list)

    @classmethod
    def default(cls) -> "RuleRegistry":
        return cls([pump_and_dump_rule(), wash_trading_rule(), volume_spike_rule(),
                    price_manipulation_rule()])

    def names(self) -> list[str]:
        return [r.name for r in self.rules]

    def add(self, rule: Rule) -> "RuleRegistry":
        """Add a rule, replacing one of the same name in its place."""
        for i, r in enumerate(self.rules):
            if r.name == rule.name:
                self.rules[i] = rule
                return self
        self.rules.append(rule)
        return self

    def remove(self, name: str) -> "RuleRegistry":
        self.rules = [r for r in self.rules if r.name != name]
        return self

    def __iter__(self):
        return iter(self.rules)


def label_matches(bars: DataFrame, rule: Rule) -> DataFrame:
    """Bars matching one rule, labelled with its type, severity and text."""
    return bars.where(rule.predicate).withColumns({
        "alert_type": F.lit(rule.name),
        "severity": F.lit(rule.severity),
        "description": rule.description,
    })


def pump_and_dump(bars: DataFrame, price_threshold: float = 15.0,
                  volume_threshold: float = 100_000) -> DataFrame:
    return label_matches(bars, pump_and_dump_rule(price_threshold, volume_threshold))


def wash_trading(bars: DataFrame, volume_threshold: float = 500_000,
                 volatility_threshold: float = 0.001) -> DataFrame:
    return label_matches(bars, wash_trading_rule(volume_threshold, volatility_threshold))


def volume_spike(bars: DataFrame, spike_threshold: float = 1_000_000) -> DataFrame:
    return label_matches(bars, volume_spike_rule(spike_threshold))


def price_manipulation(bars: DataFrame, price_drop_threshold: float = -15.0) -> DataFrame:
    return label_matches(bars, price_manipulation_rule(price_drop_threshold))


def match_labels(rules: Iterable[Rule]) -> Column:
    """Array of ``struct(alert_type, severity, description)`` of matching rules."""
    labels = [
        F.when(r.predicate, F.struct(F.lit(r.name).alias("alert_type"),
                                     F.lit(r.severity).alias("severity"),
                                     r.description.alias("description")))
        for r in rules
    ]
    return F.array_compact(F.array(*labels))


def apply_rules(bars: DataFrame, rules: Iterable[Rule] | None = None, as_of=None) -> DataFrame:
    """One alert row per bar and matching rule, stamped with id and time.

    ``alert_id`` leaves out the rule, so two rules on one bar share it.
    ``detected_at`` is ``as_of`` (default: the processing time).
    """
    rules = list(RuleRegistry.default() if rules is None else rules)
    matched = bars.select(*bars.columns, F.inline(match_labels(rules)))
    return stamp_alerts(matched, as_of)


def stamp_alerts(alerts: DataFrame, as_of=None) -> DataFrame:
    return alerts.withColumns({
        "alert_id": alert_id("symbol", "window_start"),
        "detected_at": as_timestamp(as_of),
    })


def window_metadata(timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """JSON text of the window bounds, trade count and volatility."""
    return F.to_json(
        F.struct("window_start", "window_end", "trade_count", "volatility"),
        {"timestampFormat": timestamp_format},
    )


def alert_payload(alerts: DataFrame) -> DataFrame:
    """The ten-column alert message payload.

    ``threshold_value`` holds the bar's percent change for every rule type;
    ``metadata`` is a JSON string with NULL fields left out.
    """
    return alerts.select(
        "alert_id", "symbol", "alert_type", "severity", "description",
        F.col("avg_price").alias("price"),
        F.col("total_volume").alias("volume"),
        F.col("price_change_pct").alias("threshold_value"),
        "detected_at",
        window_metadata().alias("metadata"),
    )


def alert_report(alerts: DataFrame) -> DataFrame:
    """Monitor table: price with 2 places, volume with 0, as text."""
    return alerts.select(
        "symbol", "alert_type", "severity",
        thousands("avg_price", 2).alias("price"),
        thousands("total_volume", 0).alias("volume"),
        "description",
    )



def evaluate_rules(bars: DataFrame, rules: Iterable[Rule] | None = None, truth: str = "anomalous") -> DataFrame:
    """How well each rule, and ``any`` of them, finds the bars whose ``truth`` column is true.

    One row per rule with its four counts, and accuracy, precision, recall and
    F1 as fractions; a fraction whose divisor is 0 is NULL.
    """
    hits = {r.name: F.coalesce(r.predicate, F.lit(False)) for r in (RuleRegistry.default() if rules is None else rules)}
    hits["any"] = reduce(or_, hits.values(), F.lit(False))
    counts = bars.agg(F.count("*").alias("bars"), F.count_if(truth).alias("positives"), F.array(*(
        F.struct(F.lit(name).alias("rule"), F.count_if(hit).alias("flagged"), F.count_if(hit & F.col(truth)).alias("true_positives"))
        for name, hit in hits.items())).alias("rules"))
    return counts.select("bars", "positives", F.inline("rules")).withColumns({
        "false_positives": F.expr("flagged - true_positives"),
        "false_negatives": F.expr("positives - true_positives"),
        "true_negatives": F.expr("bars - flagged - positives + true_positives"),
    }).select(
        "rule", "true_positives", "false_positives", "false_negatives", "true_negatives",
        F.try_divide(F.col("true_positives") + F.col("true_negatives"), "bars").alias("accuracy"),
        F.try_divide("true_positives", "flagged").alias("precision_score"),
        F.try_divide("true_positives", "positives").alias("recall"),
        F.try_divide(2 * F.col("true_positives"), F.col("flagged") + F.col("positives")).alias("f1_score"))
