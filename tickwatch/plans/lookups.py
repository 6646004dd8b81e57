"""Lookup and summary jobs, as a desk's dashboard asks them.

Lookups that need an id or a symbol take it from the stored data with a
scalar sub-query, so the plan stays lazy and works at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lookups as L
from ..operators.bars import ARCHIVE_TIE_ORDER, archive_view
from ..sources.tables import read_table, read_tables, register_views
from .stores import _latest_alerts

WATCHED_MODEL = "iforest_seq10"

# A caller's parameterised query: alerts per symbol of one severity.
ALERTS_PER_SYMBOL_SQL = """
SELECT h.symbol, i.sector, count(*) AS alerts, max(h.detected_at) AS last_detected
FROM alert_history h LEFT JOIN instruments i ON h.symbol = i.symbol
WHERE h.severity = :severity
GROUP BY h.symbol, i.sector
"""


def search_trades(spark: SparkSession, root: str, **search) -> DataFrame:
    """The newest 100 archived trades, or those that the search's filters and size ask for."""
    return L.search_deliveries(read_table(spark, root, "trade_ticks"), **search)


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return L.recent_alerts(_latest_alerts(spark, root))


def alerts_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """The alerts endpoint asked for high-severity alerts, 50 newest."""
    return L.alerts_by_severity(_latest_alerts(spark, root), severity="high")


def recent_alert_history(spark: SparkSession, root: str) -> DataFrame:
    return L.recent_alert_history(read_table(spark, root, "alert_history"))


def alert_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The stored alerts under the greatest alert id."""
    latest = _latest_alerts(spark, root)
    return L.alert_by_id(latest, latest.agg(F.max("alert_id")).scalar())


def list_instruments(spark: SparkSession, root: str) -> DataFrame:
    return L.list_instruments(read_table(spark, root, "instruments"))


def instrument_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The first listed symbol, asked for in lower case."""
    instruments = read_table(spark, root, "instruments")
    return L.instrument_by_symbol(instruments, instruments.agg(F.lower(F.min("symbol"))).scalar())


def recent_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The latest 30 stored rows of the first symbol with daily bars."""
    daily = read_table(spark, root, "daily_bars")
    return L.recent_daily_bars(daily, daily.agg(F.min("symbol")).scalar())


def active_model(spark: SparkSession, root: str) -> DataFrame:
    return L.active_model(read_table(spark, root, "model_versions"), WATCHED_MODEL)


def symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 symbols of the archive; only the summarised columns are de-duplicated."""
    trades = read_table(spark, root, "trade_ticks")
    return L.symbol_summary(archive_view(trades.select("trade_id", "ingested_at", *ARCHIVE_TIE_ORDER)))


def alert_stats(spark: SparkSession, root: str) -> DataFrame:
    return L.alert_stats(read_table(spark, root, "alert_history"))


def alert_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.alert_totals(read_table(spark, root, "alert_history"))


def query_tables(spark: SparkSession, root: str, sql: str = ALERTS_PER_SYMBOL_SQL,
                 args: dict | None = None) -> DataFrame:
    """Runs SQL with named parameters over the stored tables, seen as views.

    Without ``sql`` it counts the high-severity alerts of each symbol.
    """
    register_views(read_tables(spark, root))
    return spark.sql(sql, args=args or ({"severity": "high"} if sql == ALERTS_PER_SYMBOL_SQL else {}))


def alert_rate_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts per hour, for the dashboard's timeline."""
    return L.alert_rate_timeline(read_table(spark, root, "alert_history"))


def alert_case_report(spark: SparkSession, root: str) -> DataFrame:
    """The investigators' case list: each symbol and day with stored alerts."""
    return L.alert_case_report(*(read_table(spark, root, t) for t in ("alert_history", "daily_bars", "instruments")))
