"""Data-quality checks: schema limits, domain rules and known symbols.

Each validator keeps every input row once and adds ``accepted`` and
``reasons``, the codes of the failed checks in a fixed order. A NULL passes
every check except a not-null one; lengths count characters. Row checks are
column expressions evaluated in the scan's stage; only the duplicate-key checks
of the reference tables (instruments, the model registry) count rows per key
with a window, one shuffle on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import reasons, upper_alpha_symbol
from .joins import join_small
from .rules import ALERT_TYPES, SEVERITIES

ANOMALY_LABELS = ("pump", "dump", "wash")


def _longer(c: str, n: int):
    return F.char_length(F.col(c)) > F.lit(n)


def _not_positive(c: str):
    v = F.col(c).cast("double")
    return F.isnan(v) | ~(v > 0)


def _with_reasons(df: DataFrame, why) -> DataFrame:
    return df.withColumn("reasons", why).withColumn("accepted", F.size("reasons") == 0) \
        .select(*df.columns, "accepted", "reasons")


def validate_trades(trades: DataFrame) -> DataFrame:
    """Trade rows checked against the archive's limits and the domain rules."""
    return _with_reasons(trades, reasons(
        ("trade_id_null", F.col("trade_id").isNull()),
        ("symbol_length", _longer("symbol", 10)),
        ("symbol_full_length", _longer("symbol_full", 20)),
        ("name_length", _longer("name", 100)),
        ("symbol_format", ~upper_alpha_symbol("symbol")),
        ("price_invalid", _not_positive("price")),
        ("volume_negative", F.col("volume") < 0),
        ("anomaly_type_unknown", ~F.col("anomaly_type").isin(*ANOMALY_LABELS)),
    ))


def validate_daily_bars(daily: DataFrame) -> DataFrame:
    """Stored daily bars checked against the table's limits and domain rules."""
    prices = ["open_price", "close_price", "high_price", "low_price"]
    bad_price = F.lit(False)
    for p in prices:
        bad_price = bad_price | F.coalesce(~(F.col(p) > 0), F.lit(False))
    return _with_reasons(daily, reasons(
        ("trade_date_null", F.col("trade_date").isNull()),
        ("symbol_length", _longer("symbol", 10)),
        ("symbol_format", ~upper_alpha_symbol("symbol")),
        ("price_invalid", bad_price),
        ("volume_negative", F.col("total_volume") < 0),
        ("count_negative", F.col("trade_count") < 0),
    ))


def validate_alert_history(history: DataFrame) -> DataFrame:
    """Alert history rows checked against the table's limits, known types and severities."""
    return _with_reasons(history, reasons(
        ("alert_id_null", F.col("alert_id").isNull()),
        ("alert_id_length", _longer("alert_id", 50)),
        ("symbol_length", _longer("symbol", 10)),
        ("alert_type_length", _longer("alert_type", 20)),
        ("severity_length", _longer("severity", 10)),
        ("detected_at_null", F.col("detected_at").isNull()),
        ("symbol_format", ~upper_alpha_symbol("symbol")),
        ("alert_type_unknown", ~F.col("alert_type").isin(*ALERT_TYPES)),
        ("severity_unknown", ~F.col("severity").isin(*SEVERITIES)),
    ))


def tag_known(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows with ``known``: true when the symbol is NULL or listed, false for orphans."""
    listed = instruments.select(F.col("symbol").alias("__listed")).distinct()
    tagged = join_small(rows, listed, rows["symbol"] == listed["__listed"], "left")
    known = F.col("symbol").isNull() | F.col("__listed").isNotNull()
    return tagged.withColumn("known", known).drop("__listed")


def split_known(rows: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose symbol is NULL or listed, and the orphans naming an unlisted symbol."""
    tagged = tag_known(rows, instruments)
    return (tagged.where("known").drop("known"), tagged.where("NOT known").drop("known"))


def check_known_symbols(sources: dict[str, DataFrame], instruments: DataFrame) -> DataFrame:
    """Per source table and symbol: row count and whether the symbol is known.

    Counts are aggregated per symbol first, so the lookup against the
    instruments joins one row per symbol, not one per stored row.
    """
    listed = instruments.select(F.col("symbol").alias("__listed")).distinct()
    out = None
    for name, df in sources.items():
        counts = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
        tagged = join_small(counts, listed, counts["symbol"] == listed["__listed"], "left")
        part = tagged.select(
            F.lit(name).alias("source"), "symbol", "rows",
            (F.col("symbol").isNull() | F.col("__listed").isNotNull()).alias("known"))
        out = part if out is None else out.unionByName(part)
    return out


def _duplicated(*keys: str):
    """True on every row whose non-NULL key occurs more than once."""
    from pyspark.sql import Window

    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return present & (F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1)


def validate_instruments(instruments: DataFrame) -> DataFrame:
    """Instrument rows checked against the table's limits, keys and symbol format."""
    return _with_reasons(instruments, reasons(
        ("symbol_null", F.col("symbol").isNull()),
        ("symbol_length", _longer("symbol", 10)),
        ("symbol_duplicate", _duplicated("symbol")),
        ("symbol_full_null", F.col("symbol_full").isNull()),
        ("symbol_full_length", _longer("symbol_full", 20)),
        ("symbol_full_duplicate", _duplicated("symbol_full")),
        ("name_null", F.col("name").isNull()),
        ("name_length", _longer("name", 100)),
        ("sector_length", _longer("sector", 50)),
        ("symbol_format", ~upper_alpha_symbol("symbol")),
        ("base_price_invalid", ~(F.col("base_price") > 0)),
        ("volatility_negative", F.col("volatility") < 0),
    ))


MODEL_METRICS = ("accuracy", "precision_score", "recall", "f1_score")


def validate_model_versions(registry: DataFrame) -> DataFrame:
    """Registry rows checked against the table's limits, key, metric range and JSON."""
    metric_bad = F.lit(False)
    for m in MODEL_METRICS:
        metric_bad = metric_bad | F.coalesce((F.col(m) < 0) | (F.col(m) > 1), F.lit(False))
    parsed = F.from_json(F.col("hyperparameters"), "map<string,string>")
    return _with_reasons(registry, reasons(
        ("model_name_null", F.col("model_name").isNull()),
        ("model_name_length", _longer("model_name", 50)),
        ("version_null", F.col("version").isNull()),
        ("version_length", _longer("version", 20)),
        ("version_duplicate", _duplicated("model_name", "version")),
        ("model_type_null", F.col("model_type").isNull()),
        ("model_type_length", _longer("model_type", 30)),
        ("training_date_null", F.col("training_date").isNull()),
        ("metric_out_of_range", metric_bad),
        ("hyperparameters_invalid", F.col("hyperparameters").isNotNull() & parsed.isNull()),
    ))
