"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<name>.sql`` file computes the result of the job of that name from
the stored tables, registered as views under their own names. ``{{other}}``
includes another file as a parenthesised sub-query, so shared steps such as
the one-minute bars are written once. Tests compare every job with its SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")

# Files that are only included by others, not results of a job of their own.
FRAGMENTS = {"one_minute_bars", "bar_alerts", "archive", "daily_features",
             "feature_sequences", "scaled_sequences", "stand_in_errors",
             "latest_alerts", "decoded_alerts", "decoded_trades", "training_sequences",
             "recent_features", "stored_increments", "decoded_bars"}


# Result columns that come straight from stored zoned timestamps. Results give
# every timestamp as UTC wall-clock time without a zone, as Spark returns them
# in a UTC session, so these are converted on the way out.
ZONED_OUTPUTS = {
    "active_model": ("training_date", "created_at"),
    "add_time_columns": ("timestamp", "ingested_at"),
    "alert_stats": ("first_detected", "last_detected"),
    "enrich_trades": ("timestamp", "ingested_at"),
    "inject_scenarios": ("timestamp", "ingested_at"),
    "load_instruments": ("created_at", "updated_at"),
    "query_tables": ("last_detected",),
    "read_trade_stream": ("timestamp",),
    "recent_alert_history": ("detected_at", "created_at"),
    "recent_daily_bars": ("created_at",),
    "running_stats": ("timestamp", "ingested_at"),
    "search_trades": ("timestamp", "ingested_at"),
    "upsert_trades": ("timestamp", "ingested_at"),
    "validate_alert_history": ("detected_at", "created_at"),
    "validate_daily_bars": ("created_at",),
    "validate_instruments": ("created_at", "updated_at"),
    "validate_model_versions": ("training_date", "created_at"),
    "validate_trades": ("timestamp", "ingested_at"),
}


def as_utc_wall_clock(sql: str, columns) -> str:
    """Wrap a query so the named zoned timestamp columns come out as UTC wall-clock time."""
    swaps = ", ".join(f'timezone(\'UTC\', "{c}") AS "{c}"' for c in columns)
    return f"SELECT * REPLACE ({swaps}) FROM ({sql})"


@cache
def render(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + render(m.group(1)).strip().rstrip(";") + ")", body).strip()


def oracle_queries() -> dict[str, str]:
    """Job name to its SQL text, for every job that has one."""
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem in FRAGMENTS:
            continue
        sql = render(p.stem)
        out[p.stem] = as_utc_wall_clock(sql, ZONED_OUTPUTS[p.stem]) if p.stem in ZONED_OUTPUTS else sql
    return out
