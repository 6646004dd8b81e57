"""Column expressions shared by batch and streaming jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(new, old) -> Column:
    """``(new - old) / old * 100``; NULL when ``old`` is 0 or NULL."""
    return F.try_divide(col(new) - col(old), col(old)) * F.lit(100.0)


def relative_change(new, old) -> Column:
    """``new / old - 1`` as a fraction; NULL when ``old`` is 0 or NULL."""
    return F.try_divide(col(new), col(old)) - F.lit(1.0)


def bar_volatility(stddev, mean) -> Column:
    """Deviation over mean when the mean is positive, else 0."""
    return F.when(col(mean) > 0, F.try_divide(col(stddev), col(mean))).otherwise(F.lit(0.0))


def thousands(c, places: int) -> Column:
    """Number as text with comma thousands separators and fixed places."""
    return F.format_number(col(c), places)


def utc_text(ts, pattern: str) -> Column:
    """Timestamp rendered with a pattern; sessions run in UTC (see session)."""
    return F.date_format(col(ts), pattern)


def alert_id(symbol, window_start) -> Column:
    """``ALERT_<symbol>_<yyyyMMdd_HHmmss of the window start>``; NULL-propagating."""
    return F.concat(F.lit("ALERT_"), col(symbol), F.lit("_"),
                    utc_text(window_start, "yyyyMMdd_HHmmss"))


def as_timestamp(value) -> Column:
    """A processing time given as a Python value or column; NULL means now."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the codes whose check failed, in the order given.

    A check is ``(code, failed)``; a NULL ``failed`` counts as passing.
    """
    return F.array_compact(F.array(*[F.when(failed, F.lit(code)) for code, failed in checks]))


def upper_alpha_symbol(c, max_len: int = 6) -> Column:
    """True when the text is 1 to ``max_len`` upper-case letters A-Z."""
    return col(c).rlike(rf"\A[A-Z]{{1,{max_len}}}\z")
