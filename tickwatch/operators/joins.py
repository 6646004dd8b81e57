"""Joins against a side of bounded size.

Small sides (reference tables such as the instruments, or the keys of one
batch probing a large stored table) are broadcast only after their size is
checked: a count of the already-projected side against a row bound. Above the
bound the join is left to the planner, which shuffles both sides (and, with
adaptive execution, may still broadcast from runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast by row count. Sides are projected to the join keys and
# a few columns first; instrument masters hold about ten thousand rows.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a reference side, broadcasting it when its size allows."""
    side = F.broadcast(small) if is_small(small, max_rows) else small
    return big.join(side, on, how)

