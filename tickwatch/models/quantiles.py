"""Exact quantiles of columns of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

FEW = 1_000_000  # values that one task may order
ACCURACY = 10_000  # of the sketch that brackets a rank
MARGIN = 2 / ACCURACY


def exact_quantile(rows: DataFrame, column: str, quantile: float, few: int = FEW) -> float | None:
    """The quantile with linear interpolation, as ``percentile`` defines it; None without values.

    ``percentile`` orders all distinct values in one task. Beyond ``few``
    values this brackets the wanted rank by a sketch, counts what lies below,
    and goes on with the values inside until few are left.
    """
    checkpoint_root(rows.sparkSession)
    # NULLs are dropped after the checkpoint: the optimizer would move the filter below
    # the steps that compute the values, and so compute every value a second time.
    values = rows.select(F.col(column).cast("double").alias("v")).checkpoint().where("v is not null")
    n = values.count()
    if n <= few:
        return values.agg(F.percentile("v", quantile)).first()[0]
    place = quantile * (n - 1)
    low = _at_rank(values, n, math.floor(place), few)
    if place == math.floor(place):
        return low
    up_to, above = values.agg(F.count_if(F.col("v") <= low), F.min(F.when(F.col("v") > low, F.col("v")))).first()
    high = low if up_to > math.ceil(place) else above
    return (math.ceil(place) - place) * low + (place - math.floor(place)) * high


def _at_rank(values: DataFrame, n: int, rank: int, few: int) -> float:
    """The value at a rank, counted from 0, of ``n`` values."""
    v = F.col("v")
    while n > few:
        ends = [max(rank / n - MARGIN, 0.0), min(rank / n + MARGIN, 1.0)]
        low, high = values.agg(F.percentile_approx("v", ends, ACCURACY)).first()[0]
        under_low, to_low, under_high, to_high = values.agg(*map(F.count_if, (v < low, v <= low, v < high, v <= high))).first()
        if under_low <= rank < to_low:
            return low
        if under_high <= rank < to_high:
            return high
        if rank < under_low:
            values, n = values.where(v < low), under_low
        elif rank >= to_high:
            values, n, rank = values.where(v > high), n - to_high, rank - to_high
        else:
            values, n, rank = values.where((v > low) & (v < high)), under_high - to_low, rank - to_low
    return values.orderBy("v").offset(rank).first()[0]
