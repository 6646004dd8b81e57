"""Reconstruction errors, the anomaly threshold and score summaries.

A reconstruction model maps a sequence to one of the same shape. The error of
a sequence is the mean absolute difference over all steps and features, and
the threshold is a high quantile of the training errors. Everything here is
a Spark expression or aggregate; no scoring data reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantile


def step_mean_reconstruction(column: str = "sequence") -> Column:
    """Stand-in reconstruction: each feature's mean over the sequence, at every step.

    Serves as a baseline model and as a check of the error and threshold code:
    a sequence that is constant over its steps reconstructs exactly.
    """
    seq = F.col(column)
    means = F.transform(
        F.get(seq, 0),
        lambda _, j: F.aggregate(seq, F.lit(0.0), lambda acc, step: acc + F.get(step, j))
        / F.size(seq),
    )
    return F.array_repeat(means, F.size(seq))


def mean_absolute_error(actual: str | Column, reconstructed: Column) -> Column:
    """Mean of ``|actual - reconstructed|`` over every position of the two matrices."""
    a = F.flatten(F.col(actual) if isinstance(actual, str) else actual)
    r = F.flatten(reconstructed)
    diffs = F.zip_with(a, r, lambda x, y: F.abs(x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d) / F.size(diffs)


def reconstruction_error(sequences: DataFrame, reconstructed: Column | None = None,
                         keys: tuple[str, ...] = ("symbol", "end_date"),
                         column: str = "sequence") -> DataFrame:
    """One row per sequence with its mean absolute reconstruction error."""
    recon = step_mean_reconstruction(column) if reconstructed is None else reconstructed
    return sequences.select(*keys, mean_absolute_error(column, recon).alias("error"))


def calibrate_threshold(errors: DataFrame, quantile: float = 0.99, column: str = "error") -> DataFrame:
    """Exact quantile with linear interpolation; one row, none for no errors.

    :func:`calibrate_threshold_approx` needs a single pass over the errors.
    """
    threshold = exact_quantile(errors, column, quantile)
    return errors.sparkSession.createDataFrame([] if threshold is None else [(threshold,)], "threshold double")


def calibrate_threshold_approx(errors: DataFrame, quantile: float = 0.99, accuracy: int = 10_000,
                               column: str = "error") -> DataFrame:
    """Quantile from a mergeable sketch: rank error at most ``n / accuracy``.

    Returns one of the errors; with the default accuracy the rank lies within
    0.0001 n of the target, well inside a 0.01 n tolerance.
    """
    return (errors.agg(F.percentile_approx(column, quantile, accuracy).alias("threshold"),
                       F.count(column).alias("n"))
            .where(F.col("n") > 0).select("threshold"))


def flag_errors(errors: DataFrame, threshold: float | Column, column: str = "error") -> DataFrame:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return errors.withColumn("is_anomaly", F.col(column) > t)


def score_summary(scores: DataFrame, score: str = "score", flag: str = "is_anomaly") -> DataFrame:
    """Samples, anomalies, anomaly rate in percent and the score range and mean."""
    return scores.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col(flag)).alias("anomalies"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("mean_score"),
    ).select(
        "samples", "anomalies",
        F.try_divide(F.col("anomalies") * F.lit(100.0), F.col("samples")).alias("anomaly_rate"),
        "min_score", "max_score", "mean_score",
    )
