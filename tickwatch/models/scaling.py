"""Per-feature z-scaling of sequences, fitted once and kept with the model.

Statistics are taken over every step of every sequence, so a day that appears
in k overlapping sequences counts k times. The fit is a grouped aggregate over
``(feature, value)`` pairs, pre-aggregated per partition; only one mean and one
deviation per feature reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SequenceScaler:
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @property
    def n_features(self) -> int:
        return len(self.means)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(m), float(s)) for i, (m, s) in enumerate(zip(self.means, self.deviations))]
        return spark.createDataFrame(rows, "feature int, mean double, deviation double")

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "SequenceScaler":
        rows = sorted(frame.collect(), key=lambda r: r["feature"])
        return cls(tuple(r["mean"] for r in rows), tuple(r["deviation"] for r in rows))


def fit_scaler(sequences: DataFrame, column: str = "sequence") -> SequenceScaler:
    """Mean and population deviation per feature position over all steps."""
    pairs = (
        sequences.select(F.explode(column).alias("step"))
        .select(F.posexplode("step").alias("feature", "value"))
    )
    stats = (pairs.groupBy("feature")
             .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
             .collect())
    stats = sorted(stats, key=lambda r: r["feature"])
    return SequenceScaler(tuple(r["mean"] for r in stats), tuple(r["deviation"] for r in stats))


def apply_scaler(sequences: DataFrame, scaler: SequenceScaler, column: str = "sequence") -> DataFrame:
    """``(v - mean) / sd`` per feature, or ``v - mean`` where sd is 0."""
    if scaler.n_features == 0:
        return sequences
    means = F.array(*[F.lit(float(m)) for m in scaler.means])
    sds = F.array(*[F.lit(float(s)) for s in scaler.deviations])

    def scale(v, j):
        sd = F.get(sds, j)
        centred = v - F.get(means, j)
        return F.when(sd == 0, centred).otherwise(centred / sd)

    scaled = F.transform(column, lambda step: F.transform(step, scale))
    return sequences.withColumn(column, scaled)


def normalize_sequences(sequences: DataFrame, column: str = "sequence") -> tuple[DataFrame, SequenceScaler]:
    """Fit the scaler on ``sequences`` and return them scaled, with the scaler."""
    scaler = fit_scaler(sequences, column)
    return apply_scaler(sequences, scaler, column), scaler


def flatten_sequences(sequences: DataFrame, column: str = "sequence") -> DataFrame:
    """One step-major vector per sequence: element k is step k div F, feature k mod F."""
    cols = [c for c in sequences.columns if c != column]
    return sequences.select(*cols, F.flatten(column).alias("features"))

