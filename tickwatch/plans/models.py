"""Anomaly-model jobs over the training sequences of the stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import isolation_forest as IF
from ..models import reconstruction as RC
from ..models import scaling
from ..operators.features import feature_table, sliding_sequences
from ..sources.tables import read_table
from .features import SEQUENCE_LENGTH, normalize_sequences, training_sequences

KEYS = ["symbol", "end_date"]


def _training(spark: SparkSession, root: str):
    seqs = training_sequences(read_table(spark, root, "daily_bars"))
    scaled, scaler = scaling.normalize_sequences(seqs)
    return scaled, scaler


def fit_isolation_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fits 100 trees on the flattened training sequences; returns the node table
    with the model's sample size and anomaly cut-off on every row."""
    scaled, _ = _training(spark, root)
    model = IF.fit_isolation_forest(scaling.flatten_sequences(scaled), KEYS)
    return (model.node_frame(spark)
            .withColumn("sample_size", F.lit(model.sample_size))
            .withColumn("cutoff", F.lit(model.threshold)))


def score_isolation_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fits on the training sequences and scores each of them."""
    scaled, _ = _training(spark, root)
    flat = scaling.flatten_sequences(scaled)
    model = IF.fit_isolation_forest(flat, KEYS)
    return IF.score_isolation_forest(flat, model, KEYS)


def isolation_forest_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit, score and save the forest with its scaler and flag summary; returns the scores."""
    from ..models.store import save_isolation_forest
    from ..session import scratch_path

    scaled, scaler = _training(spark, root)
    flat = scaling.flatten_sequences(scaled)
    model = IF.fit_isolation_forest(flat, KEYS)
    path = save_isolation_forest(spark, model, scaler, scratch_path(spark, "models/isolation_forest"))
    scores = IF.score_isolation_forest(flat, model, KEYS)
    # The flag summary (samples, anomalies, rate, score range) is kept with the model.
    RC.score_summary(scores).write.mode("overwrite").parquet(f"{path}/summary")
    return scores


def reconstruction_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of each scaled sequence against the step-mean reconstruction."""
    return RC.reconstruction_error(normalize_sequences(spark, root))


def calibrate_threshold(spark: SparkSession, root: str) -> DataFrame:
    return RC.calibrate_threshold(reconstruction_error(spark, root))


def calibrate_threshold_approx(spark: SparkSession, root: str) -> DataFrame:
    return RC.calibrate_threshold_approx(reconstruction_error(spark, root))


def score_autoencoder(spark: SparkSession, root: str) -> DataFrame:
    """Errors flagged against the calibrated 99th-percentile threshold.

    The errors are checkpointed, as both the threshold and the flags need them.
    """
    errors = reconstruction_error(spark, root).checkpoint()
    row = RC.calibrate_threshold(errors).first()
    if row is None:
        raise ValueError("no fitted threshold: there are no training sequences")
    return RC.flag_errors(errors, row["threshold"])


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    return RC.score_summary(score_autoencoder(spark, root), score="error")


def fit_autoencoder(spark: SparkSession, root: str) -> DataFrame:
    """Trains the recurrent autoencoder on the training sequences; loss per epoch."""
    from ..models import autoencoder as AE

    scaled, _ = _training(spark, root)
    _, history = AE.fit_autoencoder(scaled, batch_size=16)
    return history


def autoencoder_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, calibrate the 99th-percentile error threshold, save, and score the sequences."""
    from ..models import autoencoder as AE
    from ..models.store import save_autoencoder
    from ..session import scratch_path

    scaled, scaler = _training(spark, root)
    model, _ = AE.fit_autoencoder(scaled, batch_size=16)
    AE.calibrate(scaled, model)
    save_autoencoder(spark, model, scaler, scratch_path(spark, "models/autoencoder"))
    return AE.score_autoencoder(scaled, model)


def persist_model(spark: SparkSession, root: str) -> DataFrame:
    """Saves the fitted forest with its scaler, loads it back and scores with both.

    Returns each training sequence's score from the fitted and from the
    reloaded model; they agree exactly when the round trip is lossless.
    """
    from ..models.store import load_isolation_forest, save_isolation_forest
    from ..session import scratch_path

    scaled, scaler = _training(spark, root)
    flat = scaling.flatten_sequences(scaled)
    model = IF.fit_isolation_forest(flat, KEYS)
    path = save_isolation_forest(spark, model, scaler, scratch_path(spark, "models/isolation_forest"))
    loaded, loaded_scaler = load_isolation_forest(spark, path)
    rescaled = scaling.apply_scaler(training_sequences(read_table(spark, root, "daily_bars")), loaded_scaler)
    before = IF.score_isolation_forest(flat, model, KEYS).withColumnRenamed("score", "fitted_score")
    after = IF.score_isolation_forest(scaling.flatten_sequences(rescaled), loaded, KEYS) \
        .select(*KEYS, F.col("score").alias("reloaded_score"), F.col("is_anomaly").alias("reloaded_flag"))
    return before.join(after, KEYS)


def save_models(daily: DataFrame, as_of: str, folder: str) -> None:
    """Fit both models on the training sequences up to a date and save them with scaler and cut-off."""
    from ..models import autoencoder as AE
    from ..models.store import save_autoencoder, save_isolation_forest

    spark = daily.sparkSession
    known = daily.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    scaled, scaler = scaling.normalize_sequences(training_sequences(known, as_of))
    forest = IF.fit_isolation_forest(scaling.flatten_sequences(scaled), KEYS)
    save_isolation_forest(spark, forest, scaler, f"{folder}/isolation_forest")
    network, _ = AE.fit_autoencoder(scaled, batch_size=16)
    save_autoencoder(spark, AE.calibrate(scaled, network), scaler, f"{folder}/lstm_autoencoder")


def score_with_saved(daily: DataFrame, after: str, folder: str) -> DataFrame:
    """Scores of the sequences that end after a date, by both models saved in ``folder``; nothing is fitted."""
    from ..models import autoencoder as AE
    from ..models.store import load_autoencoder, load_isolation_forest

    spark = daily.sparkSession
    forest, forest_scaler = load_isolation_forest(spark, f"{folder}/isolation_forest")
    network, network_scaler = load_autoencoder(spark, f"{folder}/lstm_autoencoder")
    new = sliding_sequences(feature_table(daily), SEQUENCE_LENGTH).where(F.col("end_date") > F.lit(after).cast("date"))
    by_forest = IF.score_isolation_forest(scaling.flatten_sequences(scaling.apply_scaler(new, forest_scaler)), forest, KEYS)
    by_network = AE.score_autoencoder(scaling.apply_scaler(new, network_scaler), network).withColumnRenamed("error", "score")

    def rows(scores: DataFrame, model_type: str, threshold: float) -> DataFrame:
        return scores.select(F.lit(model_type).alias("model_type"), *KEYS, "score",
                             F.lit(threshold).cast("double").alias("threshold"), "is_anomaly")

    return rows(by_forest, "isolation_forest", forest.threshold).union(rows(by_network, "lstm_autoencoder", network.threshold))


def score_new_sequences(spark: SparkSession, root: str, train_until: str = "2025-08-29") -> DataFrame:
    """Saves both models as fitted up to ``train_until`` and scores the later sequences with them."""
    from ..session import scratch_path

    daily, folder = read_table(spark, root, "daily_bars"), scratch_path(spark, "models/desk")
    save_models(daily, train_until, folder)
    return score_with_saved(daily, train_until, folder)
