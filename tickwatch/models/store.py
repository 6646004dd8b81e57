"""Saving fitted models as Parquet tables and loading them back.

A model folder holds one table per part: ``nodes`` (the trees), ``params``
(sample size, cut-off, tree count, seed) and ``scaler`` (per-feature mean and
deviation used to scale new sequences before scoring). No pickles.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .isolation_forest import IsolationForestModel
from .scaling import SequenceScaler


def save_isolation_forest(spark: SparkSession, model: IsolationForestModel,
                          scaler: SequenceScaler, path: str) -> str:
    path = path.rstrip("/")
    model.node_frame(spark).write.mode("overwrite").parquet(f"{path}/nodes")
    params = [(int(model.sample_size), model.threshold, int(model.n_trees), int(model.seed))]
    (spark.createDataFrame(params, "sample_size int, threshold double, n_trees int, seed long")
     .write.mode("overwrite").parquet(f"{path}/params"))
    scaler.to_frame(spark).write.mode("overwrite").parquet(f"{path}/scaler")
    return path


def load_isolation_forest(spark: SparkSession, path: str) -> tuple[IsolationForestModel, SequenceScaler]:
    path = path.rstrip("/")
    nodes = (spark.read.parquet(f"{path}/nodes").toPandas()
             .sort_values(["tree_id", "node_id"]).reset_index(drop=True))
    p = spark.read.parquet(f"{path}/params").first()
    scaler = SequenceScaler.from_frame(spark.read.parquet(f"{path}/scaler"))
    model = IsolationForestModel(nodes, p["sample_size"], p["threshold"], p["n_trees"], p["seed"])
    return model, scaler


def save_autoencoder(spark: SparkSession, model, scaler: SequenceScaler, path: str) -> str:
    """Weights (one row per tensor), threshold and scaler of a recurrent autoencoder."""
    path = path.rstrip("/")
    model.to_frame(spark).write.mode("overwrite").parquet(f"{path}/weights")
    (spark.createDataFrame([(model.threshold,)], "threshold double")
     .write.mode("overwrite").parquet(f"{path}/params"))
    scaler.to_frame(spark).write.mode("overwrite").parquet(f"{path}/scaler")
    return path


def load_autoencoder(spark: SparkSession, path: str):
    from .autoencoder import AutoencoderModel

    path = path.rstrip("/")
    threshold = spark.read.parquet(f"{path}/params").first()["threshold"]
    model = AutoencoderModel.from_frame(spark.read.parquet(f"{path}/weights"), threshold)
    return model, SequenceScaler.from_frame(spark.read.parquet(f"{path}/scaler"))
