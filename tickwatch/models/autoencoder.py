"""Recurrent sequence autoencoder, trained data-parallel on executors.

Architecture: LSTM(64) over the sequence, LSTM(32) keeping its last state,
that state repeated at every step, LSTM(32), LSTM(64), then a linear layer per
step back to the feature count. Trained on mean squared error with Adam
(learning rate 0.001), with dropout 0.2 after the first encoder and the first
decoder layer while training. Training stops after ``patience``
epochs without a better validation loss and keeps the best weights.

Distribution (federated averaging, McMahan et al., AISTATS 2017): sequences
are split into shards by a hash of their key. Each epoch the current weights
are broadcast, every shard trains one local pass on its sequences as they
stream in, in an order drawn anew, so no task holds a whole shard. The driver
averages the returned weights by shard size. Only
weights (about 65,000 numbers) and per-shard losses reach the driver. The
validation share is chosen by a seeded hash of the key, not by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from .reconstruction import calibrate_threshold, mean_absolute_error

LAYERS = (("enc1", 64, True), ("enc2", 32, False), ("dec1", 32, True), ("dec2", 64, True))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def init_weights(n_features: int, seed: int = 42) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    w: dict[str, np.ndarray] = {}
    sizes = {"enc1": n_features, "enc2": 64, "dec1": 32, "dec2": 32}
    for name, hidden, _ in LAYERS:
        n_in = sizes[name]
        lim = np.sqrt(6.0 / (n_in + 4 * hidden))
        w[f"{name}.W"] = rng.uniform(-lim, lim, (n_in, 4 * hidden))
        w[f"{name}.U"] = np.linalg.qr(rng.normal(size=(4 * hidden, hidden)))[0].T
        b = np.zeros(4 * hidden)
        b[hidden:2 * hidden] = 1.0  # forget-gate bias
        w[f"{name}.b"] = b
    lim = np.sqrt(6.0 / (64 + n_features))
    w["out.W"] = rng.uniform(-lim, lim, (64, n_features))
    w["out.b"] = np.zeros(n_features)
    return w


def _lstm_forward(x, W, U, b):
    n, steps, _ = x.shape
    hidden = U.shape[0]
    h = np.zeros((n, hidden))
    c = np.zeros((n, hidden))
    cache = []
    hs = np.zeros((n, steps, hidden))
    for t in range(steps):
        z = x[:, t] @ W + h @ U + b
        i = _sigmoid(z[:, :hidden])
        f = _sigmoid(z[:, hidden:2 * hidden])
        g = np.tanh(z[:, 2 * hidden:3 * hidden])
        o = _sigmoid(z[:, 3 * hidden:])
        c_prev, h_prev = c, h
        c = f * c + i * g
        tc = np.tanh(c)
        h = o * tc
        hs[:, t] = h
        cache.append((x[:, t], h_prev, c_prev, i, f, g, o, tc))
    return hs, cache


def _lstm_backward(dhs, cache, W, U):
    n, steps, hidden = dhs.shape
    dW, dU, db = np.zeros_like(W), np.zeros_like(U), np.zeros(4 * hidden)
    dx = np.zeros((n, steps, W.shape[0]))
    dh_next = np.zeros((n, hidden))
    dc_next = np.zeros((n, hidden))
    for t in reversed(range(steps)):
        xt, h_prev, c_prev, i, f, g, o, tc = cache[t]
        dh = dhs[:, t] + dh_next
        do = dh * tc
        dc = dh * o * (1 - tc ** 2) + dc_next
        di, df, dg = dc * g, dc * c_prev, dc * i
        dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg * (1 - g ** 2), do * o * (1 - o)], axis=1)
        dW += xt.T @ dz
        dU += h_prev.T @ dz
        db += dz.sum(axis=0)
        dx[:, t] = dz @ W.T
        dh_next = dz @ U.T
        dc_next = dc * f
    return dx, dW, dU, db


def _dropout_mask(shape, rate: float, rng):
    """Inverted dropout: keep with probability 1 - rate, scaled so the mean is unchanged."""
    if rate <= 0 or rng is None:
        return None
    return (rng.random(shape) >= rate) / (1.0 - rate)


def forward(w: dict, x: np.ndarray, keep: bool = False, dropout: float = 0.0, rng=None):
    """Reconstruction of ``x``; dropout (after the first encoder and decoder layers)
    applies only when a random generator is given, that is, in training."""
    steps = x.shape[1]
    caches = {}
    h1, caches["enc1"] = _lstm_forward(x, w["enc1.W"], w["enc1.U"], w["enc1.b"])
    m1 = _dropout_mask(h1.shape, dropout, rng)
    h2, caches["enc2"] = _lstm_forward(h1 if m1 is None else h1 * m1, w["enc2.W"], w["enc2.U"], w["enc2.b"])
    code = np.repeat(h2[:, -1:, :], steps, axis=1)
    h3, caches["dec1"] = _lstm_forward(code, w["dec1.W"], w["dec1.U"], w["dec1.b"])
    m3 = _dropout_mask(h3.shape, dropout, rng)
    h4, caches["dec2"] = _lstm_forward(h3 if m3 is None else h3 * m3, w["dec2.W"], w["dec2.U"], w["dec2.b"])
    y = h4 @ w["out.W"] + w["out.b"]
    return (y, (h2, h4, caches, m1, m3)) if keep else y


def loss_and_grads(w: dict, x: np.ndarray, dropout: float = 0.0, rng=None):
    """Mean squared error over all positions and its gradient for every weight."""
    y, (h2, h4, caches, m1, m3) = forward(w, x, keep=True, dropout=dropout, rng=rng)
    diff = y - x
    loss = float(np.mean(diff ** 2))
    dy = 2.0 * diff / diff.size
    g = {"out.W": np.einsum("nth,ntf->hf", h4, dy), "out.b": dy.sum(axis=(0, 1))}
    dh4 = dy @ w["out.W"].T
    dh3, g["dec2.W"], g["dec2.U"], g["dec2.b"] = _lstm_backward(dh4, caches["dec2"], w["dec2.W"], w["dec2.U"])
    if m3 is not None:
        dh3 = dh3 * m3
    dcode, g["dec1.W"], g["dec1.U"], g["dec1.b"] = _lstm_backward(dh3, caches["dec1"], w["dec1.W"], w["dec1.U"])
    dh2 = np.zeros_like(h2)
    dh2[:, -1] = dcode.sum(axis=1)
    dh1, g["enc2.W"], g["enc2.U"], g["enc2.b"] = _lstm_backward(dh2, caches["enc2"], w["enc2.W"], w["enc2.U"])
    if m1 is not None:
        dh1 = dh1 * m1
    _, g["enc1.W"], g["enc1.U"], g["enc1.b"] = _lstm_backward(dh1, caches["enc1"], w["enc1.W"], w["enc1.U"])
    return loss, g


class Adam:
    def __init__(self, lr=0.001, b1=0.9, b2=0.999, eps=1e-7):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps

    def run(self, w, batches, grads_of):
        m = {k: np.zeros_like(v) for k, v in w.items()}
        v = {k: np.zeros_like(val) for k, val in w.items()}
        total, count = 0.0, 0
        for step, xb in enumerate(batches, start=1):
            loss, g = grads_of(w, xb)
            total += loss * len(xb)
            count += len(xb)
            for k in w:
                m[k] = self.b1 * m[k] + (1 - self.b1) * g[k]
                v[k] = self.b2 * v[k] + (1 - self.b2) * g[k] ** 2
                mh = m[k] / (1 - self.b1 ** step)
                vh = v[k] / (1 - self.b2 ** step)
                w[k] = w[k] - self.lr * mh / (np.sqrt(vh) + self.eps)
        return w, (total / count if count else float("nan"))


@dataclass
class AutoencoderModel:
    weights: dict
    threshold: float | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(k, list(v.shape), v.ravel().tolist()) for k, v in self.weights.items()]
        return spark.createDataFrame(rows, "name string, shape array<int>, values array<double>")

    @classmethod
    def from_frame(cls, frame: DataFrame, threshold=None) -> "AutoencoderModel":
        w = {r["name"]: np.array(r["values"]).reshape(r["shape"]) for r in frame.collect()}
        return cls(w, threshold)


WEIGHT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()), T.StructField("loss", T.DoubleType()),
    T.StructField("shard", T.LongType()),
])


def _stack(seqs) -> np.ndarray:
    return np.array([np.vstack(s) for s in seqs], dtype=float)


def _local_pass(bc, epoch: int, seed: int, batch_size: int, column: str, dropout: float):
    """Each shard's local training pass from the broadcast weights, over rows that come shard by shard."""

    def train(shard: int, seqs: Iterator) -> pd.DataFrame:
        w = {k: v.copy() for k, v in bc.value.items()}
        rng = np.random.default_rng([seed, epoch, shard])
        sizes = []

        def batches():
            while few := list(islice(seqs, batch_size)):
                sizes.append(len(few))
                yield _stack(few)

        w, loss = Adam().run(w, batches(),
                             lambda wt, xb: loss_and_grads(wt, xb, dropout=dropout, rng=rng))
        return pd.DataFrame({"name": list(w), "values": [v.ravel() for v in w.values()],
                             "n": sum(sizes), "loss": loss, "shard": shard})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for pdf in frames for row in zip(pdf["__shard"], pdf[column]))
        for shard, part in groupby(rows, key=lambda row: row[0]):
            yield train(int(shard), (seq for _, seq in part))

    return run


def fit_autoencoder(sequences: DataFrame, keys=("symbol", "end_date"), epochs: int = 50,
                    batch_size: int = 32, validation_split: float = 0.2, shards: int = 4,
                    patience: int = 10, seed: int = 42, column: str = "sequence",
                    dropout: float = 0.2):
    """Train on ``sequences``; returns ``(model, history)`` with loss per epoch.

    Each epoch trains on ``shards`` parts side by side and averages them. The
    number shapes the fitted model, so it is a setting and never follows the
    size of the input; raise it to train on more sequences at once.
    """
    spark = sequences.sparkSession
    checkpoint_root(spark)
    # Every epoch reads the sequences again: compute them once into the shared
    # checkpoint folder, already partitioned by shard for the local passes.
    sequences = sequences.checkpoint(eager=True)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    data = sequences.select(*keys, column, h.alias("__h"))
    is_val = (F.pmod(F.col("__h"), F.lit(1000)) < F.lit(int(validation_split * 1000)))
    train = (data.where(~is_val).withColumn("__shard", F.pmod(F.col("__h"), F.lit(shards)))
             .repartition(shards, "__shard").checkpoint(eager=True))
    val = data.where(is_val)
    first = data.select(column).first()
    if first is None:
        raise ValueError("no training sequences")
    weights = init_weights(len(first[0][0]), seed)
    best, best_loss, waited, history = weights, float("inf"), 0, []
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast(weights)

        local_pass = _local_pass(bc, epoch, seed, batch_size, column, dropout)
        mixed = train.sortWithinPartitions("__shard", F.xxhash64(F.lit(seed), F.lit(epoch), "__h"), *keys)
        parts = mixed.select("__shard", column).mapInPandas(local_pass, WEIGHT_SCHEMA).toPandas()
        bc.unpersist()
        if parts.empty:
            raise ValueError("no training sequences after the validation split")
        total = parts.groupby("name")["n"].transform("sum")
        new = {}
        for name, grp in parts.assign(wt=parts["n"] / total).groupby("name"):
            new[name] = np.sum([wt * np.asarray(v) for wt, v in zip(grp["wt"], grp["values"])], axis=0) \
                .reshape(weights[name].shape)
        weights = new
        shard_rows = parts.drop_duplicates("shard")
        train_loss = float(np.average(shard_rows["loss"], weights=shard_rows["n"]))
        val_loss = evaluate(val, weights, column)
        history.append((epoch, train_loss, val_loss))
        watched = val_loss if val_loss == val_loss else train_loss
        if watched < best_loss:
            best, best_loss, waited = weights, watched, 0
        else:
            waited += 1
            if waited >= patience:
                break
    hist = spark.createDataFrame(history, "epoch int, train_loss double, val_loss double")
    return AutoencoderModel(best), hist


def evaluate(sequences: DataFrame, weights: dict, column: str = "sequence") -> float:
    """Mean squared reconstruction error over ``sequences`` (NaN when empty)."""
    bc = sequences.sparkSession.sparkContext.broadcast(weights)

    def batch_loss(it):
        for pdf in it:
            if len(pdf):
                x = _stack(pdf[column])
                y = forward(bc.value, x)
                yield pd.DataFrame({"s": [float(np.sum((y - x) ** 2))], "n": [float(x.size)]})

    out = sequences.select(column).mapInPandas(batch_loss, "s double, n double") \
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    bc.unpersist()
    return float(out["s"] / out["n"]) if out and out["n"] else float("nan")


def reconstruct(sequences: DataFrame, model: AutoencoderModel, keys=("symbol", "end_date"),
                column: str = "sequence") -> DataFrame:
    """Each sequence with its reconstruction, computed in Arrow batches on executors."""
    bc = sequences.sparkSession.sparkContext.broadcast(model.weights)
    key_fields = [sequences.schema[k] for k in keys]
    seq_type = sequences.schema[column].dataType
    schema = T.StructType(key_fields + [T.StructField(column, seq_type),
                                        T.StructField("reconstruction", seq_type)])

    def run(it):
        for pdf in it:
            if len(pdf):
                y = forward(bc.value, _stack(pdf[column]))
                out = pdf[list(keys) + [column]].copy()
                out["reconstruction"] = [step.tolist() for step in y]
                yield out

    return sequences.select(*keys, column).mapInPandas(run, schema)


def score_autoencoder(sequences: DataFrame, model: AutoencoderModel, keys=("symbol", "end_date"),
                      column: str = "sequence") -> DataFrame:
    """Reconstruction error per sequence and ``error > threshold``; fails when unfitted."""
    if model.threshold is None:
        raise ValueError("the autoencoder has no calibrated threshold")
    errors = reconstruct(sequences, model, keys, column).select(
        *keys, mean_absolute_error(column, F.col("reconstruction")).alias("error"))
    return errors.withColumn("is_anomaly", F.col("error") > F.lit(model.threshold))


def calibrate(sequences: DataFrame, model: AutoencoderModel, quantile: float = 0.99,
              keys=("symbol", "end_date"), column: str = "sequence") -> AutoencoderModel:
    errors = reconstruct(sequences, model, keys, column).select(
        mean_absolute_error(column, F.col("reconstruction")).alias("error"))
    row = calibrate_threshold(errors, quantile).first()
    model.threshold = None if row is None else float(row["threshold"])
    return model
