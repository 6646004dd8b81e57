"""Isolation forest fitted and applied on executors.

Algorithm (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008): each tree sees
``m = min(max_samples, n)`` distinct rows drawn without replacement, splits a
node on a random non-constant feature at a uniform point of its range and
stops at depth ``ceil(log2 m)``. A row's path length is the depth of the leaf
it reaches plus ``c(leaf size)``; its score is ``-(2 ** (-mean path / c(m)))``,
lower being more anomalous.

Distribution:

* Sampling never multiplies the table by the number of trees. Rows are ranked
  by a seeded hash of their key and a pool of the ``n_trees * m`` smallest is
  kept: a hash cut-off first passes about 1.2 times that many rows, so the
  top-k sorts only those. Each tree then takes the ``m`` pool keys with the
  smallest tree-seeded hash, a uniform sample without replacement.
* The training rows are checkpointed to the shared folder once, since the fit
  reads them several times.
* Trees are fitted in parallel, one ``applyInPandas`` group per tree, each
  holding at most ``m`` rows.
* Only the node table reaches the driver: at most ``n_trees * (2m - 1)`` rows.
  It is shipped to the scoring tasks, which traverse all trees for an Arrow
  batch of rows at once with NumPy.

Results depend only on the seed and the row keys, not on partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from .quantiles import exact_quantile

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path(k):
    """``c(k)``: mean path length of an unsuccessful search among k points."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    out[k == 2] = 1.0
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    return out


@dataclass
class IsolationForestModel:
    nodes: pd.DataFrame
    sample_size: int
    threshold: float | None
    n_trees: int
    seed: int

    def node_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes of one isolation tree as (node_id, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(x.shape[0]), 0, None)]
    while stack:
        idx, depth, parent_slot = stack.pop()
        node_id = len(nodes)
        if parent_slot is not None:
            parent, side = parent_slot
            nodes[parent][3 if side == 0 else 4] = node_id
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
            continue
        f = int(candidates[rng.integers(candidates.size)])
        t = float(rng.uniform(lo[f], hi[f]))
        goes_left = sub[:, f] < t
        nodes.append([node_id, f, t, -1, -1, len(idx), depth])
        stack.append((idx[~goes_left], depth + 1, (node_id, 1)))
        stack.append((idx[goes_left], depth + 1, (node_id, 0)))
    return [tuple(n) for n in nodes]


def _fit_trees(seed: int, max_depth: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values("h")
        x = np.vstack(pdf["features"].to_numpy()).astype(float)
        rng = np.random.default_rng([seed, tree_id])
        rows = _grow_tree(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left", "right",
                                          "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32",
                           "left": "int32", "right": "int32", "size": "int32", "depth": "int32"})
    return fit


def _hash_pool(flat: DataFrame, keys: list[str], features: str, seed: int, size: int, n: int) -> DataFrame:
    """The ``size`` rows with the smallest seeded key hash, as a column ``kh``.

    A global top-k would bring every partition's best ``size`` rows to one
    task. Hashes are uniform over the 64-bit range, so rows are first kept only
    below a cut-off expected to pass about 1.2 * size of them; the top-k then
    runs over that small remainder. Every row below the cut-off is kept, so the
    result equals the global top-k whenever at least ``size`` rows pass; the
    cut-off is raised until they do.
    """
    hashed = flat.select(*keys, features,
                         F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).alias("kh"))
    share = 1.2 * size / n
    while share < 1:
        cut = int(-(2 ** 63) + share * 2 ** 64)
        kept = hashed.where(F.col("kh") < F.lit(cut))
        if kept.count() >= size:
            return kept.orderBy("kh", *keys).limit(size)
        share *= 2
    return hashed.orderBy("kh", *keys).limit(size)


def fit_isolation_forest(flat: DataFrame, keys: list[str], n_trees: int = 100,
                         max_samples: int = 256, contamination: float | None = 0.1,
                         seed: int = 42, features: str = "features") -> IsolationForestModel:
    """Fit the forest on ``flat`` (one ``array<double>`` per row, keyed by ``keys``).

    The anomaly cut-off is the exact ``contamination`` quantile (linear
    interpolation) of the training scores; ``None`` skips it.
    """
    spark = flat.sparkSession
    checkpoint_root(spark)
    # Fitting reads the rows several times; a checkpoint in the shared folder
    # computes them once and survives the loss of an executor.
    flat = flat.select(*keys, features).checkpoint(eager=True)
    n = flat.count()
    if n == 0:
        raise ValueError("no training rows")
    m = min(max_samples, n)
    max_depth = max(1, math.ceil(math.log2(m))) if m > 1 else 0
    pool = _hash_pool(flat, keys, features, seed, n_trees * m, n).checkpoint(eager=True)
    draws = (pool.select("kh", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id"))
             .withColumn("h", F.xxhash64(F.lit(seed), "tree_id", "kh")))
    pick = Window.partitionBy("tree_id").orderBy("h", "kh")
    chosen = draws.withColumn("r", F.row_number().over(pick)).where(F.col("r") <= m).drop("r")
    # The pool is bounded by n_trees * max_samples rows, so it is broadcast.
    samples = chosen.join(F.broadcast(pool.select("kh", features)), "kh")
    nodes = (samples.groupBy("tree_id")
             .applyInPandas(_fit_trees(seed, max_depth), NODE_SCHEMA)
             .toPandas()
             .sort_values(["tree_id", "node_id"])
             .reset_index(drop=True))
    model = IsolationForestModel(nodes, m, None, n_trees, seed)
    if contamination is not None:
        scores = score_isolation_forest(flat, model, keys, features)
        model.threshold = exact_quantile(scores, "score", contamination)
    return model


def _tree_arrays(nodes: pd.DataFrame):
    trees = []
    for _, t in nodes.groupby("tree_id", sort=True):
        t = t.sort_values("node_id")
        trees.append((t["feature"].to_numpy(), t["threshold"].to_numpy(), t["left"].to_numpy(),
                      t["right"].to_numpy(),
                      t["depth"].to_numpy() + average_path(t["size"].to_numpy())))
    return trees


def _path_lengths(x: np.ndarray, trees) -> np.ndarray:
    total = np.zeros(x.shape[0])
    rows = np.arange(x.shape[0])
    for feature, threshold, left, right, leaf_path in trees:
        node = np.zeros(x.shape[0], dtype=np.int64)
        while True:
            f = feature[node]
            inner = f >= 0
            if not inner.any():
                break
            fi = np.where(inner, f, 0)
            go_left = x[rows, fi] < threshold[node]
            node = np.where(inner, np.where(go_left, left[node], right[node]), node)
        total += leaf_path[node]
    return total / max(len(trees), 1)


def score_isolation_forest(flat: DataFrame, model: IsolationForestModel, keys: list[str],
                           features: str = "features") -> DataFrame:
    """Score per row (lower = more anomalous) and, with a cut-off, ``is_anomaly``."""
    spark = flat.sparkSession
    bc = spark.sparkContext.broadcast(model.nodes)
    norm = float(average_path([model.sample_size])[0]) or 1.0
    key_fields = [flat.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [T.StructField("score", T.DoubleType())])

    def score(batches):
        trees = _tree_arrays(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[features].to_numpy()).astype(float)
            paths = _path_lengths(x, trees)
            out = pdf[keys].copy()
            out["score"] = -np.power(2.0, -paths / norm)
            yield out

    scored = flat.select(*keys, features).mapInPandas(score, out_schema)
    if model.threshold is not None:
        scored = scored.withColumn("is_anomaly", F.col("score") < F.lit(model.threshold))
    return scored
