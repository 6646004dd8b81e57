"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[pd.DataFrame, float]:
    """(text, label) of up to about ``most`` documents of each label, picked by a hash of their id.

    Also gives the share of label 1 among all labelled documents.

    ``labels`` holds doc_id and ``label``; rows without either don't count.
    The picked ids, whose number is bounded, are broadcast to the documents.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    counts = marked.groupBy("label").count().collect()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    picked = F.lit(False)
    for value, n in counts:
        picked |= (F.col("label") == value) & (place < int(1_000_000 * min(1.0, most / n)))
    texts = docs.select("doc_id", "text").join(F.broadcast(marked.where(picked)), "doc_id")
    rows = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toPandas()
    found = dict(counts)
    share = found.get(1, 0) / max(1, sum(found.values()))
    return rows.sort_values(["doc_id", "text"], ignore_index=True), share


def rising_steps(score: np.ndarray, label: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic calibration: points (score, chance of label 1) to interpolate between.

    Neighbouring scores are pooled until the share of label 1 rises with the
    score. Half a row of each label is added to every pool, so that none is
    certain. ``share`` is the share of label 1 among all labelled documents;
    the chances are corrected for a sample that holds more or fewer.
    """
    scores, at = np.unique(np.asarray(score, float), return_inverse=True)
    ones, rows = np.bincount(at, weights=np.asarray(label, float)), np.bincount(at)
    pools: list[list[float]] = []  # lowest and highest score, rows of label 1, rows
    for pool in zip(scores, scores, ones, rows, strict=True):
        pools.append(list(pool))
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, one, n = pools.pop()
            pools[-1][1:] = high, pools[-1][2] + one, pools[-1][3] + n
    low, high, one, n = np.array(pools).T
    now = np.clip(np.mean(label), 0.01, 0.99)
    share = np.clip(share, 0.001, 0.999)
    odds = (one + 0.5) / (n - one + 0.5) * share / (1 - share) / (now / (1 - now))
    return np.column_stack([low, high]).ravel(), np.repeat(odds / (1 + odds), 2)
