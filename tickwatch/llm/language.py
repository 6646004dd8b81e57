"""Language of texts by rank-order profiles of character n-grams.

A language's profile lists the most frequent runs of one to three letters in
its labelled texts, in order. A document's own list is compared with each: an
n-gram costs as many places as it is out of place, or the length of the
profile if the language lacks it. The language with the least total wins (the
first by name on a tie); the score tells how clearly, from 0 to 1.

Texts without any letter, and nulls, are ``und`` with score 0. Word edges
count as a character of their own; case is ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import slabs

PROFILE = 400
MOST_TEXTS = 2000  # labelled texts a language's profile is taken from
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ranked_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each text, its distinct n-grams from frequent to rare (ties by code), and their counts."""
    for text in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist():
        points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        points = np.where(_letters()[points], points, 0)
        keep = np.ones(len(points), bool)
        keep[1:] = (points[1:] > 0) | (points[:-1] > 0)  # one edge between words
        points = points[keep]
        pairs = points[:-1] << np.uint64(21) | points[1:]
        triples = (pairs[:-1] << np.uint64(21) | points[2:])[points[1:-1] > 0]
        grams, counts = np.unique(np.concatenate([points[points > 0], pairs, triples]), return_counts=True)
        if not points.any():
            grams, counts = grams[:0], counts[:0]
        order = np.argsort(-counts, kind="stable")
        yield grams[order], counts[order]


def fit_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language among documents (doc_id, text, lang), from a bounded sample of each."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count().collect()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    picked = F.lit(False)
    for lang, n in sizes:
        picked |= (F.col("lang") == lang) & (place < int(1_000_000 * min(1.0, MOST_TEXTS / n)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                langs = np.array(part["lang"].to_pylist(), object)
                found = list(ranked_grams(part["text"]))
                for lang in set(langs):
                    of = [x for x, y in zip(found, langs, strict=True) if y == lang]
                    grams, at = np.unique(np.concatenate([g for g, _ in of]), return_inverse=True)
                    n = np.bincount(at, weights=np.concatenate([c for _, c in of]), minlength=len(grams))
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                                      "gram": grams.view(np.int64), "n": n.astype(np.int64)})

    counts = known.where(picked).mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def distances(texts: pa.Array, profiles: dict[str, np.ndarray]) -> np.ndarray:
    """Mean number of places out of place, by text and language; no number for texts without letters."""
    known = np.unique(np.concatenate(list(profiles.values())))
    places = np.full((len(profiles), len(known) + 1), -1)
    for i, grams in enumerate(profiles.values()):
        places[i, np.searchsorted(known, grams)] = np.arange(len(grams))
    result = np.full((len(texts), len(profiles)), np.nan)
    for i, (grams, _) in enumerate(ranked_grams(texts)):
        grams = grams[:PROFILE]
        if len(grams):
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            theirs = places[:, np.where(known[at] == grams, at, len(known))]
            off = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(grams))))
            result[i] = off.mean(axis=1)
    return result


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Per document: doc_id, lang_pred and score."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(sorted(profiles.items())))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value, UNKNOWN], object)
        for batch in batches:
            for part in slabs(batch, "text"):
                if len(names) == 1:
                    best, score = np.zeros(len(part), int), np.zeros(len(part))
                else:
                    off = distances(part["text"], shared.value)
                    none = np.isnan(off[:, 0])
                    off = np.where(none[:, None], 0, off)
                    best = np.where(none, len(names) - 1, off.argmin(axis=1))
                    ordered = np.sort(np.column_stack([off, np.full(len(off), PROFILE)]), axis=1)
                    score = np.where(none, 0.0, 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
