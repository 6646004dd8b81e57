"""Quality rules whose cut-offs are set from labelled documents with bounded risk.

Fixed base rules reject texts under ten words and texts of which more than a
fifth lies in repeated five-word runs. Further rules reject a document when a
measure (share of symbols, of repeated lines, of repeated words, of capitals,
of words with marks, mean word length) exceeds a cut-off. Each cut-off is the
lowest at which good documents are provably safe: for every stratum (language)
the exact binomial upper bound on the share of good documents that it rejects
stays within ``risk``. Cut-offs of a rule are tested from the loosest on, up to
the first that fails, so a false proof is only possible at one of them; the
error probability ``delta`` is divided among all pairs of rule and stratum, and
all bounds hold together. A stratum with too few labelled good documents to
prove a bound has no further rules.

Null texts have no words and are rejected. Strata are taken as they are; a
null language is a stratum of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import NEWLINE, WHITE, characters, find_words, mix, slabs, window_keys

MIN_WORDS, MAX_REPEAT_PERCENT, REPEAT_WINDOW = 10, 20, 5
SYMBOLS = b"#*$%&|<>"
RISK, DELTA = 0.02, 0.05
#: Candidate cut-offs of each measure, rising: shares of words or characters, and characters a word.
SHARES = [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]
CANDIDATES = dict.fromkeys(["symbol_rate", "dup_line_rate", "repeat_rate", "capital_rate", "mark_rate"], SHARES) \
    | {"word_length": [5, 6, 7, 8, 10, 12, 15, 20, 30, 50]}
RATES = list(CANDIDATES)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts and rates of each text."""
    words = find_words(texts, WHITE)
    first, data = words.first, words.data
    n = np.diff(first)
    chars = characters(data)
    per_text = lambda x: np.add.reduceat(np.append(x, 0), first[:-1]) * (n > 0) if len(first) > 1 else n
    word_chars = per_text(chars[words.end] - chars[words.start])

    def bytes_in(values: bytes) -> np.ndarray:
        """Of each word, the bytes that are one of these."""
        is_in = np.zeros(256, bool)
        is_in[list(values)] = True
        total = np.concatenate([[0], np.cumsum(is_in[data])])
        return total[words.end] - total[words.start]

    symbols = bytes_in(SYMBOLS)
    capitals = bytes_in(bytes(range(65, 91)))

    lines = find_words(texts, NEWLINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    in_text = lines.text[filled]
    of_line = mix(lines.key[filled] ^ mix(in_text.astype(np.uint64)))
    again = np.ones(len(of_line), bool)
    again[np.unique(of_line, return_index=True)[1]] = False
    n_lines = np.bincount(in_text, minlength=len(n))
    dup_lines = np.bincount(in_text[again], minlength=len(n))

    key, at = window_keys(words, REPEAT_WINDOW)
    key = mix(key ^ mix(words.text[at].astype(np.uint64)))
    order = np.argsort(key)
    equal = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key) + 1, bool)
    twice[1:-1] |= equal
    twice[:-2] |= equal
    change = np.zeros(len(words.key) + 1, np.int64)
    repeated = at[order[twice[:-1]]]
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WINDOW, -1)
    repeat_words = per_text((np.cumsum(change)[:-1] > 0).astype(np.int64))

    some, some_chars = np.maximum(n, 1), np.maximum(word_chars, 1)
    return {
        "n_words": n, "word_chars": word_chars, "n_symbols": per_text(symbols),
        "n_dup_lines": dup_lines, "n_repeat_words": repeat_words,
        "symbol_rate": per_text(symbols) / some_chars, "dup_line_rate": dup_lines / np.maximum(n_lines, 1),
        "repeat_rate": repeat_words / some, "capital_rate": per_text(capitals) / some_chars,
        "mark_rate": per_text((symbols > 0).astype(np.int64)) / some, "word_length": word_chars / some,
    }


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def upper_bound(rejected: int, n: int, delta: float) -> float:
    """The exact binomial (Clopper-Pearson) upper bound on a share, at confidence 1 - delta."""
    if rejected >= n:
        return 1.0
    # The share lies above rejected / n, so terms this far below the last are under 1e-20 of it.
    i = np.arange(max(0, rejected - 10 * math.isqrt(rejected) - 10), rejected + 1)
    ways = np.array([math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) for k in i.tolist()])
    low, high = rejected / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = np.exp(ways + i * math.log(p) + (n - i) * math.log1p(-p)).sum() if p < 1 else 0
        low, high = (p, high) if tail > delta else (low, p)
    return high


def fit_cutoffs(docs: DataFrame, labels: DataFrame, risk: float = RISK,
                delta: float = DELTA) -> dict[str | None, dict[str, float]]:
    """By stratum, the lowest safe cut-off of each measure, from all labelled good documents.

    Texts are measured where they are stored. Only the number of candidate
    cut-offs that each measure exceeds meets the labels.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()

    def exceeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                m = measures(part["text"])
                passed = pa.array(~base_failed(m))
                over = (np.searchsorted(CANDIDATES[k], m[k]).astype(np.int8) for k in RATES)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], *map(pa.array, over)],
                                                 names=["doc_id", "lang", *RATES]).filter(passed)

    docs = docs.select("doc_id", "lang", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.mapInArrow(exceeded, f"doc_id {kind}, lang string, " + ", ".join(f"{k} tinyint" for k in RATES))
    counts = measured.join(good, "doc_id", "left_semi").groupBy("lang").agg(
        F.count("*").alias("n"),
        *(F.count_if(F.col(k) > i).alias(f"{k}>{c}") for k in RATES for i, c in enumerate(CANDIDATES[k]))).collect()
    each = delta / max(1, len(counts) * len(RATES))
    cutoffs: dict[str | None, dict[str, float]] = {}
    for row in counts:
        for k in RATES:
            for c in sorted(CANDIDATES[k], reverse=True):
                if upper_bound(row[f"{k}>{c}"], row["n"], each) > risk:
                    break
                cutoffs.setdefault(row["lang"], {})[k] = c
    return cutoffs


def _kept(part: pa.RecordBatch, lang: pa.Array, m: dict[str, np.ndarray], cutoffs: dict) -> np.ndarray:
    keep = ~base_failed(m)
    lang = np.array(lang.to_pylist(), object)
    for stratum, limits in cutoffs.items():
        inside = np.fromiter((x == stratum for x in lang), bool, len(lang))
        for k, most in limits.items():
            keep &= ~(inside & (m[k] > most))
    return keep


def judge(docs: DataFrame, cutoffs: dict) -> DataFrame:
    """Per document: doc_id, the counts, base_failed and kept."""
    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                m = measures(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(m[k].astype(np.int64)) for k in COUNTS),
                     pa.array(base_failed(m)), pa.array(_kept(part, part["lang"], m, cutoffs))],
                    names=["doc_id", *COUNTS, "base_failed", "kept"])

    docs = docs.select("doc_id", "lang", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(verdicts, f"doc_id {kind}, " + ", ".join(f"{k} bigint" for k in COUNTS)
                           + ", base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, cutoffs: dict) -> DataFrame:
    """The documents that pass all rules, all their columns as they were."""
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                m = measures(part.column(text))
                yield part.filter(pa.array(_kept(part, part.column(lang), m, cutoffs)))

    return docs.mapInArrow(passing, docs.schema)
