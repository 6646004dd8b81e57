"""Find stretches of words that repeat with a period, and drop the repeats.

A run is a stretch of words with smallest period q, at least 24 words and three
periods long, that neither neighbouring word continues. Its text without the
last q words occurs again q words later, and both occurrences differ in the
word before and the word after them: they are a maximal pair. So all runs are
found among the maximal pairs whose distance is at most half of what they share.

Suffixes of a batch of texts are sorted by doubling ranks; only those that share
16 words with another of their text can start a pair. Intervals of suffixes that
share a prefix form a tree, which is worked off from the leaves. Each interval
lists its occurrences in text order, classed by the word on their left, and as
two intervals are joined, only neighbours of different classes are paired.

Null and blank texts have no words and no runs. Rows are handled one by one, so
repeated rows stay, and an empty table gives an empty one.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import WHITE, Words, find_words, mix, slabs, window_keys

LEAST_WORDS, LEAST_PERIODS = 24, 3
LEAST_SHARED = LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS  # by the two occurrences in any run


def _repeated_windows(words: Words) -> np.ndarray:
    """Where windows of ``LEAST_SHARED`` words start that their text holds more than once."""
    key, at = window_keys(words, LEAST_SHARED)
    key = mix(key ^ words.text[at].astype(np.uint64))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return at[repeated]


def sorted_suffixes(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of what follows in their texts, and how many words each shares with the next.

    No start may share ``LEAST_SHARED`` words or more with a position of its
    text that isn't among them. Words are ordered by key, texts by number.
    """
    near = np.zeros(len(words.key) + LEAST_SHARED + 2, np.int64)  # words that decide the order
    near[starts] += 1
    near[starts + LEAST_SHARED + 1] -= 1
    at = np.flatnonzero(np.cumsum(near)[:len(words.key)])
    place = np.full(len(words.key) + 1, -1)
    place[at] = np.arange(len(at))
    mine = place[starts]

    def beyond(positions: np.ndarray) -> np.ndarray:
        return place[np.minimum(positions, len(words.key))]

    order = np.lexsort((words.key[at], words.text[at]))
    key, text = words.key[at][order], words.text[at][order]
    new = np.ones(len(at), np.int32)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    rank = np.empty(len(at), np.int32)
    rank[order] = np.cumsum(new)
    ranks = [rank]  # by the first 1, 2, 4, ... words
    while len(np.unique(rank[mine])) < len(mine):
        following = beyond(at + (1 << len(ranks) - 1))
        both = rank.astype(np.int64) << 32 | np.where(following < 0, 0, rank[following])
        rank = (np.unique(both, return_inverse=True)[1] + 1).astype(np.int32)
        ranks.append(rank)

    suffixes = starts[np.argsort(rank[mine])]
    here, there = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        a, b = beyond(here), beyond(there)
        same = (a >= 0) & (b >= 0) & (ranks[level][a] == ranks[level][b])
        here[same] += 1 << level
        there[same] += 1 << level
    return suffixes, np.append(here - suffixes[:-1], 0)


def maximal_pairs(suffixes: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Start, length and distance of the stretches covered by maximal pairs that are close enough for a run.

    ``left`` classes positions by the word before them.
    """
    open_: list[tuple[int, list[int]]] = []  # intervals from the root: words shared, occurrences in text order
    found: list[tuple[int, int, int]] = []

    def join(words: int, occurrences: list[int], others: list[int]) -> list[int]:
        if len(occurrences) < len(others):
            occurrences, others = others, occurrences
        for x in others:
            i = bisect(occurrences, x)
            for y in occurrences[max(i - 1, 0):i + 1]:
                distance = abs(x - y)
                if words + distance >= max(LEAST_WORDS, LEAST_PERIODS * distance) and left[x] != left[y]:
                    found.append((min(x, y), words + distance, distance))
        for x in others:
            insort(occurrences, x)
        return occurrences

    for suffix, words in zip(suffixes, shared, strict=True):
        occurrences = [suffix]
        while open_ and open_[-1][0] > words:
            occurrences = join(*open_.pop(), occurrences)
        if open_ and open_[-1][0] == words:
            occurrences = join(*open_.pop(), occurrences)
        if words >= LEAST_SHARED:
            open_.append((words, occurrences))
        yield from found
        found.clear()


def find_runs(words: Words) -> np.ndarray:
    """Runs of all texts as rows of (first word in the batch, length, period), by start and period."""
    starts = _repeated_windows(words)
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    suffixes, shared = sorted_suffixes(words, starts)
    left = np.unique(words.key, return_inverse=True)[1]
    left = np.concatenate([[-1], left[:-1]])
    left[words.first[:-1][np.diff(words.first) > 0]] = -1  # nothing before the first word of a text
    period: dict[tuple[int, int], int] = {}
    for start, length, distance in maximal_pairs(suffixes.tolist(), shared.tolist(), left.tolist()):
        period[start, length] = min(distance, period.get((start, length), distance))  # multiples of the period pair up too
    return np.array(sorted((start, length, q) for (start, length), q in period.items()), np.int64).reshape(-1, 3)


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    at = np.flatnonzero(kept)
    size = words.end[at] - words.start[at] + 1
    to = np.concatenate([[0], np.cumsum(size)])
    data = np.append(words.data, np.uint8(32))[np.repeat(words.start[at] - to[:-1], size) + np.arange(to[-1])]
    data[to[1:] - 1] = 32
    first = np.searchsorted(at, words.first)
    inside = np.ones(len(data), bool)
    inside[to[first[1:][np.diff(first) > 0]] - 1] = False  # no space after a text's last word
    offsets = to[first] - np.concatenate([[0], np.cumsum(np.diff(first) > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document the runs of its ``text``, and the text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (start as a word number, length, period; by
    start, then period), ``most`` (the run of most periods; of equals the first
    and shortest; null without runs) and ``collapsed``.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                words = find_words(part["text"], WHITE)
                runs = find_runs(words)
                repeats = np.zeros(len(words.key) + 1, np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                edges = np.searchsorted(runs[:, 0], words.first)
                runs[:, 0] -= words.first[np.repeat(np.arange(part.num_rows), np.diff(edges))]
                listed = [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                groups = [listed[i:j] for i, j in zip(edges, edges[1:])]
                most = [max(g, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None) for g in groups]
                collapsed = joined_words(words, np.cumsum(repeats)[:-1] == 0)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(groups, pa.list_(run)), pa.array(most, run), collapsed.cast(pa.string())],
                                                 names=["doc_id", "runs", "most", "collapsed"])

    docs = docs.select("doc_id", "text")
    row = "struct<start: bigint, length: bigint, period: bigint>"
    return docs.mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{row}>, most {row}, collapsed string")
