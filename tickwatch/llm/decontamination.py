"""Find and remove documents that repeat passages of a benchmark.

The items of the benchmark are the test texts. Each slab of documents is one
shard: its word positions are sorted by the words that follow (a suffix array,
as deep as a window is long), and every test suffix is found in it by binary
search. Positions that could never match, because a word of the window is in
no test text, are left out before sorting, which changes no result.

Matches are verbatim runs of words after lower-casing A-Z. A match counts from
``window`` words on; an item with fewer words matches only as a whole. Null or
wordless texts and items match nothing. Every row of documents gives one row,
repeated ids included. Items without an id mark words but name nothing.

The benchmark reaches the executors in blocks of bounded size, one pass over
the documents for each, so it may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import NOT_ALPHANUMERIC, Words, common_length, find_words, run_sums, slabs

WINDOW = 10
BLOCK_BYTES = 16 << 20

MATCH = "array<struct<item_id:string,item_start:bigint,start:bigint,length:bigint>>"
_MATCH = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int64()),
                             ("start", pa.int64()), ("length", pa.int64())]))


@dataclass
class Suffixes:
    """The test suffixes of one block: windows as rows of word codes, by window length."""

    ids: list[str | None]
    vocabulary: np.ndarray
    first: np.ndarray  # words of item i are first[i]:first[i + 1]
    sums: np.ndarray   # running sums of the words
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # rows, word before, item, position


@dataclass
class Matches:
    """Longest matches: text, item, first word in each, and length in words."""

    text: np.ndarray
    item: np.ndarray
    item_start: np.ndarray
    start: np.ndarray
    length: np.ndarray


def _rows(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Runs of codes as byte strings that sort as the runs do."""
    rows = np.ascontiguousarray(codes[at[:, None] + np.arange(size)].astype(">u4"))
    return rows.view(f"S{4 * size}").ravel()


def test_suffixes(ids: list[str | None], texts: list[str | None], window: int) -> Suffixes:
    words = find_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    vocabulary, codes = np.unique(words.key, return_inverse=True)
    counts, windows = np.diff(words.first), {}
    for size in sorted({min(int(n), window) for n in counts} - {0}):
        items = np.flatnonzero(np.minimum(counts, window) == size)
        n = counts[items] - size + 1
        item = np.repeat(items, n)
        position = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = words.first[item] + position
        windows[size] = _rows(codes + 1, at, size), np.where(position > 0, codes[at - 1] + 1, 0), item, position
    return Suffixes(ids, vocabulary, words.first, run_sums(words.key), windows)


test_suffixes.__test__ = False  # a name that test collectors would take for a test


def _after(rows: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rows with the word before them appended, so that they sort by both."""
    size = rows.dtype.itemsize
    both = np.zeros((len(rows), size + 4), np.uint8)
    both[:, :size] = rows.view(np.uint8).reshape(-1, size)
    both[:, size:] = before.astype(">u4").view(np.uint8).reshape(-1, 4)
    return both.view(f"S{size + 4}").ravel()


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of all ranges, and the range that each belongs to."""
    n = high - low
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which]


def search(words: Words, tests: Suffixes) -> Matches:
    """All longest matches of the test suffixes in a shard of texts.

    A match starts where the words before it differ, so only such pairs of
    places are listed, and each is then followed to its end.
    """
    found = []
    if len(words.key) and len(tests.vocabulary):
        place = np.minimum(np.searchsorted(tests.vocabulary, words.key), len(tests.vocabulary) - 1)
        codes = np.where(tests.vocabulary[place] == words.key, place + 1, 0)
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        last = np.repeat(words.first[1:], np.diff(words.first))
        before = np.concatenate([[0], codes[:-1]])
        before[words.first[:-1][np.diff(words.first) > 0]] = 0
        for size, (rows, left, item, position) in tests.windows.items():
            n = len(codes) - size + 1
            if n <= 0:
                continue
            at = np.flatnonzero((known[size:] - known[:n] == size) & (np.arange(n) + size <= last[:n]))
            if not len(at):
                continue
            shard = _after(_rows(codes, at, size), before[at])
            order = np.argsort(shard, kind="stable")
            shard = shard[order]
            low = np.searchsorted(shard, _after(rows, np.zeros(len(rows))), "left")
            high = np.searchsorted(shard, _after(rows, np.full(len(rows), 2**32 - 1)), "right")
            if not (low < high).any():
                continue
            same = _after(rows, left)  # these go on from an earlier place, unless nothing comes before
            skip = np.where(left > 0, np.searchsorted(shard, same, "left"), low)
            skipped = np.where(left > 0, np.searchsorted(shard, same, "right"), low)
            for which, hit in (_ranges(low, skip), _ranges(skipped, high)):
                found.append((item[which], position[which], at[order[hit]]))
    if not found:
        return Matches(*[np.zeros(0, np.int64)] * 5)
    item, position, hit = map(np.concatenate, zip(*found, strict=True))
    text = np.searchsorted(words.first, hit, "right") - 1
    order = np.lexsort((hit, hit - position, item, text))
    item, position, hit, text = (x[order] for x in (item, position, hit, text))
    start = tests.first[item] + position
    most = np.minimum(tests.first[item + 1] - start, words.first[text + 1] - hit)
    return Matches(text, item, position, hit - words.first[text],
                   common_length(tests.sums, start, run_sums(words.key), hit, most))


def _covered(words: Words, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Words of each text inside any of the matches."""
    change = np.zeros(len(words.key) + 1, np.int64)
    np.add.at(change, words.first[text] + start, 1)
    np.add.at(change, words.first[text] + start + length, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return total[words.first[1:]] - total[words.first[:-1]]


def _match_lists(found: Matches, ids: list[str | None], n: int) -> pa.Array:
    offsets = np.searchsorted(found.text, np.arange(n + 1)).astype(np.int32)
    item_ids = pa.array(ids, pa.string()).take(pa.array(found.item))
    values = pa.StructArray.from_arrays(
        [item_ids, *(pa.array(x.astype(np.int64)) for x in (found.item_start, found.start, found.length))],
        fields=list(_MATCH.value_type))
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list, list]]:
    """The benchmark's ids and texts, in blocks of about ``block_bytes``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside matches) and the matches.

    ``matches`` holds each longest run of words shared with an item: item_id,
    where it starts in the item and in the document (in words), and its length.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"), F.array().cast(MATCH).alias("matches"))
    for ids, texts in _blocks(benchmark, block_bytes):
        tests = docs.sparkSession.sparkContext.broadcast(test_suffixes(ids, texts, window))

        def add(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slabs(batch, "text"):
                    words = find_words(part["text"], NOT_ALPHANUMERIC, lower=True)
                    matches = _match_lists(search(words, tests.value), tests.value.ids, len(part))
                    joined = pa.array([a + b for a, b in zip(part["matches"].to_pylist(), matches.to_pylist(),
                                                             strict=True)], _MATCH) \
                        if len(part["matches"].flatten()) else matches
                    text = np.repeat(np.arange(len(part)), np.diff(joined.offsets.to_numpy()))
                    flat = joined.flatten()
                    hit = _covered(words, text, flat.field("start").to_numpy(), flat.field("length").to_numpy())
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], part["text"], pa.array(np.diff(words.first)), pa.array(hit), joined],
                        names=["doc_id", "text", "n_words", "n_hit", "matches"])

        found = found.mapInArrow(add, found.schema)
    return found.drop("text")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any match, all their columns as they were."""
    text = docs.columns.index("text")
    for ids, texts in _blocks(benchmark, block_bytes):
        tests = docs.sparkSession.sparkContext.broadcast(test_suffixes(ids, texts, window))

        def clean(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slabs(batch, "text"):
                    words = find_words(part.column(text), NOT_ALPHANUMERIC, lower=True)
                    keep = np.ones(len(part), bool)
                    keep[search(words, tests.value).text] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
