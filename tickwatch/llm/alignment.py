"""Align the tokens that two tokenizers give for the same texts, and count which go together.

Both tokenizers cut a text's bytes. Where tokens of both end at the same byte,
a group of aligned tokens ends. Groups are found by pointer jumping: each token
points to the token reaching farthest right among those that it overlaps, and
pointers are doubled for all texts of a batch at once until each leads to the
last token of its group.

Two tokens are linked when they share a group. A pair of ids counts as often as
there are documents in which it is linked. Texts that are null or empty, or that
one of the tokenizers doesn't keep byte by byte, have no tokens. Repeated rows
count as separate documents, and an empty table gives an empty one.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import scratch_path
from .pieces import SPACE, piece_encoder, read_bytes
from .words import slabs

#: How a byte-level vocabulary cuts texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["", ",", "|", ";"]  # after the last id of a text, another id, the first tokenizer's last of a group, and a group
BROADCAST_PAIRS = 500_000  # id pairs sent to all executors: about 10 MB


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """The bytes and id of each token of a byte-level BPE tokenizer file, without special tokens."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(definition)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(value.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes of each id of a piece model; control ids have none."""
    library = SentencePieceProcessor(model_proto=model)
    numbers = range(library.get_piece_size())
    return [bytes([int(library.id_to_piece(i)[1:-1], 16)]) if library.is_byte(i)
            else b"" if library.is_control(i) or library.is_unknown(i)
            else library.id_to_piece(i).replace(SPACE, " ").encode() for i in numbers]


@dataclass
class Tokenizers:
    """Both tokenizers with the bytes of their ids."""

    first: tiktoken.Encoding
    first_bytes: list[bytes]
    model: bytes
    second_bytes: list[bytes]

    def __post_init__(self):
        self.first_size, self.second_size = (np.array([len(b) for b in found]) for found in (self.first_bytes, self.second_bytes))

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both for one text; none if either doesn't keep its bytes.

        Both cut the text without changing or leaving out characters, except that
        the piece model reads its mark for spaces as a space, which is shorter.
        So equal lengths mean equal bytes.
        """
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        whole = " " + text
        first = np.array(self.first.encode_ordinary(whole), np.int64)
        second = np.frombuffer(piece_encoder(self.model)(text), "<i4").astype(np.int64)
        kept = len(whole.encode())
        if self.first_size[first].sum() != kept or self.second_size[second].sum() != kept:
            return none, none
        return first, second


@functools.lru_cache(maxsize=1)
def _tokenizers(byte_level: str, model: bytes) -> Tokenizers:
    ranks = byte_level_tokens(byte_level)
    known = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        known[i] = token
    return Tokenizers(tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), known,
                      model, piece_bytes(model))


def last_of_group(first_ends: np.ndarray, second_ends: np.ndarray) -> np.ndarray:
    """For each token (those of the first tokenizer, then the second's) the number of its group's last token.

    Both take the ascending end offsets of tokens that cover the same bytes.
    The last token of a group is the second tokenizer's.
    """
    n = len(first_ends)
    over_second = np.searchsorted(second_ends, first_ends)  # the token over the last byte of each
    over_first = np.searchsorted(first_ends, second_ends)
    itself = np.arange(n, n + len(second_ends))
    to = np.concatenate([over_second + n, np.where(first_ends[over_first] == second_ends, itself, over_first)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


def _linked_pairs(group: np.ndarray, first: np.ndarray, group2: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, ids and number of links of all pairs of different ids that share a group."""
    def tally(at: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, n = np.unique(at << 32 | ids, return_counts=True)
        return found >> 32, found & 0xFFFFFFFF, n

    (at, a, n_a), (at2, b, n_b) = tally(group, first), tally(group2, second)
    start, end = np.searchsorted(at2, at), np.searchsorted(at2, at, side="right")
    partners = end - start
    left = np.repeat(np.arange(len(at)), partners)
    right = np.arange(len(left)) + np.repeat(start - np.cumsum(partners) + partners, partners)
    return at[left], a[left], b[right], n_a[left] * n_b[right]


def _listings(ids: np.ndarray, after: np.ndarray, edges: np.ndarray, shown: pa.Array) -> pa.Array:
    """The ids between neighbouring edges as one text each; ``shown`` has every id with each of ``SIGNS`` after it."""
    parts = shown.take(pa.array(len(SIGNS) * ids + after))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(parts))])[edges]
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(ends.astype(np.int32)), parts.buffers()[2] or pa.py_buffer(b""))


def align(docs: DataFrame, byte_level: str, model: str) -> DataFrame:
    """Documents with their groups and linked ids.

    Adds ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2``:
    the ids of each group in order) and ``pairs``, an array of (a, b, links).
    ``byte_level`` and ``model`` are files that the driver can read. Only
    ``doc_id`` and ``text`` are taken from the documents.
    """
    context = docs.sparkSession.sparkContext
    definitions = context.broadcast((read_bytes(byte_level).decode(), read_bytes(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*definitions.value)
        most = max(len(tokenizers.first_bytes), len(tokenizers.second_bytes))
        shown = pa.array([f"{i}{sign}" for i in range(most) for sign in SIGNS])
        for batch in batches:
            for part in slabs(batch, "text"):
                yield _aligned(part, tokenizers, shown)

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
                                "groups string, pairs array<struct<a: int, b: int, links: bigint>>")


def _aligned(part: pa.RecordBatch, tokenizers: Tokenizers, shown: pa.Array) -> pa.RecordBatch:
    """The rows of :func:`align` for one slab of documents."""
    found = [tokenizers(text.as_py()) for text in part["text"]]
    n_a, n_b = (np.array([len(f[side]) for f in found], np.int64) for side in (0, 1))
    a, b = (np.concatenate([f[side] for f in found]) for side in (0, 1))
    to = last_of_group(np.cumsum(tokenizers.first_size[a]), np.cumsum(tokenizers.second_size[b])) - len(a)
    is_last = np.zeros(len(to), bool)
    is_last[to] = True
    last, group = np.flatnonzero(is_last), (np.cumsum(is_last) - 1)[to]  # groups numbered in text order
    group_a, group_b = group[:len(a)], group[len(a):]
    doc_b = np.repeat(np.arange(len(found)), n_b)
    doc_of_group = doc_b[last]
    first_group = np.searchsorted(doc_of_group, np.arange(len(found) + 1))

    # the listing: ids by group, those of the first tokenizer ahead, with what follows each
    many_a, many_b = (np.bincount(g, minlength=len(last)) for g in (group_a, group_b))
    place_a = np.arange(len(a)) + (np.cumsum(many_b) - many_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(many_a)[group_b]
    ids, after = np.empty(len(to), np.int64), np.ones(len(to), np.int64)
    ids[place_a], ids[place_b] = a, b
    after[np.cumsum(many_a + many_b) - many_b - 1] = 2  # the last of a group's first ids
    after[np.cumsum(many_a + many_b) - 1] = 3
    edges = np.concatenate([[0], np.cumsum(n_a + n_b)])
    after[edges[1:][n_a > 0] - 1] = 0
    groups = _listings(ids, after, edges, shown)

    # links of equal pairs within a document are added up
    at, left, right, links = _linked_pairs(group_a, a, group_b, b)
    doc = doc_of_group[at]
    whole = (doc * len(tokenizers.first_bytes) + left) * len(tokenizers.second_bytes) + right
    order = np.argsort(whole)
    doc, left, right, links, whole = doc[order], left[order], right[order], links[order], whole[order]
    new = np.ones(len(doc), bool)
    new[1:] = whole[1:] != whole[:-1]
    start = np.flatnonzero(new)
    total = np.add.reduceat(links, start) if len(start) else links
    pairs = pa.StructArray.from_arrays([pa.array(left[start], pa.int32()), pa.array(right[start], pa.int32()), pa.array(total, pa.int64())],
                                       names=["a", "b", "links"])
    offsets = np.searchsorted(doc[start], np.arange(len(found) + 1))
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(np.diff(first_group)), groups,
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
        names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"])


def _frequent(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """The pairs found in most documents, at most ``most`` of them, and the others (None if there are none)."""
    step = F.floor(F.log2("documents") * 8)
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    total = np.cumsum([size["count"] for size in sizes])
    kept = int(np.searchsorted(total, most, side="right"))
    if kept == len(sizes):
        return counts, None
    return counts.where(step > sizes[kept]["step"]), counts.where(step <= sizes[kept]["step"])


def count_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Replace ``pairs`` by sums over a document's links, weighing each by the documents that hold its pair.

    Adds ``n_links``, ``n_best`` (links to a partner that no other exceeds for
    the same first id) and ``count_sum``. Pairs of many documents meet their
    counts by broadcast; each of the others is in few documents, so joining
    these by pair gives no task more than others.
    """
    spark = aligned.sparkSession
    folder = scratch_path(spark, "links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    links = rows.select("_row", F.inline("pairs"))
    links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    best = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("most")))  # no more rows than ids
    counts = counts.join(best, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    frequent, others = _frequent(counts, broadcast_pairs)
    if others is None:
        weighed = links.join(F.broadcast(frequent), ["a", "b"])
    else:
        met = links.join(F.broadcast(frequent), ["a", "b"], "left")
        rare = met.where(F.col("documents").isNull()).select("a", "b", "_row", "links").join(others, ["a", "b"])
        weighed = met.where(F.col("documents").isNotNull()).unionByName(rare)
    sums = weighed.groupBy("_row").agg(F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    return rows.drop("pairs").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
