"""Pack tokenized documents into as few training sequences as possible.

A document's token ids end with a separator id. Only documents longer than a
sequence are cut, into full pieces and a rest. Pieces are packed best fit,
longest first: a sequence has room for tokens, for documents and for attention
cost (the sum of squared lengths), and among the sequences that can take a
piece under all three, the one whose weighted room left has the least norm
(or the greatest dot product with the piece's needs) gets it.

Pieces are packed in shards of bounded size, side by side; each shard leaves
at most one sequence that could have been shared with the next, one in
thousands. Null and empty texts are a lone separator. Rows with equal ids are
packed as separate documents.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import WHITE, find_words, slabs

TOKENS = 4096
SEPARATOR = 1
SHARD = 20_000  # documents packed together
CACHED_WORDS, CACHED_PARTS = 1_000_000, 100_000  # about 40 and 25 MB


class WordTokenizer:
    """Token ids of words, remembered by word.

    The vocabulary drops white space and never joins words across it, so a
    text's ids are those of its words in turn. Words of plain Latin letters are
    split and merged directly; all others go through the whole tokenizer.
    """

    PLAIN = re.compile(r"[!-;=-~À-įı-ž]+")
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.model = self.whole.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.parts: dict[str, list[int]] = {}
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # of known words, ascending; their ids are ids[start:start + size]
        self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _part(self, part: str) -> list[int]:
        found = self.parts.get(part)
        if found is None:
            if len(self.parts) >= CACHED_PARTS:
                self.parts.clear()
            text = part if part.isascii() else "".join(self.letters[b] for b in part.encode())
            found = self.parts[part] = [t.id for t in self.model.tokenize(text)]
        return found

    def _word(self, word: str) -> list[int]:
        if self.PLAIN.fullmatch(word):
            return [i for part in self.PARTS.findall(word.lower()) for i in self._part(part)]
        return self.whole.encode(word, add_special_tokens=False).ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text start (with the end appended)."""
        words = find_words(texts, WHITE)
        keys, first, at = np.unique(words.key, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > CACHED_WORDS:
            self.clear()
        place = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[place] == keys
        known &= place < len(self.keys)
        ids, sizes = [], []
        for k in first[~known].tolist():
            found = self._word(words.data[words.start[k]:words.end[k]].tobytes().decode())
            ids += found
            sizes.append(len(found))
        sizes = np.array(sizes, np.int32)
        starts = self.used + np.cumsum(sizes, dtype=np.int32) - sizes
        self.keys, self.start, self.size = (np.insert(old, place[~known], new) for old, new in (
            (self.keys, keys[~known]), (self.start, starts), (self.size, sizes)))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        place = np.searchsorted(self.keys, keys)[at]
        start, size = self.start[place].astype(np.int64), self.size[place]
        to = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(start - to[:-1], size) + np.arange(to[-1])], to[words.first]


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that its words stay known."""
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer: str, tokens: int = TOKENS, separator: int = SEPARATOR) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, and its ids as little-endian 32-bit numbers.

    ``tokenizer`` is a file that the driver can read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(definition.value)
        for batch in batches:
            for part in slabs(batch, "text"):
                found, first = encode(part["text"])
                n = np.diff(first) + 1
                end = np.cumsum(n)
                ids = np.full(end[-1], separator, "<u4")
                inside = np.ones(len(ids), bool)
                inside[end - 1] = False
                ids[inside] = found
                pieces = -(-n // tokens)
                doc = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                offsets = np.append((end - n)[doc] + piece * tokens, end[-1]).astype(np.int32) * 4
                values = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * tokens), values],
                    names=["doc_id", "piece", "start", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, ids binary")


def best_fit(lengths: np.ndarray, room: tuple[float, float, float], weights: tuple[float, float, float] = (1, 0.01, 0.01),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each length.

    ``room`` is a sequence's room for tokens, documents and attention cost.
    ``rule`` is ``norm`` or ``dot``. A piece that fits no empty sequence gets its own.
    """
    room, weights = np.array(room, float), np.array(weights, float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, number = np.zeros((0, 3)), np.zeros(0, np.int64)
    order = np.argsort(-lengths, kind="stable")
    count = int((lengths >= room[0]).sum())  # full pieces share with no other
    sequence[order[:count]] = np.arange(count)
    least = lengths.min() if len(lengths) else 0
    grown, used = np.zeros((1024, 3)), 0
    for i in order[count:]:
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        left = grown[:used]
        fits = np.flatnonzero((left[:, 0] >= need[0]) & (left[:, 1] >= 1) & (left[:, 2] >= need[2]))
        if len(fits):
            after = (left[fits] - need) / room
            best = fits[np.argmin((weights * after**2).sum(1)) if rule == "norm"
                        else np.argmax((weights * (left[fits] / room) * (need / room)).sum(1))]
            offset[i] = room[0] - left[best, 0]
        else:
            if used == len(grown):  # forget full sequences, then make space
                open_ = (left[:, 0] >= least) & (left[:, 1] >= 1)
                number, used = number[open_], int(open_.sum())
                grown = np.concatenate([left[open_], np.zeros((max(1024, used), 3))])
            best, used = used, used + 1
            grown[best] = room
            number = np.append(number[:best], count)
            count += 1
        grown[best] -= need
        sequence[i] = number[best]
    return sequence, offset


def pack(pieces: DataFrame, shards: int, tokens: int = TOKENS, documents: int | None = None,
         cost: float | None = None, rule: str = "norm") -> DataFrame:
    """Pieces (doc_id, piece, length and more columns) with their sequence_id and offset."""
    room = tokens, documents or tokens, cost or float(tokens) ** 2

    def fill(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows.length.to_numpy(), room, rule=rule)
        return rows.drop(columns="shard").assign(sequence_id=sequence * shards + shard[0], offset=offset)

    spread = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    return spread.groupBy("shard").applyInPandas(
        fill, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = TOKENS, documents: int | None = None,
                   cost: float | None = None) -> DataFrame:
    """Where each piece goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``documents`` and ``cost`` limit the pieces of a sequence and the sum of
    their squared lengths; without them only ``tokens`` does, which gives the
    fewest sequences.
    """
    shards = -(-docs.count() // SHARD) or 1
    pieces = tokenize(docs, tokenizer, tokens).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, shards, tokens, documents, cost)
