"""Encode and decode texts with the vocabulary of a SentencePiece BPE model.

Merging never crosses the final boundary between two tokens, so every prefix
of a text has one last token, and a row of tokens is a text's encoding exactly
if all neighbours in it are compatible: merging their joined text gives the
two again. Per prefix, an automaton lists the pieces that end there, and the
one compatible with the last token of what precedes it is stored. The ids are
then read off backwards from the end of the text.

No piece spans characters that are never neighbours in the vocabulary, so texts
are cut there first, and the ids of such parts are remembered. Characters
without a piece become their UTF-8 bytes. Null and empty texts have no ids
besides those asked for. Rows are encoded one by one, so repeated rows stay,
and an empty table gives an empty one.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from .words import slabs

SPACE = "▁"  # stands for a space in pieces
KNOWN_PARTS, KNOWN_PAIRS = 150_000, 200_000
_NEVER = float("-inf")


class _Parts(dict):
    """Ids of text parts as 32-bit numbers, worked out when first asked for.

    When there are too many, those not asked for since the last time go.
    """

    def __init__(self, encode):
        self.encode, self.older = encode, {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KNOWN_PARTS:
            self.older = self.copy()
            self.clear()
        found = self[part] = self.older.get(part) or array("i", self.encode(part)).tobytes()
        return found


class PieceEncoder:
    """Token ids of texts under a serialized BPE model that adds a space in front and keeps all others."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        normal = [i for i in numbers if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.ids = {library.id_to_piece(i): i for i in normal}
        self.score = {library.id_to_piece(i): library.get_score(i) for i in normal}
        self.automaton = ahocorasick.Automaton()
        for piece in {*self.ids, *"".join(self.ids)}:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.cuts = self._cuts()
        self.history = functools.cache(self._history)
        self.compatible = functools.lru_cache(KNOWN_PAIRS)(self._compatible)
        self.parts = _Parts(self._encode_part)

    def _cuts(self) -> re.Pattern:
        """Parts of texts that no piece reaches beyond: spaces, then characters that meet in pieces."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return re.compile("(?s).+")
        group, in_runs = {c: c for c in "".join(self.ids)}, set()

        def find(c: str) -> str:
            while group[c] != c:
                group[c] = c = group[group[c]]
            return c

        for piece in self.ids:
            inner = piece.lstrip(SPACE)
            for c in inner[1:]:
                group[find(c)] = find(inner[0])
                in_runs |= {c, inner[0]}
        members: dict[str, list[str]] = {}
        for c in in_runs:
            members.setdefault(find(c), []).append(c)
        runs = ["[" + re.escape("".join(sorted(m))) + "]+" for m in sorted(members.values(), key=len, reverse=True)]
        alone = ["[" + re.escape("".join(sorted(m))) + "]" for m in [group.keys() - in_runs - {SPACE}] if m]
        return re.compile(f"(?s){SPACE}*(?:{'|'.join(runs + alone)})|{SPACE}+|.")

    def _history(self, piece: str) -> tuple[list, list]:
        """How merging builds a piece: before each merge its score and the first, or last, symbol.

        Both lists end with the whole piece. A piece that merging never gives has empty ones.
        """
        symbols, first, last = list(piece), [], []
        while len(symbols) > 1:
            scores = [self.score.get(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == _NEVER:
                return [], []
            first.append((best, symbols[0]))
            last.append((best, symbols[-1]))
            at = scores.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return [*first, (_NEVER, piece)], [*last, (_NEVER, piece)]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two tokens gives these two tokens; the left one is empty before a text.

        Both are built side by side, the higher score first and the left one on
        ties, until a merge across their boundary would come first.
        """
        if not left:
            return bool(self.history(right)[0])
        if left + right in self.score:
            return False
        ends, starts = self.history(left)[1], self.history(right)[0]
        if not (ends and starts):
            return False
        i = j = 0
        while True:
            (next_left, end), (next_right, start) = ends[i], starts[j]
            across = self.score.get(end + start, _NEVER)
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _encode_part(self, part: str) -> list[int]:
        last = [""] * (len(part) + 1)  # the last token of each prefix
        compatible = self.compatible
        for end, (piece, size) in self.automaton.iter(part):
            if not last[end + 1] and compatible(last[end + 1 - size], piece):
                last[end + 1] = piece
        ids: list[int] = []
        end = len(part)
        while end:
            piece = last[end] or part[end - 1]  # a character of no piece
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if not text:
            return b""
        parts = self.parts
        return b"".join([parts[m[0]] for m in self.cuts.finditer(SPACE + text.replace(" ", SPACE))])


@functools.lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that its parts stay known."""
    return PieceEncoder(model)


@functools.lru_cache(maxsize=1)
def _library(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _with_column(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in docs.schema if f.name != name), T.StructField(name, kind)])


def encode(docs: DataFrame, model: str, end: bool = True) -> DataFrame:
    """Documents with the ``ids`` of their ``text``, followed by the end id if asked for.

    ``model`` is a file that the driver can read. A column ``ids`` that the
    documents already have is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_bytes(model))
    closing = np.array([_library(read_bytes(model)).eos_id()] if end else [], "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        for batch in batches:
            for part in slabs(batch, "text"):
                found = [encoder(text.as_py()) + closing for text in part["text"]]
                offsets = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield part.append_column("ids", ids)

    return docs.drop("ids").mapInArrow(run, _with_column(docs, "ids", T.ArrayType(T.IntegerType())))


def decode(tokens: DataFrame, model: str) -> DataFrame:
    """Rows with the text that their ``ids`` stand for, as ``decoded``; null ids give an empty text.

    ``model`` is a file that the driver can read. A column ``decoded`` that the
    rows already have is replaced.
    """
    definition = tokens.sparkSession.sparkContext.broadcast(read_bytes(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(definition.value)
        for batch in batches:
            found = batch["ids"]
            ids = found.flatten().to_numpy()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(found), 0).to_numpy()).tolist()
            texts = [library.decode(ids[start:end].tolist()) for start, end in zip([0, *ends], ends)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return tokens.drop("decoded").mapInArrow(run, _with_column(tokens, "decoded", T.StringType()))
