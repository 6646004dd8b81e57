"""Secrets in texts: known forms, and values that would be hard to guess.

Known forms are assignments to names like ``password`` or ``token`` (values of
12 characters or more), access keys and long hexadecimal numbers. Beyond them,
values in the context of a credential (the same names, ``login``, ``pwd``,
``passphrase`` and the like) count as secrets if guessing them would take too
many tries. A value that lies within a known form is not reported again. The
tries are those of the cheapest way to cut the value into common words, dates,
repeats, keyboard walks and brute-force stretches, found by dynamic programming.

Spans are in code points, the end exclusive, sorted by start and kind. Null
and empty texts have none.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .words import slabs

KINDS = ["assign", "access", "hex", "guess"]
LEAST_GUESSES = 1e10
PIECE = 20  # characters that a segment has at most

ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
                    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A credential's name and what leads to its value; the short names only as whole parts of a name.
CONTEXT = re.compile(r"""(?i)(?:passw(?:or)?d|secret|token|api_?key|(?<![^\W_])(?:pwd|passphrase|passcode|pin|login|credentials?|auth|private_?key))"""
                     r"""["']?\x20*(?:[:=]|is\b)\x20*["']?""")
VALUE = re.compile(r"""[^\s"']{6,}""")

#: Common words in passwords, the most common first.
WORDS = ["password", "qwerty", "dragon", "monkey", "letmein", "football", "baseball", "master", "sunshine", "shadow",
         "princess", "superman", "welcome", "admin", "login", "secret", "hello", "summer", "winter", "spring", "autumn",
         "love", "pass", "user", "test", "root", "guest", "changeme", "access", "server", "example", "company"]
#: Words that say something about a credential, as in "the password is incorrect".
WORDS += ["required", "incorrect", "invalid", "expired", "correct", "encrypted", "generated", "protected", "optional", "sensitive",
          "disabled", "enabled", "missing", "stored", "changed", "accepted", "rejected", "provided", "available", "important",
          "necessary", "mandatory", "temporary", "hidden", "visible", "displayed", "entered", "different", "forgotten", "private",
          "confidential", "successful", "unavailable", "already", "always", "usually", "shared", "something", "nothing", "working",
          "supported", "authenticated", "validated", "verified", "refreshed", "returned", "revoked", "created", "deleted", "updated",
          "included", "unknown", "undefined", "needed", "simple", "safe", "secure", "unsafe", "insecure", "possible", "impossible"]
RANK = {word: i + 1 for i, word in enumerate(WORDS)}
ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?")
REPEAT = re.compile(r"(?is)(.{1,10}?)\1{2,}")
PLAIN = str.maketrans("@013457$", "aoleasts")


def _alphabet(text: str) -> int:
    """How many characters a guesser has to try at each place."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26), (lambda c: not c.isalnum(), 33))
    return sum(size for is_kind, size in kinds if any(map(is_kind, text))) or 100


def guesses(value: str) -> float:
    """Tries needed for the cheapest segmentation of a value, or for its beginning if that takes LEAST_GUESSES."""
    # A long repeat is as easy as one that fits a segment.
    value = REPEAT.sub(lambda m: m[0][:PIECE // len(m[1]) * len(m[1])], value)
    brute, low = math.log(_alphabet(value)), value.lower()
    plain = low.translate(PLAIN)
    best = [0.0] + [math.inf] * len(value)
    for end in range(1, len(value) + 1):
        best[end] = best[end - 1] + brute
        for start in range(max(0, end - PIECE), end - 2):
            piece, n = low[start:end], end - start
            cost = math.inf
            if rank := RANK.get(piece) or RANK.get(plain[start:end], 0) * 4:
                cost = math.log(rank * (2 if value[start:end] != piece else 1) + 1)
            elif any(piece in row or piece[::-1] in row for row in ROWS):
                cost = math.log(2 * len(ROWS) * 10 * n)
            elif DATE.fullmatch(piece):
                cost = math.log(120 if n == 4 else 120 * 365 * 4)
            else:
                for unit in range(1, n // 2 + 1):
                    if n % unit == 0 and piece[:unit] * (n // unit) == piece:
                        cost = unit * brute + math.log(n // unit)
                        break
            best[end] = min(best[end], best[start] + cost + math.log(2))
        least = min(best[max(0, end - PIECE + 1):end + 1])  # every longer segmentation goes on from one of these
        if least >= math.log(LEAST_GUESSES):
            return math.exp(min(least, 700))
    return math.exp(min(best[-1], 700))


def _guessed(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """The values in a credential's context that are hard to guess and in no known span (these by start)."""
    i = reach = scored = 0
    for m in CONTEXT.finditer(text):
        if m.end() < scored or not (value := VALUE.match(text, m.end())):
            continue  # the end of a value is no harder than the whole
        start, scored = value.span()
        while i < len(known) and known[i][1] <= start:
            reach, i = max(reach, known[i][2]), i + 1
        if start + len(value[0].rstrip(",;.:)]}>")) > reach and guesses(value[0]) >= LEAST_GUESSES:
            yield "guess", start, scored


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end), by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found.sort(key=lambda s: s[1])
    return sorted([*found, *_guessed(text, found)], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its secrets, an array of (kind, start, end)."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch, "text"):
                found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "")]
                         for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, spans)], names=["doc_id", "secrets"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                   "secrets array<struct<kind:string,start:bigint,end:bigint>>")
