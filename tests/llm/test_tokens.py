"""Token alignment, piece encoding and periodic runs, against plain computations and the tokenizers' own libraries.

All texts are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwatch.llm import alignment, jobs, pieces, repeats

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
CHARACTERS = "  aeithsn.,_-(){}\\$'\"\n\t\r=/*0123456789é²ñß中文\0🙂─IJ<s>"
#: Rows whose extra columns have the names of columns that the operators add.
COLUMNS = "doc_id long, text string, ids string, n_a string, runs string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    plain = ["the strongest of the horses", "The strongest of   the horses!\n\nNächste Straße", "one▁two", "<s> </s> <|endoftext|> <0x0A>",
             "=" * 700 + "-" * 90, "中文字" * 30, " ", "\n", "  lead and trail  "]
    texts = [*plain, *("".join(rnd.choices(CHARACTERS, k=rnd.randint(1, 80))) for _ in range(150)), "ab" * 40_000]
    return [(1, None), (2, ""), (3, "the strongest of the horses"), (3, "the strongest of the horses"), *enumerate(texts, 10)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_equal_the_library(spark, texts):
    library = SentencePieceProcessor(model_file=PIECES)
    encoded = pieces.encode(table(spark, texts), PIECES)
    rows = sorted((r.doc_id, r.ids, r.decoded) for r in pieces.decode(encoded, PIECES).collect())
    ids = [(i, library.encode(t or "") + [library.eos_id()]) for i, t in texts]
    assert rows == sorted((i, found, library.decode(found)) for i, found in ids)


def test_pieces_of_random_vocabulary_rows(spark):
    library, rnd = SentencePieceProcessor(model_file=PIECES), random.Random(8)
    encoder = pieces.PieceEncoder(pieces.read_bytes(PIECES))
    known = sorted(encoder.ids)
    for _ in range(4000):
        text = "".join(rnd.choices(known, k=5)).replace(pieces.SPACE, " ")
        assert encoder(text) == b"".join(i.to_bytes(4, "little") for i in library.encode(text)), text


def groups_of(text, first, library):
    """The aligned groups of one text as two lists of ids each, by walking over its bytes."""
    if not text or pieces.SPACE in text:
        return []
    size = {i: len(b) for b, i in alignment.byte_level_tokens(open(BYTE_LEVEL, encoding="utf-8").read()).items()} if not groups_of.sizes else groups_of.sizes
    groups_of.sizes = size
    a, b = first.encode(" " + text, add_special_tokens=False).ids, library.encode(text)
    sizes_b = [1 if library.is_byte(i) else len(library.id_to_piece(i).replace(pieces.SPACE, " ").encode()) for i in b]
    found, group, at_a, at_b = [], ([], []), 0, 0
    b = list(zip(b, sizes_b, strict=True))
    for i in a:
        group[0].append(i)
        at_a += size[i]
        while b and at_b + b[0][1] <= at_a:
            at_b += b[0][1]
            group[1].append(b.pop(0)[0])
        if at_a == at_b:
            found.append(group)
            group = ([], [])
    assert not b and group == ([], [])
    return found


groups_of.sizes = {}


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 40, 0])
def test_alignment_equals_a_walk(spark, texts, broadcast_pairs):
    texts = [(i, t[:3000] if t else t) for i, t in texts]
    first, library = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    groups = [(i, groups_of(t, first, library)) for i, t in texts]
    links = [(i, g, Counter((a, b) for x, y in g for a in x for b in y)) for i, g in groups]
    documents = Counter(pair for _, _, found in links for pair in found)
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    expected = sorted((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(found.values()),
                       sum(n for p, n in found.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in found.items()),
                       ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)) for i, g, found in links)
    rows = alignment.count_links(alignment.align(table(spark, texts), BYTE_LEVEL, PIECES), broadcast_pairs).collect()
    assert sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows) == expected


def runs_of(w):
    """All runs of a list of words, trying each period at each word."""
    found = []
    for q in range(1, len(w) // 3 + 1):
        i = 0
        while i + q < len(w):
            s = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            length = i + q - s
            if i > s and length >= max(24, 3 * q) and not any(w[s:s + length - p] == w[s + p:s + length] for p in range(1, q)):
                found.append((s, length, q))
            i += i == s
    return sorted(found)


def test_runs_equal_all_periods(spark):
    rnd, texts = random.Random(11), [(1, None), (2, ""), (3, " \n"), (4, "ha " * 24), (4, "ha " * 24), (5, "ha " * 23)]
    for i in range(400):
        w = []
        for _ in range(rnd.randint(0, 5)):
            unit = rnd.choices(["né", "b", "c", "dd", "e", "f"][:rnd.choice([1, 2, 2, 3, 6])], k=rnd.randint(1, 14))
            w += (unit * rnd.randint(1, 3) + ["b"] if rnd.random() < 0.3 else unit) * rnd.randint(1, 12) + unit[:rnd.randint(0, 9)]
        texts.append((10 + i, rnd.choice([" ", "\n", " \t "]).join(w)))
    expected = []
    for i, text in texts:
        w = (text or "").split()
        runs = runs_of(w)
        dropped = {k for s, length, q in runs for k in range(s + q, s + length)}
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((i, runs, most, " ".join(x for k, x in enumerate(w) if k not in dropped)))
    rows = repeats.collapse_runs(table(spark, texts)).collect()
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.most and tuple(r.most), r.collapsed) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(r[1]) for r in expected) > 300


def test_run_digests(spark):
    w = "one two three".split() * 9 + ["end"]
    row, none = sorted(jobs.repeated_stretches(table(spark, [(1, " ".join(w)), (2, None)])).collect())
    assert tuple(row) == (1, 1, 0, 27, 3, 9000, sha("0,27,3\n"), sha("one two three end"))
    assert tuple(none) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_empty_tables(spark):
    empty = table(spark, [])
    assert pieces.decode(pieces.encode(empty, PIECES), PIECES).count() == 0
    assert alignment.count_links(alignment.align(empty, BYTE_LEVEL, PIECES)).count() == 0
    assert repeats.collapse_runs(empty).count() == 0


def test_one_word_without_end(spark):
    """Long texts that repeat one word or one sign take time in proportion to their length."""
    texts = [(1, "ha " * 300_000), (2, "=" * 300_000)]
    run = repeats.collapse_runs(table(spark, texts)).where("doc_id = 1").first()
    assert (run.collapsed, tuple(run.most)) == ("ha", (0, 300_000, 1))
    row = alignment.count_links(alignment.align(table(spark, texts), BYTE_LEVEL, PIECES)).where("doc_id = 2").first()
    assert row.n_links > 0


def test_decoding_null_ids(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [450, 2])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.decoded for r in pieces.decode(rows, PIECES).collect()} == {1: "", 2: "", 3: SentencePieceProcessor(model_file=PIECES).decode([450, 2])}
