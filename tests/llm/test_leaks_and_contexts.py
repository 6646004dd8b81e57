"""Benchmark leaks and personal data against plain computations, digests of their reports included.

All texts and personal data here are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tickwatch.llm import decontamination, jobs, personal_data

WINDOW = 10


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_matches(text, items):
    """All longest common runs of words, by following every pair of places."""
    doc, found = plain_words(text), set()
    for name, item in items:
        test = plain_words(item)
        least = min(len(test), WINDOW)
        for i in range(len(test)):
            for d in range(len(doc)):
                if i and d and test[i - 1] == doc[d - 1]:
                    continue
                n = 0
                while i + n < len(test) and d + n < len(doc) and test[i + n] == doc[d + n]:
                    n += 1
                if n >= least:
                    found.add((name, i, d, n))
    return found


@pytest.fixture(scope="module")
def leaks():
    """Texts over a few words, so that passages repeat within and across them."""
    rng = random.Random(5)
    def some(n, of):
        return " ".join(rng.choice(of) for _ in range(n))
    items = [("q1", "a b " * 12), ("q2", some(60, "ab")), ("q3", some(40, "abc")), ("q4", "Short one"), ("q5", "a " * 25), ("q6", None), ("q7", " ?! ")]
    texts = [(i, some(rng.randrange(1, 120), "ab" if i % 2 else "abc")) for i in range(40)]
    texts += [(100, "x " + items[2][1] + " y " + items[1][1].upper()), (101, "a short ONE."), (102, "a " * 30), (103, None), (104, ""), (105, "short"), (105, "short")]
    return texts, items


def test_longest_matches_equal_all_pairs(spark, tmp_path, leaks):
    texts, items = leaks
    docs, bench = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.find_matches(docs, bench).collect()
    whole = dict(texts)
    want = {i: plain_matches(t, items) for i, t in whole.items()}
    assert len(got) == len(texts)
    for r in got:
        assert {tuple(m) for m in r.matches} == want[r.doc_id] and len(r.matches) == len(want[r.doc_id])

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in jobs.benchmark_leaks(spark, str(tmp_path)).collect():
        hit = {d + k for _, _, d, n in want[r.doc_id] for k in range(n)}
        names = sorted({m[0] for m in want[r.doc_id]})
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(plain_words(whole[r.doc_id])), len(hit), len(names), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()


def test_one_word_repeated_in_text_and_item(spark):
    """Half a million words against two thousand: the pairs of places would fill any memory."""
    docs = spark.range(1).select("id", F.repeat(F.lit("la "), 500_000).alias("text")).withColumnRenamed("id", "doc_id")
    bench = spark.createDataFrame([("q", "la " * 2000)], "item_id string, text string")
    begun = time.monotonic()
    [row] = decontamination.find_matches(docs, bench).select("n_words", "n_hit", F.size("matches").alias("n")).collect()
    assert (row.n_words, row.n_hit) == (500_000, 500_000) and row.n < 510_000
    assert time.monotonic() - begun < 60


def plain_forms(text):
    """Spans of the known forms by kind and start, straight from their definitions."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15)}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (form, valid) in forms.items()
            for m in re.finditer(form, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def test_known_forms_of_long_texts(spark, tmp_path):
    """Texts of many blocks, and texts without a place to cut them at."""
    rng = random.Random(3)
    parts = ["a.b@c.example", "10.1.2.3", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "12 ", "7-", "é漢", "\n", "word ", " x@", "+49"]
    texts = [(i, "".join(rng.choice(parts) + " " * rng.randrange(2) for _ in range(n))) for i, n in enumerate([3, 30, 300, 3000, 3000])]
    texts += [(10, "1 2 3 4 5 6 7 8 9 " * 800), (11, None), (12, ""), (12, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.personal_data_report(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_forms(dict(texts)[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in ("email", "ip", "card", "phone")]


def test_identifiers_through_three_contexts(spark):
    """Each context shares most of its identifiers with those before it; only the first holds known forms."""
    ids = [f"Kx{i}-77{i}4{i}" for i in range(60)]
    long_word = "very" * 2000
    texts = [f"please write to c{i}@d.example soon" for i in range(20)] + [f"please write to {v} soon" for v in ids[:12]]
    texts += [f"our member number {v} is new" for v in ids[:15]] + [f"filler {long_word} file {v} is new" for v in ids[3:18]]
    texts += [f"in the year {1000 + i}7 it rained" for i in range(50)] + ["in the year a@b.example it rained"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal_data.find_personal_data(docs).collect()
    assert {s.value for r in got for s in r.extra} == set(ids[:18])
    assert sum(len(r.extra) for r in got) == 42
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[47] == f"filler {long_word} file [ID] is new" and masked[62] == texts[62]


def test_many_matches_in_one_text(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("call 10.0.0.1 now 77-123 "), 10_000).alias("text"))
    begun = time.monotonic()
    [row] = personal_data.mask_personal_data(docs).select(F.length("text").alias("n")).collect()
    assert row.n == 10_000 * len("call [IP] now 77-123 ") and time.monotonic() - begun < 60
