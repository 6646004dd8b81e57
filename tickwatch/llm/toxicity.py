"""Toxicity of texts: gradient-boosted trees over dense features of a text.

Insulting words are those that labelled toxic documents hold far more often
than others. Features are their number and density, how often one stands near
a word that addresses the reader, shares of capitals, punctuation and words
with digits or marks inside (obfuscation), and the length. Small regression
trees are boosted on the logistic loss; an isotonic step turns their sum into
a chance, fitted on labelled documents that grew no tree.

Null and empty texts have all features 0 and get the score of such a text.
Repeated rows are scored alike. Without labelled texts of both kinds every text
gets the share of toxic ones among the labels. An empty table gives an empty one.
Only texts are read: no label, language, source or id takes part in a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled import rising_steps
from .words import NOT_ALPHANUMERIC, WHITE, Words, find_words, mix, slabs

MOST_LABELLED = 1500
LEXICON, LEAST_TEXTS, NEAR, BESIDE, BY_CHANCE = 1000, 4, 6, 2, 0.1
TREES, DEPTH, RATE, LEAF = 40, 3, 0.3, 10
#: Words that address the reader, in English, German, French and Spanish.
ADDRESS = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
           "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros"]


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: list = field(default_factory=list)
    ends: list[float] = field(default_factory=lambda: [0.0])
    shares: list[float] = field(default_factory=lambda: [0.5])


def _keys(words: list[str]) -> np.ndarray:
    return np.sort(find_words(pa.array(words), NOT_ALPHANUMERIC, lower=True).key)


def _is_in(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
    return of[np.minimum(np.searchsorted(of, keys), len(of) - 1)] == keys if len(of) else np.zeros(len(keys), bool)


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of features for each text."""
    words = find_words(texts, NOT_ALPHANUMERIC, lower=True)
    chunks = find_words(texts, WHITE)
    n = np.diff(words.first)
    of = words.text
    rude, you = _is_in(words.key, lexicon), np.flatnonzero(_is_in(words.key, _keys(ADDRESS)))
    hits = np.flatnonzero(rude)
    near = np.zeros(len(hits), bool)
    if len(you):
        for side in (0, -1):
            other = you[np.clip(np.searchsorted(you, hits) + side, 0, len(you) - 1)]
            near |= (np.abs(other - hits) <= NEAR) & (of[other] == of[hits])
    data, size = chunks.data, len(n)
    in_text = np.append(chunks.start, len(data))[chunks.first]

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind)])
        return np.diff(total[in_text])

    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    capital = (data >= 65) & (data <= 90)
    mark = ~letter & (data > 32)
    inner = np.zeros(len(data), bool)
    inner[1:-1] = mark[1:-1] & letter[:-2] & letter[2:]
    rude_n = np.bincount(of[hits], minlength=size)
    chars = np.maximum(count(data > 32), 1)
    return np.column_stack([rude_n, rude_n / np.maximum(n, 1), np.bincount(of[hits[near]], minlength=size),
                            count(capital) / chars, count(mark) / chars, count(inner) / np.maximum(n, 1), np.log1p(n)])


def _passages(words: Words, label: np.ndarray) -> np.ndarray:
    """The words that stand in a passage not seen before: they and their neighbours, once for each label."""
    of, at = words.text, np.arange(len(words.key))
    passage = label[of].astype(np.uint64)
    for step in range(-BESIDE, BESIDE + 1):
        other = np.clip(at + step, 0, len(at) - 1)
        inside = (other == at + step) & (of[other] == of)
        passage = mix(passage + np.where(inside, words.key[other], np.uint64(step + BESIDE)))
    return np.unique(passage, return_index=True)[1]


def _lexicon(texts: pa.Array, label: np.ndarray) -> np.ndarray:
    """Keys of the words that toxic texts hold far more often than others, beyond what chance explains.

    Passages that texts share count once, so that copies of a toxic text don't
    make all its words insults. Among the words taken, at most a share of
    ``BY_CHANCE`` is expected to owe its surplus in toxic texts to chance.
    """
    words = find_words(texts, NOT_ALPHANUMERIC, lower=True)
    new = _passages(words, label)
    of, key = words.text[new], words.key[new]
    held = np.unique(mix(key ^ mix(of.astype(np.uint64))), return_index=True)[1]
    keys, code = np.unique(key[held], return_inverse=True)
    toxic = np.bincount(code, weights=label[of[held]], minlength=len(keys))
    n = np.bincount(code, minlength=len(keys))
    often = toxic >= LEAST_TEXTS
    keys, toxic, clean = keys[often], toxic[often], (n - toxic)[often]
    if not len(keys) or label.all():
        return keys[:0]
    share, found = label.mean(), toxic / (toxic + clean)
    # Chernoff's bound: the logarithm of the chance of so many toxic texts is at most minus this.
    surplus = toxic * np.log(found / share) + clean * np.log(np.maximum(1 - found, 1e-300) / (1 - share))
    ratio = (toxic + 0.1) / label.sum() / ((clean + 0.5) / (1 - label).sum())
    surplus[ratio < 8] = 0
    strong = np.argsort(-surplus, kind="stable")
    # Benjamini and Hochberg's procedure, over all words that so many texts hold.
    sure = np.flatnonzero(surplus[strong] >= np.log((n >= LEAST_TEXTS).sum() / (BY_CHANCE * np.arange(1, len(keys) + 1))))
    return np.sort(keys[strong[:min(LEXICON, sure[-1] + 1 if len(sure) else 0)]])


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int):
    """A tree as (feature, cut, lower part, upper part), or the step of a leaf."""
    best, whole = 1e-6, gradient.sum() ** 2 / (weight.sum() + 1)
    for k in range(x.shape[1]) if depth and len(x) >= 2 * LEAF else ():
        order = np.argsort(x[:, k], kind="stable")
        v, g, h = x[order, k], np.cumsum(gradient[order]), np.cumsum(weight[order])
        at = np.flatnonzero(v[1:] > v[:-1])
        at = at[(at >= LEAF - 1) & (at < len(v) - LEAF)]
        gain = g[at] ** 2 / (h[at] + 1) + (g[-1] - g[at]) ** 2 / (h[-1] - h[at] + 1) - whole
        if len(at) and gain.max() > best:
            best, i = gain.max(), at[gain.argmax()]
            split = k, (v[i] + v[i + 1]) / 2
    if best == 1e-6:
        return float(gradient.sum() / (weight.sum() + 1))
    low = x[:, split[0]] <= split[1]
    return (*split, _grow(x[low], gradient[low], weight[low], depth - 1), _grow(x[~low], gradient[~low], weight[~low], depth - 1))


def _apply(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    return np.where(x[:, tree[0]] <= tree[1], _apply(tree[2], x), _apply(tree[3], x))


def fit_toxicity(sample: pd.DataFrame, share: float) -> ToxicityModel:
    """Fit on rows of (text, label); ``share`` is the share of toxic documents among all labelled ones.

    Two thirds of the rows give the lexicon and the trees, the others calibrate.
    """
    texts, label = pa.array(sample.text, pa.string()), sample.label.to_numpy(float)
    check = np.arange(len(label)) % 3 == 2
    model = ToxicityModel(_lexicon(texts.filter(pa.array(~check)), label[~check]))
    if len(set(label[~check])) < 2 or not check.any():
        model.shares = [share]
        return model
    x = features(texts, model.lexicon)
    total = np.zeros((~check).sum())
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        model.trees.append(_grow(x[~check], label[~check] - p, p * (1 - p), DEPTH))
        total += RATE * _apply(model.trees[-1], x[~check])
    model.ends, model.shares = rising_steps(raw_scores(model, x[check]), label[check], share)
    return model


def raw_scores(model: ToxicityModel, x: np.ndarray) -> np.ndarray:
    return RATE * sum((_apply(t, x) for t in model.trees), np.zeros(len(x)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id and score, the chance that its text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slabs(batch, "text"):
                found = np.interp(raw_scores(model, features(part["text"], model.lexicon)), model.ends, model.shares)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found)], names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
