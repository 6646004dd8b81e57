"""Text quality from how well good and bad text help to compress a document.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A document is compressed in short blocks with either; if the good
dictionary saves more, it resembles good text. The difference in size, as a
share of the document's size, is calibrated on labelled documents that built
neither dictionary. Each text is compressed as it is and as its outline (every
small letter an ``a``, capital an ``A``, digit a ``0``), which shows layout and
marks whatever the words; the two differences are added.

Null and empty texts differ by 0 and get the score of that difference. Only
texts are read: no label, language, source or id takes part in a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from .labelled import rising_steps
from .words import slabs, text_bytes

BLOCK, DICTIONARY, LEVEL = 1024, 112 << 10, 6
SHORT = 200  # bytes added to a text's size, so that a few words decide little
MOST_LABELLED = 1500

_OUTLINE = np.arange(256, dtype=np.uint8)
_OUTLINE[97:123], _OUTLINE[65:91], _OUTLINE[48:58], _OUTLINE[128:] = 97, 65, 48, 97


@dataclass
class QualityModel:
    dictionaries: list[tuple[bytes, bytes]]  # (good, bad), of texts and of outlines
    ends: list[float]
    shares: list[float]


def _views(data: np.ndarray) -> list[bytes]:
    return [data.tobytes(), _OUTLINE[data].tobytes()]


def _dictionary(texts: list[bytes]) -> bytes:
    """Blocks taken in turn from all texts, since a dictionary's content is what zstandard refers back to."""
    blocks = [t[i:i + 256] for t in texts for i in range(0, len(t), 256)]
    step = max(1, len(blocks) * 256 // DICTIONARY)
    return b"".join(blocks[::step])[:DICTIONARY]


def _compressors(model: QualityModel) -> list[list[zstandard.ZstdCompressor]]:
    made = []
    for pair in model.dictionaries:
        made.append([])
        for content in pair:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            made[-1].append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))
    return made


def differences(texts: pa.Array, compressors: list) -> np.ndarray:
    """Of each text, how much less the good dictionaries leave of it than the bad ones."""
    data, first = text_bytes(texts)
    total = np.zeros(len(first) - 1)
    for whole, (good, bad) in zip(_views(data), compressors, strict=True):
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            for at in range(a, b, BLOCK):
                block = whole[at:min(at + BLOCK, b)]
                total[i] += len(bad.compress(block)) - len(good.compress(block))
    return total / (np.diff(first) + SHORT)


def fit_quality(sample: pd.DataFrame, share: float) -> QualityModel:
    """Fit on rows of (text, label): every second row of a label calibrates, the others build the dictionaries.

    ``share`` is the share of good documents among all labelled ones.
    """
    second = sample.groupby("label").cumcount() % 2 == 1
    build, check = sample[~second], sample[second]
    views = {y: [_views(np.frombuffer(t.encode(), np.uint8)) for t in build.text[build.label == y]] for y in (0, 1)}
    model = QualityModel([(_dictionary([v[k] for v in views[1]]), _dictionary([v[k] for v in views[0]])) for k in (0, 1)],
                         [0.0], [share])
    if len(check) and all(min(map(len, pair)) >= 8 for pair in model.dictionaries):
        score = differences(pa.array(check.text, pa.string()), _compressors(model))
        model.ends, model.shares = rising_steps(score, check.label, share)
    return model


def calibrated(model, score: np.ndarray) -> np.ndarray:
    """Scores between the ends of two ranges lie between their shares."""
    return np.interp(score, model.ends, model.shares)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id and score, the chance that its text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value) if min(map(len, sum(shared.value.dictionaries, ()))) >= 8 else []
        for batch in batches:
            for part in slabs(batch, "text"):
                found = differences(part["text"], compressors) if compressors else np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(calibrated(shared.value, found))],
                                                 names=["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
