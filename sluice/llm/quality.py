"""Text quality from compression: the class whose dictionary packs a text better wins.

Two zstandard dictionaries are built from labelled good and bad texts.  A text
is compressed with both; the difference of the two sizes, per input byte, goes
through a logistic curve fitted on labelled texts and becomes a score.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is fitted on, per class, and the bytes of
# each that go into its dictionary (scores always use whole texts).
SAMPLE_PER_CLASS = 1500
DICTIONARY_BYTES = 64 * 1024
SAMPLE_EXCERPT = 16 * 1024
# A text is compressed in blocks, so that the dictionary, not the text's own
# beginning, is what later parts are matched against.
BLOCK = 2048
LEVEL = 3
SHORT = 64
RIDGE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents of both classes and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def scores(self, texts: list[str]) -> np.ndarray:
        return _logistic(_features(self.good, self.bad, texts) @ np.array(self.weights))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _features(good: bytes, bad: bytes, texts: list[str]) -> np.ndarray:
    """Per text: normalised size difference (bad minus good), how far its length counts, and 1.

    A few bytes say little about a text.  Both lengths are therefore taken
    over ``SHORT`` more bytes, and an empty text is judged by the last weight
    alone, which stands for the share of good texts.
    """
    pack_good, pack_bad = _compressor(good).compress, _compressor(bad).compress
    out = np.ones((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode()
        gain = 0
        for at in range(0, len(data), BLOCK):
            block = data[at : at + BLOCK]
            gain += len(pack_bad(block)) - len(pack_good(block))
        out[i, :2] = gain / (len(data) + SHORT), len(data) / (len(data) + SHORT)
    return out


def _fit_curve(x: np.ndarray, y: np.ndarray, good_share: float) -> tuple[float, ...]:
    """Logistic regression by Newton's method, lightly regularised.

    Each class weighs as much as it has of all labelled texts, however many of
    it were sampled, so that scores are probabilities.  The constant is not
    fitted: it says what is known of a text before it is read.
    """
    scale = np.abs(x).mean(axis=0) + 1e-12
    rows, known = (x / scale)[:, :2], float(np.log(good_share / (1 - good_share)))
    weight = np.where(y == 1, good_share / (y == 1).sum(), (1 - good_share) / (y == 0).sum()) * len(y)
    beta = np.zeros(2)
    for _ in range(50):
        p = _logistic(rows @ beta + known)
        slope = rows.T @ (weight * (y - p)) - RIDGE * beta
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + RIDGE * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return (*(float(b) for b in beta / scale[:2]), known)


def _excerpt(text: bytes) -> bytes:
    """At most ``SAMPLE_EXCERPT`` bytes, in blocks spread evenly over the whole text."""
    if len(text) <= SAMPLE_EXCERPT:
        return text
    starts = np.linspace(0, len(text) - BLOCK, SAMPLE_EXCERPT // BLOCK).astype(int)
    return b"".join(text[at : at + BLOCK] for at in starts)


def _dictionary(texts: list[str]) -> bytes:
    samples = [_excerpt(text.encode()) for text in texts if text]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: their own bytes serve as the dictionary
        return b"\n".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Fit a model on at most ``SAMPLE_PER_CLASS`` labelled documents of each label (1 good, 0 bad).

    The sample is the labels whose id has the smallest hash, so it does not
    depend on row order.  Half of it makes the dictionaries and the other half
    fits the curve, which also takes in the share of good texts among all labels.
    Null texts and labels are left out; a repeated label row counts as often as
    it occurs.  Without texts of both classes every score is 0.5.
    """
    sample = None
    for value in (0, 1):
        own = labels.where(F.col(label) == value).select(doc_id, label).orderBy(F.xxhash64(doc_id), doc_id)
        own = own.limit(SAMPLE_PER_CLASS)
        sample = own if sample is None else sample.unionByName(own)
    rows = docs.where(F.col(text).isNotNull()).select(doc_id, text).join(F.broadcast(sample), doc_id).collect()
    rows.sort(key=lambda row: (zlib.crc32(str(row[doc_id]).encode()), row[text]))
    good_texts, bad_texts = ([row[text] for row in rows if row[label] == value] for value in (1, 0))
    if not (good_texts and bad_texts):
        return QualityModel(b"\n" * 8, b"\n" * 8)
    good, bad = _dictionary(good_texts[::2]), _dictionary(bad_texts[::2])
    good_texts, bad_texts = good_texts[1::2] or good_texts, bad_texts[1::2] or bad_texts
    y = np.array([1] * len(good_texts) + [0] * len(bad_texts))
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(F.col(label).cast("double"))).first()[0]
    return QualityModel(good, bad, _fit_curve(_features(good, bad, good_texts + bad_texts), y, share))


def score(text: Column, model: QualityModel) -> Column:
    """Score of a text column from 0 (bad) to 1 (good); null scores as an empty text."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([text or "" for text in texts.to_pylist()]))

    return scores(text)
