"""Quality classifier for web text, learnt from positive and unlabelled documents.

Only trusted good documents are labelled; web text at large is a mixture of good and
bad. A linear model minimises the non-negative unbiased risk of that setting: the loss
of good documents, weighted with the share of good text (the class prior), and what the
loss of all text as "bad" exceeds the good text's part in it, never less than 0. The
prior is estimated from the labelled rows.

The loss is squared, so both parts of the risk follow from means of products of
features. One pass over all documents adds these up inside Spark, one over the labelled
ones does so for good text, and the model that minimises the risk is then solved for
exactly, with no further rounds. No documents are left out.

A text is described by how its characters follow one another, in classes that are
the same for all languages, and by how its words repeat. Null counts as empty, and
an empty text has a score too. Labels without an id or quality are ignored; repeated
ones count once. Without documents or without good labels every text has the same
score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .words import NON_SPACE, Words, split_words

#: How much large weights cost.
DECAY = 0.03
#: Punctuation and symbols that are alike in use.
ALIKE = (" ", "\n", ".", ",;:", "!?", "'\"`", "()[]{}", "<>/=\\", "-_")


def _character_classes() -> np.ndarray:
    """A class for each byte: lower case, upper case, digit, beyond ASCII, control
    characters, each group of ``ALIKE``, and all other symbols."""
    classes = np.full(256, 4, dtype=np.uint8)
    classes[0x20:0x7F] = 5 + len(ALIKE)
    for kind, (low, high) in enumerate(((0x61, 0x7A), (0x41, 0x5A), (0x30, 0x39), (0x80, 0xFF))):
        classes[low:high + 1] = kind
    for kind, characters in enumerate(ALIKE, 5):
        classes[list(characters.encode())] = kind
    return classes


_CLASSES = _character_classes()
_KINDS = int(_CLASSES.max()) + 1
FEATURES = _KINDS * _KINDS + 4
#: What is unusual about a text of this many bytes counts half.
HALF_SURE_BYTES = 30


def _features(words: Words) -> np.ndarray:
    """A row per text: root shares of neighbouring character classes, word habits, and
    last how sure these are, from 0 to 1."""
    n = len(words.first) - 1
    kinds = _CLASSES[words.data]
    out = np.zeros((n, FEATURES + 1), dtype=np.float32)
    for i, (a, b) in enumerate(zip(words.bytes_at[:-1], words.bytes_at[1:], strict=True)):
        pairs = np.bincount(kinds[a:b - 1] * _KINDS + kinds[a + 1:b], minlength=_KINDS**2) if b - a > 1 else 0
        out[i, :-5] = np.sqrt(pairs / max(1, b - a - 1))
        out[i, -1] = (b - a) / (b - a + HALF_SURE_BYTES)
        own = words.hashes[words.first[i]:words.first[i + 1]]
        if len(own):
            _, times = np.unique(own, return_counts=True)
            again = np.count_nonzero(own[1:] == own[:-1]) / len(own)
            out[i, -5:-1] = (np.log1p(len(own)) / 10, again, len(times) / len(own) ** 0.8, np.sqrt(times.max() / len(own)))
    return out


@dataclass
class QualityModel:
    """Weights over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return ((rows[:, :-1] - self.mean) / self.scale * rows[:, -1:]) @ self.weights + self.bias

    def score(self, text: Column) -> Column:
        """The chance that a text is good, from 0 to 1."""
        @F.arrow_udf("double")
        def good(texts: pa.Array) -> pa.Array:
            raw = [self.raw(x) for x in _text_features(texts)]
            return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(raw or [np.zeros(0)]), -30, 30))))

        return good(text)


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents as unlabelled text and on those that ``labels`` (doc_id,
    quality) marks 1 as good text. Labels of 0 bear on the prior and the scale of scores."""
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    described = documents.select("doc_id", _described(F.col("text")).alias("x"))
    # The features are a fraction of the texts, so those alone are shuffled to the labels.
    labelled = written(described.join(known, "doc_id").select("quality", "x"), "labelled-features")
    # Texts are described where they are added up: a second step in Python would take a second process per task.
    whole = _moments(documents.select("text"), _text_features)
    good = _moments(labelled.where("quality = 1").select("x"), lambda x: [_matrix(x)])
    prior = known.agg(F.avg("quality")).first()[0]
    if not whole[-1, -1] or not good[-1, -1]:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 2.0)
    return _calibrated(_least_risk(whole, good, min(max(prior, 0.05), 0.98)), labelled)


def _text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features of all texts, a slice of texts at a time."""
    return map(_features, split_words(texts, NON_SPACE))


def _described(text: Column) -> Column:
    """The features of each text as packed numbers."""
    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for x in _text_features(texts) for row in x], pa.binary())

    return described(text)


def _matrix(x: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(x.to_pylist()), dtype=np.float32).reshape(-1, FEATURES + 1)


def _moments(rows: DataFrame, features: Callable[[pa.Array], Iterable[np.ndarray]]) -> np.ndarray:
    """Sums over all rows of the products of any two of: each feature times how sure it is,
    how sure it is, and 1. ``features`` makes the features from the only column of ``rows``.
    Spark adds up what the tasks found, cell by cell."""
    size = FEATURES + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for found in features(batch.column(0)):
                for at in range(0, len(found), 1000):
                    x = found[at:at + 1000].astype(np.float64)
                    v = np.column_stack([x[:, :-1] * x[:, -1:], x[:, -1], np.ones(len(x))])
                    total += v.T @ v
        yield pa.record_batch([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    out = np.zeros(size * size)
    for r in rows.mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[r["cell"]] = r["value"]
    return out.reshape(size, size)


def _least_risk(whole: np.ndarray, good: np.ndarray, prior: float) -> QualityModel:
    """The model of least risk, from the moments of all text and of good text."""
    n = whole[-1, -1]
    mean = whole[:-2, -2] / max(whole[-2, -2], 1e-12)
    square = np.diag(whole)[:-2] - 2 * mean * whole[:-2, -2] + mean**2 * whole[-2, -2]
    scale = np.sqrt(np.maximum(square, 0) / n) + 0.02
    # Moments of standardised features and 1 follow by a change of basis.
    basis = np.zeros((FEATURES + 1, FEATURES + 2))
    basis[:-1, :-2], basis[:-1, -2], basis[-1, -1] = np.diag(1 / scale), -mean / scale, 1
    free, trusted = basis @ whole @ basis.T / n, basis @ good @ basis.T / good[-1, -1]
    decay = np.diag(np.append(np.full(FEATURES, DECAY), 1e-6))

    def solved(share: float) -> np.ndarray:
        """Weights for good text's loss as good, and ``share`` of the rest of the risk."""
        products = prior * (1 - share) * trusted + share * free
        return np.linalg.solve(products + decay, prior * (1 + share) * trusted[-1] - share * free[-1])

    def rest(w: np.ndarray) -> float:
        """The loss of bad text as bad: that of all text less good text's part in it."""
        return w @ free @ w + 2 * free[-1] @ w + 1 - prior * (w @ trusted @ w + 2 * trusted[-1] @ w + 1)

    found = solved(1.0)
    if rest(found) < 0:
        # An estimate below 0 comes from overfitting alone: look for where it is 0.
        low, high = 0.0, 1.0
        for _ in range(30):
            share = (low + high) / 2
            low, high = (low, share) if rest(solved(share)) < 0 else (share, high)
        found = solved(low)
    return QualityModel(mean, scale, found[:-1], float(found[-1]))


def _calibrated(model: QualityModel, rows: DataFrame) -> QualityModel:
    """``model`` with its result stretched and shifted to fit labelled rows of both
    kinds, by logistic regression on that one number (Platt scaling)."""
    @F.arrow_udf("double")
    def result(x: pa.Array) -> pa.Array:
        return pa.array(model.raw(_matrix(x)).astype(np.float64))

    # Results are counted in steps of a hundredth, so few rows stand for all documents.
    found = rows.groupBy("quality", F.round(result("x"), 2).alias("raw")).count().orderBy("quality", "raw").collect()
    kind, raw, times = np.array([tuple(r) for r in found], dtype=np.float64).T
    good, bad = times[kind == 1].sum(), times[kind == 0].sum()
    if not bad:
        return model
    middle = np.average(raw, weights=times)
    width = np.sqrt(np.average((raw - middle) ** 2, weights=times)) + 1e-6
    x = np.stack([(raw - middle) / width, np.ones(len(raw))], axis=1)
    target = np.where(kind == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    a = np.array([1.0, 0.0])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        bend = (x * (times * chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        change = np.linalg.solve(bend, x.T @ (times * (chance - target)))
        a -= change * min(1, 2 / (np.abs(change).max() + 1e-12))
    return QualityModel(model.mean, model.scale, model.weights * a[0] / width,
                        float((model.bias - middle) * a[0] / width + a[1]))
