"""Quality classifier: logistic regression on hashed word n-grams, fitted by follow-the-regularised-leader.

A text is a sparse vector of hashed n-grams of its tokens. Runs of punctuation are tokens of
their own, and an n-gram that only repeats one token counts as a repetition whatever the token
is, so markup debris and stuttering text are recognised in words never seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.labelled_texts import fit_on_sample, held_out, with_scores
from spendcast.llm.words import TOKEN_CLASSES, hash_words, mix, text_slices
from spendcast.sources.tables import read_table


@dataclass(frozen=True)
class QualitySettings:
    """Feature space, learning rate, penalties, passes, and the bound on training rows.

    Training uses at most ``max_training_rows`` labelled texts, those with the smallest hashed
    ids; scoring covers every text. A text is accepted from ``accept_from`` on.
    """

    buckets: int = 1 << 18
    longest_gram: int = 2
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.0
    passes: int = 3
    max_training_rows: int = 12_000
    accept_from: float = 0.3


def text_features(column: pa.Array, settings: QualitySettings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct n-gram buckets and their weights, a vector of length 1 (empty without tokens)."""
    for _, raw, offsets in text_slices(column):
        tokens, firsts = hash_words(raw, offsets, TOKEN_CLASSES)
        for row in range(len(offsets) - 1):
            own = tokens[firsts[row]:firsts[row + 1]]
            grams = [own]
            for length in range(2, settings.longest_gram + 1):
                if len(own) >= length:
                    count = len(own) - length + 1
                    gram, same = np.full(count, length, dtype=np.uint64), np.ones(count, dtype=bool)
                    for shift in range(length):
                        gram = mix(gram + own[shift:shift + count])
                        same &= own[shift:shift + count] == own[:count]
                    gram[same] = length
                    grams.append(gram)
            buckets, counts = np.unique(np.concatenate(grams) % np.uint64(settings.buckets), return_counts=True)
            weights = np.sqrt(counts)
            yield buckets.astype(np.int64), weights / max(np.sqrt((weights**2).sum()), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights; their size depends on ``settings.buckets`` alone."""

    settings: QualitySettings
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is of good quality."""
        sums = [self.bias + self.weights[buckets] @ values for buckets, values in text_features(column, self.settings)]
        return 1.0 / (1.0 + np.exp(-np.clip(np.array(sums, dtype=np.float64), -30, 30)))


def fit_quality(texts: pa.Array, labels: np.ndarray, settings: QualitySettings) -> QualityModel:
    """Follow-the-regularised-leader on single examples, in a seeded order in every pass."""
    examples = list(text_features(texts, settings))
    size = settings.buckets + 1
    z, squares = np.zeros(size), np.zeros(size)

    def weights_at(index: np.ndarray | slice) -> np.ndarray:
        part = z[index]
        rate = (settings.beta + np.sqrt(squares[index])) / settings.alpha + settings.l2
        return -np.sign(part) * np.maximum(np.abs(part) - settings.l1, 0.0) / rate

    order = np.random.default_rng(7)
    for _ in range(settings.passes):
        for row in order.permutation(len(examples)):
            buckets, values = examples[row]
            index, x = np.append(buckets, settings.buckets), np.append(values, 1.0)
            weights = weights_at(index)
            error = 1.0 / (1.0 + np.exp(-np.clip(weights @ x, -30, 30))) - labels[row]
            gradient = error * x
            added = gradient**2
            z[index] += gradient - (np.sqrt(squares[index] + added) - np.sqrt(squares[index])) / settings.alpha * weights
            squares[index] += added
    weights = weights_at(slice(None))
    return QualityModel(settings, weights[:-1].astype(np.float32), float(weights[-1]))


def train_quality_classifier(docs: DataFrame, labels: DataFrame,
                             settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, quality)``; 1 marks a good text.

    Rows of the held-out fifth are never trained on.
    """
    return fit_on_sample(docs, labels.where(~held_out()), "quality",
                         lambda texts, marks: fit_quality(texts, marks, settings), settings.max_training_rows)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    Null, empty and blank texts get the score of a text without tokens.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train_quality_classifier(docs, read_table(spark, source_dir, "labels"))
    return with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= model.settings.accept_from).cast("int").alias("predicted"))
