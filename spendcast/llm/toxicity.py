"""Toxicity classifier: subword-bag embeddings averaged into a linear softmax, trained jointly.

Every character n-gram has a small vector, and a passage is the average of its n-grams' vectors, so
misspellings and new endings of a known stem are close to it without having been seen. A softmax
over the average gives the chance of toxicity. The first pass averages over the whole text, which
finds the toxic stems. Later passes average over every run of a few words and learn from each text's
most toxic run, and so does scoring, so that a single insult counts in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.labelled_texts import fit_on_sample, held_out, with_scores
from spendcast.llm.words import LETTER_CLASSES, byte_grams, text_slices, word_starts
from spendcast.sources.tables import read_table


@dataclass(frozen=True)
class ToxicitySettings:
    """N-gram lengths in bytes, hashed vectors, learning rates, passes, and the bound on training rows.

    Embeddings are averaged over runs of ``window`` words, or over the whole of a shorter text.
    N-grams in fewer than ``least_texts`` training texts are ignored. Training uses at most
    ``max_training_rows`` labelled texts, those with the smallest hashed ids.
    """

    shortest: int = 4
    longest: int = 6
    buckets: int = 1 << 19
    dimensions: int = 4
    window: int = 4
    text_rate: float = 400.0
    window_rate: float = 120.0
    window_passes: int = 5
    least_texts: int = 5
    max_training_rows: int = 8_000
    toxic_from: float = 0.5


def word_grams(column: pa.Array, settings: ToxicitySettings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the n-gram buckets of its words, word after word, and where each word's begin (one more at the end).

    Words consist of letters and digits; letter case and punctuation around them make no difference.
    """
    for _, raw, offsets in text_slices(column):
        starts = word_starts(raw, offsets, LETTER_CLASSES)
        firsts = np.searchsorted(starts, offsets)
        parts = [byte_grams(raw, offsets, length, LETTER_CLASSES) for length in range(settings.shortest, settings.longest + 1)]
        places = np.concatenate([p for p, _ in parts])
        buckets = (np.concatenate([g for _, g in parts]) % np.uint64(settings.buckets)).astype(np.int32)
        owner = np.searchsorted(starts, places + 1, side="right") - 1
        order = np.argsort(owner, kind="stable")
        buckets, bounds = buckets[order], np.searchsorted(owner[order], np.arange(len(starts) + 1))
        for first, end in zip(firsts[:-1], firsts[1:]):
            yield buckets[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]


def most_toxic_run(logits: np.ndarray, bounds: np.ndarray, window: int) -> tuple[float, int, int]:
    """Largest mean of ``logits`` over ``window`` words in a row, and the n-grams from and to which it goes."""
    window = min(window, len(bounds) - 1)
    sums = np.concatenate([[0.0], np.cumsum(logits, dtype=np.float64)])
    begins, ends = bounds[:-window], bounds[window:]
    means = (sums[ends] - sums[begins]) / np.maximum(ends - begins, 1)
    best = int(np.argmax(means))
    return float(means[best]), int(begins[best]), int(ends[best])


@dataclass(frozen=True)
class ToxicityModel:
    """Each n-gram's contribution to the toxic logit (its vector times the softmax weights), and the bias."""

    settings: ToxicitySettings
    logits: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is toxic; a text without scorable words has that of the bias alone."""
        sums = [self.bias + (most_toxic_run(self.logits[grams], bounds, self.settings.window)[0] if len(grams) else 0.0)
                for grams, bounds in word_grams(column, self.settings)]
        return _sigmoid(np.array(sums, dtype=np.float64))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(values, -30, 30)))


def fit_toxicity(texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings) -> ToxicityModel:
    """Gradient descent on single texts; vectors and softmax weights move together."""
    examples = list(word_grams(texts, settings))
    found = np.zeros(settings.buckets, dtype=np.int32)
    for grams, _ in examples:
        found[np.unique(grams)] += 1
    known = (found >= settings.least_texts).astype(np.float32)
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(settings.buckets, settings.dimensions)) * 0.01).astype(np.float32)
    output = np.where(np.arange(settings.dimensions) % 2, 0.5, -0.5)
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    bias = float(np.log(share / (1 - share)))
    for step in range(1 + settings.window_passes):
        if step == 1:
            bias = -3.0
        rate = settings.text_rate if step == 0 else settings.window_rate * (1 - (step - 1) / settings.window_passes)
        for row in random.permutation(len(examples)):
            grams, bounds = examples[row]
            if step and len(grams):
                _, begin, end = most_toxic_run((vectors[grams] @ output) * known[grams], bounds, settings.window)
                grams = grams[begin:end]
            if not len(grams):
                continue
            weights = known[grams] / len(grams)
            average = weights @ vectors[grams]
            error = float(_sigmoid(bias + average @ output)) - labels[row]
            vectors[grams] -= np.outer(rate * error * weights, output)
            output = output - 0.002 * error * average
            bias -= 0.02 * error
    return ToxicityModel(settings, ((vectors @ output) * known).astype(np.float32), bias)


def train_toxicity_classifier(docs: DataFrame, labels: DataFrame,
                              settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``; 1 marks a toxic text.

    Rows of the held-out fifth are never trained on.
    """
    return fit_on_sample(docs, labels.where(~held_out()), "toxic",
                         lambda texts, marks: fit_toxicity(texts, marks, settings), settings.max_training_rows)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train_toxicity_classifier(docs, read_table(spark, source_dir, "labels"))
    return with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= model.settings.toxic_from).cast("int").alias("predicted"))
