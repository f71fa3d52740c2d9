"""Fitting a text classifier on a bounded labelled sample and scoring whole tables with it."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_on_sample(docs: DataFrame, labels: DataFrame, label_col: str, fit: Callable[[pa.Array, np.ndarray], Any],
                  max_rows: int, *, id_col: str = "doc_id", text_col: str = "text") -> Any:
    """Fit a model on at most ``max_rows`` labelled texts, those with the smallest hashed ids.

    Only that sample is gathered, in one task; the fitted model, whose size the fit bounds, is
    all that reaches the driver. Null labels and labels without a text row are skipped, and a row
    labelled twice counts with its larger label. Without any labelled text the fit gets no rows.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(parts) if parts else pa.table({
            "id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "label": pa.array([], pa.float64())})
        table = table.sort_by("id")
        model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    rows = sample.select("id", "text", "label").repartition(1).mapInArrow(fit_rows, "model binary").collect()
    return pickle.loads(rows[0].model) if rows else fit(pa.array([], pa.string()), np.zeros(0))


def with_scores(docs: DataFrame, model: Any, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the model's score of every whole text; an earlier ``score_col`` is replaced."""
    docs = docs.drop(score_col)
    position = docs.columns.index(text_col)

    def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(position)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(score_rows, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a row is kept out of training: a fifth of all ids, by the checksum of their text."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0
