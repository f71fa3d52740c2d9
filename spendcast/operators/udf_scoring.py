"""Python scoring paths for models that exist only as Python objects.

The native path (``LinearModel.prediction``) is what the jobs use: it stays inside the JVM.
These two paths serve callers whose scorer is Python code. Both are self-contained closures
over plain numbers (no package import on the workers), and both return the absolute value of
the prediction, as the budget scorers do:

* ``scalar_udf_scorer`` -- a row-at-a-time UDF over one packed struct (season plus amounts).
* ``batch_udf_scorer`` -- an iterator pandas UDF over Arrow batches (10,000 rows per batch
  by default); the coefficients are broadcast once and read once per worker task.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.linear import LinearModel


def pack_features(category: str, features: Sequence[str]) -> Column:
    """One struct argument holding the category and the numeric inputs, named."""
    return F.struct(F.col(category).alias("category"), *[F.col(f"`{c}`").cast("double").alias(f"x{i}")
                                                         for i, c in enumerate(features)])


def scalar_udf_scorer(model: LinearModel):
    """A row-at-a-time Python UDF: ``udf(pack_features(...)) -> double``."""
    intercept = float(model.intercept)
    coefs = [float(v) for v in model.coefficients.values()]
    effects = {str(k): float(v) for k, v in model.effects.items()}

    def score(packed):
        if packed is None:
            return None
        values = [packed[f"x{i}"] for i in range(len(coefs))]
        if any(v is None for v in values):
            return None
        total = intercept + sum(c * v for c, v in zip(coefs, values))
        return abs(total + effects.get(packed["category"], 0.0))

    return F.udf(score, "double")


def batch_udf_scorer(spark: SparkSession, model: LinearModel):
    """An iterator pandas UDF over Arrow batches: ``udf(pack_features(...)) -> double``."""
    shared = spark.sparkContext.broadcast({
        "intercept": float(model.intercept),
        "coefs": [float(v) for v in model.coefficients.values()],
        "effects": {str(k): float(v) for k, v in model.effects.items()},
    })

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        params = shared.value  # read once per task
        coefs = params["coefs"]
        for batch in batches:
            total = pd.Series(params["intercept"], index=batch.index, dtype="float64")
            for i, c in enumerate(coefs):
                total = total + c * batch[f"x{i}"].astype("float64")
            total = total + batch["category"].map(params["effects"]).fillna(0.0).astype("float64")
            yield total.abs()

    return score
