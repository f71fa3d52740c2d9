"""Boosted trees against a brute-force search over indicator columns, and with very many categories."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from spendcast.operators.boosting import BoostedTreesStage, fit_boosted_trees, quantile_bins


def _brute_force(numbers, categories, labels, trees, depth, rate):
    """Predictions of greedy trees over thresholds and 0/1 indicators, all tried one by one."""
    columns = [numbers > t for t in np.unique(numbers)] + [
        np.array([c == wanted for c in categories]) for wanted in sorted({c for c in categories if c is not None})]
    total = np.full(len(labels), labels.mean())

    def grow(rows, rest, level):
        best, found = 1e-9, None
        for column in columns:
            right = rows & column
            left = rows & ~column
            if level and right.any() and left.any():
                gain = (rest[right].sum()**2 / right.sum() + rest[left].sum()**2 / left.sum() - rest[rows].sum()**2 / rows.sum())
                if gain > best + 1e-9:
                    best, found = gain, (left, right)
        if found is None:
            return np.where(rows, rest[rows].mean(), 0.0)
        return grow(found[0], rest, level - 1) + grow(found[1], rest, level - 1)

    for _ in range(trees):
        total = total + rate * grow(np.ones(len(labels), dtype=bool), labels - total, depth)
    return total


@pytest.mark.parametrize("rows_per_task", [0, 60, 1 << 18], ids=["levels only", "levels, then tasks", "tasks only"])
def test_trees_match_a_search_over_indicators(spark, rows_per_task):
    random.seed(9)
    rows = [(i, random.randint(-5, 5) / 2, random.choice(["a", "b", "c", "d", "e", None])) for i in range(400)]
    rows = [(i, x, c, 3 * x + (10 if c == "b" else 0) + (x * x if c == "d" else 0) + random.random()) for i, x, c in rows]
    df = spark.createDataFrame([*rows, (999, 1.0, "a", None)], "id long, x double, c string, y double")
    model = fit_boosted_trees(df, "y", ["x"], ["c"], trees=5, depth=3, rate=0.3, trees_per_pass=2, rows_per_task=rows_per_task)
    got = {r.id: r.p for r in df.select("id", F.expr(model.sql()).alias("p")).collect()}
    expected = _brute_force(np.array([r[1] for r in rows]), [r[2] for r in rows], np.array([r[3] for r in rows]), 5, 3, 0.3)
    assert [got[r[0]] for r in rows] == pytest.approx(list(expected))
    assert got[999] is not None


def test_many_categories_and_no_rows(spark):
    # 30,000 made-up ZIP codes, one of which holds a third of the rows.
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.format_string("%05d", F.col("id") % 30_000)).alias("zip"),
        (F.col("id") % 7).alias("x"), (F.when(F.col("id") % 3 == 0, 50).otherwise(0) + F.col("id") % 7).alias("y"))
    model = fit_boosted_trees(df, "y", ["x"], ["zip"], trees=3, depth=3, rate=1.0)
    error = df.select(F.avg((F.expr(model.sql()) - F.col("y"))**2)).first()[0]
    assert error < 0.5
    empty = fit_boosted_trees(df.limit(0), "y", ["x"], ["zip"], trees=2, depth=2, rate=0.3)
    assert df.limit(1).select(F.expr(empty.sql())).first()[0] == 0.0


def test_numbers_with_very_many_values(spark):
    df = spark.range(300_000).select((F.rand(1) * 1e9 - 5e8).alias("x"), F.lit("same").alias("c")).withColumn("y", F.signum("x") * 3 + F.sin(F.col("x") / 2e8))
    bins = quantile_bins(df, ["x"], 64)[0]
    assert 60 <= len(bins) <= 65
    shares = df.groupBy(F.size(F.filter(F.lit(bins.tolist()), lambda t: t < F.col("x"))).alias("bin")).count().collect()
    assert max(r["count"] for r in shares) < 1.5 * 300_000 / 64
    model = fit_boosted_trees(df, "y", ["x"], ["c"], trees=4, depth=4, rate=0.9, rows_per_task=100_000)
    # The step at 0 lies inside one of 256 bins, whose rows (a 256th) are off by at most 3.
    assert df.select(F.avg((F.expr(model.sql()) - F.col("y"))**2)).first()[0] < 9 / 256 + 0.005


def test_few_rows_take_as_many_jobs_for_many_trees(spark):
    df = spark.range(500).select((F.col("id") % 7).alias("x"), F.lit("same").alias("c"), (F.col("id") % 11).alias("y"))
    context, jobs = spark.sparkContext, []
    for trees in (1, 8):
        context.setJobGroup(f"{trees} trees", "")
        fit_boosted_trees(df, "y", ["x"], ["c"], trees=trees, depth=3, rate=0.3)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"{trees} trees")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_a_saved_stage_predicts_as_the_sql_expression(spark, tmp_path):
    df = spark.range(900).select((F.col("id") % 13 / 3).alias("x"), F.when(F.col("id") % 5 > 0, (F.col("id") % 5).cast("string")).alias("c"),
                                 (F.col("id") % 13 + F.col("id") % 5 * 4).alias("y"))
    model = fit_boosted_trees(df, "y", ["x"], ["c"], trees=6, depth=4, rate=0.3)
    PipelineModel([BoostedTreesStage(model=model.to_json(), outputCol="p")]).write().overwrite().save(f"{tmp_path}/model")
    rows = PipelineModel.load(f"{tmp_path}/model").transform(df.withColumn("expected", F.expr(model.sql()))).collect()
    assert [r.p for r in rows] == pytest.approx([r.expected for r in rows]) and len({r.p for r in rows}) > 10
