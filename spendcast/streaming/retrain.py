"""Refit and re-gate the revenue model whenever spend or revenue files arrive.

Arrivals of either table form one stream, whose state keeps the totals per month and channel. A
micro-batch updates the months it touches, and the model is refitted from the totals: neither spend nor revenue
is read again. The quality gate runs with saving on, so the saved model is replaced only by one that passes and the
last accepted model stays otherwise. Each run is logged in a per-batch folder, so a replayed batch
rewrites its own log entry.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.plans.marketing import revenue_feature_rows
from spendcast.plans.spend_models import REVENUE_MODEL, gate_report
from spendcast.sources.sinks import read_upserted, write_upsert_batch
from spendcast.sources.tables import ensure_rdd_checkpoint_dir, model_path, path_exists, state_dir
from spendcast.streaming.feeds import run_available, table_stream

RUN_LOG_SCHEMA = ("batch_id bigint, new_spend_rows bigint, new_revenue_rows bigint, train_r2 double, "
                  "test_r2 double, cv_mean_r2 double, train_rows bigint, test_rows bigint, status string, "
                  "model_path string")

_TOTAL_KEYS = ["source", "year", "month", "channel"]
_TOTALS = (StructType().add("source", "string").add("year", "integer").add("month", "integer").add("channel", "string")
           .add("total_cost", "long").add("revenue", "double").add("n", "long"))


def arriving_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running totals of spend and revenue per month (and channel), with the number of rows behind them."""
    spend = table_stream(spark, source_dir, "campaign_spend").select(
        F.lit("spend").alias("source"), F.year("date").alias("year"), F.month("date").alias("month"), "channel",
        "total_cost", F.lit(None).cast("double").alias("revenue"))
    revenue = table_stream(spark, source_dir, "monthly_revenue").select(
        F.lit("revenue").alias("source"), "year", "month", F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("bigint").alias("total_cost"), "revenue")
    return spend.unionByName(revenue).groupBy(*_TOTAL_KEYS).agg(
        F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n"))


def months_from_totals(totals: DataFrame) -> DataFrame:
    """The revenue model's monthly rows; a month's total stands for all rows behind it."""
    spend = totals.where("source = 'spend'").withColumn("date", F.make_date("year", "month", F.lit(1)))
    return revenue_feature_rows(spend.select("date", "channel", "total_cost"), totals.where("source = 'revenue'"))


def retrain_revenue_on_arrival(spark: SparkSession, source_dir: str, *, folds: int = 10, train_threshold: float = 0.85,
                               test_threshold: float = 0.85, path: str | None = None) -> DataFrame:
    """Log of retraining runs, one row per micro-batch that brought new spend or revenue rows.

    Until enough complete months have arrived to fill all folds, a run only logs that it is ``waiting``.
    """
    ensure_rdd_checkpoint_dir(spark)
    root = state_dir(spark, "retrain_revenue_from_totals", source_dir)
    target = path or model_path(spark, "revenue_model", source_dir)

    def retrain(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*_TOTALS.fieldNames()).checkpoint()
        known = read_upserted(spark, f"{root}/totals", _TOTAL_KEYS, _TOTALS, before=batch_id)
        counts = {r.source: r.n for r in changed.groupBy("source").agg(F.sum("n").alias("n")).collect()}
        if not counts:
            return
        # A changed total counts all rows so far; those counted before are not new.
        same = [F.col(f"k.{c}").eqNullSafe(F.col(f"c.{c}")) for c in _TOTAL_KEYS]
        for r in known.alias("k").join(changed.alias("c"), same, "left_semi").groupBy("source").agg(F.sum("n").alias("n")).collect():
            counts[r.source] -= r.n
        write_upsert_batch(changed, f"{root}/totals", batch_id)
        months = months_from_totals(read_upserted(spark, f"{root}/totals", _TOTAL_KEYS, _TOTALS, before=batch_id + 1)).checkpoint()
        complete = months.count()
        if complete - math.ceil(0.2 * complete) < folds:
            figures = (None, None, None, None, None, "waiting")
        else:
            figures = tuple(gate_report(spark, source_dir, replace(REVENUE_MODEL, rows=lambda *_: months), folds=folds,
                                        train_threshold=train_threshold, test_threshold=test_threshold, save=True, path=target).first())
        row = (batch_id, counts.get("spend", 0), counts.get("revenue", 0), *figures, target)
        spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("overwrite").parquet(f"{root}/runs/batch_id={batch_id}")

    run_available(arriving_totals(spark, source_dir).writeStream.outputMode("update").foreachBatch(retrain), f"{root}/checkpoint")
    if not path_exists(spark, f"{root}/runs"):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    log = spark.read.parquet(f"{root}/runs")
    return log.select(*[f.split()[0] for f in RUN_LOG_SCHEMA.split(", ")])
