"""Restartable streams: arrivals in several runs equal one batch run, and replays change nothing."""

import os
import time
import tempfile

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck_rows

from spendcast.plans import customer_value, leads, marketing
from spendcast.streaming import feeds, retrain, scoring

SALES = {"store_sales": "ss_item_sk", "web_sales": "ws_item_sk", "catalog_sales": "cs_item_sk"}


def _arrivals(spark, source, tables, groups=3):
    """A fresh source folder whose tables are folders that receive files in ``groups`` arrivals."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frames = {t: spark.read.parquet(f"{source}/{t}.parquet") for t in tables}

    def arrive(g):
        for t, df in frames.items():
            keys = [SALES[t]] if t in SALES else df.columns
            part = df.where(F.pmod(F.xxhash64(*keys), F.lit(groups)) == g)
            part.coalesce(1).write.mode("append").parquet(f"{target}/{t}.parquet")

    return target, arrive


def test_insert_feed_over_restarts(spark, sf001):
    src, arrive = _arrivals(spark, sf001, ["store_sales"])
    for g in range(3):
        arrive(g)
        out = feeds.store_sales_insert_feed(spark, src)
    again = feeds.store_sales_insert_feed(spark, src)  # no new files
    full = spark.read.parquet(f"{sf001}/store_sales.parquet")
    for result in (out, again):
        assert result.exceptAll(full).count() == 0 and full.exceptAll(result).count() == 0


def test_running_totals_equal_batch(spark, sf001):
    src, arrive = _arrivals(spark, sf001, list(SALES) + ["campaign_spend", "daily_spend"])
    for g in range(3):
        arrive(g)
        totals = feeds.stream_customer_sales_totals(spark, src)
        spend = feeds.stream_monthly_channel_spend(spark, src)
        cpl = feeds.stream_monthly_cost_per_lead(spark, src)
    cols, rows = duck_rows(sf001, feeds.CUSTOMER_SALES_TOTALS_SQL)
    assert_same_rows(totals, cols, rows)
    cols, rows = duck_rows(sf001, marketing.MONTHLY_CHANNEL_SPEND_SQL)
    assert_same_rows(spend, cols, rows)
    cols, rows = duck_rows(sf001, leads.MONTHLY_COST_PER_LEAD_SQL)
    assert_same_rows(cpl, cols, rows)


def test_stage_score_merge_and_replay(spark, sf001, scratch):
    model = f"{scratch}/models/stream_customer_value"
    from spendcast.plans.customer_model import BoostingSettings, train_customer_value

    train_customer_value(spark, sf001, path=model, settings=BoostingSettings(trees=10, depth=4))
    src, arrive = _arrivals(spark, sf001, [])
    for t in ["store_sales", "web_sales", "catalog_sales", "customer_dim", "customer_address",
              "customer_demographics"]:
        os.symlink(f"{sf001}/{t}.parquet", f"{src}/{t}.parquet")
    staged = scoring.stage_customers_for_scoring(spark, src, limit=30).collect()
    assert len(staged) == 30 and len({r.customer_sk for r in staged}) == 30
    scored = scoring.score_new_customers(spark, src, path=model).collect()
    assert len(scored) == 30 and all(r.prediction is not None for r in scored)
    merged = scoring.merge_customer_predictions(spark, src, path=model)
    assert merged.count() == 30 and merged.where("prediction IS NULL").count() == 0
    scoring.stage_customers_for_scoring(spark, src, limit=5)
    merged2 = scoring.merge_customer_predictions(spark, src, path=model)
    assert merged2.count() == 35 and merged2.where("prediction IS NULL").count() == 0
    table = spark.table(scoring.STAGE_TABLE)
    assert table.count() == 35 and table.where("prediction IS NULL").count() == 0
    replay = scoring.merge_customer_predictions(spark, src, path=model)
    assert sorted(map(tuple, replay.collect()), key=str) == sorted(map(tuple, merged2.collect()), key=str)
    assert scoring.score_new_customers(spark, src, path=model).count() == 35


def test_replayed_merge_keeps_rows_staged_since(spark, sf001, scratch, monkeypatch):
    model = f"{scratch}/models/replay_customer_value"
    from spendcast.plans.customer_model import BoostingSettings, train_customer_value

    train_customer_value(spark, sf001, path=model, settings=BoostingSettings(trees=5, depth=3))
    src, _ = _arrivals(spark, sf001, [])
    for t in ["store_sales", "web_sales", "catalog_sales", "customer_dim", "customer_address", "customer_demographics"]:
        os.symlink(f"{sf001}/{t}.parquet", f"{src}/{t}.parquet")
    scoring.stage_customers_for_scoring(spark, src, limit=10)
    first = {tuple(r) for r in scoring.merge_customer_predictions(spark, src, path=model).collect()}
    scoring.stage_customers_for_scoring(spark, src, limit=12)
    waiting = spark.table(scoring.STAGE_TABLE).collect()
    assert len(waiting) == 22 and sum(r.prediction is None for r in waiting) == 12
    # A run that stops after a batch's work but before its commit runs that batch again.
    commits = f"{scoring._predictions(spark, src)[0]}-checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.unlink(f"{commits}/{last}")
    os.unlink(f"{commits}/.{last}.crc")
    merged = [tuple(r) for r in scoring.merge_customer_predictions(spark, src, path=model).collect()]
    assert len(merged) == 22 and all(r[-1] is not None for r in merged) and first <= set(merged)
    # Folding the batches together changes nothing.
    monkeypatch.setattr(scoring, "BATCHES_APART", 1)
    scoring.ensure_stage(spark, src)
    assert os.listdir(f"{scoring._predictions(spark, src)[0]}_published")
    assert sorted(map(tuple, spark.table(scoring.STAGE_TABLE).collect()), key=str) == sorted(merged, key=str)


def test_rescore_covers_feature_table(spark, sf001, scratch):
    model = f"{scratch}/models/rescore_customer_value"
    from spendcast.plans.customer_model import BoostingSettings, train_customer_value

    train_customer_value(spark, sf001, path=model, settings=BoostingSettings(trees=10, depth=4))
    src, arrive = _arrivals(spark, sf001, list(SALES))
    for t in ["customer_dim", "customer_address", "customer_demographics"]:
        os.symlink(f"{sf001}/{t}.parquet", f"{src}/{t}.parquet")
    for g in range(3):
        arrive(g)
        out = scoring.stream_rescore_customers(spark, src, path=model)
    features = customer_value.customer_feature_rows(spark, sf001).collect()
    got = out.collect()
    assert sorted(tuple(r)[:-1] for r in got) == sorted(map(tuple, features))
    assert all(r.prediction is not None for r in got)


def test_retrain_logs_each_arrival(spark, sf001, scratch):
    src, arrive = _arrivals(spark, sf001, ["campaign_spend", "monthly_revenue"])
    arrive(0)
    arrive(1)
    first = retrain.retrain_revenue_on_arrival(spark, src, path=f"{scratch}/models/retrained").collect()
    arrive(2)
    second = retrain.retrain_revenue_on_arrival(spark, src, path=f"{scratch}/models/retrained").collect()
    assert len(second) == len(first) + 1
    assert {r.status for r in second} <= {"saved", "rejected"}
    # The refit from kept totals equals a fit on all rows, and every row was new exactly once.
    from spendcast.plans.spend_models import train_revenue_model

    last, full = max(second, key=lambda r: r.batch_id), train_revenue_model(spark, src).first()
    assert [last.train_r2, last.test_r2, last.cv_mean_r2] == pytest.approx([full.train_r2, full.test_r2, full.cv_mean_r2], rel=1e-6)
    for column, table in (("new_spend_rows", "campaign_spend"), ("new_revenue_rows", "monthly_revenue")):
        assert sum(r[column] for r in second) == spark.read.parquet(f"{src}/{table}.parquet").count()


def test_retrain_waits_for_enough_months(spark, sf001, scratch):
    src, arrive = _arrivals(spark, sf001, ["campaign_spend", "monthly_revenue"], groups=1)
    spark.read.parquet(f"{sf001}/campaign_spend.parquet").write.parquet(f"{src}/campaign_spend.parquet")
    spark.read.parquet(f"{sf001}/monthly_revenue.parquet").where("year = 2012").coalesce(1).write.parquet(f"{src}/monthly_revenue.parquet")
    runs = retrain.retrain_revenue_on_arrival(spark, src, path=f"{scratch}/models/waiting").collect()
    assert {r.status for r in runs} == {"waiting"} and not os.path.exists(f"{scratch}/models/waiting")


def test_rows_with_a_prediction_are_not_rescored(spark, sf001, scratch):
    model = f"{scratch}/models/skip_customer_value"
    from spendcast.plans.customer_model import BoostingSettings, train_customer_value

    train_customer_value(spark, sf001, path=model, settings=BoostingSettings(trees=5, depth=3))
    src, _ = _arrivals(spark, sf001, [])
    for t in ["store_sales", "web_sales", "catalog_sales", "customer_dim", "customer_address",
              "customer_demographics"]:
        os.symlink(f"{sf001}/{t}.parquet", f"{src}/{t}.parquet")
    scoring.ensure_stage(spark, src)
    done = (customer_value.customer_feature_rows(spark, src).orderBy("customer_sk").limit(3)
            .withColumn("prediction", F.lit(1.0)))
    done.withColumn("staging_run", F.lit(0).cast("long")).write.insertInto(scoring.STAGE_ROWS)
    scoring.stage_customers_for_scoring(spark, src, limit=5)
    scored = scoring.score_new_customers(spark, src, path=model).collect()
    assert len(scored) == 5  # the three rows that already carry a prediction are skipped


def test_backlog_in_bounded_batches_equals_batch(spark, sf001):
    src, arrive = _arrivals(spark, sf001, ["campaign_spend"], groups=4)
    for g in range(4):
        arrive(g)
    out = feeds.stream_monthly_channel_spend(spark, src, max_files_per_trigger=1)
    cols, rows = duck_rows(sf001, marketing.MONTHLY_CHANNEL_SPEND_SQL)
    assert_same_rows(out, cols, rows)


def test_files_of_any_age_are_read(spark, sf001):
    src, arrive = _arrivals(spark, sf001, ["store_sales", "campaign_spend", "monthly_revenue"])
    arrive(0)
    first = feeds.store_sales_insert_feed(spark, src).count()
    feeds.stream_monthly_channel_spend(spark, src)
    runs = retrain.retrain_revenue_on_arrival(spark, src).count()
    before = {os.path.join(d, f) for d, _, files in os.walk(src) for f in files}
    arrive(1)
    arrive(2)
    old = time.time() - 10 * 86400
    for folder, _, files in os.walk(src):
        for name in files:
            if os.path.join(folder, name) not in before:
                os.utime(os.path.join(folder, name), (old, old))
    everything = spark.read.parquet(f"{src}/store_sales.parquet").count()
    assert first < everything == feeds.store_sales_insert_feed(spark, src).count()
    spend = spark.read.parquet(f"{src}/campaign_spend.parquet").where("date IS NOT NULL")
    total = feeds.stream_monthly_channel_spend(spark, src).agg({"total_cost": "sum"}).first()[0]
    assert total == spend.agg({"total_cost": "sum"}).first()[0]
    assert retrain.retrain_revenue_on_arrival(spark, src).count() > runs


def test_half_written_snapshot_is_rewritten(spark, sf001):
    src, arrive = _arrivals(spark, sf001, ["daily_spend"])
    for group in range(3):
        arrive(group)
    whole = feeds.stream_monthly_cost_per_lead(spark, src).count()
    from spendcast.sources.tables import state_dir

    published = f"{state_dir(spark, 'stream_monthly_cost_per_lead', src)}/table_published"
    newest = max(os.listdir(published))
    # A run that stops while it writes a snapshot leaves the folder without its completion marker.
    for name in os.listdir(f"{published}/{newest}"):
        os.unlink(f"{published}/{newest}/{name}")
    again = feeds.stream_monthly_cost_per_lead(spark, src)
    assert again.count() == whole > 0
    assert "cost_per_lead" in spark.table("monthly_cost_per_lead_current").columns
