"""Customer segments against their laws, and item pairs against expected-result SQL."""

import re

import numpy as np
import pytest
from support import assert_same_rows, data_dir, duck_rows

from spendcast.plans import shopping
from spendcast.sources.tables import ensure_rdd_checkpoint_dir

HABITS_SQL = """
WITH lines AS (
  SELECT 's' AS ch, ss_customer_sk AS c, ss_sold_date_sk AS d, ss_ticket_number AS o, ss_net_paid AS p FROM store_sales
  UNION ALL SELECT 'w', ws_bill_customer_sk, ws_sold_date_sk, ws_order_number, ws_net_paid FROM web_sales
  UNION ALL SELECT 'c', cs_bill_customer_sk, cs_sold_date_sk, cs_order_number, cs_net_paid FROM catalog_sales),
known AS (SELECT * FROM lines WHERE c IS NOT NULL AND d IS NOT NULL)
SELECT c AS customer_sk, CAST((SELECT MAX(d) FROM known) - MAX(d) AS INTEGER) AS recency_days, COUNT(DISTINCT (ch, o)) AS orders,
       COALESCE(SUM(p), 0) AS paid FROM known GROUP BY 1
"""


def scores(rows):
    x = np.log1p(np.maximum(np.array([(r.recency_days, r.orders, float(r.paid)) for r in rows], dtype=float), 0))
    deviation = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(deviation == 0, 1, deviation)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_segments_keep_their_laws(spark, scale):
    source = data_dir(scale)
    result = shopping.customer_segments(spark, source).cache()
    cols, expected = duck_rows(source, HABITS_SQL)
    assert_same_rows(result.drop("segment"), cols, expected)
    rows = result.collect()
    x, segment = scores(rows), np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4}
    centres = np.array([x[segment == k].mean(axis=0) for k in range(1, 5)])
    distances = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    own = distances[np.arange(len(x)), segment - 1]
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 0.5 * (x ** 2).sum()
    paid = [np.mean([float(r.paid) for r in rows if r.segment == k]) for k in range(1, 5)]
    assert paid == sorted(paid, reverse=True)


def test_few_different_customers(spark):
    schema = "customer_sk long, recency_days int, orders long, paid decimal(38,2)"
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    four = spark.createDataFrame([(i, i % 4, 1, None) for i in range(40)], schema.replace("decimal(38,2)", "double")).fillna(0.0)
    got = shopping.segment_customers(four.selectExpr("customer_sk", "recency_days", "orders", "CAST(paid AS DECIMAL(38,2)) paid"), 4).collect()
    assert len({r.segment for r in got}) == 4 and len({(r.segment, r.recency_days) for r in got}) == 4
    assert shopping.segment_customers(spark.createDataFrame([], schema), 4).collect() == []


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_pairs_match_expected_sql(spark, scale):
    source = data_dir(scale)
    cols, rows = duck_rows(source, shopping.ITEMS_BOUGHT_TOGETHER_SQL)
    assert_same_rows(shopping.items_bought_together(spark, source), cols, rows)


@pytest.mark.parametrize("broadcast", [True, False])
def test_pairs_with_missing_keys_and_repeated_lines(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(shopping, "broadcast_if_small", lambda df: df)
    ensure_rdd_checkpoint_dir(spark)
    lines = [("store", 1, 10), ("store", 1, 20), ("store", 1, 20), ("web", 1, 10), ("web", 1, 20), ("web", 1, None),
             ("store", 2, 10), ("store", 2, 30), ("store", 2, 30), ("store", None, 10), ("store", None, 20), ("store", 3, None), ("store", 4, 40)]
    got = shopping.pairs_in_baskets(spark.createDataFrame(lines, "channel string, order_number long, item_sk long"), min_baskets=2)
    # Six baskets: the lines without an order count as one, but make no pair.
    assert [tuple(r) for r in got.collect()] == [(10, 20, 2, 4, 3, 2 * 6 / (4 * 3))]
    assert shopping.pairs_in_baskets(spark.createDataFrame([], "channel string, order_number long, item_sk long")).collect() == []


def test_pairs_are_made_without_shuffling_baskets_again(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plans joins as for large tables
    try:
        plan = shopping.items_bought_together(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("channel" in k for k in keys)
