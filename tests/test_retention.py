"""Cohort value against expected-result SQL, and the forecast of the coming year."""

import pytest
from pyspark.ml import PipelineModel
from support import assert_same_rows, data_dir, duck_rows

from spendcast.plans import retention


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cohorts_match_expected_sql(spark, scale):
    source = data_dir(scale)
    cols, rows = duck_rows(source, retention.COHORT_LIFETIME_VALUE_SQL)
    assert_same_rows(retention.cohort_lifetime_value(spark, source), cols, rows)


HISTORY_SQL = """
WITH lines AS (
  SELECT 's' AS ch, ss_customer_sk AS c, ss_sold_date_sk AS d, ss_ticket_number AS o, ss_net_paid AS p FROM store_sales
  UNION ALL SELECT 'w', ws_bill_customer_sk, ws_sold_date_sk, ws_order_number, ws_net_paid FROM web_sales
  UNION ALL SELECT 'c', cs_bill_customer_sk, cs_sold_date_sk, cs_order_number, cs_net_paid FROM catalog_sales),
dated AS (SELECT *, DATE '1970-01-01' + CAST(d - 2440588 AS INTEGER) AS day FROM lines WHERE c IS NOT NULL AND d IS NOT NULL)
SELECT c AS customer_sk, date_diff('day', MAX(day) FILTER (WHERE day < DATE '2002-01-01'), DATE '2002-01-01') AS recency_days,
       COUNT(DISTINCT (ch, o)) FILTER (WHERE day < DATE '2002-01-01' AND o IS NOT NULL) AS orders,
       COALESCE(SUM(p) FILTER (WHERE day < DATE '2002-01-01'), 0) AS past_paid,
       COALESCE(SUM(p) FILTER (WHERE day >= DATE '2002-01-01' AND day < DATE '2003-01-01'), 0) AS actual_paid
FROM dated GROUP BY 1 HAVING MIN(day) < DATE '2002-01-01'
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, scale, tmp_path):
    source, path = data_dir(scale), str(tmp_path / "model")
    forecast = retention.customer_value_forecast(spark, source, path=path).cache()
    cols, rows = duck_rows(source, HISTORY_SQL)
    assert_same_rows(forecast.drop("predicted_paid"), cols, rows)
    pairs = [(float(r.actual_paid), r.predicted_paid) for r in forecast.collect()]
    mean = sum(a for a, _ in pairs) / len(pairs)
    if scale != "odd":
        assert sum((a - p) ** 2 for a, p in pairs) < sum((a - mean) ** 2 for a, _ in pairs)
    assert PipelineModel.load(path).stages


def test_later_sales_do_not_change_the_model(spark):
    sales = [(c, "store", 10 * c + y, f"{y}-0{c}-05", float(c * 10 + y % 7)) for c in range(1, 9) for y in range(1999, 2003)]
    df = spark.createDataFrame(sales, "customer_sk long, channel string, order_number long, day string, net_paid double")
    df = df.withColumn("day", df.day.cast("date"))
    everything = {r.customer_sk: r.earlier for r in retention.purchase_history(df, "2002-01-01").collect()}
    before = {r.customer_sk: r.earlier for r in retention.purchase_history(df.where("day < '2002-01-01'"), "2002-01-01").collect()}
    assert everything == before and len(before) == 8
