"""Attribution, payoff delay and forecasts by market."""

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, duck_rows

from spendcast.plans import markets, spend_models


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_payoff_delays_match_expected_sql(spark, scale):
    source = data_dir(scale)
    cols, rows = duck_rows(source, markets.SPEND_PAYOFF_DELAY_SQL)
    assert len(rows) == 28
    assert_same_rows(markets.spend_payoff_delay(spark, source), cols, rows)


def test_payoff_delay_without_variation_or_pairs(spark):
    spend = spark.createDataFrame([(1, "video", f"2020-0{m}-01", 5) for m in range(1, 9)], "market_id long, channel string, date string, total_cost long")
    revenue = spark.createDataFrame([(1, 2020, m, float(m)) for m in range(1, 9)], "market_id long, year int, month int, revenue double")
    rows = markets.payoff_delays(spend.withColumn("date", F.col("date").cast("date")), revenue).collect()
    assert len(rows) == 28 and not any(r.is_best or r.correlation is not None for r in rows)
    assert {r.delay_months: r.pairs for r in rows if r.channel == "video"} == {d: 8 - d for d in range(7)}


def test_attribution_adds_up_to_the_model(spark, sf001):
    terms = {r.term: r.value for r in spend_models.revenue_spend_coefficients(spark, sf001).collect()}
    cols, rows = duck_rows(sf001, f"""
        WITH s AS (SELECT year(date) AS year, campaign, channel, total_cost * CASE WHEN month(date) IN (12, 1, 2) THEN 0.9 ELSE 1.0 END AS c
                   FROM campaign_spend WHERE date IS NOT NULL AND channel IN ('search_engine', 'social_media', 'video', 'email'))
        SELECT CAST(year AS INTEGER) AS year, campaign, CAST(SUM(c) AS DOUBLE) AS cost, SUM(CAST(c AS DOUBLE) * CASE channel
          {" ".join(f"WHEN '{c}' THEN {terms[c]!r}" for c in markets.REVENUE_CHANNELS)} END) AS attributed_revenue,
          attributed_revenue / NULLIF(cost, 0) AS revenue_per_cost FROM s GROUP BY ALL""")
    assert_same_rows(markets.campaign_revenue_attribution(spark, sf001), cols, rows)


def test_forecast_beats_last_year_and_ignores_the_future(spark):
    revenue = spark.read.parquet(f"{data_dir('sf0.1')}/monthly_revenue.parquet")
    rows = markets.forecast_revenue(revenue).collect()
    actual = {(r.market_id, r.year, r.month): r.actual_revenue for r in rows if r.actual_revenue is not None}
    assert len({(r.market_id, r.year, r.month) for r in rows}) == len(rows) == 5 * 6 * 12
    assert all(r.predicted_revenue is not None for r in rows) and all(r.actual_revenue is None for r in rows if r.year == 2023)
    scored = [(r.actual_revenue, r.predicted_revenue, actual[r.market_id, r.year - 1, r.month]) for r in rows
              if r.actual_revenue is not None and (r.market_id, r.year - 1, r.month) in actual]
    assert sum((a - p) ** 2 for a, p, _ in scored) < 0.9 * sum((a - last) ** 2 for a, _, last in scored)
    changed = markets.forecast_revenue(revenue.withColumn("revenue", F.when(F.col("year") == 2020, F.col("revenue") * 9).otherwise(F.col("revenue")))).collect()
    same = {(r.market_id, r.year, r.month): r.predicted_revenue for r in rows if r.year <= 2020}
    for r in changed:
        if r.year <= 2020:
            assert r.predicted_revenue == pytest.approx(same[r.market_id, r.year, r.month])


def test_forecast_of_odd_and_empty_tables(spark, odd_dir):
    revenue = spark.read.parquet(f"{odd_dir}/monthly_revenue.parquet")
    rows = markets.forecast_revenue(revenue).collect()
    assert rows and all(r.predicted_revenue is not None for r in rows)
    assert markets.forecast_revenue(revenue.limit(0)).collect() == []


def test_monthly_what_if_counts_leads_once(spark, sf001):
    long = spend_models.leads_what_if(spark, sf001, n=50).collect()
    rows = spend_models.leads_what_if_monthly(spark, sf001, n=50).collect()
    assert len(rows) == len({(r.scenario_id, r.year, r.month) for r in long}) == 50 + sum(r.scenario_id is None for r in rows)
    for r in rows:
        month = [x for x in long if (x.scenario_id, x.year, x.month) == (r.scenario_id, r.year, r.month)]
        assert len(month) == 10 and {x.leads for x in month} == {r.leads} and r.total_budget == pytest.approx(sum(x.budget for x in month))
