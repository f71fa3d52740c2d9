"""Physical plans: pruned scans, pushed filters, partial aggregation, no Python in the hot path."""

import re

import pytest

from spendcast.plans import customer_value as cv
from spendcast.plans import leads, marketing
from spendcast.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_features_prune_and_preaggregate(spark, sf001):
    plan = plan_text(cv.customer_feature_rows(spark, sf001))
    assert "ReadSchema: struct<ss_customer_sk:bigint,ss_sales_price:decimal(7,2)>" in plan
    assert "PushedFilters: [IsNotNull(ss_customer_sk)]" in plan
    assert re.search(r"partial_sum", plan)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_spend_job_pushes_date_filter(spark, sf001):
    df = marketing.spend_and_revenue(read_table(spark, sf001, "campaign_spend"),
                                     read_table(spark, sf001, "monthly_revenue"))
    plan = plan_text(df)
    assert "ReadSchema: struct<channel:string,date:date,total_cost:bigint>" in plan
    assert "IsNotNull(date)" in plan
    assert "partial_sum" in plan


def test_yearly_spend_pushes_channel_list(spark, sf001):
    plan = plan_text(marketing.yearly_spend_of_channels(spark, sf001))
    assert re.search(r"PushedFilters: \[.*In\(channel, \[email,video\]\)", plan)


@pytest.mark.parametrize("job", [
    marketing.enrich_campaign_spend, marketing.annual_channel_stats, leads.enrich_daily_spend,
    leads.monthly_cost_per_lead, cv.monthly_sales_by_channel, cv.customer_sales_by_channel,
    cv.orphan_sales_report,
], ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_change_capture_reads_each_sales_table_once(spark, sf001):
    from spendcast.plans import adjustments

    plan = plan_text(adjustments.feature_store_changes(spark, sf001))
    for table in ("store_sales", "web_sales", "catalog_sales"):
        assert len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan)) == 1, table
    assert "FullOuter" not in plan
