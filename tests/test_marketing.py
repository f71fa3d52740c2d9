"""Spend, revenue and leads jobs against their expected-result SQL, at sf0.01 and on the odd tables."""

import pytest
from support import assert_same_rows, duck_rows

from spendcast.plans import leads, marketing

CASES = [
    (marketing.spend_and_revenue_monthly, marketing.SPEND_AND_REVENUE_MONTHLY_SQL),
    (marketing.spend_and_revenue_by_market, marketing.SPEND_AND_REVENUE_BY_MARKET_SQL),
    (marketing.revenue_features, marketing.REVENUE_FEATURES_SQL),
    (marketing.enrich_campaign_spend, marketing.ENRICH_CAMPAIGN_SPEND_SQL),
    (marketing.annual_channel_stats, marketing.ANNUAL_CHANNEL_STATS_SQL),
    (marketing.seasonal_channel_spend, marketing.SEASONAL_CHANNEL_SPEND_SQL),
    (marketing.monthly_channel_spend, marketing.MONTHLY_CHANNEL_SPEND_SQL),
    (marketing.yearly_spend_of_channels, marketing.YEARLY_SPEND_OF_VIDEO_AND_EMAIL_SQL),
    (marketing.revenue_peak_by_month, marketing.REVENUE_PEAK_BY_MONTH_SQL),
    (marketing.distinct_campaign_spend, marketing.DISTINCT_CAMPAIGN_SPEND_SQL),
    (marketing.channel_spend_share, marketing.CHANNEL_SPEND_SHARE_SQL),
    (marketing.sports_campaign_spend_by_year, marketing.SPORTS_CAMPAIGN_SPEND_BY_YEAR_SQL),
    (leads.leads_features, leads.LEADS_FEATURES_SQL),
    (leads.enrich_daily_spend, leads.ENRICH_DAILY_SPEND_SQL),
    (leads.monthly_cost_per_lead, leads.MONTHLY_COST_PER_LEAD_SQL),
    (leads.leads_by_account_monthly, leads.LEADS_BY_ACCOUNT_MONTHLY_SQL),
    (leads.leads_channel_share, leads.LEADS_CHANNEL_SHARE_SQL),
    (leads.daily_spend_anomalies, leads.DAILY_SPEND_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, job, sql, scale):
    from support import data_dir

    source = data_dir(scale)
    cols, rows = duck_rows(source, sql)
    assert_same_rows(job(spark, source), cols, rows)
