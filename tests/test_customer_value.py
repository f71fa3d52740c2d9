"""Customer-value feature and sales jobs against expected-result SQL, plus approximate-answer bounds."""

import math

import pytest
from support import assert_same_rows, data_dir, duck_rows

from spendcast.plans import customer_value as cv

CASES = [
    (cv.customer_features, cv.CUSTOMER_FEATURES_SQL),
    (cv.customer_sales_by_channel, cv.CUSTOMER_SALES_BY_CHANNEL_SQL),
    (cv.all_channel_sales, cv.ALL_CHANNEL_SALES_SQL),
    (cv.orphan_sales_report, cv.ORPHAN_SALES_REPORT_SQL),
    (cv.top_customers_by_sales, cv.TOP_100_CUSTOMERS_BY_SALES_SQL),
    (cv.sales_by_demographic_segment, cv.SALES_BY_DEMOGRAPHIC_SEGMENT_SQL),
    (cv.sales_by_zip, cv.SALES_BY_ZIP_SQL),
    (cv.monthly_sales_by_channel, cv.MONTHLY_SALES_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, job, sql, scale):
    source = data_dir(scale)
    cols, rows = duck_rows(source, sql)
    assert_same_rows(job(spark, source), cols, rows)


EXACT_DISTINCT_SQL = """
WITH lines AS (
  SELECT 'store' AS channel, ss_sold_date_sk AS d, ss_customer_sk AS c FROM store_sales
  UNION ALL SELECT 'web', ws_sold_date_sk, ws_bill_customer_sk FROM web_sales
  UNION ALL SELECT 'catalog', cs_sold_date_sk, cs_bill_customer_sk FROM catalog_sales),
dated AS (SELECT *, DATE '1970-01-01' + CAST(d - 2440588 AS INTEGER) AS day FROM lines WHERE d IS NOT NULL)
SELECT channel, CAST(year(day) AS INTEGER), CAST(month(day) AS INTEGER), COUNT(DISTINCT c) FROM dated GROUP BY 1, 2, 3
"""


def test_approx_distinct_within_five_percent(spark, sf001):
    _, rows = duck_rows(sf001, EXACT_DISTINCT_SQL)
    exact = {(r[0], r[1], r[2]): r[3] for r in rows}
    got = {(r[0], r[1], r[2]): r[3] for r in cv.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n + 1e-9, (key, got[key], n)


def test_deciles_within_rank_error(spark, sf001):
    values = sorted(float(r.total_sales) for r in cv.customer_feature_rows(spark, sf001).collect()
                    if r.total_sales is not None)
    n = len(values)
    out = {round(r.quantile, 1): r.total_sales for r in cv.customer_value_deciles(spark, sf001).collect()}
    assert sorted(out) == [round(0.1 * i, 1) for i in range(1, 10)]
    for q, v in out.items():
        below = sum(1 for x in values if x <= v)
        assert values[0] <= v <= values[-1]
        assert abs(below - q * n) <= 0.01 * n + 1, (q, below, n)
    assert not any(math.isnan(v) for v in out.values())
