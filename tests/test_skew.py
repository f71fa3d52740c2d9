"""A hot customer holding a third of all sales lines: results equal a pandas computation."""

from decimal import Decimal

import pandas as pd
import pytest

from spendcast.plans import customer_value as cv


@pytest.fixture(scope="module")
def skewed_lines(spark):
    # Made-up sales lines: customer 1 holds a third of the rows; some keys and prices are NULL.
    rows = []
    for i in range(3000):
        customer = 1 if i % 3 == 0 else (None if i % 97 == 0 else 2 + i % 200)
        channel = ["store", "web", "catalog"][i % 3 if i % 5 else 0]
        price = None if i % 41 == 0 else Decimal(f"{(i % 50) + 0.25:.2f}")
        rows.append((channel, customer, price))
    df = spark.createDataFrame(rows, "channel string, customer_sk long, sales_price decimal(7,2)")
    return df.repartition(16), pd.DataFrame(rows, columns=["channel", "customer_sk", "sales_price"])


def test_per_customer_totals_under_skew(spark, skewed_lines):
    lines, pdf = skewed_lines
    got = {r.customer_sk: (r.total, r.lines) for r in cv.sales_by_customer_and_channel(lines).collect()}
    known = pdf[pdf.customer_sk.notna()]
    for key, group in known.groupby("customer_sk"):
        prices = [p for p in group.sales_price if p is not None]
        want_total = sum(prices) if prices else None
        assert got[int(key)] == (want_total, len(group))
    assert len(got) == known.customer_sk.nunique()


def test_top_and_orphans_under_skew(spark, skewed_lines):
    lines, pdf = skewed_lines
    top = cv.top_customers(lines, 3).collect()
    assert top[0].customer_sk == 1 and [r.rank for r in top] == [1, 2, 3]
    customers = spark.createDataFrame([(k,) for k in range(1, 100)], "c_customer_sk long")
    report = {r.channel: r for r in cv.orphan_sales(lines, customers).collect()}
    for channel, group in pdf.groupby("channel"):
        assert report[channel].total_lines == len(group)
        assert report[channel].null_customer_lines == int(group.customer_sk.isna().sum())
        unknown = group[group.customer_sk.notna() & (group.customer_sk >= 100)]
        assert report[channel].unknown_customer_lines == len(unknown)
