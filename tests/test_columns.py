"""Hand-built edge cases for column expressions, pivots and month joins."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendcast.functions import columns as C
from spendcast.operators.reshape import pivot_sums, unpivot_columns
from spendcast.plans import marketing
from spendcast.plans import spend_models as sm


def test_exact_ratio_rules(spark):
    rows = [(1762, 213), (678, 87), (1, 0), (None, 5), (5, None), (1, 16000000), (0, 0), (22150, 700)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(C.exact_ratio(F.col("a"), F.col("b")).alias("r"),
                    C.exact_ratio(F.col("a"), F.col("b"), zero_when_divisor_zero=True).alias("z")).collect()
    assert got[0].r == Decimal("8.272300") and got[1].r == Decimal("7.793103")
    assert got[2].r is None and got[2].z == Decimal("0")
    assert got[3].r is None and got[3].z is None and got[4].r is None
    assert got[5].r == Decimal("0.000000")  # 6.25e-8 rounds down
    assert got[6].z == Decimal("0")  # 0/0 gives 0 where a zero divisor gives 0
    assert got[7].z == Decimal("31.642857")
    tie = spark.createDataFrame([(1, 2000000), (3, 2000000)], "a long, b long")  # 0.0000005 and 0.0000015
    assert [r.r for r in tie.select(C.exact_ratio(F.col("a"), F.col("b")).alias("r")).collect()] == [
        Decimal("0.000001"), Decimal("0.000002")]  # ties round half up


def test_seasons_and_winter_factor(spark):
    df = spark.createDataFrame([(m,) for m in [12, 1, 2, 3, 5, 6, 8, 9, 11, 13]] + [(None,)], "m int")
    got = [r.s for r in df.select(C.season(F.col("m")).alias("s")).collect()]
    assert got == ["winter"] * 3 + ["spring"] * 2 + ["summer"] * 2 + ["fall"] * 2 + [None, None]
    cost = spark.createDataFrame([(323, 12), (323, 6), (None, 1)], "c long, m int")
    adj = [r.a for r in cost.select(C.winter_adjusted(F.col("c"), F.col("m")).alias("a")).collect()]
    assert adj == [290.7, 323.0, None]


def test_seeded_draws_are_bounded_and_stable(spark):
    df = spark.range(20000)
    draws = df.select(C.seeded_uniform_int(5, "t", F.lit(-20), F.lit(-5), F.col("id")).alias("d"))
    values = [r.d for r in draws.collect()]
    assert min(values) == -20 and max(values) == -5
    again = [r.d for r in df.repartition(9).orderBy("id").select(
        C.seeded_uniform_int(5, "t", F.lit(-20), F.lit(-5), F.col("id")).alias("d")).collect()]
    assert again == values


def test_pivot_with_unlisted_and_awkward_names(spark):
    # Made-up channel names with spaces, slashes, dots and parentheses, and one unlisted value.
    rows = [(1, "a b", 1), (1, "x/y", 2), (1, "(p.q)", 3), (1, "zzz", 4), (2, "zzz", 5), (2, "a b", None)]
    df = spark.createDataFrame(rows, "k int, ch string, v long")
    cols = {"a b": "a_b", "x/y": "x_y", "(p.q)": "p_q"}
    got = {r.k: r for r in pivot_sums(df, ["k"], F.col("ch"), F.col("v"), cols).collect()}
    assert (got[1].a_b, got[1].x_y, got[1].p_q) == (1, 2, 3)
    assert (got[2].a_b, got[2].x_y, got[2].p_q) == (None, None, None)  # group of unlisted values stays
    long = unpivot_columns(spark.createDataFrame([(1, 5, None)], "k int, a long, b long"), ["k"], ["a", "b"],
                           "name", "value", drop_nulls=True)
    assert [(r.name, r.value) for r in long.collect()] == [("a", 5)]


def test_month_join_rules(spark):
    spend = spark.createDataFrame([
        ("c", "video", dt.date(2020, 12, 31), 1, 10, 1, 1),
        ("c", "video", dt.date(2021, 1, 1), 1, 20, 1, 1),
        ("c", "Video", dt.date(2021, 2, 1), 1, 30, 1, 1),
        ("c", "video", None, 1, 40, 1, 1),
    ], "campaign string, channel string, date date, total_clicks long, total_cost long, ads_served long, "
       "market_id long")
    revenue = spark.createDataFrame([(2020, 12, 5.0, 1), (2020, 12, 1.0, 2), (2021, 2, None, 1)],
                                    "year int, month int, revenue double, market_id long")
    got = {(r.year, r.month): r for r in marketing.spend_and_revenue(spend, revenue).collect()}
    assert set(got) == {(2020, 12), (2021, 2)}  # January has no revenue row
    assert got[(2020, 12)].video == 10 and got[(2020, 12)].revenue == 6.0  # repeated month sums
    assert got[(2021, 2)].video is None and got[(2021, 2)].revenue is None  # misspelt channel counts nowhere


def test_what_if_month_in_new_year(spark, sf001):
    out = sm.leads_what_if(spark, sf001, year=2022, first_month=10, last_month=12, n=5)
    predicted = out.where("is_predicted").select("year", "month", "season").distinct().collect()
    assert [(r.year, r.month, r.season) for r in predicted] == [(2023, 1, "winter")]
    assert out.where("is_predicted").count() == 50


@pytest.mark.parametrize("old,new,want", [(100.0, 110.0, 10.0), (0.0, 5.0, None), (None, 5.0, None)])
def test_percent_change(spark, old, new, want):
    df = spark.createDataFrame([(old, new)], "o double, n double")
    got = df.select(C.percent_change(F.col("n"), F.col("o")).alias("p")).collect()[0].p
    assert got == (pytest.approx(want) if want is not None else None)


def test_paid_lead_channels_are_the_costed_ones_in_order():
    paid = [c for c in C.LEAD_CHANNELS if c not in C.NO_COST_LEAD_CHANNELS]
    assert list(C.PAID_LEAD_CHANNELS) == paid and len(paid) == 10
