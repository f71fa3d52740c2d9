"""Advertising spend and revenue jobs.

Spend rows are aggregated to the month before any join, so every join here is between
month-grained inputs whose size is bounded by the calendar, not by the spend volume. Channel
columns are conditional sums in one hash aggregate (partial sums map-side), never a pivot
that first scans for its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import (
    REVENUE_CHANNELS,
    SPORTS_CAMPAIGNS,
    exact_ratio,
    membership_flag,
    season,
    winter_adjusted,
    winter_adjusted_exact,
)
from spendcast.functions.sql_text import ratio6_sql
from spendcast.operators.reshape import pivot_sums
from spendcast.sources.sinks import replace_table
from spendcast.sources.tables import read_table

_CHANNEL_COLUMNS = {c: c for c in REVENUE_CHANNELS}


def _dated_spend(spend: DataFrame) -> DataFrame:
    return spend.where(F.col("date").isNotNull()).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )


def monthly_revenue_totals(revenue: DataFrame, keys: Sequence[str] = ("year", "month")) -> DataFrame:
    """Revenue per period: sum over all rows (markets and correction rows), NULLs skipped."""
    return revenue.groupBy(*keys).agg(F.sum("revenue").alias("revenue"))


def spend_and_revenue(spend: DataFrame, revenue: DataFrame, *, by_market: bool = False) -> DataFrame:
    """Monthly spend per revenue channel beside monthly revenue (inner join on the month)."""
    keys = ["market_id", "year", "month"] if by_market else ["year", "month"]
    totals = pivot_sums(_dated_spend(spend), keys, F.col("channel"), F.col("total_cost"), _CHANNEL_COLUMNS)
    joined = totals.join(monthly_revenue_totals(revenue, keys), keys, "inner")
    return joined.select(*keys, *REVENUE_CHANNELS, "revenue")


SPEND_AND_REVENUE_MONTHLY_SQL = """
WITH spend AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'search_engine') AS BIGINT) AS search_engine,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'social_media') AS BIGINT) AS social_media,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'video') AS BIGINT) AS video,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'email') AS BIGINT) AS email
  FROM campaign_spend WHERE date IS NOT NULL GROUP BY 1, 2),
rev AS (SELECT year, month, SUM(revenue) AS revenue FROM monthly_revenue GROUP BY 1, 2)
SELECT spend.year, spend.month, search_engine, social_media, video, email, rev.revenue
FROM spend JOIN rev ON spend.year = rev.year AND spend.month = rev.month
"""


def spend_and_revenue_monthly(
    spark: SparkSession, source_dir: str, *, table: str = "spend_and_revenue_per_month"
) -> DataFrame:
    """Flagship job: one row per month with the four channel spends and revenue, saved as a table."""
    result = spend_and_revenue(read_table(spark, source_dir, "campaign_spend"),
                               read_table(spark, source_dir, "monthly_revenue"))
    return replace_table(result, table)


SPEND_AND_REVENUE_BY_MARKET_SQL = """
WITH spend AS (
  SELECT market_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'search_engine') AS BIGINT) AS search_engine,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'social_media') AS BIGINT) AS social_media,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'video') AS BIGINT) AS video,
         CAST(SUM(total_cost) FILTER (WHERE channel = 'email') AS BIGINT) AS email
  FROM campaign_spend WHERE date IS NOT NULL GROUP BY 1, 2, 3),
rev AS (SELECT market_id, year, month, SUM(revenue) AS revenue FROM monthly_revenue GROUP BY 1, 2, 3)
SELECT spend.market_id, spend.year, spend.month, search_engine, social_media, video, email, rev.revenue
FROM spend JOIN rev
  ON spend.market_id = rev.market_id AND spend.year = rev.year AND spend.month = rev.month
"""


def spend_and_revenue_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend per revenue channel and revenue for each market."""
    return spend_and_revenue(read_table(spark, source_dir, "campaign_spend"),
                             read_table(spark, source_dir, "monthly_revenue"), by_market=True)


def revenue_feature_rows(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Complete months with winter-corrected channel spend, season and revenue."""
    dated = _dated_spend(spend)
    totals = pivot_sums(
        dated, ["year", "month"], F.col("channel"),
        winter_adjusted_exact(F.col("total_cost"), F.col("month")), _CHANNEL_COLUMNS, cast="double",
    )
    joined = totals.join(monthly_revenue_totals(revenue), ["year", "month"], "inner")
    complete = joined.dropna("any", subset=[*REVENUE_CHANNELS, "revenue"])
    return complete.select("year", "month", season(F.col("month")).alias("season"),
                           *REVENUE_CHANNELS, "revenue")


REVENUE_FEATURES_SQL = """
WITH spend AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(total_cost AS DECIMAL(37,0)) * CASE WHEN month(date) IN (12, 1, 2) THEN 0.9 ELSE 1.0 END AS cost,
         channel
  FROM campaign_spend WHERE date IS NOT NULL),
agg AS (
  SELECT year, month,
         CAST(SUM(cost) FILTER (WHERE channel = 'search_engine') AS DOUBLE) AS search_engine,
         CAST(SUM(cost) FILTER (WHERE channel = 'social_media') AS DOUBLE) AS social_media,
         CAST(SUM(cost) FILTER (WHERE channel = 'video') AS DOUBLE) AS video,
         CAST(SUM(cost) FILTER (WHERE channel = 'email') AS DOUBLE) AS email
  FROM spend GROUP BY 1, 2),
rev AS (SELECT year, month, SUM(revenue) AS revenue FROM monthly_revenue GROUP BY 1, 2)
SELECT agg.year, agg.month,
       CASE WHEN agg.month IN (12, 1, 2) THEN 'winter' WHEN agg.month BETWEEN 3 AND 5 THEN 'spring'
            WHEN agg.month BETWEEN 6 AND 8 THEN 'summer' ELSE 'fall' END AS season,
       search_engine, social_media, video, email, rev.revenue
FROM agg JOIN rev ON agg.year = rev.year AND agg.month = rev.month
WHERE search_engine IS NOT NULL AND social_media IS NOT NULL AND video IS NOT NULL
  AND email IS NOT NULL AND rev.revenue IS NOT NULL
"""


def revenue_features(
    spark: SparkSession, source_dir: str, *, table: str = "marketing_budgets_features"
) -> DataFrame:
    """Model features per complete month, saved as a table."""
    rows = revenue_feature_rows(read_table(spark, source_dir, "campaign_spend"),
                                read_table(spark, source_dir, "monthly_revenue"))
    return replace_table(rows, table)


def enrich_spend_rows(spend: DataFrame) -> DataFrame:
    """Add period, season, sports flag, cost per click and winter-corrected cost to each row."""
    month = F.month("date")
    season_col = season(month)
    return spend.select(
        *spend.columns,
        F.year("date").alias("year"),
        month.alias("month"),
        season_col.alias("season"),
        membership_flag(F.col("campaign"), SPORTS_CAMPAIGNS).alias("is_sports"),
        exact_ratio(F.col("total_cost"), F.col("total_clicks")).alias("cost_per_click"),
        F.when(season_col.isNotNull(), winter_adjusted(F.col("total_cost"), month)).alias("adjusted_cost"),
    )


ENRICH_CAMPAIGN_SPEND_SQL = f"""
SELECT campaign, channel, date, total_clicks, total_cost, ads_served, market_id,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) BETWEEN 3 AND 5 THEN 'spring'
            WHEN month(date) BETWEEN 6 AND 8 THEN 'summer' WHEN month(date) BETWEEN 9 AND 11 THEN 'fall'
       END AS season,
       CASE WHEN campaign IN ({", ".join(f"'{c}'" for c in SPORTS_CAMPAIGNS)}) THEN 1 ELSE 0 END AS is_sports,
       {ratio6_sql("total_cost", "total_clicks")} AS cost_per_click,
       CASE WHEN month(date) IN (12, 1, 2) THEN CAST(total_cost * 9 AS DOUBLE) / 10
            WHEN date IS NOT NULL THEN CAST(total_cost AS DOUBLE) END AS adjusted_cost
FROM campaign_spend
"""


def enrich_campaign_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign spend row with year, month, season, sports flag, cost per click and corrected cost."""
    return enrich_spend_rows(read_table(spark, source_dir, "campaign_spend"))


def channel_stats_by_year(spend: DataFrame) -> DataFrame:
    """Per year and channel: total cost and the mean of per-row rounded cost-per-click ratios."""
    rows = spend.where(F.col("date").isNotNull() & F.col("channel").isNotNull())
    ratio = F.when(
        F.col("total_cost").isNotNull() & (F.col("total_clicks") > 0),
        exact_ratio(F.col("total_cost"), F.col("total_clicks")),
    )
    return rows.groupBy(F.year("date").alias("year"), "channel").agg(
        F.sum("total_cost").alias("total_cost"),
        F.avg(ratio).cast("double").alias("avg_cost_per_click"),
    )


ANNUAL_CHANNEL_STATS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, channel, CAST(SUM(total_cost) AS BIGINT) AS total_cost,
       CAST(AVG(CASE WHEN total_cost IS NOT NULL AND total_clicks > 0
                     THEN {ratio6_sql("total_cost", "total_clicks")} END) AS DOUBLE) AS avg_cost_per_click
FROM campaign_spend WHERE date IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
"""


def annual_channel_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and channel: total cost and mean cost per click."""
    return channel_stats_by_year(read_table(spark, source_dir, "campaign_spend"))


def spend_totals(spend: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of total_cost over dated rows per chosen keys among year, month, season and channel."""
    dated = _dated_spend(spend).withColumn("season", season(F.col("month")))
    return dated.groupBy(*keys).agg(F.sum("total_cost").alias("total_cost"))


SEASONAL_CHANNEL_SPEND_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) BETWEEN 3 AND 5 THEN 'spring'
            WHEN month(date) BETWEEN 6 AND 8 THEN 'summer' ELSE 'fall' END AS season,
       channel, CAST(SUM(total_cost) AS BIGINT) AS total_cost
FROM campaign_spend WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def seasonal_channel_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total campaign cost per year, season and channel."""
    return spend_totals(read_table(spark, source_dir, "campaign_spend"), ["year", "season", "channel"])


MONTHLY_CHANNEL_SPEND_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, channel,
       CAST(SUM(total_cost) AS BIGINT) AS total_cost
FROM campaign_spend WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def monthly_channel_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total campaign cost per year, month and channel in long form."""
    return spend_totals(read_table(spark, source_dir, "campaign_spend"), ["year", "month", "channel"])


YEARLY_SPEND_OF_VIDEO_AND_EMAIL_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(SUM(total_cost) AS BIGINT) AS total_cost
FROM campaign_spend WHERE date IS NOT NULL AND channel IN ('video', 'email') GROUP BY 1
"""


def yearly_spend_of_channels(
    spark: SparkSession, source_dir: str, channels: Sequence[str] = ("video", "email")
) -> DataFrame:
    """Yearly total cost over the listed channels (exact match)."""
    spend = read_table(spark, source_dir, "campaign_spend").where(F.col("channel").isin(*channels))
    return spend_totals(spend, ["year"])


REVENUE_PEAK_BY_MONTH_SQL = """
SELECT year, month, MAX(revenue) AS max_revenue, COUNT(*) AS rows
FROM monthly_revenue GROUP BY 1, 2
"""


def revenue_peak_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest single revenue row per year and month, with the month's row count."""
    revenue = read_table(spark, source_dir, "monthly_revenue")
    return revenue.groupBy("year", "month").agg(
        F.max("revenue").alias("max_revenue"), F.count(F.lit(1)).alias("rows")
    )


DISTINCT_CAMPAIGN_SPEND_SQL = "SELECT DISTINCT * FROM campaign_spend"


def distinct_campaign_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign spend with whole-row repeats removed (NULLs equal to NULLs)."""
    return read_table(spark, source_dir, "campaign_spend").distinct()


CHANNEL_SPEND_SHARE_SQL = """
WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, channel,
         CAST(SUM(total_cost) AS BIGINT) AS total_cost
  FROM campaign_spend
  WHERE date IS NOT NULL AND channel IN ('search_engine', 'social_media', 'video', 'email')
  GROUP BY 1, 2, 3)
SELECT year, month, channel, total_cost,
       CASE WHEN SUM(total_cost) OVER (PARTITION BY year, month) <> 0
            THEN CAST(total_cost AS DOUBLE) / SUM(total_cost) OVER (PARTITION BY year, month) END AS share
FROM m
"""


def channel_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and revenue channel: total cost and its share of the month's revenue-channel cost.

    The window runs over month-grained rows (at most four per month), after the aggregate.
    """
    spend = read_table(spark, source_dir, "campaign_spend").where(F.col("channel").isin(*REVENUE_CHANNELS))
    monthly = spend_totals(spend, ["year", "month", "channel"])
    month_total = F.sum("total_cost").over(Window.partitionBy("year", "month"))
    return monthly.withColumn(
        "share", F.when(month_total != 0, F.col("total_cost").cast("double") / month_total))


SPORTS_CAMPAIGN_SPEND_BY_YEAR_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year,
       CASE WHEN campaign IN ({", ".join(f"'{c}'" for c in SPORTS_CAMPAIGNS)}) THEN 1 ELSE 0 END AS is_sports,
       CAST(SUM(total_cost) AS BIGINT) AS total_cost, COUNT(*) AS rows, COUNT(DISTINCT campaign) AS campaigns
FROM campaign_spend WHERE date IS NOT NULL GROUP BY 1, 2
"""


def sports_campaign_spend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: cost, rows and distinct campaigns of sports campaigns against all others."""
    spend = read_table(spark, source_dir, "campaign_spend").where(F.col("date").isNotNull())
    flagged = spend.select(F.year("date").alias("year"),
                           membership_flag(F.col("campaign"), SPORTS_CAMPAIGNS).alias("is_sports"),
                           "campaign", "total_cost")
    return flagged.groupBy("year", "is_sports").agg(
        F.sum("total_cost").alias("total_cost"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("campaign").alias("campaigns"))
