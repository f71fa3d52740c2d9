"""Daily lead-channel spend and leads jobs.

Daily rows are reduced to (year, month[, account], channel) sums in one hash aggregate before
the join with monthly leads, so joins run on month-grained inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import (
    DIGITAL_CHANNELS,
    PAID_LEAD_CHANNELS,
    exact_ratio,
    membership_flag,
    season,
    winter_adjusted_exact,
)
from spendcast.functions.sql_text import ratio6_sql
from spendcast.operators.reshape import pivot_sums, unpivot_columns
from spendcast.sources.sinks import replace_table
from spendcast.sources.tables import read_table

PAID_LEAD_COLUMNS = list(PAID_LEAD_CHANNELS.values())


def _dated(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("date").isNotNull()).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )


def leads_totals(leads: DataFrame, keys) -> DataFrame:
    """Leads per period (and account): sum over rows, NULLs skipped, 0 when all are NULL."""
    return leads.groupBy(*keys).agg(F.coalesce(F.sum("leads"), F.lit(0)).cast("bigint").alias("leads"))


def leads_feature_rows(daily: DataFrame, leads: DataFrame) -> DataFrame:
    """Monthly winter-corrected cost of the ten paid channels, season and leads."""
    keys = ["year", "month"]
    cost = winter_adjusted_exact(F.col("dailycost"), F.col("month"))
    spend = pivot_sums(_dated(daily), keys, F.col("channel"), cost, PAID_LEAD_CHANNELS,
                       fill=0.0, cast="double")
    joined = spend.join(leads_totals(leads, keys), keys, "inner")
    return joined.select(*keys, season(F.col("month")).alias("season"), *PAID_LEAD_COLUMNS, "leads")


def _paid_sums_sql(value: str, cast: str) -> str:
    return ",\n".join(
        f"CAST(COALESCE(SUM({value}) FILTER (WHERE channel = '{stored}'), 0) AS {cast}) AS \"{col}\""
        for stored, col in PAID_LEAD_CHANNELS.items()
    )


LEADS_FEATURES_SQL = f"""
WITH spend AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         {_paid_sums_sql("CAST(dailycost AS DECIMAL(37,0)) * CASE WHEN month(date) IN (12, 1, 2) THEN 0.9 ELSE 1.0 END", "DOUBLE")}
  FROM daily_spend WHERE date IS NOT NULL GROUP BY 1, 2),
lead AS (SELECT year, month, CAST(COALESCE(SUM(leads), 0) AS BIGINT) AS leads FROM leads_summary GROUP BY 1, 2)
SELECT spend.year, spend.month,
       CASE WHEN spend.month IN (12, 1, 2) THEN 'winter' WHEN spend.month BETWEEN 3 AND 5 THEN 'spring'
            WHEN spend.month BETWEEN 6 AND 8 THEN 'summer' ELSE 'fall' END AS season,
       {", ".join(f'"{c}"' for c in PAID_LEAD_COLUMNS)}, lead.leads
FROM spend JOIN lead ON spend.year = lead.year AND spend.month = lead.month
"""


def leads_features(spark: SparkSession, source_dir: str, *, table: str = "marketing_budgets_leads") -> DataFrame:
    """Monthly leads model features, saved as a table."""
    rows = leads_feature_rows(read_table(spark, source_dir, "daily_spend"),
                              read_table(spark, source_dir, "leads_summary"))
    return replace_table(rows, table)


def enrich_daily_rows(daily: DataFrame) -> DataFrame:
    """Add period, season, digital flag and cost per lead to each daily spend row."""
    month = F.month("date")
    return daily.select(
        *daily.columns,
        F.year("date").alias("year"),
        month.alias("month"),
        season(month).alias("season"),
        membership_flag(F.col("channel"), DIGITAL_CHANNELS).alias("is_digital"),
        exact_ratio(F.col("dailycost"), F.col("dailyleads"), zero_when_divisor_zero=True).alias("cost_per_lead"),
    )


ENRICH_DAILY_SPEND_SQL = f"""
SELECT channel, date, dailycost, dailyleads, account_id,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) BETWEEN 3 AND 5 THEN 'spring'
            WHEN month(date) BETWEEN 6 AND 8 THEN 'summer' WHEN month(date) BETWEEN 9 AND 11 THEN 'fall'
       END AS season,
       CASE WHEN channel IN ({", ".join(f"'{c}'" for c in DIGITAL_CHANNELS)}) THEN 1 ELSE 0 END AS is_digital,
       {ratio6_sql("dailycost", "dailyleads", True)} AS cost_per_lead
FROM daily_spend
"""


def enrich_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each daily spend row with year, month, season, digital flag and cost per lead."""
    return enrich_daily_rows(read_table(spark, source_dir, "daily_spend"))


def cost_per_lead_by_month(daily: DataFrame) -> DataFrame:
    """Monthly cost, leads and cost per lead per stored channel."""
    rows = _dated(daily).where(F.col("channel").isNotNull())
    sums = rows.groupBy("year", "month", "channel").agg(
        F.sum("dailycost").alias("total_cost"), F.sum("dailyleads").alias("total_leads")
    )
    return with_cost_per_lead(sums)


def with_cost_per_lead(sums: DataFrame) -> DataFrame:
    """Add cost_per_lead from total_cost and total_leads (0 when leads are 0)."""
    return sums.withColumn(
        "cost_per_lead",
        exact_ratio(F.col("total_cost"), F.col("total_leads"), zero_when_divisor_zero=True),
    )


MONTHLY_COST_PER_LEAD_SQL = f"""
WITH s AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, channel,
         CAST(SUM(dailycost) AS BIGINT) AS total_cost, CAST(SUM(dailyleads) AS BIGINT) AS total_leads
  FROM daily_spend WHERE date IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, channel, total_cost, total_leads,
       {ratio6_sql("total_cost", "total_leads", True)} AS cost_per_lead
FROM s
"""


def monthly_cost_per_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cost, leads and cost per lead for every lead channel."""
    return cost_per_lead_by_month(read_table(spark, source_dir, "daily_spend"))


def leads_by_account_rows(daily: DataFrame, leads: DataFrame) -> DataFrame:
    """Per account and month: uncorrected cost of each paid channel and the account's leads."""
    keys = ["account_id", "year", "month"]
    spend = pivot_sums(_dated(daily), keys, F.col("channel"), F.col("dailycost"), PAID_LEAD_CHANNELS,
                       fill=0, cast="bigint")
    joined = spend.join(leads_totals(leads, keys), keys, "inner")
    return joined.select(*keys, *PAID_LEAD_COLUMNS, "leads")


LEADS_BY_ACCOUNT_MONTHLY_SQL = f"""
WITH spend AS (
  SELECT account_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         {_paid_sums_sql("dailycost", "BIGINT")}
  FROM daily_spend WHERE date IS NOT NULL GROUP BY 1, 2, 3),
lead AS (SELECT account_id, year, month, CAST(COALESCE(SUM(leads), 0) AS BIGINT) AS leads
         FROM leads_summary GROUP BY 1, 2, 3)
SELECT spend.account_id, spend.year, spend.month, {", ".join(f'"{c}"' for c in PAID_LEAD_COLUMNS)}, lead.leads
FROM spend JOIN lead
  ON spend.account_id = lead.account_id AND spend.year = lead.year AND spend.month = lead.month
"""


def leads_by_account_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cost per paid lead channel and leads for each account."""
    return leads_by_account_rows(read_table(spark, source_dir, "daily_spend"),
                                 read_table(spark, source_dir, "leads_summary"))


def channel_share_rows(daily: DataFrame, leads: DataFrame) -> DataFrame:
    """Per month and paid channel: cost, its share of the month's paid cost, and the month's leads."""
    keys = ["year", "month"]
    spend = pivot_sums(_dated(daily), keys, F.col("channel"), F.col("dailycost"),
                       {stored: stored for stored in PAID_LEAD_CHANNELS}, fill=0, cast="bigint")
    months = spend.join(leads_totals(leads, keys), keys, "inner").withColumn(
        "paid_cost", sum((F.col(c) for c in PAID_LEAD_CHANNELS), F.lit(0)))
    long = unpivot_columns(months, [*keys, "leads", "paid_cost"], list(PAID_LEAD_CHANNELS), "channel", "total_cost")
    share = F.when(F.col("paid_cost") == 0, 0.0).otherwise(F.col("total_cost") / F.col("paid_cost"))
    return long.select(*keys, "channel", "total_cost", share.alias("cost_share"), "leads")


LEADS_CHANNEL_SHARE_SQL = f"""
WITH months AS (SELECT DISTINCT year(date) AS year, month(date) AS month FROM daily_spend WHERE date IS NOT NULL),
lead AS (SELECT year, month, CAST(COALESCE(SUM(leads), 0) AS BIGINT) AS leads FROM leads_summary GROUP BY 1, 2),
channels AS (SELECT unnest([{", ".join(f"'{c}'" for c in PAID_LEAD_CHANNELS)}]) AS channel),
cost AS (SELECT year(date) AS year, month(date) AS month, channel, SUM(dailycost) AS cost
         FROM daily_spend GROUP BY 1, 2, 3),
r AS (SELECT months.year, months.month, channels.channel, CAST(COALESCE(cost.cost, 0) AS BIGINT) AS total_cost, lead.leads
      FROM months JOIN lead USING (year, month) CROSS JOIN channels LEFT JOIN cost USING (year, month, channel))
SELECT year, month, channel, total_cost,
       COALESCE(total_cost / NULLIF(SUM(total_cost) OVER (PARTITION BY year, month), 0), 0) AS cost_share, leads
FROM r
"""


def leads_channel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each paid lead channel's share of the month's paid cost, beside the month's leads."""
    return channel_share_rows(read_table(spark, source_dir, "daily_spend"),
                              read_table(spark, source_dir, "leads_summary"))


def unusual_days(daily: DataFrame, *, window: int = 28, minimum: int = 14, k: float = 4.0) -> DataFrame:
    """Days whose cost is more than ``k`` deviations off the mean of the days before them.

    A day is compared with the latest ``window`` earlier days of its account and channel that have a
    cost, and not judged below ``minimum`` of them. Rows are summed per day first, so a window
    holds days and not deliveries. Sums are exact, so a constant cost has a deviation of exactly 0.
    """
    known = daily.where("channel IS NOT NULL AND date IS NOT NULL AND dailycost IS NOT NULL")
    days = known.groupBy("account_id", "channel", "date").agg(F.sum("dailycost").alias("daily_cost"))
    before = Window.partitionBy("account_id", "channel").orderBy("date").rowsBetween(-window, -1)
    cost = F.col("daily_cost").cast("decimal(19,0)")
    judged = days.withColumns({"n": F.count(F.lit(1)).over(before), "total": F.sum(cost).over(before),
                               "squares": F.sum(cost * cost).over(before)}).where(F.col("n") >= minimum)
    count = F.col("n").cast("decimal(9,0)")
    spread = (count * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    off = (count * cost - F.col("total")).cast("double")
    return judged.where(off * off > k * k * spread).select(
        "account_id", "channel", "date", "daily_cost", (F.col("total").cast("double") / F.col("n")).alias("expected_cost"),
        (F.sqrt(spread) / F.col("n")).alias("deviation"))


DAILY_SPEND_ANOMALIES_SQL = """
WITH days AS (
  SELECT account_id, channel, date, CAST(SUM(dailycost) AS HUGEINT) AS cost FROM daily_spend
  WHERE channel IS NOT NULL AND date IS NOT NULL AND dailycost IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, COUNT(*) OVER before AS n, SUM(cost) OVER before AS total, SUM(cost * cost) OVER before AS squares
      FROM days WINDOW before AS (PARTITION BY account_id, channel ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT account_id, channel, date, CAST(cost AS BIGINT) AS daily_cost, total / n AS expected_cost,
       sqrt(n * squares - total * total) / n AS deviation
FROM w WHERE n >= 14 AND (n * cost - total) * (n * cost - total) > 16 * (n * squares - total * total)
"""


def daily_spend_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which an account's cost on a channel is far off its recent level, such as entry errors."""
    return unusual_days(read_table(spark, source_dir, "daily_spend"))
