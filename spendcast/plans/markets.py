"""Where revenue comes from and goes to: campaigns' shares, the delay of its effect, and forecasts per market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import REVENUE_CHANNELS, winter_adjusted_exact
from spendcast.operators.reshape import pivot_sums
from spendcast.plans.marketing import monthly_revenue_totals
from spendcast.plans.spend_models import REVENUE_MODEL, train_spend_model
from spendcast.sources.tables import read_table


def attributed_revenue(spend: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Cost and modelled revenue of each campaign and year; ``coefficients`` holds revenue per unit of a channel's cost.

    One aggregate sums the winter-corrected cost per channel exactly; the coefficients apply to the sums.
    """
    known = spend.where(F.col("date").isNotNull() & F.col("channel").isin(*coefficients))
    cost = winter_adjusted_exact(F.col("total_cost"), F.month("date"))
    sums = pivot_sums(known, [F.year("date").alias("year"), "campaign"], F.col("channel"), cost, {c: f"_{c}" for c in coefficients},
                      cast="double", extra=[F.sum(cost).cast("double").alias("cost")])
    earned = sum((F.coalesce(F.col(f"_{c}"), F.lit(0.0)) * k for c, k in coefficients.items()), F.lit(0.0))
    rows = sums.withColumn("attributed_revenue", F.when(F.col("cost").isNotNull(), earned))
    return rows.select("year", "campaign", "cost", "attributed_revenue",
                       F.when(F.col("cost") != 0, F.col("attributed_revenue") / F.col("cost")).alias("revenue_per_cost"))


def campaign_revenue_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that each campaign brought in per year, and per unit of its cost, according to the revenue model."""
    model = train_spend_model(spark, source_dir, REVENUE_MODEL).model
    return attributed_revenue(read_table(spark, source_dir, "campaign_spend"), {c: model.coefficients[c] for c in REVENUE_CHANNELS})


LONGEST_DELAY = 6

SPEND_PAYOFF_DELAY_SQL = f"""
WITH spend AS (
  SELECT market_id, year(date) * 12 + month(date) AS m, channel, SUM(total_cost) AS x FROM campaign_spend
  WHERE date IS NOT NULL AND channel IN ({", ".join(f"'{c}'" for c in REVENUE_CHANNELS)}) GROUP BY ALL HAVING x IS NOT NULL),
revenue AS (
  SELECT market_id, year * 12 + month AS m, SUM(revenue) AS y FROM monthly_revenue GROUP BY ALL HAVING y IS NOT NULL),
pairs AS (
  SELECT s.channel, d.delay, s.market_id, CAST(x AS DOUBLE) AS x, y
  FROM spend s, range({LONGEST_DELAY + 1}) d(delay), revenue r WHERE s.market_id = r.market_id AND s.m + d.delay = r.m),
reduced AS (
  SELECT channel, delay, x - AVG(x) OVER w AS x, y - AVG(y) OVER w AS y FROM pairs WINDOW w AS (PARTITION BY channel, delay, market_id)),
found AS (
  SELECT channel, delay, COUNT(*) AS pairs, SUM(x * y) / NULLIF(SQRT(SUM(x * x)) * SQRT(SUM(y * y)), 0) AS correlation
  FROM reduced GROUP BY ALL),
every AS (
  SELECT c.channel, CAST(d.delay AS INTEGER) AS delay_months, COALESCE(pairs, 0) AS pairs, correlation
  FROM (VALUES {", ".join(f"('{c}')" for c in REVENUE_CHANNELS)}) c(channel) CROSS JOIN range({LONGEST_DELAY + 1}) d(delay)
  LEFT JOIN found f ON f.channel = c.channel AND f.delay = d.delay)
SELECT *, correlation IS NOT NULL AND ROW_NUMBER() OVER (
  PARTITION BY channel ORDER BY correlation DESC NULLS LAST, delay_months) = 1 AS is_best FROM every
"""


def payoff_delays(spend: DataFrame, revenue: DataFrame, *, longest: int = LONGEST_DELAY) -> DataFrame:
    """Correlation of a channel's monthly spend with the same market's revenue 0 to ``longest`` months later.

    Spend and revenue are summed per market and month first. Each market counts by its deviations
    from its own mean, summed per market and then over markets, so no task holds all pairs of a channel.
    """
    month = F.year("date") * 12 + F.month("date")
    spent = (spend.where(F.col("date").isNotNull() & F.col("channel").isin(*REVENUE_CHANNELS))
             .groupBy("market_id", month.alias("month"), "channel").agg(F.sum("total_cost").cast("double").alias("x")).where("x IS NOT NULL"))
    earned = monthly_revenue_totals(revenue, ["market_id", "year", "month"]).where("revenue IS NOT NULL").select(
        "market_id", (F.col("year") * 12 + F.col("month")).alias("month"), F.col("revenue").alias("y"))
    delays = F.sequence(F.lit(0), F.lit(longest))
    pairs = (spent.withColumn("delay_months", F.explode(delays)).withColumn("month", F.col("month") + F.col("delay_months"))
             .join(earned, ["market_id", "month"]))
    n = F.count("*")
    markets = pairs.groupBy("channel", "delay_months", "market_id").agg(
        n.alias("n"), (n * F.covar_pop("x", "y")).alias("xy"), (n * F.var_pop("x")).alias("xx"), (n * F.var_pop("y")).alias("yy"))
    spread = F.sqrt(F.sum("xx")) * F.sqrt(F.sum("yy"))
    found = markets.groupBy("channel", "delay_months").agg(
        F.sum("n").alias("pairs"), F.when(spread > 0, F.sum("xy") / spread).alias("correlation"))
    every = spend.sparkSession.createDataFrame([(c,) for c in REVENUE_CHANNELS], "channel string").withColumn("delay_months", F.explode(delays))
    rows = every.join(found, ["channel", "delay_months"], "left").withColumn("pairs", F.coalesce("pairs", F.lit(0).cast("long")))
    best = rows.groupBy("channel").agg(F.max(F.when(F.col("correlation").isNotNull(), F.struct(
        "correlation", -F.col("delay_months"))))["col2"].alias("_best"))
    return rows.join(best, "channel").select("channel", "delay_months", "pairs", "correlation",
                                             F.coalesce(-F.col("delay_months") == F.col("_best"), F.lit(False)).alias("is_best"))


def spend_payoff_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each revenue channel, how many months after the spending revenue follows it most closely."""
    return payoff_delays(read_table(spark, source_dir, "campaign_spend"), read_table(spark, source_dir, "monthly_revenue"))


def forecast_revenue(revenue: DataFrame, *, past_years: int = 5) -> DataFrame:
    """Every market's monthly revenue for the year after the latest, and for ``past_years`` earlier years as if not yet known.

    A market's forecast is its mean month of the last year with revenue before the forecast one, times how far that month
    usually lies above or below a market's mean month. Both are learned only from earlier years.
    """
    actual = monthly_revenue_totals(revenue, ["market_id", "year", "month"]).where("revenue IS NOT NULL")
    latest = revenue.agg(F.max("year")).first()[0] or 0
    years = F.sequence(F.greatest(F.col("year") + 1, F.lit(latest + 1 - past_years)), F.lit(latest + 1))
    mean = F.avg("revenue").over(Window.partitionBy("market_id", "year"))
    # A month is known to every forecast year after its own.
    known = actual.withColumn("mean_month", mean).withColumn("forecast", F.explode(years))
    shapes = known.groupBy("forecast", "month").agg((F.sum("revenue") / F.nullif(F.sum("mean_month"), F.lit(0.0))).alias("shape"))
    levels = known.groupBy("market_id", "forecast").agg(F.max_by("mean_month", "year").alias("level"))
    rows = levels.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(shapes, ["forecast", "month"], "left")
    outcome = actual.select("market_id", F.col("year").alias("forecast"), "month", F.col("revenue").alias("actual_revenue"))
    return rows.join(outcome, ["market_id", "forecast", "month"], "left").select(
        "market_id", F.col("forecast").alias("year"), "month", "actual_revenue",
        (F.col("level") * F.coalesce("shape", F.lit(1.0))).alias("predicted_revenue"))


def revenue_forecast_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every market's revenue forecast for the coming year, with the record of the five years before."""
    return forecast_revenue(read_table(spark, source_dir, "monthly_revenue"))
