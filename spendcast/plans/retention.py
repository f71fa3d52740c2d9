"""How customers keep buying: lifetime value by cohort, and a forecast of the coming year.

Sales lines are summed per customer and month, or per order, before anything else, so a customer
with very many lines is a few rows when customers are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import date_from_day_key
from spendcast.operators import linear
from spendcast.plans.customer_value import sales_lines
from spendcast.sources.tables import ensure_rdd_checkpoint_dir, model_path


def _known_sales(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    """Sales lines of all channels with a customer and a date."""
    lines = sales_lines(spark, source_dir, ["customer_sk", "sold_date_sk", "net_paid", *columns])
    return lines.where("customer_sk IS NOT NULL AND sold_date_sk IS NOT NULL").withColumn(
        "day", date_from_day_key(F.col("sold_date_sk")))


def cohort_value_rows(sales: DataFrame) -> DataFrame:
    """Activity and value of each first-purchase month, from ``sales(customer_sk, day, net_paid)``."""
    months = sales.groupBy("customer_sk", F.trunc("day", "month").alias("month")).agg(F.sum("net_paid").alias("paid"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_sk")))
    since = (F.months_between("month", "cohort_month")).cast("int")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("net_paid"))
    # Every customer of a cohort buys in its first month, so that month's count is the cohort's size.
    so_far = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    size = F.first("active_customers").over(so_far)
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "net_paid",
                          (F.sum("net_paid").over(so_far).cast("double") / size).alias("value_per_customer"))


COHORT_LIFETIME_VALUE_SQL = """
WITH lines AS (
  SELECT ss_customer_sk AS c, ss_sold_date_sk AS d, ss_net_paid AS paid FROM store_sales
  UNION ALL SELECT ws_bill_customer_sk, ws_sold_date_sk, ws_net_paid FROM web_sales
  UNION ALL SELECT cs_bill_customer_sk, cs_sold_date_sk, cs_net_paid FROM catalog_sales),
dated AS (SELECT c, CAST(date_trunc('month', DATE '1970-01-01' + CAST(d - 2440588 AS INTEGER)) AS DATE) AS month, paid
          FROM lines WHERE c IS NOT NULL AND d IS NOT NULL),
firsts AS (SELECT c, MIN(month) AS cohort_month FROM dated GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1),
active AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
         COUNT(DISTINCT c) AS active_customers, CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS net_paid
  FROM dated JOIN firsts USING (c) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_size, active_customers, net_paid,
       CAST(SUM(net_paid) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DOUBLE) / cohort_size AS value_per_customer
FROM active JOIN sizes USING (cohort_month)
"""


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month keep buying, and what each has brought in so far."""
    return cohort_value_rows(_known_sales(spark, source_dir, []))


HISTORY_FEATURES = ["recency_days", "orders", "past_paid", "recent_paid"]


def purchase_history(sales: DataFrame, cutoff: str) -> DataFrame:
    """Per customer, the history before ``cutoff`` and before the day one year earlier, in one pass.

    ``now`` and ``earlier`` are structs of the history features and ``actual_paid``, the amount paid in
    the year that follows; a struct is null without an order before its day.
    """
    day = F.col("day")
    years = {shift: F.add_months(F.lit(cutoff).cast("date"), 12 * shift) for shift in (-2, -1, 0, 1)}

    def paid(low: Column | None, high: Column) -> Column:
        inside = day < high if low is None else (day >= low) & (day < high)
        return F.sum(F.when(inside, F.col("net_paid")))

    periods = {"oldest": (None, years[-2]), "older": (years[-2], years[-1]), "recent": (years[-1], years[0]),
               "coming": (years[0], years[1])}
    orders = sales.groupBy("customer_sk", "channel", "order_number").agg(
        *[paid(*bounds).alias(name) for name, bounds in periods.items()],
        *[F.max(F.when(day < years[shift], day)).alias(name) for name, shift in (("last_earlier", -1), ("last_now", 0))])
    amounts = {name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)") for name in periods}
    customers = orders.groupBy("customer_sk").agg(
        *[amount.alias(name) for name, amount in amounts.items()],
        *[F.max(f"last_{name}").alias(f"last_{name}") for name in ("earlier", "now")],
        *[F.count(F.when(F.col(f"last_{name}").isNotNull(), F.col("order_number"))).alias(f"orders_{name}")
          for name in ("earlier", "now")])

    def history(name: str, until: Column, before: list[str], following: str) -> Column:
        past = sum((F.col(c) for c in before[1:]), F.col(before[0])).cast("decimal(38,2)")
        return F.when(F.col(f"last_{name}").isNotNull(), F.struct(
            F.date_diff(until, F.col(f"last_{name}")).alias("recency_days"), F.col(f"orders_{name}").alias("orders"),
            past.alias("past_paid"), F.col(before[-1]).alias("recent_paid"), F.col(following).alias("actual_paid")))

    return customers.select("customer_sk", history("earlier", years[-1], ["oldest", "older"], "recent").alias("earlier"),
                            history("now", years[0], ["oldest", "older", "recent"], "coming").alias("now"))


def customer_value_forecast(spark: SparkSession, source_dir: str, *, cutoff: str = "2002-01-01",
                            path: str | None = None) -> DataFrame:
    """What each customer is expected to pay in the year from ``cutoff``, beside what they then paid.

    The model is least squares on the same history one year earlier, whose following year ends at the
    cutoff, so no later sale is learnt from. The fitted model is saved.
    """
    ensure_rdd_checkpoint_dir(spark)
    history = purchase_history(_known_sales(spark, source_dir, ["order_number"]), cutoff).checkpoint()
    stats = linear.design_stats(history.where("earlier IS NOT NULL").select("earlier.*"), HISTORY_FEATURES, "actual_paid", None)
    model = linear.LinearModel.from_fit(linear.fit(stats, stats.groups())).pipeline("predicted_paid")
    model.write().overwrite().save(path or model_path(spark, "customer_value_forecast", source_dir))
    return model.transform(history.where("now IS NOT NULL").select("customer_sk", "now.*")).select(
        "customer_sk", "recency_days", "orders", "past_paid", "actual_paid", "predicted_paid")
