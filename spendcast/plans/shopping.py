"""How customers buy: groups of similar customers, and items that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.clusters import group_around_means, nearest_centre, standard_scores
from spendcast.operators.joins import broadcast_if_small
from spendcast.plans.customer_value import sales_lines
from spendcast.sources.tables import ensure_rdd_checkpoint_dir

_COMPARED = ["_recency", "_orders", "_paid"]


def buying_habits(lines: DataFrame) -> DataFrame:
    """Per customer: days since the last sale (counted to the latest of all), number of orders, and amount paid.

    Lines are summed per order first, which spreads a customer with very many lines over all tasks.
    """
    known = lines.where("customer_sk IS NOT NULL AND sold_date_sk IS NOT NULL")
    orders = known.groupBy("customer_sk", "channel", "order_number").agg(F.max("sold_date_sk").alias("last"), F.sum("net_paid").alias("paid"))
    customers = orders.groupBy("customer_sk").agg(F.max("last").alias("last"), F.count("order_number").alias("orders"),
                                                  F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("paid"))
    latest = known.agg(F.max("sold_date_sk")).first()[0] or 0
    return customers.select("customer_sk", (F.lit(latest) - F.col("last")).cast("int").alias("recency_days"), "orders", "paid")


def segment_customers(customers: DataFrame, k: int) -> DataFrame:
    """``customers`` with ``segment``: 1 to ``k`` by descending mean amount paid.

    Recency, orders and amount are compared on a log scale in units of their deviations.
    """
    logs = {f"_{c}": F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
            for c, name in (("recency", "recency_days"), ("orders", "orders"), ("paid", "paid"))}
    scaled = standard_scores(customers.withColumns(logs), _COMPARED).checkpoint()
    centres = group_around_means(scaled, _COMPARED, k)
    if not centres:
        return customers.withColumn("segment", F.lit(0))
    grouped = scaled.withColumn("_group", nearest_centre(_COMPARED, centres)["centre"])
    order = [r[0] for r in grouped.groupBy("_group").agg(F.avg("paid").alias("mean")).orderBy(F.desc("mean"), "_group").collect()]
    return grouped.select(*customers.columns, F.array_position(F.lit(order), F.col("_group")).cast("int").alias("segment"))


def customer_segments(spark: SparkSession, source_dir: str, *, k: int = 4) -> DataFrame:
    """All customers in ``k`` segments of similar buying behaviour, for campaigns that address each differently."""
    ensure_rdd_checkpoint_dir(spark)
    return segment_customers(buying_habits(sales_lines(spark, source_dir, ["customer_sk", "sold_date_sk", "order_number", "net_paid"])), k)


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT 's' AS channel, ss_ticket_number AS basket, ss_item_sk AS item FROM store_sales
  UNION ALL SELECT DISTINCT 'w', ws_order_number, ws_item_sk FROM web_sales
  UNION ALL SELECT DISTINCT 'c', cs_order_number, cs_item_sk FROM catalog_sales),
items AS (SELECT item, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS baskets_together
  FROM baskets a JOIN baskets b ON a.channel = b.channel AND a.basket = b.basket AND a.item < b.item
  GROUP BY ALL HAVING COUNT(*) >= 10)
SELECT item_a, item_b, baskets_together, x.n AS baskets_a, y.n AS baskets_b,
       CAST(baskets_together AS DOUBLE) * (SELECT COUNT(DISTINCT (channel, basket)) FROM baskets) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN items x ON x.item = item_a JOIN items y ON y.item = item_b
"""


def pairs_in_baskets(lines: DataFrame, *, min_baskets: int = 10) -> DataFrame:
    """Pairs of items that share at least ``min_baskets`` baskets, and how far that exceeds chance (``lift``).

    A basket is one order of one channel. Items with fewer lines can't reach the limit, so they are blanked before the
    lines are gathered into one row per basket; a basket left without items still counts. Pairs are then made within each
    row, so lines are shuffled by basket once. The item list is broadcast only while it is measured to be small.
    """
    often = (lines.groupBy("item_sk").agg(F.count("*").alias("lines")).where(F.col("lines") >= min_baskets)
             .select("item_sk", F.col("item_sk").alias("item")).checkpoint())
    baskets = (lines.join(broadcast_if_small(often), "item_sk", "left").groupBy("channel", "order_number")
               .agg(F.collect_set("item").alias("items")).checkpoint())
    total = F.lit(float(baskets.count()))
    items = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    pairs = (baskets.where("channel IS NOT NULL AND order_number IS NOT NULL").select("items", F.explode("items").alias("item_a"))
             .select("item_a", F.explode("items").alias("item_b")).where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count("*").alias("baskets_together")).where(F.col("baskets_together") >= min_baskets))
    for side in "ab":
        pairs = pairs.join(items.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}")), f"item_{side}")
    lift = F.col("baskets_together") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("item_a", "item_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items that customers often buy together in a channel, for cross-selling."""
    ensure_rdd_checkpoint_dir(spark)
    return pairs_in_baskets(sales_lines(spark, source_dir, ["order_number", "item_sk"]))
