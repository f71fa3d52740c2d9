"""Customer value: sales over three channels, per-customer features and sales analytics.

Sales lines are the large input (store sales alone is most of the data, and one customer
holds about a tenth of its rows). Every job aggregates lines per customer, or per
channel and month, before joining: partial aggregation collapses hot customers map-side,
so no task receives a hot key's raw rows. Joins then run on customer-sized inputs and
Spark plans them as sort-merge joins unless a side is measurably small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import date_from_day_key
from spendcast.operators.joins import broadcast_if_small
from spendcast.sources.sinks import replace_table
from spendcast.sources.tables import read_table

# Sales channel label -> (table, column prefix, customer column, order column).
SALES_CHANNELS = {
    "store": ("store_sales", "ss", "ss_customer_sk", "ss_ticket_number"),
    "web": ("web_sales", "ws", "ws_bill_customer_sk", "ws_order_number"),
    "catalog": ("catalog_sales", "cs", "cs_bill_customer_sk", "cs_order_number"),
}

LINE_COLUMNS = ["sold_date_sk", "item_sk", "customer_sk", "order_number", "quantity", "sales_price", "net_paid"]

FEATURE_COLUMNS = [
    "customer_sk", "total_sales", "c_current_hdemo_sk", "c_current_addr_sk", "c_customer_id",
    "c_birth_year", "ca_address_sk", "ca_zip", "cd_demo_sk", "cd_gender", "cd_marital_status",
    "cd_credit_rating", "cd_education_status", "cd_dep_count",
]


def channel_lines(spark: SparkSession, source_dir: str, channel: str,
                  columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """One sales table with channel-neutral column names (only ``columns`` are read)."""
    table, prefix, customer_col, order_col = SALES_CHANNELS[channel]
    source = {
        "sold_date_sk": f"{prefix}_sold_date_sk", "item_sk": f"{prefix}_item_sk",
        "customer_sk": customer_col, "order_number": order_col, "quantity": f"{prefix}_quantity",
        "sales_price": f"{prefix}_sales_price", "net_paid": f"{prefix}_net_paid",
    }
    df = read_table(spark, source_dir, table)
    return df.select(F.lit(channel).alias("channel"), *[F.col(source[c]).alias(c) for c in columns])


def sales_lines(spark: SparkSession, source_dir: str, columns: Sequence[str] = LINE_COLUMNS,
                channels: Sequence[str] = ("store", "web", "catalog")) -> DataFrame:
    """All sales lines of the chosen channels, stacked with a channel label (duplicates kept)."""
    parts = [channel_lines(spark, source_dir, ch, columns) for ch in channels]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def line_totals(lines: DataFrame) -> DataFrame:
    """Total sales price per non-null customer key (NULL prices skipped)."""
    return lines.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk").agg(
        F.sum("sales_price").cast("decimal(38,2)").alias("total_sales")
    )


def customer_feature_rows(spark: SparkSession, source_dir: str,
                          channels: Sequence[str] = ("store", "web", "catalog"),
                          lines: DataFrame | None = None,
                          only_customers: DataFrame | None = None) -> DataFrame:
    """Per customer: total sales joined to customer, address and household demographics.

    The demographics row is found through the household key ``c_current_hdemo_sk``.
    ``only_customers`` (a ``customer_sk`` column) limits the customer table to those keys
    first, so refreshing a few customers does not shuffle the whole customer table.
    """
    if lines is None:
        lines = sales_lines(spark, source_dir, ["customer_sk", "sales_price"], channels)
    return with_customer_attributes(spark, source_dir, line_totals(lines), only_customers).select(
        *FEATURE_COLUMNS)


def with_customer_attributes(spark: SparkSession, source_dir: str, totals: DataFrame,
                             only_customers: DataFrame | None = None) -> DataFrame:
    """Per-customer ``totals`` (``customer_sk`` plus any columns) joined to customer, address
    and household demographics; customers failing a link drop out."""
    customer_rows = read_table(spark, source_dir, "customer_dim")
    if only_customers is not None:
        keys = broadcast_if_small(only_customers.select(F.col("customer_sk").alias("c_customer_sk")).distinct())
        customer_rows = customer_rows.join(keys, "c_customer_sk", "left_semi")
    # Rows sharing a customer key are exact copies, so a hash distinct keeps one per customer.
    customers = customer_rows.select(
        "c_customer_sk", "c_current_hdemo_sk", "c_current_addr_sk", "c_customer_id", "c_birth_year"
    ).distinct()
    addresses = read_table(spark, source_dir, "customer_address").select("ca_address_sk", "ca_zip")
    demographics = read_table(spark, source_dir, "customer_demographics").select(
        "cd_demo_sk", "cd_gender", "cd_marital_status", "cd_credit_rating", "cd_education_status",
        "cd_dep_count",
    )
    joined = (
        totals.join(customers, totals.customer_sk == customers.c_customer_sk, "inner")
        .join(addresses, F.col("c_current_addr_sk") == F.col("ca_address_sk"), "inner")
        .join(demographics, F.col("c_current_hdemo_sk") == F.col("cd_demo_sk"), "inner")
    )
    return joined.drop("c_customer_sk")


CUSTOMER_FEATURES_SQL = """
WITH lines AS (
  SELECT ss_customer_sk AS customer_sk, ss_sales_price AS price FROM store_sales
  UNION ALL SELECT ws_bill_customer_sk, ws_sales_price FROM web_sales
  UNION ALL SELECT cs_bill_customer_sk, cs_sales_price FROM catalog_sales),
tot AS (SELECT customer_sk, CAST(SUM(price) AS DECIMAL(38,2)) AS total_sales
        FROM lines WHERE customer_sk IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT c_customer_sk, c_current_hdemo_sk, c_current_addr_sk, c_customer_id, c_birth_year
      FROM customer_dim)
SELECT tot.customer_sk, tot.total_sales, c.c_current_hdemo_sk, c.c_current_addr_sk, c.c_customer_id,
       c.c_birth_year, a.ca_address_sk, a.ca_zip, d.cd_demo_sk, d.cd_gender, d.cd_marital_status,
       d.cd_credit_rating, d.cd_education_status, d.cd_dep_count
FROM tot JOIN c ON tot.customer_sk = c.c_customer_sk
JOIN customer_address a ON a.ca_address_sk = c.c_current_addr_sk
JOIN customer_demographics d ON d.cd_demo_sk = c.c_current_hdemo_sk
"""


def customer_features(spark: SparkSession, source_dir: str, *, table: str = "feature_store") -> DataFrame:
    """Customer feature table (total sales plus attributes), saved as a table."""
    return replace_table(customer_feature_rows(spark, source_dir), table)


def sales_by_customer_and_channel(lines: DataFrame) -> DataFrame:
    """Per customer key: sales per channel, overall total and line count, in one aggregate."""
    price = F.col("sales_price")
    per_channel = [
        F.sum(F.when(F.col("channel") == F.lit(ch), price)).cast("decimal(38,2)").alias(f"{ch}_total")
        for ch in ("store", "web", "catalog")
    ]
    return lines.where(F.col("customer_sk").isNotNull()).groupBy("customer_sk").agg(
        *per_channel,
        F.sum(price).cast("decimal(38,2)").alias("total"),
        F.count(F.lit(1)).alias("lines"),
    )


CUSTOMER_SALES_BY_CHANNEL_SQL = """
WITH lines AS (
  SELECT 'store' AS channel, ss_customer_sk AS customer_sk, ss_sales_price AS price FROM store_sales
  UNION ALL SELECT 'web', ws_bill_customer_sk, ws_sales_price FROM web_sales
  UNION ALL SELECT 'catalog', cs_bill_customer_sk, cs_sales_price FROM catalog_sales)
SELECT customer_sk,
       CAST(SUM(price) FILTER (WHERE channel = 'store') AS DECIMAL(38,2)) AS store_total,
       CAST(SUM(price) FILTER (WHERE channel = 'web') AS DECIMAL(38,2)) AS web_total,
       CAST(SUM(price) FILTER (WHERE channel = 'catalog') AS DECIMAL(38,2)) AS catalog_total,
       CAST(SUM(price) AS DECIMAL(38,2)) AS total, COUNT(*) AS lines
FROM lines WHERE customer_sk IS NOT NULL GROUP BY 1
"""


def customer_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer key, total sales in each sales channel and overall."""
    lines = sales_lines(spark, source_dir, ["customer_sk", "sales_price"])
    out = sales_by_customer_and_channel(lines)
    return out.select("customer_sk", "store_total", "web_total", "catalog_total", "total", "lines")


ALL_CHANNEL_SALES_SQL = """
SELECT 'store' AS channel, ss_sold_date_sk AS sold_date_sk, ss_item_sk AS item_sk, ss_customer_sk AS customer_sk,
       ss_ticket_number AS order_number, ss_quantity AS quantity, ss_sales_price AS sales_price,
       ss_net_paid AS net_paid FROM store_sales
UNION ALL SELECT 'web', ws_sold_date_sk, ws_item_sk, ws_bill_customer_sk, ws_order_number, ws_quantity,
       ws_sales_price, ws_net_paid FROM web_sales
UNION ALL SELECT 'catalog', cs_sold_date_sk, cs_item_sk, cs_bill_customer_sk, cs_order_number, cs_quantity,
       cs_sales_price, cs_net_paid FROM catalog_sales
"""


def all_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sales lines of the three channels in one table with a channel label."""
    return sales_lines(spark, source_dir)


def orphan_sales(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per channel: all lines, and lines and sales with a NULL or unknown customer key.

    Lines are first reduced to one row per (channel, customer key), so the join with the
    customer keys is customer-sized whatever the skew of the sales.
    """
    per_key = lines.groupBy("channel", "customer_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales_price").alias("s")
    )
    known = customers.select(F.col("c_customer_sk").alias("known_sk")).distinct()
    joined = per_key.join(known, per_key.customer_sk == known.known_sk, "left")
    is_null = F.col("customer_sk").isNull()
    unknown = F.col("customer_sk").isNotNull() & F.col("known_sk").isNull()
    report = joined.groupBy("channel").agg(
        F.sum("n").alias("total_lines"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("bigint").alias("null_customer_lines"),
        F.coalesce(F.sum(F.when(is_null, F.col("s"))), F.lit(0)).cast("decimal(38,2)").alias("null_customer_sales"),
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_customer_lines"),
        F.coalesce(F.sum(F.when(unknown, F.col("s"))), F.lit(0)).cast("decimal(38,2)").alias("unknown_customer_sales"),
    )
    labels = lines.sparkSession.createDataFrame([(c,) for c in SALES_CHANNELS], "channel string")
    out = labels.join(report, "channel", "left")
    return out.select(
        "channel",
        F.coalesce("total_lines", F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce("null_customer_lines", F.lit(0)).cast("bigint").alias("null_customer_lines"),
        F.coalesce("null_customer_sales", F.lit(0)).cast("decimal(38,2)").alias("null_customer_sales"),
        F.coalesce("unknown_customer_lines", F.lit(0)).cast("bigint").alias("unknown_customer_lines"),
        F.coalesce("unknown_customer_sales", F.lit(0)).cast("decimal(38,2)").alias("unknown_customer_sales"),
    )


ORPHAN_SALES_REPORT_SQL = """
WITH lines AS (
  SELECT 'store' AS channel, ss_customer_sk AS customer_sk, ss_sales_price AS price FROM store_sales
  UNION ALL SELECT 'web', ws_bill_customer_sk, ws_sales_price FROM web_sales
  UNION ALL SELECT 'catalog', cs_bill_customer_sk, cs_sales_price FROM catalog_sales),
known AS (SELECT DISTINCT c_customer_sk FROM customer_dim),
tagged AS (
  SELECT l.channel, l.customer_sk, l.price, k.c_customer_sk AS known_sk
  FROM lines l LEFT JOIN known k ON l.customer_sk = k.c_customer_sk)
SELECT channel, COUNT(*) AS total_lines,
       COUNT(*) FILTER (WHERE customer_sk IS NULL) AS null_customer_lines,
       CAST(COALESCE(SUM(price) FILTER (WHERE customer_sk IS NULL), 0) AS DECIMAL(38,2)) AS null_customer_sales,
       COUNT(*) FILTER (WHERE customer_sk IS NOT NULL AND known_sk IS NULL) AS unknown_customer_lines,
       CAST(COALESCE(SUM(price) FILTER (WHERE customer_sk IS NOT NULL AND known_sk IS NULL), 0)
            AS DECIMAL(38,2)) AS unknown_customer_sales
FROM tagged GROUP BY 1
"""


def orphan_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales channel, lines and sales with a missing or unknown customer."""
    lines = sales_lines(spark, source_dir, ["customer_sk", "sales_price"])
    return orphan_sales(lines, read_table(spark, source_dir, "customer_dim"))


def top_customers(lines: DataFrame, k: int) -> DataFrame:
    """The k customer keys with the largest total sales; rank 1..k, ties by key.

    ``orderBy().limit(k)`` plans as a top-k (each task keeps k rows), so no global sort of
    the customers happens; the rank is then numbered over those k rows only.
    """
    totals = line_totals(lines).where(F.col("total_sales").isNotNull())
    order = [F.col("total_sales").desc(), F.col("customer_sk").asc()]
    best = totals.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "customer_sk", "total_sales")


TOP_100_CUSTOMERS_BY_SALES_SQL = """
WITH lines AS (
  SELECT ss_customer_sk AS customer_sk, ss_sales_price AS price FROM store_sales
  UNION ALL SELECT ws_bill_customer_sk, ws_sales_price FROM web_sales
  UNION ALL SELECT cs_bill_customer_sk, cs_sales_price FROM catalog_sales),
tot AS (SELECT customer_sk, CAST(SUM(price) AS DECIMAL(38,2)) AS total_sales
        FROM lines WHERE customer_sk IS NOT NULL GROUP BY 1 HAVING SUM(price) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, customer_sk) AS INTEGER) AS rank,
       customer_sk, total_sales
FROM tot ORDER BY total_sales DESC, customer_sk LIMIT 100
"""


def top_customers_by_sales(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the largest total sales over all channels."""
    return top_customers(sales_lines(spark, source_dir, ["customer_sk", "sales_price"]), k)


def segment_sales(features: DataFrame, keys: Sequence[str], *, with_average: bool) -> DataFrame:
    """Customers and sales per group of feature rows."""
    aggs = [F.count(F.lit(1)).alias("customers"),
            F.sum("total_sales").cast("decimal(38,2)").alias("total_sales")]
    if with_average:
        aggs.append(F.avg("total_sales").cast("double").alias("avg_sales"))
    return features.groupBy(*keys).agg(*aggs)


_FEATURES_CTE = "WITH features AS (" + CUSTOMER_FEATURES_SQL.strip() + ")\n"

SALES_BY_DEMOGRAPHIC_SEGMENT_SQL = _FEATURES_CTE + """
SELECT cd_gender, cd_marital_status, cd_credit_rating, cd_education_status, COUNT(*) AS customers,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales, CAST(AVG(total_sales) AS DOUBLE) AS avg_sales
FROM features GROUP BY 1, 2, 3, 4
"""


def feature_input(spark: SparkSession, source_dir: str, features: DataFrame | None) -> DataFrame:
    """The given feature table (for example the saved ``feature_store``), or one built from the sources."""
    return features if features is not None else customer_feature_rows(spark, source_dir)


def sales_by_demographic_segment(spark: SparkSession, source_dir: str, *,
                                 features: DataFrame | None = None) -> DataFrame:
    """Customers and sales per demographic segment of the customer feature table."""
    keys = ["cd_gender", "cd_marital_status", "cd_credit_rating", "cd_education_status"]
    return segment_sales(feature_input(spark, source_dir, features), keys, with_average=True)


SALES_BY_ZIP_SQL = _FEATURES_CTE + """
SELECT ca_zip, COUNT(*) AS customers, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_sales
FROM features GROUP BY 1
"""


def sales_by_zip(spark: SparkSession, source_dir: str, *, features: DataFrame | None = None) -> DataFrame:
    """Customers and sales per postal code (as stored) of the customer feature table."""
    return segment_sales(feature_input(spark, source_dir, features), ["ca_zip"], with_average=False)


def _dated_lines(spark: SparkSession, source_dir: str, columns: Sequence[str]) -> DataFrame:
    lines = sales_lines(spark, source_dir, ["sold_date_sk", *columns]).where(F.col("sold_date_sk").isNotNull())
    day = date_from_day_key(F.col("sold_date_sk"))
    return lines.withColumns({"year": F.year(day), "month": F.month(day)})


MONTHLY_SALES_BY_CHANNEL_SQL = """
WITH lines AS (
  SELECT 'store' AS channel, ss_sold_date_sk AS d, ss_customer_sk AS customer_sk, ss_sales_price AS price,
         ss_net_paid AS net FROM store_sales
  UNION ALL SELECT 'web', ws_sold_date_sk, ws_bill_customer_sk, ws_sales_price, ws_net_paid FROM web_sales
  UNION ALL SELECT 'catalog', cs_sold_date_sk, cs_bill_customer_sk, cs_sales_price, cs_net_paid FROM catalog_sales),
dated AS (SELECT *, DATE '1970-01-01' + CAST(d - 2440588 AS INTEGER) AS day FROM lines WHERE d IS NOT NULL)
SELECT channel, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, COUNT(*) AS lines,
       CAST(SUM(price) AS DECIMAL(38,2)) AS sales, CAST(SUM(net) AS DECIMAL(38,2)) AS net_paid,
       COUNT(DISTINCT customer_sk) AS customers
FROM dated GROUP BY 1, 2, 3
"""


def monthly_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales, net paid and distinct customers per sales channel and month."""
    lines = _dated_lines(spark, source_dir, ["customer_sk", "sales_price", "net_paid"])
    return lines.groupBy("channel", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_price").cast("decimal(38,2)").alias("sales"),
        F.sum("net_paid").cast("decimal(38,2)").alias("net_paid"),
        F.count_distinct("customer_sk").alias("customers"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str,
                                       relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per channel and month.

    Sketches merge map-side, so the cost does not depend on how many customers a month has.
    """
    lines = _dated_lines(spark, source_dir, ["customer_sk"])
    return lines.groupBy("channel", "year", "month").agg(
        F.approx_count_distinct("customer_sk", relative_sd).cast("double").alias("approx_customers")
    )


def value_deciles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Decile boundaries of total sales (rank error at most 1/accuracy of the rows)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    values = features.where(F.col("total_sales").isNotNull()).select(
        F.col("total_sales").cast("double").alias("v")
    )
    bounds = values.agg(F.percentile_approx("v", qs, accuracy).alias("b"))
    pairs = bounds.select(F.posexplode("b").alias("i", "total_sales"))
    return pairs.select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("total_sales").cast("double"),
    )


def customer_value_deciles(spark: SparkSession, source_dir: str, *,
                           features: DataFrame | None = None) -> DataFrame:
    """Approximate decile boundaries of total sales per customer."""
    return value_deciles(feature_input(spark, source_dir, features))
