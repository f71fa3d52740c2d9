"""Seeded perturbation of spend and revenue, and change capture of the customer feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.updates import scale_by_random_percent
from spendcast.plans.customer_value import (
    CUSTOMER_FEATURES_SQL,
    FEATURE_COLUMNS,
    customer_feature_rows,
    sales_lines,
    with_customer_attributes,
)
from spendcast.sources.sinks import replace_table
from spendcast.sources.tables import read_table, source_tag
from spendcast.sources.versions import last_changes, save_version

# Whole-percent change ranges (inclusive) per revenue channel.
CHANNEL_PERCENT_RANGES = {
    "video": (-20, -5),
    "search_engine": (0, 10),
    "social_media": (-50, -35),
    "email": (-10, 10),
}

# Whole-percent change ranges (inclusive) per calendar year.
YEAR_PERCENT_RANGES = {
    2012: (-30, -20), 2013: (-25, -15), 2014: (-20, -10), 2015: (-15, -5), 2016: (-10, 0),
    2017: (-15, -5), 2018: (-20, -5), 2019: (-10, 5), 2020: (-15, 5), 2021: (-5, 5), 2022: (0, 10),
}


def with_row_id(df: DataFrame) -> tuple[DataFrame, Column]:
    """The rows of ``df`` plus an identity made of a row's values and its number among equal rows.

    It does not depend on files or partitions, so seeded draws keyed by it are repeatable, and
    repeated rows still draw independently. Equal rows are counted and numbered from the count.
    """
    cols = df.columns
    numbered = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_equal")).withColumn(
        "_number", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_equal"))))
    identity = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols], "_number").cast("string")
    return numbered.select(*cols, identity.alias("_row_id")), F.col("_row_id")


def perturb_costs(df: DataFrame, row_id: Column, seed: int) -> DataFrame:
    """Cost scaled by a channel percent, then by a year percent; each pass skips unlisted keys."""
    c1 = scale_by_random_percent(F.col("total_cost"), F.col("channel"), CHANNEL_PERCENT_RANGES, seed,
                                 "channel", row_id, integral=True)
    c2 = scale_by_random_percent(c1, F.year("date"), YEAR_PERCENT_RANGES, seed, "year", row_id, integral=True)
    return df.withColumn("total_cost", c2.cast("bigint"))


def perturb_campaign_costs(spark: SparkSession, source_dir: str, *, seed: int = 1234,
                           table: str = "campaign_spend_perturbed") -> DataFrame:
    """Campaign spend with randomly scaled costs, written as a new table (the input is untouched)."""
    df, row_id = with_row_id(read_table(spark, source_dir, "campaign_spend"))
    out = perturb_costs(df, row_id, seed).drop("_row_id")
    return replace_table(out, table)


def perturb_revenue_rows(df: DataFrame, row_id: Column, seed: int) -> DataFrame:
    revenue = scale_by_random_percent(F.col("revenue"), F.col("year"), YEAR_PERCENT_RANGES, seed, "year",
                                      row_id, integral=False)
    return df.withColumn("revenue", revenue.cast("double"))


def perturb_revenue(spark: SparkSession, source_dir: str, *, seed: int = 1234,
                    table: str = "monthly_revenue_perturbed") -> DataFrame:
    """Monthly revenue scaled by a random whole percent of its year's range, as a new table."""
    df, row_id = with_row_id(read_table(spark, source_dir, "monthly_revenue"))
    return replace_table(perturb_revenue_rows(df, row_id, seed).drop("_row_id"), table)


def feature_store_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of the customer feature table when catalog sales arrive on top of store and web.

    Both snapshots share every attribute but ``total_sales``, so one aggregate gives each
    customer's total without and with catalog sales, one set of joins attaches the
    attributes, and the change rows follow row by row: no second pass over the sales and no
    outer join of the two snapshots. (``operators.updates.table_changes`` compares arbitrary
    snapshots.)
    """
    lines = sales_lines(spark, source_dir, ["customer_sk", "sales_price"]).where(F.col("customer_sk").isNotNull())
    earlier = F.col("channel") != F.lit("catalog")
    totals = lines.groupBy("customer_sk").agg(
        F.sum("sales_price").cast("decimal(38,2)").alias("total_after"),
        F.sum(F.when(earlier, F.col("sales_price"))).cast("decimal(38,2)").alias("total_before"),
        F.count_if(earlier).alias("lines_before"),
    )
    feats = with_customer_attributes(spark, source_dir, totals)
    had = F.col("lines_before") > 0
    changed = feats.where(~had | ~F.col("total_before").eqNullSafe(F.col("total_after")))
    delete_row = F.struct(F.lit("DELETE").alias("action"), F.col("total_before").alias("total_sales"),
                          F.lit(True).alias("is_update"))
    insert_row = F.struct(F.lit("INSERT").alias("action"), F.col("total_after").alias("total_sales"),
                          had.alias("is_update"))
    versions = F.when(had, F.array(delete_row, insert_row)).otherwise(F.array(insert_row))
    exploded = changed.select("*", F.explode(versions).alias("v"))
    return exploded.select(
        *[F.col("v.total_sales").alias(c) if c == "total_sales" else F.col(c) for c in FEATURE_COLUMNS],
        F.col("v.action").alias("action"), F.col("v.is_update").alias("is_update"),
        F.col("customer_sk").alias("row_id"),
    )


def refresh_feature_store(spark: SparkSession, source_dir: str, *, table: str = "feature_store") -> DataFrame:
    """Save the customer feature table as a new version and return what changed since the version before.

    The first refresh of a source returns every row as an insert, a refresh without new data returns none.
    """
    table = f"{table}_{source_tag(source_dir)}"
    save_version(customer_feature_rows(spark, source_dir), table, "customer_sk")
    return last_changes(spark, table, "customer_sk")


_BEFORE_SQL = CUSTOMER_FEATURES_SQL.replace(
    "\n  UNION ALL SELECT cs_bill_customer_sk, cs_sales_price FROM catalog_sales", "")
_DIFFERS = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in FEATURE_COLUMNS)

FEATURE_STORE_CHANGES_SQL = f"""
WITH b AS ({_BEFORE_SQL.strip()}),
a AS ({CUSTOMER_FEATURES_SQL.strip()}),
j AS (SELECT {", ".join(f"b.{c} AS b_{c}" for c in FEATURE_COLUMNS)},
             {", ".join(f"a.{c} AS a_{c}" for c in FEATURE_COLUMNS)},
             b.customer_sk IS NOT NULL AND a.customer_sk IS NOT NULL AS both_sides,
             ({_DIFFERS}) AS differs
      FROM b FULL OUTER JOIN a ON b.customer_sk = a.customer_sk)
SELECT {", ".join(f"b_{c} AS {c}" for c in FEATURE_COLUMNS)}, 'DELETE' AS action, both_sides AS is_update,
       b_customer_sk AS row_id
FROM j WHERE b_customer_sk IS NOT NULL AND (a_customer_sk IS NULL OR differs)
UNION ALL
SELECT {", ".join(f"a_{c} AS {c}" for c in FEATURE_COLUMNS)}, 'INSERT', both_sides, a_customer_sk
FROM j WHERE a_customer_sk IS NOT NULL AND (b_customer_sk IS NULL OR differs)
"""
