"""Data-quality profiles of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.profile import profile
from spendcast.sources.tables import read_table


def table_profile(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Profile of one source table, one row per column in table order."""
    return profile(read_table(spark, source_dir, table))


def campaign_spend_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality profile of the campaign spend table."""
    return table_profile(spark, source_dir, "campaign_spend")


def store_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality profile of the store sales table (the largest sales table)."""
    return table_profile(spark, source_dir, "store_sales")
