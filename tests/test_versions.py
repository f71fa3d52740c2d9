"""Saved versions of a table and the changes between them."""

import re
import uuid

from pyspark.sql import functions as F

from spendcast.plans.adjustments import refresh_feature_store
from spendcast.sources.versions import last_changes, save_version


def test_changes_between_versions_read_changed_buckets_only(spark):
    table = f"kept_{uuid.uuid4().hex}"
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("x"), F.when(F.col("id") % 3 > 0, "a").alias("name"))
    save_version(rows, table, "id")
    assert last_changes(spark, table, "id").groupBy("action").count().collect() == [("INSERT", 5000)]
    following = (rows.where("id <> 17").withColumn("name", F.when(F.col("id") == 30, "b").when(F.col("id") != 31, F.col("name")))
                 .unionByName(spark.createDataFrame([(9000, None, None)], rows.schema)))
    save_version(following, table, "id")
    changes = last_changes(spark, table, "id")
    assert sorted((r.row_id, r.action, r.is_update, r.name) for r in changes.collect()) == [
        (17, "DELETE", False, "a"), (30, "DELETE", True, None), (30, "INSERT", True, "b"), (31, "DELETE", True, "a"),
        (31, "INSERT", True, None), (9000, "INSERT", False, None)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[_bucket#\d+ IN \([\d,]+\)", plan)
    save_version(following.repartition(3), table, "id")
    assert last_changes(spark, table, "id").isEmpty()


def test_refreshed_feature_store_reports_changes_once(spark, sf0001):
    table = f"features_{uuid.uuid4().hex}"
    first = refresh_feature_store(spark, sf0001, table=table)
    assert first.where("action = 'INSERT' AND NOT is_update").count() == first.count() > 0
    assert refresh_feature_store(spark, sf0001, table=table).isEmpty()
