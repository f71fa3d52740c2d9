"""Saved versions of a keyed table, and what changed between the last two.

A version is written in buckets of keys together with a small table of the buckets' fingerprints. Two
versions are compared by fingerprints first, and only buckets that differ are read, so a table of which
little changed costs little to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.updates import table_changes
from spendcast.sources.tables import list_subfolders, path_exists, table_location


def _root(spark: SparkSession, table: str, buckets: int) -> str:
    # Versions of different bucket counts can't be compared bucket by bucket, so they are kept apart.
    return f"{table_location(spark, table)}_versions/{buckets}"


def saved_versions(spark: SparkSession, table: str, *, buckets: int = 64) -> list[int]:
    """Numbers of the complete versions of ``table``, oldest first. Fingerprints are written last."""
    root = _root(spark, table, buckets)
    found = (int(n.removeprefix("v")) for n in list_subfolders(spark, root))
    return sorted(n for n in found if path_exists(spark, f"{root}/v{n}/fingerprints/_SUCCESS"))


def save_version(df: DataFrame, table: str, key: str, *, buckets: int = 64) -> int:
    """Write ``df`` as the next version of ``table`` and return its number; a version left half-written is written anew."""
    spark = df.sparkSession
    root = _root(spark, table, buckets)
    number = max(saved_versions(spark, table, buckets=buckets), default=0) + 1
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    df.withColumn("_bucket", bucket).repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{root}/v{number}/rows")
    rows = spark.read.schema(df.schema).parquet(f"{root}/v{number}/rows").withColumn("_bucket", bucket)
    # The hash skips nulls, so which columns are null is hashed as well.
    mark = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    (rows.groupBy("_bucket").agg(F.count("*").alias("rows"), F.sum(mark.cast("decimal(38,0)")).alias("total"), F.bit_xor(mark).alias("mixed"))
     .write.mode("overwrite").parquet(f"{root}/v{number}/fingerprints"))
    return number


def last_changes(spark: SparkSession, table: str, key: str, *, buckets: int = 64) -> DataFrame:
    """Rows inserted, deleted and updated from the last but one version of ``table`` to the last.

    See ``operators.updates.table_changes`` for the columns. Of a first version, every row is an insert.
    """
    versions = saved_versions(spark, table, buckets=buckets)
    if not versions:
        raise ValueError(f"no version of {table} has been saved")
    root = _root(spark, table, buckets)
    after = spark.read.parquet(f"{root}/v{versions[-1]}/rows")
    if len(versions) < 2:
        return table_changes(after.limit(0).drop("_bucket"), after.drop("_bucket"), key)
    old, new = (spark.read.parquet(f"{root}/v{n}/fingerprints").withColumn("version", F.lit(n)) for n in versions[-2:])
    changed = [r[0] for r in old.unionByName(new).groupBy("_bucket").agg(
        F.count("*").alias("versions"), F.count_distinct("rows", "total", "mixed").alias("marks")).where("versions < 2 OR marks > 1").collect()]
    before = spark.read.parquet(f"{root}/v{versions[-2]}/rows")
    return table_changes(*[v.where(F.col("_bucket").isin(changed)).drop("_bucket") for v in (before, after)], key)
