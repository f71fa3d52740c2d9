"""Repeatable ranking and splits driven by a per-row hash, exact without a global sort.

A row's place is its ``(h, tie columns)`` order, ``h`` being a 32-bit hash. Rows are put in
``2^bits`` buckets by the top bits of ``h``; the bucket counts (at most ``2^bits`` rows, a
proven bound) give each bucket's rank offset, and only rows inside one bucket are ever
ordered together. The result does not depend on partitioning or input order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.sources.tables import ensure_rdd_checkpoint_dir

BUCKET_BITS = 16


def _bucket(h: Column, bits: int) -> Column:
    return F.shiftright(h, 32 - bits).cast("int")


def _bucket_counts(df: DataFrame, h: Column, bits: int) -> list[tuple[int, int]]:
    rows = df.groupBy(_bucket(h, bits).alias("b")).count().collect()
    return sorted((r["b"], r["count"]) for r in rows)


def hash_rank(df: DataFrame, h: Column, ties: Sequence[str], *, rank_col: str = "rank",
              bits: int = BUCKET_BITS) -> DataFrame:
    """Add the 0-based position of each row in ``(h, ties)`` order."""
    counts = _bucket_counts(df, h, bits)
    offsets, running = [], 0
    for b, n in counts:
        offsets.append((b, running))
        running += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "b int, offset long")
    within = Window.partitionBy("_b").orderBy(h, *[F.col(c) for c in ties])
    with_bucket = df.withColumn("_b", _bucket(h, bits))
    joined = with_bucket.join(F.broadcast(offset_df), with_bucket["_b"] == offset_df["b"], "left")
    ranked = joined.withColumn(rank_col, F.col("offset") + F.row_number().over(within) - 1)
    return ranked.drop("_b", "b", "offset")


def exact_share_split(df: DataFrame, h: Column, ties: Sequence[str], share: float | str, *,
                      split_col: str = "split", bits: int = BUCKET_BITS) -> DataFrame:
    """Label the ``ceil(share * n)`` rows with the smallest ``(h, ties)`` 'test', the rest 'train'.

    Only the bucket holding the cut is ordered; buckets below it are all test and buckets
    above it all train.
    """
    counts = _bucket_counts(df, h, bits)
    n = sum(c for _, c in counts)
    k = math.ceil(Fraction(str(share)) * n)
    cut_bucket, before = None, 0
    for b, c in counts:
        if before + c >= k:
            cut_bucket = b
            break
        before += c
    bucket = _bucket(h, bits)
    if k == 0 or cut_bucket is None:
        label = F.lit("test") if k >= n and n > 0 else F.lit("train")
        return df.withColumn(split_col, label)
    within = Window.partitionBy("_b").orderBy(h, *[F.col(c) for c in ties])
    staged = df.withColumn("_b", bucket)
    edge = staged.where(F.col("_b") == cut_bucket).withColumn(
        split_col, F.when(F.row_number().over(within) <= k - before, "test").otherwise("train")
    )
    rest = staged.where(F.col("_b") != cut_bucket).withColumn(
        split_col, F.when(F.col("_b") < cut_bucket, "test").otherwise("train")
    )
    return edge.unionByName(rest).drop("_b")


def balanced_folds(df: DataFrame, h: Column, ties: Sequence[str], k: int, *,
                   fold_col: str = "fold") -> DataFrame:
    """Assign folds 1..k whose sizes differ by at most one, in hash order."""
    ranked = hash_rank(df, h, ties, rank_col="_rank")
    return ranked.withColumn(fold_col, (F.pmod(F.col("_rank"), F.lit(k)) + 1).cast("int")).drop("_rank")


def sorted_positions(df: DataFrame, group: str, order: str, *, position_col: str = "position") -> DataFrame:
    """Add each row's 0-based position within its ``group`` in ``order`` (rows distinct on both).

    A range-partitioned sort spreads the rows over tasks; the sorted partitions are
    checkpointed so their boundaries stay fixed, each partition numbers its own rows, and the
    per-partition counts (one row per partition) give the offsets. No group is gathered into
    one task, however many values it has.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(F.col(group), F.col(order)).withColumn("_pid", F.spark_partition_id())
    ordered = ordered.checkpoint()
    within = Window.partitionBy("_pid").orderBy(group, order)
    local = ordered.withColumn("_local", F.row_number().over(within) - 1)
    counts = sorted((r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")  # one row per partition
    numbered = local.join(F.broadcast(offset_df), "_pid").withColumn("_global", F.col("_offset") + F.col("_local"))
    starts = numbered.groupBy(group).agg(F.min("_global").alias("_start"))
    return numbered.join(starts, group).withColumn(
        position_col, (F.col("_global") - F.col("_start")).cast("long")
    ).drop("_pid", "_local", "_offset", "_global", "_start")
