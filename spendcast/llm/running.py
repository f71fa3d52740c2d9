"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 8192


def chunk_count(rows: int) -> int:
    """Number of chunks that hold about ``ROWS_PER_CHUNK`` of ``rows`` each."""
    return max(1, -(-rows // ROWS_PER_CHUNK))


def running_total(df: DataFrame, group: Sequence[str], order: Column, value: Column, chunks: int, name: str) -> DataFrame:
    """``df`` with ``name``: the total of ``value`` over the rows before each row of its group.

    Rows are taken in the hashed order of ``order``, a reproducible shuffle. That order is cut
    into ``chunks``, so that no task sorts a whole group: totals run inside a chunk, and each
    chunk starts from the total of the earlier ones.
    """
    place = F.xxhash64(order)
    df = df.withColumn("_place", place).withColumn(
        "_chunk", F.floor((F.shiftright("_place", 32) + F.lit(2**31)) * chunks / 2**32))
    keys = [*group, "_chunk"]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy("_place", order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(sums, keys).withColumn(name, (F.col("_inside") + F.col("_before")).cast("long"))
            .drop("_place", "_chunk", "_inside", "_before"))
