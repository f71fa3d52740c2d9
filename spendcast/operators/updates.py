"""Table updates expressed as new DataFrames: seeded perturbation, merge by keys, change capture.

Parquet tables are not updated in place; each operator returns the new contents (or the
changes), which a job writes to a new table or folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.functions.columns import lookup, seeded_uniform_int


def update_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Recompute column ``name`` from the row; the column keeps its type.

    Integral columns are rounded half away from zero before the cast, since a plain cast
    would truncate.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        value = F.round(value, 0)
    return df.withColumn(name, value.cast(dtype))


def scale_by_random_percent(value: Column, key: Column, ranges: Mapping[object, tuple[int, int]], seed: int,
                            purpose: str, row_id: Column, *, integral: bool) -> Column:
    """``value · (1 + a/100)`` with ``a`` a seeded whole number in the key's inclusive range.

    Unlisted keys (and NULL keys) keep the value. With ``integral`` the result is rounded
    half away from zero in exact integer arithmetic.
    """
    lo = lookup(key, {k: v[0] for k, v in ranges.items()})
    hi = lookup(key, {k: v[1] for k, v in ranges.items()})
    pct = F.when(lo.isNotNull(), seeded_uniform_int(seed, purpose, lo, hi, row_id))
    if integral:
        scaled = value.cast("bigint") * (F.lit(100) + pct)
        rounded = F.signum(scaled).cast("bigint") * F.call_function("div", F.abs(scaled) + F.lit(50), F.lit(100))
        return F.when(pct.isNotNull(), rounded).otherwise(value)
    return F.when(pct.isNotNull(), value * (F.lit(100) + pct) / F.lit(100)).otherwise(value)


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str], set_column: str, *,
                 null_safe: bool = True) -> DataFrame:
    """Set ``set_column`` on target rows matching a source row on ``keys``; no inserts or deletes.

    When several source rows match, the greatest value wins. Keys compare NULL-safely by
    default. The source is first reduced to one row per key, so the join keeps the target's
    row count.
    """
    reduced = source.groupBy(*keys).agg(F.max(set_column).alias("_new"), F.lit(True).alias("_matched"))
    renamed = reduced.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_new", "_matched")
    cond = [target[k].eqNullSafe(renamed[f"_k_{k}"]) if null_safe else target[k] == renamed[f"_k_{k}"]
            for k in keys]
    joined = target.join(renamed, reduce(lambda a, b: a & b, cond), "left")
    merged = F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(set_column))
    return joined.select(*[merged.alias(c) if c == set_column else F.col(c) for c in target.columns])


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two snapshots keyed by ``key`` (all columns compared NULL-safely).

    New keys give an INSERT, vanished keys a DELETE, changed rows a DELETE of the old values
    and an INSERT of the new ones flagged as an update. ``row_id`` is the key.
    """
    cols = before.columns
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"))
    a = after.select(F.col(key).alias("_ka"), F.struct(*cols).alias("_a"))
    j = b.join(a, b["_k"] == a["_ka"], "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}")) for c in cols])
    both = F.col("_b").isNotNull() & F.col("_a").isNotNull()
    deletes = j.where(F.col("_b").isNotNull() & (F.col("_a").isNull() | ~same)).select(
        *[F.col(f"_b.{c}").alias(c) for c in cols], F.lit("DELETE").alias("action"),
        both.alias("is_update"), F.col("_k").alias("row_id"))
    inserts = j.where(F.col("_a").isNotNull() & (F.col("_b").isNull() | ~same)).select(
        *[F.col(f"_a.{c}").alias(c) for c in cols], F.lit("INSERT").alias("action"),
        both.alias("is_update"), F.col("_ka").alias("row_id"))
    return deletes.unionByName(inserts)
