"""Reshaping operators: long to wide with listed values, wide to long, latest values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str | Column],
    pivot: Column,
    value: Column,
    columns: Mapping[str, str],
    *,
    fill: object | None = None,
    cast: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One column per listed pivot value holding the sum of ``value`` over matching rows.

    ``columns`` maps each pivot value (matched exactly) to its output column. Values not
    listed contribute nothing; a group still appears when all its rows carry unlisted values.
    A sum with no non-null input is NULL, or ``fill`` when given. This is one hash
    aggregate with map-side partial sums, the plan Spark builds for a pivot with listed values.
    """
    aggs = []
    for stored, out in columns.items():
        total = F.sum(F.when(pivot == F.lit(stored), value))
        if fill is not None:
            total = F.coalesce(total, F.lit(fill))
        if cast:
            total = total.cast(cast)
        aggs.append(total.alias(out))
    return df.groupBy(*keys).agg(*aggs, *extra)


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    *,
    drop_nulls: bool = False,
) -> DataFrame:
    """Wide to long: one row per input row and listed column; the other columns repeat."""
    long = df.unpivot(list(ids), list(columns), name_col, value_col)
    return long.where(F.col(value_col).isNotNull()) if drop_nulls else long
