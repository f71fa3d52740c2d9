"""Helpers for comparing Spark results with DuckDB expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one data size, from TEST_DATA_DIR (required)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``source_dir`` as a view of its name."""
    con = duckdb.connect()
    for entry in sorted(os.listdir(source_dir)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            path = os.path.join(source_dir, entry)
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.8g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, duck_cols, duck_rows_, *, check_names: bool = True) -> None:
    """Spark result equals DuckDB result as a multiset of rows (numbers to 8 significant digits)."""
    cols = spark_df.columns
    if check_names:
        assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows_)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
            f"missing {missing}; extra {extra}"
        )
