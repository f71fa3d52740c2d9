"""Table profiles against pandas computations on the same rows."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from support import data_dir

from spendcast.operators.profile import exact_medians, profile
from spendcast.plans import quality


def pandas_profile(pdf: pd.DataFrame, kinds: dict[str, str]) -> dict[int, dict]:
    out = {}
    dup = int(pdf.astype(object).where(pdf.notna(), "<NULL>").duplicated().sum())
    for i, c in enumerate(pdf.columns, start=1):
        s = pdf[c]
        row = {"n_rows": len(pdf), "n_cols": pdf.shape[1], "duplicate_rows": dup,
               "missing": int(s.isna().sum()), "n_distinct": int(s.dropna().nunique())}
        if kinds[c] == "numeric":
            x = s.dropna().astype(float)
            row.update(count=len(x), mean=x.mean() if len(x) else None,
                       std=x.std(ddof=1) if len(x) > 1 else None,
                       min=x.min() if len(x) else None, max=x.max() if len(x) else None,
                       q25=x.quantile(0.25) if len(x) else None, q50=x.quantile(0.5) if len(x) else None,
                       q75=x.quantile(0.75) if len(x) else None, zeros=int((x == 0).sum()))
        if kinds[c] == "text":
            counts = s.dropna().value_counts()
            if len(counts):
                best = max(counts.values)
                top = min(v for v, n in counts.items() if n == best)
                row.update(top=top, freq=int(best))
            row.update(blanks=int((s == " ").sum()))
        out[i] = row
    return out


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, str):
        return a == b
    return b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("table", ["campaign_spend", "store_sales"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_pandas(spark, table, scale):
    source = data_dir(scale)
    df = spark.read.parquet(f"{source}/{table}.parquet")
    pdf = pd.read_parquet(f"{source}/{table}.parquet")
    from spendcast.operators.profile import column_kind

    kinds = {f.name: column_kind(f.dataType) for f in df.schema.fields}
    want = pandas_profile(pdf, kinds)
    got = {r.col_pos: r.asDict() for r in quality.table_profile(spark, source, table).collect()}
    assert sorted(got) == sorted(want)
    for pos, expected in want.items():
        for key, value in expected.items():
            assert _close(value, got[pos][key]), (table, pos, key, value, got[pos][key])


def test_profile_edge_cases(spark):
    # Made-up rows: an all-NULL column, NaN, "0" text against 0, duplicates containing NULL.
    df = spark.createDataFrame(
        [(1, None, "0", float("nan")), (1, None, "0", float("nan")), (0, None, " ", 2.0), (3, None, None, 4.0)],
        "a int, b string, c string, d double",
    )
    got = {r.col_name: r for r in profile(df).collect()}
    assert got["a"].duplicate_rows == 1 and got["a"].zeros == 1
    assert got["b"].missing == 4 and got["b"].n_distinct == 0 and got["b"].top is None
    assert got["c"].zeros == 0 and got["c"].blanks == 1 and got["c"].top == "0" and got["c"].freq == 2
    assert got["d"].missing == 2 and got["d"]["count"] == 2 and got["d"].q50 == 3.0
    empty = profile(spark.createDataFrame([], "a int, s string")).collect()
    assert [r.n_rows for r in empty] == [0, 0]


def test_quantiles_refine_crowded_buckets(spark):
    import numpy as np

    from spendcast.operators.profile import exact_quantiles, value_frequencies

    # Made-up long-tailed column: most values crowd near zero, one far outlier.
    rng = np.random.default_rng(1)
    values = list(rng.exponential(1.0, size=5000)) + [1e9]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    freq = value_frequencies(df)
    got = exact_quantiles(freq, {1: (min(values), max(values), len(values))}, buckets=16, max_sorted=50)
    for q in (0.25, 0.5, 0.75):
        assert got[1][q] == pytest.approx(float(np.quantile(values, q)), rel=1e-12)


def test_exact_medians_of_many_few_and_no_values(spark):
    df = spark.range(30_001).select((F.col("id") * 7 % 30_001).alias("many"), F.when(F.col("id") < 4, F.col("id") / 2).alias("few"),
                                    F.lit(None).cast("int").alias("none"))
    assert exact_medians(df, ["many", "few", "none"]) == {"many": 15_000.0, "few": 0.75, "none": None}
