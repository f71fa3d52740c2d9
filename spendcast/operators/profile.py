"""Data-quality profile of a table, one row per column, computed with distributed aggregates.

* Counts, means, deviations, extremes, missing, zero and blank cells: one map-side
  aggregate over the wide table.
* Duplicate rows: one grouping by every column.
* Distinct values, most frequent value and quartiles: a value-frequency table
  ``(column, value, count)`` built by grouping each column by its own values.
* Exact quartiles (linear interpolation at ``q·(count-1)``) come from that table through
  equal-width histograms (``2^14`` buckets), refined inside the bucket that holds a wanted
  rank until it has at most 200,000 distinct values; only such buckets are ever sorted, so
  no column's values are gathered into one task whatever their distribution.

Only per-column results (a handful of rows per column) reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.sources.tables import ensure_rdd_checkpoint_dir

HISTOGRAM_BUCKETS = 1 << 14
MAX_SORTED_VALUES = 200_000
QUARTILES = (0.25, 0.5, 0.75)

PROFILE_SCHEMA = (
    "col_pos int, col_name string, n_rows bigint, n_cols int, duplicate_rows bigint, missing bigint, "
    "n_distinct bigint, count bigint, mean double, std double, min double, q25 double, q50 double, "
    "q75 double, max double, top string, freq bigint, zeros bigint, blanks bigint"
)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "text"
    return "other"


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def value_frequencies(df: DataFrame) -> DataFrame:
    """``(pos, value, cnt)``: how often each non-missing value occurs in each column (pos 1-based).

    Each column is grouped by its own typed values, so a scan reads that column alone and only
    distinct values become text.
    """
    counted = []
    for i, f in enumerate(df.schema.fields, start=1):
        c = F.col(f"`{f.name}`")
        present = c.isNotNull() & ~F.isnan(c) if _is_float(f.dataType) else c.isNotNull()
        values = df.where(present).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
        counted.append(values.select(F.lit(i).alias("pos"), F.col("value").cast("string").alias("value"), "cnt"))
    return reduce(DataFrame.unionByName, counted)


def exact_quantiles(freq: DataFrame, ranges: dict[int, tuple[float, float, int]],
                    quantiles=QUARTILES, buckets: int = HISTOGRAM_BUCKETS,
                    max_sorted: int = MAX_SORTED_VALUES) -> dict[int, dict[float, float]]:
    """Exact interpolated quantiles per numeric column from its value-frequency rows.

    ``ranges`` maps column position to (min, max, count of values). Each round builds an
    equal-width histogram (row counts, distinct values, smallest and largest value per
    bucket) over every window still searched; a wanted rank's bucket becomes the next window
    (its exact [smallest, largest] value range) until it holds at most ``max_sorted``
    distinct values, which are then ordered in one task per window.
    """
    if not ranges:
        return {}
    spark = freq.sparkSession
    numeric = freq.where(F.col("pos").isin(*ranges)).withColumn("x", F.col("value").cast("double"))
    # Search state per wanted rank: (pos, rank) -> [lo, hi, rows below lo].
    searching: dict[tuple[int, int], list] = {}
    for pos, (lo, hi, n) in ranges.items():
        for q in quantiles:
            p = q * (n - 1)
            for rank in {math.floor(p), math.ceil(p)}:
                searching[(pos, rank)] = [float(lo), float(hi), 0]
    found: dict[tuple[int, int], float] = {}
    final: dict[tuple[int, int], list] = {}
    while searching:
        windows = sorted({(pos, lo, hi) for (pos, _), (lo, hi, _) in searching.items()})
        window_df = spark.createDataFrame([(i, p, lo, hi) for i, (p, lo, hi) in enumerate(windows)],
                                          "wid int, pos int, lo double, hi double")  # a few rows per column
        inside = numeric.join(F.broadcast(window_df), "pos").where(
            (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
        width = F.col("hi") - F.col("lo")
        bucket = F.when(width > 0, F.least(F.floor((F.col("x") - F.col("lo")) / width * buckets),
                                           F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
        hist = inside.groupBy("wid", bucket.alias("bucket")).agg(
            F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("d"),
            F.min("x").alias("bmin"), F.max("x").alias("bmax")).collect()
        cells: dict[int, list] = {}
        for r in hist:
            cells.setdefault(r["wid"], []).append((r["bucket"], r["n"], r["d"], r["bmin"], r["bmax"]))
        index = {w: i for i, w in enumerate(windows)}
        still: dict[tuple[int, int], list] = {}
        for (pos, rank), (lo, hi, before) in searching.items():
            running = before
            for _, n, d, bmin, bmax in sorted(cells[index[(pos, lo, hi)]]):
                if running <= rank < running + n:
                    if bmin == bmax:
                        found[(pos, rank)] = bmin
                    elif d <= max_sorted:
                        final[(pos, rank)] = [bmin, bmax, running]
                    else:
                        still[(pos, rank)] = [bmin, bmax, running]
                    break
                running += n
        searching = still
    if final:
        targets = spark.createDataFrame(
            [(p, rank, lo, hi, rank - before) for (p, rank), (lo, hi, before) in final.items()],
            "pos int, rank long, lo double, hi double, local long")
        windows = targets.select("pos", "lo", "hi").distinct()
        inside = numeric.join(F.broadcast(windows), "pos").where(
            (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
        w = (Window.partitionBy("pos", "lo", "hi").orderBy("x")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        cum = inside.withColumn("upto", F.sum("cnt").over(w)).withColumn("start", F.col("upto") - F.col("cnt"))
        hits = cum.join(F.broadcast(targets), ["pos", "lo", "hi"]).where(
            (F.col("local") >= F.col("start")) & (F.col("local") < F.col("upto")))
        found.update({(r["pos"], r["rank"]): r["x"] for r in hits.select("pos", "rank", "x").collect()})
    out: dict[int, dict[float, float]] = {}
    for pos, (_, _, n) in ranges.items():
        out[pos] = {}
        for q in quantiles:
            p = q * (n - 1)
            lo, hi = math.floor(p), math.ceil(p)
            a, b = found[(pos, lo)], found[(pos, hi)]
            out[pos][q] = a + (p - lo) * (b - a)
    return out


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """The exact median of each numeric column, None without values; no task holds all values of a column."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    frequencies = value_frequencies(df.select(*columns)).checkpoint()
    value = F.col("value").cast("double")
    ranges = {r.pos: (r.low, r.high, r.n) for r in frequencies.groupBy("pos").agg(
        F.min(value).alias("low"), F.max(value).alias("high"), F.sum("cnt").alias("n")).collect()}
    found = exact_quantiles(frequencies, ranges, quantiles=(0.5,))
    return {c: found.get(i, {}).get(0.5) for i, c in enumerate(columns, start=1)}


def profile(df: DataFrame) -> DataFrame:
    """One row per column: shape, duplicates, missing, distinct, numeric statistics, top value,
    zeros and blanks (see ``PROFILE_SCHEMA``). Statistics that do not apply are NULL, except
    zeros and blanks, which are 0."""
    spark: SparkSession = df.sparkSession
    fields = df.schema.fields
    kinds = [column_kind(f.dataType) for f in fields]
    cols = [F.col(f"`{f.name}`") for f in fields]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (f, kind, c) in enumerate(zip(fields, kinds, cols)):
        missing = c.isNull() | F.isnan(c) if _is_float(f.dataType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"missing_{i}"))
        if kind == "numeric":
            x = F.when(~missing, c.cast("double"))
            aggs += [F.count(x).alias(f"count_{i}"), F.avg(x).alias(f"mean_{i}"),
                     F.stddev_samp(x).alias(f"std_{i}"), F.min(x).alias(f"min_{i}"),
                     F.max(x).alias(f"max_{i}"), F.count_if(c == 0).alias(f"zeros_{i}")]
        elif kind == "text":
            aggs.append(F.count_if(c == F.lit(" ")).alias(f"blanks_{i}"))
    wide = df.agg(*aggs).collect()[0]
    distinct_rows = df.groupBy(*cols).count().agg(F.count(F.lit(1)).alias("d")).collect()[0]["d"]
    n_rows = wide["n_rows"]
    # Read three times below: written once to the shared checkpoint folder, lineage cut.
    ensure_rdd_checkpoint_dir(spark)
    freq = value_frequencies(df).checkpoint()
    per_column = freq.groupBy("pos").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).alias("top"),
        F.max("cnt").alias("freq"),
    ).collect()
    distinct = {r["pos"]: (r["n_distinct"], r["top"], r["freq"]) for r in per_column}
    ranges = {
        i + 1: (wide[f"min_{i}"], wide[f"max_{i}"], wide[f"count_{i}"])
        for i, kind in enumerate(kinds) if kind == "numeric" and wide[f"count_{i}"]
    }
    quant = exact_quantiles(freq, ranges)
    out = []
    for i, (f, kind) in enumerate(zip(fields, kinds)):
        pos = i + 1
        n_distinct, top, top_freq = distinct.get(pos, (0, None, None))
        numeric = kind == "numeric"
        q = quant.get(pos, {})
        out.append((
            pos, f.name, n_rows, len(fields), n_rows - distinct_rows, wide[f"missing_{i}"], n_distinct,
            wide[f"count_{i}"] if numeric else None,
            wide[f"mean_{i}"] if numeric else None,
            wide[f"std_{i}"] if numeric else None,
            wide[f"min_{i}"] if numeric else None,
            q.get(0.25), q.get(0.5), q.get(0.75),
            wide[f"max_{i}"] if numeric else None,
            top if kind == "text" else None,
            top_freq if kind == "text" else None,
            wide[f"zeros_{i}"] if numeric else 0,
            wide[f"blanks_{i}"] if kind == "text" else 0,
        ))
    return spark.createDataFrame(out, PROFILE_SCHEMA)
