"""Typed loads, audit stamps, seeded perturbation, merge and change capture."""

import math

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, duck_rows

from spendcast.operators.updates import merge_update
from spendcast.plans import adjustments
from spendcast.sources import ingest


def test_ingest_round_trips_and_refuses_long_text(spark, sf001):
    table = "campaign_spend_typed_t"
    loaded = ingest.ingest_campaign_spend(spark, sf001, table=table)
    src = spark.read.parquet(f"{sf001}/campaign_spend.parquet")
    assert loaded.exceptAll(src).count() == 0 and src.exceptAll(loaded).count() == 0
    assert "varchar(60)" in spark.sql(f"DESCRIBE TABLE {table}").where("col_name = 'campaign'").collect()[0][1]
    # Made-up row whose campaign name has 61 characters, one over the declared limit.
    bad = src.limit(3).union(src.limit(1).withColumn("campaign", F.lit("x" * 61)))
    with pytest.raises(ingest.LoadError, match="campaign"):
        ingest.load_typed_table(bad, table, ingest.CAMPAIGN_SPEND_DDL)
    assert spark.table(table).count() == src.count()  # earlier contents kept
    again = ingest.load_typed_table(src.limit(5), table, ingest.CAMPAIGN_SPEND_DDL)
    assert again.count() == 5


def test_ingest_revenue(spark, sf001):
    loaded = ingest.ingest_monthly_revenue(spark, sf001, table="monthly_revenue_typed_t")
    src = spark.read.parquet(f"{sf001}/monthly_revenue.parquet")
    assert loaded.exceptAll(src).count() == 0 and src.exceptAll(loaded).count() == 0
    bad = spark.createDataFrame([(2020, 1, 1.0, 1), (9_999_999_999, 1, 1.0, 1)],
                                "year bigint, month int, revenue double, market_id bigint")
    with pytest.raises(ingest.LoadError, match="year"):
        ingest.load_typed_table(bad, "monthly_revenue_typed_t", ingest.MONTHLY_REVENUE_DDL)


def test_audit_stamp_appends_each_run(spark, sf001):
    first = ingest.load_audit_stamp(spark, sf001, table="loads_t").collect()
    second = ingest.load_audit_stamp(spark, sf001, table="loads_t").collect()
    n = spark.read.parquet(f"{sf001}/campaign_spend.parquet").count()
    assert len(first) == len(second) == n
    for run in (first, second):
        stamps = {(r.loaded_at, r.loaded_by, r.catalog, r.namespace, r.engine_version) for r in run}
        assert len(stamps) == 1 and all(v is not None for v in next(iter(stamps)))
    assert first[0].loaded_at != second[0].loaded_at
    assert spark.table("loads_t").count() == 2 * n


def test_perturbation_ranges_and_repeatability(spark, sf001):
    src = spark.read.parquet(f"{sf001}/campaign_spend.parquet")
    out = adjustments.perturb_campaign_costs(spark, sf001)
    assert out.count() == src.count()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df, rid = adjustments.with_row_id(spark.read.parquet(f"{sf001}/campaign_spend.parquet"))
        again = adjustments.perturb_costs(df, rid, 1234).drop("_row_id")
        assert again.exceptAll(out).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    df, rid = adjustments.with_row_id(spark.read.parquet(f"{sf001}/campaign_spend.parquet"))
    pairs = adjustments.perturb_costs(df.withColumnRenamed("total_cost", "orig").withColumn(
        "total_cost", F.col("orig")), rid, 1234).collect()
    for r in pairs:
        if r.orig is None:
            assert r.total_cost is None
            continue
        ch = adjustments.CHANNEL_PERCENT_RANGES.get(r.channel, (0, 0))
        yr = adjustments.YEAR_PERCENT_RANGES.get(r.date.year if r.date else None, (0, 0))
        lo = r.orig * (100 + ch[0]) * (100 + yr[0]) / 10000
        hi = r.orig * (100 + ch[1]) * (100 + yr[1]) / 10000
        assert math.floor(lo) - 1 <= r.total_cost <= math.ceil(hi) + 1


def test_revenue_perturbation_uses_whole_percents(spark, sf001):
    out = adjustments.perturb_revenue(spark, sf001)
    src = spark.read.parquet(f"{sf001}/monthly_revenue.parquet")
    assert out.count() == src.count()
    df, rid = adjustments.with_row_id(spark.read.parquet(f"{sf001}/monthly_revenue.parquet"))
    rows = adjustments.perturb_revenue_rows(df.withColumn("orig", F.col("revenue")), rid, 1234).collect()
    for r in rows:
        if r.orig is None or r.orig == 0:
            continue
        pct = round((r.revenue / r.orig - 1) * 100, 6)
        lo, hi = adjustments.YEAR_PERCENT_RANGES.get(r.year, (0, 0))
        assert pct == round(pct) and lo <= pct <= hi


def test_merge_update_rules(spark):
    target = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "c", 5.0), (4, "d", 1.0)],
                                   "k long, s string, p double")
    source = spark.createDataFrame([(1, "a", 10.0), (1, "a", 12.0), (2, None, 7.0), (4, "d", None)],
                                   "k long, s string, p double")
    merged = {r.k: r.p for r in merge_update(target, source, ["k", "s"], "p").collect()}
    assert merged == {1: 12.0, 2: 7.0, 3: 5.0, 4: None}
    strict = {r.k: r.p for r in merge_update(target, source, ["k", "s"], "p", null_safe=False).collect()}
    assert strict[2] is None
    empty = merge_update(target, source.limit(0), ["k", "s"], "p")
    assert sorted(map(tuple, empty.collect()), key=str) == sorted(map(tuple, target.collect()), key=str)
    twice = merge_update(merge_update(target, source, ["k", "s"], "p"), source, ["k", "s"], "p")
    assert {r.k: r.p for r in twice.collect()} == merged


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_store_changes_match_expected_sql(spark, scale):
    source = data_dir(scale)
    cols, rows = duck_rows(source, adjustments.FEATURE_STORE_CHANGES_SQL)
    assert_same_rows(adjustments.feature_store_changes(spark, source), cols, rows)


def test_update_column_keeps_type_and_rounds(spark):
    from spendcast.operators.updates import update_column

    df = spark.createDataFrame([(1, 15, 2.5), (2, -15, None)], "k long, cost bigint, x double")
    out = update_column(df, "cost", F.col("cost") * 0.9)
    assert dict(out.dtypes)["cost"] == "bigint"
    assert [r.cost for r in out.orderBy("k").collect()] == [14, -14]  # 13.5 -> 14, -13.5 -> -14


def test_append_casts_to_table_types(spark):
    from spendcast.sources.sinks import append_table

    first = spark.createDataFrame([(1, 2.5)], "k long, p double")
    append_table(first, "append_cast_t")
    append_table(spark.createDataFrame([(2, 7)], "k long, p int"), "append_cast_t")
    rows = spark.table("append_cast_t").orderBy("k").collect()
    assert [(r.k, r.p) for r in rows] == [(1, 2.5), (2, 7.0)]
    assert dict(spark.table("append_cast_t").dtypes)["p"] == "double"


def test_upsert_log_compacts_and_resolves(spark, scratch):
    from spendcast.sources.sinks import publish_upserted, read_upserted, write_upsert_batch

    root = f"{scratch}/upserts/log"
    schema = spark.createDataFrame([], "k string, v long").schema
    write_upsert_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), root, 0)
    first = {r.k: r.v for r in publish_upserted(spark, root, ["k"], schema, "upsert_t").collect()}
    assert first == {"a": 1, "b": 1, None: 1}
    write_upsert_batch(spark.createDataFrame([("a", 2), (None, 3)], schema), root, 1)
    write_upsert_batch(spark.createDataFrame([("c", 5)], schema), root, 2)
    write_upsert_batch(spark.createDataFrame([("c", 6)], schema), root, 2)  # replayed batch
    second = {r.k: r.v for r in publish_upserted(spark, root, ["k"], schema, "upsert_t").collect()}
    assert second == {"a": 2, "b": 1, None: 3, "c": 6}
    again = {r.k: r.v for r in publish_upserted(spark, root, ["k"], schema, "upsert_t").collect()}
    assert again == second
    assert {r.k: r.v for r in read_upserted(spark, root, ["k"], schema).collect()} == second


def test_whole_percent_example(spark):
    from spendcast.operators.updates import scale_by_random_percent

    df = spark.createDataFrame([(3264300.11, "y", "r1"), (323.0, "n", "r2")], "v double, k string, id string")
    out = df.select(scale_by_random_percent(F.col("v"), F.col("k"), {"y": (-24, -24)}, 1234, "t", F.col("id"),
                                            integral=False).alias("s")).collect()
    assert out[0].s == pytest.approx(2480868.0836, rel=1e-12)
    assert out[1].s == 323.0  # unlisted key keeps its value
    ints = spark.createDataFrame([(150, "y", "a"), (-150, "y", "b")], "v long, k string, id string")
    got = ints.select(scale_by_random_percent(F.col("v"), F.col("k"), {"y": (-5, -5)}, 1, "t", F.col("id"),
                                              integral=True).alias("s")).collect()
    assert [r.s for r in got] == [143, -143]  # 142.5 rounds half away from zero


def test_table_changes_between_snapshots(spark):
    from spendcast.operators.updates import table_changes

    before = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 2.0)], "k long, s string, v double")
    after = spark.createDataFrame([(1, "a", None), (2, "b", 5.0), (4, "d", 3.0)], "k long, s string, v double")
    got = sorted((r.row_id, r.action, r.is_update, r.v) for r in table_changes(before, after, "k").collect())
    assert got == [(2, "DELETE", True, 1.0), (2, "INSERT", True, 5.0), (3, "DELETE", False, 2.0),
                   (4, "INSERT", False, 3.0)]  # key 1 is unchanged (NULL equals NULL)


def test_perturbation_ignores_file_layout_and_draws_per_repeated_row(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/campaign_spend.parquet")
    repeated = rows.unionByName(rows.where("channel = 'video' AND total_cost > 1000").limit(1).crossJoin(
        spark.range(40).select()))
    for name, files in (("one", 1), ("five", 5)):
        repeated.repartition(files).write.parquet(f"{scratch}/layout/{name}/campaign_spend.parquet")
    one, five = (adjustments.perturb_campaign_costs(spark, f"{scratch}/layout/{name}", table=f"perturbed_{name}")
                 for name in ("one", "five"))
    assert one.count() == repeated.count()
    assert one.exceptAll(five).count() == 0 and five.exceptAll(one).count() == 0
    most = one.groupBy([c for c in one.columns if c != "total_cost"]).agg(
        F.count("*").alias("n"), F.count_distinct("total_cost").alias("costs")).orderBy(F.desc("n")).first()
    assert most.n >= 41 and most.costs > 5


def test_integer_rounding_is_exact_for_large_costs(spark):
    from spendcast.operators.updates import scale_by_random_percent

    row = spark.createDataFrame([(90_000_000_000_000_051, "x")], "cost long, k string")
    scaled = scale_by_random_percent(F.col("cost"), F.col("k"), {"x": (1, 1)}, 1, "t", F.col("k"), integral=True)
    assert row.select(scaled).first()[0] == (90_000_000_000_000_051 * 101 + 50) // 100


def test_stamp_names_the_target_namespace(spark, sf001, scratch):
    from spendcast.sources import ingest

    spark.sql("CREATE DATABASE IF NOT EXISTS other_db")
    row = ingest.load_audit_stamp(spark, sf001, table="other_db.loads").first()
    assert row.namespace == "other_db" and row.catalog == "spark_catalog"
