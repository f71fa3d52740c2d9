"""Native, row-at-a-time and Arrow-batched scoring agree; CSV folders load by position."""

import pytest
from pyspark.sql import functions as F

from spendcast.operators.udf_scoring import batch_udf_scorer, pack_features, scalar_udf_scorer
from spendcast.plans import spend_models as sm
from spendcast.sources import ingest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_three_scoring_paths_agree(spark, scale):
    from support import data_dir

    source = data_dir(scale)
    model = sm.train_spend_model(spark, data_dir("sf0.01"), sm.REVENUE_MODEL).model
    budgets = spark.read.parquet(f"{source}/budget_allocations.parquet")
    packed = pack_features("season", sm.REVENUE_CHANNELS)
    out = budgets.select(
        "scenario_id",
        F.abs(model.prediction()).alias("native"),
        scalar_udf_scorer(model)(packed).alias("scalar"),
        batch_udf_scorer(spark, model)(packed).alias("batch"),
    ).collect()
    assert out
    for r in out:
        if r.native is None:
            assert r.scalar is None and (r.batch is None or r.batch != r.batch)
        else:
            assert r.scalar == pytest.approx(r.native, rel=1e-12)
            assert r.batch == pytest.approx(r.native, rel=1e-12)


def test_budgets_scored_in_batches_equal_native_scores(spark, odd_dir):
    native = {(r.scenario_id, r.season): r.predicted_roi for r in sm.score_revenue_budgets(spark, odd_dir).collect()}
    batches = {(r.scenario_id, r.season): r.predicted_roi for r in sm.score_revenue_budgets_in_batches(spark, odd_dir).collect()}
    assert None in native.values() and batches == pytest.approx(native)


def test_revenue_scenarios_in_range(spark):
    rows = sm.revenue_budget_scenarios(spark, 500, 3).collect()
    assert len(rows) == 500
    for r in rows:
        lo, hi = sm.REVENUE_BUDGET_RANGES[r.season]
        assert all(lo <= r[c] < hi for c in sm.REVENUE_CHANNELS)


def test_csv_folder_round_trip(spark, sf001, scratch):
    src = spark.read.parquet(f"{sf001}/campaign_spend.parquet")
    folder = f"{scratch}/csv_spend"
    src.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False,
                                        ignoreTrailingWhiteSpace=False).csv(folder)
    loaded = ingest.load_csv_folder(spark, folder, "campaign_spend_csv", ingest.CAMPAIGN_SPEND_DDL, replace=True)
    assert loaded.count() == src.count()
    assert loaded.exceptAll(src).count() == 0
    again = ingest.load_csv_folder(spark, folder, "campaign_spend_csv", ingest.CAMPAIGN_SPEND_DDL)
    assert again.count() == 2 * src.count()
