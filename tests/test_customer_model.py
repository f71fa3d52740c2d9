"""Customer-value preparation and model jobs against brute-force computations and quality laws."""

import math
import statistics

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from support import assert_same_rows, duck_rows

from spendcast.plans import customer_model as cm
from spendcast.plans.customer_value import CUSTOMER_FEATURES_SQL, customer_feature_rows


@pytest.fixture(scope="module")
def feature_rows(spark, sf001):
    return customer_feature_rows(spark, sf001).collect()


def test_split_size_and_partition_independence(spark, sf001, feature_rows):
    split = {r.customer_sk: r.split for r in cm.customer_holdout_split(spark, sf001).collect()}
    n = len(feature_rows)
    assert len(split) == n
    tests = sum(v == "test" for v in split.values())
    assert abs(tests - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    again = cm.random_split(customer_feature_rows(spark, sf001).repartition(3)).collect()
    assert {r.customer_sk: r.split for r in again} == split
    assert spark.table("customer_train").count() + spark.table("customer_test").count() == n


def _median(values):
    values = [v for v in values if v is not None]
    return statistics.median(values)


def test_imputation_uses_exact_median(spark, sf001, feature_rows):
    med = {c: _median([r[c] for r in feature_rows]) for c in cm.NUMERIC_FEATURES}
    got = {r.customer_sk: r for r in cm.impute_customer_features(spark, sf001).collect()}
    for r in feature_rows:
        for c in cm.NUMERIC_FEATURES:
            want = float(r[c]) if r[c] is not None else float(med[c])
            assert got[r.customer_sk][c] == pytest.approx(want)


def test_even_count_median_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 10, 0), (5, None, 0)],
                               "customer_sk long, c_birth_year int, cd_dep_count int")
    stats = cm.numeric_statistics(df)
    assert stats["c_birth_year"]["median"] == 2.5
    assert stats["cd_dep_count"]["scale"] == 1.0  # constant column divides by 1


def test_standardization_uses_population_deviation(spark, sf001, feature_rows):
    got = {r.customer_sk: r for r in cm.standardize_customer_features(spark, sf001).collect()}
    for c, out in cm.SCALED_NAMES.items():
        med = _median([r[c] for r in feature_rows])
        x = np.array([float(r[c]) if r[c] is not None else float(med) for r in feature_rows])
        mu, sd = x.mean(), x.std()
        for r, v in zip(feature_rows, x):
            assert got[r.customer_sk][out] == pytest.approx((v - mu) / (sd or 1.0), abs=1e-9)


def test_one_hot_positions(spark, sf001, feature_rows):
    got = cm.one_hot_customer_features(spark, sf001).collect()
    assert len(got) == 5 * len(feature_rows)
    for feature in cm.CATEGORICAL_FEATURES:
        cats = sorted({r[feature] for r in feature_rows if r[feature] is not None})
        for r in (g for g in got if g.feature == feature):
            assert r.categories == len(cats)
            assert r.category_index == (cats.index(r.value) if r.value is not None else None)


def test_feature_table_matches_expected_sql(spark, sf001):
    cols, rows = duck_rows(sf001, CUSTOMER_FEATURES_SQL)
    assert_same_rows(customer_feature_rows(spark, sf001), cols, rows)


def test_training_beats_mean_and_model_round_trips(spark, sf001, scratch):
    path = f"{scratch}/models/customer_value"
    report = cm.train_customer_value(spark, sf001, path=path).collect()[0]
    assert report.test_mse < report.baseline_mse
    assert report.test_rmse == pytest.approx(math.sqrt(report.test_mse))
    scored = cm.score_customers(spark, sf001, path=path)
    rows = scored.collect()
    assert {r.customer_sk for r in rows} == {r.customer_sk for r in customer_feature_rows(spark, sf001).collect()}
    actual = np.array([float(r.actual_sales) for r in rows if r.actual_sales is not None])
    pred = np.array([r.prediction for r in rows if r.actual_sales is not None])
    assert ((pred - actual) ** 2).mean() < ((actual - actual.mean()) ** 2).mean()
    again = cm.score_feature_rows(PipelineModel.load(path), customer_feature_rows(spark, sf001))
    same = again.join(scored.select("customer_sk", F.col("prediction").alias("p0")), "customer_sk")
    assert all(r.prediction == pytest.approx(r.p0) for r in same.collect())


def test_unseen_and_null_categories_score(spark, sf001, scratch):
    path = f"{scratch}/models/customer_value_small"
    cm.train_customer_value(spark, sf001, path=path, settings=cm.BoostingSettings(trees=5, depth=3))
    model = PipelineModel.load(path)
    # Made-up customer rows with an unseen ZIP, NULL categories and NULL numbers.
    odd = spark.createDataFrame(
        [(1, None, None, None, None, None, None, None, None)],
        "customer_sk long, total_sales decimal(38,2), c_birth_year int, ca_zip string, cd_gender string, "
        "cd_marital_status string, cd_credit_rating string, cd_education_status string, cd_dep_count int",
    ).withColumn("ca_zip", F.lit("00000-unseen"))
    out = cm.score_feature_rows(model, odd).collect()
    assert len(out) == 1 and out[0].prediction is not None


@pytest.mark.parametrize("job,sql", [
    (cm.impute_customer_features, cm.IMPUTE_CUSTOMER_FEATURES_SQL),
    (cm.standardize_customer_features, cm.STANDARDIZE_CUSTOMER_FEATURES_SQL),
    (cm.one_hot_customer_features, cm.ONE_HOT_CUSTOMER_FEATURES_SQL),
], ids=["impute", "standardize", "one_hot"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preparation_matches_expected_sql(spark, job, sql, scale):
    from support import data_dir

    source = data_dir(scale)
    cols, rows = duck_rows(source, sql)
    assert_same_rows(job(spark, source), cols, rows)


def test_jobs_accept_a_saved_feature_table(spark, sf001):
    from spendcast.plans import customer_value as cv

    saved = cv.customer_features(spark, sf001)
    a = sorted(map(tuple, cv.sales_by_zip(spark, sf001, features=saved).collect()), key=str)
    b = sorted(map(tuple, cv.sales_by_zip(spark, sf001).collect()), key=str)
    assert a == b
    imputed = cm.impute_customer_features(spark, sf001, features=saved).count()
    assert imputed == saved.count()


def test_error_by_segment_by_brute_force(spark, sf001, scratch):
    path = f"{scratch}/models/segment_error"
    cm.train_customer_value(spark, sf001, path=path, settings=cm.BoostingSettings(trees=5, depth=3))
    model = PipelineModel.load(path)
    split = cm.random_split(customer_feature_rows(spark, sf001)).where("total_sales IS NOT NULL")
    test = cm.score_feature_rows(model, split.where("split = 'test'")).collect()
    train_mean = np.mean([float(r.total_sales) for r in split.where("split = 'train'").collect()])
    got = {tuple(r[c] for c in cm.SEGMENT_COLUMNS): r for r in
           cm.customer_model_error_by_segment(spark, sf001, path=path).collect()}
    groups = {}
    for r in test:
        groups.setdefault((r.cd_gender, r.cd_marital_status, r.cd_credit_rating, r.cd_education_status), []).append(r)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        y = np.array([float(r.actual_sales) for r in rows])
        p = np.array([r.prediction for r in rows])
        assert got[key].test_rows == len(rows)
        assert got[key].mse == pytest.approx(((p - y) ** 2).mean(), rel=1e-9)
        assert got[key].baseline_mse == pytest.approx(((y - train_mean) ** 2).mean(), rel=1e-9)
