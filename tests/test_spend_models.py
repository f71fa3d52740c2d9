"""Spend models against brute-force least squares, exact splits, the gate and the scorer paths."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from support import assert_same_rows, duck_rows

from spendcast.operators import linear
from spendcast.operators.ranking import balanced_folds, exact_share_split, hash_rank
from spendcast.plans import spend_models as sm
from spendcast.sources.tables import read_table


def brute_force(rows, channels, target, categories):
    """Least squares with sum-zero season effects via numpy, on collected rows."""
    x = np.array([[float(r[c]) for c in channels] for r in rows])
    y = np.array([float(r[target]) for r in rows])
    keep = [j for j in range(x.shape[1]) if np.ptp(x[:, j]) > 0]
    m = len(categories)
    d = np.array([[1.0 if r["season"] == c else 0.0 for c in categories] for r in rows])
    contrast = np.vstack([np.eye(m - 1), -np.ones((1, m - 1))]) if m > 1 else np.zeros((m, 0))
    design = np.hstack([np.ones((len(rows), 1)), x[:, keep], d @ contrast])
    theta, *_ = np.linalg.lstsq(design, y, rcond=None)
    coef = np.zeros(x.shape[1])
    coef[keep] = theta[1:1 + len(keep)]
    effects = contrast @ theta[1 + len(keep):] if m > 1 else np.zeros(m)
    return theta[0], coef, dict(zip(categories, effects))


@pytest.mark.parametrize("model", [sm.REVENUE_MODEL, sm.LEADS_MODEL], ids=["revenue", "leads"])
def test_coefficients_match_brute_force(spark, sf001, model):
    trained = sm.train_spend_model(spark, sf001, model)
    train = [r for r in trained.months.collect() if r["split"] == "train"]
    cats = sorted({r["season"] for r in train})
    b0, coef, effects = brute_force(train, model.channels, model.target, cats)
    got = trained.model
    scale = max(abs(float(r[model.target])) for r in train)
    assert math.isclose(got.intercept, b0, rel_tol=1e-6, abs_tol=1e-6 * scale)
    for j, c in enumerate(model.channels):
        assert math.isclose(got.coefficients[c], coef[j], rel_tol=1e-6, abs_tol=1e-9)
    for c in cats:
        assert math.isclose(got.effects[c], effects[c], rel_tol=1e-6, abs_tol=1e-6 * scale)
    assert abs(sum(got.effects.values())) <= 1e-6 * scale


def test_planted_coefficients_recovered(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        s = ["winter", "spring", "summer", "fall"][i % 4]
        x = rng.uniform(1000, 5000, size=3)
        y = 100 + 2 * x[0] + 0.5 * x[1] - 1.5 * x[2] + {"winter": 30, "spring": -10, "summer": -50, "fall": 30}[s]
        rows.append((i, s, *map(float, x), 7.0, float(y)))
    df = spark.createDataFrame(rows, "g int, season string, a double, b double, c double, k double, y double")
    stats = linear.design_stats(df.withColumn("g", F.lit(1)), ["a", "b", "c", "k"], "y", "season", group="g")
    model = linear.LinearModel.from_fit(linear.fit(stats, [1]))
    assert model.coefficients["a"] == pytest.approx(2, rel=1e-9)
    assert model.coefficients["b"] == pytest.approx(0.5, rel=1e-9)
    assert model.coefficients["c"] == pytest.approx(-1.5, rel=1e-9)
    assert model.coefficients["k"] == 0.0  # constant column
    assert model.effects["summer"] == pytest.approx(-50, abs=1e-6)
    assert model.intercept == pytest.approx(100, abs=1e-6)
    scored = df.select(model.prediction().alias("p"), "y").collect()
    assert all(abs(r.p - r.y) < 1e-6 for r in scored)


def test_holdout_split_matches_expected_sql(spark, sf001):
    cols, rows = duck_rows(sf001, sm.REVENUE_HOLDOUT_SPLIT_SQL)
    assert_same_rows(sm.revenue_holdout_split(spark, sf001), cols, rows)


def test_exact_split_and_ranks_ignore_partitioning(spark):
    df = spark.range(5000).withColumn("h", F.pmod(F.xxhash64("id"), F.lit(1 << 32)))
    a = {r.id: r.split for r in exact_share_split(df, F.col("h"), ["id"], 0.2).collect()}
    b = {r.id: r.split for r in exact_share_split(df.repartition(7), F.col("h"), ["id"], 0.2).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == 1000
    ranks = [r["rank"] for r in hash_rank(df, F.col("h"), ["id"]).collect()]
    assert sorted(ranks) == list(range(5000))
    folds = balanced_folds(df, F.col("h"), ["id"], 7).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 7 and sizes[-1] - sizes[0] <= 1


def test_cross_validation_folds(spark, sf001):
    rows = sm.revenue_cross_validation(spark, sf001).collect()
    assert [r.fold for r in rows] == list(range(1, 11))
    sizes = [r.rows for r in rows]
    assert max(sizes) - min(sizes) <= 1
    split = sm.revenue_holdout_split(spark, sf001)
    assert sum(sizes) == split.where("split = 'train'").count()


def test_gate_outcomes_and_reload(spark, sf001, scratch):
    path = f"{scratch}/models/revenue"
    dry = sm.train_revenue_model(spark, sf001, path=path).collect()[0]
    assert dry.status == "dry_run"
    rejected = sm.train_revenue_model(spark, sf001, save=True, train_threshold=1.01, path=path).collect()[0]
    assert rejected.status == "rejected"
    saved = sm.train_revenue_model(spark, sf001, save=True, train_threshold=dry.train_r2,
                                   test_threshold=dry.test_r2, path=path).collect()[0]
    assert saved.status == "saved"  # R² equal to the threshold passes
    reloaded = PipelineModel.load(path)
    months = sm.train_spend_model(spark, sf001, sm.REVENUE_MODEL)
    want = months.months.select("year", "month", months.model.prediction().alias("p"))
    got = reloaded.transform(months.months).select("year", "month", F.col("prediction").alias("q"))
    for r in want.join(got, ["year", "month"]).collect():
        assert r.p == pytest.approx(r.q, rel=1e-12)
    with pytest.raises(ValueError):
        sm.train_revenue_model(spark, sf001, folds=500)


def test_budget_scores_three_paths_agree(spark, sf001):
    scored = sm.score_revenue_budgets(spark, sf001)
    model = sm.train_spend_model(spark, sf001, sm.REVENUE_MODEL).model
    by_sql = spark.sql(
        "SELECT scenario_id, predict_revenue(season, search_engine, social_media, video, email) AS p "
        "FROM batch_predict")
    by_call = scored.select("scenario_id", F.call_function(
        "predict_revenue", *[F.col(c) for c in ["season", *sm.REVENUE_CHANNELS]]).alias("q"), "predicted_roi")
    rows = by_call.join(by_sql, "scenario_id").collect()
    assert rows
    for r in rows:
        if r.predicted_roi is None:
            assert r.p is None and r.q is None
        else:
            assert r.predicted_roi == pytest.approx(r.p) == pytest.approx(r.q)
    unseen = spark.createDataFrame([("Winter", 1, 2, 3, 4)], "season string, search_engine long, "
                                   "social_media long, video long, email long")
    value = unseen.select(model.prediction().alias("p")).collect()[0].p
    assert value == pytest.approx(model.intercept + sum(model.coefficients[c] * v for c, v in
                                  zip(sm.REVENUE_CHANNELS, [1, 2, 3, 4])))


def test_leads_scenarios_repeatable_and_in_range(spark):
    a = sm.leads_budget_scenarios(spark, 2000, 11)
    b = sm.leads_budget_scenarios(spark, 2000, 11).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for r in a.collect():
        lo, hi = sm.LEADS_BUDGET_RANGES[r.season]
        assert all(lo <= r[c] < hi for c in sm.LEADS_MODEL.channels)


def test_what_if_shapes(spark, sf001):
    rev = sm.revenue_what_if(spark, sf001)
    hist = rev.where(~F.col("is_predicted"))
    assert hist.select(F.min("date"), F.max("date")).collect()[0] == (
        __import__("datetime").date(2021, 4, 1), __import__("datetime").date(2022, 3, 1))
    n_budgets = spark.read.parquet(f"{sf001}/budget_allocations.parquet").count()
    assert rev.where("is_predicted").count() == 4 * n_budgets
    leads = sm.leads_what_if(spark, sf001, n=50)
    assert leads.where("is_predicted").count() == 500
    assert leads.where("is_predicted AND (month != 10 OR season != 'fall')").count() == 0


def _numpy_predict(model, row, season_value):
    value = model.intercept + sum(model.coefficients[c] * float(row[c]) for c in model.coefficients)
    return value + model.effects.get(season_value, 0.0)


def test_history_scores_by_brute_force(spark, sf001):
    trained = sm.train_spend_model(spark, sf001, sm.REVENUE_MODEL)
    model = trained.model
    months = {(r.year, r.month): r for r in trained.months.collect()}
    out = sm.score_revenue_history(spark, sf001).collect()
    assert len(out) == len(months)
    for r in out:
        m = months[(r.year, r.month)]
        want = abs(_numpy_predict(model, m, m.season))
        assert r.predicted == pytest.approx(want, rel=1e-9)
        assert r.residual == pytest.approx(m.revenue - want, rel=1e-6, abs=1e-6)
        assert r.split == m.split


def test_fold_r2_by_brute_force(spark, sf001):
    trained = sm.train_spend_model(spark, sf001, sm.REVENUE_MODEL)
    rows = [r for r in trained.months.collect() if r.fold > 0]
    scores = {k: r2 for k, _, r2 in trained.fold_scores()}
    for k in range(1, 11):
        fit_rows = [r for r in rows if r.fold != k]
        cats = sorted({r.season for r in fit_rows})
        b0, coef, effects = brute_force(fit_rows, sm.REVENUE_CHANNELS, "revenue", cats)
        held = [r for r in rows if r.fold == k]
        y = np.array([r.revenue for r in held])
        pred = np.array([b0 + sum(coef[j] * r[c] for j, c in enumerate(sm.REVENUE_CHANNELS))
                         + effects.get(r.season, 0.0) for r in held])
        want = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert scores[k] == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_leads_budget_scores_by_brute_force(spark, sf001):
    model = sm.train_spend_model(spark, sf001, sm.LEADS_MODEL).model
    out = sm.score_leads_budgets(spark, sf001, n=300).collect()
    assert len(out) == 300 and len({r.scenario_id for r in out}) == 300
    for r in out:
        assert r.predicted_leads == pytest.approx(abs(_numpy_predict(model, r, r.season)), rel=1e-9)


def test_revenue_what_if_values(spark, sf001):
    model = sm.train_spend_model(spark, sf001, sm.REVENUE_MODEL).model
    rows = sm.revenue_what_if(spark, sf001).collect()
    history = [r for r in rows if not r.is_predicted]
    last = max(history, key=lambda r: r.date).revenue
    budgets = {r.scenario_id: r for r in spark.read.parquet(f"{sf001}/budget_allocations.parquet").collect()}
    _, want_hist = duck_rows(sf001, """
        WITH s AS (SELECT year(date) AS y, month(date) AS m, channel, SUM(total_cost) AS c FROM campaign_spend
                   WHERE date >= DATE '2021-04-01' AND date < DATE '2022-04-01'
                     AND channel IN ('search_engine', 'social_media', 'video', 'email') GROUP BY 1, 2, 3),
             r AS (SELECT year AS y, month AS m, SUM(revenue) AS rev FROM monthly_revenue GROUP BY 1, 2)
        SELECT make_date(CAST(s.y AS INTEGER), CAST(s.m AS INTEGER), 1), s.channel, CAST(s.c AS DOUBLE), r.rev
        FROM s JOIN r ON s.y = r.y AND s.m = r.m""")
    got_hist = sorted((r.date, r.channel, r.total_cost, r.revenue) for r in history)
    assert got_hist == sorted((d, c, t, v) for d, c, t, v in want_hist)
    for r in rows:
        if not r.is_predicted:
            assert r.pct_change is None and r.scenario_id is None
            continue
        b = budgets[r.scenario_id]
        amounts = [b[c] for c in sm.REVENUE_CHANNELS]
        if any(a is None for a in amounts):
            assert r.revenue is None
            continue
        want = abs(_numpy_predict(model, b, "spring"))
        assert r.revenue == pytest.approx(want, rel=1e-9)
        assert r.total_cost == float(b[r.channel])
        assert r.pct_change == pytest.approx(100 * (want - last) / last, rel=1e-9)


def test_ridge_fit_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 2)) * [100, 5] + [1000, 50]
    y = 3 + x @ [0.5, -2.0] + rng.normal(size=40)
    df = spark.createDataFrame([(1, "s", float(a), float(b), float(t)) for (a, b), t in zip(x, y)],
                               "g int, season string, a double, b double, y double")
    stats = linear.design_stats(df, ["a", "b"], "y", None, group="g")
    lam = 0.3
    got = linear.LinearModel.from_fit(linear.fit(stats, [1], l2=lam))
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    t = (y - y.mean()) / y.std()
    b = np.linalg.solve(z.T @ z + lam * len(y) * np.eye(2), z.T @ t)
    coef = y.std() * b / x.std(axis=0)
    assert got.coefficients["a"] == pytest.approx(coef[0], rel=1e-9)
    assert got.coefficients["b"] == pytest.approx(coef[1], rel=1e-9)
    assert got.intercept == pytest.approx(y.mean() - coef @ x.mean(axis=0), rel=1e-9)


def test_penalty_grid(spark, sf001):
    rows = sm.revenue_penalty_grid(spark, sf001).collect()
    assert [r.penalty for r in rows] == [0.0, 0.01, 0.1, 1.0]
    cv = sm.train_revenue_model(spark, sf001).collect()[0].cv_mean_r2
    assert rows[0].cv_mean_r2 == pytest.approx(cv, rel=1e-9) and rows[0].folds == 10


def test_pivot_then_unpivot_keeps_totals(spark, sf001):
    from spendcast.plans import marketing

    wide = marketing.spend_and_revenue_monthly(spark, sf001)
    long = wide.unpivot(["year", "month"], sm.REVENUE_CHANNELS, "channel", "cost")
    total_long = long.agg(F.sum("cost")).collect()[0][0]
    spend = spark.read.parquet(f"{sf001}/campaign_spend.parquet")
    months = wide.select("year", "month")
    direct = (spend.where(F.col("channel").isin(*sm.REVENUE_CHANNELS) & F.col("date").isNotNull())
              .withColumns({"year": F.year("date"), "month": F.month("date")})
              .join(months, ["year", "month"]).agg(F.sum("total_cost")).collect()[0][0])
    assert total_long == direct


def test_negative_raw_prediction_is_reflected(spark):
    model = linear.LinearModel(-100.0, {"a": 1.0}, "season", {"winter": -5.0, "summer": 5.0})
    df = spark.createDataFrame([("winter", 10.0), ("summer", 10.0), ("Winter", 200.0)], "season string, a double")
    raw = [r.p for r in df.select(model.prediction().alias("p")).collect()]
    assert raw == [-95.0, -85.0, 100.0]
    scored = [r.prediction for r in model.pipeline(absolute=True).transform(df).collect()]
    assert scored == [95.0, 85.0, 100.0]


def test_residual_outliers_by_brute_force(spark, sf001):
    history = sm.score_revenue_history(spark, sf001).collect()
    train = np.array([r.residual for r in history if r.split == "train"])
    sigma = train.std()
    for k in (1.0, 2.0):
        want = {(r.year, r.month) for r in history if abs(r.residual / sigma) > k}
        got = sm.revenue_residual_outliers(spark, sf001, k=k).collect()
        assert {(r.year, r.month) for r in got} == want
        for r in got:
            assert r.z_score == pytest.approx(r.residual / sigma, rel=1e-9)


def test_sorted_positions_match_python(spark):
    from spendcast.operators.ranking import sorted_positions

    rows = [("a", f"v{i:05d}") for i in range(3000)] + [("b", "x"), ("b", "y"), ("c", "")]
    df = spark.createDataFrame(rows, "g string, v string").repartition(7)
    got = {(r.g, r.v): r.position for r in sorted_positions(df, "g", "v").collect()}
    for g in ("a", "b", "c"):
        values = sorted(v for gg, v in rows if gg == g)
        assert [got[(g, v)] for v in values] == list(range(len(values)))


def test_best_budgets_are_the_greatest_net_returns(spark, odd_dir):
    best = sm.best_revenue_budgets(spark, odd_dir, k=3).collect()
    model = sm.train_spend_model(spark, odd_dir, sm.REVENUE_MODEL).model
    expected = {}
    for r in read_table(spark, odd_dir, "budget_allocations").distinct().collect():
        season, amounts = (r.season or "").strip(" ").lower(), [r[c] for c in model.coefficients]
        if season in ("winter", "spring", "summer", "fall") and None not in amounts:
            revenue = model.intercept + sum(k * a for k, a in zip(model.coefficients.values(), amounts))
            net = abs(revenue + model.effects.get(season, 0.0)) - sum(amounts)
            expected.setdefault(season, {})[r.scenario_id] = net
    ranked = {(s, i + 1): n for s, rows in expected.items() for i, n in enumerate(sorted(rows, key=lambda x: (-rows[x], x))[:3])}
    assert {(r.season, r.rank): r.scenario_id for r in best} == ranked
