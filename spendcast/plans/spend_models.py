"""Revenue-from-spend and leads-from-spend models: split, fit, cross-validate, gate, score.

The training input is one row per complete month, so it is small whatever the spend volume;
it is checkpointed once so the split, fold and statistics jobs do not rescan the spend.
All model work reduces to two aggregates over those months (see ``operators.linear``), and
scoring is a native column expression, so budgets and scenarios are scored inside the JVM
in one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import (
    PAID_LEAD_CHANNELS,
    REVENUE_CHANNELS,
    hash32,
    percent_change,
    season,
    seeded_uniform_int,
)
from spendcast.operators import linear
from spendcast.operators.ranking import balanced_folds, exact_share_split
from spendcast.operators.reshape import unpivot_columns
from spendcast.operators.udf_scoring import batch_udf_scorer, pack_features
from spendcast.plans.leads import leads_feature_rows
from spendcast.plans.marketing import revenue_feature_rows
from spendcast.sources.sinks import replace_table
from spendcast.sources.tables import ensure_rdd_checkpoint_dir, model_path, read_table


@dataclass(frozen=True)
class SpendModel:
    """What a spend model learns from: its monthly rows, channel columns and target."""

    name: str
    channels: list[str]
    target: str
    rows: Callable[[SparkSession, str], DataFrame]


REVENUE_MODEL = SpendModel(
    "revenue", list(REVENUE_CHANNELS), "revenue",
    lambda spark, d: revenue_feature_rows(read_table(spark, d, "campaign_spend"),
                                          read_table(spark, d, "monthly_revenue")),
)

LEADS_MODEL = SpendModel(
    "leads", list(PAID_LEAD_CHANNELS.values()), "leads",
    lambda spark, d: leads_feature_rows(read_table(spark, d, "daily_spend"),
                                        read_table(spark, d, "leads_summary")),
)


def month_hash(seed: int, purpose: str) -> Column:
    """32-bit hash of ``'seed:purpose:YEAR-MONTH'`` (month not zero-padded)."""
    return hash32(F.concat(F.lit(f"{seed}:{purpose}:"), F.col("year").cast("string"), F.lit("-"),
                           F.col("month").cast("string")))


def split_months(rows: DataFrame, *, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Label the ceil(share·n) months with the smallest (hash, year, month) 'test', the rest 'train'."""
    return exact_share_split(rows, month_hash(seed, "holdout"), ["year", "month"], test_share)


def labeled_months(spark: SparkSession, source_dir: str, model: SpendModel, *, seed: int = 42,
                   test_share: float = 0.2, folds: int = 10) -> DataFrame:
    """Model rows with ``split`` and ``fold`` (0 for test months, 1..folds for training months)."""
    ensure_rdd_checkpoint_dir(spark)
    rows = model.rows(spark, source_dir).checkpoint()
    split = split_months(rows, seed=seed, test_share=test_share).checkpoint()
    train = split.where(F.col("split") == "train")
    n_train = train.count()
    if n_train < folds:
        raise ValueError(f"{n_train} training months cannot fill {folds} folds")
    train = balanced_folds(train, month_hash(seed, "fold"), ["year", "month"], folds)
    test = split.where(F.col("split") == "test").withColumn("fold", F.lit(0))
    return train.unionByName(test).checkpoint()


@dataclass
class TrainedSpendModel:
    months: DataFrame
    stats: linear.DesignStats
    fitted: linear.LinearFit
    folds: int

    @property
    def model(self) -> linear.LinearModel:
        return linear.LinearModel.from_fit(self.fitted)

    def train_groups(self) -> list[int]:
        return list(range(1, self.folds + 1))

    def fold_scores(self) -> list[tuple[int, int, float | None]]:
        """(fold, rows, R² of the fit on the other folds) for every fold."""
        out = []
        for k in self.train_groups():
            others = [g for g in self.train_groups() if g != k]
            rows = sum(int(s.n) for (g, _), s in self.stats.cells.items() if g == k)
            out.append((k, rows, linear.fit(self.stats, others).r2([k])))
        return out


def train_spend_model(spark: SparkSession, source_dir: str, model: SpendModel, *, folds: int = 10,
                      seed: int = 42, test_share: float = 0.2) -> TrainedSpendModel:
    """Fit the model on the training months; statistics cover every fold and the test part."""
    months = labeled_months(spark, source_dir, model, seed=seed, test_share=test_share, folds=folds)
    stats = linear.design_stats(months, model.channels, model.target, "season", group="fold")
    fitted = linear.fit(stats, range(1, folds + 1))
    return TrainedSpendModel(months, stats, fitted, folds)


def gate_report(spark: SparkSession, source_dir: str, model: SpendModel, *, folds: int = 10,
                train_threshold: float = 0.85, test_threshold: float = 0.85, save: bool = False,
                path: str | None = None) -> DataFrame:
    """One row of quality figures and the gate status; saves the model only when it passes.

    ``dry_run`` when ``save`` is false; ``saved`` when both R² reach their thresholds;
    ``rejected`` otherwise, leaving any earlier saved model in place.
    """
    trained = train_spend_model(spark, source_dir, model, folds=folds)
    train_r2 = trained.fitted.r2(trained.train_groups())
    test_r2 = trained.fitted.r2([0])
    scores = [r2 for _, _, r2 in trained.fold_scores() if r2 is not None]
    cv_mean = sum(scores) / len(scores) if scores else None
    train_rows = int(sum(s.n for (g, _), s in trained.stats.cells.items() if g != 0))
    test_rows = int(sum(s.n for (g, _), s in trained.stats.cells.items() if g == 0))
    if not save:
        status = "dry_run"
    elif (train_r2 is not None and test_r2 is not None
          and train_r2 >= train_threshold and test_r2 >= test_threshold):
        status = "saved"
        trained.model.pipeline().write().overwrite().save(
            path or model_path(spark, f"{model.name}_model", source_dir))
    else:
        status = "rejected"
    return spark.createDataFrame(
        [(train_r2, test_r2, cv_mean, train_rows, test_rows, status)],
        "train_r2 double, test_r2 double, cv_mean_r2 double, train_rows bigint, test_rows bigint, status string",
    )


def coefficient_rows(spark: SparkSession, fitted: linear.LinearModel) -> DataFrame:
    return spark.createDataFrame(fitted.terms("season_"), "term string, value double")


# ---------------------------------------------------------------- revenue model jobs

REVENUE_HOLDOUT_SPLIT_SQL = """
WITH spend AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(total_cost AS DECIMAL(37,0)) * CASE WHEN month(date) IN (12, 1, 2) THEN 0.9 ELSE 1.0 END AS cost,
         channel
  FROM campaign_spend WHERE date IS NOT NULL),
agg AS (
  SELECT year, month,
         SUM(cost) FILTER (WHERE channel = 'search_engine') AS search_engine,
         SUM(cost) FILTER (WHERE channel = 'social_media') AS social_media,
         SUM(cost) FILTER (WHERE channel = 'video') AS video,
         SUM(cost) FILTER (WHERE channel = 'email') AS email
  FROM spend GROUP BY 1, 2),
rev AS (SELECT year, month, SUM(revenue) AS revenue FROM monthly_revenue GROUP BY 1, 2),
complete AS (
  SELECT agg.year, agg.month FROM agg JOIN rev ON agg.year = rev.year AND agg.month = rev.month
  WHERE search_engine IS NOT NULL AND social_media IS NOT NULL AND video IS NOT NULL
    AND email IS NOT NULL AND rev.revenue IS NOT NULL),
hashed AS (
  SELECT year, month,
         CAST(CONCAT('0x', SUBSTR(md5(CONCAT('42:holdout:', year, '-', month)), 1, 8)) AS BIGINT) AS h
  FROM complete),
ranked AS (SELECT year, month, ROW_NUMBER() OVER (ORDER BY h, year, month) AS r, COUNT(*) OVER () AS n FROM hashed)
SELECT year, month, CASE WHEN r <= CEIL(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM ranked
"""


def revenue_holdout_split(spark: SparkSession, source_dir: str, *, seed: int = 42,
                          test_share: float = 0.2) -> DataFrame:
    """Complete revenue months labeled 'train' or 'test' with an exact, repeatable 20% test share."""
    ensure_rdd_checkpoint_dir(spark)
    rows = REVENUE_MODEL.rows(spark, source_dir).checkpoint()
    return split_months(rows, seed=seed, test_share=test_share).select("year", "month", "split")


def train_revenue_model(spark: SparkSession, source_dir: str, *, folds: int = 10,
                        train_threshold: float = 0.85, test_threshold: float = 0.85,
                        save: bool = False, path: str | None = None) -> DataFrame:
    """Fit, score, gate and optionally save the revenue model."""
    return gate_report(spark, source_dir, REVENUE_MODEL, folds=folds, train_threshold=train_threshold,
                       test_threshold=test_threshold, save=save, path=path)


def revenue_cross_validation(spark: SparkSession, source_dir: str, *, folds: int = 10) -> DataFrame:
    """Per-fold R² of the revenue model over the training months."""
    trained = train_spend_model(spark, source_dir, REVENUE_MODEL, folds=folds)
    return spark.createDataFrame(trained.fold_scores(), "fold int, rows bigint, r2 double")


def revenue_penalty_grid(spark: SparkSession, source_dir: str, *, folds: int = 10,
                         penalties: Sequence[float] = (0.0, 0.01, 0.1, 1.0)) -> DataFrame:
    """Mean cross-validated R² of the revenue model for each ridge penalty in a grid."""
    trained = train_spend_model(spark, source_dir, REVENUE_MODEL, folds=folds)
    scores = linear.grid_scores(trained.stats, trained.train_groups(), penalties)
    rows = []
    for penalty in penalties:
        r2s = [r2 for pen, _, r2 in scores if pen == float(penalty) and r2 is not None]
        rows.append((float(penalty), len(r2s), sum(r2s) / len(r2s) if r2s else None))
    return spark.createDataFrame(rows, "penalty double, folds int, cv_mean_r2 double")


def revenue_spend_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept, revenue per unit of each channel's spend, and season effects."""
    return coefficient_rows(spark, train_spend_model(spark, source_dir, REVENUE_MODEL).model)


REVENUE_SCORER_ARGS = {"season": "STRING", **{c: "DOUBLE" for c in REVENUE_CHANNELS}}


def score_revenue_budgets(spark: SparkSession, source_dir: str, *, table: str = "batch_predict",
                          function_name: str = "predict_revenue") -> DataFrame:
    """Predicted revenue (absolute value) for every candidate budget, saved as a table.

    The scorer is also registered as a SQL function ``predict_revenue(season, search_engine,
    social_media, video, email)``, callable from SQL and through ``F.call_function``.
    """
    model = train_spend_model(spark, source_dir, REVENUE_MODEL).model
    model.register_sql_function(spark, function_name, REVENUE_SCORER_ARGS)
    budgets = read_table(spark, source_dir, "budget_allocations")
    scored = budgets.withColumn("predicted_roi", F.abs(model.prediction()))
    return replace_table(scored, table)


def score_revenue_budgets_in_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scores of ``score_revenue_budgets`` made by a Python scorer over Arrow batches.

    This is the way for models that exist only as Python objects; a budget without one of its amounts has no score.
    """
    model = train_spend_model(spark, source_dir, REVENUE_MODEL).model
    scored = read_table(spark, source_dir, "budget_allocations").withColumn(
        "predicted_roi", batch_udf_scorer(spark, model)(pack_features("season", REVENUE_CHANNELS)))
    return scored.withColumn("predicted_roi", F.nullif("predicted_roi", F.lit(float("nan"))))


def best_revenue_budgets(spark: SparkSession, source_dir: str, *, k: int = 10) -> DataFrame:
    """Per season, the ``k`` candidate budgets whose predicted revenue exceeds their cost the most.

    Seasons are read without outer spaces and letter case; budgets without a known season or with a
    missing amount are left out. Spark keeps only ``k`` rows per season and task before the shuffle.
    """
    model = train_spend_model(spark, source_dir, REVENUE_MODEL).model
    budgets = read_table(spark, source_dir, "budget_allocations").select(
        "scenario_id", F.lower(F.trim("season")).alias("season"), *REVENUE_CHANNELS)
    known = budgets.where(F.col("season").isin("winter", "spring", "summer", "fall")).dropna(subset=list(REVENUE_CHANNELS))
    scored = known.distinct().withColumn("total_budget", sum((F.col(c) for c in REVENUE_CHANNELS), F.lit(0)).cast("bigint"))
    scored = scored.withColumn("predicted_revenue", F.abs(model.prediction()))
    scored = scored.withColumn("net_return", F.col("predicted_revenue") - F.col("total_budget"))
    best = Window.partitionBy("season").orderBy(F.desc("net_return"), "scenario_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "season", "rank", "scenario_id", *REVENUE_CHANNELS, "total_budget", "predicted_revenue", "net_return")


def score_revenue_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prediction beside actual revenue for every complete month, with the residual."""
    trained = train_spend_model(spark, source_dir, REVENUE_MODEL)
    predicted = F.abs(trained.model.prediction())
    return trained.months.select(
        "year", "month", "split", "revenue", predicted.alias("predicted")
    ).withColumn("residual", F.col("revenue") - F.col("predicted"))


def revenue_residual_outliers(spark: SparkSession, source_dir: str, *, k: float = 2.0) -> DataFrame:
    """Complete months whose residual exceeds ``k`` population deviations of the training residuals.

    For data-quality review of spend and revenue: a month far off the fitted relation often
    has missing or doubled rows. ``z_score`` is the residual over that deviation.
    """
    history = score_revenue_history(spark, source_dir)
    sigma = history.where(F.col("split") == "train").agg(F.stddev_pop("residual").alias("sigma"))
    scored = history.crossJoin(sigma).withColumn(
        "z_score", F.when(F.col("sigma") > 0, F.col("residual") / F.col("sigma")))
    return scored.where(F.abs(F.col("z_score")) > k).select(
        "year", "month", "split", "revenue", "predicted", "residual", "z_score")


def revenue_what_if(spark: SparkSession, source_dir: str, *, history_start: str = "2021-04-01",
                    predict_month: str = "2022-04-01") -> DataFrame:
    """Twelve months of channel spend and revenue plus a predicted month per budget scenario.

    History rows: per month in [history_start, predict_month) with revenue, one row per
    revenue channel that has spend rows. Predicted rows: per scenario and channel, the
    scenario's amount and the model's revenue for the predicted month's season, with the
    percent change against the latest history month.
    """
    model = train_spend_model(spark, source_dir, REVENUE_MODEL).model
    spend = read_table(spark, source_dir, "campaign_spend").where(
        (F.col("date") >= F.lit(history_start).cast("date"))
        & (F.col("date") < F.lit(predict_month).cast("date"))
        & F.col("channel").isin(*REVENUE_CHANNELS)
    )
    monthly = spend.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "channel").agg(
        F.sum("total_cost").cast("double").alias("total_cost"))
    revenue = read_table(spark, source_dir, "monthly_revenue").groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue"))
    history = monthly.join(revenue, ["year", "month"], "inner").select(
        F.lit(None).cast("bigint").alias("scenario_id"),
        F.make_date("year", "month", F.lit(1)).alias("date"),
        season(F.col("month")).alias("season"),
        "channel", "total_cost", "revenue",
        F.lit(False).alias("is_predicted"),
        F.lit(None).cast("double").alias("pct_change"),
    )
    last = history.agg(F.max_by("revenue", "date").alias("last_revenue"))
    target = F.lit(predict_month).cast("date")
    target_season = season(F.month(target))
    budgets = read_table(spark, source_dir, "budget_allocations")
    scored = budgets.withColumn(
        "revenue", F.abs(model.prediction({"season": target_season})))
    long = unpivot_columns(scored, ["scenario_id", "revenue"], REVENUE_CHANNELS, "channel", "amount")
    predicted = long.crossJoin(last).select(
        "scenario_id", target.alias("date"), target_season.alias("season"), "channel",
        F.col("amount").cast("double").alias("total_cost"), "revenue",
        F.lit(True).alias("is_predicted"),
        percent_change(F.col("revenue"), F.col("last_revenue")).alias("pct_change"),
    )
    return history.unionByName(predicted)


# ---------------------------------------------------------------- leads model jobs

# Ten-channel budget ranges per season: [low, high) for every channel.
LEADS_BUDGET_RANGES = {
    "winter": (100000, 2000000),
    "spring": (200000, 4000000),
    "summer": (300000, 4750000),
    "fall": (275000, 4000000),
}


def budget_scenarios(spark: SparkSession, n: int, seed: int, channels: Sequence[str],
                     ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """``n`` candidate budgets: a uniform season, then per channel a whole amount in its range.

    Draws are hashes of (seed, purpose, scenario id), so the table is the same for the same
    ``n`` and ``seed`` whatever the partitioning; ``spark.range`` spreads the rows over tasks.
    """
    ids = spark.range(n).withColumnRenamed("id", "scenario_id")
    seasons = list(ranges)
    pick = seeded_uniform_int(seed, "season", F.lit(0), F.lit(len(seasons) - 1), F.col("scenario_id"))
    with_season = ids.withColumn("season", F.element_at(F.array(*[F.lit(s) for s in seasons]), pick + 1))
    low = F.lit(None).cast("bigint")
    high = F.lit(None).cast("bigint")
    for s, (lo, hi) in ranges.items():
        low = F.when(F.col("season") == s, F.lit(lo)).otherwise(low)
        high = F.when(F.col("season") == s, F.lit(hi - 1)).otherwise(high)
    amounts = {
        c: seeded_uniform_int(seed, f"budget:{c}", low, high, F.col("scenario_id")).cast("bigint")
        for c in channels
    }
    return with_season.withColumns(amounts).select("scenario_id", "season", *channels)


# Four-channel revenue budget ranges per season: [low, high) for every channel.
REVENUE_BUDGET_RANGES = {
    "winter": (100000, 200000),
    "spring": (200000, 400000),
    "summer": (300000, 475000),
    "fall": (275000, 400000),
}


def revenue_budget_scenarios(spark: SparkSession, n: int = 100_000, seed: int = 7) -> DataFrame:
    """Four-channel revenue budgets with the seasonal ranges above."""
    return budget_scenarios(spark, n, seed, REVENUE_CHANNELS, REVENUE_BUDGET_RANGES)


def leads_budget_scenarios(spark: SparkSession, n: int = 100_000, seed: int = 7) -> DataFrame:
    """Ten-channel lead budgets with the seasonal ranges above."""
    return budget_scenarios(spark, n, seed, LEADS_MODEL.channels, LEADS_BUDGET_RANGES)


def train_leads_model(spark: SparkSession, source_dir: str, *, folds: int = 10,
                      train_threshold: float = 0.85, test_threshold: float = 0.85,
                      save: bool = False, path: str | None = None) -> DataFrame:
    """Fit, score, gate and optionally save the leads model."""
    return gate_report(spark, source_dir, LEADS_MODEL, folds=folds, train_threshold=train_threshold,
                       test_threshold=test_threshold, save=save, path=path)


def leads_spend_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept, leads per unit of each channel's cost, and season effects."""
    return coefficient_rows(spark, train_spend_model(spark, source_dir, LEADS_MODEL).model)


def score_leads_budgets(spark: SparkSession, source_dir: str, *, n: int = 100_000, seed: int = 7,
                        table: str = "batch_predict_leads") -> DataFrame:
    """Predicted leads for every generated ten-channel budget (bound by column name), saved."""
    model = train_spend_model(spark, source_dir, LEADS_MODEL).model
    budgets = leads_budget_scenarios(spark, n, seed)
    scored = budgets.withColumn("predicted_leads", F.abs(model.prediction()))
    return replace_table(scored, table)


def leads_what_if(spark: SparkSession, source_dir: str, *, year: int = 2023, first_month: int = 1,
                  last_month: int = 9, n: int = 100_000, seed: int = 7) -> DataFrame:
    """This year's monthly channel budgets and leads in long form, plus a predicted next month.

    History: feature months ``first_month..last_month`` of ``year``, one row per paid
    channel. Predicted: per generated scenario and channel, the month after ``last_month``
    with the model's leads for that month's season and the percent change against the
    latest history month.
    """
    trained = train_spend_model(spark, source_dir, LEADS_MODEL)
    model = trained.model
    channels = LEADS_MODEL.channels
    feats = LEADS_MODEL.rows(spark, source_dir).where(
        (F.col("year") == year) & F.col("month").between(first_month, last_month))
    history = unpivot_columns(feats, ["year", "month", "season", "leads"], channels, "channel", "budget").select(
        F.lit(None).cast("bigint").alias("scenario_id"), "year", "month", "season",
        F.col("leads").cast("double").alias("leads"), "channel",
        F.col("budget").cast("double").alias("budget"),
        F.lit(False).alias("is_predicted"), F.lit(None).cast("double").alias("pct_change"),
    )
    last = feats.agg(F.max_by("leads", F.struct("year", "month")).cast("double").alias("last_leads"))
    next_month = last_month % 12 + 1
    next_year = year + (1 if last_month == 12 else 0)
    target_season = season(F.lit(next_month))
    scenarios = leads_budget_scenarios(spark, n, seed)
    scored = scenarios.withColumn("leads", F.abs(model.prediction({"season": target_season})))
    long = unpivot_columns(scored, ["scenario_id", "leads"], channels, "channel", "amount")
    predicted = long.crossJoin(last).select(
        "scenario_id", F.lit(next_year).alias("year"), F.lit(next_month).alias("month"),
        target_season.alias("season"), "leads", "channel",
        F.col("amount").cast("double").alias("budget"), F.lit(True).alias("is_predicted"),
        percent_change(F.col("leads"), F.col("last_leads")).alias("pct_change"),
    )
    return history.unionByName(predicted)


def leads_what_if_monthly(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """The what-if history and scenarios with one row per month, as charts need them.

    A month's leads stand on each of its channel rows; they are taken once, not added up. ``settings`` are those of
    ``leads_what_if``.
    """
    rows = leads_what_if(spark, source_dir, **settings)
    months = rows.groupBy("scenario_id", "year", "month", "season", "is_predicted").agg(
        F.sum("budget").alias("total_budget"), F.max("leads").alias("leads"))
    return months.select("scenario_id", "year", "month", "season", "total_budget", "leads", "is_predicted")
