"""Customer-value model: split, impute, scale, encode, boosted trees, scoring.

Everything runs as Spark jobs: statistics are aggregates, exact medians come from histograms that are
refined around the middle, and trees grow from sums per node. Preprocessing and trees are saved together as one
``PipelineModel``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.columns import seeded_unit
from spendcast.operators.boosting import BoostedTreesStage, fit_boosted_trees
from spendcast.operators.joins import broadcast_if_small
from spendcast.operators.profile import exact_medians
from spendcast.operators.ranking import sorted_positions
from spendcast.operators.reshape import unpivot_columns
from spendcast.plans.customer_value import CUSTOMER_FEATURES_SQL, customer_feature_rows, feature_input
from spendcast.sources.sinks import replace_table
from spendcast.sources.tables import ensure_rdd_checkpoint_dir, model_path, path_exists

NUMERIC_FEATURES = ["c_birth_year", "cd_dep_count"]
SCALED_NAMES = {"c_birth_year": "birth_year_scaled", "cd_dep_count": "dep_count_scaled"}
CATEGORICAL_FEATURES = ["ca_zip", "cd_gender", "cd_marital_status", "cd_credit_rating", "cd_education_status"]
MODEL_FEATURES = ["c_birth_year", "ca_zip", "cd_gender", "cd_marital_status", "cd_credit_rating",
                  "cd_education_status", "cd_dep_count"]


@dataclass(frozen=True)
class BoostingSettings:
    """Squared-error gradient boosting: 100 trees of depth 6 with learning rate 0.3."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.3


def random_split(features: DataFrame, *, test_weight: float = 0.2, seed: int = 82,
                 key: str = "customer_sk") -> DataFrame:
    """Each row goes to 'test' independently with probability ``test_weight``.

    The draw is a hash of (seed, key), so the split is the same whatever the partitioning.
    """
    u = seeded_unit(seed, "split", F.col(key))
    return features.withColumn("split", F.when(u < F.lit(test_weight), "test").otherwise("train"))


def customer_holdout_split(spark: SparkSession, source_dir: str, *, test_weight: float = 0.2,
                           seed: int = 82, train_table: str = "customer_train",
                           test_table: str = "customer_test", features: DataFrame | None = None) -> DataFrame:
    """Seeded 80/20 split of the customer feature table; both parts are saved as tables."""
    ensure_rdd_checkpoint_dir(spark)
    split = random_split(feature_input(spark, source_dir, features), test_weight=test_weight, seed=seed)
    split = split.checkpoint()
    replace_table(split.where(F.col("split") == "train").drop("split"), train_table)
    replace_table(split.where(F.col("split") == "test").drop("split"), test_table)
    return split.select("customer_sk", "split")


def numeric_statistics(df: DataFrame) -> dict[str, dict[str, float]]:
    """Exact median, then mean and population deviation after median imputation, per numeric feature."""
    medians = exact_medians(df, NUMERIC_FEATURES)
    imputed = {c: F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c])) if medians[c] is not None
                             else F.lit(None).cast("double")) for c in NUMERIC_FEATURES}
    moments = df.select(*[v.alias(c) for c, v in imputed.items()]).agg(
        *[F.avg(c).alias(f"{c}_mean") for c in NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"{c}_std") for c in NUMERIC_FEATURES],
    ).collect()[0]
    out = {}
    for c in NUMERIC_FEATURES:
        std = moments[f"{c}_std"]
        out[c] = {
            "median": float(medians[c]) if medians[c] is not None else 0.0,
            "mean": float(moments[f"{c}_mean"] or 0.0),
            "scale": float(std) if std else 1.0,
        }
    return out


def imputation_sql(stats: dict[str, dict[str, float]], *, scale: bool) -> str:
    """SQL stage replacing NULLs by the median (and, with ``scale``, standardizing)."""
    parts = []
    for c in NUMERIC_FEATURES:
        s = stats[c]
        filled = f"coalesce(CAST({c} AS DOUBLE), {s['median']!r})"
        if scale:
            parts.append(f"({filled} - {s['mean']!r}) / {s['scale']!r} AS {SCALED_NAMES[c]}")
        else:
            parts.append(f"{filled} AS {c}_imputed")
    return f"SELECT *, {', '.join(parts)}, CAST(total_sales AS DOUBLE) AS label FROM __THIS__"


def impute_customer_features(spark: SparkSession, source_dir: str, *,
                             features: DataFrame | None = None) -> DataFrame:
    """Numeric customer features with NULLs replaced by the column's exact median."""
    ensure_rdd_checkpoint_dir(spark)
    feats = feature_input(spark, source_dir, features).checkpoint()
    stats = numeric_statistics(feats)
    return feats.select("customer_sk", *[
        F.coalesce(F.col(c).cast("double"), F.lit(stats[c]["median"])).alias(c) for c in NUMERIC_FEATURES
    ])


def standardize_customer_features(spark: SparkSession, source_dir: str, *,
                                  features: DataFrame | None = None) -> DataFrame:
    """Median-imputed numeric features centred and divided by the population deviation."""
    ensure_rdd_checkpoint_dir(spark)
    feats = feature_input(spark, source_dir, features).checkpoint()
    stats = numeric_statistics(feats)
    stage = SQLTransformer(statement=imputation_sql(stats, scale=True))
    return stage.transform(feats).select("customer_sk", "birth_year_scaled", "dep_count_scaled")


def category_positions(features: DataFrame, columns: list[str]) -> DataFrame:
    """Per row and feature: value, its position among the sorted distinct values, and their count.

    Distinct values are found with one aggregate, numbered by a distributed sort (no
    feature's values meet in one task), then joined back to the rows.
    """
    long = unpivot_columns(features.select("customer_sk", *columns), ["customer_sk"], columns, "feature", "value")
    values = long.where(F.col("value").isNotNull()).select("feature", "value").distinct()
    numbered = sorted_positions(values, "feature", "value", position_col="category_index").withColumn(
        "category_index", F.col("category_index").cast("int"))
    numbered = broadcast_if_small(numbered.checkpoint())
    counts = numbered.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    joined = long.join(numbered.select("feature", "value", "category_index"), ["feature", "value"], "left")
    joined = joined.join(F.broadcast(counts), "feature", "left")  # one row per feature
    return joined.select("customer_sk", "feature", "value", "category_index",
                         F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("categories"))


def one_hot_customer_features(spark: SparkSession, source_dir: str, *,
                              features: DataFrame | None = None) -> DataFrame:
    """Category positions of the five categorical customer features, for one-hot encoding."""
    ensure_rdd_checkpoint_dir(spark)
    return category_positions(feature_input(spark, source_dir, features).checkpoint(), CATEGORICAL_FEATURES)


def fit_customer_value(train: DataFrame, settings: BoostingSettings) -> PipelineModel:
    """Imputation, scaling and boosted trees fitted on the training rows, as one pipeline."""
    prepare = SQLTransformer(statement=imputation_sql(numeric_statistics(train), scale=True))
    model = fit_boosted_trees(prepare.transform(train), "label", list(SCALED_NAMES.values()), CATEGORICAL_FEATURES,
                              trees=settings.trees, depth=settings.depth, rate=settings.learning_rate)
    return PipelineModel(stages=[prepare, BoostedTreesStage(model=model.to_json(), outputCol="prediction")])


def _error_report(scored: DataFrame, train_mean: float) -> dict:
    err = F.col("prediction") - F.col("label")
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg((F.col("label") - F.lit(train_mean)) ** 2).alias("baseline"),
        F.var_pop("label").alias("var"),
    ).collect()[0]
    mse = row["mse"]
    r2 = 1.0 - mse / row["var"] if mse is not None and row["var"] else None
    return {"n": row["n"], "mse": mse, "baseline": row["baseline"], "r2": r2}


def train_customer_value(spark: SparkSession, source_dir: str, *, test_weight: float = 0.2, seed: int = 82,
                         settings: BoostingSettings = BoostingSettings(),
                         path: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Train on the seeded split, report held-out error, and always save the fitted pipeline."""
    ensure_rdd_checkpoint_dir(spark)
    split = random_split(feature_input(spark, source_dir, features), test_weight=test_weight, seed=seed)
    split = split.where(F.col("total_sales").isNotNull()).checkpoint()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fitted = fit_customer_value(train, settings)
    fitted.write().overwrite().save(path or model_path(spark, "customer_value", source_dir))
    train_mean = float(train.agg(F.avg(F.col("total_sales").cast("double"))).collect()[0][0])
    test_report = _error_report(fitted.transform(test), train_mean)
    n_train = train.count()
    mse = test_report["mse"]
    return spark.createDataFrame(
        [(n_train, test_report["n"], mse, mse ** 0.5 if mse is not None else None, test_report["r2"],
          test_report["baseline"])],
        "train_rows bigint, test_rows bigint, test_mse double, test_rmse double, test_r2 double, "
        "baseline_mse double",
    )


def load_or_train_customer_model(spark: SparkSession, source_dir: str, path: str | None = None) -> PipelineModel:
    """The saved customer-value pipeline; trained and saved first when none exists."""
    location = path or model_path(spark, "customer_value", source_dir)
    if not path_exists(spark, f"{location}/metadata"):
        train_customer_value(spark, source_dir, path=location)
    return PipelineModel.load(location)


SCORED_COLUMNS = ["customer_sk", *MODEL_FEATURES]


def score_feature_rows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Prediction beside actual sales for feature rows (rows with a NULL total are scored too)."""
    scored = model.transform(features)
    return scored.select(*SCORED_COLUMNS, F.col("prediction").cast("double"),
                         F.col("total_sales").alias("actual_sales"))


def score_customers(spark: SparkSession, source_dir: str, *, table: str = "predictions",
                    path: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Predicted value beside actual sales for every customer in the feature table, saved."""
    model = load_or_train_customer_model(spark, source_dir, path)
    return replace_table(score_feature_rows(model, feature_input(spark, source_dir, features)), table)


_FEATURES_CTE = "WITH features AS (" + CUSTOMER_FEATURES_SQL.strip() + ")"

IMPUTE_CUSTOMER_FEATURES_SQL = _FEATURES_CTE + """,
med AS (SELECT median(c_birth_year) AS mb, median(cd_dep_count) AS md FROM features)
SELECT customer_sk, COALESCE(CAST(c_birth_year AS DOUBLE), mb) AS c_birth_year,
       COALESCE(CAST(cd_dep_count AS DOUBLE), md) AS cd_dep_count
FROM features, med
"""

STANDARDIZE_CUSTOMER_FEATURES_SQL = _FEATURES_CTE + """,
med AS (SELECT median(c_birth_year) AS mb, median(cd_dep_count) AS md FROM features),
imp AS (SELECT customer_sk, COALESCE(CAST(c_birth_year AS DOUBLE), mb) AS b,
               COALESCE(CAST(cd_dep_count AS DOUBLE), md) AS d FROM features, med),
mom AS (SELECT avg(b) AS ab, stddev_pop(b) AS sb, avg(d) AS ad, stddev_pop(d) AS sd FROM imp)
SELECT customer_sk, (b - ab) / CASE WHEN sb > 0 THEN sb ELSE 1 END AS birth_year_scaled,
       (d - ad) / CASE WHEN sd > 0 THEN sd ELSE 1 END AS dep_count_scaled
FROM imp, mom
"""

ONE_HOT_CUSTOMER_FEATURES_SQL = _FEATURES_CTE + """,
long AS (
  SELECT customer_sk, 'ca_zip' AS feature, ca_zip AS value FROM features
  UNION ALL SELECT customer_sk, 'cd_gender', cd_gender FROM features
  UNION ALL SELECT customer_sk, 'cd_marital_status', cd_marital_status FROM features
  UNION ALL SELECT customer_sk, 'cd_credit_rating', cd_credit_rating FROM features
  UNION ALL SELECT customer_sk, 'cd_education_status', cd_education_status FROM features),
cats AS (
  SELECT feature, value, CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT feature, value FROM long WHERE value IS NOT NULL)),
counts AS (SELECT feature, CAST(COUNT(*) AS INTEGER) AS n FROM cats GROUP BY 1)
SELECT l.customer_sk, l.feature, l.value, c.idx AS category_index, COALESCE(k.n, 0) AS categories
FROM long l LEFT JOIN cats c ON l.feature = c.feature AND l.value = c.value
LEFT JOIN counts k ON l.feature = k.feature
"""


SEGMENT_COLUMNS = ["cd_gender", "cd_marital_status", "cd_credit_rating", "cd_education_status"]


def customer_model_error_by_segment(spark: SparkSession, source_dir: str, *, test_weight: float = 0.2,
                                    seed: int = 82, path: str | None = None,
                                    features: DataFrame | None = None) -> DataFrame:
    """Held-out error of the saved customer-value model per demographic segment.

    Test rows are those of the seeded split used for training. Per segment: rows, mean
    squared error of the model, and of the training mean (the baseline), to show where the
    model is weak. One aggregate over the scored test rows.
    """
    model = load_or_train_customer_model(spark, source_dir, path)
    split = random_split(feature_input(spark, source_dir, features), test_weight=test_weight, seed=seed)
    ensure_rdd_checkpoint_dir(spark)
    split = split.where(F.col("total_sales").isNotNull()).checkpoint()
    train_mean = split.where(F.col("split") == "train").agg(F.avg(F.col("total_sales").cast("double"))).collect()[0][0]
    scored = model.transform(split.where(F.col("split") == "test"))
    err = F.col("prediction") - F.col("label")
    return scored.groupBy(*SEGMENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(err * err).alias("mse"),
        F.avg((F.col("label") - F.lit(float(train_mean or 0.0))) ** 2).alias("baseline_mse"),
    )
