"""Incremental scoring of customers: stage, score new rows, merge predictions back, rescore on sales.

* ``stage_customers_for_scoring`` appends feature rows with an empty prediction to the
  staging table, whose folder is the input of the scoring stream.
* ``score_new_customers`` scores staged rows that have no prediction, as a restartable stream.
* ``merge_customer_predictions`` writes each scored batch back onto matching staged rows.
  Staged rows are only ever appended (``feature_stage_rows``), and a batch stores nothing but its
  predictions, in a folder of its own. ``feature_stage`` puts both together when it is read, so a
  replayed batch changes nothing and can't touch rows staged since. Many small batches are folded into one.
* ``stream_rescore_customers`` keeps per-customer sales totals in streaming state and,
  per micro-batch, refreshes and rescores only the customers whose sales arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.plans.customer_model import MODEL_FEATURES, load_or_train_customer_model
from spendcast.plans.customer_value import FEATURE_COLUMNS, customer_feature_rows
from spendcast.sources.sinks import compact_upserted, publish_upserted, write_upsert_batch
from spendcast.sources.tables import (
    ensure_rdd_checkpoint_dir,
    model_path,
    path_exists,
    source_tag,
    state_dir,
    table_location,
)
from spendcast.streaming.feeds import ANY_FILE_AGE, run_available, sales_stream

STAGE_TABLE = "feature_stage"
STAGE_ROWS = "feature_stage_rows"
MERGE_KEYS = ["customer_sk", *MODEL_FEATURES]
#: So many batches of predictions are kept apart before they are folded into one folder.
BATCHES_APART = 20


def stage_schema(spark: SparkSession, source_dir: str) -> T.StructType:
    feats = customer_feature_rows(spark, source_dir)
    return T.StructType([*feats.schema.fields, T.StructField("prediction", T.DoubleType(), True)])


def stage_location(spark: SparkSession, source_dir: str) -> str:
    """Folder of the staged rows for customers of one source. Rows are only appended to it."""
    return f"{table_location(spark, STAGE_ROWS)}/{source_tag(source_dir)}"


def _predictions(spark: SparkSession, source_dir: str) -> tuple[str, T.StructType]:
    """Where merged predictions are kept, and their columns: a staged row's keys, the prediction, and up to
    which staging run rows existed when it was made."""
    keys = [f for f in stage_schema(spark, source_dir).fields if f.name in MERGE_KEYS]
    root = state_dir(spark, "merge_customer_predictions", stage_location(spark, source_dir))
    return f"{root}/predictions", T.StructType([*keys, T.StructField("prediction", T.DoubleType()), T.StructField("staging_run", T.LongType())])


def _point_to(spark: SparkSession, table: str, location: str, schema: T.StructType) -> None:
    """Register external table ``table`` over ``location`` unless it lies there already."""
    if spark.catalog.tableExists(table):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
        if current and current[0][1].rstrip("/").endswith(location.rstrip("/").split(":", 1)[-1]):
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=location, source="parquet", schema=schema)


def ensure_stage(spark: SparkSession, source_dir: str) -> None:
    """Create ``feature_stage`` if missing: the staged rows, each with the newest prediction merged onto it."""
    schema = stage_schema(spark, source_dir)
    _point_to(spark, STAGE_ROWS, stage_location(spark, source_dir), T.StructType([*schema.fields, T.StructField("staging_run", T.LongType())]))
    spark.catalog.refreshTable(STAGE_ROWS)
    root, columns = _predictions(spark, source_dir)
    if not path_exists(spark, root):
        write_upsert_batch(spark.createDataFrame([], columns), root, -1)
    upto = compact_upserted(spark, root, MERGE_KEYS, columns, every=BATCHES_APART)
    names = ", ".join(columns.fieldNames())
    changes = f"SELECT {names}, batch_id FROM parquet.`{root}` WHERE batch_id > {upto}"
    if upto >= 0:
        changes += f" UNION ALL SELECT {names}, {upto} FROM parquet.`{root}_published/upto={upto}`"
    keys = ", ".join(MERGE_KEYS)
    features = ", ".join(f"s.{c}" for c in FEATURE_COLUMNS)
    same = " AND ".join(f"s.{k} <=> p.{k}" for k in MERGE_KEYS)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {STAGE_TABLE} AS
        SELECT {features}, IF(p.newest.staging_run >= coalesce(s.staging_run, 0), p.newest.prediction, s.prediction) AS prediction
        FROM {STAGE_ROWS} s LEFT JOIN (
          SELECT {keys}, max_by(struct(staging_run, prediction), batch_id) AS newest FROM ({changes}) GROUP BY {keys}) p
        ON {same}""")


def stage_customers_for_scoring(spark: SparkSession, source_dir: str, *, limit: int = 100) -> DataFrame:
    """Append up to ``limit`` distinct feature rows with an empty prediction to the staging table.

    The rows are the ``limit`` smallest customer keys (a top-k, no global sort); feature rows
    are unique per key, so they are pairwise distinct. Returns the rows appended.
    """
    ensure_stage(spark, source_dir)
    chosen = customer_feature_rows(spark, source_dir).orderBy("customer_sk").limit(limit)
    rows = chosen.withColumn("prediction", F.lit(None).cast("double")).collect()
    batch = spark.createDataFrame(rows, stage_schema(spark, source_dir))
    run = (spark.table(STAGE_ROWS).agg(F.max("staging_run")).first()[0] or 0) + 1
    batch.withColumn("staging_run", F.lit(run).cast("long")).write.insertInto(STAGE_ROWS)
    return batch


def _stage_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_stage(spark, source_dir)
    if spark.table(STAGE_ROWS).isEmpty():
        stage_customers_for_scoring(spark, source_dir)
    reader = spark.readStream.schema(spark.table(STAGE_ROWS).schema).option("maxFileAge", ANY_FILE_AGE)
    return reader.parquet(stage_location(spark, source_dir))


def _scored(model, staged: DataFrame) -> DataFrame:
    pending = staged.where(F.col("prediction").isNull()).drop("prediction")
    out = model.transform(pending)
    return out.select(*[F.col(c) for c in ["customer_sk", *MODEL_FEATURES]],
                      F.col("prediction").cast("double"), F.col("total_sales").alias("actual_sales"),
                      "c_current_addr_sk", "c_current_hdemo_sk", "c_customer_id", "ca_address_sk", "cd_demo_sk")


def score_new_customers(spark: SparkSession, source_dir: str, *, path: str | None = None) -> DataFrame:
    """Scores of staged rows without a prediction; each staged row is scored once across runs."""
    model = load_or_train_customer_model(spark, source_dir, path)
    root = state_dir(spark, "score_new_customers", stage_location(spark, source_dir))
    scored = _scored(model, _stage_stream(spark, source_dir))
    run_available(scored.writeStream.format("parquet").option("path", f"{root}/scored").outputMode("append"),
                  f"{root}/checkpoint")
    return spark.read.schema(scored.schema).parquet(f"{root}/scored")


def merge_customer_predictions(spark: SparkSession, source_dir: str, *, path: str | None = None) -> DataFrame:
    """The staging table after every scored batch was merged onto its matching rows.

    A batch writes its own predictions only, one per key (the greatest), so its cost does not grow with the table.
    They hold for the rows staged by then; a row staged later keeps its empty prediction until it is scored itself.
    """
    model = load_or_train_customer_model(spark, source_dir, path)
    root, columns = _predictions(spark, source_dir)
    pending = _stage_stream(spark, source_dir).where(F.col("prediction").isNull()).drop("prediction")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        found = model.transform(batch).groupBy(*MERGE_KEYS).agg(
            F.max(F.col("prediction").cast("double")).alias("prediction"), F.max("staging_run").alias("staging_run"))
        write_upsert_batch(found.select(*columns.fieldNames()), root, batch_id)

    run_available(pending.writeStream.foreachBatch(merge_batch), f"{root}-checkpoint")
    ensure_stage(spark, source_dir)
    return spark.table(STAGE_TABLE)


def stream_rescore_customers(spark: SparkSession, source_dir: str, *, path: str | None = None,
                             table: str = "scored_customer_features",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer features and predictions, refreshed for the customers whose sales arrived."""
    model = load_or_train_customer_model(spark, source_dir, path or model_path(spark, "customer_value", source_dir))
    root = state_dir(spark, "stream_rescore_customers", source_dir)
    ensure_rdd_checkpoint_dir(spark)
    lines = sales_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger).where(
        F.col("customer_sk").isNotNull())
    totals = lines.groupBy("customer_sk").agg(F.sum("sales_price").cast("decimal(38,2)").alias("total_sales"))
    out_cols = [*FEATURE_COLUMNS, "prediction"]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("customer_sk", F.col("total_sales").alias("sales_price")).checkpoint()
        feats = customer_feature_rows(spark, source_dir, lines=changed, only_customers=changed)
        scored = model.transform(feats).select(*FEATURE_COLUMNS, F.col("prediction").cast("double"))
        write_upsert_batch(scored, f"{root}/table", batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(refresh), f"{root}/checkpoint")
    schema = T.StructType([*customer_feature_rows(spark, source_dir).schema.fields,
                           T.StructField("prediction", T.DoubleType(), True)])
    return publish_upserted(spark, f"{root}/table", ["customer_sk"], schema, table).select(*out_cols)
