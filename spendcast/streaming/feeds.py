"""Restartable incremental feeds and running aggregates over appended table files.

Each job reads a table folder as a Structured Streaming file source and runs with
``trigger(availableNow=True)``: a run processes every file added since the last committed
run and stops. The read position lives in a checkpoint under ``spark.checkpoint.dir``, so
a stopped run resumes without re-reading committed files or losing any. Inputs stay
append-only and apart from every output.

Running aggregates keep their totals in the streaming state store and emit changed keys
each micro-batch (update mode); ``foreachBatch`` stores those rows per batch, and readers
take the newest row per key (see ``sources.sinks``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.plans.customer_value import SALES_CHANNELS
from spendcast.plans.leads import with_cost_per_lead
from spendcast.sources.sinks import publish_upserted, write_upsert_batch
from spendcast.sources.tables import is_single_file, read_table, state_dir, table_path


# Files of any age are new until read: the default skips files dated a week before the newest one.
ANY_FILE_AGE = "36500d"


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a stream of appended files (a folder of files, or a single file)."""
    path = table_path(source_dir, table)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        # A one-file table: watch its folder for files of that name only.
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(source_dir)
    return reader.parquet(path)


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint records what was done."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def deliver_appended_rows(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Copy new rows of a stream to a Parquet folder, exactly once across restarts."""
    run_available(stream.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


# Over the whole stream, the feed delivers every store sales row once.
STORE_SALES_AS_DELIVERED_SQL = (
    "SELECT ss_sold_date_sk, ss_item_sk, ss_customer_sk, ss_store_sk, ss_ticket_number, ss_quantity, "
    "ss_list_price, ss_sales_price, ss_net_paid FROM store_sales")


def store_sales_insert_feed(spark: SparkSession, source_dir: str, *,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Store sales rows appended since the last run, delivered once each; returns all delivered rows.

    ``max_files_per_trigger`` splits a large backlog into bounded micro-batches.
    """
    root = state_dir(spark, "store_sales_insert_feed", source_dir)
    stream = table_stream(spark, source_dir, "store_sales", max_files_per_trigger)
    deliver_appended_rows(stream, f"{root}/rows", f"{root}/checkpoint")
    return spark.read.schema(read_table(spark, source_dir, "store_sales").schema).parquet(f"{root}/rows")


def running_totals(stream: DataFrame, keys: Sequence[str], aggs: Sequence, root: str,
                   on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Keep aggregates per key current in state; store each batch's changed rows by key."""
    totals = stream.groupBy(*keys).agg(*aggs)

    def store(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch, batch_id)
        else:
            write_upsert_batch(batch, f"{root}/table", batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(store), f"{root}/checkpoint")


def sales_stream(spark: SparkSession, source_dir: str, channels: Sequence[str] = ("store", "web", "catalog"),
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The three sales tables as one stream of (channel, customer_sk, sales_price)."""
    parts = []
    for ch in channels:
        table, prefix, customer_col, _ = SALES_CHANNELS[ch]
        s = table_stream(spark, source_dir, table, max_files_per_trigger)
        parts.append(s.select(F.lit(ch).alias("channel"), F.col(customer_col).alias("customer_sk"),
                              F.col(f"{prefix}_sales_price").alias("sales_price")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# After all input, the running totals equal one aggregate over the whole tables.
CUSTOMER_SALES_TOTALS_SQL = """
WITH lines AS (
  SELECT ss_customer_sk AS customer_sk, ss_sales_price AS price FROM store_sales
  UNION ALL SELECT ws_bill_customer_sk, ws_sales_price FROM web_sales
  UNION ALL SELECT cs_bill_customer_sk, cs_sales_price FROM catalog_sales)
SELECT customer_sk, CAST(SUM(price) AS DECIMAL(38,2)) AS total_sales, COUNT(*) AS lines
FROM lines WHERE customer_sk IS NOT NULL GROUP BY 1
"""


def stream_customer_sales_totals(spark: SparkSession, source_dir: str, *,
                                 table: str = "customer_sales_totals",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Total sales and lines per customer, kept current as sales rows arrive in three channels."""
    root = state_dir(spark, "stream_customer_sales_totals", source_dir)
    lines = sales_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger).where(
        F.col("customer_sk").isNotNull())
    running_totals(lines, ["customer_sk"], [F.sum("sales_price").cast("decimal(38,2)").alias("total_sales"),
                                            F.count(F.lit(1)).alias("lines")], root)
    schema = _schema([("customer_sk", "long"), ("total_sales", "decimal(38,2)"), ("lines", "long")])
    return publish_upserted(spark, f"{root}/table", ["customer_sk"], schema, table)


def _schema(ddl_fields: list[tuple[str, str]]) -> StructType:
    return StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in ddl_fields]})


def stream_monthly_channel_spend(spark: SparkSession, source_dir: str, *,
                                 table: str = "monthly_channel_spend_current",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly spend per channel, kept current as campaign spend rows arrive."""
    root = state_dir(spark, "stream_monthly_channel_spend", source_dir)
    spend = table_stream(spark, source_dir, "campaign_spend", max_files_per_trigger).where(
        F.col("date").isNotNull())
    keyed = spend.select(F.year("date").alias("year"), F.month("date").alias("month"), "channel", "total_cost")
    running_totals(keyed, ["year", "month", "channel"], [F.sum("total_cost").alias("total_cost")], root)
    schema = _schema([("year", "integer"), ("month", "integer"), ("channel", "string"), ("total_cost", "long")])
    return publish_upserted(spark, f"{root}/table", ["year", "month", "channel"], schema, table)


def stream_monthly_cost_per_lead(spark: SparkSession, source_dir: str, *,
                                 table: str = "monthly_cost_per_lead_current",
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly cost, leads and cost per lead per lead channel, kept current as daily rows arrive."""
    root = state_dir(spark, "stream_monthly_cost_per_lead", source_dir)
    daily = table_stream(spark, source_dir, "daily_spend", max_files_per_trigger).where(
        F.col("date").isNotNull() & F.col("channel").isNotNull())
    keyed = daily.select(F.year("date").alias("year"), F.month("date").alias("month"), "channel",
                         "dailycost", "dailyleads")
    running_totals(keyed, ["year", "month", "channel"],
                   [F.sum("dailycost").alias("total_cost"), F.sum("dailyleads").alias("total_leads")], root)
    schema = _schema([("year", "integer"), ("month", "integer"), ("channel", "string"),
                      ("total_cost", "long"), ("total_leads", "long")])
    return publish_upserted(spark, f"{root}/table", ["year", "month", "channel"], schema, table,
                            derive=with_cost_per_lead)
