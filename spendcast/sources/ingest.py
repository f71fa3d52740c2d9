"""Typed loads into catalog tables, and audit-stamped appends.

A typed load is all or nothing. One aggregate first checks every declared text length and
every value's fit to its type; a failing check names the column and nothing is written.
The rows are then written to a fresh folder and the table is pointed at it, so a write
that fails midway leaves the previous contents in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.sources.sinks import append_table
from spendcast.sources.tables import new_version, read_table

# Declared layout of the typed campaign spend table.
CAMPAIGN_SPEND_DDL = (
    "campaign VARCHAR(60), channel VARCHAR(60), date DATE, total_clicks BIGINT, total_cost BIGINT, "
    "ads_served BIGINT, market_id BIGINT"
)

# Declared layout of the typed monthly revenue table.
MONTHLY_REVENUE_DDL = "year INT, month INT, revenue DOUBLE, market_id BIGINT"


# A successful load holds exactly the delivered rows.
CAMPAIGN_SPEND_AS_DELIVERED_SQL = (
    "SELECT campaign, channel, date, total_clicks, total_cost, ads_served, market_id FROM campaign_spend")
MONTHLY_REVENUE_AS_DELIVERED_SQL = "SELECT year, month, revenue, market_id FROM monthly_revenue"


class LoadError(ValueError):
    """A typed load was refused; nothing was written."""


def _declared(ddl: str) -> list[tuple[str, str, int | None]]:
    """(column, Spark type, text length limit) for each declared column."""
    out = []
    for field in T.StructType.fromDDL(ddl).fields:
        limit = None
        type_text = field.dataType.simpleString()
        if isinstance(field.dataType, (T.VarcharType, T.CharType)):
            limit = field.dataType.length
            type_text = "string"
        out.append((field.name, type_text, limit))
    return out


def check_load(df: DataFrame, ddl: str) -> None:
    """Raise ``LoadError`` naming the first column with a too-long text or a value that does not fit."""
    checks = []
    for name, type_text, limit in _declared(ddl):
        col = F.col(f"`{name}`")
        if limit is not None:
            checks.append(F.count_if(F.length(col) > limit).alias(f"long_{name}"))
        checks.append(F.count_if(col.isNotNull() & col.try_cast(type_text).isNull()).alias(f"bad_{name}"))
    row = df.agg(*checks).collect()[0]
    for name, type_text, limit in _declared(ddl):
        if limit is not None and row[f"long_{name}"]:
            raise LoadError(f"column {name}: {row[f'long_{name}']} values longer than {limit} characters")
        if row[f"bad_{name}"]:
            raise LoadError(f"column {name}: {row[f'bad_{name}']} values do not fit {type_text}")


def load_typed_table(df: DataFrame, table: str, ddl: str) -> DataFrame:
    """Replace the rows of typed table ``table`` with ``df`` (created if missing), all or nothing."""
    spark = df.sparkSession
    check_load(df, ddl)
    typed = df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t, _ in _declared(ddl)])
    folder = new_version(spark, table)
    typed.write.mode("errorifexists").parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{folder}'")
    return spark.table(table)


def ingest_campaign_spend(spark: SparkSession, source_dir: str, *, table: str = "campaign_spend_typed") -> DataFrame:
    """Load delivered campaign spend into the typed table (texts of at most 60 characters)."""
    return load_typed_table(read_table(spark, source_dir, "campaign_spend"), table, CAMPAIGN_SPEND_DDL)


def ingest_monthly_revenue(spark: SparkSession, source_dir: str, *,
                           table: str = "monthly_revenue_typed") -> DataFrame:
    """Load delivered monthly revenue into the typed table."""
    return load_typed_table(read_table(spark, source_dir, "monthly_revenue"), table, MONTHLY_REVENUE_DDL)


def read_csv_folder(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """CSV files of a folder, columns taken by position with the declared types; one header line skipped.

    A malformed line fails the read (``FAILFAST``) rather than turning into NULLs.
    """
    schema = T.StructType.fromDDL(ddl)
    plain = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.VarcharType, T.CharType))
                                        else f.dataType, True) for f in schema.fields])
    return spark.read.csv(folder, schema=plain, header=True, enforceSchema=True, mode="FAILFAST")


def load_csv_folder(spark: SparkSession, folder: str, table: str, ddl: str, *, replace: bool = False) -> DataFrame:
    """Load a folder of CSV files into a typed table, appending (or replacing, all or nothing)."""
    rows = read_csv_folder(spark, folder, ddl)
    if replace or not spark.catalog.tableExists(table):
        return load_typed_table(rows, table, ddl)
    check_load(rows, ddl)
    rows.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


def stamp_rows(df: DataFrame, table: str) -> tuple[DataFrame, _dt.datetime]:
    """Add who, when, the catalog and namespace of the target ``table``, and the engine version.

    One stamp holds for the whole run. Parts that the table's name leaves out are the session's.
    """
    spark = df.sparkSession
    s = spark.sql("SELECT current_timestamp() AS ts, current_user() AS u, current_catalog() AS c, "
                  "current_database() AS d, version() AS v").collect()[0]
    parts = [part.strip("`") for part in table.split(".")]
    stamped = df.select(
        "*",
        F.lit(s["ts"]).cast("timestamp").alias("loaded_at"),
        F.lit(s["u"]).alias("loaded_by"),
        F.lit(parts[-3] if len(parts) > 2 else s["c"]).alias("catalog"),
        F.lit(parts[-2] if len(parts) > 1 else s["d"]).alias("namespace"),
        F.lit(s["v"]).alias("engine_version"),
    )
    return stamped, s["ts"]


def append_with_stamp(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table`` with audit columns; return the rows this run appended."""
    stamped, ts = stamp_rows(df, table)
    append_table(stamped, table)
    return df.sparkSession.table(table).where(F.col("loaded_at") == F.lit(ts).cast("timestamp"))


def load_audit_stamp(spark: SparkSession, source_dir: str, *, table: str = "campaign_spend_loads") -> DataFrame:
    """Append campaign spend as one batch with who loaded it, when, where and with which engine."""
    return append_with_stamp(read_table(spark, source_dir, "campaign_spend"), table)
