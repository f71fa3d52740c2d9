"""Writing results as catalog tables.

Tables are external Parquet tables under ``<warehouse>/<name>``. A replaced table is written to a
new folder there in one job; readers get the new rows by name once it is complete. Tables that
only grow keep one folder, which later sessions with their own catalog extend.

Upserted tables (streaming results keyed by a business key) are kept as a log of per-batch
folders ``batch_id=<n>``. A replayed batch overwrites its own folder, so replays change
nothing. Publishing resolves the newest row per key with one grouped aggregate and writes
the result as a snapshot ``upto=<last batch>``; the next publish starts from that snapshot
and reads only newer batches, so the work per publish does not grow with the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendcast.sources.tables import list_subfolders, new_version, path_exists, table_location


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name``, replacing earlier contents; return the table.

    The rows go to a folder of their own, and the table is pointed at it once they are complete,
    so a job that fails midway leaves the earlier contents in place.
    """
    spark = df.sparkSession
    folder = new_version(spark, name)
    df.write.parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
    return spark.table(name).select(*df.columns)


def ensure_table(spark: SparkSession, name: str, schema: StructType, *, path: str | None = None) -> str:
    """Create external table ``name`` with ``schema`` unless the catalog knows it; return its location.

    When the location already holds files from an earlier session, the table is registered
    over them, so appends from several sessions accumulate.
    """
    location = path or table_location(spark, name)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return location


def append_table(df: DataFrame, name: str, *, path: str | None = None) -> None:
    """Append ``df`` to table ``name`` by column name, creating the table if missing.

    Columns are cast to the table's types, so a result whose types differ (an integer
    prediction for a double column, say) can still be appended.
    """
    spark = df.sparkSession
    ensure_table(spark, name, df.schema, path=path)
    target = spark.table(name).schema
    df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields]).write.insertInto(name)


def write_upsert_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Store the rows changed by one batch; replaying the batch overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={int(batch_id)}")


def _newest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _snapshots(spark: SparkSession, base: str) -> list[int]:
    """Finished snapshots; one left half-written by a stopped run has no completion marker."""
    found = (n for n in list_subfolders(spark, base) if n.startswith("upto="))
    return sorted(int(n.split("=", 1)[1]) for n in found if path_exists(spark, f"{base}/{n}/_SUCCESS"))


def read_upserted(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType, *,
                  before: int | None = None) -> DataFrame:
    """Newest row per key: the latest snapshot plus every batch stored after it.

    With ``before``, only batches earlier than that one count, as a replayed batch needs.
    """
    values = [c for c in schema.fieldNames() if c not in keys]
    base = f"{root.rstrip('/')}_published"
    snaps = [n for n in _snapshots(spark, base) if before is None or n < before]
    upto = snaps[-1] if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.schema(schema).parquet(f"{base}/upto={upto}").withColumn(
            "batch_id", F.lit(upto).cast("long")))
    if path_exists(spark, root):
        full_schema = StructType(list(schema.fields)).add("batch_id", "long")
        newer = spark.read.schema(full_schema).parquet(root).where(F.col("batch_id") > upto)
        parts.append(newer if before is None else newer.where(F.col("batch_id") < before))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _newest_per_key(rows, keys, values).select(*schema.fieldNames())


def compact_upserted(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType, *, every: int) -> int:
    """Fold the log into a new snapshot once ``every`` batches have gathered; returns the newest snapshot's batch, or -1."""
    base = f"{root.rstrip('/')}_published"
    upto = max(_snapshots(spark, base), default=-1)
    newer = [n for n in (int(f.split("=", 1)[1]) for f in list_subfolders(spark, root) if f.startswith("batch_id=")) if n > upto]
    if len(newer) < every:
        return upto
    read_upserted(spark, root, keys, schema).write.mode("overwrite").parquet(f"{base}/upto={max(newer)}")
    return max(newer)


def publish_upserted(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType,
                     table: str, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Resolve the newest row per key, store it as a snapshot and publish it as table ``table``.

    ``derive`` adds columns that follow from the row; they are stored with the snapshot.
    """
    base = f"{root.rstrip('/')}_published"
    snaps = _snapshots(spark, base)
    upto = snaps[-1] if snaps else -1
    newest_batch = upto
    if path_exists(spark, root):
        names = [n for n in list_subfolders(spark, root) if n.startswith("batch_id=")]
        newest_batch = max([upto, *[int(n.split("=", 1)[1]) for n in names]])
    location = f"{base}/upto={newest_batch}"
    if newest_batch > upto or not snaps:
        derive(read_upserted(spark, root, keys, schema)).write.mode("overwrite").parquet(location)
    published = derive(spark.createDataFrame([], schema)).schema
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=location, source="parquet", schema=published)
    return spark.table(table).select(*published.fieldNames())
