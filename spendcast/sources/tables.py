"""Source tables and storage locations.

Source tables are Parquet files or folders named ``<name>.parquet`` inside a source folder.
Jobs take that folder as an argument. Everything a job writes (tables, models, streaming
state) lives in shared storage named by the session: the SQL warehouse for tables and
models, ``spark.checkpoint.dir`` for checkpoints and streaming state. Nothing is written to
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Location of source table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def source_tag(source_dir: str) -> str:
    """Short stable tag of a source folder, so state of different sources never mixes."""
    normalized = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    return hashlib.sha1(normalized.rstrip("/").encode("utf-8")).hexdigest()[:12]



def warehouse_dir(spark: SparkSession) -> str:
    """The session's SQL warehouse location (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not invent a local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder")
    return value.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints (used by iterative MLlib fits) at the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark) + "/rdd")


def state_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Checkpoint and state folder of one streaming job over one input folder."""
    return f"{checkpoint_dir(spark)}/{job}/{source_tag(source_dir)}"


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a table this library writes."""
    return f"{warehouse_dir(spark)}/{name}"


def new_version(spark: SparkSession, name: str) -> str:
    """A folder not used before for the next contents of table ``name``.

    Replaced contents stay in their own folder, so readers of them can finish.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{table_location(spark, name)}/load-{stamp}-{uuid.uuid4().hex[:8]}"


def model_path(spark: SparkSession, name: str, source_dir: str) -> str:
    """Where the model ``name`` trained from ``source_dir`` is kept."""
    return f"{warehouse_dir(spark)}/_models/{name}/{source_tag(source_dir)}"



def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (one metadata call on the path's file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder (a single metadata call, no listing)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isFile()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (one listing call; empty when missing)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hadoop_path) if st.isDirectory()]
