"""Intermediate tables of one run, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.tables import checkpoint_dir


class Scratch:
    """Writes intermediate results as Parquet, so lost executors never force a recomputation.

    Each run has its own new folder. ``drop`` deletes tables that no later step reads; what a
    returned DataFrame still reads stays in the checkpoint folder, as checkpoints do.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads the written copy."""
        path = f"{self.root}/{len(self._paths)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        self._kept = [*getattr(self, "_kept", []), saved]
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written by this run's ``save``; others are left alone."""
        for table in tables:
            path = self._paths.get(id(table))
            if path is not None:
                target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                conf = self.spark.sparkContext._jsc.hadoopConfiguration()
                target.getFileSystem(conf).delete(target, True)
