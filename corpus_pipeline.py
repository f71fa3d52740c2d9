"""Preparation of a training corpus: filter, deduplicate, decontaminate, mix and shard ``documents``.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.decontamination import benchmark_matches
from spendcast.llm.quality_classifier import train_quality_classifier
from spendcast.llm.labelled_texts import with_scores
from spendcast.llm.scratch import Scratch
from spendcast.llm.sharding import shard_by_bytes
from spendcast.llm.sketch_dedup import near_duplicate_classes
from spendcast.llm.source_mixing import mix_documents
from spendcast.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality_classifier(docs, read_table(spark, source_dir, "labels"))
    return with_scores(docs, model, score_col="_score").where(F.col("_score") >= model.settings.accept_from).drop("_score")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, the smallest, of each id that several rows have; rows without an id all stay."""
    counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    repeated = Scratch(docs.sparkSession).save(counts.where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    others = [c for c in docs.columns if c != "doc_id"]
    first = docs.join(repeated, "doc_id").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(first.select("doc_id", "row.*"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    docs = one_row_per_id(docs)
    copies = near_duplicate_classes(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    leaks = benchmark_matches(docs, read_table(spark, source_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix of sources takes them.

    A document that the mix takes more than once appears that often; one taken in part appears whole.
    """
    sized, mixed = mix_documents(docs)
    taken = mixed.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    sized = sized.groupBy("doc_id").agg(F.sum("size").alias("size"))
    times = sized.join(taken, "doc_id").select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return docs.join(times, "doc_id").withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*docs.columns)


def shard_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return shard_by_bytes(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept in the shared checkpoint folder."""
    scratch = Scratch(spark)
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        following = scratch.save(stage(spark, docs, source_dir))
        scratch.drop(docs)
        docs = following
    return docs
