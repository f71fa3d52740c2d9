"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Multiples of the golden ratio, modulo one,
fall into the sources' cumulative weights and name the source of each slot, so that every stretch
of the mix is close to the targets. The n-th slot of a source takes the n-th block of its words,
its documents being laid end to end in a reproducible shuffle and repeated where the target
exceeds the source. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.running import chunk_count, running_total
from spendcast.llm.scratch import Scratch
from spendcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Source weights (repeating, in source order), share of all words in the mix, largest repetition
    of a source, and the number of slots; a block is the mix's words divided by the slots."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    repeats: int = 2
    slots: int = 1 << 17


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Target words of each source, from ``sizes(source, source_size)``.

    Targets follow the weights; a source stops at ``settings.repeats`` times its size and its excess
    is shared by weight among the rest. Sources fill up in the order of their limit per weight, so
    the common level of the others follows from running sums. There is one row per source here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    rows = sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(weights, (F.col("number") % len(settings.weights) + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * settings.repeats).withColumn("limit", F.col("most") / F.col("weight"))
    fuller = Window.orderBy("limit", "number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) * settings.share - F.coalesce(F.sum("most").over(fuller), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    # The level of the first source that stays below its limit holds for all that follow.
    common = F.min(F.when(F.col("limit") > F.col("level"), F.struct("limit", "number", "level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(common["level"] * F.col("weight"), F.col("most").cast("double")))
    return rows.withColumn("target", target).select("source", "number", "source_size", "target")


def mix_schedule(targets: DataFrame, settings: MixSettings, block: int) -> DataFrame:
    """Slots of the mix: ``slot, number, block``, each block of each source's target once.

    ``targets`` are the rows of ``source_targets``. Slots that the sequence still owes a source at
    its end follow after it.
    """
    spark = targets.sparkSession
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.where("target > 0").select(
        "number", F.ceil(F.col("target") / block).alias("blocks"),
        (F.sum("target").over(so_far) / F.sum("target").over(Window.partitionBy(F.lit(0)))).alias("high"))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    # Sources are found by cells of the unit interval instead of comparing every slot with every source.
    cells = 4096
    in_cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    golden = (5**0.5 - 1) / 2
    slots = spark.range(settings.slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * golden % 1).alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * cells)).join(F.broadcast(in_cells), "cell").where(
        "point >= low AND point < high").select("slot", "number", "blocks")
    # Slots are ranked per source in their own order, a stretch of slots at a time.
    slots = slots.withColumn("stretch", F.floor(F.col("slot") / 4096))
    counts = slots.groupBy("number", "stretch").count()
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    inside = Window.partitionBy("number", "stretch").orderBy("slot")
    ranked = slots.withColumn("rank", F.row_number().over(inside) - 1).join(counts, ["number", "stretch"]).select(
        "slot", "number", "blocks", (F.col("rank") + F.col("before")).alias("block"))
    given = ranked.groupBy("number").count()
    owed = (shares.join(given, "number", "left").withColumn("count", F.coalesce("count", F.lit(0))).where("count < blocks")
            .withColumn("block", F.explode(F.sequence("count", F.col("blocks") - 1)))
            .select((F.lit(settings.slots) + F.col("block")).alias("slot"), "number", "block"))
    return ranked.where("block < blocks").select("slot", "number", "block").unionByName(owed)


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings(), *, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The sized documents and the mix made of them.

    The first result has one row per row of ``docs``: ``id_col, size, source_size, target``. The
    second has one row per piece of a document in the mix: ``slot, id_col, first_word, words``, where
    ``first_word`` counts from 0 inside the document. A document's words are its runs of characters
    other than white space. Null and blank texts have none and are never taken; a null source is a
    source of its own, the last. No document is taken more than ``settings.repeats`` times.
    """
    scratch = Scratch(docs.sparkSession)
    sized = scratch.save(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = scratch.save(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")))
    words, rows = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    block = max(1, -(-int(words * settings.share) // settings.slots))
    targets = scratch.save(source_targets(sizes.drop("rows"), settings))
    known = sized.join(F.broadcast(targets), sized["source"].eqNullSafe(targets["source"])).select(
        "id", "size", "number", "source_size", "target")
    laid = running_total(known.where("size > 0"), ["number"], F.col("id"), F.col("size"), chunk_count(rows), "start")
    rounds = laid.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(settings.repeats - 1))))
    begin = F.col("round") * F.col("source_size") + F.col("start")
    pieces = (rounds.withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), F.floor("target")))
              .where("end > begin")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block)))))
    low = F.greatest("begin", F.col("block") * block)
    mixed = pieces.join(mix_schedule(targets, settings, block), ["number", "block"]).select(
        "slot", F.col("id").alias(id_col), (low - F.col("begin")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block) - low).alias("words"))
    return known.select(F.col("id").alias(id_col), "size", "source_size", "target"), mixed


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    What is taken of an id that several rows have is shared among them by size.
    """
    return words_taken(*mix_documents(read_table(spark, source_dir, "documents")))


def words_taken(sized: DataFrame, mixed: DataFrame) -> DataFrame:
    """The sized documents of ``mix_documents`` with ``taken``, the words that the mix takes of each row."""
    taken = mixed.groupBy("doc_id").agg(F.sum("words").alias("all_taken"))
    same_id = Window.partitionBy("doc_id")
    upto, size = F.sum("size").over(same_id.orderBy("size", "target").rowsBetween(Window.unboundedPreceding, 0)), F.sum("size").over(same_id)

    def share(words: Column) -> Column:
        return F.coalesce(F.floor(F.try_divide((F.col("all_taken") * words).cast("decimal(38,0)"), size)), F.lit(0)).cast("long")

    rows = sized.join(taken, "doc_id", "left").withColumn("taken", share(upto) - share(upto - F.col("size")))
    return rows.select("doc_id", "size", "source_size", "target", "taken")
