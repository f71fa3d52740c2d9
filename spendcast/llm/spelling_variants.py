"""Spelling variants: words one edit away from a much more frequent word.

Every word is a path in a trie of the vocabulary and, read backwards, in a second one. Numbering the
nodes of both turns "all of the word but one position" into a pair of integers, its prefix's node and
its suffix's node. Two words that differ by one code point share such a pair, and words that share one
differ by one code point, so a grouping by pairs gives the exact neighbours without comparing texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.scratch import Scratch

#: Nodes and words are numbered from this multiple of their partition's number.
_PER_PARTITION = 1 << 40
_RESULT = "word string, form string, root string, n long, n_near long, form_n long"


def letter_runs(docs: DataFrame, min_length: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, run)`` for every maximal run of Latin letters of at least ``min_length``, A-Z lower-cased."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    runs = docs.select(F.col(id_col).cast("string").alias("id"), F.explode(found).alias("run"))
    lowered = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.withColumn("run", F.when(F.col("run").rlike("[A-Z]"), lowered).otherwise(F.col("run")))


def count_words(runs: DataFrame, *, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` of the distinct runs that are long and frequent enough; repeated rows count every time."""
    words = runs.where(F.length("run") >= min_length).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """Length of the common beginning of two texts."""
    limit = min(len(a), len(b))
    if a[:limit] == b[:limit]:
        return limit
    return next(i for i in range(limit) if a[i] != b[i])


def _number_nodes(words: DataFrame, scratch: Scratch, *, backwards: bool) -> tuple[DataFrame, dict[int, int]]:
    """``(number, key, nodes)`` of every word, and the nodes that a later partition numbered again.

    ``key`` is the word, or its reverse; ``nodes`` holds the numbers of its trie nodes from the root down.
    Words are sorted over all partitions, so a node is new exactly where a word leaves the path of the
    one before it, and ``number`` follows code-point order. A path that runs on from one partition to the
    next gets new numbers there; the returned dictionary leads back to the first ones. It holds at most
    one word's path per partition.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() * _PER_PARTITION
        before, path, rows, used = "", [first], first, first + 1
        for batch in batches:
            nodes = []
            for key in batch.column(0).to_pylist():
                kept = _shared(before, key)
                path = path[:kept + 1] + list(range(used, used + len(key) - kept))
                used += len(key) - kept
                before = key
                nodes.append(path)
            numbers = pa.array(range(rows, rows + len(nodes)), pa.int64())
            rows += len(nodes)
            yield pa.RecordBatch.from_arrays([numbers, batch.column(0), pa.array(nodes, pa.list_(pa.int64()))],
                                             names=["number", "key", "nodes"])

    key = F.reverse("word") if backwards else F.col("word")
    ordered = words.select(key.alias("key")).repartitionByRange("key").sortWithinPartitions("key")
    numbered = scratch.save(ordered.mapInArrow(number, "number long, key string, nodes array<long>"))
    row = F.struct("number", "key", "nodes")
    ends = (numbered.groupBy(F.floor(F.col("number") / _PER_PARTITION).alias("part"))
            .agg(F.min_by(row, "number").alias("first"), F.max_by(row, "number").alias("last")).orderBy("part").collect())
    again: dict[int, int] = {}
    for earlier, later in zip(ends, ends[1:]):
        for old, new in zip(earlier.last.nodes[:_shared(earlier.last.key, later.first.key) + 1], later.first.nodes):
            again[new] = again.get(old, old)
    return numbered, again


def _node_pairs(words: DataFrame, forward: dict[int, int], backward: dict[int, int]) -> DataFrame:
    """The node pairs of ``words(number, word, n, nodes, ends)``, one row each.

    ``whole`` pairs lie on both sides of a gap between two code points, the others on both sides of one
    code point. ``first`` marks the first of several equal code points in a row, any of which could be the
    inserted one.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                out: tuple[list, ...] = ([], [], [], [], [], [])
                for number, word, n, nodes, ends in zip(*(c.to_pylist() for c in part.columns)):
                    size = len(word)
                    nodes = [forward.get(x, x) for x in nodes]
                    ends = [backward.get(x, x) for x in reversed(ends)]
                    rows = 2 * size + 1
                    out[0].extend(nodes[:size] + nodes)
                    out[1].extend(ends[1:] + ends)
                    out[2].extend([n] * rows)
                    out[3].extend([-number] * rows)
                    out[4].extend([False] * size + [True] * (size + 1))
                    out[5].extend([i == 0 or word[i] != word[i - 1] for i in range(size)] + [False] * (size + 1))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, types)],
                                                 names=["prefix", "suffix", "n", "back", "whole", "first"])

    return words.select("number", "word", "n", "nodes", "ends").mapInArrow(
        pair, "prefix long, suffix long, n long, back long, whole boolean, first boolean")


def _near(member: Column, other: Column) -> Column:
    """Whether two words of one node pair are neighbours; an insertion is seen at one of its places only."""
    changed = ~member["whole"] & ~other["whole"] & (member["back"] != other["back"])
    return changed | (member["whole"] & other["first"]) | (member["first"] & other["whole"])


def near_words(pairs: DataFrame) -> DataFrame:
    """``(number, n_near, best)``: each word's neighbours and the most frequent one, ties to code-point order.

    A node pair fixes a word but for one code point, so a group has at most one member per letter and one more.
    """
    members = (pairs.groupBy("prefix", "suffix")
               .agg(F.sort_array(F.collect_list(F.struct("n", "back", "whole", "first")), asc=False).alias("members"))
               .where(F.size("members") > 1))
    each = members.select(F.explode("members").alias("word"), "members").select(
        "word", F.filter("members", lambda other: _near(F.col("word"), other)).alias("near")).where(F.size("near") > 0)
    best = F.struct(F.col("near")[0]["n"].alias("n"), F.col("near")[0]["back"].alias("back"))
    return (each.groupBy((-F.col("word.back")).alias("number"))
            .agg(F.sum(F.size("near")).alias("n_near"), F.max(best).alias("best"))
            .select("number", "n_near", F.col("best.n").alias("best_n"), (-F.col("best.back")).alias("best")))


def _follow(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(number, form, root)`` of ``forms(number, form)``, each root reached by doubling the steps."""
    roots = scratch.save(forms.withColumn("root", F.col("form")))
    while True:
        after = roots.select(F.col("number").alias("root"), F.col("root").alias("later"))
        longer = scratch.save(roots.join(after, "root", "left").select(
            "number", "form", F.coalesce("later", "root").alias("root"), F.col("later").isNotNull().alias("moved")))
        moved = not longer.where("moved").isEmpty()
        scratch.drop(roots)
        roots = longer
        if not moved:
            return roots.drop("moved")


def spelling_variants(words: DataFrame, *, times: int = 10) -> DataFrame:
    """Group the distinct words of ``words(word, n)`` with the frequent words they are slips of.

    A word's ``form`` is the most frequent word that differs from it by one inserted, deleted or replaced
    code point, if that is at least ``times`` as frequent (``times`` above 1); ``root`` follows forms to the
    last one. Words without a form are their own root. An empty table gives an empty result.
    """
    spark = words.sparkSession
    scratch = Scratch(spark)
    words = scratch.save(words.select("word", F.col("n").cast("long").alias("n")))
    if words.isEmpty():
        return spark.createDataFrame([], _RESULT)
    forward, forward_again = _number_nodes(words, scratch, backwards=False)
    backward, backward_again = _number_nodes(words, scratch, backwards=True)
    paths = scratch.save(words.join(forward.withColumnRenamed("key", "word"), "word")
                         .join(backward.select(F.reverse("key").alias("word"), F.col("nodes").alias("ends")), "word"))
    near = scratch.save(near_words(_node_pairs(paths, forward_again, backward_again)))
    named = scratch.save(paths.select("number", "word", "n").join(near, "number", "left"))
    scratch.drop(words, forward, backward, paths, near)
    forms = _follow(named.where(F.col("best_n") >= times * F.col("n")).select("number", F.col("best").alias("form")), scratch)
    names = named.select(F.col("number").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    roots = named.select(F.col("number").alias("root"), F.col("word").alias("root_word"))
    variants = forms.join(names, "form").join(roots, "root").select("number", "form_word", "root_word", "form_n")
    return named.join(variants, "number", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
