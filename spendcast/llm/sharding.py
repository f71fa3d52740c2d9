"""Sharding documents into files of nearly equal bytes, equal texts together.

Groups of equal texts cannot be divided, so the shards are balanced by differencing: every group
starts as a partial partition with one filled shard, and the two partial partitions of largest
spread are merged again and again, the fullest shard of one onto the emptiest of the other.
Light groups are first packed into small bundles, chunk by chunk in parallel. Heavier groups stay
alone, and all bundles and heavier groups are differenced in one pass: their number is bounded, and
the bundles are many enough to make up for groups of any weight.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.running import chunk_count, running_total
from spendcast.llm.scratch import Scratch
from spendcast.sources.tables import read_table

GROUPS_PER_CHUNK = 16_384
#: A group is light if it has less than this part of all bytes; a bundle has less than twice that.
BUNDLES = 50_000


def difference(partials: list[list[int]]) -> list[list[int]]:
    """For each partial partition, the shard that each of its parts goes to.

    All partial partitions have the same number of parts; so has the result.
    """
    if not partials:
        return []
    shards = len(partials[0])
    sums, order, merges = [], [], []
    for parts in partials:
        ranked = sorted(range(shards), key=lambda k: -parts[k])
        order.append(ranked)
        sums.append([parts[k] for k in ranked])
    heap = [(s[-1] - s[0], i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joined = [sums[a][k] + sums[b][shards - 1 - k] for k in range(shards)]
        ranked = sorted(range(shards), key=lambda k: -joined[k])
        least = joined[ranked[-1]]
        merges.append((a, b, ranked))
        sums.append([joined[k] - least for k in ranked])
        heapq.heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))
    placed: list[list[int]] = [[] for _ in sums]
    placed[-1] = list(range(shards))
    for node in range(len(sums) - 1, len(partials) - 1, -1):
        a, b, ranked = merges[node - len(partials)]
        target = [0] * shards
        for position, k in enumerate(ranked):
            target[k] = placed[node][position]
        placed[a], placed[b] = target, target[::-1]
    result = []
    for ranked, target in zip(order, placed):
        shard_of = [0] * shards
        for position, k in enumerate(ranked):
            shard_of[k] = target[position]
        result.append(shard_of)
    return result


def shard_by_bytes(docs: DataFrame, shards: int = 8, *, id_col: str = "doc_id", text_col: str = "text",
                   keep_text: bool = True) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot`` columns; earlier columns of these names are replaced.

    ``size`` is the text's UTF-8 bytes plus one (a line end); a null text counts one and null texts
    are one group. Every row gets a shard from 0 and a gapless slot in it. Rows with equal texts
    share a shard, and the shards' bytes are as equal as such groups allow, to within a bundle of
    light groups. Without ``keep_text`` the texts stay out of the result and of every shuffle.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    docs = docs.drop("size", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1,
        "_group": F.coalesce(F.unhex(F.md5(F.col(text_col).cast("binary"))), F.lit(b""))})
    docs = docs if keep_text else docs.drop(text_col)
    groups = scratch.save(docs.groupBy("_group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
    totals = groups.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    chunks = max(1, -(-totals[0] // GROUPS_PER_CHUNK))
    bundle_bytes = max(1, totals[2] // BUNDLES)

    def bundle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "_group"], ascending=False)
        light = rows["bytes"] < bundle_bytes
        alone = int((~light).sum())
        filled = rows["bytes"].where(light, 0).cumsum() // bundle_bytes
        rows["bundle"] = (alone + filled).where(light, range(len(rows)))
        return rows

    chunked = groups.select("_group", "bytes", F.pmod(F.xxhash64("_group"), F.lit(chunks)).alias("chunk"))
    placed = scratch.save(chunked.groupBy("chunk").applyInPandas(bundle, "_group binary, bytes long, chunk long, bundle long"))
    # At most BUNDLES groups and as many bundles, and one more bundle for each chunk.
    bundles = placed.groupBy("chunk", "bundle").agg(F.sum("bytes")).orderBy("chunk", "bundle").collect()
    targets = difference([[size, *[0] * (shards - 1)] for _, _, size in bundles])
    shard_of_bundle = spark.createDataFrame(
        pd.DataFrame([(chunk, number, target[0]) for (chunk, number, _), target in zip(bundles, targets)],
                     columns=["chunk", "bundle", "shard"]), "chunk long, bundle long, shard int")
    sharded = docs.join(placed.join(shard_of_bundle, ["chunk", "bundle"]).select("_group", "shard"), "_group").drop("_group")
    return running_total(sharded, ["shard"], F.col(id_col), F.lit(1), chunk_count(totals[1]), "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of nearly equal bytes, without the texts themselves."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return shard_by_bytes(docs, keep_text=False).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
