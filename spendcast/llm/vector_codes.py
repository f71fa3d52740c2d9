"""Product quantisation of vectors in whole numbers: each part of a vector becomes the index of a codebook entry.

The codebooks are fitted by Lloyd's rounds over all rows. A part of a vector is a member of the entry nearest
to it, and members live together by position, entry and a salt that divides large entries. Entries are averaged
over the members where they lie. Afterwards only members that are nearer to another entry move, in the
shuffle of the next round; all others stay in their partition.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.scratch import Scratch
from spendcast.operators.joins import broadcast_if_small
from spendcast.sources.tables import read_table


@dataclass(frozen=True)
class CodeSettings:
    """``scale`` turns components into whole numbers; members of one entry are dealt to groups of about ``members``."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    members: int = 1 << 20


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and has only finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def _parts(vector_col: str, width: int, settings: CodeSettings) -> Column:
    """A vector's parts, each ``width`` whole numbers."""
    size = width * settings.parts
    # Beyond this limit a distance would not fit a long.
    limit = F.lit(float(math.isqrt((1 << 63) // max(size, 1)) // 2))
    whole = F.transform(vector_col, lambda x: F.floor(F.greatest(F.least(x.cast("double") * settings.scale, limit), -limit)))
    whole = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(vector_col)))
    return F.array(*[F.slice(whole, i * width + 1, width) for i in range(settings.parts)])


def _cut(vectors: DataFrame, vector_col: str, width: int, settings: CodeSettings) -> DataFrame:
    """One row per part of a vector; the other columns of a vector stay with its first part."""
    others = F.struct(*[c for c in vectors.columns if c != vector_col])
    numbered = vectors.select(F.monotonically_increasing_id().alias("row"), others.alias("kept"),
                              _parts(vector_col, width, settings).alias("parts"))
    return (numbered.select("row", "kept", F.posexplode("parts").alias("position", "part"))
            .withColumn("kept", F.when(F.col("position") == 0, F.col("kept"))))


def _nearest(members: DataFrame, books: np.ndarray) -> DataFrame:
    """``members`` with ``nearest``, the closest entry of their position's codebook, and the squared ``distance``."""
    at, values = members.columns.index("position"), members.columns.index("part")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            position = batch.column(at).to_numpy()
            parts = batch.column(values).flatten().to_numpy().reshape(len(position), books.shape[2])
            distances = np.stack([((parts - books[position, entry]) ** 2).sum(axis=1) for entry in range(books.shape[1])])
            found = [pa.array(distances.argmin(axis=0), pa.int32()), pa.array(distances.min(axis=0), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "nearest", "distance"])

    added = [T.StructField("nearest", T.IntegerType()), T.StructField("distance", T.LongType())]
    return members.mapInArrow(assign, T.StructType([*members.schema.fields, *added]))


def _averages(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of its members; entries without members stay.

    Partial sums are made where the members lie; what reaches the driver is as large as the codebooks.
    """
    sums = (members.select("position", "entry", F.posexplode("part").alias("place", "value"))
            .groupBy("position", "entry", "place").agg(F.sum("value").alias("total"), F.count("*").alias("n")).collect())
    books = books.copy()
    for position, entry, place, total, n in sums:
        books[position, entry, place] = total // n
    return books


def fit_codebooks(vectors: DataFrame, scratch: Scratch, *, id_col: str = "vec_id", vector_col: str = "embedding",
                  settings: CodeSettings = CodeSettings()) -> tuple[np.ndarray, DataFrame]:
    """Codebooks of shape (parts, entries, width), and the members ``(row, kept, position, part, entry, salt)``.

    The entries start as the vectors with the smallest ids (then the smallest vectors); with fewer vectors there are
    fewer entries. Vectors should be equally long; shorter ones, and a length that the parts do not
    divide, are filled up with zeros.
    """
    usable = usable_vectors(vectors, vector_col)
    longest = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = -(-longest // settings.parts)
    seeds = (usable.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(settings.entries)
             .select(_parts(vector_col, width, settings)).collect())
    books = np.array([parts for parts, in seeds], dtype=np.int64).reshape(len(seeds), settings.parts, width).transpose(1, 0, 2)
    parts = scratch.save(_cut(usable, vector_col, width, settings))
    if not seeds:
        return books, parts.withColumn("entry", F.lit(0)).withColumn("salt", F.lit(0))
    home = ["position", "entry", "salt"]
    salts = 1 + parts.where("position = 0").count() // (settings.members * len(seeds))
    salted = parts.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)).cast("int"))
    members = scratch.save(_nearest(salted, books).withColumnRenamed("nearest", "entry").drop("distance").repartition(*home))
    scratch.drop(parts)
    for done in range(1, settings.rounds + 1):
        before, books = books, _averages(members, books)
        if done == settings.rounds or (books == before).all():
            return books, members
        placed = _nearest(members, books).drop("distance")
        stay = placed.where("nearest = entry").drop("nearest")
        move = placed.where("nearest <> entry").drop("entry").withColumnRenamed("nearest", "entry").repartition(*home)
        following = scratch.save(stay.unionByName(move))
        scratch.drop(members)
        members = following
    return books, members


def encode_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   settings: CodeSettings = CodeSettings()) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` without the vector but with its ``code`` and ``error``, and the codebooks.

    The code has two hex digits per part (up to 256 entries), the error is the squared distance to the entries it names.
    Null vectors and vectors with null or non-finite components are left out; repeated rows each get their code.
    Earlier columns named ``code`` or ``error`` are replaced.
    """
    vectors = vectors.drop("code", "error")
    books, members = fit_codebooks(vectors, Scratch(vectors.sparkSession), id_col=id_col, vector_col=vector_col, settings=settings)
    digits = F.struct("position", F.lpad(F.lower(F.hex("nearest")), 2, "0").alias("digits"))
    codes = (_nearest(members.select("row", "kept", "position", "part"), books).groupBy("row")
             .agg(F.first("kept", ignorenulls=True).alias("kept"),
                  F.concat_ws("", F.transform(F.array_sort(F.collect_list(digits)), lambda x: x["digits"])).alias("code"),
                  F.sum("distance").alias("error")))
    return codes.select("kept.*", "code", "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """Checksum of all entries' components, written as decimal numbers by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all ``embeddings``, each with its error, its label's total error and the codebooks' checksum."""
    codes, books = encode_vectors(read_table(spark, source_dir, "embeddings"))
    codes = Scratch(spark).save(codes.select("vec_id", "label", "code", "error"))
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
