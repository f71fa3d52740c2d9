"""Near-duplicate embeddings by a tiled comparison in principal-component order.

Vectors are rotated so that their leading dimensions hold most of their variance, which changes no
cosine. Tiles of vectors are compared on the leading dimensions first; what the others can add is
at most the product of the vectors' remaining norms, so that product counts as one more dimension,
and only pairs that it lifts to the threshold are compared in full. Tiles are stored once and every
task reads those that it compares, so storage grows with the vectors and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcast.llm.components import connected_components
from spendcast.llm.scratch import Scratch
from spendcast.sources.tables import read_table


@dataclass(frozen=True)
class EmbeddingSettings:
    """Smallest cosine of a link, rows of a tile, least number of leading dimensions compared first, and
    vectors that the rotation is fitted on at most; any rotation gives the same links."""

    cosine: float = 0.9
    tile: int = 4096
    step: int = 16
    fitted_rows: int = 10_000


def _packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null if a vector is null, zero, empty or has null or non-finite components."""
    for batch in batches:
        single = pa.types.is_float32(batch.column(1).type.value_type)
        lists = batch.column(1).cast(pa.large_list(pa.float32() if single else pa.float64()))
        packed: list[bytes | None] = []
        offsets = lists.offsets.to_numpy()
        values = lists.values.to_numpy(zero_copy_only=False)
        good = np.append(0, np.cumsum(~np.isfinite(values)))
        filled = np.append(0, np.cumsum(values != 0))
        usable = (good[offsets[1:]] == good[offsets[:-1]]) & (filled[offsets[1:]] > filled[offsets[:-1]])
        usable &= lists.is_valid().to_numpy(zero_copy_only=False)
        for low, high, use in zip(offsets[:-1], offsets[1:], usable):
            packed.append(values[low:high].tobytes() if use else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "vector"])


def _unit_rows(data: bytes, number: type, rotation: np.ndarray) -> np.ndarray:
    rows = np.frombuffer(data, dtype=number).reshape(-1, len(rotation)).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ rotation


def _bounded(rows: np.ndarray, leading: int) -> np.ndarray:
    """Leading dimensions and the norm of the others: products of such rows are never below the cosine."""
    others = np.linalg.norm(rows[:, leading:], axis=1, keepdims=True)
    return np.hstack([rows[:, :leading], others]).astype(np.float32)


def linked_pairs(left: np.ndarray, right: np.ndarray, cosine: float, step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of unit vectors whose cosine reaches ``cosine``, for some rows of ``left`` at a time."""
    leading = min(max(step, left.shape[1] * 3 // 8), left.shape[1])
    bounds_left, bounds_right = _bounded(left, leading), _bounded(right, leading).T
    least = np.float32(cosine - 1e-6 * (leading + 1))  # more than single precision can lose
    for start in range(0, len(left), 512):
        reach = bounds_left[start:start + 512] @ bounds_right >= least
        if np.count_nonzero(reach) * 32 > reach.size:
            a, b = np.nonzero(left[start:start + 512] @ right.T >= cosine)
            yield start + a, b
            continue
        # Few pairs are left: finish them one by one.
        open_a, open_b = np.divmod(np.flatnonzero(reach), len(right))
        linked = np.einsum("ij,ij->i", left[start + open_a], right[open_b]) >= cosine
        yield start + open_a[linked], open_b[linked]


class _Links:
    """Links found by one task: their number and the smallest id reached so far, per vector of each tile."""

    def __init__(self) -> None:
        self.tiles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, tile: int, ids: np.ndarray) -> None:
        if tile not in self.tiles:
            self.tiles[tile] = ids, np.zeros(len(ids), dtype=np.int64), ids.copy()

    def count(self, tile: int, rows: np.ndarray, copies: np.ndarray) -> None:
        links = self.tiles[tile][1]
        links += np.bincount(rows, copies, len(links)).astype(np.int64)

    def join(self, tile: int, other: int, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        """Give both ends of each link the same root; yields ``(root before, root after)`` of all that changed."""
        roots = [self.tiles[t][2] for t in {tile, other}]
        before, left, right = [r.copy() for r in roots], self.tiles[tile][2], self.tiles[other][2]
        while len(a):
            root_a, root_b = left[a], right[b]
            differ = root_a != root_b
            if not differ.any():
                break
            least = np.minimum(root_a, root_b)[differ]
            np.minimum.at(left, a[differ], least)
            np.minimum.at(right, b[differ], least)
        for old, new in zip(before, roots):
            if (old != new).any():
                yield np.unique(np.stack([old, new])[:, old != new], axis=1)


def near_duplicate_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                           settings: EmbeddingSettings = EmbeddingSettings()) -> DataFrame:
    """Links and classes of all vectors: ``id_col, n_links, component_id, kept``.

    Two vectors of the same length are linked if their cosine is at least ``settings.cosine``;
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id that links reach, and
    its vector is ``kept``. Vectors that are null, zero or empty or have null or non-finite
    components have no links. Equal vectors are compared once. Each tile is compared with each
    other, so the work grows with the square of the different vectors, spread over many tasks.
    """
    scratch = Scratch(vectors.sparkSession)
    element = vectors.schema[vector_col].dataType.elementType
    number = np.float32 if isinstance(element, T.FloatType) else np.float64
    packed = vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(
        _packed_rows, "id long, vector binary").withColumn("same", F.unhex(F.md5("vector")))
    keys = scratch.save(packed.select("id", "same"))

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed_tile(size: int, rows: pa.Table) -> pa.RecordBatch:
            ids = rows["id"].to_numpy()
            return pa.RecordBatch.from_pylist([{
                "tile": int(ids.min()), "dims": size // np.dtype(number).itemsize, "ids": ids.tobytes(),
                "copies": rows["copies"].to_numpy().tobytes(), "data": b"".join(rows["vector"].to_pylist())}], schema=tile_schema)

        tile_schema = pa.schema([("tile", pa.int64()), ("dims", pa.int32()), *[(c, pa.binary()) for c in ("ids", "copies", "data")]])
        waiting: dict[int, pa.Table] = {}
        for batch in batches:
            sizes = pc.binary_length(batch["vector"])
            for size in pc.unique(sizes).to_pylist():
                rows = pa.Table.from_batches([batch.filter(pc.equal(sizes, size))])
                rows = pa.concat_tables([waiting[size], rows]) if size in waiting else rows
                while len(rows) >= settings.tile:
                    yield packed_tile(size, rows.slice(0, settings.tile))
                    rows = rows.slice(settings.tile)
                waiting[size] = rows
        for size, rows in waiting.items():
            if len(rows):
                yield packed_tile(size, rows)

    distinct = packed.where("vector IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
    tiles = scratch.save(distinct.select("id", "copies", "vector").mapInArrow(
        pack_tiles, "tile long, dims int, ids binary, copies binary, data binary"))
    rotations = {}
    for (dims,) in tiles.select("dims").distinct().collect():
        sample = tiles.where(F.col("dims") == dims).orderBy(F.octet_length("ids").desc(), F.xxhash64("tile")).select("data")
        data = b"".join(bytes(r.data) for r in sample.limit(-(-settings.fitted_rows // settings.tile)).collect())
        rows = _unit_rows(data, number, np.eye(dims))[:settings.fitted_rows]
        rotations[dims] = np.ascontiguousarray(np.linalg.eigh(rows.T @ rows)[1][:, ::-1])

    # Of both orders of two tiles one is taken, by a rule that gives all tasks about as many pairs.
    others = tiles.select(*[F.col(c).alias(f"{c}_b") for c in tiles.columns])
    odd = F.xxhash64("tile").bitwiseXOR(F.xxhash64("tile_b")).bitwiseAND(F.lit(1)) == 1
    once = (F.col("tile") < F.col("tile_b")) == odd
    # Tasks read their tiles from storage; any other join would first write each tile once per pair.
    pairs = tiles.join(others.hint("shuffle_replicate_nl"), (F.col("dims") == F.col("dims_b")) & once).select(
        "dims", "tile", "ids", "copies", "data", "tile_b", "ids_b", "copies_b", "data_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found_rows(*columns: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "links", "root"])

        links, last, left = _Links(), None, None
        for batch in batches:
            for row in range(batch.num_rows):
                dims, tile, ids_a, copies_a, data_a, other, ids_b, copies_b, data_b = (c[row] for c in batch.columns)
                dims, tile, other = dims.as_py(), tile.as_py(), other.as_py()
                ids_a, copies_a, ids_b, copies_b = (
                    np.frombuffer(x.as_buffer(), dtype=np.int64) for x in (ids_a, copies_a, ids_b, copies_b))
                links.add(tile, ids_a.copy())
                links.add(other, ids_b.copy())
                if tile != last:
                    last, left = tile, _unit_rows(data_a.as_buffer(), number, rotations[dims])
                right = left if tile == other else _unit_rows(data_b.as_buffer(), number, rotations[dims])
                for a, b in linked_pairs(left, right, settings.cosine, settings.step):
                    if tile == other:
                        a, b = a[a != b], b[a != b]
                    else:
                        links.count(other, b, copies_a[a])
                    links.count(tile, a, copies_b[b])
                    for old, new in links.join(tile, other, a, b):
                        yield found_rows(old, np.zeros(len(old), dtype=np.int64), new)
        for ids, count, _ in links.tiles.values():
            if count.any():
                yield found_rows(ids[count > 0], count[count > 0], ids[count > 0])

    found = scratch.save(pairs.mapInArrow(compare, "id long, links long, root long"))
    scratch.drop(tiles)
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = keys.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    known = known.join(links, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return keys.join(known, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate classes of all ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
