"""Near-duplicate documents by mergeable set sketches.

A document is the set of its word shingles. Its sketch has one register per hash function: the
smallest exponential value of any shingle, on an exponentially spaced scale cut to 16 bits.
Registers of a union are the maxima of the parts' registers, and two sketches agree in a
register with a chance that follows the sets' similarity. Documents that agree in a whole band
of registers become candidates, the likelihood of both sketches' registers rules out unlikely
pairs, and the full shingle sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.id_filter import IdFilter
from spendcast.llm.scratch import Scratch
from spendcast.llm.words import hash_words, mix, text_slices, word_shingles
from spendcast.sources.tables import read_table


@dataclass(frozen=True)
class SketchSettings:
    """Shingle width, link threshold in percent, sketch shape and scale, and block size.

    With 24 bands of 6 registers a pair of similarity 0.8 shares a band with a chance above
    0.999. ``slack`` is how far below the threshold a likelihood estimate may fall before its
    pair is ruled out; 0.2 is about six standard errors.
    """

    width: int = 5
    percent: int = 80
    bands: int = 24
    band_registers: int = 6
    base: float = 1.001
    slack: float = 0.2
    block: int = 1024

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def sketch(shingles: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """Registers of one non-empty set of 64-bit hashes, as 16-bit integers."""
    seeds = mix(np.arange(1, settings.registers + 1, dtype=np.uint64)) | np.uint64(1)
    largest = np.zeros(settings.registers, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[None, start:start + 4096] * seeds[:, None]
        np.maximum(largest, values.max(axis=1), out=largest)
    # The largest uniform value u gives the smallest exponential value -ln(u).
    smallest = -np.log1p(-((~largest).astype(np.float64) + 0.5) / 2.0**64)
    levels = np.floor(1.0 - np.log(smallest) / np.log(settings.base))
    return np.clip(levels + 8192, 0, 65535).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sketch of the union of two sets."""
    return np.maximum(left, right)


def likely_similar(left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray,
                   similarity: float, base: float) -> np.ndarray:
    """Which pairs have a maximum-likelihood similarity of at least ``similarity``.

    The likelihood of the counts of larger, smaller and equal registers is concave in the
    similarity, so its estimate reaches a value exactly if its slope there is not negative.
    """
    more = np.zeros((len(left), len(right)), dtype=np.int32)
    fewer = np.zeros_like(more)
    for k in range(left.shape[1]):
        a, b = left[:, k, None], right[None, :, k]
        more += a > b
        fewer += a < b
    equal = left.shape[1] - more - fewer
    total = left_sizes[:, None] + right_sizes[None, :]
    u = left_sizes[:, None] / total
    v = 1.0 - u
    ratio, log_base = (base - 1.0) / base, np.log(base)
    possible = similarity <= np.minimum(u / v, v / u)
    x, y = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    p, q = -np.log1p(-x * ratio) / log_base, -np.log1p(-y * ratio) / log_base
    dp, dq = -v * ratio / (1 - x * ratio) / log_base, -u * ratio / (1 - y * ratio) / log_base
    slope = more * dp / p + fewer * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-9)
    return possible & (slope >= 0)


_SKETCHED = "id long, n_shingles long, set_key binary, registers binary"


def _sketch_rows(batches: Iterator[pa.RecordBatch], settings: SketchSettings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, registers = [], [], []
        for _, raw, offsets in text_slices(batch.column(1)):
            hashes, firsts = hash_words(raw, offsets)
            for row in range(len(offsets) - 1):
                shingles = word_shingles(hashes[firsts[row]:firsts[row + 1]], settings.width)
                sizes.append(len(shingles))
                if len(shingles):
                    key = [mix(shingles + np.uint64(seed)).sum(dtype=np.uint64) for seed in (1, 2)]
                    keys.append(np.array(key).tobytes())
                    registers.append(sketch(shingles, settings).tobytes())
                else:
                    keys.append(None)
                    registers.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(registers, pa.binary())],
            names=["id", "n_shingles", "set_key", "registers"])


def _band_rows(batches: Iterator[pa.RecordBatch], settings: SketchSettings) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, settings.band_registers + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16)
        grouped = registers.reshape(batch.num_rows, settings.bands, settings.band_registers).astype(np.uint64)
        keys = mix((mix(grouped + np.uint64(1)) * seeds).sum(axis=2, dtype=np.uint64)
                   + np.arange(settings.bands, dtype=np.uint64))
        ids = np.repeat(batch.column(0).to_numpy(), settings.bands)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["band", "id"])


def _shingle_rows(batches: Iterator[pa.RecordBatch], settings: SketchSettings,
                  grouped: IdFilter) -> Iterator[pa.RecordBatch]:
    """The full shingle sets of the rows that may be in a candidate group."""
    for batch in batches:
        batch = batch.filter(pa.array(grouped.may_hold(batch.column(1).to_numpy())))
        for first, raw, offsets in text_slices(batch.column(2)):
            hashes, firsts = hash_words(raw, offsets)
            sets = [word_shingles(hashes[firsts[i]:firsts[i + 1]], settings.width).tobytes()
                    for i in range(len(offsets) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())],
                                             names=["id", "shingles"])


def _linked_roots(rows: pa.Table, settings: SketchSettings) -> tuple[np.ndarray, np.ndarray]:
    """Row positions ``(row, root)`` of the linked classes in one block or pair of blocks.

    Blocks compare all their rows; with two sides only rows of different sides are compared.
    """
    count = rows.num_rows
    sides = rows.column("side").to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in rows.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    registers = np.frombuffer(b"".join(rows.column("registers").to_pylist()), dtype=np.uint16).reshape(count, -1)
    two_sided = len(np.unique(sides)) == 2
    left = np.flatnonzero(sides == 0) if two_sided else np.arange(count)
    right = np.flatnonzero(sides == 1) if two_sided else left
    parent = np.arange(count)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    shared = None
    for start in range(0, len(left), 256):
        rows_a = left[start:start + 256]
        likely = likely_similar(registers[rows_a], registers[right], sizes[rows_a], sizes[right],
                                settings.percent / 100 - settings.slack, settings.base)
        if not two_sided:
            likely &= rows_a[:, None] < right[None, :]
        verified = np.count_nonzero(likely) > 4096
        if verified:
            shared = _shared_shingles(sets) if shared is None else shared
            likely &= _similar_pairs(shared, rows_a, right, sizes, settings.percent)
        for i, j in zip(*np.nonzero(likely)):
            a, b = root(rows_a[i]), root(right[j])
            if a != b and (verified or _similar(sets[rows_a[i]], sets[right[j]], settings.percent)):
                parent[max(a, b)] = min(a, b)
    roots = np.array([root(i) for i in range(count)])
    moved = np.flatnonzero(roots != np.arange(count))
    return moved, roots[moved]


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _shared_shingles(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted-by-column entries ``(column, row)`` of shingles that at least two rows have."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    often = counts[columns] > 1
    columns, owners = columns[often], owners[often]
    order = np.argsort(columns, kind="stable")
    return np.unique(columns[order], return_inverse=True)[1], owners[order]


def _similar_pairs(shared: tuple[np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray, sizes: np.ndarray,
                   percent: int) -> np.ndarray:
    """Which pairs reach the threshold, counting common shingles by 0/1 matrix products."""
    columns, owners = shared
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    position = np.full(len(sizes), -1)
    last = columns[-1] + 1 if len(columns) else 0
    for start in range(0, last, 4096):
        low, high = np.searchsorted(columns, [start, start + 4096])
        own, col = owners[low:high], columns[low:high] - start
        sides = []
        for rows in (left, right):
            position[:] = -1
            position[rows] = np.arange(len(rows))
            matrix = np.zeros((len(rows), 4096), dtype=np.float32)
            here = position[own]
            matrix[here[here >= 0], col[here >= 0]] = 1
            sides.append(matrix)
        common += sides[0] @ sides[1].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    return 100.0 * common >= percent * union


def _link_rows(batches: Iterator[pa.RecordBatch], settings: SketchSettings) -> Iterator[pa.RecordBatch]:
    """Verified links of each group of consecutive rows with equal ``(part, block_a, block_b)``."""
    waiting: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        rows, roots = _linked_roots(table, settings)
        ids = table.column("id").to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(ids[roots])], names=["a", "b"])

    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            key = tuple(keys[low])
            if waiting and key != current:
                yield flush()
                waiting = []
            current = key
            waiting.append(batch.slice(low, high - low))
    if waiting:
        yield flush()


def near_duplicate_classes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                           settings: SketchSettings = SketchSettings()) -> DataFrame:
    """Class of near-duplicates of every row: ``id_col, n_shingles, component_id, kept``.

    ``docs`` needs unique integer ids; other columns are ignored. Two texts are linked if their
    shingle sets overlap by at least ``settings.percent`` of their union, and a class is what
    links reach; its id is its smallest row id, and that row is ``kept``. Texts with fewer words
    than a shingle are one shingle; null, empty and blank texts have none and stay alone.

    Equal sets are collapsed first, so exact copies cost one row. Sets that share a band form
    candidate groups; each set is in one group, and a group is compared in blocks of bounded
    size, so a group of any size spreads over many tasks and no candidate is dropped.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = scratch.save(texts.mapInArrow(partial(_sketch_rows, settings=settings), _SKETCHED))
    sets = scratch.save(sketched.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("registers").alias("registers")))

    bands = sets.select("id", "registers").mapInArrow(partial(_band_rows, settings=settings), "band long, id long")
    bands = scratch.save(bands)
    crowded = bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = scratch.save(connected_components(
        bands.join(crowded, "band").select(F.col("id").alias("a"), F.col("first").alias("b")), scratch))
    scratch.drop(bands)

    links = connected_components(_verified_links(texts, sets, groups, scratch, settings), scratch)
    classes = sets.join(links.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketched.select("id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _verified_links(texts: DataFrame, sets: DataFrame, groups: DataFrame, scratch: Scratch,
                    settings: SketchSettings) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the similar sets of each candidate group."""
    blocks = (groups.groupBy("component").agg(F.count("*").alias("n"))
              .select("component", F.ceil(F.col("n") / settings.block).cast("int").alias("blocks")))
    placed = (groups.join(blocks, "component")
              .select(F.col("node").alias("id"), F.col("component").alias("part"), "blocks",
                      F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")))
    # A row meets every block once: as the first side with later blocks, as the second with earlier ones.
    placed = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "part", F.least("own", "other").cast("long").alias("block_a"),
                      F.greatest("own", "other").cast("long").alias("block_b"),
                      (F.col("own") > F.col("other")).cast("int").alias("side")))
    grouped = IdFilter.of(groups, "node")
    wanted = grouped.mark(texts, "id").select("id", "slot", "text").mapInArrow(
        partial(_shingle_rows, settings=settings, grouped=grouped), "id long, shingles binary")
    full = scratch.save(wanted.join(groups.select(F.col("node").alias("id")), "id")
                        .join(sets.select("id", "registers"), "id"))
    keys = ["part", "block_a", "block_b"]
    compared = (placed.join(full, "id").select(*keys, "side", "id", "registers", "shingles")
                .repartition(*keys).sortWithinPartitions(*keys))
    return scratch.save(compared.mapInArrow(partial(_link_rows, settings=settings), "a long, b long"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents`` on four-word shingles."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"), settings=SketchSettings(width=4))
