"""Gradient-boosted regression trees over a few compact columns per row.

Numbers are cut into at most a few hundred bins at their quantiles, which come from one mergeable sketch per
task. A category feature offers one split per value, "equals this value or not", which is what a tree
finds in 0/1 indicator columns, but a row keeps the value's hash instead of the indicators. Memory
per row is therefore the same for ten categories and for millions.

Rows are kept in blocks, in which every feature value is replaced by its place among the block's values, so that
sums per value are counted up without sorting. A tree grows from the top by levels, one job each. Every task sums what is
left to explain in its block per (node, feature, value), and these sums are brought together to find the
best splits. Only splits reach the driver. Where there are too few rows to share out, they are one block and need one job.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.sources.tables import ensure_rdd_checkpoint_dir

_SPLITS = "node long, feature long, value long, rest double, rows long, gain double"
_TREES = "array<array<struct<f:int,c:bigint,t:double,l:int,v:double>>>"
#: Stands for a null category; no split is made for it.
_MISSING = -(2**63)
#: A block is one record and the work of one task. It has up to about so many rows, fewer where there are cores for more blocks.
_BLOCK_ROWS = 1 << 18
_BLOCKS = "codes binary, keys binary, sizes binary, rest binary"


@dataclass
class Tree:
    """Nodes as ``(feature, value, left child, mean)``; the feature is -1 in a leaf.

    The right child follows the left one. A row goes right if its number's bin is above the node's
    value or its category's hash is that value.
    """

    nodes: list[tuple[int, int, int, float]] = field(default_factory=lambda: [(-1, 0, 0, 0.0)])

    def reached(self, values: np.ndarray, numbers: int, depth: int, keys: Sequence[np.ndarray] = ()) -> np.ndarray:
        """The node that each row reaches after at most ``depth`` splits; the first ``numbers`` features are binned.

        ``values`` has one line per feature. With ``keys``, it holds places among a feature's sorted keys.
        """
        feature, value, left, _ = (np.array(x) for x in zip(*self.nodes))
        binned = feature < numbers
        low, high = np.where(binned, value + 1, value), np.where(binned, 2**63 - 1, value)
        for k, known in enumerate(keys):
            at = feature == k
            low[at], high[at] = np.searchsorted(known, low[at]), np.searchsorted(known, high[at], side="right") - 1
        # A leaf's rows stay where they are: nothing lies between 1 and 0.
        leaf = feature < 0
        feature[leaf], low[leaf], high[leaf], left[leaf] = 0, 1, 0, np.flatnonzero(leaf)
        rows = values.shape[1]
        node, flat, place, starts = np.zeros(rows, dtype=np.int64), values.ravel(), np.arange(rows), feature * rows
        for _ in range(depth):
            found = flat[starts[node] + place]
            node = left[node] + ((found >= low[node]) & (found <= high[node]))
        return node

    def means(self) -> np.ndarray:
        return np.array([mean for *_, mean in self.nodes])

    def split(self, splits: list[tuple], totals: dict[int, tuple[float, int]]) -> dict[int, tuple[float, int]]:
        """Apply each open node's best split; returns the sum and number of rows of the new open nodes."""
        opened = {}
        for node, feature, value, rest, rows, _ in sorted(splits, key=lambda s: (-s[5], s[1], s[2])):
            if node not in totals:
                continue
            all_rest, all_rows = totals.pop(node)
            left = len(self.nodes)
            self.nodes[node] = (feature, value, left, self.nodes[node][3])
            for child_rest, child_rows in ((all_rest - rest, all_rows - rows), (rest, rows)):
                opened[len(self.nodes)] = (child_rest, child_rows)
                self.nodes.append((-1, 0, 0, child_rest / child_rows))
        return opened


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: the features it reads, the numbers' bins, the mean label, the learning rate and the trees."""

    numbers: list[str]
    categories: list[str]
    bins: list[np.ndarray]
    base: float
    rate: float
    depth: int
    trees: list[Tree]

    def sql(self) -> str:
        """The prediction as a SQL expression over the feature columns."""
        count = len(self.numbers)
        trees = json.dumps([[{"f": f, "c": c, "t": float(self.bins[f][c]) if 0 <= f < count else 0.0, "l": left, "v": v * self.rate}
                             for f, c, left, v in tree.nodes] for tree in self.trees])
        numbers = ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in self.numbers)
        hashes = ", ".join(_hash_sql(c) for c in self.categories)
        node = "tree[place]"
        right = f"IF({node}.f < {count}, row.n[{node}.f] > {node}.t, row.c[{node}.f - {count}] = {node}.c)"
        leaf = (f"aggregate(sequence(1, {self.depth}), 0, (place, step) -> "
                f"IF({node}.f < 0, place, {node}.l + IF({right}, 1, 0)))")
        # The one-element array binds a row's features once for all trees.
        return (f"element_at(transform(array(named_struct('n', array({numbers}), 'c', array({hashes}))), row -> "
                f"aggregate(from_json('{trees}', '{_TREES}'), CAST({self.base!r} AS DOUBLE), "
                f"(total, tree) -> total + tree[{leaf}].v)), 1)")

    def prediction(self) -> Column:
        """The prediction as a column, computed for many rows at a time."""
        def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in batches:
                columns = [c.to_numpy() for c in batch]
                values = np.stack([*[np.searchsorted(t, c) for t, c in zip(self.bins, columns)], *columns[len(self.bins):]])
                total = np.full(values.shape[1], self.base)
                for tree in self.trees:
                    total += self.rate * tree.means()[tree.reached(values, len(self.bins), self.depth)]
                yield pd.Series(total)

        inputs = [*[F.col(c).cast("double") for c in self.numbers], *[F.expr(_hash_sql(c)) for c in self.categories]]
        return F.pandas_udf(predict, "double")(*inputs)

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"bins": [t.tolist() for t in self.bins], "trees": [tree.nodes for tree in self.trees]})

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        found = json.loads(text)
        return cls(**found | {"bins": [np.array(t) for t in found["bins"]], "trees": [Tree([tuple(n) for n in nodes]) for nodes in found["trees"]]})


class BoostedTreesStage(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds the prediction of fitted trees; it is saved and loaded with its pipeline."""

    model = Param(Params._dummy(), "model", "fitted trees as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, model: str | None = None, outputCol: str = "prediction") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), BoostedTrees.from_json(self.getOrDefault(self.model)).prediction())


def _hash_sql(column: str) -> str:
    return f"IF(`{column}` IS NULL, {_MISSING + 1} - 1, xxhash64(`{column}`))"


def _summed(keys: Sequence[np.ndarray], rest: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Sums of ``rest`` and ``rows`` per distinct combination of ``keys``, in the keys' order."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    starts = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
    return [*[k[starts] for k in keys], np.add.reduceat(rest[order], starts), np.add.reduceat(rows[order], starts)]


def _best_splits(sums: Sequence[np.ndarray], totals: dict[int, tuple[float, int]], numbers: int) -> list[np.ndarray]:
    """The best split of each node among some sums; ``rest`` and ``rows`` are the right side's.

    All values of a node's number must follow each other in order.
    """
    node, feature, value, rest, rows = sums
    runs = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (feature[1:] != feature[:-1])))
    for low, high in zip(runs, np.append(runs[1:], len(node))):
        if feature[low] < numbers:  # everything above a number goes right
            rest[low:high] = rest[low:high].sum() - np.cumsum(rest[low:high])
            rows[low:high] = rows[low:high].sum() - np.cumsum(rows[low:high])
    nodes, place = np.unique(node, return_inverse=True)
    all_rest, all_rows = (np.array([totals[n][k] for n in nodes.tolist()])[place] for k in (0, 1))
    others = all_rows - rows
    gain = (rest**2 / np.maximum(rows, 1) + (all_rest - rest)**2 / np.maximum(others, 1) - all_rest**2 / all_rows)
    # A gain within rounding of the sums is none.
    good = np.flatnonzero((rows > 0) & (others > 0) & (gain > 1e-12 * (rest**2 / np.maximum(rows, 1) + 1e-300)))
    most = np.zeros(len(nodes))
    np.maximum.at(most, place[good], gain[good])
    good = good[gain[good] == most[place[good]]]
    good = good[np.lexsort((value[good], feature[good], node[good]))]
    good = good[np.unique(node[good], return_index=True)[1]]
    return [x[good] for x in (node, feature, value, rest, rows, gain)]


@dataclass(frozen=True)
class _Block:
    """Rows as places among each feature's ``keys``, its sorted values in this block, and what is left to explain."""

    codes: np.ndarray
    keys: list[np.ndarray]
    rest: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[np.ndarray], rest: np.ndarray) -> _Block:
        keys, codes = zip(*(np.unique(c, return_inverse=True) for c in columns))
        return cls(np.stack(codes).astype(np.int32), list(keys), rest)

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, keys, sizes, rest = (np.frombuffer(column[row].as_buffer(), kind) for column, kind in zip(
                    batch.columns, (np.int32, np.int64, np.int64, np.float64)))
                yield cls(codes.reshape(len(sizes), -1), np.split(keys, np.cumsum(sizes)[:-1]), rest)

    def record(self) -> pa.RecordBatch:
        parts = (self.codes, np.concatenate(self.keys), np.array([len(k) for k in self.keys]), self.rest)
        return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], names=["codes", "keys", "sizes", "rest"])

    def sums(self, node: np.ndarray, wanted: Sequence[int]) -> list[np.ndarray]:
        """``(node, feature, value, rest, rows)`` summed over the rows in ``wanted`` nodes, in the order of feature, node and
        value; missing categories are left out."""
        wanted = np.sort(wanted)
        slots = np.full(max(node.max(), wanted[-1]) + 1, -1)
        slots[wanted] = np.arange(len(wanted))
        slot = slots[node]
        use = np.flatnonzero(slot >= 0)
        slot, rest, found = slot[use], self.rest[use], []
        for feature, keys in enumerate(self.keys):
            place = slot * len(keys) + self.codes[feature][use]
            rows = np.bincount(place)
            some = np.flatnonzero(rows)
            some = some[keys[some % len(keys)] != _MISSING]
            found.append([wanted[some // len(keys)], np.full(len(some), feature), keys[some % len(keys)],
                          np.bincount(place, rest)[some], rows[some]])
        return [np.concatenate(x) for x in zip(*found)]


@dataclass(frozen=True)
class _Growth:
    """How trees grow on blocks of rows."""

    numbers: int
    depth: int
    rate: float

    def reached(self, block: _Block, tree: Tree) -> np.ndarray:
        return tree.reached(block.codes, self.numbers, self.depth, block.keys)

    def explained(self, block: _Block, grown: Sequence[Tree]) -> _Block:
        """The block with the part that ``grown`` explains taken out."""
        rest = block.rest
        for tree in grown:
            rest = rest - self.rate * tree.means()[self.reached(block, tree)]
        return _Block(block.codes, block.keys, rest)

    def tree(self, count: int, splits: Callable[[Tree, dict], list[tuple]]) -> Tree:
        """The next tree, by levels. What is left to explain sums to zero before every tree, as each takes out means."""
        tree, totals = Tree(), {0: (0.0, count)}
        for _ in range(self.depth):
            totals = tree.split(splits(tree, totals), totals)
            if not totals:
                break
        return tree

    def trees_of_block(self, block: _Block, trees: int) -> list[Tree]:
        """All trees for rows that are one block."""
        def splits(tree: Tree, totals: dict[int, tuple[float, int]]) -> list[tuple]:
            found = _best_splits(block.sums(self.reached(block, tree), list(totals)), totals, self.numbers)
            return list(zip(*(x.tolist() for x in found)))

        grown = []
        for _ in range(trees):
            grown.append(self.tree(len(block.rest), splits))
            block = self.explained(block, grown[-1:])
        return grown

    def splits(self, rows: DataFrame, parts: int, grown: list[Tree], tree: Tree, totals: dict[int, tuple[float, int]]) -> list[tuple]:
        """The best splits of the nodes in ``totals``, a few per node."""
        def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _Block.read(batches):
                block = self.explained(block, grown)
                node, feature, value, rest, count = block.sums(self.reached(block, tree), list(totals))
                # A category's splits are spread over tasks; a number's bins need each other.
                part = np.where(feature < self.numbers, feature, value) % parts
                order = np.argsort(part, kind="stable")
                sums = np.stack([node, feature, value, rest.view(np.int64), count])[:, order]
                found, starts = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([x.tobytes() for x in np.split(
                    sums, starts[1:], axis=1)][:len(found)], pa.binary())], names=["part", "sums"])

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.frombuffer(x.as_buffer(), np.int64).reshape(5, -1) for batch in batches for x in batch.column(1)]
            if sums:
                *keys, rest, count = np.concatenate(sums, axis=1)
                found = _best_splits(_summed(keys, rest.view(np.float64), count), totals, self.numbers)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["node", "feature", "value", "rest", "rows", "gain"])

        sums = rows.mapInArrow(sum_rows, "part long, sums binary").repartition("part")
        return [tuple(r) for r in sums.mapInArrow(best, _SPLITS).collect()]


def quantile_bins(rows: DataFrame, numbers: Sequence[str], bins: int) -> list[np.ndarray]:
    """Up to ``bins`` thresholds per number, at its quantiles; every value of a number with few values is one."""
    if not numbers:
        return []
    shares = [k / bins for k in range(bins + 1)]
    found = rows.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10 * bins).alias(f"q{k}") for k, c in enumerate(numbers)]).first()
    return [np.unique(np.array(q if q else [0.0]) + 0.0) for q in found]


def fit_boosted_trees(rows: DataFrame, label: str, numbers: Sequence[str], categories: Sequence[str], *, trees: int, depth: int,
                      rate: float, bins: int = 256, rows_per_task: int = 1 << 18, trees_per_pass: int = 10) -> BoostedTrees:
    """Fit squared-error boosted trees on all ``rows`` that have a label.

    ``numbers`` must have no nulls. Null categories equal no value. Where rows are summed does not change the
    splits but for rounding: up to ``rows_per_task`` rows are one task's work, as sharing them out would take longer, and more rows
    are shared out. Every ``trees_per_pass`` trees these are checkpointed with what is left to explain, so that a job walks few trees.
    """
    ensure_rdd_checkpoint_dir(rows.sparkSession)
    rows = rows.where(F.col(label).isNotNull())
    base, count = rows.agg(F.avg(F.col(label).cast("double")), F.count(F.lit(1))).first()
    thresholds = quantile_bins(rows, numbers, bins)
    growth, done = _Growth(len(numbers), depth, rate), []

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if found:
            *columns, rest = (column.to_numpy() for column in pa.Table.from_batches(found).columns)
            yield _Block.of([*[np.searchsorted(t, c) for t, c in zip(thresholds, columns)], *columns[len(thresholds):]], rest).record()

    def grow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _Block.read(batches):
            found = [json.dumps(tree.nodes) for tree in growth.trees_of_block(block, trees)]
            yield pa.RecordBatch.from_arrays([pa.array(range(trees), pa.int32()), pa.array(found, pa.string())], names=["place", "nodes"])

    inputs = [*[F.col(c).cast("double") for c in numbers], *[F.expr(_hash_sql(c)) for c in categories]]
    rows = rows.select(*[x.alias(f"x{k}") for k, x in enumerate(inputs)], (F.col(label).cast("double") - F.lit(base or 0.0)).alias("rest"))
    if count <= rows_per_task:
        grown = rows.repartition(1).mapInArrow(pack_rows, _BLOCKS).mapInArrow(grow_all, "place int, nodes string").collect()
        done = [Tree([tuple(n) for n in json.loads(nodes)]) for _, nodes in sorted(grown)]
    else:
        parts = max(2, rows.sparkSession.sparkContext.defaultParallelism, -(-count // _BLOCK_ROWS))
        rows = rows.repartition(parts).mapInArrow(pack_rows, _BLOCKS).checkpoint()
        while len(done) < trees:
            grown = []
            for _ in range(min(trees_per_pass, trees - len(done))):
                grown.append(growth.tree(count, lambda tree, totals: growth.splits(rows, parts, grown, tree, totals)))
            done += grown
            if len(done) < trees:
                rows = rows.mapInArrow(lambda batches: (growth.explained(b, grown).record() for b in _Block.read(batches)), _BLOCKS).checkpoint()
    return BoostedTrees(list(numbers), list(categories), thresholds, base or 0.0, rate, depth, done)
