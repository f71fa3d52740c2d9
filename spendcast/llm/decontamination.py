"""Finding benchmark passages inside documents, small edits included.

A random walk over a run of words emits, at each step, the word it stands on and then stays or
moves on, depending on the step and the word. Two runs at a small edit distance walk mostly in
step, so their emitted sequences differ in few positions. A trial samples a few positions of
the walk as a key; documents and benchmark items are walked from every word, as far as a walk stays inside its
item, and equal keys make candidates. Several trials raise the recall, and the edit distance
between the item and the best-matching passage decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from spendcast.llm.words import LETTER_CLASSES, hash_words, mix, text_slices
from spendcast.sources.tables import read_table

_TABLE = 1 << 16


@dataclass(frozen=True)
class DecontaminationSettings:
    """``edit_share``: edited words allowed per item word. Walks take up to ``steps`` steps, but no more than their item
    has words; the first step is always among the ``samples``, which lie on at least ``least_words`` different words
    of a longer item. With these settings, 98% of the items of any length are found
    at the full number of edits, and nearly all at fewer. Items are searched ``block_items`` at a time, each block in
    a pass over the documents, so a task's memory does not grow with the benchmark."""

    edit_share: float = 0.2
    trials: int = 8
    samples: int = 6
    steps: int = 8
    least_words: int = 4
    block_items: int = 20_000


@dataclass(frozen=True)
class _Trial:
    """Sampled steps of one trial, lookup tables for partial keys, and the items' sorted full keys."""

    seed: int
    samples: np.ndarray
    tables: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    anchors: np.ndarray


def _moves(words: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Which walks go on to the next word; it depends on the step and the word alone."""
    return ((words * np.uint64(seed) >> np.uint64(40 + step)) & np.uint64(1)).astype(np.int64)


def _walk(words: np.ndarray, seed: int, samples: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Walk from every word; ``(starts, keys)`` of the walks whose partial keys all have an entry in ``tables``.

    ``words`` ends with enough spare words for the longest walk; no walk starts there.
    """
    starts = places = np.arange(len(words) - int(samples[-1]) - 1)
    key, sampled = np.zeros(len(starts), dtype=np.uint64), 0
    for step in range(int(samples[-1]) + 1):
        if step == samples[sampled]:
            key = mix(key + words[places])
            found = tables[sampled][(key & np.uint64(_TABLE - 1)).astype(np.int64)]
            starts, places, key = starts[found], places[found], key[found]
            sampled += 1
        places = places + _moves(words[places], seed, step)
    return starts, key


def _trial(items: list[np.ndarray], chosen: list[int], seed: int, samples: np.ndarray, most_wanted: int) -> _Trial:
    """Keys of all walks inside the ``chosen`` items that sample a third of the item's words, or ``most_wanted`` of them.

    A walk that hardly moves says little about its item and would meet common words everywhere.
    """
    words = np.concatenate([items[i] for i in chosen])
    sizes = np.array([len(items[i]) for i in chosen])
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends, places = begins + np.repeat(sizes, sizes), np.arange(len(words))
    key, partial_keys, inside = np.zeros(len(words), dtype=np.uint64), [], np.ones(len(words), dtype=bool)
    sampled, last = np.zeros(len(words), dtype=np.int64), np.full(len(words), -1)
    for step in range(int(samples[-1]) + 1):
        inside &= places < ends
        at = words[np.minimum(places, len(words) - 1)]
        if step in samples:
            key = mix(key + at)
            partial_keys.append(key)
            sampled, last = sampled + (places != last), places
        places = places + _moves(at, seed, step)
    inside &= sampled >= np.repeat(np.minimum((sizes + 2) // 3, most_wanted), sizes)
    tables = []
    for keys in partial_keys:
        table = np.zeros(_TABLE, dtype=bool)
        table[(keys[inside] & np.uint64(_TABLE - 1)).astype(np.int64)] = True
        tables.append(table)
    order = np.flatnonzero(inside)[np.argsort(key[inside])]
    return _Trial(seed, samples, tables, key[order], np.repeat(chosen, sizes)[order], (np.arange(len(words)) - begins)[order])


def build_trials(items: list[np.ndarray], settings: DecontaminationSettings) -> list[_Trial]:
    """Keys of all items. Those of at least ``steps`` words share their trials; shorter ones share by length."""
    random = np.random.default_rng(11)
    by_steps: dict[int, list[int]] = {}
    for item, words in enumerate(items):
        if len(words):
            by_steps.setdefault(min(settings.steps, len(words)), []).append(item)
    trials = []
    for steps, chosen in sorted(by_steps.items()):
        for _ in range(settings.trials):
            later = random.choice(np.arange(1, steps), min(settings.samples, steps) - 1, replace=False) if steps > 1 else []
            trials.append(_trial(items, chosen, int(random.integers(1, 2**62)) | 1, np.append(0, np.sort(later)).astype(np.int64), settings.least_words))
    return trials


def passage_edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any run of ``words``, and where the best run ends."""
    columns = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for count, word in enumerate(item, 1):
        following = np.minimum(row + 1, np.append(count, row[:-1] + (words != word)))
        row = np.minimum.accumulate(following - columns) + columns
    end = int(np.argmin(row))
    return int(row[end]), end


def find_passages(words: np.ndarray, firsts: np.ndarray, items: list[np.ndarray], trials: list[_Trial],
                  settings: DecontaminationSettings) -> list[tuple[int, int, int, int]]:
    """``(row, item, edits, first word)`` of the best match of every item found in every row."""
    candidates = [np.zeros((0, 3), dtype=np.int64)]
    allowances = np.array([int(settings.edit_share * len(item)) for item in items], dtype=np.int64)
    for trial in trials:
        padded = np.append(words, np.zeros(int(trial.samples[-1]) + 1, dtype=np.uint64))
        starts, keys = _walk(padded, trial.seed, trial.samples, trial.tables)
        low, high = np.searchsorted(trial.keys, keys), np.searchsorted(trial.keys, keys, side="right")
        counts = high - low
        hits = np.repeat(np.arange(len(keys)), counts)
        entries = np.arange(len(hits)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        found = trial.items[entries]
        blocks = (starts[hits] - trial.anchors[entries]) // (allowances[found] + 1)
        rows = np.searchsorted(firsts, starts[hits], side="right") - 1
        candidates.append(np.stack([rows, found, blocks], axis=1))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for row, item, block in np.unique(np.concatenate(candidates), axis=0).tolist():
        wanted, allowed = items[item], int(allowances[item])
        low = max(int(firsts[row]), block * (allowed + 1) - allowed)
        high = min(int(firsts[row + 1]), (block + 1) * (allowed + 1) + len(wanted) + allowed)
        if np.isin(words[low:high], wanted).sum() < len(wanted) - allowed:
            continue
        edits, end = passage_edits(wanted, words[low:high])
        begin = max(int(firsts[row]), low + end - len(wanted)) - int(firsts[row])
        if edits <= allowed and (edits, begin) < best.get((row, item), (allowed + 1, 0)):
            best[row, item] = (edits, begin)
    return [(row, item, edits, begin) for (row, item), (edits, begin) in best.items()]


def item_words(texts: list[str | None]) -> list[np.ndarray]:
    """Word hashes of each text; none for null and blank texts."""
    found = []
    for _, raw, offsets in text_slices(pc.utf8_lower(pa.array(texts, pa.string()))):
        words, firsts = hash_words(raw, offsets, LETTER_CLASSES)
        found += [words[firsts[i]:firsts[i + 1]] for i in range(len(offsets) - 1)]
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      settings: DecontaminationSettings = DecontaminationSettings()) -> DataFrame:
    """Benchmark items found in documents: ``id_col, item_col, edits, item_words, first_word``.

    One row per document and item whose words, punctuation and letter case aside, occur in one
    passage of the document with at most ``settings.edit_share`` of them edited; the passage with
    the fewest edits is reported. Every word of every text starts a search. Texts and items that
    are null or have no words match nothing; repeated items are reported under each id.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"`{id_col}` {id_type.simpleString()}, `{item_col}` {item_type.simpleString()}, edits int, item_words int, first_word long"
    found, block = None, []

    def search(rows: list) -> DataFrame:
        items, ids = item_words([r[1] for r in rows]), pa.array([r[0] for r in rows], to_arrow_type(item_type))
        trials = build_trials(items, settings)

        def search_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, raw, offsets in text_slices(pc.utf8_lower(batch.column(1))):
                    words, firsts = hash_words(raw, offsets, LETTER_CLASSES)
                    matches = find_passages(words, firsts, items, trials, settings)
                    if matches:
                        rows, which, edits, begins = (np.array(x) for x in zip(*matches))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(rows + first)), ids.take(pa.array(which)),
                             pa.array(edits, pa.int32()), pa.array([len(items[i]) for i in which], pa.int32()),
                             pa.array(begins, pa.int64())], names=[id_col, item_col, "edits", "item_words", "first_word"])

        return docs.select(id_col, text_col).mapInArrow(search_rows, schema)

    for row in benchmark.select(item_col, item_text_col).toLocalIterator():
        block.append(row)
        if len(block) == settings.block_items:
            found, block = search(block) if found is None else found.unionByName(search(block)), []
    if block:
        found = search(block) if found is None else found.unionByName(search(block))
    return spark.createDataFrame([], schema) if found is None else found


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items leaked into ``documents``, with their place and number of edited words."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
