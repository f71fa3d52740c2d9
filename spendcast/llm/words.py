"""Vectorised word hashing over Arrow string columns.

Words are maximal runs of bytes other than space and the control characters tab to carriage
return; A-Z count as a-z. A column's UTF-8 buffer is hashed in slices of about a megabyte, so
the memory of a task is bounded by its longest text and not by its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte classes of tokens: 0 white space, 1 letters and digits, 2 punctuation. A token is a run of one class.
TOKEN_CLASSES = np.ones(256, dtype=np.uint8)
TOKEN_CLASSES[[i for i in range(128) if not chr(i).isalnum()]] = 2
TOKEN_CLASSES[_SPACE] = 0
#: Byte classes of words: everything but white space.
WORD_CLASSES = (~_SPACE).astype(np.uint8)
#: Byte classes that leave out punctuation, so that only letters and digits make words.
LETTER_CLASSES = (TOKEN_CLASSES == 1).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_VALUES[_SPACE] = 0
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
    return table


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` for runs of rows of about ``SLICE_BYTES``.

    Null texts are empty. A text longer than a slice is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("") if len(column) else column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_starts(raw: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORD_CLASSES) -> np.ndarray:
    """Positions at which the words of some rows begin; a word never continues into the next row."""
    kinds = classes[raw]
    begins = kinds > 0
    begins[1:] &= kinds[1:] != kinds[:-1]
    heads = offsets[:-1][offsets[:-1] < len(raw)]
    begins[heads] = kinds[heads] > 0
    return np.flatnonzero(begins)


def hash_words(raw: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some rows, and per row the index of its first word (one more at the end)."""
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    lowered = _LOWER[raw]
    starts = word_starts(raw, offsets, classes)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), firsts
    values = np.where(classes > 0, _BYTE_VALUES, np.uint64(0))[lowered]
    values *= _power_table("up", _BASE, len(raw))[:len(raw)]
    hashes = np.add.reduceat(values, starts)
    hashes *= _power_table("down", _BASE_INVERSE, len(raw))[starts]
    return mix(hashes), firsts


def byte_grams(raw: np.ndarray, offsets: np.ndarray, length: int,
               classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``length`` bytes inside words, one white space byte
    before or after a word included as its end mark."""
    count = len(raw) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    lowered = _LOWER[raw]
    space = classes[lowered] == 0
    marks = np.where(space, np.uint8(32), lowered)
    value, inner = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=bool)
    for shift in range(length):
        value = value * np.uint64(257) + marks[shift:shift + count]
        if 0 < shift < length - 1:
            inner |= space[shift:shift + count]
    good = ~inner
    heads = offsets[1:-1]
    for shift in range(1, length):
        good[heads[(heads >= shift) & (heads - shift < count)] - shift] = False
    places = np.flatnonzero(good)
    return places, mix(value[places])


def word_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one shingle; none without words."""
    if not len(hashes):
        return hashes
    size = min(width, len(hashes))
    count = len(hashes) - size + 1
    value = np.full(count, size, dtype=np.uint64)
    for shift in range(size):
        value = value * _BASE + hashes[shift:shift + count]
    return np.unique(mix(value))
