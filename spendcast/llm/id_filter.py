"""A bounded bitmap of ids, to drop most rows of a large table before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 32768
MAX_BITS = 1 << 29


@dataclass(frozen=True)
class IdFilter:
    """Bits set at the hashed positions of some ids.

    No held id is ever missed; others pass by chance, so an exact join must follow. The
    bitmap has about sixteen bits per id and at most ``MAX_BITS`` (64 MB), beyond which more
    rows pass and the result stays the same.
    """

    bits: int
    words: np.ndarray

    @staticmethod
    def of(ids: DataFrame, column: str, *, hashed: bool = False) -> IdFilter:
        """Build the bitmap with a grouped aggregate; only the bitmap itself reaches the driver.

        ``hashed`` ids are hash values already and are not hashed again.
        """
        bits = _WORD_BITS
        rows = ids.count()
        while bits < min(16 * rows, MAX_BITS):
            bits *= 2
        slot = F.pmod(F.col(column) if hashed else F.xxhash64(F.col(column)), F.lit(bits))
        parts = (ids.select(F.floor(slot / _WORD_BITS).alias("part"), (slot % _WORD_BITS).alias("bit"))
                 .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")).collect())
        words = np.zeros(bits // 8, dtype=np.uint8)
        for part, bitmap in parts:
            words[part * _WORD_BITS // 8:(part + 1) * _WORD_BITS // 8] = np.frombuffer(bitmap, dtype=np.uint8)
        return IdFilter(bits, words)

    def mark(self, df: DataFrame, column: str) -> DataFrame:
        """``df`` with the position of each row's id as ``slot``."""
        return df.withColumn("slot", F.pmod(F.xxhash64(F.col(column)), F.lit(self.bits)))

    def may_hold_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Which unsigned 64-bit hashes may be among the ids of a bitmap built with ``hashed``."""
        return self.may_hold((hashes & np.uint64(self.bits - 1)).astype(np.int64))

    def may_hold(self, slots: np.ndarray) -> np.ndarray:
        """Which positions are set."""
        return (self.words[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
