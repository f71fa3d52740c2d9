"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size of a side that is broadcast on the strength of a measurement.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes``, else unchanged.

    Used for the small side of a join whose large side can hold one key for a large share
    of its rows (a common category value, a large sheet): broadcasting sends no large-side
    row through a shuffle, so no task receives a hot key's rows. Above the limit the join is
    left to the planner, where adaptive execution splits skewed partitions. The size is a sum
    over all rows, made in parts; each value counts as its text plus 16 bytes.
    """
    size = F.lit(16 * len(df.columns)).cast("long")
    for name in df.columns:
        size += F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
    total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
