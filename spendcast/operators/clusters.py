"""Grouping of rows by a few numeric features around means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standard_scores(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with each feature less its mean and divided by its population deviation, or by 1 if that is 0."""
    row = df.agg(*[f(c).alias(f"{k}{i}") for i, c in enumerate(features) for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    return df.withColumns({c: (F.col(c) - F.lit(row[f"m{i}"] or 0.0)) / F.lit(row[f"s{i}"] or 1.0) for i, c in enumerate(features)})


def _distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(features, centre)), F.lit(0.0))


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """``(distance, centre)``: the squared distance to the nearest of ``centres`` and its position."""
    return F.least(*[F.struct(_distance(features, c).alias("distance"), F.lit(i).alias("centre")) for i, c in enumerate([*centres, centres[0]])])


def group_around_means(df: DataFrame, features: Sequence[str], k: int, *, share_moving: float = 0.001,
                       rounds: int = 100) -> list[list[float]]:
    """Up to ``k`` centres such that hardly any row is nearer to another group's mean than to its own.

    Each centre starts as the row farthest from those before, so no two are equal; fewer than ``k`` different rows
    give fewer. Each round is one aggregate that returns a row per group. It ends when at most
    ``share_moving`` of the rows would change their group; a group that loses all rows restarts at the row farthest from its centre.
    """
    row = F.array(*[F.col(c) for c in features])
    start = df.agg(*[F.avg(c) for c in features]).first()
    if start[0] is None:
        return []
    centres: list[list[float]] = []
    while len(centres) < k:
        away = nearest_centre(features, centres or [list(start)])["distance"]
        far = df.agg(F.max(F.struct(away.alias("distance"), row.alias("row"))).alias("far")).first().far
        if centres and not far.distance:
            break
        centres.append(list(far.row))
    before = centres
    for _ in range(rounds):
        now, earlier = nearest_centre(features, centres), nearest_centre(features, before)
        groups = df.select(now.alias("now"), earlier["centre"].alias("earlier"), row.alias("row"), *features).groupBy("now.centre").agg(
            F.count("*").alias("n"), F.count_if(F.col("earlier") != F.col("now.centre")).alias("moved"), *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(features)],
            F.max(F.struct("now.distance", "row")).alias("far")).collect()
        moved, total = sum(g.moved for g in groups), sum(g.n for g in groups)
        if before is not centres and len(groups) == len(centres) and moved <= share_moving * total:
            return before
        means = {g.centre: [g[f"mean{i}"] for i in range(len(features))] for g in groups}
        farthest = [list(g.far.row) for g in sorted(groups, key=lambda g: g.far.distance)]
        before, centres = centres, [means.get(i) or farthest.pop() for i in range(len(centres))]
    return before
