"""Least squares with an intercept, numeric features and one categorical feature.

The fit is computed from sufficient statistics, the way Spark's own normal-equation solver
works: one distributed aggregate per (group, category) cell yields counts, sums and
cross-products of standardized values. The driver then holds a matrix whose size depends
only on the number of features, categories and groups, never on the row count. Groups are
cross-validation folds or the train/test parts, so every fold fit and every R² comes out
of the same single aggregate.

Among equally fitting solutions the one chosen has category effects that sum to zero and a
zero coefficient for every numeric feature that is constant over the fitting rows. A
category not seen when fitting (or a NULL) contributes nothing to a prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class CellStats:
    """Sums over the rows of one (group, category) cell, in standardized units."""

    n: float
    sz: np.ndarray
    st: float
    szz: np.ndarray
    szt: np.ndarray
    stt: float

    def __add__(self, other: "CellStats") -> "CellStats":
        return CellStats(self.n + other.n, self.sz + other.sz, self.st + other.st,
                         self.szz + other.szz, self.szt + other.szt, self.stt + other.stt)


@dataclass
class DesignStats:
    """Sufficient statistics of a least-squares problem, per (group, category) cell."""

    features: list[str]
    target: str
    category: str | None
    means: np.ndarray
    scales: np.ndarray
    target_mean: float
    target_scale: float
    cells: dict[tuple[object, object], CellStats] = field(default_factory=dict)

    def groups(self) -> list:
        return sorted({g for g, _ in self.cells}, key=lambda g: (g is None, g))

    def categories(self, groups: Iterable | None = None) -> list[str]:
        wanted = None if groups is None else set(groups)
        cats = {c for (g, c), s in self.cells.items()
                if c is not None and s.n > 0 and (wanted is None or g in wanted)}
        return sorted(cats)

    def pooled(self, groups: Iterable) -> dict[object, CellStats]:
        """Per-category sums over the listed groups."""
        out: dict[object, CellStats] = {}
        wanted = set(groups)
        for (g, c), s in self.cells.items():
            if g in wanted:
                out[c] = out[c] + s if c in out else s
        return out


def design_stats(df: DataFrame, features: Sequence[str], target: str, category: str | None,
                 group: str | None = None) -> DesignStats:
    """Two aggregates over ``df``: location and scale per column, then per-cell cross-products."""
    cols = [*features, target]
    first = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).collect()[0]
    means = np.array([float(first[f"m_{i}"] or 0.0) for i in range(len(cols))])
    scales = np.array([float(first[f"s_{i}"] or 0.0) for i in range(len(cols))])
    scales = np.where(scales > 0, scales, 1.0)
    p = len(features)
    z = [((F.col(c).cast("double") - float(means[i])) / float(scales[i])) for i, c in enumerate(cols)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(z[i]).alias(f"sz_{i}") for i in range(p)]
    aggs.append(F.sum(z[p]).alias("st"))
    aggs += [F.sum(z[i] * z[j]).alias(f"szz_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(z[i] * z[p]).alias(f"szt_{i}") for i in range(p)]
    aggs.append(F.sum(z[p] * z[p]).alias("stt"))
    keys = [F.col(group).alias("_g") if group else F.lit(None).alias("_g"),
            F.col(category).alias("_c") if category else F.lit(None).cast("string").alias("_c")]
    rows = df.groupBy(*keys).agg(*aggs).collect()
    stats = DesignStats(list(features), target, category, means[:p], scales[:p],
                        float(means[p]), float(scales[p]))
    for r in rows:
        szz = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                szz[i, j] = szz[j, i] = float(r[f"szz_{i}_{j}"] or 0.0)
        stats.cells[(r["_g"], r["_c"])] = CellStats(
            float(r["n"]), np.array([float(r[f"sz_{i}"] or 0.0) for i in range(p)]),
            float(r["st"] or 0.0), szz, np.array([float(r[f"szt_{i}"] or 0.0) for i in range(p)]),
            float(r["stt"] or 0.0),
        )
    return stats


def _normal_equations(pooled: dict[object, CellStats], cats: list[str], p: int):
    """A'A, A't, t't and n for the design [1, z, one indicator per listed category]."""
    m = len(cats)
    dim = 1 + p + m
    ata = np.zeros((dim, dim))
    att = np.zeros(dim)
    tt, n = 0.0, 0.0
    for c, s in pooled.items():
        ata[0, 0] += s.n
        ata[0, 1:1 + p] += s.sz
        ata[1:1 + p, 1:1 + p] += s.szz
        att[0] += s.st
        att[1:1 + p] += s.szt
        tt += s.stt
        n += s.n
        if c in cats:
            k = 1 + p + cats.index(c)
            ata[0, k] += s.n
            ata[k, k] += s.n
            ata[1:1 + p, k] += s.sz
            att[k] += s.st
    ata = np.triu(ata) + np.triu(ata, 1).T
    return ata, att, tt, n


@dataclass
class LinearFit:
    """A fitted model in standardized units plus what is needed to score raw values."""

    stats: DesignStats
    categories: list[str]
    beta: np.ndarray  # [intercept, numeric..., category effects...] in standardized units

    def r2(self, groups: Iterable) -> float | None:
        """R² of this fit over the rows of ``groups``."""
        p = len(self.stats.features)
        pooled = self.stats.pooled(groups)
        if not pooled:
            return None
        ata, att, tt, n = _normal_equations(pooled, self.categories, p)
        sse = tt - 2 * self.beta @ att + self.beta @ ata @ self.beta
        sst = tt - att[0] ** 2 / n if n else 0.0
        if sst <= 0:
            return None
        return float(1.0 - sse / sst)

    def raw_terms(self) -> tuple[float, dict[str, float], dict[str, float]]:
        """Intercept, per-feature coefficients and category effects in the data's units."""
        st = self.stats
        p = len(st.features)
        b0, b, g = self.beta[0], self.beta[1:1 + p], self.beta[1 + p:]
        coef = st.target_scale * b / st.scales
        intercept = st.target_mean + st.target_scale * b0 - float(coef @ st.means)
        effects = {c: float(st.target_scale * g[i]) for i, c in enumerate(self.categories)}
        return float(intercept), {f: float(coef[i]) for i, f in enumerate(st.features)}, effects


def fit(stats: DesignStats, groups: Iterable, *, constant_tol: float = 1e-9, l2: float = 0.0) -> LinearFit:
    """Least squares over the rows of ``groups`` with the tie-breaking rules of this module.

    ``l2`` adds a ridge penalty ``l2 · n · |b|²`` on the standardized numeric coefficients
    (the intercept and category effects are not penalized); 0 gives plain least squares.
    """
    groups = list(groups)
    p = len(stats.features)
    cats = stats.categories(groups)
    pooled = stats.pooled(groups)
    ata, att, _, n = _normal_equations(pooled, cats, p)
    if n == 0:
        raise ValueError("no rows to fit")
    # Numeric features constant over the fitting rows get coefficient 0.
    mean_z = ata[0, 1:1 + p] / n
    var_z = np.diag(ata[1:1 + p, 1:1 + p]) / n - mean_z ** 2
    keep = [j for j in range(p) if var_z[j] > constant_tol]
    m = len(cats)
    # Columns of T map reduced parameters to the full vector: intercept, kept features,
    # and m-1 free category effects with the last one minus their sum.
    cols = []
    e = np.eye(1 + p + m)
    cols.append(e[0])
    cols += [e[1 + j] for j in keep]
    for i in range(m - 1):
        cols.append(e[1 + p + i] - e[1 + p + m - 1])
    t = np.array(cols).T
    penalty = np.zeros((1 + p + m, 1 + p + m))
    for j in keep:
        penalty[1 + j, 1 + j] = l2 * n
    lhs = t.T @ (ata + penalty) @ t
    rhs = t.T @ att
    theta, *_ = np.linalg.lstsq(lhs, rhs, rcond=None)
    return LinearFit(stats, cats, t @ theta)


@dataclass
class LinearModel:
    """A scoring rule in raw units: intercept + Σ coef·x + effect[category]."""

    intercept: float
    coefficients: dict[str, float]
    category: str | None
    effects: dict[str, float]

    @classmethod
    def from_fit(cls, fitted: LinearFit) -> "LinearModel":
        intercept, coef, effects = fitted.raw_terms()
        return cls(intercept, coef, fitted.stats.category, effects)

    def terms(self, category_prefix: str = "") -> list[tuple[str, float]]:
        out = [("intercept", self.intercept)]
        out += list(self.coefficients.items())
        out += [(f"{category_prefix}{c}", v) for c, v in sorted(self.effects.items())]
        return out

    def prediction(self, columns: dict[str, Column] | None = None) -> Column:
        """Raw prediction as a native expression; NULL when any numeric input is NULL."""
        columns = columns or {}
        expr = F.lit(self.intercept)
        for name, coef in self.coefficients.items():
            expr = expr + F.lit(coef) * columns.get(name, F.col(f"`{name}`")).cast("double")
        if self.category and self.effects:
            cat = columns.get(self.category, F.col(self.category))
            effect = None
            for c, v in self.effects.items():
                effect = F.when(cat == F.lit(c), F.lit(v)) if effect is None else effect.when(cat == F.lit(c), F.lit(v))
            expr = expr + effect.otherwise(F.lit(0.0))
        return expr

    def sql_expression(self, names: dict[str, str] | None = None) -> str:
        """The same prediction as SQL text over the given column names."""
        names = names or {}
        parts = [repr(float(self.intercept))]
        for name, coef in self.coefficients.items():
            parts.append(f"{float(coef)!r} * CAST({names.get(name, f'`{name}`')} AS DOUBLE)")
        if self.category and self.effects:
            cat = names.get(self.category, f"`{self.category}`")
            whens = " ".join(f"WHEN {cat} = '{c}' THEN {float(v)!r}" for c, v in sorted(self.effects.items()))
            parts.append(f"(CASE {whens} ELSE 0.0 END)")
        return " + ".join(parts)

    def pipeline(self, output: str = "prediction", absolute: bool = False) -> PipelineModel:
        """Preprocessing and model as one ``PipelineModel`` (a single SQL stage)."""
        expr = self.sql_expression()
        if absolute:
            expr = f"abs({expr})"
        return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {expr} AS {output} FROM __THIS__")])

    def register_sql_function(self, spark: SparkSession, name: str, arg_types: dict[str, str],
                              absolute: bool = True) -> None:
        """Make the scorer callable by name from SQL and from DataFrame code (``F.call_function``)."""
        args = ", ".join(f"{a} {t}" for a, t in arg_types.items())
        expr = self.sql_expression({a: a for a in arg_types})
        if absolute:
            expr = f"abs({expr})"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS DOUBLE RETURN {expr}")


def grid_scores(stats: DesignStats, groups: Sequence, penalties: Sequence[float]) -> list[tuple[float, object, float | None]]:
    """(penalty, held-out group, R²) for every penalty and every group fitted on the others.

    All fits reuse the same per-cell statistics, so a grid costs no extra pass over the data.
    """
    out = []
    for penalty in penalties:
        for g in groups:
            others = [x for x in groups if x != g]
            out.append((float(penalty), g, fit(stats, others, l2=penalty).r2([g])))
    return out
