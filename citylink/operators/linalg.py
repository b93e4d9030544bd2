"""Least squares from grouped moments.

Fits are reduced to sufficient statistics with ordinary aggregations (``X'X`` and ``X'y`` per
group), which Spark computes with map-side partial aggregation; only the small ``p x p`` systems
are solved, in a vectorised pandas UDF, one row per group. Fitted values are then plain Column
arithmetic. The work grows with the rows, never with a group gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def solve_normal_equations(xtx: pd.Series, xty: pd.Series) -> pd.Series:
    """Minimum-norm least-squares coefficients from flattened ``X'X`` and ``X'y``.

    When ``X'X`` is singular the fitted values are still the unique projection.
    """
    out = []
    for a, b in zip(xtx, xty):
        if a is None or b is None:
            out.append(None)
            continue
        p = len(b)
        m = np.asarray(a, dtype=float).reshape(p, p)
        v = np.asarray(b, dtype=float)
        if not np.all(np.isfinite(m)) or not np.all(np.isfinite(v)):
            out.append(None)
            continue
        # Equilibrate (unit diagonal) so features of very different scales keep their precision.
        d = np.sqrt(np.abs(np.diag(m)))
        d[d == 0] = 1.0
        scaled = m / np.outer(d, d)
        beta = np.linalg.pinv(scaled, rcond=1e-12, hermitian=True).dot(v / d) / d
        out.append(beta.tolist())
    return pd.Series(out)


def moment_aggs(features: list[Column], label: Column) -> list[Column]:
    """Aggregates of ``X'X`` (flattened, row-major) and ``X'y`` for the given feature Columns."""
    p = len(features)
    xtx = [F.sum(features[i] * features[j]) for i in range(p) for j in range(p)]
    xty = [F.sum(features[i] * label) for i in range(p)]
    return [F.array(*xtx).alias("xtx"), F.array(*xty).alias("xty")]


def fit_grouped(df: DataFrame, by: list[str], features: list[Column], label: Column) -> DataFrame:
    """Least-squares coefficients per group: ``by`` columns plus ``coef array<double>``."""
    moments = df.groupBy(*by).agg(*moment_aggs(features, label)) if by else \
        df.agg(*moment_aggs(features, label))
    return moments.withColumn("coef", solve_normal_equations("xtx", "xty")).drop("xtx", "xty")


def predict(coef: Column, features: list[Column]) -> Column:
    """``sum_k coef[k] * feature_k``."""
    total = None
    for k, f in enumerate(features):
        term = F.get(coef, k) * f
        total = term if total is None else total + term
    return total
