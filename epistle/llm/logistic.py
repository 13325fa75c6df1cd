"""Logistic regression on rows in memory or in a table, and its use as a Spark expression."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _newton(sums: Callable, width: int, penalty: float, steps: int) -> np.ndarray:
    """Weights by Newton's method; ``sums`` gives the curvature and slope of the likelihood at some weights."""
    ridge = np.diag([penalty] * (width - 1) + [1e-3])
    w = np.zeros(width)
    for _ in range(steps):
        curvature, slope = sums(w)
        step = np.linalg.solve(curvature + ridge, slope - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights, intercept last, by Newton's method with an L2 penalty on all but the intercept."""
    x = np.column_stack([rows, np.ones(len(rows))])

    def sums(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(x @ w)
        return (x * (p * (1 - p))[:, None]).T @ x, x.T @ (labels - p)

    return _newton(sums, x.shape[1], penalty, steps)


def fit_table(rows: DataFrame, features: list[str], label: str, times: str, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """The same as :func:`fit` on a table whose rows count ``times`` each: Spark sums over it once for each step."""
    x, places = [*map(F.col, features), F.lit(1.0)], np.triu_indices(len(features) + 1)

    def sums(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = probability(linear(x[:-1], w))
        found = rows.agg(*[F.sum(F.col(times) * p * (1 - p) * x[i] * x[j]) for i, j in zip(*places)],
                         *[F.sum(F.col(times) * (F.col(label) - p) * value) for value in x]).first()
        curvature = np.zeros((len(x), len(x)))
        curvature[places] = found[:len(places[0])]
        return curvature + np.triu(curvature, 1).T, np.array(found[len(places[0]):])

    return _newton(sums, len(x), penalty, steps)


def logit(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


def linear(values: list[Column], weights: np.ndarray) -> Column:
    """The same as :func:`logit` over columns."""
    terms = [value * F.lit(float(w)) for value, w in zip(values, weights)]
    return reduce(Column.__add__, terms, F.lit(float(weights[-1])))


def probability(score: Column) -> Column:
    """The logistic function of a column."""
    return 1 / (1 + F.exp(-F.greatest(F.lit(-35.0), F.least(F.lit(35.0), score))))
