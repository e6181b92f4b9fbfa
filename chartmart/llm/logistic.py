"""Logistic calibration of a few features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.sources.store import ensure_checkpoint_dir


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of features; ``weights[0]`` is the offset."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))


def _sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Slope of the log-likelihood at ``w`` and, in the rows below it, its curvature."""
    x = np.column_stack([np.ones(len(x)), x])
    p = probability(x[:, 1:], w)
    return np.vstack([x.T @ (weight * (y - p)), (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x])


def _newton(sums: Callable[[np.ndarray], np.ndarray], features: int, ridge: float) -> np.ndarray:
    w = np.zeros(1 + features)
    for _ in range(60):
        slope, *curve = sums(w)
        step = np.linalg.solve(np.array(curve) + ridge * np.eye(len(w)), slope - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1e-3) -> np.ndarray:
    """Offset and weights by Newton's method, with a small ridge so that cleanly
    parted classes have a finite answer."""
    weight = np.ones(len(y)) if weight is None else weight
    return _newton(lambda w: _sums(x, y, weight, w), x.shape[1], ridge)


def fit_logistic_rows(rows: DataFrame, features: tuple[str, ...], ridge: float = 1e-3) -> np.ndarray:
    """The same for the columns ``features`` and ``label`` of any number of rows, of which
    only sums leave the tasks."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()

    def sums(w: np.ndarray) -> np.ndarray:
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + len(w), len(w)))
            for batch in batches:
                x = np.stack([batch[c].to_numpy() for c in features], 1)
                total += _sums(x, batch["label"].to_numpy(), np.ones(len(x)), w)
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])

        parts = rows.mapInArrow(added, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
        total = np.zeros((1 + len(w)) * len(w))
        for at, value in parts.collect():
            total[at] = value
        return total.reshape(-1, len(w))

    return _newton(sums, len(features), ridge)
