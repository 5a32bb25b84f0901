"""Sparse multinomial logistic regression, fitted by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHA, BETA = 0.5, 1.0  # step size of a weight: ALPHA / (BETA + root of its summed squared gradients)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], width: int, classes: int, l1: float, l2: float,
        passes: int) -> np.ndarray:
    """Weights ``(classes, width)`` from rows of (feature positions, values, class); most of them exactly zero."""
    z, n = np.zeros((classes, width)), np.zeros((classes, width))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / ALPHA + l2), 0.0)

    for _ in range(passes):
        for at, value, label in rows:
            z_at, n_at = z[:, at], n[:, at]
            w = weights(z_at, n_at)
            error = softmax(w @ value)
            error[label] -= 1
            slope = error[:, None] * value
            grown = n_at + slope * slope
            z[:, at] = z_at + slope - (np.sqrt(grown) - np.sqrt(n_at)) / ALPHA * w
            n[:, at] = grown
    return weights(z, n)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_shards(examples: DataFrame, width: int, classes: int, l1: float = 0.02, l2: float = 0.1, passes: int = 3,
               shards: int = 4) -> np.ndarray:
    """Fit one model per shard of a bounded sample and average the weights.

    ``examples`` holds ``key`` (orders and deals the rows, so that a run can be repeated), ``at`` (feature
    positions), ``value`` and ``label`` (class number).  Only the models, whose size is fixed, reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            at, value, label = (batch.column(name) for name in ("at", "value", "label"))
            rows += [(at[i].values.to_numpy(), value[i].values.to_numpy().astype(np.float64), label[i].as_py())
                     for i in range(batch.num_rows)]
        if rows:
            yield pa.RecordBatch.from_pydict({"w": [fit(rows, width, classes, l1, l2, passes).tobytes()]})

    dealt = examples.repartition(shards, F.pmod("key", F.lit(shards))).sortWithinPartitions("key", "label")
    models = dealt.select("at", "value", "label").mapInArrow(run, "w binary").collect()
    if not models:
        return np.zeros((classes, width))
    return np.mean([np.frombuffer(m["w"]).reshape(classes, width) for m in models], axis=0)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels most likely (golden-section search)."""
    if not len(labels):
        return 1.0

    def loss(log_t):
        p = softmax(logits / np.exp(log_t))[np.arange(len(labels)), labels]
        return -np.log(np.maximum(p, 1e-12)).mean()

    low, high, ratio = np.log(0.1), np.log(10.0), (np.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))
