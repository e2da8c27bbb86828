"""Linear classifiers without intercept, trained by full-batch gradient descent.

Every iteration is one distributed pass over the (persisted) training rows:
each partition sums the gradients of all settings still running -- a whole
parameter sweep shares the pass -- with vectorized numpy on Arrow batches, and
only one S x d block of sums per partition reaches the driver.  The plan is the
same every iteration; only the small weight matrix changes.

Rules: start at w = 0; at iteration t the step is eta = step / sqrt(t).
Logistic gradient: mean of (sigmoid(w.x) - y) x.  Hinge gradient with
s = 2y - 1: mean of -s x where s (w.x) < 1, else 0.  No penalty:
w <- w - eta g; L2: w <- w (1 - eta reg) - eta g.  From the second iteration
on, stop when ||w_t - w_(t-1)|| < tol * max(||w_t||, 1).  Predict 1 when
w.x > 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import dot
from tessera.session import ship_package


@dataclass
class GDSetting:
    """One model to train: loss 'logistic' or 'hinge', penalty None or 'l2'."""

    loss: str = "logistic"
    iterations: int = 10
    step: float = 1.0
    reg: float = 0.0
    penalty: str | None = None
    tol: float = 0.001
    weights: list[float] = field(default_factory=list)
    iterations_run: int = 0


def _partition_gradients(active: Sequence[GDSetting], width: int):
    """Arrow function summing every active setting's gradient over a partition.

    Each partition emits one row holding an S x d block of sums, so the data
    crosses to Python once per pass in Arrow batches and only S x d numbers per
    partition come back.
    """
    weights = np.array([s.weights for s in active], dtype=float).reshape(len(active), width)
    logistic = np.array([s.loss == "logistic" for s in active])
    for s in active:
        if s.loss not in ("logistic", "hinge"):
            raise ValueError(f"unknown loss {s.loss}")

    def run(batches):
        acc = np.zeros((len(active), width))
        for b in batches:
            if b.num_rows == 0:
                continue
            x = b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, width)
            y = b.column(1).to_numpy(zero_copy_only=False).astype(float)
            m = x @ weights.T
            with np.errstate(over="ignore"):
                log_coef = 1.0 / (1.0 + np.exp(-m)) - y[:, None]
            sign = (2.0 * y - 1.0)[:, None]
            hinge_coef = np.where(sign * m < 1.0, -sign, 0.0)
            coef = np.where(logistic[None, :], log_coef, hinge_coef)
            acc += coef.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([acc.ravel().tolist()], type=pa.list_(pa.float64()))], names=["g"])

    return run


def fit_gd(
    df: DataFrame,
    settings: Sequence[GDSetting],
    width: int,
    features: str = "features",
    label: str = "label",
) -> list[GDSetting]:
    """Train all ``settings`` together; returns them with weights filled in."""
    for s in settings:
        s.weights = [0.0] * width
        s.iterations_run = 0
    ship_package(df.sparkSession)
    data = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).persist()
    try:
        n = data.count()
        active = [s for s in settings if s.iterations > 0]
        t = 0
        while active and n > 0:
            t += 1
            parts = data.mapInArrow(_partition_gradients(active, width), "g array<double>").collect()
            total = np.zeros(len(active) * width)
            for r in parts:
                total += np.asarray(r["g"], dtype=float)
            grads = (total / n).reshape(len(active), width)
            still = []
            for i, s in enumerate(active):
                eta = s.step / math.sqrt(t)
                shrink = 1.0 - eta * s.reg if s.penalty == "l2" else 1.0
                old = np.asarray(s.weights, dtype=float)
                new = old * shrink - eta * grads[i]
                s.weights, s.iterations_run = new.tolist(), t
                converged = t >= 2 and np.linalg.norm(new - old) < s.tol * max(np.linalg.norm(new), 1.0)
                if not converged and t < s.iterations:
                    still.append(s)
            active = still
    finally:
        data.unpersist()
    return list(settings)


def margin(weights: Sequence[float], features: str = "features") -> Column:
    """w.x as an unrolled expression."""
    return dot(F.col(features), list(weights))


def predict(weights: Sequence[float], features: str = "features") -> Column:
    """1.0 when w.x > 0, else 0.0."""
    return F.when(margin(weights, features) > 0, 1.0).otherwise(0.0)
