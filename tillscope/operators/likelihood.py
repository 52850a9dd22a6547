"""Maximum-likelihood fits whose customers stay in Spark.

A likelihood gives the log-likelihood of each row with its exact gradient and
curvature. One aggregation adds them up, so a Newton step costs one job and only
a few numbers reach the driver. Parameters are positive and fitted as logarithms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.special import digamma, log_gamma, trigamma

#: From columns of rows and the parameters to value (n), gradient (n, d) and curvature (n, d, d) of each row.
Likelihood = Callable[[pd.DataFrame, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _stack(entries: dict[tuple[int, ...], np.ndarray], n: int, *shape: int) -> np.ndarray:
    """An array with the given entries for each of ``n`` rows; pairs of numbers are mirrored."""
    out = np.zeros((n, *shape))
    for place, value in entries.items():
        out[(slice(None), *place)] = out[(slice(None), *place[::-1])] = value
    return out


def repeat_purchases(rows: pd.DataFrame, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BG/NBD likelihood of ``x`` repeat purchases, the last ``tx`` and the end ``T`` after the first; r, alpha, a, b.

    A customer is either still active or left after the last purchase, which are
    the two terms of a sum; without a repeat purchase only the first counts.
    """
    r, alpha, a, b = theta
    x, tx, T = (rows[c].to_numpy(float) for c in ("x", "tx", "T"))
    n = len(x)
    base = log_gamma(r + x) - log_gamma(r) + r * np.log(alpha) - log_gamma(a) - log_gamma(b) + log_gamma(a + b)
    base_1 = {
        (0,): digamma(r + x) - digamma(r) + np.log(alpha), (1,): r / alpha,
        (2,): digamma(a + b) - digamma(a), (3,): digamma(a + b) - digamma(b),
    }
    base_2 = {
        (0, 0): trigamma(r + x) - trigamma(r), (0, 1): 1 / alpha, (1, 1): -r / alpha**2, (2, 3): trigamma(a + b),
        (2, 2): trigamma(a + b) - trigamma(a), (3, 3): trigamma(a + b) - trigamma(b),
    }

    def term(a1: float, b1: np.ndarray, since: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One outcome: the beta function of ``a1`` and ``b1``, and the time ``since`` in the gamma part."""
        both, time = a + b + x, alpha + since
        value = log_gamma(a1) + log_gamma(b1) - log_gamma(both) - (r + x) * np.log(time)
        first = {
            (0,): -np.log(time), (1,): -(r + x) / time,
            (2,): digamma(a1) - digamma(both), (3,): digamma(b1) - digamma(both),
        }
        second = {
            (0, 1): -1 / time, (1, 1): (r + x) / time**2, (2, 3): -trigamma(both),
            (2, 2): trigamma(a1) - trigamma(both), (3, 3): trigamma(b1) - trigamma(both),
        }
        return value, _stack(first, n, 4), _stack(second, n, 4, 4)

    active, active_1, active_2 = term(a, b + x, T)
    left, left_1, left_2 = term(a + 1, np.where(x > 0, b + x - 1, 1), tx)
    left = np.where(x > 0, left, -np.inf)
    value = np.logaddexp(active, left)
    p = np.exp(left - value)[:, None]
    gap = left_1 - active_1
    curvature = active_2 + p[..., None] * (left_2 - active_2) + (p * (1 - p))[..., None] * gap[:, :, None] * gap[:, None, :]
    return base + value, _stack(base_1, n, 4) + active_1 + p * gap, _stack(base_2, n, 4, 4) + curvature


def average_spend(rows: pd.DataFrame, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma-Gamma likelihood of the mean spend ``m`` of ``x`` purchases; p, q, v."""
    p, q, v = theta
    x, m = rows["x"].to_numpy(float), rows["m"].to_numpy(float)
    n, px, total = len(x), p * x, x * m + v
    value = (
        log_gamma(px + q) - log_gamma(px) - log_gamma(q) + q * np.log(v)
        + (px - 1) * np.log(m) + px * np.log(x) - (px + q) * np.log(total)
    )
    first = {
        (0,): x * (digamma(px + q) - digamma(px) + np.log(m) + np.log(x) - np.log(total)),
        (1,): digamma(px + q) - digamma(q) + np.log(v) - np.log(total),
        (2,): q / v - (px + q) / total,
    }
    second = {
        (0, 0): x**2 * (trigamma(px + q) - trigamma(px)), (0, 1): x * trigamma(px + q), (0, 2): -x / total,
        (1, 1): trigamma(px + q) - trigamma(q), (1, 2): 1 / v - 1 / total, (2, 2): -q / v**2 + (px + q) / total**2,
    }
    return value, _stack(first, n, 3), _stack(second, n, 3, 3)


def objective(rows: DataFrame, likelihood: Likelihood, theta: np.ndarray, penalizer: float) -> tuple[float, np.ndarray, np.ndarray]:
    """-mean(log-likelihood) + penalizer * sum(theta^2), with gradient and curvature by the logarithms of ``theta``.

    ``rows`` has a weight ``w`` for each row.
    """

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for frame in frames:
            for k in range(0, len(frame), 1 << 14):
                own = frame.iloc[k : k + (1 << 14)]
                parts = likelihood(own, theta)
                w = own["w"].to_numpy(float)
                total = total + np.concatenate([[w.sum()], *(np.tensordot(w, part, 1).ravel() for part in parts)])
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    sums = rows.mapInPandas(add_up, "place int, total double").groupBy("place").agg(F.sum("total")).collect()
    d = len(theta)
    if not sums:
        return 0.0, np.zeros(d), np.zeros((d, d))
    weight, value, *rest = (total for _, total in sorted(map(tuple, sums)))
    first, second = -np.array(rest[:d]) / weight, -np.array(rest[d:]).reshape(d, d) / weight
    first, second = first + 2 * penalizer * theta, second + 2 * penalizer * np.eye(d)
    by_log = theta * first
    return -value / weight + penalizer * float(theta @ theta), by_log, second * np.outer(theta, theta) + np.diag(by_log)


def fit(rows: DataFrame, likelihood: Likelihood, size: int, penalizer: float, steps: int = 100) -> np.ndarray:
    """The ``size`` parameters at the minimum of :func:`objective`, by Newton steps from 1."""
    evaluate = lambda at: objective(rows, likelihood, np.exp(at), penalizer)
    at = np.zeros(size)
    value, first, second = evaluate(at)
    for _ in range(steps):
        if np.abs(first).max() < 1e-9:
            break
        # Where the curve bends the wrong way, its size still tells how far to go down.
        bends, axes = np.linalg.eigh(second)
        step = -axes @ (axes.T @ first / np.maximum(np.abs(bends), 1e-8))
        step *= min(1.0, 2.0 / np.abs(step).max())
        while True:
            new = evaluate(at + step)
            if np.isfinite(new[0]) and new[0] <= value + 1e-4 * first @ step + 1e-15 * abs(value):
                break
            step /= 4
            if np.abs(step).max() < 1e-12:
                return np.exp(at)
        at, (value, first, second) = at + step, new
    return np.exp(at)
