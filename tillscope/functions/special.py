"""Log-gamma and its first two derivatives for arrays of positive numbers.

Small arguments are raised by eight with the recurrence of each function; there
the asymptotic series are exact to about 1e-11.
"""

from __future__ import annotations

import numpy as np

_SHIFT = np.arange(8.0)


def _raised(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``z`` raised by eight, and the eight numbers on the way there."""
    z = np.asarray(z, float)
    return z + len(_SHIFT), z[..., None] + _SHIFT


def log_gamma(z: np.ndarray) -> np.ndarray:
    w, steps = _raised(z)
    series = 1 / (12 * w) - 1 / (360 * w**3) + 1 / (1260 * w**5) - 1 / (1680 * w**7)
    return (w - 0.5) * np.log(w) - w + 0.5 * np.log(2 * np.pi) + series - np.log(steps).sum(axis=-1)


def digamma(z: np.ndarray) -> np.ndarray:
    w, steps = _raised(z)
    series = 1 / (12 * w**2) - 1 / (120 * w**4) + 1 / (252 * w**6) - 1 / (240 * w**8)
    return np.log(w) - 1 / (2 * w) - series - (1 / steps).sum(axis=-1)


def trigamma(z: np.ndarray) -> np.ndarray:
    w, steps = _raised(z)
    series = 1 / (6 * w**3) - 1 / (30 * w**5) + 1 / (42 * w**7) - 1 / (30 * w**9)
    return 1 / w + 1 / (2 * w**2) + series + (1 / steps**2).sum(axis=-1)
