"""Simple exponential smoothing as a weighted sum, so that fitting it is an ordinary aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ALPHA = 0.3


def smoothing_weight(
    position: Column, length: Column, alpha: float = DEFAULT_ALPHA
) -> Column:
    """Return the weight of observation ``position`` (1-based) in the final level of a series of ``length`` values.

    The level follows ``level(t) = alpha * y(t) + (1 - alpha) * level(t - 1)`` from the initial
    level that minimizes the squared one-step error. That initial level is itself linear in the
    observations. With ``b = 1 - alpha``, substituting it gives observation ``t`` of ``n`` the weight
    ``alpha * (b^(n - t) + b^(n + t - 1)) / (1 - b^(2n))``.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")
    decay = F.lit(1.0 - alpha)
    direct_term = F.pow(decay, length - position)
    initial_level_term = F.pow(decay, length + position - 1)
    return F.try_divide(
        alpha * (direct_term + initial_level_term), 1 - F.pow(decay, 2 * length)
    )
