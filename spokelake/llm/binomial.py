"""Exact binomial probabilities."""

import bisect
import math

import numpy as np


def pmf(trials: int, probability: float) -> np.ndarray:
    """Return the probability of each number of successes from 0 to ``trials``."""
    if probability >= 1:
        return np.append(np.zeros(trials), 1.0)
    return np.exp([_log_pmf(count, trials, probability) for count in range(trials + 1)])


def cdf(count: int, trials: int, probability: float) -> float:
    """Return the probability of at most ``count`` successes. Requires ``0 < probability < 1``."""
    if count < 0 or count >= trials:
        return float(count >= 0)
    if count > trials * probability:
        return 1 - cdf(trials - count - 1, trials, 1 - probability)
    term = math.exp(_log_pmf(count, trials, probability))
    total = 0.0
    # Terms decrease monotonically below the mean, so stop once they no longer change the sum.
    while total + term > total:
        total += term
        term *= count * (1 - probability) / ((trials - count + 1) * probability)
        count -= 1
    return total


def critical_count(trials: int, probability: float, alpha: float) -> int:
    """Return the smallest count whose `cdf` exceeds ``alpha``."""
    counts = range(trials + 1)
    return bisect.bisect_right(
        counts, alpha, key=lambda count: cdf(count, trials, probability)
    )


def _log_pmf(count: int, trials: int, probability: float) -> float:
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(count + 1)
        - math.lgamma(trials - count + 1)
    )
    return (
        log_coefficient
        + count * math.log(probability)
        + (trials - count) * math.log1p(-probability)
    )
