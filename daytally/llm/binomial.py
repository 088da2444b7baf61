"""Exact binomial probabilities and confidence bounds."""

import numpy as np


def probabilities(trials: int, p: float, max_successes: int) -> np.ndarray:
    """Return the binomial PMF for 0 through ``max_successes`` successes, given success probability ``p``."""
    successes = np.arange(max_successes + 1)
    if p in (0, 1):
        return (successes == trials * p).astype(float)
    log_coefficients = np.concatenate(
        [[0], np.cumsum(np.log((trials - successes[:-1]) / successes[1:]))]
    )
    return np.exp(
        log_coefficients + successes * np.log(p) + (trials - successes) * np.log1p(-p)
    )


def upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success probability at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    while successes < trials and high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if probabilities(trials, mid, successes).sum() > alpha
            else (low, mid)
        )
    return high
