"""Exact tail probabilities and confidence bounds for a binomial count."""

import math


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return P(X <= successes) for X ~ Binomial(trials, p), where 0 < p < 1."""
    if successes >= trials:
        return 1.0
    if successes > trials * p:
        return 1.0 - _lower_tail(trials - successes - 1, trials, 1 - p)
    return _lower_tail(successes, trials, p)


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        if binomial_cdf(successes, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high


def _lower_tail(successes: int, trials: int, p: float) -> float:
    """Sum the binomial PMF from ``successes`` down to zero.

    Terms only decrease below the mean, so the loop stops once they no longer change the sum.
    """
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    term = math.exp(
        log_binom_coeff
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )
    total = 0.0
    while successes >= 0 and total + term > total:
        total += term
        term *= successes * (1 - p) / ((trials - successes + 1) * p)
        successes -= 1
    return total
