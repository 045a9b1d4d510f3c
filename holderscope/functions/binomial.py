"""Closed-form binomial distribution expressions, accurate for any number of trials.

Probabilities use the saddle-point form of Loader (2000), "Fast and accurate computation of
binomial probabilities", which avoids cancellation error from subtracting large log-factorials.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 20! is the largest factorial that fits in a 64-bit integer.
LARGEST_EXACT_FACTORIAL = 20


def _stirling_error(n: Column) -> Column:
    """Return log(n!) minus its Stirling approximation, for n >= 1."""
    exact = (
        F.log(F.factorial(n.cast("int")))
        - (n + 0.5) * F.log(n)
        + n
        - math.log(math.tau) / 2
    )
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    return F.when(n <= LARGEST_EXACT_FACTORIAL, exact).otherwise(series)


def _log_probability(successes: Column, trials: Column, p: Column) -> Column:
    """Return the binomial log PMF for an outcome with at least one success and one failure."""
    failures = trials - successes
    excess = successes - trials * p
    deviance = successes * F.log1p(excess / (trials * p)) + failures * F.log1p(
        -excess / (trials * (1 - p))
    )
    stirling_correction = (
        _stirling_error(trials) - _stirling_error(successes) - _stirling_error(failures)
    )
    return (
        stirling_correction
        - deviance
        + F.log(trials / (math.tau * successes * failures)) / 2
    )


def expected_deviation(trials: Column, p: Column) -> Column:
    """Return the expected value of ``|X / trials - p|`` for ``X ~ Binomial(trials, p)``.

    By De Moivre's identity the sum over all outcomes reduces to one term: that of the first
    outcome above the mean.
    """
    trials = trials.cast("double")
    first_above_mean = F.floor(trials * p).cast("double") + 1
    probability = F.when(first_above_mean >= trials, p**trials).otherwise(
        F.exp(_log_probability(first_above_mean, trials, p))
    )
    deviation = 2 * first_above_mean * (1 - p) * probability / trials
    return F.when((p <= 0) | (p >= 1), 0.0).otherwise(deviation)
