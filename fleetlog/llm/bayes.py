"""Empirical beta priors for rates of many groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the estimated correlation within a group.
LEAST_CORRELATION, MOST_CORRELATION = 0.001, 0.5


def beta_prior(groups: DataFrame, hits: str, trials: str) -> tuple[float, float]:
    """Mean and strength (pseudo-trials) of the beta prior that the groups'
    rates suggest.

    The strength comes from the analysis-of-variance estimate of the
    correlation within groups. Groups without trials do not count. With no
    trials at all the prior is uniform; with fewer than two groups the
    correlation is the least allowed one.
    """
    n, k = F.col(trials).cast("double"), F.col(hits).cast("double")
    row = groups.filter(F.col(trials) > 0).agg(
        F.count(F.lit(1)).alias("g"), F.sum(n).alias("n"), F.sum(k).alias("k"),
        F.sum(n * n).alias("nn"), F.sum(k * k / n).alias("kk"),
    ).first()
    if not row["n"]:
        return 0.5, 2.0
    g, total, mean = row["g"], row["n"], row["k"] / row["n"]
    correlation = LEAST_CORRELATION
    if g > 1 and total > g and 0 < mean < 1:
        between = (row["kk"] - total * mean * mean) / (g - 1)
        within = (row["k"] - row["kk"]) / (total - g)
        size = (total - row["nn"] / total) / (g - 1)
        spread = between + (size - 1) * within
        correlation = (between - within) / spread if spread > 0 else MOST_CORRELATION
    correlation = min(max(correlation, LEAST_CORRELATION), MOST_CORRELATION)
    return mean, 1 / correlation - 1


def shrunk_rate(hits: Column, trials: Column, mean: Column | float, strength: float) -> Column:
    """Posterior mean of a group's rate."""
    prior = F.lit(mean) if isinstance(mean, float) else mean
    return (hits + prior * strength) / (trials + F.lit(strength))


def lower_bound(rate: Column, trials: Column, strength: float, deviations: float) -> Column:
    """The posterior mean less ``deviations`` posterior standard deviations."""
    weight = trials + F.lit(strength + 1.0)
    return rate - F.lit(deviations) * F.sqrt(rate * (1 - rate) / weight)
