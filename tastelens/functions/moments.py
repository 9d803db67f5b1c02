"""Moments of the rating distribution a star histogram stands for.

A histogram ``c_k`` (k = 1..5 stars) is treated as ``c_k`` ratings of value ``k``.
The population moments follow in closed form from the five counts, so the work per
hotel is constant however many reviews the histogram holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star level of each site-wide count column: excellent is 5 stars, terrible 1.
STAR_COLUMNS = {5: "excellent", 4: "very_good", 3: "average", 2: "poor", 1: "terrible"}


def histogram_moments(counts: dict[int, Column]) -> dict[str, Column]:
    """Population count, mean, variance, deviation and skewness of a histogram.

    ``counts`` maps each star level to a column holding its count. The mean is NULL
    when the histogram is empty; the skewness also when all mass sits on one level.
    """
    n = sum((counts[k] for k in sorted(counts)), F.lit(0))
    mu = F.try_divide(sum((counts[k] * k for k in sorted(counts)), F.lit(0)), n)
    m2 = F.try_divide(sum((counts[k] * F.pow(F.lit(k) - mu, 2) for k in sorted(counts)),
                          F.lit(0.0)), n)
    m3 = F.try_divide(sum((counts[k] * F.pow(F.lit(k) - mu, 3) for k in sorted(counts)),
                          F.lit(0.0)), n)
    sd = F.sqrt(m2)
    skew = F.when(sd > 0, m3 / F.pow(sd, 3))
    return {"n": n, "mu": mu, "var": m2, "sd": sd, "skew": skew}


def floored_counts(prefix: str = "") -> dict[int, Column]:
    """Star counts taken as the floor of the (mean) count columns, as whole numbers."""
    return {k: F.floor(F.col(prefix + name)).cast("long") for k, name in STAR_COLUMNS.items()}
