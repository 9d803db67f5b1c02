"""Normal and skew-normal distribution functions as Spark column expressions.

Spark has no ``erf``, so the standard normal distribution function and Owen's T
function are built from higher-order array functions. Everything stays inside the
JVM: no Python runs per row.

* ``Phi(x)`` uses Marsaglia's series ``1/2 + phi(x) * sum x^(2n+1) / (2n+1)!!``,
  exact to double precision for ``|x| <= 8``; beyond that it is 0 or 1 (the error
  is below 1e-15).
* ``T(h, a) = (1/2pi) * integral from 0 to atan(a) of exp(-h^2 / (2 cos^2 t)) dt``
  (Owen 1956), integrated with 64-point Gauss-Legendre quadrature.
* The skew-normal distribution function with shape ``a`` is
  ``F(z; a) = Phi(z) - 2 T(z, a)`` (Azzalini 1985).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_GL_NODES, _GL_WEIGHTS = np.polynomial.legendre.leggauss(64)


def _gauss_legendre() -> Column:
    """Gauss-Legendre nodes and weights on [-1, 1] as one literal array of structs."""
    return F.array(*[
        F.struct(F.lit(float(x)).alias("x"), F.lit(float(w)).alias("w"))
        for x, w in zip(_GL_NODES, _GL_WEIGHTS)
    ])


_SERIES_TERMS = 160
_PHI_CLAMP = 8.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def normal_pdf(x) -> Column:
    """Standard normal density."""
    x = _col(x)
    return F.lit(_INV_SQRT_2PI) * F.exp(-(x * x) / 2.0)


def normal_cdf(x) -> Column:
    """Standard normal distribution function Phi(x)."""
    x = _col(x)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda acc, n: F.struct(
            (acc["term"] * x * x / (n * 2 + 1)).alias("term"),
            (acc["total"] + acc["term"] * x * x / (n * 2 + 1)).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(x <= -_PHI_CLAMP, F.lit(0.0))
            .when(x >= _PHI_CLAMP, F.lit(1.0))
            .otherwise(F.lit(0.5) + normal_pdf(x) * series))


def owen_t(h, a) -> Column:
    """Owen's T function T(h, a) for any real shape ``a``."""
    h, a = _col(h), _col(a)
    alpha = F.atan(a)
    total = F.aggregate(
        _gauss_legendre(),
        F.lit(0.0),
        lambda acc, node: acc + node["w"] * F.exp(
            -(h * h) / (F.pow(F.cos(alpha / 2.0 * (node["x"] + 1.0)), 2) * 2.0)),
    )
    return alpha / 2.0 * total / (2.0 * math.pi)


def skewnorm_cdf(z, a) -> Column:
    """Skew-normal distribution function of the standardised value ``z``."""
    z, a = _col(z), _col(a)
    return normal_cdf(z) - owen_t(z, a) * 2.0


def skewnorm_pdf(z, a, scale) -> Column:
    """Skew-normal density at standardised ``z`` with shape ``a`` and ``scale``."""
    z, a, scale = _col(z), _col(a), _col(scale)
    return normal_pdf(z) * normal_cdf(a * z) * 2.0 / scale


def cdf_at_location(a) -> Column:
    """F(0; a) = 1/2 - atan(a)/pi, the mass below the location parameter."""
    return F.lit(0.5) - F.atan(_col(a)) / math.pi


def mass_below_location(h, a) -> Column:
    """M(h) = F(0; a) - F(-h; a): mass between ``location - h*scale`` and the location."""
    h, a = _col(h), _col(a)
    # Phi(0) - Phi(-h) + 2T(-h, a) - 2T(0, a); T is even in h and T(0, a) = atan(a)/2pi.
    return (F.lit(0.5) - normal_cdf(-h)) + owen_t(h, a) * 2.0 - F.atan(a) / math.pi


def first_grid_hit(value_at, target: Column, grid_size: int) -> Column:
    """Smallest index i in 1..grid_size with ``value_at(i) >= target``.

    ``value_at`` must be non-decreasing in i. Bisection needs only
    ceil(log2(grid_size)) evaluations, so each row costs constant work. Returns
    NULL when even the last grid point is below the target.
    """
    steps = max(1, math.ceil(math.log2(grid_size)))
    search = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.struct(F.lit(0).alias("lo"), F.lit(grid_size).alias("hi")),
        lambda acc, _: F.when(
            acc["hi"] - acc["lo"] <= 1, acc
        ).when(
            value_at(F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")) >= target,
            F.struct(acc["lo"].alias("lo"),
                     F.floor((acc["lo"] + acc["hi"]) / 2).cast("int").alias("hi")),
        ).otherwise(
            F.struct(F.floor((acc["lo"] + acc["hi"]) / 2).cast("int").alias("lo"),
                     acc["hi"].alias("hi")),
        ),
        lambda acc: acc["hi"],
    )
    return F.when(value_at(F.lit(grid_size)) >= target, search)
