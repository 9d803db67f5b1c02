"""Histogram moments, skew-normal functions and taste band limits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastelens.functions.skewnorm import normal_cdf, skewnorm_cdf
from tastelens.operators.hotels import band_limits, pooled_moments, rating_moments


def _phi(x):
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def _skewnorm_cdf_numeric(z, a, steps=200_000):
    """Brute force: integrate 2·φ(t)·Φ(a·t) from -12 to z with the midpoint rule."""
    lo = -12.0
    h = (z - lo) / steps
    total = 0.0
    for i in range(steps):
        t = lo + (i + 0.5) * h
        total += 2 * math.exp(-t * t / 2) / math.sqrt(2 * math.pi) * _phi(a * t)
    return total * h


def test_normal_cdf_matches_erf(spark):
    xs = [-9.0, -7.5, -3.2, -1.0, -0.2, 0.0, 0.05, 0.7, 2.5, 6.0, 8.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_cdf(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(_phi(x), abs=1e-12)


@pytest.mark.parametrize("z,a", [(-1.037, -1.14), (1.037, -1.14), (0.3, 4.0), (-0.05, -30.0),
                                 (0.01, 10.0), (-2.0, 0.8), (1.5, 0.0)])
def test_skewnorm_cdf_matches_brute_force(spark, z, a):
    got = spark.range(1).select(skewnorm_cdf(F.lit(z), F.lit(a))).first()[0]
    assert got == pytest.approx(_skewnorm_cdf_numeric(z, a, 20_000), abs=2e-6)


def _moments_numpy(counts):
    values = np.repeat([5, 4, 3, 2, 1], counts)
    if len(values) == 0:
        return None, None, None
    mu = values.mean()
    sd = values.std()
    skew = ((values - mu) ** 3).mean() / sd ** 3 if sd > 0 else None
    return mu, sd, skew


HAND = [
    ("h1", (900, 80, 10, 5, 5), 4.607847, 3.826388),
    ("h2", (700, 180, 60, 30, 30), 3.879512, 2.371417),
    ("h3", (450, 300, 130, 70, 50), 3.194764, 1.477381),
    ("h4", (300, 250, 200, 130, 120), 2.330267, 0.556973),
    ("h5", (100, 100, 150, 200, 450), 0.0, 0.657522),
    ("h6", (10, 0, 0, 0, 0), 0.0, 0.0),
    ("h7", (0, 0, 0, 0, 0), 0.0, 0.0),
]


@pytest.fixture()
def hand_profile(spark):
    # Mean counts carry fractions, which the moments must floor.
    rows = [(name, *[c + 0.75 if c else 0.0 for c in counts]) for name, counts, *_ in HAND]
    return spark.createDataFrame(
        rows, "hotel_name string, excellent double, very_good double, average double, "
              "poor double, terrible double")


def test_moments_match_numpy_on_expanded_ratings(hand_profile):
    got = {r["hotel_name"]: r for r in rating_moments(hand_profile).collect()}
    for name, counts, *_ in HAND:
        mu, sd, skew = _moments_numpy(counts)
        row = got[name]
        assert row["n"] == sum(counts)
        if mu is None:
            assert row["mu"] is None and row["sd"] is None and row["skew"] is None
            continue
        assert row["mu"] == pytest.approx(mu, abs=1e-12)
        assert row["sd"] == pytest.approx(sd, abs=1e-12)
        if skew is None:
            assert row["skew"] is None
        else:
            assert row["skew"] == pytest.approx(skew, abs=1e-9)


def test_band_limits_hand_cases(hand_profile):
    bands = {r["hotel_name"]: r for r in band_limits(rating_moments(hand_profile)).collect()}
    for name, _, upper, lower in HAND:
        assert bands[name]["upper_limit"] == pytest.approx(upper, abs=1e-6)
        assert bands[name]["lower_limit"] == pytest.approx(lower, abs=1e-6)


def test_band_limits_survive_repartitioning(hand_profile):
    a = sorted(band_limits(rating_moments(hand_profile)).collect())
    b = sorted(band_limits(rating_moments(hand_profile.repartition(5))).collect())
    assert a == b


def test_pooled_moments_sum_floored_counts(hand_profile):
    row = pooled_moments(hand_profile).first()
    totals = np.sum([counts for _, counts, *_ in HAND], axis=0)
    assert [row[f"c{k}"] for k in (5, 4, 3, 2, 1)] == list(totals)
    mu, sd, skew = _moments_numpy(totals)
    assert row["total"] == totals.sum()
    assert row["mu"] == pytest.approx(mu) and row["sd"] == pytest.approx(sd)
    assert row["skew"] == pytest.approx(skew)
