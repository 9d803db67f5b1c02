"""Hotel-level statistics: page-field profile, histogram moments and taste bands.

All of these aggregate reviews down to one row per hotel first, so the expensive
distribution arithmetic runs once per hotel, never once per review. ``groupBy``
pre-aggregates on the map side, so a hotel holding a large share of the reviews
does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.moments import STAR_COLUMNS, floored_counts, histogram_moments
from ..functions.skewnorm import cdf_at_location, first_grid_hit, mass_below_location

PROFILE_FIELDS = ["num_reviews", "average_rating", "rank_ratio",
                  "excellent", "very_good", "average", "poor", "terrible"]

# The taste band's defaults: a review is taste-driven when its rating lies in the
# band that holds about 35% of the skew-normal mass just below the mean, above
# the extreme 2.5% lower tail.
UPPER_MASS = 0.35
UPPER_TARGET = 0.345
LOWER_TAIL = 0.025
# Grid resolution and reach (in standard deviations) of the band search.
UPPER_STEP, UPPER_START = 0.01, 0.01
LOWER_STEP, LOWER_START = 0.01, 0.001
GRID_POINTS = 1000


def hotel_profile(reviews: DataFrame, entity: str = "hotel_name") -> DataFrame:
    """One row per entity: review count and the mean of each repeated page field."""
    return reviews.groupBy(entity).agg(
        F.count(F.lit(1)).alias("review_count"),
        *[F.avg(c).alias(c) for c in PROFILE_FIELDS],
    )


def moment_columns() -> dict[str, Column]:
    """n, mu, var, sd and skew of a row's floored mean star counts."""
    m = histogram_moments(floored_counts())
    return {name: m[name] for name in ("n", "mu", "var", "sd", "skew")}


def rating_moments(profile: DataFrame, entity: str = "hotel_name") -> DataFrame:
    """Moments of the rating distribution of each entity's floored mean histogram."""
    return profile.select(entity, *[c.alias(n) for n, c in moment_columns().items()])


def band_limit_columns() -> dict[str, Column]:
    """Upper and lower taste-band limits from a row's ``mu``, ``sd`` and ``skew``.

    The skew-normal curve takes the histogram mean, deviation and skewness as
    location, scale and shape. The upper limit sits ``h`` deviations below the
    mean for the first grid step ``h`` whose mass between it and the mean reaches
    0.345; it is 0 when the mass below the mean is under 0.35 or the skewness is
    undefined. The lower limit is the first step whose mass reaches the rounded
    mass below the mean less the 2.5% tail; 0 when that target is not positive.
    """
    a, mu, sd = F.col("skew"), F.col("mu"), F.col("sd")
    f0 = cdf_at_location(a)

    def upper_h(i):
        return i * UPPER_STEP + (UPPER_START - UPPER_STEP)

    def lower_h(i):
        return i * LOWER_STEP + (LOWER_START - LOWER_STEP)

    upper_idx = first_grid_hit(lambda i: mass_below_location(upper_h(i), a),
                               F.lit(UPPER_TARGET), GRID_POINTS)
    lower_target = F.round(f0 - LOWER_TAIL, 2)
    lower_idx = first_grid_hit(lambda i: mass_below_location(lower_h(i), a),
                               lower_target - 0.005, GRID_POINTS)
    upper = (F.when(a.isNull() | (f0 < UPPER_MASS) | upper_idx.isNull(), F.lit(0.0))
             .otherwise(mu - sd * upper_h(upper_idx)))
    lower = (F.when(a.isNull() | (lower_target <= 0) | lower_idx.isNull(), F.lit(0.0))
             .otherwise(mu - sd * lower_h(lower_idx)))
    return {"upper_limit": upper, "lower_limit": lower}


def _spread(hotels: DataFrame, entity: str) -> DataFrame:
    """``hotels`` over all cores: their rows are few bytes but take long, so a partition size
    chosen by bytes would leave them to one task."""
    return hotels.repartition(hotels.sparkSession.sparkContext.defaultParallelism, entity)


def band_limits(moments: DataFrame, entity: str = "hotel_name") -> DataFrame:
    """Upper and lower rating limits of the taste band for each entity (see
    :func:`band_limit_columns`)."""
    return _spread(moments, entity).select(
        entity, *[c.alias(n) for n, c in band_limit_columns().items()])


def hotel_stats(profile: DataFrame, entity: str = "hotel_name") -> DataFrame:
    """Profile, moments and band limits of each entity in one row.

    Moments and limits are columns of the profile row itself, so the profile (and
    the review shuffle behind it) is computed once, with no self-joins.
    """
    return _spread(profile, entity).withColumns(moment_columns()).withColumns(band_limit_columns())


def pooled_histogram(profile: DataFrame) -> DataFrame:
    """One row: the floored mean star counts summed over all entities."""
    counts = floored_counts()
    return profile.agg(*[F.sum(counts[k]).alias(STAR_COLUMNS[k]) for k in STAR_COLUMNS])


def pooled_moments(profile: DataFrame) -> DataFrame:
    """Counts and moments of all entities' histograms pooled together."""
    pooled = pooled_histogram(profile)
    m = histogram_moments({k: F.coalesce(F.col(STAR_COLUMNS[k]), F.lit(0)).cast("long")
                           for k in STAR_COLUMNS})
    return pooled.select(
        m["n"].cast("long").alias("total"),
        *[F.coalesce(F.col(STAR_COLUMNS[k]), F.lit(0)).cast("long").alias(f"c{k}")
          for k in (5, 4, 3, 2, 1)],
        m["mu"].alias("mu"), m["sd"].alias("sd"), m["skew"].alias("skew"),
    )


def star_shares(profile: DataFrame) -> DataFrame:
    """Unweighted mean over entities of each star level's share of site-wide reviews."""
    shares = profile.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("stars"),
                 F.when(F.col("num_reviews") != 0,
                        F.col(STAR_COLUMNS[k]) / F.col("num_reviews")).alias("share"))
        for k in (5, 4, 3, 2, 1)
    ])).alias("s")).select("s.*")
    return (shares.groupBy("stars")
            .agg(F.avg("share").alias("mean_share"), F.count("share").alias("hotels")))
