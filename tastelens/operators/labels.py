"""Weak labels on every review: bad, many-review, taste and bad-month flags.

The labels compare each review with statistics of its hotel. Those statistics are
computed once per hotel (and per hotel and month) and joined back; adaptive
execution broadcasts them when they turn out small and splits skewed hotels when
they do not. The site-wide mean review volume is a scalar subquery, evaluated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hotels import hotel_profile, hotel_stats

BAD_REVIEW_THRESHOLD = 3.1
BAD_MONTH_THRESHOLD = 2.1

LABEL_COLUMNS = [
    "review_id", "hotel_name", "review_rating", "mu_hotels", "std_hotels",
    "skew_hotels", "upper_limit", "lower_limit", "bad_review_dummy",
    "many_reviews_dummy", "taste_diff_dummy", "bad_month_dummy",
]


def flag_bad_review(rating, threshold: float = BAD_REVIEW_THRESHOLD):
    """1 when the rating is below ``threshold`` (so 3 stars is bad), else 0; NULL gives 0."""
    return F.when(rating < threshold, 1).otherwise(0)


def hotel_month_gap(reviews: DataFrame, threshold: float = BAD_MONTH_THRESHOLD,
                    entity: str = "hotel_name") -> DataFrame:
    """Per entity and stay month: mean rating, gap below the entity's mean average, flag.

    ``hotel_average`` is the mean displayed average over all the entity's rows, any
    month; the month includes the year. Rows without a month are left out.
    """
    hotel_avg = reviews.groupBy(entity).agg(F.avg("average_rating").alias("hotel_average"))
    months = (reviews.where(F.col("stay_month").isNotNull())
              .groupBy(entity, "stay_month")
              .agg(F.count(F.lit(1)).alias("review_count"),
                   F.avg("review_rating").alias("month_rating")))
    gap = F.col("hotel_average") - F.col("month_rating")
    return (months.join(hotel_avg, entity, "left")
            .withColumn("gap", gap)
            .withColumn("bad_month", F.when(F.col("gap") > threshold, 1).otherwise(0))
            .select(entity, "stay_month", "review_count", "month_rating",
                    "hotel_average", "gap", "bad_month"))


def label_reviews(reviews: DataFrame, bad_threshold: float = BAD_REVIEW_THRESHOLD,
                  month_threshold: float = BAD_MONTH_THRESHOLD,
                  entity: str = "hotel_name") -> DataFrame:
    """The labelling stage: every input row with its hotel moments, limits and flags.

    Returns all input columns plus ``mu_hotels``, ``std_hotels``, ``var_hotels``,
    ``skew_hotels``, ``upper_limit``, ``lower_limit`` and the four 0/1 flags. The row
    count is unchanged.
    """
    stats = hotel_stats(hotel_profile(reviews, entity), entity).select(
        entity,
        F.col("mu").alias("mu_hotels"), F.col("sd").alias("std_hotels"),
        F.col("var").alias("var_hotels"), F.col("skew").alias("skew_hotels"),
        "upper_limit", "lower_limit",
    )
    months = (hotel_month_gap(reviews, month_threshold, entity)
              .select(entity, "stay_month", F.col("bad_month").alias("bad_month_dummy")))
    mean_volume = reviews.select(F.avg("num_reviews")).scalar()
    rating = F.col("review_rating")
    return (reviews
            .join(stats, entity, "left")
            .join(months, [entity, "stay_month"], "left")
            .withColumns({
                "bad_review_dummy": flag_bad_review(rating, bad_threshold),
                "many_reviews_dummy": F.when(F.col("num_reviews") > mean_volume, 1).otherwise(0),
                "taste_diff_dummy": F.when((F.col("lower_limit") < rating)
                                           & (rating < F.col("upper_limit")), 1).otherwise(0),
                "bad_month_dummy": F.coalesce(F.col("bad_month_dummy"), F.lit(0)),
            }))


def deviation_band_label(labelled: DataFrame, lo: float = 0.5, hi: float = 1.5,
                         sd_min: float = 1.0) -> DataFrame:
    """The earlier taste label, kept for comparison with the skew-normal band.

    ``dist_to_mu`` is the displayed average minus the rating for reviews of hotels
    with many reviews, else 0. A review is taste-driven when ``lo·sd < dist_to_mu <
    hi·sd``, with ``sd`` the hotel's histogram deviation; the hotel counts as high
    variance when ``sd > sd_min``. The band edges are parameters because no values
    for them survive in the project; the defaults put the band between a half and
    one and a half deviations below the average.
    """
    dist = F.when(F.col("many_reviews_dummy") == 1,
                  F.col("average_rating") - F.col("review_rating")).otherwise(F.lit(0.0))
    sd = F.col("std_hotels")
    return labelled.withColumns({
        "dist_to_mu": dist,
        "taste_band_dummy": F.when((dist > sd * lo) & (dist < sd * hi), 1).otherwise(0),
        "high_variance_dummy": F.when(sd > sd_min, 1).otherwise(0),
    })
