"""Hotel statistics and the weak taste labels, as jobs over the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hotels, labels, profile
from ..session import new_output_path
from ..sources.tables import write_parquet
from .reviews import review_table


def hotel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hotel name with the mean of its repeated page fields."""
    return hotels.hotel_profile(review_table(spark, base_dir))


def hotel_rating_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, deviation, variance and skewness of each hotel's star histogram."""
    return hotels.rating_moments(hotel_profile(spark, base_dir))


def taste_band_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel, the rating band below the mean where reviews count as taste-driven."""
    return hotels.band_limits(hotel_rating_moments(spark, base_dir))


def pooled_rating_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments of all hotels' floored histograms summed together."""
    return hotels.pooled_moments(hotel_profile(spark, base_dir))


def star_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean over hotels of each star level's share of site-wide reviews."""
    return hotels.star_shares(hotel_profile(spark, base_dir))


def skewnorm_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skew-normal mass within mu ± 1.037 sd and below 1.969, per hotel and pooled."""
    prof = hotel_profile(spark, base_dir)
    per_hotel = hotels.rating_moments(prof).select("hotel_name", "mu", "sd", "skew")
    pooled = hotels.pooled_moments(prof).select(
        F.lit("*").alias("hotel_name"), "mu", "sd", "skew")
    return profile.skewnorm_coverage(per_hotel.unionByName(pooled))


def rating_density_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal and skew-normal density curves over each hotel's rating range."""
    return profile.density_curves(hotel_rating_moments(spark, base_dir))


def hotel_month_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel and stay month: mean rating, gap below the hotel average, bad flag."""
    return labels.hotel_month_gap(review_table(spark, base_dir))


def labelled_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review table with hotel moments, band limits and the four flags (lazy)."""
    return labels.label_reviews(review_table(spark, base_dir))


def review_labelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every review, save the labelled table and return it as stored."""
    labelled = labelled_reviews(spark, base_dir)
    out = new_output_path(spark, "labelled")
    write_parquet(labelled, out)
    return spark.read.parquet(out).select(*labels.LABEL_COLUMNS)


def deviation_band_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earlier taste label from the distance below the displayed average."""
    return labels.deviation_band_label(labelled_reviews(spark, base_dir)).select(
        "review_id", "hotel_name", "review_rating", "average_rating", "std_hotels",
        "many_reviews_dummy", "dist_to_mu", "taste_band_dummy", "high_variance_dummy")


# Reference SQL (DuckDB dialect) for the tests; the review table comes from
# ``reviews.with_review_table``.

HOTEL_PROFILE_SQL = """
SELECT hotel_name, count(*) AS review_count, avg(num_reviews) AS num_reviews,
       avg(average_rating) AS average_rating, avg(rank_ratio) AS rank_ratio,
       avg(excellent) AS excellent, avg(very_good) AS very_good, avg(average) AS average,
       avg(poor) AS poor, avg(terrible) AS terrible
FROM review_table GROUP BY hotel_name"""

_MOMENTS_FROM_COUNTS_SQL = """
SELECT *, CASE WHEN sd > 0 THEN m3 / pow(sd, 3) END AS skew
FROM (SELECT *, sqrt(var) AS sd
      FROM (SELECT *, CASE WHEN n > 0 THEN (c5 * pow(5 - mu, 2) + c4 * pow(4 - mu, 2)
                        + c3 * pow(3 - mu, 2) + c2 * pow(2 - mu, 2) + c1 * pow(1 - mu, 2)) / n
                      END AS var,
                   CASE WHEN n > 0 THEN (c5 * pow(5 - mu, 3) + c4 * pow(4 - mu, 3)
                        + c3 * pow(3 - mu, 3) + c2 * pow(2 - mu, 3) + c1 * pow(1 - mu, 3)) / n
                      END AS m3
            FROM (SELECT *, CASE WHEN n > 0
                              THEN (5.0 * c5 + 4 * c4 + 3 * c3 + 2 * c2 + c1) / n END AS mu
                  FROM (SELECT *, c5 + c4 + c3 + c2 + c1 AS n FROM counts))))"""

HOTEL_RATING_MOMENTS_SQL = f"""
WITH profile AS ({HOTEL_PROFILE_SQL}),
counts AS (SELECT hotel_name, CAST(floor(excellent) AS BIGINT) AS c5,
                  CAST(floor(very_good) AS BIGINT) AS c4, CAST(floor(average) AS BIGINT) AS c3,
                  CAST(floor(poor) AS BIGINT) AS c2, CAST(floor(terrible) AS BIGINT) AS c1
           FROM profile)
SELECT hotel_name, n, mu, var, sd, skew FROM ({_MOMENTS_FROM_COUNTS_SQL})"""

POOLED_RATING_MOMENTS_SQL = f"""
WITH profile AS ({HOTEL_PROFILE_SQL}),
counts AS (SELECT CAST(coalesce(sum(floor(excellent)), 0) AS BIGINT) AS c5,
                  CAST(coalesce(sum(floor(very_good)), 0) AS BIGINT) AS c4,
                  CAST(coalesce(sum(floor(average)), 0) AS BIGINT) AS c3,
                  CAST(coalesce(sum(floor(poor)), 0) AS BIGINT) AS c2,
                  CAST(coalesce(sum(floor(terrible)), 0) AS BIGINT) AS c1 FROM profile)
SELECT n AS total, c5, c4, c3, c2, c1, mu, sd, skew FROM ({_MOMENTS_FROM_COUNTS_SQL})"""

STAR_SHARES_SQL = f"""
WITH profile AS ({HOTEL_PROFILE_SQL}),
shares AS (
  SELECT 5 AS stars, CASE WHEN num_reviews <> 0 THEN excellent / num_reviews END AS share
  FROM profile UNION ALL
  SELECT 4, CASE WHEN num_reviews <> 0 THEN very_good / num_reviews END FROM profile UNION ALL
  SELECT 3, CASE WHEN num_reviews <> 0 THEN average / num_reviews END FROM profile UNION ALL
  SELECT 2, CASE WHEN num_reviews <> 0 THEN poor / num_reviews END FROM profile UNION ALL
  SELECT 1, CASE WHEN num_reviews <> 0 THEN terrible / num_reviews END FROM profile)
SELECT stars, avg(share) AS mean_share, count(share) AS hotels FROM shares GROUP BY stars"""

HOTEL_MONTH_GAP_SQL = """
WITH hotel AS (SELECT hotel_name, avg(average_rating) AS hotel_average
               FROM review_table GROUP BY hotel_name),
months AS (SELECT hotel_name, stay_month, count(*) AS review_count,
                  avg(review_rating) AS month_rating
           FROM review_table WHERE stay_month IS NOT NULL GROUP BY hotel_name, stay_month)
SELECT m.hotel_name, m.stay_month, m.review_count, m.month_rating, h.hotel_average,
       h.hotel_average - m.month_rating AS gap,
       CASE WHEN h.hotel_average - m.month_rating > 2.1 THEN 1 ELSE 0 END AS bad_month
FROM months m LEFT JOIN hotel h USING (hotel_name)"""
