"""How ratings change once predicted taste-driven reviews are set aside.

Inputs are a scored table (one row per review with ``y_predicted``,
``y_probability`` and the review's hotel fields) and hotel-level statistics. All
reports aggregate to hotel, rating class or month before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.moments import STAR_COLUMNS, histogram_moments
from ..sources.tables import stage
from .labels import BAD_REVIEW_THRESHOLD
from .ordering import global_rank
from .profile import linear_trend, monthly_counts


def is_taste(threshold: float = BAD_REVIEW_THRESHOLD) -> Column:
    """Predicted taste-driven and rated below the bad-review threshold."""
    return (F.col("y_predicted") == 1) & (F.col("review_rating") < threshold)


def is_non_taste() -> Column:
    """Predicted not taste-driven, whatever the rating."""
    return F.col("y_predicted") == 0


def taste_reviews(scored: DataFrame) -> DataFrame:
    return scored.where(is_taste())


def taste_prevalence(scored: DataFrame) -> DataFrame:
    """Share predicted taste-driven, and rating summaries of all, taste and non-taste rows."""
    rating = F.col("review_rating")
    cohorts = {"all": F.lit(True), "taste": is_taste(), "non_taste": is_non_taste()}
    aggs = [F.avg(F.col("y_predicted").cast("double")).alias("share_predicted"),
            F.count(F.lit(1)).alias("total")]
    for i, c in enumerate(cohorts.values()):
        aggs += [F.count_if(c).alias(f"r{i}"),
                 F.count_distinct(F.when(c, F.col("hotel_name"))).alias(f"h{i}"),
                 F.avg(F.when(c, rating)).alias(f"m{i}"),
                 F.stddev_pop(F.when(c, rating)).alias(f"s{i}"),
                 F.min(F.when(c, rating)).alias(f"lo{i}"),
                 F.max(F.when(c, rating)).alias(f"hi{i}")]
    row = scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.col(f"r{i}").alias("reviews"),
                 F.col(f"h{i}").alias("hotels"), F.col(f"m{i}").alias("mean_rating"),
                 F.col(f"s{i}").alias("sd_rating"), F.col(f"lo{i}").alias("min_rating"),
                 F.col(f"hi{i}").alias("max_rating"))
        for i, name in enumerate(cohorts)])
    return row.select(F.explode(rows).alias("c"), "share_predicted",
                      F.try_divide(F.col("r1").cast("double"),
                                   F.col("total").cast("double")).alias("share_taste")
                      ).select("c.*", "share_predicted", "share_taste")


def taste_share_by_hotel(scored: DataFrame) -> DataFrame:
    """Per hotel with taste reviews: their count over the site-wide review count."""
    agg = taste_reviews(scored).groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("taste_reviews"),
        F.avg("num_reviews").alias("num_reviews"),
        F.avg("average_rating").alias("average_rating"))
    return agg.withColumn("share", F.when(F.col("num_reviews") != 0,
                                          F.col("taste_reviews") / F.col("num_reviews")))


def rating_class(average_rating: Column) -> Column:
    """The displayed average, with values strictly between 2.8 and 3 snapped to 3."""
    return F.when((average_rating > 2.8) & (average_rating < 3), F.lit(3.0)).otherwise(
        average_rating)


def mean_by_rating_class(per_hotel: DataFrame, value: str, name: str) -> DataFrame:
    return per_hotel.groupBy(rating_class(F.col("average_rating")).alias("rating_class")).agg(
        F.count(F.lit(1)).alias("hotels"), F.avg(value).alias(name))


def sample_uplift(scored: DataFrame) -> DataFrame:
    """Per hotel: mean scraped rating without predicted taste reviews minus with them."""
    rating = F.col("review_rating")
    agg = scored.groupBy("hotel_name").agg(
        F.avg("average_rating").alias("average_rating"),
        F.avg(rating).alias("mean_all"),
        F.avg(F.when(F.col("y_predicted") == 0, rating)).alias("mean_kept"))
    return agg.withColumn("uplift", F.col("mean_kept") - F.col("mean_all"))


def taste_by_month(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Taste reviews per calendar month of stay, years pooled, in calendar order."""
    taste = taste_reviews(scored).select("review_id")
    dated = taste.join(reviews.select("review_id", "stay_month"), "review_id")
    return monthly_counts(dated, count_name="taste_reviews", with_negative=False)


def rating_impact(profile: DataFrame, scored: DataFrame, all_hotels: bool = False) -> DataFrame:
    """Each hotel's site-wide mean and deviation before and after removing taste reviews.

    The floored mean histogram of each hotel with at least one taste review loses one
    count per taste review at that review's star level (never going below zero). With
    ``all_hotels``, hotels without taste reviews appear too, unchanged.
    """
    sub = taste_reviews(scored).groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("taste_reviews"),
        *[F.count_if(F.col("review_rating") == k).alias(f"sub{k}") for k in STAR_COLUMNS])
    old = {k: F.floor(F.col(STAR_COLUMNS[k])).cast("long") for k in STAR_COLUMNS}
    new = {k: F.greatest(old[k] - F.col(f"sub{k}"), F.lit(0)) for k in STAR_COLUMNS}
    m_old, m_new = histogram_moments(old), histogram_moments(new)
    joined = sub.join(profile.select("hotel_name", *STAR_COLUMNS.values()), "hotel_name",
                      "right" if all_hotels else "inner").na.fill(0, sub.columns[1:])
    return joined.select(
        "hotel_name", "taste_reviews",
        m_old["mu"].alias("old_mu"), m_old["sd"].alias("old_sd"),
        m_new["mu"].alias("new_mu"), m_new["sd"].alias("new_sd"),
        (m_new["mu"] - m_old["mu"]).alias("diff_to_old"),
        F.try_divide(F.col("taste_reviews").cast("double"),
                     F.when(m_old["n"] != 0, m_old["n"]).cast("double")).alias("rev_taste_ratio"))


IMPACT_MEASURES = ["old_mu", "new_mu", "diff_to_old"]


def impact_summary(impact: DataFrame) -> DataFrame:
    """Summaries of old and new means and their difference, and the ratio trend."""
    aggs = []
    for i, m in enumerate(IMPACT_MEASURES):
        aggs += [F.count(m).alias(f"n{i}"), F.avg(m).alias(f"a{i}"),
                 F.stddev_pop(m).alias(f"s{i}"), F.min(m).alias(f"lo{i}"),
                 F.max(m).alias(f"hi{i}")]
    row = impact.agg(*aggs)
    trend = linear_trend(impact, F.col("diff_to_old"), F.col("rev_taste_ratio"), "t")
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("n"),
                 F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("sd"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, m in enumerate(IMPACT_MEASURES)])
    return row.select(F.explode(rows).alias("r")).select(
        "r.*", *[trend.select(c).scalar().alias(c) for c in ("slope", "intercept", "r2")])


def taste_share_by_month_and_hotel(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of taste reviews per hotel and calendar month of stay, beside the hotel's own.

    ``taste_years`` tells complaints that come back every season from those of one bad year.
    Reviews without a month of stay are left out.
    """
    month = F.col("stay_month")
    dated = (scored.select("review_id", "hotel_name", "y_predicted", "review_rating")
             .join(reviews.select("review_id", "stay_month").where(month.isNotNull()), "review_id"))
    months = dated.groupBy("hotel_name", F.month(month).alias("month")).agg(
        F.count(F.lit(1)).alias("scored_reviews"), F.count_if(is_taste()).alias("taste_reviews"),
        F.count_distinct(F.when(is_taste(), F.year(month))).alias("taste_years"))
    hotel = Window.partitionBy("hotel_name")  # twelve rows at most
    return months.withColumns({
        "share": F.col("taste_reviews") / F.col("scored_reviews"),
        "hotel_share": F.sum("taste_reviews").over(hotel) / F.sum("scored_reviews").over(hotel)})


def impact_by_rank_band(impact: DataFrame, profile: DataFrame, bands: int = 10) -> DataFrame:
    """Mean rating impact of hotels by equal bands of their rank ratio, best ranks first.

    Ratios above 1 belong to the last band; hotels without a ratio have a band of their own, null.
    """
    ratio = F.col("rank_ratio")
    band = F.coalesce(*[F.when(ratio <= b / bands, b) for b in range(1, bands + 1)],
                      F.when(ratio.isNotNull(), bands))
    means = {"mean_old_mu": "old_mu", "mean_new_mu": "new_mu", "mean_diff": "diff_to_old",
             "mean_ratio": "rev_taste_ratio"}
    return (impact.join(profile.select("hotel_name", "rank_ratio"), "hotel_name", "left")
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("hotels"), F.sum("taste_reviews").alias("taste_reviews"),
                 *[F.avg(c).alias(name) for name, c in means.items()]))


def hotel_towns(rank_texts: DataFrame) -> DataFrame:
    """The town that most of a hotel's rank texts name (``#3 of 12 hotels in Town``).

    Ties go to the first town in binary order; hotels whose texts name none are left out.
    """
    after = F.expr("CASE WHEN instr(rank_text, ' in ') > 0 "
                   "THEN substring(rank_text, instr(rank_text, ' in ') + 4) END")
    return (rank_texts.select("hotel_name", after.alias("town")).where(F.col("town").isNotNull())
            .groupBy("hotel_name", "town").agg(F.count(F.lit(1)).alias("n")).groupBy("hotel_name")
            .agg(F.min_by("town", F.struct(-F.col("n"), "town")).alias("town")))


def town_ranking_shift(impact: DataFrame, towns: DataFrame) -> DataFrame:
    """Places that hotels gain in their town when taste reviews are removed.

    ``impact`` should hold all hotels, also those without taste reviews. Means that agree to six
    decimals share a rank.
    """
    town = Window.partitionBy("town")
    ranks = {f"{when}_rank": F.rank().over(town.orderBy(F.round(f"{when}_mu", 6).desc()))
             .cast("long") for when in ("old", "new")}
    return (impact.where("old_mu IS NOT NULL AND new_mu IS NOT NULL").join(towns, "hotel_name")
            .select("hotel_name", "town", F.count(F.lit(1)).over(town).alias("hotels"),
                    "old_mu", "new_mu", *[r.alias(name) for name, r in ranks.items()])
            .withColumn("places_gained", F.col("old_rank") - F.col("new_rank")))


def most_probable_taste(scored: DataFrame) -> DataFrame:
    """All taste reviews ranked by probability, highest first, ties by review id."""
    # Stored once: the rank reads it for bucket bounds, offsets and the final pass.
    taste = stage(taste_reviews(scored).select("review_id", "hotel_name", "review_rating",
                                               "y_probability"), "taste_reviews")
    ranked = global_rank(taste, "y_probability", [F.col("review_id").asc()])
    return ranked.select("rank", "review_id", "hotel_name", "review_rating", "y_probability")


def low_volume_hits(scored: DataFrame) -> DataFrame:
    """Predicted taste-driven reviews at hotels with below-average review volume."""
    return scored.where((F.col("many_reviews_dummy") == 0) & (F.col("y_predicted") == 1))
