"""Cleaning the scraped review frame into the review table later jobs read.

Validation keeps plausible ratings, text deduplication keeps one row per exact
review text across hotels, and the rank and stay-date texts are parsed. Dedup
uses a grouped ``min_by`` rather than a window: ``groupBy`` combines on the map
side, so even a text shared by a third of all rows (for instance NULL) collapses
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import month_name, rank_ratio, stay_month

RATING_LIMIT = 5.1

REVIEW_TABLE_COLUMNS = [
    "review_id", "hotel_id", "hotel_name", "review_title", "review_text",
    "review_rating", "stay_month", "num_reviews", "average_rating", "excellent",
    "very_good", "average", "poor", "terrible", "rank_ratio", "fetched_at",
]


def validate_ratings(df: DataFrame, limit: float = RATING_LIMIT) -> DataFrame:
    """Keep rows whose review and hotel ratings are both below ``limit``.

    A NULL in either drops the row. There is no lower bound.
    """
    return df.filter((F.col("review_rating") < limit) & (F.col("average_rating") < limit))


def keep_one_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key`` value (NULL is a value): the row that sorts first by ``order``.

    ``order`` is a list of ascending sort expressions; negate a column to sort it
    descending. Exact repeats of a row collapse into one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    ranked = df.select(*[F.col(c) for c in cols],
                       F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("_order"))
    # The keys are often long texts; they are not kept a second time in the row.
    rest = [c for c in cols if c not in keys]
    kept = ranked.groupBy(*keys).agg(
        F.min_by(F.struct(F.lit(0).alias("_"), *rest), F.col("_order")).alias("_row"))
    return kept.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in cols])


def dedup_by_text(df: DataFrame) -> DataFrame:
    """One row per exact ``review_text``: smallest ``hotel_id``, then largest ``review_id``.

    The scraper fetched link lists in descending order and kept the last copy, which
    is the copy with the lowest link index.
    """
    return keep_one_per_key(df, "review_text",
                            [F.col("hotel_id"), -F.col("review_id")])


def parse_fields(df: DataFrame) -> DataFrame:
    """Add ``rank_ratio`` from ``rank_text`` and ``stay_month`` from ``review_date``."""
    return df.withColumns({
        "rank_ratio": rank_ratio(F.col("rank_text")),
        "stay_month": stay_month(F.col("review_date")),
    })


def build_review_table(raw: DataFrame) -> DataFrame:
    """Validated, deduplicated and parsed review table, one row per review."""
    return parse_fields(dedup_by_text(validate_ratings(raw))).select(*REVIEW_TABLE_COLUMNS)


def rank_ratio_lookup(raw: DataFrame) -> DataFrame:
    """Rank ratio of each distinct non-null rank text."""
    texts = raw.select("rank_text").where(F.col("rank_text").isNotNull()).distinct()
    return texts.select("rank_text", rank_ratio(F.col("rank_text")).alias("rank_ratio"))


def stay_month_lookup(raw: DataFrame) -> DataFrame:
    """First day of the stay month, and its month name, of each distinct date text."""
    texts = raw.select("review_date").where(F.col("review_date").isNotNull()).distinct()
    parsed = texts.select("review_date", stay_month(F.col("review_date")).alias("stay_month"))
    return parsed.withColumn("month_name", month_name(F.col("stay_month")))
