"""Jobs that turn the scraped review frame into the review table.

Each function takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that save a stage table write it to a fresh folder under
the shared output root and return the table as read back from storage, so later
stages start from durable data instead of a long lineage.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import reviews as ops
from ..session import new_output_path
from ..sources.tables import read_csv, read_parquet, read_table, write_csv, write_parquet

log = logging.getLogger(__name__)


def raw_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scraped review frame as delivered."""
    return read_table(spark, base_dir, "hotel_reviews")


def review_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review table (lazy): validated, deduplicated by text, parsed."""
    return ops.build_review_table(raw_reviews(spark, base_dir))


def review_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, title, text and rating of the review table (lazy); its other columns are never moved."""
    rows = ops.validate_ratings(raw_reviews(spark, base_dir)).select(
        "review_id", "hotel_id", "review_title", "review_text", "review_rating")
    return ops.dedup_by_text(rows).drop("hotel_id")


def hotel_rank_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel name and raw rank text of every row of the review table."""
    return ops.dedup_by_text(ops.validate_ratings(raw_reviews(spark, base_dir))).select(
        "hotel_name", "rank_text")


def review_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and save the review table; report rows dropped by validation and dedup.

    The report is written next to the table as ``_build_report.json`` and logged.
    """
    raw = raw_reviews(spark, base_dir)
    out = new_output_path(spark, "review_table")
    write_parquet(ops.build_review_table(raw), out)
    stored = spark.read.parquet(out)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if((F.col("review_rating") < ops.RATING_LIMIT)
                   & (F.col("average_rating") < ops.RATING_LIMIT)).alias("valid"),
    ).first()
    kept = stored.count()
    report = {"path": out, "raw_rows": counts["raw"],
              "dropped_by_validation": counts["raw"] - counts["valid"],
              "dropped_by_dedup": counts["valid"] - kept, "kept_rows": kept}
    log.info("review table build: %s", report)
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(out + "/_build_report.json")
    return stored.select(*ops.REVIEW_TABLE_COLUMNS)


def rating_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraped rows (repeats included) whose own and hotel ratings are below 5.1."""
    return ops.validate_ratings(raw_reviews(spark, base_dir)).select(
        "review_id", "hotel_name", "review_rating", "average_rating")


def rank_ratio_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank ratio of every distinct rank text."""
    return ops.rank_ratio_lookup(raw_reviews(spark, base_dir))


def stay_month_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day of the month of every distinct raw stay-date text."""
    return ops.stay_month_lookup(raw_reviews(spark, base_dir))


def review_text_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scraped row per exact review text, from the lowest link index."""
    return ops.dedup_by_text(raw_reviews(spark, base_dir)).select(
        "review_id", "hotel_id", "hotel_name", "review_text", "review_rating")


CSV_EXPORT_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_rating", T.DoubleType()),
])


def scored_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the review table's text columns as CSV and read the files back."""
    table = review_table(spark, base_dir).select(*CSV_EXPORT_SCHEMA.fieldNames())
    out = new_output_path(spark, "review_csv")
    write_csv(table, out)
    return read_csv(spark, out, CSV_EXPORT_SCHEMA)


def stored_review_table(spark: SparkSession, path: str) -> DataFrame:
    """A review table saved by :func:`review_table_build`."""
    return read_parquet(spark, path).select(*ops.REVIEW_TABLE_COLUMNS)


# Reference SQL (DuckDB dialect, tables registered as views under their names), used by
# the tests to check the jobs above row for row.

RANK_RATIO_SQL_EXPR = """
CASE WHEN regexp_full_match(replace(replace(split_part(rank_text, ' ', 1), '#', ''), ',', ''),
                            '[+-]?[0-9]+')
      AND regexp_full_match(replace(split_part(rank_text, ' ', 3), ',', ''), '[+-]?[0-9]+')
      AND CAST(replace(split_part(rank_text, ' ', 3), ',', '') AS BIGINT) <> 0
     THEN CAST(replace(replace(split_part(rank_text, ' ', 1), '#', ''), ',', '') AS DOUBLE)
          / CAST(replace(split_part(rank_text, ' ', 3), ',', '') AS DOUBLE) END"""

STAY_REST_SQL_EXPR = """
regexp_replace(regexp_replace(review_date, '^Date of stay:', ''), '^\\s+|\\s+$', '', 'g')"""

STAY_MONTH_SQL_EXPR = f"""
CASE WHEN regexp_full_match({STAY_REST_SQL_EXPR}, '[A-Za-z]+ [0-9]{{4}}')
     THEN CAST(try_strptime({STAY_REST_SQL_EXPR}, '%B %Y') AS DATE) END"""

RATING_VALIDATION_SQL = """
SELECT review_id, hotel_name, review_rating, average_rating
FROM hotel_reviews WHERE review_rating < 5.1 AND average_rating < 5.1"""

RANK_RATIO_PARSE_SQL = f"""
SELECT rank_text, {RANK_RATIO_SQL_EXPR} AS rank_ratio
FROM (SELECT DISTINCT rank_text FROM hotel_reviews WHERE rank_text IS NOT NULL)"""

STAY_MONTH_PARSE_SQL = f"""
SELECT review_date, stay_month, CASE WHEN stay_month IS NOT NULL THEN monthname(stay_month) END
       AS month_name
FROM (SELECT review_date, {STAY_MONTH_SQL_EXPR} AS stay_month
      FROM (SELECT DISTINCT review_date FROM hotel_reviews WHERE review_date IS NOT NULL))"""

REVIEW_TEXT_DEDUP_SQL = """
SELECT review_id, hotel_id, hotel_name, review_text, review_rating
FROM (SELECT DISTINCT * FROM hotel_reviews)
QUALIFY row_number() OVER (PARTITION BY review_text ORDER BY hotel_id, review_id DESC) = 1"""

REVIEW_TABLE_SQL = f"""
SELECT review_id, hotel_id, hotel_name, review_title, review_text, review_rating,
       {STAY_MONTH_SQL_EXPR} AS stay_month, num_reviews, average_rating, excellent,
       very_good, average, poor, terrible, {RANK_RATIO_SQL_EXPR} AS rank_ratio, fetched_at
FROM (SELECT DISTINCT * FROM hotel_reviews
      WHERE review_rating < 5.1 AND average_rating < 5.1)
QUALIFY row_number() OVER (PARTITION BY review_text ORDER BY hotel_id, review_id DESC) = 1"""


def with_review_table(sql: str) -> str:
    """Prefix reference SQL with the review table as a common table expression.

    A query that opens its own ``WITH`` list is merged into one list.
    """
    body = sql.lstrip()
    if body[:4].upper() == "WITH" and body[4:5].isspace():
        return f"WITH review_table AS ({REVIEW_TABLE_SQL}),\n{body[5:]}"
    return f"WITH review_table AS ({REVIEW_TABLE_SQL})\n{body}"
