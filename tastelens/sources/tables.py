"""Readers and writers for the project's tables.

Each table has a declared schema, so a job never depends on type inference. Float
NaN is turned into NULL on read, because Spark orders NaN above every number and
would otherwise let it pass comparisons such as ``rating < 5.1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOTEL_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("hotel_id", T.LongType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_rating", T.DoubleType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("num_reviews", T.LongType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("excellent", T.LongType()),
    T.StructField("very_good", T.LongType()),
    T.StructField("average", T.LongType()),
    T.StructField("poor", T.LongType()),
    T.StructField("terrible", T.LongType()),
    T.StructField("rank_text", T.StringType()),
])

HOTEL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

LEXICON_OVERRIDES = T.StructType([
    T.StructField("entry", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

WORD_TAGS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("tag", T.StringType()),
])

LEMMAS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("word_class", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

SCHEMAS = {
    "hotel_reviews": HOTEL_REVIEWS,
    "hotel_pages": HOTEL_PAGES,
    "listing_pages": LISTING_PAGES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "lexicon_overrides": LEXICON_OVERRIDES,
    "stop_words": STOP_WORDS,
    "word_tags": WORD_TAGS,
    "lemmas": LEMMAS,
}


def nan_to_null(column: Column) -> Column:
    """NULL where a double is NaN, else the value."""
    return F.nanvl(column, F.lit(None).cast("double"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; double NaN becomes NULL."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one of the project's tables from ``base_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_parquet(spark: SparkSession, path: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Load a stage table; with a schema, columns are cast and NaN becomes NULL."""
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def write_parquet(df: DataFrame, path: str, compression: str = "zstd",
                  partition_by: list[str] | None = None) -> str:
    """Save a stage table. The path must be new: nothing is overwritten."""
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared output root and read it back.

    Later steps that read the result several times (totals, quantile bounds, running
    sums) then scan the stored table instead of recomputing its whole lineage, and a
    lost executor costs only a re-read.
    """
    from ..session import new_output_path

    path = new_output_path(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


# CSV options that make text survive a round trip: quote fields that need it,
# escape quotes by doubling, allow newlines inside fields and keep edge spaces.
# NULL is written as an unquoted empty field and the empty string as "".
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {**_CSV_COMMON, "nullValue": "", "emptyValue": '""'}
# On read, an unquoted empty field becomes a marker that no text contains (it holds
# a NUL character), which is then read as NULL; a quoted "" stays the empty string.
_NULL_MARKER = "\u0000<null>"
CSV_READ_OPTIONS = {**_CSV_COMMON, "nullValue": _NULL_MARKER, "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> str:
    """Export a table as CSV with a header row; the path must be new."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with declared column types."""
    return (spark.read.options(**CSV_READ_OPTIONS).option("mode", "FAILFAST")
            .schema(schema).csv(path))
