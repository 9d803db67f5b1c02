"""Streaming jobs over scraped review rows.

Rows arrive as parquet files. Both jobs deduplicate by ``review_id`` with streaming
state (no watermark: late rows, with old fetch times, are still accepted) and keep
their progress in a checkpoint, so a stopped job resumes where it left off without
losing or doubling rows. For very large state, run them with the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).

* :func:`upsert_reviews` inserts every new review id into a parquet review store;
  the file sink commits each micro-batch exactly once.
* :func:`star_count_stream` keeps per-hotel counts of distinct reviews by star and
  publishes the complete counts after each micro-batch as a new snapshot folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import conform, HOTEL_REVIEWS

STORE_COLUMNS = ["review_id", "hotel_name", "fetched_at", "review_text", "review_rating"]


def review_stream(spark: SparkSession, table: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Scraped review rows of ``table``, a parquet file or a folder of them, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a plain path for a folder; a pattern may match a single file as well.
    table = table.rstrip("/")
    return conform(reader.parquet(f"{table[:-1]}[{table[-1]}]"), HOTEL_REVIEWS)


def run_to_end(query) -> None:
    """Wait for a drain-and-stop query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_reviews(rows: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Insert rows with new review ids into the store; ids already stored are ignored."""
    new_rows = rows.select(*STORE_COLUMNS).dropDuplicates(["review_id"])
    writer = (new_rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The review store; only files of committed micro-batches are read."""
    return spark.read.parquet(store).select(*STORE_COLUMNS)


STAR_LEVELS = (5, 4, 3, 2, 1)


def star_counts(rows: DataFrame) -> DataFrame:
    """Per hotel: distinct review ids, and distinct review ids at each star level."""
    unique = rows.select("review_id", "hotel_name", "review_rating").dropDuplicates(
        ["review_id"])
    return unique.groupBy("hotel_name").agg(
        F.count(F.lit(1)).alias("scraped"),
        *[F.count_if(F.col("review_rating") == k).alias(f"s{k}") for k in STAR_LEVELS])


def complete_snapshots(spark: SparkSession, table: str, batch: str = "*") -> list[str]:
    """Folders of snapshots that were written to their end, oldest batch first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{table}/batch={batch}/try=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or ())


def star_count_stream(rows: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True):
    """Keep running star counts; publish each micro-batch's full result as a snapshot.

    Each try at a batch writes a folder of its own, and only a complete one is read. A
    batch replayed after a crash thus never adds rows to what the crash left behind.
    """
    spark = rows.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if not complete_snapshots(spark, table, name):
            batch.write.parquet(f"{table}/batch={name}/try={uuid.uuid4().hex}")

    writer = (star_counts(rows).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """The most recent published snapshot of the star counts."""
    return spark.read.parquet(complete_snapshots(spark, table)[-1])
