"""Exact running totals and ranks over a global order, without a one-task window.

A window ordered over a whole table runs in a single task. Instead, rows are cut
into buckets of consecutive values of the order column (bounds from approximate
quantiles; only the bounds reach the driver), each bucket gets the exact total of
all buckets before it, and a window partitioned by bucket finishes the job. The
result is exact; the quantiles only balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 64


def _bucket_key(df: DataFrame, order_col: str, descending: bool, buckets: int) -> Column:
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if buckets > 1 else []
    if not bounds:
        return F.lit(0)
    lits = F.array(*[F.lit(float(b)) for b in bounds])
    value = F.col(order_col).cast("double")
    if descending:
        # Count of bounds strictly above the value: the highest values get key 0.
        return F.size(F.filter(lits, lambda b: b > value))
    return F.size(F.filter(lits, lambda b: b < value))


def running_sums(df: DataFrame, order_col: str, sum_cols: list[str],
                 tiebreak: list[Column] | None = None, descending: bool = True,
                 buckets: int = DEFAULT_BUCKETS, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over all rows up to and including this one.

    Rows are ordered by ``order_col`` (descending by default), then ``tiebreak``.
    Rows with equal ``order_col`` always share a bucket, so ties stay together.
    """
    keyed = df.withColumn("_bucket", _bucket_key(df, order_col, descending, buckets))
    totals = keyed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = (Window.partitionBy("_bucket").orderBy(order, *(tiebreak or []))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The offsets table has one row per bucket: its size is bounded by ``buckets``.
    joined = keyed.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(f"{prefix}{c}")
          for c in sum_cols])


def global_rank(df: DataFrame, order_col: str, tiebreak: list[Column],
                descending: bool = True, buckets: int = DEFAULT_BUCKETS,
                name: str = "rank") -> DataFrame:
    """Add a 1-based row number over ``order_col`` then ``tiebreak`` across the table."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(ones, order_col, ["_one"], tiebreak, descending, buckets,
                          prefix="_cum")
    return ranked.withColumnRenamed("_cum_one", name).drop("_one")


def number_rows(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a row number from 0, without gaps, in the order that the rows have now.

    After ``orderBy`` this is a rank over the whole table. Rows are counted per partition and
    each partition goes on from the ones before it, so none of them is gathered in one task; only
    one count per partition reaches the driver. The rows are checkpointed, which fixes their order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    place = "_place_" + name
    df = df.withColumn(place, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(place, 33)  # the id holds the partition above its place there
    sizes = {r["part"]: r["count"]
             for r in df.groupBy(part.alias("part")).count().collect()}
    before, total = [], 0
    for i in range(max(sizes, default=0) + 1):
        before.append(F.lit(total).cast("long"))
        total += sizes.get(i, 0)
    number = F.element_at(F.array(*before), part.cast("int") + 1) + F.col(place).bitwiseAND((1 << 33) - 1)
    return df.withColumn(name, number).drop(place)
