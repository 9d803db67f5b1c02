"""Training cohorts, seeded splits, folds and repeatable scoring subsets.

All randomness is a hash of the review id and a seed, so the same input gives the
same rows on every run and every partitioning. "First n by id" uses Spark's
distributed top-k (each partition keeps its own n), never a full sort in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_LABEL = 3000
TEST_FRACTION = 0.30
SEED = 77

COHORT_REQUIRED = ["review_text", "review_rating", "stay_month", "num_reviews",
                   "average_rating", "rank_ratio", "mu_hotels", "std_hotels", "skew_hotels"]


def training_cohort(labelled: DataFrame, extra: Column | None = None) -> DataFrame:
    """Reviews outside bad months with every model input present."""
    keep = F.col("bad_month_dummy") == 0
    for c in COHORT_REQUIRED:
        keep = keep & F.col(c).isNotNull()
    if extra is not None:
        keep = keep & extra
    return labelled.where(keep)


def balanced_sample(cohort: DataFrame, label: str, n: int = SAMPLE_PER_LABEL,
                    id_col: str = "review_id") -> DataFrame:
    """The first ``n`` rows of each label by id: (id, label, sample_pos)."""
    parts = []
    for value in (0, 1):
        top = (cohort.where(F.col(label) == value).select(id_col)
               .orderBy(id_col).limit(n)
               .select(id_col, F.lit(value).alias("label")))
        parts.append(top)
    both = parts[0].unionByName(parts[1])
    # At most 2·n rows: a window over them is small.
    pos = F.row_number().over(Window.partitionBy("label").orderBy(id_col))
    return both.select(id_col, F.col("label").cast("int"), pos.cast("int").alias("sample_pos"))


def _shuffle_key(seed: int, id_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def seeded_split(sample: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED,
                 id_col: str = "review_id") -> DataFrame:
    """Exactly ceil(test_fraction·n) rows become 'test', chosen by a seeded shuffle."""
    n = sample.select(F.count(F.lit(1))).first()[0]
    n_test = math.ceil(test_fraction * n)
    order = Window.orderBy(_shuffle_key(seed, id_col), F.col(id_col))
    # The sample is bounded (at most two labels × the per-label cap).
    ranked = sample.withColumn("_r", F.row_number().over(order))
    return ranked.withColumn("split", F.when(F.col("_r") <= n_test, "test").otherwise("train")) \
        .drop("_r")


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = SEED,
                     id_col: str = "review_id", label: str = "label") -> DataFrame:
    """Add ``fold`` 0..k-1, dealing each label's shuffled rows round-robin."""
    order = Window.partitionBy(label).orderBy(_shuffle_key(seed, id_col), F.col(id_col))
    return rows.withColumn("fold", ((F.row_number().over(order) - 1) % k).cast("int"))


def scoring_subset(reviews: DataFrame, fraction: float = 0.2, seed: int = SEED,
                   id_col: str = "review_id") -> DataFrame:
    """Each review kept independently with probability ``fraction``, by id and seed."""
    bucket = F.pmod(_shuffle_key(seed, id_col), F.lit(1_000_000))
    return reviews.where(bucket < int(round(fraction * 1_000_000))).select(id_col).distinct()
