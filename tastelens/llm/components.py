"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS_A_PARTITION = 500_000


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and read it in no more partitions than its rows need.

    Tables of links shrink from pass to pass; in as many partitions as the documents had, each
    further shuffle would write thousands of almost empty files.
    """
    df = df.checkpoint()
    return df.coalesce(df.count() // ROWS_A_PARTITION + 1)


def _least(links: DataFrame) -> DataFrame:
    """For each node, the smallest of its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node.

    Each pass ties the neighbours of every node to the smallest among them, first the larger
    neighbours and then the smaller ones, until all nodes hang on their root. The number of
    passes grows with the logarithm of the longest path. A pass only takes minima and joins,
    so a node with very many links is no load on a single task. Links of a node to itself and
    repeated links do no harm; without links there are no rows.
    """
    links = stored(links.where("a != b")
                   .selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    while True:
        both = links.unionAll(links.selectExpr("b AS a", "a AS b"))
        # Larger neighbours, and the node itself, are tied to the smallest one.
        least = _least(both).select("a", F.least("a", "least").alias("least"))
        larger = stored(both.join(least, "a").where("b > a").selectExpr("b AS a", "least AS b")
                        .unionAll(least.selectExpr("a", "least AS b"))
                        .where("a != b").distinct())
        if _all_tied_to_roots(larger):
            return larger.selectExpr("a AS node", "b AS root").unionAll(
                larger.selectExpr("b AS node", "b AS root").distinct())
        # Smaller neighbours are tied to the smallest one.
        least = _least(larger)
        links = stored(larger.join(least, "a").where("b != least")
                       .selectExpr("b AS a", "least AS b")
                       .unionAll(least.selectExpr("a", "least AS b")).distinct())


def _all_tied_to_roots(links: DataFrame) -> bool:
    """Whether each larger node has one link, to a node that is not itself the larger one."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"))
            .unionAll(links.select(F.col("b").alias("node"), F.lit(0).alias("up"))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low"))
            .where("up > 1 OR up = 1 AND low = 0").isEmpty())
