"""Row numbers over a global order."""

from __future__ import annotations

from tastelens.operators.ordering import number_rows

def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS v").repartition(7).orderBy("v")
    assert all(r.v == r.n for r in number_rows(df, "n").collect())
    assert number_rows(df.where("v < 0"), "n").count() == 0
