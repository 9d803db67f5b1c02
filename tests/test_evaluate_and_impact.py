"""Evaluation operators and impact reports against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tastelens.operators import impact
from tastelens.operators.ordering import global_rank, running_sums


def _pred(spark, rows):
    return spark.createDataFrame(
        rows, "review_id long, label int, y_predicted int, y_probability double, split string")


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_running_sums_and_ranks_match_python(spark):
    rng = random.Random(9)
    rows = [(i, rng.random() if i % 7 else None, rng.randint(0, 3)) for i in range(500)]
    rows = [(i, s if s is not None else 0.5, w) for i, s, w in rows]
    df = spark.createDataFrame(rows, "id long, s double, w long")
    got = {r["id"]: r["cum_w"] for r in running_sums(df, "s", ["w"], [F.col("id").asc()],
                                                         buckets=16).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = 0
    for i, _, w in ordered:
        total += w
        assert got[i] == total
    ranks = {r["id"]: r["rank"] for r in global_rank(df, "s", [F.col("id").asc()],
                                                      buckets=16).collect()}
    assert [ranks[r[0]] for r in ordered] == list(range(1, 501))


def _scored(spark, rows):
    return spark.createDataFrame(
        rows, "review_id long, hotel_name string, review_rating double, y_predicted int, "
              "y_probability double, average_rating double, num_reviews long, "
              "many_reviews_dummy int")


def test_rating_impact_hand_case(spark):
    profile = spark.createDataFrame([("H", 450.9, 300.0, 130.2, 70.0, 50.5)],
                                    "hotel_name string, excellent double, very_good double, "
                                    "average double, poor double, terrible double")
    rows = ([(i, "H", 3.0, 1, 0.9, 4.0, 1000, 0) for i in range(10)]
            + [(100 + i, "H", 2.0, 1, 0.8, 4.0, 1000, 0) for i in range(5)]
            + [(200, "H", 4.0, 1, 0.7, 4.0, 1000, 0), (201, "H", 1.0, 0, 0.1, 4.0, 1000, 0)])
    out = impact.rating_impact(profile, _scored(spark, rows)).first()
    assert out["taste_reviews"] == 15
    assert out["new_mu"] == pytest.approx(4.050761, abs=1e-6)
    assert out["new_sd"] == pytest.approx(1.138822, abs=1e-6)
    assert out["diff_to_old"] == pytest.approx(0.020761, abs=1e-6)
    assert out["rev_taste_ratio"] == pytest.approx(0.015)


def test_removing_no_reviews_changes_nothing(spark):
    profile = spark.createDataFrame([("H", 5.0, 4.0, 3.0, 2.0, 1.0)],
                                    "hotel_name string, excellent double, very_good double, "
                                    "average double, poor double, terrible double")
    # A taste review whose rating matches no star level subtracts nothing.
    rows = [(1, "H", 0.0, 1, 0.9, 4.0, 15, 0)]
    out = impact.rating_impact(profile, _scored(spark, rows)).first()
    assert out["diff_to_old"] == 0 and out["new_sd"] == pytest.approx(out["old_sd"])


def test_taste_cohorts_and_ranking(spark):
    rows = [(1, "A", 2.0, 1, 0.9, 2.9, 100, 0), (2, "A", 4.0, 1, 0.9, 2.9, 100, 0),
            (3, "B", 1.0, 1, 0.95, 4.0, 0, 1), (4, "B", 5.0, 0, 0.1, 4.0, 0, 1),
            (5, "A", 3.0, 1, 0.9, 2.9, 100, 0)]
    df = _scored(spark, rows)
    prev = {r["cohort"]: r for r in impact.taste_prevalence(df).collect()}
    assert prev["taste"]["reviews"] == 3 and prev["non_taste"]["reviews"] == 1
    assert prev["all"]["share_taste"] == pytest.approx(0.6)
    share = {r["hotel_name"]: r["share"] for r in impact.taste_share_by_hotel(df).collect()}
    assert share == {"A": pytest.approx(0.02), "B": None}
    ranked = [(r["rank"], r["review_id"]) for r in impact.most_probable_taste(df).collect()]
    assert sorted(ranked) == [(1, 3), (2, 1), (3, 5)]
    classes = {r["rating_class"]: r["hotels"] for r in impact.mean_by_rating_class(
        impact.taste_share_by_hotel(df), "share", "mean_share").collect()}
    assert classes == {3.0: 1, 4.0: 1}


def test_taste_share_by_month_and_hotel(spark):
    rows = [(i, "A", 2.0, int(i < 3), 0.9, 4.0, 10, 0) for i in range(6)]
    rows += [(9, "B", 4.0, 1, 0.9, 4.0, 10, 0), (10, "B", None, 1, 0.9, 4.0, 10, 0)]
    months = [(2020, 5), (2021, 5), (2021, 7), (2022, 5), (2022, 7), None, (2020, 1), (2021, 1)]
    reviews = spark.createDataFrame(
        [(r[0], m and dt.date(*m, 1)) for r, m in zip(rows, months, strict=True)],
        "review_id long, stay_month date")
    got = impact.taste_share_by_month_and_hotel(_scored(spark, rows), reviews).collect()
    assert sorted(map(tuple, got)) == [
        ("A", 5, 3, 2, 2, pytest.approx(2 / 3), 0.6), ("A", 7, 2, 1, 1, 0.5, 0.6),
        ("B", 1, 2, 0, 0, 0.0, 0.0)]


_IMPACT = ("hotel_name string, taste_reviews long, old_mu double, new_mu double, "
           "diff_to_old double, rev_taste_ratio double")


def test_impact_by_rank_band(spark):
    ratios = {"A": 0.1, "B": 0.3, "C": 0.30000001, "D": 1.4, "E": None, "F": 0.95}
    table = spark.createDataFrame([(h, 2, 3.0, 3.5, 0.5, None if h == "B" else 0.1)
                                   for h in ratios], _IMPACT)
    profile = spark.createDataFrame(list(ratios.items()), "hotel_name string, rank_ratio double")
    got = {r.band: r for r in impact.impact_by_rank_band(table, profile).collect()}
    assert {b: r.hotels for b, r in got.items()} == {1: 1, 3: 1, 4: 1, 10: 2, None: 1}
    assert got[10].taste_reviews == 4 and got[3].mean_ratio is None and got[4].mean_diff == 0.5


def test_town_ranking_shift(spark):
    texts = [("A", "#1 of 9 hotels in X"), ("A", "#1 of 9 B&Bs / Inns in X in Y"), ("A", None),
             ("B", "#2 of 9 hotels in X"), ("C", "#3 of 9 hotels in X"), ("D", "in Y"),
             ("E", "#1 of 1 hotels in Y")]
    towns = impact.hotel_towns(spark.createDataFrame(texts, "hotel_name string, rank_text string"))
    assert {tuple(r) for r in towns.collect()} == {("A", "X"), ("B", "X"), ("C", "X"), ("E", "Y")}
    means = {"A": (4.0, 4.0), "B": (3.9999999, 4.2), "C": (3.0, 4.1), "D": (5.0, 5.0),
             "E": (None, None)}
    table = spark.createDataFrame([(h, 0, *m, None, None) for h, m in means.items()], _IMPACT)
    got = {r.hotel_name: (r.hotels, r.old_rank, r.new_rank, r.places_gained)
           for r in impact.town_ranking_shift(table, towns).collect()}
    assert got == {"A": (3, 1, 3, -2), "B": (3, 1, 1, 0), "C": (3, 3, 2, 1)}
