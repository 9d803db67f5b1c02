"""Review table cleaning and the weak labels, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tastelens.functions.parsing import rank_ratio, stay_month
from tastelens.operators import hotels
from tastelens.operators.labels import hotel_month_gap, label_reviews
from tastelens.operators.reviews import build_review_table, dedup_by_text, validate_ratings
from tastelens.sources.tables import HOTEL_REVIEWS


def _raw(spark, rows):
    """Scraped rows; unspecified fields get plain defaults."""
    base = dict(review_id=0, hotel_id=0, page_url="u", fetched_at=dt.datetime(2024, 3, 1),
                hotel_name="H", review_title="t", review_text="x", review_rating=4.0,
                review_date="Date of stay: June 2022", num_reviews=100, average_rating=4.0,
                excellent=5, very_good=4, average=3, poor=2, terrible=1,
                rank_text="#1 of 10 hotels in Town")
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in HOTEL_REVIEWS.fields) for r in full],
                                 HOTEL_REVIEWS)


def test_validation_keeps_only_ratings_below_limit(spark):
    df = _raw(spark, [dict(review_id=1, review_rating=5.0), dict(review_id=2, review_rating=5.1),
                      dict(review_id=3, review_rating=None), dict(review_id=4, review_rating=0.0),
                      dict(review_id=5, average_rating=None)])
    assert sorted(r[0] for r in validate_ratings(df).select("review_id").collect()) == [1, 4]


@pytest.mark.parametrize("text,expected", [
    ("#1,000 of 1,250 hotels in Town", 0.8), ("#12 of 1,250 B&Bs / Inns in Town", 12 / 1250),
    (None, None), ("#3 of 0 hotels", None), ("#x of 10 hotels", None), ("#5", None),
])
def test_rank_ratio(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(rank_ratio(F.col("t"))).first()[0]
    assert got == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("text,expected", [
    ("Date of stay: June 2022", dt.date(2022, 6, 1)), ("Date of stay: ", None),
    ("Date of stay:june 2021", dt.date(2021, 6, 1)), ("  March 2020 ", dt.date(2020, 3, 1)),
    ("Date of stay: Juné 2022", None), ("Date of stay: June 22", None), (None, None),
])
def test_stay_month(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(stay_month(F.col("t"))).first()[0]
    assert got == expected


def test_dedup_keeps_lowest_link_then_highest_id_and_null_texts_once(spark):
    df = _raw(spark, [
        dict(review_id=1, hotel_id=7, review_text="same", hotel_name="A"),
        dict(review_id=7, hotel_id=1, review_text="same", hotel_name="B"),
        dict(review_id=8, hotel_id=1, review_text="same", hotel_name="C"),
        dict(review_id=9, hotel_id=1, review_text="Same"),
        dict(review_id=10, review_text=None), dict(review_id=11, review_text=None),
        dict(review_id=12, review_text="dup"), dict(review_id=12, review_text="dup"),
    ])
    kept = {r["review_id"]: r for r in dedup_by_text(df).collect()}
    assert sorted(kept) == [8, 9, 11, 12]
    assert kept[8]["hotel_name"] == "C"


def test_review_table_has_unique_ids_and_parsed_fields(spark):
    df = _raw(spark, [dict(review_id=i, review_text=f"t{i % 3}") for i in range(9)])
    table = build_review_table(df)
    rows = table.collect()
    assert len(rows) == 3 and len({r["review_id"] for r in rows}) == 3
    assert all(r["rank_ratio"] == pytest.approx(0.1) for r in rows)
    assert all(r["stay_month"] == dt.date(2022, 6, 1) for r in rows)


def _table(spark, rows):
    return build_review_table(_raw(spark, rows))


def test_bad_and_many_review_flags(spark):
    rows = [dict(review_id=1, review_text="a", review_rating=3.0, num_reviews=100),
            dict(review_id=2, review_text="b", review_rating=4.0, num_reviews=100),
            dict(review_id=3, review_text="c", review_rating=None, num_reviews=100),
            dict(review_id=4, review_text="d", num_reviews=70),
            dict(review_id=5, review_text="e", num_reviews=10),
            dict(review_id=6, review_text="f", num_reviews=None)]
    # Row 3 has no rating, so it is dropped by validation; build without validation.
    raw = _raw(spark, rows)
    from tastelens.operators.reviews import parse_fields
    table = parse_fields(raw)
    out = {r["review_id"]: r for r in label_reviews(table).collect()}
    assert [out[i]["bad_review_dummy"] for i in (1, 2, 3)] == [1, 0, 0]
    # Mean volume over rows with a value: (100·3 + 70 + 10) / 5 = 76.
    assert [out[i]["many_reviews_dummy"] for i in (1, 4, 5, 6)] == [1, 0, 0, 0]
    assert len(out) == 6


def test_bad_month_flag(spark):
    rows = [dict(review_id=1, review_text="a", review_rating=2.0,
                 review_date="Date of stay: June 2022", average_rating=4.5),
            dict(review_id=2, review_text="b", review_rating=2.0,
                 review_date="Date of stay: June 2022", average_rating=4.5),
            dict(review_id=3, review_text="c", review_rating=2.0,
                 review_date="Date of stay: July 2022", average_rating=4.5),
            dict(review_id=4, review_text="d", review_rating=3.0,
                 review_date="Date of stay: July 2022", average_rating=4.5),
            dict(review_id=5, review_text="e", review_rating=1.0, review_date=None,
                 average_rating=4.5)]
    table = _table(spark, rows)
    gaps = {r["stay_month"].month: r for r in hotel_month_gap(table).collect()}
    assert gaps[6]["gap"] == pytest.approx(2.5) and gaps[6]["bad_month"] == 1
    assert gaps[7]["gap"] == pytest.approx(2.0) and gaps[7]["bad_month"] == 0
    labelled = {r["review_id"]: r["bad_month_dummy"] for r in label_reviews(table).collect()}
    assert labelled == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_taste_flag_uses_strict_band(spark):
    rows = [dict(review_id=i, review_text=str(i), review_rating=float(r), excellent=450,
                 very_good=300, average=130, poor=70, terrible=50)
            for i, r in enumerate([1, 2, 3, 4, 5])]
    out = {r["review_rating"]: r for r in label_reviews(_table(spark, rows)).collect()}
    # Band (1.477381, 3.194764): ratings 2 and 3 are taste-driven.
    assert [out[float(k)]["taste_diff_dummy"] for k in (1, 2, 3, 4, 5)] == [0, 1, 1, 0, 0]
    assert out[1.0]["upper_limit"] == pytest.approx(3.194764, abs=1e-6)


def test_hotel_statistics_use_all_cores(spark):
    reviews = spark.range(40).selectExpr("concat('hotel ', id) AS hotel_name",
                                         *[f"5L AS {c}" for c in hotels.PROFILE_FIELDS])
    profile = hotels.hotel_profile(reviews)
    for found in (hotels.hotel_stats(profile), hotels.band_limits(hotels.rating_moments(profile))):
        used = found.select("upper_limit", F.spark_partition_id().alias("task")).collect()
        assert len(used) == 40 and len({r.task for r in used}) > 1
