"""Page extraction on small made-up pages, and CSV round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from tastelens.session import new_output_path
from tastelens.sources.tables import read_csv, write_csv, HOTEL_PAGES


def _review(rating_cls, title, body, date):
    parts = ['<div class="YibKl MC R2 Gi z Z BB pBbQr">']
    if rating_cls:
        parts.append(f'<div class="Hlmiy F1"><span class="ui_bubble_rating {rating_cls}">'
                     '</span></div>')
    if title is not None:
        parts.append(f'<div class="KgQgP MC _S b S6 H5 _a"><a><span>{title}</span></a></div>')
    if body is not None:
        parts.append(f'<q class="QewHA H4 _a"><span>{body}</span></q>')
    if date is not None:
        parts.append(f'<span class="teHYY _R Me S4 H3"><span class="usajM">Date of stay:'
                     f'</span>  {date}</span><p>Helpful?')
    parts.append("</div>")
    return "".join(parts)


def _page(name="Inn &amp; Spa", stars=(10, 5, 3, 2, 1), reviews=()):
    # Made-up markup in the site's layout, with a decoy heading in a comment and a
    # script string holding closing tags.
    head = ("<html><head><script>var t='</div><q>';</script>"
            '<!-- <h1 class="QdLfr b d Pn">Old</h1> --></head><body>')
    h1 = f'<h1 class="QdLfr b d Pn">{name}</h1>' if name is not None else ""
    star_html = "".join(
        f'<li><input id="ReviewRatingFilter_{k}" type="checkbox"><label>{c:,}</label>'
        for k, c in zip((5, 4, 3, 2, 1), stars) if c is not None)
    return (head + h1 + '<div class="cGAqf"><span>#1,000 of 1,250 hotels</span></div>'
            '<span class="qqniT">1,234 reviews</span><span class="IHSLZ P">4.5</span>'
            + star_html + "".join(reviews) + "</body></html>")


@pytest.fixture()
def pages(spark):
    rows = [
        (1, "u1", dt.datetime(2024, 3, 1), 200, _page(reviews=[
            _review("bubble_40", "Nice", "Good<br/>room &amp; view", "June 2023"),
            _review(None, None, "No rating", None)])),
        (2, "u2", dt.datetime(2024, 3, 2), 200, _page(name=None, stars=(1, 2, None, 4, 5))),
        (3, "u3", dt.datetime(2024, 3, 3), 404, None),
        (4, "u1", dt.datetime(2024, 4, 1), 200, _page(reviews=[
            _review("bubble_20", "Later", "Good<br/>room &amp; view", "May 2023")])),
    ]
    return spark.createDataFrame(rows, HOTEL_PAGES)


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up texts covering separators, quotes, newlines, edge spaces and empties.
    rows = [(1, "H, one", 'He said "hi"', " lead, trail ", 4.5),
            (2, "H", None, "line1\nline2\ttab 😀 é", None),
            (3, "", "", "", 1.0)]
    schema = "review_id long, hotel_name string, review_title string, review_text string, " \
             "review_rating double"
    df = spark.createDataFrame(rows, schema)
    out = new_output_path(spark, "csv_test")
    write_csv(df, out)
    back = sorted(read_csv(spark, out, df.schema).collect())
    assert back == sorted(df.collect())


def test_stage_stores_each_result_in_a_fresh_folder(spark):
    from tastelens.sources.tables import stage
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string")
    first, second = stage(df, "stage_test"), stage(df, "stage_test")
    assert first.inputFiles() and set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert sorted(first.collect(), key=lambda r: r["k"]) == \
        sorted(df.collect(), key=lambda r: r["k"])
