"""Column expressions that parse scraped page text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAY_PREFIX = "Date of stay:"


def rank_ratio(rank_text: Column) -> Column:
    """``'#12 of 1,250 hotels…'`` → 12 / 1250.

    The rank is the first space-separated token without ``#`` and ``,``; the field
    size is the third token without ``,``. NULL when either is not an integer or the
    field size is 0.
    """
    rank = F.translate(F.split_part(rank_text, F.lit(" "), F.lit(1)), "#,", "")
    field = F.translate(F.split_part(rank_text, F.lit(" "), F.lit(3)), ",", "")
    rank_n = F.when(rank.rlike(r"^[+-]?[0-9]+$"), rank).try_cast("long")
    field_n = F.when(field.rlike(r"^[+-]?[0-9]+$"), field).try_cast("long")
    return F.try_divide(rank_n.cast("double"), F.when(field_n != 0, field_n).cast("double"))


def stay_month(review_date: Column) -> Column:
    """``'Date of stay: June 2022'`` → 2022-06-01; anything unparseable → NULL."""
    rest = F.regexp_replace(review_date, r"^Date of stay:", "")
    rest = F.regexp_replace(rest, r"^\s+|\s+$", "")
    return F.when(rest.rlike(r"^[A-Za-z]+ [0-9]{4}$"),
                  F.try_to_date(rest, "MMMM yyyy"))


def month_name(date: Column) -> Column:
    """English full month name of a date."""
    return F.date_format(date, "MMMM")


def digits_as_long(text: Column) -> Column:
    """All decimal digits of ``text`` read as one number; NULL when there are none."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits).try_cast("long")
