"""Scalar and aggregate column expressions.

Everything here returns a ``Column`` made of built-in functions, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item age is measured from this fixed year, not from the time of rating.
AGE_REFERENCE_YEAR = 2018

# Release year: four digits inside one or more "(" and one or more ")" that
# end the title exactly; a trailing space or any other character gives null.
RELEASE_YEAR_PATTERN = r"\(+(\d{4})\)+\z"

SECONDS_PER_WEEK = 604800
# Sunday 1970-01-04 00:00 UTC in Unix seconds; weeks are labelled by Sundays.
FIRST_SUNDAY = 259200
HALF_WEEK = 302400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title) -> Column:
    """Year parsed from the end of a title, as INT, or null."""
    digits = F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def nearest_week_seconds(ts) -> Column:
    """Unix seconds of the Sunday 00:00 UTC nearest ``ts`` (seconds).

    A tie (Wednesday 12:00) goes to the later Sunday. Integer arithmetic with
    ``pmod`` gives a true floor for times before 1970 too.
    """
    shifted = _col(ts).cast("long") - F.lit(FIRST_SUNDAY) + F.lit(HALF_WEEK)
    return shifted - F.pmod(shifted, F.lit(SECONDS_PER_WEEK)) + F.lit(FIRST_SUNDAY)


def utc_date(seconds) -> Column:
    """UTC date of Unix ``seconds``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def utc_text(timestamp) -> Column:
    """A TIMESTAMP as text in UTC, whatever the session's time zone."""
    seconds = (F.unix_micros(_col(timestamp)).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def nearest_week(ts) -> Column:
    """Sunday 00:00 UTC nearest ``ts``, as a TIMESTAMP."""
    return F.timestamp_seconds(nearest_week_seconds(ts))


def rmse(label, prediction) -> Column:
    """Root mean squared error aggregate; symmetric in its arguments."""
    return F.sqrt(F.avg(F.pow(_col(label) - _col(prediction), 2)))


def half_star_scale(rating) -> Column:
    """True when a rating is a multiple of 0.5 from 0.5 to 5."""
    doubled = _col(rating) * 2
    return (doubled >= 1) & (doubled <= 10) & (doubled == F.floor(doubled))


def strip_ws(c) -> Column:
    """Remove white space (spaces, tabs, carriage returns, ...) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def split_fixed(c, sep: str, n: int) -> list[Column]:
    """Split into exactly ``n`` fields; the last keeps any remainder, missing
    fields are empty strings."""
    parts = F.split(_col(c), sep, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]
