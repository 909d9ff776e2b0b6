"""Parsing of raw delivery lines, with a reason for every rejected line.

Rating deliveries hold ``user::item::rating::ts`` lines; catalogue updates
hold ``item::title::genres`` lines. Both arrive as rows of
(file_name, line_no, line). Parsing is a single projection over the lines,
so it runs map-side at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import half_star_scale, strip_ws

DIGITS = r"^[0-9]+$"
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DELIVERY_DATE = r"(\d{4}-\d{2}-\d{2})"


def delivery_instant(file_name) -> Column:
    """Unix seconds of 00:00 UTC on the yyyy-MM-dd inside a delivery file name."""
    day = F.regexp_extract(file_name, DELIVERY_DATE, 1)
    date = F.try_to_timestamp(F.nullif(day, F.lit("")), F.lit("yyyy-MM-dd")).cast("date")
    return F.unix_date(date).cast("long") * F.lit(86400)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add parsed fields, ``accepted`` and ``reason`` to raw rating lines.

    A line is accepted when, after removing white space at both ends of the
    line and around each field, it has exactly four ``::`` fields: user, item
    and time are base-10 digit strings and the rating is a plain decimal that
    is a multiple of 0.5 from 0.5 to 5.
    """
    body = strip_ws(F.col("line"))
    fields = F.transform(F.split(body, "::", -1), strip_ws)
    n_fields = F.size(fields)
    user_s, item_s, rating_s, ts_s = (F.get(fields, i) for i in range(4))
    user = F.when(user_s.rlike(DIGITS), user_s.try_cast("long"))
    item = F.when(item_s.rlike(DIGITS), item_s.try_cast("long"))
    ts = F.when(ts_s.rlike(DIGITS), ts_s.try_cast("long"))
    rating = F.when(rating_s.rlike(PLAIN_DECIMAL), rating_s.try_cast("double"))
    reason = (F.when(body == "", "blank")
              .when(n_fields != 4, "field_count")
              .when(user.isNull(), "bad_user_id")
              .when(item.isNull(), "bad_item_id")
              .when(rating.isNull(), "bad_rating")
              .when(~half_star_scale(rating), "rating_off_scale")
              .when(ts.isNull(), "bad_ts"))
    return (lines
            .select("file_name", "line_no", "line",
                    user.alias("user_id"), item.alias("item_id"),
                    rating.alias("rating"), ts.alias("ts"),
                    reason.alias("reason"))
            .withColumn("accepted", F.col("reason").isNull()))


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Add parsed fields, ``accepted`` and ``reason`` to raw catalogue lines.

    White space is removed at the end of the line only. The line is split at
    its first two ``::``: the third field keeps the remainder, ``::``
    included, and a line with a single ``::`` gets empty genres. Title and
    genres are kept exactly as written. A line is accepted when its id, with
    surrounding spaces removed, is a base-10 integer and its title is not
    empty.
    """
    body = F.regexp_replace(F.col("line"), r"\s+$", "")
    parts = F.split(body, "::", 3)
    id_s = F.trim(F.get(parts, 0))
    title = F.coalesce(F.get(parts, 1), F.lit(""))
    genres = F.coalesce(F.get(parts, 2), F.lit(""))
    item = F.when(id_s.rlike(SIGNED_DIGITS), id_s.try_cast("long"))
    reason = (F.when(body == "", "blank")
              .when(F.ltrim(body).startswith("#"), "comment")
              .when(F.size(parts) < 2, "field_count")
              .when(item.isNull(), "bad_item_id")
              .when(title == "", "empty_title"))
    return (lines
            .select("file_name", "line_no", "line",
                    item.alias("item_id"), title.alias("title"), genres.alias("genres"),
                    reason.alias("reason"))
            .withColumn("accepted", F.col("reason").isNull()))
