"""Joins with tables that have a row per item or pair of items, next to which ratings are many.

Spark sends a table to all tasks by itself only up to 10 MB. A catalogue soon
passes that, and then every rating would be sorted by item instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 4_000_000


def send_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked to be sent to all tasks of a join if it has at most ``most`` rows.

    The rows are counted here, so ``table`` should be a stored one.
    """
    return F.broadcast(table) if table.count() <= most else table
