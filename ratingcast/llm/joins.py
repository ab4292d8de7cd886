"""Joins with a side that is usually, but not certainly, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A row of the tables joined here takes well under 100 bytes, so this is under 10 MB.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for a broadcast if it has at most ``most_rows`` rows. Beyond that
    the join shuffles both sides, with the same result."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table
