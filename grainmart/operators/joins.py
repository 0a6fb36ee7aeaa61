"""Joins to one-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmart.sources.store import checkpointed

#: Tables of at most so many rows are sent to every task.
BROADCAST_ROWS = 200_000


def lookup(rows: DataFrame) -> DataFrame:
    """A table to join others with, computed once. If it is small, the rows of the other side stay where they are."""
    rows = checkpointed(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a total, a benchmark) to every row.

    The one-row side is broadcast; the join is an equi-join on a constant key.
    """
    key = "_scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner")
            .drop(key))
