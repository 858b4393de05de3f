"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROW_LIMIT = 100_000


def is_small(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(facts: DataFrame, dimension: DataFrame, on, how: str = "left",
                   max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Join a dimension table, broadcasting it only when its size is checked to be small.

    Above ``max_rows`` the join is left to the planner (a shuffle join, or a
    broadcast that adaptive execution picks from measured sizes).
    """
    if is_small(dimension, max_rows):
        return facts.join(F.broadcast(dimension), on, how)
    return facts.join(dimension, on, how)
