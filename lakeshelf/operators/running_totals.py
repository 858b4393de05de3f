"""Totals of everything smaller, for groups of any size.

A window over each group would sort a large group in one task.  Here the rows of all groups
are dealt to tasks by ranges of (group, value), each task adds up inside its
ranges, and one small row for each range carries the totals on to the next.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.session import materialize


def running_totals(rows: DataFrame, groups: Sequence[str], value: str, amounts: Sequence[str]) -> DataFrame:
    """Add ``<amount>_below`` and ``<amount>_all`` for each of ``amounts``.

    They are the sums over a group's rows with a smaller ``value``, and over all of its rows.  Each
    pair of group and value may stand in one row only, so count repeated values first.  Groups
    are never null.
    """
    groups = list(groups)
    ranged = materialize(rows.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()))
    before = lambda *partition: Window.partitionBy(*partition).rowsBetween(Window.unboundedPreceding, -1)
    below = lambda amount, window: F.coalesce(F.sum(amount).over(window), F.lit(0))
    ranges = ranged.groupBy(*groups, "_range").agg(*[F.sum(amount).alias(amount) for amount in amounts])
    carried = ranges.select(*groups, "_range", *[column for amount in amounts for column in (
        below(amount, before(*groups).orderBy("_range")).alias(f"_{amount}_carried"),
        F.sum(amount).over(Window.partitionBy(*groups)).alias(f"{amount}_all"))])
    inside = before(*groups, "_range").orderBy(value)
    added = ranged.withColumns({f"_{amount}_inside": below(amount, inside) for amount in amounts}).join(carried, [*groups, "_range"])
    return added.select(*rows.columns, *[column for amount in amounts for column in (
        (F.col(f"_{amount}_carried") + F.col(f"_{amount}_inside")).alias(f"{amount}_below"), F.col(f"{amount}_all"))])
