"""Count and sum features at per-entity snapshot times, from prefix sums.

For a count or a sum, the value over ``[T - w, T)`` is ``P(T) - P(T - w)``,
where ``P(t)`` adds up the entity's rows before ``t``.  ``P`` is evaluated only
at the query points (each snapshot and each window start), so no pair of a
snapshot and a row is ever formed, however many snapshots a hot entity has:

1. rows are reduced to totals per ``(id, hour)``; a running sum over each id's
   hours (a few thousand rows per id per year) gives the total of all earlier
   hours, the *carry*;
2. inside each ``(id, hour)`` bucket, query points are merged with the rows in
   time order and a running sum gives the part of the hour before each point;
3. ``P(point) = carry + part of its hour``; the features are differences of
   ``P`` at the snapshot and at each window start.

Only rows between the earliest window start and the latest snapshot are read
(a pushed-down time range).  A hot id is split over its hours, every step is a
shuffle of linear size and the sums are exact (decimals stay decimals).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lakeshelf.config import Entity, time_windows
from lakeshelf.functions.joins import DIMENSION_ROW_LIMIT, is_small
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.windowed import Agg

PREFIX_KINDS = ("count", "sum")


def supports(aggs: Sequence[Agg]) -> bool:
    return all(a.kind in PREFIX_KINDS for a in aggs)


def windowed_sums_at(df: DataFrame, snapshots: DataFrame, entity: Entity, time_column: str, windows,
                     aggs: Sequence[Agg], bucket: str = "hour", max_ids: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """One row per distinct snapshot ``(id, T)`` with a row in its widest window.

    Counts and sums follow :func:`lakeshelf.operators.windowed.time_windowed`:
    a sum is null when its window holds no non-null value.
    """
    if not supports(aggs):
        raise ValueError("prefix sums serve count and sum aggregates only")
    bound = time_windows(windows)
    idc, tsc = entity.id_column, entity.time_column
    t = F.col(time_column)

    # Per-row partial values; "_all" counts every row and decides which snapshots have rows.
    partials: dict[str, Column] = {"_all": F.lit(1).cast("long")}
    sum_types = {}
    for i, agg in enumerate(aggs):
        cond = F.coalesce(agg.condition(), F.lit(False)) if agg.condition is not None else F.lit(True)
        if agg.kind == "count":
            partials[f"_c{i}"] = F.when(cond, 1).otherwise(0).cast("long")
        else:
            value = F.col(agg.column)
            partials[f"_s{i}"] = F.when(cond, value)
            partials[f"_n{i}"] = F.when(cond & value.isNotNull(), 1).otherwise(0).cast("long")
            sum_types[i] = agg.cast or (df.schema[agg.column].dataType
                                        if isinstance(df.schema[agg.column].dataType, DecimalType) else None)
    names = list(partials)

    snaps = snapshots.select(idc, tsc).where(F.col(idc).isNotNull() & F.col(tsc).isNotNull()).distinct()
    widest = max(bound, key=lambda w: w.length)
    # Rows before the earliest window start cancel out of every difference and rows at or
    # after the latest snapshot are never counted: the time range (one aggregate row) is
    # pushed into the scan.  Ids without snapshots are dropped only through a broadcast of
    # a checked size, so the rows keep no partitioning by id alone and the bucket shuffle
    # below still splits a hot id by hour.
    first, last = snaps.agg(F.min(tsc), F.max(tsc)).first()
    source = df.where(F.col(idc).isNotNull() & t.isNotNull())
    if first is not None:
        time_type = df.schema[time_column].dataType
        source = source.where((t >= time_literal(first - widest.length, time_type))
                              & (t < time_literal(last, time_type)))
    ids = snaps.select(idc).distinct()
    if is_small(ids, max_ids):
        source = source.join(F.broadcast(ids), idc, "left_semi")
    rows = (
        source.select(idc, t.alias("_t"), *[expr.alias(n) for n, expr in partials.items()])
        .withColumn("_b", F.date_trunc(bucket, "_t"))
    )

    # Query points: every snapshot and every window start.
    labels = [("T", F.col(tsc))] + [(f"w{w.label}", F.col(tsc) - F.lit(w.length)) for w in bound]
    asked = snaps.select(idc, tsc, F.explode(F.array(*[
        F.struct(F.lit(label).alias("_label"), at.alias("_t")) for label, at in labels])).alias("_q"))
    asked = asked.select(idc, tsc, "_q._label", "_q._t")
    points = asked.select(idc, "_t").distinct().withColumn("_b", F.date_trunc(bucket, "_t"))

    zero = {n: F.lit(None).cast(rows.schema[n].dataType) if n.startswith("_s") else F.lit(0).cast("long")
            for n in names}

    # 1. Carry: totals of all earlier buckets of the id.
    totals = rows.groupBy(idc, "_b").agg(*[F.sum(n).alias(n) for n in names])
    empty_buckets = points.select(idc, "_b").distinct().select(idc, "_b", *[zero[n].alias(n) for n in names])
    per_bucket = totals.unionByName(empty_buckets).groupBy(idc, "_b").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy(idc).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(idc, "_b", *[F.sum(n).over(earlier).alias(f"_carry{n}") for n in names])

    # 2. Part of the point's own bucket before it: points sort before rows of the same time.
    merged = (
        rows.select(idc, "_b", "_t", F.lit(1).alias("_kind"), *names)
        .unionByName(points.select(idc, "_b", "_t", F.lit(0).alias("_kind"), *[zero[n].alias(n) for n in names]))
    )
    so_far = Window.partitionBy(idc, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    within = (
        merged.select(idc, "_b", "_t", "_kind", *[F.sum(n).over(so_far).alias(f"_in{n}") for n in names])
        .where(F.col("_kind") == 0)
        .drop("_kind")
    )

    # 3. Prefix at each point, then differences per snapshot and window.
    prefix = within.join(carry, [idc, "_b"], "left").select(
        idc, "_t", *[_add(F.col(f"_carry{n}"), F.col(f"_in{n}"), n).alias(f"_p{n}") for n in names])
    at_points = asked.join(prefix, [idc, "_t"], "left")
    pivoted = at_points.groupBy(idc, tsc).agg(*[
        F.max(F.when(F.col("_label") == label, F.col(f"_p{n}"))).alias(f"{label}{n}")
        for label, _ in labels for n in names
    ])

    def diff(w: str, n: str) -> Column:
        return _sub(F.col(f"T{n}"), F.col(f"w{w}{n}"))

    widest_label = widest.label
    kept = pivoted.where(diff(widest_label, "_all") > 0)
    out = [F.col(idc), F.col(tsc)]
    for i, agg in enumerate(aggs):
        for window in agg.applies_to(bound):
            if agg.kind == "count":
                out.append(diff(window.label, f"_c{i}").cast("long").alias(agg.name(window)))
            else:
                total = F.when(diff(window.label, f"_n{i}") > 0, diff(window.label, f"_s{i}"))
                target = sum_types.get(i)
                out.append((total.cast(target) if target is not None else total).alias(agg.name(window)))
    return kept.select(*out)


def _add(carry: Column, within: Column, name: str) -> Column:
    if name.startswith("_s"):
        return F.when(carry.isNull(), within).when(within.isNull(), carry).otherwise(carry + within)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))


def _sub(later: Column, earlier: Column) -> Column:
    return F.coalesce(later, F.lit(0)) - F.coalesce(earlier, F.lit(0))
