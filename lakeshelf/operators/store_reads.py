"""Reading stored feature rows: newest row per entity, and as-of lookups.

The newest row per id is an ordinary aggregate (``max_by`` over the snapshot
time), so it combines map-side and never sorts one id's history in one task.

The as-of lookup finds, for each query time ``T`` of an id, the stored row with
the greatest snapshot time ``<= T``.  A plain window over each id would put a
hot id's whole history in one task, so the search is split by calendar month:

1. within each ``(id, month)`` a running maximum over the merged, time-ordered
   store keys and query times gives the latest stored time so far;
2. for query times with no stored row earlier in their month, the latest
   stored time of any earlier month comes from a running maximum over the
   per-month maxima (one row per id and month);
3. an equi-join on ``(id, snapshot time)`` brings back the whole stored row, so
   values are never mixed across stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.config import Entity
from lakeshelf.functions.time import time_literal


def latest_rows(store: DataFrame, entity: Entity, as_of=None) -> DataFrame:
    """Each id's stored row with the greatest snapshot time (at or before ``as_of``)."""
    idc, tsc = entity.id_column, entity.time_column
    rows = store
    if as_of is not None:
        rows = rows.where(F.col(tsc) <= time_literal(as_of, store.schema[tsc].dataType))
    others = [c for c in store.columns if c != idc]
    newest = F.max_by(F.struct(*others), F.col(tsc)).alias("_row")
    return rows.groupBy(idc).agg(newest).select(idc, "_row.*")


def asof_times(queries: DataFrame, store_keys: DataFrame, entity: Entity, query_time: str,
               bucket: str = "month") -> DataFrame:
    """For each distinct ``(id, query_time)``, the greatest stored time ``<= query_time``.

    Returns ``(id, query_time, _match)`` with ``_match`` null when the id has no
    stored row that early.
    """
    idc, tsc = entity.id_column, entity.time_column
    q = queries.select(idc, F.col(query_time).alias("_t")).distinct()
    r = store_keys.select(idc, F.col(tsc).alias("_t")).distinct()
    q = q.withColumn("_b", F.date_trunc(bucket, "_t"))
    r = r.withColumn("_b", F.date_trunc(bucket, "_t"))

    merged = (
        r.select(idc, "_b", "_t", F.lit(0).alias("_kind"), F.col("_t").alias("_stored"))
        .unionByName(q.select(idc, "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast(r.schema["_t"].dataType).alias("_stored")))
    )
    so_far = Window.partitionBy(idc, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = (
        merged.withColumn("_in_bucket", F.max("_stored").over(so_far))
        .where(F.col("_kind") == 1)
        .select(idc, "_b", "_t", "_in_bucket")
    )

    per_bucket = (
        r.groupBy(idc, "_b").agg(F.max("_t").alias("_bmax"))
        .unionByName(q.select(idc, "_b").distinct().withColumn("_bmax", F.lit(None).cast(r.schema["_t"].dataType)))
        .groupBy(idc, "_b").agg(F.max("_bmax").alias("_bmax"))
    )
    earlier = Window.partitionBy(idc).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_prev", F.max("_bmax").over(earlier)).select(idc, "_b", "_prev")

    return (
        in_bucket.join(carried, [idc, "_b"], "left")
        .select(idc, F.col("_t").alias(query_time), F.coalesce("_in_bucket", "_prev").alias("_match"))
    )


def asof_rows(queries: DataFrame, store: DataFrame, entity: Entity, query_time: str) -> DataFrame:
    """Queries with the whole stored row current at their time; stored columns null when none.

    ``queries`` keeps all its columns; stored columns other than the key are
    added after them.  The stored key columns are not repeated.
    """
    idc, tsc = entity.id_column, entity.time_column
    matches = asof_times(queries, store.select(idc, tsc), entity, query_time)
    feature_cols = [c for c in store.columns if c not in (idc, tsc)]
    stored = store.select(idc, F.col(tsc).alias("_match"), *feature_cols)
    with_match = queries.join(matches, [idc, query_time], "left")
    return with_match.join(stored, [idc, "_match"], "left").drop("_match")
