"""What a feature store keeps that is older than a cutoff.  Nothing is deleted or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.config import to_datetime
from lakeshelf.functions.joins import join_dimension
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.store import PARTITION, WRITE, FeatureStore
from lakeshelf.sinks.files import write_parquet


def expired_items(store: FeatureStore, cutoff) -> DataFrame:
    """One row for each stored month that ended by the cutoff, and for each version with only older snapshots.

    ``kind`` is ``month`` or ``version`` and ``name`` the month (YYYY-MM) or the version's number.  The version
    that readers use never expires.  Versions share the folders that they did not rewrite, so
    keys are counted once for each folder and then added up by version.
    """
    idc, tsc = store.entity.id_column, store.entity.time_column
    moment, versions = to_datetime(cutoff), store.versions()
    members = store.spark.createDataFrame(
        [(version, part, write) for version in versions for part, write in store.writes(version).items()],
        f"version int, {PARTITION} string, {WRITE} string")
    counted = (store.keys_of_writes().withColumn("month", F.date_format(tsc, "yyyy-MM"))
               .groupBy(PARTITION, WRITE, "month", idc).agg(F.count("*").alias("n"), F.max(tsc).alias("newest")))
    held = join_dimension(counted, members, [PARTITION, WRITE], "inner")
    measures = [F.sum("n").alias("row_count"), F.count_distinct(idc).alias(f"{store.entity.name}_count"), F.max("newest").alias("newest")]
    current = versions[-1] if versions else 0
    month_end = F.add_months(F.to_date(F.concat("name", F.lit("-01"))), 1).cast("timestamp_ntz")
    months = (held.where(F.col("version") == current).groupBy(F.col("month").alias("name")).agg(*measures)
              .where(month_end <= time_literal(moment)).select(F.lit("month").alias("kind"), "*"))
    old = (held.where(F.col("version") != current).groupBy(F.col("version").cast("string").alias("name")).agg(*measures)
           .where(F.col("newest") < time_literal(moment)).select(F.lit("version").alias("kind"), "*"))
    return months.unionByName(old)


def report_expired(store: FeatureStore, cutoff, path: str) -> DataFrame:
    """Write the list of expired items to a new folder and return it."""
    write_parquet(expired_items(store, cutoff), path, "errorifexists")
    return store.spark.read.parquet(path)


EXPIRED_ITEMS_SQL = """
WITH months AS (
  SELECT date_trunc('month', "timestamp") AS month, dense_rank() OVER (ORDER BY date_trunc('month', "timestamp")) AS version, *
  FROM feature_store
), versions AS (SELECT DISTINCT version FROM months)
SELECT 'month' AS kind, strftime(month, '%Y-%m') AS name, count(*) AS row_count, count(DISTINCT account_id) AS account_count,
       max("timestamp") AS newest
FROM months GROUP BY month HAVING month + INTERVAL 1 MONTH <= TIMESTAMP '2021-10-01 00:00:00'
UNION ALL
SELECT 'version', CAST(v.version AS VARCHAR), count(*), count(DISTINCT m.account_id), max(m."timestamp")
FROM versions v JOIN months m ON m.version <= v.version
WHERE v.version < (SELECT max(version) FROM versions)
GROUP BY v.version HAVING max(m."timestamp") < TIMESTAMP '2021-10-01 00:00:00'
"""
