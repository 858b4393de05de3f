"""Whole distributions of feature values: an account's rank among its peers, and drift between snapshots."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeshelf.config import ACCOUNT, Entity
from lakeshelf.functions.joins import join_dimension
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.running_totals import running_totals
from lakeshelf.plans.account_features import RUN_DATE, transactions
from lakeshelf.sources.files import read_source
from lakeshelf.sources.schemas import MONEY


def share_of_smaller(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the share of a group's other rows that have a smaller value; null without a group or other rows."""
    counts = rows.where(F.col(group).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    shares = running_totals(counts, [group], value, ["_n"]).select(
        group, value, F.when(F.col("_n_all") > 1, F.col("_n_below") / (F.col("_n_all") - 1)).alias(name))
    return rows.join(shares, [group, value], "left").select(*rows.columns, name)


def spend_ranks(spark: SparkSession, data_dir: str, snapshot: datetime = RUN_DATE) -> DataFrame:
    """Every account's 90-day spend and the share of its segment's other accounts that spend less.

    Segments are compared in lower case without outer spaces.  Accounts without transactions spend 0.
    """
    t = F.col("txn_time")
    spent = (transactions(spark, data_dir)
             .where((t >= time_literal(snapshot - timedelta(days=90))) & (t < time_literal(snapshot)) & F.col("account_id").isNotNull())
             .groupBy("account_id").agg(F.sum("amount").alias("spend")))
    accounts = read_source(spark, data_dir, "accounts").select("account_id", F.lower(F.trim("segment")).alias("segment"))
    rows = accounts.join(spent, "account_id", "left").select(
        "account_id", time_literal(snapshot).alias("timestamp"), "segment",
        F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend_90d"))
    return share_of_smaller(rows, "segment", "spend_90d", "spend_rank_90d")


SPEND_RANKS_SQL = """
WITH s AS (
  SELECT a.account_id, lower(trim(a.segment)) AS segment, CAST(coalesce(t.spend, 0) AS DECIMAL(18,2)) AS spend_90d
  FROM accounts a LEFT JOIN (
    SELECT account_id, sum(amount) AS spend FROM card_transactions
    WHERE txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
    GROUP BY account_id) t ON t.account_id = a.account_id
)
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp", segment, spend_90d,
  CASE WHEN segment IS NOT NULL AND count(*) OVER (PARTITION BY segment) > 1
       THEN (rank() OVER (PARTITION BY segment ORDER BY spend_90d) - 1) / (count(*) OVER (PARTITION BY segment) - 1)
  END AS spend_rank_90d
FROM s
"""


def feature_profiles(rows: DataFrame, features: Sequence[str] | None = None, entity: Entity = ACCOUNT) -> DataFrame:
    """(snapshot, feature, row_count, null_count, mean_value, drift) for numeric features at monthly snapshots.

    ``drift`` is the greatest difference between the shares of values up to ``v`` at a snapshot and at the one
    before, over all ``v``: 0 for equal distributions, 1 for distributions that do not
    overlap, null without values on either side.  Rows at other times than the first of a month are left out.
    """
    time = entity.time_column
    monthly = rows.where(F.col(time) == F.trunc(time, "month").cast(rows.schema[time].dataType))
    features = features or [f.name for f in rows.schema.fields if isinstance(f.dataType, NumericType) and f.name not in entity.key]
    exact = all(not rows.schema[name].dataType.simpleString() in ("double", "float") for name in features)
    kind = "decimal(38,6)" if exact else "double"
    values = monthly.select(time, F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast(kind).alias("value")) for name in features])).alias("_v"))
    counts = values.groupBy(time, "_v.feature", "_v.value").agg(F.count("*").alias("n"))

    profile = counts.groupBy(time, "feature").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        (F.sum(F.col("value").cast("double") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean_value"))
    snapshots = monthly.select(time).distinct()  # one row a month
    following = snapshots.select(time, F.lead(time).over(Window.orderBy(time)).alias("_next"))
    present = counts.where("value is not null")
    compared = (present.select(time, "feature", "value", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("past"))
                .unionByName(join_dimension(present, following.where("_next is not null"), time, "inner").select(
                    F.col("_next").alias(time), "feature", "value", F.lit(0).cast("bigint").alias("now"), F.col("n").alias("past")))
                .groupBy(time, "feature", "value").agg(F.sum("now").alias("now"), F.sum("past").alias("past")))
    up_to = lambda side: (F.col(f"{side}_below") + F.col(side)) / F.col(f"{side}_all")
    drift = (running_totals(compared, [time, "feature"], "value", ["now", "past"]).where("now_all > 0 and past_all > 0")
             .groupBy(time, "feature").agg(F.max(F.abs(up_to("now") - up_to("past"))).alias("drift")))
    return profile.join(drift, [time, "feature"], "left")


def stored_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and drift of every numeric stored feature, month by month."""
    return feature_profiles(read_source(spark, data_dir, "feature_store"))


STORED_FEATURE_DRIFT_SQL = """
WITH long AS (
  UNPIVOT (SELECT "timestamp", CAST(txn_count_14d AS DECIMAL(38,2)) AS txn_count_14d, CAST(txn_count_30d AS DECIMAL(38,2)) AS txn_count_30d,
                  CAST(txn_count_90d AS DECIMAL(38,2)) AS txn_count_90d, CAST(spend_14d AS DECIMAL(38,2)) AS spend_14d,
                  CAST(spend_30d AS DECIMAL(38,2)) AS spend_30d, CAST(spend_90d AS DECIMAL(38,2)) AS spend_90d,
                  CAST(distinct_merchants_90d AS DECIMAL(38,2)) AS distinct_merchants_90d
           FROM feature_store WHERE "timestamp" = date_trunc('month', "timestamp"))
  ON COLUMNS(* EXCLUDE "timestamp") INTO NAME feature VALUE v
), snapshots AS (
  SELECT ts, lag(ts) OVER (ORDER BY ts) AS before
  FROM (SELECT DISTINCT "timestamp" AS ts FROM feature_store WHERE "timestamp" = date_trunc('month', "timestamp"))
), sizes AS (SELECT "timestamp" AS ts, count(*) AS n FROM feature_store GROUP BY ALL),
features AS (SELECT unnest(['txn_count_14d', 'txn_count_30d', 'txn_count_90d', 'spend_14d', 'spend_30d', 'spend_90d',
                            'distinct_merchants_90d']) AS feature),
present AS (SELECT "timestamp" AS ts, feature, count(*) AS n, avg(CAST(v AS DOUBLE)) AS mean_value FROM long GROUP BY ALL),
points AS (
  SELECT s.ts, l.feature, l.v, count(*) FILTER (WHERE l."timestamp" = s.ts) AS now, count(*) FILTER (WHERE l."timestamp" = s.before) AS past
  FROM snapshots s JOIN long l ON l."timestamp" IN (s.ts, s.before) GROUP BY ALL
), shares AS (
  SELECT ts, feature, sum(now) OVER w / sum(now) OVER (PARTITION BY ts, feature) AS now_share,
         sum(past) OVER w / sum(past) OVER (PARTITION BY ts, feature) AS past_share
  FROM points WINDOW w AS (PARTITION BY ts, feature ORDER BY v)
), drift AS (
  SELECT ts, feature, max(abs(now_share - past_share)) AS drift FROM shares
  WHERE isfinite(now_share) AND isfinite(past_share) GROUP BY ALL
)
SELECT s.ts AS "timestamp", f.feature, z.n AS row_count, z.n - coalesce(p.n, 0) AS null_count, p.mean_value, d.drift
FROM snapshots s CROSS JOIN features f JOIN sizes z ON z.ts = s.ts
LEFT JOIN present p ON p.ts = s.ts AND p.feature = f.feature
LEFT JOIN drift d ON d.ts = s.ts AND d.feature = f.feature
"""
