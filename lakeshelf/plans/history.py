"""Features over many snapshots at once: rolling daily snapshots and monthly backfills.

Each transaction, or each account's day, is copied to the snapshots whose window holds it (a
literal list of snapshot times, no join), then one aggregation by (account, snapshot)
computes every snapshot.  Each snapshot only sees transactions before it, so
later rows never change an earlier snapshot.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.config import ACCOUNT, parse_duration, to_datetime
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.fill import fillna_with
from lakeshelf.operators.store import FeatureStore
from lakeshelf.operators.timestamps import day_starts, expand_to_snapshots, month_starts
from lakeshelf.operators.windowed import count_rows, make_windowed, sum_of
from lakeshelf.plans.account_features import TIME, transactions, windowed
from lakeshelf.plans.build import join_features
from lakeshelf.plans.training import targets

MONTHLY_FIRST = "2021-02-01"
MONTHLY_LAST = "2022-02-01"
DAILY_FIRST = "2021-12-01"
DAILY_LAST = "2021-12-31"


def activity_at_snapshots(tx: DataFrame, snapshots: Sequence[datetime], window: str) -> DataFrame:
    """Count and spend (0 if none) over ``window`` before each snapshot, for every account active in it.

    If all snapshots are midnights and the window is whole days, an account's rows are totalled by day
    before days are copied to the snapshots that cover them.
    """
    length, moments = parse_duration(window), [to_datetime(snapshot) for snapshot in snapshots]
    t = F.col(TIME)
    rows = tx.where((t >= time_literal(min(moments) - length)) & (t < time_literal(max(moments))) & F.col("account_id").isNotNull())
    if length % timedelta(days=1) or any(moment.time() != time.min for moment in moments):
        totals = rows.select("account_id", TIME, F.lit(1).cast("bigint").alias("n"), "amount")
    else:
        totals = (rows.groupBy("account_id", F.to_date(t).cast("timestamp_ntz").alias(TIME))
                  .agg(F.count("*").alias("n"), F.sum("amount").cast(tx.schema["amount"].dataType).alias("amount")))
    expanded = expand_to_snapshots(totals, ACCOUNT, TIME, snapshots, (window,))
    features = make_windowed(expanded, ACCOUNT, TIME, (window,)).time_windowed(
        sum_of("txn_count_{time_window}", "n"), sum_of("spend_{time_window}", "amount"))
    return fillna_with(features, {f"spend_{window}": "0"})


def rolling_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day count and spend as of every midnight of December 2021."""
    return activity_at_snapshots(transactions(spark, data_dir), day_starts(DAILY_FIRST, DAILY_LAST), "7d")


ROLLING_DAILY_ACTIVITY_SQL = """
WITH days AS (
  SELECT CAST(d AS TIMESTAMP) AS ts FROM range(TIMESTAMP '2021-12-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) r(d)
)
SELECT c.account_id, days.ts AS "timestamp", count(*) AS txn_count_7d,
       CAST(coalesce(sum(c.amount), 0) AS DECIMAL(18,2)) AS spend_7d
FROM card_transactions c JOIN days ON c.txn_time >= days.ts - INTERVAL 7 DAY AND c.txn_time < days.ts
WHERE c.account_id IS NOT NULL
GROUP BY c.account_id, days.ts
"""


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day activity as of the first of each month from 2021-02 to 2022-02."""
    return activity_at_snapshots(transactions(spark, data_dir), month_starts(MONTHLY_FIRST, MONTHLY_LAST), "30d")


MONTHLY_HISTORY_SQL = """
WITH months AS (
  SELECT CAST(d AS TIMESTAMP) AS ts FROM range(TIMESTAMP '2021-02-01', TIMESTAMP '2022-02-02', INTERVAL 1 MONTH) r(d)
)
SELECT c.account_id, months.ts AS "timestamp", count(*) AS txn_count_30d,
       CAST(coalesce(sum(c.amount), 0) AS DECIMAL(18,2)) AS spend_30d
FROM card_transactions c JOIN months ON c.txn_time >= months.ts - INTERVAL 30 DAY AND c.txn_time < months.ts
WHERE c.account_id IS NOT NULL
GROUP BY c.account_id, months.ts
"""


def backfill(spark: SparkSession, tx: DataFrame, store: FeatureStore, snapshots: Sequence[datetime],
             window: str = "30d") -> list[datetime]:
    """Merge each snapshot's features into the store, oldest first.

    Each merge touches only its snapshot, so rerunning one month replaces only that
    month's rows; accounts that no longer have transactions in it lose theirs.
    """
    done = []
    for moment in sorted(snapshots):
        store.merge(activity_at_snapshots(tx, [moment], window), replaced=[moment])
        done.append(moment)
    return done


def activity_and_targets(spark: SparkSession, data_dir: str, snapshot: datetime = datetime(2022, 1, 1)) -> DataFrame:
    """Two feature groups from different sources, joined full outer on (account, snapshot)."""
    group_a = windowed(transactions(spark, data_dir), snapshot, ("90d",)).time_windowed(
        count_rows("txn_count_{time_window}"))
    events = targets(spark, data_dir)
    group_b = make_windowed(events, ACCOUNT, "event_time", ("90d",), snapshot=snapshot).time_windowed(
        count_rows("target_count_{time_window}"))
    return join_features([group_a, group_b], ACCOUNT, shared_snapshot=True)


ACTIVITY_AND_TARGETS_SQL = """
WITH a AS (
  SELECT account_id, count(*) AS txn_count_90d FROM card_transactions
  WHERE account_id IS NOT NULL AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
  GROUP BY account_id
), b AS (
  SELECT account_id, count(*) AS target_count_90d FROM target_events
  WHERE account_id IS NOT NULL AND event_time >= TIMESTAMP '2021-10-03 00:00:00' AND event_time < TIMESTAMP '2022-01-01 00:00:00'
  GROUP BY account_id
)
SELECT coalesce(a.account_id, b.account_id) AS account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
       a.txn_count_90d, b.target_count_90d
FROM a FULL OUTER JOIN b ON a.account_id = b.account_id
"""
