"""Target snapshots, features at target times and training sets.

Labelled events (targets) are moved back by a shift to get the time at which a
model would have had to predict them.  Features are then computed or looked up
as of that time, so no information from the event itself leaks in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.config import ACCOUNT, parse_duration
from lakeshelf.functions.joins import join_dimension
from lakeshelf.operators.fill import fillna_with, fills_from_catalog
from lakeshelf.operators.prefix import supports as prefix_supports
from lakeshelf.operators.prefix import windowed_sums_at
from lakeshelf.operators.store_reads import asof_rows, latest_rows
from lakeshelf.operators.timestamps import target_snapshots, with_target_timestamps
from lakeshelf.operators.windowed import make_windowed
from lakeshelf.plans.account_features import ACTIVITY, TIME, WINDOWS, spend_columns, transactions
from lakeshelf.sources.files import read_source

TARGET_FROM = date(2000, 1, 1)
TARGET_TO = date(2022, 1, 1)
TARGET_SHIFT = "-5d"
AS_OF = "2021-10-15 00:00:00"


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "target_events")


def churn_snapshots(spark: SparkSession, data_dir: str, target_id: str = "churn") -> DataFrame:
    """Distinct (account, snapshot time) of churn events in the target range, shifted back."""
    return target_snapshots(targets(spark, data_dir), ACCOUNT, target_id, TARGET_FROM, TARGET_TO, TARGET_SHIFT)


CHURN_SNAPSHOTS_SQL = """
SELECT DISTINCT account_id, event_time - INTERVAL 5 DAY AS "timestamp"
FROM target_events
WHERE target_id = 'churn' AND event_time IS NOT NULL AND account_id IS NOT NULL
  AND CAST(event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
"""


def transactions_at_target_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each churn snapshot paired with its account's transactions of the 90 days before it."""
    snaps = churn_snapshots(spark, data_dir)
    return with_target_timestamps(transactions(spark, data_dir), snaps, ACCOUNT, TIME, "90d")


TRANSACTIONS_AT_TARGET_TIMES_SQL = """
WITH s AS (
  SELECT DISTINCT account_id, event_time - INTERVAL 5 DAY AS ts
  FROM target_events
  WHERE target_id = 'churn' AND event_time IS NOT NULL AND account_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
)
SELECT c.*, s.ts AS "timestamp"
FROM card_transactions c JOIN s ON c.account_id = s.account_id
WHERE c.txn_time >= s.ts - INTERVAL 90 DAY AND c.txn_time < s.ts
"""


def features_at_snapshots(tx: DataFrame, snapshots: DataFrame, aggs, windows=WINDOWS) -> DataFrame:
    """Windowed features at per-account snapshot times.

    Counts and sums come from prefix sums (no snapshot-row pairs, whatever the
    number of snapshots of a hot account); other aggregates pair each snapshot
    with its rows through the day-bucketed range join.
    """
    if prefix_supports(aggs):
        return windowed_sums_at(tx, snapshots, ACCOUNT, TIME, windows, aggs)
    paired = with_target_timestamps(tx, snapshots, ACCOUNT, TIME, max(windows, key=lambda w: parse_duration(w)))
    return make_windowed(paired, ACCOUNT, TIME, windows).time_windowed(*aggs)


def target_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity features at each churn snapshot, each from its own 90-day history."""
    features = features_at_snapshots(transactions(spark, data_dir), churn_snapshots(spark, data_dir), ACTIVITY)
    return fillna_with(features, {c: "0" for c in spend_columns()})


TARGET_ACTIVITY_SQL = """
WITH s AS (
  SELECT DISTINCT account_id, event_time - INTERVAL 5 DAY AS ts
  FROM target_events
  WHERE target_id = 'churn' AND event_time IS NOT NULL AND account_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
)
SELECT s.account_id, s.ts AS "timestamp",
  count(*) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 14 DAY) AS txn_count_14d,
  count(*) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 30 DAY) AS txn_count_30d,
  count(*) AS txn_count_90d,
  CAST(coalesce(sum(c.amount) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 14 DAY), 0) AS DECIMAL(18,2)) AS spend_14d,
  CAST(coalesce(sum(c.amount) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 30 DAY), 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(sum(c.amount), 0) AS DECIMAL(18,2)) AS spend_90d
FROM card_transactions c JOIN s ON c.account_id = s.account_id
WHERE c.txn_time >= s.ts - INTERVAL 90 DAY AND c.txn_time < s.ts
GROUP BY s.account_id, s.ts
"""


# Training sets -----------------------------------------------------------------------------

def _fill_features(df: DataFrame, catalog: DataFrame, feature_columns) -> DataFrame:
    return fillna_with(df, fills_from_catalog(catalog, ACCOUNT.name, feature_columns))


def training_set(snapshots: DataFrame, store: DataFrame, enum: DataFrame, catalog: DataFrame,
                 match: str = "exact") -> DataFrame:
    """Targets with the features known at their snapshot time, filled from the catalog.

    ``snapshots`` holds ``(id, timestamp, target_id)``.  With ``match="exact"``
    the stored row at exactly the snapshot time is used; with ``"asof"`` the
    newest stored row at or before it.  Targets without features keep a row.
    """
    idc, tsc = ACCOUNT.id_column, ACCOUNT.time_column
    feature_columns = [c for c in store.columns if c not in (idc, tsc)]
    if match == "exact":
        rows = snapshots.join(store, [idc, tsc], "left")
    elif match == "asof":
        rows = asof_rows(snapshots, store, ACCOUNT, tsc)
    else:
        raise ValueError(f"unknown match {match!r}; expected 'exact' or 'asof'")
    described = join_dimension(rows, enum.select("target_id", "description"), "target_id", "left")
    ordered = described.select(idc, tsc, "target_id", "description", *feature_columns)
    return _fill_features(ordered, catalog, feature_columns)


def _churn_targets(spark, data_dir) -> DataFrame:
    """Churn snapshots keyed with the event's own target id, so the enum lookup stays an equi-join."""
    return target_snapshots(targets(spark, data_dir), ACCOUNT, "churn", TARGET_FROM, TARGET_TO, TARGET_SHIFT,
                            keep_target=True)


def churn_training_set_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each churn target with the stored features of exactly its shifted time."""
    return training_set(
        _churn_targets(spark, data_dir), read_source(spark, data_dir, "feature_store"),
        read_source(spark, data_dir, "target_types"), read_source(spark, data_dir, "feature_catalog"), "exact")


def churn_training_set_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each churn target with the newest stored features at or before its shifted time."""
    return training_set(
        _churn_targets(spark, data_dir), read_source(spark, data_dir, "feature_store"),
        read_source(spark, data_dir, "target_types"), read_source(spark, data_dir, "feature_catalog"), "asof")


def all_targets_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known target kind, each event with the newest stored features before its shifted time."""
    enum = read_source(spark, data_dir, "target_types")
    raw = targets(spark, data_dir)
    known = join_dimension(raw, enum.select("target_id"), "target_id", "left_semi")
    picked = target_snapshots(known, ACCOUNT, None, TARGET_FROM, TARGET_TO, TARGET_SHIFT, keep_target=True)
    return training_set(picked, read_source(spark, data_dir, "feature_store"), enum,
                        read_source(spark, data_dir, "feature_catalog"), "asof")


_FEATURES_FILLED = """
  CAST(coalesce(f.txn_count_14d, 0) AS BIGINT) AS txn_count_14d,
  CAST(coalesce(f.txn_count_30d, 0) AS BIGINT) AS txn_count_30d,
  CAST(coalesce(f.txn_count_90d, 0) AS BIGINT) AS txn_count_90d,
  CAST(coalesce(f.spend_14d, 0) AS DECIMAL(18,2)) AS spend_14d,
  CAST(coalesce(f.spend_30d, 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(f.spend_90d, 0) AS DECIMAL(18,2)) AS spend_90d,
  CAST(coalesce(f.distinct_merchants_90d, 0) AS BIGINT) AS distinct_merchants_90d,
  f.last_country,
  coalesce(f.channel_set_90d, []) AS channel_set_90d
"""

CHURN_TRAINING_SET_EXACT_SQL = """
WITH s AS (
  SELECT DISTINCT account_id, event_time - INTERVAL 5 DAY AS ts
  FROM target_events
  WHERE target_id = 'churn' AND event_time IS NOT NULL AND account_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
)
SELECT s.account_id, s.ts AS "timestamp", 'churn' AS target_id, tt.description,""" + _FEATURES_FILLED + """
FROM s
LEFT JOIN feature_store f ON f.account_id = s.account_id AND f."timestamp" = s.ts
LEFT JOIN target_types tt ON tt.target_id = 'churn'
"""

CHURN_TRAINING_SET_ASOF_SQL = """
WITH s AS (
  SELECT DISTINCT account_id, event_time - INTERVAL 5 DAY AS ts
  FROM target_events
  WHERE target_id = 'churn' AND event_time IS NOT NULL AND account_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
), m AS (
  SELECT s.account_id, s.ts, max(f."timestamp") AS mts
  FROM s LEFT JOIN feature_store f ON f.account_id = s.account_id AND f."timestamp" <= s.ts
  GROUP BY s.account_id, s.ts
)
SELECT m.account_id, m.ts AS "timestamp", 'churn' AS target_id, tt.description,""" + _FEATURES_FILLED + """
FROM m
LEFT JOIN feature_store f ON f.account_id = m.account_id AND f."timestamp" = m.mts
LEFT JOIN target_types tt ON tt.target_id = 'churn'
"""

ALL_TARGETS_TRAINING_SET_SQL = """
WITH s AS (
  SELECT DISTINCT e.account_id, e.event_time - INTERVAL 5 DAY AS ts, e.target_id
  FROM target_events e JOIN target_types t ON t.target_id = e.target_id
  WHERE e.event_time IS NOT NULL AND e.account_id IS NOT NULL
    AND CAST(e.event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
), m AS (
  SELECT s.account_id, s.ts, s.target_id, max(f."timestamp") AS mts
  FROM s LEFT JOIN feature_store f ON f.account_id = s.account_id AND f."timestamp" <= s.ts
  GROUP BY s.account_id, s.ts, s.target_id
)
SELECT m.account_id, m.ts AS "timestamp", m.target_id, tt.description,""" + _FEATURES_FILLED + """
FROM m
LEFT JOIN feature_store f ON f.account_id = m.account_id AND f."timestamp" = m.mts
LEFT JOIN target_types tt ON tt.target_id = m.target_id
"""


# Stored feature reads ------------------------------------------------------------------------

def newest_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's newest stored feature row."""
    return latest_rows(read_source(spark, data_dir, "feature_store"), ACCOUNT)


def stored_features_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each account's newest stored feature row at or before ``as_of``."""
    return latest_rows(read_source(spark, data_dir, "feature_store"), ACCOUNT, as_of)


NEWEST_STORED_FEATURES_SQL = """
SELECT f.* FROM feature_store f
JOIN (SELECT account_id, max("timestamp") AS ts FROM feature_store GROUP BY account_id) m
  ON m.account_id = f.account_id AND m.ts = f."timestamp"
"""

STORED_FEATURES_AS_OF_SQL = """
SELECT f.* FROM feature_store f
JOIN (SELECT account_id, max("timestamp") AS ts FROM feature_store
      WHERE "timestamp" <= TIMESTAMP '2021-10-15 00:00:00' GROUP BY account_id) m
  ON m.account_id = f.account_id AND m.ts = f."timestamp"
"""


def churn_training_set_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each churn target with activity features computed from transactions at its own time.

    Unlike the store-based training sets this needs no stored rows: counts and
    spends come from prefix sums at every target's shifted time, so each value
    uses exactly the rows before that time.  Targets without history get zeros.
    """
    snaps = _churn_targets(spark, data_dir)
    features = features_at_snapshots(transactions(spark, data_dir), snaps, ACTIVITY)
    rows = snaps.join(features, ["account_id", "timestamp"], "left")
    described = join_dimension(rows, read_source(spark, data_dir, "target_types").select("target_id", "description"),
                               "target_id", "left")
    columns = [c for c in features.columns if c not in ("account_id", "timestamp")]
    ordered = described.select("account_id", "timestamp", "target_id", "description", *columns)
    return fillna_with(ordered, {c: "0" for c in columns})


CHURN_TRAINING_SET_FROM_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT account_id, event_time - INTERVAL 5 DAY AS ts
  FROM target_events
  WHERE target_id = 'churn' AND event_time IS NOT NULL AND account_id IS NOT NULL
    AND CAST(event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
), f AS (
  SELECT s.account_id, s.ts,
    count(c.txn_time) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 14 DAY) AS c14,
    count(c.txn_time) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 30 DAY) AS c30,
    count(c.txn_time) AS c90,
    sum(c.amount) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 14 DAY) AS s14,
    sum(c.amount) FILTER (WHERE c.txn_time >= s.ts - INTERVAL 30 DAY) AS s30,
    sum(c.amount) AS s90
  FROM s LEFT JOIN card_transactions c
    ON c.account_id = s.account_id AND c.txn_time >= s.ts - INTERVAL 90 DAY AND c.txn_time < s.ts
  GROUP BY s.account_id, s.ts
)
SELECT f.account_id, f.ts AS "timestamp", 'churn' AS target_id, tt.description,
  CAST(f.c14 AS BIGINT) AS txn_count_14d, CAST(f.c30 AS BIGINT) AS txn_count_30d, CAST(f.c90 AS BIGINT) AS txn_count_90d,
  CAST(coalesce(f.s14, 0) AS DECIMAL(18,2)) AS spend_14d, CAST(coalesce(f.s30, 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(f.s90, 0) AS DECIMAL(18,2)) AS spend_90d
FROM f LEFT JOIN target_types tt ON tt.target_id = 'churn'
"""
