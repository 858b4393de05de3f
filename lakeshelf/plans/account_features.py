"""Account feature jobs over card transactions, as of one snapshot time.

Each job reads the raw ``card_transactions`` table (and dimension tables where
needed) from a folder of Parquet tables and returns one row per account (or
merchant) and snapshot.  All windows of a job share one scan and one
aggregation; the time bounds of the widest window reach the Parquet scan.

The ``*_SQL`` constants state the same results in plain SQL over tables named
like the inputs; the tests compare each job with its statement.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.config import ACCOUNT, MERCHANT, Entity
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.fill import fillna_with, fills_from_catalog
from lakeshelf.operators.timestamps import with_timestamps
from lakeshelf.operators.windowed import (
    WindowedFrame, approx_distinct_count_of, approx_median_of, count_rows, distinct_count_of,
    make_windowed, max_of, mean_of, min_of, set_of, sum_of,
)
from lakeshelf.sources.files import read_source

RUN_DATE = datetime(2022, 1, 1)
WINDOWS = ("14d", "30d", "90d")
TIME = "txn_time"


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "card_transactions")


def windowed(tx: DataFrame, snapshot: datetime = RUN_DATE, windows=WINDOWS,
             entity: Entity = ACCOUNT) -> WindowedFrame:
    """Transactions before ``snapshot`` bound to its trailing windows."""
    return make_windowed(with_timestamps(tx, entity, TIME, snapshot), entity, TIME, windows, snapshot=snapshot)


ACTIVITY = (count_rows("txn_count_{time_window}"), sum_of("spend_{time_window}", "amount"))


def spend_columns(windows=WINDOWS) -> list[str]:
    return [f"spend_{w}" for w in windows]


# with_timestamps -------------------------------------------------------------------------

def timestamped_transactions(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Every transaction before the run's snapshot, tagged with the snapshot time."""
    return with_timestamps(transactions(spark, data_dir), ACCOUNT, TIME, snapshot)


TIMESTAMPED_TRANSACTIONS_SQL = """
SELECT *, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp"
FROM card_transactions
WHERE account_id IS NOT NULL AND txn_time IS NOT NULL AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
"""


# make_windowed ---------------------------------------------------------------------------

def window_flags(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Transactions in the widest window with one membership flag per window."""
    frame = windowed(transactions(spark, data_dir), snapshot)
    return frame.df.select("txn_id", "account_id", TIME, "amount", "timestamp", "in_14d", "in_30d", "in_90d")


WINDOW_FLAGS_SQL = """
SELECT txn_id, account_id, txn_time, amount, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
       txn_time >= TIMESTAMP '2021-12-18 00:00:00' AS in_14d,
       txn_time >= TIMESTAMP '2021-12-02 00:00:00' AS in_30d,
       TRUE AS in_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
"""


# time_windowed and fillna_with ----------------------------------------------------------

def activity_unfilled(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Transaction counts and spend per window, sums left null where a window has no amount."""
    return windowed(transactions(spark, data_dir), snapshot).time_windowed(*ACTIVITY)


ACTIVITY_UNFILLED_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS txn_count_14d,
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS txn_count_30d,
  count(*) AS txn_count_90d,
  CAST(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS DECIMAL(18,2)) AS spend_14d,
  CAST(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS DECIMAL(18,2)) AS spend_30d,
  CAST(sum(amount) AS DECIMAL(18,2)) AS spend_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


def activity_filled(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Activity features with each feature's nulls replaced by the catalog's fill value."""
    features = activity_unfilled(spark, data_dir, snapshot)
    catalog = read_source(spark, data_dir, "feature_catalog")
    feature_columns = [c for c in features.columns if c not in ACCOUNT.key]
    return fillna_with(features, fills_from_catalog(catalog, ACCOUNT.name, feature_columns))


ACTIVITY_FILLED_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS txn_count_14d,
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS txn_count_30d,
  count(*) AS txn_count_90d,
  CAST(coalesce(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00'), 0) AS DECIMAL(18,2)) AS spend_14d,
  CAST(coalesce(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00'), 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spend_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


# amount_stats_windows --------------------------------------------------------------------

def amount_stats(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Mean, smallest and largest amount per window."""
    return windowed(transactions(spark, data_dir), snapshot).time_windowed(
        mean_of("mean_amount_{time_window}", "amount"),
        min_of("min_amount_{time_window}", "amount"),
        max_of("max_amount_{time_window}", "amount"),
    )


AMOUNT_STATS_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  CAST(avg(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS DOUBLE) AS mean_amount_14d,
  CAST(avg(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS DOUBLE) AS mean_amount_30d,
  CAST(avg(amount) AS DOUBLE) AS mean_amount_90d,
  min(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS min_amount_14d,
  min(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS min_amount_30d,
  min(amount) AS min_amount_90d,
  max(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS max_amount_14d,
  max(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS max_amount_30d,
  max(amount) AS max_amount_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


# distinct merchants ------------------------------------------------------------------------

def distinct_merchants(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Exact number of distinct merchants per window (two-level aggregation)."""
    return windowed(transactions(spark, data_dir), snapshot).time_windowed(
        distinct_count_of("distinct_merchants_{time_window}", "merchant_id"))


DISTINCT_MERCHANTS_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(DISTINCT merchant_id) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS distinct_merchants_14d,
  count(DISTINCT merchant_id) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS distinct_merchants_30d,
  count(DISTINCT merchant_id) AS distinct_merchants_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


def approx_distinct_merchants(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """HyperLogLog estimate of distinct merchants per window, bounded memory per account."""
    return windowed(transactions(spark, data_dir), snapshot).time_windowed(
        approx_distinct_count_of("approx_merchants_{time_window}", "merchant_id", lg_k=12))


# declined_spend_windows --------------------------------------------------------------------

def _declined():
    return F.col("status") == "declined"


def declined_spend(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Count and amount of declined transactions per window; amounts are 0 when none."""
    features = windowed(transactions(spark, data_dir), snapshot).time_windowed(
        count_rows("declined_count_{time_window}", condition=_declined),
        sum_of("declined_spend_{time_window}", "amount", condition=_declined),
    )
    return fillna_with(features, {f"declined_spend_{w}": "0" for w in WINDOWS})


DECLINED_SPEND_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE status = 'declined' AND txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS declined_count_14d,
  count(*) FILTER (WHERE status = 'declined' AND txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS declined_count_30d,
  count(*) FILTER (WHERE status = 'declined') AS declined_count_90d,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'declined' AND txn_time >= TIMESTAMP '2021-12-18 00:00:00'), 0) AS DECIMAL(18,2)) AS declined_spend_14d,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'declined' AND txn_time >= TIMESTAMP '2021-12-02 00:00:00'), 0) AS DECIMAL(18,2)) AS declined_spend_30d,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'declined'), 0) AS DECIMAL(18,2)) AS declined_spend_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


# last_transaction_country -------------------------------------------------------------------

def last_country(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Country of the latest transaction before the snapshot that names one.

    The latest row is the greatest ``(txn_time, txn_id)``; taking the maximum of
    a struct is an ordinary aggregate, so it combines map-side and never sorts
    an account's history.
    """
    tx = transactions(spark, data_dir).where(F.col("country").isNotNull())
    rows = with_timestamps(tx, ACCOUNT, TIME, snapshot)
    latest = F.max(F.struct(TIME, "txn_id", "country")).alias("_latest")
    out = rows.groupBy("account_id").agg(latest)
    ts = time_literal(snapshot, tx.schema[TIME].dataType)
    return out.select(
        "account_id", ts.alias("timestamp"),
        F.col("_latest.country").alias("last_country"), F.col(f"_latest.{TIME}").alias("last_country_time"),
    )


LAST_COUNTRY_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
       arg_max(country, (txn_time, txn_id)) AS last_country,
       max(txn_time) AS last_country_time
FROM card_transactions
WHERE account_id IS NOT NULL AND txn_time IS NOT NULL AND country IS NOT NULL
  AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


# channel_sets_windows -----------------------------------------------------------------------

def channel_sets(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Sorted distinct payment channels per window (a small, bounded domain)."""
    return windowed(transactions(spark, data_dir), snapshot).time_windowed(
        set_of("channel_set_{time_window}", "channel"))


CHANNEL_SETS_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  coalesce(list_sort(list_distinct(list(channel) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00' AND channel IS NOT NULL))), []) AS channel_set_14d,
  coalesce(list_sort(list_distinct(list(channel) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00' AND channel IS NOT NULL))), []) AS channel_set_30d,
  coalesce(list_sort(list_distinct(list(channel) FILTER (WHERE channel IS NOT NULL))), []) AS channel_set_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


# foreign_share_windows -----------------------------------------------------------------------

def foreign_share(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Share of transactions made outside the account's home country, per window.

    Transactions are first reduced to counts per (account, country), so the
    join with the account table moves one row per country an account used,
    not one per transaction.
    """
    frame = windowed(transactions(spark, data_dir), snapshot)
    country = F.upper(F.trim(F.col("country")))
    per_country = frame.df.groupBy("account_id", country.alias("_country")).agg(
        *[F.count_if(F.col(f"in_{w}") & F.col("country").isNotNull()).alias(f"_n_{w}") for w in WINDOWS])
    accounts = read_source(spark, data_dir, "accounts").select("account_id", "home_country")
    joined = per_country.join(accounts, "account_id", "inner")
    foreign = F.coalesce(F.col("_country") != F.col("home_country"), F.lit(False))
    shares = [
        F.try_divide(F.sum(F.when(foreign, F.col(f"_n_{w}")).otherwise(0)).cast("double"),
                     F.sum(f"_n_{w}").cast("double")).alias(f"foreign_share_{w}")
        for w in WINDOWS
    ]
    return frame.with_snapshot(joined.groupBy("account_id").agg(*shares))


FOREIGN_SHARE_SQL = """
WITH t AS (
  SELECT c.account_id, c.txn_time, upper(trim(c.country)) AS country, a.home_country
  FROM card_transactions c JOIN accounts a ON a.account_id = c.account_id
  WHERE c.txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND c.txn_time < TIMESTAMP '2022-01-01 00:00:00'
)
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  CAST(count(*) FILTER (WHERE country IS NOT NULL AND country <> home_country AND txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE country IS NOT NULL AND txn_time >= TIMESTAMP '2021-12-18 00:00:00'), 0) AS foreign_share_14d,
  CAST(count(*) FILTER (WHERE country IS NOT NULL AND country <> home_country AND txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE country IS NOT NULL AND txn_time >= TIMESTAMP '2021-12-02 00:00:00'), 0) AS foreign_share_30d,
  CAST(count(*) FILTER (WHERE country IS NOT NULL AND country <> home_country) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE country IS NOT NULL), 0) AS foreign_share_90d
FROM t
GROUP BY account_id
"""


# amount_median_approx -------------------------------------------------------------------------

def approx_median_amount(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Approximate median amount over 90 days from a mergeable quantile sketch.

    The result is always one of the account's amounts; its rank is off by at
    most n / accuracy.
    """
    tx = transactions(spark, data_dir).where(F.col("amount").isNotNull())
    return windowed(tx, snapshot, ("90d",)).time_windowed(
        approx_median_of("median_amount_90d", "amount", accuracy=10000))


# features_as_known_at --------------------------------------------------------------------------

def activity_as_known(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Activity features counting only transactions that had landed before the snapshot."""
    tx = transactions(spark, data_dir)
    landed = tx.where(F.col("ingested_at") < time_literal(snapshot, tx.schema["ingested_at"].dataType))
    features = windowed(landed, snapshot).time_windowed(*ACTIVITY)
    return fillna_with(features, {c: "0" for c in spend_columns()})


ACTIVITY_AS_KNOWN_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS txn_count_14d,
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS txn_count_30d,
  count(*) AS txn_count_90d,
  CAST(coalesce(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00'), 0) AS DECIMAL(18,2)) AS spend_14d,
  CAST(coalesce(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00'), 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spend_90d
FROM card_transactions
WHERE account_id IS NOT NULL AND ingested_at < TIMESTAMP '2022-01-01 00:00:00'
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


# late_row_restatement ---------------------------------------------------------------------------

def late_restatements(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Account windows whose count or spend changes once late-landing rows are counted.

    Known and final values come from the same aggregation; the per-window
    columns are then unpivoted to one row per (account, window).
    """
    tx = transactions(spark, data_dir)
    landed_before = time_literal(snapshot, tx.schema["ingested_at"].dataType)

    def landed():
        return F.col("ingested_at") < landed_before

    frame = windowed(tx, snapshot)
    wide = frame.time_windowed(
        count_rows("known_count_{time_window}", condition=landed),
        count_rows("final_count_{time_window}"),
        sum_of("known_spend_{time_window}", "amount", condition=landed),
        sum_of("final_spend_{time_window}", "amount"),
    )
    zero = F.lit(0).cast("decimal(18,2)")
    per_window = F.explode(F.array(*[
        F.struct(
            F.lit(w).alias("window"),
            F.col(f"known_count_{w}").alias("count_known"), F.col(f"final_count_{w}").alias("count_final"),
            F.coalesce(F.col(f"known_spend_{w}"), zero).alias("spend_known"),
            F.coalesce(F.col(f"final_spend_{w}"), zero).alias("spend_final"),
        )
        for w in WINDOWS
    ])).alias("_w")
    rows = wide.select("account_id", per_window).select("account_id", "_w.*")
    return rows.where((F.col("count_known") != F.col("count_final")) | (F.col("spend_known") != F.col("spend_final")))


LATE_RESTATEMENTS_SQL = """
WITH w AS (
  SELECT * FROM (VALUES ('14d', TIMESTAMP '2021-12-18 00:00:00'), ('30d', TIMESTAMP '2021-12-02 00:00:00'),
                        ('90d', TIMESTAMP '2021-10-03 00:00:00')) AS v("window", lo)
), agg AS (
  SELECT c.account_id, w."window",
    count(*) FILTER (WHERE c.ingested_at < TIMESTAMP '2022-01-01 00:00:00') AS count_known,
    count(*) AS count_final,
    CAST(coalesce(sum(c.amount) FILTER (WHERE c.ingested_at < TIMESTAMP '2022-01-01 00:00:00'), 0) AS DECIMAL(18,2)) AS spend_known,
    CAST(coalesce(sum(c.amount), 0) AS DECIMAL(18,2)) AS spend_final
  FROM card_transactions c JOIN w ON c.txn_time >= w.lo AND c.txn_time < TIMESTAMP '2022-01-01 00:00:00'
  WHERE c.account_id IS NOT NULL
  GROUP BY c.account_id, w."window"
)
SELECT account_id, "window", count_known, count_final, spend_known, spend_final
FROM agg WHERE count_known <> count_final OR spend_known <> spend_final
"""


# entity_feature_table ---------------------------------------------------------------------------

def activity_for_all_accounts(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Activity features for every known account; accounts without activity get zeros."""
    tx = transactions(spark, data_dir)
    features = windowed(tx, snapshot).time_windowed(*ACTIVITY).drop("timestamp")
    accounts = read_source(spark, data_dir, "accounts").select("account_id")
    joined = accounts.join(features, "account_id", "left")
    ts = time_literal(snapshot, tx.schema[TIME].dataType)
    filled = fillna_with(joined, {c: "0" for c in joined.columns if c != "account_id"})
    return filled.select("account_id", ts.alias("timestamp"), *[c for c in filled.columns if c != "account_id"])


ACTIVITY_FOR_ALL_ACCOUNTS_SQL = """
WITH f AS (
  SELECT account_id,
    count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS c14,
    count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS c30,
    count(*) AS c90,
    sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS s14,
    sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS s30,
    sum(amount) AS s90
  FROM card_transactions
  WHERE txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
  GROUP BY account_id
)
SELECT a.account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  CAST(coalesce(c14, 0) AS BIGINT) AS txn_count_14d, CAST(coalesce(c30, 0) AS BIGINT) AS txn_count_30d,
  CAST(coalesce(c90, 0) AS BIGINT) AS txn_count_90d,
  CAST(coalesce(s14, 0) AS DECIMAL(18,2)) AS spend_14d, CAST(coalesce(s30, 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(s90, 0) AS DECIMAL(18,2)) AS spend_90d
FROM accounts a LEFT JOIN f ON f.account_id = a.account_id
"""


# merchant_features --------------------------------------------------------------------------------

def merchant_activity(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Merchant features: transactions and distinct paying accounts per window."""
    frame = windowed(transactions(spark, data_dir), snapshot, entity=MERCHANT)
    return frame.time_windowed(
        count_rows("txn_count_{time_window}"),
        distinct_count_of("distinct_accounts_{time_window}", "account_id"),
    )


MERCHANT_ACTIVITY_SQL = """
SELECT merchant_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS txn_count_14d,
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS txn_count_30d,
  count(*) AS txn_count_90d,
  count(DISTINCT account_id) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS distinct_accounts_14d,
  count(DISTINCT account_id) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS distinct_accounts_30d,
  count(DISTINCT account_id) AS distinct_accounts_90d
FROM card_transactions
WHERE merchant_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY merchant_id
"""


# Catalogued features without a dedicated job elsewhere ------------------------------------------

def _ratio_columns(features: DataFrame, pairs) -> DataFrame:
    """Replace (numerator, denominator) count columns by their ratio; null when the denominator is 0."""
    keep = [c for c in features.columns if not any(c in p[1:] for p in pairs)]
    ratios = [F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")).alias(name)
              for name, num, den in pairs]
    return features.select(*keep, *ratios)


def decline_rates(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Share of declined transactions per window (the catalog's ``decline_rate_{time_window}``)."""
    counts = windowed(transactions(spark, data_dir), snapshot).time_windowed(
        count_rows("_declined_{time_window}", condition=_declined), count_rows("_all_{time_window}"))
    return _ratio_columns(counts, [(f"decline_rate_{w}", f"_declined_{w}", f"_all_{w}") for w in WINDOWS])


DECLINE_RATES_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE status = 'declined' AND txn_time >= TIMESTAMP '2021-12-18 00:00:00')
    / nullif(count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00'), 0) AS decline_rate_14d,
  count(*) FILTER (WHERE status = 'declined' AND txn_time >= TIMESTAMP '2021-12-02 00:00:00')
    / nullif(count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00'), 0) AS decline_rate_30d,
  count(*) FILTER (WHERE status = 'declined') / count(*) AS decline_rate_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


def _at_night():
    hour = F.hour("txn_time")
    return (hour >= 22) | (hour < 6)


def night_share(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Share of the last 30 days' transactions made between 22:00 and 06:00 (``night_share_30d``)."""
    counts = windowed(transactions(spark, data_dir), snapshot, ("30d",)).time_windowed(
        count_rows("_night_{time_window}", condition=_at_night), count_rows("_all_{time_window}"))
    return _ratio_columns(counts, [("night_share_30d", "_night_30d", "_all_30d")])


NIGHT_SHARE_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE hour(txn_time) >= 22 OR hour(txn_time) < 6) / count(*) AS night_share_30d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-12-02 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""


def merchant_median_amounts(spark: SparkSession, data_dir: str, snapshot=RUN_DATE) -> DataFrame:
    """Approximate median amount per merchant and window (the merchant ``median_amount_{time_window}``).

    Rows with a null amount are left out; a merchant gets a row when it has an
    amount in the widest window.
    """
    tx = transactions(spark, data_dir).where(F.col("amount").isNotNull())
    return windowed(tx, snapshot, entity=MERCHANT).time_windowed(
        approx_median_of("median_amount_{time_window}", "amount", accuracy=10000))
