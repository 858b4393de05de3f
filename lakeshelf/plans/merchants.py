"""Merchants as an entity of their own: their directory, and what their features say about accounts."""

from __future__ import annotations

import unicodedata
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from lakeshelf.config import ACCOUNT, MERCHANT
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.store import FeatureStore
from lakeshelf.plans.account_features import transactions

RISK_WINDOW = timedelta(days=90)


@arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text with every letter and its accents as one character where Unicode has one (form NFC)."""
    return pa.array([value and unicodedata.normalize("NFC", value) for value in text.to_pylist()], pa.string())


def clean_name(name: Column) -> Column:
    """A name in composed form with single spaces and none outside; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(composed(name), r"\p{IsWhite_Space}+", " ")), F.lit(""))


def _most_frequent(counts: DataFrame, key: str, value: str) -> DataFrame:
    """The value with the highest total ``n`` for each key; the smallest of equal ones."""
    totals = counts.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.sum("n").alias("n"))
    return totals.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("rank"), value)).alias("_top")).select(key, f"_top.{value}")


def directory_of(tx: DataFrame) -> DataFrame:
    """One row per merchant: its most frequent clean name and category, and when it was first and last seen.

    Transactions are counted by merchant and spelling first, so a busy merchant is a
    few rows from then on and every spelling is cleaned once.  Merchants without a usable name have none.
    """
    counts = tx.where("merchant_id is not null").groupBy("merchant_id", "merchant_name", "mcc").agg(
        F.count("*").alias("n"), F.min("txn_time").alias("first_seen"), F.max("txn_time").alias("last_seen"))
    seen = counts.groupBy("merchant_id").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    spellings = counts.groupBy("merchant_id", "merchant_name").agg(F.sum("n").alias("n")).withColumn("name", clean_name(F.col("merchant_name")))
    return (seen.join(_most_frequent(spellings, "merchant_id", "name"), "merchant_id", "left")
            .join(_most_frequent(counts, "merchant_id", "mcc"), "merchant_id", "left")
            .select("merchant_id", "name", "mcc", "first_seen", "last_seen"))


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity list of merchants, taken from raw transactions."""
    return directory_of(transactions(spark, data_dir))


MERCHANT_DIRECTORY_SQL = r"""
WITH clean AS (
  SELECT merchant_id, mcc, txn_time, nullif(trim(regexp_replace(nfc_normalize(merchant_name),
    '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name
  FROM card_transactions WHERE merchant_id IS NOT NULL
), names AS (SELECT merchant_id, name, row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, name) AS place
             FROM clean WHERE name IS NOT NULL GROUP BY merchant_id, name),
codes AS (SELECT merchant_id, mcc, row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, mcc) AS place
          FROM clean GROUP BY merchant_id, mcc)
SELECT c.merchant_id, any_value(n.name) AS name, any_value(m.mcc) AS mcc, min(c.txn_time) AS first_seen, max(c.txn_time) AS last_seen
FROM clean c LEFT JOIN names n ON n.merchant_id = c.merchant_id AND n.place = 1
LEFT JOIN codes m ON m.merchant_id = c.merchant_id AND m.place = 1
GROUP BY c.merchant_id
"""


def decline_rates_of_merchants(tx: DataFrame, snapshot: datetime) -> DataFrame:
    """Each merchant's share of declined transactions in the 90 days before the snapshot, with and without an account."""
    return _window(tx, snapshot).groupBy("merchant_id").agg(
        (F.count_if(F.col("status") == "declined") / F.count("*")).alias("decline_rate_90d")).select(
        "merchant_id", time_literal(snapshot).alias("timestamp"), "decline_rate_90d")


def _window(tx: DataFrame, snapshot: datetime) -> DataFrame:
    t = F.col("txn_time")
    return tx.where((t >= time_literal(snapshot - RISK_WINDOW)) & (t < time_literal(snapshot)) & F.col("merchant_id").isNotNull())


def accounts_at_risky_merchants(tx: DataFrame, merchants: DataFrame, snapshot: datetime) -> DataFrame:
    """Each account's mean of its merchants' decline rates, one for every transaction there.

    Transactions are counted by account and merchant before merchants are looked up.
    """
    visits = _window(tx, snapshot).where("account_id is not null").groupBy("account_id", "merchant_id").agg(F.count("*").alias("n"))
    rated = visits.join(merchants.select("merchant_id", "decline_rate_90d"), "merchant_id")
    return rated.groupBy("account_id").agg((F.sum(F.col("n") * F.col("decline_rate_90d")) / F.sum("n")).alias("merchant_decline_rate_90d")).select(
        "account_id", time_literal(snapshot).alias("timestamp"), "merchant_decline_rate_90d")


def store_merchant_risk(tx: DataFrame, merchants: FeatureStore, accounts: FeatureStore, snapshot: datetime) -> None:
    """Store the merchants' decline rates, then the account features that are made from the stored rates."""
    if merchants.entity != MERCHANT or accounts.entity != ACCOUNT:
        raise ValueError(f"expected a merchant and an account store, got {merchants.entity.name} and {accounts.entity.name}")
    merchants.merge(decline_rates_of_merchants(tx, snapshot))
    accounts.merge(accounts_at_risky_merchants(tx, merchants.read_at(snapshot), snapshot))


MERCHANT_RISK_SQL = """
WITH w AS (
  SELECT account_id, avg(CASE WHEN status = 'declined' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY merchant_id) AS rate
  FROM card_transactions
  WHERE merchant_id IS NOT NULL AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
)
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp", avg(rate) AS merchant_decline_rate_90d
FROM w WHERE account_id IS NOT NULL GROUP BY account_id
"""
