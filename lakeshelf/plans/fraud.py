"""Merchants where card data may have been stolen: many of their customers had fraud soon after paying there."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.time import time_literal
from lakeshelf.plans.account_features import RUN_DATE, transactions
from lakeshelf.session import materialize
from lakeshelf.sources.files import read_source

#: A payment counts against a merchant if fraud followed within so many days.
EXPOSURE_DAYS = 90


def _period(time: Column) -> Column:
    """The number of the 90-day period that a time lies in."""
    return F.floor(F.datediff(F.to_date(time), F.lit(date(1970, 1, 1))) / EXPOSURE_DAYS)


def exposures(tx: DataFrame, frauds: DataFrame) -> DataFrame:
    """One row per account and merchant it paid: (merchant_id, account_id, victim).

    ``victim`` tells whether one of the payments was followed by a fraud of the account within 90 days.  Such
    a fraud lies in the payment's own 90-day period or in the next one.  So the last fraud of a period, the first
    of the next, and an account's first and last payment to a merchant in the period decide it: busy
    accounts are a few rows before they are joined, and payments are never paired with frauds.
    """
    paid = tx.groupBy("account_id", "merchant_id", _period(F.col("txn_time")).alias("period")).agg(
        F.min("txn_time").alias("first"), F.max("txn_time").alias("last"))
    by_period = frauds.groupBy("account_id", _period(F.col("event_time")).alias("period")).agg(
        F.min("event_time").alias("first_fraud"), F.max("event_time").alias("last_fraud"))
    near = (by_period.select("account_id", "period", F.lit(None).cast("timestamp_ntz").alias("next_fraud"), "last_fraud")
            .unionByName(by_period.select("account_id", (F.col("period") - 1).alias("period"), F.col("first_fraud").alias("next_fraud"),
                                          F.lit(None).cast("timestamp_ntz").alias("last_fraud")))
            .groupBy("account_id", "period").agg(F.max("next_fraud").alias("next_fraud"), F.max("last_fraud").alias("last_fraud")))
    followed = (F.col("first") < F.col("last_fraud")) | (F.col("last") >= F.col("next_fraud") - F.lit(timedelta(days=EXPOSURE_DAYS)))
    return paid.join(near, ["account_id", "period"], "left").groupBy("merchant_id", "account_id").agg(
        F.max(F.coalesce(followed, F.lit(False))).alias("victim"))


def merchants_before_fraud(tx: DataFrame, events: DataFrame, until: datetime, target_id: str = "card_fraud",
                           since: datetime = datetime(2000, 1, 1)) -> DataFrame:
    """(merchant_id, account_count, victim_count, fraud_lift) for every merchant paid before ``until``.

    ``fraud_lift`` is the merchant's share of victims relative to the share among all accounts; null without any victim.
    Frauds count from ``since`` to the end of the day of ``until``.
    """
    ids = F.col("account_id").isNotNull()
    at = F.col("event_time")
    uses = tx.where(ids & F.col("merchant_id").isNotNull() & (F.col("txn_time") < time_literal(until)))
    frauds = events.where(ids & (F.col("target_id") == target_id) & (at >= time_literal(since))
                          & (at < time_literal(datetime(until.year, until.month, until.day) + timedelta(days=1))))
    pairs = materialize(exposures(uses, frauds))
    overall = (pairs.groupBy("account_id").agg(F.max("victim").alias("victim"))
               .agg(F.count("*").alias("accounts"), F.count_if("victim").alias("victims")).first())
    share = F.col("victim_count") / F.col("account_count")
    lift = share / F.lit(overall.victims / overall.accounts) if overall.victims else F.lit(None).cast("double")
    return (pairs.groupBy("merchant_id").agg(F.count("*").alias("account_count"), F.count_if("victim").alias("victim_count"))
            .withColumn("fraud_lift", lift))


def fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant paid before 2022, and how often fraud followed compared with all accounts."""
    return merchants_before_fraud(transactions(spark, data_dir), read_source(spark, data_dir, "target_events"), RUN_DATE)


FRAUD_MERCHANTS_SQL = """
WITH uses AS (
  SELECT c.account_id, c.merchant_id, EXISTS (
    SELECT 1 FROM target_events e WHERE e.account_id = c.account_id AND e.target_id = 'card_fraud'
      AND CAST(e.event_time AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'
      AND c.txn_time >= e.event_time - INTERVAL 90 DAY AND c.txn_time < e.event_time) AS victim
  FROM card_transactions c
  WHERE c.account_id IS NOT NULL AND c.merchant_id IS NOT NULL AND c.txn_time < TIMESTAMP '2022-01-01 00:00:00'
), overall AS (SELECT count(DISTINCT account_id) FILTER (WHERE victim) / count(DISTINCT account_id) AS share FROM uses)
SELECT merchant_id, count(DISTINCT account_id) AS account_count, count(DISTINCT account_id) FILTER (WHERE victim) AS victim_count,
  count(DISTINCT account_id) FILTER (WHERE victim) / count(DISTINCT account_id) / nullif((SELECT share FROM overall), 0) AS fraud_lift
FROM uses GROUP BY merchant_id
"""
