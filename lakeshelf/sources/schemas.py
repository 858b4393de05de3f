"""Declared schemas of the raw inputs and the stored feature table.

Text formats are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

CARD_TRANSACTIONS = StructType([
    StructField("txn_id", LongType()),
    StructField("account_id", LongType()),
    StructField("txn_time", TimestampNTZType()),
    StructField("amount", MONEY),
    StructField("currency", StringType()),
    StructField("merchant_id", LongType()),
    StructField("merchant_name", StringType()),
    StructField("mcc", StringType()),
    StructField("country", StringType()),
    StructField("channel", StringType()),
    StructField("status", StringType()),
    StructField("ingested_at", TimestampNTZType()),
    StructField("attributes", StringType()),
])

ACCOUNTS = StructType([
    StructField("account_id", LongType(), False),
    StructField("opened_at", TimestampNTZType(), False),
    StructField("segment", StringType()),
    StructField("home_country", StringType(), False),
    StructField("birth_year", IntegerType()),
    StructField("closed_at", TimestampNTZType()),
])

TARGET_EVENTS = StructType([
    StructField("account_id", LongType()),
    StructField("event_time", TimestampNTZType()),
    StructField("target_id", StringType()),
    StructField("source", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

ACCOUNT_FEATURES = StructType([
    StructField("account_id", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("txn_count_14d", LongType()),
    StructField("txn_count_30d", LongType()),
    StructField("txn_count_90d", LongType()),
    StructField("spend_14d", MONEY),
    StructField("spend_30d", MONEY),
    StructField("spend_90d", MONEY),
    StructField("distinct_merchants_90d", LongType()),
    StructField("last_country", StringType()),
    StructField("channel_set_90d", ArrayType(StringType())),
])

FEATURE_UPDATES = StructType([
    StructField("account_id", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("txn_count_90d", LongType()),
    StructField("spend_90d", MONEY),
    StructField("decline_rate_90d", DoubleType()),
    StructField("night_share_30d", DoubleType()),
])
