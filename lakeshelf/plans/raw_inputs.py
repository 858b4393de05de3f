"""Jobs over raw inputs: quality checks, current versions, schema checks and user steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from lakeshelf.functions.joins import join_dimension
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.pipeline import data_frame_loader, transformation
from lakeshelf.operators.quality import (
    TRANSACTION_RULES, first_failed_rule, json_string_field, latest_versions, split_by_rules,
)
from lakeshelf.session import materialize
from lakeshelf.sources.files import read_source
from lakeshelf.sources.tables import TableSchema


# validate_transactions ---------------------------------------------------------------------

def quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that break a source rule, with the first rule each breaks."""
    _, quarantine = split_by_rules(read_source(spark, data_dir, "card_transactions"), TRANSACTION_RULES)
    return quarantine.select("txn_id", "ingested_at", "reason")


QUARANTINED_TRANSACTIONS_SQL = """
SELECT txn_id, ingested_at,
  CASE WHEN account_id IS NULL THEN 'null_account'
       WHEN txn_time IS NULL THEN 'null_time'
       WHEN amount IS NULL THEN 'null_amount'
       WHEN NOT coalesce(regexp_full_match(currency, '[A-Z]{3}'), FALSE) THEN 'bad_currency'
       WHEN attributes IS NOT NULL
            AND NOT (CASE WHEN json_valid(attributes) THEN json_type(attributes) = 'OBJECT' ELSE FALSE END) THEN 'bad_attributes'
  END AS reason
FROM card_transactions
WHERE account_id IS NULL OR txn_time IS NULL OR amount IS NULL
   OR NOT coalesce(regexp_full_match(currency, '[A-Z]{3}'), FALSE)
   OR (attributes IS NOT NULL AND NOT (CASE WHEN json_valid(attributes) THEN json_type(attributes) = 'OBJECT' ELSE FALSE END))
"""


# dedupe_transactions ------------------------------------------------------------------------

def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id: its latest landed version; replays collapse."""
    return latest_versions(read_source(spark, data_dir, "card_transactions"), ("txn_id",), "ingested_at")


CURRENT_TRANSACTIONS_SQL = """
SELECT DISTINCT c.* FROM card_transactions c
JOIN (SELECT txn_id, max(ingested_at) AS m FROM card_transactions GROUP BY txn_id) l
  ON l.txn_id = c.txn_id AND l.m = c.ingested_at
"""


# data_frame_loader ----------------------------------------------------------------------------

def device_loader(data_dir: str):
    """A loader step: transactions with the ``device`` read from the JSON attributes."""
    @data_frame_loader
    def transactions_with_device(spark: SparkSession) -> DataFrame:
        tx = read_source(spark, data_dir, "card_transactions")
        return tx.select("txn_id", "account_id", "txn_time", json_string_field(F.col("attributes"), "device")
                         .alias("device"))
    return transactions_with_device


def transactions_with_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_loader(data_dir)(spark)


TRANSACTIONS_WITH_DEVICE_SQL = """
SELECT txn_id, account_id, txn_time,
  CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
            AND json_type(attributes, '$.device') = 'VARCHAR'
       THEN json_extract_string(attributes, '$.device') END AS device
FROM card_transactions
"""


# table_schema ---------------------------------------------------------------------------------

TARGET_EVENT_SCHEMA = TableSchema(
    StructType([
        StructField("account_id", LongType(), False),
        StructField("event_time", TimestampNTZType(), False),
        StructField("target_id", StringType(), False),
    ]),
    ("account_id", "event_time", "target_id"),
)


def target_event_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation count of the raw labelled events against the declared target schema."""
    raw = read_source(spark, data_dir, "target_events")
    return TARGET_EVENT_SCHEMA.violations(raw)


TARGET_EVENT_VIOLATIONS_SQL = """
SELECT 'missing_column' AS "check", CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'type', CAST(0 AS BIGINT)
UNION ALL SELECT 'null:account_id', count(*) FILTER (WHERE account_id IS NULL) FROM target_events
UNION ALL SELECT 'null:event_time', count(*) FILTER (WHERE event_time IS NULL) FROM target_events
UNION ALL SELECT 'null:target_id', count(*) FILTER (WHERE target_id IS NULL) FROM target_events
UNION ALL SELECT 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT account_id, event_time, target_id FROM target_events))
  FROM target_events
"""


# transformation ---------------------------------------------------------------------------------

def account_steps(data_dir: str):
    """Two chained steps: 2021 transaction counts per account, then a tidied segment."""
    @data_frame_loader
    def accounts(spark: SparkSession) -> DataFrame:
        return read_source(spark, data_dir, "accounts")

    @data_frame_loader
    def transactions(spark: SparkSession) -> DataFrame:
        return read_source(spark, data_dir, "card_transactions")

    @transformation(accounts, transactions)
    def with_2021_count(acc: DataFrame, tx: DataFrame) -> DataFrame:
        t = F.col("txn_time")
        in_2021 = tx.where((t >= time_literal("2021-01-01")) & (t < time_literal("2022-01-01")))
        counts = in_2021.groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count_2021"))
        joined = acc.join(counts, "account_id", "left")
        return joined.withColumn("txn_count_2021", F.coalesce("txn_count_2021", F.lit(0).cast("bigint")))

    @transformation(with_2021_count)
    def tidy_segment(df: DataFrame) -> DataFrame:
        return df.select("account_id", F.lower(F.trim(F.col("segment"))).alias("segment"), "txn_count_2021")

    return tidy_segment


def accounts_with_2021_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_steps(data_dir)(spark)


ACCOUNTS_WITH_2021_ACTIVITY_SQL = """
SELECT a.account_id, lower(trim(a.segment)) AS segment, CAST(coalesce(c.n, 0) AS BIGINT) AS txn_count_2021
FROM accounts a
LEFT JOIN (SELECT account_id, count(*) AS n FROM card_transactions
           WHERE txn_time >= TIMESTAMP '2021-01-01 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
           GROUP BY account_id) c ON c.account_id = a.account_id
"""


# load_targets (the rows a load keeps) -----------------------------------------------------------

TARGET_STORE_FIELDS = StructType([
    StructField("account_id", LongType(), False),
    StructField("timestamp", TimestampNTZType(), False),
    StructField("target_id", StringType(), False),
])
TARGET_STORE_SCHEMA = TableSchema(TARGET_STORE_FIELDS, ("account_id", "timestamp", "target_id"))

TARGET_ENUM_FIELDS = StructType([
    StructField("target_id", StringType(), False),
    StructField("description", StringType(), True),
])
TARGET_ENUM_SCHEMA = TableSchema(TARGET_ENUM_FIELDS, ("target_id",))


def split_targets(raw: DataFrame, enum: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid target rows in store shape, invalid rows with a reason)."""
    known = enum.select(F.col("target_id").alias("_known")).distinct()
    tagged = join_dimension(raw, known, F.col("target_id") == F.col("_known"), "left")
    reason = (
        F.when(F.col("account_id").isNull(), "null_account")
        .when(F.col("event_time").isNull(), "null_time")
        .when(F.col("target_id").isNull(), "null_target")
        .when(F.col("_known").isNull(), "unknown_target")
    )
    tagged = tagged.withColumn("reason", reason).drop("_known")
    valid = (
        tagged.where(F.col("reason").isNull())
        .select("account_id", F.col("event_time").alias("timestamp"), "target_id")
        .distinct()
    )
    return valid, tagged.where(F.col("reason").isNotNull())


def valid_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = split_targets(read_source(spark, data_dir, "target_events"), read_source(spark, data_dir, "target_types"))
    return valid


VALID_TARGETS_SQL = """
SELECT DISTINCT e.account_id, e.event_time AS "timestamp", e.target_id
FROM target_events e JOIN target_types t ON t.target_id = e.target_id
WHERE e.account_id IS NOT NULL AND e.event_time IS NOT NULL
"""


def validate_into(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing transactions to the clean table and the rest, with a reason, to quarantine.

    Both tables come from one evaluation of the rules, materialised once.
    """
    tagged = materialize(raw.withColumn("reason", first_failed_rule(TRANSACTION_RULES)))
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
