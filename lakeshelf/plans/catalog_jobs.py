"""Catalog queries: search, registration of a group, metadata export rows and a feature notebook run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.config import ACCOUNT
from lakeshelf.operators.catalog import (
    CATALOG_COLUMNS, Feature, check_group_columns, feature_rows, get_metadata, metadata_for_export,
    register_features,
)
from lakeshelf.operators.fill import fillna_with, fills_from_catalog
from lakeshelf.plans.account_features import RUN_DATE, WINDOWS, windowed
from lakeshelf.plans.groups import ACCOUNT_SPENDING, BuildContext
from lakeshelf.sources.files import read_source

REGISTERED_AT = datetime(2022, 1, 1)


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account features of categories activity or risk, window 90d, tagged core or risk."""
    return get_metadata(read_source(spark, data_dir, "feature_catalog"), entity="account",
                        categories=["activity", "risk"], time_windows_=["90d"], include_tags=["core", "risk"])


CATALOG_SEARCH_SQL = """
SELECT DISTINCT entity, feature, feature_template, description, category, time_window, tags, dtype, fillna_value
FROM feature_catalog
WHERE entity = 'account' AND category IN ('activity', 'risk') AND time_window = '90d'
  AND (list_contains(tags, 'core') OR list_contains(tags, 'risk'))
"""

# The group registered by the registration job: counts and spends per window.
REGISTERED_GROUP = (
    Feature("txn_count_{time_window}", "Transactions in last {time_window}", "activity", "bigint", "0", ("core",)),
    Feature("spend_{time_window}", "Spend in last {time_window}", "spending", "decimal(18,2)", "0", ("core",)),
)


def catalog_after_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account catalog after registering the count and spend templates for 14/30/90 days."""
    catalog = read_source(spark, data_dir, "feature_catalog")
    rows = feature_rows(spark, ACCOUNT, REGISTERED_GROUP, WINDOWS, REGISTERED_AT)
    updated = register_features(catalog, rows)
    return updated.where(F.col("entity") == ACCOUNT.name).select(*CATALOG_COLUMNS)


CATALOG_AFTER_REGISTRATION_SQL = """
WITH reg(feature_template, description, category, dtype) AS (
  VALUES ('txn_count_{time_window}', 'Transactions in last {time_window}', 'activity', 'bigint'),
         ('spend_{time_window}', 'Spend in last {time_window}', 'spending', 'decimal(18,2)')
), win(w) AS (VALUES ('14d'), ('30d'), ('90d')),
new AS (
  SELECT 'account' AS entity, replace(feature_template, '{time_window}', w) AS feature, feature_template,
         replace(description, '{time_window}', w) AS description, category, w AS time_window,
         ['core'] AS tags, dtype, '0' AS fillna_value
  FROM reg, win
)
SELECT * FROM new
UNION ALL
SELECT DISTINCT entity, feature, feature_template, description, category, time_window, tags, dtype, fillna_value
FROM feature_catalog c
WHERE entity = 'account' AND feature NOT IN (SELECT feature FROM new)
"""


def metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows as exported metadata: renamed fields and mapped categories."""
    return metadata_for_export(read_source(spark, data_dir, "feature_catalog"),
                               read_source(spark, data_dir, "category_map"))


METADATA_ROWS_SQL = """
SELECT DISTINCT c.entity, c.feature AS id, c.description AS title, c.feature_template AS master_feature,
       CASE WHEN m.category IS NOT NULL THEN m.export_category ELSE c.category END AS category,
       m.subcategory, c.time_window, c.tags
FROM feature_catalog c LEFT JOIN category_map m ON m.category = c.category
"""


def feature_group_run(spark: SparkSession, data_dir: str, snapshot: datetime = RUN_DATE) -> DataFrame:
    """One feature notebook: timestamps, windows, a filled and registered spending group.

    The group's columns are checked against its declarations and the catalog
    with the group registered is built; its fill values then come from that
    catalog.
    """
    tx = read_source(spark, data_dir, "card_transactions")
    frame = windowed(tx, snapshot)
    group = ACCOUNT_SPENDING
    features = group.compute(BuildContext(spark, snapshot, frame))
    declared = feature_rows(spark, ACCOUNT, group.features, WINDOWS, REGISTERED_AT)
    check_group_columns(features, ACCOUNT, group.feature_names())
    catalog = register_features(read_source(spark, data_dir, "feature_catalog"), declared)
    fills = fills_from_catalog(catalog, ACCOUNT.name, [c for c in features.columns if c not in ACCOUNT.key])
    return fillna_with(features, fills)


FEATURE_GROUP_RUN_SQL = """
SELECT account_id, TIMESTAMP '2022-01-01 00:00:00' AS "timestamp",
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00') AS txn_count_14d,
  count(*) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00') AS txn_count_30d,
  count(*) AS txn_count_90d,
  CAST(coalesce(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-18 00:00:00'), 0) AS DECIMAL(18,2)) AS spend_14d,
  CAST(coalesce(sum(amount) FILTER (WHERE txn_time >= TIMESTAMP '2021-12-02 00:00:00'), 0) AS DECIMAL(18,2)) AS spend_30d,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS spend_90d,
  coalesce(list_sort(list_distinct(list(channel) FILTER (WHERE channel IS NOT NULL))), []) AS channel_set_90d
FROM card_transactions
WHERE account_id IS NOT NULL
  AND txn_time >= TIMESTAMP '2021-10-03 00:00:00' AND txn_time < TIMESTAMP '2022-01-01 00:00:00'
GROUP BY account_id
"""
