"""Library jobs against the SQL statements kept beside them, on the sf0.01 tables and on the dirty copy."""

import pytest

from lakeshelf.plans import account_features as af
from lakeshelf.plans import catalog_jobs as cj
from lakeshelf.plans import exports as ex
from lakeshelf.plans import history as hi
from lakeshelf.plans import raw_inputs as ri
from lakeshelf.plans import training as tr
from tests.helpers import assert_same_rows, data_dir

PAIRS = [
    (af.timestamped_transactions, af.TIMESTAMPED_TRANSACTIONS_SQL),
    (af.window_flags, af.WINDOW_FLAGS_SQL),
    (af.activity_unfilled, af.ACTIVITY_UNFILLED_SQL),
    (af.activity_filled, af.ACTIVITY_FILLED_SQL),
    (af.amount_stats, af.AMOUNT_STATS_SQL),
    (af.distinct_merchants, af.DISTINCT_MERCHANTS_SQL),
    (af.declined_spend, af.DECLINED_SPEND_SQL),
    (af.last_country, af.LAST_COUNTRY_SQL),
    (af.channel_sets, af.CHANNEL_SETS_SQL),
    (af.foreign_share, af.FOREIGN_SHARE_SQL),
    (af.activity_as_known, af.ACTIVITY_AS_KNOWN_SQL),
    (af.late_restatements, af.LATE_RESTATEMENTS_SQL),
    (af.activity_for_all_accounts, af.ACTIVITY_FOR_ALL_ACCOUNTS_SQL),
    (af.merchant_activity, af.MERCHANT_ACTIVITY_SQL),
    (af.decline_rates, af.DECLINE_RATES_SQL),
    (af.night_share, af.NIGHT_SHARE_SQL),
    (hi.rolling_daily_activity, hi.ROLLING_DAILY_ACTIVITY_SQL),
    (hi.monthly_history, hi.MONTHLY_HISTORY_SQL),
    (hi.activity_and_targets, hi.ACTIVITY_AND_TARGETS_SQL),
    (tr.churn_snapshots, tr.CHURN_SNAPSHOTS_SQL),
    (tr.transactions_at_target_times, tr.TRANSACTIONS_AT_TARGET_TIMES_SQL),
    (tr.target_activity, tr.TARGET_ACTIVITY_SQL),
    (tr.churn_training_set_exact, tr.CHURN_TRAINING_SET_EXACT_SQL),
    (tr.churn_training_set_asof, tr.CHURN_TRAINING_SET_ASOF_SQL),
    (tr.all_targets_training_set, tr.ALL_TARGETS_TRAINING_SET_SQL),
    (tr.churn_training_set_from_history, tr.CHURN_TRAINING_SET_FROM_HISTORY_SQL),
    (tr.newest_stored_features, tr.NEWEST_STORED_FEATURES_SQL),
    (tr.stored_features_as_of, tr.STORED_FEATURES_AS_OF_SQL),
    (ri.quarantined_transactions, ri.QUARANTINED_TRANSACTIONS_SQL),
    (ri.current_transactions, ri.CURRENT_TRANSACTIONS_SQL),
    (ri.transactions_with_device, ri.TRANSACTIONS_WITH_DEVICE_SQL),
    (ri.target_event_violations, ri.TARGET_EVENT_VIOLATIONS_SQL),
    (ri.accounts_with_2021_activity, ri.ACCOUNTS_WITH_2021_ACTIVITY_SQL),
    (ri.valid_targets, ri.VALID_TARGETS_SQL),
    (cj.catalog_search, cj.CATALOG_SEARCH_SQL),
    (cj.catalog_after_registration, cj.CATALOG_AFTER_REGISTRATION_SQL),
    (cj.metadata_rows, cj.METADATA_ROWS_SQL),
    (cj.feature_group_run, cj.FEATURE_GROUP_RUN_SQL),
    (ex.crm_export_rows, ex.CRM_EXPORT_ROWS_SQL),
    (ex.jdbc_export_rows, ex.JDBC_EXPORT_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale))
