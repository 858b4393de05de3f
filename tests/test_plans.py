"""Physical plan checks: pushed time filters, pruned columns, shuffle counts, no pair joins."""

import contextlib
import io
import re

import pytest

from lakeshelf.plans import account_features as af
from lakeshelf.plans import training as tr
from tests.helpers import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _nodes(plan: str, name: str) -> int:
    """How many operators of this name the plan has (each is detailed once as "(n) Name")."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def test_single_snapshot_features_shuffle_once_with_pushed_bounds(spark):
    plan = _plan(af.activity_unfilled(spark, data_dir()))
    assert _nodes(plan, "Exchange") == 1
    assert "GreaterThanOrEqual(txn_time,2021-10-03T00:00)" in plan
    assert "LessThan(txn_time,2022-01-01T00:00)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "merchant_name" not in read_schema and "attributes" not in read_schema
    assert "hashpartitioning(account_id#" in plan and "Expand" not in plan


def test_distinct_counts_over_windows_avoid_expand(spark):
    plan = _plan(af.distinct_merchants(spark, data_dir()))
    assert "Expand" not in plan
    assert _nodes(plan, "Exchange") == 2


def test_target_range_join_is_an_equi_join(spark):
    plan = _plan(tr.transactions_at_target_times(spark, data_dir()))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "_day" in plan


def test_foreign_share_joins_after_reducing_per_country(spark):
    plan = _plan(af.foreign_share(spark, data_dir()))
    tree = plan.split("\n\n")[0]
    # In the printed tree the join sits above (before) the per-country aggregation it consumes.
    join_at = min(i for i in (tree.find("SortMergeJoin"), tree.find("BroadcastHashJoin"),
                              tree.find("ShuffledHashJoin")) if i >= 0)
    assert tree.count("HashAggregate") >= 3
    assert tree.index("HashAggregate", join_at) > join_at
    assert "BroadcastNestedLoopJoin" not in plan


def test_newest_rows_reduce_map_side_without_a_window(spark):
    plan = _plan(tr.newest_stored_features(spark, data_dir()))
    assert _nodes(plan, "Window") == 0
    assert "partial_max_by" in plan and _nodes(plan, "Exchange") == 1


def test_target_counts_and_sums_form_no_pairs(spark):
    plan = _plan(tr.target_activity(spark, data_dir()))
    assert "_day" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert _nodes(plan, "Window") >= 2
    # The running sums are shuffled by (account, hour), so a hot account is split by hour.
    assert re.search(r"hashpartitioning\(account_id#\d+L, _b#\d+", plan)
    assert "GreaterThanOrEqual(txn_time," in plan


@pytest.mark.parametrize("job", [tr.churn_training_set_asof, tr.churn_training_set_exact,
                                 tr.churn_training_set_from_history, tr.all_targets_training_set])
def test_training_sets_use_no_cross_join(spark, job):
    plan = _plan(job(spark, data_dir()))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_asof_search_is_split_by_month(spark):
    plan = _plan(tr.churn_training_set_asof(spark, data_dir()))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: [") or "windowspecdefinition" in line]
    partitioned = [line for line in windows if "windowspecdefinition(account_id" in line]
    # One window over (account, month) merges stored times with query times; the other runs
    # over one row per (account, month) to carry earlier months forward.
    assert any("_b#" in line.split("windowspecdefinition(")[1].split(",")[1] for line in partitioned)
    assert re.search(r"hashpartitioning\(account_id#\d+L, _b#\d+", plan)
