"""Feature power, backtests, merchants before fraud, behaviour groups, and runs that can be undone."""

from datetime import datetime as d
from datetime import timedelta

import numpy as np
import pytest

from lakeshelf.config import ACCOUNT
from lakeshelf.operators.store import FeatureStore, UndoError
from lakeshelf.plans import churn, evaluation, fraud, segments
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (evaluation.stored_feature_power, evaluation.STORED_FEATURE_POWER_SQL), (fraud.fraud_merchants, fraud.FRAUD_MERCHANTS_SQL),
], ids=["power", "fraud"])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_power_counts_ties_as_half(spark):
    month = d(2021, 9, 1)
    rows = spark.createDataFrame([(1, month, 5), (2, month, 5), (3, month, 1), (4, month, 9), (5, month, None)],
                                 "account_id long, timestamp timestamp_ntz, x long")
    events = spark.createDataFrame([(1, d(2021, 9, 10), "t"), (1, d(2021, 9, 11), "t"), (4, d(2021, 9, 10), "t"), (3, d(2021, 9, 10), "T")],
                                   "account_id long, event_time timestamp_ntz, target_id string")
    targets = spark.createDataFrame([("t",), ("none",)], "target_id string")
    found = {tuple(row) for row in evaluation.feature_power(rows, events, targets).collect()}
    # Pairs of (5, 9) with (5, 1): a tie and three wins.
    assert found == {("t", "x", 2, 2, 3.5 / 4), ("none", "x", 0, 4, None)}


def test_backtest_trains_on_the_past_only(spark):
    random = np.random.default_rng(1)
    months = [d(2021, m, 1) for m in (6, 7, 8, 9)]
    rows, events = [], []
    for month in months:
        for account in range(60):
            count = int(random.integers(0, 20))
            rows.append((account, month, *[count] * 7))
            if random.random() < 1 / (1 + np.exp(count / 3 - 2)):
                events.append((account, month + timedelta(days=6), "churn"))
    frame = spark.createDataFrame(rows, "account_id long, timestamp timestamp_ntz, " + ", ".join(f"{name} long" for name in churn.INPUTS))
    catalog = spark.createDataFrame([], "entity string, feature string, fillna_value string, dtype string")
    schema = "account_id long, event_time timestamp_ntz, target_id string"
    judge = lambda found: evaluation.backtest_churn(frame, spark.createDataFrame(found, schema), catalog, [months[0], months[-1]]).collect()
    (row,) = judge(events)  # nothing to train on before the first month
    assert (row.timestamp, row.train_count, row.scored_count) == (months[-1], 120, 60)
    actual = {a for a, at, _ in events if at > months[-1]}
    counts = {a: n for a, month, n, *_ in rows if month == months[-1]}
    # Scores fall with the count, so the counts alone give the same order.
    pairs = [(counts[a] < counts[b]) + (counts[a] == counts[b]) / 2 for a in actual for b in counts.keys() - actual]
    assert row.churned_count == len(actual) and row.auc == pytest.approx(np.mean(pairs))
    later = [*events, *[(a, months[-1] + timedelta(days=35), "churn") for a in range(60)]]
    (again,) = judge(later)
    assert again.predicted_churned == pytest.approx(row.predicted_churned)  # sums of doubles depend on the order of rows
    assert (again.train_count, again.churned_count, again.auc) == (row.train_count, row.churned_count, pytest.approx(row.auc))


def test_victims_at_the_edges_of_the_window(spark):
    fraud_at = d(2021, 6, 1, 12)
    times = {1: fraud_at - timedelta(days=90), 2: fraud_at - timedelta(days=90, seconds=1), 3: fraud_at, 4: fraud_at - timedelta(seconds=1)}
    tx = spark.createDataFrame([(7, merchant, at) for merchant, at in times.items()] + [(8, 1, d(2021, 5, 1)), (None, 1, d(2021, 5, 1))],
                               "account_id long, merchant_id long, txn_time timestamp_ntz")
    events = spark.createDataFrame([(7, fraud_at, "card_fraud")] * 2 + [(8, d(2021, 5, 2), "Card_fraud"), (8, None, "card_fraud")],
                                   "account_id long, event_time timestamp_ntz, target_id string")
    found = {tuple(row) for row in fraud.merchants_before_fraud(tx, events, d(2022, 1, 1)).collect()}
    assert found == {(1, 2, 1, 1.0), (2, 1, 0, 0.0), (3, 1, 0, 0.0), (4, 1, 1, 2.0)}
    none = fraud.merchants_before_fraud(tx, events.limit(0), d(2022, 1, 1)).collect()
    assert {(row.victim_count, row.fraud_lift) for row in none} == {(0, None)}


def test_groups_are_close_and_numbered_by_size(spark):
    random = np.random.default_rng(5)
    sizes = (200, 120, 60, 30, 10)
    rows = [(i * 1000 + j, d(2022, 1, 1), *[float(np.expm1(3 * i + random.random() / 9))] * 6, None) for i, size in enumerate(sizes) for j in range(size)]
    frame = spark.createDataFrame(rows, "account_id long, timestamp timestamp_ntz, " + ", ".join(f"{name} double" for name in churn.INPUTS))
    model = segments.fit_groups(segments.damped(frame))
    found = model.transform(segments.damped(frame)).selectExpr("floor(account_id / 1000) made", "_group").distinct().collect()
    assert len(found) == 5 == len({row._group for row in found})
    two = frame.where("account_id in (0, 1000)")
    assert len(segments.fit_groups(segments.damped(two.union(two))).stages[-1].clusterCenters()) == 2
    lone = segments.damped(two.limit(1).union(two.limit(1)))
    assert segments.fit_groups(lone).transform(lone).select("_group").distinct().count() == 1


def test_undo_keeps_later_runs(spark, work_dir):
    store = FeatureStore(spark, f"{work_dir}/store", ACCOUNT)
    rows = lambda columns, *values: spark.createDataFrame(list(values), f"account_id long, timestamp timestamp_ntz, {columns}")
    jan, feb = d(2022, 1, 1), d(2022, 2, 1)
    store.create(rows("a long", (1, jan, 1), (2, jan, 2)))
    store.merge(rows("a long", (1, jan, 10), (3, feb, 30)), run="first")
    store.merge(rows("b long", (1, jan, 5), (4, jan, 6)), run="second")
    content = lambda: {tuple(row) for row in store.read().collect()}
    both = {(1, jan, 10, 5), (2, jan, 2, None), (3, feb, 30, None), (4, jan, None, 6)}
    assert content() == both
    with pytest.raises(UndoError, match="no run"):
        store.undo("third")
    assert content() == both and len(store.versions()) == 3
    store.undo("first")
    without_first = {(1, jan, 1, 5), (2, jan, 2, None), (4, jan, None, 6)}
    assert content() == without_first and store.runs()[4] == {"undone": "first"}
    store.undo("first")
    assert content() == without_first and len(store.versions()) == 4
    store.undo("second")
    assert {row[:3] for row in content()} == {(1, jan, 1), (2, jan, 2)}
    store.merge(rows("a long", (1, jan, 7)), run="first")  # a run may be repeated after it was undone
    assert (1, jan, 7) in {row[:3] for row in content()}
    store.undo("first")
    assert (1, jan, 1) in {row[:3] for row in content()}
    store.merge(rows("a long", (1, jan, 8)), run="fourth")
    store.merge(rows("a long", (2, jan, 8)))
    with pytest.raises(UndoError, match="without a record"):
        store.undo("fourth")
