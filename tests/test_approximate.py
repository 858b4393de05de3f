"""Approximate features checked against exact brute-force values from the same rows."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

from lakeshelf.plans import account_features as af
from tests.helpers import data_dir

T = datetime(2022, 1, 1)


def _window_rows(spark, scale):
    rows = af.transactions(spark, data_dir(scale)).select("account_id", "txn_time", "merchant_id", "amount").collect()
    return [r for r in rows if r.account_id is not None and r.txn_time is not None
            and T - timedelta(days=90) <= r.txn_time < T]


def test_approx_distinct_merchants_within_tolerance(spark):
    rows = _window_rows(spark, "sf0.01")
    exact = defaultdict(lambda: defaultdict(set))
    for r in rows:
        for w in (14, 30, 90):
            exact[r.account_id][w]
            if r.txn_time >= T - timedelta(days=w) and r.merchant_id is not None:
                exact[r.account_id][w].add(r.merchant_id)
    got = {r.account_id: r for r in af.approx_distinct_merchants(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(exact)
    for account, per_window in exact.items():
        for w, merchants in per_window.items():
            estimate = got[account][f"approx_merchants_{w}d"]
            if not merchants:
                assert estimate == 0
            else:
                assert abs(estimate - len(merchants)) <= 0.15 * len(merchants)


def test_approx_median_is_an_amount_within_rank_error(spark):
    rows = [r for r in _window_rows(spark, "sf0.01") if r.amount is not None]
    amounts = defaultdict(list)
    for r in rows:
        amounts[r.account_id].append(r.amount)
    got = {r.account_id: r.median_amount_90d for r in af.approx_median_amount(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(amounts)
    for account, values in amounts.items():
        values.sort()
        n = len(values)
        target = math.ceil(n / 2)
        slack = max(1, n // 100)
        allowed = set(values[max(0, target - 1 - slack): min(n, target + slack)])
        assert got[account] in allowed, account


def test_merchant_medians_are_amounts_within_rank_error(spark):
    rows = af.transactions(spark, data_dir("sf0.01")).select("merchant_id", "txn_time", "amount").collect()
    per_window = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.merchant_id is None or r.txn_time is None or r.amount is None:
            continue
        for w in (14, 30, 90):
            if T - timedelta(days=w) <= r.txn_time < T:
                per_window[r.merchant_id][w].append(r.amount)
    got = {r.merchant_id: r for r in af.merchant_median_amounts(spark, data_dir("sf0.01")).collect()}
    assert set(got) == {m for m, ws in per_window.items() if ws[90]}
    for merchant, windows in per_window.items():
        for w in (14, 30, 90):
            values = sorted(windows[w])
            estimate = got[merchant][f"median_amount_{w}d"] if merchant in got else None
            if not values:
                assert estimate is None
                continue
            n, target, slack = len(values), math.ceil(len(values) / 2), max(1, len(values) // 100)
            assert estimate in set(values[max(0, target - 1 - slack): min(n, target + slack)])
