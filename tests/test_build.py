"""Staged builds: restart, checkpoints and registration give the same store as one run."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from lakeshelf.config import ACCOUNT
from lakeshelf.operators.store import FeatureStore

T = datetime(2022, 1, 1)
TX = ("txn_id long, account_id long, txn_time timestamp_ntz, amount decimal(18,2), channel string, "
      "status string, merchant_id long, country string")


def _tx(spark):
    d = datetime
    rows = [
        (1, 1, d(2021, 12, 20), Decimal(10), "pos", "approved", 5, "CZ"),
        (2, 1, d(2021, 12, 21), Decimal(20), "atm", "declined", 5, "CZ"),
        (3, 2, d(2021, 11, 1), Decimal(30), None, "approved", 6, None),
        (4, 3, d(2021, 12, 1), None, "ecom", "declined", None, "DE"),
        (5, None, d(2021, 12, 1), Decimal(1), "pos", "approved", 1, "CZ"),
        (6, 1, d(2022, 1, 2), Decimal(99), "pos", "declined", 5, "CZ"),
    ]
    return spark.createDataFrame(rows, TX)


def _store(spark, path):
    store = FeatureStore(spark, path, ACCOUNT)
    store.create(spark.createDataFrame([(1, T, 100, None), (9, T, 5, "x")],
                                       "account_id long, timestamp timestamp_ntz, txn_count_90d long, note string"))
    return store


def _rows(store):
    return sorted(map(tuple, store.read().collect()), key=lambda r: r[0])


def test_a_write_stopped_before_the_switch_changes_nothing(spark, work_dir, monkeypatch):
    store = _store(spark, f"{work_dir}/stopped")
    before = _rows(store)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    update = spark.createDataFrame([(1, T, 7), (5, datetime(2022, 2, 1), 8)], "account_id long, timestamp timestamp_ntz, txn_count_90d long")
    with monkeypatch.context() as patched:
        patched.setattr(FeatureStore, "_switch", stop)
        with pytest.raises(RuntimeError):
            store.merge(update)
    assert _rows(store) == before
    reopened = FeatureStore(spark, store.path, ACCOUNT, granularity="day")
    reopened.merge(update)
    assert reopened.granularity == "month" and sorted((r[0], r[2]) for r in _rows(reopened)) == [(1, 7), (5, 8), (9, 5)]
