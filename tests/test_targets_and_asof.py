"""Target snapshots, the bucketed range join and as-of lookups against brute force."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeshelf.config import Entity
from lakeshelf.operators import timestamps
from lakeshelf.operators.fill import fillna_with
from lakeshelf.operators.store_reads import asof_rows, latest_rows
from lakeshelf.operators.timestamps import (
    day_starts, expand_to_snapshots, month_starts, target_snapshots, with_target_timestamps,
)
from lakeshelf.operators.windowed import count_rows, make_windowed, sum_of

ENTITY = Entity("customer", "id")
TX_SCHEMA = "id string, txn_time timestamp_ntz, amount decimal(18,2)"
d = datetime


def _transactions(spark):
    rows = [
        ("a", d(2022, 1, 1), Decimal(1000)), ("a", d(2021, 12, 31, 23, 59, 59), Decimal(10)),
        ("a", d(2021, 12, 18), Decimal(20)), ("a", d(2021, 12, 17, 23, 59, 59), Decimal(40)),
        ("a", d(2021, 10, 3), Decimal(80)), ("a", d(2021, 10, 2, 23, 59, 59), Decimal(160)),
        ("b", d(2021, 11, 15, 12), Decimal(5)), ("c", d(2021, 12, 30), None), ("d", d(2022, 2, 1), Decimal(7)),
        ("e", None, Decimal(9)), (None, d(2021, 12, 30), Decimal(3)),
    ]
    return spark.createDataFrame(rows, TX_SCHEMA)


def _targets(spark):
    rows = [
        ("a", d(2021, 12, 23), "churn"), ("a", d(2021, 12, 23), "churn"),   # duplicate must not double
        ("a", d(2021, 12, 23), "upsell"), ("b", d(2022, 1, 1, 10), "churn"),  # last day of the range: in
        ("c", d(2022, 1, 2), "churn"),                                        # after the range: out
        ("z", d(2021, 6, 1), "churn"), ("a", d(2021, 12, 24), " churn"), ("a", None, "churn"),
    ]
    return spark.createDataFrame(rows, "id string, event_time timestamp_ntz, target_id string")


def test_target_features_follow_their_own_snapshots(spark):
    snaps = target_snapshots(_targets(spark), ENTITY, "churn", "2000-01-01", "2022-01-01", "-5d")
    assert sorted(map(tuple, snaps.collect())) == [
        ("a", d(2021, 12, 18)), ("b", d(2021, 12, 27, 10)), ("z", d(2021, 5, 27))]
    paired = with_target_timestamps(_transactions(spark), snaps, ENTITY, "txn_time", "90d")
    frame = make_windowed(paired, ENTITY, "txn_time", ("14d", "30d", "90d"))
    out = fillna_with(frame.time_windowed(count_rows("count_{time_window}"), sum_of("sum_{time_window}", "amount")),
                      {f"sum_{w}": "0" for w in ("14d", "30d", "90d")})
    got = sorted(map(tuple, out.collect()))
    assert got == [
        ("a", d(2021, 12, 18), 1, 1, 3, Decimal(40), Decimal(40), Decimal(280)),
        ("b", d(2021, 12, 27, 10), 0, 0, 1, Decimal(0), Decimal(0), Decimal(5)),
    ]


@pytest.mark.parametrize("task_pairs", [timestamps.TASK_PAIRS, 3])  # as planned by Spark, and dealt out by pairs
def test_range_join_matches_brute_force(spark, monkeypatch, task_pairs):
    monkeypatch.setattr(timestamps, "TASK_PAIRS", task_pairs)
    rng = random.Random(7)
    start = d(2021, 1, 1)
    tx = [(f"k{rng.randint(0, 4)}", start + timedelta(minutes=rng.randint(0, 400 * 1440)), Decimal(rng.randint(1, 9)))
          for _ in range(400)]
    tx.append(("k0", None, Decimal(1)))
    snaps = sorted({(f"k{rng.randint(0, 5)}", start + timedelta(minutes=rng.randint(0, 420 * 1440))) for _ in range(40)})
    got = with_target_timestamps(spark.createDataFrame(tx, TX_SCHEMA),
                                 spark.createDataFrame(snaps, "id string, timestamp timestamp_ntz"),
                                 ENTITY, "txn_time", "30d")
    expected = sorted((k, t, a, ts) for (k, t, a) in tx for (sk, ts) in snaps
                      if k == sk and t is not None and ts - timedelta(days=30) <= t < ts)
    assert sorted(map(tuple, got.collect())) == expected


def test_pairs_of_one_busy_day_are_formed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(timestamps, "TASK_PAIRS", 500)
    tx = [("k", d(2021, 5, 1) + timedelta(seconds=i), Decimal(i)) for i in range(200)]
    snaps = [("k", d(2021, 5, 2) + timedelta(seconds=i)) for i in range(50)]
    paired = with_target_timestamps(spark.createDataFrame(tx, TX_SCHEMA),
                                    spark.createDataFrame(snaps, "id string, timestamp timestamp_ntz"), ENTITY, "txn_time", "30d")
    counts = [row[1] for row in paired.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 200 * 50 and max(counts) < 5000


def test_expand_to_snapshots_matches_brute_force(spark):
    rng = random.Random(3)
    tx = [(f"k{rng.randint(0, 3)}", d(2021, 11, 1) + timedelta(minutes=rng.randint(0, 70 * 1440)), Decimal(1))
          for _ in range(300)]
    moments = day_starts("2021-12-01", "2021-12-31")
    expanded = expand_to_snapshots(spark.createDataFrame(tx, TX_SCHEMA), ENTITY, "txn_time", moments, ("7d",))
    counts = expanded.groupBy("id", "timestamp").count().collect()
    expected = {}
    for k, t, _ in tx:
        for m in moments:
            if m - timedelta(days=7) <= t < m:
                expected[(k, m)] = expected.get((k, m), 0) + 1
    assert {(r.id, r.timestamp): r["count"] for r in counts} == expected
    assert month_starts("2021-02-01", "2022-02-01")[0] == d(2021, 2, 1) and len(month_starts("2021-02-01", "2022-02-01")) == 13


def test_asof_matches_brute_force_across_months(spark):
    rng = random.Random(11)
    base = d(2021, 1, 1)
    stored = {}
    for _ in range(120):
        key = (f"k{rng.randint(0, 3)}", base + timedelta(hours=rng.randint(0, 24 * 300)))
        stored[key] = rng.randint(0, 100)
    store = spark.createDataFrame([(k, t, v) for (k, t), v in stored.items()], "id string, timestamp timestamp_ntz, v long")
    queries = sorted({(f"k{rng.randint(0, 4)}", base + timedelta(hours=rng.randint(-500, 24 * 320))) for _ in range(150)})
    # Exact hits on stored times must match too.
    queries += [(k, t) for (k, t) in list(stored)[:10]]
    qdf = spark.createDataFrame(queries, "id string, timestamp timestamp_ntz")
    got = {(r.id, r.timestamp): r.v for r in asof_rows(qdf, store, ENTITY, "timestamp").collect()}
    for k, t in queries:
        earlier = [(st, v) for (sk, st), v in stored.items() if sk == k and st <= t]
        want = max(earlier)[1] if earlier else None
        assert got[(k, t)] == want, (k, t)


def test_latest_rows_take_whole_rows(spark):
    store = spark.createDataFrame(
        [("a", d(2021, 1, 1), 1, "x"), ("a", d(2021, 2, 1), None, "y"), ("b", d(2021, 1, 5), 3, None)],
        "id string, timestamp timestamp_ntz, v long, w string")
    got = sorted(map(tuple, latest_rows(store, ENTITY).collect()))
    assert got == [("a", d(2021, 2, 1), None, "y"), ("b", d(2021, 1, 5), 3, None)]
    as_of = sorted(map(tuple, latest_rows(store, ENTITY, "2021-01-10").collect()))
    assert as_of == [("a", d(2021, 1, 1), 1, "x"), ("b", d(2021, 1, 5), 3, None)]


def test_prefix_sums_match_brute_force(spark):
    from lakeshelf.operators.prefix import windowed_sums_at
    from pyspark.sql import functions as F
    rng = random.Random(5)
    start = d(2021, 1, 1)
    tx = []
    for i in range(600):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 6)}"
        # Half of the times fall exactly on an hour, so rows land on bucket and window bounds.
        minutes = rng.randint(0, 200 * 1440)
        at = start + timedelta(minutes=minutes - minutes % 60 if rng.random() < 0.5 else minutes)
        amount = None if rng.random() < 0.2 else Decimal(rng.randint(-50, 500)) / 10
        tx.append((key, at, amount, rng.choice(["declined", "approved"])))
    tx += [("hot", None, Decimal(1), "approved"), (None, start, Decimal(1), "approved")]
    snaps = {("hot", start + timedelta(hours=rng.randint(0, 210 * 24))) for _ in range(60)}
    snaps |= {(f"k{rng.randint(0, 8)}", start + timedelta(minutes=rng.randint(0, 210 * 1440))) for _ in range(40)}
    snaps |= {(k, t + timedelta(days=14)) for (k, t, _, _) in tx[:20] if k and t}
    schema = "id string, txn_time timestamp_ntz, amount decimal(18,2), status string"
    aggs = [count_rows("n_{time_window}"), sum_of("s_{time_window}", "amount"),
            count_rows("dn_{time_window}", condition=lambda: F.col("status") == "declined"),
            sum_of("ds_{time_window}", "amount", condition=lambda: F.col("status") == "declined")]
    got = windowed_sums_at(spark.createDataFrame(tx, schema),
                           spark.createDataFrame(sorted(snaps), "id string, timestamp timestamp_ntz"),
                           ENTITY, "txn_time", ("14d", "30d"), aggs)
    expected = {}
    for key, ts in snaps:
        inside = {w: [r for r in tx if r[0] == key and r[1] is not None and ts - timedelta(days=w) <= r[1] < ts]
                  for w in (14, 30)}
        if not inside[30]:
            continue

        def total(rows):
            values = [r[2] for r in rows if r[2] is not None]
            return sum(values) if values else None

        declined = {w: [r for r in inside[w] if r[3] == "declined"] for w in (14, 30)}
        expected[(key, ts)] = (len(inside[14]), len(inside[30]), total(inside[14]), total(inside[30]),
                               len(declined[14]), len(declined[30]), total(declined[14]), total(declined[30]))
    rows = {(r.id, r.timestamp): tuple(r)[2:] for r in got.collect()}
    assert rows == expected


def test_regular_grid_expansion_handles_boundaries(spark):
    moments = [d(2021, 12, 1) + timedelta(hours=12 * k) for k in range(10)]
    times = [m + timedelta(hours=h) for m in moments for h in (-36, -24, -12, 0, 1)] + [d(2021, 11, 1), d(2022, 1, 1)]
    tx = [("k", t, Decimal(1)) for t in times]
    expanded = expand_to_snapshots(spark.createDataFrame(tx, TX_SCHEMA), ENTITY, "txn_time", moments, ("36h",))
    got = sorted((r.txn_time, r.timestamp) for r in expanded.collect())
    expected = sorted((t, m) for t in times for m in moments if m - timedelta(hours=36) <= t < m)
    assert got == expected


def test_grid_expansion_falls_back_outside_utc(spark):
    moments = day_starts("2021-03-20", "2021-04-05")
    tx = [("k", d(2021, 3, 27) + timedelta(hours=h), Decimal(1)) for h in range(0, 72, 5)]
    df = spark.createDataFrame(tx, TX_SCHEMA)
    utc = sorted(map(tuple, expand_to_snapshots(df, ENTITY, "txn_time", moments, ("3d",)).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        local = sorted(map(tuple, expand_to_snapshots(df, ENTITY, "txn_time", moments, ("3d",)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
    assert all(m - timedelta(days=3) <= t < m for _, t, _, m in utc)


def test_snapshot_shift_and_kept_target_ids(spark):
    shifted = with_timestamps_shifted(spark)
    assert sorted((r.id, r.timestamp) for r in shifted.collect()) == [
        ("a", d(2021, 12, 31)), ("a", d(2021, 12, 31)), ("a", d(2021, 12, 31)), ("a", d(2021, 12, 31)),
        ("b", d(2021, 12, 31)), ("c", d(2021, 12, 31))]
    kept = target_snapshots(_targets(spark), ENTITY, ["churn", "upsell"], "2000-01-01", "2022-01-01", "-5d",
                            keep_target=True)
    assert sorted(map(tuple, kept.collect())) == [
        ("a", d(2021, 12, 18), "churn"), ("a", d(2021, 12, 18), "upsell"), ("b", d(2021, 12, 27, 10), "churn"),
        ("z", d(2021, 5, 27), "churn")]


def with_timestamps_shifted(spark):
    from lakeshelf.operators.timestamps import with_timestamps
    # A run on 2022-01-01 shifted back a day keeps only rows before 2021-12-31.
    return with_timestamps(_transactions(spark), ENTITY, "txn_time", "2022-01-01", "-1d")
