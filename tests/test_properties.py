"""Properties on small random inputs: equal snapshots agree, counts grow with the window, merges repeat."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshelf.config import Entity
from lakeshelf.operators.prefix import windowed_sums_at
from lakeshelf.operators.store import FeatureStore
from lakeshelf.operators.timestamps import with_timestamps
from lakeshelf.operators.windowed import count_rows, make_windowed, sum_of

ENTITY = Entity("customer", "id")
T = datetime(2022, 1, 1)
SCHEMA = "id string, txn_time timestamp_ntz, amount decimal(18,2)"
WINDOWS = ("7d", "14d", "30d")
AGGS = (count_rows("n_{time_window}"), sum_of("s_{time_window}", "amount"))

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(min_value=-40 * 24, max_value=3 * 24).map(lambda h: T + timedelta(hours=h))),
        st.one_of(st.none(), st.integers(min_value=-500, max_value=500).map(lambda c: Decimal(c) / 10)),
    ),
    min_size=0, max_size=25,
)
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(rows)
def test_target_times_all_at_t_equal_one_snapshot(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    single = make_windowed(with_timestamps(df, ENTITY, "txn_time", T), ENTITY, "txn_time", WINDOWS,
                           snapshot=T).time_windowed(*AGGS)
    snaps = spark.createDataFrame([(k, T) for k in ("a", "b", "c", "d")], "id string, timestamp timestamp_ntz")
    at_targets = windowed_sums_at(df, snaps, ENTITY, "txn_time", WINDOWS, AGGS)
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, at_targets.collect()))


@FAST
@given(rows)
def test_counts_never_fall_as_the_window_grows(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    out = make_windowed(with_timestamps(df, ENTITY, "txn_time", T), ENTITY, "txn_time", WINDOWS,
                        snapshot=T).time_windowed(count_rows("n_{time_window}"))
    for r in out.collect():
        assert r.n_7d <= r.n_14d <= r.n_30d and r.n_30d > 0


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 3), st.one_of(st.none(), st.integers(0, 9))),
                unique_by=lambda r: (r[0], r[1]), max_size=8))
def test_merging_twice_equals_merging_once(spark, updates):
    from lakeshelf.session import new_work_dir
    store = FeatureStore(spark, new_work_dir(spark, "prop-merge"), ENTITY)
    store.create(spark.createDataFrame([("a", T, 1), ("b", T - timedelta(days=40), 2)],
                                       "id string, timestamp timestamp_ntz, f long"))
    incoming = spark.createDataFrame([(k, T - timedelta(days=31 * m), v) for k, m, v in updates],
                                     "id string, timestamp timestamp_ntz, g long")
    store.merge(incoming)
    once = sorted(map(tuple, store.read().collect()), key=str)
    store.merge(incoming)
    assert sorted(map(tuple, store.read().collect()), key=str) == once
    assert len(once) == len({("a", T), ("b", T - timedelta(days=40))} | {(k, T - timedelta(days=31 * m))
                                                                          for k, m, _ in updates})
