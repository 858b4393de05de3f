"""Window edges, fills and the two-level distinct count on small hand-built rows."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lakeshelf.config import Entity, parse_duration, time_windows
from lakeshelf.operators.fill import fillna_with, parse_fill
from lakeshelf.operators.timestamps import with_timestamps
from lakeshelf.operators.windowed import (
    count_rows, distinct_count_of, latest_of, make_windowed, set_of, sum_of,
)

ENTITY = Entity("customer", "id")
T = datetime(2022, 1, 1)
SCHEMA = "id string, txn_time timestamp_ntz, amount decimal(18,2), merchant bigint, channel string"


def _rows():
    d = datetime
    return [
        ("a", d(2022, 1, 1), Decimal(1000), 1, "pos"),           # exactly at the snapshot: out
        ("a", d(2021, 12, 31, 23, 59, 59), Decimal(10), 1, "pos"),
        ("a", d(2021, 12, 18), Decimal(20), 2, "atm"),           # on the 14d bound: in
        ("a", d(2021, 12, 17, 23, 59, 59), Decimal(40), 2, None),
        ("a", d(2021, 10, 3), Decimal(80), 3, "ecom"),           # on the 90d bound: in
        ("a", d(2021, 10, 2, 23, 59, 59), Decimal(160), 4, "pos"),  # just outside 90d
        ("b", d(2021, 11, 15, 12), Decimal(5), None, None),
        ("c", d(2021, 12, 30), None, 5, "pos"),                  # null measure
        ("d", d(2022, 2, 1), Decimal(7), 6, "pos"),              # future only
        ("e", None, Decimal(9), 7, "pos"),                       # null time
        (None, d(2021, 12, 30), Decimal(3), 8, "pos"),           # null id
    ]


@pytest.fixture()
def frame(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    return make_windowed(with_timestamps(df, ENTITY, "txn_time", T), ENTITY, "txn_time",
                         ("14d", "30d", "90d"), snapshot=T)


def test_window_edges_and_fills(frame):
    out = frame.time_windowed(count_rows("count_{time_window}"), sum_of("sum_{time_window}", "amount"))
    filled = fillna_with(out, {f"sum_{w}": "0" for w in ("14d", "30d", "90d")})
    got = {r.id: tuple(r)[2:] for r in filled.collect()}
    assert got == {
        "a": (2, 3, 4, Decimal(30), Decimal(70), Decimal(150)),
        "b": (0, 0, 1, Decimal(0), Decimal(0), Decimal(5)),
        "c": (1, 1, 1, Decimal(0), Decimal(0), Decimal(0)),
    }
    assert {r.timestamp for r in filled.collect()} == {T}


def test_sums_stay_null_without_fill(frame):
    out = {r.id: r for r in frame.time_windowed(sum_of("s_{time_window}", "amount")).collect()}
    assert out["c"].s_90d is None and out["b"].s_14d is None


def test_two_level_distinct_matches_single_level(frame):
    two = frame.time_windowed(
        count_rows("n_{time_window}"), distinct_count_of("m_{time_window}", "merchant"),
        sum_of("s_{time_window}", "amount"), latest_of("last", "channel", ("txn_time",), windows=("90d",)))
    one = {}
    for w in ("14d", "30d", "90d"):
        single = frame.time_windowed(distinct_count_of(f"m_{w}", "merchant", windows=(w,)))
        for r in single.collect():
            one.setdefault(r.id, {})[w] = r[f"m_{w}"]
    got = {r.id: r for r in two.collect()}
    assert set(got) == {"a", "b", "c"}
    for key, per_window in one.items():
        assert [got[key][f"m_{w}"] for w in ("14d", "30d", "90d")] == [per_window[w] for w in ("14d", "30d", "90d")]
    assert got["a"].m_90d == 3 and got["b"].m_90d == 0
    assert got["a"].last == "pos" and got["a"].n_90d == 4


def test_sets_are_sorted_and_nested(frame):
    out = {r.id: r for r in frame.time_windowed(set_of("ch_{time_window}", "channel")).collect()}
    assert out["a"].ch_14d == ["atm", "pos"] and out["a"].ch_90d == ["atm", "ecom", "pos"]
    assert out["b"].ch_90d == []
    for r in out.values():
        assert set(r.ch_14d) <= set(r.ch_30d) <= set(r.ch_90d)


def test_latest_can_keep_a_null_value(spark):
    df = spark.createDataFrame([("a", datetime(2021, 12, 1), "CZ"), ("a", datetime(2021, 12, 2), None)],
                               "id string, txn_time timestamp_ntz, country string")
    frame = make_windowed(df, ENTITY, "txn_time", ("90d",), snapshot=T)
    skip = frame.time_windowed(latest_of("c", "country", ("txn_time",))).first().c
    keep = frame.time_windowed(latest_of("c", "country", ("txn_time",), skip_nulls=False)).first().c
    assert skip == "CZ" and keep is None


def test_future_rows_never_change_features(spark):
    base = [r for r in _rows() if r[1] is None or r[1] < T]
    with_future = base + [("a", T + timedelta(days=1), Decimal(99), 9, "ecom"), ("a", T, Decimal(1), 9, "pos")]

    def features(rows):
        df = spark.createDataFrame(rows, SCHEMA)
        frame = make_windowed(with_timestamps(df, ENTITY, "txn_time", T), ENTITY, "txn_time", ("14d", "90d"), snapshot=T)
        return sorted(map(tuple, frame.time_windowed(count_rows("n_{time_window}"),
                                                     sum_of("s_{time_window}", "amount")).collect()))

    assert features(base) == features(with_future)


def test_durations_and_windows():
    assert parse_duration("-5d") == -timedelta(days=5)
    assert parse_duration("12h") == timedelta(hours=12)
    assert [w.label for w in time_windows(["90d", "14d", "3w"])] == ["14d", "3w", "90d"]
    with pytest.raises(ValueError):
        parse_duration("5 days")
    with pytest.raises(ValueError):
        time_windows(["14d", "2w"])
    with pytest.raises(ValueError):
        time_windows(["-3d"])[0].length


def test_fill_values_are_checked():
    from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType
    assert parse_fill("0", LongType()) == 0
    assert parse_fill("[]", ArrayType(StringType())) == []
    with pytest.raises(ValueError):
        parse_fill("abc", LongType())
    with pytest.raises(ValueError):
        parse_fill("0.001", DecimalType(18, 2))
    with pytest.raises(ValueError):
        parse_fill("1e30", DecimalType(18, 2))


def test_fill_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, None)], "id long, x long")
    with pytest.raises(ValueError):
        fillna_with(df, {"y": "0"})
    assert fillna_with(df, {"x": "7"}).first().x == 7
