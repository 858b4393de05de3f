"""Feature store merge and delete, catalog tables and the file sinks' save modes."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType

from lakeshelf.config import Entity, Settings
from lakeshelf.operators.store import DuplicateKeyError, FeatureStore
from lakeshelf.sinks import files as sinks
from lakeshelf.sinks.files import write_csv
from lakeshelf.sources.files import DeltaUnavailableError, read_csv, read_delta, read_json, read_parquet
from lakeshelf.sources.tables import CatalogTables, ConstraintError, SchemaMismatchError, TableSchema, read_table

ENTITY = Entity("customer", "id")
T = datetime(2022, 1, 1)


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_merge_then_delete(spark, work_dir):
    store = FeatureStore(spark, f"{work_dir}/store", ENTITY)
    store.create(_rows(spark, [("a", T, 1, 10), ("b", T, 2, 20), ("b", datetime(2021, 6, 1), 5, 50)],
                       "id string, timestamp timestamp_ntz, f1 long, f2 long"))
    incoming = _rows(spark, [("a", T, None, 100), ("c", T, 30, 300)], "id string, timestamp timestamp_ntz, f2 long, f3 long")
    store.merge(incoming)
    merged = sorted(map(tuple, store.read().collect()), key=lambda r: (r[0], r[1]))
    assert merged == [("a", T, 1, None, 100), ("b", datetime(2021, 6, 1), 5, 50, None), ("b", T, 2, 20, None),
                      ("c", T, None, 30, 300)]
    store.merge(incoming)
    assert sorted(map(tuple, store.read().collect()), key=lambda r: (r[0], r[1])) == merged
    store.drop_features(["f2"])
    assert sorted(map(tuple, store.read().collect()), key=lambda r: (r[0], r[1])) == [
        ("a", T, 1, 100), ("b", datetime(2021, 6, 1), 5, None), ("b", T, 2, None), ("c", T, None, 300)]
    with pytest.raises(ValueError):
        store.drop_features([])
    with pytest.raises(ValueError):
        store.drop_features(["id"])


def test_merge_refuses_repeated_or_null_keys(spark, work_dir):
    store = FeatureStore(spark, f"{work_dir}/store", ENTITY)
    store.create(_rows(spark, [("a", T, 1)], "id string, timestamp timestamp_ntz, f1 long"))
    with pytest.raises(DuplicateKeyError):
        store.merge(_rows(spark, [("a", T, 1), ("a", T, 2)], "id string, timestamp timestamp_ntz, f1 long"))
    with pytest.raises(DuplicateKeyError):
        store.merge(_rows(spark, [(None, T, 1)], "id string, timestamp timestamp_ntz, f1 long"))
    assert [tuple(r) for r in store.read().collect()] == [("a", T, 1)]


def _kv_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    return TableSchema(StructType([StructField("k", LongType(), False), StructField("v", StringType(), True)]), ("k",))


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, work_dir):
    settings = Settings(base_path=work_dir)
    tables = CatalogTables(spark, settings)
    schema = _kv_schema()
    tables.upsert(_rows(spark, [(1, "x"), (2, "y")], "k long, v string"), "db.t", schema)
    incoming = _rows(spark, [(2, "z"), (3, "w")], "k long, v string")
    tables.upsert(incoming, "db.t", schema)
    tables.upsert(incoming, "db.t", schema)
    assert sorted(map(tuple, tables.read("db.t").collect())) == [(1, "x"), (2, "z"), (3, "w")]
    with pytest.raises(ConstraintError):
        tables.upsert(_rows(spark, [(4, "a"), (4, "b")], "k long, v string"), "db.t", schema)
    with pytest.raises(ConstraintError):
        tables.upsert(_rows(spark, [(None, "a")], "k long, v string"), "db.t", schema)
    with pytest.raises(SchemaMismatchError):
        tables.append(_rows(spark, [(5, 1)], "k long, v long"), "db.t", schema)
    assert sorted(map(tuple, tables.read("db.t").collect())) == [(1, "x"), (2, "z"), (3, "w")]


def test_table_is_found_again_from_its_path(spark, work_dir):
    settings = Settings(base_path=work_dir)
    CatalogTables(spark, settings).overwrite(_rows(spark, [(1, "x")], "k long, v string"), "db.t", _kv_schema())
    spark.sql(f"DROP TABLE IF EXISTS {settings.table_name('db.t')}")
    assert [tuple(r) for r in read_table(spark, settings, "db.t").collect()] == [(1, "x")]
    assert settings.table_name("db.t") == "dev_db.t"


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_save_modes_in_sequence(spark, work_dir, fmt):
    schema = "k long, s string, t timestamp_ntz"
    write = {"csv": sinks.write_csv, "json": sinks.write_json, "parquet": sinks.write_parquet}[fmt]
    read = {"csv": read_csv, "json": read_json, "parquet": read_parquet}[fmt]
    from pyspark.sql.types import _parse_datatype_string
    struct = _parse_datatype_string(schema)
    path = f"{work_dir}/{fmt}"
    # Made-up text with quotes, separators, line breaks, spaces and Unicode.
    tricky = [(1, ' a "quoted", value\nnext line ', datetime(2021, 1, 1, 0, 0, 0, 123456)), (2, "", None),
              (3, None, datetime(2021, 5, 5)), (4, "Příliš žluťoučký kůň", datetime(2021, 2, 2))]

    def rows(n):
        return _rows(spark, [(i + 1,) + tricky[i % 4][1:] for i in range(n)], schema)

    write(rows(2), path, "errorifexists")
    assert read(spark, path, struct).count() == 2
    write(rows(3), path, "append")
    assert read(spark, path, struct).count() == 5
    write(rows(7), path, "ignore")
    assert read(spark, path, struct).count() == 5
    write(rows(4), path, "overwrite")
    back = sorted(map(tuple, read(spark, path, struct).collect()))
    assert back == sorted(map(tuple, rows(4).collect()))
    with pytest.raises(AnalysisException):
        write(rows(1), path, "errorifexists")


def test_delta_without_connector_fails_clearly(spark, work_dir):
    with pytest.raises(DeltaUnavailableError):
        read_delta(spark, f"{work_dir}/delta")
    with pytest.raises(DeltaUnavailableError):
        sinks.delta_append(_rows(spark, [(1,)], "k long"), f"{work_dir}/delta")
    from lakeshelf.session import path_exists
    assert not path_exists(spark, f"{work_dir}/delta")


def test_backfill_rerun_replaces_only_its_month(spark, work_dir):
    from decimal import Decimal

    from lakeshelf.config import ACCOUNT
    from lakeshelf.plans.history import backfill
    tx_schema = "txn_id long, account_id long, txn_time timestamp_ntz, amount decimal(18,2)"
    rows = [(1, 1, datetime(2021, 1, 20), Decimal(5)), (2, 1, datetime(2021, 2, 20), Decimal(7)),
            (3, 2, datetime(2021, 2, 25), None), (4, None, datetime(2021, 2, 25), Decimal(1))]
    store = FeatureStore(spark, f"{work_dir}/history", ACCOUNT)
    months = [datetime(2021, 2, 1), datetime(2021, 3, 1)]
    backfill(spark, spark.createDataFrame(rows, tx_schema), store, months)
    before = sorted(map(tuple, store.read().collect()))
    assert before == [(1, datetime(2021, 2, 1), 1, Decimal(5)), (1, datetime(2021, 3, 1), 1, Decimal(7)),
                      (2, datetime(2021, 3, 1), 1, Decimal(0))]
    # Late rows arrive; only March is rerun, so February keeps its stored values.
    late = rows + [(5, 1, datetime(2021, 2, 27), Decimal(3)), (6, 3, datetime(2021, 1, 25), Decimal(4))]
    backfill(spark, spark.createDataFrame(late, tx_schema), store, [datetime(2021, 3, 1)])
    after = sorted(map(tuple, store.read().collect()))
    assert after == [(1, datetime(2021, 2, 1), 1, Decimal(5)), (1, datetime(2021, 3, 1), 2, Decimal(10)),
                     (2, datetime(2021, 3, 1), 1, Decimal(0))]
    # Accounts without transactions in a rerun month lose their row, also when none is left.
    backfill(spark, spark.createDataFrame(late[:1], tx_schema), store, [datetime(2021, 3, 1)])
    assert [tuple(r) for r in store.read().collect()] == [(1, datetime(2021, 2, 1), 1, Decimal(5))]


def test_day_partitioned_store_reads_one_snapshot(spark, work_dir):
    store = FeatureStore(spark, f"{work_dir}/daily", ENTITY, granularity="day")
    store.create(_rows(spark, [("a", T, 1), ("a", datetime(2021, 12, 31), 2), ("b", T, 3)],
                       "id string, timestamp timestamp_ntz, f long"))
    assert sorted(map(tuple, store.read_at(T).collect())) == [("a", T, 1), ("b", T, 3)]
    from lakeshelf.session import list_children
    assert list_children(spark, f"{work_dir}/daily/data")[:2] == ["snapshot_part=2021-12-31", "snapshot_part=2022-01-01"]


def test_partitioned_table_append_upsert_and_rediscovery(spark, work_dir):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    settings = Settings(base_path=work_dir)
    schema = TableSchema(StructType([StructField("k", LongType(), False), StructField("v", StringType()),
                                     StructField("p", StringType())]), ("k",), ("p",))
    tables = CatalogTables(spark, settings)
    frame = "k long, v string, p string"
    tables.overwrite(_rows(spark, [(1, "a", "x"), (2, "b", "y")], frame), "db.pt", schema)
    tables.append(_rows(spark, [(3, "c", "z")], frame), "db.pt", schema)
    tables.upsert(_rows(spark, [(1, "A", "x"), (4, "d", "y")], frame), "db.pt", schema)
    expected = [(1, "A", "x"), (2, "b", "y"), (3, "c", "z"), (4, "d", "y")]
    assert sorted(map(tuple, read_table(spark, settings, "db.pt").collect())) == expected
    spark.sql(f"DROP TABLE IF EXISTS {settings.table_name('db.pt')}")
    assert sorted(map(tuple, read_table(spark, settings, "db.pt").collect())) == expected


def test_csv_files_stay_small_enough_for_one_task(spark, work_dir):
    write_csv(spark.range(0, 600_000, 1, 1), work_dir, "errorifexists")
    read = read_csv(spark, work_dir, StructType([StructField("id", LongType())]))
    assert len(read.inputFiles()) == 3 and read.distinct().count() == 600_000
