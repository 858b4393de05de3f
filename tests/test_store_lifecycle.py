"""Older store versions, erasure, tables at paths only, and exports of every configuration."""

import json
from datetime import datetime as d

import pytest

from lakeshelf.config import ACCOUNT, MERCHANT, Settings
from lakeshelf.operators.catalog import metadata_for_export
from lakeshelf.operators.store import FeatureStore
from lakeshelf.plans.erasure import closed_before, erase
from lakeshelf.plans.exports import ExportConfigError, export_stored, parse_export_config, run_all_exports
from lakeshelf.plans.retention import expired_items, report_expired
from lakeshelf.plans.targets import (
    fill_target_enum, init_targets_enum_table, init_targets_table, load_targets, target_summary,
)
from lakeshelf.session import list_children
from lakeshelf.sources.tables import CatalogTables

ROWS = "account_id long, timestamp timestamp_ntz, n long"


def files_under(spark, path):
    fs = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    found, entries = set(), fs.listFiles(spark._jvm.org.apache.hadoop.fs.Path(path), True)
    while entries.hasNext():
        entry = entries.next()
        found.add((entry.getPath().toString(), entry.getLen(), entry.getModificationTime()))
    return found


def test_expired_items_and_older_versions(spark, work_dir):
    store = FeatureStore(spark, f"{work_dir}/store", ACCOUNT)
    writes = [[(1, d(2021, 1, 1), 1), (2, d(2021, 1, 31), 2)], [(1, d(2021, 2, 1), 3)], [(1, d(2021, 1, 1), 9)], [(3, d(2021, 3, 5), 4)]]
    for rows in writes:
        store.merge(spark.createDataFrame(rows, ROWS))
    before = files_under(spark, store.path)
    found = report_expired(store, "2021-03-01", f"{work_dir}/report").collect()
    assert set(map(tuple, found)) == {
        ("month", "2021-01", 2, 2, d(2021, 1, 31)), ("month", "2021-02", 1, 1, d(2021, 2, 1)),
        ("version", "1", 2, 2, d(2021, 1, 31)), ("version", "2", 3, 2, d(2021, 2, 1)), ("version", "3", 3, 2, d(2021, 2, 1))}
    assert files_under(spark, store.path) == before
    assert store.versions() == [1, 2, 3, 4]
    assert [sorted(r.n for r in store.read(version).collect()) for version in store.versions()] == [[1, 2], [1, 2, 3], [2, 3, 9], [2, 3, 4, 9]]
    with pytest.raises(FileNotFoundError, match="version 9"):
        store.read(9)
    assert {r.name for r in expired_items(store, "2021-02-28 23:59:59").collect()} == {"2021-01", "1", "2", "3"}
    assert expired_items(FeatureStore(spark, f"{work_dir}/none", ACCOUNT), "2021-03-01").count() == 0


def test_erased_accounts_leave_both_stores(spark, work_dir, monkeypatch):
    old, new, stopped = (Settings(base_path=f"{work_dir}/{name}", feature_db=f"f_{name}", target_db=f"t_{name}") for name in ("old", "new", "stopped"))
    store = FeatureStore(spark, old.table_path(old.feature_table(ACCOUNT)), ACCOUNT)
    store.create(spark.createDataFrame([(1, d(2021, 1, 1), 1), (2, d(2021, 1, 1), None), (77001, d(2022, 1, 1), 3), (77001, d(2020, 1, 1), 3)], ROWS))
    enum = spark.createDataFrame([("churn", None)], "target_id string, description string")
    events = spark.createDataFrame([(77001, d(2021, 5, 1), "churn"), (2, d(2021, 5, 1), "churn")], "account_id long, event_time timestamp_ntz, target_id string")
    load_targets(spark, old, events, enum)
    accounts = spark.createDataFrame([(77001, d(2021, 6, 30)), (2, d(2021, 7, 1)), (1, None)], "account_id long, closed_at timestamp_ntz")
    ids = closed_before(accounts, "2021-07-01")

    with monkeypatch.context() as broken:
        broken.setattr(CatalogTables, "overwrite", lambda *args, **kwargs: (_ for _ in ()).throw(OSError("disk")))
        with pytest.raises(OSError):
            erase(spark, ids, old, stopped)
    assert store.read().count() == 4 and CatalogTables(spark, old).read(old.target_table(ACCOUNT)).count() == 2

    done = erase(spark, ids, old, new)
    assert (done.feature_rows, done.target_rows, done.outdated[0]) == (2, 1, store.path)
    kept = FeatureStore(spark, new.table_path(new.feature_table(ACCOUNT)), ACCOUNT)
    assert sorted(map(tuple, kept.read().collect())) == [(1, d(2021, 1, 1), 1), (2, d(2021, 1, 1), None)]
    files = [path for path, _, _ in files_under(spark, f"{work_dir}/new") if path.endswith(".parquet")]
    assert files and all(spark.read.parquet(path).where("account_id = 77001").isEmpty() for path in files)
    with pytest.raises(FileExistsError):
        erase(spark, ids, old, new)
    again = Settings(base_path=f"{work_dir}/again", feature_db="f_again", target_db="t_again")
    assert erase(spark, ids, new, again).feature_rows == 0


@pytest.mark.parametrize("registered", [True, False])
def test_target_store_in_the_catalog_or_at_paths(spark, work_dir, registered):
    settings = Settings(base_path=work_dir, target_db=f"targets_{registered}".lower(), register_tables=registered)
    init_targets_table(spark, settings)
    init_targets_enum_table(spark, settings)
    fill_target_enum(spark, settings, spark.createDataFrame([("churn", "left"), ("upsell", None)], "target_id string, description string"))
    tables = CatalogTables(spark, settings)
    events = spark.createDataFrame([(1, d(2021, 5, 1), "churn"), (1, d(2021, 5, 1), "churn"), (1, d(2021, 6, 1), "churn"), (2, None, "churn"),
                                    (2, d(2021, 5, 1), "Churn")], "account_id long, event_time timestamp_ntz, target_id string")
    load_targets(spark, settings, events, tables.read(settings.target_enum_table()))
    expected = {("churn", "left", 2, 1, d(2021, 5, 1), d(2021, 6, 1)), ("upsell", None, 0, 0, None, None)}
    assert set(map(tuple, target_summary(spark, settings).collect())) == expected
    for setup in (init_targets_table, init_targets_enum_table):
        with pytest.raises(FileExistsError):
            setup(spark, settings)
    assert set(map(tuple, target_summary(spark, settings).collect())) == expected
    assert spark.catalog.databaseExists(settings.database_name(settings.target_enum_table()))
    assert [spark.catalog.tableExists(settings.table_name(name)) for name in (settings.target_enum_table(), settings.target_table(ACCOUNT))] == [registered] * 2


def config(**changes):
    return json.dumps({"entity": "account", "columns": ["n"], "renames": {}, "filter": None, "sink": {"format": "parquet", "mode": "overwrite"}} | changes)


def test_every_configured_export_runs_or_fails_alone(spark, work_dir):
    settings = Settings(base_path=work_dir)
    store = FeatureStore(spark, settings.table_path(settings.feature_table(ACCOUNT)), ACCOUNT)
    store.create(spark.createDataFrame([(1, d(2021, 1, 1), 5), (1, d(2021, 2, 1), 7), (2, d(2021, 1, 1), None), (3, d(2021, 1, 1), 6)], ROWS))
    lacking = json.loads(config())
    del lacking["renames"]
    configs = {
        "all": config(renames={"n": "count"}), "some": config(filter={"column": "n", "op": ">=", "value": 7}, sink={"format": "csv", "mode": "append"}),
        "none": config(filter={"column": "n", "op": "in", "value": [5]}), "cut": config()[:20], "list": "[1]", "lacking": json.dumps(lacking),
        "column": config(columns=["m"]), "filter": config(filter={"column": "m", "op": "in", "value": [5]}), "entity": config(entity="card"),
        "unstored": config(entity="merchant")}
    report = run_all_exports(spark, settings, spark.createDataFrame(list(configs.items()), "config_id string, config_json string"), f"{work_dir}/out")
    found = {row.config_id: (row.status, row.row_count, row.written_columns) for row in report.collect()}
    good = {"all": ("written", 3, ["account_id", "count"]), "some": ("written", 1, ["account_id", "n"]), "none": ("written", 0, ["account_id", "n"])}
    assert found == {name: good.get(name, ("failed", 0, None)) for name in configs}
    assert sorted(list_children(spark, f"{work_dir}/out")) == ["all", "none", "some"]
    assert {tuple(r) for r in spark.read.parquet(f"{work_dir}/out/all").collect()} == {(1, 7), (2, None), (3, 6)}


def test_an_export_reads_the_store_of_its_entity(spark, work_dir):
    settings = Settings(base_path=work_dir)
    merchants = FeatureStore(spark, settings.table_path(settings.feature_table(MERCHANT)), MERCHANT)
    merchants.create(spark.createDataFrame([(5, d(2021, 1, 1), 1), (5, d(2021, 3, 1), 2), (6, d(2021, 1, 1), 3)], "merchant_id long, timestamp timestamp_ntz, n long"))
    export_stored(spark, settings, parse_export_config("m", config(entity="merchant")), f"{work_dir}/m")
    assert {tuple(r) for r in spark.read.parquet(f"{work_dir}/m").select("merchant_id", "n").collect()} == {(5, 2), (6, 3)}
    with pytest.raises(ExportConfigError, match="unknown entity 'card'"):
        export_stored(spark, settings, parse_export_config("c", config(entity="card")), f"{work_dir}/c")


def test_metadata_names_are_a_setting(spark):
    catalog = spark.createDataFrame([("account", "n_14d", "n_{time_window}", "Count", "a", "14d", ["x"])],
                                    "entity string, feature string, feature_template string, description string, category string, time_window string, tags array<string>")
    mapping = spark.createDataFrame([("a", "b", None)], "category string, export_category string, subcategory string")
    row = metadata_for_export(catalog, mapping, {"feature": "key"}).first().asDict()
    assert (row["key"], row["description"], row["category"]) == ("n_14d", "Count", "b")
    with pytest.raises(ValueError, match="unknown catalog fields"):
        metadata_for_export(catalog, mapping, {"featur": "key"})
