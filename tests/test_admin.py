"""Target tables, pipeline steps, export configurations, catalog search and delete, data quality."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeshelf.config import ACCOUNT, Settings
from lakeshelf.operators.catalog import (
    Feature, check_group_columns, feature_rows, features_to_delete, get_metadata,
)
from lakeshelf.operators.fill import fillna_with, fills_from_catalog
from lakeshelf.operators.pipeline import data_frame_loader, data_frame_saver, transformation
from lakeshelf.plans.exports import ExportConfigError, apply_export, parse_export_config
from lakeshelf.plans.targets import fill_target_enum, init_targets_enum_table, init_targets_table, load_targets
from lakeshelf.sources.tables import CatalogTables, ConstraintError, SchemaMismatchError, TableSchema, read_table

d = datetime


def test_target_tables_are_created_once(spark, work_dir):
    settings = Settings(base_path=work_dir)
    identifier = init_targets_table(spark, settings, ACCOUNT)
    with pytest.raises(FileExistsError):
        init_targets_table(spark, settings, ACCOUNT)
    init_targets_table(spark, settings, ACCOUNT, if_not_exists=True)
    assert read_table(spark, settings, identifier).count() == 0
    assert read_table(spark, settings, identifier).columns == ["account_id", "timestamp", "target_id"]


def test_enum_upsert_and_target_load(spark, work_dir):
    settings = Settings(base_path=work_dir)
    enum_id = init_targets_enum_table(spark, settings)
    enum = spark.createDataFrame([("churn", "left"), ("upsell", None)], "target_id string, description string")
    fill_target_enum(spark, settings, enum)
    fill_target_enum(spark, settings, enum)
    fill_target_enum(spark, settings, spark.createDataFrame([("upsell", "took it")], "target_id string, description string"))
    assert sorted(map(tuple, read_table(spark, settings, enum_id).collect())) == [("churn", "left"), ("upsell", "took it")]
    with pytest.raises(ConstraintError):
        fill_target_enum(spark, settings, spark.createDataFrame([(None, "x")], "target_id string, description string"))

    raw = spark.createDataFrame([
        (1, d(2021, 5, 1), "churn", "crm"), (1, d(2021, 5, 1), "churn", "crm"), (2, d(2021, 6, 1), "Churn", "crm"),
        (None, d(2021, 6, 1), "churn", "crm"), (3, None, "churn", "crm"), (4, d(2021, 7, 1), None, "app"),
    ], "account_id long, event_time timestamp_ntz, target_id string, source string")
    appended, quarantined = load_targets(spark, settings, raw, read_table(spark, settings, enum_id), ACCOUNT)
    assert (appended, quarantined) == (1, 4)
    assert load_targets(spark, settings, raw, read_table(spark, settings, enum_id), ACCOUNT) == (0, 0)
    stored = read_table(spark, settings, settings.target_table(ACCOUNT))
    assert [tuple(r) for r in stored.collect()] == [(1, d(2021, 5, 1), "churn")]


def test_pipeline_steps_chain_and_run_once(spark, work_dir):
    calls = []

    @data_frame_loader
    def numbers(session):
        calls.append("load")
        return session.range(5)

    @transformation(numbers)
    def doubled(df):
        return df.select((F.col("id") * 2).alias("id"))

    @transformation(numbers, doubled)
    def combined(a, b):
        return a.unionByName(b)

    @data_frame_saver(combined)
    def save(df):
        df.write.mode("errorifexists").parquet(f"{work_dir}/saved")

    save(spark)
    assert calls == ["load"]
    assert sorted(r.id for r in spark.read.parquet(f"{work_dir}/saved").collect()) == [0, 0, 1, 2, 2, 3, 4, 4, 6, 8]


def test_export_configs(spark):
    with pytest.raises(ExportConfigError, match="broken"):
        parse_export_config("broken", '{"entity": "account", "columns": [')
    with pytest.raises(ExportConfigError):
        parse_export_config("odd_op", '{"entity": "account", "columns": ["a"], "filter": {"column": "a", "op": "<", "value": 1}}')
    config = parse_export_config(
        "geo", '{"entity": "account", "columns": ["c", "n"], "renames": {"c": "country"}, '
               '"filter": {"column": "c", "op": "in", "value": ["CZ", "SK"]}, "sink": {"format": "csv", "mode": "overwrite"}}')
    rows = spark.createDataFrame([(1, "CZ", 1), (2, "DE", 2), (3, None, 3)], "account_id long, c string, n long")
    assert [tuple(r) for r in apply_export(rows, config).collect()] == [(1, "CZ", 1)]
    assert apply_export(rows, config).columns == ["account_id", "country", "n"]


def _catalog(spark):
    features = [
        Feature("txn_count_{time_window}", "Count {time_window}", "activity", "bigint", "0", ("core",)),
        Feature("spend_{time_window}", "Spend {time_window}", "spending", "decimal(18,2)", "0", ("Core", "money ")),
        Feature("last_country", "Country", "geo", "string", None, ()),
    ]
    return feature_rows(spark, ACCOUNT, features, ("14d", "90d"), d(2022, 1, 1))


def test_catalog_search_is_exact(spark):
    catalog = _catalog(spark)
    assert get_metadata(catalog).count() == 5
    assert sorted(r.feature for r in get_metadata(catalog, include_tags=["core"]).collect()) == [
        "txn_count_14d", "txn_count_90d"]
    assert get_metadata(catalog, include_tags=["money"]).count() == 0
    assert [r.feature for r in get_metadata(catalog, "account", time_windows_=["90d"],
                                            categories=["spending"]).collect()] == ["spend_90d"]
    assert get_metadata(catalog, "merchant").count() == 0


def test_delete_refuses_empty_or_key_selections(spark):
    catalog = _catalog(spark)
    stored = ["account_id", "timestamp", "txn_count_14d", "spend_14d", "spend_90d"]
    assert features_to_delete(catalog, ACCOUNT, ["spend_{time_window}"], stored) == ["spend_14d", "spend_90d"]
    with pytest.raises(ValueError):
        features_to_delete(catalog, ACCOUNT, [], stored)
    with pytest.raises(ValueError):
        features_to_delete(catalog, ACCOUNT, ["unknown_{time_window}"], stored)


def test_schema_violations_report_every_check(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = TableSchema(StructType([StructField("k", LongType(), False), StructField("v", StringType(), False),
                                     StructField("w", LongType(), True)]), ("k", "v"))
    df = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (None, None, None), (None, None, None)],
                               "k long, v string, w string")
    got = {r.check: r.violations for r in schema.violations(df).collect()}
    assert got == {"missing_column": 0, "type": 1, "null:k": 2, "null:v": 2, "duplicate_key": 2}
    with pytest.raises(SchemaMismatchError):
        CatalogTables(spark, Settings(base_path="/nonexistent")).append(df, "db.t", schema)


def test_group_declarations_and_catalog_fills_are_enforced(spark):
    catalog = _catalog(spark)
    features = spark.createDataFrame([(1, d(2022, 1, 1), 3, 2)],
                                     "account_id long, timestamp timestamp_ntz, txn_count_14d long, extra long")
    declared = ["txn_count_14d", "txn_count_90d"]
    with pytest.raises(ValueError, match="undeclared columns \\['extra'\\].*missing \\['txn_count_90d'\\]"):
        check_group_columns(features, ACCOUNT, declared)
    bad = catalog.withColumn("fillna_value", F.lit("zero"))
    with pytest.raises(ValueError, match="does not fit"):
        fillna_with(features, fills_from_catalog(bad, "account", ["txn_count_14d"]))


def test_every_configured_export_round_trips(spark, work_dir):
    from lakeshelf.plans.exports import load_export_config, run_export
    from lakeshelf.sources.files import read_source
    from tests.helpers import data_dir
    folder = data_dir("sf0.01")
    configs = read_source(spark, folder, "export_configs")
    store = read_source(spark, folder, "feature_store")
    for config_id in ("crm_daily", "risk_feed", "geo_snapshot"):
        config = load_export_config(configs, config_id)
        path = f"{work_dir}/{config_id}"
        exported = run_export(store, config, path)
        reader = {"csv": spark.read.option("header", "true"), "json": spark.read, "parquet": spark.read}
        back = getattr(reader[config.sink_format], config.sink_format)(path)
        assert back.count() == exported.count() > 0
        assert set(back.columns) == set(exported.columns)
    with pytest.raises(ExportConfigError, match="broken_cfg"):
        load_export_config(configs, "broken_cfg")
