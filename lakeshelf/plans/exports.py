"""Exports after a feature run: newest rows to a database, JSON-configured exports and metadata.

A configuration names its entity, columns, renames, filter and sink.  When all configurations of a table
are run, one that cannot be used fails alone and is reported with the others.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshelf.config import ACCOUNT, MERCHANT, Entity, Settings
from lakeshelf.operators.store import FeatureStore
from lakeshelf.operators.store_reads import latest_rows
from lakeshelf.sinks.files import write_csv, write_json, write_parquet
from lakeshelf.sinks.jdbc import jdbc_payload
from lakeshelf.session import materialize
from lakeshelf.sources.files import read_source

_SINKS = {"csv": write_csv, "json": write_json, "parquet": write_parquet}
_OPS = (">=", "in")
REQUIRED = ("entity", "columns", "renames", "filter", "sink")
ENTITIES = {entity.name: entity for entity in (ACCOUNT, MERCHANT)}

log = logging.getLogger(__name__)


class ExportConfigError(ValueError):
    """An export configuration that cannot be used."""


@dataclass(frozen=True)
class ExportConfig:
    config_id: str
    entity: str
    columns: tuple[str, ...]
    renames: dict = field(default_factory=dict)
    filter: dict | None = None
    sink_format: str = "parquet"
    sink_mode: str = "overwrite"


def parse_export_config(config_id: str, text: str) -> ExportConfig:
    """Parse and check a JSON export configuration; errors name the configuration."""
    try:
        data = json.loads(text)
    except (TypeError, json.JSONDecodeError) as exc:
        raise ExportConfigError(f"export config {config_id!r} is not valid JSON: {exc}") from exc
    try:
        sink = data.get("sink") or {}
        config = ExportConfig(
            config_id, data["entity"], tuple(data["columns"]), dict(data.get("renames") or {}),
            data.get("filter"), sink.get("format", "parquet"), sink.get("mode", "overwrite"),
        )
    except (KeyError, TypeError, AttributeError) as exc:
        raise ExportConfigError(f"export config {config_id!r} lacks a required field: {exc}") from exc
    if config.filter is not None and config.filter.get("op") not in _OPS:
        raise ExportConfigError(f"export config {config_id!r}: unsupported filter {config.filter!r}")
    if config.sink_format not in _SINKS:
        raise ExportConfigError(f"export config {config_id!r}: unsupported sink format {config.sink_format!r}")
    return config


def load_export_config(configs: DataFrame, config_id: str) -> ExportConfig:
    """Read one configuration row (configurations are a handful of small rows)."""
    rows = configs.where(F.col("config_id") == config_id).select("config_json").limit(2).collect()
    if len(rows) != 1:
        raise ExportConfigError(f"export config {config_id!r} found {len(rows)} times")
    return parse_export_config(config_id, rows[0].config_json)


def apply_export(rows: DataFrame, config: ExportConfig, entity: Entity = ACCOUNT) -> DataFrame:
    """Filter the rows, then keep the id and the configured columns, renamed."""
    kept = rows
    used = [*config.columns, *([config.filter["column"]] if config.filter else [])]
    missing = [c for c in used if c not in rows.columns]
    if missing:
        raise ExportConfigError(f"export config {config.config_id!r} names unknown columns {missing}")
    if config.filter is not None:
        column, op, value = F.col(config.filter["column"]), config.filter["op"], config.filter["value"]
        condition = column >= F.lit(value) if op == ">=" else column.isin(list(value))
        kept = kept.where(F.coalesce(condition, F.lit(False)))
    return kept.select(entity.id_column, *[F.col(c).alias(config.renames.get(c, c)) for c in config.columns])


def run_export(store_rows: DataFrame, config: ExportConfig, path: str, entity: Entity = ACCOUNT) -> DataFrame:
    """Export the newest stored rows per the configuration; returns the exported frame."""
    exported = apply_export(latest_rows(store_rows, entity), config, entity)
    _SINKS[config.sink_format](exported, path, config.sink_mode)
    return exported


def stored_entity(spark: SparkSession, settings: Settings, config: ExportConfig) -> tuple[Entity, FeatureStore]:
    """The entity that a configuration names, and its feature store."""
    entity = ENTITIES.get(config.entity)
    if entity is None:
        raise ExportConfigError(f"export config {config.config_id!r} names the unknown entity {config.entity!r}")
    store = FeatureStore(spark, settings.table_path(settings.feature_table(entity)), entity)
    if not store.exists():
        raise ExportConfigError(f"export config {config.config_id!r}: no features of entity {config.entity!r} are stored")
    return entity, store


def export_stored(spark: SparkSession, settings: Settings, config: ExportConfig, path: str) -> DataFrame:
    """Export the newest stored rows of the entity that the configuration names."""
    entity, store = stored_entity(spark, settings, config)
    return run_export(store.read(), config, path, entity)


def run_all_exports(spark: SparkSession, settings: Settings, configs: DataFrame, path: str) -> DataFrame:
    """Run every configured export into ``<path>/<config_id>`` and report on each.

    Returns (config_id, status, row_count, written_columns).  An export that is not a JSON object with all of
    ``REQUIRED``, or that names an entity or column that is not stored, has the status ``failed``, no rows
    and no columns; the reason is logged.  Configurations are a handful of small rows.
    """
    newest: dict[str, DataFrame] = {}
    report = []
    for row in configs.select("config_id", "config_json").collect():
        try:
            config = parse_export_config(row.config_id, row.config_json)
            absent = [name for name in REQUIRED if name not in json.loads(row.config_json)]
            if absent:
                raise ExportConfigError(f"export config {row.config_id!r} lacks {absent}")
            entity, store = stored_entity(spark, settings, config)
            if entity.name not in newest:
                newest[entity.name] = materialize(latest_rows(store.read(), entity))
            rows, written = apply_export(newest[entity.name], config, entity), Observation()
            _SINKS[config.sink_format](rows.observe(written, F.count(F.lit(1)).alias("rows")), f"{path}/{row.config_id}", config.sink_mode)
            report.append((row.config_id, "written", written.get["rows"], rows.columns))
        except (ExportConfigError, AnalysisException) as problem:
            log.warning("export %s failed: %s", row.config_id, problem)
            report.append((row.config_id, "failed", 0, None))
    return spark.createDataFrame(report, "config_id string, status string, row_count bigint, written_columns array<string>")


def export_metadata(metadata: DataFrame, path: str) -> None:
    """Write metadata rows as JSON files, replacing earlier ones."""
    write_json(metadata.coalesce(1), path, "overwrite")


# Queries -------------------------------------------------------------------------------------

def crm_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the ``crm_daily`` export sends: newest stored rows, filtered and renamed."""
    config = load_export_config(read_source(spark, data_dir, "export_configs"), "crm_daily")
    return apply_export(latest_rows(read_source(spark, data_dir, "feature_store"), ACCOUNT), config)


CRM_EXPORT_ROWS_SQL = """
WITH l AS (
  SELECT f.* FROM feature_store f
  JOIN (SELECT account_id, max("timestamp") AS ts FROM feature_store GROUP BY account_id) m
    ON m.account_id = f.account_id AND m.ts = f."timestamp"
)
SELECT account_id, txn_count_30d, spend_30d AS monthly_spend, last_country FROM l WHERE txn_count_30d >= 1
"""


def jdbc_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's newest stored features in the shape sent over JDBC (arrays as JSON text)."""
    return jdbc_payload(latest_rows(read_source(spark, data_dir, "feature_store"), ACCOUNT))


JDBC_EXPORT_ROWS_SQL = """
SELECT f.account_id, f."timestamp", f.txn_count_14d, f.txn_count_30d, f.txn_count_90d, f.spend_14d, f.spend_30d,
       f.spend_90d, f.distinct_merchants_90d, f.last_country,
       CASE WHEN f.channel_set_90d IS NULL THEN NULL
            ELSE '[' || coalesce(array_to_string(list_transform(f.channel_set_90d, lambda x: '"' || x || '"'), ','), '') || ']'
       END AS channel_set_90d
FROM feature_store f
JOIN (SELECT account_id, max("timestamp") AS ts FROM feature_store GROUP BY account_id) m
  ON m.account_id = f.account_id AND m.ts = f."timestamp"
"""
