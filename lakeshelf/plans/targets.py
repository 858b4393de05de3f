"""The target store: per-entity labelled events and the shared target enum.

``init_targets_table`` and ``init_targets_enum_table`` create the empty tables
(in the catalog, or at a path only if ``Settings.register_tables`` is off); a second call fails unless asked to skip
existing tables.  ``load_targets`` validates raw events, quarantines the bad
ones with a reason and appends the new valid ones, so loading the same input
again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshelf.config import ACCOUNT, Entity, Settings
from lakeshelf.plans.raw_inputs import TARGET_ENUM_SCHEMA, TARGET_STORE_SCHEMA, split_targets
from lakeshelf.session import list_children, materialize
from lakeshelf.sources.tables import CatalogTables, TableSchema


def target_table_schema(entity: Entity) -> TableSchema:
    fields = StructType([
        StructField(entity.id_column, entity.id_type, False),
        StructField(entity.time_column, entity.time_type, False),
        StructField("target_id", StringType(), False),
    ])
    return TableSchema(fields, (entity.id_column, entity.time_column, "target_id"))


def init_targets_table(spark: SparkSession, settings: Settings, entity: Entity = ACCOUNT,
                       if_not_exists: bool = False) -> str:
    """Create the database if missing and the entity's empty target table."""
    tables = CatalogTables(spark, settings)
    identifier = settings.target_table(entity)
    tables.create_database(identifier)
    tables.create(identifier, target_table_schema(entity), if_not_exists=if_not_exists)
    return identifier


def init_targets_enum_table(spark: SparkSession, settings: Settings, if_not_exists: bool = False) -> str:
    """Create the empty shared target enum."""
    tables = CatalogTables(spark, settings)
    identifier = settings.target_enum_table()
    tables.create_database(identifier)
    tables.create(identifier, TARGET_ENUM_SCHEMA, if_not_exists=if_not_exists)
    return identifier


def fill_target_enum(spark: SparkSession, settings: Settings, enum_rows: DataFrame) -> None:
    """Upsert enum rows on ``target_id``; repeating it changes nothing."""
    tables = CatalogTables(spark, settings)
    tables.upsert(enum_rows.select("target_id", "description"), settings.target_enum_table(), TARGET_ENUM_SCHEMA)


def load_targets(spark: SparkSession, settings: Settings, raw: DataFrame, enum: DataFrame,
                 entity: Entity = ACCOUNT) -> tuple[int, int]:
    """Append new valid targets and write invalid rows to a quarantine table.

    Returns (rows appended, rows quarantined).  Rows already in the store are
    not appended again, and rows already in quarantine are not written there again.
    """
    tables = CatalogTables(spark, settings)
    identifier = settings.target_table(entity)
    valid, invalid = split_targets(raw, enum)
    if not tables.exists(identifier):
        init_targets_table(spark, settings, entity)
    stored = tables.read(identifier)
    # The new rows are materialised in the shared checkpoint folder before they
    # are appended to the folder they were compared against.
    new_rows = materialize(valid.join(stored, TARGET_STORE_SCHEMA.names, "left_anti"))
    appended = new_rows.count()
    if appended:
        tables.append(new_rows, identifier, TARGET_STORE_SCHEMA, materialized=True)
    quarantine = f"{tables.path(identifier)}_quarantine"
    loads = [f"{quarantine}/{name}" for name in list_children(spark, quarantine) if name.startswith("load-")]
    if loads:
        invalid = invalid.exceptAll(spark.read.schema(invalid.schema).parquet(*loads))
    bad = materialize(invalid)
    quarantined = bad.count()
    if quarantined:
        bad.write.mode("errorifexists").parquet(f"{quarantine}/load-{uuid.uuid4().hex[:12]}")
    return appended, quarantined


def target_summary(spark: SparkSession, settings: Settings, entity: Entity = ACCOUNT) -> DataFrame:
    """What the target store holds of every target in the enum, also of those without events."""
    tables = CatalogTables(spark, settings)
    time = entity.time_column
    held = tables.read(settings.target_table(entity)).groupBy("target_id").agg(
        F.count("*").alias("events"), F.count_distinct(entity.id_column).alias("entities"),
        F.min(time).alias("first_event"), F.max(time).alias("last_event"))
    return tables.read(settings.target_enum_table()).join(held, "target_id", "left").select(
        "target_id", "description", F.coalesce("events", F.lit(0)).alias("event_count"),
        F.coalesce("entities", F.lit(0)).alias(f"{entity.name}_count"), "first_event", "last_event")


TARGET_SUMMARY_SQL = """
SELECT t.target_id, t.description, count(e.event_time) AS event_count, count(DISTINCT e.account_id) AS account_count,
       min(e.event_time) AS first_event, max(e.event_time) AS last_event
FROM target_types t LEFT JOIN (SELECT DISTINCT account_id, event_time, target_id FROM target_events WHERE event_time IS NOT NULL) e
  ON e.target_id = t.target_id
GROUP BY t.target_id, t.description
"""
