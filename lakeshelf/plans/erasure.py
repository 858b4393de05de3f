"""Erase account holders from the feature store and the target store.

The rows that remain are written to new stores under other settings, which start with one version
and no run folders, so nothing under them holds an erased row.  The old stores are only read: a run that
stops leaves them whole, and removing them afterwards is up to whoever owns the storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.config import ACCOUNT, Entity, Settings, to_datetime
from lakeshelf.functions.joins import join_dimension
from lakeshelf.functions.time import time_literal
from lakeshelf.operators.store import FeatureStore
from lakeshelf.plans.targets import target_table_schema
from lakeshelf.sources.tables import CatalogTables


@dataclass(frozen=True)
class Erasure:
    """Rows erased from each store, and the old folders that still hold them."""

    feature_rows: int
    target_rows: int
    outdated: tuple[str, ...]


def closed_before(accounts: DataFrame, moment) -> DataFrame:
    """Ids of the accounts that were closed before a time."""
    return accounts.where(F.col("closed_at") < time_literal(to_datetime(moment))).select("account_id").distinct()


def erase(spark: SparkSession, ids: DataFrame, old: Settings, new: Settings, entity: Entity = ACCOUNT) -> Erasure:
    """Copy both stores without the rows of ``ids``, whatever the rows' own times.

    ``new`` must name a base path without these stores.  Readers move there once this
    returns.  Erasing ids that are no longer stored gives equal stores.
    """
    stores = [FeatureStore(spark, s.table_path(s.feature_table(entity)), entity) for s in (old, new)]
    tables, new_tables = CatalogTables(spark, old), CatalogTables(spark, new)
    identifier = old.target_table(entity)
    if stores[1].exists() or new_tables.exists(new.target_table(entity)):
        raise FileExistsError(f"{new.base_path} already holds a feature or target store of {entity.name}")
    remaining = lambda rows: join_dimension(rows, ids, entity.id_column, "left_anti").select(*rows.columns)
    stores[1].create(remaining(stores[0].read()))
    new_tables.overwrite(remaining(tables.read(identifier)), new.target_table(entity), target_table_schema(entity))
    return Erasure(stores[0].read().count() - stores[1].read().count(),
                   tables.read(identifier).count() - new_tables.read(new.target_table(entity)).count(),
                   (stores[0].path, tables.path(identifier)))


REMAINING_FEATURES_SQL = """
SELECT * FROM feature_store
WHERE account_id NOT IN (SELECT account_id FROM accounts WHERE closed_at < TIMESTAMP '2021-07-01 00:00:00')
"""
