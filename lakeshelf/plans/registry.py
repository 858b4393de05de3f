"""The feature catalog table: registering groups, searching and deleting features."""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.config import Entity, Settings
from lakeshelf.operators.catalog import (
    CATALOG_SCHEMA, drop_from_catalog, feature_rows, features_to_delete, get_metadata, register_features,
)
from lakeshelf.operators.store import FeatureStore
from lakeshelf.sources.tables import CatalogTables


class FeatureRegistry:
    """The environment's catalog table ``<feature_db>.feature_catalog``."""

    def __init__(self, spark: SparkSession, settings: Settings, windows=("14d", "30d", "90d")):
        self.spark = spark
        self.settings = settings
        self.tables = CatalogTables(spark, settings)
        self.identifier = settings.catalog_table()
        self.windows = tuple(windows)

    def exists(self) -> bool:
        return self.tables.exists(self.identifier)

    def create(self, initial: DataFrame | None = None, materialized: bool = False) -> None:
        """Create the catalog, optionally from existing rows (repeated rows once)."""
        if initial is None:
            self.tables.create(self.identifier, CATALOG_SCHEMA, if_not_exists=True)
            return
        rows = initial.select(*CATALOG_SCHEMA.names).dropDuplicates(["entity", "feature"])
        self.tables.overwrite(rows, self.identifier, CATALOG_SCHEMA, materialized=materialized)

    def read(self) -> DataFrame:
        return self.tables.read(self.identifier)

    def declared_rows(self, entity: Entity, groups, registered_at: datetime | None = None) -> DataFrame:
        features = [f for g in groups for f in g.features]
        return feature_rows(self.spark, entity, features, self.windows, registered_at or datetime.now())

    def register(self, entity: Entity, groups, registered_at: datetime | None = None) -> None:
        """Upsert the groups' declared features on (entity, feature)."""
        rows = self.declared_rows(entity, groups, registered_at)
        if not self.exists():
            self.create()
        # Declared rows are local data, cheap to evaluate again.
        self.tables.upsert(rows, self.identifier, CATALOG_SCHEMA, materialized=True)

    def search(self, **filters) -> DataFrame:
        return get_metadata(self.read(), **filters)

    def delete_features(self, store: FeatureStore, templates: Sequence[str]) -> list[str]:
        """Delete every stored feature of the templates from the store and the catalog."""
        catalog = self.read()
        names = features_to_delete(catalog, store.entity, templates, store.schema().names)
        store.drop_features(names)
        remaining = drop_from_catalog(catalog, store.entity, names)
        self.tables.overwrite(remaining, self.identifier, CATALOG_SCHEMA)
        return names


def registered_catalog(catalog: DataFrame, spark: SparkSession, entity: Entity, groups,
                       windows=("14d", "30d", "90d"), registered_at: datetime | None = None) -> DataFrame:
    """The catalog with a group's declarations upserted, as a frame (nothing written)."""
    features = [f for g in groups for f in g.features]
    rows = feature_rows(spark, entity, features, windows, registered_at or datetime.now())
    return register_features(catalog, rows)
