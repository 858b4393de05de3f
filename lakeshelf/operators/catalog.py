"""The feature catalog: registering, searching and deleting features.

The catalog is metadata: one row per ``(entity, feature)`` with its template,
description, category, window, tags, type and fill value.  It holds hundreds of
rows, not billions, so names resolved from it may be brought to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from lakeshelf.config import Entity, time_windows
from lakeshelf.sources.tables import TableSchema

log = logging.getLogger(__name__)

CATALOG_FIELDS = StructType([
    StructField("entity", StringType(), False),
    StructField("feature", StringType(), False),
    StructField("feature_template", StringType(), False),
    StructField("description", StringType(), False),
    StructField("category", StringType(), False),
    StructField("time_window", StringType(), True),
    StructField("tags", ArrayType(StringType()), True),
    StructField("dtype", StringType(), False),
    StructField("fillna_value", StringType(), True),
    StructField("registered_at", TimestampNTZType(), False),
])
CATALOG_SCHEMA = TableSchema(CATALOG_FIELDS, ("entity", "feature"))
CATALOG_COLUMNS = [f.name for f in CATALOG_FIELDS.fields if f.name != "registered_at"]


@dataclass(frozen=True)
class Feature:
    """A declared feature: name and description templates, fill value and type."""

    template: str
    description: str
    category: str
    dtype: str
    fillna_with: str | None = None
    tags: tuple[str, ...] = field(default_factory=tuple)
    windows: tuple[str, ...] | None = None

    def expand(self, windows: Sequence[str]) -> list[tuple[str, str, str | None]]:
        """(feature name, description, window) for each window, or once without one."""
        if "{time_window}" not in self.template:
            window = self.windows[0] if self.windows and len(self.windows) == 1 else None
            return [(self.template, self.description.replace("{time_window}", window or ""), window)]
        labels = self.windows or tuple(w.label for w in time_windows(windows))
        return [(self.template.replace("{time_window}", w), self.description.replace("{time_window}", w), w)
                for w in labels]


def feature_rows(spark: SparkSession, entity: Entity, features: Sequence[Feature], windows: Sequence[str],
                 registered_at: datetime) -> DataFrame:
    """Catalog rows for a feature group, one per feature and window."""
    rows = []
    for feat in features:
        for name, description, window in feat.expand(windows):
            rows.append((entity.name, name, feat.template, description, feat.category, window,
                         list(feat.tags), feat.dtype, feat.fillna_with, registered_at))
    names = [r[1] for r in rows]
    if len(names) != len(set(names)):
        raise ValueError(f"feature names repeat within the group: {sorted(names)}")
    return spark.createDataFrame(rows, CATALOG_FIELDS)


def check_group_columns(features_df: DataFrame, entity: Entity, declared: Sequence[str]) -> None:
    """Declared features must be exactly the frame's non-key columns."""
    have = [c for c in features_df.columns if c not in entity.key]
    undeclared = sorted(set(have) - set(declared))
    missing = sorted(set(declared) - set(have))
    if undeclared or missing:
        raise ValueError(f"feature group does not match its declaration: undeclared columns {undeclared}, "
                         f"declared but missing {missing}")


def register_features(catalog: DataFrame, registered: DataFrame) -> DataFrame:
    """The catalog with ``registered`` rows replacing rows of the same (entity, feature).

    Repeated catalog rows collapse to one.
    """
    key = ["entity", "feature"]
    existing = catalog.select(*CATALOG_FIELDS.names).dropDuplicates(key)
    kept = existing.join(registered.select(*key), key, "left_anti")
    return kept.unionByName(registered.select(*CATALOG_FIELDS.names))


def get_metadata(catalog: DataFrame, entity: str | None = None, templates: Sequence[str] | None = None,
                 categories: Sequence[str] | None = None, time_windows_: Sequence[str] | None = None,
                 include_tags: Sequence[str] | None = None) -> DataFrame:
    """Search the catalog.  All given filters must hold; within one, any value suffices.

    Matching is exact (case and spaces count); empty or missing filters do not
    filter.  Repeated catalog rows appear once.
    """
    cond = F.lit(True)
    if entity:
        cond = cond & (F.col("entity") == entity)
    if templates:
        cond = cond & F.col("feature_template").isin(list(templates))
    if categories:
        cond = cond & F.col("category").isin(list(categories))
    if time_windows_:
        cond = cond & F.col("time_window").isin(list(time_windows_))
    if include_tags:
        wanted = F.array(*[F.lit(t) for t in include_tags])
        cond = cond & F.coalesce(F.arrays_overlap(F.col("tags"), wanted), F.lit(False))
    return catalog.where(cond).select(*CATALOG_COLUMNS).dropDuplicates(["entity", "feature"])


def features_to_delete(catalog: DataFrame, entity: Entity, templates: Sequence[str],
                       stored_columns: Sequence[str]) -> list[str]:
    """Stored feature names of the given templates; the selection may not be empty."""
    if not templates:
        raise ValueError("refusing to delete features: no templates given")
    found = get_metadata(catalog, entity.name, templates).select("feature").collect()
    names = sorted({r.feature for r in found} & set(stored_columns))
    keys = [n for n in names if n in entity.key]
    if keys:
        raise ValueError(f"refusing to delete key columns {keys}")
    if not names:
        raise ValueError(f"refusing to delete features: templates {list(templates)} match no stored feature")
    log.warning("deleting features of %s: %s", entity.name, ", ".join(names))
    return names


def drop_from_catalog(catalog: DataFrame, entity: Entity, names: Sequence[str]) -> DataFrame:
    """The catalog without the rows of the deleted features."""
    return catalog.where(~((F.col("entity") == entity.name) & F.col("feature").isin(list(names))))


#: Names that catalog fields get in exported metadata, unless a job sets others.
METADATA_FIELDS = {"feature": "id", "description": "title", "feature_template": "master_feature"}


def metadata_for_export(catalog: DataFrame, category_map: DataFrame, fields: Mapping[str, str] = METADATA_FIELDS) -> DataFrame:
    """Catalog rows with ``fields`` renamed for export, and categories mapped where a mapping exists.

    The mapping is a small dimension; unmapped categories stay as they are with a null subcategory.
    """
    from lakeshelf.functions.joins import join_dimension
    rows = catalog.select("entity", "feature", "feature_template", "description", "category",
                          "time_window", "tags").dropDuplicates(["entity", "feature"])
    mapping = category_map.select("category", "export_category", "subcategory")
    mapped = join_dimension(rows, mapping, "category", "left")
    unknown = sorted(set(fields) - set(rows.columns))
    if unknown:
        raise ValueError(f"metadata names are given for unknown catalog fields {unknown}")
    return mapped.select(
        "entity", "feature", "description", "feature_template",
        F.when(F.col("export_category").isNotNull(), F.col("export_category")).otherwise(F.col("category"))
        .alias("category"),
        F.when(F.col("export_category").isNotNull(), F.col("subcategory")).alias("subcategory"),
        "time_window", "tags",
    ).withColumnsRenamed(dict(fields))
