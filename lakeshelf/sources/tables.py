"""Catalog tables: declared schemas, append, overwrite, upsert and reads by logical name.

A table ``db.table`` of environment ``env`` is registered as
``<env>_<db>.<table>`` and stored under ``<base>/<db>/<table>``.  Without a
transactional table format, rewrites are made safe by writing every full
rewrite into a new version folder under the table path and only then recording
it, with its declared schema, in a small, append-only version list
(``_versions/00000001`` ...).  Readers
always take the newest recorded version, so a failed rewrite leaves the old
rows readable and unchanged; appends add files to the current version.  The
path is the source of truth: a new session re-registers the table from it.
With ``Settings.register_tables`` off, tables live at their paths only.

Concurrency: one writer per table at a time.  Old versions are kept; removing
them is left to the storage retention policy.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeshelf.config import Settings
from lakeshelf.operators.store import any_null
from lakeshelf.session import list_children, materialize, read_text, write_text

VERSIONS = "_versions"


class SchemaMismatchError(ValueError):
    """The frame's columns or types differ from the declared schema."""


class ConstraintError(ValueError):
    """Rows break a declared non-null or primary-key rule."""


@dataclass(frozen=True)
class TableSchema:
    """A declared table schema: fields, primary key and partition columns."""

    fields: StructType
    primary_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields.fields]

    def structural_problems(self, df: DataFrame) -> tuple[list[str], list[str]]:
        """Declared columns the frame lacks, and columns whose type differs."""
        have = {f.name: f.dataType for f in df.schema.fields}
        missing = [f.name for f in self.fields.fields if f.name not in have]
        wrong = [f.name for f in self.fields.fields if f.name in have and have[f.name] != f.dataType]
        return missing, wrong

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in declared order; names and types must match exactly."""
        missing, wrong = self.structural_problems(df)
        extra = [c for c in df.columns if c not in self.names]
        if missing or wrong or extra:
            raise SchemaMismatchError(
                f"frame does not match the declared schema: missing {missing}, wrong type {wrong}, "
                f"undeclared {extra}"
            )
        return df.select(*self.names)

    def violations(self, df: DataFrame) -> DataFrame:
        """One row per check with its violation count, computed in one aggregation.

        Checks: ``missing_column``, ``type``, ``null:<field>`` for each
        non-null field, and ``duplicate_key`` = rows minus distinct keys (nulls
        counting as values).
        """
        missing, wrong = self.structural_problems(df)
        present = [f for f in self.fields.fields if f.name in df.columns]
        required = [f.name for f in present if not f.nullable]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in required]
        if self.primary_key and all(k in df.columns for k in self.primary_key):
            key = F.struct(*[F.col(k) for k in self.primary_key])
            aggs.append((F.count(F.lit(1)) - F.count_distinct(key)).alias("duplicate_key"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias("duplicate_key"))
        counts = df.agg(*aggs)
        checks = [("missing_column", F.lit(len(missing)).cast("bigint")),
                  ("type", F.lit(len(wrong)).cast("bigint"))]
        checks += [(f"null:{c}", F.col(f"`null:{c}`")) for c in required]
        checks.append(("duplicate_key", F.col("duplicate_key")))
        rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("violations"))
                                   for name, value in checks]))
        return counts.select(rows.alias("_c")).select("_c.*")

    def validate(self, df: DataFrame) -> DataFrame:
        """Conform the frame and raise if any row breaks a rule; returns the conformed frame."""
        conformed = self.conform(df)
        bad = {r.check: r.violations for r in self.violations(conformed).collect() if r.violations}
        if bad:
            raise ConstraintError(f"rows break the declared schema: {bad}")
        return conformed

    def to_json(self) -> str:
        return json.dumps({"fields": json.loads(self.fields.json()), "primary_key": list(self.primary_key),
                           "partition_by": list(self.partition_by)})

    @staticmethod
    def from_json(text: str) -> "TableSchema":
        data = json.loads(text)
        return TableSchema(StructType.fromJson(data["fields"]), tuple(data["primary_key"]),
                           tuple(data["partition_by"]))


def nullable(schema: StructType) -> StructType:
    """The same fields, all nullable (how Parquet reads them back)."""
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


class CatalogTables:
    """Tables of one environment, kept as versioned Parquet folders and registered in the catalog."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    # Layout -------------------------------------------------------------------------

    def path(self, identifier: str) -> str:
        return self.settings.table_path(identifier)

    def name(self, identifier: str) -> str:
        return self.settings.table_name(identifier)

    def _versions(self, identifier: str) -> list[str]:
        return [n for n in list_children(self.spark, f"{self.path(identifier)}/{VERSIONS}") if n.isdigit()]

    def _current(self, identifier: str) -> dict | None:
        versions = self._versions(identifier)
        if not versions:
            return None
        return json.loads(read_text(self.spark, f"{self.path(identifier)}/{VERSIONS}/{versions[-1]}"))

    def current_location(self, identifier: str) -> str | None:
        current = self._current(identifier)
        return f"{self.path(identifier)}/{current['folder']}" if current else None

    def declared_schema(self, identifier: str) -> TableSchema | None:
        current = self._current(identifier)
        return TableSchema.from_json(current["schema"]) if current else None

    def exists(self, identifier: str) -> bool:
        return self.current_location(identifier) is not None

    # Catalog registration ------------------------------------------------------------

    def create_database(self, identifier: str) -> None:
        db = self.settings.database_name(identifier)
        location = self.path(identifier).rsplit("/", 1)[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")

    def _register(self, identifier: str, location: str, schema: StructType) -> None:
        if not self.settings.register_tables:
            return
        self.create_database(identifier)
        name = self.name(identifier)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.catalog.createTable(name, path=location, source="parquet", schema=nullable(schema))

    # Writes ---------------------------------------------------------------------------

    def _new_version(self, identifier: str, df: DataFrame, schema: TableSchema) -> str:
        """Write ``df`` into a new version folder and record it; the old version stays readable."""
        folder = f"v-{uuid.uuid4().hex}"
        location = f"{self.path(identifier)}/{folder}"
        writer = df.write.mode("errorifexists")
        if schema.partition_by:
            writer = writer.partitionBy(*schema.partition_by)
        writer.parquet(location)
        versions = self._versions(identifier)
        number = int(versions[-1]) + 1 if versions else 1
        record = json.dumps({"folder": folder, "schema": schema.to_json()})
        write_text(self.spark, f"{self.path(identifier)}/{VERSIONS}/{number:08d}", record)
        self._register(identifier, location, schema.fields)
        return location

    def create(self, identifier: str, schema: TableSchema, if_not_exists: bool = False) -> None:
        """Create an empty table; a second call fails unless ``if_not_exists``."""
        if self.exists(identifier):
            if if_not_exists:
                self.ensure_registered(identifier)
                return
            raise FileExistsError(f"table {self.name(identifier)} already exists at {self.path(identifier)}")
        empty = self.spark.createDataFrame([], schema.fields)
        self._new_version(identifier, empty, schema)

    def append(self, df: DataFrame, identifier: str, schema: TableSchema, materialized: bool = False) -> None:
        """Add rows; the table is created on first use.  The frame must match the schema.

        The rows are computed once before they are checked and written, unless
        ``materialized`` says they are cheap to read again (files, local rows).
        """
        rows = schema.validate(_once(schema.conform(df), materialized))
        location = self.current_location(identifier)
        if location is None:
            self._new_version(identifier, rows, schema)
            return
        writer = rows.write.mode("append")
        if schema.partition_by:
            writer = writer.partitionBy(*schema.partition_by)
        writer.parquet(location)
        self._register(identifier, location, schema.fields)
        self.spark.catalog.refreshByPath(location)

    def overwrite(self, df: DataFrame, identifier: str, schema: TableSchema, materialized: bool = False) -> None:
        """Replace all rows, keeping the table's name and path."""
        rows = schema.validate(_once(schema.conform(df), materialized))
        self._new_version(identifier, rows, schema)

    def upsert(self, df: DataFrame, identifier: str, schema: TableSchema, materialized: bool = False) -> None:
        """Replace rows whose primary key matches, insert the rest.

        Incoming keys must be non-null and unique; this is checked before any
        write.  The result is written as a new version, so a failed upsert
        leaves the table as it was.
        """
        if not schema.primary_key:
            raise ValueError("upsert needs a declared primary key")
        key = list(schema.primary_key)
        required = {f.name for f in schema.fields.fields if not f.nullable}
        conformed = _once(schema.conform(df), materialized)
        if set(key) <= required:
            # Declared non-null keys: validation already counts null and repeated keys.
            try:
                incoming = schema.validate(conformed)
            except ConstraintError as exc:
                raise ConstraintError(f"upsert into {self.name(identifier)} refused: {exc}") from exc
        else:
            incoming = schema.validate(conformed)
            stats = incoming.agg(
                F.count_if(any_null(key)).alias("null_keys"),
                (F.count(F.lit(1)) - F.count_distinct(F.struct(*key))).alias("duplicate_keys"),
            ).first()
            if stats.null_keys or stats.duplicate_keys:
                raise ConstraintError(
                    f"upsert into {self.name(identifier)} refused: {stats.null_keys} null and "
                    f"{stats.duplicate_keys} duplicate incoming keys"
                )
        if not self.exists(identifier):
            self._new_version(identifier, incoming, schema)
            return
        stored = self.read(identifier)
        kept = stored.join(incoming.select(*key), key, "left_anti")
        self._new_version(identifier, kept.unionByName(incoming), schema)

    # Reads ----------------------------------------------------------------------------

    def ensure_registered(self, identifier: str) -> None:
        location = self.current_location(identifier)
        if location is None:
            raise FileNotFoundError(f"no table {self.name(identifier)} at {self.path(identifier)}")
        if not self.settings.register_tables:
            return
        schema = self.declared_schema(identifier)
        name = self.name(identifier)
        registered = None
        if self.spark.catalog.tableExists(name):
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
            registered = described[0].data_type if described else None
        if registered is None or _bare(registered) != _bare(location):
            self._register(identifier, location, schema.fields)

    def read(self, identifier: str) -> DataFrame:
        """Read a table by logical identifier, resolved for the environment."""
        if not self.settings.register_tables and self.exists(identifier):
            schema = nullable(self.declared_schema(identifier).fields)
            return self.spark.read.schema(schema).parquet(self.current_location(identifier))
        self.ensure_registered(identifier)
        return self.spark.table(self.name(identifier))


def read_table(spark: SparkSession, settings: Settings, identifier: str) -> DataFrame:
    """Scan a catalog table by its logical identifier ``db.table``."""
    return CatalogTables(spark, settings).read(identifier)


def table_append(spark: SparkSession, settings: Settings, df: DataFrame, identifier: str,
                 schema: TableSchema) -> None:
    CatalogTables(spark, settings).append(df, identifier, schema)


def table_overwrite(spark: SparkSession, settings: Settings, df: DataFrame, identifier: str,
                    schema: TableSchema) -> None:
    CatalogTables(spark, settings).overwrite(df, identifier, schema)


def table_upsert(spark: SparkSession, settings: Settings, df: DataFrame, identifier: str,
                 schema: TableSchema) -> None:
    CatalogTables(spark, settings).upsert(df, identifier, schema)


def _once(df: DataFrame, materialized: bool) -> DataFrame:
    return df if materialized else materialize(df)


def _bare(location: str) -> str:
    """A location without its scheme and trailing slash, for comparisons."""
    text = location.rstrip("/")
    if text.startswith("file:"):
        text = text[len("file:"):]
        while text.startswith("//"):
            text = text[1:]
    return text
