"""The feature store: one wide Parquet table per entity, keyed by (id, snapshot time).

Layout under the store path::

    data/snapshot_part=YYYY-MM/write=<id>/part-*.parquet   rows, partitioned by snapshot month (or day)
    _schema/00000001.json, 00000002.json, ...               the state; the newest file rules

A state file holds the column list, the partition size, and for each partition the
write that its current rows are from.  Merging new feature values rewrites only the months the
incoming rows touch, into new folders, and then adds one state file that names them.
Until that file exists readers see all old rows, so a write that stops at any point
changes nothing.  A merge that is given a run's name records it there, with a copy of the
incoming rows under ``_incoming``, so that the run can be undone later.  Files written
before a column was added read it as null, and dropped columns disappear at once.  Folders of earlier writes stay until the storage's retention removes them.

One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshelf.config import Entity, to_datetime
from lakeshelf.functions.time import time_literal
from lakeshelf.session import list_children, materialize, path_exists, read_text, write_text

PARTITION = "snapshot_part"
SCHEMA_DIR = "_schema"


def any_null(columns: Sequence[str]) -> F.Column:
    """True when any of the columns is null."""
    test = F.lit(False)
    for name in columns:
        test = test | F.col(name).isNull()
    return test


class DuplicateKeyError(ValueError):
    """Incoming rows repeat or leave empty a store key."""


class UndoError(ValueError):
    """A run that is not recorded, or that later writes without a record build on."""


def check_keys(df: DataFrame, key: Sequence[str], what: str = "incoming rows", extra=()) -> list:
    """Raise before any write when key columns hold nulls or repeat.

    ``extra`` aggregates are computed in the same pass; their values are returned.
    """
    stats = df.agg(
        F.count_if(any_null(key)).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*key))).alias("repeats"),
        *extra,
    ).first()
    if stats.nulls or stats.repeats:
        raise DuplicateKeyError(f"{what}: {stats.nulls} null and {stats.repeats} repeated keys {list(key)}")
    return list(stats)[2:]


#: Partition column that names the write a folder is from.
WRITE = "write"
_GRANULARITY = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


class FeatureStore:
    """Feature table of one entity at ``path``.

    ``granularity`` sets the partition size: ``month`` (the default) keeps
    few folders when target runs add snapshots at arbitrary times; ``day``
    makes a daily merge rewrite only its own day.  A store keeps the
    granularity it was created with.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity, granularity: str = "month"):
        if granularity not in _GRANULARITY:
            raise ValueError(f"granularity must be one of {sorted(_GRANULARITY)}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.entity = entity
        state = self._state()
        #: A store keeps the partition size that it was created with.
        self.granularity = state["granularity"] if state else granularity

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    # State ---------------------------------------------------------------------------

    def _state_files(self) -> list[str]:
        return [n for n in list_children(self.spark, f"{self.path}/{SCHEMA_DIR}") if n.endswith(".json")]

    def _state(self, version: int | None = None) -> dict | None:
        """The state of a version (by default the newest): column list, partition size, and which write holds each partition."""
        files = self._state_files() if version is None else [f"{version:08d}.json"]
        text = read_text(self.spark, f"{self.path}/{SCHEMA_DIR}/{files[-1]}") if files else None
        return json.loads(text) if text else None

    def versions(self) -> list[int]:
        """Numbers of all versions, from 1; every write makes one and readers use the last."""
        return [int(name.split(".")[0]) for name in self._state_files()]

    def writes(self, version: int) -> dict[str, str]:
        """The write that each partition's rows are from in a version."""
        return self._state(version)["writes"]

    def schema(self) -> StructType | None:
        state = self._state()
        return StructType.fromJson(state["schema"]) if state else None

    def _switch(self, schema: StructType, written: dict[str, str], rewritten: Sequence[str] | None = None,
                record: dict[str, str] | None = None) -> None:
        """Make readers see the partitions just written; until this one small file exists they see the old ones.

        ``rewritten`` names the partitions whose earlier rows are replaced (by default all), also by no rows.
        ``record`` says which run the version is from.
        """
        files, state = self._state_files(), self._state()
        number = int(files[-1].split(".")[0]) + 1 if files else 1
        kept = {} if rewritten is None or state is None else {p: w for p, w in state["writes"].items() if p not in rewritten}
        text = json.dumps({"schema": schema.jsonValue(), "granularity": self.granularity, "writes": kept | written,
                           "record": record or {}})
        write_text(self.spark, f"{self.path}/{SCHEMA_DIR}/{number:08d}.json", text)

    def exists(self) -> bool:
        return self._state() is not None

    # Reads ---------------------------------------------------------------------------

    def _read_partitioned(self, version: int | None = None) -> DataFrame:
        state = self._state(version)
        if state is None:
            raise FileNotFoundError(f"no feature store at {self.path}" + (f" in version {version}" if version else ""))
        full = StructType(StructType.fromJson(state["schema"]).fields
                          + [StructField(name, StringType(), True) for name in (PARTITION, WRITE)])
        folders = [f"{self.data_path}/{PARTITION}={part}/{WRITE}={write}" for part, write in sorted(state["writes"].items())]
        if not folders:
            return self.spark.createDataFrame([], full).drop(WRITE)
        return self.spark.read.schema(full).option("basePath", self.data_path).parquet(*folders).drop(WRITE)

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version (by default the newest) under its recorded column list."""
        return self._read_partitioned(version).drop(PARTITION)

    def keys_of_writes(self) -> DataFrame:
        """The keys of all rows ever written that some version holds, with their ``snapshot_part`` and ``write``."""
        folders = {f"{self.data_path}/{PARTITION}={part}/{WRITE}={write}" for v in self.versions() for part, write in self.writes(v).items()}
        fields = [StructField(self.entity.id_column, self.entity.id_type), StructField(self.entity.time_column, self.entity.time_type),
                  StructField(PARTITION, StringType()), StructField(WRITE, StringType())]
        if not folders:
            return self.spark.createDataFrame([], StructType(fields))
        return self.spark.read.schema(StructType(fields)).option("basePath", self.data_path).parquet(*sorted(folders))

    def read_at(self, snapshot) -> DataFrame:
        """Rows of one snapshot time, reading only that snapshot's partition."""
        moment = to_datetime(snapshot)
        rows = self._read_partitioned().where(F.col(PARTITION) == self._part_of(moment)).drop(PARTITION)
        return rows.where(F.col(self.entity.time_column) == time_literal(moment))

    # Writes --------------------------------------------------------------------------

    def _part_of(self, moment: datetime) -> str:
        return moment.strftime("%Y-%m" if self.granularity == "month" else "%Y-%m-%d")

    def _month(self) -> F.Column:
        return F.date_format(F.col(self.entity.time_column), _GRANULARITY[self.granularity])

    def _write_months(self, df: DataFrame) -> dict[str, str]:
        """Write rows into new folders, gathered by partition; returns the partitions and the write's name."""
        write = uuid.uuid4().hex[:12]
        (
            df.withColumns({PARTITION: self._month(), WRITE: F.lit(write)})
            .hint("rebalance", PARTITION)
            .write.mode("append")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .partitionBy(PARTITION, WRITE)
            .parquet(self.data_path)
        )
        parts = [name.partition("=")[2] for name in list_children(self.spark, self.data_path) if name.startswith(f"{PARTITION}=")]
        return {part: write for part in parts if path_exists(self.spark, f"{self.data_path}/{PARTITION}={part}/{WRITE}={write}")}

    def create(self, df: DataFrame, materialized: bool = False, record: dict[str, str] | None = None) -> None:
        """Create the store from ``df`` (its first load); an existing store is refused."""
        if self.exists():
            raise FileExistsError(f"feature store at {self.path} already exists")
        key = self.entity.key
        if not materialized:
            df = materialize(df)
        check_keys(df, key, "initial rows")
        ordered = df.select(*key, *[c for c in df.columns if c not in key])
        self._switch(_nullable(ordered.schema), self._write_months(ordered), record=record)

    def merge(self, updates: DataFrame, materialized: bool = False, replaced: Sequence[datetime] = (),
              run: str | None = None) -> None:
        """Merge feature values by key, adding new columns.

        Where a key is incoming, its columns take the incoming values, even
        null; other columns keep stored values (null for new keys).  Stored
        keys not incoming keep all values and read new columns as null.
        Merging the same rows again changes nothing.  Stored rows of the snapshot
        times in ``replaced`` are removed unless their key is incoming.

        The updates are computed once (``materialized`` says they already are,
        for example when read from stored results); keys are checked and the
        touched months listed in the same pass.  With the name of a ``run`` they are kept
        beside the store, and :meth:`undo` can take the run back.
        """
        key = self.entity.key
        record = None
        if run is not None:
            record = {"run": run, "incoming": uuid.uuid4().hex[:12]}
            updates.write.parquet(f"{self.path}/_incoming/{record['incoming']}")
            updates = self.spark.read.parquet(f"{self.path}/_incoming/{record['incoming']}")
        elif not materialized:
            updates = materialize(updates)
        (months,) = check_keys(updates, key, extra=[F.collect_set(self._month()).alias("months")])
        if not self.exists():
            self.create(updates, materialized=True, record=record)
            return
        months = sorted({*months, *(self._part_of(moment) for moment in replaced)})
        stored = self._read_partitioned().where(F.col(PARTITION).isin(months)).drop(PARTITION)
        rows, schema = self._merged(stored, self.schema(), updates, replaced)
        self._switch(schema, self._write_months(rows), months, record)

    def _merged(self, stored: DataFrame, stored_schema: StructType, updates: DataFrame,
                replaced: Sequence[datetime] = ()) -> tuple[DataFrame, StructType]:
        """Stored rows with the updates merged in, and their schema."""
        key = self.entity.key
        stored_names = [f.name for f in stored_schema.fields]
        incoming = [c for c in updates.columns if c not in key]
        added = [f for f in updates.schema.fields if f.name not in stored_names]
        for f in updates.schema.fields:
            if f.name in stored_names and stored_schema[f.name].dataType != f.dataType:
                raise TypeError(f"column {f.name} is {stored_schema[f.name].dataType.simpleString()} in the "
                                f"store but {f.dataType.simpleString()} in the update")
        new_schema = StructType(stored_schema.fields + [StructField(f.name, f.dataType, True) for f in added])

        left = stored.withColumn("_stored", F.lit(True))
        right = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in incoming]).withColumn("_in", F.lit(True))
        joined = left.join(right, key, "full_outer")
        if replaced:
            outdated = reduce(lambda a, b: a | b, [F.col(self.entity.time_column) == time_literal(moment) for moment in replaced])
            joined = joined.where(F.col("_in").isNotNull() | ~outdated)
        columns = []
        for f in new_schema.fields:
            if f.name in key:
                columns.append(F.col(f.name))
            elif f.name in incoming:
                columns.append(F.when(F.col("_in"), F.col(f"_new_{f.name}")).otherwise(
                    F.col(f.name) if f.name in stored_names else F.lit(None)).cast(f.dataType).alias(f.name))
            else:
                columns.append(F.col(f.name))
        return joined.select(*columns), new_schema

    def runs(self) -> dict[int, dict[str, str]]:
        """What each version records: ``run`` and ``incoming`` of a named merge, ``undone`` of an undo, or nothing."""
        return {version: self._state(version).get("record", {}) for version in self.versions()}

    def undo(self, run: str) -> None:
        """Take back a named run; later runs keep what they stored.

        The rows of the version before the run are merged anew with every later run that still
        counts, for the partitions that changed since, and become one new version.  A run that is already undone
        is left so.  A run without a record is refused, and so is one with other writes after it, since these
        cannot be repeated; the store then stays as it is.
        """
        undone: set[int] = set()
        made: dict[str, list[int]] = {}
        records = self.runs()
        for version, record in records.items():
            if "run" in record:
                made.setdefault(record["run"], []).append(version)
            elif "undone" in record:
                undone.update(v for v in made[record["undone"]])
        if run not in made:
            raise UndoError(f"no run {run!r} is recorded in the store at {self.path}")
        if undone.issuperset(made[run]):
            return
        undone.update(made[run])
        start = min(undone) - 1
        later = {version: record for version, record in records.items() if version > start}
        if start < 1 or not all(later.values()):
            raise UndoError(f"run {run!r} cannot be undone: the store was created by it or written without a record since")
        before, now = self.writes(start), self.writes(max(records))
        changed = sorted(part for part in before.keys() | now.keys() if before.get(part) != now.get(part))
        schema = StructType.fromJson(self._state(start)["schema"])
        rows = self._read_partitioned(start).where(F.col(PARTITION).isin(changed)).drop(PARTITION)
        for version, record in later.items():
            if "run" in record and version not in undone:
                rows, schema = self._merged(rows, schema, self.spark.read.parquet(f"{self.path}/_incoming/{record['incoming']}"))
        self._switch(schema, self._write_months(rows), changed, {"undone": run})

    def drop_features(self, names: Sequence[str]) -> None:
        """Remove feature columns from every stored month."""
        key = self.entity.key
        names = list(names)
        if not names:
            raise ValueError("no features selected for deletion")
        if any(n in key for n in names):
            raise ValueError(f"key columns {key} cannot be deleted")
        schema = self.schema()
        unknown = [n for n in names if n not in schema.names]
        if unknown:
            raise ValueError(f"features {unknown} are not stored")
        kept = StructType([f for f in schema.fields if f.name not in names])
        self._switch(kept, self._write_months(self.read().select(*kept.names)))


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
