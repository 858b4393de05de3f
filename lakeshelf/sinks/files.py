"""File sinks: four formats by four save modes.

``append`` adds files, ``overwrite`` replaces the folder's content,
``ignore`` does nothing when the folder exists and ``errorifexists`` fails
with a path-exists error.  Every sink takes ``(df, path, partition_by=None,
options=None)``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lakeshelf.sources.files import CSV_OPTIONS, JSON_OPTIONS, require_delta

MODES = ("append", "overwrite", "ignore", "errorifexists")

_CSV_WRITE = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}
_CSV_WRITE["quoteAll"] = "true"
#: Rows may hold line breaks, so a CSV file is read by one task: files are kept small instead.
CSV_FILE_ROWS = 250_000
_CSV_WRITE["maxRecordsPerFile"] = str(CSV_FILE_ROWS)
_JSON_WRITE = {k: v for k, v in JSON_OPTIONS.items() if k != "mode"}
_JSON_WRITE["ignoreNullFields"] = "false"


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str] | None, options: dict | None):
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {MODES}")
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def write_csv(df: DataFrame, path: str, mode: str, partition_by=None, options=None) -> None:
    _writer(df, mode, partition_by, {**_CSV_WRITE, **(options or {})}).csv(path)


def write_json(df: DataFrame, path: str, mode: str, partition_by=None, options=None) -> None:
    _writer(df, mode, partition_by, {**_JSON_WRITE, **(options or {})}).json(path)


def write_parquet(df: DataFrame, path: str, mode: str, partition_by=None, options=None) -> None:
    _writer(df, mode, partition_by, options).parquet(path)


def write_delta(df: DataFrame, path: str, mode: str, partition_by=None, options=None) -> None:
    """Write a Delta table; without the connector, fail before writing any file."""
    require_delta(df.sparkSession)
    _writer(df, mode, partition_by, options).format("delta").save(path)


def csv_append(df, path, partition_by=None, options=None):
    write_csv(df, path, "append", partition_by, options)


def csv_overwrite(df, path, partition_by=None, options=None):
    write_csv(df, path, "overwrite", partition_by, options)


def csv_write_ignore(df, path, partition_by=None, options=None):
    write_csv(df, path, "ignore", partition_by, options)


def csv_write_errorifexists(df, path, partition_by=None, options=None):
    write_csv(df, path, "errorifexists", partition_by, options)


def json_append(df, path, partition_by=None, options=None):
    write_json(df, path, "append", partition_by, options)


def json_overwrite(df, path, partition_by=None, options=None):
    write_json(df, path, "overwrite", partition_by, options)


def json_write_ignore(df, path, partition_by=None, options=None):
    write_json(df, path, "ignore", partition_by, options)


def json_write_errorifexists(df, path, partition_by=None, options=None):
    write_json(df, path, "errorifexists", partition_by, options)


def parquet_append(df, path, partition_by=None, options=None):
    write_parquet(df, path, "append", partition_by, options)


def parquet_overwrite(df, path, partition_by=None, options=None):
    write_parquet(df, path, "overwrite", partition_by, options)


def parquet_write_ignore(df, path, partition_by=None, options=None):
    write_parquet(df, path, "ignore", partition_by, options)


def parquet_write_errorifexists(df, path, partition_by=None, options=None):
    write_parquet(df, path, "errorifexists", partition_by, options)


def delta_append(df, path, partition_by=None, options=None):
    write_delta(df, path, "append", partition_by, options)


def delta_overwrite(df, path, partition_by=None, options=None):
    write_delta(df, path, "overwrite", partition_by, options)


def delta_write_ignore(df, path, partition_by=None, options=None):
    write_delta(df, path, "ignore", partition_by, options)


def delta_write_errorifexists(df, path, partition_by=None, options=None):
    write_delta(df, path, "errorifexists", partition_by, options)


SNAPSHOT_DATE = "snapshot_date"


def write_by_snapshot_date(df: DataFrame, path: str, time_column: str = "timestamp") -> None:
    """Write a feature group as Parquet with one folder per snapshot date, replacing the folder."""
    dated = df.withColumn(SNAPSHOT_DATE, F.to_date(F.col(time_column)))
    write_parquet(dated, path, "overwrite", partition_by=[SNAPSHOT_DATE],
                  options={"partitionOverwriteMode": "static"})


def read_by_snapshot_date(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_by_snapshot_date` with the group's schema."""
    full = StructType(schema.fields + [StructField(SNAPSHOT_DATE, DateType())])
    return spark.read.schema(full).parquet(path).select(*schema.names)
