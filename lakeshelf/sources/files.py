"""File scans: CSV, JSON lines, Parquet and Delta.

Text formats are read with a declared schema (never inferred) and with the
same options the sinks write with, so a round trip keeps nulls apart from empty
text, keeps spaces, quotes, line breaks and Unicode, and keeps microseconds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marker written for null in CSV so that an empty string stays an empty string.
CSV_NULL = "\\N"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT + "XXX",
    "mode": "FAILFAST",
}

JSON_OPTIONS = {
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT + "XXX",
    "mode": "FAILFAST",
}


class DeltaUnavailableError(RuntimeError):
    """Raised when the Delta Lake connector is not on the classpath."""


def read_csv(spark: SparkSession, path: str, schema: StructType, options: dict | None = None) -> DataFrame:
    """Scan CSV files written by :func:`lakeshelf.sinks.files.write_csv`."""
    return spark.read.schema(schema).options(**{**CSV_OPTIONS, **(options or {})}).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType, options: dict | None = None) -> DataFrame:
    """Scan JSON-lines files, one object per line, with a declared schema."""
    return spark.read.schema(schema).options(**{**JSON_OPTIONS, **(options or {})}).json(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 options: dict | None = None) -> DataFrame:
    """Scan Parquet files; a schema, when given, is applied instead of the footers'."""
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def union_schema(*schemas: StructType) -> StructType:
    """Fields of all schemas in order of first appearance; a name must keep one type."""
    fields: dict = {}
    for schema in schemas:
        for f in schema.fields:
            if f.name in fields and fields[f.name].dataType != f.dataType:
                raise ValueError(f"column {f.name} has two types: {fields[f.name].dataType} and {f.dataType}")
            fields.setdefault(f.name, f)
    return StructType(list(fields.values()))


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` kept as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def delta_available(spark: SparkSession) -> bool:
    """Whether the session can resolve the ``delta`` data source."""
    try:
        spark.read.format("delta").load("/nonexistent-lakeshelf-delta-probe").schema
    except AnalysisException as exc:
        return "DATA_SOURCE_NOT_FOUND" not in str(exc)
    except Exception as exc:
        return "DATA_SOURCE_NOT_FOUND" not in str(exc)
    return True


def require_delta(spark: SparkSession) -> None:
    if not delta_available(spark):
        raise DeltaUnavailableError(
            "the Delta Lake connector is not installed in this session; add the delta-spark "
            "package to read or write Delta tables (nothing was read or written)"
        )


def read_delta(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Scan a Delta table path at its latest version.

    Without the connector this raises :class:`DeltaUnavailableError`; it never
    falls back to reading the Parquet files under the path.
    """
    require_delta(spark)
    return spark.read.format("delta").options(**(options or {})).load(path)
