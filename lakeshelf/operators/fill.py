"""Fill values: replace a feature's nulls with its declared default.

Fill values are kept as text in the feature catalog (``'0'``, ``'[]'``).  They
are parsed against the column's Spark type before any job runs, so a value that
does not fit raises at once instead of being silently skipped.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DecimalType, DoubleType, FloatType, IntegralType, StringType,
)


def parse_fill(text: str | None, data_type: DataType):
    """The Python value of a fill given as text, checked against ``data_type``."""
    if text is None:
        return None
    try:
        if isinstance(data_type, IntegralType):
            if not str(text).strip().lstrip("+-").isdigit():
                raise ValueError
            return int(text)
        if isinstance(data_type, DecimalType):
            value = Decimal(str(text).strip())
            if value != value.quantize(Decimal(1).scaleb(-data_type.scale)):
                raise ValueError
            digits = len(value.quantize(Decimal(1)).copy_abs().to_eng_string().lstrip("0")) or 1
            if digits > data_type.precision - data_type.scale:
                raise ValueError
            return value
        if isinstance(data_type, (DoubleType, FloatType)):
            return float(text)
        if isinstance(data_type, BooleanType):
            lowered = str(text).strip().lower()
            if lowered not in ("true", "false"):
                raise ValueError
            return lowered == "true"
        if isinstance(data_type, StringType):
            return str(text)
        if isinstance(data_type, ArrayType):
            values = json.loads(text)
            if not isinstance(values, list):
                raise ValueError
            return [parse_fill(v if isinstance(v, str) or v is None else json.dumps(v), data_type.elementType)
                    for v in values]
    except (ValueError, InvalidOperation, json.JSONDecodeError) as exc:
        raise ValueError(f"fill value {text!r} does not fit type {data_type.simpleString()}") from exc
    raise ValueError(f"no fill values for type {data_type.simpleString()}")


def fill_literal(value, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        items = [F.lit(v) for v in value]
        array = F.array(*items) if items else F.array()
        return array.cast(data_type)
    return F.lit(value).cast(data_type)


def fillna_with(df: DataFrame, fills: dict[str, str | None]) -> DataFrame:
    """Replace nulls of each named column by its fill value, in one projection.

    ``fills`` maps column names to fill values as text; ``None`` means no fill.
    Columns not in ``fills`` pass through.  Unknown columns raise.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in fills if c not in schema]
    if unknown:
        raise ValueError(f"fill values given for columns the frame lacks: {unknown}")
    parsed = {c: parse_fill(v, schema[c]) for c, v in fills.items() if v is not None}
    columns = [
        F.coalesce(F.col(name), fill_literal(parsed[name], schema[name])).alias(name) if name in parsed
        else F.col(name)
        for name in df.columns
    ]
    return df.select(*columns)


def fills_from_catalog(catalog: DataFrame, entity: str, columns) -> dict[str, str | None]:
    """Fill values the catalog declares for ``entity``'s features among ``columns``.

    The catalog holds one row per feature (a few hundred at most), so it is read
    to the driver as metadata.
    """
    wanted = list(columns)
    rows = (
        catalog.where((F.col("entity") == entity) & F.col("feature").isin(wanted))
        .select("feature", "fillna_value").distinct().collect()
    )
    found: dict[str, str | None] = {}
    for row in rows:
        if row.feature in found and found[row.feature] != row.fillna_value:
            raise ValueError(f"catalog declares two fill values for {entity}.{row.feature}")
        found[row.feature] = row.fillna_value
    return found
