"""Export to a database table over JDBC.

Arrays have no portable SQL type, so they are sent as JSON array text.  The
write runs in parallel over ``num_partitions`` connections with batched
inserts; ``mode="overwrite"`` replaces the table's content.  The password is
looked up at run time (by default from an environment variable named in the
settings), never stored in code or configuration files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    user: str | None = None
    password_secret: str | None = None
    driver: str | None = None
    batch_size: int = 10_000
    num_partitions: int = 8
    options: dict = field(default_factory=dict)


def env_secret(name: str) -> str:
    """Default secret lookup: an environment variable."""
    value = os.environ.get(name)
    if value is None:
        raise KeyError(f"secret {name!r} is not available")
    return value


def jdbc_payload(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text (arrays like ``["atm","pos"]``); null stays null."""
    columns = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            columns.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            columns.append(F.col(f.name))
    return df.select(*columns)


def export_jdbc(df: DataFrame, target: JdbcTarget, mode: str = "overwrite",
                secret_lookup: Callable[[str], str] = env_secret) -> None:
    """Write ``df`` to ``target.table``; with ``overwrite`` the table is replaced as a whole."""
    payload = jdbc_payload(df)
    writer = (
        payload.write.format("jdbc").mode(mode)
        .option("url", target.url).option("dbtable", target.table)
        .option("batchsize", str(target.batch_size)).option("numPartitions", str(target.num_partitions))
    )
    if target.driver:
        writer = writer.option("driver", target.driver)
    if target.user:
        writer = writer.option("user", target.user)
    if target.password_secret:
        writer = writer.option("password", secret_lookup(target.password_secret))
    for key, value in target.options.items():
        writer = writer.option(key, value)
    writer.save()
