"""Settings objects: entities, durations, time windows and where tables live.

Everything that a feature job needs to know about its environment is held in
small frozen dataclasses, so a job is a plain function of its settings and its
input frames.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql.types import DataType, LongType, TimestampNTZType

_DURATION = re.compile(r"^\s*([+-]?)(\d+)\s*([dhw])\s*$")
_UNITS = {"d": timedelta(days=1), "h": timedelta(hours=1), "w": timedelta(weeks=1)}

ENVIRONMENTS = ("dev", "test", "prod", "rc")


def parse_duration(text: str) -> timedelta:
    """Parse a signed duration such as ``14d``, ``-5d``, ``12h`` or ``2w``."""
    match = _DURATION.match(text) if isinstance(text, str) else None
    if not match:
        raise ValueError(f"bad duration {text!r}: expected a signed integer and a unit d, h or w")
    sign, amount, unit = match.groups()
    value = int(amount) * _UNITS[unit]
    return -value if sign == "-" else value


def to_datetime(value: datetime | date | str) -> datetime:
    """Accept a datetime, a date (taken as midnight) or ISO text."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value).strip())


@dataclass(frozen=True)
class TimeWindow:
    """A trailing look-back period such as the last 14 days."""

    label: str

    @property
    def length(self) -> timedelta:
        length = parse_duration(self.label)
        if length <= timedelta(0):
            raise ValueError(f"time window {self.label!r} must be positive")
        return length


def time_windows(labels) -> tuple[TimeWindow, ...]:
    """Windows sorted from shortest to longest; duplicates are rejected."""
    windows = tuple(sorted((TimeWindow(str(lbl)) for lbl in labels), key=lambda w: w.length))
    if not windows:
        raise ValueError("at least one time window is needed")
    if len({w.length for w in windows}) != len(windows):
        raise ValueError(f"duplicate time windows in {list(labels)}")
    return windows


DEFAULT_WINDOWS = ("14d", "30d", "90d")


@dataclass(frozen=True)
class Entity:
    """What features describe: an id column and the snapshot-time column."""

    name: str
    id_column: str
    id_type: DataType = field(default_factory=LongType)
    time_column: str = "timestamp"
    time_type: DataType = field(default_factory=TimestampNTZType)

    @property
    def key(self) -> list[str]:
        return [self.id_column, self.time_column]


ACCOUNT = Entity("account", "account_id")
MERCHANT = Entity("merchant", "merchant_id")


@dataclass(frozen=True)
class Settings:
    """Where an environment keeps its tables.

    Catalog identifiers ``db.table`` resolve to the name ``<env>_<db>.<table>``
    and to the path ``<base_path>/<db>/<table>``; the base path is per
    environment so ``dev`` and ``prod`` never share files.
    """

    base_path: str
    env: str = "dev"
    table_format: str = "parquet"
    feature_db: str = "feature_store"
    target_db: str = "target_store"
    #: Whether tables are registered in the catalog or live at their paths only.
    register_tables: bool = True

    def __post_init__(self):
        if self.env not in ENVIRONMENTS:
            raise ValueError(f"unknown environment {self.env!r}; expected one of {ENVIRONMENTS}")

    def table_name(self, identifier: str) -> str:
        db, table = _split_identifier(identifier)
        return f"{self.env}_{db}.{table}"

    def database_name(self, identifier: str) -> str:
        return f"{self.env}_{_split_identifier(identifier)[0]}"

    def table_path(self, identifier: str) -> str:
        db, table = _split_identifier(identifier)
        return f"{self.base_path.rstrip('/')}/{db}/{table}"

    def feature_table(self, entity: Entity) -> str:
        return f"{self.feature_db}.features_{entity.name}"

    def catalog_table(self) -> str:
        return f"{self.feature_db}.feature_catalog"

    def target_table(self, entity: Entity) -> str:
        return f"{self.target_db}.targets_{entity.name}"

    def target_enum_table(self) -> str:
        return f"{self.target_db}.target_types"

    def metadata_path(self) -> str:
        return f"{self.base_path.rstrip('/')}/_export/metadata"

    def checkpoint_path(self) -> str:
        return f"{self.base_path.rstrip('/')}/_checkpoints"


def _split_identifier(identifier: str) -> tuple[str, str]:
    parts = identifier.split(".")
    if len(parts) != 2 or not all(re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", p) for p in parts):
        raise ValueError(f"table identifier {identifier!r} must look like 'database.table'")
    return parts[0], parts[1]
