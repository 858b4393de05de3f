"""Attach snapshot times to source rows.

Three ways to give rows a snapshot time ``timestamp``:

* :func:`with_timestamps` - one run time for every row (the daily run);
* :func:`expand_to_snapshots` - a list of run times fixed in advance (backfills,
  rolling daily snapshots): each row is copied to the snapshots whose widest
  window holds it, without any join;
* :func:`with_target_timestamps` - per-entity times from labelled events: a
  range join, bucketed by calendar day so that a hot id is spread over many
  join keys.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.config import Entity, parse_duration, time_windows, to_datetime
from lakeshelf.functions.joins import join_dimension
from lakeshelf.functions.time import shift, time_literal, widest
from lakeshelf.session import materialize

#: Pairs of a snapshot and a row that one task forms, about.
TASK_PAIRS = 4_000_000


def _snapshot_time(snapshot, shift_by: str | timedelta) -> datetime:
    delta = parse_duration(shift_by) if isinstance(shift_by, str) else shift_by
    return to_datetime(snapshot) + delta


def with_timestamps(df: DataFrame, entity: Entity, time_column: str, snapshot, shift_by="-0d") -> DataFrame:
    """Rows before the run's snapshot time, each given ``timestamp`` = that time.

    The snapshot is ``snapshot + shift_by``.  Rows with a null id or event time
    are dropped, as are rows at or after the snapshot.
    """
    moment = _snapshot_time(snapshot, shift_by)
    ts = time_literal(moment, df.schema[time_column].dataType)
    t = F.col(time_column)
    return (
        df.where(F.col(entity.id_column).isNotNull() & t.isNotNull() & (t < ts))
        .withColumn(entity.time_column, ts)
    )


def target_snapshots(targets: DataFrame, entity: Entity, target_ids: Sequence[str] | str | None,
                     date_from, date_to, shift_by="-5d", time_column: str = "event_time",
                     target_column: str = "target_id", keep_target: bool = False) -> DataFrame:
    """Distinct ``(id, timestamp)`` snapshot times from labelled events.

    Events count when their target id matches exactly (any non-null id when
    ``target_ids`` is None) and the date of their event time lies in
    ``[date_from, date_to]`` (both days included).  The snapshot is the event
    time moved by ``shift_by``; time of day is kept.  With ``keep_target`` the
    target id stays in the key.
    """
    first = to_datetime(date_from).date()
    last = to_datetime(date_to).date()
    delta = parse_duration(shift_by) if isinstance(shift_by, str) else shift_by
    t = F.col(time_column)
    target = F.col(target_column)
    if target_ids is None:
        chosen = target.isNotNull()
    else:
        chosen = target.isin([target_ids] if isinstance(target_ids, str) else list(target_ids))
    keys = [F.col(entity.id_column), shift(t, delta).alias(entity.time_column)]
    if keep_target:
        keys.append(target)
    return (
        targets.where(
            F.col(entity.id_column).isNotNull() & t.isNotNull() & chosen
            & (t >= time_literal(first)) & (t < time_literal(last + timedelta(days=1)))
        )
        .select(*keys)
        .distinct()
    )


def with_target_timestamps(df: DataFrame, snapshots: DataFrame, entity: Entity, time_column: str,
                           max_window="90d") -> DataFrame:
    """Pair each snapshot ``(id, T)`` with the id's rows in ``[T - max_window, T)``.

    The join is an equi-join on ``(id, calendar day)``: each snapshot is spread
    over the days its window touches, and each source row carries its own day.
    Hot ids are thereby split across many join keys, and the exact time bounds
    are applied as a residual filter.  Pairs are counted first, so that tasks form
    about as many each, however many a single day of one id has.  Snapshots should
    be distinct, otherwise rows repeat.
    """
    span = parse_duration(max_window) if isinstance(max_window, str) else max_window
    idc, tsc = entity.id_column, entity.time_column
    t = F.col(time_column)
    snaps = (
        snapshots.select(idc, tsc)
        .where(F.col(idc).isNotNull() & F.col(tsc).isNotNull())
        .withColumn("_day", F.explode(F.sequence(F.to_date(F.col(tsc) - F.lit(span)), F.to_date(F.col(tsc)))))
    )
    rows = df.where(F.col(idc).isNotNull() & t.isNotNull()).withColumn("_day", F.to_date(t))
    rows, snaps, keys = _spread_pairs(rows, snaps, [idc, "_day"])
    joined = rows.join(snaps, keys, "inner")
    ts = F.col(tsc)
    kept = joined.where((t >= ts - F.lit(span)) & (t < ts))
    return kept.select(*[c for c in df.columns if c != tsc], tsc)


def _spread_pairs(rows: DataFrame, snaps: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of a join on ``keys``, dealt out by the number of pairs, and the keys to join them on.

    The rows of a key with too many pairs for one task are divided into parts, and its snapshots go to each part.
    """
    pairs = (rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
             .join(snaps.groupBy(*keys).agg(F.count("*").alias("_snaps")), keys)
             .select(*keys, (F.col("_rows") * F.col("_snaps")).alias("_pairs")))
    pairs = materialize(pairs)
    total = pairs.agg(F.sum("_pairs")).first()[0] or 0
    if total <= TASK_PAIRS:
        return rows, snaps, keys
    busy = pairs.where(F.col("_pairs") > TASK_PAIRS).select(
        *[F.col(key).alias(f"_busy_{key}") for key in keys], F.ceil(F.col("_pairs") / TASK_PAIRS).alias("_parts"))
    tasks = max(-(-total // TASK_PAIRS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hashed = [name for name, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    parts = F.coalesce("_parts", F.lit(1))

    def dealt(side: DataFrame, part) -> DataFrame:
        same = [F.col(key) == F.col(f"_busy_{key}") for key in keys]
        return (join_dimension(side, busy, same[0] & same[1], "left").withColumn("_part", part)
                .drop("_parts", *[f"_busy_{key}" for key in keys]).repartition(tasks, *keys, "_part"))

    return (dealt(rows, F.pmod(F.xxhash64(*hashed), parts)), dealt(snaps, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))),
            [*keys, "_part"])


def expand_to_snapshots(df: DataFrame, entity: Entity, time_column: str, snapshots: Sequence,
                        windows=("14d", "30d", "90d")) -> DataFrame:
    """Copy each row to every listed snapshot whose widest window holds it.

    ``snapshots`` is a fixed list of run times (for example every midnight of a
    month).  No join is needed.  On a regular grid (a constant step) each row
    computes the first and last snapshot index that cover it and explodes that
    integer range; other lists are filtered from a literal array.
    """
    moments = sorted({to_datetime(s) for s in snapshots})
    if not moments:
        raise ValueError("at least one snapshot time is needed")
    span = widest(time_windows(windows)).length
    source_type = df.schema[time_column].dataType
    t = F.col(time_column)
    first, last = moments[0], moments[-1]
    rows = df.where(
        F.col(entity.id_column).isNotNull() & t.isNotNull()
        & (t >= time_literal(first - span, source_type)) & (t < time_literal(last, source_type))
    )
    steps = {b - a for a, b in zip(moments, moments[1:])}
    if len(steps) == 1 and _session_is_utc(df):
        return _expand_on_grid(rows, entity, t, first, steps.pop(), len(moments), span, source_type)
    times = F.array(*[time_literal(m, source_type) for m in moments])
    covering = F.filter(times, lambda T: (t < T) & (t >= T - F.lit(span)))
    return rows.withColumn(entity.time_column, F.explode(covering))


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "Universal"}


def _session_is_utc(df: DataFrame) -> bool:
    """Time arithmetic below goes through the session zone; only UTC keeps it exact."""
    return df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC") in _UTC_NAMES


def _expand_on_grid(rows: DataFrame, entity: Entity, t, first: datetime, step: timedelta, count: int,
                    span: timedelta, source_type) -> DataFrame:
    """Snapshots ``first + k * step`` (``0 <= k < count``) with ``t < T <= t + span``."""
    unit = 1_000_000
    step_us = int(step.total_seconds() * unit)
    span_us = int(span.total_seconds() * unit)
    start = time_literal(first, source_type)
    offset = F.timestamp_diff("MICROSECOND", start, t)
    # Smallest k with T > t, and largest k with T <= t + span (integer division rounds down).
    low = F.greatest(F.lit(0).cast("long"), F.floor(offset / F.lit(step_us)).cast("long") + 1)
    high = F.least(F.lit(count - 1).cast("long"), F.floor((offset + F.lit(span_us)) / F.lit(step_us)).cast("long"))
    ks = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))
    expanded = rows.withColumn("_k", F.explode(ks))
    snapshot = F.timestamp_add("MICROSECOND", F.col("_k") * F.lit(step_us), start)
    return expanded.withColumn(entity.time_column, snapshot.cast(source_type)).drop("_k")


def month_starts(first: date | str, last: date | str) -> list[datetime]:
    """Midnight of the first day of every month from ``first`` to ``last``."""
    start, end = to_datetime(first), to_datetime(last)
    out, y, m = [], start.year, start.month
    if start.day != 1 or start.time() != datetime.min.time():
        m += 1
        if m == 13:
            y, m = y + 1, 1
    while datetime(y, m, 1) <= end:
        out.append(datetime(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def day_starts(first: date | str, last: date | str) -> list[datetime]:
    """Midnight of every day from ``first`` to ``last``, both included."""
    start, end = to_datetime(first), to_datetime(last)
    out, day = [], datetime(start.year, start.month, start.day)
    if day < start:
        day += timedelta(days=1)
    while day <= end:
        out.append(day)
        day += timedelta(days=1)
    return out
