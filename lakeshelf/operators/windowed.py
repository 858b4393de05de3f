"""Trailing-window features: bind windows to rows, then aggregate once for all windows.

``make_windowed`` keeps the rows inside the widest window of their snapshot and
marks membership of every window with a boolean column.  ``time_windowed``
turns a list of :class:`Agg` specs into one ``groupBy(id, snapshot).agg(...)``
so all windows share a single scan and a single shuffle with map-side partial
aggregation.

Exact distinct counts over several windows would make Spark expand every row
once per window.  Instead, when such counts are asked for, the aggregation runs
in two levels: first by ``(id, snapshot, value)`` (each distinct value's latest
time tells which windows saw it, and every other feature is reduced to a
mergeable partial), then by ``(id, snapshot)``.  Both levels aggregate map-side,
so a hot id is cut down inside each task before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from lakeshelf.config import Entity, TimeWindow, time_windows
from lakeshelf.functions.time import time_literal, widest, window_column

_KINDS = ("count", "sum", "mean", "min", "max", "distinct", "approx_distinct", "set", "latest", "approx_median")


@dataclass(frozen=True)
class Agg:
    """One windowed feature: a name template and an aggregate applied per window.

    ``template`` may hold ``{time_window}``; it is expanded per window.  Rows
    count only where ``condition`` holds (when given).  ``windows`` limits the
    feature to some of the frame's windows.
    """

    template: str
    kind: str
    column: str | None = None
    condition: Callable[[], Column] | None = None
    windows: tuple[str, ...] | None = None
    order_by: tuple[str, ...] = ()
    cast: DataType | None = None
    lg_k: int = 12
    accuracy: int = 10000
    skip_nulls: bool = True

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown aggregate kind {self.kind!r}")
        if self.kind != "count" and self.column is None:
            raise ValueError(f"aggregate {self.template!r} of kind {self.kind} needs a column")
        if self.kind == "latest" and not self.order_by:
            raise ValueError(f"aggregate {self.template!r} of kind latest needs order_by columns")

    def name(self, window: TimeWindow) -> str:
        return self.template.replace("{time_window}", window.label)

    def applies_to(self, windows: Sequence[TimeWindow]) -> list[TimeWindow]:
        if self.windows is None:
            return list(windows)
        known = {w.label: w for w in windows}
        missing = [lbl for lbl in self.windows if lbl not in known]
        if missing:
            raise ValueError(f"feature {self.template!r} asks for windows {missing} the frame does not have")
        return [known[lbl] for lbl in self.windows]


# Builders for the common aggregates -------------------------------------------------

def count_rows(template: str, condition=None, windows=None) -> Agg:
    return Agg(template, "count", condition=condition, windows=windows)


def sum_of(template: str, column: str, condition=None, windows=None, cast=None) -> Agg:
    return Agg(template, "sum", column, condition=condition, windows=windows, cast=cast)


def mean_of(template: str, column: str, windows=None) -> Agg:
    return Agg(template, "mean", column, windows=windows)


def min_of(template: str, column: str, windows=None) -> Agg:
    return Agg(template, "min", column, windows=windows)


def max_of(template: str, column: str, windows=None) -> Agg:
    return Agg(template, "max", column, windows=windows)


def distinct_count_of(template: str, column: str, windows=None) -> Agg:
    return Agg(template, "distinct", column, windows=windows)


def approx_distinct_count_of(template: str, column: str, windows=None, lg_k: int = 12) -> Agg:
    """Distinct count from a mergeable HLL sketch of ``2**lg_k`` slots (about 1.6% error at 12).

    Small counts are kept as exact hash coupons, so they come out exact; the
    sketch size per key is bounded however many values a hot key has.
    """
    return Agg(template, "approx_distinct", column, windows=windows, lg_k=lg_k)


def set_of(template: str, column: str, windows=None) -> Agg:
    return Agg(template, "set", column, windows=windows)


def latest_of(template: str, column: str, order_by: Sequence[str], windows=None, skip_nulls: bool = True) -> Agg:
    """Value of the latest row by ``order_by``; with ``skip_nulls`` the latest row holding a value."""
    return Agg(template, "latest", column, windows=windows, order_by=tuple(order_by), skip_nulls=skip_nulls)


def approx_median_of(template: str, column: str, windows=None, accuracy: int = 10000) -> Agg:
    return Agg(template, "approx_median", column, windows=windows, accuracy=accuracy)


# Binding windows -----------------------------------------------------------------------

@dataclass(frozen=True)
class WindowedFrame:
    """Rows inside the widest window of their snapshot, with one flag per window.

    ``snapshot`` is set when every row shares one snapshot time; aggregation
    then groups by the id alone, so the result stays partitioned by the id.
    """

    df: DataFrame
    entity: Entity
    time_column: str
    windows: tuple[TimeWindow, ...] = field(default_factory=tuple)
    snapshot: datetime | None = None

    def time_windowed(self, *aggs: Agg) -> DataFrame:
        return time_windowed(self, aggs)

    def group_keys(self) -> list[str]:
        return [self.entity.id_column] if self.snapshot is not None else self.entity.key

    def with_snapshot(self, result: DataFrame) -> DataFrame:
        """Put the shared snapshot column back after the id when it was left out."""
        if self.snapshot is None:
            return result
        idc, tsc = self.entity.id_column, self.entity.time_column
        others = [c for c in result.columns if c not in (idc, tsc)]
        ts = time_literal(self.snapshot, self.df.schema[self.time_column].dataType)
        return result.select(idc, ts.alias(tsc), *others)

    def narrowed(self, columns: Sequence[str]) -> "WindowedFrame":
        """The same rows with the key, the event time, the window flags and ``columns`` only."""
        wanted = {*self.entity.key, self.time_column, *columns, *map(window_column, self.windows)}
        return replace(self, df=self.df.select(*[name for name in self.df.columns if name in wanted]))

    def cache(self) -> "WindowedFrame":
        return WindowedFrame(self.df.persist(), self.entity, self.time_column, self.windows, self.snapshot)

    def unpersist(self) -> None:
        self.df.unpersist()


def make_windowed(df: DataFrame, entity: Entity, time_column: str, windows=("14d", "30d", "90d"),
                  snapshot: datetime | None = None) -> WindowedFrame:
    """Keep rows in the widest window of their snapshot and flag each window.

    ``df`` carries the snapshot column ``entity.time_column``, or ``snapshot``
    gives one time shared by all rows.  Rows with a null id or event time are
    dropped.
    """
    bound = time_windows(windows)
    if snapshot is not None:
        ts = time_literal(snapshot, df.schema[time_column].dataType)
        if entity.time_column not in df.columns:
            df = df.withColumn(entity.time_column, ts)
    else:
        ts = F.col(entity.time_column)
    t = F.col(time_column)
    wide = widest(bound)
    kept = df.where(
        F.col(entity.id_column).isNotNull() & t.isNotNull()
        & (t >= ts - F.lit(wide.length)) & (t < ts)
    )
    # Kept rows have a time before the snapshot, so each window only needs its lower bound.
    flags = {window_column(w): t >= ts - F.lit(w.length) for w in bound}
    return WindowedFrame(kept.withColumns(flags), entity, time_column, bound, snapshot)


# Aggregating -----------------------------------------------------------------------------

def _value(agg: Agg) -> Column:
    return F.col(agg.column)


def _mask(agg: Agg, window: TimeWindow) -> Column:
    inside = F.col(window_column(window))
    if agg.condition is not None:
        inside = inside & F.coalesce(agg.condition(), F.lit(False))
    return inside


def _latest_mask(agg: Agg, mask: Column) -> Column:
    return mask & _value(agg).isNotNull() if agg.skip_nulls else mask


def _result_type(agg: Agg, frame: DataFrame) -> DataType | None:
    if agg.cast is not None:
        return agg.cast
    if agg.kind == "sum":
        source = frame.schema[agg.column].dataType
        if isinstance(source, DecimalType):
            return source
    return None


def _finish(agg: Agg, column: Column, frame: DataFrame) -> Column:
    target = _result_type(agg, frame)
    if agg.kind == "mean":
        return column.cast("double")
    return column.cast(target) if target is not None else column


def _mean(total: Column, count: Column, agg: Agg, frame: DataFrame) -> Column:
    """Mean as a double with a single rounding.

    For decimals the sum is scaled to a whole number first (exact in a double
    below 2**53), so dividing by ``count * 10**scale`` rounds once.
    """
    source = frame.schema[agg.column].dataType
    if isinstance(source, DecimalType) and source.scale > 0:
        scale = F.lit(10 ** source.scale)
        return F.try_divide((total * scale).cast("double"), (count * scale).cast("double"))
    return F.try_divide(total.cast("double"), count.cast("double"))


def _single_level(agg: Agg, window: TimeWindow, frame: DataFrame) -> Column:
    mask = _mask(agg, window)
    kind = agg.kind
    if kind == "count":
        expr = F.count_if(mask)
    elif kind == "sum":
        expr = F.sum(F.when(mask, _value(agg)))
    elif kind == "mean":
        masked = F.when(mask, _value(agg))
        expr = _mean(F.sum(masked), F.count(masked), agg, frame)
    elif kind == "min":
        expr = F.min(F.when(mask, _value(agg)))
    elif kind == "max":
        expr = F.max(F.when(mask, _value(agg)))
    elif kind == "distinct":
        expr = F.count_distinct(F.when(mask, _value(agg)))
    elif kind == "approx_distinct":
        expr = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(mask, _value(agg)), agg.lg_k)), F.lit(0))
    elif kind == "set":
        expr = F.sort_array(F.collect_set(F.when(mask, _value(agg))))
    elif kind == "latest":
        ordered = F.struct(*[F.col(c) for c in agg.order_by], _value(agg).alias("value"))
        expr = F.max(F.when(_latest_mask(agg, mask), ordered)).getField("value")
    else:
        expr = F.percentile_approx(F.when(mask, _value(agg)), 0.5, agg.accuracy)
    return _finish(agg, expr, frame).alias(agg.name(window))


_MERGEABLE = ("count", "sum", "mean", "min", "max", "latest", "distinct")


def time_windowed(frame: WindowedFrame, aggs: Sequence[Agg]) -> DataFrame:
    """One row per ``(id, snapshot)`` with a row in the widest window.

    Columns come out in the order of ``aggs``, each expanded over its windows
    from shortest to longest.
    """
    if not aggs:
        raise ValueError("time_windowed needs at least one aggregate")
    key = frame.group_keys()
    distinct_columns = {a.column for a in aggs if a.kind == "distinct"}
    distinct_exprs = {(a.column, w.label, a.condition) for a in aggs if a.kind == "distinct"
                      for w in a.applies_to(frame.windows)}
    two_level = (len(distinct_exprs) > 1 and len(distinct_columns) == 1
                 and all(a.kind in _MERGEABLE for a in aggs))
    if two_level:
        return _two_level(frame, aggs, distinct_columns.pop())
    columns = [_single_level(a, w, frame.df) for a in aggs for w in a.applies_to(frame.windows)]
    return frame.with_snapshot(frame.df.groupBy(*key).agg(*columns))


def _two_level(frame: WindowedFrame, aggs: Sequence[Agg], distinct_column: str) -> DataFrame:
    """Aggregate by (id, snapshot, value) into partials, then merge per (id, snapshot)."""
    key = frame.group_keys()
    df = frame.df
    t = F.col(frame.time_column)
    partials: list[Column] = []
    merges: list[Column] = []
    for agg in aggs:
        for window in agg.applies_to(frame.windows):
            name = agg.name(window)
            mask = _mask(agg, window)
            p = f"_p_{name}"
            kind = agg.kind
            if kind == "count":
                partials.append(F.count_if(mask).alias(p))
                merges.append(F.sum(p).cast("bigint").alias(name))
            elif kind == "sum":
                partials.append(F.sum(F.when(mask, _value(agg))).alias(p))
                merges.append(_finish(agg, F.sum(p), df).alias(name))
            elif kind in ("min", "max"):
                fn = F.min if kind == "min" else F.max
                partials.append(fn(F.when(mask, _value(agg))).alias(p))
                merges.append(fn(p).alias(name))
            elif kind == "mean":
                partials.append(F.sum(F.when(mask, _value(agg))).alias(p + "_s"))
                partials.append(F.count(F.when(mask, _value(agg))).alias(p + "_n"))
                merges.append(_mean(F.sum(p + "_s"), F.sum(p + "_n"), agg, df).alias(name))
            elif kind == "latest":
                ordered = F.struct(*[F.col(c) for c in agg.order_by], _value(agg).alias("value"))
                partials.append(F.max(F.when(_latest_mask(agg, mask), ordered)).alias(p))
                merges.append(F.max(p).getField("value").alias(name))
            else:
                # The value was seen in the window when its latest masked time lies in it.
                partials.append(F.max(F.when(mask, t)).alias(p))
                seen = F.col(p).isNotNull() & F.col("_value").isNotNull()
                merges.append(F.count_if(seen).alias(name))
    level1 = df.groupBy(*key, F.col(distinct_column).alias("_value")).agg(*partials)
    return frame.with_snapshot(level1.groupBy(*key).agg(*merges))
