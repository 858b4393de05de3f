"""User steps: loaders, transformations and savers composed into small pipelines.

A loader is a step reading a frame with the session; a transformation is a step
from zero or more input steps (or frames) to a frame, so one step's result
feeds the next; a saver writes a step's frame.  Steps evaluate lazily and once
per run: each input step is resolved to a ``DataFrame`` and the user function
builds a plan on top of it, which Spark runs when an action or a saver asks.
"""

from __future__ import annotations

import functools
from typing import Callable

from pyspark.sql import DataFrame, SparkSession


class Step:
    """A pipeline step; calling it with a session returns its frame."""

    def __init__(self, fn: Callable, inputs: tuple = (), kind: str = "transformation"):
        self.fn = fn
        self.inputs = inputs
        self.kind = kind
        functools.update_wrapper(self, fn)

    def resolve(self, spark: SparkSession, cache: dict | None = None):
        cache = {} if cache is None else cache
        if id(self) in cache:
            return cache[id(self)]
        if self.kind == "loader":
            result = self.fn(spark)
        else:
            args = [_resolve(i, spark, cache) for i in self.inputs]
            result = self.fn(*args)
        cache[id(self)] = result
        return result

    def __call__(self, spark: SparkSession):
        return self.resolve(spark)


def _resolve(value, spark: SparkSession, cache: dict):
    if isinstance(value, Step):
        return value.resolve(spark, cache)
    if isinstance(value, DataFrame):
        return value
    if callable(value):
        return value(spark)
    return value


def data_frame_loader(fn: Callable[[SparkSession], DataFrame]) -> Step:
    """Declare a source step ``fn(spark) -> DataFrame``."""
    return Step(fn, (), "loader")


def transformation(*inputs, display: bool = False) -> Callable[[Callable[..., DataFrame]], Step]:
    """Declare a step whose function receives the frames of ``inputs`` in order.

    ``display`` is accepted for compatibility with notebook pipelines; showing
    rows is an action, so it is left to the caller.
    """
    def wrap(fn: Callable[..., DataFrame]) -> Step:
        return Step(fn, inputs, "transformation")
    return wrap


def data_frame_saver(*inputs) -> Callable[[Callable[..., None]], Step]:
    """Declare a sink step whose function writes the frames of ``inputs``."""
    def wrap(fn: Callable[..., None]) -> Step:
        return Step(fn, inputs, "saver")
    return wrap
