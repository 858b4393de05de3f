"""Connected components of links, with the links kept in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import materialize

#: Links that one task connects at a time; bounds its memory.
TASK_LINKS = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Tasks first replace their links by a forest: each node linked to the smallest one
    that the task's links lead to.  While the forests need more than one task, two steps across
    tasks follow, until they change nothing: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones.  Each round shortens all paths, so the
    number of rounds grows with the logarithm of a component's length, and a node with
    many neighbours is only ever aggregated.
    """
    edges = materialize(_forests(links.select("a", "b")))
    while True:
        tasks = -(-edges.count() // TASK_LINKS)
        edges = materialize(_forests(edges.coalesce(max(1, tasks))))
        if tasks <= 1:
            break
        stars = materialize(_small_star(_large_star(edges)))
        if _fingerprint(stars) == _fingerprint(edges):
            break
        edges = stars
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _forests(links: DataFrame) -> DataFrame:
    """Links (larger node, smallest node known to be connected with it) that connect what a task's links connect."""
    schema = links.schema

    def forest(parent: dict, types: list[pa.DataType]) -> pa.RecordBatch:
        pairs = [(node, _root(parent, node)) for node in parent]
        ends = zip(*((node, root) for node, root in pairs if node != root))
        columns = list(ends) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names=["a", "b"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}
        types: list[pa.DataType] = []
        for batch in batches:
            types = batch.schema.types
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = _root(parent, a), _root(parent, b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            if len(parent) > 4 * TASK_LINKS:
                yield forest(parent, types)
                parent = {}
        if parent:
            yield forest(parent, types)

    return links.mapInArrow(connect, schema)


def _root(parent: dict, node):
    """The smallest node that is known to be connected with this one."""
    while (above := parent.setdefault(node, node)) != node:
        parent[node] = parent[above]
        node = above
    return node


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
