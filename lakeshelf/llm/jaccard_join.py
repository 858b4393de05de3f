"""Near-duplicate documents by an n-gram Jaccard join over prefix trees.

A document is the set of its hashed n-grams, in one global order (by hash).  Sets
are stored in a prefix tree; a set looks for partners by walking it, so that sets with
the same beginning share the counting of their overlap, and a branch is left as soon as the
n-grams that remain cannot bring the overlap up to the threshold.

The trees are spread over tasks.  Every set has a few dozen route keys, each made of its
smallest n-grams under one more order; two sets over the threshold share a key but for a
chance of ``MISSED``, about that of two n-grams sharing a hash.  Sets that share keys form
clusters.  Chance likeness chains short texts into clusters that grow with the corpus, so large
ones are divided again by keys of more n-grams, which only close sets share.  A cluster is joined
in one tree or, when it is still large, in several, and what these leave apart is then compared
with the whole cluster, block by block.  Equal sets are joined once, whatever their number.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.components import connected_components
from lakeshelf.llm.ngrams import mix, ngram_sets, text_slices
from lakeshelf.session import materialize

#: Chance that two linked sets share no route key.
MISSED = 1e-10
#: Keys by the size of a set: from which size on, and of how many n-grams.
KEYS = ((0, 2), (64, 4))
#: Sizes from which on the keys that divide large clusters have another number of n-grams,
#: at most ``FINE_NGRAMS`` and no more than ``FINE_KEYS`` keys allow.
FINE_SIZES = (0, 12, 16, 32, 64)
FINE_NGRAMS = 12
FINE_KEYS = 200
_MIX = 0xD6E8FEB86659FD93
#: Numbers that are mixed together for the keys of one set, about; bounds memory for very long texts.
MIXED = 1 << 19
#: Sets in one prefix tree, about.
TREE_SETS = 2000


def key_count(share: float, size: int, ngrams: int) -> int:
    """Keys of some n-grams that two sets need, given the share of their union (of this size) that they have in common."""
    common = math.ceil(share * size - 1e-9)
    one = math.prod((common - i) / (size - i) for i in range(ngrams))
    return math.ceil(math.log(MISSED) / math.log(1 - one)) if one < 1 else 1


def fine_keys(threshold: tuple[int, int]) -> tuple[tuple[int, int], ...]:
    """Like ``KEYS``, with as many n-grams in a key as ``FINE_KEYS`` keys for a set allow."""
    share = threshold[0] / threshold[1]

    def most(size: int) -> int:
        common = math.ceil(share * size - 1e-9)
        return max((n for n in range(2, min(common, FINE_NGRAMS) + 1) if key_count(share, size, n) <= FINE_KEYS), default=1)

    return tuple((size, most(max(size, least_size(share)))) for size in FINE_SIZES)


def least_size(share: float) -> int:
    """Size of the smallest union of two different sets that link."""
    return math.ceil(1 / (1 - share) - 1e-9)


def route_keys(ngrams: np.ndarray, threshold: tuple[int, int], kinds: tuple[tuple[int, int], ...] = KEYS) -> np.ndarray:
    """Keys of which a set shares at least one with every set that it links with.

    The larger set of a pair decides on the kind of their keys; sets that may be the smaller one have them too.
    """
    share = threshold[0] / threshold[1]
    keys = []
    for kind, (size, together) in enumerate(kinds):
        below = kinds[kind + 1][0] if kind + 1 < len(kinds) else math.inf
        if len(ngrams) < together or len(ngrams) < size * share - 1e-9 or len(ngrams) >= below:
            continue
        count = key_count(share, max(size, least_size(share)), together)
        all_orders = mix(np.arange(count, dtype=np.uint64) + np.uint64(1000 * kind)) | np.uint64(1)
        for orders in np.array_split(all_orders, min(len(all_orders), 1 + len(all_orders) * len(ngrams) // MIXED)):
            mixed = ngrams[None, :] * orders[:, None]
            mixed ^= mixed >> np.uint64(32)
            mixed *= np.uint64(_MIX)
            lowest = np.sort(np.partition(mixed, together - 1, axis=1)[:, :together], axis=1)
            keys.append(mix((lowest * np.arange(3, 3 + 2 * together, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64) + orders))
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


class PrefixTree:
    """Ordered sets by their common beginnings; the edge to a node holds a run of n-grams."""

    def __init__(self, run: np.ndarray, shortest: int, longest: int, groups: set[int]):
        self.run, self.shortest, self.longest = run, shortest, longest
        #: What the sets below belong to; one group only lets a search leave the branch out.
        self.groups = groups
        self.links_seen = 0
        self.children: dict[int, PrefixTree] = {}
        self.members: list[int] = []

    def insert(self, ngrams: np.ndarray, member: int, group: int) -> None:
        node, rest = self, ngrams
        while True:
            node.shortest, node.longest = min(node.shortest, len(ngrams)), max(node.longest, len(ngrams))
            node.groups.add(group)
            if not len(rest):
                node.members.append(member)
                return
            child = node.children.get(int(rest[0]))
            if child is None:
                child = PrefixTree(rest, len(ngrams), len(ngrams), {group})
            else:
                n = min(len(child.run), len(rest))
                differ = np.flatnonzero(child.run[:n] != rest[:n])
                if len(differ) or n < len(child.run):
                    common = int(differ[0]) if len(differ) else n
                    upper = PrefixTree(child.run[:common], child.shortest, child.longest, set(child.groups))
                    child.run = child.run[common:]
                    upper.children[int(child.run[0])] = child
                    child = upper
            node.children[int(rest[0])] = child
            node, rest = child, rest[len(child.run):]

    @cached_property
    def branches(self) -> tuple[list[PrefixTree], np.ndarray, np.ndarray, np.ndarray]:
        """The children, their runs one after the other, where each run starts, and (last n-gram, run length,
        shortest and longest set below) of each.  To be read once all sets are inserted."""
        children = list(self.children.values())
        starts = np.cumsum([0, *(len(child.run) for child in children[:-1])])
        facts = np.array([(child.run[-1], len(child.run), child.shortest, child.longest) for child in children]).T
        return children, np.concatenate([child.run for child in children]), starts, facts


def join_sets(sets: list[np.ndarray], groups: list[int], threshold: tuple[int, int],
              visiting: list[bool] | None = None) -> list[tuple[int, int]]:
    """Links between sets that connect what is similar: a spanning forest of all links.

    Where some sets are ``visiting``, only they look for partners, among the others.
    ``groups`` numbers what is already connected.  A pair whose sets are connected by
    then, directly or through others, needs no comparison.
    """
    parent = {group: group for group in groups}

    def find(group: int) -> int:
        while parent[group] != group:
            parent[group] = parent[parent[group]]
            group = parent[group]
        return group

    def apart(node: PrefixTree, group: int) -> bool:
        if node.links_seen != len(links):
            node.groups, node.links_seen = {find(g) for g in node.groups}, len(links)
        return len(node.groups) > 1 or find(next(iter(node.groups))) != group

    over, under = threshold
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)  # small numbers in the same order
    ordered = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
    tree = PrefixTree(np.empty(0, dtype=codes.dtype), len(values), 0, set())
    visitors = {member for member, visits in enumerate(visiting or ()) if visits}
    for member, ngrams in enumerate(ordered):
        if member not in visitors:
            tree.insert(ngrams, member, groups[member])
    present = np.zeros(len(values), dtype=np.uint8)
    links = []
    for member, ngrams in enumerate(ordered):
        if visitors and member not in visitors or not tree.groups:
            continue
        present[ngrams] = 1
        stack = [(tree, 0, 0)] if apart(tree, find(groups[member])) else []
        while stack:
            node, depth, overlap = stack.pop()
            for other in node.members:
                total = len(ngrams) + len(ordered[other])
                if find(groups[other]) != find(groups[member]) and overlap * (over + under) >= over * total:
                    links.append((other, member))
                    parent[find(groups[other])] = find(groups[member])
            if not node.children:
                continue
            children, runs, starts, (last, length, shortest, longest) = node.branches
            reached = overlap + np.add.reduceat(present[runs], starts, dtype=np.int64)
            remaining = np.minimum(longest - depth - length, len(ngrams) - np.searchsorted(ngrams, last, side="right"))
            enough = (reached + remaining) * (over + under) >= over * (len(ngrams) + shortest)
            stack.extend((children[i], depth + int(length[i]), int(reached[i])) for i in np.flatnonzero(enough).tolist()
                         if apart(children[i], find(groups[member])))
        present[ngrams] = 0
    return links


def _sets(documents: DataFrame, width: int, threshold: tuple[int, int]) -> DataFrame:
    """doc_id, number of n-grams, digest of the set (null for an empty one) and route keys."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            sets = ngram_sets(batch.column(1).to_pylist(), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.array([route_keys(s, threshold).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_ngrams", "digest", "keys"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, n_ngrams bigint, digest binary, keys array<bigint>")


def _fine_keys(members: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """digest and the keys that divide large clusters."""
    kinds = fine_keys(threshold)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            keys = [route_keys(np.frombuffer(ngrams, dtype=np.uint64), threshold, kinds).view(np.int64)
                    for ngrams in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], names=["digest", "keys"])

    return members.select("digest", "ngrams").mapInArrow(describe, "digest binary, keys array<bigint>")


def _clusters(sets: DataFrame) -> DataFrame:
    """digest, cluster (its smallest digest) and its number of ``members``, for sets that share keys with others."""
    routes = sets.select("digest", F.explode("keys").alias("key"))
    leaders = materialize(routes.groupBy("key").agg(F.min("digest").alias("leader"), F.max("digest").alias("other"))
                          .where("leader != other").select("key", "leader"))
    clusters = connected_components(_leader_links(routes.join(leaders, "key"))).toDF("digest", "cluster")
    return clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("members")), "cluster")


def _leader_links(led: DataFrame) -> DataFrame:
    """Links (a, b) that connect every set with the leaders of all its keys.

    A set links with its smallest leader only, and so do its other leaders.  Close sets have most leaders in
    common, so a large group has about one link for each set rather than one for each of its keys.
    """
    leaders = led.where("digest != leader").groupBy("digest").agg(F.array_sort(F.collect_set("leader")).alias("leaders"))
    others = F.concat(F.array("digest"), F.slice("leaders", 2, F.size("leaders")))
    return leaders.select(F.explode(others).alias("a"), F.col("leaders")[0].alias("b")).distinct()


def _digest(ngrams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None


def _with_ngrams(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The n-grams of the documents in ``wanted`` (doc_id, digest, ...), as bytes."""
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    place = texts.columns.index("digest")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            sets = ngram_sets(batch.column(1).to_pylist(), width)
            # Repeated ids may have other texts; only the one that was asked for counts.
            right = [i for i, (s, digest) in enumerate(zip(sets, batch.column(place).to_pylist())) if _digest(s) == digest]
            kept = batch.take(pa.array(right, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns[2:], pa.array([sets[i].tobytes() for i in right], pa.binary())],
                                             names=[*kept.schema.names[2:], "ngrams"])

    found = texts.drop("doc_id", "text").withColumn("ngrams", F.lit(b""))
    return texts.where("text is not null").mapInArrow(hashed, found.schema)


def _tree_links(members: DataFrame, tasks: list[str], threshold: tuple[int, int]) -> DataFrame:
    """Links among the sets of each task; ``connected`` names what is known to belong together."""
    def join(table: pa.Table) -> pa.Table:
        digests, connected = table["digest"].to_pylist(), table["connected"].to_pylist()
        numbers = {name: i for i, name in enumerate(dict.fromkeys(connected))}
        links = join_sets([np.frombuffer(ngrams, dtype=np.uint64) for ngrams in table["ngrams"].to_pylist()],
                          [numbers[name] for name in connected], threshold, table["visiting"].to_pylist())
        return pa.table({name: pa.array([digests[link[end]] for link in links], pa.binary())
                         for end, name in enumerate("ab")})

    # Trees are small in bytes but long in work: they are dealt out evenly rather than by size.
    partitions = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(partitions, *tasks).groupBy(*tasks).applyInArrow(join, "a binary, b binary")


def similar_documents(documents: DataFrame, width: int = 5, threshold: tuple[int, int] = (4, 5)) -> DataFrame:
    """One row per document: doc_id, n_ngrams (the size of its set) and component_id.

    Two documents link when their sets of word n-grams have at least ``threshold``
    (a fraction) of their union in common; ``component_id`` is the smallest doc_id that
    links lead to.  A document without words, or with a null text, links with nothing.
    Documents with fewer words than an n-gram link with equal ones.
    """
    sets = materialize(_sets(documents, width, threshold))
    first_documents = sets.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    clusters = _clusters(sets)
    wanted = first_documents.join(clusters, "digest").select("doc_id", "digest", "cluster", "members")
    members = materialize(_with_ngrams(documents, wanted, width))
    large = members.where(F.col("members") > TREE_SETS).drop("cluster", "members")
    divided = large.join(_clusters(materialize(_fine_keys(large, threshold))), "digest")
    members = materialize(
        members.where(F.col("members") <= TREE_SETS).unionByName(divided)
        .withColumn("trees", F.ceil(F.col("members") / TREE_SETS))
        .withColumn("tree", F.pmod(F.xxhash64("digest"), "trees")).drop("members"))

    # The set that names a cluster goes into each of its trees and so connects them.
    everywhere = F.when(F.col("digest") == F.col("cluster"), F.sequence(F.lit(0), F.col("trees") - 1)).otherwise(F.array("tree"))
    links = materialize(_tree_links(
        members.withColumns({"connected": F.col("digest"), "visiting": F.lit(False)}).withColumn("tree", F.explode(everywhere)), ["cluster", "tree"], threshold))
    links = links.unionByName(_links_across_trees(members.where("trees > 1"), links, threshold))

    connected = connected_components(links).withColumnRenamed("node", "digest")
    named = first_documents.join(connected, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("documents"))
    shared = materialize(named.join(smallest.where("documents > 1"), "component").select("digest", "component_id"))
    return (sets.select("doc_id", "n_ngrams", "digest").join(shared, "digest", "left")
            .select("doc_id", "n_ngrams", F.coalesce("component_id", "doc_id").alias("component_id")))


def _links_across_trees(members: DataFrame, links: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """Links between sets of large clusters that lay in different trees.

    Sets in a cluster's largest component are connected already.  All others are
    dealt into blocks, and each block meets each tree of its cluster once.
    """
    known = connected_components(links).withColumnRenamed("node", "digest").withColumnRenamed("component", "connected")
    members = members.join(known, "digest", "left").withColumn("connected", F.coalesce("connected", "digest"))
    largest = (members.groupBy("cluster", "connected").count()
               .groupBy("cluster").agg(F.max_by("connected", F.struct("count", "connected")).alias("main")))
    apart = members.join(largest, "cluster").where("connected != main").drop("main")
    blocks = apart.groupBy("cluster").agg(F.ceil(F.count("*") / TREE_SETS).alias("blocks"))
    apart = apart.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("digest", F.lit(1)), "blocks"))
    columns = ["cluster", "tree", "block", "digest", "ngrams", "connected", "visiting"]
    visiting = apart.withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    visiting = visiting.withColumn("visiting", F.lit(True)).select(columns)
    resident = (members.join(blocks, "cluster").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("visiting", F.lit(False)).select(columns))
    return _tree_links(visiting.unionByName(resident), ["cluster", "tree", "block"], threshold)


def similar_by_four_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word n-grams."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(documents, width=4, threshold=(85, 100)).withColumnRenamed("n_ngrams", "n_shingles")
