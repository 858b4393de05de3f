"""Ranked search: the documents that a set of items matches best.

The texts are read once.  What the documents hold of the items' terms is written as an index, from
which the counts that weigh the terms are taken as well.  Documents then lie in groups of a few
thousand, and each group is searched for all items of a block together, the rarest
terms first.  A term's posting list is cut into blocks of documents that resemble
each other, and a block is summarised by the greatest impact of every term in it.  An
item's weights times the summary bound what any document of the block can score; only
blocks whose bound is below the item's tenth best score so far are skipped, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.joins import join_dimension
from lakeshelf.session import new_work_dir

#: Documents that are searched together, and items that they are searched for, on average.
GROUP_DOCUMENTS = 8192
BLOCK_ITEMS = 256
#: Documents in a block of a posting list, on average.
BLOCK_DOCUMENTS = 64
#: Terms that a task gathers before it passes them on.
FOUND_TERMS = 100_000
#: Numbers that stand for a document when documents are compared.
SKETCH = 32
#: A term is a run of letters, digits and characters beyond ASCII.  The empty term stands for the whole text.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(_SEPARATORS + _LETTERS, b" " * len(_SEPARATORS) + _LETTERS.lower())
#: Weights and impacts are whole numbers; bounds are sums of products in floating point, so they get this much slack.
SLACK = 1 + 1e-9


def count_terms(texts: DataFrame) -> DataFrame:
    """(row, id, n, term, tf) for every distinct term of every text, and for the empty term, with tf = n.

    ``texts`` has the columns ``id`` and ``text``.  ``row`` tells rows apart that share an id, and ``n``
    is the number of all terms.  Texts without terms give no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            start, sizes = 0, []
            found: list[bytes] = []
            times: list[int] = []
            for end, text in enumerate(batch.column(1), 1):
                counts = Counter((text.as_py() or "").encode().translate(_PLAIN).split())
                if counts:
                    counts[b""] = sum(counts.values())
                sizes.append(len(counts))
                found += counts
                times += counts.values()
                if len(found) < FOUND_TERMS and end < len(batch):
                    continue
                place = np.repeat(np.arange(len(sizes)), sizes)
                tf = np.array(times, dtype=np.int64)
                n = tf[np.cumsum(sizes) - 1][place] if len(tf) else tf  # the empty term comes last
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + start + place), batch.column(0).take(pa.array(start + place)), pa.array(n),
                     pa.array(found, pa.binary()).cast(pa.string()), pa.array(tf)], names=["row", "id", "n", "term", "tf"])
                start, sizes, found, times = end, [], [], []
            row += len(batch)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(count, f"row bigint, id {kind}, n bigint, term string, tf bigint")


class Postings:
    """The terms of a group of documents, by document and by term.

    ``documents`` and ``terms`` number them from 0; rows are in the order of documents.
    """

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int, block_documents: int = BLOCK_DOCUMENTS):
        self._terms, self._impacts, self._block_documents = terms, impacts, block_documents
        self._starts = np.searchsorted(documents, np.arange(documents[-1] + 2))
        by_term = np.argsort(terms, kind="stable")
        self._lists = np.split(documents[by_term], np.searchsorted(terms[by_term], np.arange(1, n_terms)))
        self.greatest = np.zeros(n_terms)
        np.maximum.at(self.greatest, terms, impacts)
        directions = np.random.default_rng(5).standard_normal((n_terms, SKETCH)).astype(np.float32)
        rare = 1 / np.sqrt(np.bincount(terms, minlength=n_terms) + 1.0)
        sketches = np.zeros((len(self._starts) - 1, SKETCH), dtype=np.float32)
        for column in range(SKETCH):
            sketches[:, column] = np.bincount(documents, directions[terms, column] * rare[terms], len(sketches))
        self._sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)

    def rows_of(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the terms of some documents stand, and where each document begins among them."""
        sizes = self._starts[documents + 1] - self._starts[documents]
        begins = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self._starts[documents] - begins, sizes), begins

    def blocks(self, term: int, wanted: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """A term's documents in blocks of similar ones, and each block's greatest impact of every wanted term."""
        documents = self._lists[term]
        centres = documents[::self._block_documents]
        nearest = np.argmax(self._sketches[documents] @ self._sketches[centres].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        blocks = np.split(documents[order], np.searchsorted(nearest[order], np.arange(1, len(centres))))
        column = np.full(len(self.greatest), -1)
        column[wanted] = np.arange(len(wanted))
        rows, begins = self.rows_of(documents)
        columns = column[self._terms[rows]]
        places = columns + len(wanted) * np.repeat(nearest, np.diff(begins, append=len(rows)))
        summaries = np.zeros(len(centres) * len(wanted))
        np.maximum.at(summaries, places[columns >= 0], self._impacts[rows[columns >= 0]])
        return blocks, summaries.reshape(len(centres), len(wanted))

    def scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rows, begins = self.rows_of(documents)
        return np.add.reduceat(self._impacts[rows] * weights[self._terms[rows]], begins)


def best_documents(postings: Postings, weights: np.ndarray, ids: np.ndarray, top: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each row of term weights, the ``top`` documents with the highest scores above 0, and these scores.

    Of equal scores, the documents with the smallest ``ids`` are taken.
    """
    nothing = np.zeros(0, dtype=np.int64)
    best = [(nothing, nothing)] * len(weights)
    needed = np.ones(len(weights))  # a document that scores less is not among the best
    seen = np.zeros((len(weights), len(ids)), dtype=bool)
    most = weights * postings.greatest
    left = most.sum(axis=1)  # what documents without any of the terms visited so far can score
    for term in np.argsort(-weights.max(axis=0), kind="stable").tolist():
        asking = np.flatnonzero((most[:, term] > 0) & (left * SLACK >= needed))
        left -= most[:, term]
        if not len(asking):
            continue
        wanted = np.flatnonzero(weights[asking].any(axis=0))
        blocks, summaries = postings.blocks(term, wanted)
        bounds = summaries @ weights[np.ix_(asking, wanted)].T.astype(float) * SLACK
        for item, bound in zip(asking.tolist(), bounds.T):
            order = np.argsort(-bound, kind="stable")
            start, together = 0, 1
            while start < len(order) and bound[order[start]] >= needed[item]:
                chosen = [block for block in order[start:start + together].tolist() if bound[block] >= needed[item]]
                start, together = start + together, 2 * together
                documents = np.concatenate([blocks[block] for block in chosen])
                documents = documents[~seen[item, documents]]
                if not len(documents):
                    continue
                seen[item, documents] = True
                documents = np.concatenate([best[item][0], documents])
                scores = postings.scores(documents, weights[item])
                kept = np.lexsort((ids[documents], -scores))[:top]
                kept = kept[scores[kept] > 0]
                best[item] = documents[kept], scores[kept]
                if len(kept) == top:
                    needed[item] = scores[kept[-1]]
    return best


def search_group(items: pa.Table, documents: pa.Table, top: int, block_documents: int = BLOCK_DOCUMENTS) -> pa.Table:
    """The best documents of one group for the items of one block."""
    names = items["term"].combine_chunks().dictionary_encode()
    item_rows, item_place = np.unique(items["row"].to_numpy(), return_index=True)
    weights = np.zeros((len(item_rows), len(names.dictionary)), dtype=np.int64)
    weights[np.searchsorted(item_rows, items["row"].to_numpy()), names.indices.to_numpy()] = items["weight"].to_numpy()

    documents = documents.sort_by("row")
    doc_rows, first, place = np.unique(documents["row"].to_numpy(), return_index=True, return_inverse=True)
    lengths, length_place = np.unique(documents["n"].to_numpy(), return_inverse=True)
    n_documents, n_terms = items["documents"][0].as_py(), items["terms"][0].as_py()
    penalty = np.array([25 + 75 * n * n_documents // n_terms for n in lengths.tolist()], dtype=np.int64)[length_place]
    tf = documents["tf"].to_numpy()
    postings = Postings(place, pc.index_in(documents["term"], value_set=names.dictionary).to_numpy().astype(np.int64),
                        1_000_000_000 * tf // (1000 * tf + 8 * penalty), len(names.dictionary), block_documents)
    ids = documents["id"].take(pa.array(first)).combine_chunks()
    ranks = np.empty(len(ids), dtype=np.int64)
    ranks[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
    found = best_documents(postings, weights, ranks, top)
    sizes = [len(chosen) for chosen, _ in found]
    return pa.table({
        "row": np.repeat(item_rows, sizes), "item_id": items["id"].take(pa.array(np.repeat(item_place, sizes))),
        "doc_id": ids.take(pa.array(np.concatenate([chosen for chosen, _ in found]))),
        "score": np.concatenate([scores for _, scores in found])})


def ranked_search(items: DataFrame, documents: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores above 0 for each item.

    A term that ``df`` of ``N`` documents hold weighs ``w = floor(1000 ln((2 N + 2) / (2 df + 1)))``.  A document of
    ``n`` terms, in which it occurs ``tf`` times, scores ``w * (10^9 tf div (1000 tf + 8 m))`` for it, where
    ``m = 25 + 75 n N div L`` and L counts all terms; terms that an item repeats count each time.  Equal
    scores rank by ``doc_id``, nulls first.

    Null and empty texts have no terms, so such items find nothing and such documents are not found.
    Repeated documents are ranked as often as they stand.  Equal items count once; of items that share
    an id but not a text each is ranked by itself.  Other columns are not read.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "search")
    asked = count_terms(items.select(F.col("item_id").alias("id"), "text").distinct())
    asked.write.parquet(f"{folder}/items")
    asked = spark.read.parquet(f"{folder}/items")
    terms = asked.select("term").union(spark.createDataFrame([("",)], "term string")).distinct()
    join_dimension(count_terms(documents.select(F.col("doc_id").alias("id"), "text")), terms, "term", "left_semi").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    totals = index.where("term = ''").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    n_documents, n_terms = totals["documents"], totals["terms"] or 0
    groups = n_documents // GROUP_DOCUMENTS + 1
    blocks = asked.where("term = ''").count() // BLOCK_ITEMS + 1
    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2.0 * F.col("df") + 1)))
    weights = index.where("term != ''").groupBy("term").agg(F.count("*").alias("df")).select("term", weight.alias("w"))
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    (asked.join(weights, "term").where("w > 0")
     .select(block, "row", "id", "term", (F.col("tf") * F.col("w")).alias("weight"),
             F.lit(n_documents).alias("documents"), F.lit(n_terms).alias("terms")).write.parquet(f"{folder}/weights"))
    needed = spark.read.parquet(f"{folder}/weights").select("block", "term").distinct()
    everywhere = spark.read.parquet(f"{folder}/weights").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    held = (join_dimension(index.where("term != ''"), needed, "term", "inner")
            .withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")))

    def search(items: pa.Table, documents: pa.Table) -> pa.Table:
        return search_group(items, documents, top) if len(items) and len(documents) else empty

    kinds = asked.schema["id"].dataType.simpleString(), index.schema["id"].dataType.simpleString()
    schema = f"row bigint, item_id {kinds[0]}, doc_id {kinds[1]}, score bigint"
    empty = spark.createDataFrame([], schema).toArrow()
    found = everywhere.groupBy("block", "group").cogroup(held.groupBy("block", "group")).applyInArrow(search, schema)
    best = Window.partitionBy("row").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(spark.read.parquet(f"{data_dir}/benchmark.parquet"), spark.read.parquet(f"{data_dir}/documents.parquet"))
