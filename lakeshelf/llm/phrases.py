"""Phrases whose words stand together more often than apart, by language.

Counting all runs of up to four words takes one pass over the texts:

1. A task numbers its words and sorts the runs of four words that start at each of them.  In
   sorted order a run shares its beginning with the one before, so the runs become an acyclic
   automaton: arcs labelled with words, weighted by how many runs take them.
2. The automata are cut by ranges of their first two words.  Those of one range are
   united: equal arcs become one and their weights are added.  The weight of a path is then the
   number of times that its words occur in a row, in all texts.
3. Only frequent paths leave a range.  All parts of a frequent phrase are frequent too, so what
   its parts count is looked up among the same paths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.ngrams import mix
from lakeshelf.session import materialize

#: Words of the longest phrase.
LONGEST = 4
#: Bytes of text that one range of automata stands for on average.
RANGE_BYTES = 1 << 24
#: Words that a task gathers before it builds an automaton of them.
GATHERED = 2_000_000
#: Bytes of one text that are split into words at a time.
SLICE = 1 << 20
CODEC = "zstd"
#: Ends a piece of text; phrases do not reach over it.
END = b"."
_ENDS = b".,;:!?\n\v\f\r"
_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(_ENDS + _LETTERS + b"\t", END * len(_ENDS) + _LETTERS.lower() + b" ")


def words_of(text: str, slice_bytes: int = SLICE) -> Iterator[list[bytes]]:
    """The words of a text and the ends of its pieces, a slice at a time."""
    data = text.encode().translate(_PLAIN)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + slice_bytes) if len(data) - start > slice_bytes else -1
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].replace(END, b" . ").split()
        start = stop


def first_of(rows: np.ndarray) -> list[np.ndarray]:
    """For each number of columns, whether a sorted row differs from the one before in that many first columns."""
    new = np.zeros(len(rows), dtype=bool)
    new[:1] = True
    levels = []
    for column in rows.T:
        new = new.copy()
        new[1:] |= column[1:] != column[:-1]
        levels.append(new)
    return levels


def automaton(rows: np.ndarray, weights: np.ndarray) -> bytes:
    """An automaton that accepts sorted distinct runs of numbers.

    For each depth it holds the labels of the arcs and how many arcs follow each; for the last
    depth, the arcs' weights.
    """
    levels = first_of(rows)
    arrays = []
    for depth, new in enumerate(levels):
        starts = np.flatnonzero(new)
        following = np.add.reduceat(levels[depth + 1], starts, dtype=np.int64) if depth + 1 < len(levels) else weights
        arrays += [rows[starts, depth], following]
    data = np.concatenate([[len(a) for a in arrays[::2]], *arrays]).astype("<u4").tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, CODEC, asbytes=True)


def accepted(packed: bytes, width: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """The runs that an automaton accepts, with their weights."""
    data = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), CODEC, asbytes=True), "<u4")
    sizes = np.repeat(data[:width], 2)
    arrays = np.split(data[width:], np.cumsum(sizes)[:-1])
    columns: list[np.ndarray] = []
    for labels, following in zip(arrays[::2], arrays[1::2]):
        columns.append(labels)
        if len(columns) < width:
            columns = [np.repeat(column, following) for column in columns]
    return np.stack(columns, axis=1).astype(np.int32), arrays[-1].astype(np.int64)


def summed(rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in sorted order, with the sums of their weights."""
    if not len(rows):
        return rows, weights
    base = np.int64(rows.max()) + 1
    order = np.lexsort((rows[:, 2] * base + rows[:, 3], rows[:, 0] * base + rows[:, 1]))
    rows = rows[order]
    starts = np.flatnonzero(first_of(rows)[-1])
    return rows[starts], np.add.reduceat(weights[order], starts)


class WordRuns:
    """Gathers the words of one language in a task and turns them into automata."""

    def __init__(self, ranges: int):
        self._ranges = ranges
        self._words: list[pa.Array] = []
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        self._words.append(pa.array(words, pa.binary()))
        self.size += len(words)

    def _take(self, last: bool) -> tuple[np.ndarray, pa.Array]:
        """The run that starts at each gathered word, as numbers (0: the piece has ended), and the words by number - 1.

        The last words start no run yet if more words may follow; they are kept.
        """
        words = pa.concat_arrays([*self._words, pa.array([END] * LONGEST if last else [], pa.binary())])
        started = max(0, len(words) - (LONGEST - 1))
        self._words, self.size = [words[started:]], len(words) - started
        coded = words.dictionary_encode()
        is_end = pc.equal(coded.dictionary, END).to_numpy(zero_copy_only=False)
        ids = np.where(is_end, 0, np.cumsum(~is_end)).astype(np.int32)[coded.indices.to_numpy()]
        runs = np.zeros((started, LONGEST), dtype=np.int32)
        runs[:, 0] = ids[:started]
        for k in range(1, LONGEST):
            runs[:, k] = np.where(runs[:, k - 1] > 0, ids[k:started + k], 0)
        return runs[runs[:, 0] > 0], coded.dictionary.filter(pa.array(~is_end))

    def automata(self, last: bool) -> Iterator[tuple[int, bytes, bytes]]:
        """(range, its words, its automaton) of everything gathered."""
        runs, words = self._take(last)
        # Single words are counted apart, so that the runs after a frequent word are spread over the ranges.
        counts = np.bincount(runs[:, 0], minlength=len(words) + 1)
        seen = np.flatnonzero(counts)
        alone = np.zeros((len(seen), LONGEST), dtype=np.int32)
        alone[:, 0] = seen
        runs = runs[runs[:, 1] > 0]
        rows, weights = summed(np.concatenate([alone, runs]), np.concatenate([counts[seen], np.ones(len(runs), np.int64)]))
        hashes = mix(np.array([0, *map(zlib.crc32, words.to_pylist())], dtype=np.uint64))
        ranges = mix(hashes[rows[:, 0]] + np.uint64(3) * hashes[rows[:, 1]]) % np.uint64(self._ranges)
        order = np.argsort(ranges, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(ranges[order])) + 1):
            if len(mine):
                used, own = np.unique(rows[mine], return_inverse=True)
                own = own.reshape(-1, LONGEST) + (used[0] > 0)
                yield int(ranges[mine[0]]), b" ".join(words.take(pa.array(used[used > 0] - 1)).to_pylist()), automaton(own, weights[mine])


def count_phrases(documents: DataFrame, least: int, gathered_words: int = GATHERED, slice_bytes: int = SLICE) -> DataFrame:
    """(lang, phrase, words, count) of every phrase of up to four words that occurs at least ``least`` times.

    The phrase without words counts all words of a language; it may stand in several rows,
    which add up.
    """
    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                            F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, WordRuns] = {}

        def emptied(last: bool) -> Iterator[pa.RecordBatch]:
            for lang, runs in gathered.items():
                for part, words, arcs in runs.automata(last):
                    yield pa.RecordBatch.from_pydict({"lang": [lang], "part": [part], "words": [words], "arcs": [arcs]})

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = gathered.setdefault(lang, WordRuns(ranges))
                for words in words_of(text.as_py(), slice_bytes):
                    runs.add(words)
                    if sum(r.size for r in gathered.values()) > gathered_words:
                        yield from emptied(False)
                runs.add([END])
        yield from emptied(True)

    def unite(key: tuple, table: pa.Table) -> pa.Table:
        words = [packed.split(b" ") for packed in table["words"].to_pylist()]
        known = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode()
        numbers = np.split(known.indices.to_numpy() + 1, np.cumsum([len(own) for own in words])[:-1])
        parts = [accepted(packed) for packed in table["arcs"].to_pylist()]
        rows, weights = summed(np.concatenate([np.concatenate([[0], own]).astype(np.int32)[part] for own, (part, _) in zip(numbers, parts)]),
                               np.concatenate([counts for _, counts in parts]))
        alone = rows[:, 1] == 0
        phrases, lengths, counts = [""], [0], [int(weights[alone].sum())]
        for length, new in enumerate(first_of(rows), 1):
            starts = np.flatnonzero(new)
            total = np.add.reduceat(np.where(alone == (length == 1), weights, 0), starts)
            frequent = (total >= least) & (rows[starts, length - 1] > 0)
            for row in rows[starts[frequent], :length]:
                phrases.append(b" ".join(known.dictionary.take(pa.array(row - 1)).to_pylist()).decode())
            lengths += [length] * int(frequent.sum())
            counts += total[frequent].tolist()
        return pa.table({"lang": pa.array([key[0].as_py()] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()),
                         "words": pa.array(lengths, pa.int32()), "count": pa.array(counts, pa.int64())})

    shards = rows.mapInArrow(build, "lang string, part bigint, words binary, arcs binary")
    return shards.groupBy("lang", "part").applyInArrow(unite, "lang string, phrase string, words int, count bigint")


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line ends, and into words at
    spaces and tabs.  A phrase occurs ``a`` times, at least ``least``.  Cut in two after any word,
    its parts occur ``l`` and ``r`` times; it scores 2000000 a / (l + r), rounded down, at the cut where
    that is lowest (the first of equal ones).  Phrases that mostly stand inside one longer phrase
    (``inside_percent`` of the time) are left out.  ``n`` counts all words of the language.

    A null language is ``und``.  Null and empty texts hold no words; repeated rows count each time;
    other columns are not read.
    """
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    counts = materialize(count_phrases(documents, least))
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = counts.where("words > 0").select("lang", "phrase", "words", "count")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("list"))

    part = lambda start, length: F.array_join(F.slice("list", start, length), " ")
    cuts = candidates.select("lang", "phrase", "a", "words", "list", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    count_of = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    scored = (cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as bigint)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = reduce(DataFrame.unionByName, [
        candidates.where(F.col("words") > length)
        .select("lang", F.col("a").alias("longer"), F.explode(F.transform(
            F.sequence(F.lit(1), F.col("words") - length + 1), lambda i: part(i, F.lit(length)))).alias("phrase"))
        for length in range(2, LONGEST)]).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * exact("longer") < inside_percent * exact("a"))))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
