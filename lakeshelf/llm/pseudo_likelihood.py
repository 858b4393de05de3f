"""Score texts by how well each of their words is predicted from the words on both sides.

A small network sees a window of two words before and two after a hidden word and gives every
word a probability.  Words that the corpus holds often enough have symbols of their own, so the
vocabulary grows with the corpus; rarer words share a symbol by their ending, and a word's share
of its symbol follows from its count.  The network decides by halves, along a Huffman tree of the
symbols, so a word costs a few decisions however many symbols there are.  Each task trains a copy
on all its texts, and the copies are averaged, so all of the corpus takes part.  There are as many
copies as the corpus has words for, so what they weigh together grows no faster than the texts.
A text's score is the mean log-probability of its words.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import materialize

WORD = re.compile(r"\w+|[^\w\s]+")
#: Words counted at least so often have symbols of their own.
OWN_SYMBOL = 50
ENDINGS, EDGE = 32, 0
WIDTH = 16
OFFSETS = np.array((-2, -1, 1, 2))
BATCH = 1024
RATE = 0.15
#: Rows of the network that are averaged together, and different words that a task counts before it passes them on.
BLOCK_ROWS, HELD_WORDS = 4096, 300_000
#: Words that each copy of the network learns from, for each symbol, and copies that are added together in one task, both on average.
WORDS_PER_SYMBOL, ADDED_COPIES = 100, 16


@dataclass(frozen=True)
class WordCounts:
    """Counts of the words that have their own symbols, and of all other words by ending."""

    frequent: dict[str, int]
    endings: list[int]


class Vocabulary(dict):
    """Maps a word to its symbol: 0 is a text's edge, then come endings, then the frequent words."""

    def __init__(self, counts: WordCounts):
        super().__init__((word, 1 + ENDINGS + i) for i, word in enumerate(counts.frequent))
        self._most = len(self) + HELD_WORDS

    def __missing__(self, word: str) -> int:
        symbol = 1 + zlib.crc32(word[-2:].encode()) % ENDINGS
        if len(self) < self._most:
            self[word] = symbol
        return symbol

    def of_words(self, words: list[str]) -> np.ndarray:
        """The words' symbols between two edges on each side."""
        return np.array([EDGE, EDGE, *map(self.__getitem__, words), EDGE, EDGE], dtype=np.int64)

    def symbols(self, text: str) -> np.ndarray:
        return self.of_words(WORD.findall(text.lower()))


class Network:
    """Rows of weights for symbols, for the tree's decisions and for the window's places, in this order."""

    def __init__(self, counts: WordCounts):
        weights = [max(1, n) for n in (*counts.endings, *counts.frequent.values())]
        self.symbols = 1 + len(weights)
        self._plant(weights)
        self.rows = np.random.default_rng(11).normal(0, 0.3, (2 * self.symbols + len(OFFSETS), WIDTH)).astype(np.float32)
        self.rows[self.symbols:2 * self.symbols] = 0
        self.rows[2 * self.symbols:] = 1

    def _plant(self, weights: list[int]) -> None:
        """The decisions that lead to each symbol, all in one array."""
        heap = [(weight, 1 + i) for i, weight in enumerate(weights)]
        heapq.heapify(heap)
        above, side = np.zeros(2 * self.symbols, np.int64), np.zeros(2 * self.symbols, np.float32)
        for node in range(self.symbols, 2 * self.symbols - 2):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[[left, right]], side[[left, right]] = node, (1, -1)
            heapq.heappush(heap, (a + b, node))
        at, symbol, steps = np.arange(1, self.symbols), np.arange(1, self.symbols), []
        while len(at):
            steps.append((symbol, above[at], side[at]))
            at = above[at]
            symbol, at = symbol[above[at] > 0], at[above[at] > 0]
        symbol, node, side = map(np.concatenate, zip(*steps))
        order = np.argsort(symbol, kind="stable")
        self._nodes, self._sides = node[order], side[order]
        self._lengths = np.bincount(symbol, minlength=self.symbols)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def predict(self, target: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden layer, and for all decisions that lead to the targets: where each target's begin, node, side and log-odds."""
        hidden = np.tanh(np.einsum("npw,pw->nw", self.rows[around], self.rows[-len(OFFSETS):]))
        hidden[:, -1] = 1
        lengths = self._lengths[target]
        first = np.cumsum(lengths) - lengths
        at = np.repeat(self._starts[target] - first, lengths) + np.arange(lengths.sum())
        node, side = self._nodes[at], self._sides[at]
        seen = np.repeat(hidden, lengths, axis=0)
        return hidden, seen, first, node, side, np.einsum("nw,nw->n", seen, self.rows[node]) * side


def _windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden word's symbol in every window and the symbols around it."""
    middle = np.flatnonzero(symbols != EDGE)
    return symbols[middle], symbols[middle[:, None] + OFFSETS]


class Training:
    """Gradient steps on a network; each row's steps get shorter the more it has moved."""

    def __init__(self, network: Network):
        self.network = network
        self.moved = np.full(len(network.rows), 1e-6, np.float32)
        self.uses = np.zeros(len(network.rows), np.int64)

    def _move(self, rows: np.ndarray, asked: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        ordered = rows[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        rows, asked = ordered[first], np.add.reduceat(asked[order], first, axis=0)
        self.moved[rows] += np.einsum("nw,nw->n", asked, asked) / WIDTH
        self.uses[rows] += np.diff(first, append=len(ordered))
        self.network.rows[rows] += RATE * asked / np.sqrt(self.moved[rows])[:, None]

    def learn(self, symbols: np.ndarray) -> None:
        """One pass over a run of symbols."""
        network = self.network
        targets, windows = _windows(symbols)
        places = np.arange(len(network.rows) - len(OFFSETS), len(network.rows))
        for start in range(0, len(targets), BATCH):
            around = windows[start:start + BATCH]
            hidden, seen, first, node, side, odds = network.predict(targets[start:start + BATCH], around)
            missed = (side / (1 + np.exp(np.clip(odds, -30, 30))))[:, None]
            back = np.add.reduceat(missed * network.rows[node], first, axis=0) * (1 - hidden * hidden)
            to_places = np.einsum("nw,npw->pw", back, network.rows[around])
            to_words = back[:, None, :] * network.rows[places]
            self._move(node, missed * seen)
            self._move(around.ravel(), to_words.reshape(-1, WIDTH))
            self._move(places, to_places)


def word_likelihoods(network: Network, symbols: np.ndarray) -> np.ndarray:
    """The log-probability of the symbol of every word, given its window."""
    targets, windows = _windows(symbols)
    found = [np.zeros(0)]
    for start in range(0, len(targets), BATCH):
        _, _, first, _, _, odds = network.predict(targets[start:start + BATCH], windows[start:start + BATCH])
        found.append(np.add.reduceat(-np.logaddexp(0, -odds), first))
    return np.concatenate(found)


def log_likelihood(network: Network, symbols: np.ndarray) -> float:
    """Sum of the log-probabilities of all words' symbols, each given its window."""
    return float(word_likelihoods(network, symbols).sum())


def count_words(documents: DataFrame) -> DataFrame:
    """word and n: how often each word occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(WORD.findall(text.lower()))
                if len(held) > HELD_WORDS:
                    yield counted()
        yield counted()

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def symbol_counts(words: DataFrame) -> WordCounts:
    """From :func:`count_words`, the counts that the vocabulary and the network are made from."""
    frequent = words.where(F.col("n") >= OWN_SYMBOL).orderBy(F.desc("n"), "word").toArrow()
    endings = dict(words.where(F.col("n") < OWN_SYMBOL).groupBy(F.crc32(F.substring("word", -2, 2).cast("binary")) % ENDINGS)
                   .agg(F.sum("n")).collect())
    return WordCounts(dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())), [endings.get(i, 0) for i in range(ENDINGS)])


def frequent_words(documents: DataFrame) -> WordCounts:
    """The words with symbols of their own, counted over the whole corpus, and the other words' counts by ending."""
    return symbol_counts(materialize(count_words(documents)))


def fit_network(documents: DataFrame, counts: WordCounts) -> Network:
    """The mean of the networks that tasks train on their texts, each row weighted by how often a task used it."""
    schema = "block int, place array<int>, uses array<bigint>, weights array<float>"

    def blocks(rows: np.ndarray, uses: np.ndarray, weights: np.ndarray) -> pa.Table:
        """Used rows in order, cut into one record for each block."""
        borders = np.flatnonzero(np.diff(rows // BLOCK_ROWS, prepend=-1))
        ends = np.append(borders, len(rows)).astype(np.int32)
        return pa.table({"block": pa.array(rows[borders] // BLOCK_ROWS, pa.int32()),
                         "place": pa.ListArray.from_arrays(ends, pa.array(rows % BLOCK_ROWS, pa.int32())),
                         "uses": pa.ListArray.from_arrays(ends, pa.array(uses, pa.int64())),
                         "weights": pa.ListArray.from_arrays(ends * WIDTH, pa.array(weights.ravel(), pa.float32()))})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, training, held, size = Vocabulary(counts), Training(Network(counts)), [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(vocabulary.symbols(text))
                size += len(held[-1])
                if size >= 64 * BATCH:
                    training.learn(np.concatenate(held))
                    held, size = [], 0
        if held:
            training.learn(np.concatenate(held))
        used = np.flatnonzero(training.uses)
        if len(used):
            yield from blocks(used, training.uses[used], training.network.rows[used]).to_batches()

    def add(table: pa.Table) -> pa.Table:
        uses, sums = np.zeros(BLOCK_ROWS, np.int64), np.zeros((BLOCK_ROWS, WIDTH))
        for place, used, weights in zip(*(table[name] for name in ("place", "uses", "weights"))):
            place, used = place.values.to_numpy(), used.values.to_numpy()
            uses[place] += used
            sums[place] += used[:, None] * weights.values.to_numpy().reshape(-1, WIDTH)
        rows = np.flatnonzero(uses)
        return blocks(rows + table["block"][0].as_py() * BLOCK_ROWS, uses[rows], sums[rows] / uses[rows, None])

    network = Network(counts)
    copies = max(1, (sum(counts.frequent.values()) + sum(counts.endings)) // (WORDS_PER_SYMBOL * network.symbols))
    trained = documents.select("text").coalesce(copies).mapInArrow(learn, schema)
    # Networks are added in two steps, so that no task holds a block from every other task.
    some = trained.groupBy("block", F.pmod(F.xxhash64("weights"), F.lit(-(-copies // ADDED_COPIES)))).applyInArrow(add, schema)
    for block in some.groupBy("block").applyInArrow(add, schema).toArrow().to_batches():
        for number, place, weights in zip(*(block[name] for name in ("block", "place", "weights"))):
            network.rows[place.values.to_numpy() + number.as_py() * BLOCK_ROWS] = weights.values.to_numpy().reshape(-1, WIDTH)
    return network


def score_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, and log_likelihood: the sum of all words' log-probabilities, with its mean per word.

    Null texts and texts without words have a sum of 0 and no mean.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = materialize(count_words(texts))
    counts = symbol_counts(words)
    network = fit_network(texts, counts)
    #: What a rare word's log-probability loses for all words that share its symbol.
    shared = np.log(np.maximum(1, [1, *counts.endings]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(counts)

        def scored(ids: pa.Array, held: list[np.ndarray], rare: list[list[str]]) -> pa.RecordBatch:
            sizes = np.array([len(symbols) - 4 for symbols in held])
            symbols = np.concatenate(held)
            likelihoods = word_likelihoods(network, symbols)
            symbols = symbols[symbols != EDGE]
            likelihoods -= np.where(symbols <= ENDINGS, shared[np.minimum(symbols, ENDINGS)], 0)
            sums = np.bincount(np.repeat(np.arange(len(held)), sizes), likelihoods, len(held))
            return pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()),
                                               pa.array(rare, pa.list_(pa.string()))], names=["doc_id", "n_words", "sum", "rare"])

        for batch in batches:
            first, held, rare, size = 0, [], [], 0
            for number, text in enumerate(batch.column(1).to_pylist(), 1):
                found = WORD.findall(text.lower())
                held.append(vocabulary.of_words(found))
                rare.append([found[i] for i in np.flatnonzero(held[-1][2:-2] <= ENDINGS).tolist()])
                size += len(found)
                if size >= 64 * BATCH or number == len(batch):
                    yield scored(batch.column(0)[first:number], held, rare)
                    first, held, rare, size = number, [], [], 0

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"doc_id {kind}, n_words bigint, sum double, rare array<string>")
    # A text without rare words looks for one that no text holds, so that such texts are spread over all tasks.
    each = (scored.withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", "n_words", "sum", F.explode_outer("rare").alias("word"))
            .withColumn("word", F.coalesce("word", F.concat(F.lit(" "), F.col("row").cast("string")))))
    rare = words.where(F.col("n") < OWN_SYMBOL).select("word", F.log("n").alias("share"))
    return (each.join(rare, "word", "left").groupBy("row", "doc_id", "n_words", "sum").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("share"))
            .select("doc_id", "n_words", (F.col("sum") + F.col("share")).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
