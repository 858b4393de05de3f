"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

Each model gives a word the probability that its class supports: the number of
different words it was seen after, less a discount.  What the discounts free is
shared out by counts over both classes together, so an expression too rare to tell
the classes apart gets nearly the same probability from either.  Words are looked at alone
and given the word before them, so expressions made of ordinary words count too.  A text is
judged by its log-likelihood ratios per word, over the whole text and over its most toxic words;
a logistic fit on labelled texts that the counts have not seen turns that into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.session import materialize

WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts of each class that a model is fitted on at most, chosen by a hash of their ids.
MAX_LABELLED = 30_000
#: One in so many labelled texts is kept from the counts and used for the logistic fit.
CALIBRATION_SHARE = 4
REJECTED_FROM = 0.7
#: Numbers of most toxic words whose mean ratio is looked at.
WORST = (1, 2, 4)
#: What is taken off every count of a pair of words.
PAIR_DISCOUNT = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) by word, relative to an unknown word, and by pair of words, and the logistic fit.

    A pair's key is the first word's number times the number of words, plus the second word's number.
    """

    numbers: dict[str, int]
    ratios: np.ndarray
    pair_keys: np.ndarray
    pair_ratios: np.ndarray
    weights: tuple[float, ...]

    def word_ratios(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each word of a text, alone and after the word before it."""
        unknown = len(self.numbers)
        words = np.array([self.numbers.get(word, unknown) for word in WORD.findall(text.lower())] or [unknown], np.int64)
        alone = self.ratios[words]
        ratios = alone.copy()
        if len(self.pair_keys) and len(words) > 1:
            keys = np.where((words[:-1] < unknown) & (words[1:] < unknown), words[:-1] * unknown + words[1:], -1)
            places = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            ratios[1:] = np.where(self.pair_keys[places] == keys, self.pair_ratios[places], ratios[1:])
        return alone, ratios

    def features(self, text: str) -> list[float]:
        values = []
        for ratios in self.word_ratios(text):
            worst = -np.sort(-ratios)[:max(WORST)]
            values += [*(float(worst[:n].sum() / n) for n in WORST), float(ratios.mean())]
        return [*values, 1.0]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.features(text), self.weights))))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for words counted 0, 1, 2 and more times, from how many words are counted how often."""
    n = np.bincount(np.minimum(counts, 5), minlength=6).astype(float) + 0.5
    share = n[1] / (n[1] + 2 * n[2])
    return np.array([0, *(np.clip(k - (k + 1) * share * n[k + 1] / n[k], 0.1, k - 0.1) for k in (1, 2, 3))])


def word_probabilities(ordinary: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Each class's probabilities of all words, and last of an unknown word, from how many words each was seen after."""
    shared = np.append(ordinary + toxic, 1)
    shared = shared / shared.sum()
    found = {}
    for name, counts in (("ordinary", ordinary), ("toxic", toxic)):
        counts = np.append(counts, 0)
        discount = _discounts(counts[:-1])[np.minimum(counts, 3)]
        found[name] = (counts - discount + discount.sum() * shared) / counts.sum()
    return found


def pair_probabilities(counts: np.ndarray, before: np.ndarray, followers: np.ndarray, backed_off: np.ndarray) -> np.ndarray:
    """A class's probability of the second word of each pair, given the first.

    ``counts`` are the pairs' counts in the class, ``before`` those of all pairs with the same first word,
    ``followers`` how many different pairs these are.  What is taken off their counts goes to
    all words by ``backed_off``, the second word's probability whatever stands before it.
    """
    own = np.maximum(counts - PAIR_DISCOUNT, 0) + PAIR_DISCOUNT * followers * backed_off
    return np.where(before > 0, own / np.maximum(before, 1), backed_off)


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly regularised logistic regression (Newton's method)."""
    weights = np.zeros(features.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, features.T @ (labels - p) - 0.1 * weights)
    return tuple(weights.tolist())


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from rows of ``text`` and ``toxic`` (0 or 1).

    Rows without a label or text are left out.  Without texts of both classes every
    text scores by the share of toxic labels alone.
    """
    rows = materialize(labelled.where("toxic in (0, 1) and text is not null").select(
        F.lower("text").alias("text"), F.col("toxic").cast("int").alias("toxic"),
        (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0).alias("calibration")))
    words = F.regexp_extract_all("text", F.lit(r"(\p{L}+)"))
    pairs = (rows.where(~F.col("calibration")).select("toxic", words.alias("words"))
             .select("toxic", F.explode(F.transform("words", lambda w, i: F.struct(
                 w.alias("word"), F.get("words", i - 1).alias("before")))).alias("pair")))
    pairs = materialize(pairs.groupBy("pair.word", "pair.before").agg(
        F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")))
    seen = [F.count_if(F.col(name) > 0) for name in ("ordinary", "toxic")]
    counts = (pairs.groupBy("word").agg(seen[0].alias("ordinary"), seen[1].alias("toxic"))
              .where("ordinary + toxic > 1").toArrow())
    # Pairs seen once are too rare to tell the classes apart, as words are.
    repeated = pairs.where("before is not null and ordinary + toxic > 1").toArrow()
    contexts = (pairs.where("before is not null").groupBy("before").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"),
        seen[0].alias("ordinary_words"), seen[1].alias("toxic_words")).where("ordinary + toxic > 1").toArrow())
    words = pc.unique(pa.chunked_array([*counts["word"].chunks, *repeated["word"].chunks, *repeated["before"].chunks], pa.string()))
    names = words.to_pylist()
    before, after = (pc.index_in(repeated[name], value_set=words).to_numpy().astype(np.int64) for name in ("before", "word"))
    keys = before * len(names) + after
    order = np.argsort(keys)
    by_word, by_pair = np.zeros(len(names) + 1), np.zeros(len(keys))
    seen_after = [counts[name].to_numpy().astype(np.int64) for name in ("ordinary", "toxic")]
    # Without texts of both classes no word tells them apart.
    if all(n.sum() for n in seen_after):
        place = pc.fill_null(pc.index_in(words, value_set=counts["word"].combine_chunks()), len(counts)).to_numpy()
        place = np.append(place, len(counts))
        context = pc.index_in(repeated["before"], value_set=contexts["before"].combine_chunks()).to_numpy()
        for sign, (name, alone) in zip((-1, 1), word_probabilities(*seen_after).items()):
            by_word += sign * np.log(alone[place] / alone[-1])
            by_pair += sign * np.log(pair_probabilities(
                repeated[name].to_numpy(), contexts[name].to_numpy()[context],
                contexts[f"{name}_words"].to_numpy()[context], alone[place[after]]))
    model = ToxicityModel({word: i for i, word in enumerate(names)}, by_word, keys[order], by_pair[order].astype(np.float32), ())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))],
                                             names=["toxic", "features"])

    sample = (rows.where("calibration").select("toxic", "text")
              .mapInArrow(features, "toxic int, features array<double>").toArrow())
    values = np.array(sample["features"].to_pylist(), dtype=float).reshape(-1, 2 * len(WORST) + 3)
    return replace(model, weights=_logistic(values, sample["toxic"].to_numpy().astype(float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each row's whole ``text``.

    All columns are kept; one that already has the name ``column`` is replaced.  A
    null or empty text scores like a text of unknown words.
    """
    kept = documents.drop(column)
    place = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text or "") for text in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, column])

    return kept.mapInArrow(score, kept.withColumn(column, F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_from_labels(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """A model from at most ``most`` labelled documents of each class that are not held out.

    Scores keep to the classes' shares among all usable labels, however many of each are left out.
    """
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    totals = {int(row["toxic"]): row["count"] for row in usable.groupBy("toxic").count().collect()}
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = (usable.where("toxic = 0").orderBy(*by_hash).limit(most)
              .unionByName(usable.where("toxic = 1").orderBy(*by_hash).limit(most)))
    # The sample has at most twice ``most`` small rows, so it goes to the documents and no text is shuffled for it.
    model = fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    ordinary, toxic = (np.log(max(1.0, totals.get(label, 0) / most)) for label in (0, 1))
    return replace(model, weights=(*model.weights[:-1], model.weights[-1] + float(toxic - ordinary)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_from_labels(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(documents, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"))
