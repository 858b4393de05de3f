"""Pack documents into training sequences of one length, with hardly any padding.

1. Tasks tokenize documents and cut each into whole windows, one piece that is a
   multiple of ``UNIT`` tokens long, and a short rest.
2. The histogram of piece lengths (a few dozen counts) decides how many times each
   combination of a few lengths that exactly fills a window is used: a non-negative
   least-squares fit, rounded down.  Pieces left over are combined greedily.
3. Each piece takes the place in the plan that its rank among the pieces of its
   length gives it.  Ranks are sums of counts, so a length that a third of all
   documents share is never sorted or gathered in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.ngrams import text_slices
from lakeshelf.llm.pretokens import read_tokenizer, word_encoder
from lakeshelf.session import materialize

WINDOW = 2048
#: Piece lengths that combinations are made of are multiples of this.
UNIT = 64
#: Pieces in a combination at most.
DEPTH = 5
END_ID = 1
#: Bytes of text that a task tokenizes together, about; bounds the memory for their words.
SLICE = 1 << 20


def cut_documents(documents: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenized pieces: doc_id, start, length, ids_crc32, doc_tokens, and the piece's place in its task.

    ``end_id`` follows every document, so a null or empty text is one token long.
    ``part`` and ``place`` number the pieces of each length within a task.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        part = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in (part for whole in batches for part in text_slices(whole, 1, SLICE)):
            doc_rows, pieces = [], []
            for row, ids in enumerate(encoder.ids(batch.column(1).to_pylist())):
                data = ids.tobytes() + end
                total = len(data) // 4
                rest = total % UNIT
                borders = [*range(0, total - rest, window), total - rest, total]
                for start, stop in zip(borders, borders[1:]):
                    if stop > start:
                        length = stop - start
                        pieces.append((start, length, zlib.crc32(data[4 * start:4 * stop]), total, part, seen[length]))
                        doc_rows.append(row)
                        seen[length] += 1
            columns = np.array(pieces, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc_rows, pa.int64())),
                                              *map(pa.array, columns)], names=names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"]
    return rows.mapInArrow(cut, ", ".join([f"doc_id {kind}", *(f"{name} bigint" for name in names[1:])]))


@lru_cache
def combinations(total: int, depth: int, largest: int | None = None) -> tuple[tuple[int, ...], ...]:
    """Every way to write ``total`` as at most ``depth`` whole numbers, largest first."""
    if total == 0:
        return ((),)
    if depth == 0:
        return ()
    return tuple((first, *rest) for first in range(min(total, largest or total), 0, -1)
                 for rest in combinations(total - first, depth - 1, first))


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |matrix x - target|, by active sets."""
    x = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * matrix.shape[0] + 100):
        gradient = matrix.T @ (target - matrix @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            solution = np.zeros_like(x)
            solution[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            below = active & (solution <= 0)
            if not below.any():
                x = solution
                break
            step = np.min(x[below] / np.maximum(x[below] - solution[below], 1e-300))
            x = x + step * (solution - x)
            active &= x > tolerance * 1e-3
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_sequences(histogram: dict[int, int], window: int = WINDOW) -> dict[int, np.ndarray]:
    """Where the pieces of each length go.

    ``histogram`` counts pieces by length.  For each length the plan has rows of
    (first rank, first sequence, pieces in a sequence, offset in the sequence): of
    the pieces from that rank on, so many at a time share a sequence.
    """
    left = {length: count for length, count in histogram.items() if count}
    uses: list[tuple[dict[int, int], int]] = []

    def use(parts: dict[int, int], copies: int) -> None:
        uses.append((parts, copies))
        for length, n in parts.items():
            left[length] -= n * copies

    units = window // UNIT
    ways = combinations(units, DEPTH)
    counts = np.array([left.get(unit * UNIT, 0) for unit in range(1, units + 1)], dtype=float)
    matrix = np.array([np.bincount(way, minlength=units + 1)[1:] for way in ways], dtype=float).T
    repeats = non_negative_least_squares(matrix, counts)
    for k in np.argsort(-repeats, kind="stable"):
        parts = {unit * UNIT: ways[k].count(unit) for unit in ways[k]}
        copies = min(int(repeats[k] + 1e-6), *(left.get(length, 0) // n for length, n in parts.items()))
        if copies > 0:
            use(parts, copies)
    while remaining := sorted((length for length, count in left.items() if count), reverse=True):
        parts, room = {}, window
        for length in remaining:
            if n := min(left[length], room // length):
                parts[length] = n
                room -= n * length
        use(parts, min(left[length] // n for length, n in parts.items()))

    plan: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in histogram}
    rank = dict.fromkeys(histogram, 0)
    firsts = accumulate((copies for _, copies in uses), initial=0)
    for (parts, copies), first in zip(uses, firsts):
        offset = 0
        for length, n in parts.items():
            plan[length].append((rank[length], first, n, offset))
            rank[length] += n * copies
            offset += n * length
    return {length: np.array(rows, dtype=np.int64) for length, rows in plan.items()}


def pack_documents(documents: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece, with the sequence it lies in and its offset there.

    Every token id lies in exactly one piece, and the pieces of a sequence follow
    each other without gaps.  Repeated documents are packed as often as they stand.
    No documents give no rows.
    """
    pieces = materialize(cut_documents(documents, tokenizer_json, window, end_id))
    by_part = pieces.groupBy("length", "part").count()
    totals = by_part.groupBy("length").agg(F.sum("count").alias("count")).collect()  # at most one row for each length
    plan = plan_sequences({row["length"]: row["count"] for row in totals}, window)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = (pieces.join(offsets, ["length", "part"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("before") + F.col("place")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for value in np.unique(length):
                here = length == value
                rows = plan[int(value)]
                first_rank, first, together, base = rows[np.searchsorted(rows[:, 0], rank[here], side="right") - 1].T
                copy, slot = np.divmod(rank[here] - first_rank, together)
                sequence[here], offset[here] = first + copy, base + slot * value
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{kept}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, read_tokenizer("word_bpe_49k.json"))
