"""Write documents as packed matrices of token ids.

Each task tokenizes its documents, cuts those longer than a sequence without losing
a token, and places the pieces of a block by best fit, longest first: a piece goes to
the open sequence with the least room that still holds it, which a segment tree over
the remaining capacities finds in a few steps.  A row of the result is one sequence,
ready to be written as Parquet and read as a row of the id matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.pretokens import read_tokenizer, word_encoder

WINDOW = 2048
#: Tokens that are packed together; a task holds one such block at a time.
BLOCK_TOKENS = 4_000_000


class Capacities:
    """Open sequences by remaining room, with a segment tree that counts them over ranges of room."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._counts[node] += change
            node //= 2

    def put(self, sequence: int, room: int) -> None:
        if room:
            self._open[room].append(sequence)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with room for ``length``, and its room."""
        node = self._leaves + length
        if not self._counts[node]:
            while node % 2 or not self._counts[node + 1]:  # up, until a subtree to the right has a sequence
                node //= 2
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._counts[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._open[room].pop(), room


def best_fit(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Indexes of the pieces in each sequence: best fit by decreasing length."""
    sequences: list[list[int]] = []
    capacities = Capacities(window)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        sequence, room = capacities.take(length) or (len(sequences), window)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        capacities.put(sequence, room - length)
    return sequences


def token_matrix(documents: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = 49407,
                 pad_id: int = 0) -> DataFrame:
    """One row per packed sequence.

    ``ids`` holds ``window`` little-endian unsigned 32-bit ids, padded with ``pad_id``;
    ``positions`` as many unsigned 16-bit positions, which start again at 0 with every
    segment and are 0 in the padding; ``segment_ends`` the cumulative segment lengths from 0 on;
    ``doc_ids`` and ``starts`` say for each segment which document it is from and how
    many of its ids come before.  Every document ends with ``end_id``, so null and empty texts are
    segments of one id.  ``part``, ``block`` and ``row`` number the sequences.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, block int, row int, ids binary, positions binary, segment_ends array<int>, "
              f"doc_ids array<{id_type}>, starts array<bigint>")

    counted = np.arange(window, dtype="<u2")

    def packed(part: int, block: int, pieces: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        sequences = best_fit(np.array([len(ids) for _, _, ids in pieces]), window)
        for first in range(0, len(sequences), 512):
            together = sequences[first:first + 512]
            ids = np.full((len(together), window), pad_id, dtype="<u4")
            positions = np.zeros((len(together), window), dtype="<u2")
            out: list[list] = [[] for _ in range(8)]
            for row, sequence in enumerate(together):
                end, ends = 0, [0]
                for piece in sequence:
                    own = pieces[piece][2]
                    ids[row, end:end + len(own)] = own
                    positions[row, end:end + len(own)] = counted[:len(own)]
                    end += len(own)
                    ends.append(end)
                for column, value in zip(out, (part, block, first + row, ids[row].tobytes(), positions[row].tobytes(), ends,
                                               [pieces[piece][0] for piece in sequence], [pieces[piece][1] for piece in sequence])):
                    column.append(value)
            types = [pa.int32()] * 3 + [pa.binary()] * 2 + [pa.list_(pa.int32()), pa.list_(kind), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(out, types)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        part, block, held, pieces, kind = TaskContext.get().partitionId(), 0, 0, [], None
        for batch in batches:
            kind = batch.schema.types[0]
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id))
                pieces.extend((doc, start, ids[start:start + window]) for start in range(0, len(ids), window))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from packed(part, block, pieces, kind)
                    block, held, pieces = block + 1, 0, []
        if pieces:
            yield from packed(part, block, pieces, kind)

    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInArrow(pack, schema)


def document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed sequences of 2048 token ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_matrix(documents, read_tokenizer("word_bpe_49k.json"))
