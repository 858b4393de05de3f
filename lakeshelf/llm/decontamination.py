"""Find documents that contain benchmark items, exactly or with a few edits.

An item that occurs with at most k edits, cut into k + 1 pieces, has at least one
piece that occurs without any.  So a task searches a document for the pieces of all items in one
pass (an automaton), and only where a piece is found computes the edit distance between the item
and the text around it, a machine word of the item at a time (Myers' bit vectors).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Edits allowed for each character of an item.
ERROR_RATE = 0.1
#: Benchmark items that are searched for together; more are searched for in several passes.
BLOCK_ITEMS = 20_000
#: An edit changes at most this many of an item's runs of as many letters.
RUN = 4
SPACE = re.compile(r"\s+")


def normalized(text: str) -> str:
    """Lower case, with single spaces."""
    return SPACE.sub(" ", text.lower()).strip()


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """An item cut into edits + 1 pieces of nearly equal length, with their places."""
    borders = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(borders, borders[1:]) if b > a]


def runs(text: str) -> set[str]:
    return set(map("".join, zip(*(text[i:] for i in range(RUN)))))


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def closest_occurrence(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Fewest edits between an item and any part of a text, and where the first such part ends."""
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = full, 0, length
    best = (length, 0)
    for end, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemSearch:
    """Finds benchmark items in texts."""

    def __init__(self, items: dict[int, str], error_rate: float):
        self._items = {number: (letter_masks(item), len(item), int(len(item) * error_rate), runs(item))
                       for number, item in items.items()}
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in items.items():
            for place, piece in pieces(item, self._items[number][2]):
                places.setdefault(piece, []).append((number, place))
        self._automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self._automaton.add_word(piece, (len(piece), found))
        self._automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """The items that occur in a normalized text, with their fewest edits."""
        best: dict[int, int] = {}
        compared: set[tuple[int, int]] = set()
        for end, (size, places) in self._automaton.iter(text):
            for number, place in places:
                masks, length, edits, own_runs = self._items[number]
                start = end + 1 - size - place - edits
                # Pieces of one occurrence point at nearly the same start: one comparison covers edits + 1 starts.
                start -= start % (edits + 1)
                if best.get(number, edits + 1) == 0 or (number, start) in compared:
                    continue
                compared.add((number, start))
                around = text[max(0, start):start + length + 3 * edits]
                if len(own_runs & runs(around)) < len(own_runs) - RUN * edits:
                    continue
                distance, _ = closest_occurrence(masks, length, around)
                if distance <= edits:
                    best[number] = min(distance, best.get(number, distance))
        return best


def contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, edits.

    Texts are compared in lower case with single spaces.  An item is found if some
    part of the document differs from it by at most ``error_rate`` edits for each of its
    characters.  Null and empty documents and items match nothing; repeated items with
    the same item_id count once for each of their texts.
    """
    rows = documents.where("text is not null").select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = None
    block: list = []
    items = benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator()
    schema = f"doc_id {kind}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int"

    def search(block: list) -> DataFrame:
        texts = {i: normalized(row["text"]) for i, row in enumerate(block)}
        texts = {i: text for i, text in texts.items() if text}
        ids = [row["item_id"] for row in block]

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(texts, error_rate) if texts else None
            for batch in batches:
                hits = [(i, ids[number], edits) for i, text in enumerate(batch.column(1).to_pylist()) if search
                        for number, edits in search.matches(normalized(text)).items()]
                docs, numbers, edits = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(docs, pa.int64())), pa.array(numbers, item_type),
                     pa.array(edits, pa.int32())], names=["doc_id", "item_id", "edits"])

        return rows.mapInArrow(find, schema)

    item_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[schema.split()[3].rstrip(",")]
    for item in items:
        block.append(item)
        if len(block) == BLOCK_ITEMS:
            found = search(block) if found is None else found.unionByName(search(block))
            block = []
    return found if found is not None and not block else search(block) if found is None else found.unionByName(search(block))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its edits."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
