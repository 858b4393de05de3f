"""Phrases, shards and ranked search against plain versions of the same rules."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from lakeshelf.llm import phrases, ranked_search, sharding

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["of", "the", "The", "É", "é", "new", "york", "city", "in", "中", "x\x00y", "a\xa0b", "New York", "new york city", "one-way"]
COLUMNS = "doc_id long, text string, lang string, source string, n int, score int, rank int, shard string, size string, `count` int"


def texts(n, seed=4):
    choose = random.Random(seed)
    found = [None, "", " ", ".", "\t", "one", "ONE", "a.b,c\n\nd", "of the of the of the of the", "..new  york\tcity!", "the " * 4000]
    while len(found) < n:
        found.append("".join(choose.choice(WORDS) + choose.choice([" ", " ", " ", "\t", ". ", "\n", "  "]) for _ in range(choose.randrange(40))))
    return found


@pytest.fixture(scope="module")
def documents(spark):
    choose = random.Random(2)
    rows = [(i, text, choose.choice(["en", "en", "de", "", None]), choose.choice(["big", "big", "big", "web", "", None]), 1, 2, 3, "a", "b", 4)
            for i, text in enumerate(texts(300))]
    rows += [rows[20], rows[20], (None, "new york", None, None, 1, 2, 3, "a", "b", 4), (None, None, "en", "big", 1, 2, 3, "a", "b", 4)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


def expected_collocations(rows, least, most):
    counts = {}
    for row in rows:
        found = counts.setdefault("und" if row.lang is None else row.lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (row.text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + m]) for m in (1, 2, 3, 4) for i in range(len(words) - m + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in candidates.items():
            if any(100 * b >= 80 * a for other, b in candidates.items() if len(other) > len(phrase)
                   and phrase in [other[i:i + len(phrase)] for i in range(len(other))]):
                continue
            score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("gathered,slice_bytes,range_bytes", [(phrases.GATHERED, phrases.SLICE, phrases.RANGE_BYTES), (50, 7, 3000)])
def test_collocations_equal_counting_everything(documents, monkeypatch, gathered, slice_bytes, range_bytes):
    """Also with automata of a few words each, in many ranges."""
    build = phrases.count_phrases
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(phrases, "count_phrases", lambda docs, least: build(docs, least, gathered, slice_bytes))
    found = phrases.collocations(documents, least=5, most=40)
    assert Counter(map(tuple, found.collect())) == Counter(expected_collocations(documents.collect(), 5, 40))
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_an_automaton_accepts_what_it_was_built_from():
    choose = random.Random(1)
    runs = phrases.np.array([[choose.randrange(1, 5), *(choose.randrange(4) for _ in range(3))] for _ in range(500)], dtype="int32")
    rows, weights = phrases.summed(runs, phrases.np.ones(500, dtype="int64"))
    assert Counter(map(tuple, runs.tolist())) == dict(zip(map(tuple, rows.tolist()), weights.tolist()))
    again, counts = phrases.accepted(phrases.automaton(rows, weights))
    assert again.tolist() == rows.tolist() and counts.tolist() == weights.tolist()


@pytest.mark.parametrize("ranges", [sharding.RANGES, 8])
def test_shards_hold_the_mixture_and_every_row(documents, monkeypatch, ranges):
    monkeypatch.setattr(sharding, "RANGES", ranges)
    sharded = sharding.shard_documents(documents, shards=7, seed=3)
    rows = sharded.collect()
    added = [name for name in documents.columns if name not in sharding.ADDED]
    assert sharded.columns == [*added, *sharding.ADDED]
    assert Counter(tuple(row[name] for name in added) for row in rows) == Counter(map(tuple, documents.select(*added).collect()))
    for row in rows:
        data = (row.text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
    shards = {k: sorted(row.slot for row in rows if row.shard == k) for k in range(7)}
    assert all(slots == list(range(len(slots))) for slots in shards.values()) and sum(map(len, shards.values())) == len(rows)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for source in ("big", "web", ""):
        counts = [sum((row.source or "") == source for row in rows if row.shard == k) for k in range(7)]
        assert max(counts) - min(counts) <= 2
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in sharding.shard_documents(
        documents.repartition(3), shards=7, seed=3).collect()}
    assert {(r.doc_id, r.shard) for r in rows} != {(r.doc_id, r.shard) for r in sharding.shard_documents(documents, shards=7, seed=4).collect()}
    assert sharding.shard_documents(documents.limit(0)).count() == 0


def test_written_shards_read_back_in_order(spark, documents, work_dir):
    sharding.write_shards(documents, work_dir, shards=4)
    rows = spark.read.parquet(work_dir).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in documents.collect())
    assert {r.shard for r in rows} == set(range(4))


def expected_matches(items, rows, top):
    terms = lambda text: Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    held = [(row.doc_id, terms(row.text)) for row in rows]
    held = [(doc_id, counts, sum(counts.values())) for doc_id, counts in held if counts]
    n_documents, n_terms = len(held), sum(n for _, _, n in held)
    df = Counter(term for _, counts, _ in held for term in counts)
    for item_id, text in {(item.item_id, item.text) for item in items}:
        scores = []
        for doc_id, counts, n in held:
            m = 25 + 75 * n * n_documents // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[term] + 1)))
                        * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m)) for term, times in terms(text).items())
            if score > 0:
                scores.append((-score, -1 if doc_id is None else doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1):
            yield item_id, rank, None if doc_id < 0 else doc_id, -score


@pytest.mark.parametrize("group,block,items_together", [(8192, 64, 256), (40, 3, 4)])
def test_ranked_search_equals_scoring_everything(spark, documents, monkeypatch, group, block, items_together):
    """Also with several groups, small blocks and few items at a time."""
    monkeypatch.setattr(ranked_search, "GROUP_DOCUMENTS", group)
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", items_together)
    search = ranked_search.search_group
    monkeypatch.setattr(ranked_search, "search_group", lambda items, docs, top: search(items, docs, top, block))
    items = spark.createDataFrame(
        [(i, text, 1) for i, text in enumerate(texts(40, 9))] + [(None, "New York", 1), (3, "city", 1), (12, "of the city", 1), (12, "of the city", 2)],
        "item_id int, text string, score int")
    found = ranked_search.ranked_search(items, documents, top=6)
    assert Counter(map(tuple, found.collect())) == Counter(expected_matches(items.collect(), documents.collect(), 6))
    assert ranked_search.ranked_search(items.limit(0), documents).count() == 0
    assert ranked_search.ranked_search(items, documents.limit(0)).count() == 0
