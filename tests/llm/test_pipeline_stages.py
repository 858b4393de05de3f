"""The pipeline's stages on rows without ids, with repeated ids and with equal texts."""

import random

import corpus_pipeline
import pytest

ITEM = "which of these planets has the longest day and the shortest year of them all"


@pytest.fixture()
def folder(spark, work_dir):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    return work_dir


def prose(seed, words=60):
    choose = random.Random(seed)
    return " ".join(f"w{choose.randrange(3000)}" for _ in range(words))


def test_leaks_go_whatever_their_ids(spark, folder):
    rows = [(None, f"{prose(1)} {ITEM} {prose(2)}"), (None, prose(3)), (4, prose(4)), (4, f"{ITEM}"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4], rows[5]], key=str)


def test_one_document_of_each_group_stays(spark, folder):
    text, other = prose(5, 200), prose(6, 200)
    rows = [(9, text, "a"), (10, text + " end", "b"), (None, text, "c"), (7, other, "d"), (7, prose(7), "e"), (7, other, "d"), (8, None, "f"),
            (11, "", "g"), (None, prose(8), "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    found = sorted(row.source for row in kept.collect())
    assert found[1:] == list("defgh") and found[0] in "abc"
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), folder).count() == 0
