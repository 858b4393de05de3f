"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept.  The first three return
the columns of ``documents``; the last returns where every piece of every document lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.decontamination import contaminated
from lakeshelf.llm.jaccard_join import similar_documents
from lakeshelf.llm.packing import pack_documents
from lakeshelf.llm.pretokens import read_tokenizer
from lakeshelf.llm.toxicity import REJECTED_FROM, fit_from_labels, score_toxicity
from lakeshelf.session import new_work_dir


#: A column that tells documents apart: by id, and by text where an id is missing or repeated.
KEY = "_document"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.concat_ws(":", F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.hex(F.xxhash64("text"))))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; each row is judged by its own text."""
    model = fit_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, "toxicity").where(F.col("toxicity") < REJECTED_FROM).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    A document without an id takes part like any other.  Rows that repeat an id are told apart by their
    texts, and of equal rows one stays.
    """
    rows = keyed(docs)
    groups = similar_documents(rows.select(F.col(KEY).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(KEY)).distinct()
    return rows.dropDuplicates([KEY]).join(kept, KEY, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs, with or without an id."""
    rows = keyed(docs)
    leaks = contaminated(rows.select(F.col(KEY).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
