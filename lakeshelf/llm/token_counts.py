"""Token counts per document without producing its token ids.

Pieces are counted once for each distinct word that a task meets; a document's
words are then looked up and their piece counts added.  The lookup stays inside
the task: a shuffled table of all documents' words would be larger than the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.pretokens import read_tokenizer, word_encoder

ID_BYTES = 4


def count_tokens(documents: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal those of the tokenizer's library without begin and end tokens;
    special tokens written out in a text count as one token.  A null or empty text
    has no bytes and no tokens.  Repeated rows stay repeated, and columns other than
    the two named ones are not read.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = [len(encoder.whole(text)) if words is None
                      else sum(n * len(pieces) for pieces, n in Counter(words).items()) // ID_BYTES
                      for text, words in zip(texts, encoder.by_words(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(tokens, pa.int64())], names=[id_column, "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str, max_tokens: int = 512) -> DataFrame:
    """Token counts of every document, and whether it is over ``max_tokens``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(documents, read_tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
