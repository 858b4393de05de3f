"""Split documents into shards that all hold the same mixture of sources.

Every source is shuffled by a seeded hash, and its documents are spread evenly from 0 to 1 by
their rank.  Sorted by that fraction, the sources interleave in proportion to their sizes,
so any run of neighbours is mixed like the whole; shards are such runs of equal length.

Ranks are places inside small ranges of hashes plus the counts of the ranges before, so no
source is sorted in one task, however large.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
#: Ranges that a source's hashes, and the fractions of all documents, are cut into.
RANGES = 1 << 14
#: Counted with every document, besides its text.
ROW_BYTES = 8
ADDED = ("size", "text_crc32", "shard", "slot")


def _before(order: str, *groups: str) -> Column:
    """Sum of ``count`` over the ranges before a row's own."""
    earlier = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")


def _rows_by_fraction(sources: DataFrame) -> DataFrame:
    """(_range, _before, _all) for every range of fractions, from the sources' sizes alone.

    Of ``n`` documents at (rank + 1/2) / n, ``(2 n i + R - 1) div 2 R`` lie before the i-th of R ranges.
    """
    below = lambda i: F.expr(f"(2 * _size * ({i}) + {RANGES - 1}) div {2 * RANGES}")
    every_range = F.col("_size") >= RANGES
    counts = (sources.select("_size", F.explode(F.sequence(F.lit(0), F.least("_size", F.lit(RANGES)) - 1)).alias("i"))
              .select(F.when(every_range, F.col("i")).otherwise(F.expr(f"(2 * i + 1) * {RANGES} div (2 * _size)")).alias("_range"),
                      F.when(every_range, below("i + 1") - below("i")).otherwise(1).alias("count"))
              .groupBy("_range").agg(F.sum("count").alias("count")))
    return counts.select("_range", _before("_range"), F.sum("count").over(Window.partitionBy()).alias("_all"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = 0, source_column: str = "source",
                    text_column: str = "text") -> DataFrame:
    """All rows and columns, with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards differ by one row at most, and ``slot`` numbers a shard's rows from 0.  Of each
    source, every shard holds its share, give or take a few rows.  ``size`` is the text's
    UTF-8 length plus 8 and ``text_crc32`` its checksum.  A null text counts as empty, and so does
    a null source.  Repeated rows each take a slot of their own; no documents give
    no rows.  Columns that already have one of the added names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    comparable = [name for name, kind in documents.dtypes if "map<" not in kind and "variant" not in kind]
    rows = documents.withColumns({
        "_source": F.coalesce(F.col(source_column).cast("string"), F.lit("")), "_hash": F.xxhash64(F.lit(seed), *comparable),
        "size": F.octet_length(text).cast("bigint") + ROW_BYTES, "text_crc32": F.crc32(text),
    }).withColumn("_part", F.pmod("_hash", F.lit(RANGES)))

    parts = rows.groupBy("_source", "_part").count()
    parts = parts.select("_source", "_part", _before("_part", "_source"),
                         F.sum("count").over(Window.partitionBy("_source")).alias("_size"))
    in_part = F.row_number().over(Window.partitionBy("_source", "_part").orderBy("_hash"))
    rank = F.col("_before") + F.col("_in_part") - 1
    spread = (rows.withColumn("_in_part", in_part).join(parts, ["_source", "_part"])
              .withColumn("_odd", 2 * rank + 1)
              .withColumns({"_range": F.expr(f"_odd * {RANGES} div (2 * _size)"), "_fraction": F.col("_odd") / F.col("_size")})
              .drop("_before"))

    sources = parts.select("_source", "_size").distinct()
    in_range = F.row_number().over(Window.partitionBy("_range").orderBy("_fraction", "_source", "_hash"))
    placed = (spread.withColumn("_in_range", in_range)
              .join(F.broadcast(_rows_by_fraction(sources)), "_range")  # at most RANGES rows of three numbers
              .withColumn("_place", F.col("_before") + F.col("_in_range") - 1)
              .withColumn("shard", F.expr(f"_place * {shards} div _all").cast("int"))
              .withColumn("slot", F.expr(f"_place - (shard * _all + {shards - 1}) div {shards}")))
    return placed.select(*[name for name in documents.columns if name not in ADDED], *ADDED)


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write documents as Parquet under ``path``, one folder ``shard=N`` for each shard, in the order of their slots."""
    (shard_documents(documents, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; all shards have the same number of rows, give or take one."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shard_documents(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
