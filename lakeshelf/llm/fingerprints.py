"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

All documents keep hashes by the same threshold, so a sketch grows with its
document, sketches of parts merge into the sketch of the whole, and the share of
a short document that a long one contains can be estimated from the two sketches.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of all shingle hashes that a sketch keeps.
FRACTION = 1 / 8
#: Words in a shingle.
SHINGLE_WORDS = 5


def _threshold(fraction: float) -> Column:
    return F.lit(int(-(2**63) + fraction * 2**64)).cast("bigint")


def with_sketch(documents: DataFrame, text_column: str = "text", sketch_column: str = "sketch",
                fraction: float = FRACTION, width: int = SHINGLE_WORDS) -> DataFrame:
    """Add a sketch of a text column: a sorted array of distinct 64-bit shingle hashes.

    Words are lower-cased and separated by white space.  A text of fewer words than
    a shingle counts as one shingle.  A text with words of which no hash lies below
    the threshold keeps its smallest hash, so only texts without words (null, empty,
    white space) have an empty sketch.
    """
    words, hashes, shingles, kept = (f"__{sketch_column}_{part}" for part in ("words", "hashes", "shingles", "kept"))
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text_column), F.lit(""))), F.lit(" \t\n\r\f\v"))
    shingle_count = F.greatest(F.size(hashes) - (width - 1), F.least(F.size(hashes), F.lit(1)))
    following = lambda i: [F.get(F.col(hashes), i + k) for k in range(1, width)]
    return (
        documents
        .withColumn(words, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+")))
        .withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(shingles, F.transform(F.slice(hashes, F.lit(1), shingle_count),
                                          lambda h, i: F.xxhash64(h, *following(i))))
        .withColumn(kept, F.filter(shingles, lambda h: h < _threshold(fraction)))
        .withColumn(sketch_column, F.when((F.size(kept) > 0) | (F.size(shingles) == 0),
                                          F.sort_array(F.array_distinct(kept)))
                    .otherwise(F.array(F.array_min(shingles))))
        .drop(words, hashes, shingles, kept)
    )


def merge_sketches(left: Column, right: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts taken together, from their sketches."""
    both = F.array_union(left, right)
    below = F.filter(both, lambda h: h < _threshold(fraction))
    return (F.when(F.size(both) == 0, both)
            .when(F.size(below) > 0, F.sort_array(below))
            .otherwise(F.array(F.array_min(both))))


def resemblance(left: Column, right: Column) -> Column:
    """Estimated share of all shingles that two texts have in common (0 to 1; two empty texts: 1)."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / union)


def containment(inner: Column, outer: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has (0 to 1; an empty text: 1)."""
    return (F.when(F.size(inner) == 0, F.lit(1.0))
            .otherwise(F.size(F.array_intersect(inner, outer)) / F.size(inner)))


def as_text(sketch: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits for each hash, equal for equal sketches."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
