"""Sets of hashed word n-grams, computed for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together.
CHUNK = 1 << 20
_RANDOM = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BYTES = _RANDOM.copy()
_BYTES[ord("A"):ord("Z") + 1] = _RANDOM[ord("a"):ord("z") + 1]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_ODD = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(batch: pa.RecordBatch, column: int, size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``size`` bytes of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    borders = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
    for start, stop in zip([0, *borders.tolist()], [*borders.tolist(), len(batch)]):
        yield batch.slice(start, stop - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a buffer; a word is a run of bytes other than ASCII white space."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    inverse = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def ngram_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The distinct hashes, in ascending order, of each text's n-grams of ``width`` words.

    Words are split by ASCII white space and compared with A-Z in lower case.  A text
    with fewer words has one n-gram, all its words; one without words has none.
    """
    encoded = [text.encode() for text in texts]
    out: list[np.ndarray] = []
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (last == first or size + len(encoded[last]) <= CHUNK):
            size += len(encoded[last]) + 1
            last += 1
        part = encoded[first:last]
        starts, words = _word_hashes(np.frombuffer(b"\n".join(part), dtype=np.uint8))
        borders = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in part)]))
        count = max(0, len(words) - width + 1)
        ngrams = np.zeros(count, dtype=np.uint64)
        for k in range(width):
            ngrams += words[k:k + count] * _ODD[k]
        ngrams = mix(ngrams)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if b - a >= width:
                out.append(np.unique(ngrams[a:b - width + 1]))
            elif b > a:
                out.append(mix(np.sum(words[a:b] * _ODD[width:width + b - a], keepdims=True, dtype=np.uint64)))
            else:
                out.append(np.empty(0, dtype=np.uint64))
        first = last
    return out
