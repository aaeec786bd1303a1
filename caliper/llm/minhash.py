"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once. Part of the hash picks a bin, and each bin keeps its
smallest hash. An empty bin borrows from the bins that a fixed random sequence of its own names,
the first one that is filled; all documents use the same sequences, so borrowed bins agree as
often as others do. What a bin holds is hashed once more together with the bin's number, so that a
hash that fills many bins leaves different bits in each. Only the lowest four bits are stored, 16
bins to a 64-bit number. Bins of different texts then agree by chance once in 16 times, which
``likeness`` corrects.

Null texts count as empty. Texts without a word have a fingerprint of their own, all zeros: they
are alike among themselves and unlike any other text. A text of fewer than five words is one
shingle. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm.words import slices
from caliper.session import small_batches

BINS = 512
"""Bins of a fingerprint: an estimated likeness is off by 0.02 on average."""

SHINGLE = 5
BITS = 4
EACH = 64 // BITS
ONES = int("1" * EACH, 16)
"""The lowest bit of every bin of a packed number."""


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on all others."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def _shingles(texts: list[bytes], shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``shingle`` words, and the number of its text.

    Words are parted by ASCII white space; A-Z count as lower case.
    """
    words = [text.lower().split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    text, ends = np.repeat(np.arange(len(texts)), sizes), np.repeat(np.cumsum(sizes), sizes)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for of in words for w in of), np.uint64, len(text))
    at = np.arange(len(text))
    start = np.flatnonzero((at + shingle <= ends) | (at == ends - sizes[text]))
    out = np.zeros(len(start), np.uint64)
    for k in range(shingle):
        inside = start + k < ends[start]
        out[inside] = _mixed(out[inside] + hashes[start[inside] + k])
    return out, text[start]


def fingerprints(texts: list[bytes], shingle: int = SHINGLE, bins: int = BINS) -> np.ndarray:
    """The packed fingerprints of texts in UTF-8, one row each."""
    hashes, text = _shingles(texts, shingle)
    least = np.full(len(texts) * bins, np.iinfo(np.uint64).max)
    place = text * bins + (hashes % np.uint64(bins)).astype(np.int64)
    np.minimum.at(least, place, hashes // np.uint64(bins))
    filled = np.zeros(len(least), bool)
    filled[place] = True
    source, attempt = np.arange(len(least)), 0
    worded = filled.reshape(-1, bins).any(axis=1)
    empty = np.flatnonzero(~filled & np.repeat(worded, bins))
    while len(empty):
        attempt += 1
        turn = (_mixed(np.arange(bins, dtype=np.uint64) + np.uint64(attempt * bins)) % np.uint64(bins)).astype(np.int64)
        source[empty] = empty - empty % bins + turn[empty % bins]
        empty = empty[~filled[source[empty]]]
    held = least[source].reshape(-1, bins) * np.uint64(bins) + np.arange(bins, dtype=np.uint64)
    low = np.where(worded[:, None], _mixed(held) & np.uint64((1 << BITS) - 1), 0).astype(np.uint64).reshape(len(texts), -1, EACH)
    return (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)


def with_fingerprints(docs: DataFrame, texts: dict[str, str], shingle: int = SHINGLE, bins: int = BINS) -> DataFrame:
    """``docs`` with a fingerprint for each text column, in its place: ``texts`` maps text columns to new names.

    Fingerprints are arrays of ``bins / 16`` longs; ``bins`` is a multiple of 16. Other columns that
    have one of the new names are replaced.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]

    def of(column: pa.Array) -> pa.Array:
        packed = fingerprints([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in column], shingle, bins)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * (bins // EACH), pa.int32()), pa.array(packed.ravel()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *map(of, batch.columns[len(kept):])],
                                             names=[*kept, *texts.values()])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]
    return docs.select(*kept, *[F.col(c).cast("binary").alias(c) for c in texts]).mapInArrow(
        add, ", ".join([*schema, *[f"`{c}` array<long>" for c in texts.values()]]))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, from two packed fingerprints."""

    def equal_bins(a: Column, b: Column) -> Column:
        differ = a.bitwiseXOR(b)
        for shift in (2, 1):  # a bin's lowest bit comes to tell whether any of its bits differ
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift))
        return EACH - F.bit_count(differ.bitwiseAND(F.lit(ONES)))

    equal = F.aggregate(F.zip_with(one, other, equal_bins), F.lit(0), lambda total, x: total + x)
    chance = 2.0 ** -BITS
    share = (equal / (F.size(one) * EACH) - chance) / (1 - chance)
    blank = lambda x: F.forall(x, lambda part: part == 0)
    return F.when(blank(one) | blank(other), (one == other).cast("double")).otherwise(F.greatest(share, F.lit(0.0)))


def as_text(packed: Column) -> Column:
    """A packed fingerprint as lower-case hexadecimal digits, one for each bin."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
