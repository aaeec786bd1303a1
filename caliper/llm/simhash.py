"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds the majority bits of the hashes of a text's word shingles. Two fingerprints
that differ in few bits must nearly agree in at least one of a few segments, so each fingerprint
looks up a small Hamming ball around each of its segments, and full distances are checked on the
matches only. Equal fingerprints are merged first: copies cost one row each, never pairs.

Null and blank texts have fingerprint zero and are linked like any other. Rows without an id take
part and get their group's smallest id. Result columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm.components import connected_components
from caliper.llm.storage import stored
from caliper.session import small_batches

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of a text's shingles, as a signed 64-bit number.

    Words are runs of anything but ASCII white space; A-Z count as lower case.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, fingerprint) for every row of ``docs``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(of, f"doc_id {kind}, fingerprint long"))


def _segments(value: Column, count: int) -> list[tuple[Column, int, int]]:
    """Cut 64 bits into ``count`` segments: (segment's value, lowest bit, width)."""
    cuts = [round(64 * i / count) for i in range(count + 1)]
    return [(F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1)), low, high - low)
            for low, high in zip(cuts, cuts[1:])]


def _ball(key: Column, width: int, radius: int) -> Column:
    """All keys of ``width`` bits that differ from ``key`` in at most ``radius`` bits."""
    masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda mask: key.bitwiseXOR(mask))


def _radii(max_bits: int, segments: int) -> list[int]:
    """Bits in which each segment may differ, such that two close fingerprints keep within it in at least one."""
    return [max(0, max_bits - segments + 1 + i) // segments for i in range(segments)]


def close_pairs(prints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits; pairs may repeat.

    Each side looks up half of a segment's radius: two keys that differ in two bits meet at a key that is
    one bit from both, so the balls stay small. Fewer segments are more selective but have larger balls:
    choose them so that ``2 ** (64 / segments)`` is well above the number of distinct fingerprints.

    Both sides are sorted and merged: Spark judges a side by the fingerprints' file, many times smaller than
    the keys made from it, and would send all keys through the driver.
    """
    value = F.col("fingerprint")

    def keys(side: int) -> Column:
        """Keys of all segments, with the segment's number in the highest bits."""
        return F.explode(F.concat(*[
            _ball(key.bitwiseXOR(F.lit(i << 58)), width, (radius + side) // 2)
            for i, ((key, _, width), radius) in enumerate(zip(_segments(value, segments), _radii(max_bits, segments)))])).alias("key")

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (prints.select(value.alias("a"), keys(1)).join(prints.select(value.alias("b"), keys(0)).hint("merge"), "key")
            .where((F.col("a") < F.col("b")) & near).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, segments: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, fingerprint, component_id): the smallest id linked to each document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and links chain.
    """
    small_batches(docs.sparkSession)
    prints = stored(fingerprints(docs, shingle, doc_id, text))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(distinct, max_bits, segments)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stored(labelled.join(firsts, "component").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
