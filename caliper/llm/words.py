"""Tables of distinct words, split by how often a word occurs.

Natural text repeats few words very often and very many words rarely. Work on words is done once
per distinct word; bringing its result back to the texts would shuffle every occurrence, and the
most frequent words would gather in single tasks. So the frequent words, whose number is fixed,
go to every task, and only occurrences of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREQUENT_WORDS = 1 << 20
"""Most words that are sent to every task."""

FREQUENT_BYTES = 64
"""Longest of those words, in bytes; longer ones are joined however frequent they are."""

SLICE = 2000
"""Documents that are looked up at a time, which bounds a task's memory."""


def distinct_words(words: Column, docs: DataFrame) -> DataFrame:
    """Rows (word, n): each distinct word of ``words``, an array per document, and its occurrences."""
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def frequent(table: DataFrame, limit: int = FREQUENT_WORDS) -> DataFrame:
    """The rows of a table (word, n, ...) of the most frequent words, ``limit`` at most.

    Takes all words from the smallest count on that keeps within the limit, so it needs no sort of
    the words.
    """
    counts = table.groupBy("n").agg(F.count("*").alias("words"))
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = counts.select("n", upto.alias("upto")).where(F.col("upto") <= limit).agg(F.min("n")).first()[0]
    return table.where((F.col("n") >= (least or 1 << 62)) & (F.octet_length("word") <= FREQUENT_BYTES))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches in slices of bounded length."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), SLICE):
            yield batch.slice(start, SLICE)
