"""Ranked lexical search by the NRA method (no random access).

Every posting has an impact, what the term adds to the document's score, and the index is stored in
order of impact, largest first. A search reads it in that order, a stretch at a time. After each
stretch a document's score lies between the impacts seen so far and that sum plus the most its unseen
terms can still add. Once no document outside the current best can reach them, only documents whose
interval reaches the last place stay candidates; the rest of the index is then read for these
alone, which settles membership, ties and final scores.

Documents without an id take part. Each row is a document, and each row of the queries a query, of
its own, also if ids repeat. Null texts have no terms. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caliper.llm.storage import stored
from caliper.session import small_batches

STRETCHES = (0.5, 0.8)
"""Shares of the postings that are read after each stretch but the last. Most postings belong to common words of little impact."""

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
"""Letters and digits of ASCII (A-Z in lower case) and all other characters make up terms."""


def terms(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows (row, doc_id, term, tf, n): each term of each text with its count, n being the text's number of terms.

    A text with any terms also has one row with an empty term, the only one with its id.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, lengths = [], [], []
            for value in batch.column(2):
                words = value.as_buffer().to_pybytes().translate(TERM_BYTES).split() if value.is_valid else []
                found.append(Counter(words))
                sizes.append(len(found[-1]) + bool(words))
                lengths.append(len(words))
            sizes = np.array(sizes, np.int64)
            first = np.cumsum(sizes) - sizes
            at = np.repeat(np.arange(len(sizes)), sizes)
            names = pa.array([t for c in found if c for t in (b"", *c)], pa.binary()).cast(pa.string())
            tf = np.array([n for c in found if c for n in (0, *c.values())], np.int64)
            ids = batch.column(1).take(pa.array(at, mask=np.arange(len(at)) != first[at]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), ids, names, pa.array(tf), pa.array(np.array(lengths, np.int64)[at])],
                names=["row", "doc_id", "term", "tf", "n"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
                       ).mapInArrow(count, f"row long, doc_id {kind}, term string, tf long, n long")


def impacts(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index in order of impact, rows (row, term_id, impact), and its terms, rows (term, term_id, weight).

    All but the terms' weights is computed in whole numbers.
    """
    count, total = postings.where("term = ''").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1)))
    weights = stored(postings.where("term <> ''").groupBy("term").agg(F.count("*").alias("df"))
                     .select("term", F.monotonically_increasing_id().alias("term_id"), weight.alias("weight")))
    length = F.expr(f"100 - 90 + (90 * n * {count}L) div {max(total, 1)}L")
    impact = F.col("weight") * F.expr("(1000000000 * tf) div (1000 * tf + 8 * m)")
    index = (postings.join(weights, "term").withColumn("m", length).select("row", "term_id", impact.alias("impact")).where("impact > 0"))
    return stored(index.repartitionByRange(F.desc("impact"), "row").sortWithinPartitions(F.desc("impact"))), weights


def _stretches(index: DataFrame) -> list[int]:
    """The least impact of each stretch."""
    cuts = index.agg(F.percentile_approx("impact", [1 - share for share in STRETCHES], 1000)).first()[0] or []
    return [*sorted({c for c in cuts if c > 1}, reverse=True), 1]


def search(docs: DataFrame, queries: DataFrame, k: int, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """Rows (query_id, rank, doc_id, score): each query's ``k`` best documents with a score above 0.

    All of them, if there are fewer; equal scores go by ascending id. The index holds the terms of the
    queries, of all documents.
    """
    asked = stored(terms(queries, query_id, text))
    postings = stored(terms(docs, doc_id, text).join(asked.select("term").distinct(), "term", "left_semi"))
    index, weights = impacts(postings)
    most = index.groupBy("term_id").agg(F.max("impact").alias("most"))
    lists = stored(asked.join(weights, "term").join(most, "term_id").select(F.col("row").alias("query"), "term_id", "most"))
    candidates = _candidates(index, lists, k)
    unread = candidates.agg(F.max("read_to")).first()[0] or 0
    rest = (index.where(F.col("impact") < unread).join(candidates, "row").where("impact < read_to")
            .join(lists, ["query", "term_id"]).select("query", "row", F.col("impact").alias("score")))
    scores = candidates.select("query", "row", "score").unionByName(rest).groupBy("query", "row").agg(F.sum("score").alias("score"))
    names = postings.where("term = ''").select("row", "doc_id")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "row")
    ranked = scores.join(names, "row").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    asking = asked.where("term = ''").select(F.col("row").alias("query"), F.col("doc_id").alias("asked_by"))
    return ranked.join(asking, "query").select(F.col("asked_by").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score")


def _candidates(index: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """Rows (query, row, score, read_to): documents that may be among a query's best, each with its impacts from ``read_to`` on."""
    settled, seen, unread = [], None, None
    for least in _stretches(index):
        stretch = index.where(F.col("impact") >= least)
        new = (stretch if unread is None else stretch.where(F.col("impact") < unread)).join(lists, "term_id").select(
            "query", "row", F.col("impact").alias("score"), F.lit(1).cast("long").alias("terms"))
        seen = stored((new if seen is None else new.unionByName(seen)).groupBy("query", "row").agg(
            F.sum("score").alias("score"), F.sum("terms").alias("terms")))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
        last = seen.withColumn("place", place).where(F.col("place") <= k).groupBy("query").agg(
            F.when(F.count("*") == k, F.min("score")).alias("last"))
        unseen = lists.groupBy("query").agg(F.sum(F.least("most", F.lit(least - 1))).alias("unseen"))
        # a query is closed when a document without any seen term can't reach its last place
        bounds = stored(unseen.join(last, "query", "left").withColumn(
            "closed", F.lit(least == 1) | F.coalesce(F.col("unseen") < F.col("last"), F.lit(False))))
        # seen terms no longer count as unseen; each had the largest share, for its impact was at least that
        upper = F.col("score") + F.col("unseen") - F.col("terms") * (least - 1)
        alive = seen.join(bounds, "query").where(F.col("last").isNull() | (upper >= F.col("last")))
        settled.append(stored(alive.where("closed").select("query", "row", "score", F.lit(least).cast("long").alias("read_to"))))
        if bounds.where("not closed").isEmpty():
            break
        lists = lists.join(bounds.where("not closed"), "query", "left_semi")
        seen, unread = alive.where("not closed").select("query", "row", "score", "terms"), least
    return reduce(DataFrame.unionByName, settled)
