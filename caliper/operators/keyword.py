"""Keyword retrieval with BM25 over an inverted index that is dealt by document.

The index holds, for each block of documents and each term, the documents with that term and their
term-frequency weights. A very common term is thus spread over all blocks. How rare a term is
counts on the side of the questions, so building the index joins nothing. Every block scores the
questions against its own documents and passes on the k best of each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caliper.operators.retrieval import TIE_DECIMALS, best_per_query
from caliper.operators.util import attach
from caliper.session import checkpoint

K1, B = 1.2, 0.75
"""How fast repeated terms lose weight, and how much long documents count less."""

BLOCK = 4096
"""Documents in one block, about."""

QUESTIONS = 256
"""Questions that are scored against a block at a time."""

MAX_TERMS = 5_000_000
"""Most (question, term) pairs that are sent to every task at once; further questions follow in further batches."""


def terms(text: Column) -> Column:
    """Maximal runs of letters, marks and numbers, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the index of ``docs``: ``postings`` (block, term, docs, weights) and ``rarity`` (term, idf)."""
    spark = docs.sparkSession
    docs.select(F.col(doc_id).cast("long").alias("doc"), terms(F.coalesce(text, F.lit(""))).alias("terms")).write.mode("overwrite").parquet(path + "/terms")
    found = spark.read.parquet(path + "/terms")
    sizes = found.agg(F.count("*").alias("_docs"), F.avg(F.size("terms")).alias("_mean"))
    blocks = max(1, math.ceil(found.count() / BLOCK))
    length = F.when(F.col("_mean") > 0, F.col("size") / F.col("_mean")).otherwise(1.0)
    weight = (K1 + 1) * F.col("tf") / (F.col("tf") + K1 * (1 - B + B * length))
    # a document's terms are counted where it stands: one row for each of its terms
    counts = (attach(found, sizes, []).select("doc", "_mean", F.size("terms").alias("size"), F.explode("terms").alias("term"))
              .groupBy("doc", "term").agg(F.count("*").alias("tf"), F.first("size").alias("size"), F.first("_mean").alias("_mean")))
    (counts.select(F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"), "term", F.struct("doc", weight.alias("weight")).alias("p"))
     .groupBy("block", "term").agg(F.collect_list("p").alias("p"))
     .select("block", "term", F.col("p.doc").alias("docs"), F.col("p.weight").alias("weights"))
     .write.mode("overwrite").parquet(path + "/postings"))
    df = spark.read.parquet(path + "/postings").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    idf = F.log(1 + (F.col("_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    attach(df, sizes, []).select("term", idf.alias("idf")).write.mode("overwrite").parquet(path + "/rarity")


def search(questions: DataFrame, path: str, k: int, q_id: str = "q_id", text: str = "question", doc_id: str = "doc_id",
           max_terms: int = MAX_TERMS) -> DataFrame:
    """``(q_id, rank, doc_id, score)``: the k best documents that share a term with each question.

    Scores that are equal after rounding go to the lower document id first. Order, case and repetition of
    a question's words don't matter.
    """
    spark = questions.sparkSession
    postings = spark.read.parquet(path + "/postings")
    asked = checkpoint(questions.select(F.col(q_id).alias("q"), F.explode(F.array_distinct(terms(F.col(text)))).alias("term"))
                       .join(spark.read.parquet(path + "/rarity"), "term"))
    batches = max(1, math.ceil(asked.count() / max_terms))
    found = []
    for b in range(batches):
        batch = asked.where(F.pmod(F.xxhash64("q"), F.lit(batches)) == b)
        shared = spark.sparkContext.broadcast(batch.toPandas().astype({"term": "category"}))  # each word once
        here = postings.join(batch.select("term").distinct(), "term", "left_semi")
        found.append(checkpoint(here.groupBy("block").applyInPandas(_scorer(shared, k), "q long, doc long, score double")))
        shared.destroy()
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.unionByName(more)
    order = Window.partitionBy("q").orderBy(F.round("score", TIE_DECIMALS).desc(), "doc")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("q").alias(q_id), "rank", F.col("doc").alias(doc_id), "score")


def _scorer(shared, k: int):
    """Score one block: rows (term, docs, weights) to the k best documents of each question."""

    def score(block: pd.DataFrame) -> pd.DataFrame:
        asked = shared.value[shared.value["term"].isin(block["term"])]
        questions, number = np.unique(asked["q"].to_numpy(), return_inverse=True)
        docs, place = np.unique(np.concatenate(block["docs"].to_list()), return_inverse=True)
        ends = np.cumsum(block["docs"].map(len).to_numpy())
        spots = dict(zip(block["term"], np.split(place, ends[:-1])))
        weights = dict(zip(block["term"], block["weights"]))
        out = []
        for start in range(0, len(questions), QUESTIONS):
            scores = np.zeros((min(QUESTIONS, len(questions) - start), len(docs)))
            here = (number >= start) & (number < start + QUESTIONS)
            for term, rows in asked[here].assign(row=number[here] - start).groupby("term", observed=True):
                scores[np.ix_(rows["row"], spots[term])] += np.outer(rows["idf"], weights[term])
            if len(docs) > k:
                # at or above the k-th best score, with a margin so that rounding drops no tie
                kth = np.partition(scores, len(docs) - k, axis=1)[:, len(docs) - k]
                q, d = np.nonzero((scores > 0) & (scores >= (kth - 2 * 10.0 ** -TIE_DECIMALS)[:, None]))
            else:
                q, d = np.nonzero(scores)
            q, d, s = best_per_query(q, docs[d], scores[q, d], k)
            out.append(pd.DataFrame({"q": questions[start + q], "doc": d, "score": s}))
        return pd.concat(out)

    return score
