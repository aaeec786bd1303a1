"""Exact top-k retrieval by dot product, without materialising query x document pairs.

Documents stay where they are. Query vectors are broadcast in batches whose size is checked
(``max_broadcast_bytes``); each task multiplies documents by queries with NumPy, in tiles of fixed
size, and keeps a running top-k per query, so at most ``k`` rows per query leave each task. Spark then
merges the candidates per query with a window limited to k rows (``WindowGroupLimit``). Queries
beyond one broadcast batch follow in further batches, one at a time in the driver. Rows that repeat
a document count once.

Ordering: similarity rounded to 9 decimals, descending, then the lower document id first.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caliper.functions.clean import id_set
from caliper.functions.vectors import with_unit
from caliper.session import checkpoint

DIM = 384
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
TIE_DECIMALS = 9
TILE = 1024
"""Queries, and documents, that are multiplied at a time."""


def valid_vectors(df: DataFrame, id_col: str, out_id: str | None = None, dim: int | None = DIM,
                  distinct: bool = True) -> DataFrame:
    """Vector rows with a non-NULL embedding of ``dim`` elements, distinct unless the caller copes with
    repeated rows (rows sharing an id are copies)."""
    rows = (df.distinct() if distinct else df).where(F.col("embedding").isNotNull())
    if dim is not None:
        rows = rows.where(F.size("embedding") == dim)
    return rows.select(F.col(id_col).alias(out_id or id_col), "embedding")


def unit_vectors(df: DataFrame, id_col: str, drop_zero: bool = True) -> DataFrame:
    """Vectors scaled to unit length in double precision; zero vectors dropped (or kept as zero)."""
    out = with_unit(df.select(id_col, "embedding"))
    if drop_zero:
        out = out.where(F.col("_norm") > 0)
    return out.drop("_norm")


def _query_batches(queries: DataFrame, q_id: str, max_bytes: int, row_bytes: int = 0):
    """Split queries into batches that each fit the broadcast budget (only the count reaches the driver).

    ``row_bytes`` is what is sent along with each query's vector.
    """
    n = queries.count()
    if n == 0:
        return []
    dim = queries.select(F.max(F.size("embedding"))).collect()[0][0] or 1
    per_batch = max(1, max_bytes // (8 * dim + 64 + row_bytes))
    n_batches = max(1, math.ceil(n / per_batch))
    if n_batches == 1:
        return [queries]
    return [queries.where(F.pmod(F.xxhash64(q_id), F.lit(n_batches)) == b) for b in range(n_batches)]


def _collect_matrix(queries: DataFrame, q_id: str):
    pdf = queries.select(q_id, "embedding").toPandas()
    ids = pdf[q_id].to_numpy(dtype=np.int64)
    mat = np.array([np.asarray(v, dtype=np.float64) for v in pdf["embedding"]]).reshape(len(ids), -1)
    return ids, mat


def top_k(docs: DataFrame, queries: DataFrame, k: int, doc_id: str = "doc_id", q_id: str = "q_id",
          max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``(q_id, rank, doc_id, score)``: the k best documents per query (all if fewer), rank 1 first."""
    spark = docs.sparkSession
    results = []
    batches = _query_batches(queries, q_id, max_broadcast_bytes)
    for batch in batches:
        ids, mat = _collect_matrix(batch, q_id)
        if len(ids) == 0:
            continue
        bq = spark.sparkContext.broadcast((ids, mat))
        found = _local_candidates(docs, bq, k, doc_id, q_id)
        if len(batches) > 1:  # finish this batch before the next one is collected
            found = checkpoint(found)
            bq.destroy()
        results.append(found)
    if not results:
        return spark.createDataFrame([], f"{q_id} long, rank int, {doc_id} long, score double")
    cands = results[0]
    for r in results[1:]:
        cands = cands.unionByName(r)
    cands = cands.groupBy(q_id, doc_id).agg(F.max("score").alias("score"))
    order = Window.partitionBy(q_id).orderBy(F.round("score", TIE_DECIMALS).desc(), F.col(doc_id))
    ranked = cands.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(q_id, F.col("rank").cast("int"), doc_id, "score")


def best_per_query(q: np.ndarray, d: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best distinct documents of each query, from parallel arrays of query, document and score."""
    order = np.lexsort((d, q))
    q, d, score = q[order], d[order], score[order]
    first = np.ones(len(q), dtype=bool)
    first[1:] = (q[1:] != q[:-1]) | (d[1:] != d[:-1])
    q, d, score = q[first], d[first], score[first]
    order = np.lexsort((d, -np.round(score, TIE_DECIMALS), q))
    q, d, score = q[order], d[order], score[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], d[keep], score[keep]


def _local_candidates(docs: DataFrame, bq, k: int, doc_id: str, q_id: str) -> DataFrame:
    def kernel(batches):
        qids, Q = bq.value
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none, np.zeros(0))] * -(-len(qids) // TILE)
        for pdf in batches:
            pdf = pdf.drop_duplicates(doc_id)
            for start in range(0, len(pdf), TILE):
                part = pdf.iloc[start:start + TILE]
                D = np.array([np.asarray(v, dtype=np.float64) for v in part["embedding"]])
                dids = part[doc_id].to_numpy(dtype=np.int64)
                for t, held in enumerate(best):
                    S = Q[t * TILE:(t + 1) * TILE] @ D.T
                    if len(dids) > k:
                        # at or above the k-th best score, with a margin so that rounding drops no tie
                        kth = -np.partition(-S, k - 1, axis=1)[:, k - 1]
                        qi, di = np.nonzero(S >= (kth - 2 * 10.0 ** -TIE_DECIMALS)[:, None])
                    else:
                        qi, di = np.nonzero(np.ones_like(S, dtype=bool))
                    new = (qi, dids[di], S[qi, di])
                    best[t] = best_per_query(*(np.concatenate(pair) for pair in zip(held, new)), k)
        for t, (q, d, score) in enumerate(best):
            yield pd.DataFrame({q_id: qids[t * TILE + q], doc_id: d, "score": score})

    return docs.select(doc_id, "embedding").mapInPandas(kernel, f"{q_id} long, {doc_id} long, score double")


def ranked_lists(topk: DataFrame, q_id: str = "q_id", doc_id: str = "doc_id", name: str = "top_ids") -> DataFrame:
    """One row per query with its ids in rank order (bounded by k per query)."""
    return topk.groupBy(q_id).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", doc_id))), lambda s: s[doc_id]).alias(name))


def score_lists(questions: DataFrame, lists: DataFrame, q_id: str = "q_id", list_col: str = "top_ids",
                truth_col: str = "gt_doc_ids") -> DataFrame:
    """Attach each question's list (empty if none) and its truth set; compute recall and exact match.

    Recall = |list and truth in common| / |truth|; exact match = 1 if the list's set equals the truth
    set. Both are NULL when the truth is NULL or empty.
    """
    j = questions.join(lists, q_id, "left").withColumn(
        list_col, F.coalesce(F.col(list_col), F.array().cast("array<bigint>"))).withColumn("_truth", id_set(truth_col))
    ok = F.col("_truth").isNotNull() & (F.size("_truth") > 0)
    recall = F.size(F.array_intersect(list_col, "_truth")) / F.size("_truth")
    exact = (F.array_sort(F.array_distinct(list_col)) == F.col("_truth")).cast("int")
    return j.withColumn("_recall", F.when(ok, recall)).withColumn("_exact", F.when(ok, exact))


def ranks_of(docs: DataFrame, queries: DataFrame, pairs: DataFrame, doc_id: str = "doc_id", q_id: str = "q_id",
             max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """For ``pairs`` (q_id, doc_id, score): rank = 1 + documents ordered before doc_id for that query.

    Pairs with a score are broadcast with their query vectors in size-checked batches of questions;
    every task counts the documents of its block that beat each pair, and the counts are summed per
    pair. Pairs without a score get a NULL rank.
    """
    spark = docs.sparkSession
    scored = pairs.where(F.col("score").isNotNull()).join(queries, q_id).select(q_id, doc_id, "score", "embedding")
    n_pairs = scored.count()
    dim = queries.select(F.max(F.size("embedding"))).collect()[0][0] or DIM
    per_batch = max(1, max_broadcast_bytes // (8 * dim + 64))
    n_batches = max(1, math.ceil(n_pairs / per_batch))
    counted = []
    for b in range(n_batches if n_pairs else 0):
        part = scored if n_batches == 1 else scored.where(F.pmod(F.xxhash64(q_id), F.lit(n_batches)) == b)
        ahead = _count_ahead(docs, part, doc_id, q_id)
        counted.append(ahead if n_batches == 1 else checkpoint(ahead))  # finish this batch before the next one is collected
    if not counted:
        return pairs.withColumn("rank", F.lit(None).cast("long"))
    ahead = counted[0]
    for c in counted[1:]:
        ahead = ahead.unionByName(c)
    ahead = ahead.groupBy(q_id, doc_id).agg(F.sum("_ahead").alias("_ahead"))
    return pairs.join(ahead, [q_id, doc_id], "left").withColumn(
        "rank", F.when(F.col("score").isNotNull(), F.col("_ahead") + 1).cast("long")).drop("_ahead")


def _count_ahead(docs: DataFrame, part: DataFrame, doc_id: str, q_id: str) -> DataFrame:
    spark = docs.sparkSession
    pdf = part.toPandas()
    if len(pdf) == 0:
        return spark.createDataFrame([], f"{q_id} long, {doc_id} long, _ahead long")
    Q = np.array([np.asarray(v, dtype=np.float64) for v in pdf["embedding"]])
    thr = np.round(pdf["score"].to_numpy(dtype=np.float64), TIE_DECIMALS)
    bq = spark.sparkContext.broadcast((Q, thr, pdf[doc_id].to_numpy(dtype=np.int64), pdf[q_id].to_numpy(dtype=np.int64)))

    def kernel(batches):
        Qm, t, pd_ids, pq_ids = bq.value
        acc = np.zeros(len(t), dtype=np.int64)
        for pdf in batches:
            for start in range(0, len(pdf), TILE):
                part = pdf.iloc[start:start + TILE]
                D = np.array([np.asarray(v, dtype=np.float64) for v in part["embedding"]])
                ids = part[doc_id].to_numpy(dtype=np.int64)
                for first in range(0, len(t), TILE):
                    pairs = slice(first, first + TILE)
                    R, own = np.round(Qm[pairs] @ D.T, TIE_DECIMALS), pd_ids[pairs, None]
                    ahead = (R > t[pairs, None]) | ((R == t[pairs, None]) & (ids[None, :] < own))
                    ahead &= ids[None, :] != own  # its own score may round differently here
                    acc[pairs] += ahead.sum(axis=1)
        yield pd.DataFrame({q_id: pq_ids, doc_id: pd_ids, "_ahead": acc})

    return docs.select(doc_id, "embedding").mapInPandas(kernel, f"{q_id} long, {doc_id} long, _ahead long")
