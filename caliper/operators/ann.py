"""Approximate top-k retrieval through an inverted-file (IVF) index.

Build: MLlib k-means (cosine distance) clusters the document vectors into about sqrt(n) lists;
the index table ``(doc_id, cluster, embedding)`` is written partitioned by cluster together with
the centroid table. Search: each query probes its ``n_probe`` most similar centroids; every task
scores a block of one cluster's documents only against the queries probing that cluster (NumPy),
keeps local top-k candidates, and Spark merges them per query as in exact retrieval. The work per
query is about ``n_probe / n_lists`` of an exhaustive scan.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caliper.functions.vectors import l2_norm
from caliper.operators.retrieval import MAX_BROADCAST_BYTES, TIE_DECIMALS, TILE, _collect_matrix, _query_batches
from caliper.session import checkpoint


def build_index(docs: DataFrame, path: str, n_lists: int | None = None, seed: int = 42) -> None:
    """Cluster ``(doc_id, embedding)`` rows and persist the index and its centroids under ``path``."""
    n = docs.count()
    k = n_lists or max(1, int(round(math.sqrt(n))))
    # cosine k-means needs non-zero vectors; a zero vector scores 0 against every query and can
    # sit in any list, so it joins list 0
    nonzero = l2_norm("embedding") > 0
    data = docs.where(nonzero).select("doc_id", "embedding", array_to_vector("embedding").alias("_v"))
    model = KMeans(k=min(k, max(1, n)), seed=seed, featuresCol="_v", predictionCol="cluster",
                   distanceMeasure="cosine", maxIter=30).fit(data)
    assigned = model.transform(data).select("doc_id", "cluster", "embedding").unionByName(
        docs.where(~nonzero).select("doc_id", F.lit(0).alias("cluster"), "embedding"))
    # a list's rows go together into few files, but a large list is split over several tasks
    assigned.hint("rebalance", "cluster").write.mode("overwrite").partitionBy("cluster").parquet(path + "/lists")
    spark = docs.sparkSession
    centers = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    spark.createDataFrame(centers, "cluster int, centroid array<double>").write.mode("overwrite").parquet(path + "/centroids")


def _probing(bq, k: int, q_id: str):
    """A task's work: score its documents against the queries that probe their lists, in tiles of fixed size."""
    def kernel(batches):
        qids, Q, probe = bq.value
        for pdf in batches:
            for c, grp in pdf.groupby("cluster"):
                asking = np.flatnonzero(probe[:, int(c)])
                D = np.array([np.asarray(v, dtype=np.float64) for v in grp["embedding"]])
                dids = grp["doc_id"].to_numpy(dtype=np.int64)
                for start in range(0, len(asking), TILE):
                    sel = asking[start:start + TILE]
                    S = Q[sel] @ D.T
                    R = np.round(S, TIE_DECIMALS)
                    kth = -np.partition(-R, k - 1, axis=1)[:, k - 1] if len(dids) > k else np.full(len(sel), -np.inf)
                    qi, di = np.nonzero(R >= (kth - 10.0 ** -TIE_DECIMALS)[:, None])
                    yield pd.DataFrame({q_id: qids[sel][qi], "doc_id": dids[di], "score": S[qi, di]})
    return kernel


def search(spark: SparkSession, path: str, queries: DataFrame, k: int, n_probe: int,
           q_id: str = "q_id", max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``(q_id, rank, doc_id, score)`` from the persisted index, probing ``n_probe`` lists per query."""
    cent = spark.read.parquet(path + "/centroids").orderBy("cluster").toPandas()
    C = np.array([np.asarray(c, dtype=np.float64) for c in cent["centroid"]])
    C = C / np.maximum(np.linalg.norm(C, axis=1, keepdims=True), 1e-300)
    lists = spark.read.parquet(path + "/lists")
    out = []
    batches = _query_batches(queries, q_id, max_broadcast_bytes, row_bytes=len(C))
    for batch in batches:
        ids, Q = _collect_matrix(batch, q_id)
        if len(ids) == 0:
            continue
        probe = np.zeros((len(ids), len(C)), dtype=bool)
        for start in range(0, len(ids), TILE):
            top = np.argsort(-(Q[start:start + TILE] @ C.T), axis=1)[:, :n_probe]
            np.put_along_axis(probe[start:start + TILE], top, True, axis=1)
        # lists nobody in this batch probes are pruned at the scan (the index is partitioned by list)
        probed = lists.where(F.col("cluster").isin(np.flatnonzero(probe.any(axis=0)).tolist()))
        bq = spark.sparkContext.broadcast((ids, Q, probe))
        found = probed.mapInPandas(_probing(bq, k, q_id), f"{q_id} long, doc_id long, score double")
        if len(batches) > 1:  # finish this batch before the next one is collected
            found = checkpoint(found)
            bq.destroy()
        out.append(found)
    if not out:
        return spark.createDataFrame([], f"{q_id} long, rank int, doc_id long, score double")
    cands = out[0]
    for o in out[1:]:
        cands = cands.unionByName(o)
    order = Window.partitionBy(q_id).orderBy(F.round("score", TIE_DECIMALS).desc(), F.col("doc_id"))
    return cands.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(q_id, F.col("rank").cast("int"), "doc_id", "score")
