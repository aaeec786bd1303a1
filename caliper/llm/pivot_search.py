"""Exact top-k search by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and stored in blocks: rings
around the pivots. An extra component gives all vectors one length, so that the largest inner
products are the smallest distances. A query first searches the rings of its own pivot; the k-th
score found there bounds how far better vectors can lie, and the triangle inequality rules out
every ring beyond. All remaining rings are searched, so results are exact.

Rows whose id or vector is null, or whose vector holds null or non-finite components, take no part.
Shorter vectors count as padded with zeros. Equal scores go to the smaller id. A repeated id is
searched and found once, with the larger of its scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caliper.llm.storage import stored

PIVOTS = 16
"""Pivots are the vectors with the smallest hashes of their ids: a fixed number, however many rows."""

BLOCK = 2048
"""Most vectors in a block."""


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Rows (vec_id, v) of whole, finite vectors."""
    v = F.col(embedding)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & v.isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("vec_id"), v.cast("array<double>").alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.values.to_numpy(zero_copy_only=False)[column.offsets[0].as_py():column.offsets[-1].as_py()]
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def _distances(x: np.ndarray, pivots: np.ndarray, length2: float, on_sphere: bool) -> np.ndarray:
    """Distances to the pivots after the extra component; queries have none."""
    lift = lambda m: np.sqrt(np.maximum(length2 - (m * m).sum(axis=1), 0))
    inner = x @ pivots.T + (np.outer(lift(x), lift(pivots)) if on_sphere else 0)
    own = np.full(len(x), length2) if on_sphere else (x * x).sum(axis=1)
    return np.sqrt(np.maximum(own[:, None] + length2 - 2 * inner, 0))


def _blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Pack vectors, ordered by pivot and distance, into rows (block, pivot, near, far, ids, m)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(pivot)) + 1).tolist(), len(pivot)]
            for low, high in zip(cuts, cuts[1:]):
                for start in range(low, high, BLOCK):
                    part = batch.slice(start, min(BLOCK, high - start))
                    distance, ids = part.column(1).to_numpy(), part.column(2)
                    yield pa.RecordBatch.from_pydict({
                        "pivot": pa.array([pivot[start]], pa.int32()), "near": [float(distance.min())], "far": [float(distance.max())],
                        "ids": pa.array([ids.to_pylist()], pa.list_(pa.int64())), "m": [_matrix(part.column(3), width).tobytes()]})

    parts = max(1, -(-rows // BLOCK))
    ordered = vectors.repartitionByRange(parts, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    packed = ordered.mapInArrow(pack, "pivot int, near double, far double, ids array<long>, m binary")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()))


def _best(pairs: DataFrame, width: int, k: int) -> DataFrame:
    """Score blocks of queries (query_ids, q, floor) against blocks of vectors (ids, m).

    Rows (query_id, vec_id, score) with each query's k best ids of each block, none below its floor.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids = np.array(row["query_ids"]), np.array(row["ids"])
                q, m = (np.frombuffer(row[c]).reshape(-1, width) for c in ("q", "m"))
                exact = width * np.abs(q).max(initial=0) * np.abs(m).max(initial=0) < 2 ** 53
                scores = (q @ m.T).astype(np.int64) if exact else q.astype(np.int64) @ m.astype(np.int64).T
                lowest = np.iinfo(np.int64).min + 1  # can be negated
                scores[queries[:, None] == ids[None, :]] = lowest
                distinct, starts = np.unique(np.sort(ids), return_index=True)
                if len(distinct) < len(ids):  # a repeated id takes one place among the k best
                    scores = np.maximum.reduceat(scores[:, np.argsort(ids, kind="stable")], starts, axis=1)
                    ids = distinct
                floor = np.array(row["floor"])
                if len(ids) > k:
                    floor = np.maximum(floor, -np.partition(-scores, k - 1, axis=1)[:, k - 1])
                a, b = np.nonzero((scores >= floor[:, None]) & (scores > lowest))
                found = np.lexsort((ids[b], -scores[a, b], a))  # of equal scores at the edge only the smallest ids can count
                a, b = a[found], b[found]
                place = np.arange(len(a)) - np.searchsorted(a, a)
                a, b = a[place < k], b[place < k]
                yield pa.RecordBatch.from_pydict({"query_id": queries[a], "vec_id": ids[b], "score": scores[a, b]})

    return (pairs.select("query_ids", "q", "floor", "ids", "m")
            .mapInArrow(search, "query_id long, vec_id long, score long"))


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def search(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k largest inner products of each query.

    vectors: rows (vec_id, v) of whole numbers, as ``usable`` selects them; is_query: a condition on
    vec_id. A query is not compared with the row of its own id.
    """
    vectors = stored(vectors)
    shape = vectors.agg(F.count("*"), F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)),
                        F.count(F.when(is_query, 1))).first()
    rows, width, length2, asked = shape[0], shape[1] or 0, shape[2] or 0.0, shape[3]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("v").toArrow()["v"].combine_chunks()
    pivots = _matrix(sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample, width) if rows else np.zeros((1, width))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_matrix(batch.column(1), width), pivots, length2, True)
            best = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.int32()), pa.array(away[np.arange(len(best)), best]), *batch.columns],
                                             names=["pivot", "distance", "vec_id", "v"])

    keyed = vectors.mapInArrow(nearest, "pivot int, distance double, vec_id long, v array<double>")
    rings = _blocks(keyed, width, rows)
    queries = _blocks(keyed.where(is_query), width, asked).select(
        F.col("block").alias("query_block"), "pivot", F.col("ids").alias("query_ids"), F.col("m").alias("q"))
    lowest = F.lit(1 - (1 << 63)).cast("long")
    near_home = queries.withColumn("floor", F.transform("query_ids", lambda _: lowest)).join(rings, "pivot")
    first = stored(_top(_best(near_home, width, k), k))
    floors = first.where(F.col("rank") == k).select("query_id", "score")
    bounded = stored(queries.select("query_block", F.posexplode("query_ids").alias("at", "query_id")).join(floors, "query_id", "left")
                     .groupBy("query_block").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("score", lowest).alias("s")))).alias("f"))
                     .select("query_block", F.transform("f", lambda x: x["s"]).alias("floor")))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query and pivot, the rings that may hold a better vector: block-wide bounds."""
        for batch in batches:
            for row in batch.to_pylist():
                q = np.frombuffer(row["q"]).reshape(-1, width)
                away = _distances(q, pivots, length2, False)
                radius = np.sqrt(np.maximum((q * q).sum(axis=1) + length2 - 2 * np.array(row["floor"], dtype=float), 0)) * (1 + 1e-9) + 1e-6
                yield pa.RecordBatch.from_pydict({
                    "query_block": [row["query_block"]] * len(pivots), "pivot": pa.array(range(len(pivots)), pa.int32()),
                    "least": (away - radius[:, None]).min(axis=0), "most": (away + radius[:, None]).max(axis=0)})

    searched = queries.withColumnRenamed("pivot", "home").join(bounded, "query_block")
    ranges = searched.select("query_block", "q", "floor").mapInArrow(reach, "query_block long, pivot int, least double, most double")
    left = (ranges.join(rings.select("block", "pivot", "near", "far"), "pivot").where("far >= least and near <= most")
            .select("query_block", "block", "pivot"))
    more = searched.join(left, "query_block").where("pivot <> home").drop("pivot").join(rings.drop("pivot"), "block")
    return (_top(first.select("query_id", "vec_id", "score").unionByName(_best(more, width, k)), k)
            .select("query_id", "rank", "vec_id", "score"))
