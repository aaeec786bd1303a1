"""Retrieval jobs: top-k by dot product or cosine, per-question scoring, recall curve, ranks of
relevant documents, the neighbour table, vector normalisation and validation, id-list validation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.functions import vectors
from caliper.functions.clean import id_set, tokens
from caliper.operators import keyword, retrieval
from caliper.operators.util import attach, materialize_small
from caliper.session import checkpoint, job_dir
from caliper.sources.reports import write_csv, write_json_map_lines, write_json_object
from caliper.sources.tables import load


def _docs(spark, data_dir, distinct=False):
    """Document vectors; top-k search copes with repeated rows, so the corpus need not be shuffled for it."""
    return retrieval.valid_vectors(load(spark, data_dir, "doc_embeddings"), "doc_id", distinct=distinct)


def _queries(spark, data_dir, only_labelled=True):
    q = retrieval.valid_vectors(load(spark, data_dir, "query_embeddings"), "q_id")
    if only_labelled:
        q = q.join(load(spark, data_dir, "rag_qa").select("q_id"), "q_id", "left_semi")
    return q


def _results(spark, data_dir, docs, queries, k=3) -> DataFrame:
    qa = load(spark, data_dir, "rag_qa").select("q_id", "gt_doc_ids")
    lists = retrieval.ranked_lists(retrieval.top_k(docs, queries, k), name="top3_doc_ids")
    scored = retrieval.score_lists(qa, lists, list_col="top3_doc_ids")
    return scored.select("q_id", "top3_doc_ids", F.col("_recall").alias("recall_at_3"),
                         F.col("_exact").alias("exact_match"))


def rag_retrieval_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 documents by dot product for every labelled question, with Recall@3 and exact match.

    Also exports the question-to-list map as JSON Lines (one ``{"q_id": [ids]}`` object per line).
    """
    res = checkpoint(_results(spark, data_dir, _docs(spark, data_dir), _queries(spark, data_dir)))
    write_json_map_lines(res, "q_id", "top3_doc_ids", job_dir(spark, "rag_retrieval", data_dir) + "/top3_doc_ids_by_qid")
    return res


def _report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(results per question, their means in one row); also written as one JSON report."""
    res = checkpoint(_results(spark, data_dir, _docs(spark, data_dir), _queries(spark, data_dir)))
    summary = materialize_small(res.agg(
        F.avg("recall_at_3").alias("recall_at_3"), F.avg("exact_match").cast("double").alias("exact_match"),
        F.count("recall_at_3").alias("n_queries")))
    figures = summary.select("recall_at_3", "exact_match").first().asDict()
    write_json_object(res, "q_id", "top3_doc_ids", "top3_doc_ids_by_qid", figures,
                      job_dir(spark, "rag_retrieval", data_dir) + "/rag_results.json")
    return res, summary


def rag_retrieval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Recall@3 and exact-match rate over labelled questions; writes the retrieval report as JSON."""
    return _report(spark, data_dir)[1]


def retrieval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question's top-3 list beside the overall Recall@3 and exact-match rate, as in the JSON report it writes."""
    res, summary = _report(spark, data_dir)
    return attach(res.select("q_id", "top3_doc_ids"), summary.select("recall_at_3", "exact_match"), [])


def cosine_retrieval_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 by cosine similarity: vectors scaled to unit length first, zero vectors left out."""
    docs = retrieval.unit_vectors(_docs(spark, data_dir), "doc_id")
    queries = retrieval.unit_vectors(_queries(spark, data_dir), "q_id")
    return _results(spark, data_dir, docs, queries)


def top5_neighbour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest documents of every question with a valid vector, as space-separated ids (CSV)."""
    queries = _queries(spark, data_dir, only_labelled=False)
    lists = retrieval.ranked_lists(retrieval.top_k(_docs(spark, data_dir), queries, 5), name="_ids")
    table = checkpoint(lists.select("q_id", F.array_join(F.transform("_ids", lambda x: x.cast("string")), " ").alias("top5_doc_ids")))
    write_csv(table.orderBy("q_id"), job_dir(spark, "top5_neighbour_table", data_dir) + "/rag_ground_truth_top5.csv")
    return table


def recall_at_k_curve(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Mean Recall@k and exact-match rate for k = 1..max_k over questions with a non-empty truth."""
    qa = load(spark, data_dir, "rag_qa").select("q_id", "gt_doc_ids")
    lists = retrieval.ranked_lists(retrieval.top_k(_docs(spark, data_dir), _queries(spark, data_dir), max_k))
    j = qa.join(lists, "q_id", "left").select(
        "q_id", F.coalesce("top_ids", F.array().cast("array<bigint>")).alias("top_ids"), id_set("gt_doc_ids").alias("truth"))
    j = j.where(F.col("truth").isNotNull() & (F.size("truth") > 0))
    per_k = j.select("top_ids", "truth", F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k")) \
        .withColumn("_top", F.slice("top_ids", 1, F.col("k")))
    return per_k.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg(F.size(F.array_intersect("_top", "truth")) / F.size("truth")).alias("recall_at_k"),
        F.avg((F.array_sort(F.array_distinct("_top")) == F.col("truth")).cast("double")).alias("exact_match"),
    ).select(F.col("k").cast("int"), "n_queries", "recall_at_k", "exact_match")


def relevant_doc_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each question's relevant document: its similarity and its rank in the full retrieval order."""
    docs, queries = _docs(spark, data_dir, distinct=True), _queries(spark, data_dir)
    qa = load(spark, data_dir, "rag_qa").select("q_id", F.explode(id_set("gt_doc_ids")).alias("doc_id"))
    pairs = (qa.join(queries.select("q_id", F.col("embedding").alias("_qv")), "q_id", "left")
             .join(docs.select("doc_id", F.col("embedding").alias("_dv")), "doc_id", "left")
             .select("q_id", "doc_id", vectors.dot("_qv", "_dv").alias("score")))
    return retrieval.ranks_of(docs, queries, pairs).select("q_id", "doc_id", "score", "rank")


def normalized_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and question vector scaled to unit length (double); zero vectors stay zero."""
    d = load(spark, data_dir, "doc_embeddings").distinct().where(F.col("embedding").isNotNull()) \
        .select(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), "embedding")
    q = load(spark, data_dir, "query_embeddings").distinct().where(F.col("embedding").isNotNull()) \
        .select(F.lit("query").alias("kind"), F.col("q_id").alias("id"), "embedding")
    both = d.unionByName(q)
    return vectors.with_unit(both).select("kind", "id", "embedding")


def _vector_problems(ids: DataFrame, vecs: DataFrame, kind: str, dim: int = retrieval.DIM) -> DataFrame:
    v = vecs.distinct()
    j = ids.select("id", F.lit(True).alias("_has_id")).join(v.select("id", "embedding", F.lit(True).alias("_has_vec")),
                                                           "id", "full_outer")
    e = F.col("embedding")
    norm = vectors.l2_norm(e)
    nonfinite = vectors.any_nonfinite(e)
    problems = F.array(
        F.when(F.col("_has_vec").isNull(), F.lit("missing")),
        F.when(F.col("_has_id").isNull(), F.lit("orphan")),
        F.when(F.col("_has_vec").isNotNull() & e.isNull(), F.lit("null")),
        F.when(e.isNotNull() & (F.size(e) != dim), F.lit("length")),
        F.when(e.isNotNull() & nonfinite, F.lit("nonfinite")),
        F.when(e.isNotNull() & vectors.all_zero(e), F.lit("zero")),
        F.when(e.isNotNull() & ~nonfinite & ~vectors.all_zero(e) & (F.abs(norm - 1.0) > 1e-3), F.lit("norm")))
    return j.select(F.lit(kind).alias("kind"), "id", "embedding", F.array_compact(problems).alias("problems"))


def embedding_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector problem per (kind, id): missing, orphan, null, length, nonfinite, zero, norm.

    Valid vectors are written to the job's folder (``valid/``) so retrieval can read only those.
    """
    docs = _vector_problems(load(spark, data_dir, "rag_docs").select(F.col("doc_id").alias("id")),
                            load(spark, data_dir, "doc_embeddings").select(F.col("doc_id").alias("id"), "embedding"), "doc")
    qs = _vector_problems(load(spark, data_dir, "rag_qa").select(F.col("q_id").alias("id")),
                          load(spark, data_dir, "query_embeddings").select(F.col("q_id").alias("id"), "embedding"), "query")
    checked = docs.unionByName(qs)
    out = job_dir(spark, "embedding_validation", data_dir)
    checked.where(F.size("problems") == 0).select("kind", "id", "embedding").write.mode("overwrite") \
        .partitionBy("kind").parquet(out + "/valid")
    return checked.select("kind", "id", F.explode("problems").alias("problem"))


def rag_qa_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each question's relevant-id list and report its problems."""
    qa = load(spark, data_dir, "rag_qa").select("q_id", "gt_doc_ids")
    docs = load(spark, data_dir, "rag_docs").select("doc_id").distinct()
    vec = load(spark, data_dir, "query_embeddings").select("q_id").distinct().withColumn("_vec", F.lit(True))
    toks = F.coalesce(tokens("gt_doc_ids"), F.array().cast("array<string>"))
    parsed = qa.select("q_id", "gt_doc_ids", toks.alias("_toks"),
                       F.coalesce(id_set("gt_doc_ids"), F.array().cast("array<bigint>")).alias("truth"))
    unknown = (parsed.select("q_id", F.explode("truth").alias("doc_id"))
               .join(docs, "doc_id", "left_anti").select("q_id").distinct().withColumn("_unknown", F.lit(True)))
    j = parsed.join(vec, "q_id", "left").join(unknown, "q_id", "left")
    is_int = F.transform("_toks", lambda t: t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("long").isNotNull())
    as_ids = F.transform(F.filter("_toks", lambda t: t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("long").isNotNull()),
                         lambda t: t.cast("long"))
    problems = F.array(
        F.when(F.exists(is_int, lambda ok: ~ok), F.lit("bad_token")),
        F.when(F.size("_toks") == 0, F.lit("empty")),
        F.when(F.col("_vec").isNull(), F.lit("no_vector")),
        F.when(F.size(as_ids) != F.size(F.array_distinct(as_ids)), F.lit("repeat")),
        F.when(F.col("_unknown").isNotNull(), F.lit("unknown")))
    return j.select("q_id", "truth", F.size("_toks").cast("int").alias("n_tokens"),
                    F.array_sort(F.array_compact(problems)).alias("problems"))


def approx_top3_retrieval(spark: SparkSession, data_dir: str, probe_fraction: float = 0.25) -> DataFrame:
    """Top-3 retrieval through a persisted IVF index (k-means lists), probing a quarter of the lists,
    scored like the exact results."""
    from caliper.operators import ann

    path = job_dir(spark, "approx_top3_retrieval", data_dir) + "/index"
    ann.build_index(_docs(spark, data_dir, distinct=True), path)
    n_lists = spark.read.parquet(path + "/centroids").count()
    n_probe = max(1, math.ceil(probe_fraction * n_lists))
    top = ann.search(spark, path, _queries(spark, data_dir), 3, n_probe)
    qa = load(spark, data_dir, "rag_qa").select("q_id", "gt_doc_ids")
    scored = retrieval.score_lists(qa, retrieval.ranked_lists(top, name="top3_doc_ids"), list_col="top3_doc_ids")
    return scored.select("q_id", "top3_doc_ids", F.col("_recall").alias("recall_at_3"), F.col("_exact").alias("exact_match"))


def text_embedding(spark: SparkSession, data_dir: str, dim: int = retrieval.DIM) -> DataFrame:
    """Embed document texts and questions into unit vectors of ``dim`` elements (TF-IDF + SVD)."""
    from caliper.operators import embed

    docs = load(spark, data_dir, "rag_docs")
    qa = load(spark, data_dir, "rag_qa")
    return embed.embed_texts(docs, "doc_id", "text", qa, "q_id", "question", dim=dim)


def keyword_retrieval_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best documents for every question by the words they share (BM25), scored like the embedding retrieval.

    The yardstick that retrieval by embeddings must beat.
    """
    index = job_dir(spark, "keyword_retrieval_results", data_dir) + "/index"
    docs = load(spark, data_dir, "rag_docs")
    keyword.build_index(docs.select("doc_id", F.concat_ws(" ", F.coalesce("title", F.lit("")), "text").alias("text")), index)
    qa = load(spark, data_dir, "rag_qa")
    lists = retrieval.ranked_lists(keyword.search(qa, index, 3), name="top3_doc_ids")
    scored = retrieval.score_lists(qa.select("q_id", "gt_doc_ids"), lists, list_col="top3_doc_ids")
    return scored.select("q_id", "top3_doc_ids", F.col("_recall").alias("recall_at_3"), F.col("_exact").alias("exact_match"))
