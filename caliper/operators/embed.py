"""Text embedding by TF-IDF and a truncated singular value decomposition of hashed projections.

- Tokens: lower-cased runs of Unicode letters and digits, over the whole text. Every term counts.
- Weights: ``tf * (ln((1 + n) / (1 + df)) + 1)``; terms that only questions hold have ``df`` 0.
- Projection: each term has a fixed row of +1 and -1 derived from its hash, so no term table is held
  anywhere; a text's sketch is the weighted sum of its terms' rows.
- Basis: the leading eigenvectors of the documents' small square moment matrix, which are the right
  singular vectors of their sketches; each one's largest entry is made positive.
- Vectors: documents and questions are projected with the same basis and scaled to unit length.

Only the moment matrix (``SKETCH`` x ``SKETCH`` numbers, whatever the corpus) reaches the Spark driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caliper.session import checkpoint, small_batches

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SKETCH = 1024
"""Length of a text's sketch; inner products keep a relative error of about 1 / sqrt(SKETCH)."""

ROWS = 500
"""Sketches that a task makes before it passes them on."""


def term_counts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, tf) over the whole text of every row."""
    toks = texts.select(F.col(id_col).alias("id"),
                        F.explode(F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))),
                                                       F.lit(f"({TOKEN_PATTERN})"), 1)).alias("term"))
    return toks.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_rows(terms: DataFrame, idf: DataFrame, unseen: float) -> DataFrame:
    """(id, terms array<long>, w array<double>) per text: hashes of its terms and their TF-IDF weights."""
    weighted = terms.join(idf, "term", "left").select(
        "id", F.struct(F.xxhash64("term").alias("t"), (F.col("tf") * F.coalesce("idf", F.lit(unseen))).alias("w")).alias("p"))
    packed = weighted.groupBy("id").agg(F.array_sort(F.collect_list("p")).alias("p"))
    return packed.select("id", F.transform("p", lambda s: s["t"]).alias("terms"), F.transform("p", lambda s: s["w"]).alias("w"))


def _signs(terms: np.ndarray) -> np.ndarray:
    """One row of SKETCH signs per term hash (the bits of a splitmix64 sequence started at the hash)."""
    step = np.arange(1, SKETCH // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = terms.astype(np.int64).view(np.uint64)[:, None] + step
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return 2.0 * np.unpackbits((z ^ (z >> np.uint64(31))).view(np.uint8), axis=1) - 1.0


def _sketch(terms, w) -> np.ndarray:
    """A text's sketch, a few thousand terms at a time so that very long texts need little memory."""
    out = np.zeros(SKETCH)
    for start in range(0, 0 if terms is None else len(terms), 4096):
        out += np.asarray(w[start:start + 4096], dtype=float) @ _signs(np.asarray(terms[start:start + 4096]))
    return out


def sketch_rows(rows: DataFrame) -> DataFrame:
    """(id, sketch) for every text; texts without terms have a zero sketch."""
    def kernel(batches):
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                pdf = whole.iloc[start:start + ROWS]
                yield pd.DataFrame({"id": pdf["id"], "sketch": [_sketch(t, w) for t, w in zip(pdf["terms"], pdf["w"])]})

    return rows.select("id", "terms", "w").mapInPandas(kernel, "id long, sketch array<double>")


def svd_basis(sketches: DataFrame, dim: int) -> np.ndarray:
    """Right singular vectors (SKETCH x dim) of the sketches, signs fixed.

    Every task sums its rows' outer products; Spark adds the tasks' sums row by row.
    """
    def moments(batches):
        total = np.zeros((SKETCH, SKETCH))
        for pdf in batches:
            if len(pdf):
                x = np.stack(list(pdf["sketch"]))
                total += x.T @ x
        yield pd.DataFrame({"row": np.arange(SKETCH), "v": list(total)})

    parts = sketches.select("sketch").mapInPandas(moments, "row int, v array<double>")
    summed = parts.groupBy("row").applyInPandas(
        lambda g: pd.DataFrame({"row": g["row"][:1], "v": [np.sum(np.stack(list(g["v"])), axis=0)]}), "row int, v array<double>")
    gram = np.zeros((SKETCH, SKETCH))
    for r in summed.collect():
        gram[r["row"]] = r["v"]
    _, vectors = np.linalg.eigh((gram + gram.T) / 2)
    basis = vectors[:, ::-1][:, :dim]
    largest = basis[np.abs(basis).argmax(axis=0), np.arange(basis.shape[1])]
    return basis * np.where(largest < 0, -1.0, 1.0)


def project(sketches: DataFrame, basis) -> DataFrame:
    """(id, embedding array<float>) of unit length; zero sketches stay zero."""
    def kernel(batches):
        for pdf in batches:
            if len(pdf):
                v = np.stack(list(pdf["sketch"])) @ basis.value
                norm = np.linalg.norm(v, axis=1, keepdims=True)
                yield pd.DataFrame({"id": pdf["id"], "embedding": list((v / np.where(norm > 0, norm, 1)).astype(np.float32))})

    return sketches.mapInPandas(kernel, "id long, embedding array<float>")


def embed_texts(docs: DataFrame, doc_id: str, doc_text: str, queries: DataFrame, q_id: str, q_text: str,
                dim: int = 384) -> DataFrame:
    """``(kind, id, embedding)`` for documents ('doc') and queries ('query') in one shared space."""
    small_batches(docs.sparkSession)
    d_terms = checkpoint(term_counts(docs, doc_id, doc_text))
    n_docs = docs.select(doc_id).distinct().count()
    idf = checkpoint(d_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select(
        "term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf")))

    def sketches(texts, key, terms):
        rows = tfidf_rows(terms, idf, float(np.log(1.0 + n_docs)) + 1.0)
        return checkpoint(sketch_rows(texts.select(F.col(key).alias("id")).distinct().join(rows, "id", "left")))

    d_rows = sketches(docs, doc_id, d_terms)
    q_rows = sketches(queries, q_id, term_counts(queries, q_id, q_text))
    basis = docs.sparkSession.sparkContext.broadcast(svd_basis(d_rows, dim))
    return project(d_rows, basis).select(F.lit("doc").alias("kind"), "id", "embedding").unionByName(
        project(q_rows, basis).select(F.lit("query").alias("kind"), "id", "embedding"))
