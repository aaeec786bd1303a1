"""The text-corpus operators applied to stored tables: job(spark, data_dir) -> DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars) and the other tables named
below, one Parquet table each. Every job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.llm import bpe, mixing, ngram_model, pivot_search, quality, ranked_search, simhash, surrogates, unigram_counts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge(_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "failed_rules")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, up to four bits apart."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    replaced = surrogates.replace_personal_data(_table(spark, data_dir, "documents"), surrogate_key(spark))
    return replaced.select("doc_id", "text", "n_replaced")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with: ``spark.caliper.surrogateKey``, else the variable ``CALIPER_SURROGATE_KEY``.

    There is no default, for whoever knows the key can repeat the mapping.
    """
    key = configured_key(spark)
    if not key:
        raise ValueError("set spark.caliper.surrogateKey or CALIPER_SURROGATE_KEY to a secret key for surrogates")
    return key


def configured_key(spark: SparkSession) -> str | None:
    """The secret for surrogates that the session or the environment sets, if any."""
    return spark.conf.get("spark.caliper.surrogateKey", None) or os.environ.get("CALIPER_SURROGATE_KEY")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes from every document: weights 5, 2, 1 in turn, no source more than three times."""
    sizes = mixing.document_sizes(_table(spark, data_dir, "documents"))
    targets = mixing.source_targets(sizes, weights=(5, 2, 1), max_repeats=3)
    taken = (mixing.schedule(sizes, targets).groupBy("row", "copy")
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken")))
    return (sizes.join(targets, "source_key").join(taken, ["row", "copy"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and text."""
    return digest_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), bpe.default_tokenizer())


def digest_tokens(docs: DataFrame, tokenizer: str, kept: tuple[str, ...] = ()) -> DataFrame:
    """Rows (doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs``, and the columns ``kept``."""
    return bpe.encode(docs.select("doc_id", "text", *kept), tokenizer, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *kept)


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth vector with all others."""
    vectors = pivot_search.usable(_table(spark, data_dir, "embeddings"))
    whole = vectors.withColumn("v", F.transform("v", lambda x: F.floor(64 * x).cast("double")))
    return pivot_search.search(whole, F.col("vec_id") % 20 == 0, k=20)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, with the 32,000 pieces in the folder ``TOKENIZER_DIR``."""
    scores = unigram_counts.ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram_counts.document_tokens(_table(spark, data_dir, "documents"), scores)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram log probability of every document; one document in five is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return ngram_model.score(_table(spark, data_dir, "documents"), ~held_out)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of highest lexical score for every benchmark item."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
