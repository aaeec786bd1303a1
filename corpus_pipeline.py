"""From raw documents to token digests of a training corpus, in five stages.

Each stage takes (spark, docs, data_dir) and returns documents for the next one: quality rules
drop what they reject, of near duplicates one document stays, personal data is replaced, sources
are mixed to their target weights, and the result is encoded. ``run`` writes each stage's result to
the shared folder and reads it back, so that a later stage never repeats an earlier one.
"""

from __future__ import annotations

import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.llm import bpe, jobs, mixing, quality, simhash, surrogates
from caliper.llm.storage import row_key, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose fingerprints are up to four bits apart, the one with the smallest id.

    Rows without an id come last. Rows are chosen by id and content, for ids may be missing or repeated;
    of identical rows one stays.
    """
    row = row_key(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row.alias("row"))
    groups = simhash.near_duplicates(docs.select(rank.alias("doc_id"), "text"), shingle=4, max_bits=4)
    kept = stored(groups.where("doc_id.row = component_id.row").groupBy("doc_id.row").agg(F.count("*").alias("copies"))
                  .withColumnRenamed("row", "__row"))
    keyed = docs.withColumn("__row", row)
    single = keyed.join(kept.where("copies = 1"), "__row", "left_semi")
    repeated = keyed.join(kept.where("copies > 1"), "__row", "left_semi").dropDuplicates(["__row"])
    return single.unionByName(repeated).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data in texts becomes surrogates; the length follows the new text.

    Without a key that is set, surrogates agree within this process only.
    """
    replaced = surrogates.replace_personal_data(docs, jobs.configured_key(spark) or _own_key())
    length = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return replaced.withColumn("n_chars", length).select(*docs.columns)


@cache
def _own_key() -> str:
    """A secret drawn once for this process, which nobody can repeat."""
    return secrets.token_hex(32)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as the sources' targets ask: repeated, cut or left out, with their place in the order of training."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of each document of the mixture, with its place: ordered by slot and place it is the schedule."""
    return jobs.digest_tokens(docs, bpe.default_tokenizer(), kept=("slot", "place"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
