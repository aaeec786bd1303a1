"""Token counts of a unigram tokenizer by dynamic programming over a trie of distinct words.

A unigram tokenizer cuts a word into the pieces with the largest sum of scores. The best score up to
a place depends only on the letters before it, so words that begin alike share that work: distinct
words are visited in the order of a trie, each shared prefix is scored once, and the token count
is kept where a word ends. A document's count is the sum over its words.

Words are runs of anything but ASCII white space, each with the mark for a preceding space.
Characters that no piece covers count as one token each. Null and blank texts have no tokens.
Rows without an id are counted together in one row; a repeated id's rows are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caliper.llm import words as word_table
from caliper.llm.storage import stored, words_of
from caliper.session import small_batches

SPACE = "▁"
UNKNOWN = -100.0
"""Score of a character that no piece covers: below any sum of real pieces for it."""


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Scores for a SentencePiece vocabulary: its pieces come in order of use, which Zipf's law turns into
    log probabilities."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    normal = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {model.id_to_piece(i): -math.log(rank + 2) for rank, i in enumerate(normal)}


def count_tokens(words: Iterator[str], scores: dict[str, float]) -> Iterator[int]:
    """Tokens of each word. Words in sorted order share the scores of their common prefixes.

    Keeps the path of the trie from the root to the current word: per letter the best score so far
    and its number of tokens; of equal scores the fewest tokens count.
    """
    longest = max(map(len, scores), default=1)
    path, best = "", [(0.0, 0)]
    for word in words:
        word = SPACE + word
        shared = 0
        while shared < len(path) and shared < len(word) and path[shared] == word[shared]:
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, tokens = best[end - 1]
            top = (score + UNKNOWN, -tokens - 1)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, tokens = best[start]
                    top = max(top, (score + piece, -tokens - 1))
            best.append((top[0], -top[1]))
        path = word
        yield best[-1][1]


def counted_words(words: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Rows (word, n) with ``tokens``. Ranges of sorted words go to different tasks, each with a trie of its own."""
    shared = words.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(count_tokens(iter(batch.column(0).to_pylist()), shared.value), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=["word", "n", "tokens"])

    return (words.repartitionByRange("word").sortWithinPartitions("word")
            .mapInArrow(count, "word string, n long, tokens long"))


def document_tokens(docs: DataFrame, scores: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_words, n_tokens)."""
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words"))
    table = stored(counted_words(word_table.distinct_words(F.col("words"), docs), scores))
    frequent = word_table.frequent(table).select("word", "tokens").toArrow().combine_chunks()
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with the tokens of its frequent words, and one per other word."""
        for batch in word_table.slices(batches):
            ids, lists = batch.columns
            flat, owner = lists.flatten(), pc.list_parent_indices(lists)
            place = pc.index_in(flat, value_set=known.value["word"])
            tokens = pc.fill_null(known.value["tokens"].take(place), 0) if len(known.value) else pa.array(np.zeros(len(flat), np.int64))
            sums = np.bincount(owner.to_numpy(), tokens.to_numpy(), len(ids)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.nulls(len(ids), pa.string()), pc.list_value_length(lists).cast(pa.int64()), pa.array(sums)], names=names)
            rare = pa.table({"at": owner, "word": flat}).filter(place.is_null()).group_by(["at", "word"]).aggregate([([], "count_all")])
            if rare.num_rows:
                rare = rare.combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rare["at"].chunk(0)), rare["word"].chunk(0), pa.array(np.zeros(rare.num_rows, np.int64)),
                     rare["count_all"].chunk(0)], names=names)

    names = ["doc_id", "word", "n_words", "n"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.mapInArrow(add_up, f"doc_id {kind}, word string, n_words long, n long")
    # rows of a frequent sum have no word and count as they are
    others = parts.where("word is not null").join(table.select("word", "tokens"), "word").select(
        "doc_id", F.lit(0).cast("long").alias("n_words"), (F.col("n") * F.col("tokens")).alias("n_tokens"))
    return (parts.where("word is null").select("doc_id", "n_words", F.col("n").alias("n_tokens")).unionByName(others)
            .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("n_tokens").alias("n_tokens")))
