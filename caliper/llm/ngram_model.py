"""Trigram language-model scores from a sharded Elias-Fano trie.

Probability of word w after word v, with Dirichlet-smoothed counts, and of w after the words u v:

    P(w | v)   = (count(v w) + S * P(w)) / (count(v) + S),    P(w) = (count(w) + 0.5) / (N + 0.5 * (V + 1))
    P(w | u v) = (count(u v w) + R * (count(v w) + S * P(w))) / (count(u v) + R * (count(v) + S))

P keeps one share for all unknown words, so all three are true distributions. What is seen after v counts
towards what follows u v with the weight R: the more often u stands before v, the more the longer context
decides. The logarithm of the upper part depends on w and the words before it, that of the lower part on v
and the word before it. Occurrences therefore go to the shard of their own word, where a trie of the words
before it is built from the training documents and asked about every document; sums come back for the
documents that have words there, so that their number is bounded by that of all words, however many shards
there are. Nothing is broadcast but the most frequent words, a fixed number, whose occurrences are spread
over all shards. The number of shards follows the number of words.

Words are runs of anything but ASCII white space, A-Z lower-cased; each text ends with an end token.
Null texts count as empty. Words are known by 64-bit hashes, those before them by 40 and 32 bits of theirs.
The documents are read three times and must come in the same order each time: pass a stored table.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm.elias_fano import EliasFano
from caliper.llm.storage import stored
from caliper.llm.words import slices
from caliper.session import small_batches

END, START = 1, 2
"""Take the place of a word's hash at the end and before the start of a text."""

SPREAD_SHARE = 1000
"""Words that make up more than one in so many tokens are spread over the shards."""

SHARD_TOKENS = 1_500_000
PREDECESSOR_BITS, SECOND_BITS = 40, 32
STEP, LOWEST = 0.0005, -15.0
"""Logarithms are kept as 16-bit multiples of STEP above LOWEST."""


class _Hashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = max(3, xxhash.xxh64_intdigest(word))
        return value


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a column of binary texts, end tokens included, and the tokens per text."""
    hashes, out, counts = _Hashes(), [], []
    for text in texts:
        words = text.as_buffer().to_pybytes().lower().split() if text.is_valid else []
        out.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        out.append(np.array([END], np.uint64))
        counts.append(len(words) + 1)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.array(counts, np.int64)


def token_counts(docs: DataFrame) -> DataFrame:
    """Rows (word, n): training tokens by hash, as signed numbers. docs: text, training."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.where("training").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


ROW_TOKENS, MOST_TOKENS, MOST_DOCUMENTS = 1000, 2_000_000, 32_000
"""Documents are gathered until each shard's row holds so many tokens on average, within the bounds of a task's memory."""


def _gathered(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, held-out flags, tokens and tokens per text of many documents at a time. batches: doc_id, text, training."""
    parts, tokens, documents = [], 0, 0
    for batch in slices(batches):
        if parts and documents + batch.num_rows > MOST_DOCUMENTS:
            yield _together(parts)
            parts, tokens, documents = [], 0, 0
        words, counts = _tokens(batch.column(1))
        parts.append((batch.column(0), ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool), words, counts))
        tokens, documents = tokens + len(words), documents + len(counts)
        if tokens >= min(shards * ROW_TOKENS, MOST_TOKENS):
            yield _together(parts)
            parts, tokens, documents = [], 0, 0
    if documents:
        yield _together(parts)


def _together(parts: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    ids, *others = zip(*parts)
    return pa.concat_arrays(ids), *map(np.concatenate, others)


def _occurrences(docs: DataFrame, shards: int, spread: np.ndarray) -> DataFrame:
    """Tokens with predecessor and document, packed into a row per slice of documents and shard.

    The row of shard 0 also lists the slice's documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, held_out, words, counts) in enumerate(_gathered(batches, shards)):
            before = np.concatenate([[START], words[:-1]]).astype(np.uint64) if len(words) else words
            before[np.cumsum(counts)[:-1]] = START
            owner = np.repeat(2 * np.arange(len(counts)) + held_out, counts).astype(np.uint16)
            second = np.concatenate([[START], before[:-1]]).astype(np.uint64) if len(words) else words
            second[np.cumsum(counts)[:-1]] = START
            mixed = np.where(np.isin(words, spread), words ^ (before * np.uint64(0x9E3779B97F4A7C15)), words)
            shard = ((mixed >> np.uint64(7)) % np.uint64(shards)).astype(np.int32)
            order = np.lexsort((words, shard))
            present = np.union1d([0], shard)
            cuts = np.searchsorted(shard[order], np.append(present, shards))
            rows = []
            for s, start, stop in zip(present.tolist(), cuts, cuts[1:]):
                part = order[start:stop]
                own, n = np.unique(words[part], return_counts=True)
                rows.append({"shard": s, "slice": (TaskContext.get().partitionId() << 32) + number, "size": len(counts),
                             "words": own.tobytes(), "n": n.astype(np.uint32).tobytes(),
                             "before": np.ascontiguousarray(before[part].view(np.uint8).reshape(-1, 8)[:, :5]).tobytes(),
                             "second": second[part].astype("<u4").tobytes(),
                             "owner": owner[part].tobytes(),
                             "doc_ids": ids.to_pylist() if s == 0 else None,
                             "held_out": held_out.tolist() if s == 0 else None,
                             "n_tokens": counts.tolist() if s == 0 else None})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    listed = [("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int64()))]
    schema = pa.schema([("shard", pa.int32()), ("slice", pa.int64()), ("size", pa.int32()),
                        *((c, pa.binary()) for c in ("words", "n", "before", "second", "owner")), *listed])
    return docs.select("doc_id", "text", "training").mapInArrow(
        pack, "shard int, slice long, size int, words binary, n binary, before binary, second binary, owner binary, "
              "doc_ids array<long>, held_out array<boolean>, n_tokens array<long>")


class Trie:
    """A shard's model in a memory-mapped file: words, below each word its predecessors, below each of these theirs.

    words: sorted hashes; n: their training counts. pairs: (place of the word, predecessor), sorted, with
    the logarithms of the upper part where nothing longer was seen, and of the lower part for what follows.
    triples: (place of the pair, second predecessor), sorted, with the logarithm of the upper part.
    """

    def __init__(self, words: np.ndarray, n: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], upper: np.ndarray, lower: np.ndarray,
                 triples: tuple[np.ndarray, np.ndarray], longest: np.ndarray):
        self.file = tempfile.TemporaryFile()  # has no name, so nothing is left behind
        self.words = EliasFano(words >> np.uint64(1), self._keep)
        self.n = self._keep(n)
        self.pairs = self._level(len(words), *pairs, PREDECESSOR_BITS)
        self.upper, self.lower = self._logarithms(upper), self._logarithms(lower)
        self.triples = self._level(len(pairs[0]), *triples, SECOND_BITS)
        self.longest = self._logarithms(longest)

    def _level(self, parents: int, place: np.ndarray, key: np.ndarray, bits: int) -> tuple[EliasFano, EliasFano, np.uint64]:
        """Where each parent's children start, and all children; keys start anew under each parent, and its place keeps them sorted."""
        return (EliasFano(np.searchsorted(place, np.arange(parents + 1)), self._keep),
                EliasFano((place.astype(np.uint64) << np.uint64(bits)) | key, self._keep), np.uint64(bits))

    def _logarithms(self, value: np.ndarray) -> np.ndarray:
        return self._keep(np.clip(np.round((value - LOWEST) / STEP), 0, 65535).astype(np.uint16))

    def _keep(self, array: np.ndarray) -> np.ndarray:
        if not array.size:
            return array
        start = -(-self.file.seek(0, 2) // 8) * 8
        self.file.seek(start)
        self.file.write(array.tobytes())
        self.file.flush()
        return np.memmap(self.file, array.dtype, "r", start, array.shape)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of words, -1 if unknown."""
        wanted = words >> np.uint64(1)
        place = self.words.successor(wanted)
        known = place < self.words.size
        known[known] = self.words[place[known]] == wanted[known]
        return np.where(known, place, -1)

    @staticmethod
    def child(level: tuple[EliasFano, EliasFano, np.uint64], parent: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Places of keys below their parents; -1 where the parent is -1 or has no such child."""
        starts, children, bits = level
        out = np.full(len(parent), -1)
        known = np.flatnonzero(parent >= 0)
        wanted = (parent[known].astype(np.uint64) << bits) | key[known]
        at = children.successor(wanted)
        seen = at < starts[parent[known] + 1].astype(np.int64)
        seen[seen] = children[at[seen]] == wanted[seen]
        out[known[seen]] = at[seen]
        return out


def _kept(values: np.ndarray, place: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """Logarithms kept at the places, or the other ones where the place is -1."""
    out = otherwise.copy()
    out[place >= 0] = values[place[place >= 0]] * STEP + LOWEST
    return out


def _score_shard(spread: np.ndarray, spread_n: np.ndarray, tokens: int, distinct: int, strength: float, share_of_shorter: float):
    share = lambda n: (n + 0.5) / (tokens + 0.5 * (distinct + 1))
    R = share_of_shorter

    def score(group: pd.DataFrame) -> pd.DataFrame:
        group = group.reset_index(drop=True)
        read = lambda column, kind: np.frombuffer(b"".join(group[column]), kind)
        words = np.repeat(read("words", "<u8"), read("n", "<u4"))
        before = np.zeros((len(words), 8), np.uint8)
        before[:, :5] = read("before", np.uint8).reshape(-1, 5)
        before, second, owner = before.view("<u8").ravel(), read("second", "<u4"), read("owner", "<u2")
        sizes = group["size"].to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)])
        doc = np.repeat(starts[:-1], [len(b) // 2 for b in group["owner"]]) + owner // 2

        order = np.lexsort((second, before, words))
        words, before, second, training, doc = words[order], before[order], second[order], owner[order] % 2 == 0, doc[order]
        new_word = np.diff(words, prepend=words[:1] + np.uint64(1)) != 0
        new_pair = new_word | (np.diff(before, prepend=before[:1]) != 0)
        new_triple = new_pair | (np.diff(second, prepend=second[:1]) != 0)
        word_heads, pair_heads, heads = map(np.flatnonzero, (new_word, new_pair, new_triple))
        trained_in = lambda first: np.add.reduceat(training, first, dtype=np.int64) if len(first) else first
        word_of_pair, pair_of = np.cumsum(new_word)[pair_heads] - 1, np.cumsum(new_pair)[heads] - 1
        own, n, n_pair, n_triple = words[word_heads], *map(trained_in, (word_heads, pair_heads, heads))
        if len(spread):  # these words' other occurrences lie in other shards
            at = np.minimum(np.searchsorted(spread, own), len(spread) - 1)
            n = np.where(spread[at] == own, spread_n[at], n)

        known_word, known_pair, known_triple = n > 0, n_pair > 0, n_triple > 0
        place = lambda known, parent: (np.cumsum(known) - 1)[parent]
        shorter = n_pair + strength * share(n)[word_of_pair]
        trie = Trie(own[known_word], n[known_word],
                    (place(known_word, word_of_pair[known_pair]), before[pair_heads][known_pair]), np.log10(R * shorter[known_pair]),
                    np.log10(n_pair + R * (n[word_of_pair] + strength))[known_pair],
                    (place(known_pair, pair_of[known_triple]), second[heads][known_triple].astype(np.uint64)),
                    np.log10(n_triple + R * shorter[pair_of])[known_triple])

        asked = trie.find(own)
        count = np.where(asked >= 0, trie.n[np.maximum(asked, 0)] if trie.words.size else 0, 0)
        pair = trie.child(trie.pairs, asked[word_of_pair], before[pair_heads])
        triple = trie.child(trie.triples, pair[pair_of], second[heads].astype(np.uint64))
        upper = _kept(trie.upper, pair, np.log10(R * strength * share(count))[word_of_pair])
        lower = np.where(own[word_of_pair] == END, 0.0, _kept(trie.lower, pair, np.log10(R * (count + strength))[word_of_pair]))
        scores = _kept(trie.longest, triple, upper[pair_of]) - lower[pair_of]

        of_word, of_triple = np.cumsum(new_word) - 1, np.cumsum(new_triple) - 1
        present = np.flatnonzero(np.bincount(doc, minlength=starts[-1]))
        cuts = np.searchsorted(present, starts[1:-1])
        total = lambda each: np.split(np.bincount(doc, each, starts[-1])[present], cuts)
        places = np.split((present - np.repeat(starts[:-1], np.diff([0, *cuts, len(present)]))).astype(np.int16), cuts)
        return pd.DataFrame({"slice": group["slice"], "places": places, "known": total((count > 0)[of_word].astype(float)),
                             "base": total(np.log10(share(count))[of_word]), "score": total(scores[of_triple]),
                             "doc_ids": group["doc_ids"], "held_out": group["held_out"], "n_tokens": group["n_tokens"]})

    return score


def _partial_sums(docs: DataFrame, shards: int, spread: np.ndarray, spread_n: np.ndarray, tokens: int, distinct: int, strength: float,
                  share_of_shorter: float) -> DataFrame:
    """Each shard's share of the scores: a row per slice, with the places of the documents that have tokens in the shard."""
    return (_occurrences(docs, shards, spread).groupBy("shard")
            .applyInPandas(_score_shard(spread, spread_n, tokens, distinct, strength, share_of_shorter),
                           "slice long, places array<short>, known array<double>, base array<double>, score array<float>, "
                           "doc_ids array<long>, held_out array<boolean>, n_tokens array<long>"))


def score(docs: DataFrame, training: Column, strength: float = 500.0, share_of_shorter: float = 0.005,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score); both scores are log10
    probabilities of the whole text, the base from single words. ``strength`` is S above: how many
    occurrences of a word it takes until what followed it counts as much as the words' own shares.
    ``share_of_shorter`` is R: how often a word must stand before another, as a share of the other's
    occurrences, until what followed both counts as much as what followed the other alone.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(token_counts(docs))
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    frequent = sorted((r.word % 2 ** 64, r.n) for r in counts.where(F.col("n") * SPREAD_SHARE > tokens).collect())
    spread, spread_n = np.array([w for w, _ in frequent], np.uint64), np.array([n for _, n in frequent], np.int64)
    starts = next((n for w, n in frequent if w == END), None)
    if starts is None:
        starts = (counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0)
    shards = max(1, tokens // SHARD_TOKENS)
    partial = _partial_sums(docs, shards, spread, spread_n, tokens, distinct, strength, share_of_shorter)

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        listed = group[group["doc_ids"].notna()].iloc[0]
        places = np.concatenate(list(group["places"])).astype(np.int64)
        total = lambda column: np.bincount(places, np.concatenate(list(group[column])).astype(float), len(listed["n_tokens"]))
        return pd.DataFrame({"doc_id": pd.array(listed["doc_ids"], "Int64") if None in listed["doc_ids"] else listed["doc_ids"],
                             "held_out": listed["held_out"], "n_tokens": listed["n_tokens"], "n_known": total("known").astype(int),
                             "train_tokens": tokens, "base_score": total("base"),
                             "score": total("score") - np.log10(starts + share_of_shorter * (starts + strength))})

    return partial.groupBy("slice").applyInPandas(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
