"""Spelling variants: words one edit apart, found with a frequency-vector trie.

A word's frequency vector counts its letters by group. One inserted, deleted or replaced letter
raises at most one count by one and lowers at most one by one. The trie arranges words by their
successive counts; a search goes down it depth first with a budget of one surplus and one deficit,
and the words at the leaves it reaches are verified.

The trie is spread over the cluster by its first levels. Every word is stored in one subtrie and
visits those within its budget. The number of levels follows the vocabulary, and a subtrie that is
still too large is dealt into parts that every visitor searches, so no task holds more than a fixed
number of stored words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caliper.llm.storage import stored

GROUPS = 16
"""Letters share a group if their code points leave the same remainder by this number."""

ORDER = [5, 15, 14, 9, 4, 1, 3, 2, 8, 12, 0, 13, 7, 6, 11, 10]
"""Groups by level: those of the most frequent Latin letters first."""

MOST = 15
"""Counts from here on are not told apart, so that a vector fits into 64 bits, four for each group."""

SUBTRIE = 20_000
"""Most stored words in one subtrie."""

DEEPEST = 8
"""Most levels that the trie is spread by."""

BLOCK = 200_000
"""Search paths, and pairs of words, that are followed at a time."""

WIDE = 64
"""Words up to this length are verified together, longer ones each by itself."""


def _counts(words: pa.Array) -> np.ndarray:
    """The frequency vectors of words, one row each, in the order of the levels."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    counts = np.bincount(row * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return np.minimum(counts, MOST)[:, ORDER]


def _packed(counts: np.ndarray) -> np.ndarray:
    """Counts as one number for each row, the first level in the highest bits."""
    out = np.zeros(len(counts), np.uint64)
    for level in range(counts.shape[1]):
        out = out << np.uint64(4) | counts[:, level].astype(np.uint64)
    return out


def _reach(depth: int) -> np.ndarray:
    """All changes of the first ``depth`` counts that the budget allows."""
    one = np.eye(depth, dtype=np.int64)
    return np.array([0 * one[0], *one, *-one, *(one[i] - one[j] for i, j in permutations(range(depth), 2))])


def _one_edit(a: str, b: str) -> bool:
    """True if exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1:] == b[at + (len(a) == len(b)):]


class _Words:
    """Words as rows of letter codes, padded with zeros."""

    def __init__(self, words: pa.Array):
        self.texts, self.size = words, pc.utf8_length(words).to_numpy()
        width = min(int(self.size.max(initial=0)), WIDE) + 1
        self.codes = np.zeros((len(words), width), np.uint32)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        at = np.arange(len(codes)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        row = np.repeat(np.arange(len(words)), self.size)
        self.codes[row[at < width], at[at < width]] = codes[at < width]


def _verified(one: _Words, i: np.ndarray, two: _Words, j: np.ndarray) -> np.ndarray:
    """Which pairs of words (i of ``one``, j of ``two``) are one edit apart."""
    size, other = one.size[i], two.size[j]
    found = np.zeros(len(i), bool)
    for k in np.flatnonzero((np.maximum(size, other) > WIDE) & (np.abs(size - other) < 2)):
        found[k] = _one_edit(one.texts[i[k]].as_py(), two.texts[j[k]].as_py())
    width = max(one.codes.shape[1], two.codes.shape[1])
    codes = lambda words, rows: np.pad(words.codes[rows], ((0, 0), (0, width - words.codes.shape[1])))
    short = np.maximum(size, other) <= WIDE
    same = np.flatnonzero(short & (size == other))
    found[same] = (codes(one, i[same]) != codes(two, j[same])).sum(axis=1) == 1
    for long, a, brief, b, rows in ((one, i, two, j, np.flatnonzero(short & (size == other + 1))),
                                    (two, j, one, i, np.flatnonzero(short & (other == size + 1)))):
        x, y = codes(long, a[rows]), codes(brief, b[rows])
        first = (x != y).argmax(axis=1)  # the letter too many stands here
        after = np.arange(width - 1) >= first[:, None]
        found[rows] = ~((x[:, 1:] != y[:, :-1]) & after).any(axis=1)
    return found


class _Subtrie:
    """Stored words below the counts that they share; built once, then searched by many words at a time."""

    def __init__(self, words: pa.Array, n: np.ndarray):
        vectors = _packed(_counts(words))
        order = np.lexsort((pc.rank(words).to_numpy(), vectors))
        vectors, self.n = vectors[order], n[order]
        self.words = _Words(words.take(pa.array(order)))
        self.by_text = pc.rank(self.words.texts).to_numpy().astype(np.int64)
        leaves, self.start = np.unique(vectors, return_index=True)
        self.start = np.append(self.start, len(vectors))
        self.children, parent = [], np.zeros(len(leaves), np.int64)
        for level in range(GROUPS):
            below = leaves >> np.uint64(4 * (GROUPS - 1 - level))
            nodes, node = np.unique(below, return_inverse=True)
            table = np.full((parent.max(initial=0) + 1, MOST + 1), -1, np.int64)
            table[parent, (below & np.uint64(MOST)).astype(np.int64)] = node
            self.children.append(table)
            parent = node

    def near(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (visiting word, stored word) that are one edit apart."""
        visitors, counts = _Words(words), _counts(words)
        found = [(np.zeros(0, np.int64),) * 2]
        paths = [(0, np.arange(len(words)), *np.zeros((3, len(words)), np.int64))]
        while paths:
            level, who, node, surplus, deficit = paths.pop()
            if level == GROUPS:
                found += self._leaf_words(visitors, who, node)
                continue
            after = []
            for change in (-1, 0, 1):
                value, more, less = counts[who, level] + change, surplus + (change > 0), deficit + (change < 0)
                ok = (value >= 0) & (value <= MOST) & (more < 2) & (less < 2)
                child = np.full(len(who), -1)
                child[ok] = self.children[level][node[ok], value[ok]]
                after.append(np.stack([who, child, more, less])[:, child >= 0])
            after = np.concatenate(after, axis=1)
            paths += [(level + 1, *after[:, k:k + BLOCK]) for k in range(0, after.shape[1], BLOCK)]
        i, j = (np.concatenate(x) for x in zip(*found))
        return i, j

    def _leaf_words(self, visitors: _Words, who: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = self.start[leaf + 1] - self.start[leaf]
        ends = np.cumsum(size)
        for k in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
            pair = np.arange(k, min(k + BLOCK, ends[-1]))
            path = np.searchsorted(ends, pair, side="right")
            i, j = who[path], self.start[leaf[path]] + pair - (ends - size)[path]
            ok = _verified(visitors, i, self.words, j)
            yield i[ok], j[ok]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (subtrie, part, visits, word, n), sorted, to the near words that visitors find: how many, and the best."""
    here, held, trie = None, [], None
    for batch in batches:
        place = np.stack([batch.column(k).cast(pa.int64()).to_numpy() for k in range(3)])
        cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            at, visits, rows = tuple(place[:2, start]), place[2, start], batch.slice(start, end - start)
            if not visits:
                held, trie, here = (held if at == here else []) + [rows], None, at
            elif at == here:
                if trie is None:
                    table = pa.Table.from_batches(held)
                    trie = _Subtrie(_text(table["word"]), table["n"].to_numpy())
                yield _best(trie, rows.column(3), *trie.near(rows.column(3)))


def _text(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks)


def _best(trie: _Subtrie, words: pa.Array, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((trie.by_text[j], -trie.n[j], i))
    i, j = i[order], j[order]
    who, first, count = np.unique(i, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(who)), pa.array(count), pa.array(trie.n[j[first]]), trie.words.texts.take(pa.array(j[first]))],
        names=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, near, near_n) for the words that have others one edit away.

    ``words`` has distinct words with their counts ``n``. ``near`` is the most frequent of a word's
    near words, the smallest in code-point order on a tie.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = _packed(_counts(batch.column(0))).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vector)], names=["word", "n", "vector"])

    placed = stored(words.select("word", "n").mapInArrow(place, "word string, n long, vector long"))
    top = lambda depth: F.shiftrightunsigned("vector", 4 * (GROUPS - depth))
    for depth in range(2, DEEPEST + 1):
        sizes = placed.groupBy(top(depth).alias("subtrie")).agg(F.count("*").alias("size"))
        if (sizes.agg(F.max("size")).first()[0] or 0) <= SUBTRIE:
            break
    parts = sizes.select("subtrie", F.ceil(F.col("size") / SUBTRIE).cast("int").alias("parts")).where("parts > 1")
    parts = F.broadcast(parts)  # a row for so many thousand words at least
    changes = _reach(depth)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts(batch.column(0))[:, :depth]
            for change in changes:
                to = counts + change
                ok = np.flatnonzero(((to >= 0) & (to <= MOST)).all(axis=1))
                rows = batch.take(pa.array(ok))
                yield pa.RecordBatch.from_arrays([pa.array(_packed(to[ok]).view(np.int64)), *rows.columns[:2]],
                                                 names=["subtrie", "word", "n"])

    part = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    homes = placed.select(top(depth).alias("subtrie"), "word", "n").join(parts, "subtrie", "left").select(
        "subtrie", part.alias("part"), F.lit(False).alias("visits"), "word", "n")
    visits = placed.mapInArrow(visit, "subtrie long, word string, n long").join(parts, "subtrie", "left").select(
        "subtrie", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"),
        F.lit(True).alias("visits"), "word", "n")
    found = (homes.unionByName(visits).repartition("subtrie", "part").sortWithinPartitions("subtrie", "part", "visits")
             .mapInArrow(_search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n): what each word seems to be a misspelling of.

    A word's ``form`` is its most frequent near word if that is at least ``ratio`` times as
    frequent, else null; ``root`` is where following forms ends, the word itself if it has none.
    ``words`` has the columns word and n. Counts of repeated words add up; null words are left out,
    and a null count is 0.
    """
    whole = stored(words.where(F.col("word").isNotNull()).groupBy("word")
                   .agg(F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("n")))
    is_form = F.col("near_n") >= ratio * F.col("n")
    linked = stored(whole.join(near_words(whole), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")))
    # each round follows twice as many forms; counts grow along the way, so no word comes back to itself
    ways = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                          F.col("next").isNotNull().alias("moved")))
        if ways.where("moved").isEmpty():
            break
    return linked.join(ways.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
