"""Fingerprints, ranked search and spelling variants against brute force, on small rows made up here."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caliper.llm import minhash, ranked_search, spelling

ODD = [(None, "no id at all"), (7, None), (8, ""), (9, " \t\n"), (10, "word"), (11, "WORD"), (11, "word"), (12, "ß é 東京 " * 3000)]


def documents(spark, rows):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(1).alias(c) for c in ("score", "rank", "fingerprint", "row", "term", "n")])


# fingerprints

def shingles(text):
    words = [w for w in re.split(r"[\x20\t-\r]+", text.lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_is_close_to_the_share_of_common_shingles(spark):
    rng = random.Random(1)
    text = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]
    pairs = [(i, " ".join(text), " ".join(text[:400 - i] + [f"v{i}{k}" for k in range(i)])) for i in range(0, 401, 40)]
    pairs += [(500, "one", "two"), (501, "one", "One "), (502, "", None), (503, "", "one"), (504, None, "a b c d e f")]
    pairs += [(600 + i, f"short {i}", f"short {i + 1}") for i in range(50)]
    prints = minhash.with_fingerprints(spark.createDataFrame(pairs, "id long, a string, b string").withColumn("x", F.lit(0)), {"a": "x", "b": "y"})
    got = {r.id: r.near for r in prints.select("id", minhash.likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    for i, a, b in pairs:
        one, other = shingles(a or ""), shingles(b or "")
        true = len(one & other) / len(one | other) if one | other else 1.0
        assert abs(got[i] - true) < (0.1 if 0 < true < 1 else 0.08), i
    assert got[501] == got[502] == 1.0 and got[503] == 0.0


def test_equal_texts_have_equal_fingerprints_in_any_batch(spark):
    docs = documents(spark, ODD * 2)
    prints = minhash.with_fingerprints(docs.repartition(3), {"text": "fingerprint"}).select("doc_id", minhash.as_text(F.col("fingerprint")).alias("f")).collect()
    by_id = {}
    for r in prints:
        by_id.setdefault(r.doc_id, set()).add(r.f)
    assert len(prints) == 2 * len(ODD) and all(len(f) == 1 and len(min(f)) == 512 for f in by_id.values())
    assert by_id[7] == by_id[8] == by_id[9] == {"0" * 512} and by_id[10] == by_id[11]
    assert minhash.with_fingerprints(docs.limit(0), {"text": "fingerprint"}).isEmpty()


# ranked search

def terms(text):
    return [t.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            for t in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def best(docs, text, k):
    counts = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    total, df = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    scored = []
    for d, c in counts:
        m = 10 + 90 * sum(c.values()) * len(counts) // total
        score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in set(terms(text)) & set(c))
        if score > 0:
            scored.append((-score, -1 if d is None else d))
    return [(d, -s) for s, d in sorted(scored)[:k]]


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    common, rare = [f"c{i}" for i in range(20)], [f"r{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(common) if rng.random() < 0.7 else rng.choice(rare) for _ in range(n))
    docs = ODD + [(100 + i, text(rng.randint(1, 80))) for i in range(500)]
    docs += [(1000 + i, docs[50][1]) for i in range(40)]  # more ties than places
    asked = [(i, text(25)) for i in range(30)] + [(40, docs[50][1]), (41, "unknown"), (42, None), (43, "c1"), (44, "WORD, word!"), (45, "東京"), (None, "r5 r6")]
    found = ranked_search.search(documents(spark, docs).repartition(5), spark.createDataFrame(asked, "item_id long, text string"), k=10)
    got = {}
    for r in found.orderBy("rank").collect():
        got.setdefault(r.item_id, []).append((-1 if r.doc_id is None else r.doc_id, r.score))
    assert got == {q: best(docs, t, 10) for q, t in asked if best(docs, t, 10)}


@pytest.mark.parametrize("docs, asked", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]), ([(1, "a"), (2, "b")], [(1, "c")])])
def test_search_without_matches_is_empty(spark, docs, asked):
    assert ranked_search.search(documents(spark, docs), spark.createDataFrame(asked, "item_id long, text string"), k=3).isEmpty()


# spelling variants

def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts, ratio):
    near = {w: sorted((v for v in counts if one_edit_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("largest, deepest", [(20_000, 8), (15, 3)])
def test_variants_equal_brute_force_however_the_trie_is_cut(spark, monkeypatch, largest, deepest):
    monkeypatch.setattr(spelling, "SUBTRIE", largest)
    monkeypatch.setattr(spelling, "DEEPEST", deepest)
    rng = random.Random(3)
    counts = {"".join(rng.choices("aeétn", k=rng.randint(3, 6))): int(5 ** rng.uniform(0, 6)) for _ in range(500)}
    counts |= {"a" * n: n for n in (14, 15, 16, 17, 63, 64, 65, 66)} | {"b" + "a" * 5000: 9, "a" * 5000: 50, "東京都": 3, "東京": 40, "": 1, "x": 7}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("root", F.lit("x"))
    assert {tuple(r) for r in spelling.group_variants(words.repartition(4)).collect()} == variants(counts, 5)


def test_variants_of_odd_rows(spark):
    rows = [("word", 3), ("word", 4), ("ward", 1), (None, 5), ("lone", None)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {tuple(r) for r in got} == {("word", None, "word", 7, 1, None), ("ward", "word", "word", 1, 1, 7), ("lone", None, "lone", 0, 0, None)}
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).isEmpty()
