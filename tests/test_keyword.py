import math
import random
import tracemalloc
import unicodedata
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from caliper.operators import keyword


def terms(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)
    return [t.lower() for t in kept.split()]


def brute_force(docs, questions, k):
    counts = {d: Counter(terms(t)) for d, t in docs}
    size = {d: sum(c.values()) for d, c in counts.items()}
    mean = sum(size.values()) / len(docs)
    df = Counter(t for c in counts.values() for t in c)
    out = {}
    for q, text in questions:
        scored = []
        for d, c in counts.items():
            shared = set(terms(text)) & set(c)
            score = sum(math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * c[t]
                        / (c[t] + 1.2 * (0.25 + 0.75 * size[d] / mean)) for t in shared)
            if shared:
                scored.append((-round(score, 9), d))
        out[q] = [d for _, d in sorted(scored)[:k]]
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = ["the", "Étude", "café", "x²", "ДОМ", "東京", "asthma", "Insulin", "dose", "2024", "heart", "rate"]
    text = lambda n: " ".join(rng.choices(words, k=n)) + rng.choice([".", " —", "\n", ""])
    docs = [(i, "the " + text(rng.randint(1, 30))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(5)] + [(2000, ""), (2001, "…"), (2002, "the " * 5000)]
    questions = [(i, text(4)) for i in range(40)] + [(50, "unknown words"), (51, ""), (52, "the THE the")]
    return docs, questions


@pytest.mark.parametrize("block, max_terms", [(4096, 5_000_000), (20, 30)])
def test_equals_brute_force_for_any_blocks_and_batches(spark, corpus, tmp_path, monkeypatch, block, max_terms):
    docs, questions = corpus
    monkeypatch.setattr(keyword, "BLOCK", block)
    keyword.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), str(tmp_path))
    found = keyword.search(spark.createDataFrame(questions, "q_id long, question string"), str(tmp_path), 3, max_terms=max_terms)
    lists = {}
    for r in found.orderBy("q_id", "rank").collect():
        lists.setdefault(r.q_id, []).append(r.doc_id)
    assert lists == {q: ids for q, ids in brute_force(docs, questions, 3).items() if ids}


def test_a_common_term_is_spread_over_blocks(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(keyword, "BLOCK", 20)
    keyword.build_index(spark.createDataFrame(corpus[0], "doc_id long, text string"), str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/postings").where("term = 'the'").collect()
    assert len(rows) > 10 and max(len(r.docs) for r in rows) < 60 and sum(len(r.docs) for r in rows) == 306


def test_job_scores_every_question(spark, sf001):
    from caliper.plans.retrieval_jobs import keyword_retrieval_results
    from caliper.sources.tables import load

    docs = [(r.doc_id, f"{r.title or ''} {r.text}") for r in load(spark, sf001, "rag_docs").collect()]
    qa = [(r.q_id, r.question) for r in load(spark, sf001, "rag_qa").collect()]
    assert {r.q_id: r.top3_doc_ids for r in keyword_retrieval_results(spark, sf001).collect()} == brute_force(docs, qa, 3)


def test_scoring_a_block_takes_little_memory():
    # made-up block in which every document shares every term with every question
    found = [f"t{i}" for i in range(20)]
    asked = pd.DataFrame({"q": np.repeat(np.arange(1024), 20), "term": found * 1024, "idf": 1.0}).astype({"term": "category"})
    weights = np.random.default_rng(0).random((20, 4096))
    block = pd.DataFrame({"term": found, "docs": [np.arange(4096)] * 20, "weights": list(weights)})
    tracemalloc.start()
    best = keyword._scorer(SimpleNamespace(value=asked), 3)(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6 and len(best) == 3 * 1024
    assert set(best["doc"]) == set(np.argsort(-weights.sum(axis=0))[:3].tolist())
