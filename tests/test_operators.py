"""Operator properties checked against brute force on small tables built here (odd rows included)."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caliper.functions.clean import id_set
from caliper.operators import classifier, fingerprint, metrics, retrieval
from caliper.operators.quantiles import exact_quantiles
from caliper.operators.split import split_sizes, stratified_split
from caliper.sources import snapshot


def test_id_set_parsing(spark):
    df = spark.createDataFrame([(" 7  27 7 ",), ("",), (None,), ("3\t1x 2",)], "s string")
    got = [r[0] for r in df.select(id_set("s")).collect()]
    assert got == [[7, 27], [], None, [2, 3]]


@pytest.mark.parametrize("method", ["bracket", "direct", "sort", "auto"])
def test_exact_quantiles_match_numpy(spark, method):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g in range(6) for v in rng.integers(0, 9, size=int(rng.integers(1, 60)))]
    rows += [(0, None), (1, float("nan"))]
    df = spark.createDataFrame(rows, "g int, x double")
    qs = [0.0, 0.1, 0.5, 0.95, 1.0]
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "x", qs, name="q", method=method, accuracy=50).collect()}
    for g in range(6):
        vals = np.array([v for gg, v in rows if gg == g and v is not None and not math.isnan(v)])
        assert np.allclose(got[g], np.quantile(vals, qs), atol=1e-12)


def test_split_sizes_and_invariance(spark):
    assert split_sizes({0: 8153, 1: 1847}) == (8000, 2000, {0: 6522, 1: 1478})
    rows = [(i * 7 + 3, int(i % 5 == 0)) for i in range(997)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = stratified_split(df.repartition(1), "id", "y").select("id", "part")
    b = stratified_split(df.repartition(7), "id", "y").select("id", "part")
    assert sorted(a.collect()) == sorted(b.collect())
    parts = {r["id"]: r["part"] for r in a.collect()}
    assert len(parts) == 997 and sum(p == "test" for p in parts.values()) == math.ceil(0.2 * 997)
    # brute force: lowest md5 of each class are train
    for cls in (0, 1):
        ids = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i, y in rows if y == cls)
        n_train = sum(1 for _, i in ids if parts[i] == "train")
        assert all(parts[i] == "train" for _, i in ids[:n_train])


def test_roc_auc_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(300 if g != "c" else 5):
            y = int(rng.random() < 0.3)
            rows.append((g, float(np.round(rng.random() * 0.5 + 0.3 * y, 2)), 1 if g == "c" else y))
    df = spark.createDataFrame(rows, "g string, s double, label int")
    got = {r["g"]: r["roc_auc"] for r in metrics.roc_auc(df, ["g"], "s", "label", partitions=5).collect()}
    hist = {r["g"]: r["roc_auc"] for r in metrics.roc_auc_histogram(df, ["g"], "s", "label").collect()}
    for g in ("a", "b"):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(brute, abs=1e-12)
        assert hist[g] == pytest.approx(brute, abs=1e-3)
    assert got["c"] is None


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    docs = rng.normal(size=(40, 8))
    docs[10] = docs[3]  # a copy: equal scores, lower id must win
    queries = rng.normal(size=(6, 8))
    ddf = spark.createDataFrame([(int(i + 1), [float(x) for x in v]) for i, v in enumerate(docs)], "doc_id long, embedding array<double>")
    qdf = spark.createDataFrame([(int(i + 1), [float(x) for x in v]) for i, v in enumerate(queries)], "q_id long, embedding array<double>")
    for k in (3, 50):
        got = {r["q_id"]: r["top_ids"] for r in retrieval.ranked_lists(retrieval.top_k(ddf.repartition(3), qdf, k)).collect()}
        for qi, q in enumerate(queries):
            s = np.round(docs @ q, 9)
            order = sorted(range(40), key=lambda j: (-s[j], j + 1))[:k]
            assert got[qi + 1] == [j + 1 for j in order]


def test_fingerprint_laws(spark):
    rows = [(1, 2.5, "a"), (2, float("nan"), None), (3, 1.0, "c")]
    schema = "id long, x double, s string"
    base = fingerprint.table_digest(spark.createDataFrame(rows, schema))
    assert fingerprint.table_digest(spark.createDataFrame(rows[::-1], schema).repartition(2)) == base
    assert fingerprint.table_digest(spark.createDataFrame(rows[:2] + [(3, 1.5, "c")], schema))[1] != base[1]
    dup = fingerprint.table_digest(spark.createDataFrame(rows + [rows[0]], schema))
    assert dup[0] == 4 and dup[1] != base[1]
    digests = sorted(hashlib.sha256(t.encode()).hexdigest() for t in ["1|2.500000|a", "2|NaN|\\N", "3|1.000000|c"])
    assert base[1] == hashlib.sha256("".join(d + "\n" for d in digests).encode()).hexdigest()


def test_fingerprint_sends_few_bytes_a_row(spark):
    sent = [r[0] for r in fingerprint.packed_digests(spark.range(5000)).collect()]
    assert len(sent) < 100 and sum(map(len, sent)) < 44 * 5000


def test_snapshot_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = [(1, 10, "a"), (1, 20, "b"), (2, 5, "c"), (2, 5, "c"), (3, 1, "d")]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    batches = [df.where(F.col("t") >= 10), df.where(F.col("t") < 10)]
    t1 = snapshot.SnapshotTable(spark, str(tmp_path / "a"))
    for b in batches + batches[:1]:
        t1.merge_latest(b, ["k"], ["t"])
    t2 = snapshot.SnapshotTable(spark, str(tmp_path / "b"))
    for b in reversed(batches):
        t2.merge_latest(b, ["k"], ["t"])
    expected = [(1, 20, "b"), (2, 5, "c"), (3, 1, "d")]
    assert sorted(map(tuple, t1.read().collect())) == expected == sorted(map(tuple, t2.read().collect()))


@pytest.mark.parametrize("weighted", [False, True])
def test_logistic_fit_matches_newton(spark, weighted):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(400, 3))
    y = (X[:, 0] * 2 + rng.normal(size=400) > 1).astype(float)
    w = np.where(y == 1, 2.0, 0.5) if weighted else np.ones(400)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t), float(ww)) for (a, b, c), t, ww in zip(X, y, w)],
                               "z0 double, z1 double, z2 double, y double, w double")
    coefs, b0 = classifier.fit_logistic(df, ["z0", "z1", "z2"], "y", "w")
    A = np.c_[np.ones(400), X]
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - y)) + np.r_[0, beta[1:]]
        H = (A * (w * p * (1 - p))[:, None]).T @ A + np.diag([0, 1, 1, 1])
        beta -= np.linalg.solve(H, g)
    assert np.allclose([b0] + coefs, beta, atol=1e-9)


def test_logistic_fit_separable_stays_finite(spark):
    df = spark.createDataFrame([(float(x), float(x > 0)) for x in np.linspace(-3, 3, 60)], "z double, y double")
    coefs, b0 = classifier.fit_logistic(df, ["z"], "y")
    assert all(math.isfinite(c) for c in coefs + [b0])


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(0.5,), (0.4999,), (None,)], "y_score double")
    assert [r[0] for r in df.select(classifier.threshold("y_score")).collect()] == [1, 0, None]


def test_ranks_of_matches_brute_force_in_batches(spark):
    rng = np.random.default_rng(9)
    docs = rng.normal(size=(30, 6))
    docs[7] = docs[2]
    queries = rng.normal(size=(5, 6))
    ddf = spark.createDataFrame([(int(i + 1), [float(x) for x in v]) for i, v in enumerate(docs)], "doc_id long, embedding array<double>")
    qdf = spark.createDataFrame([(int(i + 1), [float(x) for x in v]) for i, v in enumerate(queries)], "q_id long, embedding array<double>")
    pairs = [(q + 1, d + 1, float(docs[d] @ queries[q])) for q in range(5) for d in (0, 2, 7, 29)]
    pdf = spark.createDataFrame(pairs + [(1, 99, None)], "q_id long, doc_id long, score double")
    # a budget of about two pairs per broadcast forces several question batches
    got = {(r["q_id"], r["doc_id"]): r["rank"]
           for r in retrieval.ranks_of(ddf.repartition(3), qdf, pdf, max_broadcast_bytes=2 * (8 * 6 + 64)).collect()}
    assert got[(1, 99)] is None
    for q, d, _ in pairs:
        s = np.round(docs @ queries[q - 1], 9)
        order = sorted(range(30), key=lambda j: (-s[j], j + 1))
        assert got[(q, d)] == order.index(d - 1) + 1
