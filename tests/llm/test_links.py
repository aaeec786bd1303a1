"""Graphs, searches and threads against brute force, on rows made up for the tests."""

from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from caliper.llm import pivot_search, quote_threads, url_filter
from caliper.llm.components import connected_components
from caliper.llm.elias_fano import EliasFano


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 3000)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (7, 6), (6, 7), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    got |= {c: c for c in got.values()}
    assert got == {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 3000)} | {6: 6, 7: 6}
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("n, top", [(0, 1), (1, 5), (1000, 50), (3000, 10 ** 6), (3000, 2 ** 62)])
def test_elias_fano(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n)).astype(np.uint64)
    asked = np.concatenate([values, rng.integers(0, top + 3, 2000).astype(np.uint64)])
    packed = EliasFano(values)
    assert (packed.successor(asked) == np.searchsorted(values, asked)).all()
    assert (packed[np.arange(n)] == values).all()


@pytest.mark.parametrize("n", [0, 1, 15, 5000])
def test_search_is_exact(spark, n, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK", 300)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8)) * 40
    v = np.floor(centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 8)) * 3)
    v[: n // 3] = v[0] if n else 0  # a third of the rows are equal
    odd = [(None, [1.0] * 8), (-1, None), (-2, [1.0, None] * 4), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8)]
    rows = spark.createDataFrame([*[(i, x.tolist()) for i, x in enumerate(v)], *odd], "vec_id long, embedding array<double>")
    found = pivot_search.search(pivot_search.usable(rows), F.col("vec_id") % 20 == 0, 7).collect()
    expected = set()
    for q in range(0, n, 20):
        scores = v @ v[q]
        best = [i for i in np.lexsort((np.arange(n), -scores)) if i != q][:7]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("copies", [lambda i: 2, lambda i: 30 if i == 7 else 1])
def test_repeated_rows_leave_room_for_other_neighbours(spark, copies, monkeypatch):
    monkeypatch.setattr(pivot_search, "PIVOTS", 1)
    v = np.random.default_rng(2).integers(-50, 50, (60, 4))
    v[7] = 100
    v[0] = 1
    rows = [(i, [float(x) for x in v[i]]) for i in range(60) for _ in range(copies(i))]
    found = pivot_search.search(spark.createDataFrame(rows, "vec_id long, v array<double>"), F.col("vec_id") == 0, 20).collect()
    scores = v @ v[0]
    best = [i for i in np.lexsort((np.arange(60), -scores)) if i][:20]
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(i, scores[i]) for i in best]


def test_block_decisions_reach_aliases(spark):
    rules = spark.createDataFrame([("allow", "com/"), ("block", "bad.com/x/"), ("allow", "ok.bad.com/x/")], "verdict string, rule string")
    canonical = '<html><link href="/c" rel="canonical"></html>'
    pages = spark.createDataFrame([
        (1, "http://BAD.com/x/1?q#f", None), (2, "http://a.org/1#top", ""), (3, "http://a.org/2", canonical), (4, "http://ok.bad.com/x/", None),
        (5, None, None), (6, "no url", "x"), (7, "http://c.org/", None), (8, "http://a.org/c", None), (9, "http://nbad.com/x/1", None)],
        "page_id int, url string, html string").withColumn("rule", F.lit("mine"))
    redirects = spark.createDataFrame([
        ("http://a.org/1", "http://b.org/"), ("http://b.org/", "http://bad.com/x/1?q"), ("http://a.org/c", "http://a.org/1"),
        ("http://ok.bad.com/x/", "http://a.org/1"), (None, "http://c.org/")], "from_url string, to_url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules, redirects).collect()}
    assert got == {
        1: ("bad.com", "/x/1", "bad.com/x/", "block"), 2: ("a.org", "/1", None, "block"), 3: ("a.org", "/2", None, "block"),
        4: ("ok.bad.com", "/x/", "ok.bad.com/x/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("c.org", "/", None, "allow"), 8: ("a.org", "/c", None, "block"), 9: ("nbad.com", "/x/1", "com/", "allow")}
    assert url_filter.judge(pages.limit(0), rules, redirects.limit(0)).count() == 0


def test_canonical_links_are_resolved_like_a_browser_does(spark):
    pages = ["http://a.org/b/c/d.html?q=1#f", "https://a.org", "http://a.org/", "http://a.org/b/"]
    links = ["//x.net/y", "page2.html", "../a", "../../../a/./b/..", "/c/../d?x=1", "?p=2", "http://b.org/x", "./", "e/f?g=../h", "."]
    rows = [(p, f'<LINK rel="canonical" href="{x}">', urljoin(p, x)) for p in pages for x in links]
    table = spark.createDataFrame(rows, "url string, html string, expected string")
    got = {(r.from_url, r.to_url) for r in url_filter.canonical_links(table).collect()}
    assert got == {(p, expected) for p, _, expected in rows}


def test_threads_from_nested_quotes(spark):
    # made-up messages
    messages = spark.createDataFrame([
        (1, "Shall we meet?\nOn Monday."), (2, "Yes.\n\nBo wrote:\n> Shall we meet? On\n> Monday."),
        (3, "Where?\n> Yes.\n>> Shall we meet?\n>> On Monday."), (4, "> lost message\n>> Yes.\nI answer below."), (5, None), (6, ""),
        (7, "Shall we meet?\nOn Monday."), (None, "> Yes."), (8, "No.\n> Shall we meet?\n> On Monday.")], "message_id long, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in quote_threads.conversations(messages).collect()}
    assert got == {
        1: (1, None, 0, "Shall we meet?\nOn Monday."), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Where?"), 4: (1, 2, 2, "I answer below."),
        5: (5, None, 0, None), 6: (6, None, 0, ""), 7: (7, None, 0, "Shall we meet?\nOn Monday."), None: (None, None, 0, "> Yes."),
        8: (1, 1, 1, "No.")}


def test_text_that_is_no_quote_stays(spark):
    # made-up messages
    own = ["As Einstein wrote:\nall is relative.", "Try this:\n>>> print(1)\nIt works.", "Bo wrote:", "> \n\n>x", "x" * 200_000 + "\n" * 50_000 + "> y"]
    rows = [*enumerate(own), (10, "Hello there"), (11, "Fine.\nAs Bo wrote:\nno.\n\nAnn wrote:\r\n\n> Hello\n> there"), (12, "Gone.\nAnn wrote:\n> lost words")]
    messages = spark.createDataFrame(rows, "message_id long, text string").withColumns({"depth": F.lit("mine"), "hash": F.lit("mine")})
    got = {r.message_id: r.text for r in quote_threads.conversations(messages).collect()}
    assert got == dict(enumerate(own)) | {10: "Hello there", 11: "Fine.\nAs Bo wrote:\nno.", 12: "Gone."}
    assert quote_threads.conversations(messages.limit(0)).count() == 0


def test_whole_quotes_tell_apart_conversations_that_share_turns(spark):
    # made-up messages: two conversations with different openings and the same five turns after them
    shared = ["Thanks.", "Sure.", "When?", "Today.", "Fine."]
    rows = []
    for start, opening in ((0, "About the car"), (100, "About the house")):
        turns = [opening, *shared, f"{opening}: done"]
        rows += [(start + i, "\n".join([turn, *[">" * k + " " + turns[i - k] for k in range(1, i + 1)]])) for i, turn in enumerate(turns)]
    rows.append((200, "Late answer\n> lost\n" + "\n".join(">" * (k + 2) + " " + t for k, t in enumerate([*shared[::-1], "About the house"]))))
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth) for r in
           quote_threads.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {s + i: (s, s + i - 1 if i else None, i) for s in (0, 100) for i in range(7)} | {200: (100, 105, 6)}


def test_roots_of_a_long_and_a_branching_thread(spark):
    links = [(i, i - 1) for i in range(1, 40)] + [(100, 5), (201, 200), (202, 200)]
    got = {(r.message_id, r.root, r.depth) for r in quote_threads.roots(spark.createDataFrame(links, "message_id long, parent_id long")).collect()}
    assert got == {(i, 0, i) for i in range(1, 40)} | {(100, 0, 6), (201, 200, 1), (202, 200, 1)}
