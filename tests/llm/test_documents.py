"""Operators on documents against brute force, on the stored sample and on odd rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from caliper.llm import bpe, jobs, mixing, ngram_model, quality, simhash, surrogates, unigram_counts, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n string"
WORD = re.compile(r"[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, blank, very long and repeated texts, and columns named like results."""
    texts = [None, "", " \n\t", "one", "a b c d e f " * 5000, "x" * 100_000, "the same text here twice " * 3,
             "the same text here twice " * 3, "  lead ing <|endoftext|> 'll 　 end\n\n", "#*$ | <&> %"]
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 2}", None, "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def sample(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    return docs.withColumns({"kept": F.lit("mine"), "n": F.lit("mine")})


@pytest.fixture(params=["odd", "sample", "empty"])
def docs(request, odd, sample):
    return {"odd": odd, "sample": sample, "empty": odd.limit(0)}[request.param]


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_quality_counts(docs):
    texts = texts_of(docs)
    rows = quality.judge(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.kept == (not r.failed_rules)


def test_stop_words_are_asked_of_languages_that_have_a_list(spark):
    # made-up texts of 60 different words without stop words
    text = lambda letters: " ".join("".join(letters[int(c)] for c in str(i)) for i in range(10000, 10060))
    latin, russian, greek, arabic = map(text, ("bcdfghjklm", "бвгджзклмн", "βγδζθκλμνξ", "بتثجحخدذرز"))
    rows = [(russian, "ru"), (greek, None), (arabic, "ar"), (russian, "en"), (latin, "pl"), (latin, "en"), (latin, "de-AT"), (latin, None)]
    judged = quality.judge(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, lang string"))
    assert [r.failed_rules for r in judged.orderBy("doc_id").collect()] == [[]] * 5 + [["stop_word_share"]] * 3
    assert quality.judge(judged.drop("lang")).where("kept").count() == 4


@pytest.mark.parametrize("max_bits, segments", [(4, 2), (4, 3), (3, 2), (1, 2), (0, 2)])
def test_close_pairs_miss_none(spark, max_bits, segments):
    # made-up fingerprints around a few centres, up to six bits from them
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(3)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for p in list(prints) for _ in range(150)}
    signed = [p - (p >> 63 << 64) for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {(r.a, r.b) for r in simhash.close_pairs(rows, max_bits, segments).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= max_bits}


def test_close_pairs_never_sends_its_keys_to_every_task(spark, tmp_path):
    # made-up fingerprints in a file far below the size up to which Spark broadcasts a table
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    pairs = simhash.close_pairs(spark.read.parquet(str(tmp_path / "prints")), 4)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_link_within_four_bits(docs):
    texts = texts_of(docs)
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()}

    def expected(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert all(got[i][0] == expected(t) for i, t in list(texts.items())[:150])
    group = {i: i for i in texts}
    changed = True
    near = [(a, b) for a in got for b in got if a < b and (got[a][0] ^ got[b][0]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in near:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    assert {i: c for i, (_, c) in got.items()} == group


@pytest.mark.parametrize("frequent", [50, words.FREQUENT_WORDS])
def test_encoding_equals_the_tokenizer(docs, frequent, monkeypatch):
    monkeypatch.setattr(words.frequent, "__defaults__", (frequent,))
    texts, tokenizer = texts_of(docs), bpe.default_tokenizer()
    own = Tokenizer.from_str(tokenizer)
    for r in jobs.digest_tokens(docs, tokenizer).collect():
        ids = own.encode(texts.pop(r.doc_id) or "", add_special_tokens=False).ids
        decoded = own.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert not texts


def test_every_character_is_split_like_the_tokenizer(spark):
    own = Tokenizer.from_str(bpe.default_tokenizer())
    points = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}b 1{chr(c)} {chr(c)}{chr(c)}  x" for c in points[k:k + 4000]) for k in range(0, len(points), 4000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert all(r.ids == own.encode(texts[r.doc_id]).ids for r in bpe.encode(rows, bpe.default_tokenizer()).collect())


def test_unigram_counts_equal_a_full_search(docs):
    scores = unigram_counts.ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own = Tokenizer(models.Unigram([("<unk>", -1e4), *scores.items()], 0, False))
    texts = texts_of(docs)
    short = {i for i, t in texts.items() if len(t or "") < 50_000}
    for r in unigram_counts.document_tokens(docs, scores).collect():
        w = WORD.findall(texts[r.doc_id] or "")
        assert r.n_words == len(w)
        if r.doc_id in short and "　" not in (texts[r.doc_id] or ""):
            assert r.n_tokens == sum(len(own.model.tokenize("▁" + x)) for x in w)


def test_language_model_equals_plain_counts(docs, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 50_000)
    texts = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts_of(docs).items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    one, two, three, before, before_two = Counter(), Counter(), Counter(), Counter(), Counter()
    contexts = lambda t: zip([b" ", b" ", *t], [b" ", *t], t)
    for i, t in texts.items():
        if not held[i]:
            one.update(t), two.update(zip([b" ", *t], t)), before.update([b" ", *t[:-1]])
            three.update(contexts(t)), before_two.update((u, v) for u, v, _ in contexts(t))
    n, strength, shorter = sum(one.values()), 500, 0.02
    share = lambda w: (one[w] + 0.5) / (n + 0.5 * (len(one) + 1))
    rows = ngram_model.score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1, strength, shorter).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        t = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(t), sum(one[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10(share(w)) for w in t), rel=1e-9)
        exact = sum(math.log10((three[u, v, w] + shorter * (two[v, w] + strength * share(w))) /
                               (before_two[u, v] + shorter * (before[v] + strength))) for u, v, w in contexts(t))
        assert r.score == pytest.approx(exact, abs=0.0006 * len(t) + 1e-3)


def test_partial_sums_do_not_grow_with_the_shards(spark):
    # made-up documents of twenty words
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.encode(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.hex(
        F.xxhash64("id", i) % 5000)), " "), "utf-8").alias("text"), F.lit(True).alias("training"))
    none = np.zeros(0, np.int64)
    sizes = [ngram_model._partial_sums(docs, shards, none.astype(np.uint64), none, 63_000, 10_000, 500.0, 0.01).agg(F.sum(F.size("places"))).first()[0]
             for shards in (50, 200)]
    assert sizes[0] <= sizes[1] <= 1.3 * sizes[0] and sizes[1] <= 21 * 3000


def test_longer_contexts_foretell_held_out_texts_better(sample):
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    total = lambda **weights: ngram_model.score(sample, training, **weights).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    three_words, one_word = total()
    two_words, _ = total(share_of_shorter=1e4)  # the longest context hardly counts
    assert three_words > two_words > one_word


def test_surrogates(spark):
    # made-up people and numbers
    texts = ["Mr. John Smith met Mrs. Anna Smith, a.b@c.de and A.B@C.DE", "Mr. Smith, 1.2.3.4 and +1 (499) 555-6503", None, "",
             "госпожа Иванова", "4465758382889437 4465758382889437 123-45-6789", "nothing at all 2025, version 3.", "a.b@c.de"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[1]])], "doc_id int, text string, n_replaced string")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert len(out) == len(texts) + 1 and out[8].text == out[1].text
    assert [out[i].text for i in (2, 3, 6)] == [None, "", texts[6]] and [out[i].n_replaced for i in range(8)] == [4, 3, 0, 0, 1, 3, 0, 1]
    first = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+) (\w+), (\S+@\S+) and (\S+)", out[0].text)
    assert first[1] in surrogates.GIVEN["latin", "m"] and first[3] in surrogates.GIVEN["latin", "f"]
    assert first[2] == first[4] != "Smith" and out[1].text.startswith(f"Mr. {first[2]}, ")
    assert first[6] == first[5].upper() and out[7].text == first[5]
    assert re.fullmatch(r".* \+1 \(\d{3}\) \d{3}-\d{4}", out[1].text) and "555-6503" not in out[1].text
    card, again, ssn = out[5].text.split()
    assert card == again != "4465758382889437" and len(card) == 16 and re.fullmatch(r"\d{3}-\d{2}-\d{4}", ssn)
    assert re.fullmatch(r"госпожа [А-Я][а-я]+", out[4].text)


def test_surrogates_stay_distinct(spark):
    values = spark.range(3000).select(F.format_string("Mr. %s%s", F.lit("Ab"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("value"))
    chosen = surrogates.assign(values, "key").collect()
    assert len({r.surrogate for r in chosen}) == 3000 and not {r.surrogate for r in chosen} & {r.value for r in chosen}


def test_people_keep_gender_and_family(spark):
    # made-up people
    texts = ["Dr. Mary Jones and Mrs. Mary Jones", "Prof. Mary Baker's dog", "Dr Jones and MR. Tom Jones", "Mr. Kim Lee, Mrs. Kim Lee", "Mr. Tom Jones' car", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    doctor, mrs = re.fullmatch(r"Dr\. (\w+ \w+) and Mrs\. (\w+ \w+)", out[0]).groups()
    assert doctor == mrs and doctor.split()[0] in surrogates.GIVEN["latin", "f"]
    assert re.fullmatch(r"Prof\. (\w+) \w+'s dog", out[1])[1] in surrogates.GIVEN["latin", "f"]
    assert re.match(r"Dr (\w+)", out[2])[1] == doctor.split()[1] == re.fullmatch(r"Mr\. \w+ (\w+)' car", out[4])[1]
    he, she = re.fullmatch(r"Mr\. (\w+ \w+), Mrs\. (\w+ \w+)", out[3]).groups()
    assert he != she and he.split()[1] == she.split()[1]


def test_surnames_are_replaced_one_to_one(spark):
    # made-up families, each with and without a given name
    name = lambda i: "Q" + "".join("abcdefghij"[int(c)] for c in str(i))
    values = [(v,) for i in range(4000) for v in (f"Mr. {name(i)}", f"Mrs. Eva {name(i)}")]
    chosen = {r.value: r.surrogate.split()[-1] for r in surrogates.assign(spark.createDataFrame(values, "value string"), "key").collect()}
    assert len(set(chosen.values())) == 4000
    assert all(chosen[f"Mr. {name(i)}"] == chosen[f"Mrs. Eva {name(i)}"] for i in range(4000))


def test_only_numbers_with_a_valid_checksum_are_replaced(spark):
    # made-up numbers, and account numbers from public examples
    kept = ["1700000000000", "4465758382889438", "DE89 3704 0044 0532 0130 01", "AB12 CDEF 3456 GH78"]
    hidden = ["4465758382889437", "4465-7583-8288-9437", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034"]
    rows = spark.createDataFrame(list(enumerate([*kept, *[f"to {h} IN ALL" for h in hidden]])), "doc_id int, text string")
    out = [(r.text, r.n_replaced) for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    assert out[:4] == [(t, 0) for t in kept]
    for (text, n), old in zip(out[4:], hidden):
        new = text[3:-7]
        assert n == 1 and text == f"to {new} IN ALL" and new != old and re.sub(r"\w", "x", new) == re.sub(r"\w", "x", old)
        if old[0].isdigit():
            digits = [int(c) for c in reversed(new) if c.isdigit()]
            assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
        else:
            plain = new.replace(" ", "")
            assert new[:2] == old[:2] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_surrogates_need_a_key(spark, monkeypatch):
    monkeypatch.delenv("CALIPER_SURROGATE_KEY", raising=False)
    with pytest.raises(ValueError):
        jobs.surrogate_key(spark)


def test_the_pipeline_draws_a_key_where_none_is_set(spark, monkeypatch):
    monkeypatch.delenv("CALIPER_SURROGATE_KEY", raising=False)
    # a made-up person
    docs = spark.createDataFrame([(i, "signed by Mr. John Smith", "en", "a", 24) for i in range(2)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    first, second = ([r.text for r in corpus_pipeline.replace_personal_data(spark, docs, "").collect()] for _ in range(2))
    assert first == second and len(set(first)) == 1 and "John Smith" not in first[0]


def test_surrogates_of_empty_and_very_long_texts(spark):
    rows = spark.createDataFrame([(1, "Mr. Smith " * 30_000), (2, None)], "doc_id int, text string")  # a made-up name
    out = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert out[1].n_replaced == 30_000 and "Smith" not in out[1].text and out[2].n_replaced == 0
    assert surrogates.replace_personal_data(rows.limit(0), "key").count() == 0


def test_national_phones_ipv6_and_untitled_names(spark):
    # made-up people, numbers and addresses
    hidden = ["212-555-0143", "212.555.0143", "06 12 34 56 78", "030 1234567", "2001:db9::8a2e:370:7334", "fe80:0:0:0:1:2:3:4"]
    kept = ["on 01.02.2025 10:30", "std::string a::b 12:30:45", "version 1.2.3", "Jane Miller", "2025-01-02", "1 234 567 890"]
    texts = [*hidden, *kept, "Mr. John Smith met Yesterday John Smith's friend", "JOHN SMITH and John Smith-Jones", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [(r.text, r.n_replaced) for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect()]
    assert all(n == 1 and new != old for (new, n), old in zip(out, hidden))
    assert out[6:12] == [(t, 0) for t in kept] and out[14] == (None, 0)
    name = re.fullmatch(r"Mr\. (\w+ \w+) met Yesterday (\w+ \w+)'s friend", out[12][0])
    assert name[1] == name[2] != "John Smith" and out[12][1] == 2
    assert out[13] == (f"{name[1].upper()} and John Smith-Jones", 1)


@pytest.mark.parametrize("form", ["Mr. Ab%s Smith", "Dr Ab%s Ab%s SMITH", "госпожа Аб%s Иванова"])
def test_any_number_of_given_names_under_one_surname(spark, form):
    # made-up people, each with and without a dot behind the title
    small = "абвгдежзик" if "Аб" in form else "abcdefghij"
    names = [form.replace("%s", "".join(small[int(c)] for c in str(i))) for i in range(100)]
    values = sorted({*names, *[n.replace("Mr. ", "Mr ") for n in names]})
    chosen = {r.value: r.surrogate for r in surrogates.assign(spark.createDataFrame([(v,) for v in values], "value string"), "key").collect()}
    assert chosen.keys() == set(values) and len(set(chosen.values())) == len(values) and not set(chosen.values()) & set(values)
    assert len({s.split()[-1] for s in chosen.values()}) == 1
    assert all(chosen[n.replace("Mr. ", "Mr ")] == chosen[n].replace("Mr. ", "Mr ") for n in names)


def test_short_addresses_do_not_run_out(spark):
    # made-up mailboxes: more than there are pairs of letters
    values = [(f"{a}@{b}.{c}",) for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz" for c in ("de", "fr")]
    chosen = surrogates.assign(spark.createDataFrame(values, "value string"), "key").collect()
    assert len({r.surrogate for r in chosen}) == len(values)


def test_mixture_meets_its_targets(docs):
    sizes = mixing.document_sizes(docs)
    targets = {r.source_key: r for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    pieces = mixing.schedule(sizes, mixing.source_targets(sizes, (5, 2, 1), 3), block_words=100).collect()
    size = {r.doc_id: r for r in sizes.collect()}
    taken, by_source = Counter(), Counter()
    for p in pieces:
        assert 0 <= p.from_word < p.to_word <= size[p.doc_id]["size"]
        taken[p.doc_id] += p.to_word - p.from_word
        by_source[size[p.doc_id].source_key] += p.to_word - p.from_word
    assert all(n <= 3 * size[i]["size"] for i, n in taken.items())
    assert all(abs(by_source[s] - r.target) <= 0.5 for s, r in targets.items())
    assert sum(r.target for r in targets.values()) == pytest.approx(sum(r["size"] for r in size.values()))
    # weights go around in order, null last; a source at its limit passes the rest on by weight
    ordered = sorted(targets, key=lambda s: (s == "", s))
    level = {s: targets[s].target / (5, 2, 1)[k % 3] for k, s in enumerate(ordered) if targets[s].target < 3 * targets[s].source_size - 1e-6}
    assert all(x == pytest.approx(max(level.values())) for x in level.values())


def test_mixed_documents_are_whole_or_cut_between_words(sample):
    texts = texts_of(sample)
    mixed = mixing.mixed_documents(sample)
    assert mixed.columns == [*sample.columns, "slot", "place"]
    assert all(r.text in texts[r.doc_id] for r in mixed.collect())


def test_rows_without_an_id_or_with_a_repeated_one_stay_apart(spark):
    # made-up documents
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a"), "s"), (None, text("b"), "s"), (1, text("c"), "s"), (1, text("d"), "s"), (2, text("e"), "s"), (2, text("e"), "s"),
            (3, text("e"), "s"), (None, text("e"), "s"), (None, text("f"), None), (None, text("f"), None)]
    docs = spark.createDataFrame([(*r, "en", len(r[1])) for r in rows], "doc_id long, text string, source string, lang string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    expected = sorted([(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("e")), (None, text("f"))], key=str)
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == expected
    sizes = mixing.document_sizes(docs)
    assert sizes.count() == len(rows) and sizes.agg(F.sum("size")).first()[0] == 40 * len(rows)
    mixed = mixing.mixed_documents(docs, weights=(1,), max_repeats=1).collect()
    assert sum(len(r.text.split()) for r in mixed) == 40 * len(rows) and {r.text for r in mixed} == {r[1] for r in rows}


def test_the_pipeline_keeps_the_mixture_in_order(spark, tmp_path, monkeypatch):
    # made-up documents: two sources, a copy, a text that is too short, a person and a null
    monkeypatch.setenv("CALIPER_SURROGATE_KEY", "key")
    text = lambda i: "The report of " + " ".join(f"w{i}x{k} and" for k in range(30)) + " it was signed by Mr. John Smith"
    rows = [(i, text(i), "ab"[i % 2], "en", 0) for i in range(20)] + [(20, text(0), "a", "en", 0), (21, "short", "a", "en", 0), (22, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= set(range(20)) and len({(r.slot, r.place) for r in out}) == len(out)
    stages = dict(corpus_pipeline.STAGES)
    good = stages["near duplicates"](spark, stages["quality rules"](spark, docs, ""), "")
    assert {r.doc_id for r in good.collect()} == set(range(20))
    mixed = {(r.slot, r.place): r for r in stages["source mixture"](spark, stages["personal data"](spark, good, ""), "").collect()}
    own = Tokenizer.from_str(bpe.default_tokenizer())
    assert mixed.keys() == {(r.slot, r.place) for r in out} and not any("John Smith" in r.text for r in mixed.values())
    assert all(len(own.encode(mixed[r.slot, r.place].text, add_special_tokens=False).ids) == r.n_tokens for r in out)
