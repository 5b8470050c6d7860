"""Each operator against a direct computation over small rows, odd ones included.

All texts, addresses and numbers here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rookery.llm import language, leaks, licences, mixing, perplexity, privacy, quality, sharding, simhash, webtext

DOCS = "doc_id long, text string, lang string, source string, shard string, row string, score double, n long"


def docs_of(spark, texts, source="a", lang="en"):
    """Documents with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, lang, source, "s", "r", 0.5, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    near = [prose[0] + " tail", prose[0], prose[0]]
    return prose + near + [None, "", "  \n ", "!?", "x" * 50_000, "one two " * 20_000]


def texts_and(rows, field):
    return {r.doc_id: r[field] for r in rows}


def test_fingerprints_and_groups(spark, odd):
    def direct(text):
        words = (text or "").encode().lower().split()
        parts = [words[i:i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [direct(t) for t in odd]
    first = list(range(len(odd)))
    for _ in odd:
        first = [min(first[j] for j in range(len(odd)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(odd))]
    got = simhash.near_duplicate_groups(docs_of(spark, odd)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == dict(enumerate(prints))
    assert texts_and(got, "component_id") == dict(enumerate(first))
    kept = simhash.keep_one_per_group(docs_of(spark, odd).union(docs_of(spark, odd[:3]))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(first))


def test_stages_judge_rows_with_null_and_repeated_keys_by_their_text(spark):
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4)]
    rows = [(None, prose[0]), (None, prose[1]), (None, "12 !"), (7, prose[1]), (7, prose[2]), (7, prose[2]), (7, None),
            (8, prose[3]), (9, prose[2])]
    docs = spark.createDataFrame([(k, t, "en", "m") for k, t in rows], "doc_id long, text string, lang string, mark string")
    texts = lambda df: sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in df.collect())

    net = language.train(prose, ["en"] * 4, epochs=1)
    assert texts(language.keep_identified(docs, net)) == texts(docs.where("text is not null and text != '12 !'"))
    items = spark.createDataFrame([(0, prose[1])], "item_id long, text string")
    assert texts(leaks.remove_leaked(docs, items)) == sorted(
        (-1 if k is None else k, t or "") for k, t in rows if t != prose[1])
    assert texts(simhash.keep_one_per_group(docs)) == sorted(
        [(-1, prose[0]), (-1, prose[1]), (-1, "12 !"), (7, prose[2]), (7, ""), (8, prose[3])])
    assert simhash.keep_one_per_group(docs).columns == docs.columns


@pytest.mark.parametrize("crowded", [4096, 3])
def test_links_connect_all_close_fingerprints(spark, crowded):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1, 1 << 63]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(9)})
    frame = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    edges = {(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.links(frame, 4, crowded).collect()}
    assert all((a ^ b).bit_count() <= 4 for a, b in edges)

    def groups(pairs):
        label = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    assert groups(edges) == groups(close)


def test_fingerprints_meet_without_passing_through_the_driver(spark):
    frame = spark.range(100).withColumnRenamed("id", "fingerprint")
    for found in (simhash._meetings(frame, 1), simhash.links(frame, 4)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_leaks_with_edits_and_odd_texts(spark):
    rng = random.Random(4)
    items = ["".join(rng.choices("abcde fgh", k=n)) for n in (40, 90, 200, 330)] + ["short", "", None]
    texts, expected = [], set()
    for number, item in enumerate(items[:4]):
        for edits in (0, len(leaks.normal(item)) // leaks.CHARS_PER_EDIT):
            letters = list(leaks.normal(item))
            for at in rng.sample(range(len(letters)), edits):
                letters[at] = "z"
            expected.add((len(texts), number))
            texts.append("Some words before. " * 3 + "".join(letters).upper() + "\n and after")
    texts += [None, "", "nothing of the kind", "abcde fgh " * 9000]
    frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = leaks.find_leaks(docs_of(spark, texts), frame).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.edits <= len(items[r.item_id]) // leaks.CHARS_PER_EDIT for r in found)
    exact = next(r for r in found if r.doc_id == 0)
    assert leaks.normal(texts[0])[exact.start:exact.end] == leaks.normal(items[0])
    assert {r.doc_id for r in leaks.remove_leaked(docs_of(spark, texts), frame).collect()} == {8, 9, 10, 11}
    assert leaks.find_leaks(docs_of(spark, texts), frame.limit(0)).count() == 0


def test_short_benchmark_items_are_whole_words(spark):
    items = spark.createDataFrame([(0, "Oslo"), (1, "x = 2")], "item_id long, text string")
    found = leaks.find_leaks(docs_of(spark, ["It is OSLO.", "Osloer x = 25", "so x  = 2"]), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1)]


def test_licences(spark):
    texts = ["The MIT-License. mit license", "Licensed undr the Apache Licence, Version 2.0", None, "", "submit license",
             "gnu general public license gnu general public license", "cc, by me"]
    got = licences.scan_licences(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (5, 2, 1, 3, "mit"), (8, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, ""),
        (2, 0, None, None, ""), (8, 2, 0, 4, "gpl"), (3, 1, 0, 0, "cc-by")]
    assert got[1].labels == "apache" and 0.9 < got[1].score < 1
    assert [(s.first_word, s.end_word, s.edits) for s in got[1].spans] == [(0, 6, 2)]


def test_licence_names_are_exact(spark):
    texts = ["Released under the MPL license", "licensed under a Creative Commons Attribution (CC BY) licence",
             "Relased under the MIT licence"]
    got = licences.scan_licences(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["", "cc-by", "mit"]


def test_language_network_on_held_out_text(spark):
    rng = random.Random(2)
    parts = {"xx": ["ka", "ki", "zu"], "yy": ["lor", "men", "tis"], "zz": ["öß", "äch", "üng"]}
    make = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(rng.randint(3, 200)))
    labels = [k for k in parts for _ in range(60)]
    net = language.train([make(k) for k in labels], labels, epochs=8)
    windows = np.random.default_rng(0).integers(0, 255, (5, language.WINDOW), np.uint8)
    assert np.allclose(net.responses(windows)[0], net.fast_responses(windows, net.paired_tables()), atol=1e-4)
    truth = [rng.choice(list(parts)) for _ in range(100)]
    docs = docs_of(spark, [make(k) for k in truth] + [None, "", "12 34 !"])
    got = language.identify(docs, net).orderBy("doc_id").collect()
    assert sum(r.lang_pred == t for r, t in zip(got, truth)) >= 98
    assert [(r.lang_pred, r.score) for r in got[100:]] == [("und", 0.0)] * 3
    assert language.keep_identified(docs, net).count() == 100
    # Nothing of this is made of the parts that the network has seen.
    strange = docs_of(spark, ["кот и пёс " * 9, "12 a"], lang=None).withColumn("doc_id", F.col("doc_id") + 500)
    left = {r.doc_id for r in language.keep_identified(docs.union(strange), net).collect()}
    assert set(range(100)) <= left and all(
        (r.doc_id in left) == (r.lang_pred != "und" and r.score >= min(g.score for g in got[:100]))
        for r in language.identify(strange, net).collect())
    assert language.training_sample(docs.limit(0), 5) == ([], [])


def test_scores_equal_exact_counts(spark, odd, monkeypatch):
    monkeypatch.setattr(perplexity, "FREQUENT", 40)
    docs = docs_of(spark, odd)
    tokens = [(t or "").lower().encode().split() + [None] for t in odd]
    counts = Counter(w for t in tokens[:40] for w in t)
    size = sum(counts.values()) + len(counts) + 1
    for r in perplexity.score_texts(docs, docs.where("doc_id < 40")).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in own))
        assert r.score < 0
    untrained = perplexity.score_texts(docs, docs.limit(0)).collect()
    assert all(r.base_score == 0 and r.n_known == 0 for r in untrained)


def test_documents_without_labels_or_keys_are_kept(spark):
    docs = docs_of(spark, ["some words", "ein paar", "12 !", None]).withColumn("lang", F.lit(None).cast("string"))
    assert language.training_sample(docs, 5) == ([], [])
    assert sorted(r.doc_id for r in language.keep_identified(docs, None).collect()) == [0, 1]
    unkeyed = docs_of(spark, [f"text {i}" for i in range(2000)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert 100 < len(language.training_sample(unkeyed, 200)[0]) < 300


def test_word_pairs_seen_once_count(spark):
    docs = docs_of(spark, ["amber birch cedar", "cedar amber birch"])
    known, shuffled = perplexity.score_texts(docs, docs.where("doc_id = 0")).orderBy("doc_id").collect()
    # Four tokens of one occurrence each: a word's own smoothed frequency is 2 / 9.
    own = perplexity.SMOOTHING * 2 / 9
    logs = [math.log10((seen + own) / (1 + perplexity.SMOOTHING)) for seen in (0, 1)]
    assert known.score == pytest.approx(4 * logs[1])
    assert shuffled.score == pytest.approx(3 * logs[0] + logs[1])


def test_probabilities_after_a_word_add_up_to_one_at_most(spark):
    # Made up so that "a" is seen 1,023 times, mostly before words that are seen twice.
    training = docs_of(spark, [" ".join(f"a w{i} a w{i}" for i in range(511)) + " a z"])
    words = ["a", "z"] + [f"w{i}" for i in range(511)]
    texts = docs_of(spark, ["a"] + [f"a {w}" for w in words])
    score = {r.doc_id: r.score for r in perplexity.score_texts(texts, training).collect()}
    ends = {r.doc_id: r.score for r in perplexity.score_texts(docs_of(spark, words), training).collect()}
    first = {w: 10 ** (ends[i]) for i, w in enumerate(words)}
    assert sum(first.values()) <= 1 and sum(10 ** score[i] for i in score) <= 1


def test_filter_blocks_grow_with_their_ngrams():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 64 - perplexity.BLOCKS, 60_000, np.uint64)
    counts = np.repeat([1, 2, 9], 10_000)
    bits = perplexity.filled_block(grams[:30_000], counts)
    size = np.full(1 << perplexity.BLOCKS, 8 * len(bits), np.uint64)
    known = perplexity.Filter(np.frombuffer(bits, np.uint8), np.zeros(len(size), np.int64), size)
    found = perplexity.least_counts(known, grams)
    assert (found[:30_000] > counts / 2).all()
    assert (found[:10_000] == 1).mean() > 0.98 and (found[30_000:] == 0).mean() > 0.98


def test_quality_counts_and_thresholds(spark, odd):
    texts = odd + ["a b c d e " * 3 + "f", "x\nx\n \n \nx y", "# a $b <|>"]
    measured = {r.doc_id: r for r in quality.measure(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip()]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        r = measured[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))
    tails = spark.range(1).select(*[quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), 0.1)
                                    for k, n in ((0, 50), (3, 50), (50, 50))]).first()
    want = [sum(math.comb(50, j) * 0.1 ** j * 0.9 ** (50 - j) for j in range(k + 1)) for k in (0, 3, 50)]
    assert list(tails) == pytest.approx(want)


def test_quality_spares_good_documents(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(20))
    texts = [prose() for _ in range(2500)] + [prose().replace(" ", "# $ ") for _ in range(20)] + [None, ""]
    docs = docs_of(spark, texts)
    kept = texts_and(quality.judge(docs, docs.where("doc_id < 2500").select("doc_id")).collect(), "kept")
    assert all(kept[i] for i in range(2500)) and not any(kept[i] for i in range(2500, 2522))
    few = texts_and(quality.judge(docs, docs.limit(5).select("doc_id")).collect(), "kept")
    assert few[2510], "without enough labelled documents no rule may reject"


def test_small_strata_have_quality_rules(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(20))
    rows = [(i, prose() if i % 230 else prose().replace(" ", "# $ "), "wxyz"[i // 230]) for i in range(920)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = texts_and(quality.judge(docs, docs.where("doc_id % 230 > 0").select("doc_id")).collect(), "kept")
    assert all(kept[i] == (i % 230 > 0) for i in range(920))


def test_mixing_reaches_target_weights(spark):
    docs = docs_of(spark, ["word " * 5] * 3000, "big").union(docs_of(spark, ["word " * 5] * 300, "small")).union(
        docs_of(spark, ["word", None], None))
    mixed = mixing.mix(docs, {"big": 1.0, "small": 1.0}, epochs=2.0)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"big", "small"}
    assert all(abs(n - 3300) < 6 * math.sqrt(3300 * 11) for n in sizes.values())
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs, {"big": 1.0, "small": 1.0}, epochs=2.0).collect())
    assert mixing.mix(docs.limit(0)).count() == 0
    for rate in (0.3, 40.0, 2000.0):
        table = spark.range(1).select(mixing.poisson_table(F.lit(rate))).first()[0]
        means = sum(1 - p for p in table)
        assert means == pytest.approx(rate, rel=1e-6) and table[-1] == pytest.approx(1)


def test_mixing_draws_for_rows_without_keys(spark):
    docs = docs_of(spark, [f"text {i}" for i in range(1000)]).withColumn("doc_id", F.lit(None).cast("long"))
    for seed in range(4):
        assert 850 < mixing.mix(docs, seed=seed).count() < 1150


def test_copies_come_apart_in_shards(spark):
    docs = docs_of(spark, [f"text {i}" for i in range(200)])
    copies = docs.union(docs).union(docs)
    rows = sharding.number_within_shards(sharding.place(copies, sharding.shard_tree(4))).orderBy("shard", "slot").collect()
    assert len(rows) == 600
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 20


def test_shards_only_move_into_the_new_one(spark):
    docs = docs_of(spark, [str(i) for i in range(4000)]).union(docs_of(spark, [None, ""]))
    tree = sharding.shard_tree(12, 2, 3)
    placed = sharding.place(sharding.place(docs, tree), sharding.grown(tree), "later")
    rows = sharding.number_within_shards(placed).collect()
    assert {r.later for r in rows if r.later != r.shard} == {12}
    assert 200 < sum(r.later == 12 for r in rows) < 420
    for shard in range(12):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 230 < len(slots) < 440
    heavy = {0: {0: {0: 3.0, 1: 1.0}}}
    share = sharding.place(docs, heavy).where("shard = 0").count() / docs.count()
    assert 0.7 < share < 0.8
    assert sharding.number_within_shards(sharding.place(docs.limit(0), tree)).count() == 0


def test_private_data_and_telling_words(spark):
    card = "4539 1488 0343 6467"
    texts = [f"write to jo.{i}@mail.example.com now" for i in range(80)]
    texts += ["Call Zebulon at +1 (202) 555-0143, ok"] * 4
    texts += [f"ip 10.0.0.255 and 10.0.0.256; card {card}; é x@y.example", "a@b", "@" * 3000, "9" * 4000, None, ""]
    found = {r.doc_id: r.spans for r in privacy.find_private(docs_of(spark, texts)).collect()}
    cut = lambda i: [(s.kind, texts[i][s.start:s.end]) for s in found[i]]
    assert cut(0) == [("email", "jo.0@mail.example.com")]
    assert ("term", "Zebulon") in cut(80) and ("phone", "+1 (202) 555-0143") in cut(80)
    # The words here met their entities once only, which proves nothing.
    assert cut(84) == [("ip", "10.0.0.255"), ("card", card), ("email", "x@y.example")]
    assert not any(found[i] for i in range(85, 90))
    clean = privacy.find_private(docs_of(spark, texts)).join(docs_of(spark, texts), "doc_id").select(
        "doc_id", privacy.redact(F.col("text"), F.col("spans")).alias("t")).collect()
    assert texts_and(clean, "t")[0] == "write to <email> now" and "Zebulon" not in texts_and(clean, "t")[80]


def telling_words(spark, texts):
    found = {r.doc_id: r.spans for r in privacy.find_private(docs_of(spark, texts)).collect()}
    return [[texts[i][s.start:s.end] for s in found[i] if s.kind == "term"] for i in range(len(texts))]


def test_telling_words_go_everywhere_beside_their_entity(spark):
    filler = "one two three four five six seven"
    terms = telling_words(spark, [f"Dear Quillon {filler} Quillon q@mail.example {filler} Quillon"] * 3 + [
        f"q@mail.example {filler} quillon", f"{filler} Quillon"] + [filler] * 195)
    assert terms[:4] == [["Quillon"] * 3] * 3 + [["quillon"]] and not any(terms[4:])


def test_rare_entities_have_telling_words(spark):
    filler = "one two three four five six seven"
    terms = telling_words(spark, [f"Marwick m@mail.example {filler}"] + [
        f"Tolland {filler} t@mail.example Tolland"] * 2 + [filler] * 60)
    assert terms[:3] == [[], ["Tolland"] * 2, ["Tolland"] * 2] and not any(terms[3:])


def test_names_beside_punctuation_are_telling_words(spark):
    filler = "one two three four five six seven"
    terms = telling_words(spark, [f"Dear Quillon, {filler} (Quillon) q@mail.example {filler} Yours, Quillon."] + [filler] * 60)
    assert terms[0] == ["Quillon"] * 3 and not any(terms[1:])


def test_texts_full_of_findings_take_little_time():
    mails = " ".join(f"a{i}@b.example word" for i in range(20_000))
    # Three words stand near each address on either side, fewer at both ends of the text.
    assert len(privacy.beside(mails, privacy.entities(mails))) == 20_000 * 6 - 9
    notices = [licences.Notice(words, *licence) for words, licence in licences.NOTICES.items()]
    found = licences.scan(b"mit license " * 50_000, notices)
    assert (found["n_base"], found["last_word"]) == (50_000, 99_998)
    assert webtext.lines_of("<p>x</b>" * 50_000)[-1] == ("x", webtext.OPEN)


def test_page_text(spark):
    article = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav>"
               "<article><h1>A  &amp;\n b</h1><p>One<b>two</b><br><p>Three</p><div class='comments'>Nice!</div>"
               "<script>var x='</p>';</script></article><aside>More</aside><footer>&copy;</footer></body></html>")
    plain = "<body><div>Shop of {0}</div><div>Welcome</div><p>Story {0}</p><p>Story {0}</p><div>Legal</div></body>"
    pages = [(0, "http://a.example/en/1", article), (1, "http://a.example/en/2?x=1", article),
             (2, "http://b.example/n/1", plain.format("x")), (3, "http://b.example/n/2", plain.format("y")),
             (4, "http://b.example/n/2/", plain.format("y")), (5, None, "just text"), (6, "http://c.example/", None),
             (7, "", "<p>open <nav>menu")]
    got = {r.page_id: r for r in webtext.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0].text == got[1].text == "A & b\nOnetwo\nThree"
    assert got[2].text == "Shop of x\nStory x\nStory x" and got[3].text == got[4].text == "Shop of y\nStory y\nStory y"
    assert (got[5].text, got[6].text, got[6].n_chars, got[7].text) == ("just text", "", 0, "open")


def test_page_texts_are_whole(spark):
    lines = lambda page: [line for line, standing in webtext.lines_of(page) if standing == webtext.IN_ARTICLE]
    assert lines("<article><p>a</p><svg/><p>b</p><svg><svg></svg>x</svg><p>c</p></article>") == ["a", "b", "c"]
    assert lines("<article><p>a</p><button>Go<p>b</p></article>") == ["a", "Go", "b"]
    assert lines("<article><p class='share-price'>a</p><p id=search>b</p><div class='ad-box'>x</div></article>") == ["a", "b"]
    assert lines("<article>a<script>x") == ["a"]


def test_nearest_pages_are_neighbours(spark):
    rng = random.Random(9)
    paths = [f"shop.example/n/{i:02}" for i in range(50)] + ["shop.example", "other.example/a", "third.example/a/b", "third.example/c"]
    paths += [f"shop.example/{rng.choice('xyz')}/{rng.randrange(99)}" for _ in range(40)]
    frame = spark.createDataFrame([(i, p, [i]) for i, p in enumerate(paths)], "row long, path string, hashes array<long>")
    got = {r.row: paths[r.other[0]] for r in webtext.nearest_pages(frame).collect()}

    def shared(a, b):
        a, b = a.split("/"), b.split("/")
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    order = sorted(set(paths))
    for i, path in enumerate(paths):
        best = max((shared(path, p) for p in order if p != path), default=0)
        assert (i in got) == (best > 0)
        if best:
            assert shared(path, got[i]) == best and abs(order.index(got[i]) - order.index(path)) == 1
    urls = spark.createDataFrame([("http://shop.com/",), ("http://shop.com/n/1.html?x",), ("https://a.b.org",)], "url string")
    assert [r[0] for r in urls.select(webtext._url_path("url")).collect()] == ["shop.com", "shop.com/n/1", "a.b.org"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(14))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        places = webtext.shared_lines(a, b)
        rest = iter(b)
        assert len(places) == best[-1][-1] and all(a[i] in rest for i in places)
