"""Text operators against plain Python over small, partly odd texts.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import byte_bpe, fingerprints, jaccard_join, jobs, language_id, packing, ppm, pseudonyms
from tabwright.llm import quality_classifier, quality_rules, wrappers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"word{i % 97}x{i % 31}" for i in range(4000))
TEXTS = [
    None, "", " \t\n", "One", "one two three", "The cat sat on the mat and then it sat on the mat again today.",
    "The cat sat on the mat and then it sat on the mat again today.", LONG, LONG + " tail end", "é ü\x0bñ  x\ty\n\nz",
    "same line here\nsame line here\nother ### $$$ %%%", "don't  stop now\r\n it's 2024!!", "日本語 テキスト 123", LONG[:9000],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "src", t) for i, t in enumerate(TEXTS)] + [(3, "One", "src", "One"), (None, "no key at all", "s", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, ids string")


def words(text):
    return WORD.findall(text or "")


def test_statistics_match_a_plain_count(docs):
    for row in quality_rules.text_statistics(docs).collect():
        own, lines, seen = words(row["text"]), (row["text"] or "").split("\n"), set()
        runs = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        covered = {j for i in range(len(own) - 4) if runs[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
        repeated = sum(1 for line in lines if words(line) and (line in seen or seen.add(line)))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in row["text"] or ""), repeated, len(covered))


def test_rules_learn_a_threshold():
    x = np.column_stack([np.arange(300) / 300, np.tile([0.0, 1.0], 150)])
    rules = quality_rules.learn_rules(x, x[:, 0] > 0.7, ["a", "b"])
    assert rules and rules[0].tests[0][:2] == ("a", True) and abs(rules[0].tests[0][2] - 0.7) < 0.02
    assert quality_rules.learn_rules(x[:0], np.zeros(0, bool), ["a", "b"]) == []


def test_similarity_join_matches_all_pairs(docs, spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    more = []
    for i in range(40):
        text = list(base)
        for at in rng.integers(0, 60, rng.integers(0, 4)):
            text[at] = f"new{rng.integers(9)}"
        more.append((100 + i, " ".join(text)))
    rows = docs.select("doc_id", "text").where("doc_id is not null").unionByName(spark.createDataFrame(more, "doc_id bigint, text string"))
    sets = {}
    for row in rows.collect():
        own = words((row["text"] or "").translate(LOWER))
        sets[row["doc_id"]] = {tuple(own[i:i + 4]) for i in range(len(own) - 3)} or ({tuple(own)} if own else set())
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    for row in jaccard_join.near_duplicate_groups(rows, words=4, threshold="0.85").collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])


@pytest.mark.parametrize("few", [0, 32, 1000])
def test_links_among_near_copies(monkeypatch, few):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 40, 100)
    # Copies of one set with some members changed, half of them too many for a link, and sets of few members.
    sets = [np.unique(np.where(rng.random(100) < share, rng.integers(0, 1 << 40, 100), base)) for share in [0.03, 0.12] * 90]
    sets += [np.unique(base[:n]) for n in (1, 1, 2, 80)]
    probes, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *more, **named: probes.append(np.size(v)) or search(a, v, *more, **named))
    links = jaccard_join.t_occurrence(sets, Fraction("0.85"))
    assert few == 1000 or sum(probes) < len(sets) * 100 * 10  # not all sets are looked up in each other's lists
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if want[i] != want[j] and both >= Fraction("0.85") * (len(a) + len(b) - both):
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert [links.root(i) for i in range(len(sets))] == want
    assert 2 < len(set(want)) < len(sets) - 50


def test_fingerprints(docs):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null").distinct()
    got = {r["doc_id"]: r for r in fingerprints.with_next(rows, "doc_id", "text", "next", 3).withColumn(
        "edited", fingerprints.edited_tail(F.col("text"), F.col("next"))).withColumn(
        "same", fingerprints.resemblance(fingerprints.sketch(F.col("text")), fingerprints.sketch(F.col("text")))).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i - 1) % len(TEXTS)] or ""
        assert got[i]["edited"] == text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert got[i]["same"] == 1.0


def test_pseudonyms_keep_formats_and_links(spark):
    text = ("a.b7@mail.example.com 4111111111111111 4111111111111112 10.2.33.4 2020-02-29 +1 (555) 555-0101 version 4.0.1 "
            "a.b7@mail.example.com")
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    out = pseudonyms.pseudonymise(rows, "key", count="n").collect()
    new = out[0]["text"].split(" ")
    assert out[0]["n"] == 6 and out[1]["text"] is None and out[2]["text"] == ""
    assert new[0] == new[-1] != "a.b7@mail.example.com" and new[2] == "4111111111111112" and "version 4.0.1" in out[0]["text"]
    assert new[1] != "4111111111111111" and sum(
        sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(new[1]))) % 10 == 0
    moved = spark.range(146_097).select(pseudonyms.permuted_number(F.col("id"), 189, 773, "k").alias("v"))
    assert moved.where("v between 0 and 146096").distinct().count() == 146_097


def test_pseudonyms_of_very_long_addresses_and_letters_before_digits(spark):
    texts = ["a@b" + ".c" * 100_000, "IBAN GB00TEST4111111111111111 stays"]
    first, second = (r["text"] for r in pseudonyms.pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect())
    assert len(first) == len(texts[0]) and first.endswith("@b" + ".c" * 100_000) and second == texts[1]


def test_pseudonyms_depend_on_the_key_alone(spark):
    rows = spark.createDataFrame([("anna.berg@mail.example 10.2.3.4 2020-02-03",)], "text string")
    first, again, other = (pseudonyms.pseudonymise(rows, key).first()["text"] for key in ("one", "one", "two"))
    assert first == again and all(a != b for a, b in zip(first.split(" "), other.split(" "), strict=True))


def test_pseudonym_key_is_secret_and_kept_for_the_session(spark):
    spark.conf.unset("spark.tabwright.pseudonymKey")
    drawn = jobs.pseudonym_key(spark)
    assert len(drawn) == 64 and jobs.pseudonym_key(spark) == drawn
    spark.conf.unset("spark.tabwright.pseudonymKey")
    assert jobs.pseudonym_key(spark) != drawn


def test_byte_bpe_matches_the_library_and_decodes(docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = byte_bpe.encode(docs.select("doc_id", "text", F.col("text").alias("copy")), ranks)
    for row in byte_bpe.decode(ids.withColumn("kept", F.col("ids")), ranks).collect():
        assert row["kept"] == plain.encode_ordinary(row["copy"] or "") and bytes(row["decoded"]) == (row["copy"] or "").encode()


def test_packing_places_every_token_once(docs):
    import tokenizers

    path = jobs.tokenizer_file("word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        rows = packing.pack_texts(docs.select("doc_id", "text").where("doc_id != 3"), file.read(), window=256).collect()
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = [*plain.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        piece = np.array(ids[row["start"]:row["start"] + row["length"]], "<u4")
        assert (row["doc_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(piece.tobytes()))
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 256


def test_best_fit_takes_the_tightest_window():
    lengths = np.array([7, 6, 3, 4, 1])
    window, offset = packing.best_fit(lengths, 10)
    assert window.tolist() == [0, 1, 0, 1, 2] and offset.tolist() == [0, 0, 7, 6, 0]


def test_packing_groups_are_bounded_by_tokens(spark):
    pieces = spark.range(3000).select("id", F.lit(4096).alias("length"))
    packed = packing.pack_windows(pieces, 4096)
    assert packed.select("sequence_id").distinct().count() == 3000
    assert packed.groupBy(F.shiftright("sequence_id", 32)).count().agg(F.max("count")).first()[0] < 1300


def test_text_kinds_come_from_all_texts(spark):
    rare = [(10_000 + i, chr(98 + i) * 9) for i in range(12)]
    docs = spark.createDataFrame([(i, "aaa aaa") for i in range(3000)] + rare, "doc_id bigint, text string")
    centres = ppm.learn_kinds(docs, F.col("doc_id") != 10_011, "text")
    for _, text in rare[:-1]:
        assert np.abs(centres[:, ord(text[0])] - math.sqrt(0.9)).min() < 1e-4
    assert len(centres) == 12 and not centres[:, ord(rare[-1][1][0])].any()


def test_model_scores(docs):
    learn = F.col("doc_id") % 3 != 1
    rows = ppm.score_texts(docs, learn).collect()
    tokens = {i: [*words((t or "").translate(LOWER)), "\n"] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, own in tokens.items() if i % 3 != 1 for w in own) + Counter(["one", "\n"] * (3 % 3 != 1))
    total = sum(counts.values())
    assert len(rows) == docs.count()
    for row in rows:
        if row["doc_id"] is not None:
            want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[row["doc_id"]])
            assert row["train_tokens"] == total and row["base_score"] == pytest.approx(want) and row["score"] < 0
            assert row["n_known"] == sum(counts[w] > 0 for w in tokens[row["doc_id"]])


def test_model_is_a_distribution():
    rng = np.random.default_rng(1)
    stream, bounds = rng.choice(np.frombuffer(b"abc d", np.uint8), 3000), np.array([0, 1000, 3000])
    grams = ppm._grams(stream, bounds, np.array([1, 3]))
    known, counts = np.unique(grams, return_counts=True)
    symbols = (known[5] & ~np.uint64(255)) + np.arange(256, dtype=np.uint64)
    every = np.union1d(known, symbols)
    weights = np.zeros(len(every))
    weights[np.searchsorted(every, known)] = counts
    pairs = np.bincount((grams & np.uint64(0xFFFF)).astype(int), minlength=1 << 16).reshape(256, 256).astype(float)
    assert (10 ** ppm.predict(every, weights, pairs)[np.searchsorted(every, symbols)]).sum() == pytest.approx(1)


def test_page_text(spark):
    page = ("<html><body><nav><a>Menu {0}</a></nav><div class='ad'>Buy {0}</div><article><h1>Title {0}</h1><p>First &amp; "
            "<b>bold</b>\n text {0}<p>Second &lt;{0}&gt;<script>x()</script></article><div id='comments'>Nice {0}</div></body></html>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(9, None, None), (10, "b", ""), (11, "c", "<p>open <b>tag")]
    got = {r["page_id"]: r["text"] for r in wrappers.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst & bold text {i}\nSecond <{i}>" for i in range(5)} | {9: "", 10: "", 11: "open tag"}


def texts_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    return {r["page_id"]: r["text"] for r in wrappers.main_text(pages).collect()}


def test_page_text_of_hosts_built_from_div_elements(spark):
    page = ("<body><div class='post'><header><h1>Title {0}</h1></header><div class='entry'><p>Before {0}</p><ul><li>{1}</li></ul>"
            "<p>After {0}</p></div></div></body>")
    rows = [(i, "http://b.example/x", page.format(i, f"point {i} " * 50)) for i in range(5)]
    assert texts_of(spark, rows) == {i: f"Title {i}\nBefore {i}\n{(f'point {i} ' * 50).strip()}\nAfter {i}" for i in range(5)}


def test_page_text_leaves_out_what_all_pages_of_a_host_share(spark):
    page = ("<body><div class='top'>Our shop</div><div class='post'><h1>Title {0}</h1><p>Text {0}</p><p>Order by phone</p></div>"
            "<div class='x1'>Tell a friend</div></body>")
    rows = [(i, "http://c.example/x", page.format(i)) for i in range(5)]
    alone = [(i, f"http://c{i}.example/x", "<div>Order by phone</div>") for i in range(5, 9)]
    copies = [(i, "http://d.example/x", "<div>One text</div>") for i in range(9, 14)]
    assert texts_of(spark, rows + alone + copies) == (
        {i: f"Title {i}\nText {i}" for i in range(5)} | {i: "Order by phone" for i in range(5, 9)} | {i: "One text" for i in range(9, 14)})


def test_page_text_with_several_layouts_on_one_host(spark):
    blog = "<body><div class='b1'><div class='post'><h2>Entry {0}</h2><p>Written by hand</p></div></div></body>"
    shop = "<body><div class='s1'><div class='item'><p>Lamp {0}</p><p>Ships in a week</p></div></div></body>"
    wiki = "<body><div><h1>Word {0}</h1><p>Anyone can edit</p></div></body>"
    rows = [(i, "http://e.example/x", (blog, shop, wiki)[i % 3].format(i)) for i in range(60)]
    assert texts_of(spark, rows) == {i: f"{('Entry', 'Lamp', 'Word')[i % 3]} {i}" for i in range(60)}


def test_page_text_leaves_out_comments_and_cards_but_not_a_share_price(spark):
    page = ("<body><div class='top-nav'>Home</div><main><article class='story'><h1>Quarter {0}</h1><div class='share-price'>Price {0}</div>"
            "<p>Text {0}</p><div class='k3'>Read with our reader</div></article><article class='comment'>Nice {0}</article>"
            "<article class='related-card'>Other {0}</article></main></body>")
    rows = [(i, "http://f.example/x", page.format(i)) for i in range(6)]
    assert texts_of(spark, rows) == {i: f"Quarter {i}\nPrice {i}\nText {i}" for i in range(6)}


def test_only_aligned_lines_are_template(spark):
    # "Note" is a fixed heading at the end of each page, but also part of one page's own text.
    page = "<body><div class='p'><div><p>Text {0}</p>{1}</div><section><h4>Note</h4><p>Written {0}</p></section></div></body>"
    rows = [(i, "http://g.example/x", page.format(i, "<h4>Note</h4><p>Own</p>" if i == 4 else "<p>More</p>" * (i % 3))) for i in range(7)]
    got = texts_of(spark, rows)
    assert got[4] == "Text 4\nNote\nOwn\nWritten 4" and got[0] == "Text 0\nWritten 0"


def test_tree_matching():
    def tree(html):
        return wrappers.tree_of(*zip(*wrappers.parse(html).outline(), strict=True))

    a, b = tree("<div><p>one</p><p>two</p></div><ul><li>x</ul>"), tree("<div><p>zero</p><p>one</p></div><p>new</p><ul><li>y<li>x</ul>")
    size, pairs = wrappers.match_trees(a, b)
    texts = [outline[2] for outline in wrappers.parse("<div><p>one</p><p>two</p></div><ul><li>x</ul>").outline()]
    assert [texts[i] for i, _ in pairs] == ["one", "x"] and size == 25


def test_pages_nested_very_deeply(spark):
    rows = [(i, "http://h.example/x", "<div>" * 3000 + f"Deep {i}<p>same</p>") for i in range(4)]
    assert texts_of(spark, rows) == {i: f"Deep {i}" for i in range(4)}


def test_language_and_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    stems = {"x": ["the", "ing", "wh", "ea"], "y": ["sch", "ung", "keit", "ö"]}
    rows = []
    for i in range(300):
        lang, bad = "xy"[i % 2], i % 3 == 0
        own = ["".join(rng.choice(stems[lang], 3)) + ("###" if bad else "") for _ in range(40)]
        rows.append((i, " ".join(own), lang, int(not bad)))
    table = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 34", "x", None)], "doc_id int, text string, lang string, quality int")
    train = F.col("doc_id") % 5 != 0
    found = language_id.identify(table, language_id.learn_dictionaries(table, train)).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") for r in found)
    scored = quality_classifier.fit_classifier(table, table.select("doc_id", "quality"), train).score(table).collect()
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in scored if r["quality"] is not None)


def test_language_of_texts_too_short_to_save_a_byte(spark):
    known = {"x": b"the cat and the dog and a bird " * 9, "y": b"der hund und die katze und ein vogel " * 9}
    table = spark.createDataFrame([(0, "a"), (1, "un"), (2, "\u0e01")], "doc_id int, text string")
    found = language_id.identify(table, known, min_margin=0.001).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "x", 1: "y", 2: "und"}


def test_empty_tables(docs):
    none = docs.where("false").select("doc_id", "text")
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    assert jaccard_join.near_duplicate_groups(none).count() == 0
    assert byte_bpe.encode(none, ranks).count() == 0
    assert ppm.score_texts(none, F.lit(True)).count() == 0
    assert fingerprints.with_next(none, "doc_id", "text", "next").count() == 0
