"""Each corpus operator against brute force, exact round trips or planted cases; all texts and numbers are made up."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from cartwise.llm import (
    decontaminate, licenses, main_text, packing, pii, quality_rules, simhash, url_filter, vector_dedup, warc)
from cartwise.session import new_run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, number):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(number))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, "a", None) for k, t in enumerate(texts)], DOCS)


def test_simhash_blocks_compare_like_bit_counts():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << 63, 70, dtype=np.uint64)
    right = np.concatenate([left[:40] ^ np.uint64(0b1111), left[40:] ^ np.uint64(0b11111), left])
    expected = np.bitwise_count(left[:, None] ^ right[None, :]) <= 4
    assert (simhash.within(left, right, 4) == expected).all()


def test_near_duplicates_group_copies_and_empty_texts(spark):
    text = words(1, 400)
    docs = documents(spark, [text, text + " end", words(2, 300), None, "", text.upper()])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint(t) for t in (text, text + " end")]
    assert found == {0: 0, 1: 0 if (prints[0] ^ prints[1]).bit_count() <= 4 else 1, 2: 2, 3: 3, 4: 3, 5: 0}
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base[:20] + rng.standard_normal((20, 16)) * 0.05, base[:5]]).astype(np.float32)
    rows = [(k, v.tolist(), k % 30 % 2) for k, v in enumerate(vectors)]
    odd = [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    exact = vectors.astype(float)
    cosine = exact @ exact.T / np.outer(*[np.linalg.norm(exact, axis=1)] * 2)
    for k in range(len(rows)):
        linked = [j for j in range(len(rows)) if j != k and rows[j][2] == rows[k][2] and cosine[k, j] >= 0.98]
        assert found[k].n_links == len(linked)
        assert found[k].component_id <= min([k, *linked])
    assert all(found[k].kept and found[k].n_links == 0 for k in range(90, 94))


def test_packing_places_every_token_once(spark):
    docs = documents(spark, [words(k, n) for k, n in enumerate([3, 900, 40, 40, 200, 1500])] + [None, "a  b\t<|endoftext|>"])
    rows = packing.pack_texts(docs, 256).orderBy("sequence_id", "offset").collect()
    pieces = {(r.doc_id, r.piece): r for r in packing.token_pieces(docs, 256).collect()}
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        assert zlib.crc32(pieces.pop((r.doc_id, r.piece)).ids) == r.ids_crc32
    assert not pieces and max(filled.values()) <= 256
    assert len(filled) <= sum(filled.values()) / 256 * 1.1 + 1


def test_personal_data_is_found_and_redacted(spark):
    # Invented addresses, numbers and keys.
    keys = [hashlib.md5(str(k).encode()).hexdigest() for k in range(4)]
    texts = [f"é passkey={key} x" for key in keys] + [
        "é passkey=Winter-2031! x", "to a.b@mail.example.com, 10.0.0.255 and 10.0.0.256", "4539 1488 0343 6467 or +1 (212) 555-0100",
        None, ""]
    docs = documents(spark, texts)
    clean = [r.text for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert clean == ["é passkey=[SECRET] x"] * 4 + [
        "é passkey=[SECRET]! x", "to [EMAIL], [IP] and 10.0.0.256", "[CARD] or [PHONE]", None, ""]


def test_licenses_need_most_of_a_notice(spark):
    notice = licenses.NOTICES[2][1]
    docs = documents(spark, [words(1, 50) + " " + notice.lower() + " " + words(2, 30), " ".join(notice.split()[:20]), None,
                             "x Released under the MIT License. y"])
    found = {(r.doc_id, r.notice) for r in licenses.license_notices(docs).collect()}
    assert found == {(0, 2), (3, 0)}


def test_licenses_of_any_length_and_version(spark):
    # Invented lines around the usual wording of each licence.
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free " \
          "Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = [
        ("© 2031 Example Shop. All rights reserved.", {"LicenseRef-All-Rights-Reserved"}),
        ("All rights reserved", {"LicenseRef-All-Rights-Reserved"}), ("All rights are reserved", set()),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This program is free software; " + gnu.format("", 2), {"GPL", "GPL-2.0"}),
        ("This program is free software: " + gnu.format("", 3), {"GPL"}),
        ("This library is free software; " + gnu.format("Lesser ", "2.1"), {"LGPL"}),
        ("This program is free software: " + gnu.format("Affero ", 3), {"AGPL"}),
        ("Licensed under the ISC license", {"ISC"}), ("Released under CC0 1.0.", {"CC0-1.0"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
    ]
    found = {k: set() for k in range(len(cases))}
    for row in licenses.license_notices(documents(spark, [text for text, _ in cases])).collect():
        found[row.doc_id].add(row.license)
    assert list(found.values()) == [expected for _, expected in cases]
    own = licenses.license_notices(documents(spark, ["a b house rules c", "house", None]), [("own", "House rules!"), ("none", "--")])
    assert [(r.doc_id, r.notice, r.containment) for r in own.collect()] == [(0, 0, 1.0)]


def test_archives_return_what_was_written(spark):
    long = "é" + words(3, 20000) + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(1, "http://a.example/1", long), (2, "http://a.example/2", long), (3, None, None), (4, "x", "short"), (5, "y", "short")]
    path = new_run_dir(spark, "test-warc")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    read = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert {k: r.type for k, r in read.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert read[1].payload is None and read[1].refers_to == read[2].record_id
    assert [bytes(read[k].payload).decode() for k in (2, 3, 4)] == [long, "", "short"]


def test_pages_that_repeat_another_are_described_by_it(spark, tmp_path):
    copies, single = "é" + words(4, 400), words(5, 400)
    html = {k: copies for k in range(600)} | {600: single, 601: None, 602: "short", 603: "short"}
    spark.createDataFrame(list(html.items()), "page_id long, html string").selectExpr(
        "page_id", "concat('http://a.example/', page_id) as url", "html").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    expected = {}
    for k, text in html.items():
        payload = (text or "").encode()
        repeats = k < 599
        expected[k] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if repeats else "response", 599 if repeats else None)
    assert found == expected


def test_url_rules_prefer_the_longest(spark):
    urls = ["http://A.example.org/es/1?q", "https://example.org/en/12", "http://b.org", "http://b.org/", "http://x.com/de/1",
            "http://www.casino.net/", None, "no address"]
    table = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id int, url string")
    found = [(r["rule"], r.verdict) for r in url_filter.judge(table, url_filter.SITE_RULES + url_filter.WORD_RULES)
             .orderBy("page_id").collect()]
    assert found == [("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "allow"), ("org/", "allow"),
                     ("com/de/", "block"), (None, "block"), (None, "allow"), (None, "allow")]


@pytest.mark.parametrize("line,fits,others", [
    ("||shop.example^", ["http://shop.example", "http://a.Shop.example/x", "http://shop.example:80/"],
     ["http://myshop.example/", "http://shop.example.org/", "http://a.org/shop.example/"]),
    ("/login^", ["http://a.org/login", "http://a.org/x/LOGIN/y"], ["http://a.org/logins", "http://login.org/"]),
    ("banner*/top|", ["http://a.org/banners/x/top"], ["http://a.org/banner/top/x"]),
    ("|https://ads.", ["http://ads.a.org/"], ["http://my.ads.org/"]),
    ("/pop(up|under)[0-9]+/", ["http://a.org/popup12"], ["http://a.org/popup"]),
    ("/print/*$document", ["http://a.org/print/1"], ["http://a.org/print"]),
])
def test_filter_list_syntax(spark, line, fits, others):
    table = spark.createDataFrame([(u,) for u in fits + others], "url string")
    found = {r.url: r.verdict for r in url_filter.judge(table, url_filter.filter_rules([line])).collect()}
    assert found == dict.fromkeys(fits, "block") | dict.fromkeys(others, "allow")


def test_filters_that_are_not_about_pages_are_left_out():
    assert url_filter.filter_rules(["", "! note", "[Adblock Plus 2.0]", "a.org##.ad", "||a.org^$script", "*", "||"]) == []


def test_thousands_of_filters_judge_like_running_all(spark):
    # Invented filters and addresses over a few words, so that many of them fit.
    rng = random.Random(12)
    names = [f"{a}{b}" for a in ("ad", "shop", "news", "x", "top") for b in ("", "s", "1", "er", "-in", "22")]

    def name():
        return rng.choice(names)

    forms = ["||{}.{}^", "/{}/{}^", "{}*{}|", "@@||{}.{}^", "-{}.{}", "|http://{}.{}", "@@/{}/*/{}/*", "/{}.?{}[0-9]/"]
    rules = url_filter.filter_rules(rng.choice(forms).format(name(), name()) for _ in range(10000))
    urls = sorted({f"http://{name()}.{name()}/{name()}/{name()}{rng.choice(['', '/', '.' + name()])}" for _ in range(400)})
    compiled = [(re.compile(rule.pattern), rule) for rule in set(rules)]
    expected = {}
    for url in urls:
        fitting = [rule for pattern, rule in compiled if pattern.search(url.removeprefix("http://"))]
        expected[url] = max(fitting, key=lambda rule: rule.rank).verdict if fitting else "allow"
    found = {r.url: r.verdict for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert found == expected and set(expected.values()) == {"allow", "block"}
    assert url_filter.judge(spark.createDataFrame([("http://a.org/",)], "url string"), []).first().verdict == "allow"


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav><div class='ad'>Buy</div>"
            "<article><h1>Head &amp; line</h1><p>One<br>two <b>bold</b></p><script>var a='</p>'</script><p>x</p>"
            "<section class=comments><p>nice</p></section></article><footer>f</footer></body>")
    table = spark.createDataFrame([(1, page), (2, None), (3, "<p>" + words(5, 60) + "<p>" + words(6, 50))], "page_id int, html string")
    found = [r.text for r in main_text.main_text(table).orderBy("page_id").collect()]
    assert found == ["Head & line\nOne two bold\nx", "", words(5, 60) + "\n" + words(6, 50)]


def test_benchmark_passages_are_found_even_when_changed(spark):
    items = [words(100 + k, 40) for k in range(5)]
    changed = items[1].split()
    changed[5], changed[20] = "other", "thing"
    texts = [words(k, 300) for k in range(30)]
    texts[3] += " " + items[0] + " " + words(50, 80)
    texts[7] = words(51, 33) + " " + " ".join(changed) + " " + texts[7]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(documents(spark, texts + [None, ""]), benchmark).collect()}
    assert found == {(3, 0), (7, 1)}


def test_passages_are_multiplied_like_a_dense_matrix():
    rng = np.random.default_rng(1)
    # Few buckets, so that passages repeat words; bucket 0 weighs nothing, and the last passage holds nothing else.
    passages = [rng.integers(0, 9, size).astype(np.uint16) for size in (48, 48, 5, 1, 30)] + [np.zeros(3, np.uint16)]
    weights = np.r_[0, rng.random(decontaminate.BUCKETS - 1)]
    basis = rng.standard_normal((decontaminate.BUCKETS, 4), np.float32)
    matrix = np.stack([np.bincount(words, minlength=9) * weights[:9] for words in passages])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    total = np.zeros_like(basis)
    decontaminate._add_back(total, np.concatenate(passages), np.array([len(words) for words in passages]), weights, basis)
    np.testing.assert_allclose(total[:9], matrix.T @ (matrix @ basis[:9]), atol=1e-5)
    assert not total[9:].any()


def test_rewritten_passages_are_found_by_meaning_alone(spark):
    rng = random.Random(11)
    items = [words(200 + k, 40) for k in range(8)]
    common = words(60, 400).split()
    texts = []
    for item in items:
        rewritten = item.split()
        for at in rng.sample(range(30), 20):  # half of the words, none of the answer at the end
            rewritten[at] = rng.choice(common)
        texts.append(" ".join(rng.choices(common, k=70) + rewritten + rng.choices(common, k=40)))
    texts += [" ".join(rng.choices(common, k=150)) for _ in range(40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()} == {(k, k) for k in range(8)}
    assert decontaminate.find_passages(docs, benchmark, min_cosine=1).count() == 0


def test_the_latent_space_knows_words_of_every_document(spark):
    pairs = [(f"left{k}", f"right{k}") for k in range(30)]  # words made up for the test; each pair has one document
    texts = ["some plain filler"] * 6000 + [" ".join(pair) for pair in pairs]
    benchmark = spark.createDataFrame([(1, "some plain filler")], "item_id long, text string")
    docs = decontaminate.coded(documents(spark, texts).select("doc_id", "text"), "doc_id")
    space = decontaminate.fit_space(docs, decontaminate.coded(benchmark, "item_id"))
    left, right = (decontaminate.unit(space.coordinates[[decontaminate.BUCKET[pair[side]] for pair in pairs]]) for side in (0, 1))
    cosines = left @ right.T
    assert np.diag(cosines).min() > 0.9
    assert (cosines - np.eye(30)).max() < 0.5


def test_texts_without_blanks_are_read_by_character():
    assert len(decontaminate.buckets_of("これは 一つ | ... の試験, ok!")) == 9


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article><p>Long text here</p>{}</article></div>",
    "<article class='post comments-open'><p>Long text here</p>{}</article>",
    "<div class='widget'><article><p>Long text here</p>{}</article></div>",
    "<form id=page><main><p>Long text here</p>{}</main></form>",
    "<article><p>Long text here</p>{}</article><div class=related><article>Teaser</article></div>",
])
def test_an_article_is_judged_by_its_own_marks(page):
    comments = "<div class='comments-area'><article class='comment-body'>nice</article></div>"
    blocks = main_text.text_blocks(page.format(comments) + "<div class='site-footer'>f</div>")
    assert [block["text"] for block in blocks if block["region"] == main_text.ARTICLE] == ["Long text here"]
    assert {block["region"] for block in blocks} == {main_text.ARTICLE, main_text.CLUTTER}


def test_no_changed_passage_is_lost():
    def shared(passage, text):
        """The number of words in the longest common subsequence."""
        row = [0] * (len(text) + 1)
        for word in passage:
            last, row = row, [0]
            for k, other in enumerate(text):
                row.append(last[k] + 1 if word == other else max(last[k + 1], row[k]))
        return row[-1]

    rng = random.Random(7)
    # Each word has a hash bucket of its own.
    vocabulary = list({decontaminate.BUCKET[word]: word for word in words(8, 3000).split()}.values())
    code = decontaminate.buckets_of
    passages = [rng.choices(vocabulary, k=rng.randint(12, 60)) for _ in range(40)]
    texts, planted = [], []
    for k in range(400):
        passage = passages[k % 40]
        copy, end = list(passage), len(passage) - max(1, round(len(passage) * 0.25))
        for at in rng.sample(range(end), int(len(passage) * rng.choice([0.2, 0.3, 0.4]))):
            copy[at] = rng.choice(vocabulary)
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 90)) + copy + rng.choices(vocabulary, k=50)))
        planted.append(shared(passage, copy) >= 0.6 * len(passage))
    # Coordinates that say nothing about the words: the result must not depend on them.
    coordinates = np.random.default_rng(3).standard_normal((decontaminate.BUCKETS, 4)).astype(np.float32)
    space = decontaminate.Space(coordinates, np.ones(decontaminate.BUCKETS))
    groups = decontaminate.passage_groups([(k, code(" ".join(p))) for k, p in enumerate(passages)], space)
    found = {(text, item): share for text, item, share, _ in decontaminate.search([code(t) for t in texts], space, groups)}
    assert all(planted) and set(found) == {(k, k % 40) for k in range(400)}
    for (text, item), share in found.items():
        assert share <= shared(passages[item], texts[text].split()) / len(passages[item]) + 1e-9


def test_quality_rules_hold_on_unseen_documents(spark):
    good = [words(k, 80).capitalize() + "." for k in range(120)]
    texts = [re.sub(" ", "!! ", t.upper()) if k % 3 == 0 else t for k, t in enumerate(good)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(100)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_rules.score_quality(docs, labels).collect()}
    assert all((found[k] >= 0.3) == (k % 3 > 0) for k in found)
    unlabelled = quality_rules.score_quality(docs, labels.limit(0))
    assert [r.score for r in unlabelled.select("score").distinct().collect()] == [pytest.approx(0.5)]
