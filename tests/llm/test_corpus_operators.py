"""Corpus operators on small tables that the tests build. All texts are made up."""

import hashlib
import os
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kiln.llm import near_duplicates, rans
from kiln.llm.decontamination import SEEDS, SeedIndex, find_benchmark_passages, find_overlaps
from kiln.llm.exact_copies import find_exact_copies
from kiln.llm.extraction import extract_main_text, main_text
from kiln.llm.licences import NOTICES, find_licences, train_licences
from kiln.llm.mixing import apply_mix, plan_mix
from kiln.llm.near_duplicates import join_near_duplicates
from kiln.llm.repeated_passages import remove_repeated_passages
from kiln.llm.token_files import default_tokenizer_file, read_token_files, write_token_files
from kiln.llm.toxicity import ToxicityModel, tokenize, toxicity_of_documents, toxicity_score, train_toxicity
from kiln.llm.url_rules import judge_urls
from kiln.storage import new_output_dir

RNG = np.random.default_rng(1)
WORDS = ["".join(RNG.choice(list("abcdefghiklmnoprstuvw"), 6)) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict:
    base = prose(200)
    changed = base.split()
    changed[100] = "another"
    return {
        0: base, 1: " ".join(changed), 2: base, 3: None, 4: "", 5: "one word", 6: "one word", 7: prose(80) + " " + base[:300],
        8: "Ünïcode, ÉTÉ! " * 30, 9: prose(5000), 10: "\n\t ", 11: base[:51], 12: "x" * 200,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use inside.
    rows = [(i, t, None if i == 4 else f"s{i % 3}", i, "x", -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, node string, class int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


@pytest.mark.parametrize("run_rows", [1, 1000])
def test_exact_copies(docs, no_docs, texts, run_rows):
    groups = Counter(t or "" for t in texts.values())
    for r in find_exact_copies(docs, salts=4, run_rows=run_rows).collect():
        text = texts[r.doc_id] or ""
        keep = max(i for i, t in texts.items() if (t or "") == text)
        assert (r.keep_id, r.group_size, r.kept) == (keep, groups[text], r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert find_exact_copies(no_docs).count() == 0
    assert [r.kept for r in find_exact_copies(docs.filter("doc_id = 5").unionAll(docs.filter("doc_id = 5"))).collect()].count(True) == 1


def test_near_duplicates(docs, no_docs):
    found = {r.doc_id: r for r in join_near_duplicates(docs).collect()}
    assert {i: r.class_id for i, r in found.items()} == {i: {1: 0, 2: 0, 6: 5}.get(i, i) for i in found}
    assert len(found) == docs.count() and found[1].n_links == 1 and found[2].n_copies == 2
    assert join_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_node, batch_rows", [(4096, 3), (2, 10_000)])
def test_near_duplicates_at_batch_borders_and_crowded_nodes(spark, monkeypatch, max_node, batch_rows):
    monkeypatch.setattr(near_duplicates, "MAX_NODE", max_node)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = [(10 * g + i, f"{text} end{i}") for g, text in enumerate(prose(100) for _ in range(6)) for i in range(5)]
        found = join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {(r.doc_id, r.class_id, r.n_links) for r in found} == {(i, i // 10 * 10, 4) for i, _ in rows}


def test_near_duplicates_in_a_large_family(spark):
    # Made-up pages of one template, about 0.7 alike, with some that are closer to one other page.
    template, pages = prose(280).split(), []
    for _ in range(300):
        pages.append(template[:240] + prose(40).split())
    for i in range(0, 60, 2):
        pages[i + 1] = pages[i][:-27] + prose(27).split()
    for i in range(60, 66):
        pages[i] = pages[60][:-1] + [f"page{i}"]
    sets = [{tuple(p[j : j + 5]) for j in range(len(p) - 4)} for p in pages]
    close = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    found = join_near_duplicates(spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: min([i, *c]) for i, c in enumerate(close)}
    assert {r.doc_id: r.n_links for r in found} == {i: len(c) for i, c in enumerate(close)}


def test_repeated_passages(docs, no_docs, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        body = (t or "").encode()
        gone = bytearray(len(body))
        own = [body[j : j + 50] for j in range(len(body) - 49)]
        for j, window in enumerate(own):
            if window in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(own)
        expected[i] = (len(body), sum(gone), bytes(b for b, g in zip(body, gone) if not g))
    found = remove_repeated_passages(docs, piece_bytes=1500).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected
    assert remove_repeated_passages(no_docs).count() == 0


def test_benchmark_passages(spark, docs, no_docs):
    item = prose(30)
    words = item.split()
    words[4], words[17] = "swapped", "twice"
    leaks = [(0, f"{prose(50)} {item.upper()}, {prose(9)}"), (1, prose(40) + "\n" + " ".join(words)), (2, prose(90)), (3, None), (4, "tiny item here")]
    benchmark = spark.createDataFrame([(7, item), (8, "tiny, item here"), (9, None), (10, "")], "item_id int, text string")
    leaked = spark.createDataFrame(leaks, "doc_id long, text string")
    for block_words in (2_000_000, 20):
        found = {(r.doc_id, r.item_id): (r.position, r.n_words, r.n_equal) for r in find_benchmark_passages(leaked, benchmark, block_words=block_words).collect()}
        assert found == {(0, 7): (50, 30, 30), (1, 7): (40, 30, 28), (4, 8): (0, 3, 3)}
    assert find_benchmark_passages(no_docs, benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("n_words, n_replaced", [(13, 2), (15, 3), (20, 4), (25, 5)])
def test_every_allowed_replacement_leaves_a_seed(n_words, n_replaced):
    replaced = (1 << np.array(list(combinations(range(n_words), n_replaced)))).sum(axis=1)
    hit = np.zeros(len(replaced), bool)
    for seed in SEEDS:
        for start in range(n_words - seed[-1]):
            hit |= replaced & sum(1 << (start + i) for i in seed) == 0
    assert hit.all()


@pytest.mark.parametrize("min_words, similarity, sizes", [(13, 0.8, range(1, 16)), (8, 0.7, range(6, 11))])
def test_passages_with_replaced_words(min_words, similarity, sizes):
    for n in sizes:
        words = WORDS[:n]
        most = next(k for k in range(n, -1, -1) if n - k >= similarity * n - 1e-9)
        changed = [["other" if i in out else w for i, w in enumerate(words)] for out in combinations(range(n), most)]
        index = SeedIndex.build(pa.array([" ".join(words)]), min_words, similarity)
        texts = pa.array([" ".join(["before", *c, "after"]) for c in changed])
        found = {text: (words, equal) for text, _, _, words, equal in find_overlaps(index, texts, min_words, similarity)}
        assert len(found) == len(changed) and all(equal <= n - most for _, equal in found.values())


def test_mixing(spark, docs, no_docs):
    plan = plan_mix(docs).collect()
    size = sum(r.size for r in plan)
    assert sum(r.taken for r in plan) == pytest.approx(1.5 * size, abs=4)
    assert all(0 <= r.taken <= 2 * r.size for r in plan)
    assert sorted(plan) == sorted(plan_mix(docs.repartition(5)).collect())
    mixed = apply_mix(docs, plan_mix(docs))
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in plan)
    assert plan_mix(no_docs).count() == 0


def test_token_files(spark, docs, no_docs, texts):
    path = new_output_dir(spark, "test-tokens")
    write_token_files(docs, path, default_tokenizer_file())
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(default_tokenizer_file()), 0
    for i, t in sorted(texts.items()):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert found[i] == (start, ids)
        start += len(ids)
    empty = new_output_dir(spark, "test-tokens")
    write_token_files(no_docs, empty, default_tokenizer_file())
    assert read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("n", [1, 63, 5000, 200_001])
def test_entropy_coder_round_trip(n):
    symbols = np.minimum(np.random.default_rng(n).geometric(0.02, n), 900) - 1
    present, place = np.unique(symbols, return_inverse=True)
    frequencies = rans.scale_counts(np.bincount(place))
    states, words = rans.encode(place, frequencies)
    slots = np.repeat(np.arange(len(present)), frequencies)
    assert (present[rans.decode(n, states, words, frequencies, slots)] == symbols).all()


def test_toxicity_on_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in toxicity_of_documents(spark, base).collect() if r.held_out and r.doc_id in labels]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in rows)
    caught = sum(r.predicted for r in rows if labels[r.doc_id])
    wrong = sum(r.predicted for r in rows if not labels[r.doc_id])
    assert caught > 0.6 * sum(labels[r.doc_id] for r in rows) and wrong < 0.02 * len(rows)


def test_toxicity_without_labels(spark, docs):
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < 0.5 for r in docs.select(toxicity_score(model, docs.text)).collect())


def test_toxicity_learns_from_every_labelled_document(spark):
    # Each made-up document repeats a word of its own, whose weights change only if the document is trained on.
    docs = spark.createDataFrame([(i, f"{WORDS[i]} " * 3) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    weights = train_toxicity(docs, labels, max_rows=60).weights["embed"]
    start = ToxicityModel().weights["embed"]
    bucket = tokenize(pa.array(WORDS[:400]), len(start)).words[1::4]
    learned = (weights[bucket] != start[bucket]).any(axis=1)
    kept_out = np.array([any(zlib.crc32(key.encode()) % 5 == 0 for key in (str(i), f"fold {i}")) for i in range(400)])
    assert learned[~kept_out].mean() > 0.97 and learned[kept_out].mean() < 0.1


def test_licences(spark, no_docs):
    rows = [(0, f"{prose(9)}\nReleased under the MIT License.\n{prose(30)}"), (1, prose(60)), (2, None), (3, ""), (4, "All rights reserved.")]
    rows += [(i, prose(40)) for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_licences(docs)
    assert {(r.doc_id, r.paragraph, r.family) for r in find_licences(docs, model).collect()} == {(0, 1, "MIT"), (4, 0, "all rights reserved")}
    assert find_licences(no_docs, train_licences(no_docs)).count() == 0


def test_licences_without_a_known_notice(spark):
    notices = [
        "Distributed under the Boost Software License, Version 1.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ]
    # Made-up sentences that use words of notices in other ways.
    others = ["They were distributed under the bridge.", "The following software has a new version.", "This is the work of a free author.", "This."]
    rows = list(enumerate(notices + others + [prose(40) for _ in range(60)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_licences(docs, families=[f for f in NOTICES if f != "MPL"])
    assert {(r.doc_id, r.family) for r in find_licences(docs, model).collect()} == {(i, "unknown") for i in range(4)}


def test_url_verdicts(spark):
    urls = ["http://A.net/x?q", "https://www.example.net/en/1", "http://example.com/de/", "http://b.org/fr/2#t", "http://b.net", None, "no url", "http://cheap-pills.shop.com/en/7"]
    rows = list(enumerate(urls + [f"http://site{i}.example.com/en/{i}" for i in range(40)]))
    found = {r.page_id: r[1:] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert found[0] == ("a.net", "/x", "net/", "block")
    assert found[1] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][2:] == ("example.com/de/", "block") and found[3][2:] == ("org/fr/", "allow")
    assert found[4] == ("b.net", "", None, "allow") and found[5] == found[6] == ("", "", None, "allow")
    assert found[7][2:] == (None, "block") and found[20][3] == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_rare_unwanted_hosts_in_a_large_table(spark):
    # Made-up hosts: one labelled page, and a word that occurs almost only on labelled ones.
    urls = ["http://my-pills.example.org/1", "http://royal-club.example.org/1"] + [f"http://royal-casino.example.org/{i}" for i in range(12)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    others = spark.range(100, 20_000).selectExpr("id AS page_id", "concat('http://site.example.org/', id) AS url")
    assert {r.page_id for r in judge_urls(pages.unionAll(others)).filter("verdict = 'block'").collect()} == set(range(14))


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav>Menu</nav><article><h1>Title</h1><p>One<br>two,<p><b>th</b>ree</article><footer>End</footer>", "Title One two, three"),
    ("<div class='sidebar'>Side</div><div><p>Body text, long enough.</p></div><div id=comments><p>Bad, bad</p></div>", "Body text, long enough."),
    ("<script>var a='<p>no</p>'</script><p>yes</p>", "yes"),
    ("<nav>Menu</nav><div class='layout has-sidebar'><article><p>Body</p></article><div class=sidebar>Side</div></div>", "Body"),
    ("<form id=aspnet><nav>Menu</nav><div><p>Body text, long enough.</p></div></form>", "Body text, long enough."),
    ("<article><h2 id='related-work'>Work</h2><p title='hidden valley'>One</p><h2 id=search>Search</h2><p hidden>Two</p></article>", "Work One Search"),
    ("<article><p>One</p><section id='related-work'>" + "<p>Many, many, words</p>" * 3 + "</section><div class=ad>Buy</div></article>", "One" + " Many, many, words" * 3),
    ("<nav>Only a menu</nav>", ""),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("n", [1, 2, 8, 20, 60])
@pytest.mark.parametrize("page", [
    "<body><article>{article}{around}</article></body>", "<body><article>{article}<div>{around}</div></article></body>",
    "<body><main><div>{article}</div>{around}</main></body>", "<body><div>{article}</div>{around}</body>",
    "<body><div class='page with-comments'><div class=post>{article}</div>{around}</div></body>",
])
@pytest.mark.parametrize("name", ["id=comments", "class='post-comments open'", "class=sidebar", "id=cookie-notice", "class='reader comment'"])
def test_what_surrounds_an_article_goes_however_long_it_is(n, page, name):
    # Made-up article and comments.
    article = [f"Paragraph {i} of the story, with some detail, and a little more to say." for i in range(5)]
    around = "".join(f"<p>Remark {i}, from a reader, who has quite a lot to say about it all, and says it.</p>" for i in range(n))
    source = page.format(article="".join(f"<p>{p}</p>" for p in article), around=f"<div {name}>{around}</div>")
    assert main_text(source) == " ".join(article)


def test_pages_that_are_hard_to_parse():
    assert main_text("<p data-x=it's>One, two</p><p title='a > b'>three</p><p class=\"x>y\" id='z'>four</p>") == "One, two three four"
    assert main_text("<div class=comments><p>Only, comments, here, and nothing else, at all.</p></div>") != ""
    start = time.perf_counter()
    assert main_text("<div>" * 20_000 + "<p>deep" * 2000) == " ".join(["deep"] * 2000)
    assert time.perf_counter() - start < 10


def test_extraction_keeps_rows(spark):
    pages = spark.createDataFrame([(1, "<p>é &#233;</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert {(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()} == {(1, "é é", 3), (2, "", 0)}
