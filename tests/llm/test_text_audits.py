"""Language, periodic runs and source comparison on small tables that the tests build. All texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kiln.llm.language_id import cut_windows, identify_languages, train_language_id
from kiln.llm.language_id import held_out as held_out_language
from kiln.llm.mixing import apply_mix, plan_mix
from kiln.llm.periodic_runs import collapse, find_runs, summarize_runs
from kiln.llm.source_divergence import compare_sources, share
from kiln.llm.words import split_chunks

RNG = np.random.default_rng(3)


def all_runs(words: list, least: int = 6, periods: int = 4) -> list:
    """Every lag against every word."""
    found = []
    for q in range(1, len(words) // periods + 1):
        equal = [i >= q and words[i] == words[i - q] for i in range(len(words))] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                run = words[start - q : i]
                shorter = any(run[r:] == run[:-r] for r in range(1, q))
                if len(run) >= max(least, periods * q) and not shorter:
                    found.append((start - q, len(run), q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    texts = [None, "", "  ", "a " * 5, "a " * 6]
    for _ in range(400):
        words, letters = [], list("abcd")[: RNG.integers(1, 5)]
        while len(words) < RNG.integers(0, 120):
            words += list(RNG.choice(letters, RNG.integers(1, 10))) * int(RNG.integers(1, 8))
        texts.append("\t".join(words))
    words = split_chunks(pa.array(texts))
    runs, kept = find_runs(words), collapse(words, find_runs(words)).to_pylist()
    found = defaultdict(list)
    for text, start, length, period in zip(runs.text, runs.start, runs.length, runs.period):
        found[text].append((start - words.starts[text], length, period))
    for i, text in enumerate(texts):
        own = (text or "").split()
        expected = all_runs(own)
        assert found[i] == expected
        gone = {j for start, length, period in expected for j in range(start + period, start + length)}
        assert kept[i] == " ".join(w for j, w in enumerate(own) if j not in gone)


def test_run_summaries(spark):
    texts = ["x a b a b a b a b a y", "z z z z z z z z", None, "plain words", "  a b"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS top")
    rows = summarize_runs(docs).collect()
    found = {r.doc_id: r[1:6] for r in rows}
    assert found == {0: (1, 1, 9, 2, 4500), 1: (1, 0, 8, 1, 8000), **{i: (0, None, None, None, None) for i in (2, 3, 4)}}
    assert len(rows) == 6 and rows[2].runs_sha256 == rows[3].runs_sha256
    assert summarize_runs(docs.limit(0)).count() == 0


def test_a_long_repetitive_text():
    words = split_chunks(pa.array(["the " * 300_000 + "end " + "a b c " * 100_000]))
    runs = find_runs(words)
    assert list(zip(runs.start, runs.length, runs.period)) == [(0, 300_000, 1), (300_001, 300_000, 3)]


def source_comparison(rows: list, min_docs: int, top: int) -> set:
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    small = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    for text, lang, source in rows:
        terms = [t.translate(small) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = set()
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(own.values(), Counter())
        share_in = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        shares, q = {s: share_in(c) for s, c in own.items()}, share_in(whole)
        for s, p in shares.items():
            pairs = [(sum(gap(p[t], o[t]) for t in kept), other) for other, o in shares.items() if other != s]
            terms = [(gap(p[t], q[t]), t) for t in kept if own[s][t] and p[t] > q[t]]
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:last]
                found |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def test_source_comparison_equals_brute_force(spark):
    words = ["The", "the,", "(the)", "the-cat", "cat", "Été", "été!", "ÀB", "x1y", "42", "don't", "a b", "\U0001f600", "rare"]
    rows = []
    for i in range(300):
        chosen = RNG.choice(words, RNG.integers(0, 9), p=np.array([3, 2, 1, 1, 3, 2, 1, 1, 1, 1, 1, 1, 1, 0.2]) / 19.2)
        lang, source = [("en", "a"), ("en", "b"), ("en", None), ("fr", "b"), (None, "c")][i % 5]
        rows.append((" ".join([*chosen, f"once{i}.com/the"] if i % 7 == 0 else chosen), lang, source))
    rows += [(None, "de", "a"), ("", "de", "z"), ("zz zz", "en", "only"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS n", "2 AS term").repartition(5)
    for min_docs, top in ((10, 10), (3, 2), (1, 3)):
        found = [tuple(r) for r in compare_sources(docs, min_docs, top).collect()]
        assert len(found) == len(set(found)) and set(found) == source_comparison(rows, min_docs, top)
    assert compare_sources(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    n, total = np.array([0, 7 * 10**14, 9 * 10**14]), 9 * 10**14
    assert share(n, total, 10**9).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 2 * 10**9) for c in n]


def test_windows_cover_whole_texts():
    texts = ["", None, "abc", "x" * 10, "0123456789ABCDEF", "é" * 40]
    windows, counts = cut_windows(pa.array(["skipped", *texts]).slice(1), 10, 3)
    at = np.cumsum(counts) - counts
    for text, first, n in zip(texts, at, counts):
        body = (text or "").encode()
        own = [bytes(w) for w in windows[first : first + n]]
        assert all(any(body[i : i + 4] in w for w in own) for i in range(max(1, len(body) - 3)))
        assert all(w.rstrip(b"\0") in body for w in own)


def test_language_of_held_out_documents(spark):
    syllables = {"en": ["the", "ing", "er", "wh"], "de": ["sch", "ung", "ü", "ich"], "fr": ["eau", "é", "qu", "ou"]}
    rows = [(i, "".join(RNG.choice(parts + [" "], RNG.integers(20, 900))), lang) for i, (lang, parts) in enumerate([*syllables.items()] * 150)]
    rows += [(1000, None, "en"), (1001, "12 34 !", "de"), (1002, "", None), (1003, "The whing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS score", "2 AS told")
    model = train_language_id(docs, max_documents=200)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    kept_out = {r.doc_id for r in docs.filter(held_out_language(docs.doc_id)).collect()}
    checked = [found[i].lang_pred == lang for i, _, lang in rows[:450] if i in kept_out]
    assert len(checked) > 80 and np.mean(checked) > 0.97
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == len(rows)


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, train_language_id(docs)).collect()[0][1:] == ("und", 0.0)
    assert identify_languages(docs.limit(0), train_language_id(docs.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["taken", "words", "planned", "copy", "doc"])
def test_mixing_keeps_columns_of_any_name(spark, name):
    docs = spark.createDataFrame([(1, "a b c", "s", "kept"), (2, None, "s", "kept")], f"doc_id long, text string, source string, {name} string")
    mixed = apply_mix(docs, plan_mix(docs))
    assert mixed.columns == docs.columns and {r[3] for r in mixed.collect()} == {"kept"}
