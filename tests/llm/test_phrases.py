"""Frequent phrases against a plain count of every phrase.  All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from threadline.llm import phrases


def texts():
    pick = random.Random(1)
    words = ["the", "The", "of", "river", "Bank", "new", "york", "city", "hall", "très", "日本", "x'"]
    rows = []
    for i in range(400):
        body = " ".join(pick.choice(words) + pick.choice(["", "", "", "", ",", "\t", ".", "\n", " "]) for _ in range(pick.randint(0, 60)))
        rows.append((body + (" New York City Hall" if i % 3 == 0 else ""), pick.choice(["en", "en", None, ""])))
    return rows + [(None, "en"), ("", "fr"), ("x" * 20_000, "en"), ("...", None), *[("the same line again and again", "en")] * 40]


def counted(rows):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts, totals


def expected(rows, least, most):
    counts, totals = counted(rows)
    found = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    longer = Counter()
    for (lang, w), n in found.items():
        for inner in {w[i : i + k] for k in range(2, len(w)) for i in range(len(w) - k + 1)}:
            longer[lang, inner] = max(longer[lang, inner], n)
    out = {}
    for (lang, w), a in found.items():
        if 100 * longer[lang, w] >= 80 * a:
            continue
        cuts = [(counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, totals[lang], -s) for lang, x in out.items() for i, (s, a, p, l, r) in enumerate(sorted(x)[:most], 1))


@pytest.mark.parametrize("sampled", [1, 8, 10**9])
def test_phrases_match_a_plain_count_whatever_the_sample_proposes(spark, monkeypatch, sampled):
    monkeypatch.setattr(phrases, "SAMPLED", sampled)
    monkeypatch.setattr(phrases, "WORDS", 50)
    monkeypatch.setattr(phrases, "BITS", 1 << 17)
    rows = texts()
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "'x' as size", "1 as n", "2 as phrase")
    found = phrases.frequent_phrases(docs, 30)
    counts, totals = counted(rows)
    assert sorted((r["lang"], r["size"], r["n"]) for r in found.collect() if r["size"]) == sorted((k[0], len(k[1]), n) for k, n in counts.items() if n >= 30)
    best = phrases.collocations(found, 20)
    assert sorted(map(tuple, best.collect())) == expected(rows, 30, 20)


def test_no_documents_have_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(phrases.frequent_phrases(docs, 2), 20).collect() == []
