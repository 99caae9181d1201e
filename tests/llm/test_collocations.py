"""Collocations against a plain count of every phrase. All texts here are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from empcast.llm import collocations

WORDS = ["a", "B", "c", "the", "É", "x\x1cy", "\x00", "日本", "d"]
ENDS = [" ", " ", " ", "\t", "  ", "  ", ". ", ",", "\n", "\x0b"]


def plain(rows, top, min_count, percent):
    """The same phrases by counting all of them, in one process."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= min_count}

    def subsumed(lang, phrase, a):
        k = len(phrase)
        return any(other == lang and len(long) > k and 100 * b >= percent * a
                   and any(long[i:i + k] == phrase for i in range(len(long) - k + 1))
                   for (other, long), b in phrases.items())

    found = []
    for (lang, phrase), a in phrases.items():
        if not subsumed(lang, phrase, a):
            parts = [(f[lang, phrase[:k]], f[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * n[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            found.append((lang, -score, -a, " ".join(phrase).encode(), *parts[k]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return result


@pytest.mark.parametrize("min_count,top,percent,held", [(3, 50, 100, 10 ** 6), (12, 2000, 100, 40), (5, 2000, 60, 300)])
def test_equals_a_plain_count(spark, monkeypatch, min_count, top, percent, held):
    monkeypatch.setattr(collocations, "MAX_HELD", held)
    monkeypatch.setattr(collocations, "COMMON", held // 10)
    rnd = random.Random(3)
    rows = [(rnd.choice(["en", "de", None, ""]), "".join(rnd.choice(WORDS) + rnd.choice(ENDS) for _ in range(rnd.randint(0, 60))))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", "."), ("fr", "a b"), ("de", "a b a b a b a b a b a b")] * 3
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a long, prefix string").repartition(5)
    found = collocations.collocations(docs, top=top, min_count=min_count, subsumed_percent=percent)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, top, min_count, percent))


def test_products_beyond_64_bits(spark):
    """Counts near those of a large corpus give an exact score."""
    a, n, l, r = 10 ** 12 + 7, 10 ** 14 + 3, 10 ** 13 + 9, 10 ** 12 + 11
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.select(collocations.chance_score()).first()[0] == 1000 * a * n // (l * r)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_rare_pairs_of_frequent_words_get_no_stripe(spark):
    """Each word stands in 40 pairs and more, but only one pair is frequent."""
    names = [f"w{i}" for i in range(20)]
    rows = [("en", f"{a} {b}") for a in names for b in names] + [("en", "w1 w2")] * 9
    stripes = collocations.count_stripes(spark.createDataFrame(rows, "lang string, text string"), max_words=3, min_count=10)
    found = stripes.where("prefix != ''").select("prefix", "next", "counts").collect()
    assert list(map(tuple, found)) == [("w1", ["w2"], [10])]


def test_a_task_passes_on_few_blocks_however_many_prefixes_it_meets():
    everything = np.full(2 ** 20, 255, np.uint8)
    counter = collocations._Counter(1, everything, np.zeros(2 ** 20, np.uint8))
    counter.add([b" ".join(b"%d" % i for i in range(20_000))], [b"en"])
    blocks = list(counter.stripes())
    assert sum(b.num_rows for b in blocks) <= collocations.BLOCKS
    assert sum(len(p) for b in blocks for p in b.column("prefixes").to_pylist()) == 19_999


def test_long_words_are_told_apart(spark):
    """Words that differ only after their first 100 letters, and the same phrase in both."""
    rows = [("en", f"{'x' * 100}{end} y") for end in "ab"] * 5
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=5).collect()
    assert [(r.phrase[100:], r.a) for r in found] == [("a y", 5), ("b y", 5)]
