"""Phrase mining against a plain version that counts every word run of every piece."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from provisio.llm import phrases


def plain(docs, least=10, listed=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            words[lang] += len(w)
            for n in (1, 2, 3):
                counts[lang].update(" ".join(w[i:i + n]) for i in range(len(w) - n + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and " " in p}
        longer = Counter()
        for p, a in frequent.items():
            w = p.split(" ")
            if len(w) == 3:
                for part in (" ".join(w[:2]), " ".join(w[1:])):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in frequent.items():
            if 100 * longer[p] >= 50 * a:
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, k = min((1000000 * a * a // (x * y), k) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, p.encode(), *cuts[k]))
        for rank, (score, a, p, x, y) in enumerate(sorted(scored)[:listed], 1):
            rows.append((lang, rank, p.decode(), -a, x, y, words[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("group", [phrases.GROUP_SUFFIXES, 1500])
def test_collocations_match_plain_version(spark, corpus, group):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("lang", "text")
    got = phrases.collocations(docs, group_suffixes=group)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain([tuple(r) for r in docs.collect()])


def test_listing_keeps_the_strongest(spark):
    docs = spark.createDataFrame([("en", f"{a} {b}. " * n) for a, b, n in (("red", "tea", 12), ("hot", "tea", 11), ("old", "map", 10), ("rare", "word", 9))],
                                 "lang string, text string")
    got = phrases.collocations(docs, listed=2).orderBy("rank").collect()
    assert [(r["rank"], r.phrase, r.score) for r in got] == [(1, "old map", 1000000), (2, "red tea", 12 * 1000000 // 23)]


def test_last_word_is_cut():
    found = phrases.without_last_word(pa.array([b"zz y", b"a b c", "é ü ö".encode(), b"x y"], pa.large_binary()).slice(1))
    assert [v.as_py().decode() for v in found] == ["a b", "é ü", "x"]
