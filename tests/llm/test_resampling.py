"""Importance resampling against a plain version that hashes word by word."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa

from provisio.llm import resampling


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(docs, targets):
    buckets_of = lambda t: [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))]
    found = {i: buckets_of(t) for i, t in docs}
    s, t = Counter(b for f in found.values() for b in f), Counter(b for x in targets for b in buckets_of(x))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    rows = {}
    for i, f in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: n for n, i in enumerate(able[:len(able) * 10 // 100], 1)}
    return {i: (*r, ranks.get(i)) for i, r in rows.items()}


def test_drawn_documents_match_plain_version(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    targets = [r[0] for r in spark.read.parquet(f"{corpus}/benchmark.parquet").select("text").collect()]
    got = resampling.benchmark_like_documents(spark, corpus).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == plain(docs, targets)
    assert len(got) == len(docs)


def test_crcs_match_zlib():
    values = [b"", b"a", b"b", b"abc", "é😀".encode(), b"xyz", b"q" * 256, b"q" * 257, b"r" * 5000, bytes(range(256))]
    assert resampling.crc32_of(pa.array(values, pa.large_binary()).slice(1)).tolist() == [zlib.crc32(v) for v in values[1:]]


def test_word_runs_repeated_ids_and_ties(spark):
    docs = spark.createDataFrame([(None, "b a b"), (1, "a b"), (1, "a b"), (2, "c"), (3, None)], "doc_id long, text string")
    target = spark.createDataFrame([("a b",)], "text string")
    rows = resampling.resample(docs, target, percent=100, min_words=1, longest=2).collect()
    assert sorted((r.doc_id or 0, r.n_features) for r in rows) == [(0, 5), (1, 3), (1, 3), (2, 1), (3, 0)]
    assert sorted(r["rank"] for r in rows if r.n_features) == [1, 2, 3, 4]
