"""Removal of repeated passages against a plain version that looks up every window."""

import hashlib
import re

from provisio.llm import repeated_spans


def plain(docs, k=13):
    first, out = {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    for i in sorted(words):
        for at in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][at:at + k]), i)
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - k + 1):
            if first[tuple(w[at:at + k])] < i:
                gone.update(range(at, at + k))
        out[i] = (len(w), len(gone), hashlib.sha256(" ".join(x for n, x in enumerate(w) if n not in gone).encode()).hexdigest())
    return out


def test_removal_matches_plain_version(spark, corpus, monkeypatch):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    for size in (repeated_spans.BUCKET_BYTES, 5000):
        monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", size)
        got = repeated_spans.documents_without_repeats(spark, corpus).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == plain(docs) and len(got) == len(docs)


def test_spans_are_maximal_and_name_their_source(spark):
    w = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(4, " ".join(["x", *w[10:50], "y"])), (2, " ".join(w)), (9, " ".join(w[:12]))], "doc_id long, text string")
    got = repeated_spans.repeated_spans(docs.repartition(3)).drop("check").collect()
    assert [tuple(r) for r in got] == [(4, 1, 28, 2, 10)]


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    a, b = " ".join(f"a{i}" for i in range(20)), " ".join(f"b{i}" for i in range(20))
    docs = spark.createDataFrame([(1, a), (5, a), (5, b), (5, b), (None, b), (None, a + " end"), (None, None)], "doc_id long, text string")
    got = repeated_spans.remove_repeats(docs.withColumn("check", docs.doc_id)).select("doc_id", "repeats.*").collect()
    assert sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in got) == [
        (1, 20, 0), (5, 20, 0), (5, 20, 0), (5, 20, 20), (99, 0, 0), (99, 20, 20), (99, 21, 20)]
