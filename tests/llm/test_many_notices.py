"""Licence scans of texts with very many notices, and near-duplicates among rows with clashing ids."""

import time

import pytest

from provisio.llm import license_scan, simhash


def test_suppression_matches_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "BLOCK", 3)
    found = [(5, -7, 2, "a"), (5, -9, 2, "b"), (4, -9, 3, "c"), (6, -7, 1, "d"), (5, -7, 2, "e"), (6, -7, 0, "f"), (1, -3, 1, "g"), (1, -3, 2, "h"),
             (2, -3, 1, "i"), (20, -22, 3, "j"), (1, -30, 3, "k"), (21, -22, 2, "l"), (9, -11, 1, "m"), (9, -12, 1, "n"), (25, -31, 3, "o")]
    expected = sorted(x[3] for x in found if x[2] == 0 or not any(
        o[0] <= x[0] and o[1] <= x[1] and o[2] > 0 and (o[2] < x[2] or (o[2] == x[2] and -o[1] - o[0] > -x[1] - x[0])) for o in found))
    rows = spark.createDataFrame([(sorted((*x, 1.0) for x in found),), ([],)], f"found {license_scan.FOUND_TYPE}")
    got = license_scan._unsuppressed(rows, "found").collect()
    assert sorted(x.label for x in got[0].found) == expected and got[1].found == []


def test_scan_of_a_hundred_thousand_notices(spark):
    n, begun = 100_000, time.time()
    text = "the bsd license and " * n
    row = license_scan.scan_licenses(spark.createDataFrame([(text,)], "text string")).selectExpr(
        "n_words", "size(licenses) AS n", "licenses[0].start AS a", "array_max(transform(licenses, x -> x.start)) AS b").first()
    assert (row.n_words, row.n, row.a, row.b) == (4 * n, n, 1, 4 * n - 3)
    assert time.time() - begun < 120


@pytest.mark.parametrize("kind", ["long", "string"])
def test_different_texts_under_one_id_both_stay(spark, kind):
    words = lambda c: " ".join(f"{c}{i}" for i in range(50))
    docs = spark.createDataFrame([(7, words("a")), (7, words("b")), (7, words("b")), (8, words("a")), (None, words("b")), (None, words("c")), (None, words("c")), (10, words("d")), (9, words("d"))],
                                 "doc_id long, text string").selectExpr(f"cast(doc_id AS {kind}) AS doc_id", "text", "1 AS component_id")
    got = sorted((str(r.doc_id), r.text[0]) for r in simhash.drop_near_duplicates(docs).collect())
    assert got == sorted([("7", "a"), ("7", "b"), ("9" if kind == "long" else "10", "d"), ("None", "c")])
