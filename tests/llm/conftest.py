"""Small corpora for the tests: the documents table, odd rows made up for the tests, and no rows at all."""

import pytest

# Made up: texts at the edges of word, piece and run rules, repeated passages, and copies.
PASSAGE = "a passage of exactly fifteen words that several of these made up texts all share"
TEXTS = [
    None, "", " \n\t ", "a", "İstanbul Ünïcode 😀 \x1c\x85 x", "Stop. Stop, stop! stop\nStop\tstop  stop", "x" * 70000,
    PASSAGE, f"before it {PASSAGE} and after", f"{PASSAGE} {PASSAGE}", f"{PASSAGE[2:]} then more", PASSAGE.replace("these", "those"),
    "the cat sat on the mat " * 40, "the cat sat. on the mat, " * 40, "New York city " * 30, "new york City hall " * 12, "long " * 30000,
] + [f"{PASSAGE} repeated {'word ' * 30}"] * 5


@pytest.fixture(scope="session")
def corpora(spark, sf001, tmp_path_factory):
    """Folders with ``documents`` and ``benchmark`` by name: table, odd, empty."""
    out = {"table": sf001}
    rows = [(i, t, (None, "en", "de")[i % 3], i, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, weight string").repartition(3)
    target = spark.createDataFrame([(1, "the cat sat"), (2, None), (3, "York; hall 7")], "item_id long, text string")
    for name, n in (("odd", None), ("empty", 0)):
        out[name] = str(tmp_path_factory.mktemp(name))
        (docs if n is None else docs.limit(0)).write.parquet(f"{out[name]}/documents.parquet")
        (target if n is None else target.limit(0)).write.parquet(f"{out[name]}/benchmark.parquet")
    return out


@pytest.fixture(params=["table", "odd", "empty"])
def corpus(request, corpora):
    return corpora[request.param]
