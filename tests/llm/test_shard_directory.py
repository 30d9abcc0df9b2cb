"""The shard directory stays as small as the shards, and covers every row once."""

from provisio.llm import sharding
from provisio.session import materialize


def test_directory_has_one_row_per_shard(spark):
    # Made up: many small documents, a key that holds a third of them, and one text above the limit.
    docs = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id", "if(id = 7, repeat('x', 9000), repeat('y', 100 + cast(id % 7 as int))) AS text")
    rows = materialize(sharding._hashed(docs, "doc_id", "text"))
    entries = [r for part in sharding.shard_directory(rows, 500) for r in part.collect()]
    placed = sharding.assign_shards(docs, limit=500).groupBy("shard", "shard_bytes").agg({"size": "sum", "*": "count"}).collect()
    assert len(entries) == len(placed) == len({r.shard for r in placed}) > 1024
    assert sum(r["count(1)"] for r in placed) == 6000 and all(r["sum(size)"] == r.shard_bytes for r in placed)
    names = sorted(r.shard for r in placed)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sum(r.shard_bytes > 500 for r in placed) == 1
