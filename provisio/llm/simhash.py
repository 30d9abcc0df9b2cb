"""Near-duplicates by SimHash: fingerprints of word shingles, pigeonhole blocks, verified Hamming distance.

A 64-bit fingerprint is cut into four blocks.  Two fingerprints that differ in at most two bits agree on two whole
blocks, so the join runs on each pair of blocks and then checks the distance.  Equal fingerprints are one row there,
however many documents have them.  A block pair shared by more than CROWD fingerprints is not joined pairwise: its
members meet at the values one bit away from them, which links exactly the same fingerprints (two within two bits have
such a value in common) with work linear in their number.

Defined results: a null or empty text has fingerprint zero and links like any other; rows without an id take part and
belong to the group's smallest id, or to none if no member has one; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.session import materialize
from provisio.sources.tables import read_table

BLOCKS, BLOCK_BITS = 4, 16
#: Members of one block pair beyond which they are linked through values one bit away instead of pairwise.
CROWD = 32
MAX_BITS = 2
#: Shingles whose bits are counted at once, which bounds the memory of very long texts.
COUNTED_AT_ONCE = 1 << 16

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority bits of the XXH64 of all word shingles, as a signed 64-bit number; ASCII letters count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(_hash, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return of(text)


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart, from distinct values in column ``fp``."""
    masks = [sum(((1 << BLOCK_BITS) - 1) << BLOCK_BITS * i for i in pair) for pair in combinations(range(BLOCKS), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(signed)))
    keyed = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    shared = materialize(keyed.groupBy("pair", "value").agg(F.count("*").alias("members")).where("members > 1"))
    few = keyed.join(shared.where(F.col("members") <= CROWD), ["pair", "value"]).drop("members")
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["pair", "value"])
             .where((F.col("a") < F.col("b")) & (_distance(F.col("a"), F.col("b")) <= MAX_BITS)).select("a", "b"))
    crowded = keyed.join(shared.where(F.col("members") > CROWD), ["pair", "value"], "left_semi").select("fp").distinct()
    near = F.expr("transform(sequence(-1, 63), i -> if(i < 0, fp, fp ^ shiftleft(1L, i)))")
    met = crowded.select("fp", F.explode(near).alias("value"))
    hubs = met.groupBy("value").agg(F.min("fp").alias("a"), F.count("*").alias("members")).where("members > 1")
    through = met.join(hubs, "value").where((F.col("a") < F.col("fp")) & (_distance(F.col("a"), F.col("fp")) <= MAX_BITS))
    return pairs.unionByName(through.select("a", F.col("fp").alias("b"))).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, label) for every end of a link; nodes that are connected share the smallest node as label.

    Each round takes the smallest label among neighbours and then the label of that label, so long chains halve.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while not labels.isEmpty():
        seen = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("seen"))
        lower = labels.join(seen, labels.node == seen.a).select("node", F.col("label").alias("old"), F.least("label", "seen").alias("label"))
        over = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = materialize(lower.join(over, "label").select("node", "old", F.least("label", "next").alias("label")))
        labels = after.select("node", "label")
        if after.where("old <> label").isEmpty():
            break
    return labels


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """Per row: id, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over links."""
    rows = materialize(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fp")))
    prints = materialize(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    labels = connected_groups(close_fingerprints(prints.select("fp")))
    labelled = prints.join(labels, prints.fp == labels.node, "left").select(
        "fp", "first_id", F.coalesce("label", "fp").alias("label"))
    groups = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    of_print = labelled.join(groups, "label").select("fp", "component_id")
    return rows.join(of_print, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One document of each group: the one with the smallest id, of any type.

    Rows are told apart by id and text.  So different texts that share an id are documents of their own, rows equal in
    both count once, and a row without an id stays only where no member of its group has one.
    """
    own = "_near_duplicate_id"
    rows = docs.withColumn(own, F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_col)))
    kept = near_duplicate_groups(rows, own, text_col, shingle_words).where(F.col(own) == F.col("component_id"))
    return rows.join(kept.select(own).distinct(), own, "left_semi").dropDuplicates([own]).drop(own)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
