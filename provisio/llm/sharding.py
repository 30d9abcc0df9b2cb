"""Shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of a hash.  A bucket whose bytes exceed the limit splits on its next bit,
and only such buckets do, so shards have as few bits as their load allows.  The bytes of every prefix come from one
distributed histogram; the directory is the shortest prefix of each path that fits.

The first KEY_BITS bits hash the key, the others the position of the row, so rows that share a key stay together until
their bucket alone is too large, and even then it splits.

Defined results: a null text counts 0 bytes, a null key is a key like any other, and a document larger than the limit
has a shard of its own (``oversized``).  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.session import materialize
from provisio.sources.tables import read_table

#: A shard that streams well from object storage.
SHARD_BYTES = 64 * 2**20
KEY_BITS, ALL_BITS = 40, 62
#: Bits settled by one histogram; each further histogram covers only what is still too large.
STEP_BITS = 10


def _hashed(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Per row its key, size in bytes and hash ``bits``."""
    key = F.shiftrightunsigned(F.xxhash64(key_col), 64 - KEY_BITS)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - (ALL_BITS - KEY_BITS))
    return docs.select(F.col(key_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("size"),
                       (F.shiftleft(key, ALL_BITS - KEY_BITS) + row).alias("bits"))


def shard_directory(rows: DataFrame, limit: int) -> list[DataFrame]:
    """The directory for ``_hashed`` rows, in parts that settle STEP_BITS bits each: one row per shard.

    A shard is a prefix that fits the limit while the prefix one bit shorter does not.
    """
    parts, depth, open_rows = [], 0, rows
    while depth < ALL_BITS:
        fine = min(depth + STEP_BITS, ALL_BITS)
        leaves = open_rows.groupBy(F.shiftright("bits", ALL_BITS - fine).alias("leaf")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        paths = leaves.select("bytes", "n", "leaf", F.explode(F.sequence(F.lit(depth), F.lit(fine))).alias("depth"))
        prefixes = materialize(paths.groupBy("depth", F.expr(f"shiftright(leaf, {fine} - depth)").alias("prefix")).agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n")))
        fits = (F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("depth") == ALL_BITS)
        too_large = prefixes.where(~fits)
        split = too_large.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        # At the start all rows are one bucket, which may fit as it is.
        split = split.unionByName(prefixes.where("depth = 0").select("depth", "prefix"))
        found = prefixes.where(fits).join(split, ["depth", "prefix"], "left_semi")
        parts.append(materialize(found.select(F.lit(depth).alias("from"), F.expr(f"shiftright(prefix, depth - {depth})").alias("parent"),
                                              "depth", "prefix", "shard_bytes")))
        rest = too_large.where(F.col("depth") == fine).select("prefix")
        open_rows = open_rows.join(rest, F.shiftright("bits", ALL_BITS - fine) == F.col("prefix"), "left_semi")
        depth = fine
        if rest.isEmpty():
            break
    return parts


def assign_shards(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                  limit: int = SHARD_BYTES) -> DataFrame:
    """Per row: key, ``size`` in bytes, ``shard`` (its prefix of hash bits), ``shard_bytes`` and ``oversized``."""
    rows = materialize(_hashed(docs, key_col, text_col))
    placed = None
    for step, part in enumerate(shard_directory(rows, limit)):
        # Shards below one parent are at most 2**STEP_BITS; a row finds its own among them.
        below = part.groupBy("parent").agg(F.collect_list(F.struct("depth", "prefix", "shard_bytes")).alias("shards"))
        ours = F.filter("shards", lambda s: F.call_function("shiftright", F.col("bits"), F.lit(ALL_BITS) - s["depth"]) == s["prefix"])
        found = rows.join(below, F.shiftright("bits", ALL_BITS - step * STEP_BITS) == F.col("parent")).select(
            F.col(key_col), "size", F.try_element_at(ours, F.lit(1)).alias("s")).where("s IS NOT NULL").select(key_col, "size", "s.*")
        placed = found if placed is None else placed.unionByName(found)
    name = F.when(F.col("depth") == 0, "").otherwise(
        F.expr("right(lpad(bin(prefix), depth, '0'), depth)"))
    return placed.select(F.col(key_col), "size", name.alias("shard"), "shard_bytes",
                         (F.col("shard_bytes") > limit).alias("oversized"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for writing a training corpus as files of even size."""
    return assign_shards(read_table(spark, folder, "documents"))
