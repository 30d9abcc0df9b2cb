"""Importance resampling: a share of the documents drawn so that their words resemble a target set of texts.

Words and word runs are features, hashed by CRC-32 into a fixed number of buckets.  A bucket's gain is the logarithm of
how much more frequent it is in the target texts than in the corpus; a document weighs the mean gain of its features.
Adding Gumbel noise to the weights and keeping the highest sums draws documents without replacement in proportion to
their likeness.  The noise depends on the document's id alone, so reruns draw the same documents.

CRCs are computed for all distinct features of a batch together: features of equal length form a matrix of bytes whose
columns update all their CRCs at once.

Defined results: a null or empty text has no features and weighs nothing; a null id draws its noise like an empty one;
rows that repeat an id share its noise; without target texts only the corpus decides; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from provisio.llm.slices import text_slices
from provisio.llm.words import NOT_ALPHANUMERIC, Words
from provisio.operators.ranking import running_totals
from provisio.session import materialize
from provisio.sources.tables import read_table

BUCKETS, LONGEST_RUN, SEED = 10_000, 1, 2024
MIN_WORDS, DRAWN_PERCENT = 20, 10
#: Longer features are so rare that a matrix for each of their lengths would cost more than it saves.
WIDEST = 256


def _crc_steps() -> np.ndarray:
    """What one byte does to a CRC-32 (reflected polynomial EDB88320), for every value of the CRC's low byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC_STEPS = _crc_steps()


def crc32_of(features: pa.Array) -> np.ndarray:
    """The CRC-32 of every value of a large binary array without nulls."""
    if not len(features):
        return np.zeros(0, np.uint32)
    at = np.frombuffer(features.buffers()[1], np.int64, len(features) + 1, features.offset * 8)
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    lengths, out = np.diff(at), np.empty(len(features), np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    for members in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        width = lengths[members[0]]
        if width > WIDEST:
            out[members] = [zlib.crc32(data[at[i]:at[i + 1]]) for i in members]
            continue
        matrix = data[at[members, None] + np.arange(width)]
        crc = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ crc >> 8
        out[members] = ~crc
    return out


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of the texts: the bucket of every feature, the text it is in, and the number of words of each text."""
    for part in text_slices(texts):
        words = Words(part, between=NOT_ALPHANUMERIC, lower=True)
        owner = np.repeat(np.arange(len(part)), np.diff(words.edges))
        found, owners = [], []
        for n in range(1, longest + 1):
            fits = words.reaches(n)
            distinct = words.runs(n).filter(pa.array(fits)).dictionary_encode()
            crcs = crc32_of(distinct.dictionary) % np.uint32(buckets)
            found.append(crcs[distinct.indices.to_numpy()].astype(np.int64))
            owners.append(owner[fits])
        yield np.concatenate(found), np.concatenate(owners), np.diff(words.edges)


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Every task reports its totals, so rows don't move."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in feature_buckets(batch.column(0), longest, buckets):
                totals += np.bincount(found, minlength=buckets)
        hit = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(totals[hit])], ["bucket", "n"])

    rows = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    totals = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency per bucket, one added to each count, rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def text_weight(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's features rounded down."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = [], [], []
        for found, owner, n_words in feature_buckets(texts, longest, len(gains)):
            n = np.bincount(owner, minlength=len(n_words))
            positive = gains[found] - gains.min()
            total = np.bincount(owner, positive, len(n_words)).astype(np.int64) + n * gains.min()
            for column, values in zip(columns, (n_words, n, total // np.maximum(n, 1))):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                                          ["n_words", "n_features", "weight"])

    return weigh(text)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, longest: int = LONGEST_RUN,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: id, ``n_features``, ``weight``, ``score`` and ``rank`` among the drawn (NULL: not drawn).

    ``percent`` of the documents with ``min_words`` or more are drawn.  Scores are whole numbers in a narrow range, so
    ranks come from counts per score; only drawn documents are sorted, each score on its own.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))
    weighed = docs.select(F.col(id_col), text_weight(F.col(text_col), gains, longest).alias("w")).select(id_col, "w.*")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))))

    counts = scored.where(F.col("n_words") >= min_words).groupBy("score").agg(F.count("*").alias("n"))
    places = running_totals(counts, [], "score", ["n"]).select(
        "score", (F.col("tot_n") - F.col("cum_n")).alias("above"), F.expr(f"{percent} * tot_n div 100").alias("drawn"))
    places = materialize(places.where("above < drawn"))
    lowest = places.agg(F.min("score")).first()[0]
    near = (F.col("n_words") >= min_words) & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    order = W.partitionBy("score").orderBy(F.col(id_col).asc_nulls_last(), "n_features")
    rank = F.col("above") + F.row_number().over(order)
    ranked = scored.where(near).join(places, "score").withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    columns = [id_col, "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(scored.where(~near).withColumn("rank", F.lit(None).cast("long")).select(columns))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a tenth of the documents so that their words resemble the benchmark's."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
