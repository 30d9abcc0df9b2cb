"""Passages repeated from other documents, found as paths of a De Bruijn graph of words, and their removal.

A window of ``WINDOW`` words is an edge between the runs of words it begins and ends with.  Edges that follow one another
in a text without a branch to another bucket travel as one path: its document, the place where it starts, and a hash for
each edge.  A window's bucket is its smallest hash of ``ANCHOR`` words, so equal windows always meet there, and an edge
that starts in a smaller document too is repeated.  Repeated edges join into maximal spans where their places in the
document and in the source both follow on, so the windows of a long span confirm one another.

Within a slice of texts only the smallest document with a window goes to the bucket; for the others the slice already has
the answer.  A passage that very many documents share thus reaches its bucket once per slice.

Defined results: a null or empty text has no windows; a null id comes after all others; rows that share an id don't
repeat each other, and each is judged by its own text; an empty table gives an empty result.  Hashes have 56 bits within a
bucket, which takes one window in 10**11 for another.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from provisio.llm.resampling import crc32_of
from provisio.llm.slices import text_slices
from provisio.llm.words import Words
from provisio.sources.tables import read_table

WINDOW, ANCHOR = 13, 3
SLICE_BYTES = 1 << 23
#: Bytes of text for each bucket; looking up its windows takes some ten times that in memory.
BUCKET_BYTES = 1 << 23
NO_ID = np.iinfo(np.int64).max
MIX, BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: ``n`` windows of a document (its id and the CRC-32 of its text) from word ``start`` on, and where the same words are earlier.
RUN = "doc long, check long, start long, n long, source long, source_start long"


def window_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` word numbers from each place on that has as many after it."""
    size = max(0, len(codes) - n + 1)
    out = np.zeros(size, np.uint64)
    for ahead in range(n):
        out = out * BASE + codes[ahead:ahead + size]
    out ^= out >> np.uint64(29)
    out *= MIX
    return out ^ out >> np.uint64(32)


def first_places(hashes: np.ndarray) -> np.ndarray:
    """For each place the first one with the same hash."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def stretches(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the stretches in which every column stays the same."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    begin = np.flatnonzero(new)
    return begin, np.diff(begin, append=len(new))


def runs_of(place: np.ndarray, first: np.ndarray, doc: np.ndarray, check: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The columns of RUN for windows ``place`` whose words also start at ``first``."""
    step = np.arange(len(place))
    begin, n = stretches(doc[place], check[place], at[place] - step, doc[first], check[first], at[first] - step)
    p, f = place[begin], first[begin]
    return [doc[p], check[p], at[p], n, doc[f], at[f]]


def _pack(columns: list[np.ndarray], begin: int, end: int) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first, which compresses well."""
    return np.stack([c[begin:end] for c in columns]).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, columns: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").reshape(columns, -1)


def cut_paths(buckets: int) -> Callable:
    """Per slice and bucket the paths to look up, and the repeats that the slice finds within itself."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                ids = pc.fill_null(batch.column(0).slice(done, len(texts)), NO_ID).to_numpy()
                done += len(texts)
                yield from _slice_paths(texts, ids, buckets)
    return cut


def _slice_paths(texts: pa.Array, ids: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    checks = np.array([zlib.crc32(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64)
    order = np.lexsort((checks, ids))
    order = order[stretches(ids[order], checks[order])[0]]
    words, ids, checks = Words(texts.take(pa.array(order))), ids[order], checks[order]
    if len(words) < WINDOW:
        return
    sizes = np.diff(words.edges)
    doc, check = np.repeat(ids, sizes), np.repeat(checks, sizes)
    at = np.arange(len(words)) - np.repeat(words.edges[:-1], sizes)
    distinct = words.words.dictionary_encode()
    codes = (crc32_of(distinct.dictionary).astype(np.uint64) * MIX + pc.binary_length(distinct.dictionary).to_numpy().astype(np.uint64))
    codes = codes[distinct.indices.to_numpy()]

    place = np.flatnonzero(words.reaches(WINDOW))
    hashes = window_hashes(codes, WINDOW)
    first = place[first_places(hashes[place])]
    known = doc[first] < doc[place]
    found = runs_of(place[known], first[known], doc, check, at)
    bucket = found[0] % buckets
    order = np.argsort(bucket, kind="stable")
    yield _by_bucket(bucket[order], [c[order] for c in found], None)

    place = place[~known]
    anchors = window_hashes(codes, ANCHOR)
    least = anchors[:len(hashes)].copy()
    for ahead in range(1, WINDOW - ANCHOR + 1):
        np.minimum(least, anchors[ahead:ahead + len(least)], out=least)
    bucket = (least[place] % np.uint64(buckets)).astype(np.int64)
    begin, n = stretches(bucket, doc[place], check[place], place - np.arange(len(place)))
    order = np.argsort(bucket[begin], kind="stable")
    start, n, bucket = place[begin[order]], n[order], bucket[begin[order]]
    edges = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
    yield _by_bucket(bucket, [doc[start], check[start], at[start], n], hashes[edges])


def _by_bucket(bucket: np.ndarray, columns: list[np.ndarray], hashes: np.ndarray | None) -> pa.RecordBatch:
    begin, size = stretches(bucket)
    packed = [_pack(columns, b, b + s) for b, s in zip(begin, size)]
    edges = [None] * len(begin)
    if hashes is not None:
        to = np.concatenate(([0], np.cumsum(columns[3])))
        low = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
        edges = [low[to[b]:to[b + s]].tobytes() for b, s in zip(begin, size)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[begin], pa.int64()), pa.array(packed, pa.binary()), pa.array(edges, pa.binary())],
                                      ["bucket", "runs", "hashes"])


def look_up(table: pa.Table) -> pa.Table:
    """The repeats among one bucket's paths, and those that slices had found before."""
    runs, edges = table.column("runs").to_pylist(), table.column("hashes").to_pylist()
    found = [_unpack(r, 6) for r, e in zip(runs, edges) if e is None]
    paths = [_unpack(r, 4) for r, e in zip(runs, edges) if e is not None]
    if paths:
        doc, check, start, n = np.concatenate(paths, axis=1)
        hashes = np.zeros((n.sum(), 8), np.uint8)
        hashes[:, :7] = np.frombuffer(b"".join(e for e in edges if e is not None), np.uint8).reshape(-1, 7)
        order = np.lexsort((start, check, doc))
        begin = (np.cumsum(n) - n)[order]
        doc, check, start, n = doc[order], check[order], start[order], n[order]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hashes = hashes.view("<u8").ravel()[np.repeat(begin, n) + step]
        doc, check, at = np.repeat(doc, n), np.repeat(check, n), np.repeat(start, n) + step
        first = first_places(hashes)
        place = np.flatnonzero(doc[first] < doc)
        found.append(np.stack(runs_of(place, first[place], doc, check, at)))
    return pa.table(list(np.concatenate(found, axis=1)), [c.split()[0] for c in RUN.split(", ")])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Maximal spans of windows that a smaller document has too, with the columns of RUN.

    A span of ``n`` windows covers n + WINDOW - 1 words.  Paths from different buckets join where one starts right after
    the other, in the document and in the source.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    paths = texts.mapInArrow(cut_paths(1 + size // BUCKET_BYTES), "bucket long, runs binary, hashes binary")
    runs = paths.groupBy("bucket").applyInArrow(look_up, RUN).distinct()
    path = W.partitionBy("doc", "check").orderBy("source", F.col("source_start") - F.col("start"), "start", "n")
    follows = ((F.col("source") == F.lag("source").over(path)) & (F.col("start") <= F.lag(F.col("start") + F.col("n")).over(path))
               & (F.col("source_start") - F.col("start") == F.lag(F.col("source_start") - F.col("start")).over(path)))
    runs = runs.withColumn("follows", F.coalesce(follows, F.lit(False)))
    runs = runs.withColumn("span", F.count_if(~F.col("follows")).over(path.rowsBetween(W.unboundedPreceding, 0)))
    return runs.groupBy("doc", "check", "span").agg(
        F.min("start").alias("start"), (F.max(F.col("start") + F.col("n")) - F.min("start")).alias("n"),
        F.first("source").alias("source"), F.min("source_start").alias("source_start")).drop("span")


def without_spans(text: Column, spans: Column) -> Column:
    """Struct of ``n_words``, ``n_removed`` and ``kept``: the words outside all spans, joined by one space."""
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out, done = [], 0
        for part in text_slices(texts, SLICE_BYTES):
            words, ours = Words(part), spans.slice(done, len(part))
            done += len(part)
            counts = pc.fill_null(pc.list_value_length(ours), 0).to_numpy(zero_copy_only=False)
            found = ours.flatten()
            start = found.field("start").to_numpy() + np.repeat(words.edges[:-1], counts)
            turns = np.zeros(len(words) + 1, np.int64)
            np.add.at(turns, start, 1)
            np.add.at(turns, start + found.field("n").to_numpy() + WINDOW - 1, -1)
            kept = np.cumsum(turns)[:-1] == 0
            edges = np.concatenate(([0], np.cumsum(kept)))[words.edges]
            lists = pa.LargeListArray.from_arrays(pa.array(edges), words.words.filter(pa.array(kept)))
            joined = pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.string())
            sizes = np.diff(words.edges)
            out.append(pa.StructArray.from_arrays([pa.array(sizes), pa.array(sizes - np.diff(edges)), joined], ["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(out)

    return remove(text, spans)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``repeats`` more: its words, how many a smaller document has too, and the text without them."""
    spans = repeated_spans(docs, id_col, text_col).groupBy("doc", "check").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    rows = docs.select(F.struct(*docs.columns).alias("row"), doc.alias("doc"), F.coalesce(F.crc32(text_col), F.lit(0)).alias("check"))
    return rows.join(spans, ["doc", "check"], "left").select("row.*", without_spans(F.col(f"row.{text_col}"), F.col("spans")).alias("repeats"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after passages of smaller documents are removed."""
    docs = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))
