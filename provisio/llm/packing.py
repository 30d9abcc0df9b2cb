"""Packing documents into fixed-length training sequences by linear grouping.

Only the histogram of piece lengths (at most ``capacity`` numbers, at any scale) reaches the driver.  There the large
lengths are split into groups of equal cardinality and rounded up to the longest of their group; for these few sizes a
linear programme over configurations finds how to fill sequences; then real documents take the places, and small ones
go where they fit best.  The result is a list of intervals: documents number r to r + n of a length go to sequences s to
s + n at one offset.  Executors number the documents of each length and look their place up.

Defined results: a null or empty text is the end token alone; a text longer than a sequence is cut so that every piece
but the first is full; equal rows are packed one by one; an empty table gives no sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from provisio.session import materialize
from provisio.sources.tables import read_table

SEQUENCE_TOKENS, END_TOKEN = 2048, 0
#: Groups of large lengths, and the share of a sequence above which a piece counts as large.
GROUPS, LARGE_SHARE = 256, 1 / 3
#: Documents of one length are numbered in this many parts, so a common length is spread over as many tasks.
NUMBERED_PARTS = 256
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_TYPE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


@cache
def _encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE of ``byte_bpe_50k`` from its rank file; gives the ids of the JSON file of the same name."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, tokenizer_dir: str) -> np.ndarray:
    """Token ids of a text followed by the end token, as little-endian 32-bit numbers."""
    ids = _encoder(tokenizer_dir).encode_to_numpy(text) if text else np.empty(0)
    return np.append(ids, END_TOKEN).astype("<u4")


def cut_ids(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32 of its ids); all pieces but the first are full."""
    first = (len(ids) - 1) % capacity + 1
    edges = [0, *range(first, len(ids) + 1, capacity)]
    return [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (count of each size) and how often to use each, from a linear programme rounded down.

    Column generation: the duals of the current configurations price the sizes, a knapsack finds the most valuable new
    configuration, and the ratio test chooses which one it replaces.
    """
    n = len(sizes)
    if not n:
        return []
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(20 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        value = np.zeros(capacity + 1)
        steps = []
        for i in np.flatnonzero(price > 1e-9):
            for _ in range(capacity // sizes[i]):
                better = value[:-sizes[i]] + price[i] > value[sizes[i]:] + 1e-12
                if not better.any():
                    break
                after = value.copy()
                after[sizes[i]:][better] = value[:-sizes[i]][better] + price[i]
                steps.append((i, np.flatnonzero(better) + sizes[i]))
                value = after
        if value[-1] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        for i, improved in reversed(steps):
            spot = np.searchsorted(improved, room)
            if spot < len(improved) and improved[spot] == room:
                column[i] += 1
                room -= sizes[i]
        change, use = np.linalg.solve(basis, column), np.linalg.solve(basis, demand)
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, ratio.argmin()] = column
    use = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(int)
    return [(basis[:, j].astype(int), int(use[j])) for j in range(n) if use[j] > 0]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (length, first number, count, first sequence, offset) that place every piece, from counts by length."""
    placed, n_sequences = [], 0
    large = [[length, 0, counts[length]] for length in sorted(counts, reverse=True) if capacity * LARGE_SHARE < length < capacity]
    if counts.get(capacity):
        placed.append((capacity, 0, counts[capacity], 0, 0))
        n_sequences = counts[capacity]
    total = sum(run[2] for run in large)
    groups, left = [], list(reversed(large))
    for i in range(GROUPS):
        want, group = (i + 1) * total // GROUPS - i * total // GROUPS, []
        while want:
            length, first, n = left.pop()
            take = min(n, want)
            group.append([length, first, take])
            if take < n:
                left.append([length, first + take, n - take])
            want -= take
        if group and groups and groups[-1][0][0] == group[0][0]:
            groups[-1] += group
        elif group:
            groups.append(group)
    open_runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, count)
    sizes = np.array([g[0][0] for g in groups], int)
    for configuration, times in best_configurations(sizes, np.array([sum(r[2] for r in g) for g in groups], float), capacity):
        runs = [(n_sequences, times, 0)]
        n_sequences += times
        for group in (groups[i] for i in np.repeat(np.arange(len(sizes)), configuration)):
            after = []
            for sequence, n, used in runs:
                while n:
                    length, first, there = group[0]
                    take = min(n, there)
                    placed.append((length, first, take, sequence, used))
                    after.append((sequence, take, used + length))
                    group[0] = [length, first + take, there - take]
                    if take == there:
                        group.pop(0)
                    sequence, n = sequence + take, n - take
            runs = after
        for sequence, n, used in runs:
            open_runs[capacity - used].append((sequence, n))
    rest = [run for g in groups for run in g] + [[length, 0, n] for length, n in counts.items() if length <= capacity * LARGE_SHARE]
    has_room = np.array([bool(r) for r in open_runs])
    for length, first, n in sorted(rest, reverse=True):
        while n:
            fit = int(has_room[length:].argmax()) + length
            if not has_room[fit]:
                fit, new = capacity, -(-n // (capacity // length))
                open_runs[capacity].append((n_sequences, new))
                n_sequences += new
            sequence, there = open_runs[fit].pop()
            take = min(n, there)
            placed.append((length, first, take, sequence, capacity - fit))
            if take < there:
                open_runs[fit].append((sequence + take, there - take))
            open_runs[fit - length].append((sequence, take))
            has_room[fit], has_room[fit - length] = bool(open_runs[fit]), True
            first, n = first + take, n - take
    return np.array(sorted(placed), np.int64).reshape(-1, 5)


def _place(plan: np.ndarray, length: Column, number: Column) -> Column:
    lengths, firsts, _, sequences, offsets = plan.T.copy()
    keys = (lengths << 48) + firsts

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def of(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (length.to_numpy(zero_copy_only=False) << 48) + number, side="right") - 1
        found = pa.array(sequences[at] + number - firsts[at]), pa.array(offsets[at])
        return pa.StructArray.from_arrays(found, ["sequence_id", "offset"])

    return of(length, number)


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: id, piece, start, length, ids_crc32, sequence_id and offset."""
    @F.arrow_udf(PIECES_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32"))])
        return pa.array([cut_ids(token_ids(t, tokenizer_dir), capacity) for t in texts.to_pylist()], pa.list_(kind))

    cut = docs.select(F.col(id_col).alias("id"), F.explode(pieces(text_col)).alias("p")).select("id", "p.*")
    cut = materialize(cut.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(NUMBERED_PARTS))))
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = W.partitionBy("length", "part").orderBy("id", "piece")
    numbered = cut.join(starts, ["length", "part"]).withColumn("number", F.row_number().over(within) - 1 + F.col("before"))
    place = _place(plan_sequences(histogram, capacity), F.col("length"), F.col("number"))
    return numbered.withColumn("place", place).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
