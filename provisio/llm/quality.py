"""Quality rules: fixed text statistics and a classifier on hashed n-grams.

The classifier is a logistic regression on hashed words, word pairs and runs of four bytes, trained on labelled
documents and calibrated on labelled documents kept out of training.  Texts are scored in Arrow batches: words become
numbers once per batch, and statistics and scores are array operations over the whole batch.

Defined results: a null or empty text has no words and is rejected; texts that are not labelled train nothing; without
labels of both kinds the fixed rules decide alone; repeated rows get the same verdict.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from provisio.llm.slices import text_slices
from provisio.sources.tables import read_table

MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
#: A document stays if its calibrated probability of being good reaches this.
MIN_PROBABILITY = 0.3
#: Labelled documents read for training at most, chosen by a hash of their id, and their characters in all; one in four
#: calibrates.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS, CALIBRATION_SHARE = 4000, 50_000_000, 4
HASH_BITS, EPOCHS, STEP = 18, 12, 0.5
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IN_WORD = ~IS_SPACE & ((np.arange(256) < 0x80) | (np.arange(256) > 0xBF))
HAS_WORD = re.compile(r"[^\x20\x09-\x0D]")
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes for which 64-bit numbers are held at once, which bounds the memory of very long texts.
BYTES_AT_ONCE = 1 << 21


class Batch:
    """Texts of one Arrow batch as one byte array, with words as numbers."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.texts = texts
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        self.edges = np.concatenate(([0], np.cumsum(lengths)))
        self.data = np.frombuffer(b"".join(x.as_buffer() for x in texts), np.uint8)
        space = IS_SPACE[self.data]
        begins = ~space
        begins[1:] &= space[:-1]
        inner = self.edges[1:-1]
        inner = inner[inner < len(space)]
        begins[inner] = ~space[inner]
        ends = ~space
        ends[:-1] &= space[1:]
        ends[inner - 1] = ~space[inner - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.word_edges = np.searchsorted(starts, self.edges)
        self.words = self._numbers(starts, stops)

    def _numbers(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word's bytes, from a prefix sum of byte hashes weighted by position in the word."""
        sums = np.zeros(len(starts), np.uint64)
        for low in range(0, len(self.data), BYTES_AT_ONCE):
            high = min(low + BYTES_AT_ONCE, len(self.data))
            here = slice(np.searchsorted(stops, low, side="right"), np.searchsorted(starts, high))
            if here.start == here.stop:
                continue
            begin, end = np.maximum(starts[here], low), np.minimum(stops[here], high)
            place = np.arange(begin[0], high) - np.repeat(starts[here], np.diff(np.append(begin, high)))
            value = _scramble((place.astype(np.uint64) << np.uint64(8)) + self.data[begin[0]:high])
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
            sums[here] += total[end - begin[0]] - total[begin - begin[0]]
        return _scramble(sums)

    def count(self, kind: np.ndarray) -> np.ndarray:
        """Bytes of a kind (a flag for each of the 256) in every text."""
        return np.array([np.count_nonzero(kind[self.data[a:b]]) for a, b in zip(self.edges, self.edges[1:])], np.int64)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x + MIX) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def repeated_words(batch: Batch, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of eight words which the text holds at least twice."""
    words, edges = batch.words, batch.word_edges
    if len(words) < window:
        return np.zeros(len(edges) - 1, np.int64)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    keys = _scramble(owner[:len(words) - window + 1].astype(np.uint64))
    for i in range(window):
        keys = _scramble(keys ^ words[i:len(words) - window + 1 + i])
    inside = np.flatnonzero(owner[window - 1:] == owner[:len(owner) - window + 1])
    order = inside[np.argsort(keys[inside], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.concatenate((order[1:][same], order[:-1][same]))
    marks = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(twice)
    marks[twice] += 1
    marks[np.minimum(twice + window, len(words))] -= 1
    covered = np.cumsum(marks)[:-1] > 0
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[edges])


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if HAS_WORD.search(line)] if "\n" in text else []
    return len(lines) - len(set(lines))


def text_statistics(batch: Batch) -> dict[str, np.ndarray]:
    """The columns of STATS for every text of a batch."""
    return {
        "n_words": np.diff(batch.word_edges), "word_chars": batch.count(IN_WORD),
        "n_symbols": batch.count(IS_SYMBOL),
        "n_dup_lines": np.array([duplicate_lines(t) for t in batch.texts.to_pylist()], np.int64),
        "n_repeat_words": repeated_words(batch),
    }


def _within_texts(found: np.ndarray, edges: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Without the runs of ``width`` items that would end in a later text; and where each text's runs begin."""
    sizes, inside = np.diff(edges), np.ones(len(found), bool)
    for i in range(1, width):
        inside[edges[1:][sizes >= i] - i] = False
    return found[inside], np.concatenate(([0], np.cumsum(np.maximum(sizes - width + 1, 0))))


def hashed_features(batch: Batch) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and four-byte runs: hashed feature of each occurrence, and where each text's begin.

    A word followed by itself is one feature, whatever the word.
    """
    shift, out = np.uint64(64 - HASH_BITS), []
    words = batch.words
    out.append((_scramble(words + np.uint64(1)) >> shift, batch.word_edges))
    pairs = words.copy()
    pairs[:-1] = np.where(words[1:] == words[:-1], np.uint64(1), words[:-1] + words[1:] * np.uint64(3))
    out.append(_within_texts(_scramble(pairs) >> shift, batch.word_edges, 2))
    runs = batch.data.astype(np.uint32)
    for i in (1, 2, 3):
        runs[:-i] |= batch.data[i:].astype(np.uint32) << np.uint32(8 * i)
    runs *= np.uint32(2654435761)
    runs >>= np.uint32(32 - HASH_BITS)
    out.append(_within_texts(runs, batch.edges, 4))
    return out


def _sums(weights: np.ndarray, features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Total weight of each text's features; a text's total does not depend on the texts around it."""
    return np.array([weights[features[a:b]].sum(dtype=float) for a, b in zip(edges, edges[1:])])


def raw_scores(batch: Batch, weights: np.ndarray) -> np.ndarray:
    """Linear score of each text: the mean weight of its features per family, plus the bias."""
    score, columns = np.full(len(batch.edges) - 1, weights[-1, 0], float), np.ascontiguousarray(weights[:-1].T)
    for family, (features, edges) in enumerate(hashed_features(batch)):
        score += _sums(columns[family], features, edges) / np.maximum(np.diff(edges), 1)
    return score


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(texts: list[str], good: np.ndarray) -> tuple[np.ndarray, float, float] | None:
    """Feature weights and the slope and offset that turn scores into probabilities; None without both kinds."""
    good = np.asarray(good, float)
    held = np.arange(len(good)) % CALIBRATION_SHARE == 0
    if min(good[held].sum(), (1 - good)[held].sum(), good[~held].sum(), (1 - good)[~held].sum()) < 1:
        return None
    weights = np.zeros(((1 << HASH_BITS) + 1, 3))
    sums = np.full_like(weights, 1e-6)
    blocks = []
    for at in range(0, len(texts), 64):
        block = np.arange(at, min(at + 64, len(texts)))
        block = block[~held[block]]
        if len(block):
            features = []
            for found, edges in hashed_features(Batch(pa.array([texts[i] for i in block], pa.large_string()))):
                size = np.diff(edges)
                row = np.repeat(np.arange(len(size), dtype=np.int64), size)
                key, n = np.unique((row << HASH_BITS) + found[:edges[-1]].astype(np.int64), return_counts=True)
                row = key >> HASH_BITS
                feature = (key & ((1 << HASH_BITS) - 1)).astype(np.int32)
                features.append((row.astype(np.uint8), feature, n / size[row]))
            blocks.append((features, good[block]))
    balance = np.array([0.5 / max((1 - good)[~held].mean(), 1e-9), 0.5 / max(good[~held].mean(), 1e-9)])
    for _ in range(EPOCHS):
        for features, y in blocks:
            score = np.full(len(y), weights[-1, 0])
            for family, (row, feature, x) in enumerate(features):
                score += np.bincount(row, weights[feature, family] * x, len(y))
            error = (_sigmoid(score) - y) * balance[y.astype(int)]
            for family, (row, feature, x) in enumerate(features):
                slope = np.bincount(feature, error[row] * x, 1 << HASH_BITS)
                used = np.flatnonzero(slope)
                sums[used, family] += slope[used] ** 2
                weights[used, family] -= STEP * slope[used] / np.sqrt(sums[used, family])
            sums[-1, 0] += error.sum() ** 2
            weights[-1, 0] -= STEP * error.sum() / np.sqrt(sums[-1, 0])
    score, y = raw_scores(Batch(pa.array([t for t, h in zip(texts, held) if h], pa.large_string())), weights), good[held]
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    inputs, fit = np.stack([score, np.ones_like(score)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(inputs @ fit)
        bend = inputs.T @ (inputs * (p * (1 - p) + 1e-9)[:, None]) + 1e-6 * np.eye(2)
        fit -= np.clip(np.linalg.solve(bend, inputs.T @ (p - goal)), -1, 1)
    return weights.astype(np.float32), float(fit[0]), float(fit[1])


def train_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float] | None:
    """Fits on at most TRAINING_DOCUMENTS labelled documents of at most TRAINING_CHARACTERS, the same ones in every run.

    Of several texts under one id the smallest trains.  The fit runs in one task, so only the model reaches the driver.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    so_far = F.sum(F.coalesce(F.length("text"), F.lit(0))).over(W.orderBy(F.xxhash64("doc_id"), "doc_id"))
    texts = texts.withColumn("so_far", so_far).where(F.col("so_far") <= TRAINING_CHARACTERS).drop("so_far")

    def fit(rows: pa.Table) -> pa.Table:
        ids, found, quality = (rows[c].to_pylist() for c in ("doc_id", "text", "quality"))
        order = sorted(range(len(ids)), key=lambda i: (zlib.crc32(str(ids[i]).encode()), found[i] or "", quality[i]))
        model = fit_quality([found[i] or "" for i in order], np.array([quality[i] for i in order]))
        models = [] if model is None else [{"weights": model[0].tobytes(), "slope": model[1], "offset": model[2]}]
        return pa.Table.from_pylist(models, pa.schema([("weights", pa.binary()), ("slope", pa.float64()), ("offset", pa.float64())]))

    labelled = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    models = labelled.groupBy().applyInArrow(fit, "weights binary, slope double, offset double").collect()
    return next(((np.frombuffer(m["weights"], np.float32).reshape(-1, 3), m["slope"], m["offset"]) for m in models), None)


def judge_quality(text: Column, model: tuple[np.ndarray, float, float] | None) -> Column:
    """Struct of STATS, ``probability`` of being good, ``base_failed`` and ``kept``."""
    fields = [*((name, pa.int64()) for name in STATS), ("probability", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())]

    def verdicts(texts: pa.Array) -> pa.Array:
        batch = Batch(texts)
        found = text_statistics(batch)
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        chance = np.ones(len(texts)) if model is None else _sigmoid(raw_scores(batch, model[0]) * model[1] + model[2])
        columns = [*found.values(), chance, failed, ~failed & (chance >= MIN_PROBABILITY)]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "probability double, base_failed boolean, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([verdicts(part) for part in text_slices(texts)])

    return judge(text)


def keep_good_documents(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """The documents that pass the fixed rules and the classifier, with their own columns."""
    verdict = judge_quality(F.col("text"), train_quality(labelled_docs, labels))
    return docs.withColumn("_quality", verdict).where("_quality.kept").drop("_quality")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    judged = docs.select("doc_id", judge_quality(F.col("text"), model).alias("q"))
    return judged.select("doc_id", *(f"q.{c}" for c in STATS), "q.base_failed", "q.kept", "q.probability")
