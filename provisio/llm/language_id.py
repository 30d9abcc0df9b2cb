"""Language identification with segmentation-marginalised unigrams.

A public tokenizer's vocabulary supplies word pieces.  Each language has a probability for every piece; the probability
of a word is the sum over all ways to cut it into pieces, computed by the forward algorithm, and that of a text the
product over its words.  Expectation maximisation learns the piece probabilities from labelled texts, again over all
segmentations.  Words are scored once per batch for all languages together.

Defined results: a null text or one without letters is ``und`` with score 0, as is every text when nothing is labelled;
letters missing from the vocabulary count as rare pieces; words over LONGEST_WORD letters are scored in stretches.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from provisio.llm.slices import text_slices
from provisio.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_WORD = 32
WORDS = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
#: Labelled documents read per language at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 300
ROUNDS, UNSEEN, RARE_LETTER = 3, 0.01, 1e-6
#: Distinct words whose segmentations are held in memory at once.
WORDS_AT_ONCE = 20000
WORD_START = "▁"


@cache
def _pieces(vocabulary: str) -> tuple[ahocorasick.Automaton, np.ndarray]:
    """The vocabulary's pieces as an automaton that gives piece numbers, and the length of each piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    found, lengths = ahocorasick.Automaton(), np.ones(model.get_piece_size(), np.int64)
    for i in range(len(lengths)):
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)):
            piece = model.id_to_piece(i)
            found.add_word(piece, i)
            lengths[i] = len(piece)
    found.make_automaton()
    return found, lengths


class Segmentations:
    """Every way to cut a list of words into pieces, as edges between positions."""

    def __init__(self, words: list[str], vocabulary: str):
        automaton, lengths = _pieces(vocabulary)
        text = "".join(f"{WORD_START}{w}\n" for w in words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.first = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
        self.last, self.positions = self.first + sizes, len(text)
        found = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64).reshape(-1, 2)
        self.end, self.piece = found[:, 0] + 1, found[:, 1]
        self.start = self.end - lengths[self.piece]
        depth = self.end - self.first[np.searchsorted(self.first, self.end - 1, side="right") - 1]
        self.order = np.argsort(depth, kind="stable")
        self.steps = np.searchsorted(depth[self.order], np.arange(sizes.max(initial=0) + 2))
        self.sizes = sizes

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of reaching each position from the start of its word, per language."""
        reach = np.zeros((self.positions + 1, chances.shape[1]))
        reach[self.first] = 1
        for k in range(1, len(self.steps) - 1):
            here = self.first[self.sizes >= k] + k
            reach[here] += reach[here - 1] * RARE_LETTER
            edges = self.order[self.steps[k]:self.steps[k + 1]]
            if len(edges):
                ends = self.end[edges]
                new = np.flatnonzero(np.diff(ends, prepend=-1))
                reach[ends[new]] += np.add.reduceat(reach[self.start[edges]] * chances[self.piece[edges]], new)
        return reach

    def expected_counts(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each language uses each piece, if its words occur ``times``, over all segmentations."""
        reach, rest = self.forward(chances), np.zeros((self.positions + 1, chances.shape[1]))
        rest[self.last] = times / np.maximum(reach[self.last], 1e-300)
        for k in range(len(self.steps) - 2, 0, -1):
            here = self.first[self.sizes >= k] + k
            edges = self.order[self.steps[k]:self.steps[k + 1]]
            np.add.at(rest, self.start[edges], rest[self.end[edges]] * chances[self.piece[edges]])
            rest[here - 1] += rest[here] * RARE_LETTER
        used = reach[self.start] * chances[self.piece] * rest[self.end]
        return np.stack([np.bincount(self.piece, used[:, i], len(chances)) for i in range(chances.shape[1])], 1)


def fit_languages(texts: list[str], languages: list[str], vocabulary: str) -> tuple[list[str], np.ndarray]:
    """Language names and the probability of every piece in each, by expectation maximisation."""
    names = sorted(set(languages))
    counts: dict[str, np.ndarray] = {}
    for text, language in zip(texts, languages):
        for word in WORDS.findall(text.lower()):
            if word not in counts:
                counts[word] = np.zeros(len(names))
            counts[word][names.index(language)] += 1
    words = list(counts)
    parts = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
    chances = np.full((len(_pieces(vocabulary)[1]), len(names)), 1 / len(_pieces(vocabulary)[1]))
    cuts = [(Segmentations(part, vocabulary), np.array([counts[w] for w in part])) for part in parts]
    for _ in range(ROUNDS):
        used = sum((cut.expected_counts(chances, times) for cut, times in cuts), np.full_like(chances, UNSEEN))
        chances = used / used.sum(axis=0)
    return names, chances


def score_texts(texts: list[str | None], names: list[str], chances: np.ndarray, vocabulary: str) -> list[tuple[str, float]]:
    """(language, posterior probability) of each text."""
    words = [WORDS.findall(t.lower()) if t else [] for t in texts]
    coded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    logs = np.zeros((len(distinct), len(names)))
    for at in range(0, len(distinct), WORDS_AT_ONCE):
        cut = Segmentations(distinct[at:at + WORDS_AT_ONCE], vocabulary)
        logs[at:at + WORDS_AT_ONCE] = np.log(np.maximum(cut.forward(chances)[cut.last], 1e-300))
    edges = np.concatenate(([0], np.cumsum([len(w) for w in words])))
    totals = np.concatenate((np.zeros((1, len(names))), np.cumsum(logs[coded.indices.to_numpy()], axis=0)))
    totals = totals[edges[1:]] - totals[edges[:-1]]
    best = totals.argmax(axis=1)
    sure = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    return [(names[b], float(s)) if w else (UNDETERMINED, 0.0) for b, s, w in zip(best, sure, words)]


def train_languages(docs: DataFrame, vocabulary: str) -> tuple[list[str], np.ndarray] | None:
    """Fits on at most TRAINING_DOCUMENTS of the given rows per non-null ``lang``; None if there are none.

    Of several texts under one id and language the smallest trains.
    """
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TRAINING_DOCUMENTS)
    texts = docs.where("text IS NOT NULL").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    rows = texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["text"]))
    return fit_languages([r["text"] for r in rows], [r["lang"] for r in rows], vocabulary) if rows else None


def identify_language(text: Column, model: tuple[list[str], np.ndarray] | None, vocabulary: str) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""
    @F.arrow_udf("lang_pred string, score double")
    def of(texts: pa.Array) -> pa.Array:
        found = [(UNDETERMINED, 0.0)] * len(texts) if model is None else [
            x for part in text_slices(texts) for x in score_texts(part.to_pylist(), *model, vocabulary)]
        columns = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return of(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents (``held_out``) never trains the model."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_languages(docs.where(~held_out), vocabulary)
    found = identify_language(F.col("text"), model, vocabulary)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
