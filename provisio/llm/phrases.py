"""Phrases whose words belong together, mined from a suffix tree that is built in independent parts.

Every word starts a suffix, cut after as many words as a phrase may have.  Suffixes are divided by their leading words:
a prefix with more suffixes than a group may hold is extended by a word until its parts fit, and prefixes are then dealt
to groups.  Each group builds the subtree below its prefixes on its own: equal suffixes are its leaves, and a node's
count is the total of the leaves below it.

Counts are per language (``und`` where none is given).  A phrase counts everywhere it occurs within a piece, which ends
at punctuation, at a line end or with its text.  A phrase is scored at its weakest cut in two: the square of its count
over the product of its parts' counts, in millionths.  Phrases that mostly occur inside a longer one are left out.

Defined results: a null or empty text has no words; repeated rows count each; ties go to the more frequent phrase, then
to the first in byte order; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from provisio.llm.resampling import crc32_of
from provisio.llm.slices import text_slices
from provisio.llm.words import Words
from provisio.session import materialize
from provisio.sources.tables import read_table

MIN_WORDS, MAX_WORDS, MIN_COUNT, INSIDE_PERCENT, LISTED = 2, 3, 10, 50, 2000
#: Suffixes that one group holds in memory, some 25 bytes each.
GROUP_SUFFIXES = 2_000_000
SLICE_BYTES = 1 << 23

#: Per number of words, the prefixes of a language that are too frequent for one group.
Heavy = dict[str, list[pa.Array]]


def _pieces(batches: Iterator[pa.RecordBatch], heavy: Heavy) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Words of each language, slice by slice, with the length of the longest heavy prefix that starts at each word."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)):
            for part in text_slices(batch.column(1).filter(pc.equal(batch.column(0), lang)), SLICE_BYTES):
                words = Words(part, between=b" \t", breaks=b".,;:!?\n\x0b\x0c\r", lower=True)
                depth = np.zeros(len(words), np.int8)
                for n, prefixes in enumerate(heavy.get(lang.as_py(), []), 1):
                    known = pc.is_in(words.runs(n), value_set=prefixes).to_numpy(zero_copy_only=False)
                    depth[known & (depth == n - 1) & words.reaches(n)] = n
                yield lang.as_py(), words, depth


def count_prefixes(n: int, heavy: Heavy) -> Callable:
    """Per slice, how often each prefix of ``n`` words occurs, of those that go on from a heavy one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, depth in _pieces(batches, heavy):
            found = words.runs(n).filter(pa.array((depth == n - 1) & words.reaches(n))).value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found.field(0).cast(pa.string()), found.field(1)],
                                             ["lang", "phrase", "n"])
    return count


def deal_suffixes(groups: int, heavy: Heavy, max_words: int) -> Callable:
    """Suffixes of two words or more, joined by line ends, for the group of their shortest prefix that is not heavy."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, depth in _pieces(batches, heavy):
            group = np.full(len(words), -1, np.int64)
            for n in range(1, max_words + 1):
                ours = (depth == n - 1) & words.reaches(max(n, 2))
                prefixes = words.runs(n).filter(pa.array(ours)).dictionary_encode()
                group[ours] = (crc32_of(prefixes.dictionary) % np.uint32(groups))[prefixes.indices.to_numpy()]
            order = np.argsort(group, kind="stable")
            order = order[np.searchsorted(group[order], 0):]
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            suffixes = pa.LargeListArray.from_arrays(pa.array([*starts, len(order)], pa.int64()), words.runs(max_words).take(pa.array(order)))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(starts), pa.string()), pa.array(group[order][starts]),
                pc.binary_join(suffixes, pa.scalar(b"\n", pa.large_binary())).cast(pa.binary())], ["lang", "part", "suffixes"])
    return deal


def without_last_word(phrases: pa.Array) -> pa.Array:
    """Phrases of two words or more without their last one."""
    at = np.frombuffer(phrases.buffers()[1], np.int64, len(phrases) + 1, phrases.offset * 8)
    data = np.frombuffer(phrases.buffers()[2], np.uint8)[at[0]:at[-1]]
    at, spaces = at - at[0], np.flatnonzero(data == 0x20)
    ends = spaces[np.searchsorted(spaces, at[1:]) - 1]
    turns = np.zeros(len(data), np.int8)
    turns[at[:-1]] = 1
    turns[ends] = -1
    kept = data[np.cumsum(turns, dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.large_binary(), len(phrases), [None, pa.py_buffer(np.concatenate(([0], np.cumsum(ends - at[:-1])))), pa.py_buffer(kept)])


def count_subtrees(heavy: Heavy, min_words: int, max_words: int, min_count: int) -> Callable:
    """Counts of the nodes below one group's prefixes: leaves first, then each level from the totals below it."""
    def count(table: pa.Table) -> pa.Table:
        lang = table.column("lang")[0].as_py()
        suffixes = pa.concat_arrays([pc.split_pattern(s.cast(pa.large_binary()), "\n").flatten() for s in table.column("suffixes").chunks])
        leaves = suffixes.value_counts()
        phrases, counts, found = leaves.field(0), leaves.field(1), []
        for n in range(max_words, min_words - 1, -1):
            here = pc.equal(pc.count_substring(phrases, " "), n - 1)
            level = phrases.filter(here)
            frequent = pc.greater_equal(counts.filter(here), min_count)
            found.append(pa.table({"phrase": level.filter(frequent), "a": counts.filter(here).filter(frequent)}))
            if n > min_words:
                shorter = pc.invert(here)
                parents = pa.concat_arrays([phrases.filter(shorter), without_last_word(level)])
                totals = pa.table({"phrase": parents, "a": pa.concat_arrays([counts.filter(shorter), counts.filter(here)])})
                totals = totals.group_by("phrase").aggregate([("a", "sum")]).combine_chunks()
                phrases, counts = (pa.concat_arrays(totals.column(c).chunks) if len(totals) else totals.column(c).combine_chunks()
                                   for c in ("phrase", "a_sum"))
        nodes = pa.concat_tables(found)
        for prefixes in heavy.get(lang, []):
            nodes = nodes.filter(pc.invert(pc.is_in(nodes["phrase"], value_set=prefixes)))
        return pa.table({"lang": pa.array([lang] * len(nodes), pa.string()), "phrase": nodes["phrase"].cast(pa.string()),
                         "a": nodes["a"].cast(pa.int64())})
    return count


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_words: int = MIN_WORDS,
                  max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Counts per language of all phrases and of all words that occur ``min_count`` times or more.

    The words' table has one row more per language, with a NULL phrase, for the rest of its words.  Prefixes too heavy
    for a group are known to the driver and to every task; there are at most all words over ``group_suffixes`` of them.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    heavy: Heavy = {}
    words, counted = None, []
    for n in range(1, max_words + 1):
        totals = texts.mapInArrow(count_prefixes(n, heavy), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
        if words is None:
            words = totals = materialize(totals.groupBy("lang", F.when(F.col("a") >= min_count, F.col("phrase")).alias("phrase")).agg(F.sum("a").alias("a")))
        over = totals.where((F.col("a") > group_suffixes) & F.col("phrase").isNotNull())
        rows = over.collect()
        if not rows:
            break
        if n >= min_words:
            counted += [tuple(r) for r in rows if r["a"] >= min_count]
        for lang in {r["lang"] for r in rows}:
            ours = pa.array([r["phrase"].encode() for r in rows if r["lang"] == lang], pa.large_binary())
            heavy.setdefault(lang, []).append(ours)
    total = words.agg(F.sum("a")).first()[0] or 0
    groups = 1 + 2 * total // group_suffixes
    dealt = texts.mapInArrow(deal_suffixes(groups, heavy, max_words), "lang string, part long, suffixes binary")
    phrases = dealt.groupBy("lang", "part").applyInArrow(
        count_subtrees(heavy, min_words, max_words, min_count), "lang string, phrase string, a long")
    if counted:
        phrases = phrases.unionByName(docs.sparkSession.createDataFrame(counted, "lang string, phrase string, a long"))
    return materialize(phrases), words


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_words: int = MIN_WORDS,
                 max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT,
                 listed: int = LISTED, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``listed`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n`` all words of the language.  A phrase
    goes where ``inside_percent`` or more of its occurrences lie in one longer phrase.
    """
    phrases, words = phrase_counts(docs, lang_col, text_col, min_words, max_words, min_count, group_suffixes)
    # A part occurs at least as often as its phrase; single words may be phrases too where min_words is 1.
    parts = phrases.where(F.instr("phrase", " ") > 0).unionByName(words.where("phrase IS NOT NULL"))
    split = phrases.withColumn("w", F.split("phrase", " "))
    cuts = split.where(F.size("w") > 1).select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left"),
                       F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    exact = {c: f"cast({c} as decimal(19,0))" for c in "alr"}
    score = F.expr(f"1000000 * ({exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(f"""flatten(transform(sequence({min_words}, size(w) - 1),
        n -> transform(sequence(1, size(w) - n + 1), i -> array_join(slice(w, i, n), ' '))))""")
    longer = split.where(F.size("w") > min_words).select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))

    best = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    first = own.withColumn("place", F.row_number().over(W.partitionBy("lang", share).orderBy(*best))).where(F.col("place") <= listed)
    ranked = first.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= listed)
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
