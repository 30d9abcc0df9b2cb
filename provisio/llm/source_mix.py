"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in shuffled (hashed) order.  A document's virtual finish time is the source's
cumulative words up to and including it, divided by the source's target; a source that is repeated queues again behind
itself.  Sorted by finish time the queues interleave in proportion to the targets, and cutting the sorted sequence where
the total budget is spent leaves every source at its target.  The document that a source is serving at the cut gives
the words served until then.

Running totals use HASH_RANGES ranges of the shuffled order per source, so a source holding a third of all rows is
spread over as many tasks.

Defined results: a null text has no words and is never taken; rows without a source form one source; equal rows are
queued one by one; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from provisio.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most times that a source may be read.
BUDGET_SHARE, MAX_PASSES = 1.5, 2
HASH_RANGES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words, from rows of (mix_source, mix_size).

    Sources by name, null last, weigh 5, 2, 1 and so on in turn.  A target never exceeds MAX_PASSES times the source's
    size; what is cut there goes to the others by weight.  So ``target = min(cap, weight * level)`` with one level for
    all, found from running sums over the sources ordered by cap per weight.
    """
    totals = sizes.groupBy("mix_source").agg(F.sum("mix_size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * MAX_PASSES)
    weighed = weighed.withColumn("ratio", F.col("cap") / F.col("weight"))
    everyone, full = W.partitionBy(), W.orderBy("ratio").rangeBetween(W.unboundedPreceding, W.currentRow)
    budget = F.sum("source_size").over(everyone) * BUDGET_SHARE
    sums = weighed.select("*", budget.alias("budget"), F.sum("cap").over(full).alias("cap_sum"),
                          (F.sum("weight").over(everyone) - F.sum("weight").over(full)).alias("others"))
    at_cap = F.col("cap_sum") + F.col("ratio") * F.col("others") <= F.col("budget")
    level = (F.col("budget") - F.coalesce(F.max(F.when(at_cap, F.col("cap_sum"))).over(everyone), F.lit(0))) / F.coalesce(
        F.min(F.when(at_cap, F.col("others"))).over(everyone), F.sum("weight").over(everyone))
    return sums.select("mix_source", "source_size", F.when(at_cap, F.col("cap")).otherwise(
        F.col("weight") * level).cast("double").alias("target"))


def queue_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Every document with ``mix``: size, source_size, target, queue time of its words and words ``taken``.

    ``keep`` names the columns to carry along (all by default).
    """
    kept = docs.columns if keep is None else list(keep)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    spot = F.xxhash64(F.lit("mix"), id_col, text_col)
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(source_col).alias("mix_source"), size.alias("mix_size"),
                       spot.alias("mix_spot")).withColumn("mix_range", F.pmod("mix_spot", F.lit(HASH_RANGES)))
    ranges = rows.groupBy("mix_source", "mix_range").agg(F.sum("mix_size").alias("mix_size"))
    before = W.partitionBy("mix_source").orderBy("mix_range").rowsBetween(W.unboundedPreceding, -1)
    starts = ranges.select("mix_source", "mix_range", F.coalesce(F.sum("mix_size").over(before), F.lit(0)).alias("range_start"))
    starts = starts.alias("s").join(source_targets(ranges).alias("t"), F.expr("s.mix_source <=> t.mix_source")).select(
        "s.*", "source_size", "target")
    joined = rows.alias("r").join(starts.alias("s"), F.expr(
        "r.mix_range = s.mix_range AND r.mix_source <=> s.mix_source")).select("r.*", "range_start", "source_size", "target")
    within = W.partitionBy("mix_range", "mix_source").orderBy("mix_spot", "mix_size").rowsBetween(W.unboundedPreceding, W.currentRow)
    finish = F.col("range_start") + F.sum("mix_size").over(within)
    timed = joined.select("doc", "mix_size", "source_size", "target", finish.alias("finish"))
    words_at_cut = F.round("target").cast("long")
    served = lambda turn: F.greatest(F.lit(0), F.least(
        F.col("mix_size"), words_at_cut - (F.col("finish") - F.col("mix_size") + F.col("source_size") * turn)))
    taken: Column = sum((served(turn) for turn in range(1, MAX_PASSES)), served(0))
    return timed.select("doc", F.struct(
        F.col("mix_size").alias("size"), "source_size", "target",
        F.when(F.col("target") > 0, F.col("finish") / F.col("target")).alias("finish_time"), taken.alias("taken")).alias("mix"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed corpus in queue order, with the columns of ``docs``.

    A document read twice appears twice.  One that the budget cuts keeps its leading words up to the cut.
    """
    queued = queue_documents(docs, id_col, source_col, text_col).where("mix.taken > 0")
    turns = F.expr("transform(sequence(0, cast((mix.taken - 1) div mix.size as int)), "
                   "t -> struct(t AS turn, least(mix.size, mix.taken - t * mix.size) AS words))")
    passes = queued.select("doc", "mix", F.explode(turns).alias("pass"))
    passes = passes.orderBy(F.expr("mix.finish_time + pass.turn * mix.source_size / mix.target"))
    parts = F.expr(f"length(split(doc.`{text_col}`, r'(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])', cast(pass.words + 1 + lead as int))[pass.words + lead])")
    lead = F.when(F.col(f"doc.`{text_col}`").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    passes = passes.withColumn("lead", lead)
    cut = F.expr(f"left(doc.`{text_col}`, length(doc.`{text_col}`) - rest)")
    passes = passes.withColumn("rest", parts)
    whole = F.col("pass.words") == F.col("mix.size")
    return passes.select(*(F.when(whole, F.col(f"doc.`{c}`")).otherwise(cut).alias(c) if c == text_col
                           else F.col(f"doc.`{c}`") for c in docs.columns))


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix reads, in queue order."""
    docs = read_table(spark, folder, "documents")
    queued = queue_documents(docs, keep=("doc_id",))
    return queued.orderBy("mix.finish_time").select(
        "doc.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.finish_time")
