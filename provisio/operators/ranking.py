"""Exact ranks, running totals and order statistics without a one-partition window.

The building block is :func:`running_totals`: over a table with one row per
distinct ordered value (and its counts), it adds inclusive running sums in value
order, per group.  It works in three steps:

1. approximate quantiles of the ordered value cut each group into ranges of
   similar size (the quantiles only balance work; results stay exact);
2. per-range totals (a small table: groups x ranges) give each range its offset
   through a window over that small table;
3. a window partitioned by (group, range) takes the running sum inside each
   range and adds the offset.

No step collects a group into one task or passes rows through the driver.
Ranks, quantile groups, ROC points, AUC, KS and exact quartiles are all built
on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values per group, each summed by its own task.
RANGES = 64


def running_totals(df: DataFrame, by: Sequence[str], order_col: str, measures: Sequence[str],
                   n_ranges: int = RANGES) -> DataFrame:
    """Add ``cum_<m>`` (inclusive running sum in ascending ``order_col``) and ``tot_<m>`` per group.

    ``df`` must hold one row per (``by``, ``order_col``); ``order_col`` is numeric and not NULL.
    """
    by = list(by)
    v = F.col(order_col)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    edges = df.groupBy(*by).agg(F.percentile_approx(v, probs, 100 * n_ranges).alias("_edges"))
    df = df.join(edges, by) if by else df.crossJoin(F.broadcast(edges))
    df = df.withColumn("_range", F.size(F.filter("_edges", lambda e: e < v))).drop("_edges")

    range_tot = df.groupBy(*by, "_range").agg(*[F.sum(m).alias(f"_rt_{m}") for m in measures])
    w_off = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by)
    offsets = range_tot.select(
        *by, "_range",
        *[F.coalesce(F.sum(f"_rt_{m}").over(w_off), F.lit(0)).alias(f"_off_{m}") for m in measures],
        *[F.sum(f"_rt_{m}").over(w_all).alias(f"tot_{m}") for m in measures],
    )
    w_in = Window.partitionBy(*by, "_range").orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(offsets, [*by, "_range"], "inner")
    out = out.withColumns({f"cum_{m}": F.sum(m).over(w_in) + F.col(f"_off_{m}") for m in measures})
    return out.drop("_range", *[f"_off_{m}" for m in measures])


def value_counts(df: DataFrame, by: Sequence[str], value: str | Column, extra: dict | None = None) -> DataFrame:
    """One row per (by, value) with ``n`` and optional extra sums; NULL values dropped."""
    v = F.col(value) if isinstance(value, str) else value
    e = {k: F.sum(c) for k, c in (extra or {}).items()}
    return df.where(v.isNotNull()).groupBy(*by, v.alias("_v")).agg(
        F.count(F.lit(1)).alias("n"), *[c.alias(k) for k, c in e.items()])


def midrank_groups(df: DataFrame, value: str, k: int, by: Sequence[str] = (), out: str = "group") -> DataFrame:
    """Quantile groups ``floor(midrank * k / (n + 1))`` with ties sharing a group; NULL stays NULL.

    ``midrank`` is the mean position a value occupies in ascending order (from 1)
    among the group's non-NULL values.
    """
    edges = group_edges(value_counts(df, by, value), k, by)
    return in_group(df, edges, value, by, out)


def grouped_values(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """``counts`` (one row per value ``_v`` with its count ``n``) with each value's quantile group ``g`` of ``k``."""
    place = F.col("cum_n") - F.col("n") + (F.col("n") + 1) / 2.0
    return running_totals(counts, by, "_v", ["n"]).withColumn("g", F.floor(place * k / (F.col("tot_n") + 1)).cast("int"))


def group_edges(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group, ``edges``: lowest and highest value and number of each quantile group, ascending; at most ``k`` + 1."""
    ends = grouped_values(counts, k, by).groupBy(*by, "g").agg(F.max("_v").alias("upto"), F.min("_v").alias("least"))
    return ends.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("upto", "g", "least"))).alias("edges"))


def in_group(df: DataFrame, edges: DataFrame, value: str, by: Sequence[str] = (), out: str = "group") -> DataFrame:
    """The quantile group of each row, looked up in the few edges of its ``by`` group; the rows stay where they are."""
    by = list(by)
    joined = df.join(F.broadcast(edges), by, "left") if by else df.join(F.broadcast(edges), how="left")
    found = F.try_element_at(F.filter("edges", lambda e: e["upto"] >= F.col(value)), F.lit(1))["g"]
    return joined.withColumn(out, F.when(F.col(value).isNotNull(), found)).drop("edges")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Quantiles from the empirical distribution with averaging, per group.

    With n sorted values and np = n*p: if np is an integer j the quantile is
    (x_j + x_{j+1}) / 2, else x at ceil(np).  On 1, 2, 3, 4 the quartiles are
    1.5, 2.5 and 3.5.  Groups with no values are absent.
    """
    by = list(by)
    vc = value_counts(df, by, value)
    rt = running_totals(vc, by, "_v", ["n"])
    aggs = []
    tot = F.col("tot_n")
    for p, name in zip(probs, names):
        np_ = tot * p
        j = F.floor(np_)
        is_int = np_ == j
        lo_pos = F.when(is_int, j).otherwise(F.ceil(np_))
        hi_pos = F.when(is_int, j + 1).otherwise(F.ceil(np_))
        lo_pos = F.greatest(lo_pos, F.lit(1))
        hi_pos = F.least(hi_pos, tot)
        aggs.append(((F.min(F.when(F.col("cum_n") >= lo_pos, F.col("_v")))
                      + F.min(F.when(F.col("cum_n") >= hi_pos, F.col("_v")))) / 2.0).alias(name))
    return rt.groupBy(*by).agg(*aggs)


def class_curve(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: counts of positives and negatives and cumulative counts from the top.

    Adds ``n1``, ``n0`` (at the value), ``ge1``, ``ge0`` (score >= value),
    ``lt1``, ``lt0`` (score < value) and the class totals ``tot1``, ``tot0``.
    """
    by = list(by)
    vc = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        *by, F.col(score).alias("_v")
    ).agg(F.count_if(F.col(label) == 1).alias("n1"), F.count_if(F.col(label) == 0).alias("n0"))
    rt = running_totals(vc, by, "_v", ["n1", "n0"])
    return rt.select(
        *by, F.col("_v").alias("score"), "n1", "n0",
        (F.col("tot_n1") - F.col("cum_n1") + F.col("n1")).alias("ge1"),
        (F.col("tot_n0") - F.col("cum_n0") + F.col("n0")).alias("ge0"),
        (F.col("cum_n1") - F.col("n1")).alias("lt1"),
        (F.col("cum_n0") - F.col("n0")).alias("lt0"),
        F.col("tot_n1").alias("tot1"), F.col("tot_n0").alias("tot0"),
    )


def auc_from_curve(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """AUC with ties counted one half: P(score of a positive > score of a negative)."""
    num = F.sum(F.col("n1") * (F.col("lt0") + 0.5 * F.col("n0")))
    den = F.first("tot1") * F.first("tot0")
    return curve.groupBy(*by).agg(F.when(den > 0, num / den).alias("auc"))
