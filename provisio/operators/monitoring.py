"""Validation and monitoring: discrimination (ROC, AUC, KS, gains, DeLong), stability (PSI, CSI),
accuracy, association, t tests, champion-challenger arms, history smoothing and drift alerts.

Rank-based statistics come from exact per-value class counts and distributed
running totals (:mod:`provisio.operators.ranking`).  Only aggregated, bounded
rows reach the p-value functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio.functions import pvalues
from provisio.functions.exprs import ladder, safe_div
from provisio.operators.features import uniform_from_id
from provisio.operators.ranking import auc_from_curve, class_curve, group_edges, in_group, midrank_groups, value_counts


def roc_points(df: DataFrame, score: str = "pd", label: str = "y") -> DataFrame:
    """One row per distinct score (descending order intended): TPR, FPR at threshold >= score, AUC and Gini."""
    curve = class_curve(df, score, label)
    auc = auc_from_curve(curve)
    pts = curve.select("score", safe_div(F.col("ge1"), F.col("tot1")).alias("tpr"),
                       safe_div(F.col("ge0"), F.col("tot0")).alias("fpr"))
    return pts.crossJoin(F.broadcast(auc)).withColumn("gini", 2 * F.col("auc") - 1)


def ks_test(df: DataFrame, score: str = "pd", label: str = "y") -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance between classes with its asymptotic p-value."""
    curve = class_curve(df, score, label)
    f1 = safe_div(F.col("lt1") + F.col("n1"), F.col("tot1"))
    f0 = safe_div(F.col("lt0") + F.col("n0"), F.col("tot0"))
    one = curve.agg(F.max(F.abs(f1 - f0)).alias("ks"), F.first("tot1").cast("bigint").alias("n1"),
                    F.first("tot0").cast("bigint").alias("n0"))
    n1, n0 = F.col("n1"), F.col("n0")
    x = F.sqrt(n1 * n0 / (n1 + n0)) * F.col("ks")
    return one.withColumn("p_value", F.when((n1 > 0) & (n0 > 0), pvalues.ks_q(x))).select(
        "ks", F.coalesce(n1, F.lit(0)).cast("bigint").alias("n1"), F.coalesce(n0, F.lit(0)).cast("bigint").alias("n0"),
        "p_value")


def gains_curve(df: DataFrame, score: str = "pd", label: str = "y", groups: int = 10) -> DataFrame:
    """Cumulative share of defaults against share of loans, riskiest first, by score decile."""
    g = midrank_groups(df.select(F.col(score), F.col(label), (-F.col(score)).alias("_neg")), "_neg", groups,
                       out="_grp")
    per = g.where(F.col("_grp").isNotNull()).groupBy((F.col("_grp") + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if(F.col(label) == 1).alias("n_defaults"))
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    wa = Window.partitionBy()
    return per.select(
        "decile", "n_loans", "n_defaults",
        (100.0 * F.sum("n_loans").over(w) / F.sum("n_loans").over(wa)).alias("cum_pct_loans"),
        (100.0 * safe_div(F.sum("n_defaults").over(w), F.sum("n_defaults").over(wa))).alias("cum_pct_defaults"),
    )


def classification_metrics(df: DataFrame, score: str = "pd", label: str = "y", cutoff: float = 0.05) -> DataFrame:
    """Rates, MAE, RMSE and confusion counts with PD > cutoff as positive; a zero denominator gives NULL."""
    y, p = F.col(label).cast("double"), F.col(score)
    pos = p > cutoff
    one = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("actual_rate"), F.avg(p).alias("predicted_rate"),
        F.avg(F.abs(y - p)).alias("mae"), F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.count_if(pos & (y == 1)).alias("tp"), F.count_if(pos & (y == 0)).alias("fp"),
        F.count_if(~pos & (y == 0)).alias("tn"), F.count_if(~pos & (y == 1)).alias("fn"),
    )
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    one = one.withColumns({"precision": safe_div(tp, tp + fp), "recall": safe_div(tp, tp + fn)})
    pr, rc = F.col("precision"), F.col("recall")
    return one.withColumns({"f1": safe_div(2 * pr * rc, pr + rc), "accuracy": safe_div(tp + tn, n)})


def histogram(df: DataFrame, score: str = "pd", label: str = "y", bins: int = 20) -> DataFrame:
    """Equal-width bins on [0, 1] per class: bin = floor(pd / width) + 1, pd = 1 in the last bin."""
    b = F.least(F.floor(F.col(score) * bins) + 1, F.lit(bins)).cast("int")
    per = df.groupBy(F.col(label).cast("int").alias("y"), b.alias("bin")).agg(F.count(F.lit(1)).alias("n_loans"))
    return per.withColumn("pct", 100.0 * F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy("y")))


def t_test(df: DataFrame, value: str = "pd", label: str = "y") -> DataFrame:
    """Pooled and Satterthwaite two-sample t tests of ``value`` between label 1 and label 0."""
    v, y = F.col(value), F.col(label)
    one = df.agg(
        F.count(F.when(y == 1, v)).alias("n1"), F.count(F.when(y == 0, v)).alias("n0"),
        F.avg(F.when(y == 1, v)).alias("mean_1"), F.avg(F.when(y == 0, v)).alias("mean_0"),
        F.var_samp(F.when(y == 1, v)).alias("v1"), F.var_samp(F.when(y == 0, v)).alias("v0"),
    )
    n1, n0, v1, v0 = (F.col(c).cast("double") for c in ("n1", "n0", "v1", "v0"))
    ok = (n1 >= 2) & (n0 >= 2)
    sp2 = ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)
    se_p = F.sqrt(sp2 * (1 / n1 + 1 / n0))
    se_w = F.sqrt(v1 / n1 + v0 / n0)
    df_w = F.pow(v1 / n1 + v0 / n0, 2) / (F.pow(v1 / n1, 2) / (n1 - 1) + F.pow(v0 / n0, 2) / (n0 - 1))
    diff = F.col("mean_1") - F.col("mean_0")
    rows = one.select(F.inline(F.array(
        F.struct(F.lit("pooled").alias("method"), F.col("mean_1"), F.col("mean_0"),
                 F.when(ok, safe_div(diff, se_p)).alias("t"), F.when(ok, n1 + n0 - 2).alias("df")),
        F.struct(F.lit("satterthwaite").alias("method"), F.col("mean_1"), F.col("mean_0"),
                 F.when(ok, safe_div(diff, se_w)).alias("t"), F.when(ok, df_w).alias("df")),
    )))
    return rows.withColumn("p_value", pvalues.t_two_sided(F.col("t"), F.col("df"))).withColumns({
        "mean_1": F.when(F.col("df").isNotNull(), F.col("mean_1")),
        "mean_0": F.when(F.col("df").isNotNull(), F.col("mean_0")),
    })


def placement_values(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score its DeLong placement values: the share of negatives that a positive with it beats (``beats``) and
    the share of positives that beat a negative with it (``beaten``), ties half."""
    return class_curve(df, score, label).select(
        F.col("score").alias(score), safe_div(F.col("lt0") + 0.5 * F.col("n0"), F.col("tot0")).alias("beats"),
        safe_div(F.col("tot1") - F.col("lt1") - 0.5 * F.col("n1"), F.col("tot1")).alias("beaten"))


def delong(df: DataFrame, score_a: str, score_b: str, label: str = "y") -> DataFrame:
    """DeLong et al. (1988) comparison of two correlated AUCs on the same loans.

    Loans alike in both scores and the outcome are counted first, so that only these counts meet the placement values.
    """
    d = df.where(F.col(score_a).isNotNull() & F.col(score_b).isNotNull() & F.col(label).isNotNull())
    cells = d.groupBy(score_a, score_b, (F.col(label) == 1).alias("positive")).agg(F.count("*").alias("n"))
    for score, out in ((score_a, "a"), (score_b, "b")):
        placed = F.when(F.col("positive"), F.col("beats")).otherwise(F.col("beaten"))
        # Measured from the middle, squares lose no digits to the mean.
        cells = cells.join(placement_values(d, score, label), score).withColumn(out, placed - 0.5).drop("beats", "beaten")
    a, b, n = F.col("a"), F.col("b"), F.col("n")
    sums = {"n": n, "a": n * a, "b": n * b, "aa": n * a * a, "bb": n * b * b, "ab": n * a * b}
    one = cells.agg(*(F.coalesce(F.sum(F.when(F.col("positive") == side, x)), F.lit(0)).cast("double").alias(f"{k}{int(side)}")
                      for side in (True, False) for k, x in sums.items()))

    def spread(x: str, y: str, side: int) -> Column:
        """Sample covariance of two placement values among one class, over the number of its loans."""
        size = F.col(f"n{side}")
        return safe_div(F.col(f"{x}{y}{side}") - safe_div(F.col(f"{x}{side}") * F.col(f"{y}{side}"), size), size * (size - 1))

    auc_a, auc_b = (safe_div(F.col(f"{x}1"), F.col("n1")) + 0.5 for x in "ab")
    var_a, var_b, cov = (spread(x, y, 1) + spread(x, y, 0) for x, y in ("aa", "bb", "ab"))
    z = safe_div(auc_a - auc_b, F.sqrt(F.greatest(F.lit(0.0), var_a + var_b - 2 * cov)))
    out = one.select(auc_a.alias("auc_a"), auc_b.alias("auc_b"), F.sqrt(F.greatest(F.lit(0.0), var_a)).alias("se_a"),
                     F.sqrt(F.greatest(F.lit(0.0), var_b)).alias("se_b"), F.when((var_a + var_b - 2 * cov).isNotNull(), z).alias("z"))
    return out.withColumn("p_value", pvalues.norm_two_sided(F.col("z")))


def stability_bins(base: DataFrame, current: DataFrame, value: str, k: int = 10,
                   by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Bin base and current samples on the base's quantile groups.

    Base values get their midrank group.  A current value goes to the bin whose
    base range [min, max] holds it; below the first to bin 0; above or between
    to the next higher bin (the top bin above the base maximum).  NULL values
    get a NULL bin.
    """
    by, v = list(by), F.col(value)
    edges = group_edges(value_counts(base, by, value), k, by)
    c = current.join(F.broadcast(edges), by, "left") if by else current.join(F.broadcast(edges), how="left")
    above = F.try_element_at(F.filter("edges", lambda e: e["upto"] >= v), F.lit(1))["g"]
    first, last = (F.try_element_at("edges", F.lit(i)) for i in (1, -1))
    c = c.withColumn("bin", F.when(v < first["least"], F.lit(0)).when(v.isNotNull(), F.coalesce(above, last["g"]))).drop("edges")
    return in_group(base, edges, value, by, "bin"), c


def psi_table(base_bins: DataFrame, cur_bins: DataFrame, by: Sequence[str] = (), bin_col: str = "bin",
              floor_share: float = 0.0001) -> DataFrame:
    """Per bin: base and current shares (absent share = ``floor_share``) and ``(c - b) ln(c / b)``."""
    by = list(by)
    tagged = base_bins.select(*by, F.col(bin_col).alias("bin"), F.lit(1).alias("_base")).unionByName(
        cur_bins.select(*by, F.col(bin_col).alias("bin"), F.lit(0).alias("_base")))
    per = tagged.groupBy(*by, "bin").agg(F.count_if(F.col("_base") == 1).alias("nb"),
                                        F.count_if(F.col("_base") == 0).alias("nc"))
    w = Window.partitionBy(*by)
    sh_b = F.col("nb") / F.sum("nb").over(w)
    sh_c = F.col("nc") / F.sum("nc").over(w)
    out = per.withColumns({
        "base_share": F.when(F.col("nb") > 0, sh_b).otherwise(F.lit(floor_share)),
        "current_share": F.when(F.col("nc") > 0, sh_c).otherwise(F.lit(floor_share)),
    })
    return out.withColumn("psi_bin", (F.col("current_share") - F.col("base_share"))
                          * F.log(F.col("current_share") / F.col("base_share")))


def psi_status(x) -> object:
    return ladder([(x < 0.01, "Stable"), (x < 0.1, "Minor Shift")], "Major Shift")


def csi_status(x) -> object:
    return ladder([(x < 0.1, "Stable"), (x < 0.25, "Minor Shift")], "Major Shift")


def assign_arm(df: DataFrame, share: float = 0.10, seed: int = 7) -> DataFrame:
    """Route a seeded-hash share of loans to the challenger arm."""
    return df.withColumn("arm", F.when(uniform_from_id(F.col("loan_id"), seed) < share, "CHALLENGER")
                         .otherwise("CHAMPION"))


def compare_arms(df: DataFrame) -> DataFrame:
    """Per arm: loans, mean PD and total ECL under each model, and the percentage difference."""
    return df.groupBy("arm").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.avg("pd_champion").alias("mean_pd_champion"), F.avg("pd_challenger").alias("mean_pd_challenger"),
        F.sum("ecl_champion").alias("ecl_champion"), F.sum("ecl_challenger").alias("ecl_challenger"),
    ).withColumn("ecl_pct_diff", 100.0 * safe_div(F.col("ecl_challenger") - F.col("ecl_champion"),
                                                  F.col("ecl_champion")))


def moving_average(history: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], n: int = 3,
                   prefix: str = "ma_") -> DataFrame:
    """Trailing mean of ``cols`` over the current and ``n - 1`` preceding records per key (NULLs skipped)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), 0)
    return history.withColumns({f"{prefix}{c.replace('_value', '').replace('_ratio', '')}": F.avg(c).over(w)
                                for c in cols})


def latest_records(history: DataFrame) -> DataFrame:
    """Per (model, month) the record with the latest ``recorded_at``."""
    cols = [c for c in history.columns if c not in ("model_name", "monitoring_month")]
    return history.groupBy("model_name", "monitoring_month").agg(
        F.max_by(F.struct(*cols), F.col("recorded_at")).alias("w")).select(
        "model_name", "monitoring_month", *[F.col(f"w.{c}").alias(c) for c in cols])


def drift_alerts(ma: DataFrame) -> DataFrame:
    """Flags PSI > .25, Gini < .60 and coverage more than 20% off its moving mean; level and verdict."""
    f_psi = F.coalesce(F.col("psi_value") > 0.25, F.lit(False)).cast("int")
    f_gini = F.coalesce(F.col("gini_value") < 0.60, F.lit(False)).cast("int")
    f_cov = F.coalesce(F.abs(F.col("coverage_ratio") - F.col("ma_coverage")) > 0.2 * F.abs(F.col("ma_coverage")),
                       F.lit(False)).cast("int")
    out = ma.withColumn("n_flags", (f_psi + f_gini + f_cov).cast("int"))
    out = out.withColumn("level", ladder([(F.col("n_flags") >= 2, "CRITICAL"), (F.col("n_flags") == 1, "WARNING")],
                                         "OK"))
    w = Window.partitionBy("model_name")
    crit = F.max((F.col("level") == "CRITICAL").cast("int")).over(w)
    warn = F.sum((F.col("level") == "WARNING").cast("int")).over(w)
    return out.withColumn("verdict", ladder([(crit == 1, "ACTION REQUIRED"), (warn > 3, "REVIEW")], "ACCEPTABLE"))


def association(df: DataFrame, row: str, col: str) -> DataFrame:
    """Ordinal and nominal association measures of two ordinal codes from their contingency table.

    The contingency table is aggregated in Spark; the measures need only its
    cells (bounded by the number of levels), computed by a grouped function over
    that small table.
    """
    import pandas as pd

    cells = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(
        F.col(row).cast("double").alias("r"), F.col(col).cast("double").alias("c")).agg(
        F.count(F.lit(1)).cast("double").alias("n"))

    def measures(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_association_measures(pdf), columns=["statistic", "value"])

    return cells.withColumn("_g", F.lit(1)).groupBy("_g").applyInPandas(
        lambda p: measures(p), schema="statistic string, value double")


def _association_measures(pdf) -> list[tuple[str, float | None]]:
    """Measures from contingency cells (r, c, n)."""
    import numpy as np

    rs = sorted(pdf["r"].unique())
    cs = sorted(pdf["c"].unique())
    t = np.zeros((len(rs), len(cs)))
    ri, ci = {v: i for i, v in enumerate(rs)}, {v: i for i, v in enumerate(cs)}
    for r, c, n in zip(pdf["r"], pdf["c"], pdf["n"]):
        t[ri[r], ci[c]] += n
    n = t.sum()
    nr, nc = t.shape
    conc = disc = 0.0
    for i in range(nr):
        for j in range(nc):
            conc += t[i, j] * t[i + 1:, j + 1:].sum()
            disc += t[i, j] * t[i + 1:, :j].sum()
    rt, ct = t.sum(axis=1), t.sum(axis=0)
    tie_r = (n * n - (rt ** 2).sum()) / 2.0
    tie_c = (n * n - (ct ** 2).sum()) / 2.0
    p_q = conc - disc

    def div(a, b):
        return None if b == 0 or b is None or not np.isfinite(b) else float(a / b)

    gamma = div(p_q, conc + disc)
    tau_b = div(p_q, math.sqrt(tie_r * tie_c)) if tie_r > 0 and tie_c > 0 else None
    m = min(nr, nc)
    tau_c = div(2 * m * p_q, n * n * (m - 1)) if m > 1 else None
    somers_cr = div(p_q, tie_r)
    somers_rc = div(p_q, tie_c)
    rv, cv = np.array(rs), np.array(cs)
    mr, mc = (rt * rv).sum() / n, (ct * cv).sum() / n
    sxy = (t * np.outer(rv - mr, cv - mc)).sum()
    sxx, syy = (rt * (rv - mr) ** 2).sum(), (ct * (cv - mc) ** 2).sum()
    pearson = div(sxy, math.sqrt(sxx * syy)) if sxx > 0 and syy > 0 else None
    rr = np.cumsum(rt) - rt + (rt + 1) / 2.0
    cr = np.cumsum(ct) - ct + (ct + 1) / 2.0
    mrr, mcr = (rt * rr).sum() / n, (ct * cr).sum() / n
    sxy_r = (t * np.outer(rr - mrr, cr - mcr)).sum()
    sxx_r, syy_r = (rt * (rr - mrr) ** 2).sum(), (ct * (cr - mcr) ** 2).sum()
    spearman = div(sxy_r, math.sqrt(sxx_r * syy_r)) if sxx_r > 0 and syy_r > 0 else None
    lam_cr = div(t.max(axis=1).sum() - ct.max(), n - ct.max())
    lam_rc = div(t.max(axis=0).sum() - rt.max(), n - rt.max())

    def ent(p):
        p = p[p > 0] / n
        return float(-(p * np.log(p)).sum())

    hr, hc, hrc = ent(rt), ent(ct), ent(t.flatten())
    u_cr = div(hr + hc - hrc, hc)
    u_rc = div(hr + hc - hrc, hr)
    u_sym = div(2 * (hr + hc - hrc), hr + hc)
    return [("gamma", gamma), ("tau_b", tau_b), ("tau_c", tau_c), ("somers_d_c_r", somers_cr),
            ("somers_d_r_c", somers_rc), ("pearson", pearson), ("spearman", spearman),
            ("lambda_c_r", lam_cr), ("lambda_r_c", lam_rc), ("uncertainty_c_r", u_cr),
            ("uncertainty_r_c", u_rc), ("uncertainty_sym", u_sym)]

