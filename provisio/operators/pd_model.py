"""Probability of default: scorecard points, scoring, calibration, master scale, term structure,
lifetime PD, macro factors per scenario, WOE / IV and correlation screens.

Scenario tables are bounded by construction (one row per named scenario), so
they are broadcast; loan tables never are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio.functions.exprs import below_ladder, clamp, ladder, nan_to_null, null_min, safe_div
from provisio.operators.ranking import grouped_values, midrank_groups, value_counts

# Master-scale rating upper bounds (inclusive) for ratings 1-19; above the last is 20.
MASTER_SCALE_BOUNDS = (0.001, 0.002, 0.003, 0.005, 0.007, 0.01, 0.015, 0.02, 0.03, 0.045, 0.065, 0.09, 0.13,
                       0.18, 0.25, 0.35, 0.5, 0.7, 0.9)

# Yearly scaling of the through-the-cycle PD in the five-year term structure.
TERM_FACTORS = (1.0, 0.95, 0.90, 0.85, 0.80)

# Contractual term in years by product for the lifetime PD.
TERM_YEARS = {"MORTGAGE": 25.0, "AUTO_LOAN": 7.0, "PERSONAL_LOAN": 5.0}

SCORECARD_TERMS = ("s_score", "s_dpd", "s_ltv", "s_burden", "s_product", "s_province")
PD_PREDICTORS = SCORECARD_TERMS + ("mob", "recent_delinq")


def encode_scorecard(df: DataFrame) -> DataFrame:
    """Fixed scorecard points for score, worst DPD, LTV, payment burden, product and province.

    Reads ``score``, ``ltv``, ``income``, ``rate``, ``original_amount``,
    ``product``, ``province_code`` and ``max_dpd`` (NULL as 0).  Without income the burden is
    NULL and scores in the highest band.
    """
    dpd = F.coalesce(F.col("max_dpd"), F.lit(0))
    burden = safe_div(F.col("original_amount") * F.col("rate"), F.col("income"))
    p = F.col("product")
    prov = F.col("province_code")
    return df.withColumns({
        "payment_burden_raw": burden,
        "s_score": below_ladder(F.col("score"), [600, 650, 700, 750], [-1.5, -0.8, -0.2, 0.3, 0.8]),
        "s_dpd": ladder([(dpd == 0, 0.5), (dpd <= 30, -0.3), (dpd <= 60, -1.2)], -2.5),
        "s_ltv": below_ladder(F.col("ltv"), [0.6, 0.8, 0.95], [0.4, 0.1, -0.4, -1.0], inclusive=True),
        "s_burden": F.coalesce(below_ladder(burden, [0.2, 0.4, 0.6], [0.3, -0.1, -0.5, -1.2], inclusive=True), F.lit(-1.2)),
        "s_product": ladder([(p == "MORTGAGE", 0.2), (p == "AUTO_LOAN", 0.0), (p == "PERSONAL_LOAN", -0.3),
                             (p == "CREDIT_CARD", -0.5), (p == "HELOC", 0.1)], -0.2),
        "s_province": ladder([(prov.isin("AB", "SK"), -0.2), (prov == "QC", 0.1)], 0.0),
    })


def calibrate(df: DataFrame, pd_col: str = "pd_raw", target: str = "target_default",
              sample_col: str = "sample", out: str = "pd_12m") -> DataFrame:
    """Scale PDs by the unweighted TRAIN ratio mean(target) / mean(pd); clamp to [.0001, .9999].

    The ratio is a one-row aggregate joined back by a broadcast cross join.
    """
    ratio = df.where(F.col(sample_col) == "TRAIN").agg(
        safe_div(F.avg(target), F.avg(pd_col)).alias("calibration_factor"))
    out_df = df.crossJoin(F.broadcast(ratio))
    return out_df.withColumn(out, clamp(F.col(pd_col) * F.coalesce(F.col("calibration_factor"), F.lit(1.0)),
                                         0.0001, 0.9999))


def calibration_table(df: DataFrame, pd_col: str = "pd_12m", target: str = "target_default",
                      bins: int = 20) -> DataFrame:
    """Per PD bin (quantile groups, ties shared): n, defaults, actual and predicted rate, ratio."""
    g = midrank_groups(df.select(pd_col, target), pd_col, bins, out="score_bin")
    return g.where(F.col("score_bin").isNotNull()).groupBy("score_bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(target).cast("bigint").alias("n_defaults"),
        F.avg(target).alias("actual_rate"),
        F.avg(pd_col).alias("predicted_rate"),
    ).withColumn("predicted_to_actual", safe_div(F.col("predicted_rate"), F.col("actual_rate")))


def master_scale(pd_col: Column) -> Column:
    """Rating 1-20: the first rating whose upper bound is >= PD."""
    steps = [(pd_col <= b, i + 1) for i, b in enumerate(MASTER_SCALE_BOUNDS)]
    return F.when(pd_col.isNull(), F.lit(None)).otherwise(ladder(steps, 20)).cast("int")


def term_structure(df: DataFrame, pd_col: str = "pd") -> DataFrame:
    """Through-the-cycle PD ``ttc = .8 pd + .01`` and five yearly marginal and cumulative PDs.

    ``m_i = (1 - sum_{j<i} m_j) * ttc * f_i`` with f = 1, .95, .90, .85, .80.
    """
    ttc = 0.8 * F.col(pd_col) + 0.01
    marg, cum = [], []
    c = F.lit(0.0)
    for f in TERM_FACTORS:
        m = (F.lit(1.0) - c) * ttc * f
        c = c + m
        marg.append(m)
        cum.append(c)
    return df.withColumns({"ttc_pd": ttc, "marginal_pd": F.array(*marg), "cumulative_pd": F.array(*cum)})


def lifetime_pd(df: DataFrame) -> DataFrame:
    """Lifetime PD from remaining term: cumulative PD at ceil(T) when T <= 5, else 1 - (1 - ttc)^T; cap .9999.

    T = max(1, N - yob) with N = 25 mortgages, 7 auto, 5 personal; 10 for cards
    and lines of credit; 5 otherwise.  Reads ``ttc_pd``, ``cumulative_pd``,
    ``product`` and ``yob``.
    """
    p = F.col("product")
    n = ladder([(p == k, v) for k, v in TERM_YEARS.items()], None)
    t = ladder([(p.isin("CREDIT_CARD", "HELOC"), 10.0), (n.isNotNull(), F.greatest(F.lit(1.0), n - F.col("yob")))],
               5.0)
    within = F.element_at(F.col("cumulative_pd"), F.ceil(F.col("remaining_term")).cast("int"))
    beyond = F.lit(1.0) - F.pow(F.lit(1.0) - F.col("ttc_pd"), F.col("remaining_term"))
    return df.withColumn("remaining_term", t.cast("double")).withColumn(
        "pd_lifetime", null_min(F.when(F.col("remaining_term") <= 5, within).otherwise(beyond), F.lit(0.9999)))


def pd_macro_factors(scenarios: DataFrame) -> DataFrame:
    """PD multipliers per scenario: scenario level, GDP growth, unemployment, policy rate and product.

    NULL inputs give a factor of 1.
    """
    s, g, u, r = F.col("scenario"), F.col("gdp_growth_yoy"), F.col("unemployment_rate"), F.col("policy_rate")
    return scenarios.select(
        "scenario",
        ladder([(s == "adverse", 1.3), (s == "severely_adverse", 1.8)], 1.0).alias("f_scenario"),
        ladder([(g.isNull(), 1.0), (g < -2, 1.5), (g < 0, 1.2), (g < 2, 1.0)], 0.9).alias("f_gdp"),
        ladder([(u.isNull(), 1.0), (u > 10, 1.4), (u > 8, 1.2), (u > 6, 1.0)], 0.95).alias("f_unemp"),
        ladder([(r.isNull(), 1.0), (r > 5, 1.15), (r > 3, 1.0)], 0.95).alias("f_rate"),
    ).withColumn("combined", F.col("f_scenario") * F.col("f_gdp") * F.col("f_unemp") * F.col("f_rate"))


def scenario_pd(df: DataFrame, factors: DataFrame, pd_col: str = "pd", life_col: str = "pd_lifetime") -> DataFrame:
    """One row per loan and scenario: PDs times the scenario's combined factor, capped at 1."""
    f = F.broadcast(factors.select("scenario", "combined"))
    return df.crossJoin(f).withColumns({
        "pd_12m_scenario": F.least(F.lit(1.0), F.col(pd_col) * F.col("combined")),
        "pd_lifetime_scenario": F.least(F.lit(1.0), F.col(life_col) * F.col("combined")),
    })


def monitoring_band(pd_col: Column) -> Column:
    """Letter band of a 12-month PD."""
    return below_ladder(pd_col, [0.01, 0.03, 0.05, 0.10, 0.20, 0.40], ["AAA", "AA", "A", "BBB", "BB", "B", "CCC"])


# --------------------------------------------------------------------------- screening


def woe_iv(df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str], bins: int = 10,
           weight: str | None = None) -> DataFrame:
    """Weight of evidence and information value per bin of each candidate variable.

    Numeric variables are cut into ``bins`` quantile groups (ties shared, NULL a
    bin of its own); categorical variables bin by value.  All variables are
    stacked long and counted per value.  WOE and IV are
    NULL for a bin with no goods or no bads; they drop out of the total.
    """
    w = F.col(weight) if weight else F.lit(1)
    num = df.select(target, w.alias("_w"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in numeric])).alias("kv")).select(target, "_w", "kv.variable", "kv.value")
    t = F.col(target)
    classes = {"n_bad": F.when(t == 1, F.col("_w")).otherwise(0), "n_good": F.when(t == 0, F.col("_w")).otherwise(0)}
    # Each value carries its goods and bads, so bins add up values and no loan is looked at again.
    binned = grouped_values(value_counts(num, ["variable"], "value", classes), bins, ["variable"]).groupBy(
        "variable", F.col("g").cast("string").alias("bin")).agg(
        F.min("_v").alias("min_value"), F.max("_v").alias("max_value"), *(F.sum(c).alias(c) for c in classes))
    none = F.lit(None).cast("double")
    cat = df.select(target, w.alias("_w"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("bin")) for c in categorical
    ])).alias("kv")).select("kv.variable", "kv.bin", target, "_w")
    rest = num.where("value IS NULL").select("variable", F.lit(None).cast("string").alias("bin"), target, "_w").unionByName(cat)
    per_bin = binned.unionByName(rest.groupBy("variable", "bin").agg(*(F.sum(v).alias(c) for c, v in classes.items())).select(
        "variable", "bin", none.alias("min_value"), none.alias("max_value"), *classes))
    wv = Window.partitionBy("variable")
    out = per_bin.withColumns({
        "b": F.col("n_bad") / F.sum("n_bad").over(wv),
        "g": F.col("n_good") / F.sum("n_good").over(wv),
    })
    ok = (F.col("n_bad") > 0) & (F.col("n_good") > 0)
    out = out.withColumn("woe", F.when(ok, F.log(F.col("g") / F.col("b")))).withColumn(
        "iv", F.when(ok, (F.col("g") - F.col("b")) * F.col("woe")))
    out = out.withColumn("iv_total", F.coalesce(F.sum("iv").over(wv), F.lit(0.0)))
    if not weight:
        out = out.withColumns({"n_bad": F.col("n_bad").cast("bigint"), "n_good": F.col("n_good").cast("bigint")})
    return out


def iv_ranking(woe: DataFrame, top: int = 20) -> DataFrame:
    """Total IV per variable with a strength label; rank 1 is the highest (ties by name)."""
    iv = woe.groupBy("variable").agg(F.first("iv_total").alias("iv_total"))
    strength = below_ladder(F.col("iv_total"), [0.02, 0.1, 0.3, 0.5],
                            ["Useless", "Weak", "Medium", "Strong", "Suspicious"])
    ranked = iv.withColumn("strength", strength).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("iv_total").desc(), F.col("variable"))).cast("int"))
    return ranked.where(F.col("rank") <= top)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson matrix on pairwise-complete rows, one row per ordered pair, diagonal included.

    One aggregate computes co-moments for every unordered pair; a correlation is
    NULL with fewer than two rows or a constant side.
    """
    x = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            k = f"{a}__{b}"
            pairs.append((a, b, k))
            aggs += [F.regr_count(F.col(a), F.col(b)).alias(f"n_{k}"), F.regr_sxx(F.col(a), F.col(b)).alias(f"xx_{k}"),
                     F.regr_syy(F.col(a), F.col(b)).alias(f"yy_{k}"), F.regr_sxy(F.col(a), F.col(b)).alias(f"xy_{k}")]
    one = x.agg(*aggs)
    structs = []
    for a, b, k in pairs:
        n, sxx, syy, sxy = (F.col(f"n_{k}"), F.col(f"xx_{k}"), F.col(f"yy_{k}"), F.col(f"xy_{k}"))
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        corr = F.when(corr > 1, 1.0).when(corr < -1, -1.0).otherwise(corr)
        structs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), n.cast("bigint").alias("n_pairs"),
                                corr.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"),
                                    n.cast("bigint").alias("n_pairs"), corr.alias("corr")))
    return one.select(F.inline(F.array(*structs)))


def correlated_pairs(corr: DataFrame, limit: float = 0.7) -> DataFrame:
    """Unordered pairs (var_a < var_b) whose absolute correlation exceeds ``limit``."""
    return corr.where((F.col("var_a") < F.col("var_b")) & (F.abs(F.col("corr")) > limit)).select(
        "var_a", "var_b", "corr")
