"""Exposure at default and expected credit loss.

The scenario weighting carries the (at most three) scenarios as an array on
every loan row and folds over it, so the weighted ECL needs no join per
scenario and no re-aggregation by loan: one projection from the modelling
table to booked ECL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provisio.functions.exprs import ladder, null_max, null_min, safe_div

# 12-month ECL cap as a share of exposure, by product.
ECL_12M_CAP = {"MORTGAGE": 0.05, "HELOC": 0.10, "AUTO_LOAN": 0.20, "CREDIT_CARD": 0.30, "PERSONAL_LOAN": 0.25}
ECL_12M_CAP_OTHER = 0.15

# Booked ECL floor as a share of exposure, by product.
ECL_FLOOR = {"MORTGAGE": 0.0005, "HELOC": 0.001, "AUTO_LOAN": 0.002, "CREDIT_CARD": 0.02, "PERSONAL_LOAN": 0.01}
ECL_FLOOR_OTHER = 0.005

# Term in months of amortising products.
TERM_MONTHS = {"MORTGAGE": 300, "AUTO_LOAN": 84, "PERSONAL_LOAN": 60}

# Revolving lines: drawn share and conversion factor of the undrawn part, by stage.
REVOLVING_UTILISATION = {1: 0.3, 2: 0.5, 3: 0.8}
REVOLVING_CCF = {1: 0.5, 2: 0.75, 3: 1.0}


def _by_product(mapping: dict, other: float) -> Column:
    p = F.col("product")
    return ladder([(p == k, v) for k, v in mapping.items()], other)


def exposure(df: DataFrame, mortgage: str = "annuity") -> DataFrame:
    """Current exposure ``ead`` per loan, floored at 0.

    Mortgages: outstanding annuity balance after ``mob`` of 300 payments
    (``mortgage='as_written'`` gives principal repaid instead).  Auto and
    personal loans: linear run-off over 84 and 60 months.  Cards and lines:
    drawn plus converted undrawn by stage.  Others: half the amount.
    """
    a, mob, p, st = F.col("original_amount"), F.col("mob"), F.col("product"), F.col("stage")
    i = F.col("rate") / 12.0
    n = 300
    annuity_left = a * (1 - F.pow(1 + i, mob - n)) / (1 - F.pow(1 + i, F.lit(-float(n))))
    linear_left = a * (1 - mob / float(n))
    balance = F.when(mob >= n, F.lit(0.0)).when(i == 0, linear_left).otherwise(annuity_left)
    mtg = balance if mortgage == "annuity" else a - balance
    u = ladder([(st == k, v) for k, v in REVOLVING_UTILISATION.items()], REVOLVING_UTILISATION[1])
    ccf = ladder([(st == k, v) for k, v in REVOLVING_CCF.items()], REVOLVING_CCF[1])
    ead = ladder([
        (p == "MORTGAGE", mtg),
        (p == "AUTO_LOAN", F.when(mob >= 84, 0.0).otherwise(a * (1 - mob / 84.0))),
        (p == "PERSONAL_LOAN", F.when(mob >= 60, 0.0).otherwise(a * (1 - mob / 60.0))),
        (p.isin("CREDIT_CARD", "HELOC"), a * u + a * (1 - u) * ccf),
    ], 0.5 * a)
    return df.withColumn("ead", F.when(ead < 0, F.lit(0.0)).otherwise(ead))


def project_exposure(df: DataFrame) -> DataFrame:
    """Exposure in each of the next five years: linear run-off for term loans, constant otherwise."""
    p = F.col("product")
    n = ladder([(p == k, float(v)) for k, v in TERM_MONTHS.items()], None)
    years = F.sequence(F.lit(1), F.lit(5))
    runoff = F.transform(years, lambda y: F.col("original_amount")
                         * F.greatest(F.lit(0.0), 1 - (F.col("mob") + 12 * y) / n))
    return df.withColumn("ead_by_year", F.when(n.isNotNull(), runoff).otherwise(
        F.array_repeat(F.col("ead").cast("double"), 5)))


def ecl_12m(df: DataFrame) -> DataFrame:
    """Capped 12-month ECL: min(PD x LGD x EAD, cap x EAD); NULL if an input is NULL."""
    raw = F.col("pd_12m") * F.col("lgd_12m") * F.col("ead")
    cap = _by_product(ECL_12M_CAP, ECL_12M_CAP_OTHER) * F.col("ead")
    return df.withColumn("ecl_12m_capped", null_min(raw, cap))


def ecl_lifetime(df: DataFrame, survival: str = "as_written") -> DataFrame:
    """Discounted lifetime ECL: five yearly terms plus a tail to floor(min(T, 30)) years.

    Each year adds ``m_i * lgd * ead_i * S_i / (1 + r)^i``; years after five reuse
    year five's PD and exposure; there is no tail for OTHER.  ``r`` is the loan
    rate, or .05 if not positive.  The result is at least the simple lifetime
    product ``pd_lifetime * lgd * ead``.

    ``survival='as_written'`` applies ``S_i = prod_{j<i} (1 - m_j)`` although the
    marginal PDs already include survival.  ``survival='once'`` drops ``S_i`` in
    years 1-5 and runs the tail on the conditional yearly rate ``.8 * ttc``.
    """
    r = F.when(F.col("rate") > 0, F.col("rate")).otherwise(F.lit(0.05))
    t = F.greatest(F.coalesce(F.col("remaining_term"), F.lit(0.0)), F.lit(0.0))
    n = F.when(F.col("product") == "OTHER", F.lit(5)).otherwise(
        F.greatest(F.lit(5), F.floor(F.least(t, F.lit(30.0))).cast("int")))
    lgd = F.col("lgd_lifetime")
    marg, eads = F.col("marginal_pd"), F.col("ead_by_year")
    init = F.struct(F.lit(1.0).alias("s"), F.lit(0.0).alias("total"))
    if survival == "once":
        h = 0.8 * F.col("ttc_pd")
        cum5 = F.element_at(F.col("cumulative_pd"), 5)

        def step(acc, i):
            early = i <= 5
            m = F.when(early, F.element_at(marg, i)).otherwise(h)
            e = F.element_at(eads, F.least(i, F.lit(5)))
            s = F.when(i == 6, 1 - cum5).otherwise(acc["s"])
            term = F.when(early, m * lgd * e).otherwise(s * m * lgd * e) / F.pow(1 + r, i)
            return F.struct(F.when(early, acc["s"]).otherwise(s * (1 - m)).alias("s"),
                            (acc["total"] + term).alias("total"))
    else:
        def step(acc, i):
            k = F.least(i, F.lit(5))
            m = F.element_at(marg, k)
            e = F.element_at(eads, k)
            term = m * lgd * e * acc["s"] / F.pow(1 + r, i)
            return F.struct((acc["s"] * (1 - m)).alias("s"), (acc["total"] + term).alias("total"))

    folded = F.aggregate(F.sequence(F.lit(1), n), init, step)["total"]
    simple = F.col("pd_lifetime") * lgd * F.col("ead")
    return df.withColumn("ecl_lifetime_discounted", null_max(folded, simple))


def scenario_array(weights: DataFrame, pd_factors: DataFrame, lgd_factors: DataFrame) -> DataFrame:
    """One row holding the scenarios as an array of (scenario, weight, pd factor, lgd factor)."""
    j = weights.select("scenario", "weight").join(pd_factors.select("scenario", "combined"), "scenario").join(
        lgd_factors.select("scenario", "f_scenario"), "scenario")
    return j.agg(F.sort_array(F.collect_list(F.struct(
        "scenario", "weight", F.col("combined").alias("pd_factor"), F.col("f_scenario").alias("lgd_factor")
    ))).alias("scenarios"))


def weighted_ecl(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Scenario-weighted 12-month and lifetime ECL; stages 2 and 3 book lifetime, others 12-month.

    ``scenarios`` is the one-row output of :func:`scenario_array` (at most three
    entries, broadcast).  Adds ``scenario_ecl`` (an array with each scenario's
    PDs, LGDs and ECLs) for the per-scenario view.
    """
    d = df.crossJoin(F.broadcast(scenarios))
    ead = F.col("ead")

    def per(s):
        pd12 = null_min(F.lit(1.0), F.col("pd_12m") * s["pd_factor"])
        pdl = null_min(F.lit(1.0), F.col("pd_lifetime") * s["pd_factor"])
        l12 = null_min(F.col("lgd_12m") * s["lgd_factor"], F.lit(0.99))
        lll = null_min(F.col("lgd_lifetime") * s["lgd_factor"], F.lit(0.99))
        return F.struct(s["scenario"].alias("scenario"), s["weight"].alias("scenario_weight"),
                        pd12.alias("pd_12m"), pdl.alias("pd_lifetime"), l12.alias("lgd_12m"),
                        lll.alias("lgd_lifetime"), (pd12 * l12 * ead).alias("ecl_12m"),
                        (pdl * lll * ead).alias("ecl_lifetime"))

    d = d.withColumn("scenario_ecl", F.transform("scenarios", per)).drop("scenarios")
    w12 = F.aggregate("scenario_ecl", F.lit(0.0), lambda a, s: a + s["scenario_weight"] * s["ecl_12m"])
    wl = F.aggregate("scenario_ecl", F.lit(0.0), lambda a, s: a + s["scenario_weight"] * s["ecl_lifetime"])
    lifetime = F.col("stage").isin(2, 3)
    return d.withColumns({"ecl_12m": w12, "ecl_lifetime": wl}).withColumns({
        "ecl_weighted": F.when(lifetime, F.col("ecl_lifetime")).otherwise(F.col("ecl_12m")),
        "ecl_type": F.when(lifetime, "Lifetime").otherwise("12-Month"),
    })


def overlays(df: DataFrame) -> DataFrame:
    """Compounding management overlays with their reasons, joined by ', ' in a fixed order.

    OilRegion 1.1 (mortgage in AB or SK), PandemicRisk 1.05 (personal loan or
    card in stage 2), NewOrigination 1.15 (under six months on book), HighRisk
    1.2 (current DPD over 60 in stage 2).
    """
    p, st = F.col("product"), F.col("stage")
    dpd = F.coalesce(F.col("current_dpd"), F.lit(0))
    rules = [
        ("OilRegion", 1.1, (p == "MORTGAGE") & F.col("province_code").isin("AB", "SK")),
        ("PandemicRisk", 1.05, p.isin("PERSONAL_LOAN", "CREDIT_CARD") & (st == 2)),
        ("NewOrigination", 1.15, F.col("mob") < 6),
        ("HighRisk", 1.2, (dpd > 60) & (st == 2)),
    ]
    factor = F.lit(1.0)
    for _, f, cond in rules:
        factor = factor * F.when(F.coalesce(cond, F.lit(False)), F.lit(f)).otherwise(F.lit(1.0))
    reasons = F.concat_ws(", ", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, _, cond in rules])
    return df.withColumns({"overlay_factor": factor, "overlay_reasons": reasons})


def apply_floor(df: DataFrame) -> DataFrame:
    """Booked ECL = max(weighted ECL x overlay, floor x EAD); a missing ECL stays missing.

    Coverage is ECL / EAD, or 0 without exposure.  There is no cap at EAD.
    """
    after = F.col("ecl_weighted") * F.col("overlay_factor")
    floor = _by_product(ECL_FLOOR, ECL_FLOOR_OTHER) * F.col("ead")
    out = df.withColumns({"ecl_before_overlay": F.col("ecl_weighted"), "ecl_after_overlay": after,
                          "ecl_floor": floor})
    out = out.withColumn("ecl_amount", F.when(F.col("ecl_after_overlay").isNull(), F.lit(None)).otherwise(
        F.greatest(F.col("ecl_after_overlay"), F.col("ecl_floor"))))
    return out.withColumn("coverage_ratio", F.when(F.col("ead") > 0, F.col("ecl_amount") / F.col("ead")).otherwise(
        F.lit(0.0)))


def ecl_summary(ecl: DataFrame) -> DataFrame:
    """Accounts, original amount, exposure, ECL, coverage and ECL per stage by product and stage plus TOTAL.

    One grouping-sets aggregate (product x stage, and the grand total).
    """
    st = F.col("stage")
    g = ecl.groupingSets([["product", "stage"], []], "product", "stage").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("original_amount").alias("original_amount"),
        F.sum("ead").alias("exposure_amount"),
        F.sum("ecl_amount").alias("ecl_amount"),
        F.sum(F.when(st == 1, F.col("ecl_amount")).otherwise(0.0)).alias("stage1_ecl"),
        F.sum(F.when(st == 2, F.col("ecl_amount")).otherwise(0.0)).alias("stage2_ecl"),
        F.sum(F.when(st == 3, F.col("ecl_amount")).otherwise(0.0)).alias("stage3_ecl"),
        F.grouping_id().alias("_gid"),
    )
    return g.select(
        F.when(F.col("_gid") == 0, F.col("product")).otherwise(F.lit("TOTAL")).alias("product"),
        F.when(F.col("_gid") == 0, F.col("stage")).alias("stage"),
        "n_accounts", "original_amount", "exposure_amount", "ecl_amount",
        safe_div(F.col("ecl_amount"), F.col("exposure_amount")).alias("coverage_ratio"),
        "stage1_ecl", "stage2_ecl", "stage3_ecl",
    )


def collective_provisions(ecl: DataFrame, scenarios=("baseline", "adverse", "severely_adverse")) -> DataFrame:
    """By product and stage: totals, mean coverage, horizon split, weighted 12-month contribution of each
    scenario, provision rate and annualised rate (divided by 3 outside stage 1)."""
    contrib = [F.sum(F.aggregate(F.filter("scenario_ecl", lambda s: s["scenario"] == name), F.lit(0.0),
                                 lambda a, s: a + s["scenario_weight"] * s["ecl_12m"])).alias(f"ecl_12m_{name}")
               for name in scenarios]
    g = ecl.groupBy("product", "stage").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("ead").alias("exposure_amount"),
        F.sum("ecl_amount").alias("ecl_amount"), F.avg("coverage_ratio").alias("mean_coverage"),
        F.sum("ecl_12m").alias("ecl_12m_total"), F.sum("ecl_lifetime").alias("ecl_lifetime_total"), *contrib)
    rate = safe_div(F.col("ecl_amount"), F.col("exposure_amount"))
    return g.withColumn("provision_rate", rate).withColumn(
        "annualised_rate", F.when(F.col("stage") == 1, rate).otherwise(rate / 3.0))


def ecl_movement(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Opening to closing ECL by product and stage between two runs.

    Buckets: new loans, paid-off loans, deterioration (stage worsened),
    improvement (stage improved) and same-stage change.  A loan is reported
    under its current product and stage, or its prior ones if it left.
    """
    c = current.select("loan_id", F.col("product").alias("c_product"), F.col("stage").alias("c_stage"),
                       F.col("ecl_amount").alias("c_ecl"))
    p = prior.select("loan_id", F.col("product").alias("p_product"), F.col("stage").alias("p_stage"),
                     F.col("ecl_amount").alias("p_ecl"))
    j = c.join(p, "loan_id", "full")
    in_c, in_p = F.col("c_stage").isNotNull(), F.col("p_stage").isNotNull()
    ce, pe = F.coalesce(F.col("c_ecl"), F.lit(0.0)), F.coalesce(F.col("p_ecl"), F.lit(0.0))
    change = ce - pe
    both = in_c & in_p
    g = j.groupBy(F.coalesce("c_product", "p_product").alias("product"),
                  F.coalesce("c_stage", "p_stage").alias("stage")).agg(
        F.sum(pe).alias("opening_ecl"),
        F.sum(F.when(in_c & ~in_p, ce).otherwise(0.0)).alias("new_loans"),
        F.sum(F.when(~in_c & in_p, -pe).otherwise(0.0)).alias("paid_off"),
        F.sum(F.when(both & (F.col("c_stage") > F.col("p_stage")), change).otherwise(0.0)).alias("deterioration"),
        F.sum(F.when(both & (F.col("c_stage") < F.col("p_stage")), change).otherwise(0.0)).alias("improvement"),
        F.sum(F.when(both & (F.col("c_stage") == F.col("p_stage")), change).otherwise(0.0)).alias(
            "same_stage_change"),
        F.sum(ce).alias("closing_ecl"),
    )
    return g
