"""Stress testing: deterministic revaluation of every loan under macro shocks.

The scenario dimension is bounded (three stress scenarios, forty sensitivity
points, 101 reverse-stress steps), so it is either broadcast to the loans or,
where the factors are linear in a loan total, applied after one aggregate:
the sensitivity grid needs one pass over the loans, not forty copies of them.

Known limits of the method, kept on purpose: the baseline shock is not
neutral (product factors and the LGD severity apply at zero shock), ``abs``
makes favourable moves raise ECL, twelve-month figures are compared with
booked ECL, and loans are not restaged, so the stage mix is the same in every
scenario.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.functions.exprs import clamp, ladder, null_max, null_min, safe_div

# Stress severity per scenario: (unemployment, GDP, house price, rate) shocks in percentage points.
STRESS_SHOCKS = {
    "baseline": (0.0, 0.0, 0.0, 0.0),
    "adverse": (3.0, -5.0, -15.0, 2.0),
    "severely_adverse": (4.5, -7.5, -30.0, 3.0),
}
# Sensitivity of PD (k_pd) and LGD (k_lgd) to the scenario's unemployment and house-price change.
STRESS_K = {"baseline": (0.0, 0.0), "adverse": (0.10, 0.5), "severely_adverse": (0.15, 0.7)}
NEUTRAL_UNEMPLOYMENT = 6.7

# Sensitivity grid: factor, first and last shock, ten even steps.
SENSITIVITY = (("unemployment", -3.0, 6.0), ("gdp", -10.0, 5.0), ("hpi", -40.0, 10.0), ("rates", -2.0, 5.0))
SENSITIVITY_STEPS = 10


def stress_multipliers(scenarios: DataFrame) -> DataFrame:
    """PD multiplier ``min(3, 1 + (unemployment - 6.7) k_pd)`` and LGD multiplier
    ``min(2, 1 + |hpi yoy| / 100 k_lgd)`` per scenario; NULL inputs give NULL."""
    s = F.col("scenario")
    kpd = ladder([(s == k, v[0]) for k, v in STRESS_K.items()], None)
    klgd = ladder([(s == k, v[1]) for k, v in STRESS_K.items()], None)
    return scenarios.select(
        "scenario",
        null_min(F.lit(3.0), 1 + (F.col("unemployment_rate") - NEUTRAL_UNEMPLOYMENT) * kpd).alias("pd_mult"),
        null_min(F.lit(2.0), 1 + F.abs(F.col("hpi_change_yoy")) / 100 * klgd).alias("lgd_mult"))


def shock_table(spark, multipliers: DataFrame) -> DataFrame:
    """Scenario multipliers joined to the scenario shocks (at most three rows)."""
    rows = [(k, *v) for k, v in STRESS_SHOCKS.items()]
    shocks = spark.createDataFrame(rows, "scenario string, u double, g double, h double, r double")
    return multipliers.join(shocks, "scenario")


def stress_loans(df: DataFrame, shocks: DataFrame) -> DataFrame:
    """One row per loan and stress scenario with stressed PDs, LGD and ECL.

    Reads ``product``, ``province_code``, ``stage``, ``ead``, ``ead_by_year``,
    ``pd_12m``, ``pd_lifetime``, ``marginal_pd``, ``lgd_12m`` (expected),
    ``lgd_downturn_final`` and booked ``ecl_amount``.
    """
    d = df.crossJoin(F.broadcast(shocks))
    p, u, g, h, r = F.col("product"), F.col("u"), F.col("g"), F.col("h"), F.col("r")
    prod = ladder([
        (p == "MORTGAGE", 1 + 0.01 * F.abs(h) + 0.03 * r),
        (p == "CREDIT_CARD", 1 + 0.08 * u),
        (p == "AUTO_LOAN", 1 + 0.06 * u + 0.02 * F.abs(g)),
        (p == "PERSONAL_LOAN", 1 + 0.07 * u + 0.02 * F.abs(g)),
    ], 1.05)
    m_pd = clamp(F.coalesce(F.col("pd_mult"), F.lit(1.0)) * (1 + 0.05 * u) * (1 + 0.03 * F.greatest(-g, F.lit(0.0)))
                 * (1 + 0.02 * r) * prod, 1.0, 5.0)
    house = F.when(p.isin("MORTGAGE", "HELOC"), 1 + 0.015 * F.abs(h)).otherwise(1.0)
    prov = F.col("province_code")
    regional = ladder([
        (prov.isin("AB", "SK") & (F.col("scenario") != "baseline"), 1.1),
        ((p == "MORTGAGE") & prov.isin("ON", "BC"), 1 + 0.005 * F.abs(h)),
    ], 1.0)
    m_lgd = clamp(F.coalesce(F.col("lgd_mult"), F.lit(1.0)) * house * (1 + 0.02 * u) * (1 + 0.01 * r) * regional,
                  1.0, 2.5)
    d = d.withColumns({"pd_multiplier": m_pd, "lgd_multiplier": m_lgd})
    cap = F.lit(0.999)
    lgd_s = null_min(F.col("lgd_12m") * F.col("lgd_multiplier"), F.lit(0.95))
    lgd_s = F.when(F.col("scenario") == "severely_adverse",
                   null_max(lgd_s, F.col("lgd_downturn_final"))).otherwise(lgd_s)
    d = d.withColumns({
        "stressed_pd_12m": null_min(F.col("pd_12m") * F.col("pd_multiplier"), cap),
        "stressed_pd_lifetime": null_min(F.col("pd_lifetime") * F.col("pd_multiplier"), cap),
        "stressed_marginal_pd": F.transform("marginal_pd", lambda m, i: null_min(
            m * F.col("pd_multiplier") * F.exp(-0.3 * i), cap)),
        "stressed_lgd": lgd_s,
    })
    ead = F.col("ead")
    twelve = F.col("stressed_pd_12m") * F.col("stressed_lgd") * ead
    life = F.col("stressed_pd_lifetime") * F.col("stressed_lgd") * ead
    init = F.struct(F.lit(1.0).alias("s"), F.lit(0.0).alias("t"))

    def step(acc, i):
        m = F.element_at("stressed_marginal_pd", i)
        term = m * F.col("stressed_lgd") * F.element_at("ead_by_year", i) * acc["s"] / F.pow(F.lit(1.05), i)
        return F.struct((acc["s"] * (1 - m)).alias("s"), (acc["t"] + term).alias("t"))

    five = F.aggregate(F.sequence(F.lit(1), F.lit(5)), init, step)["t"]
    stressed = F.when(F.col("stage") == 1, twelve).otherwise(null_max(life, five))
    d = d.withColumn("stressed_ecl", stressed)
    return d.withColumns({
        "ecl_impact": F.col("stressed_ecl") - F.col("ecl_amount"),
        "ecl_ratio": safe_div(F.col("stressed_ecl"), F.col("ecl_amount")),
    })


def stress_summary(stressed: DataFrame) -> DataFrame:
    """By scenario, product and stage: loans, exposure, booked and stressed ECL, impact, mean ratio,
    mean stressed PD and LGD and stressed coverage."""
    g = stressed.groupBy("scenario", "product", "stage").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("ead").alias("exposure"),
        F.sum("ecl_amount").alias("ecl_booked"), F.sum("stressed_ecl").alias("ecl_stressed"),
        F.sum("ecl_impact").alias("ecl_impact"), F.avg("ecl_ratio").alias("mean_ecl_ratio"),
        F.avg("stressed_pd_12m").alias("mean_stressed_pd"), F.avg("stressed_lgd").alias("mean_stressed_lgd"))
    return g.withColumn("stressed_coverage", safe_div(F.col("ecl_stressed"), F.col("exposure")))


def capital_impact(summary: DataFrame, capital_rate: float = 0.08) -> DataFrame:
    """Per scenario of a stress summary: extra provisions over booked ECL, as a percent of exposure, and capital at 8%."""
    g = summary.groupBy("scenario").agg(*(F.sum(c).alias(c) for c in ("n_loans", "exposure", "ecl_booked", "ecl_stressed")))
    extra = F.col("ecl_stressed") - F.col("ecl_booked")
    return g.select("*", extra.alias("additional_provisions"),
                    (safe_div(extra, F.col("exposure")) * 100).alias("additional_provisions_pct"),
                    (capital_rate * F.col("ecl_stressed")).alias("capital_on_stressed_ecl"),
                    (capital_rate * extra).alias("capital_on_additional_ecl"))


def stage_mix(summary: DataFrame) -> DataFrame:
    """Share of exposure in each stage per scenario of a stress summary (loans are not restaged)."""
    exposure = F.sum("exposure")
    share = lambda stage: safe_div(F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("exposure"))), F.lit(0.0)), exposure)
    return summary.groupBy("scenario").agg(exposure.alias("exposure"), *(share(s).alias(f"stage{s}_share") for s in (1, 2, 3)))


def sensitivity_grid(df: DataFrame) -> DataFrame:
    """Total 12-month ECL and coverage at ten even steps of each shock.

    Unemployment v: PD x (1 + .05 v); GDP: PD x (1 + .03 |v|); house prices: LGD
    x (1 + .01 |v|); rates: PD x (1 + .02 v).  The factors are uncapped and equal
    for every loan, so the grid is the loan totals (one aggregate) times each
    factor.
    """
    tot = df.agg(F.sum(F.col("pd_12m") * F.col("lgd_12m") * F.col("ead")).alias("base_ecl_12m"),
                 F.sum("ead").alias("exposure"), F.sum("ecl_amount").alias("booked_ecl"))
    rows = []
    for name, lo, hi in SENSITIVITY:
        for i, v in enumerate(np.linspace(lo, hi, SENSITIVITY_STEPS)):
            f = {"unemployment": 1 + 0.05 * v, "gdp": 1 + 0.03 * abs(v), "hpi": 1 + 0.01 * abs(v),
                 "rates": 1 + 0.02 * v}[name]
            rows.append((name, i + 1, float(round(v, 10)), float(f)))
    grid = df.sparkSession.createDataFrame(rows, "factor string, step int, shock double, multiplier double")
    j = grid.crossJoin(tot)
    ecl = F.col("base_ecl_12m") * F.col("multiplier")
    return j.select("factor", "step", "shock", "multiplier", ecl.alias("ecl_12m"),
                    safe_div(ecl, F.col("exposure")).alias("coverage"),
                    (safe_div(ecl - F.col("booked_ecl"), F.col("booked_ecl")) * 100).alias("pct_change_vs_booked"))


def reverse_stress(df: DataFrame, multiple: float = 2.0) -> DataFrame:
    """Per loan, the first step s in 0, .1, ..., 10 with pd(1 + .1 s) lgd(1 + .05 s) ead >= multiple x
    booked ECL (NULL if none), and the implied unemployment 6.7 + 2 s, GDP -3 s and HPI -10 s."""
    pd_, lgd, ead, target = F.col("pd_12m"), F.col("lgd_12m"), F.col("ead"), multiple * F.col("ecl_amount")
    hit = F.filter(F.sequence(F.lit(0), F.lit(100)),
                   lambda k: pd_ * (1 + 0.1 * (k / 10.0)) * lgd * (1 + 0.05 * (k / 10.0)) * ead >= target)
    k = F.array_min(hit)
    s = k / 10.0
    return df.select("loan_id", "product", "stage", "ead", "ecl_amount", s.alias("breaking_step"),
                     (NEUTRAL_UNEMPLOYMENT + 2 * s).alias("implied_unemployment"), (-3 * s).alias("implied_gdp"),
                     (-10 * s).alias("implied_hpi_change"))
