"""Loss given default: defaulted population, recovery statistics, segments, lookup with floors and
caps, collateral recovery, macro factors, final PIT / TTC / downturn LGD and validation.

Segment statistics are a small table (a fixed set of segments by product), so
they are broadcast back to the loans; loan tables are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.functions.exprs import clamp, ladder, null_min
from provisio.operators.ranking import exact_quantiles

# Product LGD floors.
LGD_FLOORS = {"MORTGAGE": 0.10, "HELOC": 0.15, "AUTO_LOAN": 0.30, "CREDIT_CARD": 0.75, "PERSONAL_LOAN": 0.65}
OTHER_FLOOR = 0.50

# Regional property value adjustment.
PROPERTY_REGION = {"ON": 1.05, "BC": 1.03, "AB": 0.95, "SK": 0.93}

SECURED = ("MORTGAGE", "HELOC", "AUTO_LOAN")


def defaulted_loans(df: DataFrame) -> DataFrame:
    """Loans with ``target_default = 1``; months since default = min(max DPD / 30, 24) in stage 3, else 0."""
    dpd = F.coalesce(F.col("max_dpd"), F.lit(0))
    return df.where(F.col("target_default") == 1).withColumn(
        "months_since_default",
        F.when(F.col("stage") == 3, F.least(dpd / 30.0, F.lit(24.0))).otherwise(F.lit(0.0)))


def recovery_stats(defaults: DataFrame) -> DataFrame:
    """Per product: count, mean, sample std, min, median, max LGD, mean recovery and LGD by LTV band."""
    lgd, ltv = F.col("lgd_target"), F.col("ltv")
    stats = defaults.groupBy("product").agg(
        F.count(lgd).alias("n"), F.avg(lgd).alias("mean_lgd"), F.stddev_samp(lgd).alias("std_lgd"),
        F.min(lgd).alias("min_lgd"), F.max(lgd).alias("max_lgd"),
        F.avg(F.when(ltv <= 0.6, lgd)).alias("lgd_ltv_le_60"),
        F.avg(F.when((ltv > 0.6) & (ltv <= 0.8), lgd)).alias("lgd_ltv_le_80"),
        F.avg(F.when(ltv > 0.8, lgd)).alias("lgd_ltv_gt_80"),
    ).withColumn("mean_recovery", 1 - F.col("mean_lgd"))
    med = exact_quantiles(defaults, ["product"], "lgd_target", [0.5], ["median_lgd"])
    return stats.join(med, "product", "left")


def lgd_segment(df: DataFrame) -> DataFrame:
    """LGD segment by product and LTV or score band, and the cured flag (DPD < 90 and stage < 3)."""
    p, ltv, s = F.col("product"), F.col("ltv"), F.col("score")

    def ltv4(prefix):
        return ladder([(ltv <= 0.6, f"{prefix}_LTV_LOW"), (ltv <= 0.8, f"{prefix}_LTV_MED"),
                       (ltv <= 0.95, f"{prefix}_LTV_HIGH")], f"{prefix}_LTV_VHIGH")

    def score3(prefix):
        return ladder([(s >= 700, f"{prefix}_PRIME"), (s >= 620, f"{prefix}_NEAR")], f"{prefix}_SUB")

    seg = ladder([
        (p == "MORTGAGE", ltv4("MTG")), (p == "HELOC", ltv4("HELOC")),
        (p == "AUTO_LOAN", ladder([(ltv <= 0.8, "AUTO_LTV_LOW"), (ltv <= 1.0, "AUTO_LTV_MED")], "AUTO_LTV_HIGH")),
        (p == "CREDIT_CARD", score3("CARD")), (p == "PERSONAL_LOAN", score3("PERS")),
    ], "OTHER")
    dpd = F.coalesce(F.col("current_dpd"), F.lit(0))
    return df.withColumns({"lgd_segment": seg, "cured": (dpd < 90) & (F.col("stage") < 3)})


def segment_stats(defaults: DataFrame) -> DataFrame:
    """Per segment and product of defaults: n, mean, sample std, min, max LGD and cure rate."""
    lgd = F.col("lgd_target")
    return defaults.groupBy("lgd_segment", "product").agg(
        F.count(F.lit(1)).alias("n"), F.avg(lgd).alias("mean_lgd"), F.stddev_samp(lgd).alias("std_lgd"),
        F.min(lgd).alias("min_lgd"), F.max(lgd).alias("max_lgd"),
        F.avg(F.col("cured").cast("double")).alias("cure_rate"))


def floor_of(product) -> object:
    return ladder([(product == k, v) for k, v in LGD_FLOORS.items()], OTHER_FLOOR)


def lgd_lookup(defaults: DataFrame) -> DataFrame:
    """Expected, best and downturn LGD per (segment, product) with product floors and caps.

    ``greatest`` and ``least`` skip a NULL term here on purpose: a one-loan
    segment has no spread, giving best = .8 floor and downturn = .95.
    """
    st = segment_stats(defaults)
    mu, s, f = F.col("mean_lgd"), F.col("std_lgd"), floor_of(F.col("product"))
    return st.select(
        "lgd_segment", "product", "n",
        F.least(F.greatest(mu, f), F.lit(0.95)).alias("lgd_expected"),
        F.least(F.greatest(mu - 0.5 * s, 0.8 * f), F.lit(0.85)).alias("lgd_best"),
        F.least(F.greatest(F.least(mu + 1.5 * s, F.lit(0.95)), 1.2 * f), F.lit(1.0)).alias("lgd_downturn"),
        "cure_rate",
    )


def collateral_lgd(df: DataFrame) -> DataFrame:
    """Collateral value and LGD of secured loans; NULL for other products and for LTV 0.

    Property: ``A / ltv`` times the regional factor times .85 in stage 3 (else
    .95), recovering at most ``A`` at 95% of value.  Vehicle: ``A / ltv * .85^yob``
    recovering 70% of value.  LGD = 1 - recovery / A in [0, 1]; .5 if A <= 0.
    """
    p, a, ltv = F.col("product"), F.col("original_amount"), F.col("ltv")
    base_value = F.when(ltv != 0, a / ltv)
    region = ladder([(F.col("province_code") == k, v) for k, v in PROPERTY_REGION.items()], 1.0)
    prop_value = base_value * region * F.when(F.col("stage") == 3, 0.85).otherwise(0.95)
    veh_value = base_value * F.pow(F.lit(0.85), F.col("yob"))
    value = F.when(p.isin("MORTGAGE", "HELOC"), prop_value).when(p == "AUTO_LOAN", veh_value)
    recovery = F.when(p.isin("MORTGAGE", "HELOC"), null_min(a, 0.95 * value)).when(p == "AUTO_LOAN", 0.70 * value)
    lgd = F.when(value.isNull(), F.lit(None)).when(a <= 0, F.lit(0.5)).otherwise(
        clamp(1 - recovery / a, 0.0, 1.0))
    return df.withColumns({"collateral_value": value, "collateral_lgd": lgd})


def lgd_macro_factors(scenarios: DataFrame) -> DataFrame:
    """LGD multipliers per scenario; only ``f_scenario`` is applied downstream. NULL input gives 1."""
    h, u, r, s = F.col("hpi_change_yoy"), F.col("unemployment_rate"), F.col("policy_rate"), F.col("scenario")
    return scenarios.select(
        "scenario",
        ladder([(h < -10, 1.3), (h < 0, 1.15), (h > 10, 0.9)], 1.0).alias("f_hpi"),
        ladder([(u > 10, 1.25), (u > 8, 1.15), (u < 5, 0.95)], 1.0).alias("f_unemp"),
        ladder([(r > 5, 1.1), (r < 2, 0.95)], 1.0).alias("f_rate"),
        ladder([(s == "adverse", 1.15), (s == "severely_adverse", 1.30)], 1.0).alias("f_scenario"),
    )


def combine_lgd(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach segment LGDs (fallbacks .50 / .40 / .65) and the collateral preference for secured loans.

    The stage-adjusted value (expected, x1.1, downturn; fallbacks .50, .55, .70)
    is computed alongside as a reference figure.
    """
    lk = F.broadcast(lookup.select("lgd_segment", "product", "lgd_expected", "lgd_best", "lgd_downturn",
                                   F.col("cure_rate").alias("segment_cure_rate")))
    j = df.join(lk, ["lgd_segment", "product"], "left").withColumns({
        "seg_expected": F.coalesce(F.col("lgd_expected"), F.lit(0.50)),
        "seg_best": F.coalesce(F.col("lgd_best"), F.lit(0.40)),
        "seg_downturn": F.coalesce(F.col("lgd_downturn"), F.lit(0.65)),
    })
    st = F.col("stage")
    stage_adj = ladder([(st == 1, F.coalesce(F.col("lgd_expected"), F.lit(0.50))),
                        (st == 2, F.coalesce(F.col("lgd_expected") * 1.1, F.lit(0.55)))],
                       F.coalesce(F.col("lgd_downturn"), F.lit(0.70)))
    secured = F.col("product").isin(*SECURED) & F.col("collateral_lgd").isNotNull()
    return j.withColumns({
        "lgd_stage_adjusted": stage_adj,
        "lgd_combined": F.when(secured, F.col("collateral_lgd")).otherwise(F.col("seg_expected")),
    })


def final_lgd(df: DataFrame) -> DataFrame:
    """Final PIT, TTC and downturn LGD, 12-month (PIT) and lifetime (TTC) values and an A-F grade."""
    secured = F.col("product").isin(*SECURED) & F.col("collateral_lgd").isNotNull()
    pit = F.when(secured, F.col("collateral_lgd")).otherwise(F.col("seg_expected"))
    out = df.withColumn("lgd_pit", pit).withColumns({
        "lgd_downturn_final": F.when(secured, F.least(1.3 * F.col("lgd_pit"), F.lit(0.95))).otherwise(
            F.col("seg_downturn")),
        "lgd_ttc": 0.7 * F.col("lgd_pit") + 0.3 * F.col("seg_expected"),
    })
    g = F.col("lgd_pit")
    return out.withColumns({
        "lgd_12m": F.col("lgd_pit"),
        "lgd_lifetime": F.col("lgd_ttc"),
        "lgd_grade": ladder([(g <= 0.10, "A"), (g <= 0.20, "B"), (g <= 0.35, "C"), (g <= 0.50, "D"),
                             (g <= 0.70, "E")], "F"),
    })


def scenario_lgd(lgd_12m, lgd_lifetime, lgd_downturn, factor) -> tuple:
    """Scenario LGDs: times the scenario factor, capped at .99 (12-month, lifetime) and 1 (downturn)."""
    return (F.least(lgd_12m * factor, F.lit(0.99)), F.least(lgd_lifetime * factor, F.lit(0.99)),
            F.least(lgd_downturn * factor, F.lit(1.0)))


def validate_lgd(defaults: DataFrame) -> DataFrame:
    """Per product, where actual LGD > 0: error distribution, means, MAE, RMSE and correlation.

    The correlation is NULL when either side is constant (no error is raised).
    """
    d = defaults.where(F.col("lgd_target") > 0)
    a, m = F.col("lgd_target"), F.col("lgd_pit")
    e = m - a
    out = d.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"), F.avg(a).alias("mean_actual"), F.avg(m).alias("mean_predicted"),
        F.avg(e).alias("mean_error"), F.stddev_samp(e).alias("std_error"), F.min(e).alias("min_error"),
        F.max(e).alias("max_error"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.regr_sxx(a, m).alias("_sxx"), F.regr_syy(a, m).alias("_syy"), F.regr_sxy(a, m).alias("_sxy"))
    corr = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return out.withColumn("correlation", corr).drop("_sxx", "_syy", "_sxy")

