"""PD model jobs: the scorecard logit fitted on TRAIN, stepwise selection, fit diagnostics,
calibration and the full PD run (scores, ratings, term structure, scenario PDs).

The fits run as Newton iterations whose sums are Spark aggregates over the
TRAIN rows; only coefficient-sized results reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.functions.stats import chi2_sf
from provisio.operators import logit
from provisio.operators import pd_model as PD
from provisio.operators.ranking import class_curve, midrank_groups
from provisio.operators.scenarios import weight_scenarios
from provisio.plans import month_end as ME
from provisio.sources import tables as T


def pd_logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Estimates, standard errors and Wald tests of the weighted PD logit on TRAIN."""
    return logit.coefficient_table(spark, ME.fit_pd(ME.modelling_table(spark, base)))


def stepwise_selection(spark: SparkSession, base: str) -> DataFrame:
    """Steps of the stepwise search (enter by score test at .05, leave by Wald test at .05) and
    whether each variable is in the final model."""
    md = ME.modelling_table(spark, base)
    train = md.where(F.col("sample") == "TRAIN")
    steps, selected = logit.stepwise(train, list(PD.PD_PREDICTORS), "target_default", "weight")
    rows = [(s["step"], s["action"], s["variable"], s["chi_square"], s["p_value"], s["variable"] in selected)
            for s in steps]
    return spark.createDataFrame(rows, "step int, action string, variable string, chi_square double, "
                                       "p_value double, in_final_model boolean")


def _scored_train(spark, base):
    md = ME.modelling_table(spark, base)
    fit = ME.fit_pd(md)
    train = md.where(F.col("sample") == "TRAIN").withColumn("p", logit.probability(fit))
    return fit, train


def pd_fit_diagnostics(spark: SparkSession, base: str, groups: int = 10) -> DataFrame:
    """Hosmer-Lemeshow test, generalised (Cox-Snell) and rescaled (Nagelkerke) R-squared, and the
    concordance statistics (c, Somers' D, gamma, tau-a) of the fitted PD model on TRAIN."""
    fit, train = _scored_train(spark, base)
    # Defaults count with the weight that they have in the fit, on both sides of the comparison.
    g = midrank_groups(train.select("p", "target_default", "weight"), "p", groups, out="hl_group")
    hl = g.groupBy("hl_group").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("target_default")).alias("o"),
                                   F.sum(F.col("weight") * F.col("p")).alias("e")).collect()
    chi = sum((r["o"] - r["e"]) ** 2 / (r["e"] * (1 - r["e"] / r["n"])) for r in hl
              if r["e"] > 0 and r["e"] < r["n"])
    df_hl = len(hl) - 2
    n = fit.sum_weights
    import math

    cox_snell = 1 - math.exp(2 * (fit.loglik_null - fit.loglik) / n) if n else None
    max_r2 = 1 - math.exp(2 * fit.loglik_null / n) if n else None
    nagelkerke = cox_snell / max_r2 if max_r2 else None
    curve = class_curve(train.select("p", F.col("target_default").alias("y")), "p", "y")
    c = curve.agg(F.sum(F.col("n1") * F.col("lt0")).alias("conc"), F.sum(F.col("n1") * F.col("n0")).alias("tied"),
                  F.first("tot1").alias("t1"), F.first("tot0").alias("t0")).collect()[0]
    pairs = (c["t1"] or 0) * (c["t0"] or 0)
    conc, tied = float(c["conc"] or 0), float(c["tied"] or 0)
    disc = pairs - conc - tied
    nobs = (c["t1"] or 0) + (c["t0"] or 0)
    rows = [
        ("hosmer_lemeshow_chisq", float(chi)), ("hosmer_lemeshow_df", float(df_hl)),
        ("hosmer_lemeshow_p_value", chi2_sf(chi, df_hl) if df_hl > 0 else None),
        ("loglik", fit.loglik), ("loglik_null", fit.loglik_null),
        ("cox_snell_r2", cox_snell), ("nagelkerke_r2", nagelkerke),
        ("pct_concordant", 100 * conc / pairs if pairs else None),
        ("pct_discordant", 100 * disc / pairs if pairs else None),
        ("pct_tied", 100 * tied / pairs if pairs else None),
        ("c_statistic", (conc + 0.5 * tied) / pairs if pairs else None),
        ("somers_d", (conc - disc) / pairs if pairs else None),
        ("gamma", (conc - disc) / (conc + disc) if conc + disc else None),
        ("tau_a", (conc - disc) / (nobs * (nobs - 1) / 2) if nobs > 1 else None),
        ("converged", 1.0 if fit.converged else 0.0), ("iterations", float(fit.iterations)),
    ]
    return spark.createDataFrame(rows, "statistic string, value double")


def pd_calibration(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Calibration factor (TRAIN observed over predicted default) and, per score bin of the
    calibrated PD, loans, defaults, actual and predicted rates."""
    md = ME.modelling_table(spark, base)
    df = ME.add_pd(md, ME.fit_pd(md))
    table = PD.calibration_table(df, "pd_12m", "target_default", bins)
    factor = df.agg(F.first("calibration_factor").alias("calibration_factor"))
    return table.crossJoin(factor)


def pd_model_run(spark: SparkSession, base: str) -> DataFrame:
    """Per loan and scenario: fitted and calibrated PD, master-scale rating, term structure and the
    scenario's 12-month and lifetime PD (scaled by its combined macro factor, capped at 1)."""
    md = ME.modelling_table(spark, base)
    df = ME.add_pd(md, ME.fit_pd(md))
    factors = PD.pd_macro_factors(weight_scenarios(T.read_table(spark, base, "scenario_feed")))
    s = PD.scenario_pd(df, factors, "pd_12m", "pd_lifetime")
    return s.select("loan_id", "scenario", "sample", "pd_raw", F.col("pd_12m").alias("pd_12m_base"), "rating",
                    "ttc_pd", "marginal_pd", "cumulative_pd", "remaining_term",
                    F.col("pd_lifetime").alias("pd_lifetime_base"), "combined",
                    F.col("pd_12m_scenario").alias("pd_12m"), F.col("pd_lifetime_scenario").alias("pd_lifetime"))
