"""LGD regression jobs on the defaulted population and on closed defaults: beta and truncated-normal regression.

The fits are reported as parameter tables; the LGD used downstream stays the
segment and collateral LGD of the month-end run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.operators import lgd_fits as LF
from provisio.operators import lgd_model as LG
from provisio.operators.features import impute_and_clamp, standardize_codes
from provisio.plans import month_end as ME
from provisio.plans.run_queries import observed_lgd
from provisio.session import materialize
from provisio.sources import tables as T

BETA_TERMS = ("ltv", "score_100", "is_mortgage", "is_auto", "is_card", "is_heloc", "region_on_bc", "region_ab_sk",
              "log_months")
OBSERVED_TERMS = ("booked_lgd", "log_exposure", "years_on_book", "score_100", "ltv")
TRUNC_TERMS = ("ltv", "credit_score", "months_since_default")


def _defaults(spark, base):
    return LG.defaulted_loans(ME.modelling_table(spark, base))


def _present(df: DataFrame, terms) -> list[str]:
    """Predictors that vary in the data (a product absent from the defaults gives an all-zero dummy)."""
    row = df.agg(*[F.stddev_samp(t).alias(t) for t in terms]).collect()[0]
    return [t for t in terms if row[t] is not None and row[t] > 0]


def beta_lgd_fit(spark: SparkSession, base: str) -> DataFrame:
    """Beta regression of (.9998 LGD + .0001) with logit mean on LTV, score/100, product dummies,
    region flags and log months since default, and one log precision parameter."""
    p, prov = F.col("product"), F.col("province_code")
    d = _defaults(spark, base).select(
        "ltv", (F.col("score") / 100.0).alias("score_100"),
        (p == "MORTGAGE").cast("double").alias("is_mortgage"), (p == "AUTO_LOAN").cast("double").alias("is_auto"),
        (p == "CREDIT_CARD").cast("double").alias("is_card"), (p == "HELOC").cast("double").alias("is_heloc"),
        prov.isin("ON", "BC").cast("double").alias("region_on_bc"),
        prov.isin("AB", "SK").cast("double").alias("region_ab_sk"),
        F.log(F.greatest(F.col("months_since_default"), F.lit(1.0))).alias("log_months"),
        (0.9998 * F.col("lgd_target") + 0.0001).alias("y"))
    terms = _present(d, BETA_TERMS)
    fit = LF.newton_fit(d, terms, "y", LF.beta_moments, np.zeros(len(terms) + 2))
    return LF.coefficient_frame(spark, ["intercept", *terms, "log_phi"], fit)


def observed_lgd_fit(spark: SparkSession, base: str) -> DataFrame:
    """Beta regression of the losses observed on closed defaults on what was known at default.

    The terms are the LGD booked then, the log of the exposure, years since origination, score/100 and LTV.  Observed
    losses of 0 and 1 are moved in by .0001, as in ``beta_lgd_fit``.
    """
    losses = observed_lgd(spark, base).where("observed_lgd IS NOT NULL AND booked_lgd IS NOT NULL AND NOT isnan(booked_lgd)")
    loans = impute_and_clamp(standardize_codes(T.loans(spark, base))).select("loan_id", "orig_date", "ltv", "score")
    d = losses.join(loans, "loan_id").where(F.col("orig_date").isNotNull()).select(
        "booked_lgd", F.log("exposure_at_default").alias("log_exposure"), "ltv", (F.col("score") / 100.0).alias("score_100"),
        (F.datediff("default_date", "orig_date") / 365.25).alias("years_on_book"), (0.9998 * F.col("observed_lgd") + 0.0001).alias("y"))
    d = materialize(d)
    terms = _present(d, OBSERVED_TERMS)
    fit = LF.newton_fit(d, terms, "y", LF.beta_moments, np.zeros(len(terms) + 2))
    return LF.coefficient_frame(spark, ["intercept", *terms, "log_phi"], fit)


def truncated_lgd_fit(spark: SparkSession, base: str) -> DataFrame:
    """Normal regression of LGD truncated to [0, 1] on LTV, raw credit score and months since default."""
    # The score enters in hundreds for conditioning; its estimate is reported per raw point.
    d = _defaults(spark, base).where(F.col("credit_score").isNotNull()).select(
        "ltv", (F.col("credit_score") / 100.0).alias("credit_score"), "months_since_default",
        F.col("lgd_target").alias("y"))
    terms = _present(d, TRUNC_TERMS)
    start = np.append(np.zeros(len(terms) + 1), 1.0)
    fit = LF.usual_parameters(LF.newton_fit(d, terms, "y", LF.truncnorm_moments, start))
    if "credit_score" in terms and fit["converged"]:
        i = 1 + terms.index("credit_score")
        fit["theta"][i] /= 100.0
        fit["se"][i] /= 100.0
    return LF.coefficient_frame(spark, ["intercept", *terms, "log_sigma"], fit)
