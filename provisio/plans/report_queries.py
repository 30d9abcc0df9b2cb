"""Further reports of the month-end run: compliance checks, segment and scenario views, loss
back-tests, recovery timeline, roll-ups and feature-snapshot completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.functions.exprs import safe_div
from provisio.operators import lgd_model as LG
from provisio.operators import quality as Q
from provisio.params import DEFAULT_PARAMS
from provisio.plans import month_end as ME
from provisio.plans.feature_store import stored_features

AS_OF = DEFAULT_PARAMS.as_of


def _frame(spark, base):
    return ME.ecl_frame(spark, base, DEFAULT_PARAMS)


def ifrs9_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Exception counts and status of the booked results: valid stage, non-negative ECL, PD in [0, 1]."""
    return Q.compliance_checks(ME.ecl_results(_frame(spark, base)))


def ecl_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Loans, exposure, ECL, coverage, mean PD and LGD by model risk segment and product, largest ECL first."""
    g = _frame(spark, base).groupBy("risk_segment", "product").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("ead").alias("exposure"), F.sum("ecl_amount").alias("ecl"),
        F.avg("pd_12m").alias("mean_pd"), F.avg("lgd_12m").alias("mean_lgd"))
    return g.withColumn("coverage", safe_div(F.col("ecl"), F.col("exposure"))).orderBy(F.desc("ecl"))


def ecl_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Totals, mean PD, LGD and coverage and ECL per stage rolled up over date, product and stage."""
    st = F.col("stage")
    g = ME.ecl_results(_frame(spark, base)).rollup("calculation_date", "product", "stage").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("ead").alias("exposure"), F.sum("ecl_amount").alias("ecl"),
        F.avg("pd_12m").alias("mean_pd"), F.avg("lgd_12m").alias("mean_lgd"),
        *[F.sum(F.when(st == s, F.col("ecl_amount")).otherwise(0.0)).alias(f"stage{s}_ecl") for s in (1, 2, 3)],
        F.grouping_id().alias("grouping_level"))
    return g.withColumn("coverage", safe_div(F.col("ecl"), F.col("exposure")))


def scenario_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Per weighting scenario: loans, exposure, mean PD and LGD, ECL and ECL rates."""
    rows = ME.scenario_rows(_frame(spark, base))
    g = rows.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("ead").alias("exposure"), F.avg("pd_12m").alias("mean_pd_12m"),
        F.avg("lgd_12m").alias("mean_lgd"), F.sum("ecl_12m").alias("ecl_12m"),
        F.sum("ecl_lifetime").alias("ecl_lifetime"))
    return g.withColumns({"ecl_12m_rate": safe_div(F.col("ecl_12m"), F.col("exposure")),
                          "ecl_lifetime_rate": safe_div(F.col("ecl_lifetime"), F.col("exposure"))})


def loss_backtest(spark: SparkSession, base: str) -> DataFrame:
    """By product and stage: booked ECL against the realised loss EAD x LGD target of defaulted loans."""
    g = _frame(spark, base).groupBy("product", "stage").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("ecl_amount").alias("ecl"),
        F.sum(F.when(F.col("target_default") == 1, F.col("ead") * F.col("lgd_target")).otherwise(0.0))
        .alias("realised_loss"))
    return g.withColumns({
        "ratio": safe_div(F.col("ecl"), F.col("realised_loss")),
        "pct_error": safe_div(F.col("ecl") - F.col("realised_loss"), F.col("realised_loss")) * 100})


def recovery_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Defaults by product and positive months since default: count, mean LGD and mean recovery."""
    d = LG.defaulted_loans(ME.modelling_table(spark, base)).where(F.col("months_since_default") > 0)
    return d.groupBy("product", "months_since_default").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lgd_target").alias("mean_lgd"),
        (1 - F.avg("lgd_target")).alias("mean_recovery"))


def lgd_segment_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per LGD segment and product of defaults: count, mean, sample std, extremes and cure rate."""
    return LG.segment_stats(LG.defaulted_loans(LG.lgd_segment(ME.modelling_table(spark, base))))


def flat_capital_impact(spark: SparkSession, base: str) -> DataFrame:
    """Booked ECL scaled by 1, 1.5 and 2 per weighting scenario, with the excess over baseline."""
    tot = _frame(spark, base).agg(F.sum("ecl_amount").alias("ecl"))
    rows = [("baseline", 1.0), ("adverse", 1.5), ("severely_adverse", 2.0)]
    k = spark.createDataFrame(rows, "scenario string, multiplier double")
    return k.crossJoin(tot).select("scenario", "multiplier", (F.col("ecl") * F.col("multiplier")).alias("ecl"),
                                   (F.col("ecl") * (F.col("multiplier") - 1)).alias("excess_over_baseline"))


def feature_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per date of the feature store: loans with balance, stage, segment and macro values, and when they were written."""
    return Q.feature_completeness(stored_features(spark, base))


def portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    """By feature date, product, ledger stage and segment: loans, balance, mean score, mean and max DPD."""
    from provisio.operators import features as FE
    from provisio.sources import tables as T

    snap = FE.ledger_snapshot(
        T.loans(spark, base), FE.payment_aggregate(T.payments(spark, base), AS_OF), AS_OF)
    return snap.groupBy("feature_date", "product", "stage", "risk_segment").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("current_balance").alias("total_balance"),
        F.avg("credit_score").alias("mean_score"), F.avg("current_dpd").alias("mean_dpd"),
        F.max("current_dpd").alias("max_dpd"))
