"""Stress-testing jobs over the month-end run: multipliers, per-loan revaluation, summaries,
capital impact, sensitivity grid, reverse stress and stage mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.functions.exprs import safe_div
from provisio.operators import stress as ST
from provisio.operators.scenarios import weight_scenarios
from provisio.params import DEFAULT_PARAMS, SCENARIOS
from provisio.plans import month_end as ME
from provisio.session import materialize
from provisio.sources import sinks
from provisio.sources import tables as T


def _multipliers(spark, base):
    return ST.stress_multipliers(weight_scenarios(T.read_table(spark, base, "scenario_feed")))


def _stressed(spark, base, booked=None):
    booked = booked or ME.ecl_frame(spark, base, DEFAULT_PARAMS)
    return ST.stress_loans(booked, ST.shock_table(spark, _multipliers(spark, base)))


def stress_multipliers(spark: SparkSession, base: str) -> DataFrame:
    """PD and LGD stress multipliers per scenario."""
    return _multipliers(spark, base)


def stress_revaluation(spark: SparkSession, base: str) -> DataFrame:
    """Per loan and stress scenario: stressed PD, LGD and ECL with impact against booked ECL."""
    return _stressed(spark, base).select(
        "loan_id", "scenario", "product", "stage", "ead", "pd_multiplier", "lgd_multiplier", "stressed_pd_12m",
        "stressed_pd_lifetime", "stressed_lgd", F.col("ecl_amount").alias("ecl_booked"), "stressed_ecl",
        "ecl_impact", "ecl_ratio")


def stress_test_run(spark: SparkSession, base: str) -> DataFrame:
    """Stressed ECL by scenario, product and stage with the scenario's capital impact and stage mix alongside.

    The sensitivity grid and every loan's breaking point are stored for the run date; a rerun replaces them.
    """
    store, day = f"{sinks.store_folder(spark, base)}/stress_test", str(DEFAULT_PARAMS.as_of)
    booked = materialize(ME.ecl_frame(spark, base, DEFAULT_PARAMS))
    sinks.append_batch(ST.sensitivity_grid(booked), f"{store}/sensitivity", day)
    sinks.append_batch(ST.reverse_stress(booked), f"{store}/reverse_stress", day)
    summary = materialize(ST.stress_summary(_stressed(spark, base, booked)))
    totals = ST.capital_impact(summary).drop("n_loans", "exposure", "ecl_booked", "ecl_stressed")
    return summary.join(totals, "scenario").join(ST.stage_mix(summary).drop("exposure"), "scenario")


def sensitivity_grid(spark: SparkSession, base: str) -> DataFrame:
    """Total 12-month ECL and coverage on ten even steps of four macro shocks."""
    return ST.sensitivity_grid(ME.ecl_frame(spark, base, DEFAULT_PARAMS))


def reverse_stress(spark: SparkSession, base: str) -> DataFrame:
    """Per loan, the smallest stress step doubling ECL, with implied macro levels and their product means."""
    r = ST.reverse_stress(ME.ecl_frame(spark, base, DEFAULT_PARAMS))
    means = r.groupBy("product").agg(
        F.avg("breaking_step").alias("product_mean_step"),
        F.avg("implied_unemployment").alias("product_mean_unemployment"),
        F.avg("implied_gdp").alias("product_mean_gdp"),
        F.avg("implied_hpi_change").alias("product_mean_hpi_change"))
    return r.join(F.broadcast(means), "product", "left")


def stress_stage_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of exposure in each stage per stress scenario."""
    return ST.stage_mix(ST.stress_summary(_stressed(spark, base)))


def stress_by_product(spark: SparkSession, base: str) -> DataFrame:
    """ECL under each weighting scenario side by side per product, with percent impact over baseline."""
    rows = ME.scenario_rows(ME.ecl_frame(spark, base, DEFAULT_PARAMS))
    ecl = F.when(F.col("stage").isin(2, 3), F.col("ecl_lifetime")).otherwise(F.col("ecl_12m"))
    p = rows.groupBy("product").pivot("scenario", list(SCENARIOS)).agg(F.sum(ecl))
    p = p.select("product", *[F.col(s).alias(f"ecl_{s}") for s in SCENARIOS])
    return p.withColumns({
        f"impact_pct_{s}": safe_div(F.col(f"ecl_{s}") - F.col("ecl_baseline"), F.col("ecl_baseline")) * 100
        for s in SCENARIOS if s != "baseline"})
