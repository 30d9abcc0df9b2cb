"""Jobs on the stored month-end runs: real-PD staging, reconciliation, observed losses, migrations and PD performance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.operators import delinquency
from provisio.operators import monitoring as MO
from provisio.operators import stored_runs as SR
from provisio.operators import timeseries as TS
from provisio.operators.logit import INTERCEPT, fit_grouped
from provisio.plans.stored_results import latest_runs
from provisio.session import materialize
from provisio.sources import monitoring_store, sinks
from provisio.sources import tables as T

PD_MODEL = "PD_STORED"
MACRO_START = dt.date(2015, 1, 31)
MACRO_TERMS = ("unemployment", "policy_rate", "hpi_change")


def _runs(spark: SparkSession, base: str, monthly: bool = True) -> DataFrame:
    return latest_runs(T.read_table(spark, base, "ecl_results"), monthly)


def sicr_staging(spark: SparkSession, base: str) -> DataFrame:
    """Every loan of every run staged by its payments and by how its real PD moved since first recognition."""
    days = delinquency.days_by_loan(delinquency.payment_days(T.payments(spark, base)))
    return SR.stage_by_real_pd(_runs(spark, base, monthly=False), days)


def run_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Loans that a month's run misses, doesn't know, or books too early or after closing; counts go to the quality log."""
    found = materialize(SR.reconcile(_runs(spark, base), T.loans(spark, base), T.read_table(spark, base, "loan_closures")))
    counts = found.groupBy("calculation_date", "finding").agg(F.count("*").alias("record_count"))
    sinks.append_batch(counts.select(
        F.current_date().alias("check_date"), F.lit("ecl_results").alias("table_name"), "record_count", F.lit("RECONCILIATION").alias("check_type"),
        F.lit("WARNING").alias("check_result"), F.concat_ws(" ", "finding", "calculation_date").alias("check_details")),
        f"{sinks.store_folder(spark, base)}/quality_log", "run_reconciliation")
    return found


def observed_lgd(spark: SparkSession, base: str) -> DataFrame:
    """Observed loss of every defaulted loan that closed, beside the LGD booked at default."""
    return SR.observed_losses(_runs(spark, base, monthly=False), T.read_table(spark, base, "loan_closures"))


def migration_term_structure(spark: SparkSession, base: str) -> DataFrame:
    """Default probability over one to five years from all monthly stage migrations."""
    return SR.migration_term_structure(_runs(spark, base))


def macro_default_model(spark: SparkSession, base: str) -> DataFrame:
    """Logit of monthly default on unemployment, the policy rate and the yearly change of house prices.

    All loans of a month share its figures, so the fit needs two counts per month, however many loans there are.
    """
    defaults = SR.monthly_defaults(_runs(spark, base))
    series = T.current_macro(T.read_table(spark, base, "macro_series"))
    newest = series.agg(F.last_day(F.max("obs_date"))).first()[0] or MACRO_START
    panel = TS.panel_forward_fill(series, MACRO_START, newest).groupBy("month_end").agg(*(
        F.max(F.when(F.col("series_code") == code, F.col("value"))).alias(name)
        for name, code in (("unemployment", "UNEMPLOYMENT_RATE"), ("policy_rate", "POLICY_RATE"), ("hpi", "HPI"))))
    year_ago = panel.select(F.last_day(F.add_months("month_end", 12)).alias("month_end"), F.col("hpi").alias("hpi_before"))
    panel = panel.join(year_ago, "month_end").withColumn("hpi_change", 100 * (F.try_divide("hpi", "hpi_before") - 1))
    months = defaults.join(panel, F.last_day("month") == F.col("month_end")).dropna(subset=list(MACRO_TERMS))
    rows = months.select(*MACRO_TERMS, "n_cases", "n_defaults").orderBy("month").collect()
    fit = fit_grouped([r[:3] for r in rows], [r["n_cases"] for r in rows], [r["n_defaults"] for r in rows])
    fit = fit or [(None, None)] * (1 + len(MACRO_TERMS))
    totals = sum(r["n_cases"] for r in rows), sum(r["n_defaults"] for r in rows)
    return spark.createDataFrame([(term, estimate, error, *totals) for term, (estimate, error) in zip((INTERCEPT, *MACRO_TERMS), fit)],
                                 "term string, estimate double, std_error double, n_cases bigint, n_defaults bigint")


def monitoring_history_build(spark: SparkSession, base: str) -> DataFrame:
    """Monitoring records of the stored PDs, added to the history, with each model's moving average of Gini."""
    new = materialize(SR.pd_performance(_runs(spark, base), PD_MODEL))
    monitoring_store.add(new, sinks.store_folder(spark, base))
    columns = ["model_name", "monitoring_month", "predicted_dr", "actual_dr", "gini_value"]
    delivered = monitoring_store.records(T.read_table(spark, base, "monitoring_history")).select(columns)
    return MO.moving_average(delivered.unionByName(new.select(columns)), ["model_name"], "monitoring_month", ["gini_value"])
