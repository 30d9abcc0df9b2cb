"""The loan feature store: a ledger snapshot of every loan at each month end, kept by loan and feature date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.functions.exprs import completed_months, date_lit
from provisio.operators import delinquency
from provisio.operators import features as FE
from provisio.operators import timeseries as TS
from provisio.plans.month_end import month_ends_before
from provisio.params import AS_OF
from provisio.sources import sinks
from provisio.sources import tables as T

KEY = ("feature_date", "loan_id")
FEATURES = ("stage", "risk_segment", "current_dpd", "max_dpd_12m", "current_balance", "months_on_book", "unemployment_orig", "unemployment_now")


def loan_snapshots(loans: DataFrame, payments: DataFrame, unemployment: DataFrame, dates: list[dt.date]) -> DataFrame:
    """KEY and FEATURES of every loan on book at each date.

    ``unemployment`` holds one rate per month end.  The payments are grouped by loan once; each date then looks up its
    state in the loan's own payment days, so payments after a date cannot touch its rows.
    """
    days = delinquency.days_by_loan(delinquency.payment_days(payments))
    on_book = F.filter(F.array(*map(date_lit, dates)), lambda d: F.to_date("origination_date") <= d)
    rows = loans.select("loan_id", "origination_date", "original_amount", "credit_score", F.explode(on_book).alias("feature_date")).join(days, "loan_id", "left")
    date = F.col("feature_date")
    paid = F.aggregate(F.filter("days", lambda d: d["day"] <= date), F.lit(None).cast("double"),
                       lambda total, d: F.coalesce(total, F.lit(0.0)) + F.coalesce(d["scheduled"], F.lit(0.0)))
    rows = rows.withColumns(delinquency.state_at(F.col("days"), date) | {"paid": paid}).drop("days")
    rows = rows.withColumns({
        "current_balance": F.when(F.col("paid").isNotNull(), F.greatest(F.lit(0.0), F.col("original_amount") - F.col("paid"))),
        "months_on_book": F.when(F.col("paid").isNotNull(), completed_months(F.col("origination_date"), date.cast("timestamp_ntz")))})
    rate = lambda month, name: unemployment.select(F.col("month_end").alias(month), F.col("value_raw").alias(name))
    rows = FE.risk_segment_ledger(FE.stage_ledger(rows)).withColumn("orig_month", F.last_day("origination_date"))
    rows = rows.join(rate("orig_month", "unemployment_orig"), "orig_month", "left").join(rate("feature_date", "unemployment_now"), "feature_date", "left")
    return rows.select(*KEY, *FEATURES)


def publish(rows: DataFrame, store: str) -> DataFrame:
    """Stores snapshots, logs the loans per stage and risk segment of each date, and returns the whole store."""
    stored = sinks.store_snapshot(rows, f"{store}/feature_store", KEY, "feature_date")
    groups = {f"stage_{s}": F.col("stage") == s for s in (1, 2, 3)} | {f"segment_{s.lower()}": F.col("risk_segment") == s for s in ("LOW", "MEDIUM", "HIGH")}
    counts = stored.join(F.broadcast(rows.select("feature_date").distinct()), "feature_date", "left_semi").groupBy("feature_date").agg(
        *(F.count_if(c).alias(name) for name, c in groups.items()))
    for row in counts.select("feature_date").collect():  # One small batch per date, so a rerun replaces that date's counts.
        sinks.append_metrics(counts.where(F.col("feature_date") == row[0]), f"{store}/feature_log", ["feature_date"], list(groups), str(row[0]))
    return stored


def stored_features(spark: SparkSession, base: str) -> DataFrame:
    """The feature store after writing the last twelve month ends."""
    series = T.current_macro(T.read_table(spark, base, "macro_series").where("series_code = 'UNEMPLOYMENT_RATE'"))
    rows = loan_snapshots(T.loans(spark, base), T.payments(spark, base), TS.month_values(series), month_ends_before(AS_OF, 12))
    return publish(rows, sinks.store_folder(spark, base))


def feature_store_build(spark: SparkSession, base: str) -> DataFrame:
    """Ledger features of every loan at each of the last twelve month ends."""
    return stored_features(spark, base).where(F.col("feature_date").isin(month_ends_before(AS_OF, 12))).select(*KEY, *FEATURES)
