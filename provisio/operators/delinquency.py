"""Delinquency over time: the state of a loan at any date, and its spells of default.

Payments are first reduced to one row per loan and day, with partial aggregation, so even a loan that holds a large share
of all records has a few thousand rows at most.  States at many dates then come from one pass over these days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio.functions.exprs import date_lit, end_of_day_ntz, latest_value
from provisio.sources.tables import gather_loans, payments_once

DEFAULT_DPD = 90
WINDOW_MONTHS = 12


def payment_days(payments: DataFrame) -> DataFrame:
    """Per loan and payment day: the DPD in force at its end, the worst DPD, payments in default, and the amount due.

    The DPD in force is the highest at the day's latest time, NULL if no payment then has one.  Rows that share a
    ``payment_id`` are copies and count once.
    """
    dpd = F.col("days_past_due")
    return payments.dropDuplicates(["payment_id"]).groupBy("loan_id", F.to_date("payment_date").alias("day")).agg(
        F.max(F.struct("payment_date", "days_past_due"))["days_past_due"].alias("latest_dpd"), F.max(dpd).alias("worst_dpd"),
        F.count_if(dpd >= DEFAULT_DPD).alias("n_default"), F.sum("scheduled_amount").alias("scheduled"), F.count("*").alias("n_payments"))


def days_by_loan(days: DataFrame) -> DataFrame:
    """One row per loan with its ``days`` in order, to look up states at many dates."""
    return days.groupBy("loan_id").agg(F.array_sort(F.collect_list(
        F.struct("day", "latest_dpd", "worst_dpd", "scheduled"))).alias("days"))


def state_at(days: Column, date: Column) -> dict[str, Column]:
    """``current_dpd`` and ``max_dpd_12m`` at the end of ``date``: 0 without payments or without DPD values."""
    upto = F.filter(days, lambda d: d["day"] <= date)
    recent = F.filter(upto, lambda d: d["day"] >= F.add_months(date, -WINDOW_MONTHS))
    return {"current_dpd": F.coalesce(F.try_element_at(upto, F.lit(-1))["latest_dpd"], F.lit(0)),
            "max_dpd_12m": F.coalesce(F.array_max(F.transform(recent, lambda d: d["worst_dpd"])), F.lit(0))}


def default_spells(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Unbroken runs of days in default per loan, up to ``as_of``.

    A payment 90 days past due keeps its loan in default for 12 months, and beyond that until the next payment if it is
    the latest.  Each such day opens an interval; intervals that touch are one spell.
    """
    days = payment_days(payments.where(F.col("payment_date") < end_of_day_ntz(as_of)))
    by_day = Window.partitionBy("loan_id").orderBy("day")
    anniversary = F.date_add(F.add_months("day", WINDOW_MONTHS), 1)
    # From 28 February on, 29 February a year later still looks back to the same day.
    cured = F.when(F.add_months(anniversary, -WINDOW_MONTHS) <= F.col("day"), F.date_add(anniversary, 1)).otherwise(anniversary)
    replaced = F.when(F.col("latest_dpd") >= DEFAULT_DPD, F.coalesce(F.lead("day").over(by_day), F.date_add(date_lit(as_of), 1)))
    bad = days.withColumns({"cured": cured, "replaced": replaced}).where("n_default > 0")
    bad = bad.withColumn("until", F.greatest("cured", "replaced"))
    before = F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opened = bad.withColumn("opens", F.coalesce(F.col("day") > before, F.lit(True)).cast("int"))
    spells = opened.withColumn("spell_no", F.sum("opens").over(by_day).cast("int")).groupBy("loan_id", "spell_no").agg(
        F.min("day").alias("default_date"), F.max("until").alias("until"), F.sum("n_default").alias("n_dpd_90"),
        F.max("worst_dpd").alias("max_dpd"))
    return spells.select("loan_id", "spell_no", "default_date", F.when(F.col("until") <= date_lit(as_of), F.col("until")).alias("cured_on"),
                         "n_dpd_90", "max_dpd")


def observation_panel(loans: DataFrame, payments: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What was known of each loan at several month ends, and whether it defaulted in the 12 months after.

    A payment is known once its day and its load have passed.  Loans in default on the day are left out.  Each payment
    counts for the dates it bears on, and these copies merge by loan before they are shuffled.
    """
    paid, dpd = F.col("payment_date"), F.col("days_past_due")
    after = lambda date, months: F.date_add(F.last_day(F.add_months(date, months)), 1).cast("timestamp_ntz")
    bounds = F.array(*(F.struct(
        date_lit(d).alias("date"), end_of_day_ntz(d).alias("end"), F.lit(f"{d + dt.timedelta(days=1)} 00:00:00+00:00").cast("timestamp").alias("closing"),
        after(date_lit(d), -WINDOW_MONTHS).alias("recent"), after(date_lit(d), WINDOW_MONTHS).alias("outcome")) for d in dates))
    rows = gather_loans(payments_once(payments.select("payment_id", "loan_id", paid, dpd, "loaded_at")))
    rows = rows.withColumn("at", F.explode(F.filter(bounds, lambda b: paid < b["outcome"])))
    past = paid < F.col("at.end")
    known = past & (F.col("loaded_at") < F.col("at.closing"))
    found = rows.groupBy(F.col("at.date").alias("observation_date"), "loan_id").agg(
        F.count_if(known).alias("n_payments"), latest_value(F.when(known, paid), dpd).alias("last_dpd"),
        F.max(F.when(known & (paid >= F.col("at.recent")), dpd)).alias("max_dpd_12m"),
        F.max(F.when(~past, (F.coalesce(dpd, F.lit(0)) >= DEFAULT_DPD).cast("int"))).alias("default_12m"))
    in_default = F.greatest("last_dpd", "max_dpd_12m") >= DEFAULT_DPD
    return found.where((F.col("n_payments") > 0) & ~F.coalesce(in_default, F.lit(False))).join(loans, "loan_id")
