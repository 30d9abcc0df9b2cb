"""What the stored month-end runs show over time: staging by real PDs, defaults and migrations month by month, observed
losses, and gaps against the loan master.

``runs`` holds the counting rows of each run, one per loan and calculation date, with their ``month``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio.functions.exprs import nan_to_null
from provisio.operators.delinquency import state_at
from provisio.operators.features import stage_ledger
from provisio.operators.ranking import auc_from_curve, class_curve

HORIZONS = (12, 24, 36, 48, 60)


def month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def stage_by_real_pd(runs: DataFrame, loan_days: DataFrame) -> DataFrame:
    """Ledger stage of every loan and run, where a PD more than doubled since first recognition also means stage 2.

    The PD at origination is the first one stored for the loan; later runs don't change it.
    """
    so_far = Window.partitionBy("loan_id").orderBy("calculation_date").rowsBetween(Window.unboundedPreceding, 0)
    known = runs.select("calculation_date", "loan_id", nan_to_null("pd_12m").alias("pd_current"))
    known = known.withColumn("pd_origination", F.first("pd_current", ignorenulls=True).over(so_far))
    state = known.join(loan_days, "loan_id", "left").withColumns(state_at(F.col("days"), F.col("calculation_date"))).drop("days")
    sicr = F.coalesce(F.col("pd_current") > 2 * F.col("pd_origination"), F.lit(False))
    return stage_ledger(state, "pd_current", "pd_origination").withColumn("sicr", sicr).select(
        "calculation_date", "loan_id", "pd_origination", "pd_current", "sicr", "stage")


def first_closures(closures: DataFrame) -> DataFrame:
    """The counting entry of each closed loan: the one recorded last, then the greatest id."""
    return closures.groupBy("loan_id").agg(F.max_by(
        F.struct("closed_on", "reason", "recovered_amount"), F.struct("recorded_at", "closure_id")).alias("c")).select("loan_id", "c.*")


def observed_losses(runs: DataFrame, closures: DataFrame) -> DataFrame:
    """Per defaulted loan that closed, the share of its exposure at default that was not recovered, within 0 and 1."""
    first = runs.where("stage = 3").groupBy("loan_id").agg(F.min_by(
        F.struct(F.col("calculation_date").alias("default_date"), "product_type", F.col("exposure_amount").alias("exposure_at_default"),
                 F.col("lgd").alias("booked_lgd")), "calculation_date").alias("d")).select("loan_id", "d.*")
    closed = first.join(first_closures(closures), "loan_id").where("closed_on >= default_date")
    loss = 1 - nan_to_null("recovered_amount") / F.when(nan_to_null("exposure_at_default") > 0, F.col("exposure_at_default"))
    return closed.select("loan_id", "product_type", "default_date", "reason", "exposure_at_default", "booked_lgd", "recovered_amount",
                         F.datediff("closed_on", "default_date").alias("days_to_close"),
                         F.when(loss.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), loss))).alias("observed_lgd"))


def reconcile(runs: DataFrame, loans: DataFrame, closures: DataFrame) -> DataFrame:
    """Loans that a run misses, doesn't know, or books before origination or after closing, one row per finding."""
    dates = runs.select("calculation_date").distinct()
    closed = first_closures(closures).select("loan_id", "closed_on")
    master = loans.select("loan_id", F.to_date("origination_date").alias("originated"))
    booked = runs.join(master, "loan_id", "left").join(closed, "loan_id", "left")
    date = F.col("calculation_date")
    found = F.array_compact(F.array(
        F.when(F.col("originated").isNull(), "UNKNOWN"), F.when(F.col("originated") > date, "EARLY"), F.when(F.col("closed_on") <= date, "CLOSED")))
    wrong = booked.select(date, "loan_id", F.explode(found).alias("finding"), "exposure_amount")
    # The runs' dates are one small row; every open loan is due in each of them.
    due = master.join(closed, "loan_id", "left").join(F.broadcast(dates.agg(F.collect_list(date).alias("dates"))))
    due = due.select("loan_id", F.explode(F.filter("dates", lambda d: (F.col("originated") <= d) & (
        F.col("closed_on").isNull() | (F.col("closed_on") > d)))).alias("calculation_date"))
    missing = due.join(runs.select("calculation_date", "loan_id"), ["calculation_date", "loan_id"], "left_anti")
    return wrong.unionByName(missing.select(date, "loan_id", F.lit("MISSING").alias("finding"), F.lit(None).cast("double").alias("exposure_amount")))


def next_month(runs: DataFrame) -> DataFrame:
    """Each result in stage 1 or 2 with the same loan's stage a calendar month later, in ``to_stage``.

    4 stands for a loan that has left.  Results of a month that no month with results follows give no row, nor do moves
    to a missing or unknown stage.
    """
    rows = runs.select("loan_id", "product_type", "stage", month_number("month").alias("m"))
    followed = rows.groupBy("m").agg(F.count("*")).select((F.col("m") - 1).alias("m"))
    later = rows.select("loan_id", (F.col("m") - 1).alias("m"), F.when(F.col("stage").isin(1, 2, 3), F.col("stage")).otherwise(0).alias("to_stage"))
    pairs = rows.where("stage IN (1, 2)").join(F.broadcast(followed), "m", "left_semi").join(later, ["loan_id", "m"], "left")
    return pairs.withColumn("to_stage", F.coalesce("to_stage", F.lit(4))).where("to_stage BETWEEN 1 AND 4")


def migration_term_structure(runs: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Cumulative default probability per product and stage if the average monthly migration goes on.

    A product's monthly chances fill a small matrix on its row; the horizon repeats it, so no rows move.
    """
    counts = next_month(runs).groupBy("product_type").agg(*(
        F.count_if((F.col("stage") == a) & (F.col("to_stage") == b) if b else F.col("stage") == a).cast("double").alias(f"n{a}{b or ''}")
        for a in (1, 2) for b in (0, 1, 2, 3)))
    chance = {f"{a}{b}": F.coalesce(F.try_divide(f"n{a}{b}", f"n{a}"), F.lit(0.0)) for a in (1, 2) for b in (1, 2, 3)}
    # A stage without pairs is never left.
    chance |= {"11": F.when(F.col("n1") == 0, 1.0).otherwise(chance["11"]), "22": F.when(F.col("n2") == 0, 1.0).otherwise(chance["22"])}
    counts = counts.select("product_type", "n1", "n2", *(c.alias(f"p{k}") for k, c in chance.items()))

    def after(months: int, stage: int) -> Column:
        start = F.struct(F.lit(float(stage == 1)).alias("s1"), F.lit(float(stage == 2)).alias("s2"), F.lit(0.0).alias("pd"))
        step = lambda s, _: F.struct((s["s1"] * F.col("p11") + s["s2"] * F.col("p21")).alias("s1"), (s["s1"] * F.col("p12") + s["s2"] * F.col("p22")).alias("s2"),
                                     (s["pd"] + s["s1"] * F.col("p13") + s["s2"] * F.col("p23")).alias("pd"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(months)), start, step)["pd"]

    cells = F.array(*(F.struct(F.lit(s).alias("stage"), F.lit(h).alias("horizon_months"), F.col(f"n{s}").cast("long").alias("n_pairs"),
                               after(h, s).alias("cumulative_pd")) for s in (1, 2) for h in horizons))
    return counts.select("product_type", F.inline(cells)).where("n_pairs > 0")


def monthly_defaults(runs: DataFrame) -> DataFrame:
    """Per later month (first day): loans that could default in it and stayed or moved within stages 1 to 3, and defaults."""
    moved = next_month(runs).where("to_stage <= 3").groupBy("m").agg(
        F.count("*").alias("n_cases"), F.count_if(F.col("to_stage") == 3).alias("n_defaults"))
    return moved.select(F.expr("make_date(m div 12, m % 12 + 1, 1)").alias("month"), "n_cases", "n_defaults")


def pd_performance(runs: DataFrame, model_name: str) -> DataFrame:
    """Monitoring records of stored PDs: mean PD, default share within 12 months and Gini, for months old enough."""
    rows = runs.select("loan_id", "stage", nan_to_null("pd_12m").alias("pd"), F.col("calculation_date").alias("monitoring_month"), month_number("month").alias("m"))
    newest = rows.agg(F.max("m").alias("newest"))
    ahead = Window.partitionBy("loan_id").orderBy("m").rowsBetween(1, Window.unboundedFollowing)
    default = F.coalesce(F.min(F.when(F.col("stage") == 3, F.col("m"))).over(ahead) <= F.col("m") + 12, F.lit(False))
    seen = rows.withColumn("y", default.cast("int")).join(F.broadcast(newest), F.col("m") + 12 <= F.col("newest")).where("stage IN (1, 2) AND pd IS NOT NULL")
    means = seen.groupBy("monitoring_month").agg(F.avg("pd").alias("predicted_dr"), F.avg("y").alias("actual_dr"))
    auc = auc_from_curve(class_curve(seen, "pd", "y", ["monitoring_month"]), ["monitoring_month"])
    return means.join(auc, "monitoring_month", "left").select(
        F.lit(model_name).alias("model_name"), "monitoring_month", "predicted_dr", "actual_dr", (2 * F.col("auc") - 1).alias("gini_value"))
