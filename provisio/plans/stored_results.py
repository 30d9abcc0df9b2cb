"""Reports over the stored month-end results: publishing runs, monthly trends, stage migration, PD back-tests.

Only the latest run of a calculation date counts, and its repeated rows count once.  Missing amounts (NULL or NaN) are
skipped unless a report says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provisio.functions.codes import clean_product
from provisio.functions.exprs import below_ladder, nan_to_null, safe_div
from provisio.operators import features as FE
from provisio.sources import sinks
from provisio.sources import tables as T

AS_OF = dt.date(2025, 6, 30)
TREND_MONTHS = 24
AMOUNTS = ("exposure_amount", "pd_12m", "lgd", "ecl_12m", "ecl_lifetime", "ecl_amount")
BANDS = ("AAA", "AA", "A", "BBB", "BB", "B", "CCC")
BAND_BOUNDS = (0.01, 0.03, 0.05, 0.10, 0.20, 0.40)


def latest_runs(results: DataFrame, monthly: bool = False) -> DataFrame:
    """Rows of the last run of every calculation date, with their ``month``; ``monthly`` keeps each month's last date."""
    runs = results.groupBy("calculation_date").agg(F.max("calculated_at").alias("calculated_at"))
    runs = runs.withColumn("month", F.trunc("calculation_date", "month"))
    if monthly:
        runs = runs.withColumn("last", F.max("calculation_date").over(Window.partitionBy("month"))).where(
            "calculation_date = last").drop("last")
    return results.join(runs, ["calculation_date", "calculated_at"]).dropDuplicates(["loan_id", "calculation_date"])


def _results(spark: SparkSession, base: str) -> DataFrame:
    return T.read_table(spark, base, "ecl_results")


def _without_nan(df: DataFrame) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in AMOUNTS})


def ecl_results_publish(spark: SparkSession, base: str) -> DataFrame:
    """The result store after publishing every run: one row per loan and date.

    A date's partition is replaced as a whole, so publishing a rerun leaves the other dates as they are.
    """
    results, store = _results(spark, base), f"{sinks.store_folder(spark, base)}/ecl_results"
    sinks.replace_snapshot(latest_runs(results).select(results.columns), store, "calculation_date")
    return spark.read.schema(results.schema).parquet(store).select(results.columns)


def monthly_summary(results: DataFrame, report_date: dt.date) -> DataFrame:
    """Loans, exposure, ECL, mean PD and LGD by product and stage for the month of ``report_date``."""
    month = results.where(F.trunc("calculation_date", "month") == F.lit(report_date.replace(day=1)))
    return _without_nan(latest_runs(month, monthly=True)).groupBy(
        F.date_format("month", "yyyy-MM").alias("report_month"), "product_type", "stage").agg(
        F.count("*").alias("account_count"), F.sum("exposure_amount").alias("exposure"), F.sum("ecl_amount").alias("ecl"),
        F.avg("pd_12m").alias("avg_pd"), F.avg("lgd").alias("avg_lgd"))


def monthly_report(spark: SparkSession, base: str, report_date: dt.date = AS_OF) -> DataFrame:
    """The month's summary by product and stage; each row's ECL is also appended to the metrics log, once per month."""
    report = monthly_summary(_results(spark, base), report_date)
    record = report.select(F.lit(report_date).alias("monitoring_date"), F.lit("MONTHLY_ECL").alias("metric_name"),
                           F.col("ecl").alias("metric_value"), "product_type", "stage")
    sinks.append_batch(record, f"{sinks.store_folder(spark, base)}/metrics_log", f"monthly-ecl-{report_date:%Y-%m}")
    return report


def executive_trends(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exposure and ECL in millions, coverage and stage shares for each of the past twelve months."""
    day = F.col("calculation_date")
    recent = _results(spark, base).where((day >= F.add_months(F.lit(as_of), -12)) & (day <= F.lit(as_of)))
    exposure = F.sum("exposure_amount")
    share = lambda stage: safe_div(F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("exposure_amount"))), F.lit(0.0)), exposure) * 100
    return _without_nan(latest_runs(recent, monthly=True)).groupBy(F.date_format("month", "yyyy-MM").alias("month")).agg(
        (exposure / 1e6).alias("exposure_millions"), (F.sum("ecl_amount") / 1e6).alias("ecl_millions"),
        (safe_div(F.sum("ecl_amount"), exposure) * 100).alias("coverage_pct"),
        *(share(stage).alias(f"stage{stage}_pct") for stage in (1, 2, 3)))


def performance_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean PD per stage, mean LGD, ECL, coverage and counts for the newest 24 months with results."""
    by_month = _without_nan(latest_runs(_results(spark, base), monthly=True)).groupBy("month").agg(
        *(F.avg(F.when(F.col("stage") == s, F.col("pd_12m"))).alias(f"avg_pd_stage{s}") for s in (1, 2, 3)),
        F.avg("lgd").alias("avg_lgd"), F.sum("ecl_amount").alias("total_ecl"),
        safe_div(F.sum("ecl_amount"), F.sum("exposure_amount")).alias("coverage_ratio"),
        F.count("*").alias("total_accounts"), F.count_if(F.col("stage") == 3).alias("default_accounts"))
    return by_month.orderBy(F.desc("month")).limit(TREND_MONTHS).withColumn("month", F.date_format("month", "yyyy-MM"))


def migration_detail(spark: SparkSession, base: str) -> DataFrame:
    """Loans, exposure and ECL by month, product and stage in this and the previous month; missing amounts count as 0."""
    rows = _without_nan(latest_runs(_results(spark, base), monthly=True)).fillna(0.0, ["exposure_amount", "ecl_amount"])
    order = Window.partitionBy("loan_id").orderBy("month")
    follows = F.lag("month").over(order) == F.add_months("month", -1)
    rows = rows.withColumns({"prev_stage": F.when(follows, F.lag("stage").over(order)),
                             "prev_ecl": F.when(follows, F.lag("ecl_amount").over(order)).otherwise(0.0)})
    return rows.groupBy(F.date_format("month", "yyyy-MM").alias("reporting_month"), "product_type", "prev_stage",
                        F.col("stage").alias("curr_stage")).agg(
        F.count("*").alias("account_count"), F.sum("exposure_amount").alias("exposure_amount"),
        F.sum("ecl_amount").alias("current_ecl"), F.sum("prev_ecl").alias("previous_ecl"),
        (F.sum("ecl_amount") - F.sum("prev_ecl")).alias("ecl_change"))


def _band(pd_12m: Column) -> Column:
    return below_ladder(pd_12m, BAND_BOUNDS, BANDS)


def bucket_psi(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stability of stored PDs by band: the latest run against the earliest run of the past twelve months."""
    day = F.col("calculation_date")
    recent = _results(spark, base).where((day >= F.add_months(F.lit(as_of), -12)) & (day <= F.lit(as_of)))
    ends = recent.agg(F.max(day).alias("current"), F.min(day).alias("baseline"))
    rows = _without_nan(latest_runs(recent)).where("pd_12m IS NOT NULL").crossJoin(F.broadcast(ends))
    counts = rows.groupBy(_band(F.col("pd_12m")).alias("band")).agg(
        *(F.count_if(day == F.col(end)).alias(f"{end}_count") for end in ("current", "baseline")))
    total = Window.partitionBy()
    shares = counts.withColumns({f"{end}_percent": F.col(f"{end}_count") * 100 / F.sum(f"{end}_count").over(total)
                                 for end in ("current", "baseline")}).where("current_count > 0 AND baseline_count > 0")
    c, b = F.col("current_percent") / 100, F.col("baseline_percent") / 100
    psi = shares.withColumn("psi_contribution", (c - b) * F.log(c / b))
    flag = below_ladder(F.col("psi_contribution"), (0.1, 0.25), ("Stable", "Slight Shift", "Significant Shift"))
    return psi.select("band", "current_count", "current_percent", "baseline_count", "baseline_percent", "psi_contribution",
                      flag.alias("stability_flag"))


def pd_backtest(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stored PDs at least twelve months old against realised default, by cohort month, product and band."""
    old = _results(spark, base).where(F.col("calculation_date") <= F.add_months(F.lit(as_of), -12))
    rows = _without_nan(latest_runs(old, monthly=True)).where("pd_12m IS NOT NULL")
    outcomes = T.loans(spark, base).select("loan_id", (F.coalesce("default_flag", F.lit(0)) == 1).cast("double").alias("defaulted"))
    found = rows.join(outcomes, "loan_id").groupBy(
        F.date_format("month", "yyyy-MM").alias("cohort_month"), "product_type", _band(F.col("pd_12m")).alias("band")).agg(
        F.count("*").alias("loan_count"), F.avg("pd_12m").alias("avg_predicted_pd"), F.avg("defaulted").alias("actual_default_rate"))
    error = F.col("avg_predicted_pd") - F.col("actual_default_rate")
    return found.withColumns({"prediction_error": error, "absolute_error": F.abs(error)})


def ecl_by_product(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans, ledger balance, mean PD and LGD, and ECL of the latest run with its coverage of the balance, by product."""
    loans, results = T.loans(spark, base), _results(spark, base)
    balances = FE.ledger_balance(loans, FE.payment_aggregate(T.payments(spark, base), as_of), as_of)
    run = results.agg(F.max(F.struct("calculation_date", "calculated_at")).alias("run")).select("run.*")
    booked = results.join(F.broadcast(run), run.columns).dropDuplicates(["loan_id"]).select("loan_id", *AMOUNTS)
    rows = loans.select("loan_id", clean_product("product_type").alias("product")).join(
        balances.select("loan_id", nan_to_null("current_balance").alias("balance")), "loan_id").join(
        _without_nan(booked), "loan_id", "left")
    balance = F.sum("balance")
    return rows.groupBy("product").agg(
        F.count("*").alias("loan_count"), balance.alias("total_exposure"), F.avg("pd_12m").alias("avg_pd_12m"),
        F.avg("lgd").alias("avg_lgd"), F.sum("ecl_12m").alias("total_ecl_12m"), F.sum("ecl_lifetime").alias("total_ecl_lifetime"),
        safe_div(F.sum("ecl_12m"), balance).alias("ecl_coverage_12m"),
        safe_div(F.sum("ecl_lifetime"), balance).alias("ecl_coverage_lifetime"))


def _stage(payment: Column, in_time: Column, since: Column) -> Column:
    """Ledger stage of a loan from those of its payments (date, DPD) that are ``in_time``."""
    latest = F.coalesce(F.max(F.when(in_time, payment))["days_past_due"], F.lit(0))
    worst = F.coalesce(F.max(F.when(in_time & (payment["payment_date"] >= since), payment["days_past_due"])), F.lit(0))
    return F.when(F.greatest(latest, worst) >= 90, 3).when(latest >= 30, 2).otherwise(1)


def stage_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose stage at a past run changes once payments that were loaded after the run are counted.

    Only a loan with such a late payment can change, so the stages are found for these loans and runs alone.  The runs (one
    a calculation date) travel as one array, and each payment is compared with them in place.
    """
    results, payments = _results(spark, base), T.payments(spark, base).select(
        "payment_id", "loan_id", "payment_date", "days_past_due", "loaded_at").dropDuplicates(["payment_id"])
    last = results.groupBy("calculation_date").agg(F.max("calculated_at").alias("calculated_at"))
    day_end = lambda day: F.date_add(day, 1).cast("timestamp_ntz")
    runs = last.agg(F.collect_list(F.struct("calculation_date", "calculated_at")).alias("runs"))
    missed = F.filter("runs", lambda r: (F.col("payment_date") < day_end(r["calculation_date"])) & (F.col("loaded_at") > r["calculated_at"]))
    late = payments.crossJoin(F.broadcast(runs)).select("loan_id", F.inline(missed)).distinct()
    late = late.join(results, ["loan_id", "calculation_date", "calculated_at"], "left_semi")
    counted = payments.join(late, "loan_id").where(F.col("payment_date") < day_end(F.col("calculation_date")))
    payment, in_time = F.struct("payment_date", "days_past_due"), F.col("loaded_at") <= F.col("calculated_at")
    since = F.add_months("calculation_date", -12).cast("timestamp_ntz")
    stages = counted.groupBy("calculation_date", "loan_id").agg(
        _stage(payment, in_time, since).alias("stage_at_run"), _stage(payment, F.lit(True), since).alias("stage_now"),
        F.count_if(~in_time).alias("n_late"))
    return stages.where("stage_at_run <> stage_now")
