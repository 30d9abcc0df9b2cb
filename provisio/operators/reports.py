"""IFRS 9 reports over the ECL results table (one row per loan and calculation date).

Every report is a grouped aggregate; comparisons between run dates are one
full outer join on the loan key (both sides already one row per loan), never a
self-join per month.  Margins come from ``cube`` / ``rollup`` / grouping sets
in a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provisio.functions.exprs import safe_div

STAGES = (1, 2, 3)


def disclosure(ecl: DataFrame) -> DataFrame:
    """Gross carrying amount (exposure), allowance, net, and PD, LGD and coverage in percent,
    by product and stage plus a TOTAL row."""
    g = ecl.groupingSets([["product", "stage"], []], "product", "stage").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("ead").alias("gross_carrying_amount"),
        F.sum("ecl_amount").alias("loss_allowance"),
        F.avg("pd_12m").alias("_pd"), F.avg("lgd_12m").alias("_lgd"),
        F.grouping_id().alias("_gid"))
    return g.select(
        F.when(F.col("_gid") == 0, F.col("product")).otherwise(F.lit("TOTAL")).alias("product"),
        F.when(F.col("_gid") == 0, F.col("stage")).alias("stage"),
        "n_accounts", "gross_carrying_amount", "loss_allowance",
        (F.col("gross_carrying_amount") - F.col("loss_allowance")).alias("net_carrying_amount"),
        (F.col("_pd") * 100).alias("avg_pd_pct"), (F.col("_lgd") * 100).alias("avg_lgd_pct"),
        (safe_div(F.col("loss_allowance"), F.col("gross_carrying_amount")) * 100).alias("coverage_pct"))


def crosstab(ecl: DataFrame) -> DataFrame:
    """Count, exposure, 12-month and lifetime ECL by product x stage with all margins (``ALL``),
    followed by one row per scenario from the per-scenario array."""
    c = ecl.cube("product", "stage").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("ead").alias("exposure"),
        F.sum("ecl_12m").alias("ecl_12m"), F.sum("ecl_lifetime").alias("ecl_lifetime"),
        F.grouping("product").alias("_gp"), F.grouping("stage").alias("_gs"))
    c = c.select(
        F.lit("product_stage").alias("dimension"), F.lit(None).cast("string").alias("scenario"),
        F.when(F.col("_gp") == 1, F.lit("ALL")).otherwise(F.col("product")).alias("product"),
        F.when(F.col("_gs") == 1, F.lit("ALL")).otherwise(F.col("stage").cast("string")).alias("stage"),
        "n_accounts", "exposure", "ecl_12m", "ecl_lifetime")
    s = ecl.select("ead", F.inline("scenario_ecl")).groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("ead").alias("exposure"),
        F.sum("ecl_12m").alias("ecl_12m"), F.sum("ecl_lifetime").alias("ecl_lifetime"))
    s = s.select(F.lit("scenario").alias("dimension"), "scenario", F.lit("ALL").alias("product"),
                 F.lit("ALL").alias("stage"), "n_accounts", "exposure", "ecl_12m", "ecl_lifetime")
    return c.unionByName(s)


def quarterly_provisions(ecl: DataFrame) -> DataFrame:
    """Provisions per stage, exposure and coverage percent by product, with a TOTAL row (rollup)."""
    st = F.col("stage")
    g = ecl.rollup("product").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        *[F.sum(F.when(st == s, F.col("ecl_amount")).otherwise(0.0)).alias(f"stage{s}_provision") for s in STAGES],
        F.sum("ecl_amount").alias("total_provision"), F.sum("ead").alias("exposure"),
        F.first("calculation_date").alias("quarter_end"), F.grouping("product").alias("_g"))
    return g.select(
        "quarter_end", F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("product")).alias("product"),
        "n_accounts", *[f"stage{s}_provision" for s in STAGES], "total_provision", "exposure",
        (safe_div(F.col("total_provision"), F.col("exposure")) * 100).alias("coverage_pct"))


def _pair(current: DataFrame, prior: DataFrame) -> DataFrame:
    c = current.select("loan_id", F.col("product").alias("c_product"), F.col("stage").alias("c_stage"),
                       F.col("ecl_amount").alias("c_ecl"), F.col("ead").alias("c_ead"))
    p = prior.select("loan_id", F.col("product").alias("p_product"), F.col("stage").alias("p_stage"),
                     F.col("ecl_amount").alias("p_ecl"), F.col("ead").alias("p_ead"))
    return c.join(p, "loan_id", "full")


def allowance_rollforward(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Per stage (current stage, prior stage for exits): opening, originations, derecognitions,
    transfers in, transfers out, remeasurement and closing.  An absent side counts 0, so
    opening + movements = closing in every row."""
    j = _pair(current, prior)
    in_c, in_p = F.col("c_stage").isNotNull(), F.col("p_stage").isNotNull()
    ce, pe = F.coalesce(F.col("c_ecl"), F.lit(0.0)), F.coalesce(F.col("p_ecl"), F.lit(0.0))
    # Each loan contributes to the stage it left (out, at prior ECL) and the stage it entered (in, at
    # current ECL); loans keeping their stage contribute the remeasurement.
    moved = in_c & in_p & (F.col("c_stage") != F.col("p_stage"))
    rows = j.select(F.explode(F.array(
        F.struct(F.col("p_stage").alias("stage"), pe.alias("opening"), F.lit(0.0).alias("originations"),
                 F.when(~in_c, -pe).otherwise(0.0).alias("derecognitions"), F.lit(0.0).alias("transfers_in"),
                 F.when(moved, -pe).otherwise(0.0).alias("transfers_out"),
                 F.when(in_c & ~moved, ce - pe).otherwise(0.0).alias("remeasurement"),
                 F.when(in_c & ~moved, ce).otherwise(0.0).alias("closing")),
        F.struct(F.col("c_stage").alias("stage"), F.lit(0.0).alias("opening"),
                 F.when(~in_p, ce).otherwise(0.0).alias("originations"), F.lit(0.0).alias("derecognitions"),
                 F.when(moved, ce).otherwise(0.0).alias("transfers_in"), F.lit(0.0).alias("transfers_out"),
                 F.lit(0.0).alias("remeasurement"),
                 F.when(moved | ~in_p, ce).otherwise(0.0).alias("closing")),
    )).alias("r")).select("r.*").where(F.col("stage").isNotNull())
    parts = ["opening", "originations", "derecognitions", "transfers_in", "transfers_out", "remeasurement",
             "closing"]
    g = rows.rollup("stage").agg(*[F.sum(c).alias(c) for c in parts], F.grouping("stage").alias("_g"))
    return g.select(F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("stage").cast("string")).alias("stage"),
                    *parts)


def migration_matrix(history: DataFrame) -> DataFrame:
    """Stage migration between consecutive run dates: count and ECL change by from- and to-stage.

    The prior run of date d is the run of the previous calendar month (year*12 +
    month), so a 30 November run meets the 31 October run.  A loan absent from the
    prior run has from-stage 0 (new); absent from the current run, to-stage 0
    (paid off).  An absent ECL counts 0.
    """
    h = history.select("loan_id", "stage", "ecl_amount",
                       (F.year("calculation_date") * 12 + F.month("calculation_date")).alias("mi"),
                       "calculation_date")
    months = h.select("mi", "calculation_date").distinct()
    cur = h.alias("c")
    prev = h.select("loan_id", F.col("stage").alias("p_stage"), F.col("ecl_amount").alias("p_ecl"),
                    (F.col("mi") + 1).alias("mi"))
    # Only pairs of months that both have a run.
    both = months.alias("a").join(months.select((F.col("mi") + 1).alias("mi")), "mi")
    j = cur.join(prev, ["loan_id", "mi"], "full").join(F.broadcast(both.select("mi", "calculation_date")
                                                                    .withColumnRenamed("calculation_date", "month_end")),
                                                       "mi")
    fs = F.coalesce(F.col("p_stage"), F.lit(0))
    ts = F.coalesce(F.col("stage"), F.lit(0))
    change = F.coalesce(F.col("ecl_amount"), F.lit(0.0)) - F.coalesce(F.col("p_ecl"), F.lit(0.0))
    g = j.groupBy("month_end", fs.alias("from_stage"), ts.alias("to_stage")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum(change).alias("ecl_change"))
    label = (F.when(F.col("from_stage") == 0, "New").when(F.col("to_stage") == 0, "Paid off")
             .when(F.col("to_stage") > F.col("from_stage"), "Deterioration")
             .when(F.col("to_stage") < F.col("from_stage"), "Improvement").otherwise("No change"))
    return g.withColumn("movement", label)


def key_risk_indicators(history: DataFrame) -> DataFrame:
    """Per run date: stage 2 and 3 exposure shares, total and stage 3 coverage, mean PDs and LGD,
    the largest loan's share of exposure, product count and the ECL coefficient of variation."""
    st, ead, ecl = F.col("stage"), F.col("ead"), F.col("ecl_amount")
    g = history.groupBy("calculation_date").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum(ead).alias("exposure"), F.sum(ecl).alias("ecl"),
        F.sum(F.when(st == 2, ead).otherwise(0.0)).alias("_e2"), F.sum(F.when(st == 3, ead).otherwise(0.0)).alias("_e3"),
        F.sum(F.when(st == 3, ecl).otherwise(0.0)).alias("_l3"),
        F.avg("pd_12m").alias("mean_pd_12m"), F.avg("pd_lifetime").alias("mean_pd_lifetime"),
        F.avg("lgd_12m").alias("mean_lgd"), F.max(ead).alias("_max_ead"),
        F.count_distinct("product").alias("n_products"), F.stddev_pop(ecl).alias("_sd"), F.avg(ecl).alias("_mu"))
    return g.select(
        "calculation_date", "n_accounts", "exposure", "ecl",
        safe_div(F.col("_e2"), F.col("exposure")).alias("stage2_exposure_share"),
        safe_div(F.col("_e3"), F.col("exposure")).alias("stage3_exposure_share"),
        safe_div(F.col("ecl"), F.col("exposure")).alias("coverage"),
        safe_div(F.col("_l3"), F.col("_e3")).alias("stage3_coverage"),
        "mean_pd_12m", "mean_pd_lifetime", "mean_lgd",
        safe_div(F.col("_max_ead"), F.col("exposure")).alias("largest_loan_share"),
        "n_products", safe_div(F.col("_sd"), F.col("_mu")).alias("ecl_cv"))


def vintage_analysis(ecl: DataFrame) -> DataFrame:
    """By origination quarter, product and months on book: loans, amounts, exposure, ECL, mean PD, stage 3 rate and coverage."""
    q = F.concat(F.year("orig_date").cast("string"), F.lit("-Q"), F.quarter("orig_date").cast("string"))
    g = ecl.groupBy(q.alias("vintage_quarter"), "product", "mob").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("original_amount").alias("original_amount"),
        F.sum("ead").alias("exposure"), F.sum("ecl_amount").alias("ecl_amount"),
        F.avg("pd_12m").alias("mean_pd"), F.avg((F.col("stage") == 3).cast("double")).alias("stage3_rate"))
    return g.withColumn("coverage", safe_div(F.col("ecl_amount"), F.col("exposure")))


def executive_dashboard(history: DataFrame, current: DataFrame) -> DataFrame:
    """One row of headline figures at the latest run date.

    ECL change is against the previous month's run.  Top product is the one with
    the largest ECL (ties by name).  PD error is the mean absolute gap between
    predicted PD and the observed default rate over origination-year and product
    cohorts of loans at least 12 months on book.
    """
    latest = history.agg(F.max("calculation_date").alias("d"))
    tot = history.groupBy("calculation_date").agg(F.sum("ecl_amount").alias("ecl"))
    w = Window.orderBy("calculation_date")
    chg = tot.withColumn("prev", F.lag("ecl").over(w)).join(latest, F.col("calculation_date") == F.col("d")).select(
        (F.col("ecl") - F.col("prev")).alias("monthly_ecl_change"),
        safe_div(F.col("ecl") - F.col("prev"), F.col("prev")).alias("monthly_ecl_change_pct"))
    cur = current
    by_prod = cur.groupBy("product").agg(F.sum("ecl_amount").alias("e"))
    top = by_prod.agg(F.max_by("product", F.struct("e", F.col("product"))).alias("top_product"))
    cohorts = cur.where(F.col("mob") >= 12).groupBy(F.year("orig_date"), "product").agg(
        F.avg("pd_12m").alias("p"), F.avg("target_default").alias("a"))
    err = cohorts.agg(F.avg(F.abs(F.col("p") - F.col("a"))).alias("pd_backtest_error"))
    head = cur.agg(
        F.max("calculation_date").alias("calculation_date"),
        F.count(F.lit(1)).alias("n_accounts"), F.sum("ead").alias("exposure"),
        F.sum("ecl_amount").alias("provisions"),
        F.sum(F.when(F.col("stage") == 3, F.col("ead")).otherwise(0.0)).alias("_e3"))
    head = head.select("calculation_date", "n_accounts", "exposure", "provisions",
                       safe_div(F.col("provisions"), F.col("exposure")).alias("coverage"),
                       safe_div(F.col("_e3"), F.col("exposure")).alias("stage3_share"))
    return head.crossJoin(chg).crossJoin(top).crossJoin(err)
