"""Cleaning, payment behaviour, staging, segmentation, targets and the sample split.

Two rule sets exist for payment features and staging:

* ``model`` rules: DPD statistics over all payments, counts strictly above a
  limit, windows starting on the first day of the month k months back, stage 3
  on DPD or the default flag.
* ``ledger`` rules: the latest DPD, counts at or above a limit, windows starting
  on the same day k months back, stage 3 on latest or 12-month DPD.

All payment statistics of both rule sets come out of one ``groupBy('loan_id')``
with conditional aggregates, so payments are scanned once per snapshot.  They
are gathered by loan first, so that each loan's rows merge into one before the
wide statistics are shuffled; a loan with a huge share of payment rows is spread
over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provisio.functions.codes import clean_product, clean_province
from provisio.functions.exprs import (
    below_ladder, clamp, completed_months, date_lit, ladder, latest_value, months_crossed, nan_to_null, safe_div,
    ts_ntz_lit,
)
from provisio.params import DEFAULT_PARAMS, RunParams
from provisio.sources.tables import gather_loans, payments_as_of


# --------------------------------------------------------------------------- payments


def impute_actual_amount(payments: DataFrame) -> DataFrame:
    """Fill a missing actual amount from the scheduled amount by delinquency.

    Scheduled amount times 1 when DPD is 0, .5 up to 30, .2 up to 60, else 0.
    NULL when both the actual amount and the DPD are missing.
    """
    dpd = F.col("days_past_due")
    factor = ladder([(dpd.isNull(), F.lit(None).cast("double")), (dpd == 0, 1.0), (dpd <= 30, 0.5),
                     (dpd <= 60, 0.2)], 0.0)
    return payments.withColumn(
        "actual_amount_filled", F.coalesce(F.col("actual_amount"), F.col("scheduled_amount") * factor)
    )


def payment_statistics(as_of: Column) -> list[Column]:
    """Aggregates over a loan's payments: every statistic both rule sets need at the date ``as_of``."""
    dpd = F.col("days_past_due")
    pdate = F.col("payment_date")

    def since_month_start(k: int) -> Column:
        return pdate >= F.add_months(F.trunc(as_of, "month"), -k).cast("timestamp_ntz")

    def since_same_day(k: int) -> Column:
        return pdate >= F.add_months(as_of, -k).cast("timestamp_ntz")

    aggs = [
        F.count(F.lit(1)).alias("n_payments"),
        F.max(dpd).alias("max_dpd"),
        F.avg(dpd).alias("mean_dpd"),
        F.stddev_samp(dpd).alias("std_dpd"),
        F.stddev_pop(dpd).alias("std_pop_dpd"),
        F.count(dpd).alias("n_dpd_values"),
        F.sum("scheduled_amount").alias("sum_scheduled"),
        F.max(pdate).alias("last_payment_date"),
        latest_value(pdate, dpd).alias("latest_dpd"),
    ]
    for k in (0, 30, 60, 90):
        aggs.append(F.count_if(dpd > k).alias(f"n_dpd_gt{k}"))
    for k in (30, 60, 90):
        aggs.append(F.count_if(dpd >= k).alias(f"n_dpd_{k}"))
    for k in (3, 6, 12):
        aggs.append(F.max(F.when(since_month_start(k), dpd)).alias(f"model_max_dpd_{k}m"))
        aggs.append(F.max(F.when(since_same_day(k), dpd)).alias(f"ledger_max_dpd_{k}m"))
    aggs.append(F.avg(F.when(since_same_day(12), dpd)).alias("ledger_avg_dpd_12m"))
    return aggs


def payment_aggregate(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per loan with payments on or before ``as_of``: every statistic both rule sets need."""
    out = gather_loans(payments_as_of(payments, as_of)).groupBy("loan_id").agg(*payment_statistics(date_lit(as_of)))
    return out.withColumn("months_since_last", completed_months(F.col("last_payment_date"), ts_ntz_lit(as_of)))


def payment_aggregates(payments: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``payment_aggregate`` at several dates (column ``as_of``) from one pass over the payments.

    A payment counts for every date on or after its own; these copies merge by loan before the shuffle.
    """
    counts_at = F.filter(F.array(*map(date_lit, dates)),
                         lambda d: F.col("payment_date") < F.date_add(d, 1).cast("timestamp_ntz"))
    dated = gather_loans(payments_as_of(payments, max(dates))).withColumn("as_of", F.explode(counts_at))
    out = dated.groupBy("as_of", "loan_id").agg(*payment_statistics(F.col("as_of")))
    return out.withColumn("months_since_last", completed_months(
        F.col("last_payment_date"), F.col("as_of").cast("timestamp_ntz")))


def perf_ratio(max_dpd: Column) -> Column:
    """Payment performance ratio from the worst DPD; 1 without DPD information."""
    return ladder([(max_dpd.isNull(), 1.0), (max_dpd == 0, 1.0), (max_dpd <= 30, 0.8), (max_dpd <= 60, 0.5)], 0.2)


MODEL_FEATURES = (
    "max_dpd", "mean_dpd", "std_dpd", "current_dpd", "n_dpd_gt0", "n_dpd_gt30", "n_dpd_gt60", "n_dpd_gt90",
    "n_payments", "max_dpd_3m", "max_dpd_6m", "max_dpd_12m", "perf_ratio",
)


def model_payment_features(loans: DataFrame, agg: DataFrame) -> DataFrame:
    """Model-rule features per loan of ``loans``.

    Loans without payments get 0 counts, NULL statistics and ratio 1.  The
    current DPD equals the maximum DPD (the model rule).
    """
    return loans.select("loan_id").join(agg, "loan_id", "left").select("loan_id", *_model_feature_columns())


def _model_feature_columns() -> list[Column]:
    def cnt(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return [
        F.col("max_dpd").cast("int").alias("max_dpd"),
        F.col("mean_dpd").alias("mean_dpd"),
        F.col("std_dpd").alias("std_dpd"),
        F.col("max_dpd").cast("int").alias("current_dpd"),
        cnt("n_dpd_gt0").alias("n_dpd_gt0"),
        cnt("n_dpd_gt30").alias("n_dpd_gt30"),
        cnt("n_dpd_gt60").alias("n_dpd_gt60"),
        cnt("n_dpd_gt90").alias("n_dpd_gt90"),
        cnt("n_payments").alias("n_payments"),
        F.col("model_max_dpd_3m").cast("int").alias("max_dpd_3m"),
        F.col("model_max_dpd_6m").cast("int").alias("max_dpd_6m"),
        F.col("model_max_dpd_12m").cast("int").alias("max_dpd_12m"),
        perf_ratio(F.col("max_dpd")).alias("perf_ratio"),
    ]


LEDGER_FEATURES = (
    "current_dpd", "n_dpd_30", "n_dpd_60", "n_dpd_90", "max_dpd_3m", "max_dpd_6m", "max_dpd_12m",
    "avg_dpd_12m", "regularity", "months_since_last", "n_payments",
)


def ledger_payment_features(loans: DataFrame, agg: DataFrame) -> DataFrame:
    """Ledger-rule features per loan of ``loans``: latest DPD, counts at or above limits, windows."""
    return loans.select("loan_id").join(agg, "loan_id", "left").select("loan_id", *_ledger_feature_columns())


def _ledger_feature_columns() -> list[Column]:
    def z(c, t="int"):
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    return [
        z("latest_dpd").alias("current_dpd"),
        z("n_dpd_30", "bigint").alias("n_dpd_30"),
        z("n_dpd_60", "bigint").alias("n_dpd_60"),
        z("n_dpd_90", "bigint").alias("n_dpd_90"),
        z("ledger_max_dpd_3m").alias("max_dpd_3m"),
        z("ledger_max_dpd_6m").alias("max_dpd_6m"),
        z("ledger_max_dpd_12m").alias("max_dpd_12m"),
        F.coalesce(F.col("ledger_avg_dpd_12m"), F.lit(0.0)).alias("avg_dpd_12m"),
        (F.lit(1.0) / (F.lit(1.0) + F.col("std_pop_dpd"))).alias("regularity"),
        F.col("months_since_last").cast("int").alias("months_since_last"),
        z("n_payments", "bigint").alias("n_payments"),
    ]


def ledger_balance(loans: DataFrame, agg: DataFrame, as_of: dt.date) -> DataFrame:
    """Balance = max(0, original amount - scheduled payments to date) and completed months on book.

    Both are NULL for a loan with no payments.
    """
    j = loans.select("loan_id", "original_amount", "origination_date").join(
        agg.select("loan_id", "sum_scheduled", "n_payments"), "loan_id", "left"
    )
    return j.select("loan_id", *_ledger_balance_columns(as_of))


def _ledger_balance_columns(as_of: dt.date) -> list[Column]:
    has = F.col("n_payments").isNotNull()
    bal = F.col("original_amount") - F.col("sum_scheduled")
    return [
        F.when(has, F.when(bal < 0, F.lit(0.0)).otherwise(bal)).alias("current_balance"),
        F.when(has, completed_months(F.col("origination_date"), ts_ntz_lit(as_of))).cast("int").alias(
            "months_on_book"),
    ]


# --------------------------------------------------------------------------- loans


def standardize_codes(loans: DataFrame) -> DataFrame:
    """Canonical product and province codes and the origination date."""
    return loans.withColumns({
        "product": clean_product("product_type"),
        "province_code": clean_province("province"),
        "orig_date": F.to_date("origination_date"),
    })


def impute_and_clamp(df: DataFrame, clamp_ltv: bool = True) -> DataFrame:
    """Fill score 650, income 65,000, LTV .75 for mortgages else .5; clamp score, LTV and rate."""
    ltv = F.coalesce(nan_to_null("loan_to_value"),
                     F.when(F.col("product") == "MORTGAGE", F.lit(0.75)).otherwise(F.lit(0.5)))
    rate = nan_to_null("interest_rate")
    return df.withColumns({
        "score": clamp(F.coalesce(F.col("credit_score"), F.lit(650)), 300, 900).cast("int"),
        "income": F.coalesce(nan_to_null("annual_income"), F.lit(65000.0)),
        "ltv": clamp(ltv, 0.0, 1.0) if clamp_ltv else ltv,
        "rate": F.when(rate < 0, F.lit(0.01)).when(rate > 0.5, F.lit(0.5)).otherwise(rate),
    })


def age_and_bands(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Months on book (month boundaries crossed), years on book, income, score and LTV bands."""
    mob = months_crossed(F.col("orig_date"), date_lit(as_of)).cast("int")
    return df.withColumn("mob", mob).withColumns({
        "yob": F.col("mob") / 12.0,
        "income_band": below_ladder(F.col("income"), [30000, 60000, 100000, 150000],
                                    ["1_LOW", "2_MED_LOW", "3_MEDIUM", "4_MED_HIGH", "5_HIGH"]),
        "score_band": below_ladder(F.col("score"), [600, 650, 700, 750],
                                   ["1_POOR", "2_FAIR", "3_GOOD", "4_VERY_GOOD", "5_EXCELLENT"]),
        "ltv_band": below_ladder(F.col("ltv"), [0.6, 0.8, 0.95], ["1_LOW", "2_MEDIUM", "3_HIGH", "4_VERY_HIGH"],
                                 inclusive=True),
    })


CLEAN_COLUMNS = (
    "loan_id", "product", "score", "income", "ltv", "rate", "mob", "yob", "income_band", "score_band", "ltv_band",
)


def clean_loans(loans: DataFrame, as_of: dt.date, clamp_ltv: bool = True) -> DataFrame:
    """Loan master with canonical codes, imputed and clamped attributes, age and bands."""
    return age_and_bands(impute_and_clamp(standardize_codes(loans), clamp_ltv), as_of)


def sicr_pd(score: Column, ltv: Column, dpd: Column) -> Column:
    """Logistic PD proxy p(d) = 1/(1 + exp(5 - .01 score + 2 ltv + .05 d))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(5.0) - 0.01 * score + 2.0 * ltv + 0.05 * dpd))


def stage_model(df: DataFrame) -> DataFrame:
    """Model-rule stage: 3 on DPD >= 90 or default flag; 2 on DPD >= 30, SICR or 12-month DPD >= 60.

    Reads ``current_dpd``, ``max_dpd_12m`` (NULL as 0), ``default_flag`` (NULL as 0), ``score``, ``ltv``.
    The SICR proxy falls as DPD rises, so it cannot fire for DPD >= 0; it is kept
    as specified and can be replaced by real current and origination PDs.
    """
    dpd = F.coalesce(F.col("current_dpd"), F.lit(0))
    dpd12 = F.coalesce(F.col("max_dpd_12m"), F.lit(0))
    flag = F.coalesce(F.col("default_flag"), F.lit(0))
    sicr = sicr_pd(F.col("score"), F.col("ltv"), dpd) > 2 * sicr_pd(F.col("score"), F.col("ltv"), F.lit(0))
    return df.withColumn("sicr", sicr).withColumn(
        "stage",
        ladder([((dpd >= 90) | (flag == 1), 3), ((dpd >= 30) | F.col("sicr") | (dpd12 >= 60), 2)], 1).cast("int"),
    )


def stage_ledger(df: DataFrame, pd_now: str | None = None, pd_orig: str | None = None) -> DataFrame:
    """Ledger-rule stage: 3 if latest or 12-month DPD >= 90; 2 if DPD >= 30 (or PD more than doubled); else 1."""
    dpd = F.coalesce(F.col("current_dpd"), F.lit(0))
    dpd12 = F.coalesce(F.col("max_dpd_12m"), F.lit(0))
    deteriorated = dpd >= 30
    if pd_now and pd_orig:
        deteriorated = deteriorated | F.coalesce(F.col(pd_now) > 2 * F.col(pd_orig), F.lit(False))
    return df.withColumn("stage", ladder([((dpd >= 90) | (dpd12 >= 90), 3), (deteriorated, 2)], 1).cast("int"))


def risk_segment_model(df: DataFrame) -> DataFrame:
    """Model risk tier (DEFAULT in stage 3, else by score) and product risk flags (0 by default)."""
    s = F.col("score")
    seg = ladder([(F.col("stage") == 3, "DEFAULT"), (s < 620, "SUBPRIME"), (s < 680, "NEAR_PRIME"),
                  (s < 740, "PRIME")], "SUPER_PRIME")
    p = F.col("product")
    return df.withColumns({
        "risk_segment": seg,
        "high_risk_mortgage": ((p == "MORTGAGE") & (F.col("ltv") > 0.8)
                               & F.col("province_code").isin("ON", "BC")).cast("int"),
        "high_utilization": ((p == "CREDIT_CARD") & (F.col("perf_ratio") < 0.5)).cast("int"),
        "negative_equity": ((p == "AUTO_LOAN") & (F.col("ltv") > 1.0)).cast("int"),
    })


def risk_segment_ledger(df: DataFrame) -> DataFrame:
    """Ledger risk segment from stage, raw credit score and 12-month DPD; a NULL score fails score tests."""
    s = F.col("credit_score")
    d = F.coalesce(F.col("max_dpd_12m"), F.lit(0))
    def t(c):
        return F.coalesce(c, F.lit(False))

    seg = ladder([
        (F.col("stage") == 3, "HIGH"),
        (F.col("stage") == 2, "MEDIUM"),
        (t((s >= 700) & (d <= 30)), "LOW"),
        (t((s >= 650) & (d <= 60)), "MEDIUM"),
        (t(s < 650) | (d > 60), "HIGH"),
    ], "MEDIUM")
    return df.withColumn("risk_segment", seg)


def derived_features(df: DataFrame) -> DataFrame:
    """Ratios, squares, log income and risk flags used by the models."""
    inc = F.col("income")
    return df.withColumns({
        "score_to_income": safe_div(F.col("score"), inc / 1000.0),
        "ltv_x_score": F.col("ltv") * F.col("score"),
        "payment_burden": safe_div(F.col("original_amount") * F.col("rate"), inc),
        "score_sq": F.col("score") * F.col("score"),
        "ltv_sq": F.col("ltv") * F.col("ltv"),
        "log_income": F.log(F.greatest(inc, F.lit(1.0))),
        "flag_ever_90dpd": (F.coalesce(F.col("max_dpd"), F.lit(0)) >= 90).cast("int"),
        "recent_delinq": (F.coalesce(F.col("max_dpd_12m"), F.lit(0)) >= 60).cast("int"),
    }).withColumns({
        "flag_high_burden": F.coalesce(F.col("payment_burden") > 0.5, F.lit(False)).cast("int"),
        "flag_high_ltv": (F.col("ltv") > 0.95).cast("int"),
        "flag_low_score": (F.col("score") < 620).cast("int"),
    })


def targets(df: DataFrame) -> DataFrame:
    """Default, ever-default, formula LGD of defaults, exposure target and sample weight."""
    p, ltv, a = F.col("product"), F.col("ltv"), F.col("original_amount")
    target = ((F.coalesce(F.col("default_flag"), F.lit(0)) == 1) | (F.col("stage") == 3)).cast("int")
    raw_lgd = ladder([
        (p == "MORTGAGE", 0.10 + 0.30 * (ltv - 0.8)),
        (p == "AUTO_LOAN", 0.30 + 0.40 * (ltv - 0.8)),
        (p == "HELOC", 0.15 + 0.35 * (ltv - 0.65)),
        (p == "CREDIT_CARD", 0.85),
        (p == "PERSONAL_LOAN", 0.75),
    ], 0.65)
    ead = F.when(p.isin("CREDIT_CARD", "HELOC"), 1.1 * a).otherwise(
        a * F.greatest(F.lit(0.0), F.lit(1.0) - F.col("yob") / 5.0))
    return df.withColumn("target_default", target).withColumns({
        "ever_default": (F.coalesce(F.col("max_dpd"), F.lit(0)) >= 90).cast("int"),
        "lgd_target": F.when(F.col("target_default") == 1, clamp(raw_lgd, 0.0, 1.0)).otherwise(F.lit(0.0)),
        "ead_target": ead,
        "weight": F.when(F.col("target_default") == 1, F.lit(10.0)).otherwise(F.lit(1.0)),
    })


def uniform_from_id(key: Column, seed: int) -> Column:
    """Seeded uniform number in [0, 1) from a hash of the key; stable across runs and partitions."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(2 ** 31 - 1)) / float(2 ** 31 - 1)


def sample_split(df: DataFrame, train_end: dt.date, validate_end: dt.date, seed: int = 42) -> DataFrame:
    """Time-based split by origination date plus a uniform number and a product_stage_segment stratum."""
    o = F.col("orig_date")
    return df.withColumns({
        "sample": ladder([(o <= date_lit(train_end), "TRAIN"), (o <= date_lit(validate_end), "VALIDATE")], "TEST"),
        "random_u": uniform_from_id(F.col("loan_id"), seed),
        "stratum": F.concat_ws("_", F.col("product"), F.col("stage").cast("string"), F.col("risk_segment")),
    })


def attach_model_features(clean: DataFrame, feats: DataFrame) -> DataFrame:
    """Every loan keeps its row; missing payment features become 0, the performance ratio 1."""
    j = clean.join(feats, "loan_id", "left")
    fills = {c: 0 for c in MODEL_FEATURES if c != "perf_ratio"}
    return j.fillna(fills).fillna({"perf_ratio": 1.0})


def model_dataset(loans: DataFrame, agg: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """One wide modelling row per loan under the model rules, from the loans and their payment aggregate.

    Clean attributes and bands, model payment features (filled), derived
    features, stage, risk segment, targets and the sample split.
    """
    clean = clean_loans(loans, params.as_of, params.clamp_ltv)
    df = attach_model_features(clean, agg.select("loan_id", *_model_feature_columns()))
    df = derived_features(df)
    df = stage_model(df)
    df = risk_segment_model(df)
    df = targets(df)
    return sample_split(df, params.train_end, params.validate_end, params.seed)


def ledger_snapshot(loans: DataFrame, agg: DataFrame, as_of: dt.date) -> DataFrame:
    """Ledger feature row per loan at ``as_of``: payment features, stage, segment and balance.

    ``agg`` is the payment aggregate at that date.
    """
    df = standardize_codes(loans).join(agg, "loan_id", "left").select(
        "loan_id", "customer_id", "product", F.col("province_code").alias("province"), "orig_date",
        "original_amount", "interest_rate", "credit_score", "annual_income", "loan_to_value", "default_flag",
        *_ledger_feature_columns(), *_ledger_balance_columns(as_of),
    )
    df = stage_ledger(df)
    df = risk_segment_ledger(df)
    return df.withColumn("feature_date", date_lit(as_of))


def default_rates(df: DataFrame) -> DataFrame:
    """Loans, defaults and default rate by product, stage and risk segment."""
    return df.groupBy("product", "stage", "risk_segment").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("target_default").cast("bigint").alias("n_defaults"),
    ).withColumn("default_rate", F.col("n_defaults") / F.col("n_loans"))


def label_codes(df: DataFrame) -> DataFrame:
    """Display labels for stage, product, risk tier and province."""
    from provisio.functions.codes import (PRODUCT_LABELS, PROVINCE_LABELS, RISK_TIER_LABELS, STAGE_LABELS,
                                          label)
    return df.withColumns({
        "stage_label": label(F.col("stage"), STAGE_LABELS),
        "product_label": label(F.col("product"), PRODUCT_LABELS),
        "risk_tier_label": label(F.col("risk_segment"), RISK_TIER_LABELS),
        "province_label": label(F.col("province_code"), PROVINCE_LABELS),
    })

