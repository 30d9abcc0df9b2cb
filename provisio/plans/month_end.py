"""The month-end IFRS 9 run as one chain of DataFrame steps.

loans + payments -> modelling table (features, stage, segment, targets, split)
-> scorecard points -> PD logit fitted on TRAIN (Newton steps on Spark
aggregates) -> calibrated 12-month PD, term structure, lifetime PD -> LGD
segments, lookup from defaults, collateral LGD, final PIT / TTC / downturn
-> exposure now and by year -> scenario-weighted ECL with overlays and floors.

Only bounded tables are broadcast: the LGD lookup (segments x products) and
the scenario array (at most three scenarios).  The loan table is never
broadcast; the one large shuffle is the payment aggregate by loan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.operators import ecl as EC
from provisio.operators import features as FE
from provisio.operators import lgd_model as LG
from provisio.operators import logit
from provisio.operators import pd_model as PD
from provisio.operators.scenarios import weight_scenarios
from provisio.params import DEFAULT_PARAMS, RunParams
from provisio.session import materialize
from provisio.sources import tables as T

PRIOR_AS_OF = dt.date(2025, 5, 31)


def month_ends_before(as_of: dt.date, n: int) -> list[dt.date]:
    """``n`` month ends ending at ``as_of`` (a month end), oldest first."""
    out = []
    d = as_of
    for _ in range(n):
        out.append(d)
        d = dt.date(d.year, d.month, 1) - dt.timedelta(days=1)
    return out[::-1]


def loans_on_book(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean loans originated on or before ``as_of``."""
    return loans.where(F.col("orig_date") <= F.lit(as_of))


# The modelling tables built last (by date), their fitted models, what they were built from, and all that is stored for them.
_LAST: dict[str, object] = {}


def _source_files(spark: SparkSession, base: str) -> list[tuple]:
    """Path, size and modification time of the files behind the loan and payment tables."""
    paths = [f"{base.rstrip('/')}/{name}.parquet" for name in ("loan_book", "payment_history")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return sorted(map(tuple, files.collect()))


def modelling_tables(spark: SparkSession, base: str, params: RunParams, dates: list[dt.date]) -> dict[dt.date, DataFrame]:
    """Loans on the book with their features and scorecard points at each date, from one pass over the payments.

    ``whole_book`` has the same of all loans, also those originated after the date.

    The tables are materialised because fits and scoring read them repeatedly.  The next call gets the same tables if
    parameters and source files are unchanged; otherwise the old ones are released.
    """
    key = (spark.sparkContext.applicationId, repr(replace(params, as_of=dt.date.min)), _source_files(spark, base))
    if _LAST.get("key") != key:
        if "key" in _LAST and _LAST["key"][0] == key[0]:
            for table in _LAST["stored"]:
                table.unpersist()
        _LAST.clear()
        _LAST.update(key=key, tables={}, books={}, fits={}, stored=[])
    tables, stored = _LAST["tables"], _LAST["stored"]
    if missing := [d for d in dates if d not in tables]:
        if T.loans(spark, base).isEmpty():
            raise ValueError("The loan table is empty; the month-end run stops")
        loans, aggregates = T.loans(spark, base), FE.payment_aggregates(T.payments(spark, base), missing)
        if len(missing) > 1:
            aggregates = materialize(aggregates)
            stored.append(aggregates)
        for d in missing:
            at_date = aggregates.where(F.col("as_of") == F.lit(d)).drop("as_of")
            features = FE.model_dataset(loans, at_date, replace(params, as_of=d))
            _LAST["books"][d] = materialize(PD.encode_scorecard(features))
            tables[d] = loans_on_book(_LAST["books"][d], d)
            stored.append(_LAST["books"][d])
    return {d: tables[d] for d in dates}


def modelling_table(spark: SparkSession, base: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The modelling table at the run date."""
    return modelling_tables(spark, base, params, [params.as_of])[params.as_of]


def whole_book(spark: SparkSession, base: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The modelling table of every loan of the master at the run date, whenever it was originated."""
    modelling_table(spark, base, params)
    return _LAST["books"][params.as_of]


def fit_pd(md: DataFrame) -> logit.LogitFit:
    """Weighted logit of the default target on the scorecard points, mob and recent delinquency, on TRAIN."""
    date = next((d for d, table in _LAST.get("tables", {}).items() if table is md), None)
    if date is not None and date in _LAST["fits"]:
        return _LAST["fits"][date]
    train = md.where(F.col("sample") == "TRAIN")
    fit = logit.fit_logistic(train, list(PD.PD_PREDICTORS), "target_default", "weight")
    if date is not None:
        _LAST["fits"][date] = fit
    return fit


def add_pd(md: DataFrame, fit: logit.LogitFit) -> DataFrame:
    """Fitted, calibrated 12-month PD, master-scale rating, term structure and lifetime PD."""
    scored = md.withColumn("xbeta", logit.linear_predictor(fit)).withColumn(
        "pd_raw", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("xbeta"))))
    cal = PD.calibrate(scored, "pd_raw", "target_default", "sample", "pd_12m")
    cal = cal.withColumn("rating", PD.master_scale(F.col("pd_12m")))
    return PD.lifetime_pd(PD.term_structure(cal, "pd_12m"))


def add_lgd(df: DataFrame) -> DataFrame:
    """Segment every loan, look up segment LGDs from defaults, prefer collateral LGD when secured."""
    seg = LG.lgd_segment(df)
    defaults = LG.defaulted_loans(seg)
    lookup = LG.lgd_lookup(defaults)
    out = LG.collateral_lgd(seg)
    return LG.final_lgd(LG.combine_lgd(out, lookup))


def scenario_table(spark: SparkSession, base: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Weighted scenarios with their PD and LGD factors as a one-row array (broadcast)."""
    sc = weight_scenarios(T.read_table(spark, base, "scenario_feed"), params.weights)
    return EC.scenario_array(sc, PD.pd_macro_factors(sc), LG.lgd_macro_factors(sc))


def ecl_frame(spark: SparkSession, base: str, params: RunParams = DEFAULT_PARAMS,
              fit: logit.LogitFit | None = None, md: DataFrame | None = None) -> DataFrame:
    """Per-loan ECL at ``params.as_of``: every input column, PD, LGD, EAD, 12-month, lifetime,
    per-scenario and booked ECL.  ``fit`` reuses a fitted PD model (e.g. for earlier run dates)."""
    md = md if md is not None else modelling_table(spark, base, params)
    fit = fit or fit_pd(md)
    df = add_lgd(add_pd(md, fit))
    df = EC.exposure(df, params.mortgage_exposure)
    df = EC.project_exposure(df)
    df = EC.ecl_12m(df)
    df = EC.ecl_lifetime(df, params.survival)
    df = EC.weighted_ecl(df, scenario_table(spark, base, params))
    df = EC.apply_floor(EC.overlays(df))
    return df.withColumn("calculation_date", F.lit(params.as_of))


ECL_RESULT_COLUMNS = (
    "loan_id", "calculation_date", "customer_id", "product", "province_code", "stage", "ecl_type",
    "original_amount", "ead", "pd_12m", "pd_lifetime", "lgd_12m", "lgd_lifetime", "ecl_12m", "ecl_lifetime",
    "ecl_weighted", "overlay_factor", "overlay_reasons", "ecl_floor", "ecl_amount", "coverage_ratio",
)


def ecl_results(df: DataFrame) -> DataFrame:
    """The canonical per-loan ECL results table."""
    return df.select(*ECL_RESULT_COLUMNS).withColumnRenamed("province_code", "province")


def ecl_history(spark: SparkSession, base: str, dates: list[dt.date],
                params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """ECL results at several run dates, the PD model fitted once at the latest date and reused."""
    tables = modelling_tables(spark, base, params, sorted(dates))
    fit = fit_pd(tables[max(dates)])
    out = None
    for d, table in tables.items():
        r = ecl_results(ecl_frame(spark, base, replace(params, as_of=d), fit, table))
        out = r if out is None else out.unionByName(r)
    return out


def scenario_rows(df: DataFrame) -> DataFrame:
    """One row per loan and scenario from the per-scenario array."""
    return df.select("loan_id", "product", "stage", "ead", F.inline("scenario_ecl"))
