"""The monthly model-monitoring run and the champion-challenger comparison.

Both models are scored on the same loans: the champion is the fitted and
calibrated scorecard PD of the month-end run, the challenger the latest
delivered challenger score.  Outcomes are observed for loans at least 12
months on book: default flag, or a worst DPD above 90.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.functions.exprs import date_lit, safe_div
from provisio.operators import monitoring as MO
from provisio.operators.ranking import auc_from_curve, class_curve
from provisio.params import DEFAULT_PARAMS
from provisio.plans import month_end as ME
from provisio.plans.monitoring_queries import characteristic_stability, vintage_backtest
from provisio.session import materialize
from provisio.sources import monitoring_store, sinks
from provisio.sources import tables as T

CHAMPION = "PD_SCORECARD"
BASE_END = DEFAULT_PARAMS.train_end


def scored_population(spark: SparkSession, base: str) -> DataFrame:
    """Per loan: champion and challenger PD, both ECLs, exposure and the observed outcome."""
    df = ME.ecl_frame(spark, base, DEFAULT_PARAMS)
    ch = T.current_scores(T.read_table(spark, base, "challenger_scores")).select(
        "loan_id", F.col("pd").alias("pd_challenger"))
    j = df.select("loan_id", "product", "stage", "ead", "lgd_12m", "mob", "orig_date", "default_flag", "max_dpd",
                  F.col("pd_12m").alias("pd_champion"), F.col("ecl_amount")).join(ch, "loan_id", "left")
    seasoned = F.col("mob") >= 12
    y = F.when(seasoned, ((F.coalesce(F.col("default_flag"), F.lit(0)) == 1)
                          | (F.coalesce(F.col("max_dpd"), F.lit(0)) > 90)).cast("int"))
    return j.withColumns({
        "y": y,
        "ecl_champion": F.col("pd_champion") * F.col("lgd_12m") * F.col("ead"),
        "ecl_challenger": F.col("pd_challenger") * F.col("lgd_12m") * F.col("ead"),
    })


def champion_challenger(spark: SparkSession, base: str, share: float = 0.10) -> DataFrame:
    """Route ``share`` of loans (seeded hash of the loan id) to the challenger and compare arms:
    loans, mean PD and total 12-month ECL under each model, and their percent difference."""
    pop = scored_population(spark, base).where(F.col("pd_challenger").isNotNull())
    return MO.compare_arms(MO.assign_arm(pop, share))


def _model_record(pop: DataFrame, pd_col: str, ecl_col: str, name: str) -> DataFrame:
    obs = pop.where(F.col("y").isNotNull() & F.col(pd_col).isNotNull()).select(
        F.col(pd_col).alias("pd"), "y", "orig_date", "ead", F.col(ecl_col).alias("ecl"))
    curve = class_curve(obs, "pd", "y")
    auc = auc_from_curve(curve)
    ks = MO.ks_test(obs).select("ks")
    cm = MO.classification_metrics(obs).select("n", "actual_rate", "predicted_rate", "precision", "recall",
                                               "f1", "accuracy")
    b = obs.where(F.col("orig_date") <= date_lit(BASE_END)).select("pd")
    c = obs.where(F.col("orig_date") > date_lit(BASE_END)).select("pd")
    bb, cb = MO.stability_bins(b, c, "pd")
    psi = MO.psi_table(bb, cb).agg(F.sum("psi_bin").alias("psi_value"))
    cov = pop.where(F.col(pd_col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        safe_div(F.sum(ecl_col), F.sum("ead")).alias("coverage_ratio"))
    return (auc.crossJoin(ks).crossJoin(cm).crossJoin(psi).crossJoin(cov)
            .select(F.lit(name).alias("model_name"), "n_accounts", "psi_value",
                    (2 * F.col("auc") - 1).alias("gini_value"), "auc", "ks", "coverage_ratio",
                    F.col("actual_rate").alias("actual_dr"), F.col("predicted_rate").alias("predicted_dr"),
                    "precision", "recall", "f1", "accuracy"))


def with_earlier_runs(delivered: DataFrame, new: DataFrame, store: str) -> DataFrame:
    """The history up to the new records: delivered ones, those that earlier runs stored for the same models, and ``new``.

    A stored record takes the place of a delivered one of its month; ``is_current`` marks the new ones, which are stored.
    """
    columns, key = ["model_name", "monitoring_month", *monitoring_store.MEASURES], ["model_name", "monitoring_month"]
    stored = monitoring_store.add(new, store).join(new.select("model_name").distinct(), "model_name", "left_semi").select(columns)
    stored = stored.join(new.agg(F.max("monitoring_month").alias("newest")), F.col("monitoring_month") <= F.col("newest")).drop("newest")
    history = monitoring_store.records(delivered).select(columns).join(stored.select(key), key, "left_anti").unionByName(stored)
    return history.join(new.select(*key, F.lit(True).alias("is_current")), key, "left").fillna(False, ["is_current"])


def model_monitoring_run(spark: SparkSession, base: str) -> DataFrame:
    """This month's monitoring record per model, appended to the history, with the three-record
    moving averages and the drift level and verdict of the combined history.

    Returns the history rows with the new month included; ``is_current`` marks
    the rows computed by this run.  The record, the stability of the inputs, the
    comparison of both models and the back-test by vintage are stored for the
    month; a rerun replaces them.
    """
    pop = materialize(scored_population(spark, base))
    challenger = T.read_table(spark, base, "challenger_scores").agg(F.max("model_name")).first()[0] or "CHALLENGER"
    month = F.last_day(date_lit(DEFAULT_PARAMS.as_of))
    new = _model_record(pop, "pd_champion", "ecl_champion", CHAMPION).unionByName(
        _model_record(pop, "pd_challenger", "ecl_challenger", challenger)).withColumn("monitoring_month", month)
    new = materialize(new)
    found = {"records": new, "input_stability": characteristic_stability(spark, base), "vintage_backtest": vintage_backtest(spark, base),
             "model_comparison": MO.compare_arms(MO.assign_arm(pop.where(F.col("pd_challenger").isNotNull())))}
    for name, table in found.items():
        sinks.append_batch(table, f"{sinks.store_folder(spark, base)}/monitoring/{name}", f"{DEFAULT_PARAMS.as_of:%Y-%m}")
    combined = with_earlier_runs(T.read_table(spark, base, "monitoring_history"), new, sinks.store_folder(spark, base))
    ma = MO.moving_average(combined, ["model_name"], "monitoring_month", ["psi_value", "gini_value",
                                                                          "coverage_ratio"])
    alerts = MO.drift_alerts(ma)
    extra = new.select("model_name", "monitoring_month", "n_accounts", "auc", "ks", "precision", "recall", "f1",
                       "accuracy")
    return alerts.join(extra, ["model_name", "monitoring_month"], "left")
