"""Monitoring jobs on the challenger PD, loan-input stability and the monitoring history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provisio.functions.codes import clean_product, clean_province
from provisio.functions.exprs import date_lit, months_crossed, nan_to_null
from provisio.operators import monitoring as MO
from provisio.operators import pd_model as PD
from provisio.params import DEFAULT_PARAMS
from provisio.session import materialize
from provisio.sources import tables as T

AS_OF = DEFAULT_PARAMS.as_of
BASE_END = dt.date(2023, 12, 31)


def _labelled(spark, base, keep_null_flag=False):
    return T.labelled_scores(T.read_table(spark, base, "challenger_scores"), T.loans(spark, base), keep_null_flag)


def challenger_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC points, AUC and Gini of the challenger PD against observed default."""
    return MO.roc_points(_labelled(spark, base)).select("score", "tpr", "fpr", "auc", "gini")


def challenger_ks(spark: SparkSession, base: str) -> DataFrame:
    """KS distance between the PD distributions of defaults and non-defaults, with p-value."""
    return MO.ks_test(_labelled(spark, base))


def challenger_gains_curve(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative share of defaults captured by PD decile, riskiest first."""
    return MO.gains_curve(_labelled(spark, base))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy-style metrics of the challenger PD at a .05 cutoff."""
    return MO.classification_metrics(_labelled(spark, base)).select(
        "n", "actual_rate", "predicted_rate", "mae", "rmse", "tp", "fp", "tn", "fn", "precision", "recall", "f1",
        "accuracy")


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of challenger PD per outcome class in twenty equal-width bins."""
    return MO.histogram(_labelled(spark, base)).select("y", "bin", "n_loans", "pct")


def pd_t_test(spark: SparkSession, base: str) -> DataFrame:
    """Pooled and Satterthwaite t tests of challenger PD between defaults and non-defaults."""
    return MO.t_test(_labelled(spark, base)).select("method", "mean_1", "mean_0", "t", "df", "p_value")


def auc_comparison(spark: SparkSession, base: str) -> DataFrame:
    """DeLong test of challenger PD against inverted credit score on the same loans."""
    d = _labelled(spark, base).where(F.col("credit_score").isNotNull()).withColumn(
        "neg_score", (-F.col("credit_score")).cast("double"))
    # Both scores' curves and the comparison read the rows.
    return MO.delong(materialize(d.select("pd", "neg_score", "y")), "pd", "neg_score").select("auc_a", "auc_b", "se_a", "se_b", "z", "p_value")


def association_measures(spark: SparkSession, base: str) -> DataFrame:
    """Association of observed default with the predicted letter band (AAA best to CCC worst)."""
    d = _labelled(spark, base)
    band_rank = PD.monitoring_band(F.col("pd"))
    order = F.create_map(*[F.lit(x) for kv in
                           {"AAA": 1, "AA": 2, "A": 3, "BBB": 4, "BB": 5, "B": 6, "CCC": 7}.items() for x in kv])
    d = d.withColumn("band_rank", F.element_at(order, band_rank))
    return MO.association(d, "band_rank", "y")


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    o = F.to_date("origination_date")
    return df.where(o <= date_lit(BASE_END)), df.where(o > date_lit(BASE_END))


def score_psi(spark: SparkSession, base: str) -> DataFrame:
    """Population stability of challenger PD, TRAIN-era against recent originations, on base deciles."""
    # Ranks read the scores several times; they are joined to their loans once.
    b, c = _split(materialize(_labelled(spark, base, keep_null_flag=True).select("pd", "origination_date")))
    bb, cb = MO.stability_bins(b, c, "pd")
    t = MO.psi_table(bb, cb)
    return t.select(
        "bin", "base_share", "current_share", "psi_bin", MO.psi_status(F.col("psi_bin")).alias("status"),
        F.sum("psi_bin").over(Window.partitionBy()).alias("psi_total"),
    )


CSI_NUMERIC = ("credit_score", "annual_income", "loan_to_value")


def characteristic_stability(spark: SparkSession, base: str) -> DataFrame:
    """Characteristic stability index of loan inputs, TRAIN-era against recent originations."""
    loans = T.loans(spark, base)
    b, c = _split(loans)

    def long_num(df):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), nan_to_null(F.col(v).cast("double")).alias("value"))
            for v in CSI_NUMERIC])).alias("kv")).select("kv.*")

    bb, cb = MO.stability_bins(long_num(b), long_num(c), "value", by=["variable"])
    nb = bb.select("variable", F.col("bin").cast("string").alias("bin"))
    nc = cb.select("variable", F.col("bin").cast("string").alias("bin"))

    def long_cat(df):
        return df.select(F.explode(F.array(
            F.struct(F.lit("product").alias("variable"), clean_product("product_type").alias("bin")),
            F.struct(F.lit("province").alias("variable"), clean_province("province").alias("bin")),
        )).alias("kv")).select("kv.*")

    t = MO.psi_table(nb.unionByName(long_cat(b)), nc.unionByName(long_cat(c)), by=["variable"])
    per = t.groupBy("variable").agg(F.sum("psi_bin").alias("csi"))
    return per.withColumn("status", MO.csi_status(F.col("csi")))


def vintage_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Mean challenger PD against observed default rate by origination year and product, seasoned loans."""
    d = _labelled(spark, base)
    mob = months_crossed(F.to_date("origination_date"), date_lit(AS_OF))
    d = d.where(mob >= 12).withColumn("product", clean_product("product_type"))
    return d.groupBy(F.year("origination_date").alias("vintage_year"), "product").agg(
        F.count(F.lit(1)).alias("n_loans"), F.avg("pd").alias("predicted_pd"),
        F.avg(F.col("y").cast("double")).alias("actual_rate"),
    ).withColumn("difference", F.col("actual_rate") - F.col("predicted_pd"))


def _history(spark, base):
    return MO.latest_records(T.read_table(spark, base, "monitoring_history"))


def monitoring_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Trailing three-record mean of PSI, Gini and coverage per model."""
    ma = MO.moving_average(_history(spark, base), ["model_name"], "monitoring_month",
                           ["psi_value", "gini_value", "coverage_ratio"])
    return ma.select("model_name", "monitoring_month", "psi_value", "gini_value", "coverage_ratio", "ma_psi",
                     "ma_gini", "ma_coverage")


def drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Drift flags per model and month with the model's overall verdict."""
    ma = MO.moving_average(_history(spark, base), ["model_name"], "monitoring_month",
                           ["psi_value", "gini_value", "coverage_ratio"])
    return MO.drift_alerts(ma).select("model_name", "monitoring_month", "n_flags", "level", "verdict")
