"""Readers for the lending tables and the 'current version' rules applied on entry.

Every reader takes the folder that holds the tables (``base``) as an argument.
Filters are written against raw columns so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.functions.exprs import end_of_day_ntz, nan_to_null

LOAN_COLUMNS = (
    "loan_id", "customer_id", "origination_date", "product_type", "province", "original_amount",
    "interest_rate", "credit_score", "annual_income", "loan_to_value", "default_flag", "created_at", "updated_at",
)
PAYMENT_COLUMNS = (
    "payment_id", "loan_id", "payment_date", "scheduled_amount", "actual_amount", "days_past_due", "loaded_at",
)
LOAN_SCHEMA = (
    "loan_id string, customer_id string, origination_date timestamp_ntz, product_type string, province string, "
    "original_amount double, interest_rate double, credit_score int, annual_income double, loan_to_value double, "
    "default_flag int, created_at timestamp, updated_at timestamp"
)
PAYMENT_SCHEMA = (
    "payment_id bigint, loan_id string, payment_date timestamp_ntz, scheduled_amount double, actual_amount double, "
    "days_past_due int, loaded_at timestamp"
)
MACRO_MEASURES = (
    "cpi", "inflation_yoy", "unemployment_rate", "employment_rate", "gdp_ontario", "gdp_growth_yoy",
    "policy_rate", "prime_rate", "mortgage_5y_rate", "prime_policy_spread", "mortgage_prime_spread",
    "usd_cad", "fx_change_mom", "fx_change_yoy", "hpi", "hpi_change_mom", "hpi_change_yoy",
    "wti_price", "wcs_price", "wcs_wti_spread", "wti_change_yoy",
    "economic_cycle_score", "credit_conditions", "housing_risk_score",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, columns, table: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}")
    return df


def loans(spark: SparkSession, base: str) -> DataFrame:
    return require_columns(read_table(spark, base, "loan_book"), LOAN_COLUMNS, "loan_book")


def payments(spark: SparkSession, base: str) -> DataFrame:
    return require_columns(read_table(spark, base, "payment_history"), PAYMENT_COLUMNS, "payment_history")


def payments_once(payments_df: DataFrame) -> DataFrame:
    """The payments with re-sends counted once.

    Rows sharing a ``payment_id`` are exact copies, so deduplicating on the id
    alone is exact.  The shuffle is keyed on the id (uniform), not the loan, so a
    loan holding a large share of rows does not land in one task.  Few rows are
    copies, so they move before they are sorted, not after.
    """
    return payments_df.repartition("payment_id").dropDuplicates(["payment_id"])


def payments_as_of(payments_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Payments dated on or before ``as_of`` (end of day), re-sends counted once."""
    return payments_once(payments_df.where(F.col("payment_date") < end_of_day_ntz(as_of)))


def gather_loans(payments_df: DataFrame) -> DataFrame:
    """The same rows with those of a loan together, so that an aggregate by loan merges them before its own shuffle.

    Spark splits partitions that grow too large, so a loan with very many rows is spread over several tasks.
    """
    place = F.pmod(F.hash("loan_id"), F.lit(10007))
    return payments_df.withColumn("_place", place).hint("rebalance", F.col("_place")).drop("_place")


def current_scores(scores: DataFrame) -> DataFrame:
    """Latest score per loan (ties: higher PD); loans whose latest PD is NULL or NaN drop out."""
    s = scores.withColumn("pd", nan_to_null("pd_12m"))
    latest = s.groupBy("loan_id").agg(
        F.max_by(F.struct("pd", "model_name", "scored_at"), F.struct("scored_at", "pd")).alias("w")
    )
    return latest.select(
        "loan_id", F.col("w.model_name").alias("model_name"), F.col("w.pd").alias("pd"),
        F.col("w.scored_at").alias("scored_at"),
    ).where(F.col("pd").isNotNull())


def labelled_scores(scores: DataFrame, loans_df: DataFrame, keep_null_flag: bool = False) -> DataFrame:
    """Current challenger PD joined to the loan master with label y = default_flag.

    Loans with a NULL flag drop out unless ``keep_null_flag``.
    """
    j = current_scores(scores).join(
        loans_df.select("loan_id", "default_flag", "credit_score", "origination_date", "product_type",
                        "province", "annual_income", "loan_to_value", "original_amount", "interest_rate"),
        "loan_id",
    ).withColumn("y", F.col("default_flag").cast("int"))
    return j if keep_null_flag else j.where(F.col("y").isNotNull())


def current_macro(macro: DataFrame) -> DataFrame:
    """Current value per (series, geo, date): greatest published_at wins (ties: greatest value).

    NaN counts as NULL; observations whose current value is NULL are dropped.
    """
    m = macro.withColumn("v", nan_to_null("value"))
    cur = m.groupBy("series_code", "geo", "obs_date").agg(
        F.max_by(F.struct("v", "frequency"), F.struct("published_at", "v")).alias("w")
    )
    return cur.select(
        "series_code", "geo", "obs_date", F.col("w.frequency").alias("frequency"), F.col("w.v").alias("value")
    ).where(F.col("value").isNotNull())
