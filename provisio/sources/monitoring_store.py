"""The stored monitoring history: one record per model and month, added to by every monitoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.functions.exprs import nan_to_null
from provisio.sources import sinks

MEASURES = ("psi_value", "gini_value", "coverage_ratio", "actual_dr", "predicted_dr")
SCHEMA = "model_name string, monitoring_month date, " + ", ".join(f"{m} double" for m in MEASURES) + ", recorded_at timestamp"


def records(history: DataFrame) -> DataFrame:
    """The record of each model and month that was written last (ties: greatest Gini); NaN is missing."""
    clean = history.withColumns({m: nan_to_null(m) for m in MEASURES})
    return clean.groupBy("model_name", "monitoring_month").agg(F.max_by(
        F.struct(*MEASURES, "recorded_at"), F.struct("recorded_at", "gini_value")).alias("r")).select("model_name", "monitoring_month", "r.*")


def add(new: DataFrame, store: str) -> DataFrame:
    """Adds records and returns the stored history.  A rerun replaces the records of its own models and months alone."""
    target = f"{store}/monitoring/history"
    rows = new.select("model_name", "monitoring_month", *(F.col(m) if m in new.columns else F.lit(None).cast("double").alias(m) for m in MEASURES),
                      F.current_timestamp().alias("recorded_at"))
    sinks.replace_snapshot(rows, target, ["model_name", "monitoring_month"])
    return new.sparkSession.read.schema(SCHEMA).parquet(target)
