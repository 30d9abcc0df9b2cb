"""Scenario dimension: normalised names, latest delivery per scenario and probability weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provisio.functions.exprs import in_map, nan_to_null
from provisio.params import SCENARIO_WEIGHTS, SCENARIOS
from provisio.sources.tables import MACRO_MEASURES


def weight_scenarios(feed: DataFrame, weights: dict | None = None) -> DataFrame:
    """One row per named scenario: the latest delivery, its weight (by name) and the 24 measures.

    Names are trimmed and lower-cased; only the three known scenarios are kept,
    so the result has at most three rows and is safe to broadcast.
    """
    weights = weights or SCENARIO_WEIGHTS
    f = feed.withColumn("scenario", F.lower(F.trim(F.col("scenario_name")))).where(
        F.col("scenario").isin(*SCENARIOS))
    measures = [m for m in MACRO_MEASURES if m in feed.columns]
    latest = f.groupBy("scenario").agg(
        F.max_by(F.struct(*[nan_to_null(m).alias(m) for m in measures], "published_at"),
                 F.col("published_at")).alias("w"))
    return latest.select(
        "scenario", in_map(F.col("scenario"), weights).cast("double").alias("weight"),
        *[F.col(f"w.{m}").alias(m) for m in measures], F.col("w.published_at").alias("published_at"),
    )
