"""Inputs at their limits: a macro series that starts late, an empty loan table, bins of a tied base, small KS distances."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from provisio.functions import pvalues
from provisio.operators.monitoring import stability_bins
from provisio.plans import ecl_queries, month_end
from provisio.params import DEFAULT_PARAMS


def test_empty_loan_table_stops_the_run_with_a_clear_error(spark, sf0001, tmp_path):
    for name in ("loan_book", "payment_history"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="loan table is empty"):
        month_end.modelling_table(spark, str(tmp_path), DEFAULT_PARAMS)


def test_values_below_a_tied_base_go_to_bin_zero(spark):
    # Nine of ten base values tie at 5, so the lowest bin that holds any is 4.
    base = spark.createDataFrame([(5.0,)] * 9 + [(8.0,)], "v double")
    current = spark.createDataFrame([(1.0,), (5.0,), (6.0,), (9.0,), (None,)], "v double")
    found, placed = stability_bins(base, current, "v")
    assert sorted({(r.v, r.bin) for r in found.collect()}) == [(5.0, 4), (8.0, 9)]
    assert {r.v: r.bin for r in placed.collect()} == {1.0: 0, 5.0: 4, 6.0: 9, 9.0: 9, None: None}


def test_ks_tail_of_small_distances_is_one(spark):
    got = [r[0] for r in spark.createDataFrame([(0.0,), (0.01,), (0.19,), (0.8276,), (1.3581,)], "x double").select(pvalues.ks_q(F.col("x"))).collect()]
    assert got[:3] == [1.0, 1.0, 1.0] and got[3:] == [pytest.approx(0.5, abs=1e-4), pytest.approx(0.05, abs=1e-4)]


def test_loan_level_reports_keep_loans_originated_after_the_run_date(spark, sf0001, tmp_path):
    loans = spark.read.parquet(f"{sf0001}/loan_book.parquet")
    one = loans.where("product_type = 'MORTGAGE'").limit(1).withColumns({
        "loan_id": F.lit("later"), "origination_date": F.lit("2025-12-01").cast("timestamp_ntz"), "loan_to_value": F.lit(0.5)})
    loans.unionByName(one).write.parquet(f"{tmp_path}/loan_book.parquet")
    spark.read.parquet(f"{sf0001}/payment_history.parquet").write.parquet(f"{tmp_path}/payment_history.parquet")
    for report in (ecl_queries.exposure_projection, ecl_queries.lgd_segment, ecl_queries.collateral_lgd):
        assert report(spark, str(tmp_path)).where("loan_id = 'later'").count() == 1
    assert month_end.modelling_table(spark, str(tmp_path)).where("loan_id = 'later'").count() == 0
