"""Reports over stored month-end results and NULL rules, on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from provisio.operators import ranking, stress
from provisio.plans import stored_results as S

D1, D2, D3 = dt.date(2024, 6, 30), dt.date(2025, 5, 31), dt.date(2025, 6, 30)
SCHEMA = ("loan_id string, calculation_date date, product_type string, stage int, exposure_amount double, pd_12m double, "
          "lgd double, ecl_12m double, ecl_lifetime double, ecl_amount double, calculated_at timestamp")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def row(loan, day, stage, exposure, pd, ecl, run=2):
        return loan, day, "HELOC", stage, exposure, pd, 0.4, ecl, ecl, ecl, dt.datetime(day.year, day.month, day.day, run)

    rows = [row("a", D1, 1, 100.0, 0.005, 1.0), row("b", D1, 1, 100.0, 0.02, 1.0),
            row("a", D2, 1, 100.0, 0.005, 1.0), row("b", D2, None, 50.0, 0.02, 1.0), row("gone", D2, 1, 9.0, 0.5, 9.0, run=1),
            row("a", D3, 2, 100.0, 0.005, 3.0), row("a", D3, 2, 100.0, 0.005, 3.0), row("b", D3, 3, 300.0, float("nan"), None),
            row("c", D3, 1, 100.0, 0.005, 1.0)]
    out = str(tmp_path_factory.mktemp("stored"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/ecl_results.parquet")
    return out


def test_publishing_replaces_a_date_and_repeats(spark, folder):
    for _ in range(2):
        rows = S.ecl_results_publish(spark, folder).collect()
        assert sorted((r.loan_id, r.calculation_date) for r in rows) == [
            ("a", D1), ("a", D2), ("a", D3), ("b", D1), ("b", D2), ("b", D3), ("c", D3)]


def test_trends(spark, folder):
    found = {r.month: r for r in S.executive_trends(spark, folder).collect()}
    assert sorted(found) == ["2024-06", "2025-05", "2025-06"]
    last = found["2025-06"]
    assert (last.stage1_pct, last.stage2_pct, last.stage3_pct) == pytest.approx((20, 20, 60)) and last.coverage_pct == pytest.approx(0.8)
    trend = {r.month: r for r in S.performance_trend(spark, folder).collect()}["2025-06"]
    assert (trend.total_accounts, trend.default_accounts, trend.avg_pd_stage3) == (3, 1, None)


def test_migration_pairs_only_neighbouring_months(spark, folder):
    found = {(r.reporting_month, r.prev_stage, r.curr_stage): (r.account_count, r.previous_ecl, r.ecl_change)
             for r in S.migration_detail(spark, folder).collect()}
    assert found == {("2024-06", None, 1): (2, 0.0, 2.0), ("2025-05", None, 1): (1, 0.0, 1.0), ("2025-05", None, None): (1, 0.0, 1.0),
                     ("2025-06", 1, 2): (1, 1.0, 2.0), ("2025-06", None, 3): (1, 1.0, -1.0), ("2025-06", None, 1): (1, 0.0, 1.0)}


def test_band_stability_compares_the_ends_of_the_year(spark, folder):
    rows = S.bucket_psi(spark, folder).collect()
    assert [(r.band, r.current_count, r.baseline_count, r.current_percent, r.baseline_percent) for r in rows] == [("AAA", 2, 1, 100.0, 50.0)]
    assert rows[0].psi_contribution == pytest.approx(0.34657, abs=1e-5) and rows[0].stability_flag == "Significant Shift"


def test_running_totals_over_several_ranges(spark):
    counts = spark.range(1, 1001).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"), F.lit(1).alias("n"))
    for r in ranking.running_totals(counts, ["g"], "v", ["n"], n_ranges=7).collect():
        assert r.cum_n == (r.v - (r.g or 3)) // 3 + 1 and r.tot_n == (334 if r.g == 1 else 333)


def test_missing_macro_values_give_missing_multipliers(spark):
    rows = spark.createDataFrame([("adverse", None, -10.0), ("severely_adverse", 10.7, None)],
                                 "scenario string, unemployment_rate double, hpi_change_yoy double")
    found = {r.scenario: (r.pd_mult, r.lgd_mult) for r in stress.stress_multipliers(rows).collect()}
    assert found["adverse"] == (None, pytest.approx(1.05)) and found["severely_adverse"] == (pytest.approx(1.6), None)


def test_new_loans_in_the_folder_reach_the_next_query(spark, sf0001, tmp_path):
    from provisio.plans import month_end

    for name, part in (("loan_book", 0.5), ("payment_history", 1.0)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").sample(part, 1).write.parquet(f"{tmp_path}/{name}.parquet")
    first = month_end.modelling_table(spark, str(tmp_path)).count()
    assert month_end.modelling_table(spark, str(tmp_path)) is month_end.modelling_table(spark, str(tmp_path))
    loans = spark.read.parquet(f"{sf0001}/loan_book.parquet")
    loans.withColumn("loan_id", F.concat("loan_id", F.lit("-new"))).write.mode("append").parquet(f"{tmp_path}/loan_book.parquet")
    assert month_end.modelling_table(spark, str(tmp_path)).count() == first + loans.count()
