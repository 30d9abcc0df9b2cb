"""Reports, monitoring statistics and data-quality checks on small made-up tables, with results worked out by hand."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from provisio.operators import ecl as EC
from provisio.operators import monitoring as MO
from provisio.operators import reports as RP
from test_credit_rules import check

MAY, JUNE = dt.date(2025, 5, 31), dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def booked(spark):
    """Three loans of one run."""
    rows = [("a", "HELOC", 1, 100.0, 2.0, 0.1, 2.0, 6.0, 20, 0), ("b", "HELOC", 3, 300.0, 30.0, 0.5, 10.0, 30.0, 6, 1), ("c", "AUTO_LOAN", 2, 100.0, 8.0, 0.3, 4.0, 8.0, 20, 1)]
    d = spark.createDataFrame(rows, "loan_id string, product string, stage int, ead double, ecl_amount double, pd_12m double, ecl_12m double, ecl_lifetime double, mob int, target_default int")
    return d.withColumns({
        "original_amount": F.col("ead") * 2, "lgd_12m": F.lit(0.4), "pd_lifetime": F.col("pd_12m"), "calculation_date": F.lit(JUNE), "coverage_ratio": F.col("ecl_amount") / F.col("ead"),
        "orig_date": F.lit(dt.date(2023, 11, 5)),
        "scenario_ecl": F.expr("array(named_struct('scenario', 'baseline', 'scenario_weight', 0.6D, 'ecl_12m', ecl_12m, 'ecl_lifetime', ecl_lifetime))")
    }).cache()


def test_summary_by_product_and_stage(booked):
    check(EC.ecl_summary(booked), "product stage n_accounts original_amount exposure_amount ecl_amount coverage_ratio stage1_ecl stage2_ecl stage3_ecl",
          ("HELOC", 1, 1, 200.0, 100.0, 2.0, 0.02, 2.0, 0.0, 0.0), ("HELOC", 3, 1, 600.0, 300.0, 30.0, 0.1, 0.0, 0.0, 30.0),
          ("AUTO_LOAN", 2, 1, 200.0, 100.0, 8.0, 0.08, 0.0, 8.0, 0.0), ("TOTAL", None, 3, 1000.0, 500.0, 40.0, 0.08, 2.0, 8.0, 30.0))


def test_collective_provisions(booked):
    check(EC.collective_provisions(booked).where("product = 'HELOC'"), "stage ecl_12m_baseline ecl_12m_adverse provision_rate annualised_rate", (1, 1.2, 0.0, 0.02, 0.02), (3, 6.0, 0.0, 0.1, 0.1 / 3))


def test_disclosure_and_quarterly_provisions(booked):
    check(RP.disclosure(booked).where("product = 'TOTAL'"), "n_accounts gross_carrying_amount loss_allowance net_carrying_amount avg_pd_pct avg_lgd_pct coverage_pct", (3, 500.0, 40.0, 460.0, 30.0, 40.0, 8.0))
    check(RP.quarterly_provisions(booked), "quarter_end product stage1_provision stage2_provision stage3_provision total_provision coverage_pct",
          (JUNE, "HELOC", 2.0, 0.0, 30.0, 32.0, 8.0), (JUNE, "AUTO_LOAN", 0.0, 8.0, 0.0, 8.0, 8.0), (JUNE, "TOTAL", 2.0, 8.0, 30.0, 40.0, 8.0))


def test_crosstab_margins(booked):
    found = RP.crosstab(booked)
    check(found.where("product = 'ALL' OR stage = 'ALL'"), "dimension scenario product stage n_accounts exposure ecl_12m", ("product_stage", None, "ALL", "ALL", 3, 500.0, 16.0), ("product_stage", None, "ALL", "1", 1, 100.0, 2.0),
          ("product_stage", None, "ALL", "2", 1, 100.0, 4.0), ("product_stage", None, "ALL", "3", 1, 300.0, 10.0), ("product_stage", None, "HELOC", "ALL", 2, 400.0, 12.0),
          ("product_stage", None, "AUTO_LOAN", "ALL", 1, 100.0, 4.0), ("scenario", "baseline", "ALL", "ALL", 3, 500.0, 16.0))


def test_risk_indicators_vintages_and_dashboard(booked):
    check(RP.key_risk_indicators(booked), "stage2_exposure_share stage3_exposure_share coverage stage3_coverage mean_pd_12m largest_loan_share n_products ecl_cv",
          (0.2, 0.6, 0.08, 0.1, 0.3, 0.6, 2, math.sqrt((4 + 900 + 64) / 3 - (40 / 3) ** 2) / (40 / 3)))
    check(RP.vintage_analysis(booked), "vintage_quarter product mob n_loans stage3_rate coverage", ("2023-Q4", "HELOC", 20, 1, 0.0, 0.02), ("2023-Q4", "HELOC", 6, 1, 1.0, 0.1), ("2023-Q4", "AUTO_LOAN", 20, 1, 0.0, 0.08))
    history = booked.unionByName(booked.withColumns({"calculation_date": F.lit(MAY), "ecl_amount": F.col("ecl_amount") / 2}))
    check(RP.executive_dashboard(history, booked), "calculation_date provisions coverage stage3_share monthly_ecl_change monthly_ecl_change_pct top_product pd_backtest_error",
          (JUNE, 40.0, 0.08, 0.6, 20.0, 1.0, "HELOC", 0.4))


def test_stage_migration_between_months(spark):
    h = spark.createDataFrame([("a", MAY, 1, 1.0), ("a", JUNE, 2, 5.0), ("b", MAY, 3, 9.0), ("c", JUNE, 1, 2.0), ("d", MAY, 3, 9.0), ("d", JUNE, 1, 1.0)],
                              "loan_id string, calculation_date date, stage int, ecl_amount double")
    check(RP.migration_matrix(h), "month_end from_stage to_stage n_loans ecl_change movement", (JUNE, 1, 2, 1, 4.0, "Deterioration"), (JUNE, 3, 0, 1, -9.0, "Paid off"), (JUNE, 0, 1, 1, 2.0, "New"), (JUNE, 3, 1, 1, -8.0, "Improvement"))


def test_stability_index(spark):
    values = lambda *v: spark.createDataFrame([(x,) for x in v], "v double")
    base, now = MO.stability_bins(values(1.0, 2.0, 3.0, 4.0), values(0.0, 2.5, 9.0, 4.0, None), "v", k=2)
    check(base, "v bin", (1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1))
    check(now, "v bin", (0.0, 0), (2.5, 1), (9.0, 1), (4.0, 1), (None, None))
    check(MO.psi_table(base, now.where("v IS NOT NULL")), "bin base_share current_share psi_bin", (0, 0.5, 0.25, 0.25 * math.log(2)), (1, 0.5, 0.75, 0.25 * math.log(1.5)))


def test_classification_gains_and_histogram(spark):
    d = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.02, 1), (0.01, 0)], "pd double, y int")
    check(MO.classification_metrics(d), "n actual_rate tp fp tn fn precision recall f1 accuracy mae", (4, 0.5, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, (0.1 + 0.8 + 0.98 + 0.01) / 4))
    check(MO.gains_curve(d, groups=2), "decile n_loans n_defaults cum_pct_loans cum_pct_defaults", (1, 2, 1, 50.0, 50.0), (2, 2, 1, 100.0, 100.0))
    edges = spark.createDataFrame([(0.0, 0), (0.05, 0), (1.0, 0), (1.0, 1)], "pd double, y int")
    check(MO.histogram(edges), "y bin n_loans pct", (0, 1, 1, 100 / 3), (0, 2, 1, 100 / 3), (0, 20, 1, 100 / 3), (1, 20, 1, 100.0))


def test_auc_comparison_and_association(spark):
    d = spark.createDataFrame([(0.9, 0.9, 1), (0.8, 0.1, 1), (0.2, 0.5, 0), (0.1, 0.2, 0)], "a double, b double, y int")
    check(MO.delong(d, "a", "b"), "auc_a auc_b", (1.0, 0.5))
    table = spark.createDataFrame([(1, 1)] * 10 + [(1, 2)] * 5 + [(2, 1)] * 5 + [(2, 2)] * 10, "r int, c int")
    found = {r.statistic: r.value for r in MO.association(table, "r", "c").collect()}
    assert found["gamma"] == pytest.approx(0.6) and found["tau_b"] == found["pearson"] == pytest.approx(1 / 3) and found["lambda_c_r"] == pytest.approx(1 / 3)


def test_auc_standard_errors_match_pairwise_comparisons(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 5) + y, rng.randint(0, 8) + y / 2, y) for y in (rng.randint(0, 1) for _ in range(80))]
    found = MO.delong(spark.createDataFrame([(float(a), float(b), y) for a, b, y in rows], "a double, b double, y int"), "a", "b").first()
    good, bad = [r for r in rows if r[2]], [r for r in rows if not r[2]]
    wins = lambda p, n, k: (p[k] > n[k]) + (p[k] == n[k]) / 2
    over_bad = [[statistics.mean(wins(p, n, k) for n in bad) for p in good] for k in (0, 1)]
    over_good = [[statistics.mean(wins(p, n, k) for p in good) for n in bad] for k in (0, 1)]
    spread = lambda i, j: statistics.covariance(over_bad[i], over_bad[j]) / len(good) + statistics.covariance(over_good[i], over_good[j]) / len(bad)
    auc = [statistics.mean(x) for x in over_bad]
    z = (auc[0] - auc[1]) / (spread(0, 0) + spread(1, 1) - 2 * spread(0, 1)) ** 0.5
    assert (found.auc_a, found.auc_b, found.se_a, found.se_b, found.z) == pytest.approx((*auc, spread(0, 0) ** 0.5, spread(1, 1) ** 0.5, z))


def test_arms_split_and_compare(spark):
    ids = spark.range(20000).selectExpr("CAST(id AS string) AS loan_id")
    assert 0.09 < MO.assign_arm(ids).where("arm = 'CHALLENGER'").count() / 20000 < 0.11
    d = spark.createDataFrame([("X", 0.1, 0.3, 10.0, 12.0), ("X", 0.3, 0.5, 10.0, 18.0)], "arm string, pd_champion double, pd_challenger double, ecl_champion double, ecl_challenger double")
    check(MO.compare_arms(d), "arm n_loans mean_pd_champion mean_pd_challenger ecl_pct_diff", ("X", 2, 0.2, 0.4, 50.0))


def test_drift_alerts(spark):
    h = spark.createDataFrame([("m", 1, 0.1, 0.7, 0.10), ("m", 2, 0.3, 0.7, 0.10), ("m", 3, 0.3, 0.5, 0.40)], "model_name string, monitoring_month int, psi_value double, gini_value double, coverage_ratio double")
    ma = MO.moving_average(h, ["model_name"], "monitoring_month", ["psi_value", "gini_value", "coverage_ratio"])
    check(MO.drift_alerts(ma), "monitoring_month ma_coverage n_flags level verdict", (1, 0.1, 0, "OK", "ACTION REQUIRED"), (2, 0.1, 1, "WARNING", "ACTION REQUIRED"), (3, 0.2, 3, "CRITICAL", "ACTION REQUIRED"))
