"""Features, PD, LGD, exposure and ECL rules on small made-up tables, with results worked out by hand."""

import datetime as dt
import math

import pytest

from provisio.operators import ecl as EC
from provisio.operators import features as FE
from provisio.operators import lgd_model as LG
from provisio.operators import logit
from provisio.operators import pd_model as PD
from provisio.operators import stress as ST


def check(df, columns, *expected):
    """The rows of ``df``, in any order, equal ``expected``; numbers up to rounding."""
    rows = sorted((tuple(r) for r in df.select(*columns.split()).collect()), key=repr)
    assert len(rows) == len(expected), rows
    for row, want in zip(rows, sorted(expected, key=repr)):
        for got, value in zip(row, want):
            assert got == (pytest.approx(value, rel=1e-6) if isinstance(value, (float, list)) else value), (row, want)


def test_model_stages(spark):
    d = spark.createDataFrame([("a", 90, 90, 0), ("b", 0, 0, 1), ("c", 30, 30, 0), ("d", 0, 60, 0), ("e", 29, 59, None), ("f", None, None, None)],
                              "loan_id string, current_dpd int, max_dpd_12m int, default_flag int").selectExpr("*", "700 AS score", "0.5D AS ltv")
    check(FE.stage_model(d), "loan_id stage", ("a", 3), ("b", 3), ("c", 2), ("d", 2), ("e", 1), ("f", 1))


def test_ledger_stages_and_segments(spark):
    d = spark.createDataFrame([("a", 0, 90, 800), ("b", 30, 30, 800), ("c", 29, 30, 700), ("d", 0, 31, 700), ("e", 0, 61, 650), ("f", 0, 0, None), ("g", 0, 0, 649)],
                              "loan_id string, current_dpd int, max_dpd_12m int, credit_score int")
    check(FE.risk_segment_ledger(FE.stage_ledger(d)), "loan_id stage risk_segment", ("a", 3, "HIGH"), ("b", 2, "MEDIUM"), ("c", 1, "LOW"),
          ("d", 1, "MEDIUM"), ("e", 1, "HIGH"), ("f", 1, "MEDIUM"), ("g", 1, "HIGH"))


def test_model_segments_and_labels(spark):
    d = spark.createDataFrame([("MORTGAGE", "ON", 1, 619, 0.81, 1.0), ("CREDIT_CARD", "ON", 1, 620, 0.5, 0.4), ("AUTO_LOAN", "QC", 2, 680, 1.1, 1.0),
                               ("HELOC", "QC", 3, 800, 0.5, 1.0), ("OTHER", "QC", 1, 740, 0.5, 1.0)],
                              "product string, province_code string, stage int, score int, ltv double, perf_ratio double")
    seg = FE.risk_segment_model(d)
    check(seg, "product risk_segment high_risk_mortgage high_utilization negative_equity", ("MORTGAGE", "SUBPRIME", 1, 0, 0), ("CREDIT_CARD", "NEAR_PRIME", 0, 1, 0),
          ("AUTO_LOAN", "PRIME", 0, 0, 1), ("HELOC", "DEFAULT", 0, 0, 0), ("OTHER", "SUPER_PRIME", 0, 0, 0))
    check(FE.label_codes(seg.where("stage > 1")), "stage_label product_label risk_tier_label province_label",
          ("Stage 2 - Underperforming", "Auto Loan", "Prime (680-739)", "Quebec"),
          ("Stage 3 - Non-performing", "Home Equity Line of Credit", "Defaulted", "Quebec"))


def test_derived_features(spark):
    d = spark.createDataFrame([(700, 0.5, 50000.0, 0.06, 100000.0, 90, 60), (600, 0.96, 0.0, 0.06, 100.0, None, None)],
                              "score int, ltv double, income double, rate double, original_amount double, max_dpd int, max_dpd_12m int")
    check(FE.derived_features(d), "score_to_income payment_burden log_income flag_ever_90dpd recent_delinq flag_high_burden flag_high_ltv flag_low_score",
          (14.0, 0.12, math.log(50000), 1, 1, 0, 0, 0), (None, None, 0.0, 0, 0, 0, 1, 1))


def test_targets_and_default_rates(spark):
    d = spark.createDataFrame([("MORTGAGE", 1.0, 1, 1, 1.0), ("AUTO_LOAN", 0.8, None, 3, 6.0), ("CREDIT_CARD", 0.5, 1, 1, 1.0), ("CREDIT_CARD", 0.5, 0, 1, 1.0)],
                              "product string, ltv double, default_flag int, stage int, yob double").selectExpr("*", "100D AS original_amount", "95 AS max_dpd", "'X' AS risk_segment")
    t = FE.targets(d)
    check(t, "product target_default ever_default lgd_target ead_target weight", ("MORTGAGE", 1, 1, 0.16, 80.0, 10.0), ("AUTO_LOAN", 1, 1, 0.3, 0.0, 10.0),
          ("CREDIT_CARD", 1, 1, 0.85, 110.0, 10.0), ("CREDIT_CARD", 0, 1, 0.0, 110.0, 1.0))
    check(FE.default_rates(t.where("product = 'CREDIT_CARD'")), "product stage n_loans n_defaults default_rate", ("CREDIT_CARD", 1, 2, 1, 0.5))


def test_sample_split_by_date(spark):
    d = spark.createDataFrame([("a", dt.date(2023, 12, 31)), ("b", dt.date(2024, 1, 1)), ("c", dt.date(2024, 7, 1))], "loan_id string, orig_date date")
    s = FE.sample_split(d.selectExpr("*", "'P' AS product", "1 AS stage", "'S' AS risk_segment"), dt.date(2023, 12, 31), dt.date(2024, 6, 30))
    check(s, "loan_id sample stratum", ("a", "TRAIN", "P_1_S"), ("b", "VALIDATE", "P_1_S"), ("c", "TEST", "P_1_S"))
    assert s.where("random_u < 0 OR random_u >= 1").isEmpty() and s.select("random_u").distinct().count() == 3


def test_scorecard_points(spark):
    d = spark.createDataFrame([(700, 31, 0.8, 100.0), (599, None, 0.96, 0.0)], "score int, max_dpd int, ltv double, income double").selectExpr(
        "*", "0.05D AS rate", "800D AS original_amount", "'HELOC' AS product", "'QC' AS province_code")
    check(PD.encode_scorecard(d), "s_score s_dpd s_ltv s_burden s_product s_province", (0.3, -1.2, 0.1, -0.1, 0.1, 0.1), (-1.5, 0.5, -1.0, -1.2, 0.1, 0.1))


def test_calibration(spark):
    d = spark.createDataFrame([("TRAIN", 0.1, 0), ("TRAIN", 0.4, 1), ("TEST", 0.6, 1)], "sample string, pd_raw double, target_default int")
    check(PD.calibrate(d), "pd_raw pd_12m", (0.1, 0.2), (0.4, 0.8), (0.6, 0.9999))
    t = spark.createDataFrame([(0.1, 0), (0.3, 1), (0.5, 1), (0.7, 1)], "pd_12m double, target_default int")
    check(PD.calibration_table(t, bins=2), "score_bin n n_defaults actual_rate predicted_rate predicted_to_actual", (0, 2, 1, 0.5, 0.2, 0.4), (1, 2, 2, 1.0, 0.6, 0.6))


def test_lifetime_pd_by_remaining_term(spark):
    d = spark.createDataFrame([("PERSONAL_LOAN", 3.0, 0.1), ("MORTGAGE", 24.5, 0.1), ("AUTO_LOAN", 0.0, 0.1), ("CREDIT_CARD", 0.0, 0.1), ("HELOC", 0.0, None)],
                              "product string, yob double, ttc_pd double").selectExpr("*", "array(0.11D, 0.12D, 0.13D, 0.14D, 0.15D) AS cumulative_pd")
    check(PD.lifetime_pd(d), "product remaining_term pd_lifetime", ("PERSONAL_LOAN", 2.0, 0.12), ("MORTGAGE", 1.0, 0.11), ("AUTO_LOAN", 7.0, 1 - 0.9 ** 7),
          ("CREDIT_CARD", 10.0, 1 - 0.9 ** 10), ("HELOC", 10.0, None))


def test_macro_factors_and_scenario_pds(spark):
    s = spark.createDataFrame([("adverse", -1.0, 9.0, 6.0, -5.0), ("baseline", None, None, None, None)],
                              "scenario string, gdp_growth_yoy double, unemployment_rate double, policy_rate double, hpi_change_yoy double")
    f = PD.pd_macro_factors(s)
    check(f, "scenario f_scenario f_gdp f_unemp f_rate combined", ("adverse", 1.3, 1.2, 1.2, 1.15, 2.1528), ("baseline", 1.0, 1.0, 1.0, 1.0, 1.0))
    check(LG.lgd_macro_factors(s), "scenario f_hpi f_unemp f_rate f_scenario", ("adverse", 1.15, 1.15, 1.1, 1.15), ("baseline", 1.0, 1.0, 1.0, 1.0))
    loans = spark.createDataFrame([(0.1, 0.5)], "pd double, pd_lifetime double")
    check(PD.scenario_pd(loans, f), "scenario pd_12m_scenario pd_lifetime_scenario", ("adverse", 0.21528, 1.0), ("baseline", 0.1, 0.5))


def test_weight_of_evidence(spark):
    # Of the first four loans one is bad, of the last four three are.
    d = spark.createDataFrame([(x, "a" if x < 5 else "b", int(x in (1, 5, 6, 7))) for x in range(1, 9)], "x int, c string, bad int")
    woe, part = math.log(3), 0.5 * math.log(3)
    found = PD.woe_iv(d, "bad", ["x"], ["c"], bins=2)
    check(found, "variable bin min_value max_value n_bad n_good woe iv iv_total", ("x", "0", 1.0, 4.0, 1, 3, woe, part, woe), ("x", "1", 5.0, 8.0, 3, 1, -woe, part, woe),
          ("c", "a", None, None, 1, 3, woe, part, woe), ("c", "b", None, None, 3, 1, -woe, part, woe))
    check(PD.iv_ranking(found), "variable strength rank", ("c", "Suspicious", 1), ("x", "Suspicious", 2))


def test_correlations(spark):
    d = spark.createDataFrame([(1.0, -2.0, 5.0), (2.0, -4.0, 5.0), (3.0, -6.0, 5.0), (None, 9.0, 5.0)], "a double, b double, c double")
    found = PD.correlations(d, ["a", "b", "c"])
    check(found.where("var_a = 'a'"), "var_b n_pairs corr", ("a", 3, 1.0), ("b", 3, -1.0), ("c", 3, None))
    check(PD.correlated_pairs(found), "var_a var_b corr", ("a", "b", -1.0))


def test_stepwise_keeps_the_variable_that_matters(spark):
    d = spark.range(2000).selectExpr("id % 2 AS x", "(id div 2) % 2 AS noise", "CAST(id % 20 < 4 + 8 * (id % 2) AS int) AS y")
    steps, selected = logit.stepwise(d, ["noise", "x"], "y")
    assert selected == ["x"] and [(s["action"], s["variable"]) for s in steps] == [("ENTER", "x")]


def test_defaults_and_recovery(spark):
    d = spark.createDataFrame([(1, 3, 120, 0.2, 0.5), (1, 3, 900, 0.4, 0.9), (1, 1, 60, 0.6, 0.7), (0, 1, 0, 0.0, 0.5)],
                              "target_default int, stage int, max_dpd int, lgd_target double, ltv double").selectExpr("*", "'HELOC' AS product")
    found = LG.defaulted_loans(d)
    check(found, "lgd_target months_since_default", (0.2, 4.0), (0.4, 24.0), (0.6, 0.0))
    check(LG.recovery_stats(found), "n mean_lgd std_lgd min_lgd median_lgd max_lgd mean_recovery lgd_ltv_le_60 lgd_ltv_le_80 lgd_ltv_gt_80",
          (3, 0.4, 0.2, 0.2, 0.4, 0.6, 0.6, 0.2, 0.6, 0.4))


def test_lgd_segments_lookup_and_final_values(spark):
    d = spark.createDataFrame([("MORTGAGE", 0.6, 700, 0.2, 0.2), ("MORTGAGE", 0.5, 700, 0.4, None), ("CREDIT_CARD", 0.5, 620, 0.85, None), ("AUTO_LOAN", 1.01, 500, 0.5, None)],
                              "product string, ltv double, score int, lgd_target double, collateral_lgd double").selectExpr("*", "0 AS current_dpd", "2 AS stage")
    seg = LG.lgd_segment(d)
    check(seg, "lgd_target lgd_segment cured", (0.2, "MTG_LTV_LOW", True), (0.4, "MTG_LTV_LOW", True), (0.85, "CARD_NEAR", True), (0.5, "AUTO_LTV_HIGH", True))
    spread = math.sqrt(0.02)
    lookup = LG.lgd_lookup(seg.where("product <> 'AUTO_LOAN'"))
    check(lookup, "lgd_segment n lgd_expected lgd_best lgd_downturn cure_rate", ("MTG_LTV_LOW", 2, 0.3, 0.3 - spread / 2, 0.3 + 1.5 * spread, 1.0),
          ("CARD_NEAR", 1, 0.85, 0.6, 0.95, 1.0))
    check(LG.final_lgd(LG.combine_lgd(seg, lookup)), "lgd_target lgd_12m lgd_lifetime lgd_downturn_final lgd_stage_adjusted lgd_grade",
          (0.2, 0.2, 0.23, 0.26, 0.33, "B"), (0.4, 0.3, 0.3, 0.3 + 1.5 * spread, 0.33, "C"), (0.85, 0.85, 0.85, 0.95, 0.935, "F"), (0.5, 0.5, 0.5, 0.65, 0.55, "D"))


def test_lgd_validation(spark):
    d = spark.createDataFrame([("HELOC", 0.3, 0.4), ("HELOC", 0.5, 0.4), ("HELOC", 0.0, 0.9)], "product string, lgd_target double, lgd_pit double")
    check(LG.validate_lgd(d), "n mean_actual mean_predicted min_error max_error mae rmse correlation", (2, 0.4, 0.4, -0.1, 0.1, 0.1, 0.1, None))


def test_exposure_by_year_and_capped_ecl(spark):
    d = spark.createDataFrame([("PERSONAL_LOAN", 600.0, 12, 480.0, 0.5), ("CREDIT_CARD", 600.0, 12, 390.0, 0.8), ("MORTGAGE", 600.0, 276, 100.0, None)],
                              "product string, original_amount double, mob int, ead double, pd_12m double").selectExpr("*", "0.4D AS lgd_12m")
    check(EC.ecl_12m(EC.project_exposure(d)), "product ead_by_year ecl_12m_capped", ("PERSONAL_LOAN", [360.0, 240.0, 120.0, 0.0, 0.0], 96.0),
          ("CREDIT_CARD", [390.0] * 5, 117.0), ("MORTGAGE", [24.0, 0.0, 0.0, 0.0, 0.0], None))


@pytest.mark.parametrize("survival,expected", [
    ("as_written", sum(5 * 0.9 ** (i - 1) / 1.05 ** i for i in range(1, 8))),
    ("once", sum(5 / 1.05 ** i for i in range(1, 6)) + 5 * 0.6 / 1.05 ** 6 + 5 * 0.6 * 0.9 / 1.05 ** 7)])
def test_lifetime_ecl(spark, survival, expected):
    d = spark.sql("""SELECT 'AUTO_LOAN' AS product, 0D AS rate, 7.5D AS remaining_term, 0.5D AS lgd_lifetime, array_repeat(0.1D, 5) AS marginal_pd,
                     array_repeat(100D, 5) AS ead_by_year, 0.125D AS ttc_pd, array_repeat(0.4D, 5) AS cumulative_pd, 100D AS ead, explode(array(0D, 1D)) AS pd_lifetime""")
    check(EC.ecl_lifetime(d, survival), "pd_lifetime ecl_lifetime_discounted", (0.0, expected), (1.0, 50.0))


def test_booked_ecl_has_a_floor(spark):
    d = spark.createDataFrame([(1.0, 100.0), (5.0, 100.0), (None, 100.0), (0.0, 0.0)], "ecl_weighted double, ead double").selectExpr("*", "'CREDIT_CARD' AS product", "1.1D AS overlay_factor")
    check(EC.apply_floor(d), "ecl_amount coverage_ratio", (2.0, 0.02), (5.5, 0.055), (None, None), (0.0, 0.0))


def test_stressed_loans_and_their_reports(spark):
    d = spark.createDataFrame([("PERSONAL_LOAN", "ON", 1, 0.1), ("MORTGAGE", "ON", 3, None)], "product string, province_code string, stage int, pd_12m double").selectExpr(
        "*", "0.2D AS pd_lifetime", "array_repeat(0D, 5) AS marginal_pd", "array_repeat(100D, 5) AS ead_by_year", "0.5D AS lgd_12m", "0.6D AS lgd_downturn_final", "100D AS ead", "5D AS ecl_amount")
    shocks = ST.shock_table(spark, spark.createDataFrame([("baseline", 1.0, 1.0), ("adverse", 1.3, 1.05)], "scenario string, pd_mult double, lgd_mult double"))
    stressed = ST.stress_loans(d, shocks).cache()
    pd_up, lgd_up = 1.3 * 1.15 * 1.15 * 1.04 * 1.31, 1.05 * 1.06 * 1.02
    loss = 100 * 0.1 * pd_up * 0.5 * lgd_up
    check(stressed.where("stage = 1"), "scenario stressed_pd_12m stressed_lgd stressed_ecl ecl_ratio", ("baseline", 0.1, 0.5, 5.0, 1.0),
          ("adverse", 0.1 * pd_up, 0.5 * lgd_up, loss, loss / 5))
    check(stressed.where("stage = 3 AND scenario = 'baseline'"), "stressed_pd_12m stressed_ecl ecl_impact", (None, 10.0, 5.0))
    base = ST.stress_summary(stressed.where("scenario = 'baseline'"))
    check(ST.capital_impact(base), "n_loans exposure ecl_booked ecl_stressed additional_provisions additional_provisions_pct capital_on_stressed_ecl capital_on_additional_ecl",
          (2, 200.0, 10.0, 15.0, 5.0, 2.5, 1.2, 0.4))
    check(ST.stage_mix(base), "exposure stage1_share stage2_share stage3_share", (200.0, 0.5, 0.0, 0.5))
    check(base, "product n_loans ecl_booked ecl_stressed mean_ecl_ratio stressed_coverage", ("PERSONAL_LOAN", 1, 5.0, 5.0, 1.0, 0.05), ("MORTGAGE", 1, 5.0, 10.0, 2.0, 0.1))
