"""Hand-worked cases and properties of the operators, on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from provisio.functions.codes import clean_product, clean_province
from provisio.operators import ecl as EC
from provisio.operators import lgd_model as LG
from provisio.operators import logit
from provisio.operators import monitoring as MO
from provisio.operators import pd_model as PD
from provisio.operators import reports as RP
from provisio.operators import stress as ST
from provisio.operators import timeseries as TS
from provisio.operators.ranking import exact_quantiles, midrank_groups


def test_product_and_province_codes(spark):
    rows = [("Mort",), (" mtg ",), ("Line of Credit",), ("CREDIT_CARD",), ("cc",), ("",), ("Car",),
            ("Legacy personal loan product",), ("PL",), ("AUTO_LOAN",)]
    df = spark.createDataFrame(rows, "p string").select(clean_product("p").alias("c"))
    assert [r.c for r in df.collect()] == ["MORTGAGE", "MORTGAGE", "HELOC", "CREDIT_CARD", "CREDIT_CARD", "OTHER",
                                          "AUTO_LOAN", "OTHER", "PERSONAL_LOAN", "AUTO_LOAN"]
    prov = spark.createDataFrame([("on",), ("QC  ",), ("  BC",), ("Québec",), ("XX",), (None,)], "p string")
    got = [r.c for r in prov.select(clean_province("p").alias("c")).collect()]
    assert got == ["ON", "QC", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_rank_groups_share_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 1, 2, 3, None])], "id int, v int")
    g = midrank_groups(df, "v", 2, out="g").orderBy("id")
    assert [r.g for r in g.collect()] == [0, 0, 0, 1, 1, None]


def test_quartiles_average_at_integer_positions(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)], "k string, v double")
    q = exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()[0]
    assert (q.q1, q.q2, q.q3) == (1.5, 2.5, 3.5)


def test_auc_and_ks_worked_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "pd double, y int")
    roc = MO.roc_points(df).collect()
    assert abs(roc[0].auc - 0.875) < 1e-12 and abs(roc[0].gini - 0.75) < 1e-12
    assert abs(MO.ks_test(df).collect()[0].ks - 0.5) < 1e-12


def test_master_scale_monotone_and_bounds(spark):
    pds = [0.0, 0.001, 0.0011, 0.05, 0.9, 0.9000001, 1.0]
    df = spark.createDataFrame([(p,) for p in pds], "pd double").select(PD.master_scale(F.col("pd")).alias("r"))
    r = [x.r for x in df.collect()]
    assert r[0] == 1 and r[1] == 1 and r[2] == 2 and r[4] == 19 and r[5] == 20
    assert r == sorted(r)


def test_term_structure_example(spark):
    df = PD.term_structure(spark.createDataFrame([(0.05,)], "pd double")).collect()[0]
    assert abs(df.ttc_pd - 0.05) < 1e-12
    assert abs(df.marginal_pd[0] - 0.05) < 1e-12 and abs(df.marginal_pd[1] - 0.045125) < 1e-12
    assert all(a <= b for a, b in zip(df.cumulative_pd, df.cumulative_pd[1:]))


def test_exposure_examples(spark):
    rows = [("MORTGAGE", 100000.0, 0.05, 0, 1), ("CREDIT_CARD", 10000.0, 0.2, 10, 1),
            ("CREDIT_CARD", 10000.0, 0.2, 10, 2), ("CREDIT_CARD", 10000.0, 0.2, 10, 3),
            ("AUTO_LOAN", 8400.0, 0.05, 84, 1), ("OTHER", 1000.0, 0.05, 3, 1)]
    df = spark.createDataFrame(rows, "product string, original_amount double, rate double, mob int, stage int")
    got = [r.ead for r in EC.exposure(df).collect()]
    assert abs(got[0] - 100000.0) < 1e-6
    assert [round(x, 6) for x in got[1:4]] == [6500.0, 8750.0, 10000.0]
    assert got[4] == 0.0 and got[5] == 500.0


def test_collateral_lgd_example(spark):
    df = spark.createDataFrame([("MORTGAGE", 95000.0, 0.95, 1.0, "AB", 3), ("MORTGAGE", 1000.0, 0.0, 1.0, "ON", 1)],
                               "product string, original_amount double, ltv double, yob double, "
                               "province_code string, stage int")
    r = LG.collateral_lgd(df).collect()
    assert abs(r[0].collateral_lgd - 0.1925) < 1e-9
    assert r[1].collateral_lgd is None


def test_overlay_example(spark):
    df = spark.createDataFrame([("CREDIT_CARD", "ON", 2, 3, 75)],
                               "product string, province_code string, stage int, mob int, current_dpd int")
    r = EC.overlays(df).collect()[0]
    assert abs(r.overlay_factor - 1.05 * 1.15 * 1.2) < 1e-12
    assert r.overlay_reasons == "PandemicRisk, NewOrigination, HighRisk"


def test_logit_recovers_planted_coefficients(spark):
    n = 40000
    df = spark.range(n).select(
        (F.rand(1) * 4 - 2).alias("x1"), (F.randn(2)).alias("x2"), F.rand(3).alias("u"))
    eta = -1.0 + 0.8 * F.col("x1") - 0.5 * F.col("x2")
    df = df.withColumn("y", (F.col("u") < 1 / (1 + F.exp(-eta))).cast("int")).withColumn("c", F.lit(2.0))
    fit = logit.fit_logistic(df, ["x1", "x2", "c"], "y")
    assert fit.converged and fit.estimates["c"] is None
    assert abs(fit.estimates["intercept"] + 1.0) < 0.1
    assert abs(fit.estimates["x1"] - 0.8) < 0.08 and abs(fit.estimates["x2"] + 0.5) < 0.08
    pdf = df.select("x1", "x2", "y").toPandas()
    x = np.column_stack([np.ones(n), pdf.x1, pdf.x2])
    b = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (pdf.y - p))
    assert np.allclose([fit.estimates["intercept"], fit.estimates["x1"], fit.estimates["x2"]], b, atol=1e-6)


def test_spline_passes_through_knots_and_reproduces_cubics():
    x = np.array([0.0, 365.0, 731.0, 1096.0, 1461.0])
    y = 2 + 0.01 * x - 1e-5 * x ** 2 + 3e-9 * x ** 3
    c = TS.not_a_knot_spline(x, y)
    t = 500.0
    i = 1
    v = c[i, 0] + c[i, 1] * (t - x[i]) + c[i, 2] * (t - x[i]) ** 2 + c[i, 3] * (t - x[i]) ** 3
    assert abs(v - (2 + 0.01 * t - 1e-5 * t ** 2 + 3e-9 * t ** 3)) < 1e-9
    assert np.allclose(c[:, 0], y[:-1])


def test_linear_and_forward_fill_upsampling(spark):
    rows = [("GDP", "CA", "A", dt.date(2020, 1, 1), 100.0), ("GDP", "CA", "A", dt.date(2021, 1, 1), 200.0)]
    cur = spark.createDataFrame(rows, "series_code string, geo string, frequency string, obs_date date, value double")
    lin = {r.month_end: r.value for r in TS.linear_upsample(cur).collect()}
    assert len(lin) == 24
    assert abs(lin[dt.date(2020, 1, 31)] - (100 + 100 * 30 / 366)) < 1e-9
    assert lin[dt.date(2021, 12, 31)] == 200.0
    ff = {r.month_end: r.value for r in TS.annual_forward_fill(cur).collect()}
    assert len(ff) == 24 and ff[dt.date(2020, 12, 31)] == 100.0 and ff[dt.date(2021, 1, 31)] == 200.0


def test_rollforward_reconciles(spark):
    cur = spark.createDataFrame([("a", "P", 1, 10.0, 100.0), ("b", "P", 2, 30.0, 100.0), ("c", "P", 1, 5.0, 50.0)],
                                "loan_id string, product string, stage int, ecl_amount double, ead double")
    prior = spark.createDataFrame([("a", "P", 1, 8.0, 100.0), ("b", "P", 1, 4.0, 100.0), ("d", "P", 3, 40.0, 60.0)],
                                  "loan_id string, product string, stage int, ecl_amount double, ead double")
    rf = {r.stage: r for r in RP.allowance_rollforward(cur, prior).collect()}
    for r in rf.values():
        moves = r.originations + r.derecognitions + r.transfers_in + r.transfers_out + r.remeasurement
        assert abs(r.opening + moves - r.closing) < 1e-9
    assert rf["TOTAL"].opening == 52.0 and rf["TOTAL"].closing == 45.0
    mv = EC.ecl_movement(cur, prior).agg(*[F.sum(c).alias(c) for c in (
        "opening_ecl", "new_loans", "paid_off", "deterioration", "improvement", "same_stage_change",
        "closing_ecl")]).collect()[0]
    assert abs(mv.opening_ecl + mv.new_loans + mv.paid_off + mv.deterioration + mv.improvement
               + mv.same_stage_change - mv.closing_ecl) < 1e-9


def test_reverse_stress_and_sensitivity(spark):
    df = spark.createDataFrame([("a", "P", 1, 100.0, 0.1, 0.5, 5.0, 1.0), ("b", "P", 1, 100.0, 0.1, 0.5, 100.0, 1.0)],
                               "loan_id string, product string, stage int, ead double, pd_12m double, "
                               "lgd_12m double, ecl_amount double, x double")
    r = {x.loan_id: x.breaking_step for x in ST.reverse_stress(df).collect()}
    # 5 (1 + .1 s)(1 + .05 s) >= 10 first holds at s = 4.9 on the 0.1 grid.
    s = next(k / 10 for k in range(101) if 5 * (1 + 0.01 * k) * (1 + 0.005 * k) >= 10 - 1e-12)
    assert r["a"] == s and r["b"] is None
    grid = ST.sensitivity_grid(df).collect()
    assert len(grid) == 40
    u0 = [g for g in grid if g.factor == "unemployment" and g.step == 1][0]
    assert abs(u0.ecl_12m - 10.0 * (1 - 0.15)) < 1e-9


def test_weighted_ecl_uses_lifetime_outside_stage_one(spark):
    df = spark.createDataFrame([("a", 1, 100.0, 0.1, 0.2, 0.5, 0.5), ("b", 2, 100.0, 0.1, 0.2, 0.5, 0.5)],
                               "loan_id string, stage int, ead double, pd_12m double, pd_lifetime double, "
                               "lgd_12m double, lgd_lifetime double")
    sc = spark.createDataFrame([("baseline", 0.6, 1.0, 1.0), ("adverse", 0.4, 2.0, 1.0)],
                               "scenario string, weight double, combined double, f_scenario double")
    arr = EC.scenario_array(sc.select("scenario", "weight"), sc.select("scenario", "combined"),
                            sc.select("scenario", "f_scenario"))
    got = {r.loan_id: r for r in EC.weighted_ecl(df, arr).collect()}
    assert abs(got["a"].ecl_weighted - (0.6 * 5 + 0.4 * 10)) < 1e-9
    assert abs(got["b"].ecl_weighted - (0.6 * 10 + 0.4 * 20)) < 1e-9


@pytest.mark.parametrize("stat", ["pooled", "satterthwaite"])
def test_t_test_against_numpy(spark, stat):
    a = [0.1, 0.3, 0.2, 0.5, 0.4]
    b = [0.05, 0.02, 0.1, 0.07]
    df = spark.createDataFrame([(v, 1) for v in a] + [(v, 0) for v in b], "pd double, y int")
    r = {x.method: x for x in MO.t_test(df).collect()}[stat]
    m1, m0, v1, v0 = np.mean(a), np.mean(b), np.var(a, ddof=1), np.var(b, ddof=1)
    if stat == "pooled":
        sp = ((len(a) - 1) * v1 + (len(b) - 1) * v0) / (len(a) + len(b) - 2)
        t = (m1 - m0) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    else:
        t = (m1 - m0) / math.sqrt(v1 / len(a) + v0 / len(b))
    assert abs(r.t - t) < 1e-9


def test_payments_of_several_dates_are_aggregated_in_one_pass(spark, sf0001):
    from provisio.operators import features as FE

    payments = spark.read.parquet(f"{sf0001}/payment_history.parquet")
    dates = [dt.date(2024, 2, 29), dt.date(2025, 5, 31), dt.date(2025, 6, 30)]
    together = FE.payment_aggregates(payments, dates)
    rounded = lambda row: tuple(round(v, 6) if isinstance(v, float) else v for v in row)
    for date in dates:
        alone = FE.payment_aggregate(payments, date)
        part = together.where(F.col("as_of") == F.lit(date)).select(alone.columns)
        assert sorted(map(rounded, part.collect()), key=str) == sorted(map(rounded, alone.collect()), key=str)


def test_payments_merge_by_loan_without_sorting_their_copies(spark, sf0001):
    from provisio.operators import delinquency
    from provisio.operators import features as FE

    payments = spark.read.parquet(f"{sf0001}/payment_history.parquet")
    loans = spark.read.parquet(f"{sf0001}/loan_book.parquet").select("loan_id", "credit_score")
    dates = [dt.date(2024, 2, 29), dt.date(2024, 6, 30)]
    for found in (FE.payment_aggregate(payments, dates[0]), FE.payment_aggregates(payments, dates),
                  delinquency.observation_panel(loans, payments, dates)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortAggregate") == plan.count("SortAggregate(key=[payment_id") > 0
        assert "REBALANCE_PARTITIONS_BY_COL" in plan


def test_latest_value_takes_the_highest_at_the_latest_microsecond(spark):
    from provisio.functions.exprs import latest_value

    at = lambda second, micro: dt.datetime(2025, 3, 9, 2, 30, second, micro)
    rows = [("a", at(1, 1), 9), ("a", at(1, 2), -5), ("a", at(1, 2), None), ("a", at(1, 2), -7), ("b", at(1, 0), 2 ** 31 - 1), ("b", at(1, 1), None),
            ("c", dt.datetime(1960, 1, 1, 0, 0, 1), 3), ("c", dt.datetime(1960, 1, 1), 2 ** 31 - 1), ("d", None, 4)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    assert dict(map(tuple, df.groupBy("k").agg(latest_value(F.col("t"), F.col("v"))).collect())) == {"a": -5, "b": None, "c": 3, "d": None}


def test_loans_meet_their_payment_statistics_in_one_join(spark, sf0001):
    from provisio.operators import features as FE

    loans, payments = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("loan_book", "payment_history"))
    statistics = FE.payment_aggregate(payments, dt.date(2025, 6, 30))
    for found in (FE.ledger_snapshot(loans, statistics, dt.date(2025, 6, 30)), FE.model_dataset(loans, statistics)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
