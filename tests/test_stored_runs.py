"""Studies of stored runs on results, loans and closures made up for the tests."""

import datetime as dt

import pytest

from provisio.operators import delinquency, stored_runs
from provisio.plans.feature_store import loan_snapshots, publish
from provisio.plans.monitoring_run import with_earlier_runs
from provisio.plans.stored_results import latest_runs
from provisio.sources import monitoring_store
from provisio.sources.tables import PAYMENT_SCHEMA

RESULT = "loan_id string, calculation_date date, product_type string, stage int, exposure_amount double, pd_12m double, lgd double, calculated_at timestamp"
NAN = float("nan")


def day(text):
    return dt.date.fromisoformat(text)


def runs(spark, rows, monthly=True):
    """Rows of (loan, date, stage, PD[, exposure]), all of one product."""
    full = [(r[0], day(r[1]), "HELOC", r[2], (r[4:] or (100.0,))[0], r[3], 0.4, dt.datetime(2026, 1, 1)) for r in rows]
    return latest_runs(spark.createDataFrame(full + full[:1], RESULT), monthly)


def pays(spark, rows):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, loan, dt.datetime.fromisoformat(t), 10.0, None, dpd, at) for i, (loan, t, dpd) in enumerate(rows)], PAYMENT_SCHEMA)


def test_real_pds_and_payments_decide_the_stage(spark):
    results = runs(spark, [
        ("A", "2024-01-31", 1, None), ("A", "2024-02-29", 3, 0.01), ("A", "2024-03-31", 1, 0.02), ("A", "2024-04-30", 1, 0.0201), ("A", "2024-05-31", 1, NAN),
        ("B", "2024-02-29", 1, 0.5), ("B", "2024-03-31", 1, 0.1), ("C", "2024-03-31", 2, 0.1), ("D", "2025-03-31", 1, 0.1), ("D", "2025-04-30", 1, 0.1)], monthly=False)
    days = delinquency.days_by_loan(delinquency.payment_days(pays(spark, [
        ("B", "2024-02-29T23:00", 30), ("B", "2024-03-31", 95), ("C", "2024-03-30", 60), ("C", "2024-03-31", None), ("D", "2024-03-31", 90), ("D", "2024-05-01", 0)])))
    got = {(r.loan_id, str(r.calculation_date)[2:7]): (r.pd_origination, r.pd_current, r.sicr, r.stage) for r in stored_runs.stage_by_real_pd(results, days).collect()}
    assert got == {
        ("A", "24-01"): (None, None, False, 1), ("A", "24-02"): (0.01, 0.01, False, 1), ("A", "24-03"): (0.01, 0.02, False, 1),
        ("A", "24-04"): (0.01, 0.0201, True, 2), ("A", "24-05"): (0.01, None, False, 1), ("B", "24-02"): (0.5, 0.5, False, 2),
        ("B", "24-03"): (0.5, 0.1, False, 3), ("C", "24-03"): (0.1, 0.1, False, 1), ("D", "25-03"): (0.1, 0.1, False, 3), ("D", "25-04"): (0.1, 0.1, False, 1)}


CLOSURE = "closure_id long, loan_id string, closed_on date, reason string, closing_balance double, recovered_amount double, recorded_at timestamp"


def closures(spark, rows):
    return spark.createDataFrame([(i, loan, day(on), "SOLD", 1.0, got, dt.datetime.fromisoformat(rec)) for i, loan, on, got, rec in rows], CLOSURE)


def test_observed_losses(spark):
    results = runs(spark, [("A", "2024-01-31", 1, 0.1), ("A", "2024-02-29", 3, 0.1, 200.0), ("A", "2024-03-31", 3, 0.1, 50.0), ("B", "2024-02-29", 3, 0.1, 0.0),
                           ("C", "2024-02-29", 3, 0.1), ("D", "2024-02-29", 3, 0.1), ("E", "2024-02-29", 2, 0.1), ("F", "2024-02-29", 3, 0.1)])
    closed = closures(spark, [(1, "A", "2024-05-01", 10.0, "2024-05-02"), (2, "A", "2024-04-30", 150.0, "2024-05-03"), (3, "B", "2024-03-01", 5.0, "2024-05-02"),
                              (4, "C", "2024-02-29", 130.0, "2024-05-02"), (5, "D", "2024-02-28", 1.0, "2024-05-02"), (6, "E", "2024-03-31", 1.0, "2024-05-02"),
                              (7, "F", "2024-03-31", NAN, "2024-05-02")])
    got = stored_runs.observed_losses(results, closed).orderBy("loan_id").collect()
    assert [(r.loan_id, r.exposure_at_default, r.days_to_close, r.observed_lgd) for r in got] == [
        ("A", 200.0, 61, 0.25), ("B", 0.0, 1, None), ("C", 100.0, 0, 0.0), ("F", 100.0, 31, None)]


def test_reconciliation_accounts_for_every_loan(spark):
    loans = spark.createDataFrame([("A", dt.datetime(2024, 1, 31, 23)), ("B", dt.datetime(2024, 2, 1)), ("C", dt.datetime(2020, 1, 1)), ("D", dt.datetime(2020, 1, 1))],
                                  "loan_id string, origination_date timestamp_ntz")
    results = runs(spark, [("B", "2024-01-31", 1, 0.1), ("C", "2024-01-31", 1, 0.1), ("X", "2024-01-31", 1, 0.1, 7.0), ("A", "2024-02-29", 1, 0.1), ("B", "2024-02-29", 1, 0.1)])
    closed = closures(spark, [(1, "C", "2024-01-31", 1.0, "2024-02-02"), (2, "X", "2024-01-30", 1.0, "2024-02-02"), (3, "D", "2024-02-01", 1.0, "2024-02-02")])
    got = {(str(r.calculation_date)[5:7], r.loan_id, r.finding, r.exposure_amount) for r in stored_runs.reconcile(results, loans, closed).collect()}
    assert got == {("01", "A", "MISSING", None), ("01", "D", "MISSING", None), ("01", "B", "EARLY", 100.0), ("01", "C", "CLOSED", 100.0),
                   ("01", "X", "UNKNOWN", 7.0), ("01", "X", "CLOSED", 7.0)}


def test_migrations_compound_to_a_term_structure(spark):
    rows = [(f"L{i}", "2024-01-31", 1, 0.1) for i in range(100)] + [(f"L{i}", "2024-02-29", 3 if i == 7 else 1, 0.1) for i in range(100)]
    got = {(r.stage, r.horizon_months): (r.n_pairs, r.cumulative_pd) for r in stored_runs.migration_term_structure(runs(spark, rows)).collect()}
    assert {k[0] for k in got} == {1} and got[1, 12] == (100, pytest.approx(1 - 0.99 ** 12)) and got[1, 60][1] == pytest.approx(1 - 0.99 ** 60)
    rows = [("A", "2024-01-31", 1, .1), ("A", "2024-02-29", 2, .1), ("B", "2024-01-31", 1, .1), ("C", "2024-01-31", 2, .1), ("C", "2024-02-29", 3, .1),
            ("D", "2024-01-31", 2, .1), ("D", "2024-02-29", None, .1), ("E", "2024-02-29", 1, .1), ("E", "2024-04-30", 3, .1)]
    found = runs(spark, rows)
    got = {(r.stage, r.horizon_months): (r.n_pairs, r.cumulative_pd) for r in stored_runs.migration_term_structure(found, [1, 2]).collect()}
    assert got == {(1, 1): (2, 0.0), (1, 2): (2, 0.5), (2, 1): (1, 1.0), (2, 2): (1, 1.0)}
    assert [tuple(r) for r in stored_runs.monthly_defaults(found).collect()] == [(day("2024-02-01"), 2, 1)]


def test_pd_performance_looks_twelve_months_ahead(spark):
    rows = [(x, "2023-01-31", s, p) for x, s, p in (("A", 1, .4), ("B", 2, .1), ("C", 1, .2), ("D", 3, .9), ("E", 1, NAN), ("F", 1, .1))]
    rows += [("A", "2024-01-31", 3, .1), ("B", "2024-02-29", 3, .1), ("F", "2023-02-28", 3, .1), ("F", "2023-03-31", 1, .1)]
    got = stored_runs.pd_performance(runs(spark, rows), "M").orderBy("monitoring_month").collect()
    # January: A and F default, B a month too late.  Of the pairs A beats B and C, F ties with B and loses to C.
    assert [(str(r.monitoring_month), r.predicted_dr, r.actual_dr, r.gini_value) for r in got] == [("2023-01-31", pytest.approx(.2), .5, pytest.approx(.25))]


def test_monitoring_history_grows_and_reruns_replace_their_own(spark, tmp_path):
    def record(month, gini, name="M"):
        return spark.createDataFrame([(name, day(month), gini, gini, 0.1, 0.1, 0.1, dt.datetime(2025, 1, 1))], monitoring_store.SCHEMA)

    delivered, store = record("2025-01-31", 0.1).unionByName(record("2025-01-31", 0.9, "N")), str(tmp_path)
    with_earlier_runs(delivered, record("2025-02-28", 0.2), store)
    with_earlier_runs(delivered, record("2025-02-28", 0.3), store)
    got = with_earlier_runs(delivered, record("2025-03-31", 0.4), store).orderBy("model_name", "monitoring_month").collect()
    assert [(r.model_name, r.gini_value, r.is_current) for r in got] == [("M", 0.1, False), ("M", 0.3, False), ("M", 0.4, True), ("N", 0.9, False)]


def test_feature_store_keeps_first_write_times(spark, tmp_path):
    loans = spark.createDataFrame([("A", dt.datetime(2024, 5, 15, 9), 100.0, 720), ("B", dt.datetime(2024, 6, 30, 23), 50.0, None), ("C", dt.datetime(2024, 1, 1), 15.0, 600)],
                                  "loan_id string, origination_date timestamp_ntz, original_amount double, credit_score int")
    rates = spark.createDataFrame([(day("2024-05-31"), 6.0), (day("2024-06-30"), 6.5)], "month_end date, value_raw double")
    paid = pays(spark, [("A", "2024-06-30T22:00", 30), ("A", "2024-07-01", 95), ("C", "2024-02-01", 95), ("C", "2024-05-31", None), ("C", "2024-06-15", 0)])
    snapshot = lambda *dates: loan_snapshots(loans, paid, rates, [day(d) for d in dates])
    first = {(str(r.feature_date)[5:7], r.loan_id): r for r in publish(snapshot("2024-05-31", "2024-06-30"), str(tmp_path)).collect()}
    show = {k: (r.stage, r.risk_segment, r.current_dpd, r.max_dpd_12m, r.current_balance, r.months_on_book, r.unemployment_orig, r.unemployment_now) for k, r in first.items()}
    assert show == {
        ("05", "A"): (1, "LOW", 0, 0, None, None, 6.0, 6.0), ("05", "C"): (3, "HIGH", 0, 95, 0.0, 4, None, 6.0), ("06", "A"): (2, "MEDIUM", 30, 30, 90.0, 1, 6.0, 6.5),
        ("06", "B"): (1, "MEDIUM", 0, 0, None, None, 6.5, 6.5), ("06", "C"): (3, "HIGH", 0, 95, 0.0, 5, None, 6.5)}
    again = {(str(r.feature_date)[5:7], r.loan_id): r for r in publish(snapshot("2024-06-30"), str(tmp_path)).collect()}
    assert again.keys() == first.keys()
    for key, row in again.items():
        assert row.first_written_at == first[key].first_written_at
        assert (row.last_written_at > first[key].last_written_at) == (key[0] == "06")
    log = spark.read.parquet(f"{tmp_path}/feature_log").where("metric_value > 0")
    assert {(str(r.feature_date)[5:7], r.metric_name, r.metric_value) for r in log.collect()} >= {("05", "stage_3", 1), ("06", "stage_2", 1), ("06", "segment_medium", 2)}
