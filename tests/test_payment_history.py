"""Default spells, ledger versions and the training panel on payments made up for the tests."""

import datetime as dt

import pytest

from provisio.operators import delinquency
from provisio.sources.tables import PAYMENT_SCHEMA

AS_OF = dt.date(2025, 6, 30)


def payments(spark, rows):
    """Rows of (id, loan, time, DPD, load time)."""
    at = lambda text: dt.datetime.fromisoformat(text)
    return spark.createDataFrame([(i, loan, at(t), 10.0, None, dpd, at(load).replace(tzinfo=dt.timezone.utc)) for i, loan, t, dpd, load in rows], PAYMENT_SCHEMA)


def spells(spark, *days):
    rows = [(i, "A", t, dpd, "2025-07-01") for i, (t, dpd) in enumerate(days)]
    got = delinquency.default_spells(payments(spark, rows + rows[:1]), AS_OF).orderBy("spell_no").collect()
    return [(r.spell_no, str(r.default_date), r.cured_on and str(r.cured_on), r.n_dpd_90, r.max_dpd) for r in got]


def in_default(days, date):
    """The definition, for one day."""
    past = [(t, dpd) for t, dpd in days if t.date() <= date]
    if not past:
        return False
    latest = max(t for t, _ in past)
    year_ago = date.replace(year=date.year - 1, day=28) if (date.month, date.day) == (2, 29) else date.replace(year=date.year - 1)
    return any((dpd or 0) >= 90 and (t == latest or t.date() >= year_ago) for t, dpd in past)


@pytest.mark.parametrize("days", [
    [("2023-02-28", 90), ("2023-03-31", 0)],
    [("2024-02-29T10:00", 120), ("2024-02-29T11:00", None), ("2024-03-31", 30)],
    [("2020-01-31", 95), ("2022-01-31", 0), ("2022-05-31", 100), ("2022-06-30", 91), ("2023-07-01", 150), ("2023-07-01", 0)],
    [("2021-03-05", 90), ("2022-03-06", 90), ("2023-03-08", 90), ("2023-04-08", None)],
    [("2021-03-05", 180)], [("2024-06-30", 90), ("2024-07-01", 5)], [("2024-06-29", 90), ("2024-07-01", 5)], [("2024-06-28", 90), ("2024-07-01", 5)], [("2024-01-31", 89)],
])
def test_spells_follow_the_definition_day_by_day(spark, days):
    exact = [(dt.datetime.fromisoformat(t), dpd) for t, dpd in days]
    day, runs = exact[0][0].date(), []
    while day <= AS_OF:
        if in_default(exact, day):
            if runs and runs[-1][1] == day:
                runs[-1][1] += dt.timedelta(days=1)
            else:
                runs.append([day, day + dt.timedelta(days=1)])
        day += dt.timedelta(days=1)
    expected = []
    for n, (start, end) in enumerate(runs, 1):
        bad = [dpd for t, dpd in exact if start <= t.date() < end and (dpd or 0) >= 90]
        expected.append((n, str(start), None if end > AS_OF else str(end), len(bad), max(bad)))
    assert spells(spark, *days) == expected


def test_panel_knows_only_what_was_loaded(spark):
    loans = spark.createDataFrame([(x, "AUTO_LOAN", 700) for x in "ABCDE"], "loan_id string, product string, credit_score int")
    rows = payments(spark, [
        (1, "A", "2024-05-31", 30, "2024-06-02"), (2, "A", "2024-06-30T20:00", 60, "2024-07-02"), (3, "A", "2025-06-30T23:00", 90, "2025-07-02"),
        (4, "B", "2024-06-30T20:00", None, "2024-06-30T23:00"), (5, "B", "2025-07-01", 90, "2025-07-02"), (6, "B", "2023-06-30", 60, "2023-07-02"),
        (7, "C", "2024-01-31", 90, "2024-02-02"), (8, "C", "2024-06-15", 0, "2024-06-16"), (9, "D", "2024-07-31", 0, "2024-08-01"),
        (10, "E", "2023-06-30", 95, "2023-07-01"), (11, "E", "2023-07-01", 0, "2023-07-02"), (12, "E", "2024-12-31", None, "2025-01-02")])
    got = delinquency.observation_panel(loans, rows, [dt.date(2024, 6, 30)]).orderBy("loan_id").collect()
    assert [(r.loan_id, r.n_payments, r.last_dpd, r.max_dpd_12m, r.default_12m) for r in got] == [
        ("A", 1, 30, 30, 1), ("B", 2, None, None, None), ("E", 2, 0, 0, 0)]
