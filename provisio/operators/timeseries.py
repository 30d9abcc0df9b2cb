"""Macroeconomic time series: monthly resampling, annual upsampling (forward fill, linear, cubic
spline), percentage changes, spreads, the aligned national panel with forward fill, validation
rules, risk indicators and stress scenarios.

Every operator works on long tables keyed by ``(series_code, geo, date)`` and
partitions its windows by series and geography, so any number of series runs
in parallel.  Macro tables stay small (hundreds of rows per series), so the
panel that loan tables join to is broadcast; loan tables never are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provisio.functions.exprs import date_lit, safe_div

KEYS = ("series_code", "geo")


def month_calendar(start: dt.date, end: dt.date) -> Column:
    """Array of month ends from the month of ``start`` to the month of ``end``."""
    return F.transform(F.sequence(F.trunc(date_lit(start), "month"), F.trunc(date_lit(end), "month"),
                                  F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d))


def month_ends_between(start: Column, end: Column) -> Column:
    """Array of month ends of every month from ``start``'s month to ``end``'s month (empty if end < start)."""
    s, e = F.trunc(start, "month"), F.trunc(end, "month")
    return F.when(e < s, F.array().cast("array<date>")).otherwise(
        F.transform(F.sequence(s, e, F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d)))


def resample_monthly(cur: DataFrame, frequencies: Sequence[str] = ("D", "W")) -> DataFrame:
    """Monthly mean per series and geography, labelled at the month end; months without values absent."""
    d = cur.where(F.col("frequency").isin(*frequencies))
    return d.groupBy(*KEYS, F.last_day("obs_date").alias("month_end")).agg(
        F.avg("value").alias("value"), F.count("value").alias("n_obs"))


def _knots(cur: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEYS).orderBy("obs_date")
    return cur.where(F.col("frequency") == "A").select(
        *KEYS, "obs_date", "value",
        F.lead("obs_date").over(w).alias("next_date"), F.lead("value").over(w).alias("next_value"))


def annual_forward_fill(cur: DataFrame) -> DataFrame:
    """Each annual knot covers every month end from its own month up to the month before the next
    knot; the last knot covers the twelve month ends of its year."""
    k = _knots(cur)
    stop = F.when(F.col("next_date").isNotNull(), F.add_months(F.trunc("next_date", "month"), -1)).otherwise(
        F.make_date(F.year("obs_date"), F.lit(12), F.lit(31)))
    return k.select(*KEYS, F.explode(month_ends_between(F.col("obs_date"), stop)).alias("month_end"),
                    F.col("value"))


def linear_upsample(cur: DataFrame) -> DataFrame:
    """Linear interpolation in elapsed days between annual knots, flat after the last knot, from the
    first knot's month end to 31 December of the last knot's year."""
    k = _knots(cur)
    stop = F.when(F.col("next_date").isNotNull(), F.date_sub("next_date", 1)).otherwise(
        F.make_date(F.year("obs_date"), F.lit(12), F.lit(31)))
    m = k.select(*KEYS, "obs_date", "value", "next_date", "next_value",
                 F.explode(month_ends_between(F.col("obs_date"), stop)).alias("month_end"))
    m = m.where(F.col("month_end") <= stop)
    frac = F.datediff("month_end", "obs_date") / F.datediff("next_date", "obs_date")
    val = F.when(F.col("next_date").isNull(), F.col("value")).otherwise(
        F.col("value") + (F.col("next_value") - F.col("value")) * frac)
    return m.select(*KEYS, "month_end", val.alias("value"))


def not_a_knot_spline(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients (n-1, 4) of the cubic spline through (x, y) with not-a-knot end conditions.

    Piece i is ``a + b t + c t^2 + d t^3`` with ``t = x - x_i``.  Needs at least 4 knots.
    """
    n = len(x)
    h = np.diff(x)
    m = n - 1
    size = 4 * m
    a = np.zeros((size, size))
    r = np.zeros(size)
    row = 0
    for i in range(m):
        a[row, 4 * i] = 1.0
        r[row] = y[i]
        row += 1
        a[row, 4 * i:4 * i + 4] = [1.0, h[i], h[i] ** 2, h[i] ** 3]
        r[row] = y[i + 1]
        row += 1
    for i in range(m - 1):
        a[row, 4 * i:4 * i + 4] = [0.0, 1.0, 2 * h[i], 3 * h[i] ** 2]
        a[row, 4 * (i + 1) + 1] = -1.0
        row += 1
        a[row, 4 * i:4 * i + 4] = [0.0, 0.0, 2.0, 6 * h[i]]
        a[row, 4 * (i + 1) + 2] = -2.0
        row += 1
    a[row, 3] = 1.0
    a[row, 7] = -1.0
    row += 1
    a[row, 4 * (m - 2) + 3] = 1.0
    a[row, 4 * (m - 1) + 3] = -1.0
    return np.linalg.solve(a, r).reshape(m, 4)


def _spline_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("obs_date")
    cols = ["series_code", "geo", "month_end", "value"]
    if len(pdf) < 4:
        return pd.DataFrame(columns=cols)
    d0 = pd.Timestamp(pdf["obs_date"].iloc[0])
    x = np.array([(pd.Timestamp(d) - d0).days for d in pdf["obs_date"]], dtype=float)
    y = pdf["value"].to_numpy(dtype=float)
    coef = not_a_knot_spline(x, y)
    first = d0.to_period("M")
    last = pd.Period(f"{pd.Timestamp(pdf['obs_date'].iloc[-1]).year}-12", "M")
    ends = pd.period_range(first, last, freq="M").to_timestamp(how="end").normalize()
    t = np.array([(e - d0).days for e in ends], dtype=float)
    idx = np.clip(np.searchsorted(x, t, side="right") - 1, 0, len(x) - 2)
    dx = t - x[idx]
    c = coef[idx]
    v = c[:, 0] + c[:, 1] * dx + c[:, 2] * dx ** 2 + c[:, 3] * dx ** 3
    return pd.DataFrame({"series_code": pdf["series_code"].iloc[0], "geo": pdf["geo"].iloc[0],
                         "month_end": [e.date() for e in ends], "value": v})


def cubic_upsample(cur: DataFrame) -> DataFrame:
    """Not-a-knot cubic spline of annual knots to month ends, per series and geography.

    A series is one small group (its annual knots), fitted by NumPy in
    ``applyInPandas``; series are spread over tasks by the grouping shuffle.
    """
    k = cur.where(F.col("frequency") == "A").select(*KEYS, "obs_date", "value")
    return k.groupBy(*KEYS).applyInPandas(
        _spline_group, "series_code string, geo string, month_end date, value double")


def pct_change(cur: DataFrame, frequency: str = "M") -> DataFrame:
    """Month-on-month and year-on-year percent change on a gap-free monthly calendar per series."""
    mon = cur.where(F.col("frequency") == frequency).groupBy(
        *KEYS, F.trunc("obs_date", "month").alias("month")).agg(F.avg("value").alias("value"))
    span = mon.groupBy(*KEYS).agg(F.min("month").alias("a"), F.max("month").alias("b"))
    cal = span.select(*KEYS, F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = cal.join(mon, [*KEYS, "month"], "left")
    w = Window.partitionBy(*KEYS).orderBy("month")
    v = F.col("value")

    def pct(k):
        prev = F.lag("value", k).over(w)
        return F.when(prev != 0, (v / prev - 1) * 100)

    return full.select(*KEYS, "month", "value", pct(1).alias("pct_mom"), pct(12).alias("pct_yoy"))


def monthly_values(cur: DataFrame) -> DataFrame:
    """One value per series, geography and month end: the mean of the month's values."""
    return cur.groupBy(*KEYS, F.last_day("obs_date").alias("month_end")).agg(F.avg("value").alias("value"))


SPREAD_SERIES = {"POLICY_RATE": "policy_rate", "PRIME_RATE": "prime_rate", "MORTGAGE_5Y": "mortgage_5y_rate",
                 "WTI": "wti_price", "WCS": "wcs_price"}


def spreads(cur: DataFrame, geo: str = "CA") -> DataFrame:
    """Prime minus policy, mortgage minus prime and WCS minus WTI per month end."""
    mv = monthly_values(cur.where((F.col("geo") == geo) & F.col("series_code").isin(*SPREAD_SERIES)))
    p = mv.groupBy("month_end").pivot("series_code", list(SPREAD_SERIES)).agg(F.first("value"))
    p = p.select("month_end", *[F.col(k).alias(v) for k, v in SPREAD_SERIES.items()])
    return p.withColumns({
        "prime_policy_spread": F.col("prime_rate") - F.col("policy_rate"),
        "mortgage_prime_spread": F.col("mortgage_5y_rate") - F.col("prime_rate"),
        "wcs_wti_spread": F.col("wcs_price") - F.col("wti_price"),
    })


def month_values(cur: DataFrame, geo: str = "CA") -> DataFrame:
    """``value_raw`` per series of ``geo`` and month end: the mean of the month's values, annual series at January."""
    month = F.when(F.col("frequency") == "A", F.make_date(F.year("obs_date"), F.lit(1), F.lit(1))).otherwise(F.col("obs_date"))
    return cur.where(F.col("geo") == geo).groupBy("series_code", F.last_day(month).alias("month_end")).agg(F.avg("value").alias("value_raw"))


def panel_forward_fill(cur: DataFrame, start: dt.date, end: dt.date, geo: str = "CA") -> DataFrame:
    """Every series of ``geo`` on every month end of [start, end], its value carried forward inside the range; leading
    gaps stay NULL."""
    series = cur.where(F.col("geo") == geo).select("series_code").distinct()
    cal = series.crossJoin(F.broadcast(
        cur.sparkSession.range(1).select(F.explode(month_calendar(start, end)).alias("month_end"))))
    full = cal.join(month_values(cur, geo), ["series_code", "month_end"], "left")
    w = Window.partitionBy("series_code").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("series_code", "month_end", "value_raw",
                       F.last("value_raw", ignorenulls=True).over(w).alias("value"))


# --------------------------------------------------------------------------- checks

CHECKED_SERIES = ("POLICY_RATE", "PRIME_RATE", "MORTGAGE_5Y", "UNEMPLOYMENT_RATE", "CPI", "HPI", "WTI")


def macro_checks(cur: DataFrame, start: dt.date, end: dt.date, geo: str = "CA") -> DataFrame:
    """Validation rules on the national monthly values between ``start`` and ``end`` (months).

    no_gaps: months where a checked series has no value.  missing_under_5pct:
    series missing in more than 5% of months.  rate_order: months (all three
    present) where not mortgage > prime > policy.  unemployment_3_15,
    inflation_m2_10 (CPI year-on-year %), oil_20_150 (WTI): months with a value
    outside the closed range.
    """
    mv = monthly_values(cur.where(F.col("geo") == geo))
    cpi_yoy = pct_change(cur.where((F.col("geo") == geo) & (F.col("series_code") == "CPI"))).select(
        F.last_day("month").alias("month_end"), F.col("pct_yoy").alias("INFLATION_YOY"))
    wide = mv.groupBy("month_end").pivot("series_code", list(CHECKED_SERIES)).agg(F.first("value"))
    spark = cur.sparkSession
    cal = spark.range(1).select(F.explode(month_calendar(start, end)).alias("month_end"))
    p = cal.join(wide, "month_end", "left").join(cpi_yoy, "month_end", "left")
    missing_any = F.lit(False)
    for s in CHECKED_SERIES:
        missing_any = missing_any | F.col(s).isNull()
    pol, pri, mtg = F.col("POLICY_RATE"), F.col("PRIME_RATE"), F.col("MORTGAGE_5Y")
    all3 = pol.isNotNull() & pri.isNotNull() & mtg.isNotNull()

    def out_of(c, lo, hi):
        return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))

    agg = p.agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(missing_any).alias("gap_months"),
        *[F.count_if(F.col(s).isNull()).alias(f"miss_{s}") for s in CHECKED_SERIES],
        F.count_if(all3 & ~((mtg > pri) & (pri > pol))).alias("bad_rates"),
        F.count_if(out_of("UNEMPLOYMENT_RATE", 3, 15)).alias("bad_u"),
        F.count_if(out_of("INFLATION_YOY", -2, 10)).alias("bad_i"),
        F.count_if(out_of("WTI", 20, 150)).alias("bad_o"),
    )
    series_fail = sum(F.when(F.col(f"miss_{s}") > 0.05 * F.col("n_months"), 1).otherwise(0)
                      for s in CHECKED_SERIES)
    def rule(name, checked, failed):
        return F.struct(F.lit(name).alias("rule"), checked.cast("bigint").alias("n_checked"),
                        failed.cast("bigint").alias("n_fail"))

    rules = F.array(
        rule("no_gaps", F.col("n_months"), F.col("gap_months")),
        rule("missing_under_5pct", F.lit(len(CHECKED_SERIES)), series_fail),
        rule("rate_order", F.col("n_months"), F.col("bad_rates")),
        rule("unemployment_3_15", F.col("n_months"), F.col("bad_u")),
        rule("inflation_m2_10", F.col("n_months"), F.col("bad_i")),
        rule("oil_20_150", F.col("n_months"), F.col("bad_o")),
    )
    return agg.select(F.inline(rules)).select(
        "rule", F.col("n_checked").cast("bigint").alias("n_checked"), F.col("n_fail").cast("bigint").alias("n_fail"),
        (F.col("n_fail") == 0).alias("passed"))


# --------------------------------------------------------------------------- panel, indicators, scenarios

PANEL_MEASURES = (
    "cpi", "inflation_yoy", "unemployment_rate", "employment_rate", "gdp_ontario", "gdp_growth_yoy",
    "policy_rate", "prime_rate", "mortgage_5y_rate", "prime_policy_spread", "mortgage_prime_spread",
    "usd_cad", "fx_change_mom", "fx_change_yoy", "hpi", "hpi_change_mom", "hpi_change_yoy",
    "wti_price", "wcs_price", "wcs_wti_spread", "wti_change_yoy",
    "economic_cycle_score", "credit_conditions", "housing_risk_score",
)


def risk_indicators(panel: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Economic cycle ``(z(gdp growth) - z(unemployment))/2`` (whole-sample mean and sample std),
    credit conditions ``.4 prime + .4 mortgage + .2 (prime - policy)`` and housing risk
    ``-.5 hpi yoy + .3 mortgage + .2 unemployment``."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))

    def z(c):
        return safe_div(F.col(c) - F.avg(c).over(w), F.stddev_samp(c).over(w))

    return panel.withColumns({
        "economic_cycle_score": (z("gdp_growth_yoy") - z("unemployment_rate")) / 2,
        "credit_conditions": 0.4 * F.col("prime_rate") + 0.4 * F.col("mortgage_5y_rate")
        + 0.2 * (F.col("prime_rate") - F.col("policy_rate")),
        "housing_risk_score": -0.5 * F.col("hpi_change_yoy") + 0.3 * F.col("mortgage_5y_rate")
        + 0.2 * F.col("unemployment_rate"),
    })


# Stress shocks applied to the baseline: ('add', x) adds x, ('set', x) replaces the value.
SCENARIO_SHOCKS = {
    "adverse": {"unemployment_rate": ("add", 3.0), "gdp_growth_yoy": ("add", -3.0),
                "hpi_change_yoy": ("set", -10.0), "policy_rate": ("add", 2.0)},
    "severely_adverse": {"unemployment_rate": ("add", 5.0), "gdp_growth_yoy": ("set", -5.0),
                         "hpi_change_yoy": ("set", -20.0), "policy_rate": ("add", 3.0),
                         "wti_price": ("set", 40.0)},
}


def build_scenarios(panel: DataFrame, months: int = 12, shocks: dict | None = None) -> DataFrame:
    """Baseline = mean of the panel's last ``months`` month ends; adverse and severely adverse add to
    or set measures of the baseline.  Derived measures are not recomputed after a shock."""
    shocks = shocks or SCENARIO_SHOCKS
    measures = [m for m in PANEL_MEASURES if m in panel.columns]
    last = panel.agg(F.max("month_end").alias("_last"))
    recent = panel.crossJoin(last).where(F.col("month_end") > F.add_months(F.col("_last"), -months))
    base = recent.agg(*[F.avg(m).alias(m) for m in measures])
    rows = [base.select(F.lit("baseline").alias("scenario_name"), *measures)]
    for name, spec in shocks.items():
        cols = []
        for m in measures:
            if m in spec:
                op, x = spec[m]
                cols.append((F.col(m) + x if op == "add" else F.lit(x).cast("double")).alias(m))
            else:
                cols.append(F.col(m))
        rows.append(base.select(F.lit(name).alias("scenario_name"), *cols))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def monthly_panel(long: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Wide national panel of ``measures`` from long ``(measure, obs_date, value)`` rows.

    Each measure takes its month mean at the month end; an annual measure
    dated 1 January is carried to each later month end by the forward fill.  The calendar
    runs gap-free over every month any measure covers, every measure is carried
    forward (leading gaps stay NULL), and percentage changes, spreads and the
    risk indicators are derived on it.  The result has one row per month end
    (a calendar-sized table, not data-sized).
    """
    monthly = long.groupBy("measure", F.last_day("obs_date").alias("month_end")).agg(F.avg("value").alias("value"))
    span = monthly.agg(F.min("month_end").alias("a"), F.max("month_end").alias("b"))
    cal = span.select(F.explode(month_ends_between(F.col("a"), F.col("b"))).alias("month_end"))
    wide = monthly.groupBy("month_end").pivot("measure", sorted(measures)).agg(F.first("value"))
    p = cal.join(wide, "month_end", "left")
    w = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    p = p.select("month_end", *[F.last(m, ignorenulls=True).over(w).alias(m) for m in sorted(measures)])
    wl = Window.orderBy("month_end")

    def pct(c, k):
        if c not in p.columns:
            return F.lit(None).cast("double")
        prev = F.lag(c, k).over(wl)
        return F.when(prev != 0, (F.col(c) / prev - 1) * 100)

    def col(c):
        return F.col(c) if c in p.columns else F.lit(None).cast("double")

    p = p.select("*", pct("cpi", 12).alias("inflation_yoy"), pct("gdp_ontario", 12).alias("gdp_growth_yoy"),
                 pct("usd_cad", 1).alias("fx_change_mom"), pct("usd_cad", 12).alias("fx_change_yoy"),
                 pct("hpi", 1).alias("hpi_change_mom"), pct("hpi", 12).alias("hpi_change_yoy"),
                 pct("wti_price", 12).alias("wti_change_yoy"))
    p = p.withColumns({
        "prime_policy_spread": col("prime_rate") - col("policy_rate"),
        "mortgage_prime_spread": col("mortgage_5y_rate") - col("prime_rate"),
        "wcs_wti_spread": col("wcs_price") - col("wti_price"),
    })
    for m in PANEL_MEASURES:
        if m not in p.columns and m not in ("economic_cycle_score", "credit_conditions", "housing_risk_score"):
            p = p.withColumn(m, F.lit(None).cast("double"))
    return p


# National series of the long macro table used to match loans to macro conditions.
NATIONAL_SERIES = {"UNEMPLOYMENT_RATE": "unemployment_rate", "GDP": "gdp_ontario", "POLICY_RATE": "policy_rate",
                   "PRIME_RATE": "prime_rate", "MORTGAGE_5Y": "mortgage_5y_rate", "HPI": "hpi", "CPI": "cpi",
                   "USD_CAD": "usd_cad", "WTI": "wti_price", "WCS": "wcs_price"}


def national_panel(cur: DataFrame, geo: str = "CA") -> DataFrame:
    """Monthly national panel from current long macro observations (GDP growth from the national GDP)."""
    c = cur.where((F.col("geo") == geo) & F.col("series_code").isin(*NATIONAL_SERIES))
    m = F.create_map(*[x for k, v in NATIONAL_SERIES.items() for x in (F.lit(k), F.lit(v))])
    long = c.select(m[F.col("series_code")].alias("measure"), "obs_date", "value")
    return risk_indicators(monthly_panel(long, sorted(NATIONAL_SERIES.values())))


MATCHED = ("unemployment_rate", "gdp_growth_yoy", "policy_rate", "hpi_change_yoy", "credit_conditions")


def match_macro(loans: DataFrame, panel: DataFrame, as_of: dt.date, date_col: str = "orig_date") -> DataFrame:
    """Macro values at the origination month end and at the observation month end, and the
    changes in unemployment, policy rate and house-price growth between them.

    The panel has one row per month end, so it is broadcast to the loans.
    """
    p = panel.select("month_end", *MATCHED)
    orig = F.broadcast(p.select(F.col("month_end").alias("_om"), *[F.col(c).alias(f"{c}_orig") for c in MATCHED]))
    obs = F.broadcast(p.where(F.col("month_end") == F.last_day(date_lit(as_of))).select(
        *[F.col(c).alias(f"{c}_obs") for c in MATCHED]))
    j = loans.join(orig, F.last_day(F.col(date_col)) == F.col("_om"), "left").drop("_om").crossJoin(obs)
    return j.withColumns({
        "unemployment_change": F.col("unemployment_rate_obs") - F.col("unemployment_rate_orig"),
        "policy_rate_change": F.col("policy_rate_obs") - F.col("policy_rate_orig"),
        "hpi_change_delta": F.col("hpi_change_yoy_obs") - F.col("hpi_change_yoy_orig"),
    })
