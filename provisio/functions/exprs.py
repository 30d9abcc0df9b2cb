"""Column-expression builders shared by the operators.

Everything here returns a ``Column`` so the work stays inside whole-stage
codegen; nothing evaluates data on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, so NaN never sorts above numbers or poisons averages."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ladder(steps: Sequence[tuple[Column, object]], default: object) -> Column:
    """First matching (condition, value) wins; ``default`` otherwise."""
    out = None
    for cond, value in steps:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def below_ladder(x: Column, bounds: Sequence[float], values: Sequence[object], inclusive: bool = False) -> Column:
    """Band ``x`` by ascending upper bounds: x < b0 -> v0, x < b1 -> v1, ... else last value.

    With ``inclusive`` the comparison is ``<=``.  ``values`` has one more entry
    than ``bounds``.  A NULL ``x`` gives NULL.
    """
    assert len(values) == len(bounds) + 1
    steps = [((x <= b) if inclusive else (x < b), v) for b, v in zip(bounds, values)]
    return F.when(x.isNull(), F.lit(None)).otherwise(ladder(steps, values[-1]))


def in_map(key: Column, mapping: dict, default: object = None) -> Column:
    """Look ``key`` up in a literal map; ``default`` when absent."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    v = F.try_element_at(m, key)
    return v if default is None else F.coalesce(v, F.lit(default))


def clamp(x: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp keeping NULL as NULL (``least``/``greatest`` would skip it)."""
    out = x
    if lo is not None:
        out = F.when(out < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(hi)).otherwise(out)
    return out


def null_max(*cols: Column) -> Column:
    """Row-wise maximum that is NULL when any input is NULL."""
    g = F.greatest(*cols)
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(None)).otherwise(g)


def null_min(*cols: Column) -> Column:
    """Row-wise minimum that is NULL when any input is NULL."""
    g = F.least(*cols)
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(None)).otherwise(g)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def date_lit(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def ts_ntz_lit(d: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, comparable with zone-less timestamps and foldable for pushdown."""
    return F.lit(str(d)).cast("timestamp_ntz")


def end_of_day_ntz(d: dt.date) -> Column:
    """Exclusive upper bound for 'on or before d (end of day)'."""
    return ts_ntz_lit(d + dt.timedelta(days=1))


def latest_value(time: Column, value: Column) -> Column:
    """Aggregate: the int ``value`` at the latest zone-less ``time``, the highest if there are several, NULL if none has one.

    Time and value are ordered as one number, which a hash aggregate can hold; a struct would make it sort all rows.
    """
    seconds = (time - ts_ntz_lit("1970-01-01")).cast("interval second").cast("decimal(18,6)")
    rank = F.coalesce(value.cast("long") + 2 ** 31 + 1, F.lit(0)).cast("decimal(10,0)")
    return F.max_by(value, seconds * F.lit(10 ** 16).cast("decimal(17,0)") + rank)


def months_crossed(start: Column, end: Column) -> Column:
    """Month boundaries crossed from start to end: 12*dyear + dmonth."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def completed_months(start: Column, end: Column) -> Column:
    """Whole months elapsed, day and time of day counted (2024-01-31 to 2024-02-29 is 0)."""
    return F.timestamp_diff("MONTH", start, end).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
