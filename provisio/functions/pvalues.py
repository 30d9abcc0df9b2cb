"""Tail probabilities as Arrow-batched column functions.

Test statistics are aggregated in Spark; their p-values are computed by these
vectorised functions on the (few) aggregated rows, so the query stays lazy and
no row passes through the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from provisio.functions import stats


def _map2(f, a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for x, y in zip(a, b):
        if x is None or y is None or pd.isna(x) or pd.isna(y):
            out.append(None)
        else:
            out.append(f(float(x), float(y)))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def _chi2_sf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(stats.chi2_sf, x, df)


@F.pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return _map2(stats.t_two_sided, t, df)


@F.pandas_udf(DoubleType())
def _norm_two_sided(z: pd.Series) -> pd.Series:
    return pd.Series([None if (v is None or pd.isna(v)) else stats.norm_two_sided(float(v)) for v in z],
                     dtype="float64")


def chi2_sf(x: Column, df: Column) -> Column:
    """Upper tail of chi-square with ``df`` degrees of freedom."""
    return _chi2_sf(x.cast("double"), df.cast("double"))


def t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t."""
    return _t_two_sided(t.cast("double"), df.cast("double"))


def norm_two_sided(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    return _norm_two_sided(z.cast("double"))


def ks_q(x: Column, terms: int = 100) -> Column:
    """Kolmogorov tail Q(x) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 x^2), as a JVM-side fold.

    Below .2 it is 1 to twelve digits, while the series would need ever more terms.
    """
    s = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + 2.0 * F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * x * x),
    )
    return F.when(x.isNull(), None).when(x < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), s)))
