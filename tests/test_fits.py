"""Maximum-likelihood fits recover planted coefficients and say where no maximum exists."""

import math

import numpy as np
import pytest

from provisio.operators import lgd_fits as LF
from provisio.operators.logit import fit_grouped


def _truncated(rng, mean, sigma):
    """Normal draws kept only within [0, 1]."""
    out = rng.normal(mean, sigma)
    while (bad := (out < 0) | (out > 1)).any():
        out[bad] = rng.normal(mean[bad], sigma)
    return out


def test_truncated_fit_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, 40000)
    y = _truncated(rng, 0.3 + 0.5 * x, 0.25)
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    fit = LF.usual_parameters(LF.newton_fit(rows, ["x"], "y", LF.truncnorm_moments, np.array([0.0, 0.0, 1.0])))
    assert fit["converged"]
    for found, error, planted in zip(fit["theta"], fit["se"], (0.3, 0.5, math.log(0.25))):
        assert abs(found - planted) < 4 * error < 0.1


def test_truncated_fit_without_maximum_says_why(spark):
    # Values at both ends are more spread than any normal within [0, 1].
    rows = spark.createDataFrame([(float(i % 7), v) for i in range(50) for v in (0.01, 0.99, 0.02, 0.97)], "x double, y double")
    fit = LF.usual_parameters(LF.newton_fit(rows, ["x"], "y", LF.truncnorm_moments, np.array([0.0, 0.0, 1.0])))
    table = LF.coefficient_frame(spark, ["intercept", "x", "log_sigma"], fit).collect()
    assert [r.estimate for r in table] == [None] * 3 and "no maximum" in table[0].reason and not table[0].converged


def test_beta_fit_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, 40000)
    mean = 1 / (1 + np.exp(-(0.4 - 0.8 * x)))
    y = np.clip(rng.beta(mean * 6, (1 - mean) * 6), 1e-6, 1 - 1e-6)
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    fit = LF.newton_fit(rows, ["x"], "y", LF.beta_moments, np.zeros(3))
    assert fit["converged"]
    for found, error, planted in zip(fit["theta"], fit["se"], (0.4, -0.8, math.log(6))):
        assert abs(found - planted) < 4 * error < 0.1


def test_grouped_logit_matches_closed_form_and_finds_missing_maxima():
    # Two groups: the slope is the difference of their log odds.
    (a, ea), (b, eb) = fit_grouped([[0.0], [2.0]], [100, 200], [10, 80])
    assert a == pytest.approx(math.log(10 / 90)) and b == pytest.approx((math.log(80 / 120) - math.log(10 / 90)) / 2)
    assert ea == pytest.approx(math.sqrt(1 / 10 + 1 / 90)) and eb == pytest.approx(math.sqrt(1 / 10 + 1 / 90 + 1 / 80 + 1 / 120) / 2)
    assert fit_grouped([[0.0], [1.0], [2.0]], [10, 10, 10], [0, 0, 10]) is None
    assert fit_grouped([[0.0], [1.0], [2.0]], [10, 10, 10], [0, 5, 10]) is None
    assert fit_grouped([[0.0, 1.0], [1.0, 3.0], [2.0, 5.0]], [10, 10, 10], [1, 5, 6]) is None
    assert fit_grouped([[1.0], [1.0]], [10, 10], [1, 5]) is None and fit_grouped([], [], []) is None
