"""Likelihood fits of LGD on loan characteristics: beta regression and truncated-normal regression.

MLlib has neither family, so each fit runs Newton (Fisher scoring) steps whose
sums are computed where the rows live: ``mapInPandas`` evaluates the
log-likelihood, score and information of its partition with NumPy, Spark sums
the per-partition arrays, and only the ``k x k`` system reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.operators.logit import chi2_1_sf


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arrays: recurrence up to 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(6):
        small = x < 6
        acc[small] -= 1.0 / x[small]
        x[small] += 1.0
    r = 1.0 / (x * x)
    return acc + np.log(x) - 0.5 / x - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r * 5 / 660))))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Trigamma for positive arrays: recurrence up to 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(6):
        small = x < 6
        acc[small] += 1.0 / (x[small] ** 2)
        x[small] += 1.0
    r = 1.0 / (x * x)
    return acc + 1 / x + r / 2 + r / x * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30)))


def lgamma(x: np.ndarray) -> np.ndarray:
    """Log-gamma for positive arrays: recurrence up to 8, then Stirling's series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(8):
        small = x < 8
        acc[small] -= np.log(x[small])
        x[small] += 1.0
    r = 1.0 / (x * x)
    return acc + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + (1 / x) * (
        1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680)))


def beta_moments(x: np.ndarray, y: np.ndarray, theta: np.ndarray):
    """Log-likelihood, score and expected information of a beta regression with logit mean and
    log precision; ``theta`` is (beta..., log phi)."""
    k = x.shape[1]
    beta, phi = theta[:k], math.exp(theta[k])
    mu = 1 / (1 + np.exp(-(x @ beta)))
    a, b = mu * phi, (1 - mu) * phi
    ll = float(np.sum(lgamma(np.full_like(mu, phi)) - lgamma(a) - lgamma(b) + (a - 1) * np.log(y)
                      + (b - 1) * np.log1p(-y)))
    ystar = np.log(y) - np.log1p(-y)
    mustar = digamma(a) - digamma(b)
    dmu = mu * (1 - mu)
    u_beta = x.T @ (phi * (ystar - mustar) * dmu)
    u_phi = float(np.sum(mu * (ystar - mustar) + np.log1p(-y) - digamma(b) + digamma(np.full_like(mu, phi))))
    t1, t2, t0 = trigamma(a), trigamma(b), trigamma(np.full_like(mu, phi))
    w = phi * (t1 + t2) * dmu ** 2
    c = phi * (t1 * mu - t2 * (1 - mu))
    info = np.zeros((k + 1, k + 1))
    info[:k, :k] = phi * (x.T @ (x * w[:, None]))
    info[:k, k] = info[k, :k] = (x.T @ (dmu * c)) * phi
    info[k, k] = float(np.sum(t1 * mu ** 2 + t2 * (1 - mu) ** 2 - t0)) * phi ** 2
    score = np.concatenate([u_beta, [u_phi * phi]])
    return ll, score, info


#: Nodes and weights of Gauss-Legendre quadrature on [0, 1].
NODES, WEIGHTS = (v / 2 for v in np.polynomial.legendre.leggauss(64))
NODES = NODES + 0.5


def truncnorm_moments(x: np.ndarray, y: np.ndarray, theta: np.ndarray):
    """Log-likelihood, score and information of a normal regression truncated to [0, 1], in natural parameters.

    ``theta`` is (beta / sigma**2..., 1 / sigma**2).  The density is proportional to ``exp(eta y - tau y**2 / 2)``, an
    exponential family, so the log-likelihood is concave and Newton steps find its maximum from anywhere.  At ``tau`` of
    0 or below the normal family has ended: its likelihood rises with ever larger spread and has no maximum.
    """
    eta, tau = x @ theta[:-1], theta[-1]
    power = eta[:, None] * NODES - tau * NODES ** 2 / 2
    top = power.max(axis=1)
    density = np.exp(power - top[:, None]) * WEIGHTS
    mass = density.sum(axis=1)
    m1, m2, m3, m4 = ((density @ NODES ** k) / mass for k in (1, 2, 3, 4))
    ll = float(np.sum(eta * y - tau * y ** 2 / 2 - top - np.log(mass)))
    score = np.concatenate([x.T @ (y - m1), [np.sum(m2 - y ** 2) / 2]])
    info = np.zeros((len(theta), len(theta)))
    info[:-1, :-1] = x.T @ (x * (m2 - m1 ** 2)[:, None])
    info[:-1, -1] = info[-1, :-1] = -x.T @ (m3 - m1 * m2) / 2
    info[-1, -1] = np.sum(m4 - m2 ** 2) / 4
    return ll, score, info


def usual_parameters(fit: dict) -> dict:
    """A truncated-normal fit as (beta..., log sigma), or without estimates and with the ``reason`` where none exist."""
    theta, tau = fit["theta"], fit["theta"][-1]
    if not fit["converged"]:
        return fit | {"theta": [None] * len(theta), "se": [None] * len(theta), "reason": "no convergence"}
    if tau <= 0:
        return fit | {"theta": [None] * len(theta), "se": [None] * len(theta), "converged": False,
                      "reason": "no maximum: the likelihood rises with ever larger sigma"}
    slope = np.eye(len(theta)) / tau
    slope[:-1, -1], slope[-1, -1] = -theta[:-1] / tau ** 2, -0.5 / tau
    return fit | {"theta": np.append(theta[:-1] / tau, -0.5 * math.log(tau)), "se": np.sqrt(np.diag(slope @ fit["cov"] @ slope.T))}


def _partition_sums(moments: Callable, cols: Sequence[str], target: str, theta: np.ndarray):
    k = len(theta)

    def run(batches):
        ll, g, h, n = 0.0, np.zeros(k), np.zeros((k, k)), 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in cols])
            a, b, c = moments(x, pdf[target].to_numpy(dtype=float), theta)
            ll, g, h, n = ll + a, g + b, h + c, n + len(pdf)
        yield pd.DataFrame({"ll": [ll], "n": [n], "v": [np.concatenate([g, h.ravel()]).tolist()]})

    return run


def newton_fit(df: DataFrame, cols: Sequence[str], target: str, moments: Callable, theta0: np.ndarray,
               max_iter: int = 40, tol: float = 1e-8) -> dict:
    """Newton steps with step halving; every likelihood evaluation is one distributed pass."""
    d = df.select(*[F.col(c).cast("double") for c in cols], F.col(target).cast("double")).cache()
    k = len(theta0)

    def evaluate(theta):
        parts = d.mapInPandas(_partition_sums(moments, cols, target, theta), "ll double, n long, v array<double>")
        row = parts.select("ll", "n", F.posexplode("v").alias("i", "x")).groupBy("i").agg(
            F.sum("x").alias("x"), F.sum("ll").alias("ll"), F.sum("n").alias("n")).collect()
        v = np.zeros(k + k * k)
        ll, n = 0.0, 0
        for r in row:
            v[r["i"]] = r["x"]
            ll, n = r["ll"], r["n"]
        if np.any(~np.isfinite(v)):
            ll = None
        return ll, v[:k], v[k:].reshape(k, k), n

    try:
        theta = np.array(theta0, dtype=float)
        ll, g, h, n = evaluate(theta)
        it, converged = 0, False
        for it in range(1, max_iter + 1):
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(h, g, rcond=None)[0]
            t = 1.0
            accepted = False
            for _ in range(12):
                cand = theta + t * step
                ll2, g2, h2, _ = evaluate(cand)
                if ll2 is not None and math.isfinite(ll2) and ll2 >= ll - 1e-10 * abs(ll):
                    accepted = True
                    break
                t /= 2
            if not accepted:
                break
            theta, ll, g, h = cand, ll2, g2, h2
            if np.max(np.abs(t * step)) < tol:
                converged = True
                break
        cov = np.linalg.pinv(h)
        return {"theta": theta, "cov": cov, "se": np.sqrt(np.clip(np.diag(cov), 0, None)), "loglik": ll, "n": n,
                "iterations": it, "converged": converged}
    finally:
        d.unpersist()


def coefficient_frame(spark: SparkSession, names: Sequence[str], fit: dict) -> DataFrame:
    """One row per parameter: estimate, standard error, Wald chi-square and p-value, with fit facts.

    Estimates are NULL where the likelihood has no maximum; ``reason`` then says why.
    """
    rows = []
    for name, b, s in zip(names, fit["theta"], fit["se"]):
        b, s = (None, None) if b is None else (float(b), float(s))
        wald = (b / s) ** 2 if s else None
        rows.append((name, b, s, wald, chi2_1_sf(wald), float(fit["loglik"]), int(fit["n"]),
                     int(fit["iterations"]), bool(fit["converged"]), fit.get("reason")))
    return spark.createDataFrame(rows, "parameter string, estimate double, std_error double, wald_chisq double, p_value double, "
                                       "loglik double, n bigint, iterations int, converged boolean, reason string")
