"""Weighted binomial logistic regression fitted by Newton's method on Spark aggregates.

Each Newton iteration is one aggregate over the training rows: the gradient
``sum w (y - p) x`` and the information matrix ``sum w p (1 - p) x x'`` are
column expressions summed by Spark (partial aggregation on every executor, a
single small result).  Only the ``k + k(k+1)/2`` sums reach the driver, where
the ``k x k`` system is solved, so the fit scales with the cluster, not the
driver.  Stepwise selection uses the same sums for score tests of every
candidate at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTERCEPT = "intercept"


def chi2_1_sf(x: float | None) -> float | None:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    if x is None or not math.isfinite(x):
        return None if x is None else 0.0
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


@dataclass
class LogitFit:
    """Result of a logistic fit: terms in order, estimates (None for dropped terms) and statistics."""

    terms: list[str]
    estimates: dict[str, float | None]
    std_errors: dict[str, float | None]
    loglik: float
    loglik_null: float
    n: float
    sum_weights: float
    iterations: int
    converged: bool
    dropped: list[str] = field(default_factory=list)

    def coefficients(self) -> dict[str, float]:
        """Non-intercept estimates, dropped terms omitted."""
        return {t: b for t, b in self.estimates.items() if t != INTERCEPT and b is not None}

    @property
    def intercept(self) -> float:
        return self.estimates.get(INTERCEPT) or 0.0


def _design(names: Sequence[str]) -> list[Column]:
    return [F.lit(1.0) if n == INTERCEPT else F.col(n).cast("double") for n in names]


def _eta(names: Sequence[str], beta: np.ndarray) -> Column:
    e = F.lit(0.0)
    for n, b, x in zip(names, beta, _design(names)):
        e = e + F.lit(float(b)) * x
    return e


def _softplus(eta: Column) -> Column:
    return F.when(eta > 30, eta).when(eta < -30, F.exp(eta)).otherwise(F.log1p(F.exp(eta)))


def complete_cases(df: DataFrame, features: Sequence[str], label: str, weight: str | None) -> DataFrame:
    """Rows with a label, a positive weight and every feature present, as doubles."""
    cols = [F.col(label).cast("double").alias("_y"),
            (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w")]
    cols += [F.col(c).cast("double").alias(c) for c in features]
    d = df.select(*cols)
    cond = F.col("_y").isNotNull() & (F.col("_w") > 0)
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return d.where(cond)


def _moments(d: DataFrame, names: Sequence[str], beta: np.ndarray, extra: Sequence[str] = ()) -> dict:
    """Gradient, information and log-likelihood at ``beta``; cross terms with ``extra`` columns too."""
    eta = _eta(names, beta)
    d = d.withColumn("_eta", eta)
    eta_c = F.col("_eta")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta_c))
    y, w = F.col("_y"), F.col("_w")
    r = w * (y - p)
    v = w * p * (F.lit(1.0) - p)
    x = dict(zip(names, _design(names)))
    for c in extra:
        x[c] = F.col(c).cast("double")
    allnames = list(names) + [c for c in extra if c not in names]
    aggs = [F.sum(w * (y * eta_c - _softplus(eta_c))).alias("ll"), F.count(F.lit(1)).alias("n"),
            F.sum(w).alias("sw")]
    for i, a in enumerate(allnames):
        aggs.append(F.sum(r * x[a]).alias(f"g{i}"))
        for j in range(i, len(allnames)):
            if i >= len(names) and j > i:
                continue
            aggs.append(F.sum(v * x[a] * x[allnames[j]]).alias(f"h{i}_{j}"))
    row = d.agg(*aggs).collect()[0].asDict()
    k = len(allnames)
    g = np.array([row[f"g{i}"] or 0.0 for i in range(k)])
    h = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            key = f"h{i}_{j}"
            if key in row:
                h[i, j] = h[j, i] = row[key] or 0.0
    return {"ll": row["ll"] or 0.0, "n": row["n"], "sw": row["sw"] or 0.0, "g": g, "h": h, "names": allnames}


def _independent(h: np.ndarray, names: Sequence[str], tol: float = 1e-9) -> list[int]:
    """Indices of a maximal set of columns, in order, whose information sub-matrix is well conditioned."""
    keep: list[int] = []
    scale = max(float(np.max(np.abs(np.diag(h)))), 1e-300)
    for i in range(len(names)):
        trial = keep + [i]
        sub = h[np.ix_(trial, trial)] / scale
        eig = np.linalg.eigvalsh(sub)
        if eig.min() > tol * max(eig.max(), 1e-300):
            keep = trial
    return keep


def _fit_sums(d: DataFrame, names: list[str], max_iter: int, tol: float):
    beta = np.zeros(len(names))
    m = _moments(d, names, beta)
    ll0_state = m
    it, converged = 0, False
    for it in range(1, max_iter + 1):
        try:
            step = np.linalg.solve(m["h"], m["g"])
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(m["h"], m["g"], rcond=None)[0]
        t = 1.0
        new = None
        for _ in range(30):
            cand = beta + t * step
            new = _moments(d, names, cand)
            if new["ll"] >= m["ll"] - 1e-10 * abs(m["ll"]):
                break
            t /= 2.0
        beta, old_ll, m = beta + t * step, m["ll"], new
        if np.max(np.abs(t * step)) < tol or abs(m["ll"] - old_ll) < tol * (abs(old_ll) + tol):
            converged = True
            break
    return beta, m, ll0_state, it, converged


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, weight: str | None = None,
                 max_iter: int = 50, tol: float = 1e-9) -> LogitFit:
    """Maximum-likelihood weighted logit with an intercept.

    Constant or collinear predictors are dropped before fitting (their estimate
    is None).  Step halving keeps every Newton step from lowering the
    likelihood; ``converged`` is False if ``max_iter`` is reached, as happens
    under (quasi-)separation.
    """
    d = complete_cases(df, features, label, weight).cache()
    try:
        names = [INTERCEPT, *features]
        m0 = _moments(d, names, np.zeros(len(names)))
        keep = _independent(m0["h"], names)
        kept = [names[i] for i in keep]
        dropped = [n for n in names if n not in kept]
        beta, m, _, it, converged = _fit_sums(d, kept, max_iter, tol)
        # Null model: intercept only, closed form.
        ll_null = _null_loglik(d)
        try:
            cov = np.linalg.inv(m["h"])
            se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
        except np.linalg.LinAlgError:
            se = np.full(len(kept), np.nan)
        est = {n: None for n in names}
        ses = {n: None for n in names}
        for n, b, s in zip(kept, beta, se):
            est[n] = float(b)
            ses[n] = float(s) if math.isfinite(s) else None
        return LogitFit(names, est, ses, float(m["ll"]), ll_null, float(m["n"]), float(m["sw"]), it, converged,
                        dropped)
    finally:
        d.unpersist()


def fit_grouped(x: Sequence[Sequence[float]], cases: Sequence[int], events: Sequence[int],
                max_iter: int = 100) -> list[tuple[float | None, float | None]] | None:
    """Estimate and standard error of the intercept and each predictor, from counts of groups that share predictors.

    None where the likelihood has no single maximum: with collinear predictors, or where a combination of them
    parts events from the rest, so that Newton steps never get smaller.
    """
    n, d = np.asarray(cases, float), np.asarray(events, float)
    if not 0 < d.sum() < n.sum():
        return None
    raw = np.asarray(x, float)
    mean, spread = raw.mean(axis=0), raw.std(axis=0)
    if not np.all(spread > 0):
        return None
    design = np.column_stack([np.ones(len(n)), (raw - mean) / spread])
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    loglik = lambda b: float(np.sum(d * (design @ b) - n * np.logaddexp(0, design @ b)))
    beta = np.zeros(design.shape[1])
    beta[0] = math.log(d.sum() / (n.sum() - d.sum()))
    for _ in range(max_iter):
        p = 1 / (1 + np.exp(-(design @ beta)))
        information = design.T @ (design * (n * p * (1 - p))[:, None])
        if np.linalg.cond(information) > 1e14:
            return None
        step = np.linalg.solve(information, design.T @ (d - n * p))
        while loglik(beta + step) < loglik(beta) - 1e-9 * abs(loglik(beta)):
            step /= 2
        beta = beta + step
        if np.max(np.abs(step)) < 1e-8:
            break
    else:
        return None
    back = np.diag(np.concatenate(([1.0], 1 / spread)))
    back[0, 1:] = -mean / spread
    errors = np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
    return [(float(b), float(e)) for b, e in zip(back @ beta, errors)]


def _null_loglik(d: DataFrame) -> float:
    row = d.agg(F.sum(F.col("_w") * F.col("_y")).alias("s1"), F.sum("_w").alias("sw")).collect()[0]
    s1, sw = row["s1"] or 0.0, row["sw"] or 0.0
    if sw <= 0 or s1 <= 0 or s1 >= sw:
        return 0.0
    p = s1 / sw
    return s1 * math.log(p) + (sw - s1) * math.log(1 - p)


def coefficient_table(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """One row per term: estimate, standard error, Wald chi-square and its p-value."""
    rows = []
    for t in fit.terms:
        b, s = fit.estimates[t], fit.std_errors[t]
        wald = (b / s) ** 2 if b is not None and s not in (None, 0.0) else None
        rows.append((t, b, s, wald, chi2_1_sf(wald)))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, wald_chisq double, "
                                       "p_value double")


def linear_predictor(fit: LogitFit) -> Column:
    """``xbeta`` of a fitted model as a column expression (dropped terms count 0)."""
    e = F.lit(fit.intercept)
    for n, b in fit.coefficients().items():
        e = e + F.lit(b) * F.col(n).cast("double")
    return e


def probability(fit: LogitFit) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(fit)))


def _weakest_term(d: DataFrame, selected: Sequence[str]) -> tuple[float, str] | None:
    """The term with the smallest Wald statistic; None where the information matrix has no inverse."""
    names = [INTERCEPT, *selected]
    beta, m, _, _, _ = _fit_sums(d, names, 50, 1e-9)
    try:
        variance = np.diag(np.linalg.inv(m["h"]))
    except np.linalg.LinAlgError:
        return None
    return min((b * b / v if v > 0 else float("inf"), n) for b, v, n in zip(beta[1:], variance[1:], selected))


def stepwise(df: DataFrame, candidates: Sequence[str], label: str, weight: str | None = None,
             enter: float = 0.05, stay: float = 0.05) -> tuple[list[dict], list[str]]:
    """Stepwise selection: enter the best candidate by score test (p < ``enter``), then remove the
    worst term by Wald test (p >= ``stay``) until all that remain pass, and so on until no change.

    Returns the step log (step, action, variable, chi-square, p-value) and the
    selected variables.  A set of variables seen before stops the search.
    """
    d = complete_cases(df, candidates, label, weight).cache()
    try:
        selected: list[str] = []
        seen = {()}
        log: list[dict] = []
        step = 0
        beta = np.zeros(1)
        while True:
            names = [INTERCEPT, *selected]
            beta, m, _, _, _ = _fit_sums(d, names, 50, 1e-9)
            rest = [c for c in candidates if c not in selected]
            if not rest:
                break
            mm = _moments(d, names, beta, extra=rest)
            k = len(names)
            h_mm = mm["h"][:k, :k]
            try:
                inv_mm = np.linalg.inv(h_mm)
            except np.linalg.LinAlgError:
                break
            best = None
            for i, c in enumerate(rest):
                j = k + i
                u = mm["g"][j]
                cross = mm["h"][:k, j]
                var = mm["h"][j, j] - cross @ inv_mm @ cross
                if var <= 1e-12 * max(mm["h"][j, j], 1e-300):
                    continue
                stat = u * u / var
                if best is None or stat > best[1]:
                    best = (c, stat)
            if best is None or chi2_1_sf(best[1]) >= enter:
                break
            step += 1
            selected.append(best[0])
            log.append({"step": step, "action": "ENTER", "variable": best[0], "chi_square": float(best[1]),
                        "p_value": chi2_1_sf(best[1])})
            while selected and (worst := _weakest_term(d, selected)) and chi2_1_sf(worst[0]) >= stay:
                step += 1
                selected.remove(worst[1])
                log.append({"step": step, "action": "REMOVE", "variable": worst[1], "chi_square": float(worst[0]),
                            "p_value": chi2_1_sf(worst[0])})
            key = tuple(sorted(selected))
            if key in seen:
                break
            seen.add(key)
        return log, selected
    finally:
        d.unpersist()
