"""Augmented Dickey-Fuller unit-root test with a constant, lag order chosen by AIC.

Regress dy[t] on a constant, the lagged level y[t-1] and p lagged differences. Every p from 0 to
min(ceil(12 (n/100)^0.25), n//2 - 2) is fitted on the common sample of the largest p and scored by
n_s ln(SSR / n_s) + 2k (k regressors); the smallest score wins, the smaller p on ties. The chosen p is
refitted on its own full sample; the statistic is the t-value of the level coefficient.

The p-value uses MacKinnon's (1994) normal-CDF approximation for the constant-only case.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) approximate p-value coefficients, constant-only regression, one series.
TAU_MAX = 2.74
TAU_MIN = -18.83
TAU_STAR = -1.61
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(tau: float) -> float:
    if tau > TAU_MAX:
        return 1.0
    if tau < TAU_MIN:
        return 0.0
    coef = SMALL_P if tau <= TAU_STAR else LARGE_P
    return normal_cdf(sum(c * tau**i for i, c in enumerate(coef)))


def _max_lag(n: int) -> int:
    return min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)


def _design(Y: np.ndarray, p: int, nobs: int):
    """dy (B, nobs) and [const, level, p lagged differences] (B, nobs, 2 + p) for the last ``nobs`` usable rows of series Y (B, n)."""
    D = np.diff(Y, axis=1)
    last = D.shape[1]
    cols = [np.ones((len(Y), nobs)), Y[:, -nobs - 1 : -1], *[D[:, last - nobs - j : last - j] for j in range(1, p + 1)]]
    return np.stack(cols, axis=2), D[:, last - nobs :]


def _scores(Y, maxlag):
    """For each series and lag order, n_s ln(SSR / n_s) + 2k on the common sample; infinity for a singular design.

    The regressors of a lower order are the first columns of those of the highest one, so one factorisation serves all: what
    an order leaves unexplained is what the later rows of the last column hold.
    """
    B, nobs = len(Y), Y.shape[1] - 1 - maxlag
    most = min(maxlag, nobs - 3)  # an order needs more rows than columns
    scores = np.full((B, maxlag + 1), np.inf)
    if most < 0:
        return scores
    X, z = _design(Y, most, nobs)
    size = np.linalg.norm(X, axis=1)
    R = np.linalg.qr(np.concatenate([X / np.where(size > 0, size, 1.0)[:, None], z[..., None]], axis=2), mode="r")
    pivots = np.abs(np.diagonal(R, axis1=1, axis2=2))[:, :-1]
    regular = np.logical_and.accumulate((size > 0) & (pivots >= 1e-10), axis=1)
    left = np.cumsum(R[:, ::-1, -1] ** 2, axis=1)[:, ::-1]  # left[:, k]: what the first k columns do not explain
    for p in range(most + 1):
        k = p + 2
        with np.errstate(divide="ignore"):
            score = nobs * np.log(left[:, k] / nobs) + 2 * k
        scores[:, p] = np.where(regular[:, k - 1], score, np.inf)
    return scores


def _level_t(Y, p):
    """t-value of the level on the full sample of lag order p; NaN where it is undefined."""
    nobs = Y.shape[1] - 1 - p
    X, z = _design(Y, p, nobs)
    k = X.shape[2]
    if nobs <= k:
        return np.full(len(Y), np.nan)
    size = np.linalg.norm(X, axis=1)
    X = X / np.where(size > 0, size, 1.0)[:, None]
    Q, R = np.linalg.qr(X)
    regular = (size > 0).all(axis=1) & (np.abs(np.diagonal(R, axis1=1, axis2=2)).min(axis=1) >= 1e-10)
    inverse = np.linalg.inv(np.where(regular[:, None, None], R, np.eye(k)))
    beta = (inverse @ (Q.transpose(0, 2, 1) @ z[..., None]))[..., 0]
    resid = z - (X @ beta[..., None])[..., 0]
    se = np.sqrt((resid * resid).sum(axis=1) / (nobs - k)) * np.linalg.norm(inverse[:, 1], axis=1)
    return np.where(regular & (se > 0), beta[:, 1] / np.where(se > 0, se, 1.0), np.nan)


def adf_many(ys) -> list:
    """(statistic, used_lag, p_value) of every series, or None where the test is undefined. Series of one length are tested together."""
    out, alike = [None] * len(ys), {}
    for i, y in enumerate(ys):
        y = np.asarray(y, dtype=np.float64)
        if len(y) >= 4 and np.all(np.isfinite(y)) and not np.all(y == y[0]):
            alike.setdefault(len(y), []).append((i, y))
    for n, some in alike.items():
        place, Y = np.array([i for i, _ in some]), np.stack([y for _, y in some])
        # the statistic does not depend on level or unit
        Y = (Y - Y.mean(axis=1, keepdims=True)) / Y.std(axis=1, keepdims=True)
        scores = _scores(Y, _max_lag(n))
        lags = np.where(np.isnan(scores), np.inf, scores).argmin(axis=1)
        lags[np.isposinf(scores).all(axis=1)] = -1
        for p in np.unique(lags[lags >= 0]):
            own = np.flatnonzero(lags == p)
            for i, tau in zip(place[own], _level_t(Y[own], int(p))):
                if math.isfinite(tau):
                    out[i] = (float(tau), int(p), mackinnon_p(float(tau)))
    return out


def adf(y: np.ndarray):
    """(statistic, used_lag, p_value) or None when the test is undefined for this series."""
    return adf_many([y])[0]
