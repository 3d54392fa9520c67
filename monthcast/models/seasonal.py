"""Seasonal ARIMA(1,1,1)(1,1,1) with period 12, with or without calendar regressors.

With w = (1 - B)(1 - B^12) y and the moving-average sign convention (1 + theta B)(1 + Theta B^12):

    e_t = w_t - phi w_{t-1} - Phi w_{t-12} + phi Phi w_{t-13}
              - theta e_{t-1} - Theta e_{t-12} - theta Theta e_{t-13}

with pre-sample values 0 (conditional sum of squares). The four parameters minimise sum e_t^2 within a box of +-0.99:
quasi-Newton searches, vectorised over series, start from the lowest separate minima of a small grid and run until they
gain nothing more. Stationarity and invertibility are not enforced beyond the box. The one-step forecast is

    w_hat = phi w_n + Phi w_{n-11} - phi Phi w_{n-12} + theta e_n + Theta e_{n-11} + theta Theta e_{n-12}
    y_hat = w_hat + y_n + y_{n-11} - y_{n-12}

Positions count observations, so with gaps "lag 12" is twelve observations back, not one year.

With regressors X (year and month of each observation), w is replaced by w - x beta, where x is X differenced like y.
For every candidate of the four parameters, beta is the generalised least-squares estimate under those parameters: the
minimum-norm fit of the filtered w on the filtered x. So both are estimated together. On a gap-free series both regressors
difference to zero, beta is 0 and the result equals the plain model.
"""

from __future__ import annotations

import itertools

import numpy as np

from .search import best_of, fit_apart, minimise, separate_minima

PERIOD = 12
MIN_N = PERIOD + 2
BOUND = 0.99
STARTS = 30
CHUNK = 512
_LEVELS = (-0.9, 0.0, 0.9)
_START_GRID = np.array(list(itertools.product(_LEVELS, repeat=4)), dtype=np.float64)
_FLOOR = 1e-12
#: A combination of regressors that is this small beside the other one counts as none.
_SMALLEST = 1e-9


def seasonal_diff(y: np.ndarray) -> np.ndarray:
    """Differences at lags 1 and 12 along the last axis."""
    return y[..., PERIOD + 1 :] - y[..., PERIOD:-1] - y[..., 1:-PERIOD] + y[..., : -PERIOD - 1]


def _times(W, lag, factor):
    """W + factor * (W ``lag`` positions earlier), along the first axis; earlier values are 0."""
    out = W.copy()
    out[lag:] += factor * W[:-lag]
    return out


def _undo(W, lag, factor):
    """In place, the series that ``_times`` turns into W. Positions that do not depend on each other are taken together."""
    for t in range(lag, len(W), lag):
        part = W[t : t + lag]
        part -= factor * W[t - lag : t - lag + len(part)]
    return W


def _errors(W, x):
    """One-step errors (M, ...) of the differences W (M, ...) under parameters x (4, ...)."""
    phi, Phi, th, Th = x
    return _undo(_undo(_times(_times(W, 1, -phi), PERIOD, -Phi), PERIOD, Th), 1, th)


def _residuals(W, x, E=None):
    """One-step errors (M, ...) of the differences W (M, ...) under parameters x (4, ...), unless given, and the next difference (...)."""
    phi, Phi, th, Th = x
    E = _errors(W, x) if E is None else E
    Wp, Ep = (np.concatenate([np.zeros((PERIOD + 1,) + A.shape[1:]), A]) for A in (W, E))
    return E, phi * Wp[-1] + Phi * Wp[-12] - phi * Phi * Wp[-13] + th * Ep[-1] + Th * Ep[-12] + th * Th * Ep[-13]


def _slopes(W, E, x):
    """Derivatives (4, R) of the sum of squared errors E (M, R) of W (M, R) under x (4, R).

    The errors' weights are run backwards through the moving-average part once, which serves all four parameters.
    """
    phi, Phi, th, Th = x
    weight = _undo(_undo(E[::-1].copy(), PERIOD, Th), 1, th)[::-1]

    def along(A, lag):
        return np.einsum("mr,mr->r", weight[lag:], A[:-lag])

    return -2.0 * np.stack([
        along(_times(W, PERIOD, -Phi), 1), along(_times(W, 1, -phi), PERIOD), along(_times(E, PERIOD, Th), 1), along(_times(E, 1, th), PERIOD),
    ])


def _regression(w, a, b):
    """The minimum-norm least-squares factors (2, R) of the columns a and b (M, R) for w (M, R).

    Turning two columns by one angle makes them orthogonal, so each then has a factor of its own, or none if it vanishes.
    """
    for_a, for_b, both = (np.einsum("mr,mr->r", p, q) for p, q in ((a, a), (b, b), (a, b)))
    angle = 0.5 * np.arctan2(2.0 * both, for_a - for_b)
    c, s = np.cos(angle), np.sin(angle)
    turned = c * a + s * b, c * b - s * a
    size = np.stack([np.einsum("mr,mr->r", t, t) for t in turned])
    factor = np.stack([np.einsum("mr,mr->r", t, w) for t in turned])
    factor = np.where(size > _SMALLEST**2 * size.max(axis=0), factor / np.where(size > 0, size, 1.0), 0.0)
    return np.stack([c * factor[0] - s * factor[1], s * factor[0] + c * factor[1]])


def _regressed(W, X, x):
    """One-step errors of W - X beta, and beta (2, R): generalised least squares under x (4, R). W is (M, R), X is (M, 2, R)."""
    w, a, b = np.moveaxis(_errors(np.concatenate([W[:, None], X], axis=1), x[:, None]), 1, 0)
    beta = _regression(w, a, b)
    beta = np.where(np.isfinite(beta).all(axis=0), beta, 0.0)
    return w - beta[0] * a - beta[1] * b, beta


def _without_regressors(W, X, x):
    """W - X beta and beta, as in ``_regressed``."""
    beta = _regressed(W, X, x)[1]
    return W - (X * beta).sum(axis=1), beta


def _packed(rows):
    """Arrays (..., m), at the end of one array (M, ..., rows) with zeros before the shorter ones."""
    M = max(r.shape[-1] for r in rows)
    return np.stack([np.concatenate([np.zeros(r.shape[:-1] + (M - r.shape[-1],)), r], axis=-1).T for r in rows], axis=-1)


def _fit_chunk(items):
    """Next seasonal difference per item. An item is (w, x, x_next): differences (m,), those of two regressors (2, m) or none, and their next ones."""
    W, X = _packed([w for w, _, _ in items]), _packed([x for _, x, _ in items])
    M, B = W.shape
    scale = np.sqrt((W * W).mean(axis=0))
    scale[scale == 0] = 1.0
    W = W / scale
    with_x = bool(np.any(X))

    def adjusted(own, x):
        """The differences of the series numbered ``own`` less their regressors' part, and their errors."""
        out = np.take(W, own, axis=1)
        if not with_x:
            return out, _errors(out, x)
        given = np.take(X, own, axis=2)
        errors, beta = _regressed(out, given, x)
        out -= beta[0] * given[:, 0]
        out -= beta[1] * given[:, 1]
        return out, errors

    every = np.arange(B)
    with np.errstate(over="ignore", invalid="ignore"):
        grid = np.empty((B, len(_START_GRID)))
        for k, start in enumerate(_START_GRID):
            errors = adjusted(every, np.repeat(start[:, None], B, axis=1))[1]
            grid[:, k] = np.einsum("mr,mr->r", errors, errors)
        series, start = separate_minima(grid.reshape((B,) + (len(_LEVELS),) * 4), STARTS)

        def evaluate(rows, x):
            own, errors = adjusted(series[rows], x.T)
            S = np.einsum("mr,mr->r", errors, errors) / M + _FLOOR
            return M * np.log(S), (_slopes(own, errors, x.T) / S).T

        box = np.full(4, BOUND)
        x = best_of(series, *minimise(evaluate, _START_GRID[start], -box, box), B)[1].T
        rest, errors = adjusted(every, x)
        w_hat = _residuals(rest, x, errors)[1]
        if with_x:
            w_hat += (_regressed(W, X, x)[1] * np.stack([x_next for _, _, x_next in items], axis=-1)).sum(axis=0)
    return (w_hat * scale,)


def _seasonal_forecast(ys, regressors):
    """Forecasts of all series; ``regressors`` holds a (K, n + 1) array per series, the last column for the month ahead."""
    out = np.full(len(ys), np.nan)
    todo = [i for i, y in enumerate(ys) if len(y) >= MIN_N and np.all(np.isfinite(y))]
    xs = {i: seasonal_diff(regressors[i]) for i in todo}
    # Regressors without gaps difference to zero; series that have none left are fitted together, without that work.
    todo.sort(key=lambda i: (bool(np.any(xs[i])), len(ys[i])))
    for s in range(0, len(todo), CHUNK):
        idx = todo[s : s + CHUNK]
        items = [(seasonal_diff(ys[i]), xs[i][:, :-1], xs[i][:, -1]) for i in idx]
        (w_hat,) = fit_apart(_fit_chunk, items, 1)
        for i, w in zip(idx, w_hat):
            y = ys[i]
            out[i] = w + y[-1] + y[-PERIOD] - y[-PERIOD - 1]
    return out


def forecast_sarima(ys, ts=None, metric=None, keys=None):
    return _seasonal_forecast(ys, [np.zeros((0, len(y) + 1)) for y in ys])


def calendar_matrix(t: np.ndarray) -> np.ndarray:
    """Year and month number of month indices (year * 12 + month - 1)."""
    t = np.asarray(t, dtype=np.int64)
    return np.column_stack([t // 12, t % 12 + 1]).astype(np.float64)


def forecast_sarimax(ys, ts, metric=None, keys=None):
    """Seasonal ARIMA with the calendar year and month of each observation, and of the month ahead, as regressors."""
    return _seasonal_forecast(ys, [calendar_matrix(np.append(t, t[-1:] + 1)).T for t in ts])
