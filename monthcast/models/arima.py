"""ARIMA(1,1,1) without constant, by exact Gaussian maximum likelihood on the first differences.

For w = first differences (m values) and parameters (phi, theta) with |phi|, |theta| < 1, the innovations
algorithm gives one-step predictions and their relative variances r:

    r0 = (1 + 2 phi theta + theta^2) / (1 - phi^2),  w_hat_1 = 0
    e_t = w_t - w_hat_t
    w_hat_{t+1} = phi w_t + theta e_t / r_{t-1}
    r_t = 1 + theta^2 - theta^2 / r_{t-1}

With the noise variance concentrated out (sigma2 = S / m, S = sum e_t^2 / r_{t-1}), maximising the
likelihood minimises m log(S / m) + sum log r_{t-1}. The forecast is the last value plus w_hat_{m+1}.

The search is vectorised over many series at once: a coarse grid, then quasi-Newton descents with the likelihood's own
derivatives from the grid's lowest local minima. It moves in atanh(phi) and atanh(theta), which straighten the narrow
valleys near +-1. A tiny penalty on phi^2 + theta^2 picks (0, 0) when the likelihood is
flat (a single difference).
"""

from __future__ import annotations

import numpy as np

from .search import best_of, fit_apart, minimise, separate_minima

BOUND = 1 - 1e-7
GRID = np.concatenate([[-0.9995, -0.99], np.linspace(-0.95, 0.95, 14), [0.99, 0.9995]])
STARTS = 4
FLAT_PENALTY = 1e-9
#: A search needs many steps for a few series only, so many series share them. The grid's arrays are larger and stay in cache by parts.
CHUNK, GRID_CHUNK = 4096, 64


def _objective(W, F, lens, phi, theta):
    """Objective, S and next-difference prediction for parameter candidates.

    W: (B, M) differences, right-aligned (padding first); F: (B, M) 1.0 where a value is present.
    phi, theta: (B, P). Returns (obj, S, w_next), each (B, P).
    """
    th2 = theta * theta
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        v = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi)
        what = np.zeros_like(phi)
        S = np.zeros_like(phi)
        # The variances fall towards 1: their product is at most the first one times the length.
        product = np.ones_like(phi)
        for t in range(W.shape[1]):
            w = W[:, t : t + 1]
            if F[:, t].all():
                e = w - what
                ev = e / v
                S += e * ev
                product *= v
                what = phi * w + theta * ev
                v = 1.0 + th2 - th2 / v
                continue
            f = F[:, t : t + 1]
            e = w - what
            ev = e / v
            S += f * (e * ev)
            product *= 1.0 + f * (v - 1.0)
            what = what + f * (phi * w + theta * ev - what)
            v = v + f * (1.0 + th2 - th2 / v - v)
        L = np.log(product)
        m = lens[:, None]
        obj = m * np.log(S / m) + L + FLAT_PENALTY * (phi * phi + th2)
    obj = np.where(np.isfinite(obj), obj, np.inf)
    return obj, S, what


def _pack(diffs):
    lens = np.array([len(d) for d in diffs], dtype=np.float64)
    M = int(lens.max()) if len(diffs) else 0
    W = np.zeros((len(diffs), M))
    F = np.zeros((len(diffs), M))
    for i, d in enumerate(diffs):
        if len(d):
            W[i, M - len(d) :] = d
            F[i, M - len(d) :] = 1.0
    return W, F, lens


def _slopes(W, lens, x):
    """Objective (L,) and its derivatives by phi and theta (L, 2) for one candidate x (L, 2) per row of W.

    Rows come in the order of their lengths, so those that have begun at any position are the last ones.
    """
    phi, theta = x[:, 0], x[:, 1]
    th2, left = theta * theta, 1.0 - phi * phi
    longest = int(lens[-1])
    begun = np.searchsorted(lens, np.arange(longest, 0, -1))
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        v = (1.0 + 2.0 * phi * theta + th2) / left
        dv = np.stack([2.0 * (theta + phi * v) / left, 2.0 * (phi + theta) / left])
        what, S, L = np.zeros((3, len(x)))
        dwhat, dS, dL = np.zeros((3, 2, len(x)))
        for w, a in zip(W[:, W.shape[1] - longest :].T, begun):
            w, th, va = w[a:], theta[a:], v[a:]
            e = w - what[a:]
            ev = e / va
            dlog = dv[:, a:] / va
            dev = dwhat[:, a:] / -va - ev * dlog
            S[a:] += e * ev
            dS[:, a:] += e * dev - ev * dwhat[:, a:]
            L[a:] += np.log(va)
            dL[:, a:] += dlog
            what[a:] = phi[a:] * w + th * ev
            dev *= th
            dev[0] += w
            dev[1] += ev
            dwhat[:, a:] = dev
            shrunk = th2[a:] / va
            dlog *= shrunk
            dlog[1] += 2.0 * th * (1.0 - 1.0 / va)
            dv[:, a:] = dlog
            v[a:] = 1.0 + th2[a:] - shrunk
        value = lens * np.log(S / lens) + L + FLAT_PENALTY * (phi * phi + th2)
        slope = lens * dS / S + dL + 2.0 * FLAT_PENALTY * x.T
    return value, slope.T


def _fit_chunk(diffs):
    """Best (phi, theta, sigma2, w_next) per difference series; all have at least one value, and none is longer than the next."""
    W, F, lens = _pack(diffs)
    B = len(diffs)
    gp, gt = np.meshgrid(GRID, GRID, indexing="ij")
    gp, gt = gp.ravel(), gt.ravel()
    obj = np.empty((B, gp.size))
    for at in range(0, B, GRID_CHUNK):
        part = slice(at, at + GRID_CHUNK)
        first = W.shape[1] - int(lens[part][-1])
        own = np.zeros((len(lens[part]), 1))
        obj[part] = _objective(W[part, first:], F[part, first:], lens[part], own + gp, own + gt)[0]
    series, start = separate_minima(obj.reshape(B, len(GRID), len(GRID)), STARTS)

    def evaluate(rows, u):
        own, x = series[rows], np.tanh(u)
        value, slope = _slopes(W[own], lens[own], x)
        return value, slope * (1.0 - x * x)

    edge = np.full(2, np.arctanh(BOUND))
    found = minimise(evaluate, np.arctanh(np.column_stack([gp[start], gt[start]])), -edge, edge)
    p, q = np.tanh(best_of(series, *found, B)[1]).T
    # atanh flattens the likelihood where theta nears +-1, so the search may end just short of an optimum there.
    ends = np.column_stack([q, np.full(B, -BOUND), np.full(B, BOUND)])
    q = ends[np.arange(B), np.argmin(_objective(W, F, lens, np.repeat(p[:, None], 3, axis=1), ends)[0], axis=1)]
    o, S, what = _objective(W, F, lens, p[:, None], q[:, None])
    ok = np.isfinite(o[:, 0])
    sigma2 = np.where(ok, S[:, 0] / lens, np.nan)
    w_next = np.where(ok, what[:, 0], np.nan)
    return np.where(ok, p, np.nan), np.where(ok, q, np.nan), sigma2, w_next


def fit_arima(ys):
    """Fit every series of ``ys`` (list of 1-D arrays). Returns dict of arrays phi, theta, sigma2, pred.

    Series shorter than 2 get nulls (NaN). A single difference, or only zero ones, give the last value as
    the forecast and null parameters.
    """
    n = len(ys)
    phi = np.full(n, np.nan)
    theta = np.full(n, np.nan)
    sigma2 = np.full(n, np.nan)
    pred = np.full(n, np.nan)
    todo = []
    for i, y in enumerate(ys):
        if len(y) < 2 or not np.all(np.isfinite(y)):
            continue
        d = np.diff(y)
        if len(d) == 1 or np.all(d == 0):
            pred[i] = y[-1]
            continue
        todo.append(i)
    todo.sort(key=lambda i: len(ys[i]))
    for start in range(0, len(todo), CHUNK):
        idx = todo[start : start + CHUNK]
        p, q, s2, wn = fit_apart(_fit_chunk, [np.diff(ys[i]) for i in idx], 4)
        for j, i in enumerate(idx):
            phi[i], theta[i], sigma2[i] = p[j], q[j], s2[j]
            pred[i] = ys[i][-1] + wn[j] if np.isfinite(wn[j]) else np.nan
    return {"phi": phi, "theta": theta, "sigma2": sigma2, "pred": pred}


def forecast(ys, ts=None, metric=None, keys=None):
    return fit_arima(ys)["pred"]
