"""Local and global trend (LGT) exponential smoothing with period 12.

    y_hat[t] = l[t-1] + xi * b[t-1] + g * sign(l[t-1]) * |l[t-1]|^0.5 + s[t]
    l[t]     = rho_l * (y[t] - s[t]) + (1 - rho_l) * l[t-1]
    b[t]     = rho_b * (l[t] - l[t-1]) + (1 - rho_b) * b[t-1]
    s[t+12]  = rho_s * (y[t] - l[t]) + (1 - rho_s) * s[t]

Seasonal slots follow observation positions. The level starts at the first value, trend and season at 0. The five
parameters minimise the one-step errors under a loss for heavy tails: about e^2 for small errors, |e| for large ones.
Quasi-Newton searches, vectorised over series, start from the lowest separate minima of a small grid and run until they gain
nothing more, so the result is never worse than the grid's.
"""

from __future__ import annotations

import itertools

import numpy as np

from .search import best_of, fit_apart, minimise, separate_minima

PERIOD = 12
CHUNK = 4096
STARTS = 9
SMALL_ERROR = 0.1
_LOW = np.array([0.0, 0.0, 0.0, 0.5, -1.0])
_HIGH = np.ones(5)
_LEVELS = ((0.1, 0.5, 0.9), (0.05, 0.5, 0.95), (0.05, 0.5, 0.95), (0.75,), (0.0,))


def _run(Y, lens, growth, x):
    """Loss (R,), its derivatives (R, 5) and the forecast (R,) of series under parameters x (R, 5).

    Y (R, M) holds the values at the end of each row, in units of the series' mean absolute change. Rows come in the order
    of their lengths ``lens``. ``growth`` (R,) is the unit of the global trend's factor.
    """
    R, M = Y.shape
    rl, rb, rs, xi, g = x.T
    g = g * growth
    level = Y[np.arange(R), M - lens]
    trend, loss = np.zeros((2, R))
    season = np.zeros((PERIOD, R))
    dlevel, dtrend, dloss = np.zeros((3, 5, R))
    dseason = np.zeros((PERIOD, 5, R))
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        for t in range(1, M + 1):
            a = np.searchsorted(lens, M - t, side="right")  # the series that began before t are the last rows
            l, b, s = level[a:], trend[a:], season[t % PERIOD, a:]
            dl, db, ds = dlevel[:, a:], dtrend[:, a:], dseason[t % PERIOD, :, a:]
            root = np.sqrt(np.abs(l))
            ahead = l + xi[a:] * b + g[a:] * np.sign(l) * root + s
            if t == M:
                break
            dahead = dl * (1.0 + 0.5 * g[a:] / np.maximum(root, 1e-6)) + xi[a:] * db + ds
            dahead[3] += b
            dahead[4] += growth[a:] * np.sign(l) * root
            y = Y[a:, t]
            e = y - ahead
            size = np.sqrt(e * e + SMALL_ERROR**2)
            loss[a:] += size - SMALL_ERROR
            dloss[:, a:] -= e / size * dahead

            l1 = rl[a:] * (y - s) + (1.0 - rl[a:]) * l
            dl1 = (1.0 - rl[a:]) * dl - rl[a:] * ds
            dl1[0] += y - s - l
            db1 = rb[a:] * (dl1 - dl) + (1.0 - rb[a:]) * db
            db1[1] += l1 - l - b
            ds1 = (1.0 - rs[a:]) * ds - rs[a:] * dl1
            ds1[2] += y - l1 - s
            trend[a:] = rb[a:] * (l1 - l) + (1.0 - rb[a:]) * b
            season[t % PERIOD, a:] = rs[a:] * (y - l1) + (1.0 - rs[a:]) * s
            level[a:] = l1
            dlevel[:, a:], dtrend[:, a:], dseason[t % PERIOD, :, a:] = dl1, db1, ds1
    return loss, dloss.T, ahead


def _fit_chunk(series):
    """The next value of each series; none is longer than the one after it."""
    lens = np.array([len(y) for y in series])
    B, M = len(series), lens[-1]
    unit = np.array([np.mean(np.abs(np.diff(y))) for y in series])
    unit[unit == 0] = 1.0
    Y = np.stack([np.concatenate([np.zeros(M - len(y)), y / u]) for y, u in zip(series, unit)])
    growth = 0.1 / np.sqrt(np.abs(Y).sum(axis=1) / lens + 1e-9)
    points = np.array(list(itertools.product(*_LEVELS)))
    grid = np.stack([_run(Y, lens, growth, np.broadcast_to(x, (B, 5)))[0] for x in points], axis=1)
    owner, start = separate_minima(grid.reshape((B,) + tuple(map(len, _LEVELS))), STARTS)

    def evaluate(rows, x):
        own = owner[rows]
        return _run(Y[own], lens[own], growth[own], x)[:2]

    loss, x = best_of(owner, *minimise(evaluate, points[start], _LOW, _HIGH), B)
    return np.where(np.isfinite(loss), _run(Y, lens, growth, x)[2] * unit, np.nan), loss


def forecast_lgt(ys, ts=None, metric=None, keys=None):
    out = np.full(len(ys), np.nan)
    todo = [i for i, y in enumerate(ys) if len(y) >= 2 and np.all(np.isfinite(y))]
    todo.sort(key=lambda i: len(ys[i]))
    for s in range(0, len(todo), CHUNK):
        idx = todo[s : s + CHUNK]
        out[idx] = fit_apart(_fit_chunk, [ys[i] for i in idx], 2)[0]
    return out
