"""Additive trend-plus-seasonality model: piecewise-linear trend and yearly Fourier seasonality.

Values are scaled by their largest absolute value and time (in days) to [0, 1]. The trend has up to 25
changepoints spread over the first 80% of the observations. Seasonality is a Fourier series of order 5 with period
365.25 days; monthly values cannot tell higher orders from these. The fit is the posterior mode under a Laplace(0, 0.05)
prior on trend changes and a Normal(0, 0.3) prior on seasonal terms, which keeps months never seen before near the trend.
The noise scale comes from the second differences, which a trend hardly touches, so the loss is convex and has one
minimum. An active-set search finds it: trend changes leave zero one at a time, as long as that lowers the loss, and those that
come back to zero stay there until they are wanted again. The forecast is for the month after the last value.
Series with equally many changepoints are fitted together, each until its own end.
"""

from __future__ import annotations

import numpy as np

from .search import fit_apart

CHUNK = 128
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASON_SCALE = 0.3
TREND_SCALE = 5.0
FOURIER_ORDER = 5
YEAR_DAYS = 365.25
TOLERANCE = 1e-6
SMALLEST_CHANGE = 1e-6
SMALLEST_NOISE = 0.01
_EPOCH_DAYS = np.datetime64("1970-01-01", "D")


def month_days(t: np.ndarray) -> np.ndarray:
    """Days since 1970-01-01 of month indices (year * 12 + month - 1)."""
    t = np.asarray(t, dtype=np.int64)
    months = (t - 1970 * 12).astype("timedelta64[M]") + np.datetime64("1970-01", "M")
    return (months.astype("datetime64[D]") - _EPOCH_DAYS).astype(np.float64)


def _features(days, t0, span, cps):
    """Columns (B, M, K) of days (B, M): constant, time, slope changes at ``cps`` (B, C) and the seasonal terms."""
    s = (days - t0[:, None]) / span[:, None]
    angles = 2.0 * np.pi * np.arange(1, FOURIER_ORDER + 1) * days[..., None] / YEAR_DAYS
    bends = np.maximum(s[..., None] - cps[:, None], 0.0)
    return np.concatenate([np.ones_like(s)[..., None], s[..., None], bends, np.sin(angles), np.cos(angles)], axis=2)


def _noise_scale(z):
    """Noise of single values, judged by how far each lies from the line through its neighbours."""
    return max(float(np.sqrt(np.mean(np.diff(z, 2) ** 2) / 6)), SMALLEST_NOISE) if len(z) > 2 else SMALLEST_NOISE


def _posterior_modes(X, z, sigma, changes):
    """Coefficients (B, K) of z (B, M) on X (B, M, K) under a Laplace prior on the columns ``changes`` and Normal priors on the others.

    ``sign`` holds the side of zero on which each change is assumed; 0 keeps it at zero. While no coefficient leaves its side, the
    loss is a parabola whose minimum one linear system gives. The way there ends where a change reaches zero.
    """
    B, _, K = X.shape
    Xt = X.transpose(0, 2, 1) / sigma[:, None, None] ** 2
    gram, cross = Xt @ X, (Xt @ z[..., None])[..., 0]
    normal = np.full(K, 1.0 / SEASON_SCALE**2)
    normal[:2] = 1.0 / TREND_SCALE**2
    normal[changes] = 0.0
    diagonal = np.arange(K)
    gram[:, diagonal, diagonal] += normal
    change = np.zeros(K, dtype=bool)
    change[changes] = True

    found = np.zeros((B, K))
    rows, beta, sign = np.arange(B), np.zeros((B, K)), np.zeros((B, K))
    while len(rows):
        free = ~change | (sign != 0)
        system = gram * (free[:, :, None] & free[:, None])
        system[:, diagonal, diagonal] += ~free
        target = np.linalg.solve(system, ((cross - sign / CHANGEPOINT_SCALE) * free)[..., None])[..., 0]
        crossing = (sign != 0) & (target * sign <= 0)
        share = np.where(crossing, beta / np.where(crossing & (beta != target), beta - target, 1.0), np.inf)
        each, first = np.arange(len(rows)), share.argmin(axis=1)
        short = crossing.any(axis=1)
        beta = np.where(short[:, None], beta + np.where(short, share[each, first], 0.0)[:, None] * (target - beta), target)
        beta[each[short], first[short]] = sign[each[short], first[short]] = 0.0

        pull = cross - (gram @ beta[..., None])[..., 0]
        excess = np.where(change & (sign == 0), np.abs(pull) * CHANGEPOINT_SCALE - 1.0, -np.inf)
        most = excess.argmax(axis=1)
        wanted = ~short & (excess[each, most] > TOLERANCE)
        sign[each[wanted], most[wanted]] = np.sign(pull[each[wanted], most[wanted]])
        # a change that turns back at once was wanted by rounding errors only
        ended = np.where(short, share[each, first] <= 0.0, ~wanted)
        if ended.any():
            # Below SMALLEST_CHANGE the Laplace prior is rounded off to a parabola, so changes at zero still give way a little.
            system = gram[ended]
            system[:, diagonal, diagonal] += (change & (sign[ended] == 0)) / (SMALLEST_CHANGE * CHANGEPOINT_SCALE)
            found[rows[ended]] = np.linalg.solve(system, (cross[ended] - sign[ended] / CHANGEPOINT_SCALE)[..., None])[..., 0]
            rows, beta, sign, gram, cross = (x[~ended] for x in (rows, beta, sign, gram, cross))
    return found


def _changepoints(n):
    """How many changepoints a series of n values has."""
    return min(CHANGEPOINTS, max(int(np.floor(n * CHANGEPOINT_RANGE)) - 1, 0))


def _fit_chunk(items):
    """The next value of each series (y, t). All have equally many changepoints."""
    lens = np.array([len(y) for y, _ in items])
    B, M, k = len(items), lens.max(), _changepoints(lens[0])
    scale = np.array([np.max(np.abs(y)) for y, _ in items])
    unit = np.where(scale == 0, 1.0, scale)
    z, months = np.zeros((B, M)), np.zeros((B, M + 1), dtype=np.int64)
    for j, (y, t) in enumerate(items):
        z[j, : len(y)] = y / unit[j]
        months[j, : len(t)], months[j, len(t) :] = t, t[-1] + 1
    sigma = np.array([_noise_scale(row[:n]) for row, n in zip(z, lens)])
    days = month_days(months)
    each = np.arange(B)
    t0 = days[:, 0]
    span = np.maximum(days[each, lens - 1] - t0, 1.0)
    hist = np.floor(lens * CHANGEPOINT_RANGE).astype(int)
    places = np.linspace(0, np.maximum(hist - 1, 0), k + 1).round().astype(int)[1:].T
    X = _features(days, t0, span, (days[each[:, None], places] - t0[:, None]) / span[:, None])
    ahead = X[each, lens]
    X = X[:, :M] * (np.arange(M) < lens[:, None])[..., None]
    beta = _posterior_modes(X, z, sigma, slice(2, 2 + k))
    return ((ahead * beta).sum(axis=1) * scale,)


def forecast_additive(ys, ts, metric=None, keys=None):
    out = np.full(len(ys), np.nan)
    alike = {}
    for i in sorted((i for i, y in enumerate(ys) if len(y) >= 2 and np.all(np.isfinite(y))), key=lambda i: len(ys[i])):
        alike.setdefault(_changepoints(len(ys[i])), []).append(i)
    for same in alike.values():
        for s in range(0, len(same), CHUNK):
            idx = same[s : s + CHUNK]
            out[idx] = fit_apart(_fit_chunk, [(ys[i], ts[i]) for i in idx], 1)[0]
    return out
