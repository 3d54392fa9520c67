"""A quasi-Newton search (BFGS) inside a box, for many small problems at once.

The fitting kernels minimise a few parameters for each of thousands of short series. Here every search is one row
of an array, so that a step of all searches costs one vectorised pass over the series. Each search ends by itself,
when its steps no longer lower the value.
"""

from __future__ import annotations

import numpy as np

LONGEST_STEP = 1.0
ENOUGH = 1e-4
SMALLEST_GAIN = 1e-9
SHORTEST_STEP = 1e-9


def minimise(evaluate, x, low, high, gain=SMALLEST_GAIN):
    """Descend from every row of ``x`` (L, K) within ``low`` and ``high`` (K,). Returns (values, x).

    ``evaluate(rows, x)`` gives the values (R,) and slopes (R, K) of the searches numbered ``rows`` at ``x`` (R, K).
    A search ends when a step from a fresh start of its curvature estimate gains less than ``gain``.
    Values that are not finite count as infinitely high.
    """
    x = np.clip(np.asarray(x, dtype=np.float64), low, high)
    count, width = x.shape
    value, slope = evaluate(np.arange(count), x)
    curve = np.broadcast_to(np.eye(width), (count, width, width)).copy()
    fresh = np.ones(count, dtype=bool)
    length = np.ones(count)
    rows = np.flatnonzero(np.isfinite(value) & np.isfinite(slope).all(axis=1))
    while len(rows):
        at, g = x[rows], slope[rows]
        free = ~(((at <= low) & (g > 0)) | ((at >= high) & (g < 0)))
        g_free = np.where(free, g, 0.0)
        move = -np.einsum("rij,rj->ri", curve[rows], g_free) * free
        size = np.abs(move).max(axis=1)
        move *= (np.minimum(1.0, LONGEST_STEP / np.maximum(size, 1e-300)) * length[rows])[:, None]
        trial = np.clip(at + move, low, high)
        step = trial - at
        expected = (g * step).sum(axis=1)
        new_value, new_slope = evaluate(rows, trial)
        usable = np.isfinite(new_value) & np.isfinite(new_slope).all(axis=1)
        better = usable & (new_value <= value[rows] + ENOUGH * np.minimum(expected, 0.0)) & (expected < 0)

        won = rows[better]
        gained = value[won] - new_value[better]
        change = (new_slope[better] - slope[won]) * free[better]  # what a parameter at its limit feels says nothing about the others
        curve[won] = _updated(curve[won], step[better], change, fresh[won])
        x[won], value[won], slope[won], length[won] = trial[better], new_value[better], new_slope[better], 1.0
        length[rows[~better]] *= 0.25

        stuck = np.zeros(len(rows), dtype=bool)
        stuck[better] = gained < gain
        stuck[~better] = np.abs(step[~better]).max(axis=1, initial=0.0) < SHORTEST_STEP
        ended = stuck & fresh[rows]
        fresh[won] = False
        again = rows[stuck & ~ended]
        curve[again], fresh[again], length[again] = np.eye(width), True, 1.0
        rows = rows[~ended]
    return np.where(np.isfinite(value), value, np.inf), x


def _updated(curve, step, change, first):
    """The inverse curvature after a step that changed the slope. Where the way gets steeper, the next steps grow instead."""
    along = (step * change).sum(axis=1)
    useful = along > 1e-14
    along = np.where(useful, along, 1.0)
    scale = along / np.maximum((change * change).sum(axis=1), 1e-300)
    curve = np.where((first & useful)[:, None, None], scale[:, None, None] * np.eye(step.shape[1]), curve)
    turned = np.eye(step.shape[1]) - step[:, :, None] * change[:, None, :] / along[:, None, None]
    new = turned @ curve @ turned.transpose(0, 2, 1) + step[:, :, None] * step[:, None, :] / along[:, None, None]
    return np.where(useful[:, None, None], new, 4.0 * curve)


def separate_minima(grid_values, starts):
    """The lowest points of a grid that none of their neighbours along an axis undercuts.

    ``grid_values`` is (B, n1, n2, ...). Returns (series, point) index arrays, up to ``starts`` points a series, where
    point numbers the grid's points in order. A series without any finite value has none.
    """
    B = grid_values.shape[0]
    values = np.where(np.isfinite(grid_values), grid_values, np.inf)
    lowest = np.isfinite(values)
    for axis in range(1, values.ndim):
        padded = np.pad(values, [(1, 1) if a == axis else (0, 0) for a in range(values.ndim)], constant_values=np.inf)
        n = values.shape[axis]
        for side in (0, 2):
            lowest &= values <= np.take(padded, np.arange(side, side + n), axis=axis)
    ranked = np.where(lowest, values, np.inf).reshape(B, -1)
    order = np.argsort(ranked, axis=1, kind="stable")[:, :starts]
    series, place = np.nonzero(np.isfinite(np.take_along_axis(ranked, order, axis=1)))
    return series, order[series, place]


def best_of(series, values, x, count):
    """The lowest value of each series among its searches, and where it lies; infinity and NaN for a series without one."""
    best, where = np.full(count, np.inf), np.full((count, x.shape[1]), np.nan)
    order = np.lexsort((values, series))
    first = order[np.unique(series[order], return_index=True)[1]]
    best[series[first]], where[series[first]] = values[first], x[first]
    return best, where


def fit_apart(fit, items, results):
    """``fit(items)``: ``results`` arrays with a row per item. If that fails, each item alone, so that only failing ones get NaN."""
    try:
        return fit(items)
    except (FloatingPointError, ValueError, np.linalg.LinAlgError):
        if len(items) == 1:
            return (np.full(1, np.nan),) * results
        return tuple(np.concatenate(part) for part in zip(*(fit_apart(fit, [item], results) for item in items)))
