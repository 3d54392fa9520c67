"""Parameter searches: they end at the best point, use everything they are given, and fail alone."""

import itertools

import numpy as np
import pytest

from monthcast.models import additive, kernel, search, seasonal, smoothing

MONTHS = np.arange(2015 * 12, 2015 * 12 + 120)


def walks(count, shortest, longest, seed=4):
    """Made-up monthly series: random walks with a yearly wave."""
    draw = np.random.default_rng(seed)
    lengths = draw.integers(shortest, longest, count)
    return [500 + draw.normal(size=n).cumsum() * 20 + draw.uniform(0, 40) * np.sin(np.arange(n) * np.pi / 6) for n in lengths]


def test_search_follows_a_curved_valley_and_stops_at_the_box():
    def valley(rows, x):
        a, b = x.T
        return (1 - a) ** 2 + 100 * (b - a * a) ** 2, np.column_stack([2 * (a - 1) - 400 * a * (b - a * a), 200 * (b - a * a)])

    start = np.array([[-1.2, 1.0], [0.0, 0.0], [1.9, -1.9]])
    value, x = search.minimise(valley, start, np.full(2, -2.0), np.full(2, 2.0), gain=1e-14)
    np.testing.assert_allclose(x, 1.0, atol=1e-4)
    value, x = search.minimise(valley, start[:2], np.full(2, -2.0), np.array([0.5, 2.0]), gain=1e-14)
    np.testing.assert_allclose(x, [[0.5, 0.25]] * 2, atol=1e-4)


def test_separate_minima_and_their_best():
    grid = np.array([[[3, 1, 3], [4, 3, 3], [3, 2, 0.5]], [[np.inf] * 3] * 3])
    series, point = search.separate_minima(grid, 3)
    assert series.tolist() == [0, 0] and point.tolist() == [8, 1]
    value, x = search.best_of(series, np.array([2.0, 1.0]), np.array([[8.0], [1.0]]), 2)
    assert value.tolist() == [1.0, np.inf] and x[0, 0] == 1.0 and np.isnan(x[1, 0])


def test_seasonal_fit_is_no_worse_than_a_dense_grid(monkeypatch):
    series = sorted(walks(200, 20, 90), key=len)
    found = {}
    best_of = seasonal.best_of
    monkeypatch.setattr(seasonal, "best_of", lambda *a: found.setdefault("best", best_of(*a)))
    kernel("sarima")(series)
    W = seasonal._packed([seasonal.seasonal_diff(y) for y in series])
    W = W / np.sqrt((W * W).mean(axis=0))
    dense = np.full(len(series), np.inf)
    for x in itertools.product(np.linspace(-0.99, 0.99, 7), repeat=4):
        errors, _ = seasonal._residuals(W, np.repeat(np.array(x)[:, None], len(series), axis=1))
        dense = np.minimum(dense, (errors**2).sum(axis=0))
    assert np.all(found["best"][0] <= len(W) * np.log(dense / len(W)) + 1e-6)


def test_regressors_are_estimated_with_the_arma_terms():
    draw = np.random.default_rng(8)
    t = MONTHS[np.sort(draw.choice(120, 100, replace=False))]
    season = seasonal.calendar_matrix(t)
    noise = np.zeros(100)
    for k in range(1, 100):
        noise[k] = 0.7 * noise[k - 1] + draw.normal()
    y = season @ [30.0, 5.0] + noise
    w, x = seasonal.seasonal_diff(y), seasonal.seasonal_diff(season.T)
    params = np.array([[0.2], [0.0], [-0.8], [-0.8]])
    rest, beta = seasonal._without_regressors(w[:, None], x.T[:, :, None], params)
    np.testing.assert_allclose(beta[:, 0], [30, 5], atol=4.0)

    def loss(b):
        return (seasonal._residuals((w - x.T @ b)[:, None], params)[0] ** 2).sum()

    own = loss(beta[:, 0])
    assert all(own <= loss(beta[:, 0] + step) for step in 0.01 * np.vstack([np.eye(2), -np.eye(2)]))
    assert abs(kernel("sarimax")([y], [t])[0] - seasonal.calendar_matrix([t[-1] + 1])[0] @ [30.0, 5.0]) < 8


def test_a_failed_solve_gives_null_for_that_series_only(monkeypatch):
    gaps = np.delete(MONTHS, [30, 31, 50])[:60]
    series = walks(3, 60, 61)
    want = kernel("sarimax")(series, [gaps] * 3)
    whole = seasonal._fit_chunk
    monkeypatch.setattr(seasonal, "_fit_chunk", lambda chunk: _fail_on(series[1], chunk, whole))
    got = kernel("sarimax")(series, [gaps] * 3)
    assert np.isfinite(want).all() and np.isnan(got[1])
    np.testing.assert_allclose(got[[0, 2]], want[[0, 2]], rtol=1e-6)


def _fail_on(series, chunk, fit):
    if any(np.array_equal(w, seasonal.seasonal_diff(series)) for w, _, _ in chunk):
        raise np.linalg.LinAlgError
    return fit(chunk)


def test_smoothing_is_no_worse_than_a_dense_grid_and_does_not_depend_on_its_own(monkeypatch):
    series = sorted(walks(60, 12, 80), key=len)
    pred, loss = smoothing._fit_chunk(series)
    lens = np.array([len(y) for y in series])
    unit = [np.mean(np.abs(np.diff(y))) for y in series]
    Y = np.stack([np.concatenate([np.zeros(lens[-1] - len(y)), y / u]) for y, u in zip(series, unit)])
    growth = 0.1 / np.sqrt(np.abs(Y).sum(axis=1) / lens + 1e-9)
    levels = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
    dense = [smoothing._run(Y, lens, growth, np.tile(x, (60, 1)))[0] for x in itertools.product(levels, levels, levels, (0.5, 1.0), (-1.0, 0.0, 1.0))]
    assert np.sum(loss > np.min(dense, axis=0) + 1e-6) <= 1
    own = [smoothing._run(Y, lens, growth, np.tile(x, (60, 1)))[0] for x in itertools.product(*smoothing._LEVELS)]
    assert np.all(loss <= np.min(own, axis=0))
    monkeypatch.setattr(smoothing, "_LEVELS", ((0.2, 0.6, 0.8), (0.1, 0.45, 0.9), (0.1, 0.6, 0.9), (0.9,), (0.0,)))
    assert np.mean(np.abs(smoothing._fit_chunk(series)[1] - loss) <= 0.01 * loss) > 0.9


def test_more_passes_do_not_change_the_additive_forecast(monkeypatch):
    series = walks(40, 3, 100)
    times = [MONTHS[: len(y)] for y in series]
    first = kernel("additive")(series, times)
    monkeypatch.setattr(additive, "TOLERANCE", 1e-11)
    np.testing.assert_allclose(kernel("additive")(series, times), first, rtol=1e-4)


@pytest.mark.parametrize("model", ["additive", "lgt"])
def test_short_series_stay_near_their_values(model):
    series = [y[:n] for n in range(2, 26) for y in walks(4, 30, 31, seed=n)]
    got = kernel(model)(series, [MONTHS[5 : 5 + len(y)] for y in series])
    reach = np.array([np.ptp(y) + 0.15 * np.abs(y).max() for y in series])
    low, high = np.array([y.min() for y in series]), np.array([y.max() for y in series])
    assert np.all((got > low - reach) & (got < high + reach))


def test_seasonal_slopes_are_those_of_the_squared_errors():
    draw = np.random.default_rng(12)
    W, x = draw.normal(size=(40, 50)), draw.uniform(-0.9, 0.9, size=(4, 50))
    slopes = seasonal._slopes(W, seasonal._errors(W, x), x)
    for k, step in enumerate(1e-6 * np.eye(4)[:, :, None]):
        up, down = ((seasonal._errors(W, x + side * step) ** 2).sum(axis=0) for side in (1, -1))
        np.testing.assert_allclose(slopes[k], (up - down) / 2e-6, rtol=1e-4, atol=1e-3 * np.abs(up).max() ** 0.5)


def test_seasonal_errors_follow_the_recursion():
    draw = np.random.default_rng(13)
    w, x = draw.normal(size=40), np.array([0.3, -0.6, 0.8, -0.4])
    phi, Phi, th, Th = x
    past, e = np.concatenate([np.zeros(13), w]), np.zeros(53)
    for t in range(13, 53):
        ar = past[t] - phi * past[t - 1] - Phi * past[t - 12] + phi * Phi * past[t - 13]
        e[t] = ar - th * e[t - 1] - Th * e[t - 12] - th * Th * e[t - 13]
    np.testing.assert_allclose(seasonal._errors(w[:, None], x[:, None])[:, 0], e[13:], rtol=1e-9)


def test_regression_on_two_columns_has_the_smallest_factors():
    draw = np.random.default_rng(14)
    w, a, b = draw.normal(size=(3, 30, 5))
    b[:, 1] = -2.0 * a[:, 1]
    a[:, 2] = 0.0
    a[:, 3] = b[:, 3] = 0.0
    found = seasonal._regression(w, a, b)
    for k in range(5):
        want = np.linalg.lstsq(np.column_stack([a[:, k], b[:, k]]), w[:, k], rcond=1e-9)[0]
        np.testing.assert_allclose(found[:, k], want, atol=1e-12)
