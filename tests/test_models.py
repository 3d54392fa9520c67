"""Fitting kernels on series with known answers (no Spark needed)."""

import numpy as np
import pytest

from monthcast.models import kernel
from monthcast.models.adf import adf, mackinnon_p
from monthcast.models.arima import fit_arima
from monthcast.models import lstm as L

T48 = np.arange(2019 * 12, 2019 * 12 + 48)
T72 = np.arange(2018 * 12, 2018 * 12 + 72)
T24 = np.arange(2020 * 12, 2020 * 12 + 24)
T36 = np.arange(2020 * 12, 2020 * 12 + 36)
CONST = np.full(36, 50.0)
LINE = 10 + 2.0 * np.arange(48)
t = np.arange(72)
SEASON = 100 + t + 10 * np.sin(2 * np.pi * t / 12)
FALL = 235 - 10.0 * np.arange(24)


@pytest.mark.parametrize("model", ["sarima", "sarimax"])
def test_seasonal_models_recover_exact_answers(model):
    got = kernel(model)([CONST, LINE, SEASON, FALL], [T36, T48, T72, T24], metric="Avg_viewers", keys=list("abcd"))
    np.testing.assert_allclose(got, [50, 106, 172, -5], atol=1e-6)


def test_additive_follows_trend_and_season():
    got = kernel("additive")([CONST, LINE, SEASON], [T36, T48, T72], metric="Avg_viewers", keys=list("abc"))
    np.testing.assert_allclose(got, [50, 106, 172], rtol=0.01)


def test_lgt_stays_near_trend():
    got = kernel("lgt")([CONST, LINE, SEASON], [T36, T48, T72], metric="Avg_viewers", keys=list("abc"))
    np.testing.assert_allclose(got, [50, 106, 172], rtol=0.05)


def test_short_series_give_no_forecast():
    short = [np.arange(n, dtype=float) for n in (1, 2, 7, 8, 9, 13, 14)]
    ts = [np.arange(len(y)) + 24000 for y in short]
    sarima = kernel("sarima")(short, ts)
    assert np.isnan(sarima[:6]).all() and np.isfinite(sarima[6])
    lstm = kernel("lstm")(short, ts, metric="m", keys=[str(i) for i in range(7)])
    assert np.isnan(lstm[:4]).all() and np.isfinite(lstm[4:]).all()


def test_arima_recovers_parameters_of_a_simulated_series():
    rng = np.random.default_rng(7)
    e = rng.normal(size=600)
    w = np.zeros(600)
    for k in range(1, 600):
        w[k] = 0.6 * w[k - 1] + e[k] + 0.3 * e[k - 1]
    r = fit_arima([np.cumsum(w[100:])])
    assert abs(r["phi"][0] - 0.6) < 0.1 and abs(r["theta"][0] - 0.3) < 0.1


def test_arima_edge_cases():
    r = fit_arima([np.array([1.0]), np.array([5.0, 5.0, 5.0]), np.array([1.0, 2.0])])
    assert np.isnan(r["pred"][0])
    assert r["pred"][1] == 5.0 and np.isnan(r["phi"][1])
    assert abs(r["pred"][2] - 2.0) < 1e-3


def _arma_objective(w, phi, th):
    m = len(w)
    v = (1 + 2 * phi * th + th * th) / (1 - phi * phi)
    wh, S, Lg = 0.0, 0.0, 0.0
    for x in w:
        e = x - wh
        S += e * e / v
        Lg += np.log(v)
        wh = phi * x + th * e / v
        v = 1 + th * th - th * th / v
    return m * np.log(S / m) + Lg


def test_arima_beats_a_brute_force_grid():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=60)) * 10 + 500
    r = fit_arima([y])
    w = np.diff(y)
    grid = np.linspace(-0.98, 0.98, 50)
    best = min(_arma_objective(w, a, b) for a in grid for b in grid)
    assert _arma_objective(w, r["phi"][0], r["theta"][0]) <= best + 1e-6


def test_mackinnon_p_values():
    assert abs(mackinnon_p(-2.86) - 0.05) < 0.002
    assert abs(mackinnon_p(-3.43) - 0.01) < 0.001
    assert mackinnon_p(-20) == 0.0 and mackinnon_p(3) == 1.0


def test_adf_separates_noise_from_random_walks():
    rng = np.random.default_rng(11)
    noise = [adf(rng.normal(size=200)) for _ in range(40)]
    walks = [adf(np.cumsum(rng.normal(size=200))) for _ in range(40)]
    assert sum(r[2] < 0.05 for r in noise) >= 38
    assert sum(r[2] < 0.05 for r in walks) <= 8
    assert adf(CONST) is None and adf(np.array([1.0, 2.0, 3.0])) is None


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = [np.stack([p]) for p in L.init_params(rng, units=4, dtype=np.float64)]
    X = rng.uniform(size=(1, 3, 7))
    Y = rng.uniform(size=(1, 3))

    def loss(ps):
        out, _ = L.forward(ps, X)
        return np.mean((out - Y) ** 2)

    out, cache = L.forward(params, X)
    grads = L.backward(params, X, cache, 2 * (out - Y) / 3)
    for k in range(5):
        flat = params[k].reshape(-1)
        g = grads[k].reshape(-1)
        for i in range(0, flat.size, max(flat.size // 7, 1)):
            old = flat[i]
            flat[i] = old + 1e-6
            up = loss(params)
            flat[i] = old - 1e-6
            down = loss(params)
            flat[i] = old
            num = (up - down) / 2e-6
            assert abs(num - g[i]) <= 1e-5 * max(1.0, abs(num))


def test_lstm_is_reproducible_and_independent_of_batching():
    rng = np.random.default_rng(5)
    ys = [np.cumsum(rng.normal(size=n)) + 50 for n in (9, 20, 40)]
    keys = ["a", "b", "c"]
    one = L.forecast_lstm(ys, keys=keys, metric="Avg_viewers")
    rev = L.forecast_lstm(ys[::-1], keys=keys[::-1], metric="Avg_viewers")[::-1]
    np.testing.assert_allclose(one, rev, rtol=1e-5)


def test_lstm_passes_reuse_their_arrays():
    rng = np.random.default_rng(1)
    params = [np.stack([p]) for p in L.init_params(rng, units=4)]
    space = L.workspace(1, 3, 7, 4)
    for _ in range(2):
        X = rng.uniform(size=(1, 3, 7)).astype(np.float32)
        out, cache = L.forward(params, X, space)
        assert cache is space
        np.testing.assert_array_equal(out, L.forward(params, X)[0])
        for got, want in zip(L.backward(params, X, cache, out), L.backward(params, X, L.forward(params, X)[1], out)):
            np.testing.assert_array_equal(got, want)


def test_additive_finds_the_mode_with_few_systems(monkeypatch):
    from monthcast.models import additive as A

    rng = np.random.default_rng(2)
    ys = [np.cumsum(np.cumsum(rng.normal(size=n))) + 50 for n in range(2, 82)]
    ts = [np.arange(len(y)) + 24000 for y in ys]
    solve, systems, fits = np.linalg.solve, [], []
    monkeypatch.setattr(np.linalg, "solve", lambda a, b: systems.append(len(a)) or solve(a, b))
    modes = A._posterior_modes
    monkeypatch.setattr(A, "_posterior_modes", lambda *given: fits.append((given, modes(*given))) or fits[-1][1])
    assert np.isfinite(A.forecast_additive(ys, ts)).all()
    assert sum(systems) < 60 * len(ys)
    for (X, z, sigma, changes), beta in fits:
        weight = np.full(X.shape[2], 1 / A.SEASON_SCALE**2)
        weight[:2], weight[changes] = 1 / A.TREND_SCALE**2, 0.0

        def loss(b):
            misfit = ((z - np.einsum("bmk,bk->bm", X, b)) ** 2).sum(axis=1) / sigma**2
            return misfit + b**2 @ weight + 2 * np.abs(b[:, changes]).sum(axis=1) / A.CHANGEPOINT_SCALE

        least = loss(beta)
        for k in range(X.shape[2]):
            for step in (-1e-3, 1e-3):
                assert (loss(beta + step * np.eye(X.shape[2])[k]) >= least - 1e-6 * np.maximum(1, least)).all()


def test_adf_tests_series_of_one_length_together(monkeypatch):
    from monthcast.models import adf as A

    rng = np.random.default_rng(4)
    ys = [np.cumsum(rng.normal(size=n)) for n in (4, 7, 12, 40, 90) for _ in range(50)] + [np.full(12, 3.0), np.array([1.0, np.nan] * 6)]
    alone = [A.adf(y) for y in ys]
    qr, calls = np.linalg.qr, []
    monkeypatch.setattr(np.linalg, "qr", lambda *a, **k: calls.append(1) or qr(*a, **k))
    together = A.adf_many(ys)
    assert len(calls) < 50 and together[-2:] == [None, None]
    for one, other in zip(alone, together):
        assert (one is None) == (other is None) and (one is None or one == pytest.approx(other, rel=1e-9))
    for y, got in zip(ys, together):  # the lag order with the lowest score by plain least squares
        if got is None:
            continue
        most, d = A._max_lag(len(y)), np.diff(y)
        rows = len(d) - most
        scores = []
        for p in range(min(most, rows - 3) + 1):
            X = np.column_stack([np.ones(rows), y[-rows - 1 : -1], *[d[most - j : len(d) - j] for j in range(1, p + 1)]])
            rest = d[-rows:] - X @ np.linalg.lstsq(X, d[-rows:], rcond=None)[0]
            scores.append(rows * np.log(rest @ rest / rows) + 2 * (p + 2))
        assert got[1] == int(np.argmin(scores))


@pytest.mark.parametrize("model", ["lgt", "arima"])
def test_many_series_share_one_search(model, monkeypatch):
    from monthcast.models import arima, smoothing

    module, counts = {"lgt": smoothing, "arima": arima}[model], []
    search = module.minimise
    monkeypatch.setattr(module, "minimise", lambda *given: counts.append(1) or search(*given))
    rng = np.random.default_rng(6)
    ys = [np.cumsum(rng.normal(size=n)) + 20 for n in rng.integers(5, 12, 1200)]
    got = kernel(model)(ys)
    assert len(counts) == 1
    np.testing.assert_allclose(got[:40], kernel(model)(ys[:40]), rtol=1e-5)
