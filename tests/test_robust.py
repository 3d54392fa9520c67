"""Large values, singular and failing fits, quoted fields and damaged stores."""

import numpy as np
import pytest

from monthcast.models import arima
from monthcast.models.adf import adf


def test_unit_root_statistic_ignores_level_and_unit():
    y = np.random.default_rng(1).normal(size=60).cumsum()
    tau = adf(y)[0]
    assert adf(y * 1e6)[0] == pytest.approx(tau, rel=1e-6)
    assert adf(y + 1e8)[0] == pytest.approx(tau, rel=1e-5)
    assert adf(np.arange(30.0)) is None or np.isfinite(adf(np.arange(30.0))[0])


def test_arima_reaches_the_best_of_a_dense_grid():
    draw = np.random.default_rng(2)
    series = [draw.normal(size=n).cumsum() * 50 for n in (8, 12, 25, 40, 70) for _ in range(6)]
    fit = arima.fit_arima(series)
    grid = np.linspace(-0.998, 0.998, 120)
    p, q = (g.ravel()[None] for g in np.meshgrid(grid, grid, indexing="ij"))
    for k, y in enumerate(series):
        packed = arima._pack([np.diff(y)])
        own = arima._objective(*packed, fit["phi"][k : k + 1, None], fit["theta"][k : k + 1, None])[0][0, 0]
        assert own <= arima._objective(*packed, p, q)[0].min() + 1e-6


def test_one_failing_fit_leaves_the_others(monkeypatch):
    whole = arima._fit_chunk

    def failing(diffs):
        if any(len(d) == 5 for d in diffs):
            raise np.linalg.LinAlgError
        return whole(diffs)

    monkeypatch.setattr(arima, "_fit_chunk", failing)
    series = [np.random.default_rng(k).normal(size=n) for k, n in enumerate((6, 9, 12))]
    assert np.isfinite(arima.fit_arima(series)["pred"]).tolist() == [False, True, True]
