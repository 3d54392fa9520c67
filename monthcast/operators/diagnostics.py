"""Per-series model diagnostics: fitted ARIMA parameters and the Dickey-Fuller stationarity test.

Both take ``series_table`` rows and fit every series inside ``mapInPandas`` on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import KEY
from .forecast import fit_parallelism


def _arima_rows(key: str):
    def run(batches):
        from ..models.arima import fit_arima

        for pdf in batches:
            ys = [np.asarray(a, dtype=np.float64) for a in pdf["ys"]]
            r = fit_arima(ys) if ys else {k: np.array([]) for k in ("phi", "theta", "sigma2", "pred")}
            yield pd.DataFrame({
                key: pdf[key], "metric": pdf["metric"], "n": pdf["n"].astype("int32"),
                "phi": r["phi"], "theta": r["theta"], "sigma2": r["sigma2"], "pred": r["pred"],
            })

    return run


def arima_parameters(series: DataFrame, min_n: int = 10, key: str = KEY) -> DataFrame:
    """(key, metric, n, phi, theta, sigma2, pred) for every series with at least ``min_n`` values."""
    s = series.where(F.col("n") >= min_n).select(key, "metric", "n", "ys")
    s = s.repartition(fit_parallelism(series.sparkSession), key)
    schema = f"`{key}` string, metric string, n int, phi double, theta double, sigma2 double, pred double"
    out = s.mapInPandas(_arima_rows(key), schema)
    return out.select(key, "metric", "n", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("phi", "theta", "sigma2", "pred")])


def _adf_rows(key: str, alpha: float):
    def run(batches):
        from ..models.adf import adf_many

        for pdf in batches:
            stat, lag, pv, flag = [], [], [], []
            for r in adf_many(pdf["ys"].tolist()):
                tau, used, p = r if r is not None else (None, None, None)
                stat.append(tau)
                lag.append(used)
                pv.append(p)
                flag.append(None if p is None else bool(p < alpha))
            yield pd.DataFrame({
                key: pdf[key], "metric": pdf["metric"], "n": pdf["n"].astype("int32"),
                "statistic": pd.array(stat, dtype="Float64"), "used_lag": pd.array(lag, dtype="Int32"),
                "p_value": pd.array(pv, dtype="Float64"), "is_stationary": pd.array(flag, dtype="boolean"),
            })

    return run


def stationarity(series: DataFrame, alpha: float = 0.05, key: str = KEY) -> DataFrame:
    """(key, metric, n, statistic, used_lag, p_value, is_stationary) for every series."""
    s = series.select(key, "metric", "n", "ys").repartition(fit_parallelism(series.sparkSession), key)
    schema = (
        f"`{key}` string, metric string, n int, statistic double, used_lag int, p_value double, is_stationary boolean"
    )
    return s.mapInPandas(_adf_rows(key, alpha), schema)
