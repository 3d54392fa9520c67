"""Per-series fitting kernels in NumPy.

Each kernel takes a batch of series (lists of value arrays and month-index arrays) and returns one
forecast per series, NaN where none can be made. Kernels run inside Spark tasks on Arrow batches; Spark
partitions the series and schedules the work.
"""

from __future__ import annotations


def kernel(model: str):
    if model == "arima":
        from .arima import forecast

        return forecast
    if model == "sarima":
        from .seasonal import forecast_sarima

        return forecast_sarima
    if model == "sarimax":
        from .seasonal import forecast_sarimax

        return forecast_sarimax
    if model == "lgt":
        from .smoothing import forecast_lgt

        return forecast_lgt
    if model == "additive":
        from .additive import forecast_additive

        return forecast_additive
    if model == "lstm":
        from .lstm import forecast_lstm

        return forecast_lstm
    raise ValueError(f"no fitting kernel for {model!r}")
