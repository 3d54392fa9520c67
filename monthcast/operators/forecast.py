"""One-step forecasts of every (game, metric) series, by model.

Every model reads the per-game histories (one row per eligible game, bounded arrays), so a forecast
table keeps the key partitioning of the histories and needs no join or pivot:

* Naive and moving average are pure array expressions (whole-stage codegen, no Python).
* Fitted models run in ``mapInPandas`` over Arrow batches of whole games. Inside a task, all series of
  a batch are fitted together by vectorised NumPy kernels (``monthcast.models``). The histories are
  first spread over a fixed number of partitions, since fits are CPU-bound while the input is small,
  and adaptive execution would otherwise merge it into few tasks.

A failed fit gives a null forecast for its own series only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import (
    DATE, KEY, METRICS, MIN_OBSERVATIONS, MODEL_CODES, MOVING_AVERAGE_WINDOW, NONNEGATIVE_METRICS, ordered_targets, pred_col,
)
from .panel import eligible
from .series import series_struct

NATIVE_MODELS = ("naive", "moving_average")
FITTED_MODELS = ("arima", "sarima", "sarimax", "lstm", "additive", "lgt")
CLAMPED_MODELS = ("additive", "lgt")
SEEDED_MODELS = ("lstm",)


def model_code(name: str | None) -> str:
    """The model selected by a dashboard name; names match exactly, anything else selects naive."""
    return MODEL_CODES.get(name, "naive") if isinstance(name, str) else "naive"


def model_code_column(name: Column) -> Column:
    """Column form of ``model_code``."""
    cases = None
    for label, code in MODEL_CODES.items():
        hit = name == F.lit(label)
        cases = F.when(hit, F.lit(code)) if cases is None else cases.when(hit, F.lit(code))
    return cases.otherwise(F.lit("naive"))


def observed_values(metric: str) -> Column:
    """ARRAY<DOUBLE> of the metric's non-null values in month order."""
    return series_struct(metric)["ys"]


def naive_of(ys: Column) -> Column:
    """The last value of a series array; null when it is empty."""
    return F.when(F.size(ys) > 0, F.element_at(ys, -1))


def moving_average_of(ys: Column, window: int = MOVING_AVERAGE_WINDOW) -> Column:
    """Mean of the last ``window`` values (observations, not months), of all when fewer; null if none.

    The values are summed oldest first, then divided by their count.
    """
    tail = F.slice(ys, F.greatest(F.size(ys) - (window - 1), F.lit(1)), window)
    total = F.aggregate(tail, F.lit(0.0), lambda acc, y: acc + y)
    return F.when(F.size(ys) > 0, total / F.size(tail))


def naive_expr(metric: str) -> Column:
    return naive_of(observed_values(metric))


def moving_average_expr(metric: str, window: int = MOVING_AVERAGE_WINDOW) -> Column:
    return moving_average_of(observed_values(metric), window)


def _native_pred(model: str, ys: Column, window: int) -> Column:
    return naive_of(ys) if model == "naive" else moving_average_of(ys, window)


def native_forecasts(
    histories: DataFrame, targets, model: str, key: str = KEY, window: int = MOVING_AVERAGE_WINDOW, carry=(),
) -> DataFrame:
    """Naive or moving-average forecasts. Each series array is built once, in its own projection, and
    the forecasts read it from there (array lambdas are interpreted, so they are not repeated)."""
    carried = [name for name, _, _ in carry]
    series = eligible(histories).select(
        key, *[observed_values(m).alias(f"_ys_{m}") for m in targets], *[c.alias(name) for name, c, _ in carry]
    )
    cols = [_native_pred(model, F.col(f"_ys_{m}"), window).alias(pred_col(m)) for m in targets]
    return series.select(key, *cols, *carried)


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def fit_inputs(histories: DataFrame, targets, key: str = KEY, with_meta: bool = False, carry=()) -> DataFrame:
    """Per eligible game: for each target, its values ``y_<m>`` and month indices ``t_<m>``.

    With ``with_meta`` each target also carries its series length ``n_<m>`` and last month ``d_<m>``.
    """
    cols = []
    for m in targets:
        s = series_struct(m)
        cols.append(s["ys"].alias(f"y_{m}"))
        cols.append(F.transform(s["dss"], _month_index).alias(f"t_{m}"))
        if with_meta:
            cols.extend(_series_meta(m))
    cols.extend(c.alias(name) for name, c, _ in carry)
    return eligible(histories).select(key, *cols)


def _series_meta(metric: str) -> list[Column]:
    obs = F.filter("hist", lambda x: x[metric].isNotNull())
    return [F.size(obs).alias(f"n_{metric}"), F.try_element_at(obs, F.lit(-1))[DATE].alias(f"d_{metric}")]


def _fit_batches(model: str, targets: list[str], key: str, params: dict, passthrough=()):
    def run(batches):
        from ..models import kernel

        fit = kernel(model)
        for pdf in batches:
            out = {key: pdf[key]}
            for c in passthrough:
                out[c] = pdf[c]
            keys = pdf[key].tolist()
            # Fits are vectorised over series, so all metrics go together, unless a model draws its random numbers by metric.
            for group in [[m] for m in targets] if model in SEEDED_MODELS else [targets]:
                ys = [np.asarray(a, dtype=np.float64) for m in group for a in pdf[f"y_{m}"]]
                ts = [np.asarray(a, dtype=np.int64) for m in group for a in pdf[f"t_{m}"]]
                preds = np.full(len(ys), np.nan)
                if ys:
                    preds = np.asarray(fit(ys, ts, metric=group[0], keys=keys * len(group), **params), dtype=np.float64)
                out.update(zip(map(pred_col, group), preds.reshape(len(group), -1)))
            yield pd.DataFrame(out)

    return run


def fit_parallelism(spark) -> int:
    """Partitions for fits: the session's shuffle partitions, which the cluster sizes by its data, but two for each core at least."""
    return max(int(spark.sparkContext.defaultParallelism) * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def fitted_forecasts(
    histories: DataFrame, targets, model: str, key: str = KEY, partitions: int | None = None, with_meta: bool = False,
    carry=(), **params,
) -> DataFrame:
    """Forecast table of a fitted model, computed on the executors.

    With ``with_meta`` each target also carries its series length ``n_<m>`` and last month ``d_<m>``.
    ``carry`` is a list of (name, column over the histories, SQL type) passed through beside the key.
    """
    targets = list(targets)
    inputs = fit_inputs(histories, targets, key, with_meta, carry)
    n = partitions or fit_parallelism(histories.sparkSession)
    inputs = inputs.repartition(n, key)
    schema = f"`{key}` string" + "".join(f", `{pred_col(m)}` double" for m in targets)
    meta_cols = [c for m in targets for c in (f"n_{m}", f"d_{m}")] if with_meta else []
    schema += "".join(f", `n_{m}` int, `d_{m}` date" for m in targets) if with_meta else ""
    meta_cols += [name for name, _, _ in carry]
    schema += "".join(f", `{name}` {sql_type}" for name, _, sql_type in carry)
    out = inputs.mapInPandas(_fit_batches(model, targets, key, params, meta_cols), schema)
    cols = [F.col(c) for c in meta_cols]
    for m in targets:
        p = F.when(F.abs(pred_col(m)) < F.lit(float("inf")), F.col(pred_col(m)))
        if model in CLAMPED_MODELS:
            p = clamp_nonnegative(p, m)
        cols.append(p.alias(pred_col(m)))
    return out.select(key, *cols)


def _quantile(values: Column, q: float) -> Column:
    """Quantile of a sorted array, interpolated linearly between its neighbours."""
    place = (F.size(values) - 1) * F.lit(q)
    low = F.floor(place).cast("int")
    return F.get(values, low) + (F.get(values, F.ceil(place).cast("int")) - F.get(values, low)) * (place - low)


def forecast_ranges(series: DataFrame, key: str = KEY, window: int = MOVING_AVERAGE_WINDOW) -> DataFrame:
    """(key, metric, pred, low, high, errors): moving-average forecasts with the range of their past errors around them.

    Each value from the second on is compared with the forecast made before it. ``low`` and ``high`` add the 10% and the 90%
    quantile of these ``errors`` to the forecast; both are null where there are none.
    """
    def error(i):
        return F.element_at("ys", i) - moving_average_of(F.slice("ys", F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window))), window)

    places = F.when(F.col("n") > 1, F.sequence(F.lit(2), F.col("n"))).otherwise(F.array().cast("array<int>"))
    s = series.select(key, "metric", moving_average_of(F.col("ys"), window).alias("pred"), F.array_sort(F.transform(places, error)).alias("_errors"))
    return s.select(
        key, "metric", "pred", *[(F.col("pred") + _quantile(F.col("_errors"), q)).alias(name) for name, q in (("low", 0.1), ("high", 0.9))],
        F.size("_errors").alias("errors"),
    )


def clamp_nonnegative(pred: Column, metric: str) -> Column:
    """A negative forecast of a non-negative metric becomes 0; the viewer ratio is never clamped."""
    if metric not in NONNEGATIVE_METRICS:
        return pred
    return F.when(pred < 0, F.lit(0.0)).otherwise(pred)


def forecast_histories(
    histories: DataFrame, targets, model: str = "naive", key: str = KEY, carry=(), **params,
) -> DataFrame:
    """Forecast table (key, <metric>_pred..., carried columns) of one model from per-game histories."""
    targets = ordered_targets(targets) if targets is not None else list(METRICS)
    if model in NATIVE_MODELS:
        return native_forecasts(histories, targets, model, key, carry=carry, **params)
    if model in FITTED_MODELS:
        return fitted_forecasts(histories, targets, model, key, carry=carry, **params)
    raise ValueError(f"unknown model code {model!r}")


def forecast_by_name(histories: DataFrame, name: str | None, targets, key: str = KEY) -> DataFrame:
    """Run the model named as on the dashboard; unknown names, other case or None select naive."""
    return forecast_histories(histories, targets, model_code(name), key)


def eligibility(series: DataFrame, key: str = KEY) -> DataFrame:
    """Per eligible game and metric: length, last and next month, and per model 'ok' or 'too_short'."""
    last = F.when(F.col("n") > 0, F.element_at("dss", -1))
    cols = [
        F.when(F.col("n") >= F.lit(need), F.lit("ok")).otherwise(F.lit("too_short")).alias(f"status_{code}")
        for code, need in MIN_OBSERVATIONS.items()
    ]
    ordered = ["naive", "moving_average", "arima", "sarima", "sarimax", "lstm", "additive", "lgt"]
    out = series.select(key, "metric", "n", last.alias("last_ds"), F.add_months(last, 1).alias("next_ds"), *cols)
    return out.select(key, "metric", "n", "last_ds", "next_ds", *[f"status_{c}" for c in ordered])


def forecast_long(histories: DataFrame, targets, model: str, key: str = KEY, carry=()) -> DataFrame:
    """Long forecasts (key, metric, forecast_ds, pred, n_obs, status) of one model.

    forecast_ds is the month after each series' own last value; status is 'ok', 'too_short' or
    'failed' (long enough, but the fit gave no finite value). ``carry`` as in ``fitted_forecasts``.
    """
    targets = ordered_targets(targets)
    carried = [name for name, _, _ in carry]
    if model in NATIVE_MODELS:
        series = eligible(histories).select(
            key, *[observed_values(m).alias(f"_ys_{m}") for m in targets], *[c for m in targets for c in _series_meta(m)],
            *[c.alias(name) for name, c, _ in carry],
        )
        wide = series.select(
            key, *[_native_pred(model, F.col(f"_ys_{m}"), MOVING_AVERAGE_WINDOW).alias(pred_col(m)) for m in targets],
            *[c for m in targets for c in (f"n_{m}", f"d_{m}")], *carried,
        )
    else:
        wide = fitted_forecasts(histories, targets, model, key, with_meta=True, carry=carry)
    need = MIN_OBSERVATIONS[model]
    cells = F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.when(F.col(f"n_{m}") > 0, F.add_months(F.col(f"d_{m}"), 1)).alias("forecast_ds"),
            F.col(pred_col(m)).alias("pred"),
            F.col(f"n_{m}").cast("int").alias("n_obs"),
        )
        for m in targets
    ])
    out = wide.select(key, *carried, F.explode(cells).alias("c")).select(key, "c.*", *carried)
    status = (
        F.when(F.col("n_obs") < need, F.lit("too_short")).when(F.col("pred").isNull(), F.lit("failed")).otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


__all__ = [
    "DATE", "clamp_nonnegative", "eligibility", "fit_inputs", "fitted_forecasts", "forecast_by_name",
    "forecast_histories", "forecast_long", "model_code", "model_code_column", "moving_average_expr", "naive_expr",
]
