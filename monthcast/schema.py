"""Names and constants shared by every job: the key, the metrics, the models, the page defaults."""

from __future__ import annotations

KEY = "Game"
DATE = "ds"

# The five listing metrics, in the fixed order used for targets and output columns.
METRICS = ("Avg_viewers", "Peak_viewers", "Avg_viewer_ratio", "Hours_watched", "Hours_streamed")

# Metrics that cannot be negative; the additive and LGT forecasts are clamped at 0 for these.
NONNEGATIVE_METRICS = ("Avg_viewers", "Peak_viewers", "Hours_watched", "Hours_streamed")

# Model names as the dashboard offers them, in menu order.
MODEL_NAMES = ("Naive", "Moving Average", "ARIMA", "SARIMA", "SARIMAX", "LSTM", "Prophet", "Orbit")

# Internal model codes for the names above.
MODEL_CODES = {
    "Naive": "naive",
    "Moving Average": "moving_average",
    "ARIMA": "arima",
    "SARIMA": "sarima",
    "SARIMAX": "sarimax",
    "LSTM": "lstm",
    "Prophet": "additive",
    "Orbit": "lgt",
}

# Smallest series length each model forecasts from; shorter series give a null forecast.
MIN_OBSERVATIONS = {
    "naive": 1,
    "moving_average": 1,
    "arima": 2,
    "sarima": 14,
    "sarimax": 14,
    "lstm": 9,
    "additive": 2,
    "lgt": 2,
}

# Dashboard default weights; competition is Hours_streamed_pred / 1000.
DEFAULT_WEIGHTS = {
    "Avg_viewers": 0.4,
    "Peak_viewers": 0.3,
    "Avg_viewer_ratio": 0.2,
    "Hours_watched": 0.05,
    "Hours_streamed": 0.05,
    "competition": 0.1,
}

# Default pick counts and the seed of the explore draw.
DEFAULT_TOP_N = 10
DEFAULT_RANDOM_N = 5
DEFAULT_SEED = 42

# Allowed pick counts on the dashboard.
TOP_N_RANGE = (1, 50)
RANDOM_N_RANGE = (0, 50)

MOVING_AVERAGE_WINDOW = 3
LSTM_WINDOW = 7

# Columns of the typed listing rows.
RAW_COLUMNS = ("Game", "Year", "Month", "Rank") + METRICS
LINEAGE_COLUMNS = ("src_file", "src_line", "loaded_at")


def pred_col(metric: str) -> str:
    return f"{metric}_pred"


def ordered_targets(targets) -> list[str]:
    """Known metric names from ``targets``, once each, in the fixed metric order."""
    wanted = set(targets or ())
    return [m for m in METRICS if m in wanted]
