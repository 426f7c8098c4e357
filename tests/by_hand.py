"""Naive reference implementations of computations that SQL cannot express. They share no code with the library."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq

DAY = timedelta(days=1)
JUNE = [date(2024, 6, day) for day in range(1, 31)]
TODAY = JUNE[-1]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def trades(data_dir: str) -> list[dict]:
    deduplicated = {
        row["tx_id"]: row for row in table(data_dir, "token_trades")
    }.values()
    non_null_rows = [
        row
        for row in deduplicated
        if None not in (row["contract_id"], row["ts"], row["price"])
    ]
    return [
        {**row, "day": row["ts"].date()}
        for row in non_null_rows
        if 0 <= row["price"] < math.inf
    ]


def load_closed_trades(data_dir: str) -> tuple[list[dict], date]:
    """Return the on-time trades in closed daily windows, and the day still open when the stream ends."""
    rows = [
        {**row, "open": (row["indexed_at"] - timedelta(hours=1)).date()}
        for row in trades(data_dir)
    ]
    open_day = max(row["open"] for row in rows)
    return [row for row in rows if row["open"] <= row["day"] < open_day], open_day


class PriceHistory:
    """Daily price history for a single contract."""

    def __init__(self, prices: dict[date, list[float]]):
        self.prices = prices
        self.medians = {day: statistics.median(prices[day]) for day in sorted(prices)}
        self.first = min(prices)

    def features(self, day: date) -> np.ndarray:
        """Return the forward-filled median price and the trade count for `day`."""
        return np.array(
            [
                self.medians[max(d for d in self.medians if d <= day)],
                len(self.prices.get(day, [])),
            ]
        )

    def last_median(self, day: date) -> float:
        return float(self.features(day - DAY)[0])

    def scaler(self, cutoff: date) -> tuple[np.ndarray, np.ndarray]:
        history = np.array(
            [
                self.features(self.first + n * DAY)
                for n in range((cutoff - self.first).days)
            ]
        )
        return history.min(axis=0), np.where(
            np.ptp(history, axis=0) > 0, np.ptp(history, axis=0), 1
        )

    def robust_scaler(self, cutoff: date) -> tuple[np.ndarray, np.ndarray]:
        recent_medians = [
            median for day, median in self.medians.items() if day < cutoff
        ][-15:]
        level = statistics.median(recent_medians) or self.relative_scaler(cutoff)[0]
        return np.array([level]), np.array([2 * level])

    def window(self, day: date, lookback: int, scaler: tuple) -> np.ndarray:
        return (
            np.array([self.features(day - lag * DAY) for lag in range(lookback, 0, -1)])
            - scaler[0]
        ) / scaler[1]

    def example_days(self, cutoff: date = date.max, lookback: int = 7) -> list[date]:
        return [
            day
            for day in self.medians
            if (day - self.first).days >= lookback and day < cutoff
        ]

    def examples(self, cutoff: date) -> tuple[list[np.ndarray], list[float]]:
        """Return the scaled price windows and labels before `cutoff`."""
        days = self.example_days(cutoff)
        if not days:
            return [], []
        center, scale = scaler = self.scaler(cutoff)
        labels = [(self.medians[day] - center[0]) / scale[0] for day in days]
        return [self.window(day, 7, scaler)[:, :1] for day in days], labels

    def forecast(
        self, model: dict, day: date, horizon: int = 1
    ) -> list[tuple[float, float]]:
        """Return a stored model's (scaled, price) forecasts starting at `day`, or an empty list if history is too short."""
        if self.first >= model["cutoff"] or (day - self.first).days < model["lookback"]:
            return []
        fit_scaler = (
            self.robust_scaler if model.get("scaling") == "robust" else self.scaler
        )
        center, scale = scaler = fit_scaler(model["cutoff"])
        inputs = self.window(day, model["lookback"], scaler)[
            :, : len(model["features"])
        ]
        outputs = []
        for _ in range(horizon):
            outputs.append(
                float(
                    lstm(
                        np.array(model["weights"]), model["hidden_units"], inputs[None]
                    )[0]
                )
            )
            inputs = np.vstack([inputs[1:], np.full(inputs.shape[1], outputs[-1])])
        return [(output, float(output * scale[0] + center[0])) for output in outputs]

    def relative_scaler(self, cutoff: date) -> tuple[float, float]:
        """Return the baseline price (median of positive daily medians) and the volatility before `cutoff`."""
        history = np.array(
            [median for day, median in self.medians.items() if day < cutoff]
        )
        baseline = np.median(history[history > 0]) if history.any() else 1.0
        return (
            baseline,
            len(history) > 1
            and np.quantile(np.abs(np.diff(np.log(history + baseline))), 0.8)
            or 1.0,
        )

    def relative_forecast(self, model: dict, day: date) -> float:
        """Predict the price for `day` from a window normalized by its own price level."""
        baseline, volatility = self.relative_scaler(model["cutoff"])
        window = np.array(
            [
                self.features(day - lag * DAY)[0]
                for lag in range(model["lookback"], 0, -1)
            ]
        )
        level = statistics.median_high(window[-3:])
        offset = statistics.median_high(window) or baseline
        inputs = np.log((window + offset) / (level + offset)) / volatility
        output = lstm(
            np.array(model["weights"]), model["hidden_units"], inputs[None, :, None]
        )[0]
        return float((level + offset) * math.exp(output * volatility) - offset)


def build_price_histories(
    rows: list[dict], cutoff: date = date.max
) -> dict[str, PriceHistory]:
    prices = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row["day"] < cutoff:
            prices[row["contract_id"]][row["day"]].append(row["price"])
    return {contract: PriceHistory(dict(by_day)) for contract, by_day in prices.items()}


def lstm(weights: np.ndarray, hidden_units: int, windows: np.ndarray) -> np.ndarray:
    """Run a standard LSTM forward pass on windows of shape (examples, days, features)."""
    sizes = [
        windows.shape[2] * 4 * hidden_units,
        hidden_units * 4 * hidden_units,
        4 * hidden_units,
        hidden_units,
    ]
    w, u, b, v, b_out = np.split(weights, np.cumsum(sizes))
    h = c = np.zeros((len(windows), hidden_units))
    for day in range(windows.shape[1]):
        z = (
            windows[:, day] @ w.reshape(-1, 4 * hidden_units)
            + h @ u.reshape(hidden_units, -1)
            + b
        )
        i, f, g, o = np.split(z, 4, axis=1)
        c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        h = np.tanh(c) / (1 + np.exp(-o))
    return h @ v + b_out


def loss(weights: np.ndarray, hidden_units: int, windows, labels):
    return np.mean((lstm(weights, hidden_units, np.array(windows)) - labels) ** 2)


def gradient(weights: np.ndarray, hidden_units: int, windows, labels) -> np.ndarray:
    """Compute the gradient of `loss` by complex-step differentiation.

    This is accurate to machine precision and needs no analytic derivatives.
    """
    steps = 1e-30j * np.eye(len(weights))
    return np.array(
        [
            loss(weights + step, hidden_units, windows, labels).imag / 1e-30
            for step in steps
        ]
    )


def get_model_status(model: dict) -> str:
    hidden_units = model["hidden_units"] or 0
    features = model["features"]
    weights = model["weights"]
    if min(model["lookback"] or 0, hidden_units) < 1:
        return "bad_shape"
    if features not in (["filled_price"], ["filled_price", "n_tx"]):
        return "bad_features"
    if (
        weights is None
        or len(weights)
        != 4 * hidden_units * (len(features) + hidden_units + 1) + hidden_units + 1
    ):
        return "bad_length"
    return (
        "sound"
        if all(value is not None and math.isfinite(value) for value in weights)
        else "bad_values"
    )


def get_latest_model(
    models: list[dict],
    contract: str | None,
    n_features: int = 1,
    as_of: date = date.max,
) -> dict | None:
    candidates = [
        model
        for model in models
        if model["contract_id"] == contract and model["cutoff"] <= as_of
    ]
    valid_models = [
        model
        for model in candidates
        if get_model_status(model) == "sound" and len(model["features"]) == n_features
    ]
    return max(
        valid_models,
        key=lambda model: (model["cutoff"], model["model_id"]),
        default=None,
    )


def reference_connected_components(edges: list[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
