"""Batch LSTM inference over scaled series to forecast daily median prices."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    when,
)

from tokentide.functions import lstm
from tokentide.functions.windows import (
    SeriesBatch,
    Windows,
    get_example_batch_size,
    flatten_list_column,
    batch_by_shape,
)
from tokentide.operators.series import PRICE, days_since_first, to_price_units, value_on


@dataclass(frozen=True)
class Network:
    """A network shared by all contracts. `model_id` is set if the network has been persisted."""

    cutoff: date
    lookback: int
    hidden_units: int
    features: tuple[str, ...]
    scaling: str
    weights: np.ndarray
    model_id: int | None = None


def predict_medians(
    scaled: DataFrame,
    start_day: Column,
    end_day: Column | None = None,
    network: Network | None = None,
    horizon: int = 1,
) -> DataFrame:
    """Return each series' `predicted` median for every `day` from `start_day` through `end_day`.

    Uses each series' own network (`weights`, `lookback`, `hidden_units`) unless a shared `network` is
    given. Days without a full lookback window and series without a network are dropped.
    `end_day` defaults to, and is capped at, the day after the series ends. If `horizon` exceeds 1, each
    forecast is extended autoregressively, with one row per step.
    """
    return (
        _with_outputs(scaled, start_day, end_day, network, horizon)
        .selectExpr("*", "posexplode(_outputs) AS (_place, scaled_output)")
        .withColumn("horizon", col("_place") % horizon + 1)
        .withColumns(
            {
                "day": expr(
                    f"first_day + _from + int(_place div {horizon}) + horizon - 1"
                ),
                "predicted": to_price_units(col("scaled_output")),
            }
        )
        .drop("_from", "_outputs", "_place")
    )


def predict_day(scaled: DataFrame, day: Column) -> DataFrame:
    """Add each series' prediction for `day` as `learned` (null if unavailable), and the preceding `last_median`."""
    return (
        _with_outputs(scaled, day, day, network=None, horizon=1)
        .withColumns(
            {
                "day": day,
                "learned": to_price_units(get("_outputs", 0)),
                "last_median": value_on(PRICE, day, days_before=1),
            }
        )
        .drop("_from", "_outputs")
    )


def forecast_cutoff_day(fitted: DataFrame, model_name: str = "lstm") -> DataFrame:
    """Forecast each series' cutoff day with its network (labelled `model_name`), falling back to the last median."""
    return (
        predict_day(fitted, col("cutoff"))
        .withColumns(
            {
                "model": when(isnull("learned"), "naive").otherwise(model_name),
                **_clip_to_price_range(coalesce("learned", "last_median")),
            }
        )
        .drop("learned")
    )


def forecast_held_out_days(
    scaled: DataFrame, network: Network | None = None
) -> DataFrame:
    """Forecast each trading day on or after the cutoff, adding its `actual` and the preceding `last_median`."""
    return (
        predict_medians(scaled, col("cutoff"), network=network)
        .withColumns(
            {
                "last_median": value_on(PRICE, "day", days_before=1),
                "actual": value_on("median_price", "day"),
                **_clip_to_price_range(col("predicted")),
            }
        )
        .filter("actual IS NOT NULL")
    )


def clip_forecast(forecast: Column, low: Column, high: Column) -> dict[str, Column]:
    """Return the clipped forecast as `predicted`, and the original as `unadjusted` if it was out of bounds."""
    clipped = least(greatest(forecast, low), high)
    return {"predicted": clipped, "unadjusted": when(clipped != forecast, forecast)}


def _clip_to_price_range(forecast: Column) -> dict[str, Column]:
    """Clip a forecast to a finite, non-negative price, since network outputs can fall outside that range."""
    return clip_forecast(forecast, lit(0.0), lit(sys.float_info.max))


def _with_outputs(
    scaled: DataFrame,
    start_day: Column,
    end_day: Column | None,
    network: Network | None,
    horizon: int,
) -> DataFrame:
    """Replace each series' inputs, labels and weights with `_outputs`, the predictions starting at day index `_from`."""
    lookback = col("lookback") if network is None else lit(network.lookback)
    end_idx = (
        size("labels")
        if end_day is None
        else least(size("labels"), days_since_first(end_day))
    )
    if network is None:
        end_idx = when(isnotnull("weights"), end_idx).otherwise(-1)
    with_bounds = scaled.withColumns(
        {"_from": greatest(days_since_first(start_day), lookback), "_to": end_idx}
    ).drop("labels")
    passthrough_schema = with_bounds.drop("inputs", "weights", "_to").schema

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(passthrough_schema.names).append_column(
                "_outputs", _predict_batch(batch, network, horizon)
            )

    return with_bounds.mapInArrow(
        predict_partition,
        f"{passthrough_schema.toNullable().toDDL()}, _outputs array<double>",
    )


def _predict_batch(
    batch: pa.RecordBatch, network: Network | None, horizon: int
) -> pa.ListArray:
    series = SeriesBatch(batch)
    start_idx = batch["_from"].to_numpy().astype(np.int64)
    day_counts = np.maximum(batch["_to"].to_numpy() - start_idx + 1, 0)
    if network is None:
        all_weights, weight_offsets = flatten_list_column(batch["weights"])
        model_dims = [
            batch["lookback"],
            batch["hidden_units"],
            batch["weights"].value_lengths(),
        ]
        shapes = zip(
            day_counts.tolist(), *[dim.to_pylist() for dim in model_dims], strict=True
        )
    else:
        all_weights, weight_offsets = network.weights, np.zeros(
            batch.num_rows, np.int64
        )
        shapes = [
            (n_days, network.lookback, network.hidden_units, len(all_weights))
            for n_days in day_counts.tolist()
        ]

    output_offsets = np.concatenate([[0], np.cumsum(day_counts)])
    outputs = np.empty((output_offsets[-1], horizon))
    for (n_days, lookback, hidden_units, n_weights), series_idx in batch_by_shape(
        shapes
    ):
        row_idx = series_idx[:, None]
        weights = all_weights[weight_offsets[row_idx] + np.arange(n_weights)]
        batch_size = get_example_batch_size(lookback, hidden_units)
        for day_offsets in np.split(
            np.arange(n_days), range(batch_size, n_days, batch_size)
        ):
            windows = series.windows(
                row_idx, start_idx[row_idx] + day_offsets, lookback
            )
            outputs[output_offsets[row_idx] + day_offsets] = _predict_ahead(
                weights, windows, hidden_units, horizon
            )
    return pa.ListArray.from_arrays(output_offsets * horizon, outputs.ravel())


def _predict_ahead(
    weights: np.ndarray, windows: Windows, hidden_units: int, horizon: int
) -> np.ndarray:
    """Predict scaled prices autoregressively for `horizon` days, stacked along the last axis."""
    prices = []
    for _ in range(horizon):
        windows = windows.followed_by(prices[-1]) if prices else windows
        prices.append(
            windows.as_prices(lstm.predict(weights, windows.inputs, hidden_units))
        )
    return np.stack(prices, axis=-1)
