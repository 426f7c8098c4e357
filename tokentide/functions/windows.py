"""Extract input windows from an Arrow batch of scaled series inside Spark tasks."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A window's level is the median of this many trailing days, so it is recent but robust to a single outlier.
LEVEL_DAYS = 3


def flatten_list_column(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values (nulls become NaN) and the start offset of each list."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths


def _upper_median(values: np.ndarray) -> np.ndarray:
    return np.sort(values, axis=0)[len(values) // 2]


class Windows:
    """Input windows of shape (days, networks, features, examples) and their price normalization.

    If `swing` is NaN, the network uses the scaled prices unchanged. Otherwise its price inputs and targets are
    log((price + unit) / (level + unit)) / swing, where `unit` is the window's median, or 1 if that is zero.
    This transform is scale-invariant, dampens price increases and stays finite when a price falls to zero.
    """

    def __init__(self, values: np.ndarray, swing: np.ndarray):
        self._values, self._swing = values, swing
        median = _upper_median(values[:, :, 0])
        self._unit = np.where(median > 0, median, 1.0)
        self._level = self._logarithm(_upper_median(values[-LEVEL_DAYS:, :, 0]))
        self.inputs = values.copy()
        self.inputs[:, :, 0] = self.as_outputs(values[:, :, 0])

    def _logarithm(self, prices: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(np.maximum(prices, 0)), np.log(self._unit))

    def as_outputs(self, prices: np.ndarray) -> np.ndarray:
        """Convert scaled prices to the network's target outputs."""
        return np.where(
            np.isnan(self._swing),
            prices,
            (self._logarithm(prices) - self._level) / self._swing,
        )

    def as_prices(self, outputs: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.where(
                np.isnan(self._swing),
                outputs,
                np.exp(self._level + outputs * self._swing) - self._unit,
            )

    def followed_by(self, prices: np.ndarray) -> "Windows":
        """Return the windows advanced by one day, using `prices` and forward-filling the other features."""
        values = np.concatenate([self._values[1:], self._values[-1:]])
        values[-1, :, 0] = prices
        return Windows(values, self._swing)


class SeriesBatch:
    """The `inputs`, `labels` and `scalers` of a batch of series. Days are indexed from each series' first day."""

    def __init__(self, batch: pa.RecordBatch):
        inputs, starts = flatten_list_column(batch["inputs"].flatten())
        self._inputs = np.nan_to_num(inputs)
        self._starts = starts.reshape(batch.num_rows, -1)
        self._swings = (
            pc.list_element(batch["scalers"], 0)
            .field("swing")
            .to_numpy(zero_copy_only=False)
        )
        self._batch = batch

    def windows(self, rows: np.ndarray, days: np.ndarray, lookback: int) -> Windows:
        """Return the input windows preceding `days` for the series in `rows`. Both have shape (networks, examples)."""
        end_indices = np.moveaxis(self._starts[rows], -1, 1) + days[:, None]
        return Windows(
            self._inputs[end_indices + np.arange(-lookback, 0)[:, None, None, None]],
            self._swings[rows],
        )

    def examples(self, lookback: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, day and label of every trading day before the cutoff that has a full lookback window."""
        labels, starts = flatten_list_column(self._batch["labels"])
        first_day, cutoff = (
            self._batch[name].cast(pa.int32()).to_numpy()
            for name in ("first_day", "cutoff")
        )
        row = self._batch["labels"].value_parent_indices().to_numpy()
        day = np.arange(len(labels)) - starts[row]
        is_valid = (
            ~np.isnan(labels) & (day >= lookback) & (day < (cutoff - first_day)[row])
        )
        return row[is_valid], day[is_valid], np.nan_to_num(labels[is_valid])


def get_example_batch_size(lookback: int, hidden_size: int) -> int:
    """Return a batch size that amortizes Python overhead, reduced for networks with large activations."""
    return max(1, min(1500, 1_000_000 // (lookback * hidden_size)))


def batch_by_shape(
    shapes: Iterable[tuple[int, ...]],
) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Batch row indices by shape. A shape starts with the example count (possibly 0), lookback and hidden size.

    Only identical shapes are stacked, so a contract's numerical results never depend on the rest of its batch.
    """
    rows_by_shape = defaultdict(list)
    for row, shape in enumerate(shapes):
        if shape[0] > 0:
            rows_by_shape[shape].append(row)
    for shape, rows in rows_by_shape.items():
        n_examples, lookback, hidden_size, *_ = shape
        rows_per_batch = max(
            1, get_example_batch_size(lookback, hidden_size) // n_examples
        )
        for start in range(0, len(rows), rows_per_batch):
            yield shape, np.array(rows[start : start + rows_per_batch])
