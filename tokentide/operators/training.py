"""Distributed training of one LSTM per series.

Spark reduces the trades to one scaled series per contract and cutoff and distributes these across the
cluster. Each task then trains the networks of many series together, using batched matrix operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tokentide.functions import lstm
from tokentide.functions.windows import SeriesBatch, flatten_list_column, batch_by_shape
from tokentide.operators.series import PRICE_ONLY, RELATIVE, SCALINGS, scale_series

# Each series' examples are padded to a multiple of this, so series of similar length can be batched.
PADDING = 16

# Training uses float32, so values are clipped to this magnitude. LSTM gates saturate well below it.
VALUE_LIMIT = 1e15


@dataclass(frozen=True)
class Training:
    """Network inputs and hyperparameters. Training uses Huber loss, with full-batch Adam unless pooled.

    Attributes:
        features: The daily input features, starting with the forward-filled median price.
        scaling: The feature scaling method; see `fit_scalers`.
        lookback: The number of days in an input window.
        hidden_units: The size of the LSTM layer.
        epochs: The number of passes over all examples.
        learning_rate: Adam's step size.
        error_limit: The Huber delta, in scaled units. Limits the influence of outliers, such as a
            day whose only trade was mispriced. If infinite, the loss is the squared error.
        prior: The strength of L2 regularization towards the initial weights. It is divided by the
            example count, which keeps contracts with little data from overfitting.
        anneal: Whether the learning rate decays over the second half of the epochs.
        seed: The random seed for the initial weights, which are the same for every contract.
    """

    features: tuple[str, ...] = PRICE_ONLY
    scaling: str = RELATIVE
    lookback: int = 7
    hidden_units: int = 8
    epochs: int = 50
    learning_rate: float = 0.05
    error_limit: float = 0.25
    prior: float = 0.5
    anneal: bool = True
    seed: int = 42

    def __post_init__(self):
        if min(self.lookback, self.hidden_units, self.epochs) < 1:
            raise ValueError("lookback, hidden_units and epochs must be at least 1.")
        if self.scaling not in SCALINGS:
            raise ValueError(
                f"Unknown scaling {self.scaling!r}; choose one of {SCALINGS}."
            )

    def initial_weights(self) -> np.ndarray:
        return lstm.initial_weights(len(self.features), self.hidden_units, self.seed)

    def rate(self, progress: float) -> float:
        """Return the learning rate at `progress`, the fraction of epochs completed."""
        return self.learning_rate * (min(1.0, 2 - 2 * progress) if self.anneal else 1.0)


def fit_networks(series: DataFrame, training: Training) -> DataFrame:
    """Scale each series at its `cutoff` and train its network on the days before it."""
    return train_networks(
        scale_series(series, training.features, training.scaling), training
    )


def train_networks(
    scaled: DataFrame, training: Training, origin: np.ndarray | None = None
) -> DataFrame:
    """Add to each scaled series a network trained on all its examples before the cutoff.

    `n_train` counts the examples and `train_loss` is their mean squared error. Without examples,
    `weights` is null. To warm-start from stored networks, provide the columns `start_weights`
    (null for a cold start) and `epochs`. `origin` overrides the default initial weights.
    """
    origin = training.initial_weights() if origin is None else origin

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _train_batch(batch, training, origin)

    schema = f"{scaled.schema.toNullable().toDDL()}, n_train bigint, train_loss double, weights array<double>"
    return with_network_metadata(scaled.mapInArrow(train_partition, schema), training)


def with_network_metadata(networks: DataFrame, training: Training) -> DataFrame:
    """Add the metadata columns needed to run inference with `weights`."""
    return networks.withColumns(
        {
            "lookback": lit(training.lookback),
            "hidden_units": lit(training.hidden_units),
            "features": lit(list(training.features)),
            "scaling": lit(training.scaling),
        }
    )


def _train_batch(
    batch: pa.RecordBatch, training: Training, origin: np.ndarray
) -> pa.RecordBatch:
    series = SeriesBatch(batch)
    example_rows, days, labels = series.examples(training.lookback)
    example_counts = np.bincount(example_rows, minlength=batch.num_rows)
    example_offsets = np.cumsum(example_counts) - example_counts
    weights, epochs = _initial_weights_and_epochs(batch, training, origin)
    losses = np.zeros(batch.num_rows)

    shapes = zip(
        example_counts + -example_counts % PADDING,
        repeat(training.lookback),
        repeat(training.hidden_units),
        epochs,
    )
    for (padded_length, *_, n_epochs), rows in batch_by_shape(shapes):
        # Pad by repeating each series' last example with a sample weight of zero.
        positions = np.arange(padded_length)
        n_examples = example_counts[rows, None]
        example_indices = example_offsets[rows, None] + np.minimum(
            positions, n_examples - 1
        )
        sample_weights = (positions < n_examples) / n_examples
        windows = series.windows(
            rows[:, None], days[example_indices], training.lookback
        )
        targets = windows.as_outputs(labels[example_indices])
        weights[rows] = _run_gradient_descent(
            weights[rows],
            origin,
            (windows.inputs, targets, sample_weights),
            n_examples,
            n_epochs,
            training,
        )
        errors = (
            lstm.predict(weights[rows], windows.inputs, training.hidden_units) - targets
        )
        losses[rows] = (sample_weights * errors**2).sum(axis=1)

    untrained = example_counts == 0
    weight_offsets = np.arange(batch.num_rows + 1) * weights.shape[1]
    return (
        batch.append_column("n_train", pa.array(example_counts))
        .append_column("train_loss", pa.array(losses, mask=untrained))
        .append_column(
            "weights",
            pa.ListArray.from_arrays(
                weight_offsets, weights.ravel(), mask=pa.array(untrained)
            ),
        )
    )


def _initial_weights_and_epochs(
    batch: pa.RecordBatch, training: Training, origin: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the initial weights and number of epochs for each series."""
    weights = np.tile(origin, (batch.num_rows, 1))
    if "start_weights" not in batch.schema.names:
        return weights, [training.epochs] * batch.num_rows
    is_warm_start = batch["start_weights"].is_valid().to_numpy(zero_copy_only=False)
    stored_weights, _ = flatten_list_column(batch["start_weights"])
    weights[is_warm_start] = stored_weights.reshape(
        is_warm_start.sum(), weights.shape[1]
    )
    return weights, batch["epochs"].to_pylist()


def _run_gradient_descent(
    weights: np.ndarray,
    origin: np.ndarray,
    examples: tuple,
    n_examples: np.ndarray,
    epochs: int,
    training: Training,
) -> np.ndarray:
    """Train a batch of networks in float32, which is precise enough and twice as fast as float64."""
    windows, targets, sample_weights = (
        array.clip(-VALUE_LIMIT, VALUE_LIMIT).astype(np.float32) for array in examples
    )
    origin = origin.astype(np.float32)
    l2_strength = (training.prior / n_examples).astype(np.float32)
    adam = lstm.Adam.start(weights.astype(np.float32))
    hidden_units = training.hidden_units
    for epoch in range(epochs):
        _, gradient = lstm.backpropagate(
            adam.weights,
            windows,
            targets,
            sample_weights,
            hidden_units,
            training.error_limit,
        )
        adam = adam.step(
            gradient + l2_strength * (adam.weights - origin),
            training.rate(epoch / epochs),
        )
    return adam.weights
