"""Train a single LSTM on the series of all contracts.

Each epoch is one Spark job. Tasks compute partial sums of the loss and its derivatives, which are
aggregated for one optimiser step. Only weights and sums ever leave the executors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, least, lit, posexplode, size

from tokentide.functions import lstm
from tokentide.functions.damped_newton import DampedNewton
from tokentide.functions.windows import SeriesBatch, get_example_batch_size
from tokentide.operators.training import Training
from tokentide.session import cpu_bound_task_count

# The series have `cpu_bound_task_count` partitions. Above this count, gradients are summed on the cluster.
MAX_COLLECTED_GRADIENTS = 32

# The curvature matrix grows quadratically with the number of weights. At this limit it takes 12 MB.
MAX_SECOND_ORDER_WEIGHTS = 1200


@dataclass(frozen=True)
class Epoch:
    """The `weights` after `number` steps, their mean squared error, and the `adam` state needed to resume training."""

    number: int
    weights: np.ndarray
    n_train: int
    loss: float
    adam: lstm.Adam | None = None


class _PassStats(NamedTuple):
    """The example count and the mean losses and derivatives from one pass over all examples."""

    n_train: int
    squared_error: float
    huber_loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_pooled(
    scaled: DataFrame, training: Training, on_epoch: Callable[[Epoch], None]
) -> Epoch | None:
    """Train a new network and return its last epoch, or None if there are no examples.

    A full pass is expensive and the network is small, so each pass also computes the Gauss-Newton curvature,
    which allows much larger steps. Networks with more than `MAX_SECOND_ORDER_WEIGHTS` weights use Adam instead.
    Each epoch holds the best weights so far and is passed to `on_epoch`. The series should be cached.
    """
    initial_weights = training.initial_weights()
    if len(initial_weights) > MAX_SECOND_ORDER_WEIGHTS:
        return train_pooled_adam(
            scaled, training, lstm.Adam.start(initial_weights), on_epoch
        )
    optimiser = DampedNewton(initial_weights)
    best_stats = None
    for epoch_number in range(training.epochs + 1):
        if (
            stats := _compute_pass_stats(scaled, training, optimiser.trial, curved=True)
        ) is None:
            return None
        l2_strength = training.prior / stats.n_train
        offset = optimiser.trial - initial_weights
        derivatives = (
            stats.gradient + l2_strength * offset,
            stats.curvature + l2_strength * np.eye(len(initial_weights)),
        )
        if (
            optimiser.tell(
                stats.huber_loss + l2_strength * (offset @ offset) / 2, *derivatives
            )
            or not best_stats
        ):
            best_stats = stats
        on_epoch(
            epoch := Epoch(
                epoch_number,
                optimiser.best,
                best_stats.n_train,
                best_stats.squared_error,
            )
        )
    return epoch


def train_pooled_adam(
    scaled: DataFrame,
    training: Training,
    adam: lstm.Adam,
    on_epoch: Callable[[Epoch], None],
) -> Epoch | None:
    """Train like `fit_pooled` but with Adam, resuming from the `adam` state, which is reported as the first epoch."""
    epoch = None
    while adam.steps <= training.epochs and (
        stats := _compute_pass_stats(scaled, training, adam.weights)
    ):
        on_epoch(
            epoch := Epoch(
                adam.steps, adam.weights, stats.n_train, stats.squared_error, adam
            )
        )
        adam = adam.step(stats.gradient, training.rate(adam.steps / training.epochs))
    return epoch


def with_pooled_network(
    scaled: DataFrame, last_epoch: Epoch | None, training: Training
) -> DataFrame:
    """Attach the pooled network to each pre-cutoff series as its model, capping the lookback at the series length."""
    labels = array_compact(
        F.slice("median_price", training.lookback + 1, size("median_price"))
    )
    return scaled.withColumns(
        {
            "n_train": size(labels).cast("long"),
            "n_pooled": lit(last_epoch.n_train if last_epoch else 0).cast("long"),
            "weights": lit(last_epoch.weights if last_epoch else None).cast(
                "array<double>"
            ),
            "lookback": least(size("median_price"), lit(training.lookback)),
            "hidden_units": lit(training.hidden_units),
        }
    )


def _compute_pass_stats(
    scaled: DataFrame, training: Training, weights: np.ndarray, curved: bool = False
) -> _PassStats | None:
    examples = scaled.select("first_day", "cutoff", "scalers", "inputs", "labels")
    sum_fn = (
        _sum_on_cluster
        if cpu_bound_task_count(scaled) > MAX_COLLECTED_GRADIENTS
        else _sum_on_driver
    )
    totals = sum_fn(_partial_sums(examples, training, weights, curved))
    if not np.any(totals):
        return None
    losses, gradient, curvature = np.split(
        totals[1:] / totals[0], [2, 2 + len(weights)]
    )
    return _PassStats(
        int(totals[0]), *losses.tolist(), gradient, curvature.reshape(-1, len(weights))
    )


def _partial_sums(
    examples: DataFrame, training: Training, weights: np.ndarray, curved: bool
) -> DataFrame:
    """Return one vector per partition that has examples, holding the `_PassStats` fields summed over them."""
    batch_size = get_example_batch_size(training.lookback, training.hidden_units)
    huber_delta = training.error_limit

    def compute_batch_sums(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        if curved:
            (outputs,), (jacobian,) = lstm.compute_output_gradients(
                weights[None], inputs, training.hidden_units
            )
            errors = outputs - targets[0]
            # For errors beyond delta, approximate the Huber loss by the flatter quadratic tangent to it at that error.
            weighted_jacobian = (
                jacobian
                * np.sqrt(2 / np.maximum(1, np.abs(errors) / huber_delta))[:, None]
            )
            derivatives = [
                2 * errors.clip(-huber_delta, huber_delta) @ jacobian,
                (weighted_jacobian.T @ weighted_jacobian).ravel(),
            ]
        else:
            errors, derivatives = lstm.backpropagate(
                weights[None], inputs, targets, 1.0, training.hidden_units, huber_delta
            )
        clipped_errors = errors.clip(-huber_delta, huber_delta)
        return np.concatenate(
            [
                [
                    errors.size,
                    np.sum(errors**2),
                    np.sum(clipped_errors * (2 * errors - clipped_errors)),
                ],
                *derivatives,
            ]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            series = SeriesBatch(batch)
            rows, days, labels = series.examples(training.lookback)
            for start in range(0, len(rows), batch_size):
                batch_slice = np.s_[None, start : start + batch_size]
                windows = series.windows(
                    rows[batch_slice], days[batch_slice], training.lookback
                )
                sums += compute_batch_sums(
                    windows.inputs, windows.as_outputs(labels[batch_slice])
                )
        if np.any(sums):
            yield pa.record_batch({"sums": [sums]})

    return examples.mapInArrow(sum_partition, "sums array<double>")


def _sum_on_driver(sums: DataFrame) -> np.ndarray:
    return sum(vector.values.to_numpy() for vector in sums.toArrow()["sums"])


def _sum_on_cluster(sums: DataFrame) -> np.ndarray:
    totals = (
        sums.select(posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    )
    return totals.toArrow().sort_by("pos")["total"].to_numpy()
