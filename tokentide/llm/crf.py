"""A linear-chain conditional random field with two labels (Lafferty et al., 2001).

Each item in a chain has named features, whose weights sum to the emission score for label 1, and a
flag that selects which of two transition matrices scores the transition into that item.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from math import fsum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tokentide.functions.lstm import Adam


@dataclass(frozen=True)
class Crf:
    """CRF parameters: feature `weights` and `transitions[flag][previous label][label]`. Unknown features score 0."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], flags: Sequence[bool]
    ) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. The initial state is 0, and ties resolve to 0."""
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for names, flag in zip(features, flags, strict=True):
            (t00, t01), (t10, t11) = self.transitions[flag]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            emission = fsum(map(self.weights.get, names, repeat(0.0)))
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        label, labels = score_1 > score_0, []
        for best_previous in reversed(backpointers):
            labels.append(label)
            label = best_previous[label]
        return labels[::-1]


def compute_pair_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute each item's (previous label, label) probabilities using the forward-backward algorithm.

    `scores` holds the label pair scores for each item, with all chains concatenated.
    """
    starts = np.cumsum(lengths) - lengths
    items_by_step = [starts[lengths > step] + step for step in range(1, lengths.max())]
    factors = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    forward = np.tile([1.0, 0.0], (len(scores), 1))
    backward = np.ones((len(scores), 2))
    for items in items_by_step:
        alpha = np.einsum("ia,iab->ib", forward[items - 1], factors[items - 1])
        forward[items] = alpha / alpha.sum(axis=1, keepdims=True)
    for items in reversed(items_by_step):
        beta = np.einsum("iab,ib->ia", factors[items], backward[items])
        backward[items - 1] = beta / beta.sum(axis=1, keepdims=True)
    pairs = forward[:, :, None] * factors * backward[:, None, :]
    return pairs / pairs.sum(axis=(1, 2), keepdims=True)


def fit_crf(
    chains: pa.Table,
    penalty: float = 0.03,
    steps: int = 150,
    learning_rate: float = 0.5,
) -> Crf:
    """Maximise the likelihood of chains of `features`, `flags` and `labels`, with an L2 `penalty` on all weights."""
    labels, flags = (
        pc.list_flatten(chains[name]).to_numpy().astype(int)
        for name in ("labels", "flags")
    )
    if not len(labels):
        raise ValueError("There are no labelled items to learn from.")
    lengths = pc.list_value_length(chains["labels"]).to_numpy()
    features = pc.list_flatten(chains["features"]).combine_chunks()
    item_idx = pc.list_parent_indices(features).to_numpy()
    encoded = features.flatten().dictionary_encode()
    feature_idx = encoded.indices.to_numpy().astype(int)
    names = encoded.dictionary.to_pylist()
    previous_labels = np.roll(labels, 1)
    previous_labels[np.cumsum(lengths) - lengths] = 0
    observed = np.zeros((len(labels), 2, 2))
    observed[np.arange(len(labels)), previous_labels, labels] = 1
    has_flag = np.stack([1.0 - flags, flags])

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(names)], parameters[len(names) :].reshape(2, 2, 2)

    state = Adam.start(np.zeros(len(names) + 8))
    for step in range(steps):
        weights, transitions = unpack(state.weights)
        scores = transitions[flags]
        scores[:, :, 1] += np.bincount(item_idx, weights[feature_idx], len(labels))[
            :, None
        ]
        errors = compute_pair_marginals(scores, lengths) - observed
        feature_grad = np.bincount(
            feature_idx, (errors[:, 0, 1] + errors[:, 1, 1])[item_idx], len(names)
        )
        gradient = (
            np.concatenate([feature_grad, (has_flag @ errors.reshape(-1, 4)).ravel()])
            + penalty * state.weights
        )
        state = state.step(gradient / len(labels), learning_rate * (1 - step / steps))
    weights, transitions = unpack(state.weights)
    return Crf(dict(zip(names, weights.tolist(), strict=True)), transitions.tolist())
