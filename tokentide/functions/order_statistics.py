"""Order statistics over collections that change over time, computed inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP_BITS = 32
STEP_OFFSET = 2**31


def _encode_group_step(group: np.ndarray, step) -> np.ndarray:
    """Pack a group and a step into a single integer sort key."""
    return (group << STEP_BITS) + np.asarray(step, np.int64) + STEP_OFFSET


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values, dtype=np.int32, out=totals[1:])
    return totals


class DynamicOrderStatistics:
    """Order statistics for the groups in an Arrow batch, each a list of (value, start, stop).

    A value is active from step `start` (inclusive) to `stop` (exclusive), or indefinitely if `stop` is null.
    """

    def __init__(self, intervals: pa.ListArray):
        value, start, stop = intervals.flatten().flatten()
        group = pc.list_parent_indices(intervals).to_numpy()
        value = value.to_numpy()
        value_order = np.lexsort((value, group))
        self._values = value[value_order]
        self._first = _prefix_sums(intervals.value_lengths().to_numpy())
        rank = np.empty(len(value), np.int32)
        rank[value_order] = np.arange(len(value)) - self._first[group]

        has_stop = stop.is_valid().to_numpy(zero_copy_only=False)
        event_keys = np.concatenate(
            [
                _encode_group_step(group, start),
                _encode_group_step(group[has_stop], stop.drop_null()),
            ]
        )
        event_order = np.argsort(event_keys)
        self._moments = event_keys[event_order]
        self._places = np.concatenate([rank, rank[has_stop]])[event_order]
        self._signs = np.where(event_order < len(value), 1, -1).astype(np.int8)

    def _changes_through(
        self, group: np.ndarray, step: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range of a group's insert and delete events up to and including `step`."""
        start = np.searchsorted(self._moments, group << STEP_BITS)
        return start, np.searchsorted(
            self._moments, _encode_group_step(group, step), side="right"
        )

    def changes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, step and active value count for every step at which a group changes."""
        event_keys = self._moments[np.diff(self._moments, prepend=-1) > 0]
        group = event_keys >> STEP_BITS
        step = event_keys % 2**STEP_BITS - STEP_OFFSET
        start, end = self._changes_through(group, step)
        active_counts = _prefix_sums(self._signs)
        return group, step, active_counts[end] - active_counts[start]

    def ranked(
        self, group: np.ndarray, step: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        """Return the value at zero-based `rank` among those active in `group` at `step`.

        All queries traverse a wavelet matrix of the insert and delete events together, resolving
        one bit of the value's sorted index per level. The cost does not depend on how long
        the values stay active.
        """
        start, end = self._changes_through(group, step)
        value_indices = self._places
        signs = self._signs
        result_index = np.zeros_like(rank)
        for bit in reversed(range(int(value_indices.max(initial=0)).bit_length())):
            is_low = value_indices & (1 << bit) == 0
            low_counts = _prefix_sums(is_low)
            active_counts = _prefix_sums(signs * is_low)
            n_active_low = active_counts[end] - active_counts[start]
            result_bit = rank >= n_active_low
            rank = rank - n_active_low * result_bit
            result_index = result_index + (result_bit << bit)
            start = np.where(
                result_bit,
                low_counts[-1] + start - low_counts[start],
                low_counts[start],
            )
            end = np.where(
                result_bit, low_counts[-1] + end - low_counts[end], low_counts[end]
            )
            partition_order = np.concatenate(
                [np.flatnonzero(is_low), np.flatnonzero(~is_low)]
            )
            value_indices = value_indices[partition_order]
            signs = signs[partition_order]
        return self._values[self._first[group] + result_index]
