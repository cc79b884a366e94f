"""Counts of pairs that satisfy a range condition and an ordering condition, without materializing the pairs."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_pairs_below(
    events: DataFrame, keys: Sequence[str], order_col: str, bounds: Sequence[str]
) -> DataFrame:
    """Count the weighted (point, probe) pairs in each group where the point's slot is below the probe's bound.

    Each event has a `weight` and is either a point with a `slot` or, if `is_probe`, a probe with a value for each of
    `bounds`. Slots and bounds must be small non-negative integers, `keys` must be integers, and no value may be null.
    For each bound, `all_<bound>` counts all matching pairs and `earlier_<bound>` counts those whose point does not
    sort after the probe by `order_col`. A group may produce several rows of partial counts, which must be summed.

    A window function can sum preceding rows, but not within a range that varies per row. Instead, Spark shuffles and
    sorts the events, and each task sweeps them in Arrow batches. The state between batches is one sum per slot and
    bound, so memory usage is independent of group size.
    """
    sorted_events = events.repartition(*keys).sortWithinPartitions(
        *keys, order_col, "is_probe"
    )
    input_columns = (*keys, "is_probe", "weight", "slot", *bounds)
    bigint_events = sorted_events.selectExpr(
        *(f"bigint({name}) AS {name}" for name in input_columns)
    )
    output_columns = [
        *keys,
        *(f"{prefix}_{bound}" for prefix in ("all", "earlier") for bound in bounds),
    ]
    sweep = partial(
        _sweep, keys=tuple(keys), bounds=tuple(bounds), names=output_columns
    )
    return bigint_events.mapInArrow(
        sweep, ", ".join(f"{name} bigint" for name in output_columns)
    )


class _Events(NamedTuple):
    """Parallel arrays of events. `value` holds the slot for points, or one of the bounds for probes."""

    group: np.ndarray
    place: np.ndarray
    value: np.ndarray
    weight: np.ndarray


def _sweep(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    bounds: Sequence[str],
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    last_key = None
    for batch in filter(len, batches):
        key_rows = np.column_stack([batch[key].to_numpy() for key in keys])
        is_group_start = np.concatenate(
            [[True], (key_rows[1:] != key_rows[:-1]).any(axis=1)]
        )
        group_ids, num_groups = np.cumsum(is_group_start) - 1, is_group_start.sum()
        if tuple(key_rows[0]) != last_key:
            carried_weights = {
                name: np.zeros(0, np.int64) for name in ("slot", *bounds)
            }
            emitted_counts = 0

        # Prepend the first group's state from previous batches as one event per value, positioned before the first row.
        events = {}
        for name, weights in carried_weights.items():
            row_indices = np.flatnonzero(
                batch["is_probe"].to_numpy() == (name != "slot")
            )
            values = np.flatnonzero(weights)
            carried_events = (
                np.zeros_like(values),
                np.zeros_like(values),
                values,
                weights[values],
            )
            batch_events = (
                group_ids[row_indices],
                row_indices + 1,
                batch[name].to_numpy()[row_indices],
                batch["weight"].to_numpy()[row_indices],
            )
            events[name] = _Events(
                *map(np.concatenate, zip(carried_events, batch_events))
            )

        all_counts, earlier_counts = _count_pairs(
            events["slot"],
            [events[bound] for bound in bounds],
            num_groups,
            len(batch) + 1,
        )
        last_key = tuple(key_rows[-1])
        last_group_counts = all_counts[:, -1].copy()
        all_counts[:, 0] -= emitted_counts
        carried_weights = {
            name: _weights_by_value(column_events, num_groups - 1)
            for name, column_events in events.items()
        }
        emitted_counts = last_group_counts
        yield pa.RecordBatch.from_arrays(
            [*key_rows[is_group_start].T, *all_counts, *earlier_counts], names
        )


def _weights_by_value(events: _Events, group_id: int) -> np.ndarray:
    weights = np.zeros(events.value.max(initial=0) + 1, np.int64)
    group_mask = events.group == group_id
    np.add.at(weights, events.value[group_mask], events.weight[group_mask])
    return weights


def _count_pairs(
    points: _Events,
    probes_by_bound: Sequence[_Events],
    num_groups: int,
    num_positions: int,
) -> np.ndarray:
    """Return the "all" and "earlier" pair counts per bound and group.

    As in a Fenwick tree, the slots below a bound decompose into one aligned interval per set bit of the bound. For
    each interval length, points are sorted by (group, interval, position), so the weight of an interval up to any
    position is the difference of two prefix sums.
    """
    max_intervals = (
        max(int(events.value.max(initial=0)) for events in (points, *probes_by_bound))
        + 1
    )
    pair_counts = np.zeros((2, len(probes_by_bound), num_groups), np.int64)
    for level in range((max_intervals - 1).bit_length()):
        sort_keys = (
            points.group * max_intervals + (points.value >> level)
        ) * num_positions + points.place
        sort_indices = np.argsort(sort_keys)
        sort_keys = sort_keys[sort_indices]
        prefix_sums = np.concatenate([[0], np.cumsum(points.weight[sort_indices])])
        for bound_index, probes in enumerate(probes_by_bound):
            probe_indices = np.flatnonzero((probes.value >> level) & 1)
            group_ids, positions, values, weights = (
                column[probe_indices] for column in probes
            )
            interval_starts = (
                group_ids * max_intervals + (values >> level) - 1
            ) * num_positions
            offsets = np.searchsorted(
                sort_keys,
                np.column_stack(
                    [
                        interval_starts,
                        interval_starts + num_positions,
                        interval_starts + positions,
                    ]
                ),
            )
            sum_at_start, sum_at_end, sum_at_probe = prefix_sums[offsets].T
            np.add.at(
                pair_counts[0, bound_index],
                group_ids,
                weights * (sum_at_end - sum_at_start),
            )
            np.add.at(
                pair_counts[1, bound_index],
                group_ids,
                weights * (sum_at_probe - sum_at_start),
            )
    return pair_counts
