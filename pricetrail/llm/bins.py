"""Best-fit decreasing bin packing, and a lower bound for checking whether a packing is optimal."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal lengths are packed in input order."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, num_bins
            num_bins += 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the number of bins. `histogram[n]` counts the items of length `n`.

    The last index of `histogram` is the bin capacity. A dual-feasible function maps lengths so that
    any feasible bin stays feasible, so the mapped total gives a lower bound. The functions used are
    from Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001):
    the identity and roundings to k steps, each applied after dropping items below a threshold and
    rounding their complements up to the full capacity.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    dual_feasible_functions = [lengths]
    for steps in _ROUNDING_STEPS:
        quotient, remainder = np.divmod(lengths * (steps + 1), capacity)
        dual_feasible_functions.append(
            np.where(remainder == 0, lengths * steps, quotient * capacity)
        )

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    num_large = histogram.sum() - np.cumsum(histogram)[capacity - thresholds]
    lower_bound = 0
    for mapped in dual_feasible_functions:
        cumulative = np.cumsum(histogram * mapped)
        medium_total = cumulative[capacity - thresholds] - cumulative[thresholds - 1]
        lower_bound = max(
            lower_bound, int((num_large - (-medium_total // mapped[capacity])).max())
        )
    return lower_bound
