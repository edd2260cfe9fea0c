"""Plan sequence packing using only a histogram of chunk lengths (Krell et al., 2021).

Enumerate all combinations of up to three lengths that exactly fill the context window, then use non-negative least
squares (NNLS) to fit their repeat counts to the histogram. The counts are rounded down, and the remaining chunks are
packed greedily. The plan size depends on the window size, not the corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_PACKING_DEPTH = 3


class PackingStrategy(NamedTuple):
    """An ordered combination of chunk lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    repeats: int


def enumerate_length_combinations(window: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to `window`, each as a descending, zero-padded row."""
    smallest, middle = np.triu_indices(window // 2 + 1)
    rows = np.column_stack([window - smallest - middle, middle, smallest])
    return rows[rows[:, 0] >= rows[:, 1]]


def solve_repeats(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each combination to the histogram using non-negative least squares.

    Uses the Lawson-Hanson active-set method, which selects no more combinations than there are lengths, so rounding
    error is small. The inverse Gram matrix is updated incrementally as combinations enter and leave the active set.
    """
    target = np.concatenate([[0.0], histogram[1:]])
    rhs = target[combos].sum(axis=1)
    length_indices = np.ascontiguousarray(combos.T)
    active = np.empty(0, int)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    for _ in range(10 * len(target)):
        residual = target - np.bincount(
            combos[active].ravel(), np.repeat(repeats, MAX_PACKING_DEPTH), len(target)
        )
        residual[0] = 0
        gains = residual[length_indices].sum(axis=0)
        gains[active] = 0
        best_idx = gains.argmax()
        column = np.bincount(combos[best_idx], minlength=len(target))
        column[0] = 0
        gram_column = column[combos[active]].sum(axis=1)
        projection = gram_inv @ gram_column
        schur_complement = column @ column - gram_column @ projection
        if gains[best_idx] <= 1e-7 * target.max() or schur_complement < 1e-9:
            break
        update_vector = np.append(projection, -1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, best_idx)
        repeats = np.append(repeats, 0)

        while (unconstrained := gram_inv @ rhs[active]).min() < 0:
            negative_idx = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - unconstrained[negative_idx]
            )
            drop_idx = negative_idx[step_sizes.argmin()]
            repeats = np.delete(
                np.maximum(repeats + step_sizes.min() * (unconstrained - repeats), 0),
                drop_idx,
            )
            gram_inv -= np.outer(
                gram_inv[drop_idx], gram_inv[drop_idx] / gram_inv[drop_idx, drop_idx]
            )
            active = np.delete(active, drop_idx)
            gram_inv = np.delete(np.delete(gram_inv, drop_idx, 0), drop_idx, 1)
        repeats = unconstrained
    return np.bincount(active, repeats, len(combos))


def _allocate_pieces(
    combo: list[int], repeats: int, remaining: np.ndarray, bin_width: int
) -> Iterator[PackingStrategy]:
    """Assign exact lengths to a combination of length bins while chunks are available, decrementing `remaining` in place."""
    while repeats:
        lengths = []
        for bin_idx in combo:
            bin_lengths = range(bin_idx * bin_width, (bin_idx - 1) * bin_width, -1)
            lengths += [
                length
                for length in bin_lengths
                if remaining[length] > lengths.count(length)
            ][:1]
        if len(lengths) < len(combo):
            return
        count = min(
            repeats,
            *(int(remaining[length]) // lengths.count(length) for length in lengths),
        )
        np.subtract.at(remaining, lengths, count)
        repeats -= count
        yield PackingStrategy(tuple(lengths), count)


def _pack_best_fit(
    strategies: list[PackingStrategy], remaining: np.ndarray, window: int
) -> list[PackingStrategy]:
    """Pack the remaining chunks using best-fit decreasing, starting new sequences when none has enough capacity."""
    by_capacity = defaultdict(list)
    for strategy in strategies:
        by_capacity[window - sum(strategy.lengths)].append(strategy)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pending = int(remaining[length])
        while n_pending:
            capacity = min(
                (
                    capacity
                    for capacity, candidates in by_capacity.items()
                    if capacity >= length and candidates
                ),
                default=window,
            )
            lengths, n_available = (
                by_capacity[capacity].pop()
                if capacity < window
                else PackingStrategy((), n_pending)
            )
            per_sequence = min(capacity // length, n_pending)
            n_filled = min(n_available, n_pending // per_sequence)
            by_capacity[capacity - per_sequence * length].append(
                PackingStrategy(lengths + (length,) * per_sequence, n_filled)
            )
            if lengths and n_filled < n_available:
                by_capacity[capacity].append(
                    PackingStrategy(lengths, n_available - n_filled)
                )
            n_pending -= per_sequence * n_filled
    return [
        strategy
        for capacity in sorted(by_capacity)
        for strategy in by_capacity[capacity]
    ]


def plan_sequences(
    histogram: Mapping[int, int], window: int, resolution: int = 512
) -> list[PackingStrategy]:
    """Return packing strategies that use every chunk exactly once, given the chunk count per length up to `window`.

    The solver rounds lengths up into at most `resolution` bins; the returned strategies contain exact lengths.
    """
    if not all(length is not None and 0 < length <= window for length in histogram):
        raise ValueError(f"the length of a piece must be from 1 to {window}")
    bin_width = -(-window // resolution)
    remaining = np.zeros(window + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    combos = enumerate_length_combinations(window // bin_width)
    bin_counts = np.bincount(-(-np.arange(window + 1) // bin_width), remaining)[
        : window // bin_width + 1
    ]
    repeats = np.floor(solve_repeats(combos, bin_counts) + 1e-6).astype(np.int64)

    strategies = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        strategies += _allocate_pieces(
            [bin_idx for bin_idx in combos[index].tolist() if bin_idx],
            int(repeats[index]),
            remaining,
            bin_width,
        )
    return _pack_best_fit(strategies, remaining, window)
