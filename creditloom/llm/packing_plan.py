"""Plan sequence packing from a length histogram (based on Krell, Kosec, Perez and Fitzgibbon, 2021).

Time and memory depend on the sequence capacity, not on the number of documents.
`histogram[n]` is the number of pieces with `n` tokens, for `n` from 0 to the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_WALKS_PER_LENGTH = 4
_PATTERNS_PER_LENGTH = 4
_REFIT_KEEP_FRACTION = 0.6


class Pattern(NamedTuple):
    """A layout shared by `repeats` sequences, with `contents` as (piece length, piece count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def generate_full_patterns(histogram: np.ndarray, max_pieces: int) -> np.ndarray:
    """Return zero-padded rows of up to `max_pieces` observed lengths that fill a sequence exactly.

    All one- and two-piece patterns are enumerated. Longer patterns would number in the billions, so they
    are sampled with a few random walks per length. Each step emits the pattern that one more piece would
    complete, then continues with a shorter piece sampled from the histogram with a fixed seed.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    cumulative_counts = np.cumsum(histogram)
    walks = np.zeros(
        (_WALKS_PER_LENGTH * np.count_nonzero(histogram), max_pieces), np.intp
    )
    walks[:, 0] = np.repeat(np.flatnonzero(histogram), _WALKS_PER_LENGTH)
    patterns = [walks[walks[:, 0] == capacity]]
    for position in range(1, max_pieces):
        free_space = walks[:, position] = capacity - walks.sum(axis=1)
        patterns.append(walks[histogram[free_space] > 0])
        num_shorter = cumulative_counts[free_space] - histogram[free_space]
        walks = walks[num_shorter > 0]
        walks[:, position] = np.searchsorted(
            cumulative_counts, rng.integers(num_shorter[num_shorter > 0]), "right"
        )
    return np.unique(np.sort(np.concatenate(patterns), axis=1), axis=0)


def _min_length_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the count of each pattern's rarest length, an upper bound on its repeats."""
    return np.where(patterns > 0, histogram[patterns], np.inf).min(axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, initial: np.ndarray, steps: int = 60
) -> np.ndarray:
    """Fit the repeat counts of `patterns` to `histogram` by non-negative least squares.

    Long and rare lengths get higher weights because they are the hardest to pack later. The solver is
    accelerated projected gradient descent, starting from `initial`, with a safe step size per pattern.
    """
    pattern_ids, positions = np.nonzero(patterns)
    lengths = patterns[pattern_ids, positions]
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)

    def compute_gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        residual = np.bincount(lengths, repeats[pattern_ids], len(histogram)) - target
        return np.bincount(pattern_ids, (weights * residual)[lengths], len(patterns))

    min_counts = _min_length_counts(patterns, histogram)
    step_sizes = min_counts / compute_gradient(min_counts, 0)
    repeats = lookahead = initial
    for step in range(steps):
        previous, repeats = repeats, np.maximum(
            lookahead - step_sizes * compute_gradient(lookahead, histogram), 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _fit_patterns(
    histogram: np.ndarray, max_pieces: int
) -> tuple[list[Pattern], np.ndarray]:
    """Return a plan of completely filled sequences and the histogram of the remaining pieces."""
    patterns = generate_full_patterns(histogram, max_pieces)
    repeats = fit_repeats(patterns, histogram, np.zeros(len(patterns)))
    # Repeats spread over too many patterns would round to zero, so keep the top patterns and refit.
    while len(patterns) > min(
        _PATTERNS_PER_LENGTH * np.count_nonzero(histogram), repeats.sum() + 1
    ):
        shares = repeats / _min_length_counts(patterns, histogram)
        top_indices = np.argsort(-shares, kind="stable")[
            : int(_REFIT_KEEP_FRACTION * len(patterns))
        ]
        patterns = patterns[top_indices]
        repeats = fit_repeats(patterns, histogram, repeats[top_indices])
    plan, remaining = [], histogram.tolist()
    for row in np.argsort(-repeats, kind="stable"):
        contents = tuple(
            Counter(length for length in patterns[row, ::-1].tolist() if length).items()
        )
        if num_repeats := min(
            round(repeats[row]),
            *(remaining[length] // count for length, count in contents),
        ):
            plan.append(Pattern(contents, num_repeats))
            for length, count in contents:
                remaining[length] -= num_repeats * count
    return plan, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Pattern]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, (contents, repeats) = (
                bins.pop(index) if index < len(bins) else (capacity, ((), remaining))
            )
            num_pieces = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // num_pieces)
            insort(
                bins,
                (
                    free_space - num_pieces * length,
                    Pattern((*contents, (length, num_pieces)), num_filled),
                ),
            )
            if contents and num_filled < repeats:
                insort(bins, (free_space, Pattern(contents, repeats - num_filled)))
            remaining -= num_filled * num_pieces
    return [pattern for _, pattern in bins]


def _count_sequences(plan: list[Pattern]) -> int:
    return sum(pattern.repeats for pattern in plan)


def plan_packing(histogram: np.ndarray, max_pieces: int) -> list[Pattern]:
    """Return patterns that cover `histogram` exactly: fitted patterns first, then those for the residual.

    When long pieces are common, patterns with many short pieces consume the ones needed to pair with them.
    The fit is therefore retried with one fewer piece per pattern, stopping early if a plan reaches the
    lower bound. The plan with the fewest sequences is returned.
    """
    capacity, plans = len(histogram) - 1, []
    lower_bound = -(-int(histogram @ np.arange(len(histogram))) // capacity)
    for piece_limit in range(max_pieces, min(max_pieces, 2) - 1, -1):
        fitted, residual = _fit_patterns(histogram, piece_limit)
        plans.append(fitted + best_fit_decreasing(residual))
        if _count_sequences(plans[-1]) == lower_bound:
            break
    return min(plans, key=_count_sequences)
