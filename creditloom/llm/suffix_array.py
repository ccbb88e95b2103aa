"""A suffix array over the word ids of one document shard, used to search for suffixes of the test texts.

Word ids start at 1. In a shard, `BREAK` terminates each document and replaces any word that is absent
from the test texts; matches never span it. In the test texts, `END` terminates each item.
"""

from typing import NamedTuple

import numpy as np

BREAK = 0
END = -1


class Matches(NamedTuple):
    test_starts: np.ndarray
    shard_starts: np.ndarray
    lengths: np.ndarray


def _expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges `[low, high)` into parallel arrays of range indices and values."""
    sizes = high - low
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (high - np.cumsum(sizes))[range_ids]


class SuffixArray:
    def __init__(self, words: np.ndarray):
        """Sort the suffixes that start at a word using prefix doubling. `words` must end with `BREAK`."""
        self.words = words
        self.order = np.flatnonzero(words)
        # Each BREAK has a unique rank below all words, so ties never extend past one.
        ranks = np.arange(len(words)) - len(words)
        tied = np.arange(len(self.order))
        keys = words[self.order].astype(np.int64)
        width = 1
        while len(tied):
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            starts = self.order[tied[sort_order]]
            self.order[tied] = starts
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            ranks[starts] = np.maximum.accumulate(tied * is_group_start)
            still_tied = ~(is_group_start & np.roll(is_group_start, -1))
            tied = tied[still_tied]
            starts = starts[still_tied]
            keys = ranks[starts] * 2 * len(words) + ranks[starts + width]
            width *= 2

    def _search(
        self, low: np.ndarray, high: np.ndarray, depths: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised lower-bound binary search over ranges of suffixes sharing their first `depths` words."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.order[middle] + depths[active]] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, depths: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        """Narrow each range to the suffixes whose next word equals its target."""
        low = self._search(low, high, depths, targets)
        return [low, self._search(low, high, depths, targets + 1)]

    def _not_after(
        self, low: np.ndarray, high: np.ndarray, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_expand_ranges`, but skip whole runs of suffixes preceded by their range's `excluded` word."""
        previous_words = self.words[self.order - 1]
        edges = np.flatnonzero(np.diff(previous_words, prepend=END, append=END))
        ranges, runs = _expand_ranges(
            np.searchsorted(edges, low, "right") - 1, np.searchsorted(edges, high)
        )
        is_allowed = previous_words[edges[runs]] != excluded[ranges]
        ranges = ranges[is_allowed]
        runs = runs[is_allowed]
        indices, ranks = _expand_ranges(
            np.maximum(edges[runs], low[ranges]),
            np.minimum(edges[runs + 1], high[ranges]),
        )
        return ranges[indices], ranks

    def maximal_matches(self, test: np.ndarray, min_lengths: np.ndarray) -> Matches:
        """Find matches of at least `min_lengths[start]` words that cannot be extended left or right.

        Each test suffix is searched to its minimum length. An occurrence starts a match if the preceding
        words differ and ends one if the following words differ. For a given alignment of test and shard,
        starts and ends alternate, so run time scales with the number of matches rather than their length.
        """
        starts = np.flatnonzero(test != END)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depths = np.zeros_like(starts)
        while len(rows := np.flatnonzero(depths < min_lengths[starts])):
            low[rows], high[rows] = self._narrow(
                low[rows], high[rows], depths[rows], test[(starts + depths)[rows]]
            )
            depths[rows] += 1
            has_match = low < high
            starts, low, high, depths = (
                starts[has_match],
                low[has_match],
                high[has_match],
                depths[has_match],
            )

        def sort_by_alignment(
            ranges: np.ndarray, ranks: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            test_positions = starts[ranges]
            shard_positions = self.order[ranks]
            sort_order = np.lexsort((test_positions, shard_positions - test_positions))
            return test_positions[sort_order], shard_positions[sort_order]

        test_starts, shard_starts = sort_by_alignment(
            *self._not_after(low, high, test[starts - 1])
        )
        next_low, next_high = self._narrow(low, high, depths, test[starts + depths])
        last_starts, _ = sort_by_alignment(
            *np.hstack((_expand_ranges(low, next_low), _expand_ranges(next_high, high)))
        )
        return Matches(
            test_starts,
            shard_starts,
            last_starts - test_starts + min_lengths[test_starts],
        )
