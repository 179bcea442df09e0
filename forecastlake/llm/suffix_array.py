"""Suffix arrays, LCP arrays and maximal repeats for integer sequences.

Every sequence must end with a unique sentinel symbol.
"""

from dataclasses import dataclass

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane): each pass sorts only the suffixes still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    indices, keys, depth = np.arange(size), symbols, 1
    while len(indices):
        key_order = np.argsort(keys)
        suffixes = order[indices[key_order]]
        order[indices] = suffixes
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(indices * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, using growing strides."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    stride = 1
    while len(active):
        offsets = lengths[active] + np.arange(stride)[:, None]
        left_symbols = symbols.take(left[active] + offsets, mode="clip")
        right_symbols = symbols.take(right[active] + offsets, mode="clip")
        n_matched = np.logical_and.accumulate(left_symbols == right_symbols).sum(axis=0)
        lengths[active] += n_matched
        active = active[n_matched == stride]
        stride = min(2 * stride, 1 + len(symbols) // max(1, len(active)))
    return lengths


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    suffixes starting at that symbol. Only the remaining, irreducible values are computed by
    comparison (Kärkkäinen, Manzini and Puglisi).
    """
    preceding = symbols[order - 1]
    irreducible = np.flatnonzero(preceding[1:] != preceding[:-1]) + 1
    match_end = np.arange(len(symbols))
    match_end[order[irreducible]] += _match_lengths(
        symbols, order[irreducible], order[irreducible - 1]
    )
    return np.maximum.accumulate(match_end)[order] - order


def _lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of every LCP interval and the interval id of each nonzero LCP.

    ``lcp`` must start and end with zero.
    """
    indices = np.flatnonzero(lcp[1:] + lcp[:-1]) + 1
    intervals, stack, ids = [], [(0, -1)], []
    for index, length in zip(indices.tolist(), lcp[indices].tolist()):
        first = index - 1
        while stack[-1][0] > length:
            closed = intervals[stack.pop()[1]]
            first, closed[1] = closed[0], index - 1
        if stack[-1][0] < length:
            stack.append((length, len(intervals)))
            intervals.append([first, index])
        ids.append(stack[-1][1])
    interval_ids = np.full(len(lcp), -1)
    interval_ids[indices] = ids
    return np.array(intervals, np.int64).reshape(-1, 2), interval_ids


@dataclass(frozen=True)
class Repeats:
    """The maximal repeats of a sequence, with one start position per repeat in ``examples``.

    ``starts`` and ``lengths`` describe a subset of occurrences that covers all the others.
    """

    examples: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find repeats of at least ``min_length`` symbols that lose an occurrence if extended.

    An LCP interval is a right-maximal repeat; it is maximal if its suffixes are not all preceded
    by the same symbol (Abouelhoda, Kurtz and Ohlebusch). Each suffix is reported only with its
    innermost interval, which keeps the output size linear even for a run of a single symbol.
    """
    order = suffix_array(symbols)
    lcp = np.append(lcp_array(symbols, order), 0)
    lcp[lcp < min_length] = 0
    intervals, interval_ids = _lcp_intervals(lcp)
    changes = np.cumsum(np.diff(symbols[order - 1], prepend=0) != 0)
    is_maximal = changes[intervals[:, 1]] > changes[intervals[:, 0]]

    indices = np.flatnonzero(lcp[:-1] + lcp[1:])
    innermost = indices + (lcp[indices + 1] > lcp[indices])
    mask = is_maximal[interval_ids[innermost]]
    return Repeats(
        order[intervals[is_maximal, 0]], order[indices[mask]], lcp[innermost[mask]]
    )
