"""Byte-pair encoding (BPE) merges using segment trees, vectorized across pieces of text.

Each piece has a tree whose leaves hold the rank and position of its adjacent pairs, and whose
internal nodes hold the minimum of their subtree. The root therefore identifies the leftmost pair
with the lowest rank. A merge updates three leaves, so a piece of n symbols takes O(n log n) steps.
"""

from collections.abc import Mapping

import numpy as np

from forecastlake.llm.words import lengths_to_offsets

_NO_SYMBOL = -1
_NO_RANK = 2**30
_POSITION_BITS = 32
_LEAF_BATCH_SIZE = 2**16


class MergeRules:
    """Lookup table from a pair of symbol ids to its merge rank and merged symbol."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        table = np.array(
            [(*pair, *rules[pair]) for pair in sorted(rules)], np.int64
        ).reshape(-1, 4)
        left, right, ranks, merged = table.T
        self._pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, _NO_RANK)
        self.merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self.merged[ranks] = merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NO_RANK` if it has no rule."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)


class SegmentTrees:
    """Min segment trees packed into a single array, one per row of ``leaves``.

    The row width must be a power of 2. The parent of node ``i`` is ``i // 2``. Leaves are addressed
    by their position in the flattened ``leaves`` array.
    """

    def __init__(self, leaves: np.ndarray):
        self._trees = len(leaves)
        self._leaves = leaves.size
        self._levels = np.arange(leaves.shape[1].bit_length())[:, None]
        self._nodes = np.tile(leaves.ravel(), 2)
        level_size = leaves.size
        while level_size > self._trees:
            children = self._nodes[level_size : 2 * level_size]
            self._nodes[level_size // 2 : level_size] = np.minimum(
                children[::2], children[1::2]
            )
            level_size //= 2

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each given tree."""
        return self._nodes[self._trees + tree_indices]

    def update(self, positions: np.ndarray, values: np.ndarray) -> None:
        """Set the given leaves, at most one per tree, and recompute their ancestors."""
        path = (self._leaves + positions) >> self._levels
        leaf_and_siblings = np.concatenate([values[None], self._nodes[path[:-1] ^ 1]])
        self._nodes[path] = np.minimum.accumulate(leaf_and_siblings)


def _merge_rows(rows: np.ndarray, rules: MergeRules) -> None:
    """Apply merges to each row in place, writing `_NO_SYMBOL` to the freed positions.

    Every row must end with `_NO_SYMBOL`.
    """
    symbols = rows.ravel()
    positions = np.arange(rows.size).reshape(rows.shape)
    next_pos = np.roll(positions, -1, axis=1).ravel()
    prev_pos = np.roll(positions, 1, axis=1).ravel()

    def encode_leaves(pos: np.ndarray) -> np.ndarray:
        return rules.ranks(symbols[pos], symbols[next_pos[pos]]) << _POSITION_BITS | pos

    trees = SegmentTrees(encode_leaves(positions))
    active_rows = np.arange(len(rows))
    while len(
        active_rows := active_rows[
            trees.roots(active_rows) < _NO_RANK << _POSITION_BITS
        ]
    ):
        best_pairs = trees.roots(active_rows)
        left = best_pairs & (2**_POSITION_BITS - 1)
        right, previous = next_pos[left], prev_pos[left]
        symbols[left], symbols[right] = (
            rules.merged[best_pairs >> _POSITION_BITS],
            _NO_SYMBOL,
        )
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        trees.update(right, _NO_RANK << _POSITION_BITS | right)
        trees.update(left, encode_leaves(left))
        trees.update(previous, encode_leaves(previous))


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to each piece ``symbols[offsets[i]:offsets[i + 1]]`` until no rule matches.

    Returns the remaining symbols and their piece offsets.
    """
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    padded_widths = 2 ** np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(padded_widths[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(padded_widths == width)
        batch_size = max(64, _LEAF_BATCH_SIZE // width)
        for start in range(0, len(piece_indices), batch_size):
            batch = piece_indices[start : start + batch_size, None]
            symbol_mask = np.arange(width) < lengths[batch]
            positions = (offsets[batch] + np.arange(width))[symbol_mask]
            rows = np.full(symbol_mask.shape, _NO_SYMBOL)
            rows[symbol_mask] = symbols[positions]
            _merge_rows(rows, rules)
            symbols[positions] = rows[symbol_mask]
    keep_mask = symbols != _NO_SYMBOL
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]
