"""Vectorised tokenisation of text batches into flat arrays, avoiding per-word Python loops.

A word is a run of characters other than ASCII whitespace: space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to ``bytes``, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of fingerprints into one 64-bit fingerprint."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def window_fingerprints(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` fingerprints, in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        fingerprints = combine_fingerprints(fingerprints[:-step], fingerprints[step:])
        current_width += step
    return fingerprints


def ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, using a third of the memory of ``np.unique``."""
    order = np.argsort(keys)
    is_new_key = np.zeros(len(keys), bool)
    sorted_keys = keys[order]
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new_key[1:])
    del sorted_keys
    key_ranks = np.empty(len(keys), np.int32)
    key_ranks[order] = np.cumsum(is_new_key, dtype=np.int32)
    return key_ranks


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative 64-bit keys in ascending order, along with their original indices.

    Sorting values is several times faster than ``np.argsort``, so each index is packed into the low
    bits of its key. If truncating keys to make room leaves any out of order, a second sort fixes it.
    """
    index_bits = len(keys).bit_length()
    packed = keys.view(np.uint64) >> max(
        0, int(keys.max(initial=0)).bit_length() + index_bits - 64
    )
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order.take(np.argsort(sorted_keys, kind="stable"))
        sorted_keys = keys.take(order)
    return sorted_keys, order


def distinct_with_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's zero-based dense rank."""
    (sorted_keys, order), is_first = sort_with_order(keys), np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    key_ranks = np.empty(len(keys), np.int32)
    key_ranks[order] = np.cumsum(is_first, dtype=np.int32)
    key_ranks -= 1
    return sorted_keys.compress(is_first), key_ranks


def count_repeated_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.
    A position is an index into ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts on whitespace, with optional ASCII lowercasing. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index for each position."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary_fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of the word at each position."""
        return self.vocabulary_fingerprints()[self.ids]

    def lengths(self) -> np.ndarray:
        """Return the length in code points of the word at each position."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each position to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position integer or boolean values within each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that lie in any of the half-open ranges."""
        size = len(self.ids) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return runs of masked words as half-open spans (`SPANS_TYPE`) relative to each text."""
        positions = np.flatnonzero(mask)
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        run_offsets = np.flatnonzero(np.diff(positions + text_indices, prepend=-2) > 1)
        starts = positions[run_offsets] - self.bounds[text_indices[run_offsets]]
        ends = starts + np.diff(run_offsets, append=len(positions))
        offsets = np.searchsorted(
            text_indices[run_offsets], np.arange(len(self.bounds))
        )
        runs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return pa.ListArray.from_arrays(offsets, runs)
