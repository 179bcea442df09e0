"""Score texts with an n-gram model represented as a weighted backoff automaton.

Each state is a history seen in training. It has an arc for every token that followed it, and a
failure arc to the same history without its oldest token (Allauzen, Mohri and Roark). The model is
not pruned, so it grows with the corpus and is never loaded on a single machine. Instead, each block
of documents receives the corpus-wide counts of its n-grams and builds only the part it can reach.

Unigrams and bigrams are counted first. A longer n-gram can occur in another block only if all its
bigrams do, so for many longer n-grams the local count is already global and is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.llm.blocks import Block, Blocks, KeyCounts, Totals
from forecastlake.llm.words import (
    Words,
    combine_fingerprints,
    distinct_with_ranks,
    sort_with_order,
)

_START, _END = 0, 1
_ROOT = 0
_PAIR = 2
_LANE = 32

_SCORES = """doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
    base_score DOUBLE, score DOUBLE"""


@dataclass(frozen=True)
class Smoothing:
    """Parameters for smoothing counts ``c`` into probabilities that sum to one for every history.

    A unigram has probability ``(c + additive) / (N + additive * (V + 1))``, given N training tokens,
    a vocabulary of size V and one extra entry for unknown tokens. After history ``h``, token ``w``
    has probability ``(c(hw) + prior * p) / (c(h) + prior)``, where ``p`` is its probability after
    the next shorter history (MacKay and Peto).
    """

    additive: float = 0.1
    prior: float = 3000.0


@dataclass(frozen=True)
class _NGrams:
    """Distinct n-gram keys of one length, and the index of the one ending at each position, or -1."""

    keys: np.ndarray
    ending_at: np.ndarray

    def examples(self) -> np.ndarray:
        """Return the end position of one occurrence of each n-gram."""
        positions = np.empty(len(self.keys) + 1, np.int32)
        positions[self.ending_at] = np.arange(len(self.ending_at), dtype=np.int32)
        return positions[:-1]


class _TokenStream:
    """A block's texts as one token stream, each wrapped in a start marker and an end token."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, lower=True)
        boundaries = np.repeat(words.bounds, 2)[1:-1]
        markers = np.tile([_START, _END], len(texts))
        self.ids = np.insert(words.ids + 2, boundaries, markers)
        self._prints_by_id = np.insert(
            words.vocabulary_fingerprints(), 0, [_START + 1, _END + 1]
        )
        self.sizes = words.counts + 2
        self.starts = np.flatnonzero(self.ids == _START)

    def grams(self, order: int) -> Iterator[_NGrams]:
        """Yield the n-grams of each length from 1 to ``order``, never crossing text boundaries."""
        keys, ranks = distinct_with_ranks(self._prints_by_id)
        yield _NGrams(keys, ranks.take(self.ids))
        fingerprints = unigram_fingerprints = self._prints_by_id.take(self.ids)
        is_valid = np.ones(len(self.ids), bool)
        for _ in range(1, order):
            fingerprints = combine_fingerprints(
                np.roll(fingerprints, 1), unigram_fingerprints
            )
            is_valid = np.roll(is_valid, 1) & (self.ids != _START)
            ending_at = np.full(len(fingerprints), -1, np.int32)
            keys, ending_at[is_valid] = distinct_with_ranks(fingerprints[is_valid])
            yield _NGrams(keys, ending_at)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-position values for each text, excluding start markers."""
        return np.add.reduceat(np.where(self.ids == _START, 0, values), self.starts)


class _NGramCounts:
    """A block's n-grams by length, with their counts in the training texts."""

    def __init__(self, block: Block, order: int):
        self.tokens = _TokenStream(block.texts)
        self._totals = block.joined
        self.grams = dict(enumerate(self.tokens.grams(order), 1))
        held_out = block.carried.field("held_out").to_numpy(zero_copy_only=False)
        self._trains = np.repeat(~held_out, self.tokens.sizes)

    def _in_block(self, length: int) -> np.ndarray:
        ngrams = self.grams[length]
        return np.bincount(
            ngrams.ending_at[self._trains] + 1, minlength=len(ngrams.keys) + 1
        )[1:]

    def _maybe_elsewhere(self, length: int) -> np.ndarray:
        if length <= _PAIR:
            return np.ones(len(self.grams[length].keys), bool)
        is_shared_bigram = Totals.read(self._totals, _PAIR).shared[
            self.grams[_PAIR].ending_at
        ]
        ends = self.grams[length].examples()
        return np.all(
            [is_shared_bigram[ends - offset] for offset in range(length - 1)], axis=0
        )

    def tally(self, length: int) -> KeyCounts:
        """Return the keys and local counts that need to be aggregated across blocks."""
        needs_shuffle = self._maybe_elsewhere(length)
        return (
            self.grams[length].keys[needs_shuffle],
            self._in_block(length)[needs_shuffle],
        )

    def in_corpus(self, length: int) -> np.ndarray:
        """Return each n-gram's corpus-wide count. Requires the aggregated totals of `tally`."""
        counts = self._in_block(length)
        counts[self._maybe_elsewhere(length)] = Totals.read(self._totals, length).counts
        return counts


def _arc_keys(states: np.ndarray, tokens: np.ndarray, token_bits: int) -> np.ndarray:
    return states.astype(np.int64) << token_bits | tokens


@dataclass(frozen=True)
class Automaton:
    """Arcs sorted by state and token, and one failure arc per state. Weights are log10."""

    order: int
    token_bits: int
    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, backing off until an arc matches; return path weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = _arc_keys(states[pending], tokens[pending], self.token_bits)
            # Sorted keys follow similar binary search paths, which improves CPU cache locality.
            keys, sort_order = sort_with_order(keys)
            pending = pending[sort_order]
            sources = keys >> self.token_bits
            arcs = np.searchsorted(self.arcs, keys, "right") - 1
            matched = self.arcs[arcs] == keys
            log_probs[pending] += np.where(
                matched, self.weights[arcs], self.failure_weights[sources]
            )
            states[pending] = np.where(
                matched, self.targets[arcs], self.failure_targets[sources]
            )
            pending = pending[~matched]
        return log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token, reading from left to right.

        The stream is split into vectorised lanes that advance in lockstep. A state depends only on
        the last ``order - 1`` tokens, so each lane starts that many tokens early to warm it up.
        """
        lane_starts = np.arange(0, len(tokens), _LANE)
        states = np.full(len(lane_starts), _ROOT)
        log_probs = np.empty((len(lane_starts), _LANE))
        for offset in range(1 - self.order, _LANE):
            log_probs[:, max(offset, 0)] = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
        return log_probs.ravel()[: len(tokens)]


def _training_size(unigrams: Totals, start_count: int) -> tuple[int, int]:
    """Count total and distinct training tokens, excluding start markers, which are only histories."""
    return unigrams.total - start_count, unigrams.distinct_keys - (start_count > 0)


def _build_automaton(
    ngram_counts: _NGramCounts, unigram_probs: np.ndarray, prior: float
) -> Automaton:
    """Build a block's automaton. The root has an arc per token, weighted by ``unigram_probs``."""
    tokens = ngram_counts.tokens
    ngrams_by_length = ngram_counts.grams
    token_bits = int(tokens.ids.max()).bit_length()
    arcs = []
    failure_arcs = [(np.array([_ROOT], np.int32), np.zeros(1))]
    prev_ending_at = np.zeros(len(tokens.ids), np.int32)
    prev_counts = None
    prev_state_offset = _ROOT
    state_offset = _ROOT + 1
    probabilities = unigram_probs
    for length, ngrams in ngrams_by_length.items():
        counts = ngram_counts.in_corpus(length)
        ends = ngrams.examples()
        history = prev_ending_at[ends - 1]
        suffix = prev_ending_at[ends]
        if length > 1:
            probabilities = counts + prior * probabilities[suffix]
            probabilities /= prev_counts[history] + prior
        targets = prev_state_offset + suffix
        if length < len(ngrams_by_length):
            failure_arcs.append((targets, np.log10(prior / (counts + prior))))
            targets = state_offset + np.arange(len(counts), dtype=np.int32)
        seen = np.flatnonzero((counts > 0) | (length == 1))
        keys = _arc_keys(
            prev_state_offset + history[seen], tokens.ids[ends[seen]], token_bits
        )
        keys, sort_order = sort_with_order(keys)
        seen = seen[sort_order]
        arcs.append((keys, targets[seen], np.log10(probabilities[seen])))
        prev_ending_at = ngrams.ending_at
        prev_counts = counts
        prev_state_offset = state_offset
        state_offset = state_offset + len(counts)
    return Automaton(
        len(ngrams_by_length),
        token_bits,
        *map(np.concatenate, [*zip(*arcs), *zip(*failure_arcs)])
    )


def _count_corpus(blocks: Blocks, order: int) -> DataFrame:
    def count_ngrams(
        block: Block, min_length: int, max_length: int
    ) -> dict[int, KeyCounts]:
        ngram_counts = _NGramCounts(block, max_length)
        return {
            length: ngram_counts.tally(length)
            for length in range(min_length, max_length + 1)
        }

    low_order_totals = blocks.totals(
        lambda block: count_ngrams(block, 1, min(order, _PAIR))
    )
    if order <= _PAIR:
        return low_order_totals
    return low_order_totals.union(
        blocks.totals(
            lambda block: count_ngrams(block, _PAIR + 1, order), low_order_totals
        )
    )


def _score_block(block: Block, order: int, smoothing: Smoothing) -> list:
    ngram_counts = _NGramCounts(block, order)
    unigrams = Totals.read(block.joined, 1)
    tokens = ngram_counts.tokens
    unigram_indices = ngram_counts.grams[1].ending_at
    train_tokens, vocab_size = _training_size(
        unigrams, int(unigrams.counts[unigram_indices[0]])
    )
    unigram_probs = (unigrams.counts + smoothing.additive) / (
        train_tokens + smoothing.additive * (vocab_size + 1)
    )
    automaton = _build_automaton(ngram_counts, unigram_probs, smoothing.prior)
    return [
        *block.carried.flatten(),
        tokens.sizes - 1,
        tokens.sum_per_text((unigrams.counts > 0)[unigram_indices]),
        np.full(len(block.texts), train_tokens),
        tokens.sum_per_text(np.log10(unigram_probs)[unigram_indices]),
        tokens.sum_per_text(automaton.traverse(tokens.ids)),
    ]


def score_with_ngrams(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model on the rows that are not ``held_out``, and score every row with it.

    To score one corpus against another, pass their union and hold out the first. Tokens are the
    ASCII-lowercased words plus an end token; n-grams are identified by 64-bit fingerprints.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, the text's log10 probability under the unigram model
    (``base_score``) and under the automaton (``score``), and its ``perplexity``.

    A null or empty text has only the end token, and long texts are never truncated. A null
    ``held_out`` is treated as true. Duplicate rows each count in training and each get a score.
    Without training rows, every token is unknown and scores are 0. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    passthrough_col = F.struct(F.col("doc_id").cast("long").alias("doc_id"), held_out)
    blocks = Blocks.deal(docs, passthrough_col)
    totals = _count_corpus(blocks, order)
    scores = blocks.map(
        lambda block: _score_block(block, order, smoothing), _SCORES, totals
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
