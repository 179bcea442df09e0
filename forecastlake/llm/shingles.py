"""Word shingle sets and exact Jaccard similarity joins."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.llm.batches import byte_sizes, slices
from forecastlake.llm.blocks import Block, Blocks, KeyCounts, Totals
from forecastlake.llm.words import Words, lengths_to_offsets, ranks, window_fingerprints
from forecastlake.operators.ranking import top_per_group
from forecastlake.operators.skew import lookup_join, salted_join

_PREFIX_SCHEMA = "shingle BIGINT, id BIGINT, component BIGINT, size BIGINT, rest BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``width``-word shingles reach a Jaccard ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct, ASCII-lowercased shingles as sorted 64-bit fingerprints.

        A text shorter than ``width`` words yields one shingle; a text with no words yields none.
        """
        words = Words.of(texts, lower=True)
        padding = self.width - 1
        padded = np.insert(
            words.fingerprints(), np.repeat(words.bounds[1:], padding), 0
        )
        windows = window_fingerprints(padded, self.width)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            _distinct(windows[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidate id pairs (``a``, ``b``) whose full ``texts`` meet the threshold."""
    numerator, denominator = similarity.ratio

    def filter_similar_pairs(batches):
        for batch in batches:
            texts_a = batch["text_a"]
            texts_b = batch["text_b"]
            is_similar = []
            for rows in slices(byte_sizes(texts_a) + byte_sizes(texts_b)):
                for set_a, set_b in zip(
                    similarity.sets(texts_a[rows]), similarity.sets(texts_b[rows])
                ):
                    union_size = len(_distinct(np.concatenate([set_a, set_b])))
                    is_similar.append(
                        denominator * (len(set_a) + len(set_b) - union_size)
                        >= numerator * union_size
                        > 0
                    )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    # Only ``a`` needs salting: once rows include ``text_a``, Spark detects skew on ``b`` by size.
    with_text_a = salted_join(pairs.select("a", "b"), texts.toDF("a", "text_a"), ["a"])
    with_both_texts = with_text_a.join(texts.toDF("b", "text_b"), "b")
    return with_both_texts.mapInArrow(filter_similar_pairs, "a BIGINT, b BIGINT")


def _compute_block_prefixes(block: Block, similarity: SimilarityConfig) -> list:
    """Compute each set's prefix: enough of its rarest shingles that any similar set shares one.

    ``rest`` counts the shingles from the current one onward, an upper bound on any overlap that
    starts there.
    """
    sets, (numerator, denominator) = similarity.sets(block.texts), similarity.ratio
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    doc_freqs = Totals.read(block.joined, 0).counts[ranks(shingles)]
    rarest_first = np.lexsort((doc_freqs, set_indices))
    remaining = lengths_to_offsets(sizes)[set_indices + 1] - np.arange(len(set_indices))
    mask = (denominator * remaining >= numerator * sizes[set_indices]) & (
        doc_freqs[rarest_first] > 1
    )
    passthrough = block.carried.take(set_indices[mask]).flatten()
    return [
        shingles[rarest_first[mask]].view(np.int64),
        *passthrough,
        sizes[set_indices[mask]],
        remaining[mask],
    ]


def build_prefix_index(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the index for `pairs_across_components` from ``id``, ``component`` and ``text``."""

    def count_shingles(block: Block) -> dict[int, KeyCounts]:
        return {
            0: np.unique(
                np.concatenate(similarity.sets(block.texts)), return_counts=True
            )
        }

    blocks = Blocks.deal(
        members.withColumn("doc_id", F.col("id")), F.struct("id", "component")
    )
    return blocks.map(
        lambda block: _compute_block_prefixes(block, similarity),
        _PREFIX_SCHEMA,
        blocks.totals(count_shingles),
    )


def _find_probe_sets(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``shingle`` with its posting count (``holders``) and probe sets (``seeker``).

    There is one row per set that could match on the shingle. Only sets outside the shingle's
    largest component probe the index, so a group of duplicates is never joined with itself.
    """
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest"),
        F.min("smallest").alias("smallest"),
        F.sum("members").alias("holders"),
        F.count("*").alias("components"),
    )
    can_match = similarity.is_reached(F.col("rest"), F.col("size"), F.col("smallest"))
    probes = lookup_join(prefixes, shingle_stats.filter("components > 1"), ["shingle"])
    probes = probes.filter((F.col("component") != F.col("largest")) & can_match)
    probe = F.struct("id", "component", "size", "rest").alias("seeker")
    return probes.select("shingle", "holders", probe)


def pairs_across_components(
    prefixes: DataFrame, similarity: SimilarityConfig, max_postings: int | None = None
) -> DataFrame:
    """Generate candidate pairs ``a < b`` that include every similar pair across components.

    Uses exact prefix and positional filtering (Xiao, Wang, Lin and Yu). If ``max_postings`` is set,
    a probe is paired with at most that many sets per shingle, preferring those with the largest
    possible overlap relative to their size. `filter_unresolved_prefixes` then returns the rows
    that still need to be searched.
    """
    postings = prefixes
    if max_postings is not None:
        order_by = [F.expr("size / rest"), F.xxhash64("id", "shingle")]
        postings = top_per_group(prefixes, ["shingle"], order_by, max_postings)
    max_overlap = F.least("rest", "seeker.rest")
    can_match = similarity.is_reached(max_overlap, F.col("size"), F.col("seeker.size"))
    candidates = lookup_join(
        postings, _find_probe_sets(prefixes, similarity).drop("holders"), ["shingle"]
    )
    candidates = candidates.filter(
        (F.col("component") != F.col("seeker.component")) & can_match
    )
    return candidates.selectExpr(
        "least(id, seeker.id) AS a", "greatest(id, seeker.id) AS b"
    )


def count_candidate_pairs(prefixes: DataFrame, similarity: SimilarityConfig) -> int:
    """Count the pairs that `pairs_across_components` evaluates without ``max_postings``."""
    return (
        _find_probe_sets(prefixes, similarity)
        .agg(F.zeroifnull(F.sum("holders")))
        .first()[0]
    )


def filter_unresolved_prefixes(
    prefixes: DataFrame, similarity: SimilarityConfig, max_postings: int
) -> DataFrame:
    """Keep the rows whose shingle exceeds ``max_postings`` and could still merge components."""
    probes = _find_probe_sets(prefixes, similarity).filter(
        F.col("holders") > max_postings
    )
    return lookup_join(prefixes, probes.select("shingle").distinct(), ["shingle"])
