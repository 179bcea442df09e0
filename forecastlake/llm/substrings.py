"""Exact substring deduplication using a compacted de Bruijn graph of the corpus.

Each k-word window is an edge from its first k - 1 words to its last k - 1, and a text is a walk.

1. Join edges with their corpus counts and drop those that occur only once.
2. Join pairs of consecutive repeated edges with their counts. If a pair is as frequent as both of
   its edges, no walk enters, leaves, starts or ends between them, so the path does not branch.
   Splitting walks everywhere else compacts the graph and splits all copies of a passage alike.
3. Verify each compacted path against the source text, since edges are only 64-bit fingerprints.
   A path is a duplicate only if its exact words occur at least twice.
4. Join the verified positions with the texts and remove those spans.

The number of joins does not depend on the length of a passage or the number of its copies.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecastlake.llm.batches import release_memory
from forecastlake.llm.blocks import Block, Blocks, KeyCounts, Totals
from forecastlake.llm.words import (
    SPANS_TYPE,
    Words,
    as_bytes,
    combine_fingerprints,
    ranks,
    window_fingerprints,
)

WINDOW_WORDS = 35

_EDGES, _PAIRS = 0, 1
_PATH_SCHEMA = (
    "block INT, digest BINARY, copies BIGINT, words BIGINT, starts ARRAY<BIGINT>"
)
_RESULT_SCHEMA = (
    f"text STRING, n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}"
)


class _Walks:
    """The de Bruijn graph edges traversed by a block's texts, with their start positions."""

    def __init__(self, block: Block, width: int):
        self.words = Words.of(block.texts)
        self.width = width
        self.totals = block.joined
        release_memory()
        remaining = self.words.remaining().astype(np.int32)
        self.starts = np.flatnonzero(remaining >= width).astype(np.int32)
        self.goes_on = remaining[self.starts] > width
        self.edges = window_fingerprints(self.words.fingerprints(), width)[self.starts]

    def _in_corpus(self, keys: np.ndarray, kind: int) -> np.ndarray:
        key_ranks = ranks(keys)
        return Totals.read(self.totals, kind).counts[key_ranks]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find pairs of consecutive repeated edges with equal corpus counts.

        Returns the counts of all edges, the index of each pair's first edge, and the pair keys.
        """
        counts = self._in_corpus(self.edges, _EDGES)
        pair_starts = np.flatnonzero(
            self.goes_on & (counts > 1) & (counts == np.roll(counts, -1))
        )
        return (
            counts,
            pair_starts,
            combine_fingerprints(self.edges[pair_starts], self.edges[pair_starts + 1]),
        )

    def compacted_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each occurrence of a repeated, nonbranching path."""
        counts, pair_starts, pair_keys = self.pairs()
        merged = pair_starts[self._in_corpus(pair_keys, _PAIRS) == counts[pair_starts]]
        is_start, is_end = counts > 1, counts > 1
        is_start[merged + 1] = is_end[merged] = False
        return self.starts[is_start], self.starts[is_end] + self.width


def _extract_paths(block: Block, width: int) -> list:
    """Return one row per distinct path text in the block, with all of its start positions."""
    walks = _Walks(block, width)
    starts, ends = walks.compacted_paths()
    delimited = pc.binary_join_element_wise(walks.words.vocabulary, "", " ").take(
        walks.words.ids
    )
    offsets = np.frombuffer(delimited.buffers()[1], np.int32)
    source = memoryview(delimited.buffers()[2])
    starts_by_path = defaultdict(list)
    for start, n_words, byte_start, byte_end in zip(
        starts.tolist(),
        (ends - starts).tolist(),
        offsets[starts].tolist(),
        offsets[ends].tolist(),
    ):
        starts_by_path[
            hashlib.sha256(source[byte_start:byte_end]).digest(), n_words
        ].append(start)
    return [
        [block.number] * len(starts_by_path),
        [digest for digest, _ in starts_by_path],
        [len(path_starts) for path_starts in starts_by_path.values()],
        [n_words for _, n_words in starts_by_path],
        list(starts_by_path.values()),
    ]


def _find_duplicate_paths(paths: DataFrame) -> DataFrame:
    """Return the paths whose text occurs at least twice.

    Duplicates within a block are confirmed locally and send only a marker row without positions
    to the cross-block count. This limits skew: even the most frequent passage contributes just one
    small row per block.
    """
    path_row = "struct(if(copies > 1, block, -1) AS venue, starts)"
    marker_row = "struct(-1 AS venue, slice(starts, 1, 0) AS starts)"
    explode_expr = (
        f"inline(if(copies > 1, array({path_row}, {marker_row}), array({path_row})))"
    )
    exploded = paths.selectExpr("block", "digest", "copies", "words", explode_expr)
    counted = exploded.withColumn(
        "copies", F.sum("copies").over(Window.partitionBy("digest", "venue"))
    )
    return counted.filter("copies > 1 AND size(starts) > 0").select(
        "block", "words", "starts"
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the given word spans and their trailing whitespace from the text."""
    if not spans:
        return text
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    offsets = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _remove_block_spans(block: Block) -> list:
    words = Words.of(block.texts)
    path_starts = block.joined["starts"].combine_chunks()
    release_memory()
    starts = path_starts.flatten().to_numpy()
    lengths = np.repeat(
        block.joined["words"].to_numpy(), path_starts.value_lengths().to_numpy()
    )
    is_removed = words.covered(starts, starts + lengths)
    spans = words.spans(is_removed)
    texts = pa.array(
        list(map(_remove_spans, as_bytes(block.texts), spans.to_pylist())), pa.binary()
    )
    n_removed = words.sum_per_text(is_removed)
    return [block.carried, texts.view(pa.string()), words.counts, n_removed, spans]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word in a window that also occurs elsewhere, in the same text or another.

    All occurrences are removed, including the first. Windows are compared on the original input;
    matching is case-sensitive and ignores whitespace differences. Returns one row per input row,
    with the input columns and the deduplicated ``text``, followed by the original ``n_words``,
    ``n_removed`` and ``removed_spans`` (word offsets). Existing columns with those names are
    replaced.

    All other content is preserved, so null, empty and short texts are unchanged. Long texts are
    not truncated. Duplicate rows count as copies of each other. Ids may be null or duplicated.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")

    def count_edges(block: Block) -> dict[int, KeyCounts]:
        return {
            _EDGES: np.unique(_Walks(block, window_words).edges, return_counts=True)
        }

    def count_pairs(block: Block) -> dict[int, KeyCounts]:
        return {
            _PAIRS: np.unique(
                _Walks(block, window_words).pairs()[2], return_counts=True
            )
        }

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    added_columns = result_schema.names[1:]
    empty_or_null = F.when(F.col("text").isNotNull(), "")
    blocks = Blocks.deal(
        docs.drop(*added_columns), F.struct("*").withField("text", empty_or_null)
    )
    edge_counts = blocks.totals(count_edges)
    pair_counts = blocks.totals(count_pairs, edge_counts)
    paths = blocks.map(
        lambda block: _extract_paths(block, window_words),
        _PATH_SCHEMA,
        edge_counts.union(pair_counts),
    )
    deduplicated = blocks.map(
        _remove_block_spans,
        StructType([blocks.rows.schema["carried"], *result_schema]),
        _find_duplicate_paths(paths),
    )
    row = F.col("carried").withField("text", F.concat("carried.text", "text"))
    return deduplicated.select(row.alias("row"), *added_columns).select(
        "row.*", *added_columns
    )
