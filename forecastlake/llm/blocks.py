"""Join every n-gram in a corpus with its corpus-wide count.

A row-level join would shuffle many times the size of the corpus. Instead, documents are
hash-partitioned into blocks of a few megabytes. Each block counts its keys locally, sends one
sorted, compressed payload per key range, and receives the totals in the same order. This costs
about six bytes per distinct key.

Each task exchanges data with at most ``fan_out`` others. With more blocks than that, payloads are
summed through a multi-level aggregation tree. This keeps payloads large and limits each task to
about one block's worth of keys, regardless of corpus size or key skew. Block assignment depends
only on row content, so a retried task produces the same payloads.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecastlake.llm.batches import map_texts, release_memory
from forecastlake.llm.words import as_bytes, lengths_to_offsets
from forecastlake.operators.skew import get_shuffle_partitions

BLOCK_BYTES_SETTING = "spark.forecastlake.corpusBlockBytes"
FAN_OUT_SETTING = "spark.forecastlake.corpusFanOut"

_REQUEST = "block INT, kind INT, sender INT, keys BINARY, counts BINARY"
_REPLY = (
    "block INT, kind INT, sender INT, counts BINARY, distinct_keys BIGINT, total BIGINT"
)

# Distinct 64-bit keys in ascending order, and the count for each key.
KeyCounts = tuple[np.ndarray, np.ndarray]


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress integers by splitting them into byte planes and entropy-coding each separately."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = compressor.compressobj(planes.size)
    chunks = [bytes([width])]
    for plane in planes:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def _unpack(blobs: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    for blob in blobs.to_pylist():
        planes = np.frombuffer(decompressor.decompress(blob[1:]), np.uint8).reshape(
            blob[0], -1
        )
        values = np.zeros((planes.shape[1], 8), np.uint8)
        for position, plane in enumerate(planes):
            values[:, position] = plane
        arrays.append(values.view("<u8").ravel())
    return arrays


@dataclass(frozen=True)
class Totals:
    """Corpus-wide ``counts`` for the keys of one `KeyCounts`, in the same order.

    A key is ``shared`` if another block also sent it, even with a count of 0. ``distinct_keys`` is
    the number of keys of this kind with a nonzero corpus-wide count; ``total`` sums their counts.
    """

    counts: np.ndarray
    shared: np.ndarray
    distinct_keys: int
    total: int

    @classmethod
    def read(cls, replies: pa.Table, kind: int) -> "Totals":
        """Decode one block's rows from the output of `Blocks.totals`."""
        kind_replies = replies.filter(pc.equal(replies["kind"], kind)).sort_by("sender")
        flagged_counts = np.concatenate(_unpack(kind_replies["counts"])).view(np.int64)
        stats = (
            pc.sum(kind_replies[name]).as_py() for name in ("distinct_keys", "total")
        )
        return cls(flagged_counts >> 1, (flagged_counts & 1).astype(bool), *stats)


@dataclass(frozen=True)
class _AggregationTree:
    """A tree whose level-``n`` tasks each sum one of ``fan_out ** n`` key ranges over as many blocks."""

    fan_out: int
    levels: int

    def requests(
        self, level: int, sender: int, kind: int, key_counts: KeyCounts
    ) -> list[tuple]:
        """Range-partition the keys of a task at ``level`` across the tasks of the next level."""
        keys, counts = key_counts
        group, sender_range = divmod(sender, self.fan_out**level)
        num_ranges = self.fan_out ** (level + 1)
        first_range = sender_range * self.fan_out
        lower_bounds = [
            ((first_range + i) << 64) // num_ranges for i in range(self.fan_out)
        ]
        offsets = [*np.searchsorted(keys, np.array(lower_bounds, np.uint64)), len(keys)]
        first_target = group // self.fan_out * num_ranges + first_range
        compressor, rows = zstandard.ZstdCompressor(1), []
        for target, (start, end) in enumerate(pairwise(offsets), first_target):
            deltas = _pack(np.diff(keys[start:end], prepend=np.uint64(0)), compressor)
            rows.append(
                (target, kind, sender, deltas, _pack(counts[start:end], compressor))
            )
        return rows


class _AggregatedRequests:
    """The requests of one kind received by one task, with counts summed by key."""

    def __init__(self, requests: pa.Table):
        self.address = requests["block"][0].as_py()
        self.kind = requests["kind"][0].as_py()
        self.senders = requests["sender"].to_pylist()
        keys_by_sender = [
            np.cumsum(deltas, out=deltas) for deltas in _unpack(requests["keys"])
        ]
        self.bounds = lengths_to_offsets([len(keys) for keys in keys_by_sender])
        self.keys, self.places = np.unique(
            np.concatenate(keys_by_sender), return_inverse=True
        )
        self.counts = np.zeros(len(self.keys), np.uint64)
        np.add.at(self.counts, self.places, np.concatenate(_unpack(requests["counts"])))

    def totals(self) -> Totals:
        """Return the totals for a task at the final level, with no keys flagged as shared yet."""
        stats = np.count_nonzero(self.counts), int(self.counts.sum())
        return Totals(self.counts, np.zeros(len(self.keys), bool), *stats)

    def replies(self, totals: Totals) -> list[tuple]:
        """Build one reply per sender with its keys' totals. The lowest bit flags shared keys."""
        stats = totals.distinct_keys, totals.total
        flagged_counts = (
            totals.counts << 1 | totals.shared | (np.bincount(self.places) > 1)
        )
        compressor, rows = zstandard.ZstdCompressor(1), []
        for sender, (start, end) in zip(self.senders, pairwise(self.bounds)):
            counts = _pack(flagged_counts[self.places[start:end]], compressor)
            rows.append((sender, self.kind, self.address, counts, *stats))
        return rows


def _repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Spread blocks evenly over a bounded number of tasks, each processing one block at a time."""
    return df.repartitionById(min(num_blocks, 4 * get_shuffle_partitions(df)), "block")


def _apply_to_groups(
    func: Callable[[pa.Table, pa.Table | None], Sequence],
    schema: str | StructType,
    group_keys: Sequence[str],
    num_blocks: int,
    df: DataFrame,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each group of ``df``, cogrouped with ``other_df`` if provided."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_cogroup(group: pa.Table, other_group: pa.Table | None) -> pa.Table:
        result = pa.table(list(func(group, other_group)), schema=arrow_schema)
        release_memory()
        return result

    def process_group(group: pa.Table) -> pa.Table:
        return process_cogroup(group, None)

    groups = _repartition_by_block(df, num_blocks).groupBy(*group_keys)
    if other_df is None:
        return groups.applyInArrow(process_group, output_schema)
    other_groups = _repartition_by_block(other_df, num_blocks).groupBy(*group_keys)
    return groups.cogroup(other_groups).applyInArrow(process_cogroup, output_schema)


def _compute_replies(
    requests: DataFrame, tree: _AggregationTree, level: int
) -> DataFrame:
    """Compute the replies to the requests at ``level``, recursing through the remaining levels."""

    def forward_requests(received: pa.Table, _: None) -> Sequence:
        merged = _AggregatedRequests(received)
        return zip(
            *tree.requests(
                level, merged.address, merged.kind, (merged.keys, merged.counts)
            )
        )

    def build_replies(received: pa.Table, parent_replies: pa.Table | None) -> Sequence:
        merged = _AggregatedRequests(received)
        totals = (
            merged.totals()
            if parent_replies is None
            else Totals.read(parent_replies, merged.kind)
        )
        return zip(*merged.replies(totals))

    group_keys = ["block", "kind"]
    num_blocks = tree.fan_out**tree.levels
    parent_df = None
    if level < tree.levels:
        parent_df = _compute_replies(
            _apply_to_groups(
                forward_requests, _REQUEST, group_keys, num_blocks, requests
            ),
            tree,
            level + 1,
        )
    return _apply_to_groups(
        build_replies, _REPLY, group_keys, num_blocks, requests, parent_df
    )


@dataclass(frozen=True)
class Block:
    """One block loaded in a task. Its ``texts`` are in the same order on every read."""

    number: int
    texts: pa.Array
    carried: pa.Array
    joined: pa.Table | None


def _compress(texts: pa.Array) -> list[list[bytes]]:
    return [list(map(zstandard.ZstdCompressor(3).compress, as_bytes(texts)))]


def _decode_block(rows: pa.Table, joined: pa.Table | None) -> Block:
    rows = rows.sort_by("packed")
    texts = map(zstandard.ZstdDecompressor().decompress, rows["packed"].to_pylist())
    texts = pa.array(list(texts), pa.binary()).view(pa.string())
    return Block(
        rows["block"][0].as_py(), texts, rows["carried"].combine_chunks(), joined
    )


@dataclass(frozen=True)
class Blocks:
    """A corpus split into blocks. All steps of a query reuse one shuffle of the compressed texts."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, docs: DataFrame, passthrough_col: Column) -> "Blocks":
        """Measure the corpus and hash-partition it evenly into blocks, including duplicate texts.

        Null texts become empty. `BLOCK_BYTES_SETTING` sets the block size and never affects results.
        """
        spark = docs.sparkSession
        text = F.col("text").cast("string")
        total_bytes = (
            docs.select(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 32)).first()[
                0
            ]
            or 0
        )
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(6 * 2**20)))
        num_blocks = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / block_bytes)
        )
        block_id = F.pmod(F.xxhash64("doc_id", text), F.lit(num_blocks)).cast("int")
        assigned = docs.select(
            block_id.alias("block"), passthrough_col.alias("carried"), "text"
        )
        return cls(
            map_texts(assigned, _compress, "packed BINARY", ["block", "carried"]),
            num_blocks,
        )

    def map(
        self,
        func: Callable[[Block], Sequence],
        schema: str | StructType,
        join_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, along with the ``join_df`` rows that match on ``block``."""

        def process_block(rows: pa.Table, joined: pa.Table | None) -> Sequence:
            return func(_decode_block(rows, joined))

        return _apply_to_groups(
            process_block, schema, ["block"], self.count, self.rows, join_df
        )

    def totals(
        self,
        count_keys: Callable[[Block], Mapping[int, KeyCounts]],
        join_df: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the blocks' key counts by kind. Pass the result to `map`; decode with `Totals.read`."""
        max_fan_out = int(self.rows.sparkSession.conf.get(FAN_OUT_SETTING, "512"))
        levels = max(1, math.ceil(math.log(self.count, max_fan_out)))
        tree = _AggregationTree(math.ceil(self.count ** (1 / levels)), levels)

        def build_requests(block: Block) -> Sequence:
            rows = []
            for kind, key_counts in count_keys(block).items():
                rows += tree.requests(0, block.number, kind, key_counts)
            return zip(*rows)

        replies = _compute_replies(self.map(build_requests, _REQUEST, join_df), tree, 1)
        return _repartition_by_block(replies, self.count)
