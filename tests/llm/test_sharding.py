"""Test that shards are exactly sized, complete, deterministic and uniformly shuffled."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecastlake.llm.queries import shuffled_shards
from forecastlake.llm.sharding import (
    communication_matrix,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import read_rows
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    documents,
    sorted_rows,
    with_edge_case_rows,
)
from tests.test_retries import fail_first_attempt


def test_samples_are_hypergeometric_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    counts = Counter(draw_hypergeometric(rng, 5, 7, 9) for _ in range(5_000))
    pmf = {
        k: math.comb(5, k) * math.comb(7, 9 - k) / math.comb(12, 9) for k in range(2, 6)
    }
    assert {k: count / 5_000 for k, count in counts.items()} == pytest.approx(
        pmf, abs=0.02
    )

    large_draws = [
        draw_hypergeometric(rng, 10**10, 3 * 10**10, 160_000) for _ in range(1_000)
    ]
    assert np.mean(large_draws) == pytest.approx(40_000, abs=20)
    assert np.var(large_draws) == pytest.approx(30_000, rel=0.15)


def test_communication_matrix_has_exact_marginals_for_skewed_sources():
    sizes = [0, 7, 30_000_000_000, 1, 12]
    matrix = np.array(communication_matrix(sizes, 3, seed=1))
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [
        10_000_000_007,
        10_000_000_007,
        10_000_000_006,
    ]


def test_slot_assignments_are_unique_stable_on_retry_and_seed_dependent(spark):
    def assign_slots(docs, seed=0):
        return shuffle_into_shards(docs, 7, seed).select(
            "shard", "slot", "doc_id", "text", "rank"
        )

    rows = with_edge_case_rows(
        [*(f"text {n}" if n % 3 else "a copy" for n in range(2_000)), 10**6 * "x"]
    )
    actual = sorted(assign_slots(documents(spark, rows)).collect())
    assert [row[:2] for row in actual] == sorted(
        (n % 7, n // 7) for n in range(len(rows))
    )
    assert sorted_rows(row[2:] for row in actual) == sorted_rows(
        (*row, "extra") for row in rows
    )
    assert (
        sorted(assign_slots(fail_first_attempt(documents(spark, rows[::-1]))).collect())
        == actual
    )
    assert sorted(assign_slots(documents(spark, rows), seed=1).collect()) != actual

    duplicates_per_shard = Counter(row.shard for row in actual if row.text == "a copy")
    assert all(70 <= duplicates_per_shard[shard] <= 120 for shard in range(7))
    correlations = np.corrcoef(
        [row[:3] for row in actual if row.doc_id is not None], rowvar=False
    )
    assert np.abs(correlations[2, :2]).max() < 0.08


def test_handles_empty_input_and_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []
    sharded = shuffle_into_shards(documents(spark, [(1, None), (2, "")]), 5)
    assert sorted(sharded.select("shard", "slot").collect()) == [(0, 0), (1, 0)]


def test_written_files_are_in_slot_order(spark, tmp_path):
    sharded = shuffle_into_shards(documents(spark, [(n, "text") for n in range(50)]), 2)
    write_shards(sharded, str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("*/shard=1/*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file) and sorted(
        sum(slots_per_file, [])
    ) == [*range(25)]


def test_manifest_sizes_and_checksums_match_sample_corpus(spark, sample_dir):
    manifest = shuffled_shards(spark, sample_dir)
    assert_no_python_udfs_or_cross_joins(manifest)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in manifest.collect()) == sorted(expected)
