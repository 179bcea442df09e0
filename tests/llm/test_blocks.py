"""Tests that corpus-wide counts are joined back to every block at any aggregation depth."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecastlake.llm.batches import BUFFER_LIMIT_CONFIG, apply_buffer_limits, slices
from forecastlake.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING, Blocks, Totals
from forecastlake.llm.words import Words, ranks, window_fingerprints
from tests.helpers import settings
from tests.llm.corpus import (
    documents,
    random_text,
    windows,
    with_edge_case_rows,
    split_words,
)
from tests.test_retries import fail_first_attempt

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_slices_cover_all_rows_without_splitting_any():
    assert list(slices(np.array([0, 4, 4, 4, 50, 1, 0]), 10)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 7),
    ]
    assert list(slices(np.zeros(0, int))) == []


def test_buffer_limits_cap_arrow_batches_without_splitting_long_text(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                [[[len(text) for text in batch["text"].to_pylist()]]], ["sizes"]
            )

    session = spark.newSession()
    apply_buffer_limits(session)
    texts_df = session.range(0, 100, 1, 1).selectExpr(
        "repeat('x', if(id < 99, 1e5, 5e6)) AS text"
    )
    batches = [
        row.sizes
        for row in texts_df.mapInArrow(
            get_text_lengths, "sizes ARRAY<BIGINT>"
        ).collect()
    ]
    assert sum(batches, []) == [*99 * [100_000], 5_000_000]
    assert max(map(len, batches)) < 25


def test_buffer_limits_preserve_existing_session_conf(spark):
    session = spark.newSession()
    custom_conf = dict(zip(BUFFER_LIMIT_CONFIG, ["1000", "true"]))
    for name, value in custom_conf.items():
        session.conf.set(name, value)
    apply_buffer_limits(session)
    assert {name: session.conf.get(name) for name in custom_conf} == custom_conf


@pytest.mark.parametrize("keys", [[], [7], [2**64 - 1, 0, 5, 5, 0, 2**63]])
def test_ranks_are_dense_and_zero_based(keys):
    expected = [sorted(set(keys)).index(key) for key in keys]
    assert ranks(np.array(keys, np.uint64)).tolist() == expected


@pytest.mark.parametrize("width", [1, 2, 3, 7, 35, 400])
def test_fingerprints_match_only_for_equal_windows(width):
    symbols = [index.bit_count() % 2 for index in range(300)]
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 2, np.uint64)[symbols]
    actual = window_fingerprints(fingerprints, width).tolist()
    expected = windows(symbols, width)
    assert len(actual) == len(expected)
    assert len(set(actual)) == len(set(expected)) == len(set(zip(actual, expected)))


@pytest.mark.parametrize("fan_out", [2, 512])
def test_global_word_counts_are_correct_after_task_retries(spark, fan_out):
    def count_words(block):
        return {7: np.unique(Words.of(block.texts).fingerprints(), return_counts=True)}

    def look_up_counts(block):
        words = Words.of(block.texts)
        totals = Totals.read(block.joined, 7)
        counts = totals.counts[np.unique(words.fingerprints(), return_inverse=True)[1]]
        corpus_stats = (
            np.full(len(counts), stat) for stat in (totals.distinct_keys, totals.total)
        )
        return [words.vocabulary.take(words.ids), counts, *corpus_stats]

    rng = random.Random(1)
    rows = with_edge_case_rows(
        [*(random_text(rng, 40, 300) for _ in range(30)), 300 * "hot "]
    )
    conf = {
        BLOCK_BYTES_SETTING: 1_200,
        FAN_OUT_SETTING: fan_out,
        SHUFFLE_PARTITIONS_SETTING: 1,
    }
    with settings(spark, conf):
        blocks = Blocks.deal(
            fail_first_attempt(documents(spark, rows)), F.struct("doc_id")
        )
        schema = "word STRING, count BIGINT, kinds BIGINT, total BIGINT"
        actual = blocks.map(
            look_up_counts, schema, blocks.totals(count_words)
        ).collect()

    counts = Counter(word for _, text in rows for word in split_words(text))
    assert Counter(actual) == {
        (word, n, len(counts), counts.total()): n for word, n in counts.items()
    }


@pytest.mark.parametrize("fan_out", [2, 512])
def test_key_in_multiple_blocks_is_shared_regardless_of_count(spark, fan_out):
    def emit_key_counts(block):
        keys = np.unique(Words.of(block.texts).fingerprints())
        return {0: (keys, np.full(len(keys), block.number % 3))}

    def look_up_shared_flags(block):
        words = Words.of(block.texts)
        first_indices = np.unique(words.fingerprints(), return_index=True)[1]
        return [
            words.vocabulary.take(words.ids[first_indices]),
            Totals.read(block.joined, 0).shared,
        ]

    rng = random.Random(2)
    rows = list(enumerate(random_text(rng, 40, 900) for _ in range(30)))
    with settings(
        spark,
        {
            BLOCK_BYTES_SETTING: 1_200,
            FAN_OUT_SETTING: fan_out,
            SHUFFLE_PARTITIONS_SETTING: 1,
        },
    ):
        blocks = Blocks.deal(documents(spark, rows), F.struct("doc_id"))
        actual = blocks.map(
            look_up_shared_flags,
            "word STRING, shared BOOLEAN",
            blocks.totals(emit_key_counts),
        ).collect()

    blocks_per_word = Counter(row.word for row in actual)
    assert {row.shared for row in actual} == {True, False}
    assert all(row.shared == (blocks_per_word[row.word] > 1) for row in actual)
