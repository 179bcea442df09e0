"""Test repeated passage removal against brute-force sliding window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from forecastlake.llm import substrings
from forecastlake.llm.queries import repeated_passages
from forecastlake.llm.statements import REPEATED_PASSAGES_SQL
from forecastlake.llm.substrings import remove_repeated_passages
from forecastlake.llm.words import window_fingerprints
from tests.helpers import assert_matches_sql, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    MULTI_LEVEL_CONF,
    documents,
    sorted_rows,
    numbered,
    random_text,
    windows,
    with_edge_case_rows,
    split_words,
)


def assert_matches_brute_force(spark, rows, width):
    counts = Counter(
        window for _, text in rows for window in windows(split_words(text), width)
    )
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, window in enumerate(windows(words, width))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), remaining_words))
    deduped_rows = remove_repeated_passages(documents(spark, rows), width).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("width", "layout"), [(1, {}), (7, MULTI_LEVEL_CONF), (35, {})]
)
def test_matches_brute_force_for_branching_paths_cycles_and_edge_cases(
    spark, width, layout
):
    rng = random.Random(width)
    source = random_text(rng, 8_000).split()
    excerpts = [
        source[start : start + rng.randrange(30, 80)] for start in range(0, 400, 13)
    ]
    adjacent_excerpts = [source[1_000:1_060], source[1_061 - width : 1_120]]
    texts = [
        f"{random_text(rng, 9)} {' '.join(words)} {random_text(rng, 9)}"
        for words in excerpts + adjacent_excerpts
    ]
    texts += [random_text(rng, 150, 3) for _ in range(10)]
    texts += [
        " ".join(source),
        2_000 * "loop ",
        40 * "tick tock ",
        width * "once ",
        (width + 1) * "twice ",
    ]
    with settings(spark, layout):
        assert_matches_brute_force(spark, with_edge_case_rows(texts), width)


def test_fingerprint_collisions_do_not_remove_unique_text(spark, monkeypatch):
    def ten_bit_fingerprints(hashes, width):
        return (window_fingerprints(hashes, width) >> np.uint64(54)) * np.uint64(
            0x9E3779B97F4A7C15
        )

    monkeypatch.setattr(substrings, "window_fingerprints", ten_bit_fingerprints)
    texts = [*(numbered(f"t{i}_", 100) for i in range(20)), *2 * [numbered("copy", 50)]]
    assert_matches_brute_force(spark, list(enumerate(texts)), 5)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, " Title\n\na b\tc\nend \n"), (2, "a  b c"), (3, "A b c\n"), (4, None)]
    deduped_df = remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id")
    assert deduped_df.select("text", "removed_spans", "block", "row").collect() == [
        (" Title\n\nend \n", [(1, 4)], "extra", "extra"),
        ("", [(0, 3)], "extra", "extra"),
        ("A b c\n", [], "extra", "extra"),
        (None, [], "extra", "extra"),
    ]


def test_handles_empty_input_and_no_repeats(spark):
    assert_matches_brute_force(spark, [], 3)
    assert_matches_brute_force(spark, [(1, None), (2, "one two three four")], 3)


def test_query_matches_sql_with_single_file_scan(spark, sample_dir):
    digests = repeated_passages(spark, sample_dir)
    assert assert_matches_sql(digests, REPEATED_PASSAGES_SQL, sample_dir, ["documents"])
    final_plan = (
        digests._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_null_text_has_same_checksum_as_empty_text(spark, tmp_path):
    documents(spark, list(enumerate(EDGE_CASE_TEXTS))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digests = sorted(repeated_passages(spark, str(tmp_path)).collect())
    expected = [
        hashlib.sha256(" ".join(split_words(text)).encode()).hexdigest()
        for text in EDGE_CASE_TEXTS
    ]
    assert [row.kept_sha256 for row in digests] == expected
