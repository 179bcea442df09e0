"""Test suffix arrays and repetition rules against brute-force substring enumeration."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecastlake.llm.__main__ import main
from forecastlake.llm.repetition import evaluate_repetition
from forecastlake.llm.suffix_array import lcp_array, maximal_repeats, suffix_array
from tests.helpers import read_rows
from tests.llm.corpus import (
    documents,
    sorted_rows,
    numbered,
    random_text,
    windows,
    with_edge_case_rows,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id, text) -> tuple:
    words = split_words(text)
    counts = Counter(windows(words, 5))
    starts = [
        start for start, window in enumerate(windows(words, 5)) if counts[window] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(5)})
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=40), st.sampled_from([0, 9]), st.integers(1, 4)
)
def test_maximal_repeats_match_brute_force(body, sentinel, min_length):
    text = [*body, sentinel]
    positions = defaultdict(list)
    for width in range(min_length, len(text)):
        for start, window in enumerate(windows(text, width)):
            positions[window].append(start)
    expected = {
        repeat: starts
        for repeat, starts in positions.items()
        if len({text[start - 1] for start in starts}) > 1
        and len({text[start + len(repeat)] for start in starts}) > 1
    }

    symbols = np.array(text)
    suffixes = [text[start:] for start in suffix_array(symbols)]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert lcp_array(symbols, suffix_array(symbols)).tolist() == expected_lcp

    actual = maximal_repeats(symbols, min_length)
    spans = list(zip(actual.starts, actual.starts + actual.lengths))
    assert len(actual.examples) == len(expected)
    assert all(tuple(text[start:stop]) in expected for start, stop in spans)
    assert {pos for span in spans for pos in range(*span)} == {
        start + offset
        for repeat in expected
        for start in expected[repeat]
        for offset in range(len(repeat))
    }


def test_metrics_match_reference_for_edge_cases_and_long_texts(spark):
    rng = random.Random(3)
    texts = [
        random_text(rng, rng.randrange(90), rng.choice([2, 3, 50])) for _ in range(60)
    ]
    rows = with_edge_case_rows(
        [*texts, 50_000 * "again ", random_text(rng, 50_000, 12), 500_000 * "x"]
    )
    actual = evaluate_repetition(documents(spark, rows)).select(BASE_COLUMNS).collect()
    assert sorted_rows(actual) == sorted_rows(
        compute_base_metrics(*row) for row in rows
    )


def test_thresholds_are_exact_and_outputs_override_passthrough_columns(spark):
    def make_repeated_text(repeat: str, n_filler_words: int) -> str:
        return f"{repeat} {numbered('other', n_filler_words)} {repeat}"

    cases = {
        make_repeated_text("a b c d e", 40): (False, True),
        make_repeated_text("a b c d e", 39): (True, False),
        make_repeated_text(numbered("a-much-longer-word", 5), 40): (False, False),
        make_repeated_text(numbered("r", 200), 2_000): (False, True),
        make_repeated_text(numbered("r", 201), 2_000): (False, False),
        numbered("few", 10): (False, True),
        numbered("few", 9): (True, False),
    }
    docs = documents(spark, list(enumerate(cases)))
    actual = evaluate_repetition(docs, carry=docs.columns).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept) for row in actual] == list(cases.values())
    assert actual[0].repeat_spans == [(0, 5), (45, 50)]
    assert (actual[3].n_maximal_repeats, actual[3].longest_repeat, actual[3].score) == (
        1,
        200,
        "extra",
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(documents(spark, [])).collect() == []


def test_cli_writes_expected_metrics_for_sample_corpus(spark, sample_dir, tmp_path):
    main(["repetition_rules", "--data", sample_dir, "--output", f"{tmp_path}/rules"])
    output_df = spark.read.parquet(f"{tmp_path}/rules")
    expected = [
        compute_base_metrics(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert sorted(output_df.select(BASE_COLUMNS).collect()) == sorted(expected)
