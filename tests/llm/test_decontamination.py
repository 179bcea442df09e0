"""Tests that injected benchmark items are detected with no false positives."""

import random

import pytest

from forecastlake.llm.decontamination import find_benchmark_items, hamming_join
from forecastlake.llm.queries import benchmark_contamination
from forecastlake.session import create_local_df
from tests.helpers import read_rows, settings
from tests.llm.corpus import (
    LARGE_DATA_CONF,
    assert_no_python_udfs_or_cross_joins,
    documents,
    sorted_rows,
    numbered,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
)

# All benchmark questions are synthetic.
TEMPLATE = "Which one of the following statements about it is true"


def benchmark(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "item_id BIGINT, text STRING")
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (14, 5)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    def make_fingerprint_df(values, id_col):
        rows = [(index, value - 2**63) for index, value in enumerate(values)]
        return create_local_df(spark, rows, f"{id_col} INT, fingerprint BIGINT")

    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    distances = 10 * [radius - 1, radius, radius + 1]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in items
        for distance in distances
    ]
    pairs = [
        (i, j, (a ^ b).bit_count())
        for i, a in enumerate(probes)
        for j, b in enumerate(items)
    ]
    result_df = hamming_join(
        make_fingerprint_df(probes, "probe"),
        make_fingerprint_df(items, "item"),
        radius,
        blocks,
    )
    assert sorted(result_df.collect()) == [pair for pair in pairs if pair[2] <= radius]


@pytest.mark.parametrize("layout", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_matches_exact_and_near_duplicates_but_not_fragments_or_templates(
    spark, layout
):
    rng = random.Random(4)
    ascii_item = numbered("a", 32)
    unicode_item = numbered("é", 12)
    long_item = numbered("long", 1_282)
    items = [
        (1, ascii_item),
        (1, ascii_item),
        (2, unicode_item),
        (3, long_item),
        (None, "item without an id number"),
    ]
    items += [(4, None), (5, ""), (6, "two words"), (7, 8 * "ha ")]
    items += [(10 + index, f"{TEMPLATE} q{index} r{index}") for index in range(11)]
    cases = {
        f"{random_text(rng, 50)} {ascii_item} {random_text(rng, 50)} {ascii_item}": [
            (1, 50, 82, 1.0)
        ],
        unicode_item.upper().replace(" ", ",\n"): [(2, 0, 12, 1.0)],
        ascii_item.replace("a15 ", "changed "): [(1, 0, 32, 27 / 33)],
        f"{random_text(rng, 30_000)} {unicode_item} {ascii_item}": [
            (1, 30_012, 30_044, 1.0),
            (2, 30_000, 30_012, 1.0),
        ],
        f"before {long_item}": [(3, 1, 131, 1.0)],
        " ".join(long_item.split()[-200:]): [(3, 70, 200, 1.0)],
        200 * "ha ": [(7, 0, 8, 1.0)],
        f"ha ha ha {random_text(rng, 9)}": [],
        f"{numbered('a', 16)} {random_text(rng, 30)}": [],
        f"{TEMPLATE} of owls": [],
        " ".join(reversed(ascii_item.split())): [],
    }
    rows = [
        *with_edge_case_rows(list(cases)),
        (None, "Item without an ID number!"),
        (1, "same id, no item"),
    ]
    cases["Item without an ID number!"] = [(None, 0, 5, 1.0)]
    with settings(spark, layout):
        result_rows = find_benchmark_items(
            documents(spark, rows), benchmark(spark, items)
        ).collect()

    actual = [
        (row.doc_id, row.contaminated, [match[:4] for match in row.matches])
        for row in result_rows
    ]
    expected = [
        (doc_id, bool(cases.get(text)), cases.get(text, [])) for doc_id, text in rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = find_benchmark_items(
        documents(spark, [(1, "a b c d")]), benchmark(spark, [])
    )
    assert result_df.collect() == [(1, False, 0.0, [])]
    assert (
        find_benchmark_items(
            documents(spark, []), benchmark(spark, [(1, "a b c")])
        ).collect()
        == []
    )


def test_benchmark_contamination_finds_items_in_sample_corpus(spark, sample_dir):
    items = read_rows(sample_dir, "benchmark")
    expected = {
        (row["doc_id"], item["item_id"])
        for row in read_rows(sample_dir, "documents")
        for item in items
        if " ".join(item["text"].split()) in " ".join(row["text"].split())
    }
    result_df = benchmark_contamination(spark, sample_dir)
    assert_no_python_udfs_or_cross_joins(result_df)
    assert {
        (row.doc_id, match.item_id)
        for row in result_df.collect()
        for match in row.matches
    } == expected
