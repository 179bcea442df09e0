"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from forecastlake.llm.lsh_forest import LSHForest
from forecastlake.llm.near_duplicates import find_near_duplicates
from forecastlake.llm.queries import near_duplicate_groups
from forecastlake.llm.shingles import (
    SimilarityConfig,
    confirm,
    pairs_across_components,
    build_prefix_index,
)
from forecastlake.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from forecastlake.session import create_local_df, materialize
from tests.helpers import assert_matches_sql, settings
from tests.llm.corpus import (
    LARGE_DATA_CONF,
    documents,
    sorted_rows,
    numbered,
    random_text,
    windows,
    with_edge_case_rows,
    split_words,
)

SIMILARITY = SimilarityConfig(3, 0.85)


def shingles(text) -> set:
    words = split_words(text, lower=True)
    return set(windows(words, min(3, len(words)))) if words else set()


def find_similar_pairs(rows) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)
    ]


def brute_force_deduplicate(rows) -> list[tuple]:
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for pair in find_similar_pairs(rows):
        new_root, old_root = sorted(roots[doc_id] for doc_id in pair)
        if new_root != old_root:
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return [(i, len(shingles(text)), roots[i], roots[i] == i) for i, text in rows]


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_texts(rng) -> list[str]:
    """Generate variants above and below the threshold, plus templated texts with near-duplicates."""
    original = random_text(rng, 100)
    template = random_text(rng, 100)
    variants = [
        apply_random_edits(rng, original, rng.randrange(1, 5)) for _ in range(120)
    ]
    templated = [
        f"{template} {random_text(rng, rng.randrange(7, 14))}" for _ in range(80)
    ]
    return [
        *variants,
        original,
        *templated,
        *(apply_random_edits(rng, text, 2) for text in templated[:20]),
    ]


@pytest.mark.parametrize(
    ("forest", "layout"),
    [(LSHForest(), {}), (LSHForest(region_size=2, sorted_together=4), LARGE_DATA_CONF)],
    ids=["as usual", "split, salted and never broadcast"],
)
def test_matches_brute_force_for_dense_clusters_chains_and_edge_cases(
    spark, forest, layout
):
    rng = random.Random(7)
    chain = [random_text(rng, 80)]
    long_text = random_text(rng, 20_000)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    borderline = [
        numbered("tie", 19),
        numbered("tie", 22),
        numbered("near", 18),
        numbered("near", 21),
    ]
    long_texts = [
        long_text,
        apply_random_edits(rng, long_text, 100),
        f"{long_text} {random_text(rng, 5_000)}",
    ]
    texts = [
        *make_near_duplicate_texts(rng),
        *chain,
        *borderline,
        *long_texts,
        *150 * ["The same  text", "the same TEXT"],
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows([*texts, None, ""])
    with settings(spark, layout):
        actual = find_near_duplicates(
            documents(spark, rows), SIMILARITY, forest
        ).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_deduplicate(rows))


def test_prefix_filter_keeps_all_cross_component_matches_and_no_internal_pairs(spark):
    rows = list(enumerate(make_near_duplicate_texts(random.Random(2))))
    members = [(doc_id, max(doc_id, 99), text) for doc_id, text in rows]
    members = create_local_df(
        spark, members, "id BIGINT, component BIGINT, text STRING"
    )
    prefixes = materialize(build_prefix_index(members, SIMILARITY))
    candidates = set(pairs_across_components(prefixes, SIMILARITY).collect())
    assert {(a, b) for a, b in find_similar_pairs(rows) if b > 99} <= candidates
    assert all(b > 99 for _, b in candidates)


def make_cluster_with_outliers(size: int) -> list[tuple]:
    """Generate `size` variants with one word edited and `size // 4` outliers with four edited.

    The base text is omitted. An outlier matches only variants edited at one of its four positions.
    """
    rng = random.Random(size)
    words = numbered("word", 150).split()
    positions = range(3, 147, 3)
    edits = [[positions[i % len(positions)]] for i in range(size)]
    edits += [rng.sample(positions, 4) for _ in range(size // 4)]
    return [
        (
            i,
            " ".join(
                f"edit{i}" if pos in edited else word for pos, word in enumerate(words)
            ),
        )
        for i, edited in enumerate(edits)
    ]


def test_outliers_are_not_compared_with_every_cluster_member(spark, monkeypatch):
    rows = make_cluster_with_outliers(600)
    pair_counts = []

    def confirm_spy(pairs, texts, similarity):
        pair_counts.append(pairs.count())
        return confirm(pairs, texts, similarity)

    monkeypatch.setattr("forecastlake.llm.near_duplicates.confirm", confirm_spy)
    actual = find_near_duplicates(documents(spark, rows), SIMILARITY).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_deduplicate(rows))
    assert sum(pair_counts) < 15 * len(rows)


def test_finds_matches_outside_top_candidates(spark, monkeypatch):
    rows = make_cluster_with_outliers(240)
    monkeypatch.setattr("forecastlake.llm.near_duplicates._PARTNERS", (1,))
    actual = find_near_duplicates(
        documents(spark, rows), SIMILARITY, LSHForest(region_size=2)
    )
    assert sorted_rows(actual.collect()) == sorted_rows(brute_force_deduplicate(rows))


def test_dense_branches_split_into_deeper_regions(spark):
    paths = [b"aaaa", b"aabb", b"aacc", b"bbaa", b"bbbb", b"bbcc", b"bbdd"]
    rows = [(i, 9, 1, path, len(paths), True) for i, path in enumerate(paths)]
    rows += [
        (10 + i, 9, 2, path, 3, False) for i, path in enumerate([b"aa", b"bb", b"cc"])
    ]
    schema = "id INT, size INT, branch INT, path BINARY, members INT, crowded BOOLEAN"
    actual = LSHForest(extra_depth=2, region_size=3).neighbours(
        create_local_df(spark, rows, schema)
    )
    adjacent = {(i, i + 1) for i in [*range(6), 10, 11]}
    assert set(actual.select("id", "other").collect()) == adjacent | {(0, 2), (10, 12)}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_on_sample_corpus(spark, sample_dir):
    groups = near_duplicate_groups(spark, sample_dir)
    assert assert_matches_sql(
        groups, NEAR_DUPLICATE_GROUPS_SQL, sample_dir, ["documents"]
    )
