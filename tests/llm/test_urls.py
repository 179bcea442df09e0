"""Test URL rules on hand-written cases and link propagation against an exact PageRank solution."""

import random

import numpy as np
import pytest

from forecastlake.llm.queries import URL_RULES, url_verdicts
from forecastlake.llm.urls import (
    ALLOW,
    BLOCK,
    Propagation,
    Rule,
    apply_rules,
    classify_urls,
    score_hosts,
)
from forecastlake.session import create_local_df
from tests.helpers import read_rows, settings
from tests.llm.corpus import (
    LARGE_DATA_CONF,
    assert_no_python_udfs_or_cross_joins,
    sorted_rows,
    with_clashing_columns,
)


def pages(spark, rows):
    """Create a pages DataFrame. All URLs and pages in these tests are synthetic."""
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None, None),
        "http://internet/": ("internet", "/", None, None),
        "x://org/fr/a\nb#://net/": ("org", "/fr/a\nb", "org/fr/", ALLOW),
        "://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", BLOCK),
        "http://a.tie/x/": ("a.tie", "/x/", "tie/x/", BLOCK),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules = [Rule(ALLOW, "a.tie"), Rule(BLOCK, "tie", "/x/"), *URL_RULES]
    result = apply_rules(
        pages(spark, [(n, url, None) for n, url in enumerate(cases)]), rules
    )
    assert [row[1:] for row in sorted(result.collect())] == list(cases.values())


def test_scores_match_pagerank_solution_with_salted_hub(spark):
    rng, n_hosts = random.Random(1), 60
    edges = [(rng.randrange(n_hosts), rng.randrange(n_hosts)) for _ in range(150)]
    edges += [(0, target) for target in range(n_hosts)] + edges[:20]
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(matrix, seeds):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        seed_vector = np.isin(np.arange(n_hosts), seeds).astype(float)
        return pytest.approx(
            np.linalg.solve(np.eye(n_hosts) - 0.3 * transition.T, seed_vector), abs=1e-5
        )

    links = [(str(a), str(b)) for a, b in edges] + [
        ("1", None),
        ("", "2"),
        (None, None),
    ]
    seeds = [
        ("0", ALLOW),
        ("1", ALLOW),
        ("2", ALLOW),
        ("2", BLOCK),
        ("3", BLOCK),
        (None, BLOCK),
    ]
    with settings(spark, LARGE_DATA_CONF):
        scores = score_hosts(
            create_local_df(spark, links, "source STRING, target STRING"),
            create_local_df(spark, seeds, "host STRING, verdict STRING"),
            Propagation(damping=0.3, steps=9),
        )
        actual = sorted(scores.collect(), key=lambda row: int(row.host))
    assert [row.trust for row in actual] == solve_pagerank(adjacency, [0, 1])
    assert [row.distrust for row in actual] == solve_pagerank(adjacency.T, [2, 3])


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    casino_link = "<A class=x HREF='HTTP://Big-Casino.test/'>"
    cases = [
        (1, "http://good.test/", '<a href="//vouched.test/">', ALLOW),
        (2, "http://big-casino.test/", "<a href=http://victim.test>", BLOCK),
        (3, "http://big-casino.test/help/", None, ALLOW),
        (4, "http://farm.test/", 200_000 * "<p>" + casino_link, BLOCK),
        (5, "http://feeder.test/", '<a href="https://farm.test?x">', BLOCK),
        (6, "http://vouched.test/", casino_link, ALLOW),
        (7, "http://victim.test/", '<a href="/own">http://big-casino.test/', ALLOW),
        (None, "http://farm.test/other", "", BLOCK),
        *2 * [(8, None, casino_link, ALLOW)],
    ]
    rules = [Rule(ALLOW, "good.test"), Rule(ALLOW, "big-casino.test", "/help/")]
    result = classify_urls(
        pages(spark, [case[:3] for case in cases]), rules, ["casino"]
    )
    verdicts = result.select("page_id", "verdict").collect()
    assert sorted_rows(verdicts) == sorted_rows(case[::3] for case in cases)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), []).collect() == []


def test_query_classifies_every_sample_page(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    assert_no_python_udfs_or_cross_joins(result)
    actual = result.collect()
    assert len(actual) == len(read_rows(sample_dir, "pages"))
    assert {row.verdict for row in actual if row.rule is None} == {ALLOW, BLOCK}
