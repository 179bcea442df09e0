"""URL filtering based on rules and the host link graph, using only DataFrame operations.

Good hosts rarely link to bad ones, so trust propagates forward along links from trusted seeds
(Gyöngyi, Garcia-Molina and Pedersen), and distrust backward from blocked seeds (Krishnan and Raj).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.operators.skew import Salting, lookup_join, salted_join
from forecastlake.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_JOB = 5


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def precedence(self) -> tuple[int, bool]:
        """Return a sort key that puts longer rules first, and block rules first on ties."""
        return -len(self.host + self.path), self.verdict != BLOCK


@dataclass(frozen=True)
class Propagation:
    """Score propagation settings. Each iteration passes on a ``damping`` fraction of each score.

    Propagation stops after ``steps`` iterations, or once no score changes by more than
    ``tolerance``. Seeds start at 1. Any other host is blocked if its distrust exceeds its trust by
    more than ``threshold``.
    """

    damping: float = 0.85
    steps: int = 20
    tolerance: float = 1e-6
    threshold: float = 0.25


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(group: int) -> Column:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return F.regexp_extract(url, _HOST_AND_PATH, group)


def url_host() -> Column:
    """Extract the ASCII-lowercased host: ``url`` from the first ``://`` to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_url_part(1))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    Block rules win ties. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
    for rule in sorted(rules, key=Rule.precedence):
        rule_host = rule.host.lower()
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        fields = F.lit(rule_host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        matched_rule = matched_rule.when(is_match, F.struct(*fields))
    url_parts = pages.select(
        "page_id", url_host().alias("host"), _url_part(2).alias("path")
    )
    return url_parts.withColumn("ruling", matched_rule).select(
        *url_parts.columns, "ruling.*"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract (``source``, ``target``) host pairs from the anchors in each page's ``html``."""
    targets = F.regexp_extract_all(F.col("html").cast("string"), F.lit(_LINKED_HOST), 1)
    target = F.explode(F.array_distinct(targets)).alias("to")
    links = pages.select(url_host().alias("source"), target)
    return links.select("source", _ascii_lower(F.col("to")).alias("target"))


def seed_hosts(rule_results: DataFrame, blocked_words: Sequence[str] = ()) -> DataFrame:
    """Return each ``host`` whose pages have a majority ``verdict`` from `apply_rules`.

    A host is also a blocked seed if any dot- or hyphen-separated token is in ``blocked_words``.
    """
    blocklist = F.lit(list(blocked_words)).cast("ARRAY<STRING>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[.-]"), blocklist)
    n_allowed, n_blocked = (
        F.count_if(F.col("verdict") == value) for value in (ALLOW, BLOCK)
    )
    half = F.count("*") / 2
    verdict = F.when(has_blocked_word | (n_blocked > half), BLOCK).when(
        n_allowed > half, ALLOW
    )
    hosts = rule_results.groupBy("host").agg(verdict.alias("seed"))
    return hosts.filter("seed IS NOT NULL").withColumnRenamed("seed", "verdict")


def _compute_transition_weights(links: DataFrame) -> DataFrame:
    """Compute the transition weight (``share``) from ``host`` to ``receiver`` for each ``kind``."""
    edges = links.filter("source != target AND source != '' AND target != ''")
    transitions = (
        edges.select("source", "target")
        .distinct()
        .selectExpr(
            f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) AS (kind, host, receiver)"
        )
    )
    transitions = materialize(transitions)
    weights = transitions.groupBy("kind", "host").agg((1 / F.count("*")).alias("share"))
    return materialize(salted_join(transitions, weights, ["kind", "host"]))


def _propagate(
    transitions: DataFrame, seeds: DataFrame, config: Propagation
) -> DataFrame:
    """Solve ``score = seed + damping * inflow`` for both trust and distrust by power iteration."""
    join_keys = ["kind", "host"]
    salting = Salting.of(transitions, join_keys)
    seed_scores = seeds.selectExpr("seed AS kind", "host", "1D AS score")
    scores = seed_scores
    for step in range(0, config.steps, _STEPS_PER_JOB):
        previous_scores = scores
        for _ in range(min(_STEPS_PER_JOB, config.steps - step)):
            contributions = salting.join(transitions, scores).select(
                "kind", "receiver", F.col("score") * F.col("share") * config.damping
            )
            scores = (
                seed_scores.union(contributions)
                .groupBy(*join_keys)
                .agg(F.sum("score").alias("score"))
            )
        scores = materialize(scores)
        deltas = scores.union(
            previous_scores.withColumn("score", -F.col("score"))
        ).groupBy(*join_keys)
        deltas = deltas.agg(F.sum("score").alias("move"))
        if (deltas.select(F.max("move")).first()[0] or 0) <= config.tolerance:
            break
    return scores


def score_hosts(
    links: DataFrame, seeds: DataFrame, config: Propagation = Propagation()
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``host_verdict`` for seeds and reachable hosts.

    The scores are personalised PageRanks, scaled so that an isolated seed scores 1, which makes the
    threshold independent of graph size. Seeds keep their verdict, and a seed listed with both is
    blocked. Links are deduplicated; self-links and links with a null or empty endpoint are dropped.
    """
    valid_seeds = seeds.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    valid_seeds = materialize(
        valid_seeds.groupBy("host").agg(F.max("verdict").alias("seed"))
    )
    scores = (
        _propagate(_compute_transition_weights(links), valid_seeds, config)
        .groupBy("host")
        .agg(
            F.expr(f"round(sum(if(kind = '{ALLOW}', score, 0)), 9) AS trust"),
            F.expr(f"round(sum(if(kind = '{BLOCK}', score, 0)), 9) AS distrust"),
        )
    )
    score_verdict = F.when(
        F.expr("distrust - trust") > config.threshold, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("seed", score_verdict).alias("host_verdict")
    return scores.join(valid_seeds, "host", "left").select(
        "host", "trust", "distrust", verdict
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    links: DataFrame | None = None,
    config: Propagation = Propagation(),
) -> DataFrame:
    """Allow or block each page by its matching rule, falling back to its host's verdict.

    Seeds come from `seed_hosts`, and ``links`` defaults to `extract_host_links` on ``pages``.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``
    and ``distrust``.

    A URL that is null or has no ``://`` has an empty host and path. A null or empty page has no
    links, and long pages are not truncated. Hosts unreachable from any seed or exactly at the
    threshold are allowed. Duplicate rows are preserved. Other columns are ignored.
    """
    rule_results = apply_rules(pages, rules)
    links = extract_host_links(pages) if links is None else links
    host_scores = score_hosts(links, seed_hosts(rule_results, blocked_words), config)
    return lookup_join(rule_results, host_scores, ["host"], "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, host_verdict, '{ALLOW}') AS verdict",
        "nvl(trust, 0D) AS trust",
        "nvl(distrust, 0D) AS distrust",
    )
