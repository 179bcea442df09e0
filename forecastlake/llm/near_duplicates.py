"""Near-duplicate document detection and removal.

1. Documents with identical shingle sets are deduplicated into a single set.
2. An LSH forest generates candidate pairs. Each set is first compared with only its closest
   candidates, which connects most components with about one comparison per member.
3. The remaining candidates are compared if they are still in different components. A ``crowded``
   (oversized) branch generates only some of its pairs, so if it still spans several components, an
   exact prefix filter finds every other pair that could be similar. The candidate limit per set
   grows with each pass and is finally removed, but only pairs across components are considered.

Every edge is verified on the full shingle sets, and every similar pair that shares a branch ends
up in the same component.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.llm.batches import map_texts
from forecastlake.llm.lsh_forest import LSHForest, pairs_with_centres
from forecastlake.llm.shingles import (
    SimilarityConfig,
    confirm,
    count_candidate_pairs,
    pairs_across_components,
    build_prefix_index,
    filter_unresolved_prefixes,
)
from forecastlake.operators.components import connected_components
from forecastlake.operators.ranking import first_per_group
from forecastlake.operators.skew import Lookup, lookup_join
from forecastlake.session import materialize

# Candidate limits per set and shingle for the passes before the final, unlimited pass.
_PARTNERS = (8, 64, 512)


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, forest: LSHForest
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        sets = similarity.sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return [
            list(map(len, sets)),
            digests,
            forest.signatures(sets, similarity.threshold),
        ]

    return map_texts(
        docs, sketch_batch, "n_shingles BIGINT, digest BINARY, signature BINARY"
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its minimum ``id`` and its number of ``copies``."""
    return (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", F.col("n_shingles").alias("size"), "signature")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )


def _find_candidate_pairs(
    branches: DataFrame, similarity: SimilarityConfig, forest: LSHForest
) -> DataFrame:
    """Return the LSH pairs ``a < b`` that pass the size filter, with their ``closeness``."""
    sizes = F.col("size"), F.col("other_size")
    pairs = forest.neighbours(branches).filter(
        similarity.is_reached(F.least(*sizes), *sizes)
    )
    pair_key = F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    return pairs.groupBy(*pair_key).agg(
        F.sum("common").alias("closeness"), F.bool_or("crowded").alias("crowded")
    )


def _build_component_lookup(edges: DataFrame) -> Lookup:
    return Lookup.measure(connected_components(edges).toDF("id", "component"))


def _with_component(df: DataFrame, components: Lookup) -> DataFrame:
    """Add the ``component`` of each ``id``, defaulting to the id itself for sets with no edges."""
    return components.join(df, ["id"], "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _filter_unconnected_pairs(pairs: DataFrame, components: Lookup) -> DataFrame:
    with_a_component = _with_component(pairs.selectExpr("a AS id", "b"), components)
    with_components = _with_component(
        with_a_component.selectExpr("id AS a", "b AS id", "component AS of_a"),
        components,
    )
    return with_components.filter("component != of_a").selectExpr("a", "id AS b")


def _find_unresolved_sets(branches: DataFrame, components: Lookup) -> DataFrame:
    """Return ``id`` and ``component`` for sets in oversized branches spanning several components."""
    members = _with_component(
        branches.filter("crowded").select("branch", "id"), components
    )
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_branches = members.groupBy("branch").agg(is_mixed).filter("is_mixed")
    return (
        lookup_join(members, mixed_branches, ["branch"])
        .select("id", "component")
        .distinct()
    )


class _SimilarityGraph:
    """Tracks compared pairs, verified edges, and their connected components (``groups``)."""

    def __init__(
        self, pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
    ):
        self._texts, self._similarity = texts, similarity
        self._compared = materialize(pairs.distinct())
        self._links = materialize(confirm(self._compared, texts, similarity))
        self.groups = _build_component_lookup(self._links)

    def compare(self, pairs: DataFrame) -> None:
        """Verify the ``pairs`` not compared yet, and merge the components of similar ones."""
        new_pairs = materialize(pairs.subtract(self._compared))
        new_edges = materialize(confirm(new_pairs, self._texts, self._similarity))
        self._compared = self._compared.union(new_pairs)
        if not new_edges.isEmpty():
            self._links = self._links.union(new_edges)
            self.groups = _build_component_lookup(self._links)


def _link_top_candidates(
    prefixes: DataFrame, graph: _SimilarityGraph, similarity: SimilarityConfig
) -> DataFrame:
    """Merge components using a limited number of candidates, and return the unresolved prefixes.

    Passes continue while the exact filter would produce more pairs than the input has rows. A few
    candidates are often enough, since one edge connects a set to a component of any size.
    """
    num_prefixes = prefixes.count()
    for max_candidates in _PARTNERS:
        if count_candidate_pairs(prefixes, similarity) <= num_prefixes:
            break
        graph.compare(pairs_across_components(prefixes, similarity, max_candidates))
        updated_prefixes = _with_component(prefixes.drop("component"), graph.groups)
        prefixes = materialize(
            filter_unresolved_prefixes(updated_prefixes, similarity, max_candidates)
        )
    return prefixes


def _cluster_similar_sets(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig, forest: LSHForest
) -> DataFrame:
    """Return ``id`` and ``component`` for every set that is similar to another."""
    branches = materialize(forest.branches(sets, similarity.threshold))
    candidate_ids = branches.select("id").distinct()
    texts = materialize(lookup_join(docs.toDF("id", "text"), candidate_ids, ["id"]))
    candidates = materialize(_find_candidate_pairs(branches, similarity, forest))

    closest_pairs = candidates.groupBy("b").agg(
        F.max(F.struct("closeness", "a"))["a"].alias("a")
    )
    graph = _SimilarityGraph(
        pairs_with_centres(branches).unionByName(closest_pairs), texts, similarity
    )

    remaining_pairs = _filter_unconnected_pairs(
        candidates.filter("NOT crowded"), graph.groups
    )
    unresolved_sets = Lookup.measure(_find_unresolved_sets(branches, graph.groups))
    if not unresolved_sets.is_empty:
        prefixes = materialize(
            build_prefix_index(unresolved_sets.join(texts, ["id"]), similarity)
        )
        prefixes = _link_top_candidates(prefixes, graph, similarity)
        remaining_pairs = remaining_pairs.union(
            pairs_across_components(prefixes, similarity)
        )
    graph.compare(remaining_pairs)
    return graph.groups.rows


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Cluster documents whose texts are similar, directly or transitively.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    The similarity threshold is inclusive, and long texts are not truncated. Rows with no words or
    a null id match nothing and are kept. Rows with a duplicate id each get a result, and that id
    has the edges of all its texts. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(_compute_sketches(docs, similarity, forest))
    sets = materialize(_deduplicate_sets(sketches))
    components = _cluster_similar_sets(docs, sets, similarity, forest)

    canonical_ids = components.groupBy("component").agg(F.min("id").alias("leader"))
    assignments = sets.join(
        lookup_join(components, canonical_ids, ["component"]), "id", "left"
    )
    assignments = assignments.filter("copies > 1 OR leader != id").selectExpr(
        "digest", "nvl(leader, id) AS leader"
    )
    members = lookup_join(sketches.drop("signature"), assignments, ["digest"], "left")
    component_expr = "if(doc_id IS NULL, NULL, nvl(leader, doc_id))"
    return members.selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns.

    Rows sharing an id are deduplicated to the one whose text sorts first. All rows with a null id
    are kept.
    """
    keep_flags = find_near_duplicates(docs, similarity, forest).filter(
        "doc_id IS NOT NULL"
    )
    keep_flags = keep_flags.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicates = Lookup.measure(keep_flags.filter("NOT kept OR n > 1").drop("n"))
    flagged_docs = duplicates.join(
        docs.select("doc_id", F.struct("*").alias("row")), ["doc_id"], "left"
    )
    deduplicated = flagged_docs.filter("kept IS NULL")
    if not duplicates.rows.filter("kept").isEmpty():
        text_order = [F.col("row.text").asc_nulls_last()]
        deduplicated = deduplicated.union(
            first_per_group(flagged_docs.filter("kept"), ["doc_id"], text_order)
        )
    return deduplicated.select("row.*")
