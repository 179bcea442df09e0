"""LSH forest (Bawa, Condie and Ganesan), implemented by sorting MinHash labels.

Each tree assigns every set a label made of several MinHash values. Similar sets share long label
prefixes, so they sort close together. Sets that agree on the first ``root_depth`` values form a
branch (an LSH bucket), and candidate pairs are only generated within a branch.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastlake.operators.skew import lookup_join, salted_join

_VALUE_BYTES = 2
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and candidate generation.

    The number of trees is chosen so that a pair exactly at the similarity threshold shares no
    branch with probability ``miss_rate``; more similar pairs are missed far less often. Labels
    extend ``extra_depth`` values below the root. A region holds up to ``region_size`` sets. A
    branch with more than ``sorted_together`` sets is salted and sorted in several partitions.
    """

    miss_rate: float = 1e-6
    root_depth: int = 5
    extra_depth: int = 8
    region_size: int = 8
    sorted_together: int = 512
    seed: int = 0

    def trees(self, threshold: float) -> int:
        """Return the number of trees needed for a Jaccard threshold."""
        tree_miss_rate = max(1 - threshold**self.root_depth, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, tree_miss_rate))

    def signatures(self, sets: list[np.ndarray], threshold: float) -> list[bytes]:
        """Compute a signature of 16-bit MinHash values for each set.

        Labels overlap: each tree's label extends into the root values of the next tree.
        """
        num_hashes = self.trees(threshold) * self.root_depth + self.extra_depth
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, num_hashes), np.uint32
        )
        multipliers |= 1
        min_hashes = np.full((len(sets), num_hashes), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE, None]
                hashes = batch.astype(np.uint32) * multipliers
                hashes += offsets
                np.minimum(row, hashes.min(axis=0), out=row)
        return [row.tobytes() for row in (min_hashes ^ min_hashes >> 16).astype("<u2")]

    def branches(self, sets: DataFrame, threshold: float) -> DataFrame:
        """Assign each set (``id``, ``size``, ``signature``) to a branch in every tree.

        Returns one row per set and tree, omitting single-member branches. ``branch`` is a hash of
        the tree and root prefix, ``path`` is the rest of the label, and ``members`` is the branch
        size. ``crowded`` flags branches with more than ``region_size`` members.
        """
        root_bytes = _VALUE_BYTES * self.root_depth
        path_bytes = _VALUE_BYTES * self.extra_depth
        tree_index = F.explode(F.sequence(F.lit(0), F.lit(self.trees(threshold) - 1)))
        root_expr = f"substring(signature, 1 + tree * {root_bytes}, {root_bytes})"
        labels = sets.withColumn("tree", tree_index).selectExpr(
            "id",
            "size",
            f"xxhash64(tree, {root_expr}) AS branch",
            f"substring(signature, 1 + (tree + 1) * {root_bytes}, {path_bytes}) AS path",
        )
        shared_branches = (
            labels.groupBy("branch")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        is_crowded = F.col("members") > self.region_size
        return salted_join(labels, shared_branches, ["branch"]).withColumn(
            "crowded", is_crowded
        )

    def _common_depth(self, other_path: str) -> Column:
        """Return the common prefix length of ``path`` and ``other_path``, in MinHash values."""
        prefix_lengths = range(
            _VALUE_BYTES, _VALUE_BYTES * self.extra_depth + 1, _VALUE_BYTES
        )
        match_template = "int(substring(path, 1, {0}) = substring({1}, 1, {0}))"
        return F.expr(
            " + ".join(
                match_template.format(length, other_path) for length in prefix_lengths
            )
        )

    def neighbours(self, branches: DataFrame) -> DataFrame:
        """Return each tree's candidate pairs (``id``, ``other``) and ``common`` prefix lengths.

        A set's region is the shortest prefix of its label shared by at most ``region_size`` sets,
        so regions are deeper where sets are dense. Each set is paired with the sets after it in
        its region, and always with the next set in sort order. A branch that is not ``crowded``
        is a single region.
        """
        salt = F.pmod(
            F.xxhash64("id", "branch"), F.ceil(F.col("members") / self.sorted_together)
        )
        path_window = Window.partitionBy("branch", "part").orderBy(
            "path", F.xxhash64("id", "branch")
        )
        following = F.collect_list(F.struct("id", "size", "path"))
        with_lookahead = branches.withColumn("part", salt).withColumns(
            {
                "following": following.over(
                    path_window.rowsBetween(1, self.region_size - 1)
                ),
                "beyond": F.lead("path", self.region_size).over(path_window),
            }
        )
        trailing_window = path_window.rowsBetween(-self.region_size, 0)
        max_oversized_depth = F.max(self._common_depth("beyond")).over(trailing_window)
        region_depth = F.least(
            F.coalesce(max_oversized_depth + 1, F.lit(0)), F.lit(self.extra_depth)
        )
        exploded_following = F.posexplode("following").alias("gap", "other")
        with_depth = with_lookahead.withColumn("depth", region_depth)
        pairs = with_depth.select(
            "id", "size", "path", "crowded", "depth", exploded_following
        )
        pairs = pairs.withColumn("common", self._common_depth("other.path"))
        return pairs.filter("gap = 0 OR common >= depth").selectExpr(
            "id",
            "size",
            "other.id AS other",
            "other.size AS other_size",
            f"{self.root_depth} + common AS common",
            "crowded",
        )


def pairs_with_centres(branches: DataFrame) -> DataFrame:
    """Pair each set ``b`` with the most central set ``a`` across its ``crowded`` branches.

    Edited copies can be more similar to their original than to each other. The original shares the
    most branches with them, so centrality is the total size of a set's ``crowded`` branches.
    """
    centrality = F.sum("members").over(Window.partitionBy("id")).alias("centrality")
    members = branches.filter("crowded")
    with_centrality = members.select("branch", "id", centrality)
    centres = with_centrality.groupBy("branch").agg(
        F.max(F.struct("centrality", "id")).alias("centre")
    )
    with_centres = lookup_join(
        members.selectExpr("branch", "id AS b"), centres, ["branch"]
    )
    return (
        with_centres.groupBy("b")
        .agg(F.max("centre")["id"].alias("a"))
        .filter("a != b")
        .select("a", "b")
    )
