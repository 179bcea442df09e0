"""Uniform random shuffle of a corpus into exactly sized shards, using only DataFrame operations.

Under a uniform random permutation, the row counts sent from each source partition to each shard
follow a multivariate hypergeometric distribution. Sampling that matrix first leaves only local
work: permute each source, split it by its row of the matrix, exchange, and permute each shard
(Gustedt, "Efficient sampling of random permutations").
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastlake.operators.skew import get_shuffle_partitions

# The matrix is broadcast, so the number of sources is capped to keep it within this many cells.
MAX_MATRIX_CELLS = 2**20


def draw_hypergeometric(
    rng: np.random.Generator, num_good: int, num_bad: int, draws: int
) -> int:
    """Sample the number of good items among ``draws`` items taken without replacement.

    NumPy's sampler is limited to a billion items. This one uses inverse transform sampling over
    all outcomes whose probability is not negligible in double precision.
    """
    lower = max(0, draws - num_bad)
    upper = min(draws, num_good)
    if lower == upper:
        return lower
    mean = draws * num_good / (num_good + num_bad)
    margin = 12 * math.sqrt(mean * num_bad / (num_good + num_bad)) + 40
    lower = max(lower, int(mean - margin))
    upper = min(upper, int(mean + margin))
    hits = np.arange(lower, upper, dtype=float)
    pmf_ratios = (
        (num_good - hits) * (draws - hits) / ((hits + 1) * (num_bad - draws + hits + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(np.log(pmf_ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def communication_matrix(
    source_sizes: Sequence[int], num_shards: int, seed: int
) -> list[list[int]]:
    """Sample how many rows each source sends to each shard. The first shards take the remainder."""
    rng = np.random.default_rng(seed)
    total = sum(source_sizes)
    capacity = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    matrix = []
    for unassigned in source_sizes:
        row, remaining_capacity = [], sum(capacity)
        for shard in range(num_shards):
            remaining_capacity -= capacity[shard]
            row.append(
                draw_hypergeometric(
                    rng, capacity[shard], remaining_capacity, unassigned
                )
            )
            capacity[shard] -= row[-1]
            unassigned -= row[-1]
        matrix.append(row)
    return matrix


def _cells(spark: SparkSession, matrix: list[list[int]]) -> DataFrame:
    """Return the rank range (``first`` to ``last``) that each ``source`` sends to each ``shard``."""
    matrix_literal = F.from_json(F.lit(json.dumps(matrix)), "ARRAY<ARRAY<BIGINT>>")
    matrix_rows = spark.range(0, 1, 1, 1).select(
        F.posexplode(matrix_literal).alias("source", "sizes")
    )
    cells = matrix_rows.repartition(len(matrix), "source").select(
        "source", F.posexplode("sizes").alias("shard", "size")
    )
    last_rank = F.sum("size").over(Window.partitionBy("source").orderBy("shard"))
    first_rank = (last_rank - F.col("size") + 1).alias("first")
    return cells.filter("size > 0").select(
        "source", "shard", first_rank, last_rank.alias("last")
    )


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign every row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. Source assignment and both permutations use seeded
    hashes, so task retries are deterministic, and the same rows, seed and number of shuffle
    partitions give the same order. Duplicate texts are distributed like any other rows. Each shard
    is permuted in random runs whose sizes are derived from the matrix, so no task has to process a
    whole shard.

    Every row is kept unchanged, including duplicates and rows with a null id or a null, empty or
    long text. Rows with the same id and text are ordered arbitrarily. Existing ``shard`` and
    ``slot`` columns are replaced. With fewer rows than shards, the last shards stay empty.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {MAX_MATRIX_CELLS}")
    num_tasks = get_shuffle_partitions(docs)
    num_sources = min(4 * num_tasks, MAX_MATRIX_CELLS // num_shards)
    num_runs = math.ceil(4 * num_tasks / num_shards)
    row_key = F.coalesce(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    hashed_docs = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(F.lit(seed), row_key), F.lit(num_sources))
        .cast("int")
        .alias("source"),
        F.xxhash64(F.lit(seed), F.lit("local"), "doc_id", "text").alias("lot"),
    )
    source_sizes = dict(hashed_docs.groupBy("source").count().collect())
    matrix = communication_matrix(
        [source_sizes.get(source, 0) for source in range(num_sources)], num_shards, seed
    )
    rank_ranges = _cells(docs.sparkSession, matrix)

    source_window = Window.partitionBy("source").orderBy("lot", "row.doc_id")
    ranked = hashed_docs.withColumn(
        "rank", F.row_number().over(source_window).cast("long")
    )
    with_shard = ranked.join(F.broadcast(rank_ranges), "source").filter(
        "rank BETWEEN first AND last"
    )

    shard_sort_key = F.xxhash64(F.lit(seed), "source", "rank")
    run = F.pmod(shard_sort_key, F.lit(num_runs))
    exploded_ranks = rank_ranges.select(
        "source", "shard", F.explode(F.sequence("first", "last")).alias("rank")
    )
    run_sizes = exploded_ranks.groupBy("shard", run.alias("run")).count()
    run_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    offsets = run_sizes.select("shard", "run", run_offset.alias("before"))

    run_window = Window.partitionBy("shard", "run").orderBy(
        shard_sort_key, "source", "rank"
    )
    with_offset = with_shard.withColumn("run", run).join(
        F.broadcast(offsets), ["shard", "run"]
    )
    slot = F.col("before") + F.row_number().over(run_window) - 1
    return with_offset.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write `shuffle_into_shards` output to a new path as Parquet, partitioned by shard.

    Rows within each file are sorted by slot.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
