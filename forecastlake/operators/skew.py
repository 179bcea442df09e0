"""Skew-aware joins, using hot key salting and size-based broadcasts.

These helpers affect only how rows are partitioned across tasks, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.operators.evaluation import sum_while_writing
from forecastlake.session import checkpoint

HOT_KEY_ROWS_SETTING = "spark.forecastlake.busyKeyRows"
HOT_KEY_FILL_SETTING = "spark.forecastlake.busyKeyFill"
BROADCAST_BYTES_SETTING = "spark.forecastlake.broadcastBytes"

# Expected sample size for the smallest hot key: enough to estimate its row count within 10%.
_SAMPLES_PER_HOT_KEY = 1_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that would cause straggler tasks, or None if there are none.

    A key is hot if its row count exceeds `HOT_KEY_ROWS_SETTING` and its fraction of an average
    shuffle partition exceeds `HOT_KEY_FILL_SETTING`. With the default of 0.5, fewer than two keys
    per partition can be collected. The predicate works on any DataFrame with the same key columns.

    Row counts are estimated by sampling, as in range partitioning, to keep the shuffle small. A key
    near the threshold may be classified either way, but every row is either hot or not.
    """
    conf = rows.sparkSession.conf
    max_rows = int(conf.get(HOT_KEY_ROWS_SETTING, "100000"))
    max_fraction = float(
        conf.get(HOT_KEY_FILL_SETTING, "0.5")
    ) / get_shuffle_partitions(rows)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_fraction = _SAMPLES_PER_HOT_KEY / max(max_rows, _SAMPLES_PER_HOT_KEY)
    by_key = rows.sample(sample_fraction, seed=1).groupBy(
        F.expr(key_hash).alias("key_hash")
    )
    sizes = by_key.agg((F.count("*") / sample_fraction).alias("size"))
    threshold = F.greatest(
        F.lit(max_rows), sizes.select(F.sum("size") * max_fraction).scalar()
    )
    hot_keys = sizes.filter(F.col("size") > threshold).collect()
    if not hot_keys:
        return None
    return F.expr(
        f"{key_hash} IN ({', '.join(f'{key.key_hash}L' for key in hot_keys)})"
    )


@dataclass(frozen=True)
class Salting:
    """Join keys and their hot key predicate, reusable across several joins."""

    keys: Sequence[str]
    busy: Column | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        """Scan ``rows`` once to detect hot keys."""
        return cls(keys, find_hot_keys(rows, keys))

    def sides(
        self, rows: DataFrame, other: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot keys of ``rows`` and return both sides with the keys to join or cogroup on.

        ``_salt`` is a hash of the row's content, so it is deterministic across task retries.
        Identical rows get the same salt, so deduplicate first. Rows of ``other`` with a hot key
        are replicated once per salt.
        """
        if self.busy is None:
            return rows, other, list(self.keys)
        num_salts = 4 * get_shuffle_partitions(rows)
        row_salt = F.when(
            self.busy, F.pmod(F.hash(*rows.columns), F.lit(num_salts))
        ).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(self.busy, num_salts - 1).otherwise(0))
        )
        salted = rows.withColumn("_salt", row_salt)
        replicated = other.withColumn("_salt", all_salts)
        return salted, replicated, [*self.keys, "_salt"]

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join the salted `sides`. Supports inner joins and all left join types."""
        rows, other, keys = self.sides(rows, other)
        return rows.join(other, keys, how).drop("_salt")


def salt_hot_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Detect hot keys and apply `Salting.sides` in one call. ``rows`` is scanned twice."""
    return Salting.of(rows, keys).sides(rows, other)


def salted_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with the hot keys of ``rows`` salted. Supports inner joins and all left join types."""
    return Salting.of(rows, on).join(rows, other, how)


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table, and whether its measured size allows a broadcast join."""

    rows: DataFrame
    is_small: bool
    is_empty: bool

    @classmethod
    def measure(cls, rows: DataFrame) -> "Lookup":
        """Checkpoint ``rows`` and measure their size as JSON, to cover long strings and arrays."""
        checkpoints = []
        row_bytes = F.expr("octet_length(to_json(struct(*)))")
        (total_bytes,) = sum_while_writing(
            rows, lambda df: checkpoints.append(checkpoint(df)), [row_bytes]
        )
        threshold = int(
            rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20))
        )
        return cls(checkpoints[0], total_bytes <= threshold, total_bytes == 0)

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join possibly skewed ``rows`` to the lookup: broadcast if it is small, else salted."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), list(on), how)
        return salted_join(rows, self.rows, on, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Measure a single-use ``lookup`` and join ``rows`` to it with `Lookup.join`."""
    return Lookup.measure(lookup).join(rows, on, how)
