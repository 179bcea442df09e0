"""Skew-aware window operations over groups that grow with every fetch.

A window sends all rows of a key to one task, which works for a city fetched daily but not for one
polled continuously. Steps are therefore written once, against `Timeline`, and `Timeline.run` routes
hot keys to a range-partitioned implementation that computes the same values across many tasks.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecastlake.operators.ranking import first_per_group
from forecastlake.operators.skew import find_hot_keys, lookup_join
from forecastlake.session import checkpoint

TimelineSteps = Callable[[DataFrame, "Timeline"], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and sorted ascending by ``order``.

    None of these columns may be null. A ``value_expr`` argument is a row-level SQL expression.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def run(
        self,
        df: DataFrame,
        steps: TimelineSteps,
        shuffle_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply ``steps`` to all keys.

        All windows and aggregations in the steps share one shuffle on ``shuffle_by``, which may be
        a subset of ``keys``. Hot keys bypass this shuffle and are processed separately.
        """
        shuffle_by = shuffle_by or self.keys
        is_hot = find_hot_keys(df, shuffle_by)
        if is_hot is None:
            return steps(df.repartition(*shuffle_by), self)
        regular_df = steps(df.filter(~is_hot).repartition(*shuffle_by), self)
        hot_df = steps(
            df.filter(is_hot), _RangePartitionedTimeline(self.keys, self.order)
        )
        return regular_df.unionByName(hot_df.drop("_slice"))

    def once_per(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate each key on ``columns``, a prefix of ``order``, keeping the last row."""
        matches_next = [
            F.lead(name).over(self._window).eqNullSafe(F.col(name)) for name in columns
        ]
        flagged = df.withColumn(
            "_hidden", functools.reduce(operator.and_, matches_next)
        )
        return flagged.filter("NOT _hidden").drop("_hidden")

    def previous(self, df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        """Add the last non-null ``value_expr`` among the preceding rows."""
        return self._nearest(df, output_col, value_expr, "lag")

    def following(self, df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        """Add the first non-null ``value_expr`` among the following rows."""
        return self._nearest(df, output_col, value_expr, "lead")

    def last(self, df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        """Add the last non-null ``value_expr`` among all rows of the key."""
        full_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn(
            output_col, F.last(F.expr(value_expr), ignorenulls=True).over(full_window)
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return df.withColumn(output_col, F.row_number().over(self._window))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _nearest(
        self, df: DataFrame, output_col: str, value_expr: str, window_func: str
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            F.expr(f"{window_func}({value_expr}) IGNORE NULLS").over(self._window),
        )


class _RangePartitionedTimeline(Timeline):
    """A `Timeline` that scales to keys of any size.

    Rows are range-partitioned into slices of about equal size. Each operation runs within every
    slice and again over one summary row per slice, and the two results are combined.
    """

    def once_per(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return first_per_group(
            df, [*self.keys, *columns], [F.desc(name) for name in self.order]
        )

    def last(self, df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        last_values = self._pick(df, self.keys, output_col, value_expr, "max_by")
        return lookup_join(df, last_values, self.keys, "left")

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        df = self._sliced(df)
        offset = F.sum("count").over(self._across._window) - F.col("count")
        summaries = (
            df.groupBy(*self._inside.keys).count().withColumn("_inherited", offset)
        )
        numbered = self._inside.numbered(self._inherit(df, summaries), output_col)
        return numbered.withColumn(
            output_col, F.expr(f"int({output_col} + _inherited)")
        ).drop("_inherited")

    def _nearest(
        self, df: DataFrame, output_col: str, value_expr: str, window_func: str
    ) -> DataFrame:
        df = self._sliced(df)
        agg_func = "max_by" if window_func == "lag" else "min_by"
        boundary_values = self._pick(
            df, self._inside.keys, "_edge", value_expr, agg_func
        )
        summaries = self._across._nearest(
            boundary_values, "_inherited", "_edge", window_func
        )
        windowed = self._inside._nearest(
            self._inherit(df, summaries), output_col, value_expr, window_func
        )
        return windowed.withColumn(
            output_col, F.coalesce(output_col, "_inherited")
        ).drop("_inherited")

    @property
    def _inside(self) -> Timeline:
        return Timeline([*self.keys, "_slice"], self.order)

    @property
    def _across(self) -> Timeline:
        return Timeline(self.keys, ["_slice"])

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` if missing. Checkpoint it, as recomputing would change the boundaries."""
        if "_slice" in df.columns:
            return df
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))

    def _pick(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        output_col: str,
        value_expr: str,
        agg_func: str,
    ) -> DataFrame:
        sort_key = f"IF(({value_expr}) IS NULL, NULL, struct({', '.join(self.order)}))"
        return df.groupBy(*group_by).agg(
            F.expr(f"{agg_func}({value_expr}, {sort_key})").alias(output_col)
        )

    def _inherit(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        keys = list(self._inside.keys)
        return lookup_join(df, summaries.select(*keys, "_inherited"), keys)
