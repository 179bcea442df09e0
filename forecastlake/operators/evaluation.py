"""Helpers to avoid recomputing expensive expressions and to collect small results on the driver."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T, R = TypeVar("T"), TypeVar("R")


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown copies an ordinary column's expression into filters below the projection.
    Generator output is never inlined, so the value is wrapped in a one-element array and exploded.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def distinct_dates(rows: DataFrame, date_col: Column | str) -> list[str | None]:
    """Collect the distinct dates as ISO strings. Dates are low-cardinality, so the list is small."""
    dates = rows.select(date_col).toDF("date").distinct()
    return [iso_date for (iso_date,) in dates.selectExpr("string(date)").collect()]


def sum_while_writing(
    rows: DataFrame, write: Callable[[DataFrame], None], cols: Sequence[Column]
) -> list[int]:
    """Pass ``rows`` to ``write`` and return the sums of ``cols``, without a second pass."""
    observation = Observation()
    names = [f"sum_{i}" for i in range(len(cols))]
    write(
        rows.observe(
            observation, *(F.sum(col).alias(name) for name, col in zip(names, cols))
        )
    )
    # No metrics are reported if the optimizer determines that the input is empty.
    metrics = observation.get
    return [metrics.get(name) or 0 for name in names]


def count_while_writing(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Pass ``rows`` to ``write`` and return the row count, without a second pass."""
    return sum_while_writing(rows, write, [F.lit(1)])[0]


def map_with_prefetch(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> Iterator[R]:
    """Yield ``func(item)`` for each item in order, prefetching the next result in a thread."""
    func, futures = inheritable_thread_target(spark)(func), []
    with ThreadPoolExecutor(1) as pool:
        for item in items:
            results = [future.result() for future in futures]
            futures = [pool.submit(func, item)]
            yield from results
        yield from (future.result() for future in futures)
