"""Raw data lake stored as JSON Lines, with many responses per file, partitioned by fetch date.

Compared with one small file per city and day, these files are fast to list and split across tasks.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.functions.columns import is_one_of
from forecastlake.functions.times import fetch_date
from forecastlake.operators.evaluation import (
    distinct_dates,
    sum_while_writing,
    with_column_once,
)
from forecastlake.operators.payloads import (
    has_success_status,
    is_usable,
    with_snapshot_name,
)
from forecastlake.operators.ranking import (
    deduplicate_by_key,
    newest_request_first,
    split_by_key_uniqueness,
)
from forecastlake.operators.skew import lookup_join
from forecastlake.session import create_empty_df, new_scratch_path
from forecastlake.sources.datasets import create_stream_reader
from forecastlake.sources.files import Folder

# ``replaces`` is true if the lake already had an older response with the same name, otherwise null.
_COLUMNS = (
    "snapshot_name",
    "city_query",
    "fetched_at",
    "request_id",
    "replaces",
    "body",
)
_LINE_SCHEMA = """snapshot_name STRING, city_query STRING, fetched_at TIMESTAMP_NTZ,
    request_id BIGINT, replaces BOOLEAN, body STRING"""
_SCHEMA = f"{_LINE_SCHEMA}, fetch_date DATE"
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST"}
_DATE_PARTITION_PREFIX = "fetch_date="
_JOURNAL_PREFIX = "_landings-"
_ORDER_KEY = "struct(fetched_at, request_id)"


class JournalEntry(NamedTuple):
    """A journal entry indicating that responses may have been added for the UTC date ``day``."""

    number: int
    day: str


def _deduplicate_by_name(responses_df: DataFrame) -> DataFrame:
    """Return the latest usable response per name, with its distinct request count in ``requests``.

    Bodies are shuffled only for the few rows with duplicate names.
    """
    unique_df, duplicates_df = (
        with_column_once(df, "usable", is_usable()).filter("usable")
        for df in split_by_key_uniqueness(responses_df, "snapshot_name")
    )
    deduplicated_df = duplicates_df.groupBy("snapshot_name").agg(
        F.expr(f"max_by(struct({', '.join(_COLUMNS)}), {_ORDER_KEY}) AS last"),
        F.expr("size(collect_set(request_id)) AS requests"),
    )
    return unique_df.selectExpr(*_COLUMNS, "1 AS requests").union(
        deduplicated_df.select("last.*", "requests")
    )


@dataclass(frozen=True)
class EnvelopeLake:
    """An append-only directory of envelopes, each wrapping one unmodified response ``body``.

    A ``compression`` codec such as 'gzip' greatly reduces storage but makes files non-splittable.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    compression: str = "none"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "EnvelopeLake":
        """Return an empty lake at a new scratch path."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def envelopes(self) -> DataFrame:
        """Read all envelopes ever written. Filtering on ``fetch_date`` prunes partitions."""
        if self.is_empty():
            return create_empty_df(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).options(**_OPTIONS).json(self.path)

    def is_empty(self) -> bool:
        """Return whether the lake contains no data."""
        return not self._folder.holds_data()

    def days(self) -> set[str]:
        """Return the UTC dates that have a partition."""
        return self._names_after(_DATE_PARTITION_PREFIX)

    def stream(self) -> DataFrame:
        """Stream envelopes as files are written."""
        reader = create_stream_reader(self.spark, _LINE_SCHEMA)
        return reader.options(recursiveFileLookup=True, **_OPTIONS).json(self.path)

    def stream_snapshots(self) -> DataFrame:
        """Stream each snapshot name once, ignoring overwrites as Spark's file source does."""
        return self.stream().filter("replaces IS NOT TRUE")

    def snapshots(self) -> DataFrame:
        """Return the latest envelope per name, matching object store overwrite semantics."""
        latest_df = deduplicate_by_key(
            self.envelopes(), "snapshot_name", newest_request_first()
        )
        return latest_df.select(
            "snapshot_name", "city_query", "fetched_at", "fetch_date", "body"
        )

    def fetched_on(self, days: Iterable[date | str]) -> DataFrame:
        """Read the envelopes for the given UTC dates without listing files in other partitions."""
        existing_days = sorted(self.days().intersection(map(str, days)))
        if not existing_days:
            return create_empty_df(self.spark, _LINE_SCHEMA)
        paths = [f"{self.path}/{_DATE_PARTITION_PREFIX}{day}" for day in existing_days]
        return self.spark.read.schema(_LINE_SCHEMA).options(**_OPTIONS).json(paths)

    def landings(self, after: int = -1) -> list[JournalEntry]:
        """Return journal entries numbered above ``after``, so readers can skip listing data files.

        Each journal file is named after its first entry number and contains one date per line.
        """
        start_offsets = self._journal_files()
        start_offsets = start_offsets[
            max(bisect_right(start_offsets, after + 1) - 1, 0) :
        ]
        entries = (
            entry for offset in start_offsets for entry in self._read_journal(offset)
        )
        return [entry for entry in entries if entry.number > after]

    def land(self, payloads_df: DataFrame) -> int:
        """Idempotently write usable responses, keeping the latest for each snapshot name.

        Returns the number of distinct new requests.
        """
        days = self._days_to_check(payloads_df)
        (landed_count,) = self._write(
            self._wrapped(payloads_df, days), [F.col("requests")]
        )
        self._record(days or self.days())
        return landed_count

    def land_days(
        self, payloads_df: DataFrame, days: Iterable[date]
    ) -> dict[JournalEntry, int]:
        """`land` the given UTC dates in one pass and return each date's journal entry and count.

        If the request log is partitioned by ``fetch_date``, only the matching partitions are read.
        """
        days = sorted(set(map(str, days)))
        date_col = (
            F.col("fetch_date") if "fetch_date" in payloads_df.columns else fetch_date()
        )
        filtered_df = payloads_df.withColumn("_day", date_col.cast("string")).filter(
            is_one_of("_day", days)
        )
        count_exprs = [
            F.expr(f"IF(fetch_date = DATE '{day}', requests, 0)") for day in days
        ]
        counts = (
            self._write(self._wrapped(filtered_df, days), count_exprs) if days else []
        )
        return dict(zip(self._record(days), counts))

    def add(self, envelopes_df: DataFrame) -> int:
        """Append uniquely named envelopes as a few large files and return the number added."""
        days = self._days_to_check(envelopes_df)
        (added_count,) = self._write(
            self._not_held(envelopes_df, days), [F.lit(1)], rebalance=True
        )
        self._record(days or self.days())
        return added_count

    def _days_to_check(self, df: DataFrame) -> list[str]:
        return (
            []
            if self.is_empty()
            else list(filter(None, distinct_dates(df, fetch_date())))
        )

    def _wrapped(self, payloads_df: DataFrame, days: Sequence[str]) -> DataFrame:
        responses_df = with_snapshot_name(payloads_df.filter(has_success_status()))
        return _deduplicate_by_name(self._not_held(responses_df, days))

    def _not_held(self, envelopes_df: DataFrame, days: Sequence[str]) -> DataFrame:
        """Keep rows newer than any same-name envelope stored for ``days``, and add ``replaces``."""
        if self.days().isdisjoint(days):
            return envelopes_df.withColumn("replaces", F.lit(None).cast("boolean"))
        existing_df = self.fetched_on(days).join(
            envelopes_df, "snapshot_name", "left_semi"
        )
        latest_df = existing_df.groupBy("snapshot_name").agg(
            F.expr(f"max({_ORDER_KEY}) AS held")
        )
        joined_df = lookup_join(envelopes_df, latest_df, ["snapshot_name"], "left")
        return joined_df.withColumn("replaces", F.expr(f"{_ORDER_KEY} > held")).filter(
            "replaces IS NOT FALSE"
        )

    def _write(
        self,
        envelopes_df: DataFrame,
        count_exprs: Sequence[Column],
        rebalance: bool = False,
    ) -> list[int]:
        def append(df: DataFrame) -> None:
            writer = df.select(*_COLUMNS, "fetch_date").write.partitionBy("fetch_date")
            writer.options(**_OPTIONS).json(
                self.path, mode="append", compression=self.compression
            )

        output_df = envelopes_df.withColumn("fetch_date", fetch_date())
        output_df = (
            output_df.hint("rebalance", "fetch_date") if rebalance else output_df
        )
        return sum_while_writing(output_df, append, count_exprs)

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _names_after(self, prefix: str) -> set[str]:
        return {
            name[len(prefix) :]
            for name in self._folder.names()
            if name.startswith(prefix)
        }

    def _journal_files(self) -> list[int]:
        return sorted(map(int, self._names_after(_JOURNAL_PREFIX)))

    def _read_journal(self, start_offset: int) -> list[JournalEntry]:
        days = self._folder.read_text(f"{_JOURNAL_PREFIX}{start_offset}").split()
        return [JournalEntry(*entry) for entry in enumerate(days, start_offset)]

    def _record(self, days: Iterable[str]) -> list[JournalEntry]:
        """Journal ``days`` even with no new rows, so a rerun recovers from a post-write crash."""
        start_offsets, days = self._journal_files(), sorted(days)
        next_offset = (
            self._read_journal(start_offsets[-1])[-1].number + 1 if start_offsets else 0
        )
        if days:
            self._folder.publish_text(
                f"{_JOURNAL_PREFIX}{next_offset}", "\n".join(days)
            )
        return [JournalEntry(*entry) for entry in enumerate(days, next_offset)]
