"""Versioned Parquet tables that stay readable while their rows are replaced."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forecastlake.session import create_empty_df, new_scratch_path
from forecastlake.sources.files import Folder
from forecastlake.sources.spark_table import SparkTable

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Version(NamedTuple):
    """Manifest of the data folders that make up one table version."""

    number: int = 0
    schema: str | None = None
    partition_by: str | None = None
    folders: Sequence[str] = ()
    last_write: str | None = None
    batch_id: int = -1

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the batch is already committed.

        Only the last batch is ever replayed, so an earlier id implies a new checkpoint and raises.
        """
        if batch_id is not None and batch_id < self.batch_id:
            raise ValueError(
                "the table is ahead of its stream; was the checkpoint lost?"
            )
        return batch_id == self.batch_id

    def folders_of(self, partitions: Iterable) -> list[str]:
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder for folder in self.folders if folder.rpartition("=")[2] in values
        ]


class VersionedTable(SparkTable):
    """A table updated by writing new files and then committing a manifest of its data folders.

    Overwriting Parquet in place deletes the old rows before the new ones are durable, and cannot
    read from the path it overwrites. Here, a failure at any point leaves the latest version intact.
    Files are never deleted. The table assumes a single writer at a time and date partitions.

    Each task writes one file per table partition it holds, so rebalance first to avoid small files.
    Streaming jobs pass ``batch_id`` to make writes idempotent: a replayed batch is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self._first = _Version(partition_by=partition_by)
        self._versions = Folder(spark, f"{path}/versions")

    @classmethod
    def scratch(
        cls, spark: SparkSession, partition_by: str | None = None
    ) -> "VersionedTable":
        """Return a handle to a new, unwritten table in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "table"), partition_by)

    @property
    def partition_by(self) -> str | None:
        """The partition column, if any."""
        return self._latest().partition_by

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._latest().number

    @property
    def batch_id(self) -> int:
        """The id of the last committed batch, or -1 if there is none."""
        return self._latest().batch_id

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch is already committed."""
        return self._latest().includes(batch_id)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest version, optionally only ``partitions``. Later writes don't affect it."""
        version = self._latest()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.path}")
        if partitions is not None:
            version = version._replace(folders=version.folders_of(partitions))
        return self._scan(version)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the most recent write."""
        version = self._latest()
        folders = [
            folder
            for folder in version.folders
            if folder.startswith(version.last_write)
        ]
        return self._scan(version._replace(folders=folders))

    def obsolete_folders(self) -> list[str]:
        """List the data folders that only older versions reference. Retention is up to the caller."""
        versions = [self._read_version(name) for name in self._version_names()]
        all_folders = {folder for version in versions for folder in version.folders}
        obsolete = all_folders.difference(
            *(version.folders for version in versions[-1:])
        )
        return [f"{self.path}/data/{folder}" for folder in sorted(obsolete)]

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, merging schemas. Columns missing on either side are filled with nulls."""
        base = self._latest()
        if base.number:
            empty_df = self._scan(base._replace(folders=()))
            df = empty_df.unionByName(df, allowMissingColumns=True)
        self._write(df, base, batch_id)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, batch_id: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving all other files unchanged."""
        base = self._latest()
        if base.partition_by is None:
            raise ValueError(f"the table at {self.path} has no partitions")
        retained_folders = set(base.folders) - set(base.folders_of(partitions))
        self._write(df, base._replace(folders=sorted(retained_folders)), batch_id)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, optionally changing the partition column.

        ``check`` validates the written rows before the commit. If it raises, the table is unchanged.
        """
        base = self._latest()
        empty_base = base._replace(
            folders=(), partition_by=partition_by or base.partition_by
        )
        self._write(df, empty_base, batch_id, check)

    def compact(self) -> None:
        """Compact the small per-batch folders into one, preserving the last committed batch id."""
        self.replace(self.read().hint("rebalance", *filter(None, [self.partition_by])))

    def _version_names(self) -> list[str]:
        return sorted(name for name in self._versions.names() if name.endswith(".json"))

    def _read_version(self, name: str) -> _Version:
        return _Version(**json.loads(self._versions.read_text(name)))

    def _latest(self) -> _Version:
        names = self._version_names()
        return self._read_version(names[-1]) if names else self._first

    def _scan(self, version: _Version) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in version.folders]
        if not paths:
            return create_empty_df(self.spark, version.schema)
        reader = self.spark.read.schema(f"{version.schema}, write_id STRING")
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.drop("write_id")

    def _write(
        self,
        df: DataFrame,
        base: _Version,
        batch_id: int | None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        if base.includes(batch_id):
            return
        folder = f"write_id={uuid.uuid4().hex}"
        path = f"{self.path}/data/{folder}"
        partition_col = base.partition_by
        if partition_col:
            df.write.partitionBy(partition_col).parquet(path)
            names = Folder(self.spark, path).names()
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(f"{partition_col}=")
            ]
        else:
            df.write.parquet(path)
            new_folders = [folder]
        version = base._replace(
            number=base.number + 1,
            schema=df.schema.toNullable().toDDL(),
            folders=[*base.folders, *new_folders],
            last_write=folder,
            batch_id=base.batch_id if batch_id is None else batch_id,
        )
        if check:
            check(self._scan(version))
        self._versions.publish_text(
            f"{version.number:012d}.json", json.dumps(version._asdict())
        )
