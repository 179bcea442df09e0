"""Small-file I/O and directory listing on any file system accessible to the session."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether the path is on a local or locally mounted file system."""
        return self.address.startswith("file:")

    @property
    def local_path(self) -> str:
        """The OS path for non-Spark tools. Requires a locally mounted file system."""
        if not self.is_mounted:
            raise ValueError(f"{self.address} is not on a mounted file system")
        return self.address.removeprefix("file:")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, modification time (ms) and size."""
        fs = self._unfiltered()
        prefix_length = len(self.address.rstrip("/")) + 1
        pending_dirs = [self._path] if self.exists() else []
        while pending_dirs:
            entries = fs.listStatusIterator(pending_dirs.pop())
            while entries.hasNext():
                entry = entries.next()
                if entry.isDirectory():
                    pending_dirs.append(entry.getPath())
                else:
                    relative_path = entry.getPath().toString()[prefix_length:]
                    yield relative_path, entry.getModificationTime(), entry.getLen()

    def _unfiltered(self):
        """Return the raw file system, since Hadoop's local file system hides checksum files."""
        return self._files.getRawFileSystem() if self.is_mounted else self._files

    def holds_data(self) -> bool:
        """Return whether the directory contains anything other than marker and hidden files."""
        return bool(self._files.globStatus(self._new_path(self._path, "[!_.]*")))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._unfiltered().open(self._new_path(f"{self.address}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
