"""Directory listing and small marker files on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with the given name."""
        return self._files.exists(self._path_class(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, or None. Unlike `names`, this avoids a JVM call per entry."""
        sorted_statuses = self._files.globStatus(self._path_class(self._path, pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path_class(self._path, name)
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another job.")

    def move(self, name: str, destination: str) -> None:
        """Move an entry within the same file system. The destination must not already exist."""
        target = self._path_class(destination)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path_class(self._path, name), target):
            raise OSError(f"{name} could not be moved to {destination}.")

    def delete(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries created by the current job."""
        self._files.delete(self._path_class(self._path, name), True)
