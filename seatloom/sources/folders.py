"""Directory operations on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

# Streaming file source options: include subdirectories, split a backlog into batches, and never skip old files.
WATCH_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 64 << 30,
    "maxFileAge": "36500d",
}


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._to_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        path = self._to_path(path)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString()

    def contains(self, relative_path: str) -> bool:
        return self._fs.exists(self._to_path(self._path, relative_path))

    def names(self, pattern: str | None = None) -> list[str]:
        """List the sorted names of direct children, optionally filtered by a glob. A missing directory has none."""
        if not self._fs.exists(self._path):
            return []
        filters = [self._to_filter(pattern)] if pattern else []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path, *filters)
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file in this directory, or 0 if it does not exist."""
        return (
            self._fs.getFileStatus(self._to_path(self._path, name)).getLen()
            if self.contains(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small file in this directory as text."""
        with closing(self._fs.open(self._to_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._fs.create(self._to_path(self._path, name))) as stream:
            stream.write(text.encode())

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
