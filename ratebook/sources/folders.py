"""Folder operations through the Hadoop FileSystem API, using the Spark session's credentials."""

import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any file system accessible to the session. The folder does not have to exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._make_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    @property
    def literal(self) -> str:
        """The folder URI with glob characters escaped for Spark readers."""
        return literal_path(self.uri)

    @property
    def depth(self) -> int:
        """The number of path components from the file system root to this folder."""
        return self._path.depth()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self._make_path(f"{self.literal}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths from the JVM at once; a Py4J call per path would cost more than the listing itself.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path[len(self.uri) + 1 :] for path in joined.split("\0"))

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at `relative_path`."""
        return self._files.exists(self._make_path(f"{self.uri}/{relative_path}"))

    def size_bytes(self) -> int:
        """Return the total size of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()


class TemporaryFolder(Folder):
    """A randomly named folder created on construction. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
