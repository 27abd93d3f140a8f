"""Directory operations on the session's Hadoop file system (HDFS, object store or local)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern, in ascending order."""
        matches = self._files.globStatus(self._at(pattern)) or ()
        return [match.getPath().getName() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the rest from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        final_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Only pass names the caller generated in this run."""
        self._files.delete(self._at(name), True)
