"""File utilities that work on any file system supported by Spark."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without reading any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class Folder:
    """Hadoop FileSystem wrapper for a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def make_temporary(self) -> None:
        """Create the folder and mark it for deletion when Spark exits. No-op if it exists."""
        if not self._files.exists(self._root) and self._files.mkdirs(self._root):
            self._files.deleteOnExit(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._path(self._root, name))

    def names_in(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, in sorted order."""
        entries = self._files.listStatus(self._path(self._root, subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern, which must contain a wildcard."""
        return len(self._files.globStatus(self._path(self._root, pattern)))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        tmp_path = self._path(self._root, f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            tmp_path, self._path(self._root, name)
        ):
            raise FileExistsError(
                f"another job has written {self._root.toString()}/{name}"
            )
