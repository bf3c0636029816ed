"""Directory operations on any file system that Spark is configured to access."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffix ``n`` of each entry named ``<prefix><n>``."""
        return [
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        ]

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker directory called ``name``."""
        self._files.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. An existing entry is never overwritten."""
        if self.holds(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(
                f"cannot rename {name} to {new_name} in {self._path.toString()}"
            )

    def last_modified(self) -> int:
        """Return the latest entry modification time in epoch milliseconds, or 0 if there is none."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return max((status.getModificationTime() for status in statuses), default=0)

    def date_in_order(self, after_ms: int) -> None:
        """Set increasing modification times on the entries in name order, all after ``after_ms``."""
        for mtime_ms, name in enumerate(
            self.names(), max(after_ms, self.last_modified()) + 1
        ):
            self._files.setTimes(self._child(name), mtime_ms, -1)

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A new directory that is deleted on exit. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
