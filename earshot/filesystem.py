"""Directory operations via the Hadoop FileSystem API, so they work on any storage Spark reads."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def fingerprint(self, path: str) -> frozenset[tuple[str, int, int]]:
        """Fingerprint the files at or under `path` to detect additions, removals and rewrites."""
        if not self.exists(path):
            return frozenset()
        file_iterator = self._hadoop.listFiles(self._path(path), True)
        files = set()
        while file_iterator.hasNext():
            status = file_iterator.next()
            files.add(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return frozenset(files)

    def data_files(self, directory: str) -> list[str]:
        """List the files in Spark's partition subdirectories, as paths relative to `directory`."""
        partitions = (name for name in self.names(directory) if "=" in name)
        return [
            f"{partition}/{name}"
            for partition in partitions
            for name in self.names(f"{directory}/{partition}")
        ]

    def usage(self, directory: str) -> tuple[int, int]:
        """Return a directory's data file count and total size in bytes."""
        files = self._hadoop.globStatus(self._path(f"{directory}/part-*"))
        return (
            len(files),
            self._hadoop.getContentSummary(self._path(directory)).getLength(),
        )

    def read_lines(self, path: str) -> list[str]:
        """Read all lines of a small text file."""
        with closing(self._hadoop.open(self._path(path))) as file:
            return file.readAllBytes().decode().splitlines()

    def write_lines(self, path: str, lines: Iterable[str]) -> None:
        """Write lines to a small text file, which must not already exist."""
        with closing(self._hadoop.create(self._path(path), False)) as file:
            file.write("\n".join(lines).encode())

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if it does not exist."""
        if not self.exists(directory):
            self._hadoop.mkdirs(self._path(directory))
            self._own_folders.add(directory)

    def publish(self, staging_dir: str, target: str) -> None:
        """Rename a completed staging directory to `target`, so readers never see partial output."""
        self.move(staging_dir, target)
        self._own_folders.add(target)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def discard(self, directory: str) -> None:
        """Delete a directory that this instance created or published; raise for any other."""
        if directory not in self._own_folders:
            raise PermissionError(
                f"{directory} was not created here, so it is not removed"
            )
        self._own_folders.remove(directory)
        self._hadoop.delete(self._path(directory), True)
