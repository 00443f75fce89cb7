"""File-based output tables with support for idempotent writes."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from earshot.filesystem import FileSystem


class Table:
    """A directory of data files with an explicit schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        """Return whether any write has completed, ignoring hidden files left by failed writes."""
        return any(
            not name.startswith(("_", ".")) for name in self._files.names(self.path)
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._load(self.path) if self.exists() else self.empty()

    def read_files(self, paths: list[str]) -> DataFrame:
        """Read the given data files with the table's schema."""
        return self._load(paths) if paths else self.empty()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_struct = lit(None).cast(self.schema).alias("blank")
        return self.spark.range(0).select(null_struct).select("blank.*").limit(0)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back."""
        df.select(*self.schema.names).write.save(self.path, self._format, "overwrite")
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        df.select(*self.schema.names).write.save(self.path, self._format, "append")

    def _load(self, path: str | list[str]) -> DataFrame:
        return self.spark.read.load(path, self._format, self.schema).select(
            *self.schema.names
        )


class PartitionedTable(Table):
    """A table partitioned by a single column, with partition-level overwrites and merges."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema, file_format)
        self._partition = partition_col

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.write_copy(df, self.path)

    def write_copy(self, df: DataFrame, path: str) -> None:
        """Append `df` to `path` using this table's columns, format and partitioning."""
        df.select(*self.schema.names).write.save(
            path, self._format, "append", self._partition
        )

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        names = self._files.names(self.path)
        prefix = f"{self._partition}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def replace_partitions(self, partition_values: Collection, df: DataFrame) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions unchanged."""
        partition_paths = [
            f"{self.path}/{self._partition}={value}" for value in partition_values
        ]
        files_before = {path: self._files.names(path) for path in partition_paths}
        df.select(*self.schema.names).write.save(
            self.path,
            self._format,
            "overwrite",
            self._partition,
            partitionOverwriteMode="dynamic",
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those here.
        for path, files in files_before.items():
            if files and self._files.names(path) == files:
                self.empty().drop(self._partition).write.save(
                    path, self._format, "overwrite"
                )

    def merge(
        self,
        keys: DataFrame,
        df: DataFrame | None = None,
        losing: DataFrame | None = None,
    ) -> None:
        """Delete the existing rows matching `keys` and insert the rows of `df`.

        Only affected partitions are rewritten. Other partitions are not scanned if `keys` includes
        the partition column or the rows to delete are already known and passed as `losing`.
        `keys` and `df` are evaluated twice. Add a broadcast hint to `keys` if it is small enough.
        """
        inserts = self.empty() if df is None else df.select(*self.schema.names)
        existing = self.read()
        if losing is None:
            has_partition_col = self._partition in keys.columns
            losing = (
                keys
                if has_partition_col
                else existing.join(keys, keys.columns, "left_semi")
            )
        changed = (
            losing.select(self._partition)
            .union(inserts.select(self._partition))
            .distinct()
        )
        if partition_values := [row[0] for row in changed.collect()]:
            affected = existing.filter(col(self._partition).isin(partition_values))
            retained = affected.join(keys, keys.columns, "left_anti")
            self.replace_partitions(partition_values, retained.unionByName(inserts))


class BatchTable(Table):
    """An intermediate table between streaming queries, with one directory per micro-batch.

    Each batch is written to a hidden staging directory and then renamed, so readers never see a
    partial batch. Replaying a batch is a no-op because its directory already exists.
    """

    def append_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Write a micro-batch unless it is already committed, and return whether it was written."""
        if self._files.exists(self._folder_of(batch_id)):
            return False
        staging_dir = f"{self.path}/_draft-{uuid4().hex}"
        df.select(*self.schema.names).write.save(staging_dir, self._format)
        self._files.publish(staging_dir, self._folder_of(batch_id))
        return True

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given micro-batch."""
        batch_dir = self._folder_of(batch_id)
        return self._load(batch_dir) if self._files.exists(batch_dir) else self.empty()

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        names = [
            name
            for name in self._files.names(self.path)
            if name.startswith("batch_id=")
        ]
        return sorted(int(name.removeprefix("batch_id=")) for name in names)

    def stream(self) -> DataFrame:
        """Read existing and new rows as a streaming DataFrame for a downstream job."""
        self._files.make_folder(self.path)
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        return reader.load(self.path, self._format, self.schema)

    def _folder_of(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class StateTable(BatchTable):
    """Streaming state, persisted as one snapshot per micro-batch.

    Each batch starts from the latest snapshot preceding its own, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._own_snapshots: list[int] = []

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._newest(self.batch_ids())

    def before(self, batch_id: int) -> DataFrame:
        """Read the latest snapshot preceding `batch_id`."""
        return self._newest(
            [stored_id for stored_id in self.batch_ids() if stored_id < batch_id]
        )

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Save a batch's snapshot and prune this instance's snapshots not needed for retries."""
        if self.append_batch(df, batch_id):
            self._own_snapshots.append(batch_id)
        while len(self._own_snapshots) > 2:
            self._files.discard(self._folder_of(self._own_snapshots.pop(0)))

    def _newest(self, batch_ids: list[int]) -> DataFrame:
        return self.read_batch(batch_ids[-1]) if batch_ids else self.empty()
