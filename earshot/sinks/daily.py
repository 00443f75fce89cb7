"""Tables partitioned by UTC date, supporting streaming appends and batch corrections."""

from collections.abc import Collection
from datetime import date
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.filesystem import FileSystem
from earshot.functions.clock import utc_date
from earshot.sinks.tables import PartitionedTable

DAY_COLUMN = "arrival_day"

_SMALL_FILE_BYTES = 8 * 1024 * 1024


class DailyTable:
    """A table partitioned by `arrival_day`, the UTC date of each row's `time`.

    Each micro-batch is written to a staging directory and committed with a single rename, after
    which its files are moved into the date partitions. The commit manifest is stored separately
    from the data, so replaying a batch is a no-op even if its rows were compacted or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: Column | str = "received_at",
        file_format: str = "parquet",
    ):
        self.path = path
        self._time = time
        self._table = PartitionedTable(
            spark, path, f"{DAY_COLUMN} DATE, {schema}", DAY_COLUMN, file_format
        )
        self._files = FileSystem(spark, path)
        self._own_receipt: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed, including an empty batch."""
        return self._table.exists() or self.last_batch_id() >= 0

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self.read_by_day().drop(DAY_COLUMN)

    def read_by_day(self) -> DataFrame:
        """Read all rows, with `arrival_day` as the first column."""
        return self._table.read()

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return [date.fromisoformat(value) for value in self._table.partitions()]

    def last_batch_id(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return max(map(int, self._files.names(f"{self.path}/_receipts")), default=-1)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        if batch_id > self.last_batch_id():
            staging_dir = f"{self.path}/_draft-{uuid4().hex}"
            self._table.write_copy(self._as_stored(df), staging_dir)
            self._files.write_lines(
                f"{staging_dir}/_files", self._files.data_files(staging_dir)
            )
            self._files.make_folder(f"{self.path}/_receipts")
            self._files.publish(staging_dir, self._receipt(batch_id))
            if self._own_receipt:
                self._files.discard(self._own_receipt)
            self._own_receipt = self._receipt(batch_id)
        self._finish_last_batch()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the current micro-batch."""
        paths = (f"{self.path}/{name}" for name in self._files_of(batch_id))
        return self._table.read_files(list(filter(self._files.exists, paths))).drop(
            DAY_COLUMN
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._table.append(self._as_stored(df))

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the partitions for `days` with the rows of `df` that fall on those dates."""
        self._finish_last_batch()
        self._table.replace_partitions(days, _filter_by_days(self._as_stored(df), days))

    def erase(self, keys: DataFrame) -> None:
        """Delete the rows matching `keys`, rewriting only the affected partitions."""
        self._finish_last_batch()
        self._table.merge(keys)

    def compact(self) -> None:
        """Compact the partitions that consist mostly of small files, preserving all rows."""
        self._finish_last_batch()
        if days := list(filter(self._is_fragmented, self.days())):
            df = _filter_by_days(self.read_by_day(), days)
            self._table.replace_partitions(days, df.hint("rebalance", DAY_COLUMN))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumn(DAY_COLUMN, utc_date(self._time))

    def _is_fragmented(self, day: date) -> bool:
        file_count, total_bytes = self._files.usage(f"{self.path}/{DAY_COLUMN}={day}")
        return file_count > 1 + total_bytes // _SMALL_FILE_BYTES

    def _finish_last_batch(self) -> None:
        """Move committed files into their partitions, including any left staged by a crash."""
        batch_id = self.last_batch_id()
        for name in self._files_of(batch_id):
            if self._files.exists(staged_path := f"{self._receipt(batch_id)}/{name}"):
                self._files.make_folder(f"{self.path}/{dirname(name)}")
                self._files.move(staged_path, f"{self.path}/{name}")

    def _files_of(self, batch_id: int) -> list[str]:
        manifest_path = f"{self._receipt(batch_id)}/_files"
        return (
            self._files.read_lines(manifest_path)
            if self._files.exists(manifest_path)
            else []
        )

    def _receipt(self, batch_id: int) -> str:
        return f"{self.path}/_receipts/{batch_id}"


def _filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    return df.filter(col(DAY_COLUMN).isin(list(days)))
