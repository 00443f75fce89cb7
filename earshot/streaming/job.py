"""The lifecycle shared by all streaming jobs: start, catch up, stop."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from earshot.filesystem import FileSystem
from earshot.functions.clock import BUCKET
from earshot.operators.posts import filter_monitored
from earshot.workspace import new_folder_path

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class RunningJob:
    """A handle to a streaming job running in the background."""

    queries: list[StreamingQuery]
    catch_up: Callable[[], None]

    def wait(self, seconds: float) -> None:
        """Block for up to `seconds`, raising the job's exception if it has failed."""
        for query in self.queries:
            query.awaitTermination(seconds / len(self.queries))

    def stop(self) -> None:
        """Stop gracefully: wait for the current batch, then drain the remaining input."""
        for query in self.queries:
            _await_end_of_batch(query)
            query.stop()
        self.catch_up()


class StreamJob(ABC):
    """Base class for jobs that keep their outputs, state and checkpoint together in `folder`.

    A job recreated on the same folder resumes from the checkpoint. If no folder is given, a new one
    under `spark.checkpoint.dir` is used. Sinks deduplicate writes by batch ID, so a job rejects a
    folder whose batch IDs came from a different job or checkpoint.
    """

    columns: tuple[str, ...] = ("post_id", "text", "created_at", "lang", "received_at")
    """The input columns that the job uses; all others are pruned."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder_path(spark, "stream")
        self._files = FileSystem(spark, self.folder)

    @property
    def kind(self) -> str:
        """The job type identifier, which must match to resume from another job's checkpoint."""
        return type(self).__name__

    def essentials(self, posts: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, dropping posts that only advance time."""
        return filter_monitored(posts).select(*self.columns)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(self, source: DataFrame, interval_seconds: int = BUCKET) -> RunningJob:
        """Process `source` in the background, triggering a micro-batch every `interval_seconds`."""
        queries = list(
            self._launch(source, processingTime=f"{interval_seconds} seconds")
        )
        return RunningJob(queries, catch_up=lambda: self.catch_up(source))

    def catch_up(self, source: DataFrame) -> None:
        """Process all data currently available in `source`, then return."""
        for query in self._launch(source, availableNow=True):
            query.awaitTermination()

    def _launch(self, source: DataFrame, **trigger) -> Iterator[StreamingQuery]:
        """Start the job's queries one by one, upstream first."""
        if other_kinds := set(self._files.names(f"{self.folder}/writer")) - {self.kind}:
            raise ValueError(
                f"{self.folder} belongs to a {other_kinds.pop()}; use another folder"
            )
        yield (
            source.select(*self.columns)
            .writeStream.foreachBatch(partial(self._in_turn, "position", self.process))
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/position")
        )

    def _in_turn(
        self,
        checkpoint: str,
        handler: Callable[[DataFrame, int], None],
        batch: DataFrame,
        batch_id: int,
    ) -> None:
        """Check that the batch is in sequence, record its query and batch IDs, and call `handler`."""
        query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        marker_dir = f"{self.folder}/writer/{self.kind}/{checkpoint}"
        marker = f"{query_id}_{batch_id}"
        for previous_marker in set(self._files.names(marker_dir)) - {marker}:
            if previous_marker != f"{query_id}_{batch_id - 1}":
                raise ValueError(
                    f"{self.folder}/{checkpoint} was lost or reset, so new posts would be taken "
                    "for stored ones; restore it or use another folder"
                )
            self._files.move(
                f"{marker_dir}/{previous_marker}", f"{marker_dir}/{marker}"
            )
        self._files.make_folder(f"{marker_dir}/{marker}")
        handler(batch, batch_id)


def latest_arrival(batch: DataFrame) -> Column:
    """Return the batch's latest `received_at` as a literal, or the epoch if the batch is empty."""
    latest_micros = batch.agg(unix_micros(F.max("received_at"))).first()[0]
    return timestamp_micros(lit(latest_micros or 0))


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _await_end_of_batch(query: StreamingQuery) -> None:
    """Wait for the current batch, if any. A batch that still gets interrupted is reprocessed."""
    progress = query.lastProgress
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and query.lastProgress == progress
    ):
        time.sleep(0.05)
