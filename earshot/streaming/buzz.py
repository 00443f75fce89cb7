"""Windowed aggregations of product mentions, using Spark's state store and watermarks."""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, session_window, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import HOUR, MINUTE
from earshot.operators.posts import ON_TIME_SECONDS, is_on_time
from earshot.sinks.daily import DailyTable
from earshot.sinks.tables import BatchTable, StateTable
from earshot.sources.tables import Tables
from earshot.streaming.job import StreamJob
from earshot.streaming.mentions import LiveCatalogue
from earshot.streaming.replay import replay
from earshot.workspace import eager_checkpoint

WINDOW_SECONDS, SLIDE_SECONDS = 5 * MINUTE, MINUTE
SESSION_GAP_SECONDS = 2 * MINUTE

# Allow for skew both ways: one sender's clock may be ahead by as much as the next post is late.
_MAX_OUT_OF_ORDER_SECONDS = 2 * ON_TIME_SECONDS

_EVENTS_SCHEMA = (
    "product_id BIGINT, created_at TIMESTAMP, received_at TIMESTAMP, followers BIGINT"
)
_COUNTS_SCHEMA = (
    "product_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, mentions BIGINT"
)
_SESSIONS_SCHEMA = (
    "product_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, mentions BIGINT, "
    "top_followers BIGINT"
)
_MERGE_SESSIONS_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class _MentionWindowJob(StreamJob):
    """Chains two queries: the first matches posts, the second aggregates mentions into `results`.

    A narrow intermediate table of mentions connects them. Each batch also appends a heartbeat row
    with a null product, which advances the watermark even when no product is mentioned.
    """

    columns = (*StreamJob.columns, "followers")
    output_mode: str

    def __init__(
        self,
        tables: Tables,
        config: MonitorConfig = DEFAULT_CONFIG,
        folder: str | None = None,
    ):
        super().__init__(tables.spark, folder)
        self._events = BatchTable(
            self.spark, f"{self.folder}/mention_events", _EVENTS_SCHEMA
        )
        self._catalogue = LiveCatalogue(tables, config)

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the stored aggregates."""

    @abstractmethod
    def summarise(self, events: DataFrame) -> DataFrame:
        """Aggregate the mention stream; `mentions` must count only rows with a non-null product."""

    @abstractmethod
    def store(self, aggregates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of aggregates. Rows with zero mentions come from heartbeats."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_arrival = F.max("received_at")
        heartbeat = batch.agg(
            last_arrival.alias("received_at"), last_arrival.alias("created_at")
        )
        events = self._catalogue.matches(batch).unionByName(
            heartbeat, allowMissingColumns=True
        )
        self._events.append_batch(events, batch_id)

    def _launch(self, source: DataFrame, **trigger) -> Iterator[StreamingQuery]:
        yield from super()._launch(source, **trigger)

        def write_batch(aggregates: DataFrame, batch_id: int) -> None:
            # The state store expects each batch to be computed exactly once, even if already saved.
            self.store(eager_checkpoint(aggregates), batch_id)

        writer = (
            self.summarise(self._events.stream())
            .writeStream.foreachBatch(
                partial(self._in_turn, "window_state", write_batch)
            )
            .outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _temporarily_enable(self.spark, _MERGE_SESSIONS_BEFORE_SHUFFLE):
            query = writer.start(checkpointLocation=f"{self.folder}/window_state")
        yield query


class SlidingCountJob(_MentionWindowJob):
    """Counts each product's on-time mentions in sliding event-time windows.

    A window's row is created on its first mention and updated as more arrive. Only open windows
    are rewritten; finalized windows are appended exactly once.
    """

    output_mode = "update"

    @cached_property
    def _finished(self) -> DailyTable:
        return DailyTable(
            self.spark,
            f"{self.folder}/finished_windows",
            _COUNTS_SCHEMA,
            "window_start",
        )

    @cached_property
    def _open(self) -> StateTable:
        return StateTable(self.spark, f"{self.folder}/open_windows", _COUNTS_SCHEMA)

    def results(self) -> DataFrame:
        open_windows = self._open.before(self._finished.last_batch_id() + 1)
        return self._finished.read().union(open_windows.filter(col("mentions") > 0))

    def summarise(self, events: DataFrame) -> DataFrame:
        window = F.window(
            "created_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
        )
        return (
            events.filter(is_on_time())
            .withWatermark("created_at", f"{_MAX_OUT_OF_ORDER_SECONDS} seconds")
            .groupBy("product_id", window)
            .agg(count("product_id").alias("mentions"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )

    def store(self, aggregates: DataFrame, batch_id: int) -> None:
        state = self._open.before(batch_id)
        windows = eager_checkpoint(
            state.union(
                aggregates.select(state.columns).filter(~_is_window_finalized(state))
            )
            .groupBy("product_id", "window_start", "window_end")
            .agg(F.max("mentions").alias("mentions"))
        )
        is_finalized = _is_window_finalized(windows)
        self._open.save(windows.filter(~is_finalized), batch_id)
        self._finished.append_batch(
            windows.filter(is_finalized & (col("mentions") > 0)), batch_id
        )


class BuzzSessionJob(_MentionWindowJob):
    """Sessionizes each product's mentions, writing a session once an inactivity gap closes it."""

    output_mode = "append"

    @cached_property
    def _sessions(self) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.folder}/sessions", _SESSIONS_SCHEMA, "last_at"
        )

    def results(self) -> DataFrame:
        return self._sessions.read()

    def summarise(self, events: DataFrame) -> DataFrame:
        # Even ordered input needs a watermark delay: a mention at the very end of the gap still
        # extends the session.
        return (
            events.withWatermark("received_at", "10 seconds")
            .groupBy(
                "product_id",
                session_window("received_at", f"{SESSION_GAP_SECONDS} seconds"),
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                count("product_id").alias("mentions"),
                F.max("followers").alias("top_followers"),
            )
        )

    def store(self, aggregates: DataFrame, batch_id: int) -> None:
        self._sessions.append_batch(aggregates.filter(col("mentions") > 0), batch_id)


def _is_window_finalized(windows: DataFrame) -> Column:
    """Return whether a window ended too long before the latest start in `windows` to be updated."""
    latest_start = windows.agg(F.max(unix_seconds("window_start"))).first()[0]
    is_finalized = unix_seconds("window_end") + _MAX_OUT_OF_ORDER_SECONDS <= lit(
        latest_start
    )
    return is_finalized.eqNullSafe(True)


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a Spark setting within the block. Queries started there keep their own copy of it."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def product_sliding_counts_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts and count mentions per product in five-minute windows sliding by one minute."""
    return _replay_window_job(
        SlidingCountJob, Tables(spark, data_dir), config, output_dir
    )


def product_buzz_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts and group each product's mentions into sessions separated by inactivity gaps."""
    return _replay_window_job(
        BuzzSessionJob, Tables(spark, data_dir), config, output_dir
    )


def _replay_window_job(
    job_type: type[_MentionWindowJob],
    tables: Tables,
    config: MonitorConfig,
    folder: str | None,
) -> DataFrame:
    job = job_type(tables, config, folder)
    replay(job, tables.read("posts"), linger_seconds=HOUR)
    return job.results()
