"""Streaming job that tracks mention trends for the brand and the watched products."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import bucket_number, bucket_start
from earshot.operators.brand import brand_posts
from earshot.operators.changelog import apply_edits
from earshot.operators.joins import repartition_small_scan
from earshot.operators.posts import ON_TIME_SECONDS, is_on_time
from earshot.operators.subjects import WATCH_LIST_SCHEMA, Subjects, watch_list
from earshot.operators.trends import SUBJECT_KEY, BucketSpan, running_totals, with_rates
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sinks.tables import BatchTable, StateTable
from earshot.sources.tables import Tables
from earshot.streaming.heartbeats import is_heartbeat
from earshot.streaming.job import StreamJob, run_together
from earshot.streaming.replay import replay
from earshot.streaming.trend_state import (
    TREND_STATE_SCHEMA,
    BucketProgress,
    add_matches,
    get_stored_counts,
    compute_running_totals,
)
from earshot.workspace import eager_checkpoint


@dataclass(frozen=True)
class ClosedBuckets:
    """The buckets that a batch closes for one run: their `span` and their `series` with rates."""

    span: BucketSpan
    series: DataFrame
    save_state: Callable[[], None]


class TrendJob(StreamJob):
    """Maintains one row per subject in `state`, with its running total, mean and latest rate.

    `brand` and `products` select the subjects. The watched products and their keywords are
    snapshotted when a `run` receives its first post. A run with a new name first closes the
    previous run's open buckets. It then resumes from the same stream offset with a new watch
    list and all totals reset to zero, so every post counts in exactly one run.
    """

    def __init__(
        self,
        tables: Tables,
        config: MonitorConfig = DEFAULT_CONFIG,
        folder: str | None = None,
        *,
        brand: bool = True,
        products: bool = True,
        run: str = "main",
    ):
        super().__init__(tables.spark, folder)
        self.tables = tables
        self.config = config
        self.state = self._state_of(run)
        self.untimely = MonitorTables(self.spark, self.folder).untimely_posts
        self._run = run
        self._watch_list = BatchTable(
            self.spark, f"{self.folder}/runs/{run}/watched", WATCH_LIST_SCHEMA
        )
        self._counts_brand = brand
        self._counts_products = products
        self._subjects: Subjects | None = None
        self._progress_before: dict[int, BucketProgress | None] = {}

    @property
    def kind(self) -> str:
        return (
            "Brand" * self._counts_brand
            + "Product" * self._counts_products
            + super().kind
        )

    def essentials(self, posts: DataFrame) -> DataFrame:
        if self.config.event_time:
            return posts.select(*self.columns)
        if not self._counts_products:
            posts = brand_posts(
                posts, self.config.brand_terms, self.config.brand_anywhere
            )
        return super().essentials(posts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counted_at = col("received_at")
        if self.config.event_time:
            self.untimely.append_batch(
                batch.filter(~is_on_time() & ~is_heartbeat()), batch_id
            )
            counted_at = when(is_on_time(), col("created_at"))
        batch = batch.withColumn("counted_at", counted_at)

        state = self.state.before(batch_id)
        if batch_id in self._progress_before:
            progress, closed_buckets = self._progress_before[batch_id], []
        else:
            progress, closed_buckets = BucketProgress.stored_in(state), list(
                self._end_earlier_run(batch_id)
            )
        batch_span, last_post_bucket, watermark = self._extent(batch)
        if progress or batch_span:
            progress = (
                progress or BucketProgress.starting_with(batch_span)
            ).having_seen(batch_span, last_post_bucket)
            subjects = self._subjects_from(progress.first_bucket)
            matches = subjects.matches(
                repartition_small_scan(batch).filter(col("counted_at").isNotNull())
            )
            counts = eager_checkpoint(add_matches(state, matches, progress))
            closed_span = progress.closable(watermark)
            save = partial(self.state.save, batch_id=batch_id)
            closed_buckets.append(
                self._closing(counts, subjects.table, progress, closed_span, save)
            )
            progress = progress.having_closed(closed_span)
        if closed_buckets:
            save_tasks = (buckets.save_state for buckets in closed_buckets)
            run_together(
                self.spark,
                partial(self.buckets_closed, closed_buckets, batch_id),
                *save_tasks,
            )
        self._progress_before = {batch_id + 1: progress}

    def buckets_closed(
        self, closed_buckets: list[ClosedBuckets], batch_id: int
    ) -> None:
        """Handle the buckets closed by a batch, in run order. This hook is a no-op by default."""

    def latest(self) -> DataFrame:
        """Return each subject's metrics as of the last closed bucket."""
        return (
            self.state.read()
            .withColumnsRenamed({"bucket_no": "buckets", "curr_avg": "running_mean"})
            .filter(col("buckets") > 0)
            .select(*SUBJECT_KEY, "total", "buckets", "running_mean", "rate", "moment")
        )

    def _state_of(self, run: str) -> StateTable:
        return StateTable(
            self.spark, f"{self.folder}/runs/{run}/trends", TREND_STATE_SCHEMA
        )

    def _end_earlier_run(self, batch_id: int) -> Iterator[ClosedBuckets]:
        """If a different run processed the previous batch, close its remaining open buckets."""
        for run in set(self._files.names(f"{self.folder}/runs")) - {self._run}:
            table = self._state_of(run)
            if batch_id - 1 in table.batch_ids():
                state = table.before(batch_id)
                progress = BucketProgress.stored_in(state)
                if progress and (open_span := progress.unfinished()):
                    counts = get_stored_counts(state, progress)
                    subjects = state.select(*SUBJECT_KEY)
                    save = partial(table.save, batch_id=batch_id)
                    yield self._closing(counts, subjects, progress, open_span, save)

    def _extent(self, batch: DataFrame) -> tuple[BucketSpan, int | None, int]:
        """Return a batch's bucket span, last bucket with a post, and watermark (epoch seconds)."""
        seconds = self.config.bucket_seconds
        bucket = bucket_number("counted_at", seconds)
        max_arrival = coalesce(unix_seconds(F.max("received_at")), lit(0))
        allowed_lateness = ON_TIME_SECONDS if self.config.event_time else 0
        first, last, last_post_bucket, watermark = batch.agg(
            F.min(bucket),
            F.max(bucket),
            F.max(when(~is_heartbeat(), bucket)),
            max_arrival - allowed_lateness,
        ).first()
        return BucketSpan.between(first, last, seconds), last_post_bucket, watermark

    def _closing(
        self,
        counts: DataFrame,
        subjects: DataFrame,
        progress: BucketProgress,
        closed_span: BucketSpan,
        save: Callable[[DataFrame], None],
    ) -> ClosedBuckets:
        def add_rates(totals: DataFrame) -> DataFrame:
            relative = self.config.relative_rates
            return with_rates(
                totals, progress.first_bucket, closed_span.seconds, relative
            )

        def save_state() -> None:
            save(
                add_rates(
                    compute_running_totals(
                        counts, subjects, progress.having_closed(closed_span)
                    )
                )
            )

        return ClosedBuckets(
            closed_span,
            add_rates(running_totals(counts, subjects, closed_span)),
            save_state,
        )

    def _subjects_from(self, first_bucket: int) -> Subjects:
        if self._subjects is None:
            products = (
                self._fixed_watch_list(first_bucket) if self._counts_products else None
            )
            self._subjects = Subjects(
                self.spark, self.config, self._counts_brand, products
            )
        return self._subjects

    def _fixed_watch_list(self, first_bucket: int) -> DataFrame:
        if not self._watch_list.exists():
            read, config = self.tables.read, self.config
            is_before_run = col("edited_at") < bucket_start(
                lit(first_bucket), config.bucket_seconds
            )
            products = read("products")
            rules = read("alert_rules")
            if config.rules_are_edited:
                rules = apply_edits(
                    rules, read("rule_edits").filter(is_before_run), "rule_id"
                )
            if config.follow_edit_logs:
                products = apply_edits(
                    products, read("product_edits").filter(is_before_run), "product_id"
                )
            watched_products = watch_list(
                products, rules, self.tables.lexicon(), config.keywords
            )
            self._watch_list.append_batch(watched_products, 0)
        return self._watch_list.read_batch(0)


def replay_buckets(job: StreamJob, tables: Tables, config: MonitorConfig) -> None:
    """Replay the posts table through `job`, running long enough to close the last bucket."""
    linger_seconds = (
        2 * ON_TIME_SECONDS + config.bucket_seconds if config.event_time else 0
    )
    replay(
        job,
        tables.read("posts"),
        bucket_seconds=config.bucket_seconds,
        linger_seconds=linger_seconds,
    )


def trend_state_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the posts and keep each subject's running total, mean and latest rate in a table."""
    job = TrendJob(Tables(spark, data_dir), config, output_dir)
    replay_buckets(job, job.tables, config)
    return job.latest()
